"""Licence places, host reputation and mixing."""

from collections import Counter

import pytest

from tablewright.llm.hosts import judge_urls
from tablewright.llm.licenses import license_matches
from tablewright.llm.mixing import mixed_documents, mixing_plan, with_targets
from tablewright.llm.queries import page_url_verdicts
from tablewright.llm.stored import stored


def test_license_places(spark):
    texts = [
        "Released under the MIT License.", "mit  license, MIT-License", "permit license", None, "", "--",
        "see GNU General Public License, version 3", "Apache License, Version 2.0", "the license is mit",
        "word " * 50_000 + "general public license",
    ]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, matches int")
    found = {r.doc_id: r for r in license_matches(docs).collect()}
    named = {k: sorted((m.label, m.first) for m in r.matches if m.named) for k, r in found.items()}
    assert named == {
        0: [("mit", 3)], 1: [("mit", 0), ("mit", 2)], 2: [], 3: [], 4: [], 5: [], 6: [("gpl", 2)], 7: [("apache", 0)], 8: [], 9: [("gpl", 50_000)],
    }
    assert [found[k].n_words for k in (0, 1, 3, 4, 5)] == [5, 4, 0, 0, 0]
    assert {m.label for m in found[6].matches} == {"gpl", "gpl-3.0"}
    assert {m.label for m in found[7].matches} == {"apache", "apache-2.0"}
    assert license_matches(docs.limit(0)).count() == 0


def test_labels_do_not_depend_on_other_documents(spark):
    texts = [
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.", "under the Mozilla Public License, v. 1.1",
        "mozilla public license v 2 0", "granted, free of charge, to any person", "licensed under CC BY-NC 4.0",
    ]
    fillers = ["mozilla public license v " * 50, "charge person free granted any " * 50, "2 0 4 cc by nc terms subject " * 50, ""]
    labels = []
    for filler in fillers:
        docs = spark.createDataFrame([*enumerate(texts), (9, filler)], "doc_id long, text string")
        found = {r.doc_id: [(m.label, m.first) for m in r.matches] for r in license_matches(docs).collect()}
        labels.append([found[k] for k in range(len(texts))])
    assert labels == [[[("mpl-2.0", 3)], [], [("mpl-2.0", 0)], [("mit", 0)], [("cc-by-nc-4.0", 0)]]] * len(fillers)


RULES = [("allow", "com/"), ("block", "shop.com/x/"), ("block", "net/es/")]


def test_rules_and_reputation(spark):
    urls = ["http://Shop.COM/x/1?q", "http://shop.com/X/", "https://a.b.net/es/#t", "http://workshop.com/x/", "no scheme", None, "http://q.org", "http://spam.org/1"]
    pages = [(k, u, 1) for k, u in enumerate(urls)] + [(100 + k, f"http://{'spam' if k % 2 else 'fine'}.org/{k}", 1) for k in range(200)]
    outcomes = [(100 + k, k % 2 == 1) for k in range(200)] + [(0, None), (999, True), (None, True)]
    frame = spark.createDataFrame(pages, "page_id long, url string, host int")
    labelled = spark.createDataFrame(outcomes, "page_id long, bad boolean")
    found = {r.page_id: r for r in judge_urls(frame, labelled, RULES).collect()}
    assert len(found) == len(pages)
    assert [(found[k].host, found[k].path) for k in (0, 4, 5, 6)] == [("shop.com", "/x/1"), ("", ""), ("", ""), ("q.org", "")]
    assert [found[k].rule for k in range(8)] == ["shop.com/x/", "com/", "net/es/", "com/", None, None, None, None]
    assert [found[k].verdict for k in (0, 1, 2, 3, 6, 7)] == ["block", "allow", "block", "allow", "allow", "block"]
    assert found[101].bad_share > 0.9 > 0.1 > found[100].bad_share
    assert judge_urls(frame, labelled.limit(0)).where("verdict = 'block'").count() == 0
    assert judge_urls(frame.limit(0), labelled).count() == 0


def test_registered_domains(spark):
    ends = ("com.mx", "co.kr", "gov.uk", "b.ck", "github.io")
    urls = [f"http://h{k % 10}.bad.{end}/{k}" for end in ends for k in range(100)] + [f"http://h{k % 10}.good.{end}/{k}" for end in ends for k in range(100)]
    urls += [f"http://new.{name}.{end}/" for end in ends for name in ("bad", "good")] + ["http://a.www.ck/", "http://com.mx/", "http://x.good.com.mx:80/"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(k, k < 500) for k in range(1000)], "page_id long, bad boolean")
    listed = spark.createDataFrame([(s,) for s in ("com.mx", "co.kr", "gov.uk", "*.ck", "!www.ck", "io", "github.io", "uk")], "suffix string")
    for suffixes, known in ((None, 3), (listed, 5)):
        found = {r.page_id: r.bad_share for r in judge_urls(frame, outcomes, suffixes=suffixes).collect()}
        assert len(found) == len(urls)
        for k in range(known):
            assert found[1000 + 2 * k] > 0.8 > 0.2 > found[1001 + 2 * k]
        assert found[1012] < 0.2


def test_pages_take_their_documents_labels(spark, tmp_path):
    ends = ("", "/", ".html", "?page=2", "#top")
    urls = [f"http://{'spam' if k % 2 else 'fine'}.org/en/{1000 + k}{ends[k % 5]}" for k in range(200)]
    urls += [None, "http://fine.org/", "http://fine.org/" + "9" * 30]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(1000 + k, 1 - k % 2, 0) for k in range(200)] + [(k, k % 2, 0) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = page_url_verdicts(spark, str(tmp_path)).collect()
    assert len(found) == len(urls)
    assert {(r.host, r.verdict) for r in found} == {("spam.org", "block"), ("fine.org", "allow"), ("", "allow")}


def test_targets(spark):
    def targets(sizes):
        rows = [(name, size, float(k % 3 + 1)) for k, (name, size) in enumerate(sizes.items())]
        shared = with_targets(spark.createDataFrame(rows, "source string, source_size long, weight double"), 3)
        return {r.source: r.target for r in shared.collect()}

    assert targets({"a": 100, "b": 100, "c": 100}) == {"a": 50, "b": 100, "c": 150}
    assert targets({"a": 1000, "b": 10, "c": 10}) == {"a": 960, "b": 30, "c": 30}
    assert targets({"a": 0, "b": 5}) == {"a": 0, "b": 5}


def plain_mix(rows, order):
    """Documents taken from queues by finish time, up to the total number of words."""
    sizes = [len((text or "").split()) for _, text, _ in rows]
    sources = sorted({s for _, _, s in rows}, key=lambda s: (s is None, s))
    total = {s: sum(n for n, r in zip(sizes, rows, strict=True) if r[2] == s) for s in sources}
    weight, target, full = {s: k % 3 + 1 for k, s in enumerate(sources)}, {}, {}
    while len(full) < len(sources):
        level = (sum(total.values()) - sum(full.values())) / sum(weight[s] for s in sources if s not in full)
        target = full | {s: level * weight[s] for s in sources if s not in full}
        more = {s: 3 * total[s] for s in sources if s not in full and target[s] > 3 * total[s]}
        if not more:
            break
        full |= more
    sent, copies = dict.fromkeys(sources, 0), [0] * len(rows)
    finish = []
    for turn in range(3):
        for k in sorted(range(len(rows)), key=lambda k: (order[k], k)):
            source = rows[k][2]
            sent[source] += sizes[k]
            if sizes[k]:
                finish.append((sent[source] / target[source], k))
            elif turn == 0:
                copies[k] = int(sent[source] <= target[source])
    budget = sum(sizes)
    for _, k in sorted(finish):
        budget -= sizes[k]
        if budget < 0:
            break
        copies[k] += 1
    return copies


@pytest.mark.parametrize("sources", [1, 3, 40])
def test_mix_equals_plain_queue(spark, prose, sources):
    rows = [(k % 290, prose(k, 1 + k * k % 90) if k % 9 else None, f"s{k * k % sources}" if k % 7 else None) for k in range(300)]
    # A column that is called like one of the operator's own changes nothing.
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, row int").coalesce(1)
    order = [r[0] for r in docs.selectExpr("xxhash64(doc_id, 1)").collect()]
    found = sorted((r.doc_id, r.size, r.copies) for r in mixing_plan(docs).collect())
    want = plain_mix(rows, order)
    assert found == sorted((r[0], len((r[1] or "").split()), n) for r, n in zip(rows, want, strict=True))
    assert mixed_documents(docs).count() == sum(want)


def test_mix_meets_targets(spark, prose):
    rows = [(k, prose(k, 20 + k % 7), ["big", "big", "big", "mid", None][k % 5] if k < 1900 else "small", 1) for k in range(2000)]
    rows += [(5000, None, "big", 1), (5001, "", "mid", 1), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    plan = mixing_plan(docs).toPandas()
    assert len(plan) == len(rows) and plan.copies.between(0, 3).all()
    taken = (plan["size"] * plan.copies).groupby([plan.source_size, plan.target]).sum()
    assert [int(total) for total in taken] == pytest.approx([target for _, target in taken.index], rel=0.02)
    again = mixing_plan(docs.repartition(3)).toPandas()
    assert sorted(zip(plan.doc_id, plan.copies, strict=True)) == sorted(zip(again.doc_id, again.copies, strict=True))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.copies.sum()
    assert mixing_plan(docs.limit(0)).count() == 0


def test_mix_of_stored_documents_equals_the_mix_of_a_copy(spark):
    words = "concat_ws(' ', array_repeat('word', cast(id % 7 as int))) text"
    docs = spark.range(300).selectExpr("id doc_id", "if(id % 3 = 0, null, concat('s', id % 5)) source", words, "id row", "'x' _metadata")
    written = stored(docs.unionAll(docs.where("doc_id < 5")).repartition(5), "documents")
    mixes = [mixed_documents(written, from_files=places) for places in (True, False)]
    assert mixes[0].columns == docs.columns
    known, copied = ([tuple(r) for r in mix.collect()] for mix in mixes)
    assert Counter(known) == Counter(copied)
    assert known and set(known) <= {tuple(r) for r in docs.collect()}

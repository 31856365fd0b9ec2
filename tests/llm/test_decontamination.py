"""Benchmark windows in documents against a plain scan."""

import re

from tablewright.llm.decontamination import contamination, without_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(text, items):
    found, hit, ids = words(text), set(), set()
    for item, passage in items:
        passage = words(passage)
        size = min(10, len(passage))
        for k in range(len(passage) - size + 1 if size else 0):
            for at in range(len(found) - size + 1):
                if found[at : at + size] == passage[k : k + size]:
                    hit |= set(range(at, at + size))
                    ids |= {str(item)} if item is not None else set()
    return len(found), len(hit), sorted(ids)


def test_matches_plain_scan(spark, prose):
    passage, odd = prose(1, 25), "Ünder 7 Éclair"
    items = [(1, passage), (10, odd), (2, passage.upper()), (None, prose(3, 11)), (5, None), (6, "..."), (7, prose(4, 9))]
    start = prose(8, 40)
    texts = [
        None, "", "!!", start, f"{start}. {passage}! {start}", " ".join(passage.split()[:9]), " ".join(passage.split()[3:15]),
        f"({passage}) ({passage})", f"x {odd.replace('Ü', 'ü')} y", f"x {odd} {odd}", prose(3, 11), prose(4, 9) + " z", prose(9, 20_000) + passage,
    ]
    rows = [(k, t, "kept") for k, t in enumerate(texts)] + [(4, texts[4], "kept"), (None, passage, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(((r.doc_id, r.n_words, r.n_hit, r.items) for r in contamination(docs, benchmark).collect()), key=str)
    assert found == sorted(((i, *scan(t, items)) for i, t, _ in rows), key=str)
    shuffled = contamination(docs, benchmark, broadcast_bytes=0).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.items) for r in shuffled), key=str) == found
    clean = without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, t, _ in rows if not scan(t, items)[1])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in contamination(docs, benchmark.limit(0)).collect()] == [(2, 0)]
    assert contamination(docs.limit(0), benchmark).count() == 0

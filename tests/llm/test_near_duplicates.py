"""Groups of near duplicates against a comparison of all pairs."""

import random

import pytest

from tablewright.llm import near_duplicates as module
from tablewright.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, copy int, n_shingles string"  # two names clash with the operator's own


def shingles(text):
    words = (text or "").lower().split()
    return {" ".join(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def expected(rows):
    sets = {}
    for doc_id, text in rows:
        sets.setdefault(doc_id, []).append(shingles(text))
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = any(x and y and 100 * len(x & y) >= 75 * len(x | y) for x in sets[a] for y in sets[b])
                if linked and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_match_all_pairs(spark, prose):
    draw, rows = random.Random(5), []
    for base in range(8):
        words = prose(base, 120).split()
        for _ in range(9):  # copies with 0 to 8 words exchanged lie on both sides of the threshold
            text = words.copy()
            for at in draw.sample(range(120), draw.randint(0, 8)):
                text[at] = "other"
            rows.append((len(rows) * 7 % 101, " ".join(text)))
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "Two Words"), (204, "two  words"), (205, "three other words")]
    rows += [rows[0], (206, prose(99, 30_000)), (207, prose(99, 30_000) + " end")]
    found = near_duplicates(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == expected(rows)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


@pytest.mark.parametrize("spread", [3, 9])
def test_groups_of_many_parts(spark, prose, monkeypatch, spread):
    """One template with many variants, and a few limits small enough that its nodes and groups are cut into parts."""
    monkeypatch.setattr(module, "NODE_LIMIT", 15)
    monkeypatch.setattr(module, "MAX_DEPTH", 4)
    monkeypatch.setattr(module, "BLOCK_MEMBERS", 10)
    draw, words, rows = random.Random(spread), prose(1, 150).split(), []
    for doc_id in range(150):
        text = words.copy()
        for at in draw.sample(range(150), draw.randint(0, spread)):
            text[at] = f"other{doc_id}"
        rows.append((doc_id, " ".join(text)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == expected(rows)


def test_rows_with_one_id_are_one_document(spark, prose):
    a, b, c = (prose(k, 30) for k in range(3))
    rows = [(2, a), (5, a), (5, b), (9, b), (7, c), (7, None), (8, c), (6, "x")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(2, 2), (5, 2), (5, 2), (6, 6), (7, 7), (7, 7), (8, 7), (9, 2)]


def test_null_ids_and_empty_table(spark):
    frame = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (3, "A B c d e f")], "doc_id long, text string")
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(frame).collect()}
    assert found == {(None, None, True), (3, 3, True), (4, 3, False)}
    assert near_duplicates(frame.limit(0)).count() == 0

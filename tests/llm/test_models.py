"""Language, quality and byte models: held-out accuracy, brute force and odd rows."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.context_tree import DEPTH, byte_chances, text_scores
from tablewright.llm.inner_products import largest_inner_products
from tablewright.llm.language import language_samples, with_language
from tablewright.llm.quality import quality_scores

OTHER = "zh qu wex yf jig xo bryt gno fyk wu".split()


def test_language(spark, prose):
    rows = [(k, prose(k, 30, OTHER) if k % 2 else prose(k, 30), "xx" if k % 2 else "kk", 1) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language int")
    samples = language_samples(docs.where("doc_id < 200"))
    found = with_language(docs.where("doc_id >= 200"), samples)
    assert found.where("language.lang = lang").count() >= 99
    odd = spark.createDataFrame([(None,), ("",), ("12 34!",), (prose(1, 50_000, OTHER),)], "text string")
    assert [r.language.lang for r in with_language(odd, samples).collect()] == ["und", "und", "und", "xx"]
    assert with_language(odd, {}).where("language.rejected").count() == 4
    assert language_samples(docs.limit(0)) == {} and with_language(odd.limit(0), samples).count() == 0


def test_language_of_texts_with_one_opening(spark, prose):
    opening = prose(1000, 150)
    rows = [(f"{opening} {prose(k, 400, OTHER) if k % 2 else prose(k, 400)}", "aa" if k % 2 == 0 else "xx") for k in range(100)]
    samples = language_samples(spark.createDataFrame(rows, "text string, lang string"))
    bodies = spark.createDataFrame([(prose(k, 40, OTHER),) for k in range(200, 220)], "text string")
    assert {(r.language.lang, r.language.rejected) for r in with_language(bodies, samples).collect()} == {("xx", False)}
    assert max(map(len, samples.values())) <= 256 * 401


def test_quality(spark, prose):
    rows = [(k, prose(k, 60) if k % 3 else prose(k, 60).replace(" ", "## ")) for k in range(900)] + [(2000, None), (2001, ""), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(900)] + [(0, 1), (1, None), (None, 1)], "doc_id long, quality int")
    found = quality_scores(docs, labels, F.col("doc_id") % 5 == 0).toPandas()
    held = found[found.held_out & (found.doc_id < 900)]
    assert len(found) == len(rows) and found.score.between(0, 1).all()
    assert ((held.score > 0.5) == (held.doc_id % 3 > 0)).mean() > 0.97
    unlabelled = quality_scores(docs, labels.limit(0), F.lit(False))
    assert {r.score for r in unlabelled.collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels, F.lit(False)).count() == 0


def test_context_tree_against_recursion(spark):
    """Chances of single bytes equal those of the textbook recursion over one decision's contexts."""
    learned, other = ["abab", "abac", "b", "ABBA"], ["abad", "c"]
    texts = spark.createDataFrame([(True, t) for t in learned] + [(False, t) for t in other], "learned boolean, text string")
    found = {r.key: r.value for r in byte_chances(texts).collect()}
    seen = [(bytes([255] * DEPTH) + t.lower().encode() + b"\xff")[k : k + DEPTH + 1] for t in learned for k in range(len(t) + 1)]

    def estimate(zeros, ones):  # of a whole sequence, decision by decision
        bits = [0] * zeros + [1] * ones
        return math.prod((bits[:k].count(b) + 0.5) / (k + 1) for k, b in enumerate(bits))

    def counts(context, start, width):
        after = [g[-1] for g in seen if g[:-1].endswith(context)]
        bits = [b >> (7 - width) & 1 for b in after if b >> (8 - width) == start]
        return bits.count(0), bits.count(1)

    def coded(context, *decision):
        own = estimate(*counts(context, *decision))
        if len(context) == DEPTH:
            return own
        longer = {g[:-1][-len(context) - 1 :] for g in seen if g[:-1].endswith(context)}
        return (own + math.prod(coded(c, *decision) for c in longer)) / 2

    def one(context, depth, *decision):
        here = context[len(context) - depth :]
        zeros, ones = counts(here, *decision)
        own = (ones + 0.5) / (zeros + ones + 1)
        if depth == DEPTH or not sum(counts(context[len(context) - depth - 1 :], *decision)):
            return own
        weight = estimate(zeros, ones) / 2 / coded(here, *decision)
        return weight * own + (1 - weight) * one(context, depth + 1, *decision)

    assert len(found) > len(set(seen))
    for key, value in found.items():
        gram = key.to_bytes(DEPTH + 1, "big")
        # The packed context has its earliest byte highest, as the text has it.
        chances = [one(gram[:-1], 0, gram[-1] >> (8 - k), k) for k in range(8)]
        bits = [gram[-1] >> (7 - k) & 1 for k in range(8)]
        assert value == pytest.approx(sum(math.log10(c if b else 1 - c) for c, b in zip(chances, bits, strict=True)))


def test_text_scores(spark, prose):
    rows = [(k, prose(k % 90, 40)) for k in range(100)] + [(100, None), (101, ""), (102, "The the THE"), (None, "the"), (3, prose(3, 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = text_scores(docs, F.col("doc_id") % 5 == 1).toPandas()
    tokens = [(i, [*(t or "").lower().split(), None]) for i, t in rows]
    seen = Counter(w for i, words in tokens if i is not None and i % 5 != 1 for w in words)
    total = sum(seen.values())
    size = total + 0.5 * (len(seen) + 1)
    expected = sorted((-1 if i is None else i, len(w), sum(x in seen for x in w), sum(math.log10((seen[x] + 0.5) / size) for x in w)) for i, w in tokens)
    got = sorted(zip(found.doc_id.fillna(-1).astype(int), found.n_tokens, found.n_known, found.base_score, strict=True))
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert [g[3] for g in got] == pytest.approx([e[3] for e in expected])
    assert (found.train_tokens == total).all() and (found.score < 0).all()
    assert found.bits_per_byte[found.n_tokens > 10].mean() < 4
    empty = text_scores(docs, F.lit(True)).collect()
    assert all(r.n_known == 0 and r.bits_per_byte == pytest.approx(8, abs=1e-3) for r in empty)
    assert text_scores(docs.limit(0), F.lit(False)).count() == 0


def test_inner_products(spark):
    draw = np.random.default_rng(3)
    rows = [(k, [float(x) for x in draw.normal(0, 1 + k % 5, 8)]) for k in range(300)] + [(400, [1.0] * 8)] * 30
    rows += [(500, None), (500, [1.0, None]), (500, [float("nan")] * 8), (500, [float("inf")] * 8), (520, []), (521, [9.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for at, (i, v) in enumerate(whole):
        if i % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j) for k, (j, w) in enumerate(whole) if k != at)
            expected += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:20])]
    found = largest_inner_products(frame, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert largest_inner_products(frame.limit(0), F.lit(True)).count() == 0

"""Spelling variants against a comparison of all words with all words."""

import random

import pyarrow as pa

from tablewright.llm import spelling
from tablewright.llm.spelling import spelling_variants


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts):
    form = {}
    rows = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
        rows[word] = (n, len(others), counts[form[word]] if form[word] else None)
    out = []
    for word, (n, n_near, form_n) in rows.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, n_near, form_n))
    return sorted(out, key=repr)


def test_equals_comparison_of_all_words(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("aabé", k=draw.randint(7, 9))) for _ in range(400)}
    words |= {"lettering", "letering", "letteringg", "letttering", "lettéring", "aaaaaaa", "aaaaaaaa", "z" * 3000, "z" * 2999}
    counts = {w: draw.choice([2, 3, 25, 40, 300, 4000]) for w in sorted(words)}
    texts = [" ".join([w] * n) for w, n in counts.items()] + [None, "", "12 - 7", "short", "onlyoncehere"]
    docs = spark.createDataFrame([(k, t.upper() if t and k % 2 and t.isascii() else t, 1) for k, t in enumerate(texts)], "id long, text string, word int")
    found = spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == expected(counts)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_nodes_are_shared_between_parts():
    """However the sorted words are cut into parts, equal prefixes have equal numbers."""
    draw = random.Random(5)
    words = sorted({"".join(draw.choices("abc", k=draw.randint(0, 6))) for _ in range(300)})
    for cuts in ([], [1], [10, 11, 12, 200], range(0, len(words), 7)):
        part = [sum(k >= c for c in cuts) for k in range(len(words))]
        last = {p: max(w for w, q in zip(words, part, strict=True) if q == p) for p in set(part)}
        shared = spelling._shared_nodes([last[p] for p in sorted(last)])
        borders = {p: (nodes, last[p]) for p, nodes in zip(sorted(last), shared, strict=True)}
        found = {}
        for own in sorted(last, reverse=True):
            rows = [(k, own, w) for k, w in enumerate(words) if part[k] == own]
            batch = pa.RecordBatch.from_pylist([dict(zip(("id", "part", "text"), r, strict=True)) for r in rows])
            for (k, _, w), nodes in zip(rows, next(spelling._numbered(iter([batch]), borders)).column("nodes").to_pylist(), strict=True):
                assert len(nodes) == len(w) + 1
                for depth, node in enumerate(nodes):
                    assert found.setdefault(w[:depth], node) == node
        assert len(set(found.values())) == len(found) == len({w[:d] for w in words for d in range(len(w) + 1)})

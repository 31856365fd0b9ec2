"""The manifest against a plain Merkle tree built on one machine."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablewright.llm.manifest import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes, arity):
    """The root, and each node's runs of siblings with its own place in them, bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + arity] for k in range(0, len(nodes), arity)]
        for path, k in zip(paths, at, strict=True):
            path.append((runs[k // arity], k % arity))
        at, nodes = [k // arity for k in at], [sha(*run) for run in runs]
    return nodes[0], paths


def expected(rows, claims, arity):
    groups = defaultdict(list)
    for row, claim in zip(rows, claims, strict=True):
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf(row), leaf(claim)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([m[2] for m in sorted(groups[g])], arity) for g in names}
    root, above = tree([trees[g][0] for g in names], arity)
    out = []
    for name, onward in zip(names, above, strict=True):
        subroot, paths = trees[name]
        for (known, number, own, claim), path in zip(sorted(groups[name]), paths, strict=True):
            node, siblings = claim, []
            for run, slot in path + onward:
                siblings += run[:slot] + run[slot + 1 :]
                node = sha(*run[:slot], node, *run[slot + 1 :])
            out.append((number if known else None, own, subroot, root, sha(*siblings), node, node == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("arity,block", [(2, 4096), (2, 4), (3, 10)])
def test_equals_plain_tree(spark, arity, block):
    rows = [(k * 7 % 101, "s", "en", k, "text é" * (k % 5)) for k in range(101)]
    rows += [(200 + k, None, ["de", "ü", "z", None][k % 4], None if k % 3 else k, None) for k in range(13)]
    rows += [(300, "s", "lone", 1, ""), rows[0], rows[0], (None, None, "en", 1, "a"), (None, None, "en", 2, "b"), (5, "s", "en", 9, "other")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars int, text string, tree string")
    changed = F.when(F.col("doc_id") % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    claims = [(*r[:3], r[3] + 1 if r[0] is not None and r[0] % 7 == 0 and r[3] is not None else r[3], r[4]) for r in rows]
    found = manifest(docs, claimed={"n_chars": changed}, arity=arity, block=block)  # small blocks need several rounds
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == expected(rows, claims, arity)


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, None, None, None, "a")], "doc_id long, source string, lang string, n_chars int, text string")
    (row,) = manifest(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == sha()
    assert manifest(docs.limit(0)).count() == 0

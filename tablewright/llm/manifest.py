"""Merkle manifest of a dataset: one tree of SHA-256 hashes per group of rows, and one over the groups.

A parent is the hash of its children's hashes. While it is built, it keeps a copy
of its hash state before each child. To fold a changed child into the root, the
state before its place is resumed with the new hash and the siblings to its
right; the siblings to its left are not hashed again.

The trees are built in blocks of about BLOCK neighbouring nodes, one block a
group, block roots becoming the nodes of the next round. On the way back every
block gets the path from its root to the top, so no task holds a whole tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.stored import stored

BLOCK = 4096  # neighbouring nodes hashed in one group, at most, unless told otherwise

NODES = "tree string, position long, size long, hash string"
PATH = "array<struct<left: string, right: string>>"  # the siblings on both sides, from a node up to the root
PATHS = f"tree string, position long, subroot string, root string, path {PATH}, hash string"
REPORT = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def row_hash(values: Sequence[Column]) -> Column:
    """Hex SHA-256 of the values in order, each as its UTF-8 byte count, ``:`` and its text; null is ``-``."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def manifest(
    rows: DataFrame,
    id: str = "doc_id",
    group: str = "lang",
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    claimed: Mapping[str, Column] | None = None,
    arity: int = 2,
    block: int = BLOCK,
) -> DataFrame:
    """One row per row of ``rows``: ``id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``leaf`` is the :func:`row_hash` of ``fields``. Within a ``group`` leaves ascend by
    ``id`` (null first, rows with the same id by leaf). While several nodes remain,
    every ``arity`` neighbours (the last ones may be fewer, even one) become the hash of
    their hashes; what remains is the group's ``subroot``. The subroots in order of
    their groups (null first, then by code point) give ``root`` in the same way.

    ``proof_sha256`` is the hash of all siblings from the leaf up to the root.
    ``folded_root`` is the root that follows from these siblings and the row as
    someone claims it to be: ``claimed`` has expressions for the fields that may
    differ. ``verified`` says that it equals ``root``. Repeated rows are leaves of
    their own; an empty table gives no rows. Other columns are ignored.
    """
    width = arity ** (_levels(block + 1, arity) - 1)  # the largest whole subtree with up to ``block`` nodes
    values = {f: F.col(f"`{f}`") for f in fields}
    changed = values | dict(claimed or {})
    group_key = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = rows.select(
        group_key.alias("tree"),
        F.col(f"`{id}`").cast("long").alias("id"),
        row_hash(list(values.values())).alias("hash"),
        row_hash(list(changed.values())).alias("claim"),
        F.monotonically_increasing_id().alias("copy"),
    )
    leaves = _numbered(stored(leaves, "leaves"), ["id", "hash", "copy"])
    trees = _rounds(leaves, arity, width)
    subroots = _numbered(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash"), ["group"])
    whole = _rounds(subroots, arity, width)
    no_path = F.expr(f"cast(array() as {PATH})").alias("path")
    top = whole[-1].select("tree", "position", F.lit("").alias("subroot"), F.col("hash").alias("root"), no_path)
    for nodes in reversed(whole[:-1]):
        top = _below(nodes, top, _lengthened, PATHS, arity, width)
    groups = subroots.select("position", F.col("group").alias("tree"))
    paths = top.drop("tree", "subroot").join(groups, "position")
    paths = paths.select("tree", F.lit(0).cast("long").alias("position"), F.col("hash").alias("subroot"), "root", "path")
    for nodes in reversed(trees[1:-1]):
        paths = _below(nodes, paths, _lengthened, PATHS, arity, width).drop("hash")
    found = _below(leaves, paths, _folded, REPORT, arity, width)
    return found.withColumnRenamed("id", id).withColumn("verified", F.col("folded_root") == F.col("root"))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``position`` in its tree, from 0, and the tree's ``size``.

    Rows are sorted in ranges; rows before a range are counted per range, so a
    large tree is never one task's work."""
    row = F.monotonically_increasing_id().alias("row")
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ranges.select("*", row), "ordered").withColumn("part", F.shiftright("row", 33))
    runs = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return stored(
        ordered.join(runs, ["tree", "part"]).withColumn("position", F.col("row") + F.col("shift")).drop("row", "part", "shift"),
        "numbered",
    )


def _levels(nodes: int, arity: int) -> int:
    """Levels above ``nodes`` nodes until one is left."""
    levels = 0
    while arity**levels < nodes:
        levels += 1
    return levels


def _rounds(nodes: DataFrame, arity: int, width: int) -> list[DataFrame]:
    """``nodes`` and the block roots of each round, until every tree has one node."""
    rounds = [nodes]
    while len(rounds) == 1 or not rounds[-1].where("size > 1").isEmpty():
        block = F.floor(F.col("position") / width).cast("long")
        blocks = rounds[-1].select("tree", "position", "size", "hash", block.alias("block")).groupBy("tree", "block")
        rounds.append(stored(blocks.applyInArrow(lambda block: _block_root(block, arity, width), NODES), "nodes"))
    return rounds


def _below(nodes: DataFrame, paths: DataFrame, function, schema: str, arity: int, width: int) -> DataFrame:
    """``function`` on each block of ``nodes`` with the path above it."""
    blocks = nodes.withColumn("block", F.floor(F.col("position") / width).cast("long"))
    above = paths.withColumnRenamed("position", "block")
    return blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        lambda block, path: function(block, path, arity, width), schema
    )


class _Parent:
    """A node above ``children``, with the hash states before each of them."""

    def __init__(self, children: list[bytes]) -> None:
        self.children = children
        self.before = []
        state = hashlib.sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.hash = state.hexdigest().encode()

    def folded(self, slot: int, child: bytes) -> bytes:
        """The parent's hash with another child in ``slot``."""
        state = self.before[slot].copy()
        state.update(child)
        for right in self.children[slot + 1 :]:
            state.update(right)
        return state.hexdigest().encode()


def _parents(nodes: list[bytes], size: int, arity: int) -> list[list[_Parent]]:
    """The levels above a block's nodes, lowest first; whole blocks of the tree have ``size`` nodes."""
    levels = []
    for _ in range(_levels(size, arity)):
        levels.append([_Parent(nodes[k : k + arity]) for k in range(0, len(nodes), arity)])
        nodes = [parent.hash for parent in levels[-1]]
    return levels


def _block(table: pa.Table) -> tuple[pa.Table, list[bytes], int]:
    table = table.sort_by("position")
    return table, [h.encode() for h in table.column("hash").to_pylist()], table.column("size")[0].as_py()


def _block_root(table: pa.Table, arity: int, width: int) -> pa.Table:
    table, nodes, size = _block(table)
    levels = _parents(nodes, min(size, width), arity)
    root = levels[-1][0].hash if levels else nodes[0]
    left = -(-size // arity ** len(levels))
    first = table.slice(0, 1)
    return pa.table({"tree": first.column("tree"), "position": first.column("block"), "size": [left], "hash": [root.decode()]})


def _steps(levels: list[list[_Parent]], place: int, arity: int) -> Iterator[tuple[_Parent, int]]:
    """The parents above the node at ``place`` of a block, each with the slot below it."""
    for parents in levels:
        place, slot = divmod(place, arity)
        yield parents[place], slot


def _lengthened(table: pa.Table, above: pa.Table, arity: int, width: int) -> pa.Table:
    """The paths of a block's nodes: their siblings in the block, then those of its root."""
    table, nodes, size = _block(table)
    levels, onward = _parents(nodes, min(size, width), arity), above.column("path")[0].as_py()
    paths = [
        [{"left": b"".join(p.children[:s]).decode(), "right": b"".join(p.children[s + 1 :]).decode()} for p, s in _steps(levels, k, arity)] + onward
        for k in range(len(nodes))
    ]
    schema = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    same = {c: pa.repeat(above.column(c)[0], len(nodes)) for c in ("subroot", "root")}
    return pa.table(
        {"tree": table.column("tree"), "position": table.column("position"), **same, "path": pa.array(paths, schema), "hash": table.column("hash")}
    )


def _folded(table: pa.Table, above: pa.Table, arity: int, width: int) -> pa.Table:
    """Proof and folded root of each leaf of a block."""
    table, nodes, size = _block(table)
    levels = _parents(nodes, min(size, width), arity)
    path = above.column("path")[0].as_py()
    higher = [(hashlib.sha256(step["left"].encode()), step["right"].encode()) for step in path]
    siblings = "".join(step["left"] + step["right"] for step in path).encode()
    proofs, roots = [], []
    for k, claim in enumerate(table.column("claim").to_pylist()):
        proof, node = hashlib.sha256(), claim.encode()
        for parent, slot in _steps(levels, k, arity):
            for sibling in parent.children[:slot] + parent.children[slot + 1 :]:
                proof.update(sibling)
            node = parent.folded(slot, node)
        for before, right in higher:
            state = before.copy()
            state.update(node + right)
            node = state.hexdigest().encode()
        proof.update(siblings)
        proofs.append(proof.hexdigest())
        roots.append(node.decode())
    same = {c: pa.repeat(above.column(c)[0], len(nodes)) for c in ("subroot", "root")}
    return pa.table({"id": table.column("id"), "leaf": table.column("hash"), **same, "proof_sha256": proofs, "folded_root": roots})

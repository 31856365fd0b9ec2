"""Near-duplicate documents by a chosen-path similarity join on word shingles.

1. Every text becomes its set of distinct word shingles. Texts with equal sets
   form one class, represented by its smallest doc_id, so exact copies cost one
   row from here on.
2. Each class walks several independent trees. At a tree node it follows the
   one or two minwise tokens that the node picks, so two classes that share a
   fraction ``s`` of their shingles stay together with probability ``s`` per
   token, and a pair at the threshold keeps one common node on average however
   deep the tree grows. Nodes that stay large are branched further.
3. Small nodes are compared exhaustively on minwise sketches. The sketch
   threshold lies more than three standard errors below the wanted similarity;
   it only groups classes that may be linked.
4. Inside each such group classes are compared on their full shingle sets.
   Only a spanning set of the confirmed links leaves a task, never all pairs.

Nodes that no branching splits and groups too large for one task are compared in
parts. All parts have a few members in common, which link most of the others.
Members outside the largest part so linked are then compared with all others, so
every pair has either met or is linked already.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import whole_groups
from tablewright.llm.components import components
from tablewright.llm.stored import stored
from tablewright.llm.tokens import mixed, shingle_hashes, text_bytes, word_hashes

SKETCH = 128  # minwise tokens per class
SKETCH_MARGIN = 13  # percent below the wanted similarity at which sketches still group classes
NODE_LIMIT = 2000  # classes compared exhaustively in one node
BLOCK_MEMBERS = 500  # classes of a group compared in one part, at most about
BLOCK_SHINGLES = 2_000_000  # and their shingles, at most about
COMMON = 25  # one in so many places of a part is for members that all parts of the group have
MAX_DEPTH = 16

_FACTORS = mixed(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, trees: int = 12, depth: int = 4
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if their sets of distinct ``width``-word shingles
    (A-Z lower-cased, words split at white space) have ``100 * |both| >=
    percent * |either|``. ``component_id`` is the smallest doc_id reachable over
    links, ``kept`` marks the documents that carry it.

    Fewer words than ``width`` count as one shingle. Null and blank texts have
    no shingles and no links. Rows that repeat a doc_id are one document to the
    links and each get a row. A null doc_id takes part in no link. Other columns
    of ``docs`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stored(
        texts.mapInArrow(partial(_sketches, width=width), "doc_id long, n_shingles long, copy string, sketch binary"),
        "sketches",
    )
    classes = stored(
        sketched.where("n_shingles > 0 and doc_id is not null")
        .groupBy("copy")
        .agg(F.min("doc_id").alias("rep"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("size")),
        "classes",
    )
    groups = components(_possible_links(classes, percent - SKETCH_MARGIN, trees, depth))
    links = _confirmed_links(texts, classes, groups, width, percent)
    links = links.unionByName(_repeated_ids(sketched, classes))
    labels = classes.join(components(links).withColumnsRenamed({"a": "rep", "b": "low"}), "rep", "left")
    labels = stored(labels.select("copy", F.coalesce("low", "rep").alias("low")), "labels")
    found = sketched.drop("sketch").join(labels, "copy", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("low"))
    return found.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(component, "doc_id")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _shingles(text: pa.Scalar, width: int) -> np.ndarray:
    return shingle_hashes(word_hashes(text_bytes(text)), width)


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Set size, set fingerprint and 16-bit minwise tokens of each text."""
    for batch in batches:
        texts = batch.column("text")
        sizes, copies, sketches = [], [], []
        for text in texts:
            found = _shingles(text, width)
            lowest = np.full(SKETCH, ~np.uint64(0))
            for k in range(0, len(found), 4096):
                lowest = np.minimum(lowest, (found[k : k + 4096, None] * _FACTORS).min(axis=0))
            sizes.append(len(found))
            order = np.arange(len(found), dtype=np.uint64)
            halves = (found.sum(dtype=np.uint64), mixed(found + order).sum(dtype=np.uint64))
            copies.append(f"{halves[0]:016x}{halves[1]:016x}" if len(found) else None)
            sketches.append((mixed(lowest) >> np.uint64(48)).astype(np.uint16).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(copies, pa.string()), pa.array(sketches, pa.binary())],
            names=["doc_id", "n_shingles", "copy", "sketch"],
        )


def _matrix(column: pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint16).reshape(len(rows), SKETCH)


def _branch(batches: Iterator[pa.RecordBatch], levels: int, second: float, trees: int) -> Iterator[pa.RecordBatch]:
    """Follow the minwise tokens that each node picks, ``levels`` deep: the first
    always, another one with probability ``second``. With ``trees``, start at the roots."""
    for batch in batches:
        sketch, n = _matrix(batch.column("sketch")), batch.num_rows
        who = np.tile(np.arange(n), trees or 1)
        if trees:
            node = np.repeat(mixed(np.arange(1, trees + 1, dtype=np.uint64)), n)
        else:
            node = batch.column("node").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        for _ in range(levels):
            draw = mixed(node + np.uint64(1))
            first = draw % np.uint64(SKETCH)
            other = (first + np.uint64(1) + (draw >> np.uint64(40)) % np.uint64(SKETCH - 1)) % np.uint64(SKETCH)
            twice = np.flatnonzero((draw >> np.uint64(8)) % np.uint64(1 << 20) < second * (1 << 20))
            who, node = np.concatenate([who, who[twice]]), np.concatenate([node, node[twice]])
            pick = np.concatenate([first, other[twice]])
            token = sketch[who, pick.astype(np.int64)].astype(np.uint64)
            node = mixed(node + (pick << np.uint64(17)) + token + np.uint64(2))
        yield pa.RecordBatch.from_arrays(
            [pa.array(node.view(np.int64)), batch.column("rep").take(pa.array(who))], names=["node", "rep"]
        )


def _possible_links(classes: DataFrame, percent: int, trees: int, depth: int) -> DataFrame:
    """Spanning links between classes whose sketches agree in ``percent`` of their tokens, node by node."""
    second = 100 / (percent + SKETCH_MARGIN) - 1
    paths = classes.select("rep", "sketch").mapInArrow(
        partial(_branch, levels=depth, second=second, trees=trees), "node long, rep long"
    )
    found = None
    while True:
        paths = stored(paths, "paths")
        counts = stored(paths.groupBy("node").agg(F.count("*").alias("members")).where("members > 1"), "nodes")
        shared = paths.join(counts, "node").join(classes.select("rep", "sketch"), "rep")
        small = shared.where(F.col("members") <= NODE_LIMIT).select(F.col("node").alias("part"), "rep", "sketch")
        links = _grouped(small, "part", partial(_alike, percent=percent))
        found = stored(links, "possible") if found is None else found.unionByName(stored(links, "possible"))
        if counts.where(F.col("members") > NODE_LIMIT).isEmpty():
            return found
        if depth >= MAX_DEPTH:
            sketches = classes.select("rep", "sketch")
            dense = paths.join(counts.where(F.col("members") > NODE_LIMIT), "node")
            dense = dense.select(F.col("node").alias("group"), "rep", F.ceil(F.col("members") / NODE_LIMIT).alias("parts")).distinct()
            return found.unionByName(
                _links_in_parts(dense, lambda dealt: _grouped(dealt.join(sketches, "rep"), "part", partial(_alike, percent=percent)))
            )
        depth += 2
        large = shared.where(F.col("members") > NODE_LIMIT).select("node", "rep", "sketch")
        paths = large.mapInArrow(partial(_branch, levels=2, second=second, trees=0), "node long, rep long")


def _lowest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each of ``n`` rows over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _spanning(rep: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    root = _lowest(len(rep), a, b)
    linked = np.flatnonzero(root != np.arange(len(rep)))
    return pa.RecordBatch.from_arrays([pa.array(rep[linked]), pa.array(rep[root[linked]])], names=["a", "b"])


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "part"):
        node, rep = table.column("part").to_numpy(), table.column("rep").to_numpy()
        sketch = _matrix(table.column("sketch"))
        pairs = []
        for step in range(1, len(node)):
            at = np.flatnonzero(node[step:] == node[:-step])
            if not len(at):
                break
            for k in range(0, len(at), 8192):
                one = at[k : k + 8192]
                same = (sketch[one] == sketch[one + step]).sum(axis=1)
                pairs.append((one := one[100 * same >= percent * SKETCH]) + 1j * (one + step))
        if pairs:
            both = np.concatenate(pairs)
            yield _spanning(rep, both.real.astype(np.int64), both.imag.astype(np.int64))


def _grouped(rows: DataFrame, key: str, compare) -> DataFrame:
    """Links between rows with the same ``key``."""
    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(compare, "a long, b long")


def _links_in_parts(members: DataFrame, compare) -> DataFrame:
    """Spanning links within groups of any size.

    ``members`` has ``group, rep, parts``: into how many parts a group is cut.
    ``compare`` finds the links among rows ``part, rep`` with the same part."""
    members = stored(members, "members")
    own, one = F.pmod(F.xxhash64("rep", "group"), F.col("parts")), F.col("parts") == 1
    # Of a group with n parts, one member in n * COMMON is in all of them.
    common = F.pmod(F.xxhash64("group", "rep"), F.col("parts") * COMMON) == 0
    places = F.when(one | ~common, F.array(own)).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = members.select("group", "rep", F.explode(places).alias("place"))
    links = stored(compare(dealt.select(F.xxhash64("group", "place").alias("part"), "rep")), "links-in-parts")
    large = members.where("parts > 1")
    if large.isEmpty():
        return links
    lowest = components(links).withColumnsRenamed({"a": "rep", "b": "low"})
    found = stored(large.join(lowest, "rep", "left").withColumn("low", F.coalesce("low", "rep")), "linked-members")
    sizes = found.groupBy("group", "low").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("group").agg(F.max_by("low", F.struct("n", "low")).alias("largest"))
    rest = found.join(largest, "group").withColumn("open", F.col("low") != F.col("largest"))
    # Open members of each part meet every part of the group; others only wait for them in their own.
    counts = rest.groupBy("group").agg(F.count_if("open").alias("open_members"), F.count("*").alias("all_members")).where("open_members > 0")
    rest = rest.join(counts, "group").withColumn("own", own)
    per_part = F.ceil(F.col("all_members") / F.col("parts"))
    rounds = F.ceil(F.col("open_members") / per_part)  # open members are cut into parts of the same size
    turn = F.pmod(F.xxhash64("rep"), rounds)
    every_part = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: F.struct(p.alias("place"), turn.alias("turn")))
    every_turn = F.transform(F.sequence(F.lit(0).cast("long"), rounds - 1), lambda t: F.struct(F.col("own").alias("place"), t.alias("turn")))
    meetings = F.when(F.col("open"), F.array_union(every_part, every_turn)).otherwise(every_turn)
    again = rest.select("group", "rep", F.explode(meetings).alias("at"))
    return links.unionByName(compare(again.select(F.xxhash64("group", "at.place", "at.turn").alias("part"), "rep")))


def _repeated_ids(sketched: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the classes of texts that share a doc_id."""
    rows = sketched.where("n_shingles > 0 and doc_id is not null").select("doc_id", "copy")
    several = rows.groupBy("doc_id").agg(F.min("copy").alias("x"), F.max("copy").alias("y")).where("x != y").select("doc_id")
    reps = rows.join(several, "doc_id", "left_semi").join(classes.select("copy", "rep"), "copy")
    return reps.select(F.col("doc_id").alias("a"), F.col("rep").alias("b")).distinct()


def _confirmed_links(texts: DataFrame, classes: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Spanning links between classes whose full shingle sets are similar enough."""
    members = groups.select("a", "b").unionByName(groups.select(F.col("b").alias("a"), "b").distinct())
    sized = stored(members.join(classes.select(F.col("rep").alias("a"), "size"), "a"), "sized")
    parts = sized.groupBy("b").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("parts")
    )
    dealt = sized.join(parts, "b").select(F.col("b").alias("group"), F.col("a").alias("rep"), "parts").distinct()
    compare = partial(_similar, width=width, percent=percent)
    named = texts.withColumnRenamed("doc_id", "rep")
    return _links_in_parts(dealt, lambda members: _grouped(named.join(members, "rep"), "part", compare))


def _similar(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "part"):
        part, rep = table.column("part").to_numpy(), table.column("rep").to_numpy()
        texts = table.column("text")
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)]
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            sets = [_shingles(texts[int(k)], width) for k in range(lo, hi)]
            yield _spanning(rep[lo:hi], *_linked_pairs(sets, percent))


def _linked_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets with 100 * |both| >= percent * |either|, by counting shared values."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = np.flatnonzero(count[column] > 1)
    keep = keep[np.argsort(column[keep], kind="stable")]
    row, column = row[keep], (np.cumsum(count > 1) - 1)[column[keep]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        lo, hi = np.searchsorted(column, [start, start + 4096])
        block = np.zeros((len(sets), 4096), np.float32)
        block[row[lo:hi], column[lo:hi] - start] = 1
        both += block @ block.T
    both = both.astype(np.int64)
    either = sizes[:, None] + sizes[None, :] - both
    return np.nonzero(np.triu((100 * both >= percent * either) & (either > 0), 1))

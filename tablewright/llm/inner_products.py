"""Exact search for the largest inner products, longest vectors first.

A long vector can score high with any query, a short one cannot: by the
Cauchy-Schwarz inequality no score exceeds the product of the lengths. Vectors
are therefore tried by descending length, and a query is done once the next
length cannot reach its ``k``-th best score. Rotating all vectors to their
principal axes concentrates the products in the first coordinates; these give a
tighter bound, and only vectors within it are multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.batches import whole_groups
from tablewright.llm.stored import stored

SHARD = 16_384  # vectors that one task searches at a time, about
QUERIES = 4_096  # queries it answers, about
STEP = 1_024  # vectors multiplied at once
ROTATION_SAMPLE = 10_000  # vectors, about, that choose the rotation; it changes the speed, never the result


def largest_inner_products(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; components x count as
    floor(``scale`` * x). ``queries`` is a condition on its columns; each query is compared with every row
    but its own. Equal scores are ranked by ``vec_id``. Null vectors and those
    with null or non-finite components take no part; shorter vectors count as
    padded with zeros. Repeated rows take part one by one. Scores are exact up to
    2^53.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(finite).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", F.coalesce(queries, F.lit(False)).alias("asks"), whole.alias("vector")
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = stored(rows.withColumn("length", length), "vectors")
    size = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"), F.max(F.size("vector")).alias("width")).first()
    sampled = rows.where(F.pmod(F.xxhash64("row"), F.lit(max(size.n // ROTATION_SAMPLE, 1))) == 0).select("vector").collect()
    axes = principal_axes([r.vector for r in sampled], size.width or 0)
    shards, blocks = -(-size.n // SHARD) or 1, -(-size.asking // QUERIES) or 1
    # Every shard meets every block of queries in a cell of its own.
    shard, block = F.pmod(F.xxhash64("row"), F.lit(shards)), F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks))
    every_block = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: shard * blocks + b)
    every_shard = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s * blocks + block)
    searched = rows.select("*", F.lit(False).alias("query"), F.explode(every_block).alias("cell"))
    asked = rows.where("asks").select("*", F.lit(True).alias("query"), F.explode(every_shard).alias("cell"))
    cells = searched.unionByName(asked).drop("asks").repartition("cell").sortWithinPartitions("cell", F.desc("length"))
    best = cells.mapInArrow(partial(_search, axes=axes, k=k), "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def principal_axes(vectors: list[list[float]], width: int) -> np.ndarray:
    """Orthogonal matrix whose first columns carry most of the vectors' squared length."""
    if not vectors or not width:
        return np.eye(width)
    triangle = np.linalg.qr(_padded(vectors, width), mode="r")
    return np.linalg.svd(triangle, full_matrices=True)[2].T


def _padded(vectors: list[list[float]], width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _search(batches: Iterator[pa.RecordBatch], axes: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    names = ["query_row", "query_id", "vec_id", "score"]
    for table in whole_groups(batches, "cell"):
        cells = table.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1), len(cells)]
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            cell = table.slice(lo, hi - lo).combine_chunks()
            asks = cell.column("query").to_numpy()
            lists = cell.column("vector").combine_chunks()
            x = _padded([np.asarray(v.values) for v in lists], len(axes))
            row, vec_id = cell.column("row").to_numpy(), cell.column("vec_id").to_numpy()
            found = _top(x[asks], row[asks], x[~asks], row[~asks], vec_id[~asks], axes, k)
            if not found:
                continue
            counts = [len(ids) for _, ids in found]
            columns = [
                np.repeat(row[asks], counts),
                np.repeat(vec_id[asks], counts),
                np.concatenate([ids for _, ids in found]),
                np.concatenate([score for score, _ in found]).astype(np.int64),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _top(
    asked: np.ndarray, asked_row: np.ndarray, x: np.ndarray, row: np.ndarray, vec_id: np.ndarray, axes: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ``k`` best scores and ids for each query; ``x`` comes by descending length."""
    head = max(len(axes) // 4, 1)
    q, v = asked @ axes, x @ axes
    q_rest, v_rest = np.linalg.norm(q[:, head:], axis=1), np.linalg.norm(v[:, head:], axis=1)
    q_length, v_length = np.linalg.norm(asked, axis=1), np.linalg.norm(x, axis=1)
    best = [(np.zeros(0), np.zeros(0, vec_id.dtype)) for _ in asked]
    least = np.full(len(asked), -np.inf)  # each query's k-th best score so far
    for start in range(0, len(x), STEP):
        some = slice(start, start + STEP)
        slack = 1e-9 * q_length * v_length[start] + 1e-6
        open_ = np.flatnonzero(q_length * v_length[start] + slack >= least)
        if not len(open_):
            break
        bound = q[open_, :head] @ v[some, :head].T + q_rest[open_, None] * v_rest[some] + slack[open_, None]
        near = (bound >= least[open_, None]) & (asked_row[open_, None] != row[some])
        columns = np.flatnonzero(near.any(axis=0))
        scores = asked[open_] @ x[some][columns].T
        near = near[:, columns] & (scores >= least[open_, None])
        for k_open, one in enumerate(open_):
            if (hits := np.flatnonzero(near[k_open])).size:
                score = np.concatenate([best[one][0], scores[k_open, hits]])
                ids = np.concatenate([best[one][1], vec_id[some][columns[hits]]])
                order = np.lexsort((ids, -score))[:k]
                best[one] = score[order], ids[order]
                if len(order) == k:
                    least[one] = score[order[-1]]
    return best

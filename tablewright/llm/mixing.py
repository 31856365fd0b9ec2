"""Mix document sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents that starts over when it is used
up. A document's virtual finish time is the number of words its queue has sent,
this one included, divided by the source's target. The mix is the global order
of finish times, cut at the total budget.

A source's words up to time 1 are at most its target, so all of them fit into
the budget. Only the few documents that follow compete for what is left of it,
and only they are put into a global order. Running sums are taken in sorted
ranges, with the totals of the ranges before added: no source is one task's work.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.stored import stored
from tablewright.llm.tokens import word_numbers


def with_targets(sources: DataFrame, most: float) -> DataFrame:
    """Add ``target``: the sum of all ``source_size`` shared out by ``weight``, none above ``most`` times its size.

    What a full source can't take is shared out among the others by weight. So each
    target is the smaller of its limit and its weight times one level, which rises until
    no further source is full. There may be any number of sources."""
    limit = F.col("source_size") * float(most)
    level, full = 0.0, -1
    while True:
        is_full = limit < F.col("weight") * level
        found = sources.agg(
            F.count_if(is_full).alias("full"),
            (F.sum("source_size") - F.coalesce(F.sum(F.when(is_full, limit)), F.lit(0.0))).alias("left"),
            F.sum(F.when(~is_full, F.col("weight"))).alias("weights"),
        ).first()
        if found.full == full or not found.weights:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level))
        level, full = found.left / found.weights, found.full


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 1) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` for every row of ``docs``.

    ``size`` is the number of words (runs without white space) and ``copies``
    how often the mix takes the document, ``most`` at most. Sources in code point order,
    null last, have ``weights`` in turn. Null and empty texts have size 0, add
    nothing to a source and are taken with the words before them. Repeated rows
    count one by one. The order hangs on ``seed`` and the ids alone, so reruns
    agree. Other columns are ignored.
    """
    return _plan(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text"), weights, most, seed).drop("row")


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 1, from_files: bool = False
) -> DataFrame:
    """The documents of the mix with their own columns, each as often as the mix takes it.

    ``from_files`` says that ``docs`` are the rows of stored files, none of them repeated since
    they were read. Rows are then known by their places in these files, and no copy of the texts is stored."""
    if from_files:
        file = docs.metadataColumn("_metadata")
        numbered = docs.select(F.struct("*").alias("doc"), F.struct(file["file_path"], file["row_index"]).alias("row"))
    else:
        numbered = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    inputs = numbered.select("row", *[F.col("doc")[c].alias(c) for c in ("doc_id", "source", "text")])
    plan = _plan(inputs, weights, most, seed).where("copies > 0").select("row", "copies")
    return numbered.join(plan, "row").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def _plan(docs: DataFrame, weights: Sequence[float], most: int, seed: int) -> DataFrame:
    # The mark before a source's name sets null apart and behind all names.
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(">"))
    named = docs.select("row", "doc_id", source.alias("source"), "text")
    rows = stored(named.mapInArrow(_sizes, named.drop("text").schema.add("size", "long")), "sizes")
    sources = _running(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.lit(1).alias("one")), ["source"], "one")
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("sent") - 1) % len(weights))
    shares = stored(with_targets(sources.select("source", "source_size", turn.alias("weight")), most), "shares")
    order = F.xxhash64("doc_id", F.lit(seed))
    queued = stored(_running(rows.withColumn("order", order), ["order", "row"], "size", "source").join(shares, "source"), "queued")
    # In each round of its queue a document is sent at once if it ends within the target.
    rounds = F.sequence(F.lit(0), F.lit(most - 1))
    fitting = F.size(F.filter(rounds, lambda k: F.col("sent") + k * F.col("source_size") <= F.col("target")))
    queued = queued.withColumn("fitting", F.when(F.col("size") > 0, fitting).otherwise((F.col("sent") <= F.col("target")).cast("int")))
    left = queued.agg(F.sum(F.col("size") * (1 - F.col("fitting")))).first()[0] or 0  # words of the budget
    again = queued.where("size > 0").select("row", "size", "sent", "source_size", "target", F.explode(rounds).alias("round"))
    late = again.withColumn("sent", F.col("sent") + F.col("round") * F.col("source_size")).where(
        (F.col("sent") > F.col("target")) & (F.col("sent") - F.col("size") <= F.col("target") + left)
    )
    late = _running(late.select("row", "size", (F.col("sent") / F.col("target")).alias("finish")), ["finish", "row"], "size")
    more = late.where(F.col("sent") <= left).groupBy("row").agg(F.count("*").cast("int").alias("more"))
    copies = F.col("fitting") + F.coalesce("more", F.lit(0))
    return queued.join(more, "row", "left").select("row", "doc_id", "size", "source_size", "target", copies.alias("copies"))


def _running(rows: DataFrame, order: list[str], value: str, within: str | None = None) -> DataFrame:
    """Add ``sent``: the running sum of ``value`` in the given order, for each value of ``within`` by itself."""
    groups = [within] if within else []
    ranges = rows.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    placed = stored(ranges.withColumn("place", F.monotonically_increasing_id()), "ordered").withColumn("part", F.shiftright("place", 33))
    before = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*groups, "part").agg(F.sum(value).alias("total"))  # a row per range and group in it
    offsets = totals.select(*groups, "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*groups, "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn("sent", F.sum(value).over(inside)).join(offsets, [*groups, "part"])
    return summed.withColumn("sent", F.col("sent") + F.col("offset")).drop("offset", "place", "part")


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pa.array(word_numbers(batch.column("text")), pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], sizes], names=["row", "doc_id", "source", "size"])

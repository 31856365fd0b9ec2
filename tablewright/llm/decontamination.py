"""Benchmark passages inside training documents, found by word n-grams.

The benchmark's windows form a hash table that every executor holds. To find
every occurrence of a window of ``n`` words it is enough to look up grams of
half that length at every ``n/2``-th word of a document: each occurrence covers
exactly one of them. The words around a hit then confirm the whole window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.stored import stored
from tablewright.llm.words import word_count, word_parts

#: Size of the window table that every executor may hold. For a larger benchmark both sides are shuffled.
BROADCAST_BYTES = 256 << 20

KEY = ("_id", "_text_a", "_text_b")


def contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """One row per document: ``doc_id``, and

    - ``n_words``: words of the text (A-Z lower-cased runs of letters, digits and non-ASCII characters),
    - ``n_hit``: words inside an occurrence of a benchmark window, each counted once,
    - ``items``: ``item_id`` values whose windows occur, as sorted distinct text.

    A window is ``width`` consecutive words of a benchmark text; a shorter text
    that has words is one window. Null and wordless texts have no windows on
    either side; an item without an id counts for ``n_hit`` but not in
    ``items``. Repeated rows each get their row. Other columns are ignored.
    The result doesn't depend on ``broadcast_bytes``, the largest window table that is
    sent to every executor.
    """
    report = _report(docs, benchmark, width, broadcast_bytes)
    return report.select(
        F.col("_id").alias("doc_id"), "n_words", "n_hit", "items", F.explode(F.sequence(F.lit(1), "rows")).alias("_copy")
    ).drop("_copy")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""
    hit = _report(docs, benchmark, width, BROADCAST_BYTES).where("n_hit > 0").select(*KEY)
    same = [docs_key.eqNullSafe(hit[k]) for k, docs_key in _keys().items()]
    return docs.join(hit, same, "left_anti")


def _keys() -> dict:
    """What tells rows apart: the id and 128 bits of the text."""
    return dict(zip(KEY, (F.col("doc_id"), F.xxhash64("text"), F.xxhash64(F.lit(1), "text")), strict=True))


def _report(docs: DataFrame, benchmark: DataFrame, width: int, broadcast_bytes: int) -> DataFrame:
    windows = stored(_benchmark_windows(benchmark, width), "windows")
    lengths = sorted(r.n for r in windows.select("n").distinct().collect())  # numbers from 0 to width
    parts = docs.select(*[v.alias(k) for k, v in _keys().items()], word_parts(F.col("text")).alias("words"))
    looked_up = [
        f"transform(sequence(0, greatest(size(words) - {g}, 0), {n - g + 1}), at -> "
        f"named_struct('n', {n}, 'hash', xxhash64(slice(words, at + 1, {g})), 'at', at))"
        for n in lengths
        if (g := _half(n))
    ]
    # Every document holds the empty window, which carries it through the join.
    grams = f"concat(array(named_struct('n', 0, 'hash', 0L, 'at', 0)), {', '.join(looked_up) or 'array()'})"
    # The outer form keeps Spark from adding a filter that would split every text once more.
    places = parts.withColumn("grams", F.expr(grams)).select("*", F.explode_outer("grams").alias("gram")).drop("grams")
    places = places.select(*KEY, "words", "gram.*")
    texts = "octet_length(array_join(window, '')) + octet_length(array_join(items, ''))"
    size = windows.agg(F.sum(F.expr(f"{texts} + 24 * (size(window) + size(items)) + 64"))).first()[0]
    if size <= broadcast_bytes:
        hits = places.join(F.broadcast(windows), ["n", "hash"]).where("at >= skip and slice(words, at - skip + 1, n) = window")
    else:
        hits = _shuffled_hits(places, windows)
    hit = F.when(F.col("n") > 0, F.struct((F.col("at") - F.col("skip")).alias("first"), F.expr("at - skip + n - 1").alias("last")))
    found = hits.select(*KEY, "items", "n", hit.alias("hit"), F.when(F.col("n") == 0, word_count(F.col("words"))).alias("n_words"))
    grouped = found.groupBy(*KEY).agg(
        F.max("n_words").alias("n_words"),
        F.count("n_words").alias("rows"),
        F.sort_array(F.collect_set("hit")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    # Hits come in order of their first word: each adds the words beyond the furthest one so far.
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("end")),
        lambda done, hit: F.struct(
            (done["n"] + F.greatest(hit["last"] - F.greatest(done["end"], hit["first"] - 1), F.lit(0))).alias("n"),
            F.greatest(done["end"], hit["last"]).alias("end"),
        ),
        lambda done: done["n"],
    )
    return grouped.select(*KEY, "rows", "n_words", covered.alias("n_hit"), "items")


def _shuffled_hits(places: DataFrame, windows: DataFrame) -> DataFrame:
    """Hits by a join that moves both sides. A place takes only the words along that a window
    around it can cover. The documents' empty windows stay where they are."""
    around = places.where("n > 0").withColumn("margin", F.expr("n - int((n + 1) / 2)"))
    around = around.withColumn("words", F.expr("slice(words, greatest(at - margin, 0) + 1, n + margin)"))
    hits = around.join(windows.where("n > 0"), ["n", "hash"])
    hits = hits.where("at >= skip and slice(words, least(at, margin) - skip + 1, n) = window").drop("margin")
    empty = places.where("n = 0").join(F.broadcast(windows.where("n = 0")), ["n", "hash"])  # one row
    return hits.unionByName(empty)


def _half(n: int) -> int:
    return (n + 1) // 2


def _benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """For each distinct window and each place of a half-length gram in it: length,
    hash, place, all words and the items. The empty window is one of them."""
    words = F.array_remove(word_parts(F.col("text")), "")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words.alias("words"))
    cut = F.expr(f"transform(sequence(0, greatest(size(words) - {width}, 0)), i -> slice(words, i + 1, {width}))")
    each = items.select("item", F.explode_outer(cut).alias("window")).where("size(window) > 0")
    windows = each.groupBy("window").agg(F.collect_set("item").alias("items")).withColumn("n", F.size("window"))
    half = "int((n + 1) / 2)"
    table = windows.select("*", F.explode(F.expr(f"sequence(0, n - {half})")).alias("skip"))
    table = table.select("n", F.expr(f"xxhash64(slice(window, skip + 1, {half}))").alias("hash"), "skip", "window", "items")
    empty = "0 n, 0L hash, 0 skip, cast(array() as array<string>) window, cast(array() as array<string>) items"
    return table.unionByName(benchmark.sparkSession.range(1).selectExpr(*empty.split(", ")))

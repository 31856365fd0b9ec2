"""Language-model scores by context-tree weighting over bytes.

Each byte is eight binary decisions. For every decision, each context (the last
0, 1, ... bytes) keeps a Krichevsky-Trofimov estimate, and the estimates of all
depths are mixed with the weights that context-tree weighting gives them: a
context counts as much as its own estimate has coded the training bytes better
than its longer contexts have. Where a longer context was never seen, the longest
one seen takes its place.

The tree keeps every context of the training texts, so it grows with them and
stays in Spark: contexts that end in the same bytes are weighed together, only
the shortest ones in one place. Texts look up frequent byte sequences in a table
that every task holds and find all others by a join. A unigram word model is the
baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import whole_groups
from tablewright.llm.stored import stored
from tablewright.llm.tokens import LOWER, text_bytes, word_hashes

DEPTH = 5  # longest context, in bytes
SHORT = 2  # contexts up to this length are weighed in one place
COMMON_SHARE = 2.0**-22  # of all occurrences: at most 2^22 words and byte sequences are sent to every task
EDGE = b"\xff"  # stands before and after each text; no UTF-8 text has it
END = 1  # takes the place of a word hash for the end of a text
BYTES_AT_ONCE = 1 << 21

# A decision is numbered by the bits of its byte that are known, after a leading 1.
_BYTE, _BIT = np.arange(256)[:, None], np.arange(8)
_DECISION = (1 << _BIT) | (_BYTE >> (8 - _BIT))
_OUTCOME = _BYTE >> (7 - _BIT) & 1


class Level(NamedTuple):
    """The decisions at contexts of ``depth`` bytes.

    ``node``: sorted, the decision lowest and earlier bytes of the context above it;
    ``counts``: how often it came out 0 and 1; ``weight``: of its own estimate
    against those of longer contexts."""

    depth: int
    node: np.ndarray
    counts: np.ndarray
    weight: np.ndarray


class Mixture(NamedTuple):
    """Chance of a 1 at each node: ``chance`` if no longer context is known, else
    ``fixed`` and the share ``left`` of what longer contexts say."""

    node: np.ndarray
    fixed: np.ndarray
    left: np.ndarray
    chance: np.ndarray


def text_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score, bits_per_byte``.

    Both models learn from all documents for which ``held_out``, a condition on
    doc_id, is false. ``score`` is the tree's log10 probability of the whole text
    (A-Z lower-cased) and its end, ``bits_per_byte`` its code length. The
    baseline gives a token (a word, or the end) seen c times among N, with V
    distinct ones, (c + 0.5) / (N + 0.5 (V + 1)); ``n_known`` tokens have c > 0.

    A null text is the empty text: an end alone. A null doc_id is scored, not
    learned from, and not held out. Repeated rows are learned from and scored
    one by one. Without training documents all bytes are equally likely.
    """
    learned = F.coalesce(~held_out, F.lit(False))
    chances = stored(byte_chances(docs.select(learned.alias("learned"), "text")), "chances")
    words = stored(
        docs.where(learned).select("text").mapInArrow(_word_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")),
        "word-counts",
    )
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    words = words.withColumn("value", F.log10(F.col("n") + 0.5) - F.log10(F.lit(0.5)))
    shared = docs.sparkSession.sparkContext.broadcast((_common(chances), _common(words)))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    fields = "row long, doc_id long, held_out boolean, n_bytes long, n_tokens long, common long, bytes_sum double, words_sum double"
    rare = "grams array<long>, gram_times array<long>, words array<long>, word_times array<long>"
    scored = stored(rows.mapInArrow(partial(_score, shared=shared), f"{fields}, {rare}"), "scored")
    shared.destroy()

    def looked_up(is_word: bool, keys: str, times: str) -> Column:
        return F.zip_with(
            keys, times, lambda key, n: F.struct(F.lit(is_word).alias("is_word"), key.alias("key"), n.alias("times"))
        )

    table = words.select(F.lit(True).alias("is_word"), "key", "value").unionByName(
        chances.select(F.lit(False).alias("is_word"), "key", "value")
    )
    entries = F.concat(looked_up(True, "words", "word_times"), looked_up(False, "grams", "gram_times"))
    value = F.col("times") * F.col("value")
    found = (
        scored.select("row", F.explode(entries).alias("entry"))
        .select("row", "entry.*")
        .join(table, ["is_word", "key"])
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("is_word"), F.col("times"))).alias("rarer"),
            F.sum(F.when(F.col("is_word"), value)).alias("more_words"),
            F.sum(F.when(~F.col("is_word"), value)).alias("more_bytes"),
        )
    )
    each = F.log10(F.lit(0.5)) - F.log10(F.lit(size.n + 0.5 * (size.distinct + 1)))
    score = F.col("bytes_sum") + F.coalesce("more_bytes", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("common") + F.coalesce("rarer", F.lit(0))).alias("n_known"),
        F.lit(size.n).cast("long").alias("train_tokens"),
        (F.col("words_sum") + F.coalesce("more_words", F.lit(0.0)) + F.col("n_tokens") * each).alias("base_score"),
        score.alias("score"),
        (-score * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _common(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and values of the rows that make up a minimal share of all ``n``."""
    total = table.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rows = table.where(F.col("n") >= max(total * COMMON_SHARE, 1)).select("key", "value").toPandas().sort_values("key")
    return rows["key"].to_numpy(np.int64), rows["value"].to_numpy(np.float64)


def _grams(text: pa.Scalar) -> Iterator[np.ndarray]:
    """Each byte of a text, and its end, with its whole context, packed into a number: the
    byte itself lowest, earlier bytes above it. Long texts come in parts."""
    framed = LOWER[np.frombuffer(EDGE * DEPTH + text_bytes(text) + EDGE, np.uint8)]
    for k in range(0, len(framed) - DEPTH, BYTES_AT_ONCE):
        part = framed[k : k + BYTES_AT_ONCE + DEPTH]
        gram = np.zeros(len(part) - DEPTH, np.int64)
        for away in range(DEPTH, -1, -1):
            gram = (gram << 8) | part[DEPTH - away : len(part) - away]
        yield gram


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[bool, list[np.ndarray]] = {True: [], False: []}

    def counted() -> Iterator[pa.RecordBatch]:
        for learned, grams in held.items():
            if grams:
                key, n = np.unique(np.concatenate(grams), return_counts=True)
                grams.clear()
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n), pa.array(n * learned)], names=["key", "n", "learned"])

    waiting = 0
    for batch in batches:
        for learned, text in zip(batch.column("learned").to_pylist(), batch.column("text"), strict=True):
            for gram in _grams(text):
                held[learned].append(gram)
                waiting += len(gram)
                if waiting >= BYTES_AT_ONCE:
                    yield from counted()
                    waiting = 0
    yield from counted()


def byte_chances(texts: DataFrame) -> DataFrame:
    """``key, n, value`` for each byte sequence in ``texts``: a byte with its context, its
    occurrences, and the log10 probability of the byte there, as the tree of all
    ``learned`` texts has it."""
    counts = texts.mapInArrow(_gram_counts, "key long, n long, learned long").groupBy("key")
    grams = stored(counts.agg(F.sum("n").alias("n"), F.sum("learned").alias("learned")), "grams")
    # What follows a context of SHORT + 1 bytes stays together: 256^(DEPTH - SHORT) rows at most.
    near = F.shiftright("key", 8).bitwiseAND((1 << 8 * (SHORT + 1)) - 1)
    together = grams.withColumn("near", near).repartition("near").sortWithinPartitions("near")
    sums = together.mapInArrow(_short_contexts, "node long, zeros double, ones double, coded double").groupBy("node")
    short = sums.agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "coded")]).toPandas().sort_values("node")
    node, counts, below = (short[c].to_numpy() for c in ("node", ["zeros", "ones"], "coded"))
    levels, _ = weighed(node, counts, below, SHORT, 0)
    return together.mapInArrow(partial(_chances, short=mixture(levels)), "key long, n long, value double")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shifted, product = x + 8, x.copy()
    for k in range(1, 8):
        product *= x + k
    series = 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5)
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + series - np.log(product)


def weighed(
    node: np.ndarray, counts: np.ndarray, below: np.ndarray | None, depth: int, shortest: int
) -> tuple[list[Level], np.ndarray]:
    """Levels from contexts of ``depth`` bytes down to ``shortest``, and the log
    probability that the last one's nodes give the training bits. ``below`` is what still longer contexts give them."""
    levels: list[Level] = []
    while True:
        own = _log_gamma(counts + 0.5).sum(axis=1) - np.log(np.pi) - _log_gamma(counts.sum(axis=1) + 1)
        coded = own if below is None else np.logaddexp(own, below) - np.log(2)
        levels.append(Level(depth, node, counts, np.ones_like(own) if below is None else np.exp(own - np.log(2) - coded)))
        if depth == shortest:
            return levels, coded
        depth -= 1
        node, counts, below = _shortened(node, counts, coded, depth)


def _last_bytes(depth: int) -> int:
    """Mask of a node's decision and the last ``depth`` bytes of its context."""
    return (1 << 8 * (depth + 1)) - 1


def _shortened(node: np.ndarray, counts: np.ndarray, coded: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums over the nodes that agree in the last ``depth`` bytes of context."""
    shorter, at = np.unique(node & _last_bytes(depth), return_inverse=True)
    n = len(shorter)
    return shorter, np.stack([np.bincount(at, counts[:, b], n) for b in (0, 1)], axis=1), np.bincount(at, coded, n)


def mixture(levels: list[Level], shorter: Mixture | None = None) -> Mixture:
    """Mix the estimates of all levels, from the shortest contexts to the longest."""
    for depth, node, counts, weight in reversed(levels):
        seen = counts.sum(axis=1)
        own = (counts[:, 1] + 0.5) / (seen + 1)
        fixed, left, chance = np.zeros_like(own), np.ones_like(own), own
        if shorter is not None:
            at = np.searchsorted(shorter.node, node & _last_bytes(depth - 1))
            fixed, left = shorter.fixed[at], shorter.left[at]
            chance = np.where(seen > 0, fixed + left * own, shorter.chance[at])
        shorter = Mixture(node, fixed + left * weight * own, left * (1 - weight), chance)
    return shorter


def _decisions(grams: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of the longest contexts with their counts; each gram's eight nodes and outcomes."""
    key, learned = grams.column("key").to_numpy(), grams.column("learned").to_numpy()
    byte = key & 255
    node, at = np.unique((key - byte)[:, None] | _DECISION[byte], return_inverse=True)
    at, outcome = at.reshape(-1, 8), _OUTCOME[byte]
    counts = [np.bincount(at.ravel(), (learned[:, None] * (outcome == bit)).ravel(), len(node)) for bit in (0, 1)]
    return node, np.stack(counts, axis=1), at, outcome


def _short_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for grams in whole_groups(batches, "near"):
        node, counts, _, _ = _decisions(grams)
        levels, coded = weighed(node, counts, None, DEPTH, SHORT + 1)
        node, counts, coded = _shortened(levels[-1].node, levels[-1].counts, coded, SHORT)
        columns = [node, counts[:, 0], counts[:, 1], coded]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "zeros", "ones", "coded"])


def _chances(batches: Iterator[pa.RecordBatch], short: Mixture) -> Iterator[pa.RecordBatch]:
    for grams in whole_groups(batches, "near"):
        node, counts, at, outcome = _decisions(grams)
        one = mixture(weighed(node, counts, None, DEPTH, SHORT + 1)[0], short).chance[at]
        value = np.log10(np.where(outcome == 1, one, 1 - one)).sum(axis=1)
        columns = [grams.column("key").to_numpy(), grams.column("n").to_numpy(), value]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "n", "value"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_hashes(text_bytes(t)) for t in batch.column("text")]
        word, n = np.unique(np.concatenate([*words, np.full(len(words), END, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["key", "n"])


def _looked_up(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[float, np.ndarray, np.ndarray]:
    """The sum of the keys' values in the table; the keys that it lacks, and how often each comes."""
    known, values = table
    key, times = np.unique(keys, return_counts=True)  # sorted keys are found faster
    if not len(known):
        return 0.0, key, times
    at = np.minimum(np.searchsorted(known, key), len(known) - 1)
    hit = known[at] == key
    return float(values[at[hit]] @ times[hit]), key[~hit], times[~hit]


def _score(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    common_grams, common_words = shared.value
    lists = pa.list_(pa.int64())
    kinds = [pa.int64()] * 3 + [pa.float64()] * 2 + [lists] * 4
    names = ["n_bytes", "n_tokens", "common", "bytes_sum", "words_sum", "grams", "gram_times", "words", "word_times"]
    for batch in batches:
        out: list[list] = [[] for _ in names]
        for text in batch.column("text"):
            parts = [(len(gram), *_looked_up(gram, common_grams)) for gram in _grams(text)]
            n_bytes, bytes_sum, grams, gram_times = zip(*parts, strict=True)
            token = np.append(word_hashes(text_bytes(text)), np.uint64(END)).view(np.int64)
            words_sum, words, word_times = _looked_up(token, common_words)
            row = (sum(n_bytes), len(token), len(token) - word_times.sum(), sum(bytes_sum), words_sum)
            for column, value in zip(out, (*row, np.concatenate(grams), np.concatenate(gram_times), words, word_times), strict=True):
                column.append(value)
        arrays = [*batch.columns[:3], *map(pa.array, out, kinds)]
        yield pa.RecordBatch.from_arrays(arrays, names=["row", "doc_id", "held_out", *names])

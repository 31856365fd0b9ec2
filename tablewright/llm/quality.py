"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector, given by its hash. The vector of a
word's meaning is the sum of the random vectors of the words around it, over all
texts. A document is described by the mean and the spread of its words' vectors;
a two-layer network turns that into a probability, calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.stored import stored
from tablewright.llm.tokens import WORDS_AND_SYMBOLS, mixed, text_bytes, word_hashes

WORD_CLASSES = 1 << 15  # words share vectors by hash, so the table's size is fixed
DIMENSIONS = 32
MARKS = 4  # entries of a random vector that are not 0
NEIGHBOURS = 2  # words on either side that count
WORDS_AT_ONCE = 1 << 19

KEYS = "doc_id long, held_out boolean, text_hash long"
KEY_NAMES = ("doc_id", "held_out", "text_hash")

_DRAW = mixed(np.arange(WORD_CLASSES * MARKS, dtype=np.uint64)).reshape(MARKS, WORD_CLASSES)
_PLACE = (_DRAW % np.uint64(DIMENSIONS)).astype(np.int64)
_SIGN = np.where(_DRAW >> np.uint64(63), 1.0, -1.0)


def quality_scores(
    docs: DataFrame, labels: DataFrame, held_out: Column, sample: int = 20_000, epochs: int = 40
) -> DataFrame:
    """``doc_id, held_out, text_hash, score`` for every row: the probability of label 1.
    ``text_hash`` (Spark's ``xxhash64``) tells texts apart that share an id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). The network is fitted on
    about ``sample`` labelled rows, drawn by hash from those for which
    ``held_out`` (an expression over ``doc_id``) is not true; word vectors come from
    all texts. Null and wordless texts are described by zeros and scored like
    any other. Ids with contradicting or null labels teach nothing, repeated
    rows each get their score, and without labels of both kinds every score is
    the mean label (0.5 without any).
    """
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.xxhash64("text").alias("text_hash"), "text")
    vectors = word_vectors(texts)
    described = stored(
        texts.mapInArrow(partial(_describe, vectors=vectors), f"{KEYS}, features binary"), "features"
    )
    agreed = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("y"), F.max("quality").alias("z"))
    known = described.where("not held_out").join(agreed.where("y = z"), "doc_id")
    share = sample / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(share, 1) * (1 << 30)))
    rows = sorted(drawn.select("doc_id", "features", "y").collect())  # about ``sample`` rows of 256 bytes
    x = np.frombuffer(b"".join(r.features for r in rows), np.float32).reshape(len(rows), 2 * DIMENSIONS)
    model = fitted_network(x.astype(np.float64), np.array([r.y for r in rows], np.float64), epochs)
    return described.mapInArrow(partial(_score, model=model), f"{KEYS}, score double")


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of all word classes, learned from every text of ``texts``."""
    columns = [f"v{k}" for k in range(DIMENSIONS)]
    partial_sums = texts.select("text").mapInArrow(_contexts, "word int, " + ", ".join(f"{c} long" for c in columns))
    rows = partial_sums.groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    table = np.zeros((WORD_CLASSES, DIMENSIONS))
    table[rows["word"].to_numpy(int)] = rows[columns].to_numpy(float)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    used = table.any(axis=1)
    table[used] -= table[used].mean(axis=0) if used.any() else 0
    return table.astype(np.float32)


def _words(text: pa.Scalar) -> np.ndarray:
    return (word_hashes(text_bytes(text), WORDS_AND_SYMBOLS) % np.uint64(WORD_CLASSES)).astype(np.int64)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the neighbours' random vectors, by word, over a whole partition."""
    total = np.zeros(WORD_CLASSES * DIMENSIONS)
    held: list[np.ndarray] = []
    waiting = 0

    def add() -> None:
        word, text = np.concatenate(held), np.repeat(np.arange(len(held)), [len(h) for h in held])
        for away in range(1, NEIGHBOURS + 1):
            together = np.flatnonzero(text[away:] == text[:-away])
            one, other = word[together], word[together + away]
            for place, sign in zip(_PLACE, _SIGN, strict=True):
                total[:] += np.bincount(one * DIMENSIONS + place[other], sign[other], len(total))
                total[:] += np.bincount(other * DIMENSIONS + place[one], sign[one], len(total))
        held.clear()

    for batch in batches:
        for text in batch.column("text"):
            held.append(_words(text))
            waiting += len(held[-1])
            if waiting >= WORDS_AT_ONCE:
                add()
                waiting = 0
    if held:
        add()
    sums = total.reshape(WORD_CLASSES, DIMENSIONS).astype(np.int64)
    used = np.flatnonzero(sums.any(axis=1))
    arrays = [pa.array(used, pa.int32()), *[pa.array(sums[used, k]) for k in range(DIMENSIONS)]]
    yield pa.RecordBatch.from_arrays(arrays, names=["word", *[f"v{k}" for k in range(DIMENSIONS)]])


def _describe(batches: Iterator[pa.RecordBatch], vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Mean and standard deviation of each text's word vectors."""
    for batch in batches:
        features = []
        for text in batch.column("text"):
            word, total, squares = _words(text), np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
            for k in range(0, len(word), WORDS_AT_ONCE):
                some = vectors[word[k : k + WORDS_AT_ONCE]]
                total += some.sum(axis=0)
                squares += np.einsum("ij,ij->j", some, some)
            mean = total / max(len(word), 1)
            spread = np.sqrt(np.maximum(squares / max(len(word), 1) - mean**2, 0))
            features.append(np.concatenate([mean, spread]).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(features, pa.binary())], names=[*KEY_NAMES, "features"])


def fitted_network(x: np.ndarray, y: np.ndarray, epochs: int, hidden: int = 32, seed: int = 7) -> dict:
    """Fit on four fifths of the rows (Adam on the log loss); choose the temperature on the rest."""
    if len(set(y)) < 2:
        return {"constant": float(y.mean()) if len(y) else 0.5}
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(y))
    fit, rest = order[len(y) // 5 :], order[: len(y) // 5]
    centre, scale = x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-6
    z = (x - centre) / scale
    weights = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        shuffled = draw.permutation(fit)
        for k in range(0, len(fit), 128):
            rows, step = shuffled[k : k + 128], step + 1
            inner = np.tanh(z[rows] @ weights[0] + weights[1])
            miss = (_sigmoid(inner @ weights[2] + weights[3]) - y[rows]) / len(rows)
            back = np.outer(miss, weights[2]) * (1 - inner**2)
            slopes = [z[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), inner.T @ miss, miss.sum(keepdims=True)]
            rate = 0.005 * (1 - epoch / epochs)
            for w, g, m, v in zip(weights, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g**2 - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model = {"centre": centre, "scale": scale, "weights": weights, "temperature": 1.0}
    if len(rest):
        logits, sign = _logits(x[rest], model), 2 * y[rest] - 1
        model["temperature"] = min(np.geomspace(0.25, 8, 61), key=lambda t: np.logaddexp(0, -sign * logits / t).sum())
    return model


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _logits(x: np.ndarray, model: dict) -> np.ndarray:
    w = model["weights"]
    return np.tanh((x - model["centre"]) / model["scale"] @ w[0] + w[1]) @ w[2] + w[3]


def _score(batches: Iterator[pa.RecordBatch], model: dict) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = np.frombuffer(b"".join(batch.column("features").to_pylist()), np.float32).reshape(-1, 2 * DIMENSIONS)
        if "constant" in model:
            score = np.full(len(x), model["constant"])
        else:
            score = _sigmoid(_logits(x.astype(np.float64), model) / model["temperature"])
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(score)], names=[*KEY_NAMES, "score"])

"""Spelling variants: words that differ in one letter from a much more frequent word.

The words form two tries, one read from the front and one from the back, whose
nodes are numbered. A word is then a pair of integers at each of its places: the
node of the letters before and the node of the letters after. Leaving out the
letter at a place gives another pair.

- Two words that leave out different letters at the same pair differ by one replaced letter.
- A word that leaves out a letter at the pair of a whole word has one letter more than it.

So grouping the pairs finds exactly the near words. A group holds one word per
letter of the alphabet at most, whatever the size of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.stored import stored
from tablewright.llm.words import ascii_lower

NOT_LETTERS = r"[^a-zÀ-ÿ]+"
# A pair of a whole word; of a word without one letter; the same where the letter before it is equal,
# so that leaving out either gives the same word.
WHOLE, SHORTENED, REPEATED = 0, 1, 2


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, dominance: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the ``text`` column.

    Words are runs of Latin letters up to U+00FF, A-Z lower-cased, with at least
    ``least_length`` letters and ``least_count`` occurrences ``n`` in all texts.
    Two words are near if they differ by exactly one inserted, deleted or replaced
    letter; ``n_near`` counts a word's near words. ``form`` is the most frequent of
    them (ties: the first in code point order) if it is at least ``dominance`` times as frequent
    as the word, else null, and ``form_n`` its count. ``root`` follows the forms to
    the last one; a word without a form is its own root.

    Null and empty texts have no words; repeated rows count each time. Other
    columns are ignored.
    """
    parts = F.filter(F.split(ascii_lower(F.col("text")), NOT_LETTERS), lambda w: F.length(w) >= least_length)
    counts = docs.select(F.explode(parts).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    words = _ordered(counts.where(F.col("n") >= least_count), "word").withColumnRenamed("row", "id")
    prefixes = _trie_nodes(words.select("id", "part", F.col("id").alias("row"), F.col("word").alias("text")))
    suffixes = _trie_nodes(_ordered(words.select("id", F.reverse("word").alias("text")), "text"))
    both = prefixes.withColumnRenamed("nodes", "prefixes").join(suffixes.withColumnRenamed("nodes", "suffixes"), "id")
    pairs = both.join(words.select("id", "n", "word"), "id").mapInArrow(_pairs, "prefix long, suffix long, kind int, id long, n long")
    near = _near_words(pairs)
    found = words.select("id", "word", "n").join(near, "id", "left")
    form = F.when(F.col("best.n") >= dominance * F.col("n"), F.col("best"))
    found = stored(found.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form")), "near-words")
    roots = _last_forms(found.where("form is not null").select("id", (-F.col("form.order")).alias("to")))
    names = words.select(F.col("id").alias("to"), F.col("word").alias("name"))
    named = found.withColumn("to", -F.col("form.order")).join(names.withColumnRenamed("name", "form_word"), "to", "left").drop("to")
    rooted = named.join(roots, "id", "left").join(names, "to", "left")
    return rooted.select(
        "word",
        F.col("form_word").alias("form"),
        F.coalesce("name", "word").alias("root"),
        "n",
        F.col("n_near").cast("long").alias("n_near"),
        F.col("form.n").alias("form_n"),
    )


def _ordered(texts: DataFrame, by: str) -> DataFrame:
    """The rows in the order of ``by``, cut into parts; ``row`` numbers them in that order."""
    ranges = texts.repartitionByRange(by).sortWithinPartitions(by).withColumn("row", F.monotonically_increasing_id())
    return stored(ranges.withColumn("part", F.shiftright("row", 33)), "ordered")


def _trie_nodes(texts: DataFrame) -> DataFrame:
    """``id, nodes``: the numbers of the trie nodes from the root to each text's end.

    ``texts`` are distinct and ordered (``part, row``). A node is numbered where its
    first text stands. Texts of several parts can share a node only if the last
    texts of the parts between them do, one text a part, which every task gets."""
    last = {r.part: r.text for r in texts.groupBy("part").agg(F.max("text").alias("text")).collect()}
    shared = _shared_nodes([last[part] for part in sorted(last)])
    borders = {part: (nodes, last[part]) for part, nodes in zip(sorted(last), shared, strict=True)}
    in_order = texts.select("id", "part", "row", "text").repartition("part").sortWithinPartitions("part", "row")
    return stored(in_order.mapInArrow(partial(_numbered, borders=borders), "id long, nodes array<long>"), "trie-nodes")


def _common(a: str, b: str) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    return next((k for k in range(n) if a[k] != b[k]), n)


def _shared_nodes(texts: list[str]) -> list[list[int]]:
    """Negative numbers for the trie nodes of a few sorted texts."""
    found: list[list[int]] = []
    number = 0
    for k, text in enumerate(texts):
        same = _common(text, texts[k - 1]) + 1 if k else 0
        new = len(text) + 1 - same
        found.append((found[-1][:same] if k else []) + list(range(number - 1, number - new - 1, -1)))
        number -= new
    return found


def _numbered(batches: Iterator[pa.RecordBatch], borders: dict[int, tuple[list[int], str]]) -> Iterator[pa.RecordBatch]:
    order = sorted(borders)
    before = dict(zip(order[1:], order, strict=False))
    part, text, nodes, number = None, "", [], 0
    for batch in batches:
        out = []
        for own, new in zip(batch.column("part").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if own != part:
                part, text, nodes, number = own, "", [], own << 40
                edges = [borders[p] for p in (before.get(own), own) if p is not None]
            kept = nodes[: _common(text, new) + 1]
            for known, edge in edges:
                # Nodes on the way to a part's last text have its numbers, in every part.
                same = _common(edge, new) + 1
                if same > len(kept):
                    kept = known[:same]
            grown = len(new) + 1 - len(kept)
            nodes, text = kept + list(range(number, number + grown)), new
            number += grown
            out.append(nodes)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, pa.list_(pa.int64()))], names=["id", "nodes"])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's pairs of nodes, whole and without one letter."""
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            part = batch.slice(k, 1000)
            prefix, suffix, kind, sizes = [], [], [], []
            for word, front, back in zip(part.column("word"), part.column("prefixes"), part.column("suffixes"), strict=True):
                before, after = front.values.to_numpy(), back.values.to_numpy()[::-1]
                letters = np.frombuffer(word.as_py().encode("utf-32-le"), np.uint32)
                shorter = np.full(len(letters), SHORTENED, np.int32)
                shorter[1:][letters[1:] == letters[:-1]] = REPEATED
                prefix += [before, before[:-1]]
                suffix += [after, after[1:]]
                kind += [np.full(len(before), WHOLE, np.int32), shorter]
                sizes.append(2 * len(before) - 1)
            own = np.repeat(np.arange(part.num_rows), sizes)
            columns = [pa.array(np.concatenate(c)) for c in (prefix, suffix, kind)]
            yield pa.RecordBatch.from_arrays(
                [*columns, part.column("id").take(pa.array(own)), part.column("n").take(pa.array(own))],
                names=["prefix", "suffix", "kind", "id", "n"],
            )


def _near_words(pairs: DataFrame) -> DataFrame:
    """``id, n_near, best``: the number of near words and the count of the most frequent one, with its negative id."""
    member = F.struct("kind", "id", "n")
    groups = pairs.groupBy("prefix", "suffix").agg(F.collect_list(member).alias("members")).where("size(members) > 1")
    each = groups.select("members", F.explode("members").alias("own"))
    replaced = f"x.kind != {WHOLE} and own.kind != {WHOLE} and x.id != own.id"
    inserted = f"least(x.kind, own.kind) = {WHOLE} and greatest(x.kind, own.kind) = {SHORTENED}"
    near = each.select("own.id", F.expr(f"filter(members, x -> ({replaced}) or ({inserted}))").alias("near")).where("size(near) > 0")
    best = F.array_max(F.transform("near", lambda x: F.struct(x["n"].alias("n"), (-x["id"]).alias("order"))))
    return near.select("id", F.size("near").alias("n_near"), best.alias("best")).groupBy("id").agg(
        F.sum("n_near").alias("n_near"), F.max("best").alias("best")
    )


def _last_forms(links: DataFrame) -> DataFrame:
    """``id, to`` with ``to`` at the end of each chain of links. Counts grow along a chain, so chains are short."""
    while True:
        links = stored(links, "forms")
        onward = links.select(F.col("id").alias("to"), F.col("to").alias("next"))
        if links.join(onward, "to", "left_semi").isEmpty():
            return links
        links = links.join(onward, "to", "left").select("id", F.coalesce("next", "to").alias("to"))

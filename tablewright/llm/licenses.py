"""Licence notices in texts, found through a positional index of their rare words.

A template is a run of words. Its rarest words over the whole input are looked
up first; each occurrence says where the template would have to begin, and only
beginnings on which the rare words agree are compared further. A notice counts
if its key phrase stands there in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import leading_parts, word_count, word_parts


@dataclass(frozen=True)
class Template:
    """``words`` of a notice; ``key`` is the phrase inside it that must stand in full."""

    label: str
    words: str
    key: str


# Phrases that name a licence.
NAMES = (
    Template("mit", "mit license", "mit license"),
    Template("apache", "apache license", "apache license"),
    Template("gpl", "general public license", "general public license"),
)
# Opening words of common licence notices.
NOTICES = (
    Template("apache-2.0", "apache license version 2 0", "apache license version 2 0"),
    Template("gpl-2.0", "gnu general public license version 2", "general public license version 2"),
    Template("gpl-3.0", "gnu general public license version 3", "general public license version 3"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "granted free of charge to any person",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "source and binary forms with or without modification",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee",
        "distribute this software for any purpose",
    ),
)


def license_matches(
    docs: DataFrame, names: tuple[Template, ...] = NAMES, notices: tuple[Template, ...] = NOTICES, rare: int = 2
) -> DataFrame:
    """``docs`` with two more columns:

    - ``n_words``: words of the text (A-Z lower-cased runs of letters, digits and non-ASCII characters),
    - ``matches``: an array of ``(label, named, first, share)``, one for each place where a template
      occurs. ``named`` tells ``names`` from ``notices``, ``first`` is the place's first word counted
      from 0, ``share`` the part of the template's words that stand where they should.

    A template occurs where its key phrase stands in full. The ``rare`` words of the phrase
    that are least frequent in all texts lead to these places; they don't change what is found. Null and wordless texts
    have no matches, repeated rows each have theirs. Existing columns of these
    names are replaced.
    """
    templates = [(t, True) for t in names] + [(t, False) for t in notices]
    vocabulary = sorted({w for t, _ in templates for w in t.words.split()})
    counted = docs.select(
        F.explode(F.array_intersect(word_parts(F.col("text")), F.array(*map(F.lit, vocabulary)))).alias("word")
    )
    frequency = {r.word: r["count"] for r in counted.groupBy("word").count().collect()}  # a row per template word
    anchors = {t: _rarest(t, frequency, rare) for t, _ in templates}
    looked_up = sorted({t.words.split()[k] for t, at in anchors.items() for k in at})

    columns = [c for c in docs.columns if c not in ("n_words", "matches")]
    parts = docs.select(*[f"`{c}`" for c in columns], word_parts(F.col("text")).alias("_words"))
    word = F.col("_words")
    places = F.filter(F.sequence(F.lit(0), F.size(word) - 1), lambda i: F.get(word, i).isin(looked_up))
    found = parts.withColumn("_places", places)
    matches = F.flatten(F.array(*[_matches(t, named, anchors[t]) for t, named in templates]))
    return found.select(*[f"`{c}`" for c in columns], word_count(word).alias("n_words"), matches.alias("matches"))


def _rarest(template: Template, frequency: dict[str, int], rare: int) -> list[int]:
    """Places in the template of the words of its key phrase with the highest inverse document frequency."""
    words, start = template.words.split(), _key_at(template)
    places = range(start, start + len(template.key.split()))
    return sorted(places, key=lambda k: (frequency.get(words[k], 0), k))[:rare]


def _key_at(template: Template) -> int:
    words, key = template.words.split(), template.key.split()
    return next(k for k in range(len(words)) if words[k : k + len(key)] == key)


def _matches(template: Template, named: bool, anchors: list[int]) -> Column:
    text, words, key = F.col("_words"), template.words.split(), template.key.split()
    key_at = _key_at(template)

    def beginnings(k: int) -> Column:
        return F.transform(F.filter("_places", lambda i: F.get(text, i) == words[k]), lambda i: i - k)

    agreed = beginnings(anchors[0])
    for k in anchors[1:]:
        agreed = F.array_intersect(agreed, beginnings(k))

    def verified(start: Column) -> Column:
        whole = F.slice(text, F.greatest(start + key_at + 1, F.lit(1)), len(key)) == F.array(*map(F.lit, key))
        return (start + key_at >= 0) & whole

    def share(start: Column) -> Column:
        stands = [F.when((start + k >= 0) & (F.get(text, start + k) == w), 1).otherwise(0) for k, w in enumerate(words)]
        return sum(stands[1:], stands[0]) / F.lit(float(len(words)))

    return F.transform(
        F.filter(agreed, verified),
        lambda start: F.struct(
            F.lit(template.label).alias("label"),
            F.lit(named).alias("named"),
            F.greatest(start - leading_parts(text), F.lit(0)).cast("long").alias("first"),
            share(start).alias("share"),
        ),
    )

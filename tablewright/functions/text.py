"""Text cleaning as a chain of native regular-expression replacements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning patterns, in the order applied, with their replacements:
# links, anything but ASCII letters and digits, words of digits or of one or two
# characters, runs of spaces (the only white space left by then). Every character of a text
# is tested for being alphanumeric: \P{Alnum} is one test (ASCII only), while
# [^a-zA-Z0-9] is a chain of them and takes about five times as long.
LINK = r"https?://\S*"
NOT_ALNUM = r"\P{Alnum}"
DROPPED_WORD = r"\b(?:[0-9]+|\p{Alnum}{1,2})\b"
SPACES = " {2,}"


def clean_text(text: Column, strip_links: bool = True, lower: bool = False) -> Column:
    """Remove links, punctuation, numbers and one- or two-character words.

    With ``strip_links=False`` punctuation goes first, so a link survives as
    its words (``https example com``). Whitespace runs become one space; the
    result is not trimmed. Case is kept unless ``lower`` is set.
    """
    out = text
    if strip_links:
        out = F.regexp_replace(out, LINK, "")
    out = F.regexp_replace(out, NOT_ALNUM, " ")
    # Once only letters, digits and spaces remain, removing a whole word never
    # changes another word's boundaries, so the all-digit and short-word
    # removals commute and run as one pass.
    out = F.regexp_replace(out, DROPPED_WORD, "")
    out = F.regexp_replace(out, SPACES, " ")
    return F.lower(out) if lower else out


def content_words(df, column: str, output: str = "words", language: str = "english"):
    """Lower-cased words of a cleaned text column with stop words removed
    (Spark ML's ``StopWordsRemover`` and its built-in list for ``language``)."""
    from pyspark.ml.feature import StopWordsRemover

    tokens = df.withColumn("_tokens", F.split(F.trim(F.lower(F.col(column))), " +"))
    tokens = tokens.withColumn("_tokens", F.filter("_tokens", lambda w: w != ""))
    remover = StopWordsRemover(
        inputCol="_tokens", outputCol=output, stopWords=StopWordsRemover.loadDefaultStopWords(language)
    )
    return remover.transform(tokens).drop("_tokens")

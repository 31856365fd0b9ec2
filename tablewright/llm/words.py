"""Plain words of a text as native column expressions.

Plain words are runs of a-z, 0-9 and non-ASCII characters after lower-casing A-Z.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

GAP_RUN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased; every other character stays."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_parts(text: Column) -> Column:
    """The plain words in order, with an empty part before and after them where
    the text begins or ends with another character. One pass over the text; a
    text without words (or null) gives nothing but empty parts."""
    return F.split(ascii_lower(F.coalesce(text, F.lit(""))), GAP_RUN)


def leading_parts(parts: Column) -> Column:
    """0 or 1: how many empty parts precede the first word."""
    return (F.get(parts, F.lit(0)) == "").cast("int")


def word_count(parts: Column) -> Column:
    """Number of words among the parts."""
    trailing = ((F.size(parts) > 1) & (F.get(parts, F.size(parts) - 1) == "")).cast("int")
    return (F.size(parts) - leading_parts(parts) - trailing).cast("long")

"""Column derivations built from native Spark expressions.

These replace per-row helper functions with expressions that stay inside
whole-stage code generation: date parsing, composite keys, title extraction
and recoding, household arithmetic, cabin deck codes and a stable hash split.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title groups used by the survival features: 1 married women and nobility,
# 2 boys, 3 unmarried women and female doctors, 4 men; anything else is 5.
TITLE_GROUPS = {
    "Mrs": 1, "Lady": 1, "Mme": 1, "the Countess": 1,
    "Master": 2,
    "Miss": 3, "Drfemale": 3, "Mlle": 3, "Ms": 3,
    "Mr": 4, "Don": 4, "Jonkheer": 4, "Sir": 4, "Major": 4, "Rev": 4, "Drmale": 4, "Col": 4, "Capt": 4,
}
OTHER_TITLE_GROUP = 5

# Cabin deck letters and the deck numbers that replace them; other letters give 0.
DECK_CODES = {"A": "1", "B": "2", "C": "3", "D": "4", "E": "5", "F": "6", "G": "7", "U": "7"}
OTHER_DECK_CODE = "0"

# Strict month/day/year text: one or two digits, one or two digits, four digits.
MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# White space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line ends)."""
    return F.btrim(c, F.lit(WHITESPACE))


def date_from_mdy(text: Column) -> Column:
    """Parse exact M/d/yyyy text into a date; anything else (or an invalid day) is null."""
    ok = text.rlike(MDY_PATTERN)
    iso = F.concat_ws(
        "-",
        F.regexp_extract(text, MDY_PATTERN, 3),
        F.lpad(F.regexp_extract(text, MDY_PATTERN, 1), 2, "0"),
        F.lpad(F.regexp_extract(text, MDY_PATTERN, 2), 2, "0"),
    )
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def date_from_text(text: Column) -> Column:
    """Parse M/d/yyyy or yyyy-MM-dd text, perhaps between white space; anything else (or an invalid day) is null."""
    bare = strip_ws(text)
    iso = F.when(bare.rlike(ISO_PATTERN), F.try_to_date(bare, "yyyy-MM-dd"))
    return F.coalesce(date_from_mdy(bare), iso)


def date_from_number(yyyymmdd: Column) -> Column:
    """The date of a number like 20240131; null for impossible dates."""
    digits = F.lpad(yyyymmdd.cast("string"), 8, "0")
    return F.when(yyyymmdd.between(101, 99991231), F.try_to_date(digits, "yyyyMMdd"))


def seconds_from_number(hhmmss: Column) -> Column:
    """Seconds since midnight of a number like 905 (00:09:05); null for impossible times."""
    hours, minutes, seconds = F.floor(hhmmss / 10000), F.floor(hhmmss / 100) % 100, hhmmss % 100
    possible = hhmmss.between(0, 235959) & (minutes < 60) & (seconds < 60)
    return F.when(possible, hours * 3600 + minutes * 60 + seconds)


def month_from_mdy(text: Column) -> Column:
    """Month number 1-12 of exact M/d/yyyy text, else null."""
    return F.month(date_from_mdy(text))


def composite_key(parts: list[Column], sep: str = ":") -> Column:
    """Delimited key; a null part makes the key null (unlike ``concat_ws``)."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(p)
    return F.concat(*pieces)


def split_key(key: Column, sep: str = ":") -> Column:
    """Split a composite key back into its parts (the separator is taken literally)."""
    return F.split(key, re.escape(sep))


def extract_title(name: Column, sex: Column) -> Column:
    """Second comma-separated part of the name, up to its first dot, stripped.

    A bare ``Dr`` gets the stripped sex appended (``Drmale``, ``Drfemale``).
    """
    second = F.get(F.split(name, ","), 1)
    title = strip_ws(F.substring_index(second, ".", 1))
    return F.when(title == "Dr", F.concat(title, strip_ws(sex))).otherwise(title)


def map_values(c: Column, mapping: Mapping[str, object], default: object) -> Column:
    """Dictionary recode through a literal map; unknown keys and null get ``default``."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.when(c.isNull(), F.lit(default)).otherwise(F.coalesce(F.try_element_at(lookup, c), F.lit(default)))


def title_group(title: Column) -> Column:
    return map_values(title, TITLE_GROUPS, OTHER_TITLE_GROUP).cast("int")


def sex_code(sex: Column) -> Column:
    """1 for exactly 'male' after stripping, else 2 (null included)."""
    return F.when(strip_ws(sex) == "male", F.lit(1)).otherwise(F.lit(2))


def port_code(port: Column) -> Column:
    """1 for 'C', 2 for 'S' after stripping, else 3 (null included)."""
    p = strip_ws(port)
    return F.when(p == "C", F.lit(1)).when(p == "S", F.lit(2)).otherwise(F.lit(3))


def family_size(sibsp: Column, parch: Column) -> Column:
    """Relatives aboard, not counting the passenger."""
    return (sibsp + parch).cast("int")


def fare_per_person(fare: Column, size: Column) -> Column:
    return F.try_divide(fare.cast("double"), (size + 1).cast("double"))


def deck_code(cabin: Column) -> Column:
    """Replace the first letter of a cabin with its deck number, keeping the rest."""
    first = F.substring(cabin, 1, 1)
    code = map_values(first, DECK_CODES, OTHER_DECK_CODE)
    return F.when(cabin.isNotNull(), F.concat(code, F.substring(cabin, 2, 1 << 30)))


def split_hash(key: Column, seed: int) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') read as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def keyed_split(key: Column, seed: int = 9999, train_share: int = 7000, modulus: int = 10_000) -> Column:
    """'train' or 'test' from a hash of the key: stable across reruns and partitionings."""
    return F.when(split_hash(key, seed) % modulus < train_share, F.lit("train")).otherwise(F.lit("test"))

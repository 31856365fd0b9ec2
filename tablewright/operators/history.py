"""Totals over the earlier rows of each key, for keys of any size.

Most keys have few rows, and these are brought together by key once for all windows
(``summed`` and ``whole`` below). A busy key would end in one task that way. :func:`busy_keys`
names those; their time line is cut into slices, and each slice is a window of its own:

- Totals over a trailing period use slices as long as the period. It then covers
  the beginning of the row's own slice and the end of the slice before, so each
  slice also gets a copy of its predecessor's rows, and both parts are running totals.
- Totals over all earlier rows add what the slices before carry over, one row a slice.

Sum up the rows of equal key and time first: a slice then holds at most one row
per time unit, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUSY_ROWS = 1_000  # most rows of a key that are one window
MOST_BUSY_KEYS = 10_000


def busy_keys(df: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` with more than ``BUSY_ROWS`` rows. The busiest ``MOST_BUSY_KEYS`` are enough:
    any other key has less than a ten-thousandth of the rows, and the result can be broadcast at any size of ``df``."""
    counts = df.groupBy(key).count().where(F.col("count") > BUSY_ROWS)
    return counts.orderBy(F.desc("count"), key).limit(MOST_BUSY_KEYS).select(key)


def trailing_totals(
    df: DataFrame, key: str, at: str, period: int, totals: Mapping[str, str], whole: bool = False
) -> DataFrame:
    """Add, for each ``new: column`` of ``totals``, the sum of ``column`` over rows of the same key
    that are earlier by ``period`` at most; null if they hold no value.

    ``at`` is a whole number; rows with equal ``key`` and ``at`` don't count for each other.
    With ``whole`` each key is one window instead of slices."""
    if whole:
        trailing = Window.partitionBy(key).orderBy(at).rangeBetween(-period, -1)
        return df.select("*", *[F.sum(column).over(trailing).alias(new) for new, column in totals.items()])
    copies = df.select("*", F.pmod(at, F.lit(period)).alias("_since"), F.explode(F.array(F.lit(True), F.lit(False))).alias("_own"))
    placed = copies.withColumn("_slice", F.floor(F.col(at) / period) + F.when(F.col("_own"), 0).otherwise(1))
    inside = Window.partitionBy(key, "_slice")
    earlier = inside.orderBy("_since").rangeBetween(Window.unboundedPreceding, -1)
    later = inside.orderBy(F.desc("_since")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    for new, column in totals.items():
        here = F.sum(F.when(F.col("_own"), F.col(column))).over(earlier)
        before = F.sum(F.when(~F.col("_own"), F.col(column))).over(later)
        placed = placed.withColumn(new, F.coalesce(here + before, here, before))
    return placed.where("_own").drop("_since", "_own", "_slice")


def earlier_totals(
    df: DataFrame, key: str, at: str, period: int, totals: Mapping[str, str], latest: str, summed: DataFrame | None = None
) -> DataFrame:
    """Add the sums of :func:`trailing_totals` over all earlier rows of the same key, and as
    ``latest`` the ``at`` of the last one. ``period`` is the length of a slice.

    With ``summed``, the rows of ``df`` summed up by key and time, ``df`` itself may have several rows
    of equal key and time. All rows of a key then come together, and stay so for later windows by key."""
    columns = {**totals, latest: at}

    def total(name: str, column: str):
        return (F.max if name == latest else F.sum)(column)

    place = F.floor(F.col(at) / period)
    slices = (df if summed is None else summed).withColumn("_slice", place).groupBy(key, "_slice")
    slices = slices.agg(*[total(c, column).alias(f"_{c}") for c, column in columns.items()])
    before = Window.partitionBy(key).orderBy("_slice").rangeBetween(Window.unboundedPreceding, -1)
    carry = {f"_{c}": total(c, f"_{c}").over(before) for c in columns}
    if summed is None:
        carried = df.withColumn("_slice", place).join(slices.withColumns(carry), [key, "_slice"])
    else:  # the totals of a slice are a row of their own among the others
        carried = df.withColumn("_slice", place).unionByName(slices, allowMissingColumns=True).withColumns(carry).where(F.col(at).isNotNull())
    earlier = Window.partitionBy(key, "_slice").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    found = carried.select("*", *[total(c, column).over(earlier).alias(c) for c, column in columns.items()])
    sums = {c: F.coalesce(F.col(c) + F.col(f"_{c}"), F.col(c), F.col(f"_{c}")) for c in totals}
    return found.withColumns(sums | {latest: F.coalesce(latest, f"_{latest}")}).drop("_slice", *[f"_{c}" for c in columns])

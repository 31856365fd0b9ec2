"""Running totals in a global order without a single-task window.

A window with no partitioning sends every row to one task. Here the rows
(already one per distinct order value, e.g. one per score) are cut into
ranges at approximate quantiles of the order column; each range runs its own
window, and the totals of all earlier ranges (a table with one row per range) are added back. The result equals the
global running sum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 1_000_000  # rows one window task sorts, at most about


def running_totals(
    df: DataFrame, order: str, columns: Sequence[str], descending: bool = True, ranges: int | None = None
) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows at or before this row in the order.

    ``order`` must be unique per row (aggregate by it first) and non-null.
    Without ``ranges`` the row count decides: about ``ROWS_PER_RANGE`` rows per
    range, so each window task stays bounded however large the input.
    """
    if ranges is None:
        ranges = max(1, math.ceil(df.count() / ROWS_PER_RANGE))
    cuts = df.approxQuantile(order, [i / ranges for i in range(1, ranges)], 1.0 / (4 * ranges)) if ranges > 1 else []
    splits = [float("-inf")] + sorted({c for c in cuts if math.isfinite(c)}) + [float("inf")]
    typed = df.withColumn(order, F.col(order).cast("double"))
    if len(splits) > 2:
        bucketed = Bucketizer(splits=splits, inputCol=order, outputCol="_range", handleInvalid="keep").transform(typed)
    else:
        bucketed = typed.withColumn("_range", F.lit(0.0))
    rng = F.col("_range")
    if descending:
        bucketed = bucketed.withColumn("_range", F.lit(len(splits) - 2) - rng)
    direction = F.desc(order) if descending else F.asc(order)
    within = Window.partitionBy("_range").orderBy(direction).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.select("*", *[F.sum(c).over(within).alias(f"_in_{c}") for c in columns])
    totals = bucketed.groupBy("_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in columns])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in columns]
    )
    joined = local.join(offsets, "_range")
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[(F.col(f"_in_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in columns],
    )

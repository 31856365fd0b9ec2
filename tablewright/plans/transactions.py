"""Jobs over card transactions: outliers, quantiles, activity and filters.

The table is the largest input and is skewed: one customer holds about a tenth
of all rows. Every grouped job here aggregates partially before its shuffle,
and no job gathers a customer's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import derive
from tablewright.functions.derive import strip_ws
from tablewright.operators import binning, history, outliers, profiling, quantiles
from tablewright.operators.cleaning import filter_range
from tablewright.session import scratch_root
from tablewright.sources.tables import read_table

TABLE = "card_transactions"


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The raw card-transaction table."""
    return read_table(spark, folder, TABLE)


def amount_sigma_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts beyond 2 and 3 sample deviations from the mean, one row per row and k."""
    df = transactions(spark, folder).select("TID", "Amount")
    return outliers.sigma_outliers(df, "Amount", keep=["TID"], ks=(2, 3))


def amount_zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts whose z-score exceeds 3 in absolute value."""
    df = transactions(spark, folder).select("TID", "Amount")
    return outliers.zscore_outliers(df, "Amount", keep=["TID"], k=3.0)


def amount_mad_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts beyond 3 scaled MADs of the exact median."""
    df = transactions(spark, folder).select("TID", "Amount")
    return outliers.mad_outliers(df, "Amount", keep=["TID"], k=3.0)


def amount_outliers_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Upper, lower and total MAD outliers per normalised transaction type."""
    df = transactions(spark, folder).select("TID", "Amount", "Type")
    flagged = outliers.mad_outliers(df, "Amount", keep=["Type"], k=3.0)
    return flagged.groupBy(F.lower(strip_ws(F.col("Type"))).alias("type_key")).agg(
        F.count_if(F.col("side") == "upper").alias("n_upper"),
        F.count_if(F.col("side") == "lower").alias("n_lower"),
        F.count("*").alias("n_total"),
    )


def approx_mad_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """MAD outliers with approximate medians: two sketch passes at any scale."""
    df = transactions(spark, folder).select("TID", "Amount")
    return outliers.approx_mad_outliers(df, "Amount", keep=["TID"], k=3.0)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Amount percentiles with rank error below 0.001 n."""
    df = transactions(spark, folder).select("Amount")
    return quantiles.approx_quantiles(df, "Amount", (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99))


def exact_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median amount, found without sorting the table in one task."""
    df = transactions(spark, folder).select("Amount")
    n, med = quantiles.exact_median_value(df, F.col("Amount"))
    return spark.range(1).select(F.lit(n).cast("long").alias("n"), F.lit(med).cast("double").alias("median"))


def approx_monthly_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and HyperLogLog++ distinct customers (1% target error) per yyyymm."""
    df = transactions(spark, folder).select("Date", "CustomerID")
    return df.groupBy((F.col("Date") / 100).cast("int").alias("month")).agg(
        F.count("*").alias("rows"), F.approx_count_distinct("CustomerID", 0.01).alias("customers")
    )


def customer_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer rows, distinct transactions, spend, frauds and date range.

    Resent copies are folded per (CustomerID, TID) first; that shuffle is keyed
    by the nearly unique TID, so the hot customer spreads over all tasks. The
    second aggregate combines map-side before shuffling by customer.
    """
    df = transactions(spark, folder).select("CustomerID", "TID", "Amount", "is_fraud", "Date")
    per_tid = df.groupBy("CustomerID", "TID").agg(
        F.count("*").alias("copies"),
        F.max("Amount").alias("amount"),
        F.max((F.col("is_fraud") == 1).cast("int")).alias("fraud"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    )
    return per_tid.groupBy("CustomerID").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_tids"),
        F.sum("amount").alias("amount_sum"),
        F.coalesce(F.sum("fraud"), F.lit(0)).cast("long").alias("fraud_tids"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def top_customers_by_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n customers with the most rows (ties to the smaller id), ranked 1..n."""
    return profiling.top_counts(transactions(spark, folder), ["CustomerID"], n).withColumnRenamed("count", "n")


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the transaction table."""
    return profiling.table_shape(transactions(spark, folder))


def large_amount_filter(spark: SparkSession, folder: str, lo: float = 10_000.0, hi: float = 1_000_000.0) -> DataFrame:
    """Transactions with lo <= Amount <= hi; the range reaches the Parquet scan."""
    return filter_range(transactions(spark, folder), "Amount", lo, hi)


DAY = 86_400  # seconds


def customer_behaviour_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with its customer's earlier behaviour: seconds since the previous transaction,
    transactions within 24 hours, amount within 7 days and the usual amount.

    Transactions of most customers are brought together by customer once, for all windows. Those of
    busy customers are described in weekly slices, from one row per customer and second, as
    transactions of one customer at the same moment share their values."""
    df = transactions(spark, folder).select("TID", "CustomerID", "Date", "Time", "Amount").dropDuplicates(["TID"])
    days = F.datediff(derive.date_from_number(F.col("Date")), F.lit("1970-01-01").cast("date"))
    moment = days.cast("long") * DAY + derive.seconds_from_number(F.col("Time"))
    moved = df.select("TID", "CustomerID", moment.alias("moment"), F.nanvl("Amount", F.lit(None)).alias("amount")).where("moment is not null")
    busy = F.broadcast(history.busy_keys(transactions(spark, folder), "CustomerID"))

    others = moved.where("CustomerID is not null").join(busy, "CustomerID", "left_anti")
    single = others.select("*", F.lit(1).alias("n"), F.col("amount").isNotNull().cast("int").alias("amounts"))
    usual = _behaviour(single, _moments(others))

    crowded = moved.join(busy, "CustomerID", "left_semi")
    shared = _behaviour(_moments(crowded))
    described = crowded.select("TID", "CustomerID", "moment").join(shared, ["CustomerID", "moment"])
    columns = ["TID", "CustomerID", "seconds_since_previous", "count_24h", "amount_7d", "usual_amount"]
    return usual.select(columns).union(described.select(columns))


def _moments(rows: DataFrame) -> DataFrame:
    """One row per customer and second."""
    return rows.groupBy("CustomerID", "moment").agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"), F.count("amount").alias("amounts")
    )


def _behaviour(rows: DataFrame, moments: DataFrame | None = None) -> DataFrame:
    """The behaviour of each customer before the ``moment`` of each row. Rows are one per customer and
    second, or single transactions with their ``moments`` beside them, for customers that aren't busy."""
    past = {"past_amount": "amount", "past_amounts": "amounts"}
    whole = moments is not None
    found = history.earlier_totals(rows, "CustomerID", "moment", 7 * DAY, past, "previous", moments)
    found = history.trailing_totals(found, "CustomerID", "moment", DAY, {"count_24h": "n"}, whole)
    found = history.trailing_totals(found, "CustomerID", "moment", 7 * DAY, {"amount_7d": "amount"}, whole)
    return found.withColumns({
        "seconds_since_previous": F.col("moment") - F.col("previous"),
        "count_24h": F.coalesce("count_24h", F.lit(0)),
        "amount_7d": F.coalesce("amount_7d", F.lit(0.0)),
        "usual_amount": F.try_divide("past_amount", "past_amounts"),
    })


# DuckDB statements of the exact jobs above, over the raw tables as views.
AMOUNT_SIGMA_OUTLIERS_SQL = """
WITH st AS (SELECT avg(Amount) AS m, stddev_samp(Amount) AS s FROM card_transactions),
     ks AS (SELECT unnest([2, 3]) AS k)
SELECT TID, Amount, k::INT AS k, CASE WHEN Amount > m + k * s THEN 'upper' ELSE 'lower' END AS side
FROM card_transactions, st, ks
WHERE Amount > m + k * s OR Amount < m - k * s
"""

AMOUNT_ZSCORE_OUTLIERS_SQL = """
WITH st AS (SELECT avg(Amount) AS m, stddev_samp(Amount) AS s FROM card_transactions),
     z AS (SELECT TID, Amount, (Amount - m) / NULLIF(s, 0) AS z FROM card_transactions, st)
SELECT TID, Amount, z, CASE WHEN z > 3 THEN 'upper' ELSE 'lower' END AS side FROM z WHERE abs(z) > 3
"""

AMOUNT_MAD_OUTLIERS_SQL = """
WITH st AS (SELECT median(Amount) AS med FROM card_transactions),
     md AS (SELECT 1.4826 * median(abs(Amount - med)) AS mad FROM card_transactions, st)
SELECT TID, Amount,
       CASE WHEN Amount > med + 3 * mad THEN 'upper' ELSE 'lower' END AS side, med, mad
FROM card_transactions, st, md
WHERE Amount > med + 3 * mad OR Amount < med - 3 * mad
"""

AMOUNT_OUTLIERS_BY_TYPE_SQL = """
WITH st AS (SELECT median(Amount) AS med FROM card_transactions),
     md AS (SELECT 1.4826 * median(abs(Amount - med)) AS mad FROM card_transactions, st),
     f AS (SELECT lower(regexp_replace(Type, '^\\s+|\\s+$', '', 'g')) AS type_key,
                  CASE WHEN Amount > med + 3 * mad THEN 'upper' ELSE 'lower' END AS side
           FROM card_transactions, st, md
           WHERE Amount > med + 3 * mad OR Amount < med - 3 * mad)
SELECT type_key, count_if(side = 'upper') AS n_upper, count_if(side = 'lower') AS n_lower, count(*) AS n_total
FROM f GROUP BY type_key
"""

EXACT_MEDIAN_SQL = "SELECT count(Amount) AS n, median(Amount) AS median FROM card_transactions"

CUSTOMER_ACTIVITY_SUMMARY_SQL = """
WITH per_tid AS (
  SELECT CustomerID, TID, count(*) AS copies, max(Amount) AS amount,
         max(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) AS fraud, min(Date) AS fd, max(Date) AS ld
  FROM card_transactions GROUP BY CustomerID, TID)
SELECT CustomerID, sum(copies)::BIGINT AS n_rows, count(*) AS n_tids, sum(amount) AS amount_sum,
       sum(fraud)::BIGINT AS fraud_tids, min(fd)::INT AS first_date, max(ld)::INT AS last_date
FROM per_tid GROUP BY CustomerID
"""

TOP_CUSTOMERS_BY_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY n DESC, CustomerID))::INT AS rank, CustomerID, n
FROM (SELECT CustomerID, count(*) AS n FROM card_transactions GROUP BY CustomerID)
QUALIFY rank <= 10
"""

TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 11 AS n_columns FROM card_transactions"

LARGE_AMOUNT_FILTER_SQL = "SELECT * FROM card_transactions WHERE Amount BETWEEN 10000 AND 1000000"


def fraud_rate_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled transactions (one per TID), frauds and fraud share per normalised type."""
    df = transactions(spark, folder).select("TID", "Type", "is_fraud").where(F.col("is_fraud").isNotNull())
    labelled = df.dropDuplicates(["TID"])
    return labelled.groupBy(F.lower(strip_ws(F.col("Type"))).alias("type_key")).agg(
        F.count("*").alias("labelled"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
        (F.count_if(F.col("is_fraud") == 1) / F.count("*")).alias("fraud_share"),
    )


FRAUD_RATE_BY_TYPE_SQL = """
WITH t AS (SELECT DISTINCT ON (TID) TID, Type, is_fraud FROM card_transactions WHERE is_fraud IS NOT NULL)
SELECT lower(regexp_replace(Type, '^\\s+|\\s+$', '', 'g')) AS type_key, count(*) AS labelled,
       count_if(is_fraud = 1) AS frauds, count_if(is_fraud = 1) / count(*) AS fraud_share
FROM t GROUP BY type_key
"""

CUSTOMER_BEHAVIOUR_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT ON (TID) TID, CustomerID, CASE WHEN NOT isnan(Amount) THEN Amount END AS amount,
                  epoch(try_strptime(lpad(Date::VARCHAR, 8, '0') || lpad(Time::VARCHAR, 6, '0'), '%Y%m%d%H%M%S'))::BIGINT AS moment
           FROM card_transactions)
SELECT TID, CustomerID, moment - max(moment) OVER past AS seconds_since_previous,
       count(*) OVER (PARTITION BY CustomerID ORDER BY moment RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING) AS count_24h,
       coalesce(sum(amount) OVER (PARTITION BY CustomerID ORDER BY moment RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING), 0)
         AS amount_7d,
       avg(amount) OVER past AS usual_amount
FROM t WHERE moment IS NOT NULL
WINDOW past AS (PARTITION BY CustomerID ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def fraud_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the amounts and distances that the fraud model scores have moved, each month, from those of the first year.

    Transactions are made single once and stored in the shared folder, as the exact bins need several passes."""
    inputs = ["Amount", "Distance_from_primary_loc"]
    single = transactions(spark, folder).select("TID", "Date", *inputs).dropDuplicates(["TID"])
    scratch_root(spark)
    by_month = single.select((F.col("Date") / 100).cast("int").alias("month"), *inputs).checkpoint()
    first = by_month.agg((F.min("month") / 100).cast("int")).first()[0]
    in_first = (F.col("month") / 100).cast("int") == F.lit(first or 0)
    return binning.drift(by_month, "month", in_first, inputs).withColumnRenamed("rows", "transactions")


_DRIFT_INPUT = """
SELECT month, '{c}' AS input, x AS v, (SELECT count(*) FROM e{i} WHERE x > edge) AS bin FROM (SELECT month, {c}::DOUBLE AS x FROM t)
"""
_DRIFT_EDGES = """
e{i} AS (SELECT k, min(v) AS edge FROM range(1, 10) r(k), (SELECT {c}::DOUBLE AS v, cume_dist() OVER (ORDER BY {c}) AS below
         FROM t WHERE {c} IS NOT NULL AND month // 100 = (SELECT min(month) // 100 FROM t)) WHERE below >= k / 10.0 GROUP BY k)"""
_DRIFT_COLUMNS = list(enumerate(["Amount", "Distance_from_primary_loc"]))
FRAUD_INPUT_DRIFT_SQL = (
    "WITH t AS (SELECT TID, any_value(Date) // 100 AS month, max(CASE WHEN NOT isnan(Amount) THEN Amount END) AS Amount, "
    "max(Distance_from_primary_loc) AS Distance_from_primary_loc FROM card_transactions GROUP BY TID),"
    + ",".join(_DRIFT_EDGES.format(i=i, c=c) for i, c in _DRIFT_COLUMNS)
    + ", x AS ("
    + " UNION ALL ".join(_DRIFT_INPUT.format(i=i, c=c) for i, c in _DRIFT_COLUMNS)
    + """), p AS (SELECT CASE WHEN month // 100 > (SELECT min(month) // 100 FROM t) THEN month END AS month, input, v, bin FROM x),
n AS (SELECT month, input, count(*) AS transactions, count(*) - count(v) AS missing FROM p GROUP BY ALL),
s AS (SELECT n.month, n.input, k, greatest(count(v) FILTER (bin = k) / nullif(count(v), 0), 0.0001) AS share, count(v) AS vs
      FROM n, range(0, 10) r(k), p WHERE p.input = n.input AND p.month IS NOT DISTINCT FROM n.month GROUP BY ALL)
SELECT n.month, n.input, n.transactions, n.missing, sum(CASE WHEN s.vs > 0 AND b.vs > 0 THEN (s.share - b.share) * ln(s.share / b.share) END) AS drift
FROM n JOIN s ON s.month = n.month AND s.input = n.input JOIN s b ON b.month IS NULL AND b.input = s.input AND b.k = s.k
GROUP BY ALL
"""
)

"""Daily card totals kept up to date while transaction files arrive.

The stream remembers every transaction id and the totals so far in its
checkpoint folder, so resent copies count once, in whichever batch or run they
come, and late transactions still count on their own day. After each batch the
groups that changed are appended to the output with the batch number; a reader
takes the newest row of each group, at any time. A batch that is repeated
after a failure appends the same totals once more, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewright.functions.derive import strip_ws
from tablewright.session import fresh_folder
from tablewright.streaming.scoring import path_pattern, run_to_completion

GROUP = ["Date", "type_key"]
TOTALS = "Date int, type_key string, transactions long, amount double, frauds long"


def daily_totals(rows: DataFrame) -> DataFrame:
    """Transactions, amount and frauds per day and type; each TID counts once. Works on tables and streams."""
    amount = F.nanvl("Amount", F.lit(None).cast("double"))
    slim = rows.select("TID", "Date", F.lower(strip_ws(F.col("Type"))).alias("type_key"), amount.alias("amount"), "is_fraud")
    return slim.dropDuplicates(["TID"]).groupBy(*GROUP).agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("amount"), F.count_if(F.col("is_fraud") == 1).alias("frauds")
    )


def start_daily_totals(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "10 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream from Parquet files arriving in ``source`` (a pattern may name it) to ``output``.

    By default it works off the files at hand and ends; otherwise it looks for new
    ones every ``interval``. Start it with the same ``output`` and ``checkpoint`` to go on
    after a stop. The remembered ids grow with the stream: run large streams with the
    RocksDB state store."""

    def append(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(output)

    append(spark.createDataFrame([], TOTALS), -1)  # readers find a table, if an empty one, from the start
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = daily_totals(reader.parquet(source)).writeStream.outputMode("update").foreachBatch(append)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_daily_totals(spark: SparkSession, output: str) -> DataFrame:
    """The totals so far, also while the stream runs."""
    rows = spark.read.schema(f"{TOTALS}, batch long").parquet(output)
    newest = F.max_by(F.struct("transactions", "amount", "frauds"), "batch").alias("newest")
    return rows.groupBy(*GROUP).agg(newest).select(*GROUP, "newest.*")


def card_stream_daily_totals(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream the transaction files of ``folder`` into daily totals per transaction type and return these.
    With the ``output`` and ``checkpoint`` of an earlier run, only files that came since are read."""
    table = f"{folder.rstrip('/')}/card_transactions.parquet"
    schema = spark.read.parquet(table).schema
    work = fresh_folder(spark, "daily-totals")
    output = output or f"{work}/out"
    query = start_daily_totals(
        spark, path_pattern(table), schema, output, checkpoint or f"{work}/checkpoint", max_files_per_trigger=max_files_per_trigger
    )
    run_to_completion(query)
    return read_daily_totals(spark, output)


# The same totals in one DuckDB statement over the raw table as a view.
CARD_STREAM_DAILY_TOTALS_SQL = r"""
WITH t AS (SELECT DISTINCT ON (TID) Date, lower(trim(Type, E' \t\n\v\f\r')) AS type_key, Amount, is_fraud FROM card_transactions)
SELECT Date, type_key, count(*) AS transactions, sum(CASE WHEN NOT isnan(Amount) THEN Amount END) AS amount,
       count(*) FILTER (is_fraud = 1) AS frauds
FROM t GROUP BY Date, type_key
"""

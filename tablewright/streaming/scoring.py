"""Score a stream of transaction files with a saved model.

The model is loaded once and applied to each micro-batch as an ordinary
transformation. Only flagged rows enter the de-duplication state (keyed by
TID), so resent copies emit nothing twice, also across restarts: progress and
that state live in the checkpoint folder. For very large state, run the
session with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewright.plans.fraud import flag_frauds, fraud_model_path
from tablewright.session import fresh_folder


def start_fraud_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    model_path: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "10 seconds",
    max_files_per_trigger: int | None = None,
    resend_horizon: str | None = None,
) -> StreamingQuery:
    """Start the scoring stream: Parquet files arriving in the ``source`` folder
    (a pattern may name it) in, flagged rows appended
    to Parquet under ``output``. ``max_files_per_trigger`` bounds each
    micro-batch, so a large backlog is worked off in several commits.

    By default every flagged TID stays in the de-duplication state, which is
    exact but grows with the stream. ``resend_horizon`` (e.g. ``"45 days"``)
    bounds it: state is kept per TID until the transaction time (Date and Time)
    falls that far behind the newest seen, so copies resent within the horizon
    are still dropped."""
    model = PipelineModel.load(model_path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    if resend_horizon:
        event_time = F.to_timestamp(
            F.concat(F.col("Date").cast("string"), F.lpad(F.col("Time").cast("string"), 6, "0")), "yyyyMMddHHmmss"
        )
        rows = rows.withColumn("_event_time", event_time).withWatermark("_event_time", resend_horizon)
        flagged = flag_frauds(model, rows, keep=["_event_time"]).dropDuplicatesWithinWatermark(["TID"]).drop("_event_time")
    else:
        flagged = flag_frauds(model, rows).dropDuplicates(["TID"])
    writer = flagged.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(output)


def path_pattern(path: str) -> str:
    """A pattern that only ``path`` fits: streams read patterns from single files and folders of parts alike."""
    return f"{path[:-1]}[{path[-1]}]"


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_output(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("TID", "CustomerID", "Amount", "Distance_from_primary_loc", F.col("probability"))


def fraud_stream_scoring(
    spark: SparkSession,
    folder: str,
    model_path: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream the transaction files of ``folder`` through a saved fraud model
    and return the flagged rows in ``output``. With the ``output`` and
    ``checkpoint`` of an earlier run, only files that came since are scored."""
    table = f"{folder.rstrip('/')}/card_transactions.parquet"
    schema = spark.read.parquet(table).schema
    work = fresh_folder(spark, "fraud-stream")
    output = output or f"{work}/out"
    query = start_fraud_stream(
        spark,
        path_pattern(table),
        schema,
        model_path or fraud_model_path(spark),
        output,
        checkpoint or f"{work}/checkpoint",
        max_files_per_trigger=max_files_per_trigger,
    )
    run_to_completion(query)
    return read_output(spark, output)

"""The stream of daily totals: any division into files, restarts, resent copies and readers between batches."""

import pytest
from pyspark.sql import functions as F

from tablewright.streaming import totals
from tablewright.streaming.scoring import run_to_completion
from tests.oracle import canonical, duck


def rounded(df):
    return canonical(df.withColumn("amount", F.round("amount", 4)).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_equals_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    found = totals.card_stream_daily_totals(spark, folder)
    sql = f"SELECT * REPLACE (round(amount, 4) AS amount) FROM ({totals.CARD_STREAM_DAILY_TOTALS_SQL})"
    assert found.columns == ["Date", "type_key", "transactions", "amount", "frauds"]
    assert rounded(found) == canonical(duck(folder).execute(sql).fetchall())


def test_files_restarts_and_copies(spark, data_dir, tmp_path):
    """Files arrive in three deliveries; the second repeats rows of the first, and the stream stops in between."""
    table = spark.read.parquet(f"{data_dir}/sf0.001/card_transactions.parquet")
    source, output, checkpoint = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    seen = None
    for number, files in enumerate((3, 1, 4)):
        delivery = table.where((F.crc32(F.col("TID").cast("string")) % 3 == number) | ((F.lit(number) == 1) & (F.col("TID") % 4 == 0)))
        delivery.repartition(files).write.mode("append").parquet(source)
        seen = delivery if seen is None else seen.union(delivery)
        query = totals.start_daily_totals(spark, source, table.schema, output, checkpoint, max_files_per_trigger=2)
        run_to_completion(query)
        assert rounded(totals.read_daily_totals(spark, output)) == rounded(totals.daily_totals(seen))
    assert rounded(totals.read_daily_totals(spark, output)) == rounded(totals.daily_totals(table))


def test_repeated_batch_and_first_read(spark, data_dir, tmp_path):
    table = spark.read.parquet(f"{data_dir}/sf0.001/card_transactions.parquet")
    source, output = f"{tmp_path}/in", f"{tmp_path}/out"
    table.limit(0).write.parquet(source)
    run_to_completion(totals.start_daily_totals(spark, source, table.schema, output, f"{tmp_path}/checkpoint"))
    assert totals.read_daily_totals(spark, output).count() == 0
    table.write.mode("append").parquet(source)
    run_to_completion(totals.start_daily_totals(spark, source, table.schema, output, f"{tmp_path}/checkpoint"))
    before = rounded(totals.read_daily_totals(spark, output))
    spark.read.parquet(output).write.parquet(f"{tmp_path}/again")
    spark.read.parquet(f"{tmp_path}/again").write.mode("append").parquet(output)  # a batch that was written twice
    assert rounded(totals.read_daily_totals(spark, output)) == before

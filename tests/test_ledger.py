"""The transaction ledger: tidy rows, quarantine with reasons, and loads that can be repeated."""

import datetime
import os

import pytest

from tablewright.plans import ledger
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ledger_equals_sql(spark, data_dir, scale, tmp_path):
    folder = f"{data_dir}/{scale}"
    found = ledger.transaction_ledger_load(spark, folder, f"{tmp_path}/ledger", f"{tmp_path}/quarantine")
    assert dict(found.dtypes)["happened_at"] == "timestamp_ntz"
    assert_same(found, duck(folder), ledger.TRANSACTION_LEDGER_LOAD_SQL)
    set_aside = spark.read.parquet(f"{tmp_path}/quarantine")
    transactions = spark.read.parquet(f"{folder}/card_transactions.parquet").select("TID").distinct().count()
    assert set_aside.where("reason is null").count() == 0
    assert found.count() + set_aside.count() == transactions
    again = ledger.transaction_ledger_load(spark, folder, f"{tmp_path}/ledger", f"{tmp_path}/quarantine")
    assert (again.count(), spark.read.parquet(f"{tmp_path}/quarantine").count()) == (found.count(), set_aside.count())


SCHEMA = (
    "CustomerID long, TID long, CustomerName string, Type string, Location int, Date int, Time int, Amount double, "
    "Distance_from_primary_loc int, is_fraud int, ContactNo long"
)


def test_reasons_and_later_loads(spark, tmp_path):
    def row(tid, date, time, amount, name="A", kind="debit"):
        return (1, tid, name, kind, 2, date, time, amount, 3, None, 4)

    places = f"{tmp_path}/ledger", f"{tmp_path}/quarantine"
    first = [
        row(1, 20240229, 905, 1.5, "\tÉva \n  Q. ", " DEBIT\t"), row(2, 20230229, 905, 1.0), row(3, 20240101, 240000, float("nan")),
        row(4, 20240131, 235959, None), row(5, 20231231, 6000, 0.0), row(6, 20231231, 0, 0.0, None, None),
    ]
    ledger.load_ledger(spark.createDataFrame(first, SCHEMA), *places)
    rows = {r.TID: r for r in spark.read.parquet(places[0]).collect()}
    assert rows.keys() == {1, 6}
    assert (rows[1].CustomerName, rows[1].Type, rows[1].month) == ("Éva Q.", "debit", 202402)
    assert rows[1].happened_at == datetime.datetime(2024, 2, 29, 0, 9, 5)
    assert (rows[6].CustomerName, rows[6].Type, rows[6].month) == (None, None, 202312)
    reasons = {r.TID: r.reason for r in spark.read.parquet(places[1]).collect()}
    assert reasons == {2: "impossible date", 3: "impossible time, no amount", 4: "no amount", 5: "impossible time"}
    late = [*first, first[0], row(7, 20231231, 1, 2.0), row(8, 20240301, 1, None)]
    ledger.load_ledger(spark.createDataFrame(late, SCHEMA), *places)
    assert sorted((r.TID, r.month) for r in spark.read.parquet(places[0]).collect()) == [(1, 202402), (6, 202312), (7, 202312)]
    assert spark.read.parquet(places[1]).count() == 5
    assert {name for name in os.listdir(places[0]) if name.startswith("month")} == {"month=202402", "month=202312"}

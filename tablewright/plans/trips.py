"""Dispatch-base trip reports: keys, month numbers, daily maxima, monthly totals,
each base's peak month and gap-free daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import derive
from tablewright.operators import forecasting, periods
from tablewright.sources.tables import read_table

TABLE = "trip_counts"
BASE = "dispatching_base_number"


def trips(spark: SparkSession, folder: str) -> DataFrame:
    """The raw trip-report table."""
    return read_table(spark, folder, TABLE)


def trip_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """base:date key and its split back into parts."""
    key = derive.composite_key([F.col(BASE), F.col("date")])
    return trips(spark, folder).select(BASE, "date", key.alias("base_date")).withColumn(
        "parts", derive.split_key(F.col("base_date"))
    )


def trip_month_number(spark: SparkSession, folder: str) -> DataFrame:
    """Month of exact M/d/yyyy dates; other text gives null."""
    return trips(spark, folder).select(BASE, "date", derive.month_from_mdy(F.col("date")).alias("month"))


def daily_max_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Largest trip count per base and date text."""
    return periods.daily_max(trips(spark, folder), BASE, "date", "trips", "max_trips")


def monthly_trip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per base and month number, years merged."""
    df = trips(spark, folder)
    return periods.monthly_totals(df, BASE, derive.month_from_mdy(F.col("date")), "trips", "total_trips")


def peak_month_study(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Daily maxima, monthly totals and the peak month(s) of each base."""
    totals = monthly_trip_totals(spark, folder)
    return {
        "daily_max": daily_max_trips(spark, folder),
        "monthly_totals": totals,
        "peak": periods.peak_rows(totals, BASE, "total_trips"),
    }


def trip_peak_month_per_base(spark: SparkSession, folder: str) -> DataFrame:
    """Each base's month number(s) with the largest total trips, ties kept."""
    return peak_month_study(spark, folder)["peak"]


def trip_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """One complete daily series per base, from its first to its last report: the day's trips (the largest
    report; null without one), their mean over seven days and the change on seven days earlier.

    A base has one row a day at most when it is windowed, so no base is too large for a task."""
    day = derive.date_from_text(F.col("date")).alias("day")
    reports = trips(spark, folder).select(BASE, day, "trips").where("day is not null and trips is not null")
    reported = periods.daily_max(reports, BASE, "day", "trips", "trips")
    series = periods.without_gaps(reported, BASE, "day", ["trips"])
    by_day = Window.partitionBy(BASE).orderBy("day")
    return series.select(
        BASE,
        "day",
        "trips",
        F.avg("trips").over(by_day.rowsBetween(-6, 0)).alias("week_mean"),
        (F.col("trips") - F.lag("trips", 7).over(by_day)).alias("week_change"),
    )


def trip_week_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The next seven days of trips of each base, by the simple method that has worked best there."""
    return forecasting.forecast_week(trip_daily_demand(spark, folder), BASE, "day", "trips")


# DuckDB statements of the jobs above, over the raw tables as views.
_MONTH = (
    "CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN month(try_strptime(date, '%m/%d/%Y'))::INT END"
)

DAILY_MAX_TRIPS_SQL = (
    "SELECT dispatching_base_number, date, max(trips) AS max_trips FROM trip_counts GROUP BY dispatching_base_number, date"
)

TRIP_COMPOSITE_KEY_SQL = """
SELECT dispatching_base_number, date, dispatching_base_number || ':' || date AS base_date,
       string_split(dispatching_base_number || ':' || date, ':') AS parts
FROM trip_counts
"""

TRIP_MONTH_NUMBER_SQL = f"SELECT dispatching_base_number, date, {_MONTH} AS month FROM trip_counts"

MONTHLY_TRIP_TOTALS_SQL = f"""
SELECT dispatching_base_number, month, sum(trips)::BIGINT AS total_trips
FROM (SELECT dispatching_base_number, {_MONTH} AS month, trips FROM trip_counts)
WHERE month IS NOT NULL AND trips IS NOT NULL
GROUP BY dispatching_base_number, month
"""

TRIP_PEAK_MONTH_PER_BASE_SQL = f"""
WITH t AS ({MONTHLY_TRIP_TOTALS_SQL})
SELECT dispatching_base_number, month, total_trips FROM t
QUALIFY total_trips = max(total_trips) OVER (PARTITION BY dispatching_base_number)
"""

TRIP_DAILY_DEMAND_SQL = r"""
WITH t AS (SELECT dispatching_base_number AS base, trim(date, E' \t\n\v\f\r') AS date, trips FROM trip_counts),
d AS (SELECT base, trips, CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%m/%d/%Y')
                               WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END::DATE AS day FROM t),
m AS (SELECT base, day, max(trips) AS trips FROM d WHERE day IS NOT NULL AND trips IS NOT NULL GROUP BY base, day),
c AS (SELECT base, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM m GROUP BY base)
SELECT c.base AS dispatching_base_number, c.day, m.trips, avg(m.trips) OVER (w ROWS 6 PRECEDING) AS week_mean,
       m.trips - lag(m.trips, 7) OVER w AS week_change
FROM c LEFT JOIN m ON m.base = c.base AND m.day = c.day WINDOW w AS (PARTITION BY c.base ORDER BY c.day)
"""

TRIP_WEEK_FORECAST_SQL = f"""
WITH s AS (SELECT dispatching_base_number AS base, day, trips FROM ({TRIP_DAILY_DEMAND_SQL})),
a AS (SELECT * FROM s UNION ALL
      SELECT base, (last + k::INT)::DATE, NULL FROM (SELECT base, max(day) AS last FROM s GROUP BY base), range(1, 8) r(k)),
f AS (SELECT a.base, a.day, a.trips, avg(s.trips) FILTER (a.day - s.day IN (7, 14, 21, 28)) AS weekday, avg(s.trips) AS level
      FROM a LEFT JOIN s ON s.base = a.base AND a.day - s.day BETWEEN 7 AND 34 GROUP BY ALL),
e AS (SELECT base, avg(abs(weekday - trips)) AS weekday_error, avg(abs(level - trips)) AS level_error
      FROM f WHERE trips IS NOT NULL AND weekday IS NOT NULL AND level IS NOT NULL GROUP BY base),
m AS (SELECT f.*, weekday_error, level_error, coalesce(weekday_error < level_error AND weekday IS NOT NULL, false) AS better
      FROM f LEFT JOIN e ON e.base = f.base WHERE f.day > (SELECT max(day) FROM s WHERE s.base = f.base))
SELECT base AS dispatching_base_number, day, if(better, 'weekday', 'level') AS method, if(better, weekday, level) AS forecast,
       weekday_error, level_error FROM m
"""

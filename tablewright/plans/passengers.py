"""Profiling, derivation and outlier jobs over the voyage passenger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import derive
from tablewright.functions.sql import register_functions
from tablewright.operators import association, cleaning, outliers, profiling
from tablewright.sources.tables import read_table

TABLE = "passengers"
PORTS = ("S", "C", "Q")
PAIRS = (("Age", "Fare"), ("SibSp", "Parch"), ("Pclass", "Fare"), ("Age", "Survived"), ("Fare", "Survived"))
GAP_PAIRS = (("Survived", "Fare"), ("Survived", "Age"), ("Survived", "Pclass"), ("Age", "Fare"), ("Pclass", "Fare"))
FARE_RANGE = (0.0, 513.0, 5)  # histogram span and bin count for fares


def passengers(spark: SparkSession, folder: str) -> DataFrame:
    """The raw passenger table."""
    return read_table(spark, folder, TABLE)


def fare_stats_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Fare sum, count, max, min and sample deviation per class."""
    return profiling.group_stats(passengers(spark, folder), "Pclass", "Fare", "fare")


def fare_pivot_by_port(spark: SparkSession, folder: str) -> DataFrame:
    """Highest fare per class (rows) and port S, C, Q (columns)."""
    return profiling.pivot_max(passengers(spark, folder), "Pclass", "Embarked", "Fare", PORTS)


def fare_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Five equal-width fare bins over 0-513, empty bins included."""
    lo, hi, bins = FARE_RANGE
    return profiling.histogram(passengers(spark, folder), "Fare", lo, hi, bins)


def class_survival_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by class (rows) and survival 0/1 (columns)."""
    return association.crosstab(passengers(spark, folder), "Pclass", "Survived", values=["0", "1"])


def class_survival_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Independence test between class and survival."""
    return association.chi_square(passengers(spark, folder), "Pclass", "Survived")


def passenger_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of the standard passenger column pairs over complete pairs."""
    return association.correlations(passengers(spark, folder), PAIRS)


def passenger_covariances(spark: SparkSession, folder: str) -> DataFrame:
    """Sample covariance of the standard passenger column pairs over complete pairs."""
    return association.covariances(passengers(spark, folder), PAIRS)


def gap_treatment_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations that guide the choice of features, with gaps skipped, filled with 0 and filled with means."""
    return association.gap_correlations(passengers(spark, folder), GAP_PAIRS)


def with_title(df: DataFrame) -> DataFrame:
    return df.withColumn("title", derive.extract_title(F.col("Name"), F.col("Sex")))


def passenger_title(spark: SparkSession, folder: str) -> DataFrame:
    """Title from the name; doctors get their sex appended."""
    return with_title(passengers(spark, folder)).select("PassengerId", "title")


def passenger_title_group(spark: SparkSession, folder: str) -> DataFrame:
    """Title and its group 1-5."""
    return with_title(passengers(spark, folder)).select(
        "PassengerId", "title", derive.title_group(F.col("title")).alias("title_group")
    )


def passenger_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sex code (1 male, else 2) and port code (1 C, 2 S, else 3)."""
    return passengers(spark, folder).select(
        "PassengerId",
        derive.sex_code(F.col("Sex")).alias("sex_code"),
        derive.port_code(F.col("Embarked")).alias("port_code"),
    )


def household_features(spark: SparkSession, folder: str) -> DataFrame:
    """Relatives aboard and fare per person."""
    size = derive.family_size(F.col("SibSp"), F.col("Parch"))
    return passengers(spark, folder).select(
        "PassengerId", size.alias("family_size"), derive.fare_per_person(F.col("Fare"), size).alias("fare_per_person")
    )


def cabin_deck_code(spark: SparkSession, folder: str) -> DataFrame:
    """Deck number in place of the cabin's deck letter."""
    return passengers(spark, folder).select("PassengerId", "Cabin", derive.deck_code(F.col("Cabin")).alias("cabin_code"))


def embarked_whitelist(spark: SparkSession, folder: str) -> DataFrame:
    """Ports other than exactly S, C or Q become null."""
    df = passengers(spark, folder).select("PassengerId", "Embarked")
    return cleaning.keep_values(df, "Embarked", PORTS)


def passenger_mean_impute_report(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Mean-filled ages and fares, with the means and missing counts before and after."""
    df = passengers(spark, folder).select("PassengerId", "Age", "Fare")
    means = cleaning.column_means(df, ["Age", "Fare"])
    filled = cleaning.impute_mean(df, ["Age", "Fare"], means)
    spark_means = spark.createDataFrame([(c, float(m) if m is not None else None) for c, m in means.items()], "column string, mean double")
    return {
        "filled": filled,
        "means": spark_means,
        "missing": cleaning.missing_report(df, filled, ["Age", "Fare"]),
    }


def passenger_mean_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Ages and fares with nulls replaced by the column means."""
    return passenger_mean_impute_report(spark, folder)["filled"]


def passenger_mixed_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Mean-fill Age and Fare, fill a null port with 'S', in one projection."""
    df = passengers(spark, folder).select("PassengerId", "Age", "Fare", "Embarked")
    return cleaning.impute_mixed(df, ["Age", "Fare"], {"Embarked": "S"})


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of Age, Fare, SibSp, Parch."""
    return profiling.summarize(passengers(spark, folder), ["Age", "Fare", "SibSp", "Parch"])


def port_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share of all rows per port value."""
    return profiling.frequency_share(passengers(spark, folder), "Embarked")


def column_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, sample variance and sample deviation of Age and Fare."""
    return profiling.moments(passengers(spark, folder), ["Age", "Fare"])


def age_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Every age tied for the highest count."""
    return profiling.modes(passengers(spark, folder), "Age")


def _fares(spark: SparkSession, folder: str) -> DataFrame:
    return passengers(spark, folder).select("Fare").where(F.col("Fare").isNotNull())


def fare_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the non-null fares."""
    return _fares(spark, folder).agg(
        F.count("Fare").alias("count"),
        F.avg("Fare").alias("mean"),
        F.stddev_samp("Fare").alias("stddev"),
        F.min("Fare").alias("min"),
        F.max("Fare").alias("max"),
    )


def fare_upper_tail_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summary and exact quartiles of the fares above mean + 2 sample deviations."""
    fares = _fares(spark, folder)
    m, s = outliers.mean_and_sd(fares, "Fare")
    tail = fares.where(F.col("Fare") > F.lit(m + 2 * s)) if m is not None and s is not None else fares.limit(0)
    return profiling.summarize(tail, ["Fare"])


def passenger_fare_outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation and extremes of the fares in each tail of each outlier rule."""
    return outliers.outlier_report(_fares(spark, folder), "Fare")


def fare_outlier_study(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The whole fare study: summary, five-bin histogram over 0-513, outlier
    report per rule and tail, and the quartiles of the 2-sigma upper tail."""
    lo, hi, bins = FARE_RANGE
    return {
        "summary": fare_summary(spark, folder),
        "histogram": profiling.histogram(_fares(spark, folder), "Fare", lo, hi, bins),
        "report": passenger_fare_outlier_report(spark, folder),
        "upper_tail_quartiles": fare_upper_tail_quartiles(spark, folder),
    }


def passenger_keyed_split(spark: SparkSession, folder: str, seed: int = 9999) -> DataFrame:
    """Stable train/test label from a hash of PassengerId."""
    return passengers(spark, folder).select("PassengerId", derive.keyed_split(F.col("PassengerId"), seed).alias("split"))


def sql_registered_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Title groups computed from SQL text through session functions."""
    register_functions(spark)
    passengers(spark, folder).createOrReplaceTempView("passengers")
    return spark.sql("SELECT PassengerId, title_group_of(Name, Sex) AS title_group FROM passengers")


def passenger_exploration(spark: SparkSession, folder: str) -> DataFrame:
    """One- and two-variable exploration as one long table.

    Rows are (analysis, col_a, col_b, statistic, value): shape, missing counts,
    moments of the numeric columns, correlations and covariances of the
    standard pairs, survival share per class and per sex, and the class by
    survival chi-square test.
    """
    df = passengers(spark, folder)
    numeric = ["Age", "Fare", "SibSp", "Parch", "Pclass", "Survived"]

    def long(frame: DataFrame, analysis: str, a: str, b: str | None, stats: list[str]) -> DataFrame:
        return frame.select(
            F.lit(analysis).alias("analysis"),
            F.col(a).cast("string").alias("col_a"),
            (F.col(b).cast("string") if b else F.lit(None).cast("string")).alias("col_b"),
            F.inline(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stats])),
        )

    shape = profiling.table_shape(df).select(F.lit("passengers").alias("t"), "*")
    survival = (
        df.groupBy(F.col("Pclass").cast("string").alias("level"))
        .agg(F.avg("Survived").alias("survival_rate"), F.count("*").alias("rows"))
        .select(F.lit("Pclass").alias("v"), "*")
        .unionByName(
            df.groupBy(derive.strip_ws(F.col("Sex")).alias("level"))
            .agg(F.avg("Survived").alias("survival_rate"), F.count("*").alias("rows"))
            .select(F.lit("Sex").alias("v"), "*")
        )
    )
    parts = [
        long(shape, "shape", "t", None, ["n_rows", "n_columns"]),
        long(profiling.missing_counts(df), "missing", "column", None, ["missing"]),
        long(profiling.moments(df, numeric), "moments", "column", None, ["mean", "variance", "stddev"]),
        long(association.correlations(df, PAIRS), "correlation", "col_a", "col_b", ["n", "correlation"]),
        long(association.covariances(df, PAIRS), "covariance", "col_a", "col_b", ["n", "covariance"]),
        long(survival, "survival", "v", "level", ["survival_rate", "rows"]),
        long(
            association.chi_square(df, "Pclass", "Survived").select(F.lit("Pclass").alias("a"), F.lit("Survived").alias("b"), "*"),
            "chi_square", "a", "b", ["statistic", "degrees_of_freedom", "p_value"],
        ),
    ]
    return profiling.stack_reports(*parts)


# DuckDB statements of the exact jobs above, over the raw tables as views.
_STRIP = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
_TITLE = (
    "CASE WHEN {t} = 'Dr' THEN {t} || " + _STRIP.format("Sex") + " ELSE {t} END"
).format(t=_STRIP.format("split_part(string_split(Name, ',')[2], '.', 1)"))
_GROUP = "CASE title " + " ".join(f"WHEN '{t}' THEN {g}" for t, g in derive.TITLE_GROUPS.items()) + " ELSE 5 END"

FARE_STATS_BY_CLASS_SQL = """
SELECT Pclass, sum(Fare) AS fare_sum, count(Fare) AS fare_count, max(Fare) AS fare_max,
       min(Fare) AS fare_min, stddev_samp(Fare) AS fare_stddev
FROM passengers GROUP BY Pclass
"""

FARE_PIVOT_BY_PORT_SQL = """
SELECT Pclass, max(Fare) FILTER (WHERE Embarked = 'S') AS S, max(Fare) FILTER (WHERE Embarked = 'C') AS C,
       max(Fare) FILTER (WHERE Embarked = 'Q') AS Q
FROM passengers GROUP BY Pclass
"""

FARE_HISTOGRAM_SQL = """
WITH b AS (SELECT range::INT AS bin, 0.0::DOUBLE + (range - 1) * (513.0::DOUBLE / 5) AS bin_lo,
                  0.0::DOUBLE + range * (513.0::DOUBLE / 5) AS bin_hi FROM range(1, 6))
SELECT bin, bin_lo, bin_hi,
       (SELECT count(*) FROM passengers p
        WHERE p.Fare >= b.bin_lo AND (p.Fare < b.bin_hi OR (b.bin = 5 AND p.Fare <= 513.0))) AS count
FROM b
"""

CLASS_SURVIVAL_CROSSTAB_SQL = """
SELECT Pclass::VARCHAR AS Pclass_Survived, count(*) FILTER (WHERE Survived = 0) AS "0",
       count(*) FILTER (WHERE Survived = 1) AS "1"
FROM passengers GROUP BY Pclass
"""

# The p-value uses the closed form of the chi-square upper tail for even degrees of freedom.
CLASS_SURVIVAL_CHI_SQUARE_SQL = """
WITH o AS (SELECT Pclass AS a, Survived AS b, count(*) AS n FROM passengers GROUP BY ALL),
     ra AS (SELECT a, sum(n) AS r FROM o GROUP BY a),
     cb AS (SELECT b, sum(n) AS c FROM o GROUP BY b),
     tot AS (SELECT sum(n) AS t FROM o),
     cells AS (SELECT coalesce(o.n, 0) AS obs, ra.r * cb.c / tot.t AS e
               FROM ra CROSS JOIN cb CROSS JOIN tot LEFT JOIN o ON o.a = ra.a AND o.b = cb.b),
     s AS (SELECT sum((obs - e) * (obs - e) / e) AS stat,
                  ((SELECT count(*) FROM ra) - 1) * ((SELECT count(*) FROM cb) - 1) AS dof FROM cells)
SELECT stat AS statistic, dof::INT AS degrees_of_freedom,
       exp(-stat / 2) * (SELECT sum(pow(stat / 2, j) / exp(lgamma(j + 1))) FROM range(0, dof // 2) t(j)) AS p_value
FROM s
"""

_PAIRS_SQL = " UNION ALL ".join(
    "SELECT '{a}' AS col_a, '{b}' AS col_b, count_if({a} IS NOT NULL AND {b} IS NOT NULL) AS n, {{stat}} "
    "FROM passengers".format(a=a, b=b).replace("{stat}", "{stat_" + f"{a}_{b}" + "}")
    for a, b in PAIRS
)
PASSENGER_CORRELATIONS_SQL = _PAIRS_SQL.format(
    **{
        f"stat_{a}_{b}": f"regr_sxy({b}, {a}) / NULLIF(sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})), 0) AS correlation"
        for a, b in PAIRS
    }
)
PASSENGER_COVARIANCES_SQL = _PAIRS_SQL.format(
    **{f"stat_{a}_{b}": f"covar_samp({a}, {b}) AS covariance" for a, b in PAIRS}
)

PASSENGER_TITLE_SQL = f"SELECT PassengerId, {_TITLE} AS title FROM passengers"

PASSENGER_TITLE_GROUP_SQL = (
    f"SELECT PassengerId, title, ({_GROUP})::INT AS title_group FROM (SELECT PassengerId, {_TITLE} AS title FROM passengers)"
)

SQL_REGISTERED_FUNCTIONS_SQL = f"SELECT PassengerId, title_group FROM ({PASSENGER_TITLE_GROUP_SQL})"

PASSENGER_CODES_SQL = f"""
SELECT PassengerId,
       CASE WHEN {_STRIP.format('Sex')} = 'male' THEN 1 ELSE 2 END AS sex_code,
       CASE {_STRIP.format('Embarked')} WHEN 'C' THEN 1 WHEN 'S' THEN 2 ELSE 3 END AS port_code
FROM passengers
"""

HOUSEHOLD_FEATURES_SQL = """
SELECT PassengerId, (SibSp + Parch)::INT AS family_size, Fare / (SibSp + Parch + 1) AS fare_per_person FROM passengers
"""

CABIN_DECK_CODE_SQL = (
    "SELECT PassengerId, Cabin, CASE WHEN Cabin IS NOT NULL THEN (CASE substr(Cabin, 1, 1) "
    + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in derive.DECK_CODES.items())
    + " ELSE '0' END) || substr(Cabin, 2) END AS cabin_code FROM passengers"
)

EMBARKED_WHITELIST_SQL = (
    "SELECT PassengerId, CASE WHEN Embarked IN ('S', 'C', 'Q') THEN Embarked END AS Embarked FROM passengers"
)

PASSENGER_MEAN_IMPUTE_SQL = """
SELECT PassengerId, coalesce(Age, (SELECT avg(Age) FROM passengers)) AS Age,
       coalesce(Fare, (SELECT avg(Fare) FROM passengers)) AS Fare
FROM passengers
"""

PASSENGER_MIXED_IMPUTE_SQL = """
SELECT PassengerId, coalesce(Age, (SELECT avg(Age) FROM passengers)) AS Age,
       coalesce(Fare, (SELECT avg(Fare) FROM passengers)) AS Fare, coalesce(Embarked, 'S') AS Embarked
FROM passengers
"""

NUMERIC_SUMMARY_SQL = """
WITH long AS (
  UNPIVOT (SELECT Age::DOUBLE AS Age, Fare::DOUBLE AS Fare, SibSp::DOUBLE AS SibSp, Parch::DOUBLE AS Parch FROM passengers)
  ON Age, Fare, SibSp, Parch INTO NAME "column" VALUE v),
ranked AS (SELECT "column", v, row_number() OVER (PARTITION BY "column" ORDER BY v) AS rn,
                  count(*) OVER (PARTITION BY "column") AS n FROM long)
SELECT "column", count(*) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max,
       min(v) FILTER (WHERE rn = greatest(1, ceil(0.25 * n))) AS q25,
       min(v) FILTER (WHERE rn = greatest(1, ceil(0.5 * n))) AS q50,
       min(v) FILTER (WHERE rn = greatest(1, ceil(0.75 * n))) AS q75
FROM ranked GROUP BY "column"
"""

PORT_SHARE_SQL = """
SELECT Embarked, count(*) AS count, count(*) / (SELECT count(*) FROM passengers) AS share FROM passengers GROUP BY Embarked
"""

COLUMN_MOMENTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", avg({c}) AS mean, var_samp({c}) AS variance, stddev_samp({c}) AS stddev FROM passengers"
    for c in ("Age", "Fare")
)

AGE_MODES_SQL = """
WITH c AS (SELECT Age, count(*) AS count FROM passengers WHERE Age IS NOT NULL GROUP BY Age)
SELECT Age, count FROM c WHERE count = (SELECT max(count) FROM c)
"""

PASSENGER_FARE_OUTLIER_REPORT_SQL = """
WITH f AS (SELECT Fare FROM passengers WHERE Fare IS NOT NULL),
     st AS (SELECT avg(Fare) AS m, stddev_samp(Fare) AS s, median(Fare) AS med FROM f),
     md AS (SELECT 1.4826 * median(abs(Fare - med)) AS mad FROM f, st),
     b AS (SELECT 'sigma2' AS method, m - 2 * s AS lo, m + 2 * s AS hi FROM st
           UNION ALL SELECT 'sigma3', m - 3 * s, m + 3 * s FROM st
           UNION ALL SELECT 'zscore3', m - 3 * s, m + 3 * s FROM st
           UNION ALL SELECT 'mad3', med - 3 * mad, med + 3 * mad FROM st, md),
     sides AS (SELECT method, 'upper' AS side, lo, hi FROM b UNION ALL SELECT method, 'lower', lo, hi FROM b)
SELECT method, side, count(f.Fare) AS n, avg(f.Fare) AS mean_fare, stddev_samp(f.Fare) AS stddev_fare,
       min(f.Fare) AS min_fare, max(f.Fare) AS max_fare
FROM sides LEFT JOIN f ON (side = 'upper' AND f.Fare > hi) OR (side = 'lower' AND f.Fare < lo)
GROUP BY method, side
"""

PASSENGER_KEYED_SPLIT_SQL = """
SELECT PassengerId,
       CASE WHEN ('0x' || substr(md5('9999:' || PassengerId::VARCHAR), 1, 8))::UBIGINT % 10000 < 7000
            THEN 'train' ELSE 'test' END AS split
FROM passengers
"""


def passenger_impute_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per column (Age, Fare): the mean used to fill it and the missing counts before and after."""
    report = passenger_mean_impute_report(spark, folder)
    return report["means"].join(report["missing"], "column").select("column", "mean", "missing_before", "missing_after")


FARE_SUMMARY_SQL = """
SELECT count(Fare) AS count, avg(Fare) AS mean, stddev_samp(Fare) AS stddev, min(Fare) AS min, max(Fare) AS max
FROM passengers WHERE Fare IS NOT NULL
"""

FARE_UPPER_TAIL_QUARTILES_SQL = """
WITH st AS (SELECT avg(Fare) AS m, stddev_samp(Fare) AS s FROM passengers),
     t AS (SELECT Fare AS v FROM passengers, st WHERE Fare > m + 2 * s),
     r AS (SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n FROM t)
SELECT 'Fare' AS "column", count(*) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max,
       min(v) FILTER (WHERE rn = greatest(1, ceil(0.25 * n))) AS q25,
       min(v) FILTER (WHERE rn = greatest(1, ceil(0.5 * n))) AS q50,
       min(v) FILTER (WHERE rn = greatest(1, ceil(0.75 * n))) AS q75
FROM r
"""

PASSENGER_IMPUTE_REPORT_SQL = """
SELECT 'Age' AS "column", avg(Age) AS mean, count_if(Age IS NULL OR isnan(Age)) AS missing_before, 0::BIGINT AS missing_after
FROM passengers
UNION ALL
SELECT 'Fare', avg(Fare), count_if(Fare IS NULL OR isnan(Fare)), 0::BIGINT FROM passengers
"""


def survival_rate_by_class_and_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers and survival share per class and stripped sex text (repeats counted)."""
    df = passengers(spark, folder)
    return df.groupBy("Pclass", derive.strip_ws(F.col("Sex")).alias("sex")).agg(
        F.count("*").alias("passengers"), F.avg(F.col("Survived").cast("double")).alias("survival_rate")
    )


SURVIVAL_RATE_BY_CLASS_AND_SEX_SQL = f"""
SELECT Pclass, {_STRIP.format('Sex')} AS sex, count(*) AS passengers, avg(Survived::DOUBLE) AS survival_rate
FROM passengers GROUP BY ALL
"""

GAP_TREATMENT_CORRELATIONS_SQL = "WITH m AS (SELECT *, " + ", ".join(
    f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END AS {c}_" for c in ("Survived", "Fare", "Age", "Pclass")
) + " FROM passengers) " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER ({a}_ IS NULL OR {b}_ IS NULL) AS incomplete, corr({a}_, {b}_) AS skipped, "
    f"corr(coalesce({a}_, 0), coalesce({b}_, 0)) AS zero_filled, corr(coalesce({a}_, (SELECT avg({a}_) FROM m)), "
    f"coalesce({b}_, (SELECT avg({b}_) FROM m))) AS mean_filled FROM m"
    for a, b in GAP_PAIRS
)

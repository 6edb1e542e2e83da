"""Tables behind the course charts: hour histograms, box plots and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.boxstats import box_stats
from coursepulse.functions.grading import grade_band
from coursepulse.functions.sqltext import DISTINCT_PAIRS, TIMED_EVENTS, new_york
from coursepulse.functions.timeparse import COURSE_TIME_ZONE, local_hour
from coursepulse.operators.cohort import pearson
from coursepulse.operators.events import RUN, attach_single_row, distinct_pairs, timed_events
from coursepulse.operators.students import BEHAVIOUR_FEATURES_SQL, FEATURE_COLUMNS, STUDENT_FEATURE_TABLE_SQL


def timed_runs(events: DataFrame, columns: list[str], zone: str = COURSE_TIME_ZONE) -> DataFrame:
    """Distinct timed runs with their local ``hour`` in ``zone``."""
    runs = timed_events(events, columns, where=F.col("event_type") == RUN)
    return runs.withColumn("hour", local_hour("event_time", zone))


def runs_by_hour(events: DataFrame, zone: str = COURSE_TIME_ZONE) -> DataFrame:
    """Timed runs per local hour of day, across all dates; empty hours have no row."""
    return timed_runs(events, [], zone).groupBy("hour").agg(F.count(F.lit(1)).alias("runs"))


RUNS_BY_HOUR_SQL = f"""
SELECT CAST(hour({new_york('event_time')}) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS runs
FROM {TIMED_EVENTS} t WHERE event_type = 'Run.Program' AND event_time IS NOT NULL GROUP BY 1
"""


def score_box_by_hour(events: DataFrame, zone: str = COURSE_TIME_ZONE) -> DataFrame:
    """Box-plot statistics of scored runs per local hour."""
    return box_stats(timed_runs(events, ["score"], zone), ["hour"], "score")


def _box_sql(source: str, group_cols: str, value: str) -> str:
    return f"""
WITH v AS (SELECT {group_cols}, CAST({value} AS DOUBLE) AS v FROM {source} WHERE {value} IS NOT NULL),
q AS (SELECT {group_cols}, COUNT(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY ALL),
f AS (SELECT v.*, q.n, q.q1, q.median, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lo, q.q3 + 1.5 * (q.q3 - q.q1) AS hi
      FROM v JOIN q USING ({group_cols}))
SELECT {group_cols}, CAST(ANY_VALUE(n) AS BIGINT) AS n, ANY_VALUE(q1) AS q1, ANY_VALUE(median) AS median,
       ANY_VALUE(q3) AS q3, LEAST(COALESCE(MIN(v) FILTER (WHERE v >= lo), ANY_VALUE(q1)), ANY_VALUE(q1)) AS whisker_low,
       GREATEST(COALESCE(MAX(v) FILTER (WHERE v <= hi), ANY_VALUE(q3)), ANY_VALUE(q3)) AS whisker_high,
       CAST(COUNT(*) FILTER (WHERE v < lo OR v > hi) AS BIGINT) AS outliers
FROM f GROUP BY ALL
"""


SCORE_BOX_BY_HOUR_SQL = _box_sql(
    f"(SELECT CAST(hour({new_york('event_time')}) AS INTEGER) AS hour, score FROM {TIMED_EVENTS} t "
    "WHERE event_type = 'Run.Program' AND event_time IS NOT NULL)",
    "hour",
    "score",
)


def errors_box_by_band(features: DataFrame) -> DataFrame:
    """Box-plot statistics of compiler-error counts per grade band of the feature table."""
    banded = features.where(F.col("total_compile_errors").isNotNull()).withColumn("band", grade_band("grade"))
    return box_stats(banded.where(F.col("band").isNotNull()), ["band"], "total_compile_errors")


ERRORS_BOX_BY_BAND_SQL = _box_sql(
    f"""(SELECT CASE WHEN grade < 0 OR grade > 1 THEN NULL WHEN grade <= 0.3 THEN 'Low (0-0.3)'
            WHEN grade <= 0.6 THEN 'Moderate (0.3-0.6)' WHEN grade <= 0.8 THEN 'Good (0.6-0.8)'
            ELSE 'High (0.8-1.0)' END AS band, total_compile_errors
        FROM ({STUDENT_FEATURE_TABLE_SQL}) WHERE grade IS NOT NULL AND grade >= 0 AND grade <= 1)""",
    "band",
    "total_compile_errors",
)


def attempts_box_by_problem(outcomes: DataFrame) -> DataFrame:
    """Box-plot statistics of attempts per problem, plus the largest attempts."""
    pairs = distinct_pairs(outcomes)
    stats = box_stats(pairs, ["assignment_id", "problem_id"], "attempts")
    largest = pairs.groupBy("assignment_id", "problem_id").agg(F.max("attempts").alias("max_attempts"))
    return stats.join(largest, ["assignment_id", "problem_id"], "inner")


ATTEMPTS_BOX_BY_PROBLEM_SQL = f"""
SELECT b.*, m.max_attempts FROM ({_box_sql(DISTINCT_PAIRS + ' p', 'assignment_id, problem_id', 'attempts')}) b
JOIN (SELECT assignment_id, problem_id, MAX(attempts) AS max_attempts FROM {DISTINCT_PAIRS} p GROUP BY ALL) m
USING (assignment_id, problem_id)
"""


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r and pair count for every ordered pair of numeric columns.

    Each pair uses the rows where both values are present. Every row emits one
    (pair, x, y) value per unordered column pair, a fixed expansion of
    c(c+1)/2 values per row, and a single grouped aggregation with map-side
    combining reduces them to one row per pair, however many rows there are.
    """
    if columns is None:
        columns = ["grade", *FEATURE_COLUMNS]
    spark = df.sparkSession
    unordered = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    cells = F.array(
        *[
            F.struct(
                F.lit(k).alias("pair"),
                F.col(columns[i]).cast("double").alias("x"),
                F.col(columns[j]).cast("double").alias("y"),
            )
            for k, (i, j) in enumerate(unordered)
        ]
    )
    stats = df.select(F.inline(cells)).groupBy("pair").agg(
        F.regr_count("y", "x").alias("n"), pearson(F.col("y"), F.col("x")).alias("r")
    )
    # One row per ordered pair of column names: bounded by the number of columns squared.
    layout = spark.createDataFrame(
        [(k, columns[i], columns[j]) for k, (i, j) in enumerate(unordered)]
        + [(k, columns[j], columns[i]) for k, (i, j) in enumerate(unordered) if i != j],
        "pair int, feature_a string, feature_b string",
    )
    joined = layout.join(F.broadcast(stats), "pair", "left")
    return joined.select("feature_a", "feature_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "r")


def _correlation_sql(columns: list[str]) -> str:
    parts = []
    for a in columns:
        for b in columns:
            parts.append(
                f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
                f"CAST(COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS n, "
                f"CASE WHEN COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
                f"AND VAR_POP({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND VAR_POP({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
                f"THEN GREATEST(-1.0, LEAST(1.0, CORR(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)))) END AS r FROM ft"
            )
    return f"WITH ft AS ({STUDENT_FEATURE_TABLE_SQL})\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql(["grade", *FEATURE_COLUMNS])


def standardized_features(behaviour: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Z-scores with the population deviation; a constant column gives 0.

    The means and deviations are one aggregate row, attached to every student
    by a broadcast equi-join on a constant key.
    """
    columns = columns or ["error_rate", "runs_per_problem", "avg_score"]
    moments = behaviour.agg(
        *[F.avg(c).alias(f"{c}_mean") for c in columns],
        *[F.stddev_pop(c).alias(f"{c}_sd") for c in columns],
    )
    joined = attach_single_row(behaviour, moments)
    zs = []
    for c in columns:
        sd = F.col(f"{c}_sd")
        zs.append(
            F.when(sd > 0, (F.col(c) - F.col(f"{c}_mean")) / sd).when(F.col(c).isNotNull(), F.lit(0.0)).alias(f"{c}_z")
        )
    return joined.select("subject_id", *zs)


STANDARDIZED_FEATURES_SQL = f"""
WITH b AS ({BEHAVIOUR_FEATURES_SQL}),
m AS (SELECT AVG(error_rate) AS m1, STDDEV_POP(error_rate) AS s1, AVG(runs_per_problem) AS m2,
             STDDEV_POP(runs_per_problem) AS s2, AVG(avg_score) AS m3, STDDEV_POP(avg_score) AS s3 FROM b)
SELECT subject_id,
       CASE WHEN s1 > 0 THEN (error_rate - m1) / s1 ELSE 0.0 END AS error_rate_z,
       CASE WHEN s2 > 0 THEN (runs_per_problem - m2) / s2 ELSE 0.0 END AS runs_per_problem_z,
       CASE WHEN s3 > 0 THEN (avg_score - m3) / s3 ELSE 0.0 END AS avg_score_z
FROM b, m
"""

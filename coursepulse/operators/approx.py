"""Bounded-memory estimates for very large logs: distinct counts, quantiles, heavy hitters.

- Distinct students use HyperLogLog sketches (``hll_sketch_agg``), which keep
  a fixed-size register array per group and are exact (up to rare 26-bit
  coupon collisions) while a group holds few values. Sketches merge, so they
  combine map-side like any partial aggregate.
- Quantiles use ``percentile_approx`` (a mergeable Greenwald-Khanna summary per
  group) whose rank error is at most n / accuracy and which always returns one
  of the group's values.
- Frequent problems are counted exactly: one row per problem fits any task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.timeparse import COURSE_TIME_ZONE, local_date
from coursepulse.operators.charts import timed_runs
from coursepulse.operators.events import has_keys, timed_events

# log2 of the HyperLogLog register count: 2^14 registers, about 0.8 % standard error.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-null values of ``column``, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("double")


def approx_students_per_problem(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct students per problem from a fixed-size sketch per problem."""
    keyed = events.where(has_keys("subject_id", "assignment_id", "problem_id"))
    return keyed.groupBy("assignment_id", "problem_id").agg(approx_distinct("subject_id", lg_k).alias("students_estimate"))


def approx_score_quantiles_by_hour(events: DataFrame, zone: str = COURSE_TIME_ZONE, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quartiles of scored runs per local hour."""
    runs = timed_runs(events, ["score"], zone).where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    stats = runs.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return stats.select("hour", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def approx_daily_active_students(events: DataFrame, zone: str = COURSE_TIME_ZONE, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct students and exact distinct events per local calendar day."""
    timed = timed_events(events, ["subject_id"], where=F.col("subject_id").isNotNull())
    daily = timed.withColumn("day", local_date("event_time", zone))
    return daily.groupBy("day").agg(approx_distinct("subject_id", lg_k).alias("students_estimate"), F.count(F.lit(1)).alias("events"))


def approx_time_to_solve_quantiles(solve_times: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per problem: solvers, approximate median and 90th percentile of seconds to solve."""
    solved = solve_times.where(F.col("seconds_to_success").isNotNull())
    q = F.percentile_approx("seconds_to_success", [0.5, 0.9], accuracy)
    stats = solved.groupBy("assignment_id", "problem_id").agg(F.count(F.lit(1)).alias("solved"), q.alias("q"))
    return stats.select("assignment_id", "problem_id", "solved", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def frequent_problems(events: DataFrame, support: float = 0.05) -> DataFrame:
    """Problems drawing at least ``support`` of all delivered events (repeats counted).

    The counts are exact: each task combines its events into one row per problem,
    so memory grows with the number of problems only.
    """
    counts = events.where(F.col("problem_id").isNotNull()).groupBy("problem_id").agg(F.count(F.lit(1)).alias("events_estimate"))
    total = F.sum("events_estimate").over(Window.partitionBy())
    return counts.withColumn("_total", total).where(F.col("events_estimate") >= F.col("_total") * support).drop("_total")

"""Activity features as they stood after every week, kept current from deliveries of the event log.

A delivery is reduced to sums per student, week and problem, stored together with the ids
of the events in them. Sums of several deliveries add up in any order, so earlier events
are never read again; only their ids are, and of these only files whose range of ids meets
the new one. Sums and ids are one table version, so a stopped job leaves both or neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.timeparse import local_week_start
from coursepulse.operators.events import timed_events
from coursepulse.operators.models import materialise
from coursepulse.operators.students import ROLLUP_INPUT, activity_from_rollup, student_problem_rollup
from coursepulse.sources.tables import all_version_paths, write_table_version

COUNTS = ["score_n", "compile_errors", "runs", "compiles", "compiles_ok", "timed"]


def take_in_delivery(events: DataFrame, table_root: str) -> bool:
    """Add the delivery's new events to the sums at ``table_root``; False if it has none.

    Events without a student or a readable time are left out. Deliveries must be taken in
    one at a time. Scores are summed as decimals, so that no order of deliveries shows in
    a mean; a score that is not a number counts as missing.
    """
    spark = events.sparkSession
    timed = timed_events(events, ROLLUP_INPUT, where=F.col("subject_id").isNotNull())
    earlier = all_version_paths(spark, table_root)
    if earlier:
        timed = materialise(timed)
        low, high = timed.agg(F.min("event_id"), F.max("event_id")).first()
        if low is None:
            return False
        counted = spark.read.parquet(*[f"{path}/part=events" for path in earlier]).where(F.col("event_id").between(low, high))
        timed = timed.join(counted.select("event_id"), "event_id", "left_anti")
    new = materialise(timed)
    if new.isEmpty():
        return False
    weekly = new.withColumns({"week_start": local_week_start("event_time"), "score": F.col("score").try_cast("decimal(28,15)")})
    sums = student_problem_rollup(weekly, by=("week_start",)).drop("run_score_sum").withColumn("part", F.lit("sums"))
    ids = new.select("event_id", F.lit("events").alias("part"))
    write_table_version(sums.unionByName(ids, allowMissingColumns=True), table_root, partition_by=["part"])
    return True


def weekly_feature_history(spark: SparkSession, table_root: str) -> DataFrame:
    """Per student and week with an event, the activity features over all events up to the week's end.

    Weeks start on Monday in the course's time zone. At least one delivery must have been taken in.
    """
    sums = spark.read.parquet(*[f"{path}/part=sums" for path in all_version_paths(spark, table_root)])
    weeks = sums.groupBy("subject_id", "week_start").agg(
        F.sum("score_sum").alias("score_sum"), *[F.sum(c).alias(c) for c in COUNTS], F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )
    first_tried = sums.where("problem_id is not null").groupBy("subject_id", "problem_id").agg(F.min("week_start").alias("week_start"))
    new_problems = first_tried.groupBy("subject_id", "week_start").agg(F.count(F.lit(1)).alias("unique_problems"))
    so_far = Window.partitionBy("subject_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = weeks.join(new_problems, ["subject_id", "week_start"], "left").select(
        "subject_id", "week_start", F.sum("score_sum").over(so_far).cast("double").alias("score_sum"), *[F.sum(c).over(so_far).alias(c) for c in COUNTS],
        F.coalesce(F.sum("unique_problems").over(so_far), F.lit(0)).alias("unique_problems"),
        F.min("first_time").over(so_far).alias("first_time"), F.max("last_time").over(so_far).alias("last_time"),
    )
    return activity_from_rollup(running, by=("week_start",))


def refresh_weekly_history(events: DataFrame, sums_root: str, history_root: str) -> DataFrame:
    """Take in a delivery and write the history anew as a table, from the stored sums alone."""
    take_in_delivery(events, sums_root)
    spark = events.sparkSession
    return spark.read.parquet(write_table_version(weekly_feature_history(spark, sums_root), history_root))

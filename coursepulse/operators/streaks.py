"""Which students are stuck: how many compiles in a row have failed on a problem, and since when.

Compiles are kept by student, problem and day. A day's summary tells how it begins and
ends, so summaries join into the whole streak, and an event that arrives late changes
its own day only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.sqltext import TIMED_EVENTS
from coursepulse.operators.events import FAILED, SUCCESS, has_keys

PAIR = ["subject_id", "assignment_id", "problem_id"]


def _summary(compiles: Column, longest: Column, lead: Column, trail: Column, since: Column, lead_since: Column) -> Column:
    return F.struct(
        compiles.cast("bigint").alias("compiles"), longest.cast("bigint").alias("longest"), lead.cast("bigint").alias("lead"),
        trail.cast("bigint").alias("trail"), since.cast("timestamp_ntz").alias("since"), lead_since.cast("timestamp_ntz").alias("lead_since"),
    )


def _joined(a: Column, b: Column) -> Column:
    """The summary of two stretches of compiles, ``a`` before ``b``.

    lead and trail count the failures before the first and after the last success; both are
    all compiles where there is no success. since and lead_since are the times of their first failures.
    """
    a_failed, b_failed = a["lead"] == a["compiles"], b["lead"] == b["compiles"]
    return _summary(
        a["compiles"] + b["compiles"],
        F.greatest(a["longest"], b["longest"], a["trail"] + b["lead"]),
        F.when(a_failed, a["compiles"] + b["lead"]).otherwise(a["lead"]),
        F.when(b_failed, a["trail"] + b["compiles"]).otherwise(b["trail"]),
        F.when(b_failed, F.coalesce(a["since"], b["since"])).otherwise(b["since"]),
        F.coalesce(a["lead_since"], F.when(a_failed, b["lead_since"])),
    )


def _nothing() -> Column:
    zero, never = F.lit(0), F.lit(None)
    return _summary(zero, zero, zero, zero, never, never)


def daily_compiles(timed: DataFrame) -> DataFrame:
    """Per student, problem and UTC day, the ``summary`` of its compiles. Each event must come once."""
    compiles = timed.where(F.col("compile_result").isin(FAILED, SUCCESS) & has_keys(*PAIR, "event_time"))
    compile_ = F.struct("event_time", "event_id", (F.col("compile_result") == FAILED).alias("failed"))
    days = compiles.groupBy(*PAIR, F.to_date("event_time").alias("day")).agg(F.collect_list(compile_).alias("compiles"))

    def single(compile_: Column) -> Column:
        failed = compile_["failed"].cast("int")
        time = F.when(compile_["failed"], compile_["event_time"])
        return _summary(F.lit(1), failed, failed, failed, time, time)

    one_day = F.aggregate(F.array_sort("compiles"), _nothing(), lambda so_far, c: _joined(so_far, single(c)))
    return days.select(*PAIR, "day", one_day.alias("summary"))


def stuck_students(days: DataFrame) -> DataFrame:
    """The streaks of every student on every problem, from ``daily_compiles``."""
    whole = F.aggregate("days", _nothing(), lambda so_far, day: _joined(so_far, day["summary"]))
    return (
        days.groupBy(*PAIR).agg(F.array_sort(F.collect_list(F.struct("day", "summary"))).alias("days")).withColumn("all", whole)
        .select(*PAIR, "all.compiles", F.col("all.trail").alias("current_streak"), F.col("all.longest").alias("longest_streak"), F.col("all.since").alias("stuck_since"))
    )


STUCK_STUDENTS_SQL = f"""
WITH c AS (SELECT subject_id, assignment_id, problem_id, event_time, event_id, compile_result = 'Error' AS failed FROM {TIMED_EVENTS} t
  WHERE compile_result IN ('Error', 'Success') AND subject_id IS NOT NULL AND assignment_id IS NOT NULL AND problem_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, COUNT(*) FILTER (WHERE NOT failed) OVER (PARTITION BY subject_id, assignment_id, problem_id ORDER BY event_time, event_id) AS successes FROM c),
r AS (SELECT subject_id, assignment_id, problem_id, successes, COUNT(*) AS n, COUNT(*) FILTER (WHERE failed) AS streak, MIN(event_time) FILTER (WHERE failed) AS since FROM g GROUP BY ALL)
SELECT subject_id, assignment_id, problem_id, CAST(SUM(n) AS BIGINT) AS compiles, arg_max(streak, successes) AS current_streak,
       MAX(streak) AS longest_streak, arg_max_null(since, successes) AS stuck_since
FROM r GROUP BY ALL
"""

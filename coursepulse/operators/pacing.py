"""How students get on with a problem: how long it stays unsolved, and what they do next.

Both need rows in order. A problem or student with very many of them is cut into
runs that several tasks take, and only each run's totals pass from one to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.sqltext import TIMED_EVENTS
from coursepulse.functions.timeparse import seconds_between
from coursepulse.operators.events import RUN, has_keys, timed_events
from coursepulse.operators.sequence import BUCKET, with_order_runs, with_previous_row

PAIR = ["subject_id", "assignment_id", "problem_id"]
PROBLEM = ["assignment_id", "problem_id"]


def _with_running_sum(runs: DataFrame, key: str, order: str, value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the key's rows up to and with this one; ``runs`` comes from ``with_order_runs``."""
    valued = runs.withColumn("_value", value)
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = valued.groupBy(key, BUCKET).agg(F.sum("_value").alias("_all")).select(key, BUCKET, F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy(key, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return valued.withColumn("_here", F.sum("_value").over(so_far)).join(before, [key, BUCKET]).withColumn(name, F.col("_before") + F.col("_here")).drop("_value", "_before", "_here")


def time_to_solve_survival(events: DataFrame) -> DataFrame:
    """Share of a problem's students still without a full-score run after each length of time.

    The Kaplan-Meier estimate: a student who never solved the problem counts as trying
    until the last event on it. One row per time at which somebody solved it, numbered
    by ``step``. Times count from the student's first event on the problem.
    """
    timed = timed_events(events, [*PAIR, "event_type", "score"], where=has_keys(*PAIR))
    solved_at = F.min(F.when((F.col("event_type") == RUN) & (F.col("score") == 1.0), F.col("event_time")))
    pairs = timed.groupBy(*PAIR).agg(F.min("event_time").alias("first"), solved_at.alias("solved"), F.max("event_time").alias("last"))
    seconds = seconds_between("first", F.coalesce("solved", "last"))
    durations = pairs.groupBy(F.struct(*PROBLEM).alias("problem"), seconds.alias("seconds")).agg(F.count(F.lit(1)).alias("students"), F.count("solved").alias("solved"))
    runs = with_order_runs(durations, "problem", "seconds", "seconds")
    everyone = runs.groupBy("problem").agg(F.sum("students").alias("everyone"))
    left = _with_running_sum(runs, "problem", "seconds", F.col("students"), "gone").join(everyone, "problem")
    steps = left.withColumn("at_risk", F.col("everyone") - F.col("gone") + F.col("students")).where("solved > 0")
    steps = _with_running_sum(steps, "problem", "seconds", F.lit(1), "step")
    # Once all who were left have solved it, nobody is left for a later step.
    last = F.col("solved") == F.col("at_risk")
    steps = _with_running_sum(steps, "problem", "seconds", F.when(last, 0.0).otherwise(F.log1p(-F.col("solved") / F.col("at_risk"))), "log_share")
    return steps.select("problem.*", F.col("step").cast("int").alias("step"), "seconds", "at_risk", "solved", F.when(last, 0.0).otherwise(F.exp("log_share")).alias("unsolved_share"))


TIME_TO_SOLVE_SURVIVAL_SQL = f"""
WITH p AS (SELECT subject_id, assignment_id, problem_id, MIN(event_time) AS first, MAX(event_time) AS last,
             MIN(event_time) FILTER (WHERE event_type = 'Run.Program' AND score = 1.0) AS success
      FROM {TIMED_EVENTS} t WHERE subject_id IS NOT NULL AND assignment_id IS NOT NULL AND problem_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
d AS (SELECT assignment_id, problem_id, date_diff('microsecond', first, COALESCE(success, last)) / 1e6 AS seconds, COUNT(success) AS solved, COUNT(*) AS n FROM p GROUP BY ALL),
r AS (SELECT *, SUM(n) OVER (PARTITION BY assignment_id, problem_id ORDER BY seconds DESC) AS at_risk FROM d)
SELECT assignment_id, problem_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS step, seconds, CAST(at_risk AS BIGINT) AS at_risk, solved,
       PRODUCT(1 - solved / at_risk) OVER w AS unsolved_share
FROM r WHERE solved > 0 WINDOW w AS (PARTITION BY assignment_id, problem_id ORDER BY seconds)
"""


def event_transitions(events: DataFrame) -> DataFrame:
    """How often one type of event follows another of the same student on the same problem, and how soon."""
    timed = timed_events(events, [*PAIR, "event_type"], where=has_keys(*PAIR)).withColumn("pair", F.struct(*PAIR))
    steps = with_previous_row(timed, "pair", ["event_type"])
    steps = steps.where("previous is not null").withColumn("micros", F.timestamp_diff("MICROSECOND", "previous.event_time", "event_time"))
    types = [F.col("previous.event_type").alias("from_type"), F.col("event_type").alias("to_type")]
    by_student = steps.groupBy(*PROBLEM, *types, "subject_id").agg(F.count(F.lit(1)).alias("n"), F.sum("micros").alias("micros"))
    counted = by_student.groupBy(*PROBLEM, "from_type", "to_type").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("students"), (F.sum("micros") / (F.sum("n") * 1e6)).alias("mean_seconds")
    )
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy(*PROBLEM, "from_type"))
    return counted.select(*PROBLEM, "from_type", "to_type", "transitions", "students", share.alias("share"), "mean_seconds")


EVENT_TRANSITIONS_SQL = f"""
WITH e AS (SELECT *, LEAD(event_type) OVER w AS to_type, LEAD(event_time) OVER w AS next_time, LEAD(event_id) OVER w AS next_id
  FROM {TIMED_EVENTS} t WHERE subject_id IS NOT NULL AND assignment_id IS NOT NULL AND problem_id IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY subject_id, assignment_id, problem_id ORDER BY event_time, event_id))
SELECT assignment_id, problem_id, from_type, to_type, transitions, students,
       transitions / SUM(transitions) OVER (PARTITION BY assignment_id, problem_id, from_type) AS share, mean_seconds
FROM (SELECT assignment_id, problem_id, event_type AS from_type, to_type, COUNT(*) AS transitions, COUNT(DISTINCT subject_id) AS students,
             SUM(date_diff('microsecond', event_time, next_time)) / (COUNT(*) * 1e6) AS mean_seconds
      FROM e WHERE next_id IS NOT NULL GROUP BY ALL)
"""

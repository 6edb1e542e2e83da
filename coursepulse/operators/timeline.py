"""Activity over time: days, weeks, work sessions, time to solve and score progression."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.boxstats import exact_quantiles
from coursepulse.functions.sqltext import TIMED_EVENTS, new_york
from coursepulse.functions.timeparse import COURSE_TIME_ZONE, local_date, local_hour, local_week_start, seconds_between
from coursepulse.operators.events import (
    COMPILE,
    COMPILE_ERROR,
    RUN,
    SUCCESS,
    count_where,
    has_keys,
    timed_events,
)
from coursepulse.operators.sequence import with_session_start

PAIR = ["subject_id", "assignment_id", "problem_id"]


def daily_activity(events: DataFrame, zone: str = COURSE_TIME_ZONE) -> DataFrame:
    """Per local calendar day: active students, events, runs, compiler errors, mean run score."""
    timed = timed_events(events, ["subject_id", "event_type", "score"]).withColumn("day", local_date("event_time", zone))
    is_run = F.col("event_type") == RUN
    per_student = timed.groupBy("day", "subject_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(is_run).alias("runs"),
        count_where(F.col("event_type") == COMPILE_ERROR).alias("errors"),
        F.sum(F.when(is_run, F.col("score"))).alias("score_sum"),
        F.count(F.when(is_run, F.col("score"))).alias("score_n"),
    )
    return per_student.groupBy("day").agg(
        F.count("subject_id").alias("active_students"),
        F.sum("n").cast("bigint").alias("events"),
        F.sum("runs").cast("bigint").alias("runs"),
        F.sum("errors").cast("bigint").alias("compile_errors"),
        F.try_divide(F.sum("score_sum"), F.sum("score_n")).alias("mean_run_score"),
    )


DAILY_ACTIVITY_SQL = f"""
SELECT CAST({new_york('event_time')} AS DATE) AS day, CAST(COUNT(DISTINCT subject_id) AS BIGINT) AS active_students,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE event_type = 'Run.Program') AS BIGINT) AS runs,
       CAST(COUNT(*) FILTER (WHERE event_type = 'Compile.Error') AS BIGINT) AS compile_errors,
       AVG(score) FILTER (WHERE event_type = 'Run.Program') AS mean_run_score
FROM {TIMED_EVENTS} t WHERE event_time IS NOT NULL GROUP BY 1
"""


def weekly_active_students(events: DataFrame, zone: str = COURSE_TIME_ZONE) -> DataFrame:
    """Per course week (Monday start, local time): active students, events, problems touched."""
    timed = timed_events(events, ["subject_id", "assignment_id", "problem_id"]).withColumn(
        "week_start", local_week_start("event_time", zone)
    )
    # One pass over the events: a separate branch per distinct count would
    # deduplicate the whole log twice (a filter on one branch's keys is pushed
    # below the distinct, so the two shuffles could not be shared).
    per_key = timed.groupBy("week_start", "subject_id", "assignment_id", "problem_id").agg(F.count(F.lit(1)).alias("n"))
    weekly = per_key.groupBy("week_start").agg(
        F.count_distinct("subject_id").alias("active_students"),
        F.sum("n").alias("events"),
        F.count_distinct("assignment_id", "problem_id").alias("problems_touched"),
    )
    return weekly.select(
        "week_start",
        F.col("active_students").cast("bigint").alias("active_students"),
        F.col("events").cast("bigint").alias("events"),
        F.col("problems_touched").cast("bigint").alias("problems_touched"),
    )


WEEKLY_ACTIVE_STUDENTS_SQL = f"""
SELECT CAST(date_trunc('week', {new_york('event_time')}) AS DATE) AS week_start,
       CAST(COUNT(DISTINCT subject_id) AS BIGINT) AS active_students, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(DISTINCT CASE WHEN assignment_id IS NOT NULL AND problem_id IS NOT NULL
                                THEN (assignment_id, problem_id) END) AS BIGINT) AS problems_touched
FROM {TIMED_EVENTS} t WHERE event_time IS NOT NULL GROUP BY 1
"""


def study_sessions(events: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Work sessions split where a student is inactive for more than ``gap_minutes``."""
    timed = timed_events(events, ["subject_id", "event_type", "problem_id"], where=F.col("subject_id").isNotNull())
    return sessions_from_timed(timed, gap_minutes)


def sessions_from_timed(timed: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Sessions from distinct timed events (subject_id, event_type, problem_id, event_time).

    Events of one time slot as long as the gap always share a session, so a student's events
    are first summed up by slot and problem, and only these sums are put in order.
    """
    slot = F.window("event_time", f"{max(1, int(gap_minutes * 60_000_000))} microseconds")
    stretches = timed.groupBy("subject_id", slot.alias("slot"), "problem_id").agg(
        F.min("event_time").alias("event_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("events"),
        count_where(F.col("event_type") == RUN).alias("runs"),
    )
    sessions = with_session_start(stretches.drop("slot"), gap_seconds=gap_minutes * 60.0, tiebreak="problem_id", until="last_time")
    summary = sessions.groupBy("subject_id", "session_start").agg(
        F.max("last_time").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("runs").alias("runs"),
        F.count_distinct("problem_id").alias("problems"),
    )
    return summary.select(
        "subject_id",
        "session_start",
        "session_end",
        "events",
        "runs",
        F.col("problems").cast("bigint").alias("problems"),
        seconds_between("session_start", "session_end").alias("duration_seconds"),
    )


STUDY_SESSIONS_SQL = f"""
WITH t AS (SELECT * FROM {TIMED_EVENTS} t WHERE subject_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, LAG(event_time) OVER (PARTITION BY subject_id ORDER BY event_time, event_id) AS prev FROM t),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR date_diff('microsecond', prev, event_time) > 1800000000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY subject_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT subject_id, MIN(event_time) AS session_start, MAX(event_time) AS session_end, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE event_type = 'Run.Program') AS BIGINT) AS runs,
       CAST(COUNT(DISTINCT problem_id) AS BIGINT) AS problems,
       date_diff('microsecond', MIN(event_time), MAX(event_time)) / 1e6 AS duration_seconds
FROM s GROUP BY subject_id, sid
"""


def time_to_first_success(events: DataFrame) -> DataFrame:
    """Per (student, problem): first activity, first full-score run, seconds between, runs before it.

    Runs are first reduced to counts per (pair, time), then joined with the
    pair's first success, so the join carries one row per distinct run time.
    """
    timed = timed_events(events, [*PAIR, "event_type", "score"], where=has_keys(*PAIR))
    is_run = F.col("event_type") == RUN
    firsts = timed.groupBy(*PAIR).agg(
        F.min("event_time").alias("first_event"),
        F.min(F.when(is_run & (F.col("score") == 1.0), F.col("event_time"))).alias("first_success"),
    )
    runs_at = timed.where(is_run).groupBy(*PAIR, "event_time").agg(F.count(F.lit(1)).alias("runs_then"))
    before = (
        runs_at.join(firsts.select(*PAIR, "first_success"), PAIR, "inner")
        .where(F.col("first_success").isNull() | (F.col("event_time") < F.col("first_success")))
        .groupBy(*PAIR)
        .agg(F.sum("runs_then").alias("runs_before_success"))
    )
    joined = firsts.join(before, PAIR, "left")
    return joined.select(
        *PAIR,
        "first_event",
        "first_success",
        seconds_between("first_event", "first_success").alias("seconds_to_success"),
        F.coalesce("runs_before_success", F.lit(0)).cast("bigint").alias("runs_before_success"),
    )


TIME_TO_FIRST_SUCCESS_SQL = f"""
WITH t AS (SELECT * FROM {TIMED_EVENTS} t WHERE subject_id IS NOT NULL AND assignment_id IS NOT NULL
             AND problem_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT subject_id, assignment_id, problem_id, MIN(event_time) AS first_event,
             MIN(event_time) FILTER (WHERE event_type = 'Run.Program' AND score = 1.0) AS first_success
      FROM t GROUP BY ALL)
SELECT f.subject_id, f.assignment_id, f.problem_id, f.first_event, f.first_success,
       date_diff('microsecond', f.first_event, f.first_success) / 1e6 AS seconds_to_success,
       CAST((SELECT COUNT(*) FROM t WHERE t.subject_id = f.subject_id AND t.assignment_id = f.assignment_id
              AND t.problem_id = f.problem_id AND t.event_type = 'Run.Program'
              AND (f.first_success IS NULL OR t.event_time < f.first_success)) AS BIGINT) AS runs_before_success
FROM f
"""


def problem_time_to_solve(solve_times: DataFrame) -> DataFrame:
    """Per problem: students, solvers, exact quartiles of time to solve, mean runs before it."""
    keys = ["assignment_id", "problem_id"]
    counts = solve_times.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("students"),
        F.count("seconds_to_success").alias("solved"),
        F.avg(F.when(F.col("seconds_to_success").isNotNull(), F.col("runs_before_success"))).alias(
            "mean_runs_before_success"
        ),
    )
    quartiles = exact_quantiles(solve_times, keys, "seconds_to_success", [0.25, 0.5, 0.75]).select(
        *keys, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    joined = counts.join(quartiles, keys, "left")
    return joined.select(*keys, "students", "solved", "q1", "median", "q3", "mean_runs_before_success")


PROBLEM_TIME_TO_SOLVE_SQL = f"""
SELECT assignment_id, problem_id, CAST(COUNT(*) AS BIGINT) AS students, CAST(COUNT(seconds_to_success) AS BIGINT) AS solved,
       quantile_cont(seconds_to_success, 0.25) AS q1, quantile_cont(seconds_to_success, 0.5) AS median,
       quantile_cont(seconds_to_success, 0.75) AS q3,
       AVG(runs_before_success) FILTER (WHERE seconds_to_success IS NOT NULL) AS mean_runs_before_success
FROM ({TIME_TO_FIRST_SUCCESS_SQL}) GROUP BY ALL
"""


def score_progression(events: DataFrame) -> DataFrame:
    """Per (student, problem): runs, first, last and best run score, and whether it improved.

    First and last come from ``min_by`` / ``max_by`` over (time, event_id), an
    ordinary aggregate that combines map-side, so no per-pair sort is needed.
    """
    runs = timed_events(
        events,
        [*PAIR, "score"],
        where=(F.col("event_type") == RUN) & has_keys(*PAIR, "score"),
    )
    # One decimal sort key holding (time in microseconds, event_id) keeps the
    # min_by / max_by buffers fixed-width, so the aggregate stays hash-based.
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("event_time"))
    order = micros.cast("decimal(38,0)") * F.lit(str(10**20)).cast("decimal(38,0)") + (
        F.col("event_id").cast("decimal(38,0)") + F.lit(str(2**63)).cast("decimal(38,0)")
    )
    stats = runs.withColumn("_order", order.cast("decimal(38,0)")).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("runs"),
        F.min_by("score", "_order").alias("first_score"),
        F.max_by("score", "_order").alias("last_score"),
        F.max("score").alias("best_score"),
    )
    return stats.withColumn("improved", F.col("best_score") > F.col("first_score"))


SCORE_PROGRESSION_SQL = f"""
SELECT subject_id, assignment_id, problem_id, CAST(COUNT(*) AS BIGINT) AS runs,
       arg_min(score, (event_time, event_id)) AS first_score, arg_max(score, (event_time, event_id)) AS last_score,
       MAX(score) AS best_score, MAX(score) > arg_min(score, (event_time, event_id)) AS improved
FROM {TIMED_EVENTS} t
WHERE event_type = 'Run.Program' AND subject_id IS NOT NULL AND assignment_id IS NOT NULL AND problem_id IS NOT NULL
  AND score IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
"""

NIGHT_HOURS = (0, 5)


def student_hour_profile(events: DataFrame, zone: str = COURSE_TIME_ZONE) -> DataFrame:
    """Per (student, local hour): runs, the student's timed runs and share in night hours 0-5."""
    runs = timed_events(events, ["subject_id"], where=(F.col("event_type") == RUN) & F.col("subject_id").isNotNull())
    per_hour = runs.withColumn("hour", local_hour("event_time", zone)).groupBy("subject_id", "hour").agg(
        F.count(F.lit(1)).alias("runs")
    )
    # At most 24 rows per student, so a per-student window here is small.
    student = Window.partitionBy("subject_id")
    night = F.when(F.col("hour").between(*NIGHT_HOURS), F.col("runs")).otherwise(F.lit(0))
    total = F.sum("runs").over(student)
    return per_hour.select(
        "subject_id",
        "hour",
        "runs",
        total.cast("bigint").alias("student_runs"),
        (F.sum(night).over(student) / total).alias("night_share"),
    )


STUDENT_HOUR_PROFILE_SQL = f"""
WITH h AS (SELECT subject_id, CAST(hour({new_york('event_time')}) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS runs
           FROM {TIMED_EVENTS} t WHERE event_type = 'Run.Program' AND subject_id IS NOT NULL AND event_time IS NOT NULL
           GROUP BY ALL)
SELECT subject_id, hour, runs, CAST(SUM(runs) OVER (PARTITION BY subject_id) AS BIGINT) AS student_runs,
       SUM(CASE WHEN hour BETWEEN 0 AND 5 THEN runs ELSE 0 END) OVER (PARTITION BY subject_id)
         / SUM(runs) OVER (PARTITION BY subject_id) AS night_share
FROM h
"""


def submissions(events: DataFrame) -> DataFrame:
    """One row per code snapshot: owner, whether it compiled, compiler errors, runs, best score."""
    logged = timed_events(
        events,
        ["code_state_id", *PAIR, "event_type", "score", "compile_result"],
        where=F.col("code_state_id").isNotNull(),
        keep_untimed=True,
    )
    is_run = F.col("event_type") == RUN
    # Text columns are grouping keys of the first step (hash-based); the
    # text minimum is then taken over about one row per snapshot.
    per_owner = logged.groupBy("code_state_id", *PAIR).agg(
        F.count(F.lit(1)).alias("events"),
        count_where((F.col("event_type") == COMPILE) & (F.col("compile_result") == SUCCESS)).alias("compiled_ok"),
        count_where(F.col("event_type") == COMPILE_ERROR).alias("compile_errors"),
        count_where(is_run).alias("runs"),
        F.max(F.when(is_run, F.col("score"))).alias("best_score"),
        F.min("event_time").alias("first_event"),
    )
    return per_owner.groupBy("code_state_id").agg(
        F.min("subject_id").alias("subject_id"),
        F.min("assignment_id").alias("assignment_id"),
        F.min("problem_id").alias("problem_id"),
        F.sum("events").cast("bigint").alias("events"),
        (F.sum("compiled_ok") > 0).alias("compiled"),
        F.sum("compile_errors").cast("bigint").alias("compile_errors"),
        F.sum("runs").cast("bigint").alias("runs"),
        F.max("best_score").alias("best_score"),
        F.min("first_event").alias("first_event"),
    )


SUBMISSIONS_SQL = f"""
SELECT code_state_id, MIN(subject_id) AS subject_id, MIN(assignment_id) AS assignment_id, MIN(problem_id) AS problem_id,
       CAST(COUNT(*) AS BIGINT) AS events,
       COALESCE(BOOL_OR(event_type = 'Compile' AND compile_result = 'Success'), false) AS compiled,
       CAST(COUNT(*) FILTER (WHERE event_type = 'Compile.Error') AS BIGINT) AS compile_errors,
       CAST(COUNT(*) FILTER (WHERE event_type = 'Run.Program') AS BIGINT) AS runs,
       MAX(score) FILTER (WHERE event_type = 'Run.Program') AS best_score, MIN(event_time) AS first_event
FROM {TIMED_EVENTS} t WHERE code_state_id IS NOT NULL GROUP BY code_state_id
"""

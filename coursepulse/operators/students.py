"""Per-student features: coverage, outcome phases, activity, timing and behaviour.

Student ids are compared exactly (case and white space count). Per-student event
features are computed in two aggregation steps, first per (student, problem)
and then per student, so distinct-problem counts need no separate distinct
aggregation and every step combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.sqltext import DISTINCT_EVENTS, DISTINCT_PAIRS, TIMED_EVENTS
from coursepulse.functions.timeparse import parse_event_time, seconds_between
from coursepulse.operators.events import (
    COMPILE,
    COMPILE_ERROR,
    RUN,
    SUCCESS,
    count_where,
    distinct_events,
    distinct_pairs,
    has_keys,
    left_join_keyed,
    timed_events,
)
from coursepulse.operators.sequence import with_previous_time

FEATURE_COLUMNS = [
    "attempts_early",
    "correct_eventually_early",
    "attempts_late",
    "correct_eventually_late",
    "avg_score",
    "total_compile_errors",
    "unique_problems_attempted",
    "run_program_count",
    "compile_count",
    "compile_success_rate",
    "avg_time_between_events",
    "total_active_duration",
]

ACTIVITY_COLUMNS = FEATURE_COLUMNS[4:]


def roster_coverage(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Every student id in the log or the roster, where it appears, and a status."""
    logged = events.where(F.col("subject_id").isNotNull()).select(
        "subject_id", F.lit(True).alias("in_log"), F.lit(False).alias("in_roster")
    )
    listed = roster.where(F.col("subject_id").isNotNull()).select(
        "subject_id", F.lit(False).alias("in_log"), F.lit(True).alias("in_roster")
    )
    coverage = logged.unionByName(listed).groupBy("subject_id").agg(
        F.max("in_log").alias("in_log"), F.max("in_roster").alias("in_roster")
    )
    status = (
        F.when(F.col("in_log") & F.col("in_roster"), F.lit("both"))
        .when(F.col("in_log"), F.lit("log_only"))
        .otherwise(F.lit("roster_only"))
    )
    return coverage.withColumn("status", status)


ROSTER_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT subject_id FROM event_log WHERE subject_id IS NOT NULL),
r AS (SELECT DISTINCT subject_id FROM roster WHERE subject_id IS NOT NULL)
SELECT COALESCE(l.subject_id, r.subject_id) AS subject_id, l.subject_id IS NOT NULL AS in_log,
       r.subject_id IS NOT NULL AS in_roster,
       CASE WHEN l.subject_id IS NOT NULL AND r.subject_id IS NOT NULL THEN 'both'
            WHEN l.subject_id IS NOT NULL THEN 'log_only' ELSE 'roster_only' END AS status
FROM l FULL OUTER JOIN r ON l.subject_id = r.subject_id
"""


def student_counts(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct students in the log and in the roster, from one coverage pass."""
    return roster_coverage(events, roster).agg(
        count_where(F.col("in_log")).alias("students_in_log"),
        count_where(F.col("in_roster")).alias("students_in_roster"),
    )


STUDENT_COUNTS_SQL = """
SELECT (SELECT CAST(COUNT(DISTINCT subject_id) AS BIGINT) FROM event_log) AS students_in_log,
       (SELECT CAST(COUNT(DISTINCT subject_id) AS BIGINT) FROM roster) AS students_in_roster
"""


def phase_features(outcomes: DataFrame) -> DataFrame:
    """Per student: mean attempts and success rate in the early and the late phase."""
    pairs = distinct_pairs(outcomes)
    correct = F.col("correct_eventually").cast("int")
    cols = []
    for phase in ("early", "late"):
        in_phase = F.col("phase") == phase
        cols.append(F.avg(F.when(in_phase, F.col("attempts"))).alias(f"attempts_{phase}"))
        cols.append(F.avg(F.when(in_phase, correct)).alias(f"correct_eventually_{phase}"))
    return pairs.groupBy("subject_id").agg(*cols)


PHASE_FEATURES_SQL = f"""
SELECT subject_id,
       AVG(attempts) FILTER (WHERE phase = 'early') AS attempts_early,
       AVG(CAST(correct_eventually AS INTEGER)) FILTER (WHERE phase = 'early') AS correct_eventually_early,
       AVG(attempts) FILTER (WHERE phase = 'late') AS attempts_late,
       AVG(CAST(correct_eventually AS INTEGER)) FILTER (WHERE phase = 'late') AS correct_eventually_late
FROM {DISTINCT_PAIRS} p GROUP BY subject_id
"""


def events_with_grade(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Every distinct event with its student's grade (one row per distinct roster grade).

    The roster side is one row per student and grade; adaptive execution
    broadcasts it when its measured size is small and otherwise sort-merges,
    splitting a hot student's partition if it is skewed.
    """
    columns = [
        "subject_id",
        "assignment_id",
        "problem_id",
        "code_state_id",
        "event_type",
        "score",
        "server_timestamp",
        "compile_result",
    ]
    logged = distinct_events(events, columns)
    grades = roster.where(F.col("subject_id").isNotNull()).select("subject_id", "grade").distinct()
    return left_join_keyed(logged, grades, "subject_id").select("event_id", *columns, "grade")


EVENTS_WITH_GRADE_SQL = f"""
SELECT e.event_id, e.subject_id, e.assignment_id, e.problem_id, e.code_state_id, e.event_type, e.score,
       e.server_timestamp, e.compile_result, g.grade
FROM {DISTINCT_EVENTS} e LEFT JOIN (SELECT DISTINCT subject_id, grade FROM roster) g ON e.subject_id = g.subject_id
"""


def parse_event_times(events: DataFrame) -> DataFrame:
    """Each event's timestamp text, its UTC instant and whether the text is a valid time."""
    parsed = distinct_events(events, ["server_timestamp"]).withColumn("event_time", parse_event_time("server_timestamp"))
    return parsed.select("event_id", "server_timestamp", "event_time", F.col("event_time").isNotNull().alias("valid"))


PARSE_EVENT_TIMES_SQL = f"""
SELECT event_id, server_timestamp, event_time, event_time IS NOT NULL AS valid FROM {TIMED_EVENTS} t
"""


def event_gaps(events: DataFrame) -> DataFrame:
    """Seconds since the same student's previous timed event (NULL first, 0 for ties)."""
    timed = timed_events(events, ["subject_id"], where=F.col("subject_id").isNotNull())
    ordered = with_previous_time(timed)
    return ordered.select(
        "event_id",
        "subject_id",
        "event_time",
        seconds_between("previous_time", "event_time").alias("gap_seconds"),
    )


EVENT_GAPS_SQL = f"""
SELECT event_id, subject_id, event_time,
       date_diff('microsecond', LAG(event_time) OVER (PARTITION BY subject_id ORDER BY event_time, event_id),
                 event_time) / 1e6 AS gap_seconds
FROM {TIMED_EVENTS} t WHERE subject_id IS NOT NULL AND event_time IS NOT NULL
"""


def time_features(events: DataFrame) -> DataFrame:
    """Per student: timed events, first and last time, active span and mean gap.

    The mean gap between consecutive events is the span divided by the number
    of gaps, so no sort is needed.
    """
    timed = timed_events(events, ["subject_id"], where=F.col("subject_id").isNotNull(), keep_untimed=True)
    stats = timed.groupBy("subject_id").agg(
        F.count("event_time").alias("timed_events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    span = seconds_between("first_event", "last_event")
    return stats.select(
        "subject_id",
        "timed_events",
        "first_event",
        "last_event",
        span.alias("total_active_duration"),
        F.when(F.col("timed_events") > 1, span / (F.col("timed_events") - 1)).alias("avg_time_between_events"),
    )


TIME_FEATURES_SQL = f"""
SELECT subject_id, CAST(COUNT(event_time) AS BIGINT) AS timed_events, MIN(event_time) AS first_event,
       MAX(event_time) AS last_event,
       date_diff('microsecond', MIN(event_time), MAX(event_time)) / 1e6 AS total_active_duration,
       CASE WHEN COUNT(event_time) > 1 THEN date_diff('microsecond', MIN(event_time), MAX(event_time)) / 1e6
            / (COUNT(event_time) - 1) END AS avg_time_between_events
FROM {TIMED_EVENTS} t WHERE subject_id IS NOT NULL GROUP BY subject_id
"""


def student_problem_rollup(timed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (student, problem id) and further columns ``by``: the mergeable counts, sums and time range of their events.

    Expects distinct events with ``event_time`` (NULL when untimed). Every
    measure is a count, sum, min or max, so the rollup also works as a
    streaming aggregation and as a partial result to combine later.
    """
    is_compile = F.col("event_type") == COMPILE
    return timed.groupBy("subject_id", *by, "problem_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("score_n"),
        count_where(F.col("event_type") == COMPILE_ERROR).alias("compile_errors"),
        count_where(F.col("event_type") == RUN).alias("runs"),
        F.sum(F.when(F.col("event_type") == RUN, F.coalesce("score", F.lit(0.0)))).alias("run_score_sum"),
        count_where(is_compile).alias("compiles"),
        count_where(is_compile & (F.col("compile_result") == SUCCESS)).alias("compiles_ok"),
        F.count("event_time").alias("timed"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def student_rollup_from_problems(per_problem: DataFrame) -> DataFrame:
    """Per student, from ``student_problem_rollup`` rows."""
    return per_problem.groupBy("subject_id").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.sum(F.when(F.col("problem_id").isNotNull(), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("problem_events"),
        F.count(F.lit(1)).cast("bigint").alias("problem_values"),
        F.count("problem_id").cast("bigint").alias("unique_problems"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").cast("bigint").alias("score_n"),
        F.sum("compile_errors").cast("bigint").alias("compile_errors"),
        F.sum("runs").cast("bigint").alias("runs"),
        F.sum("run_score_sum").alias("run_score_sum"),
        F.sum("compiles").cast("bigint").alias("compiles"),
        F.sum("compiles_ok").cast("bigint").alias("compiles_ok"),
        F.sum("timed").cast("bigint").alias("timed"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


ROLLUP_INPUT = ["subject_id", "problem_id", "event_type", "score", "compile_result"]


def student_event_rollup(events: DataFrame) -> DataFrame:
    """Per student: the event counts, score sums and time range the feature tables use."""
    timed = timed_events(events, ROLLUP_INPUT, where=F.col("subject_id").isNotNull(), keep_untimed=True)
    return student_rollup_from_problems(student_problem_rollup(timed))


def activity_from_rollup(rollup: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The eight activity features from ``student_event_rollup``, with the columns ``by`` kept."""
    span = seconds_between("first_time", "last_time")
    return rollup.select(
        "subject_id",
        *by,
        F.try_divide(F.col("score_sum"), F.col("score_n")).alias("avg_score"),
        F.col("compile_errors").alias("total_compile_errors"),
        F.col("unique_problems").alias("unique_problems_attempted"),
        F.col("runs").alias("run_program_count"),
        F.col("compiles").alias("compile_count"),
        F.try_divide(F.col("compiles_ok").cast("double"), F.col("compiles")).alias("compile_success_rate"),
        F.when(F.col("timed") > 1, span / (F.col("timed") - 1)).alias("avg_time_between_events"),
        span.alias("total_active_duration"),
    )


def activity_features(events: DataFrame) -> DataFrame:
    """Eight activity features per student in the log."""
    return activity_from_rollup(student_event_rollup(events))


ACTIVITY_FEATURES_SQL = f"""
SELECT subject_id, AVG(score) AS avg_score,
       CAST(COUNT(*) FILTER (WHERE event_type = 'Compile.Error') AS BIGINT) AS total_compile_errors,
       CAST(COUNT(DISTINCT problem_id) AS BIGINT) AS unique_problems_attempted,
       CAST(COUNT(*) FILTER (WHERE event_type = 'Run.Program') AS BIGINT) AS run_program_count,
       CAST(COUNT(*) FILTER (WHERE event_type = 'Compile') AS BIGINT) AS compile_count,
       (COUNT(*) FILTER (WHERE event_type = 'Compile' AND compile_result = 'Success'))
         / NULLIF(COUNT(*) FILTER (WHERE event_type = 'Compile'), 0) AS compile_success_rate,
       CASE WHEN COUNT(event_time) > 1 THEN date_diff('microsecond', MIN(event_time), MAX(event_time)) / 1e6
            / (COUNT(event_time) - 1) END AS avg_time_between_events,
       date_diff('microsecond', MIN(event_time), MAX(event_time)) / 1e6 AS total_active_duration
FROM {TIMED_EVENTS} t WHERE subject_id IS NOT NULL GROUP BY subject_id
"""


def behaviour_features(events: DataFrame) -> DataFrame:
    """Per student: compiler-error share, runs per distinct problem, mean run score (unscored = 0).

    A missing problem id counts as one problem value of its own.
    """
    rollup = student_event_rollup(events)
    return rollup.select(
        "subject_id",
        (F.col("compile_errors") / F.col("events")).alias("error_rate"),
        (F.col("runs") / F.col("problem_values")).alias("runs_per_problem"),
        F.coalesce(F.try_divide(F.col("run_score_sum"), F.col("runs")), F.lit(0.0)).alias("avg_score"),
    )


BEHAVIOUR_FEATURES_SQL = f"""
SELECT subject_id,
       (COUNT(*) FILTER (WHERE event_type = 'Compile.Error')) / COUNT(*) AS error_rate,
       (COUNT(*) FILTER (WHERE event_type = 'Run.Program')) / COUNT(DISTINCT COALESCE(CAST(problem_id AS VARCHAR), '<none>')) AS runs_per_problem,
       COALESCE(AVG(COALESCE(score, 0)) FILTER (WHERE event_type = 'Run.Program'), 0) AS avg_score
FROM {DISTINCT_EVENTS} e WHERE subject_id IS NOT NULL GROUP BY subject_id
"""


def linear_features(roster: DataFrame, events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Roster rows with the six inputs of the linear grade model.

    total_attempts counts the student's events with a problem id, of any type;
    time_spent is the span of their timed events. A feature is NULL when its
    source has nothing for the student.
    """
    rollup = student_event_rollup(events).select(
        "subject_id",
        F.col("problem_events").alias("total_attempts"),
        F.try_divide(F.col("score_sum"), F.col("score_n")).alias("avg_score"),
        F.col("compile_errors"),
        seconds_between("first_time", "last_time").alias("time_spent"),
    )
    rates = phase_features(outcomes).select(
        "subject_id",
        F.col("correct_eventually_early").alias("early_success_rate"),
        F.col("correct_eventually_late").alias("late_success_rate"),
    )
    joined = roster.select("subject_id", "grade").join(rollup, "subject_id", "left").join(rates, "subject_id", "left")
    return joined.select(
        "subject_id",
        "grade",
        "total_attempts",
        "avg_score",
        "early_success_rate",
        "late_success_rate",
        "compile_errors",
        "time_spent",
    )


LINEAR_FEATURES_SQL = f"""
WITH ev AS (SELECT subject_id, CAST(COUNT(problem_id) AS BIGINT) AS total_attempts, AVG(score) AS avg_score,
                   CAST(COUNT(*) FILTER (WHERE event_type = 'Compile.Error') AS BIGINT) AS compile_errors,
                   date_diff('microsecond', MIN(event_time), MAX(event_time)) / 1e6 AS time_spent
            FROM {TIMED_EVENTS} t WHERE subject_id IS NOT NULL GROUP BY subject_id),
o AS ({PHASE_FEATURES_SQL})
SELECT r.subject_id, r.grade, ev.total_attempts, ev.avg_score, o.correct_eventually_early AS early_success_rate,
       o.correct_eventually_late AS late_success_rate, ev.compile_errors, ev.time_spent
FROM roster r LEFT JOIN ev ON r.subject_id = ev.subject_id LEFT JOIN o ON r.subject_id = o.subject_id
"""


def student_feature_table(roster: DataFrame, outcomes: DataFrame, events: DataFrame) -> DataFrame:
    """Every roster row (repeats kept) with four outcome and eight activity features."""
    joined = (
        roster.select("subject_id", "grade")
        .join(phase_features(outcomes), "subject_id", "left")
        .join(activity_features(events), "subject_id", "left")
    )
    return joined.select("subject_id", "grade", *FEATURE_COLUMNS)


STUDENT_FEATURE_TABLE_SQL = f"""
SELECT r.subject_id, r.grade, o.attempts_early, o.correct_eventually_early, o.attempts_late,
       o.correct_eventually_late, a.avg_score, a.total_compile_errors, a.unique_problems_attempted,
       a.run_program_count, a.compile_count, a.compile_success_rate, a.avg_time_between_events,
       a.total_active_duration
FROM roster r LEFT JOIN ({PHASE_FEATURES_SQL}) o ON r.subject_id = o.subject_id
LEFT JOIN ({ACTIVITY_FEATURES_SQL}) a ON r.subject_id = a.subject_id
"""


def feature_preview(roster: DataFrame, outcomes: DataFrame, events: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` rows of the feature table by subject_id, then grade (NULL last).

    The roster alone decides which rows these are, so features are computed for their students only.
    """
    order = [F.col("subject_id").asc(), F.col("grade").asc_nulls_last()]
    head = roster.orderBy(*order).limit(rows)
    shown = F.broadcast(head.select("subject_id").distinct())
    features = student_feature_table(head, outcomes.join(shown, "subject_id", "left_semi"), events.join(shown, "subject_id", "left_semi"))
    return features.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *features.columns)


FEATURE_PREVIEW_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY subject_id, grade NULLS LAST) AS INTEGER) AS position, *
FROM ({STUDENT_FEATURE_TABLE_SQL}) ORDER BY position LIMIT 5
"""


def early_attempts_vs_grade(features: DataFrame) -> DataFrame:
    """Scatter points: feature-table rows with both early mean attempts and a grade."""
    return features.where(has_keys("attempts_early", "grade")).select("subject_id", "attempts_early", "grade")


EARLY_ATTEMPTS_VS_GRADE_SQL = f"""
SELECT subject_id, attempts_early, grade FROM ({STUDENT_FEATURE_TABLE_SQL})
WHERE attempts_early IS NOT NULL AND grade IS NOT NULL
"""

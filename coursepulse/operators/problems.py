"""Problem difficulty: attempts, failed compiles, submissions and struggle per problem.

"Failed compiles" are events whose ``compile_result`` is ``Error``; they are not
the ``Compile.Error`` event type, which the per-student analyses count as
compiler errors. A problem is the pair (assignment_id, problem_id).

Every per-problem figure is a mean over students of a per-student figure, so
each analysis aggregates twice: per (problem, student), then per problem. Both
steps combine map-side, so a problem holding a tenth of all events (or a
student holding a third) adds rows to no single task beyond its partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.sqltext import DISTINCT_EVENTS, DISTINCT_PAIRS
from coursepulse.operators.events import (
    COMPILE_ERROR,
    FAILED,
    RUN,
    count_where,
    distinct_events,
    distinct_pairs,
    has_keys,
)
from coursepulse.operators.ranking import competition_rank, top_k

PROBLEM = ["assignment_id", "problem_id"]
PAIR = ["assignment_id", "problem_id", "subject_id"]


def problem_failed_compiles(events: DataFrame) -> DataFrame:
    """Per problem: students with a failed compile and their mean count of them (always >= 1)."""
    failed = distinct_events(
        events,
        PAIR,
        where=(F.col("compile_result") == FAILED) & has_keys(*PAIR),
    )
    per_student = failed.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("failed"))
    return per_student.groupBy(*PROBLEM).agg(
        F.count(F.lit(1)).alias("students_failing"),
        F.avg("failed").alias("mean_failed_compiles"),
    )


PROBLEM_FAILED_COMPILES_SQL = f"""
SELECT assignment_id, problem_id, CAST(COUNT(*) AS BIGINT) AS students_failing,
       AVG(n) AS mean_failed_compiles
FROM (SELECT assignment_id, problem_id, subject_id, COUNT(*) AS n
      FROM {DISTINCT_EVENTS} e
      WHERE compile_result = 'Error' AND subject_id IS NOT NULL
        AND assignment_id IS NOT NULL AND problem_id IS NOT NULL
      GROUP BY ALL)
GROUP BY assignment_id, problem_id
"""


def student_compile_counts(events: DataFrame) -> DataFrame:
    """Per problem and student: all events ``n`` and failed compiles ``failed``."""
    logged = distinct_events(events, [*PAIR, "compile_result"], where=has_keys(*PAIR))
    return logged.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"), count_where(F.col("compile_result") == FAILED).alias("failed"))


def problem_compile_burden(events: DataFrame) -> DataFrame:
    """Per problem: mean failed compiles over all students with an event on it, and the share who had any.

    Students without failed compiles count as 0, so an easy problem is not judged by
    its few failing students alone.
    """
    per_student = student_compile_counts(events)
    students, failing = F.count(F.lit(1)), count_where(F.col("failed") > 0)
    return per_student.groupBy(*PROBLEM).agg(
        students.alias("students"),
        failing.alias("students_failing"),
        (failing / students).alias("failing_share"),
        F.avg("failed").alias("mean_failed_compiles"),
    )


PROBLEM_COMPILE_BURDEN_SQL = f"""
SELECT assignment_id, problem_id, COUNT(DISTINCT subject_id) AS students,
       COUNT(DISTINCT subject_id) FILTER (WHERE compile_result = 'Error') AS students_failing,
       COUNT(DISTINCT subject_id) FILTER (WHERE compile_result = 'Error') / COUNT(DISTINCT subject_id) AS failing_share,
       COUNT(*) FILTER (WHERE compile_result = 'Error') / COUNT(DISTINCT subject_id) AS mean_failed_compiles
FROM {DISTINCT_EVENTS} e
WHERE subject_id IS NOT NULL AND assignment_id IS NOT NULL AND problem_id IS NOT NULL
GROUP BY assignment_id, problem_id
"""


def early_problem_signals(outcomes: DataFrame) -> DataFrame:
    """Per early and late problem: how much oftener students who solved the early one solve the late one.

    Each student's early outcomes meet the same student's late ones, so a student adds
    at most the product of the two phases' problem counts, whatever the number of students.
    """
    pairs = distinct_pairs(outcomes)

    def phase(name: str) -> DataFrame:
        return pairs.where(F.col("phase") == name).select(
            "subject_id",
            F.col("assignment_id").alias(f"{name}_assignment_id"),
            F.col("problem_id").alias(f"{name}_problem_id"),
            F.col("correct_eventually").alias(f"{name}_solved"),
        )

    late = F.col("late_solved").cast("int")
    return (
        phase("early").join(phase("late"), "subject_id")
        .groupBy("early_assignment_id", "early_problem_id", "late_assignment_id", "late_problem_id")
        .agg(
            F.count(F.lit(1)).alias("students"),
            count_where(F.col("early_solved")).alias("solved_early"),
            F.avg(F.when(F.col("early_solved"), late)).alias("late_rate_if_solved"),
            F.avg(F.when(~F.col("early_solved"), late)).alias("late_rate_if_unsolved"),
        )
        .withColumn("signal", F.col("late_rate_if_solved") - F.col("late_rate_if_unsolved"))
    )


EARLY_PROBLEM_SIGNALS_SQL = f"""
SELECT *, late_rate_if_solved - late_rate_if_unsolved AS signal
FROM (SELECT e.assignment_id AS early_assignment_id, e.problem_id AS early_problem_id,
             l.assignment_id AS late_assignment_id, l.problem_id AS late_problem_id,
             COUNT(*) AS students, COUNT(*) FILTER (WHERE e.correct_eventually) AS solved_early,
             AVG(CAST(l.correct_eventually AS INTEGER)) FILTER (WHERE e.correct_eventually) AS late_rate_if_solved,
             AVG(CAST(l.correct_eventually AS INTEGER)) FILTER (WHERE NOT e.correct_eventually) AS late_rate_if_unsolved
      FROM {DISTINCT_PAIRS} e JOIN {DISTINCT_PAIRS} l USING (subject_id)
      WHERE e.phase = 'early' AND l.phase = 'late'
      GROUP BY ALL)
"""


def top_problems_by_failed_compiles(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` problems where failing students hit the most failed compiles on average."""
    ranked = top_k(problem_failed_compiles(events), "mean_failed_compiles", PROBLEM, k)
    return ranked.select("rank", *PROBLEM, "mean_failed_compiles")


TOP_PROBLEMS_BY_FAILED_COMPILES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY mean_failed_compiles DESC, assignment_id, problem_id) AS INTEGER) AS rank,
       assignment_id, problem_id, mean_failed_compiles
FROM ({PROBLEM_FAILED_COMPILES_SQL})
ORDER BY rank LIMIT 10
"""


def problem_attempts(outcomes: DataFrame) -> DataFrame:
    """Per problem: students and the mean over students of their mean attempts."""
    per_student = distinct_pairs(outcomes).groupBy(*PAIR).agg(F.avg("attempts").alias("student_mean"))
    return per_student.groupBy(*PROBLEM).agg(
        F.count(F.lit(1)).alias("students"),
        F.avg("student_mean").alias("mean_attempts"),
    )


PROBLEM_ATTEMPTS_SQL = f"""
SELECT assignment_id, problem_id, CAST(COUNT(DISTINCT subject_id) AS BIGINT) AS students,
       AVG(m) AS mean_attempts
FROM (SELECT assignment_id, problem_id, subject_id, AVG(attempts) AS m
      FROM (SELECT DISTINCT * FROM outcomes) GROUP BY ALL)
GROUP BY assignment_id, problem_id
"""


def top_problems_by_attempts(outcomes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` problems with the highest mean attempts per student (rank 1 = hardest)."""
    ranked = top_k(problem_attempts(outcomes), "mean_attempts", PROBLEM, k)
    return ranked.select("rank", *PROBLEM, "mean_attempts")


TOP_PROBLEMS_BY_ATTEMPTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY mean_attempts DESC, assignment_id, problem_id) AS INTEGER) AS rank,
       assignment_id, problem_id, mean_attempts
FROM ({PROBLEM_ATTEMPTS_SQL})
ORDER BY rank LIMIT 10
"""


def problem_total_failed_compiles(events: DataFrame) -> DataFrame:
    """Per problem: all failed compiles (any student), ranked from most to fewest."""
    failed = distinct_events(events, PROBLEM, where=(F.col("compile_result") == FAILED) & has_keys(*PROBLEM))
    totals = failed.groupBy(*PROBLEM).agg(F.count(F.lit(1)).alias("failed_compiles"))
    return competition_rank(totals, "failed_compiles").select(*PROBLEM, "failed_compiles", "rank")


PROBLEM_TOTAL_FAILED_COMPILES_SQL = f"""
SELECT assignment_id, problem_id, failed_compiles,
       CAST(RANK() OVER (ORDER BY failed_compiles DESC) AS INTEGER) AS rank
FROM (SELECT assignment_id, problem_id, CAST(COUNT(*) AS BIGINT) AS failed_compiles
      FROM {DISTINCT_EVENTS} e
      WHERE compile_result = 'Error' AND assignment_id IS NOT NULL AND problem_id IS NOT NULL
      GROUP BY ALL)
"""


def problem_submissions(events: DataFrame) -> DataFrame:
    """Per problem: students, events and mean events per student ("submissions")."""
    logged = distinct_events(events, PAIR, where=has_keys(*PAIR))
    per_student = logged.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"))
    return per_student.groupBy(*PROBLEM).agg(
        F.count(F.lit(1)).alias("students"),
        F.sum("n").cast("bigint").alias("events"),
        F.avg("n").alias("mean_events"),
    )


PROBLEM_SUBMISSIONS_SQL = f"""
SELECT assignment_id, problem_id, CAST(COUNT(*) AS BIGINT) AS students,
       CAST(SUM(n) AS BIGINT) AS events, AVG(n) AS mean_events
FROM (SELECT assignment_id, problem_id, subject_id, COUNT(*) AS n FROM {DISTINCT_EVENTS} e
      WHERE subject_id IS NOT NULL AND assignment_id IS NOT NULL AND problem_id IS NOT NULL GROUP BY ALL)
GROUP BY assignment_id, problem_id
"""


def problem_struggle(events: DataFrame) -> DataFrame:
    """Chart table: mean events per student, mean failed compiles per failing student, stacked."""
    return struggle_from_counts(student_compile_counts(events))


def struggle_from_counts(per_student: DataFrame) -> DataFrame:
    """The struggle chart table from ``student_compile_counts``.

    Failed compiles are averaged over the students with at least one (0 when nobody failed).
    """
    per_problem = per_student.groupBy(*PROBLEM).agg(
        F.avg("n").alias("mean_events"),
        F.coalesce(F.avg(F.when(F.col("failed") > 0, F.col("failed"))), F.lit(0.0)).alias("mean_failed_compiles"),
    )
    return per_problem.select(
        *PROBLEM,
        F.concat_ws("-", F.col("assignment_id").cast("string"), F.col("problem_id").cast("string")).alias("problem_label"),
        "mean_events",
        "mean_failed_compiles",
        (F.col("mean_events") + F.col("mean_failed_compiles")).alias("stacked_total"),
    )


PROBLEM_STRUGGLE_SQL = f"""
WITH ev AS (SELECT * FROM {DISTINCT_EVENTS} e
            WHERE subject_id IS NOT NULL AND assignment_id IS NOT NULL AND problem_id IS NOT NULL),
subs AS (SELECT assignment_id, problem_id, subject_id, COUNT(*) AS n FROM ev GROUP BY ALL),
errs AS (SELECT assignment_id, problem_id, subject_id, COUNT(*) AS e FROM ev WHERE compile_result = 'Error' GROUP BY ALL),
ms AS (SELECT assignment_id, problem_id, AVG(n) AS mean_events FROM subs GROUP BY ALL),
me AS (SELECT assignment_id, problem_id, AVG(e) AS mean_failed_compiles FROM errs GROUP BY ALL)
SELECT ms.assignment_id, ms.problem_id,
       CAST(ms.assignment_id AS VARCHAR) || '-' || CAST(ms.problem_id AS VARCHAR) AS problem_label,
       mean_events, COALESCE(mean_failed_compiles, 0) AS mean_failed_compiles,
       mean_events + COALESCE(mean_failed_compiles, 0) AS stacked_total
FROM ms LEFT JOIN me USING (assignment_id, problem_id)
"""


def problem_difficulty_report(outcomes: DataFrame, events: DataFrame) -> DataFrame:
    """Per problem in either source: mean attempts per student and mean failed compiles."""
    return difficulty_from_failures(outcomes, problem_failed_compiles(events))


def difficulty_from_failures(outcomes: DataFrame, failures: DataFrame) -> DataFrame:
    """The difficulty report from outcomes and each problem's ``mean_failed_compiles``."""
    attempts = problem_attempts(outcomes.where(has_keys(*PROBLEM))).select(*PROBLEM, "mean_attempts")
    failed = failures.select(*PROBLEM, "mean_failed_compiles")
    return attempts.join(failed, PROBLEM, "full_outer").select(*PROBLEM, "mean_attempts", "mean_failed_compiles")


PROBLEM_DIFFICULTY_REPORT_SQL = f"""
SELECT COALESCE(a.assignment_id, f.assignment_id) AS assignment_id,
       COALESCE(a.problem_id, f.problem_id) AS problem_id, a.mean_attempts, f.mean_failed_compiles
FROM ({PROBLEM_ATTEMPTS_SQL}) a FULL OUTER JOIN ({PROBLEM_FAILED_COMPILES_SQL}) f
  ON a.assignment_id = f.assignment_id AND a.problem_id = f.problem_id
"""


def _event_problem_stats(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` (and student first): students, events, runs, errors, run score, failed compiles."""
    logged = distinct_events(
        events,
        [*keys, "subject_id", "event_type", "score", "compile_result"],
        where=has_keys(*keys),
    )
    is_run = F.col("event_type") == RUN
    per_student = logged.groupBy(*keys, "subject_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(is_run).alias("runs"),
        count_where(F.col("event_type") == COMPILE_ERROR).alias("compile_errors"),
        F.sum(F.when(is_run, F.col("score"))).alias("score_sum"),
        F.count(F.when(is_run, F.col("score"))).alias("score_n"),
        count_where(F.col("compile_result") == FAILED).alias("failed"),
    )
    return per_student.groupBy(*keys).agg(
        F.count("subject_id").alias("students"),
        F.sum("n").cast("bigint").alias("events"),
        F.sum("runs").cast("bigint").alias("runs"),
        F.sum("compile_errors").cast("bigint").alias("compile_errors"),
        F.try_divide(F.sum("score_sum"), F.sum("score_n")).alias("mean_run_score"),
        F.sum("failed").cast("bigint").alias("failed_compiles"),
    )


def _outcome_problem_stats(outcomes: DataFrame, keys: list[str]) -> DataFrame:
    pairs = distinct_pairs(outcomes.where(has_keys(*keys)))
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.col("correct_eventually").cast("int")).alias("success_rate"),
    )


def problem_summary(problems: DataFrame, events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One overview row per catalogue problem: activity, run score, failed compiles, success."""
    catalogue = problems.select(*PROBLEM)
    activity = _event_problem_stats(events, PROBLEM)
    results = _outcome_problem_stats(outcomes, PROBLEM)
    joined = catalogue.join(activity, PROBLEM, "left").join(results, PROBLEM, "left")
    return joined.select(
        *PROBLEM,
        F.coalesce("students", F.lit(0)).cast("bigint").alias("students"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        "mean_run_score",
        F.coalesce("failed_compiles", F.lit(0)).cast("bigint").alias("failed_compiles"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        "success_rate",
    )


PROBLEM_SUMMARY_SQL = f"""
WITH ev AS (SELECT * FROM {DISTINCT_EVENTS} e),
a AS (SELECT assignment_id, problem_id, COUNT(DISTINCT subject_id) AS students, COUNT(*) AS events,
             COUNT(*) FILTER (WHERE event_type = 'Run.Program') AS runs,
             AVG(score) FILTER (WHERE event_type = 'Run.Program') AS mean_run_score,
             COUNT(*) FILTER (WHERE compile_result = 'Error') AS failed_compiles
      FROM ev GROUP BY ALL),
o AS (SELECT assignment_id, problem_id, COUNT(*) AS pairs, AVG(CAST(correct_eventually AS INTEGER)) AS success_rate
      FROM {DISTINCT_PAIRS} p GROUP BY ALL)
SELECT p.assignment_id, p.problem_id, CAST(COALESCE(students, 0) AS BIGINT) AS students,
       CAST(COALESCE(events, 0) AS BIGINT) AS events, CAST(COALESCE(runs, 0) AS BIGINT) AS runs,
       mean_run_score, CAST(COALESCE(failed_compiles, 0) AS BIGINT) AS failed_compiles,
       CAST(COALESCE(pairs, 0) AS BIGINT) AS pairs, success_rate
FROM problems p LEFT JOIN a USING (assignment_id, problem_id) LEFT JOIN o USING (assignment_id, problem_id)
"""


def assignment_summary(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per assignment in either source: students, events, runs, errors, run score, success."""
    keys = ["assignment_id"]
    activity = _event_problem_stats(events, keys)
    results = _outcome_problem_stats(outcomes, keys)
    joined = activity.join(results, keys, "full_outer")
    return joined.select(
        "assignment_id",
        F.coalesce("students", F.lit(0)).cast("bigint").alias("students"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce("compile_errors", F.lit(0)).cast("bigint").alias("compile_errors"),
        "mean_run_score",
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        "success_rate",
    )


ASSIGNMENT_SUMMARY_SQL = f"""
WITH a AS (SELECT assignment_id, COUNT(DISTINCT subject_id) AS students, COUNT(*) AS events,
             COUNT(*) FILTER (WHERE event_type = 'Run.Program') AS runs,
             COUNT(*) FILTER (WHERE event_type = 'Compile.Error') AS compile_errors,
             AVG(score) FILTER (WHERE event_type = 'Run.Program') AS mean_run_score
      FROM {DISTINCT_EVENTS} e WHERE assignment_id IS NOT NULL GROUP BY ALL),
o AS (SELECT assignment_id, COUNT(*) AS pairs, AVG(CAST(correct_eventually AS INTEGER)) AS success_rate
      FROM {DISTINCT_PAIRS} p WHERE assignment_id IS NOT NULL GROUP BY ALL)
SELECT COALESCE(a.assignment_id, o.assignment_id) AS assignment_id,
       CAST(COALESCE(students, 0) AS BIGINT) AS students, CAST(COALESCE(events, 0) AS BIGINT) AS events,
       CAST(COALESCE(runs, 0) AS BIGINT) AS runs, CAST(COALESCE(compile_errors, 0) AS BIGINT) AS compile_errors,
       mean_run_score, CAST(COALESCE(pairs, 0) AS BIGINT) AS pairs, success_rate
FROM a FULL OUTER JOIN o ON a.assignment_id = o.assignment_id
"""

"""Data-quality checks: deduplication, rule checks with reasons, and reconciliation.

Each check returns one row per offending record with ``reasons``: the broken
rule codes, sorted alphabetically, each once. Writers put offending and passing
records into separate tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.sqltext import DISTINCT_EVENTS, DISTINCT_PAIRS, EVENT_TIME
from coursepulse.functions.timeparse import parse_event_time
from coursepulse.operators.events import COMPILE, RUN, distinct_events, has_keys, left_join_keyed
from coursepulse.sources.schemas import SCHEMAS

EVENT_COLUMNS = [f.name for f in SCHEMAS["event_log"].fields]
PAIR = ["subject_id", "assignment_id", "problem_id"]
STUDENT_ID = r"^[0-9a-f]{32}\z"


def reasons_array(rules: list[tuple[str, Column]]) -> Column:
    """Sorted codes of the rules whose condition is true (NULL conditions count as false)."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in rules]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def dedupe_event_log(events: DataFrame) -> DataFrame:
    """One row per event_id with all its columns."""
    return distinct_events(events)


DEDUPE_EVENT_LOG_SQL = f"SELECT {', '.join(EVENT_COLUMNS)} FROM {DISTINCT_EVENTS} e"


def check_event_log(events: DataFrame, problems: DataFrame, code_states: DataFrame) -> DataFrame:
    """Every distinct event with the array of rules it breaks (empty when it passes)."""
    logged = distinct_events(events)
    known_problems = problems.select("problem_id").distinct().withColumn("_known_problem", F.lit(True))
    snapshots = code_states.select("code_state_id", F.lit(True).alias("_known_snapshot"))
    joined = left_join_keyed(logged.join(known_problems, "problem_id", "left"), snapshots, "code_state_id")
    score = F.col("score")
    rules = [
        ("bad_score", score.isNotNull() & ((score < 0) | (score > 1) | (F.col("event_type") != RUN))),
        ("bad_time", parse_event_time("server_timestamp").isNull()),
        ("missing_snapshot", F.col("code_state_id").isNotNull() & F.col("_known_snapshot").isNull()),
        ("no_compile_result", (F.col("event_type") == COMPILE) & F.col("compile_result").isNull()),
        ("no_subject", F.col("subject_id").isNull()),
        ("unknown_problem", F.col("problem_id").isNotNull() & F.col("_known_problem").isNull()),
    ]
    return joined.select(*EVENT_COLUMNS, reasons_array(rules).alias("reasons"))


def validate_event_log(events: DataFrame, problems: DataFrame, code_states: DataFrame) -> DataFrame:
    """Events breaking at least one rule, with the reasons."""
    checked = check_event_log(events, problems, code_states)
    return checked.where(F.size("reasons") > 0).select("event_id", "reasons")


VALIDATE_EVENT_LOG_SQL = f"""
WITH e AS (SELECT *, {EVENT_TIME} AS t FROM {DISTINCT_EVENTS} d),
r AS (SELECT event_id, list_sort(list_filter([
        CASE WHEN score IS NOT NULL AND (score < 0 OR score > 1 OR event_type <> 'Run.Program') THEN 'bad_score' END,
        CASE WHEN t IS NULL THEN 'bad_time' END,
        CASE WHEN code_state_id IS NOT NULL AND code_state_id NOT IN (SELECT code_state_id FROM code_states)
             THEN 'missing_snapshot' END,
        CASE WHEN event_type = 'Compile' AND compile_result IS NULL THEN 'no_compile_result' END,
        CASE WHEN subject_id IS NULL THEN 'no_subject' END,
        CASE WHEN problem_id IS NOT NULL AND problem_id NOT IN (SELECT problem_id FROM problems)
             THEN 'unknown_problem' END], lambda x: x IS NOT NULL)) AS reasons FROM e)
SELECT event_id, reasons FROM r WHERE len(reasons) > 0
"""


def check_roster(roster: DataFrame, events: DataFrame) -> DataFrame:
    """Every distinct (subject_id, grade) roster row with its copies and broken rules."""
    rows = roster.groupBy("subject_id", "grade").agg(F.count(F.lit(1)).alias("copies"))
    grades_per_id = rows.groupBy("subject_id").agg(F.count(F.lit(1)).alias("_grades"))
    logged = events.where(F.col("subject_id").isNotNull()).select("subject_id").distinct().withColumn("_in_log", F.lit(True))
    joined = rows.join(grades_per_id, "subject_id", "left").join(logged, "subject_id", "left")
    grade = F.col("grade")
    rules = [
        ("bad_id", ~F.coalesce(F.col("subject_id").rlike(STUDENT_ID), F.lit(False))),
        ("conflicting_grade", F.col("_grades") > 1),
        ("grade_out_of_range", (grade < 0) | (grade > 1)),
        ("no_grade", grade.isNull()),
        ("not_in_log", F.col("_in_log").isNull()),
        ("repeated", F.col("copies") > 1),
    ]
    return joined.select("subject_id", "grade", F.col("copies").cast("bigint").alias("copies"), reasons_array(rules).alias("reasons"))


def validate_roster(roster: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct roster rows breaking at least one rule, with copies and reasons."""
    return check_roster(roster, events).where(F.size("reasons") > 0)


VALIDATE_ROSTER_SQL = """
WITH r AS (SELECT subject_id, grade, COUNT(*) AS copies FROM roster GROUP BY ALL),
g AS (SELECT subject_id, COUNT(*) AS grades FROM r GROUP BY subject_id),
l AS (SELECT DISTINCT subject_id FROM event_log WHERE subject_id IS NOT NULL),
x AS (SELECT r.subject_id, r.grade, CAST(r.copies AS BIGINT) AS copies, list_sort(list_filter([
        CASE WHEN NOT COALESCE(regexp_full_match(r.subject_id, '[0-9a-f]{32}'), false) THEN 'bad_id' END,
        CASE WHEN g.grades > 1 THEN 'conflicting_grade' END,
        CASE WHEN r.grade < 0 OR r.grade > 1 THEN 'grade_out_of_range' END,
        CASE WHEN r.grade IS NULL THEN 'no_grade' END,
        CASE WHEN l.subject_id IS NULL THEN 'not_in_log' END,
        CASE WHEN r.copies > 1 THEN 'repeated' END], lambda x: x IS NOT NULL)) AS reasons
      FROM r LEFT JOIN g ON r.subject_id = g.subject_id LEFT JOIN l ON r.subject_id = l.subject_id)
SELECT * FROM x WHERE len(reasons) > 0
"""


def check_outcomes(outcomes: DataFrame, problems: DataFrame, events: DataFrame) -> DataFrame:
    """Every distinct outcome pair with its values, copies and broken rules."""
    others = [c for c in outcomes.columns if c not in PAIR]
    # Rows equal in the pair are identical, so grouping on every column gives
    # one row per pair with its copies, as a hash aggregate.
    pairs = outcomes.groupBy(*PAIR, *others).agg(F.count(F.lit(1)).alias("copies"))
    catalogue = problems.select("problem_id", F.col("assignment_id").alias("_catalogue_assignment"))
    logged = events.where(has_keys(*PAIR)).groupBy(*PAIR).agg(F.lit(True).alias("_in_log"))
    joined = pairs.join(catalogue, "problem_id", "left").join(logged, PAIR, "left")
    phase = F.col("phase")
    rules = [
        ("bad_attempts", F.col("attempts") < 1),
        ("bad_phase", ~F.coalesce(phase.isin("early", "late"), F.lit(False))),
        ("label_on_late", (phase == "late") & F.col("label").isNotNull()),
        ("missing_label", (phase == "early") & F.col("label").isNull()),
        ("not_in_log", F.col("_in_log").isNull()),
        ("repeated", F.col("copies") > 1),
        ("unknown_problem", F.col("_catalogue_assignment").isNull()),
        (
            "wrong_assignment",
            F.col("_catalogue_assignment").isNotNull() & (F.col("_catalogue_assignment") != F.col("assignment_id")),
        ),
    ]
    return joined.select(*PAIR, *others, F.col("copies").cast("bigint").alias("copies"), reasons_array(rules).alias("reasons"))


def validate_outcomes(outcomes: DataFrame, problems: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct outcome pairs breaking at least one rule, with copies and reasons."""
    return check_outcomes(outcomes, problems, events).where(F.size("reasons") > 0).select(*PAIR, "copies", "reasons")


VALIDATE_OUTCOMES_SQL = """
WITH o AS (SELECT subject_id, assignment_id, problem_id, COUNT(*) AS copies, ANY_VALUE(attempts) AS attempts,
                  ANY_VALUE(phase) AS phase, BOOL_OR(label IS NOT NULL) AS has_label
           FROM outcomes GROUP BY ALL),
l AS (SELECT DISTINCT subject_id, assignment_id, problem_id FROM event_log),
x AS (SELECT o.subject_id, o.assignment_id, o.problem_id, CAST(o.copies AS BIGINT) AS copies, list_sort(list_filter([
        CASE WHEN o.attempts < 1 THEN 'bad_attempts' END,
        CASE WHEN o.phase IS NULL OR o.phase NOT IN ('early', 'late') THEN 'bad_phase' END,
        CASE WHEN o.phase = 'late' AND o.has_label THEN 'label_on_late' END,
        CASE WHEN o.phase = 'early' AND NOT o.has_label THEN 'missing_label' END,
        CASE WHEN l.subject_id IS NULL THEN 'not_in_log' END,
        CASE WHEN o.copies > 1 THEN 'repeated' END,
        CASE WHEN p.problem_id IS NULL THEN 'unknown_problem' END,
        CASE WHEN p.problem_id IS NOT NULL AND p.assignment_id <> o.assignment_id THEN 'wrong_assignment' END],
        lambda x: x IS NOT NULL)) AS reasons
      FROM o LEFT JOIN problems p ON o.problem_id = p.problem_id
      LEFT JOIN l ON o.subject_id = l.subject_id AND o.assignment_id = l.assignment_id AND o.problem_id = l.problem_id)
SELECT * FROM x WHERE len(reasons) > 0
"""


def attempts_reconciliation(outcomes: DataFrame, events: DataFrame) -> DataFrame:
    """Outcome attempts against logged Compile events per (student, problem) pair."""
    compiles = distinct_events(events, PAIR, where=(F.col("event_type") == COMPILE) & has_keys(*PAIR))
    logged = compiles.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("logged_compiles"))
    reported = outcomes.select(*PAIR, "attempts").distinct().withColumn("_has_outcome", F.lit(True))
    joined = reported.join(logged, PAIR, "full_outer")
    logged_n = F.coalesce("logged_compiles", F.lit(0)).cast("bigint")
    difference = F.col("attempts") - logged_n
    status = (
        F.when(F.col("_has_outcome").isNull(), F.lit("no_outcome"))
        .when(difference == 0, F.lit("match"))
        .when(difference > 0, F.lit("log_short"))
        .otherwise(F.lit("log_long"))
    )
    return joined.select(*PAIR, "attempts", logged_n.alias("logged_compiles"), difference.alias("difference"), status.alias("status"))


ATTEMPTS_RECONCILIATION_SQL = f"""
WITH o AS (SELECT subject_id, assignment_id, problem_id, attempts FROM {DISTINCT_PAIRS} p),
l AS (SELECT subject_id, assignment_id, problem_id, COUNT(*) AS n FROM {DISTINCT_EVENTS} e
      WHERE event_type = 'Compile' AND subject_id IS NOT NULL AND assignment_id IS NOT NULL AND problem_id IS NOT NULL
      GROUP BY ALL)
SELECT COALESCE(o.subject_id, l.subject_id) AS subject_id, COALESCE(o.assignment_id, l.assignment_id) AS assignment_id,
       COALESCE(o.problem_id, l.problem_id) AS problem_id, o.attempts, CAST(COALESCE(l.n, 0) AS BIGINT) AS logged_compiles,
       o.attempts - CAST(COALESCE(l.n, 0) AS BIGINT) AS difference,
       CASE WHEN o.subject_id IS NULL THEN 'no_outcome' WHEN o.attempts = COALESCE(l.n, 0) THEN 'match'
            WHEN o.attempts > COALESCE(l.n, 0) THEN 'log_short' ELSE 'log_long' END AS status
FROM o FULL OUTER JOIN l ON o.subject_id = l.subject_id AND o.assignment_id = l.assignment_id AND o.problem_id = l.problem_id
"""

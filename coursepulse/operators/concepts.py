"""Programming concepts of the problem catalogue, code snapshots and data-set properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.sqltext import DISTINCT_EVENTS, DISTINCT_PAIRS, TIMED_EVENTS
from coursepulse.functions.timeparse import parse_event_time
from coursepulse.operators.events import attach_single_row, count_where, distinct_events, distinct_pairs, has_keys, left_join_keyed
from coursepulse.sources.schemas import CONCEPT_FLAGS

def problem_concepts(problems: DataFrame) -> DataFrame:
    """One row per problem and concept flag set to 1; an unset (NULL) flag gives no row."""
    flags = problems.select("problem_id", "assignment_id", *[F.col(c).cast("int").alias(c) for c in CONCEPT_FLAGS])
    long = flags.unpivot(["problem_id", "assignment_id"], CONCEPT_FLAGS, "concept", "flag")
    return long.where(F.col("flag") == 1).select("problem_id", "assignment_id", "concept")


PROBLEM_CONCEPTS_SQL = "SELECT problem_id, assignment_id, concept FROM (UNPIVOT problems ON {flags} INTO NAME concept VALUE flag) WHERE flag = 1".format(
    flags=", ".join(CONCEPT_FLAGS)
)


def _concept_pairs(problems: DataFrame, outcomes: DataFrame) -> DataFrame:
    concepts = problem_concepts(problems)
    return distinct_pairs(outcomes).join(concepts, ["problem_id", "assignment_id"], "inner")


def concept_success_rates(problems: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per concept: problems requiring it, pairs, students, success, mean attempts, struggle."""
    concepts = problem_concepts(problems)
    per_concept = concepts.groupBy("concept").agg(F.count(F.lit(1)).alias("problems"))
    per_student = _concept_pairs(problems, outcomes).groupBy("concept", "subject_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(F.col("correct_eventually")).alias("solved"),
        F.sum("attempts").alias("attempts_sum"),
        count_where(F.col("label")).alias("struggled"),
        F.count("label").alias("labelled"),
    )
    stats = per_student.groupBy("concept").agg(
        F.sum("n").alias("pairs"),
        F.count(F.lit(1)).alias("students"),
        F.sum("solved").alias("solved"),
        F.sum("attempts_sum").alias("attempts_sum"),
        F.sum("struggled").alias("struggled"),
        F.sum("labelled").alias("labelled"),
    )
    joined = per_concept.join(stats, "concept", "left")
    return joined.select(
        "concept",
        F.col("problems").cast("bigint").alias("problems"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce("students", F.lit(0)).cast("bigint").alias("students"),
        F.try_divide(F.col("solved").cast("double"), F.col("pairs")).alias("success_rate"),
        F.try_divide(F.col("attempts_sum").cast("double"), F.col("pairs")).alias("mean_attempts"),
        F.try_divide(F.col("struggled").cast("double"), F.col("labelled")).alias("struggle_rate"),
    )


CONCEPT_SUCCESS_RATES_SQL = f"""
WITH c AS ({PROBLEM_CONCEPTS_SQL}),
cp AS (SELECT concept, CAST(COUNT(*) AS BIGINT) AS problems FROM c GROUP BY concept),
p AS (SELECT c.concept, o.* FROM {DISTINCT_PAIRS} o JOIN c USING (problem_id, assignment_id)),
s AS (SELECT concept, CAST(COUNT(*) AS BIGINT) AS pairs, CAST(COUNT(DISTINCT subject_id) AS BIGINT) AS students,
             AVG(CAST(correct_eventually AS INTEGER)) AS success_rate, AVG(attempts) AS mean_attempts,
             AVG(CAST(label AS INTEGER)) AS struggle_rate FROM p GROUP BY concept)
SELECT cp.concept, cp.problems, COALESCE(s.pairs, 0) AS pairs, COALESCE(s.students, 0) AS students,
       s.success_rate, s.mean_attempts, s.struggle_rate
FROM cp LEFT JOIN s USING (concept)
"""


def student_concept_mastery(problems: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per (student, concept): problems tried, solved, mastery share and mean attempts."""
    stats = _concept_pairs(problems, outcomes).groupBy("subject_id", "concept").agg(
        F.count(F.lit(1)).alias("tried"),
        count_where(F.col("correct_eventually")).alias("solved"),
        F.avg("attempts").alias("mean_attempts"),
    )
    return stats.select(
        "subject_id", "concept", "tried", "solved", (F.col("solved") / F.col("tried")).alias("mastery"), "mean_attempts"
    )


STUDENT_CONCEPT_MASTERY_SQL = f"""
SELECT o.subject_id, c.concept, CAST(COUNT(*) AS BIGINT) AS tried,
       CAST(COUNT(*) FILTER (WHERE correct_eventually) AS BIGINT) AS solved,
       (COUNT(*) FILTER (WHERE correct_eventually)) / COUNT(*) AS mastery, AVG(attempts) AS mean_attempts
FROM {DISTINCT_PAIRS} o JOIN ({PROBLEM_CONCEPTS_SQL}) c USING (problem_id, assignment_id)
GROUP BY o.subject_id, c.concept
"""

# Identifier columns within which the data set must declare event order consistent.
ORDER_SCOPE = ["AssignmentID", "ProblemID", "SubjectID"]


def dataset_properties(metadata: DataFrame) -> DataFrame:
    """The property table, with ``ordering_ok`` on every row.

    True when IsEventOrderingConsistent is TRUE (any case) and
    EventOrderScopeColumns lists exactly SubjectID, AssignmentID and ProblemID
    separated by ';' in any order.
    """
    consistent = (F.col("property") == "IsEventOrderingConsistent") & (F.upper(F.col("value")) == "TRUE")
    scope = (F.col("property") == "EventOrderScopeColumns") & (
        F.array_sort(F.split(F.col("value"), ";")) == F.array(*[F.lit(c) for c in ORDER_SCOPE])
    )
    check_status = metadata.agg(
        (F.coalesce(F.bool_or(consistent), F.lit(False)) & F.coalesce(F.bool_or(scope), F.lit(False))).alias("ordering_ok")
    )
    return attach_single_row(metadata.select("property", "value"), check_status)


DATASET_PROPERTIES_SQL = """
SELECT property, value,
       COALESCE(BOOL_OR(property = 'IsEventOrderingConsistent' AND upper(value) = 'TRUE') OVER (), false)
       AND COALESCE(BOOL_OR(property = 'EventOrderScopeColumns'
                   AND list_sort(string_split(value, ';')) = ['AssignmentID', 'ProblemID', 'SubjectID']) OVER (), false)
       AS ordering_ok
FROM dataset_metadata
"""


def events_with_code(events: DataFrame, code_states: DataFrame) -> DataFrame:
    """Each distinct event with the source text of its code snapshot, byte for byte."""
    logged = distinct_events(events, ["subject_id", "assignment_id", "problem_id", "event_type", "code_state_id"])
    snapshots = code_states.select("code_state_id", "code", F.lit(True).alias("has_snapshot"))
    joined = left_join_keyed(logged, snapshots, "code_state_id")
    return joined.select(
        "event_id",
        "subject_id",
        "assignment_id",
        "problem_id",
        "event_type",
        "code_state_id",
        "code",
        F.coalesce("has_snapshot", F.lit(False)).alias("has_snapshot"),
    )


EVENTS_WITH_CODE_SQL = f"""
SELECT e.event_id, e.subject_id, e.assignment_id, e.problem_id, e.event_type, e.code_state_id, c.code,
       c.code_state_id IS NOT NULL AS has_snapshot
FROM {DISTINCT_EVENTS} e LEFT JOIN code_states c ON e.code_state_id = c.code_state_id
"""


def learning_curves(problems: DataFrame, outcomes: DataFrame, events: DataFrame) -> DataFrame:
    """Success at the first, second and each further problem that needs a concept, over all students.

    A student's problems are put in order by the first event on each; those without a
    timed event are left out. No student has more problems than the catalogue.
    """
    pair = ["subject_id", "assignment_id", "problem_id"]
    # Copies of an event don't change the earliest time, so they need not be dropped.
    starts = events.where(has_keys(*pair)).groupBy(*pair).agg(F.min(parse_event_time("server_timestamp")).alias("start")).where("start is not null")
    practised = _concept_pairs(problems, outcomes).join(starts, pair)
    order = Window.partitionBy("concept", "subject_id").orderBy("start", "problem_id")
    solved = F.col("correct_eventually")
    return practised.withColumn("opportunity", F.row_number().over(order)).groupBy("concept", "opportunity").agg(
        F.count(F.lit(1)).alias("students"),
        (F.count_if(solved & (F.col("attempts") == 1)) / F.count(F.lit(1))).alias("first_try_rate"),
        (F.count_if(solved) / F.count(F.lit(1))).alias("success_rate"),
        F.avg("attempts").alias("mean_attempts"),
    )


LEARNING_CURVES_SQL = f"""
WITH c AS ({PROBLEM_CONCEPTS_SQL}),
s AS (SELECT subject_id, assignment_id, problem_id, MIN(event_time) AS start FROM {TIMED_EVENTS} t WHERE event_time IS NOT NULL GROUP BY ALL),
p AS (SELECT c.concept, o.*, ROW_NUMBER() OVER (PARTITION BY c.concept, o.subject_id ORDER BY s.start, o.problem_id) AS opportunity
      FROM {DISTINCT_PAIRS} o JOIN c USING (problem_id, assignment_id) JOIN s USING (subject_id, assignment_id, problem_id))
SELECT concept, CAST(opportunity AS INTEGER) AS opportunity, COUNT(*) AS students,
       COUNT(*) FILTER (WHERE attempts = 1 AND correct_eventually) / COUNT(*) AS first_try_rate,
       COUNT(*) FILTER (WHERE correct_eventually) / COUNT(*) AS success_rate, AVG(attempts) AS mean_attempts
FROM p GROUP BY ALL
"""

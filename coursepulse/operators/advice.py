"""What an instructor takes into a talk with a student: the student's record, and what to practise next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.sqltext import DISTINCT_PAIRS
from coursepulse.operators.cohort import STRUGGLE_PROFILE_SQL, struggle_profile
from coursepulse.operators.concepts import STUDENT_CONCEPT_MASTERY_SQL, problem_concepts, student_concept_mastery
from coursepulse.operators.events import attach_single_row, count_where, distinct_pairs
from coursepulse.operators.models import materialise
from coursepulse.operators.ratings import ability_and_difficulty
from coursepulse.operators.timeline import STUDY_SESSIONS_SQL, study_sessions


def or_empty(name: str) -> Column:
    """A column of text lists, empty where it is null."""
    return F.coalesce(name, F.array().cast("array<string>")).alias(name)


def weakest_concepts(problems: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per student, the concepts with the lowest share of solved problems, unless all were solved."""
    own = student_concept_mastery(problems, outcomes).groupBy("subject_id").agg(
        F.min("mastery").alias("lowest"), F.collect_list(F.struct("concept", "mastery")).alias("concepts")
    )
    weak = F.filter("concepts", lambda c: (c["mastery"] == F.col("lowest")) & (F.col("lowest") < 1))
    return own.select("subject_id", F.array_sort(F.transform(weak, lambda c: c["concept"])).alias("weakest_concepts"))


def student_report(roster: DataFrame, outcomes: DataFrame, events: DataFrame, problems: DataFrame, predicted: DataFrame) -> DataFrame:
    """One row for every student found in any of the tables.

    ``predicted`` holds subject_id and predicted_grade of students without a grade. A
    student listed with different grades has none here. Where a table has nothing for a
    student, its figures are null; problems tried and solved are 0 then.
    """
    everyone = reduce(DataFrame.unionByName, [t.select("subject_id") for t in (roster, outcomes, events)]).where("subject_id is not null").distinct()
    grades = roster.groupBy("subject_id").agg(F.when(F.min("grade") == F.max("grade"), F.min("grade")).alias("grade"))
    pairs = distinct_pairs(outcomes).groupBy("subject_id").agg(F.count(F.lit(1)).alias("tried"), count_where(F.col("correct_eventually")).alias("solved"))
    work = study_sessions(events).groupBy("subject_id").agg(F.sum("duration_seconds").alias("time_worked"), F.max("session_end").alias("last_event"))
    parts = [grades, predicted, pairs, struggle_profile(outcomes).select("subject_id", "struggle_rate"), weakest_concepts(problems, outcomes), work]
    joined = reduce(lambda left, right: left.join(right, "subject_id", "left"), parts, everyone)
    return joined.select(
        "subject_id", "grade", "predicted_grade", F.coalesce("tried", F.lit(0)).cast("bigint").alias("tried"), F.coalesce("solved", F.lit(0)).cast("bigint").alias("solved"),
        "struggle_rate", or_empty("weakest_concepts"), "time_worked", "last_event",
    )


#: The report without predicted grades, which come from a fitted model.
STUDENT_RECORD_SQL = f"""
WITH everyone AS (SELECT subject_id FROM roster UNION SELECT subject_id FROM outcomes UNION SELECT subject_id FROM event_log),
g AS (SELECT subject_id, CASE WHEN COUNT(DISTINCT grade) = 1 THEN MIN(grade) END AS grade FROM roster GROUP BY subject_id),
p AS (SELECT subject_id, COUNT(*) AS tried, COUNT(*) FILTER (WHERE correct_eventually) AS solved FROM {DISTINCT_PAIRS} o GROUP BY subject_id),
m AS ({STUDENT_CONCEPT_MASTERY_SQL}),
w AS (SELECT subject_id, list(concept ORDER BY concept) AS concepts FROM m
      WHERE mastery < 1 AND mastery = (SELECT MIN(mastery) FROM m k WHERE k.subject_id = m.subject_id) GROUP BY subject_id),
s AS (SELECT subject_id, SUM(duration_seconds) AS time_worked, MAX(session_end) AS last_event FROM ({STUDY_SESSIONS_SQL}) GROUP BY subject_id)
SELECT subject_id, grade, COALESCE(tried, 0) AS tried, COALESCE(solved, 0) AS solved, struggle_rate, COALESCE(concepts, []) AS weakest_concepts, time_worked, last_event
FROM everyone LEFT JOIN g USING (subject_id) LEFT JOIN p USING (subject_id) LEFT JOIN ({STRUGGLE_PROFILE_SQL}) f USING (subject_id)
LEFT JOIN w USING (subject_id) LEFT JOIN s USING (subject_id) WHERE subject_id IS NOT NULL
"""


def practice_plan(outcomes: DataFrame, problems: DataFrame) -> DataFrame:
    """Per student and unsolved problem: whether it was tried, the chance to solve it, and the concepts it would add.

    Chances come from the ratings of students and problems on one scale. Problems that
    nobody has tried have no rating and are left out, and so are those missing in ``problems``.
    """
    item = F.concat_ws("-", "assignment_id", "problem_id").alias("item")
    ratings = materialise(ability_and_difficulty(outcomes))
    concepts = problem_concepts(problems).groupBy("assignment_id", "problem_id").agg(F.collect_set("concept").alias("concepts"))
    rated = ratings.where("kind = 'problem'").select("item", F.col("rating").alias("difficulty"))
    offered = materialise(
        problems.select("assignment_id", "problem_id", item).distinct().join(rated, "item").join(concepts, ["assignment_id", "problem_id"], "left")
        .withColumn("concepts", or_empty("concepts"))
    )
    # Lists per student are no longer than the catalogue.
    solved = F.col("correct_eventually")
    pairs = distinct_pairs(outcomes.select("subject_id", "assignment_id", "problem_id", "correct_eventually")).select("subject_id", item, "correct_eventually")
    own = pairs.join(offered.select("item", "concepts"), "item").groupBy("subject_id").agg(
        F.collect_set(F.when(solved, F.col("item"))).alias("solved"), F.collect_set(F.when(~solved, F.col("item"))).alias("unsolved"),
        F.array_distinct(F.flatten(F.collect_set(F.when(solved, F.col("concepts"))))).alias("known"),
    )
    students = ratings.where("kind = 'student'").select(F.col("item").alias("subject_id"), F.col("rating").alias("ability")).join(own, "subject_id", "left")
    listed = attach_single_row(students.withColumns({c: or_empty(c) for c in ("solved", "unsolved", "known")}), offered.agg(F.collect_set("item").alias("catalogue")))
    untried = F.array_except("catalogue", F.concat("solved", "unsolved"))
    choices = F.concat(
        F.transform(untried, lambda i: F.struct(i.alias("item"), F.lit(False).alias("tried"))),
        F.transform("unsolved", lambda i: F.struct(i.alias("item"), F.lit(True).alias("tried"))),
    )
    return listed.select("subject_id", "ability", "known", F.inline(choices)).join(offered, "item").select(
        "subject_id", "assignment_id", "problem_id", "tried", (1 / (1 + F.exp(F.col("difficulty") - F.col("ability")))).alias("chance"),
        F.array_sort(F.array_except("concepts", "known")).alias("new_concepts"),
    )

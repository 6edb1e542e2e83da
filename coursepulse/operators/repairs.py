"""The code lines that students took out to make a failing program compile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.sqltext import TIMED_EVENTS
from coursepulse.operators.events import FAILED, SUCCESS, has_keys, timed_events
from coursepulse.operators.models import materialise
from coursepulse.operators.sequence import with_previous_row

PROBLEM = ["assignment_id", "problem_id"]


def code_lines(code: Column) -> Column:
    """The distinct lines of a text without the white space around them; empty ones don't count."""
    return F.array_distinct(F.array_remove(F.transform(F.split(code, "\n"), lambda line: F.trim(line, F.lit(" \t\r"))), ""))


def breaking_lines(events: DataFrame, code_states: DataFrame) -> DataFrame:
    """Per problem and line removed by a repair: repairs, students, and programs that compiled with it.

    A repair is a failed compile directly followed by one that succeeded, of the same
    student on the same problem. A line with many ``repairs`` and few ``compiled`` is a
    likely mistake; one that often compiles was probably only moved or rewritten.
    """
    usable = F.col("compile_result").isin(FAILED, SUCCESS) & has_keys("subject_id", *PROBLEM)
    timed = timed_events(events, ["subject_id", *PROBLEM, "compile_result", "code_state_id"], where=usable)
    by_pair = timed.select("event_id", "event_time", F.struct("subject_id", *PROBLEM).alias("pair"), "compile_result", "code_state_id")
    compiles = with_previous_row(by_pair, "pair", ["compile_result", "code_state_id"])
    repaired = F.col("previous.compile_result") == FAILED
    succeeded = materialise(compiles.where(F.col("compile_result") == SUCCESS).select("pair.*", "code_state_id", repaired.alias("repaired"), F.when(repaired, F.col("previous.code_state_id")).alias("failed")))
    # The texts are sent to their ids once, and all three joins below take them from there.
    texts = code_states.where(F.col("code").isNotNull() & F.col("code_state_id").isNotNull()).select("code_state_id", "code").repartition("code_state_id")
    lines = texts.select("code_state_id", code_lines(F.col("code")).alias("lines"))

    repairs = succeeded.where("repaired").select("subject_id", *PROBLEM, "failed", "code_state_id")
    failed = lines.select(F.col("code_state_id").alias("failed"), F.col("lines").alias("failed_lines"))
    removed = repairs.join(lines, "code_state_id").join(failed, "failed").select("subject_id", *PROBLEM, F.explode(F.array_except("failed_lines", "lines")).alias("line"))
    by_student = removed.groupBy(*PROBLEM, "line", "subject_id").agg(F.count(F.lit(1)).alias("n"))
    counted = by_student.groupBy(*PROBLEM, "line").agg(F.sum("n").alias("repairs"), F.count(F.lit(1)).alias("students"))

    programs = succeeded.select(*PROBLEM, "code_state_id").distinct().join(lines, "code_state_id")
    # Spark would look for programs without lines before it sends the texts, and so send them again.
    compiled = programs.select(*PROBLEM, F.explode_outer("lines").alias("line")).where("line is not null").groupBy(*PROBLEM, "line").agg(F.count(F.lit(1)).alias("compiled"))
    return counted.join(compiled, [*PROBLEM, "line"], "left").select(*PROBLEM, "line", "repairs", "students", F.coalesce("compiled", F.lit(0)).cast("bigint").alias("compiled"))


BREAKING_LINES_SQL = f"""
WITH c AS (
  SELECT *, LAG(compile_result) OVER w AS last_result, LAG(code_state_id) OVER w AS last_state
  FROM {TIMED_EVENTS} t WHERE compile_result IN ('Error', 'Success') AND subject_id IS NOT NULL AND assignment_id IS NOT NULL AND problem_id IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY subject_id, assignment_id, problem_id ORDER BY event_time, event_id)),
l AS (
  SELECT DISTINCT code_state_id, trim(line, ' ' || chr(9) || chr(13)) AS line
  FROM (SELECT code_state_id, unnest(string_split(code, chr(10))) AS line FROM code_states) WHERE trim(line, ' ' || chr(9) || chr(13)) <> ''),
r AS (
  SELECT c.event_id, c.subject_id, c.assignment_id, c.problem_id, l.line
  FROM c JOIN l ON l.code_state_id = c.last_state
  WHERE c.compile_result = 'Success' AND c.last_result = 'Error'
    AND EXISTS (SELECT 1 FROM code_states s WHERE s.code_state_id = c.code_state_id AND s.code IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM l k WHERE k.code_state_id = c.code_state_id AND k.line = l.line)),
p AS (
  SELECT assignment_id, problem_id, line, COUNT(DISTINCT code_state_id) AS compiled
  FROM c JOIN l USING (code_state_id) WHERE compile_result = 'Success' GROUP BY ALL)
SELECT r.assignment_id, r.problem_id, r.line, COUNT(*) AS repairs, COUNT(DISTINCT subject_id) AS students, COALESCE(ANY_VALUE(compiled), 0) AS compiled
FROM r LEFT JOIN p ON p.assignment_id = r.assignment_id AND p.problem_id = r.problem_id AND p.line = r.line GROUP BY ALL
"""

"""Pairs of students whose accepted solutions to the same problem are nearly the same code.

Two solutions are compared as sets of lines. With the lines dealt into groups, sets that
share most of their lines have whole groups in common, so only solutions with such groups
are compared. A problem that everybody solved is spread over as many tasks as it has groups
of lines, and students who handed in the same lines are compared once, as one solution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.operators.events import RUN, has_keys, is_type
from coursepulse.operators.models import materialise

PROBLEM = ["assignment_id", "problem_id"]
#: Least share of common lines, as a fraction of whole numbers so that comparing it is exact.
ALIKE = (4, 5)
#: Sets that may differ in more lines than this share single groups of lines, others pairs of groups.
MOST_IN_PAIRS = 8
#: Students of one solution that a task pairs with others.
STUDENTS_PER_TASK = 500


def accepted_solutions(events: DataFrame, code_states: DataFrame) -> DataFrame:
    """Students with the line set of each accepted solution; a set is named by ``solution``.

    Lines are compared without spaces, tabs and carriage returns; empty ones don't count.
    """
    keys = ["subject_id", *PROBLEM, "code_state_id"]
    accepted = events.where(is_type(RUN) & (F.col("score") == 1.0) & has_keys(*keys)).select(*keys).distinct()
    lines = F.array_remove(F.transform(F.split("code", "\n"), lambda line: F.translate(line, " \t\r", "")), "")
    hashed = F.array_sort(F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line))))
    sets = code_states.where(F.col("code").isNotNull()).select("code_state_id", hashed.alias("lines")).where(F.size("lines") > 0)
    named = accepted.join(sets, "code_state_id").withColumn("solution", F.xxhash64("lines", F.size("lines"), *PROBLEM))
    return named.select("subject_id", *PROBLEM, "solution", "lines")


def signatures(sets: DataFrame) -> DataFrame:
    """(signature, solution, size, parity): two sets of a problem that are alike share a signature.

    Two sets of n and m lines are alike if at most (n + m) / 9 lines are in one of them only.
    With their lines dealt into more groups than that, some group is the same in both. For
    short sets two groups more are made, and a signature covers two groups. One set takes part
    for each number of differences that a set like it may bring. Of longer sets these numbers
    are rounded up, so that few remain.
    """
    part, whole = ALIKE
    most = F.sequence(F.floor(F.col("size") * (whole - part) / whole), F.floor(F.col("size") * (whole - part) / part))
    step = lambda number: F.pow(F.lit(2), F.greatest(F.floor(F.log2(number)) - 2, F.lit(0)))
    rounded = F.array_distinct(F.transform(F.filter(most, lambda number: number > 0), lambda number: (F.ceil(number / step(number)) * step(number)).cast("int")))
    # Each line turns one of 64 bits over, so that at least as many lines differ as bits.
    turned = F.aggregate("lines", F.lit(0).cast("bigint"), lambda bits, line: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(line, 58).cast("int"))))
    sized = sets.select(*PROBLEM, "solution", "lines", F.size("lines").alias("size")).select("*", turned.alias("parity"), F.explode(rounded).alias("differing"))
    in_pairs = F.col("differing") <= MOST_IN_PAIRS
    numbers = F.sequence(F.lit(0), F.col("differing") + in_pairs.cast("int"))
    groups = F.transform(numbers, lambda number: F.xxhash64(F.filter("lines", lambda line: F.pmod(line, F.size(numbers)) == number)))
    grouped = sized.select(*PROBLEM, "solution", "size", "parity", "differing", groups.alias("groups"))
    sign = lambda *of: F.xxhash64(*PROBLEM, "differing", *of, *[F.get("groups", number) for number in of])
    by_two = F.flatten(F.transform(numbers, lambda one: F.transform(F.filter(numbers, lambda other: other > one), lambda other: sign(one, other))))
    signed = F.when(in_pairs, by_two).otherwise(F.transform(numbers, lambda number: sign(number)))
    return grouped.select(F.explode(signed).alias("signature"), "solution", "size", "parity")


def similar_sets(sets: DataFrame) -> DataFrame:
    """(one, other, similarity) for every two different line sets of a problem that are alike.

    ``sets`` holds each problem's line sets once and should be a stored table.
    """
    part, whole = ALIKE
    signed = materialise(signatures(sets))
    one, other = signed.alias("one"), signed.alias("other")
    sizes = F.col("one.size") + F.col("other.size")
    few_differ = (whole + part) * F.bit_count(F.col("one.parity").bitwiseXOR(F.col("other.parity"))) <= (whole - part) * sizes
    near_size = part * F.greatest("one.size", "other.size") <= whole * F.least("one.size", "other.size")
    found = one.join(other, F.col("one.signature") == F.col("other.signature")).where((F.col("one.solution") < F.col("other.solution")) & near_size & few_differ)
    pairs = found.select(F.col("one.solution").alias("one"), F.col("other.solution").alias("other")).distinct()
    own = sets.select(F.col("solution").alias("one"), F.col("lines").alias("own_lines"))
    others = sets.select(F.col("solution").alias("other"), F.col("lines").alias("other_lines"))
    both = F.size(F.array_intersect("own_lines", "other_lines"))
    either = F.size("own_lines") + F.size("other_lines") - F.col("both")
    compared = pairs.join(own, "one").join(others, "other").withColumn("both", both).withColumn("either", either)
    return compared.where(whole * F.col("both") >= part * F.col("either")).select("one", "other", (F.col("both") / F.col("either")).alias("similarity"))


def similar_solutions(events: DataFrame, code_states: DataFrame) -> DataFrame:
    """Every two students with accepted solutions to a problem that share four fifths of their lines.

    One row per problem and pair, with the highest similarity between any solution of
    one student and any of the other.
    """
    solutions = materialise(accepted_solutions(events, code_states))
    sets = materialise(solutions.select(*PROBLEM, "solution", "lines").dropDuplicates(["solution"]))
    students = solutions.select(*PROBLEM, "solution", "subject_id").distinct()
    crowds = students.groupBy("solution").agg(F.ceil(F.count(F.lit(1)) / STUDENTS_PER_TASK).cast("int").alias("groups"))
    grouped = students.join(crowds, "solution").withColumn("group", F.pmod(F.xxhash64("subject_id"), F.col("groups")).cast("int"))
    itself = crowds.where("solution is not null").select(F.col("solution").alias("one"), F.col("solution").alias("other"), F.lit(1.0).alias("similarity"))
    links = itself.unionByName(similar_sets(sets)).join(crowds.withColumnRenamed("solution", "other"), "other")
    # Each student of one solution meets the other solution's students group by group.
    ones = links.withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).drop("groups").join(
        students.select(F.col("solution").alias("one"), F.col("subject_id").alias("x")), "one"
    )
    others = grouped.select(*PROBLEM, F.col("solution").alias("other"), "group", F.col("subject_id").alias("y"))
    pairs = ones.join(others, ["other", "group"]).where((F.col("x") < F.col("y")) | ((F.col("x") > F.col("y")) & (F.col("one") != F.col("other"))))
    return pairs.groupBy(*PROBLEM, F.least("x", "y").alias("student_a"), F.greatest("x", "y").alias("student_b")).agg(F.max("similarity").alias("similarity"))


SIMILAR_SOLUTIONS_SQL = r"""
WITH solutions AS (
  SELECT DISTINCT assignment_id, problem_id, subject_id, code_state_id FROM event_log
  WHERE event_type = 'Run.Program' AND score = 1.0 AND subject_id IS NOT NULL AND assignment_id IS NOT NULL AND problem_id IS NOT NULL),
lines AS (
  SELECT DISTINCT s.*, translate(line, ' ' || chr(9) || chr(13), '') AS line
  FROM solutions s JOIN (SELECT code_state_id, unnest(string_split(code, chr(10))) AS line FROM code_states) c USING (code_state_id)
  WHERE translate(line, ' ' || chr(9) || chr(13), '') <> ''),
sizes AS (SELECT subject_id, assignment_id, problem_id, code_state_id, COUNT(*) AS n FROM lines GROUP BY ALL),
shared AS (
  SELECT a.assignment_id, a.problem_id, a.subject_id AS student_a, b.subject_id AS student_b, a.code_state_id AS code_a, b.code_state_id AS code_b, COUNT(*) AS n
  FROM lines a JOIN lines b ON a.assignment_id = b.assignment_id AND a.problem_id = b.problem_id AND a.line = b.line AND a.subject_id < b.subject_id
  GROUP BY ALL)
SELECT s.assignment_id, s.problem_id, s.student_a, s.student_b, MAX(s.n / (a.n + b.n - s.n)) AS similarity
FROM shared s JOIN sizes a ON a.subject_id = student_a AND a.assignment_id = s.assignment_id AND a.problem_id = s.problem_id AND a.code_state_id = code_a
JOIN sizes b ON b.subject_id = student_b AND b.assignment_id = s.assignment_id AND b.problem_id = s.problem_id AND b.code_state_id = code_b
WHERE 5 * s.n >= 4 * (a.n + b.n - s.n) GROUP BY ALL
"""

"""Rate students and problems on one scale from who solved what.

A student of ability a solves a problem of difficulty d with the chance
1 / (1 + exp(d - a)). The ratings make the outcomes most likely, less half their summed
squares, which keeps them finite for students who solved everything or nothing.

There are many students but only a catalogue of problems. For given difficulties each
student's best ability follows from that student's own rows, so tasks find abilities
where the rows lie and sum up what they mean for the difficulties: one number per
problem and one per two problems. Newton's method on the driver then moves the
difficulties until they stand still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.operators.events import distinct_pairs
from coursepulse.operators.models import materialise

#: The difficulties have settled when no step is larger.
TOLERANCE = 1e-11
STUDENTS_AT_ONCE = 1000


def _abilities(student: np.ndarray, problem: np.ndarray, solved: np.ndarray, difficulty: np.ndarray, students: int) -> np.ndarray:
    """The most likely ability of each student for given difficulties."""
    ability = np.zeros(students)
    for _ in range(200):
        chance = 1 / (1 + np.exp(difficulty[problem] - ability[student]))
        slope = np.bincount(student, solved - chance, students) - ability
        bend = 1 + np.bincount(student, chance * (1 - chance), students)
        step = np.clip(slope / bend, -1, 1)
        ability += step
        if np.abs(step).max(initial=0) < 1e-14 * (1 + np.abs(ability).max(initial=0)):
            break
    return ability


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Student number, problem number and outcome of every pair in a batch of students."""
    problems, solved = batch.column("problems"), batch.column("solved")
    student = np.repeat(np.arange(batch.num_rows), np.diff(problems.offsets.to_numpy()))
    return student, problems.flatten().to_numpy(), solved.flatten().to_numpy(zero_copy_only=False).astype(float)


def _slope_and_bend(students: DataFrame, difficulty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the penalised log-likelihood by difficulty, abilities following along."""
    size = len(difficulty)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, bend = np.zeros(size), np.zeros((size, size))
        for whole in batches:
            for start in range(0, whole.num_rows, STUDENTS_AT_ONCE):
                batch = whole.slice(start, STUDENTS_AT_ONCE)
                student, problem, solved = _flat(batch)
                ability = _abilities(student, problem, solved, difficulty, batch.num_rows)
                chance = 1 / (1 + np.exp(difficulty[problem] - ability[student]))
                weight = chance * (1 - chance)
                slope += np.bincount(problem, chance - solved, size)
                weights = np.zeros((batch.num_rows, size))
                weights[student, problem] = weight
                bend -= np.diag(weights.sum(axis=0)) - weights.T @ (weights / (1 + weights.sum(axis=1))[:, None])
        values = np.concatenate([slope, bend.ravel()])
        cells = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(values[cells])], names=["cell", "value"])

    sums = students.select("problems", "solved").mapInArrow(partial, "cell bigint, value double").groupBy("cell").agg(F.sum("value"))
    values = np.zeros(size * (size + 1))
    for cell, value in sums.collect():  # as many as the catalogue has pairs of problems
        values[cell] = value
    return values[:size] - difficulty, values[size:].reshape(size, size) - np.eye(size)


def ability_and_difficulty(outcomes: DataFrame) -> DataFrame:
    """One row per student and per problem: kind, item, pairs, solved and rating.

    A student's rating is the ability, a problem's the difficulty. Memory grows with the
    square of the number of problems, so the catalogue should have thousands at most.
    """
    spark = outcomes.sparkSession
    item = F.concat_ws("-", "assignment_id", "problem_id")
    pairs = distinct_pairs(outcomes.select("subject_id", "assignment_id", "problem_id", "correct_eventually"))
    rows = materialise(pairs.select("subject_id", item.alias("item"), F.col("correct_eventually").cast("boolean").alias("correct")))
    counts = rows.groupBy("item").agg(F.count(F.lit(1)).alias("pairs"), F.count_if("correct").alias("solved"))
    catalogue = sorted(tuple(r) for r in counts.collect())
    numbers = spark.createDataFrame([(name, i) for i, (name, _, _) in enumerate(catalogue)], "item string, problem int")
    # One row per student, which can't be longer than the catalogue.
    students = materialise(
        rows.join(F.broadcast(numbers), "item").groupBy("subject_id").agg(F.sort_array(F.collect_list(F.struct("problem", "correct"))).alias("own"))
        .select("subject_id", F.col("own.problem").alias("problems"), F.col("own.correct").alias("solved"))
    )
    difficulty = np.zeros(len(catalogue))
    for _ in range(100):
        if not len(difficulty):
            break
        slope, bend = _slope_and_bend(students, difficulty)
        step = np.linalg.solve(-bend, slope)
        largest = np.abs(step).max()
        difficulty = difficulty + step * min(1, 2 / largest if largest else 1)
        if largest < TOLERANCE:
            break
    else:
        raise ArithmeticError("the ratings did not settle")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ability = _abilities(*_flat(batch), difficulty, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ability)], names=[*batch.schema.names, "rating"])

    rated = students.mapInArrow(rate, "subject_id string, problems array<int>, solved array<boolean>, rating double").select(
        F.lit("student").alias("kind"), F.col("subject_id").alias("item"), F.size("problems").cast("bigint").alias("pairs"),
        F.size(F.filter("solved", lambda s: s)).cast("bigint").alias("solved"), "rating",
    )
    problems = [("problem", name, n, solved, float(d)) for (name, n, solved), d in zip(catalogue, difficulty)]
    return rated.unionByName(spark.createDataFrame(problems, "kind string, item string, pairs bigint, solved bigint, rating double"))

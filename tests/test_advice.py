"""Student records, practice plans and the lines that repairs remove."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same_rows, duckdb_for
from coursepulse.operators import advice, repairs
from coursepulse.operators.ratings import ability_and_difficulty
from coursepulse.sources.dataset import load_table
from coursepulse.sources.schemas import CONCEPT_FLAGS

OUTCOMES = "subject_id string, assignment_id bigint, problem_id bigint, correct_eventually boolean, attempts bigint, phase string, label boolean"
EVENTS = "event_id bigint, subject_id string, assignment_id bigint, problem_id bigint, code_state_id string, compile_result string, server_timestamp string"


@pytest.mark.parametrize("name", ["odd_dir", "small_dir"])
def test_student_records_equal_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    roster, outcomes, events, problems = (load_table(spark, folder, t) for t in ("roster", "outcomes", "event_log", "problems"))
    nobody = spark.createDataFrame([], "subject_id string, predicted_grade double")
    found = advice.student_report(roster, outcomes, events, problems, nobody)
    assert found.where("predicted_grade is not null").isEmpty()
    assert_same_rows(found.drop("predicted_grade"), duckdb_for(folder), advice.STUDENT_RECORD_SQL)


def catalogue(spark, concepts):
    """Made-up problems: {(assignment, problem): names of the concepts it needs}."""
    rows = [(a, p, *[1 if flag in needed else None for flag in CONCEPT_FLAGS]) for (a, p), needed in concepts.items()]
    return spark.createDataFrame(rows, "assignment_id bigint, problem_id bigint, " + ", ".join(f"`{c}` int" for c in CONCEPT_FLAGS))


def test_practice_plan_equals_a_plain_version(spark):
    concepts = {(1, 1): {"if_else"}, (1, 2): {"if_else", "for_loop"}, (2, 3): {"for_loop", "math_mod"}, (2, 4): set(), (2, 5): {"while_loop"}}
    # Nobody tried problem 5; problem 9 isn't in the catalogue.
    pairs = {("a", 1, 1): True, ("a", 1, 2): False, ("b", 1, 1): False, ("b", 2, 9): True, ("c", 2, 3): True, ("c", 1, 2): True, ("c", 1, 1): True, ("c", 2, 4): True, ("d", 2, 9): False}
    rows = [(*pair, solved, 2, "early", None) for pair, solved in pairs.items()]
    outcomes = spark.createDataFrame(rows + rows[:3], OUTCOMES)
    rating = {(r["kind"], r["item"]): r["rating"] for r in ability_and_difficulty(outcomes).collect()}
    expected = {}
    for student in "abcd":
        solved = {(a, p) for (s, a, p), done in pairs.items() if s == student and done}
        known = set().union(*[concepts.get(problem, set()) for problem in solved])
        for (a, p), needed in concepts.items():
            if (a, p) not in solved and ("problem", f"{a}-{p}") in rating:
                chance = 1 / (1 + math.exp(rating["problem", f"{a}-{p}"] - rating["student", student]))
                expected[student, a, p] = ((student, a, p) in pairs, pytest.approx(chance), sorted(needed - known))
    found = advice.practice_plan(outcomes, catalogue(spark, concepts)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected) == 11
    assert advice.practice_plan(outcomes.limit(0), catalogue(spark, concepts)).count() == 0


@pytest.mark.parametrize("name", ["odd_dir", "small_dir"])
def test_breaking_lines_equal_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    found = repairs.breaking_lines(load_table(spark, folder, "event_log"), load_table(spark, folder, "code_states"))
    assert_same_rows(found, duckdb_for(folder), repairs.BREAKING_LINES_SQL)


def test_only_direct_repairs_count_and_layout_does_not(spark):
    codes = {"bad": "int x\n  y = 1;\n\ty = 1;\r\n", "good": "y = 1;\nint x;", "other": "int x\nz", "gone": None}
    steps = [
        ("a", "bad", "Error"), ("a", "good", "Success"), ("a", "bad", "Error"), ("a", "other", "Error"), ("a", "good", "Success"),
        ("b", "bad", "Error"), ("b", None, None), ("b", "good", "Success"), ("b", "gone", "Error"), ("b", "good", "Success"), ("b", "other", "Success"),
    ]
    rows = [(i, student, 1, 1, state, result, f"2026-02-01T10:00:{i // 2:02d}") for i, (student, state, result) in enumerate(steps)]
    rows += [(50, "b", 1, 1, "other", "Error", "n/a"), (51, None, 1, 1, "bad", "Error", "2026-02-01T10:00:00")]
    events = spark.createDataFrame(rows + rows[:4], EVENTS)
    found = repairs.breaking_lines(events, spark.createDataFrame(list(codes.items()), "code_state_id string, code string"))
    assert {r["line"]: (r["repairs"], r["students"], r["compiled"]) for r in found.collect()} == {"int x": (3, 2, 1), "z": (1, 1, 1)}


def test_code_texts_are_shuffled_once(spark, tiny_dir):
    from coursepulse.operators.repairs import breaking_lines
    from coursepulse.sources.dataset import load_table

    found = breaking_lines(load_table(spark, tiny_dir, "event_log"), load_table(spark, tiny_dir, "code_states"))
    execution = found._jdf.queryExecution()
    execution.toRdd().count()
    final = execution.executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("ReusedExchange") == 2 and final.count("FileScan parquet") == 1

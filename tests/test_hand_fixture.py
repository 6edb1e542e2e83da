"""A small hand-worked course: expected values computed by hand from the definitions.

All rows are made up for the test. The log holds a redelivered copy (event 3),
an event without a student (event 10), a run without a problem (event 9), an
unscored run (event 4), ties in time, and runs on both sides of the New York
spring-forward switch of 10 March 2019.
"""

from __future__ import annotations

import pytest

from coursepulse.operators import charts, problems, students, timeline
from coursepulse.sources.dataset import bind_schema

EVENTS = [
    (1, "a", 1, 1, "c1", "Compile", None, "2019-03-10T06:59:00", "Error"),
    (2, "a", 1, 1, "c1", "Compile.Error", None, "2019-03-10T06:59:00", None),
    (3, "a", 1, 1, "c1", "Compile.Error", None, "2019-03-10T06:59:00", None),
    (3, "a", 1, 1, "c1", "Compile.Error", None, "2019-03-10T06:59:00", None),
    (4, "a", 1, 1, "c2", "Run.Program", None, "2019-03-10T06:59:00", None),
    (5, "a", 1, 1, "c3", "Compile", None, "2019-03-10T07:00:00", "Success"),
    (6, "a", 1, 1, "c3", "Run.Program", 1.0, "2019-03-10T07:00:00", None),
    (7, "b", 1, 1, "c4", "Compile", None, "2019-03-11T12:00:00", "Success"),
    (8, "b", 1, 2, "c5", "Run.Program", 0.5, "2019-03-11T12:00:30", None),
    (9, "c", 1, None, "c6", "Run.Program", 0.0, "2019-03-12T03:00:00", None),
    (10, None, 1, 1, "c7", "Compile", None, "2019-03-12T03:00:00", "Error"),
]

ROSTER = [("a", 0.3), ("b", 0.8), ("b", 0.8), ("d", 0.0)]

OUTCOMES = [
    ("a", 1, 1, 2, True, False, "early"),
    ("b", 1, 2, 1, False, True, "early"),
    ("a", 4, 9, 3, True, None, "late"),
    ("b", 4, 9, 5, False, None, "late"),
    ("b", 4, 9, 5, False, None, "late"),
]


@pytest.fixture(scope="module")
def tables(spark):
    events = spark.createDataFrame(
        [(e[0], e[1], e[2], e[3], e[4], e[5], e[6], e[7], "0", e[8]) for e in EVENTS],
        "event_id bigint, subject_id string, assignment_id bigint, problem_id bigint, code_state_id string, "
        "event_type string, score double, server_timestamp string, server_timezone string, compile_result string",
    )
    roster = spark.createDataFrame(ROSTER, "subject_id string, grade double")
    outcomes = spark.createDataFrame(
        OUTCOMES,
        "subject_id string, assignment_id bigint, problem_id bigint, attempts bigint, correct_eventually boolean, "
        "label boolean, phase string",
    )
    return bind_schema(events, "event_log"), bind_schema(roster, "roster"), bind_schema(outcomes, "outcomes")


def _by_key(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in df.collect()}


def test_problem_reports(tables):
    events, _, outcomes = tables
    failed = _by_key(problems.problem_failed_compiles(events), "assignment_id", "problem_id")
    assert failed == {(1, 1): {"assignment_id": 1, "problem_id": 1, "students_failing": 1, "mean_failed_compiles": 1.0}}
    totals = _by_key(problems.problem_total_failed_compiles(events), "assignment_id", "problem_id")
    assert totals[(1, 1)]["failed_compiles"] == 2 and totals[(1, 1)]["rank"] == 1
    struggle = _by_key(problems.problem_struggle(events), "assignment_id", "problem_id")
    assert (struggle[(1, 1)]["mean_events"], struggle[(1, 1)]["mean_failed_compiles"], struggle[(1, 1)]["stacked_total"]) == (3.5, 1.0, 4.5)
    assert (struggle[(1, 2)]["mean_events"], struggle[(1, 2)]["mean_failed_compiles"]) == (1.0, 0.0)
    assert struggle[(1, 1)]["problem_label"] == "1-1"
    attempts = _by_key(problems.problem_attempts(outcomes), "assignment_id", "problem_id")
    assert {k: v["mean_attempts"] for k, v in attempts.items()} == {(1, 1): 2.0, (1, 2): 1.0, (4, 9): 4.0}


def test_runs_by_new_york_hour(tables):
    events, _, _ = tables
    assert _by_key(charts.runs_by_hour(events), "hour") == {
        1: {"hour": 1, "runs": 1},
        3: {"hour": 3, "runs": 1},
        8: {"hour": 8, "runs": 1},
        23: {"hour": 23, "runs": 1},
    }


def test_activity_features(tables):
    events, _, _ = tables
    got = {k: [v[c] for c in students.ACTIVITY_COLUMNS] for k, v in _by_key(students.activity_features(events), "subject_id").items()}
    assert got == {
        "a": [1.0, 2, 1, 2, 2, 0.5, 12.0, 60.0],
        "b": [0.5, 0, 2, 1, 1, 1.0, 30.0, 30.0],
        "c": [0.0, 0, 0, 1, 0, None, None, 0.0],
    }


def test_behaviour_features(tables):
    events, _, _ = tables
    got = _by_key(students.behaviour_features(events), "subject_id")
    assert abs(got["a"]["error_rate"] - 1 / 3) < 1e-12
    assert (got["a"]["runs_per_problem"], got["a"]["avg_score"]) == (2.0, 0.5)
    assert (got["b"]["error_rate"], got["b"]["runs_per_problem"], got["b"]["avg_score"]) == (0.0, 0.5, 0.5)
    assert (got["c"]["error_rate"], got["c"]["runs_per_problem"], got["c"]["avg_score"]) == (0.0, 1.0, 0.0)


def test_feature_table_keeps_roster_rows(tables):
    events, roster, outcomes = tables
    rows = students.student_feature_table(roster, outcomes, events).collect()
    assert sorted(r["subject_id"] for r in rows) == ["a", "b", "b", "d"]
    d = [r for r in rows if r["subject_id"] == "d"][0]
    assert all(d[c] is None for c in students.FEATURE_COLUMNS)
    b = [r for r in rows if r["subject_id"] == "b"][0]
    assert (b["attempts_early"], b["correct_eventually_early"], b["attempts_late"]) == (1.0, 0.0, 5.0)


def test_gaps_sessions_and_progression(tables):
    events, _, _ = tables
    gaps = {r["event_id"]: r["gap_seconds"] for r in students.event_gaps(events).collect()}
    assert gaps == {1: None, 2: 0.0, 3: 0.0, 4: 0.0, 5: 60.0, 6: 0.0, 7: None, 8: 30.0, 9: None}
    sessions = timeline.study_sessions(events).collect()
    assert sorted((r["subject_id"], r["events"], r["runs"], r["problems"], r["duration_seconds"]) for r in sessions) == [
        ("a", 6, 2, 1, 60.0),
        ("b", 2, 1, 2, 30.0),
        ("c", 1, 1, 0, 0.0),
    ]
    progression = _by_key(timeline.score_progression(events), "subject_id", "problem_id")
    assert progression[("a", 1)]["runs"] == 1 and progression[("a", 1)]["first_score"] == 1.0
    solve = _by_key(timeline.time_to_first_success(events), "subject_id", "problem_id")
    assert solve[("a", 1)]["seconds_to_success"] == 60.0 and solve[("a", 1)]["runs_before_success"] == 1
    assert solve[("b", 2)]["first_success"] is None and solve[("b", 2)]["runs_before_success"] == 1

"""Survival of unsolved problems and event transitions against SQL and plain Python."""

from __future__ import annotations

import collections
import random

import pytest

from conftest import assert_same_rows, duckdb_for
from coursepulse.operators import pacing
from coursepulse.sources.dataset import load_table

EVENTS = "event_id bigint, subject_id string, assignment_id bigint, problem_id bigint, event_type string, score double, server_timestamp string"


@pytest.mark.parametrize("name", ["odd_dir", "small_dir"])
@pytest.mark.parametrize(
    "analysis,sql", [(pacing.time_to_solve_survival, pacing.TIME_TO_SOLVE_SURVIVAL_SQL), (pacing.event_transitions, pacing.EVENT_TRANSITIONS_SQL)], ids=["survival", "transitions"]
)
def test_equals_sql(spark, request, name, analysis, sql):
    folder = request.getfixturevalue(name)
    assert_same_rows(analysis(load_table(spark, folder, "event_log")), duckdb_for(folder), sql)


def test_survival_with_ties_and_open_ends(spark):
    """Durations in whole minutes, so that many students tie, some of them without a solution."""
    rng = random.Random(2)
    events, durations = [], []
    for s in range(200):
        minutes, solved = rng.randrange(12), rng.random() < 0.6
        durations.append((60.0 * minutes, solved))
        events.append((2 * s, f"s{s}", 1, 7, "Session", None, "2026-02-03T10:00:00"))
        events.append((2 * s + 1, f"s{s}", 1, 7, "Run.Program", 1.0 if solved else 0.5, f"2026-02-03T10:{minutes:02}:00"))
    share, expected = 1.0, []
    for seconds in sorted({t for t, solved in durations if solved}):
        at_risk = sum(t >= seconds for t, _ in durations)
        solved = sum(t == seconds and done for t, done in durations)
        share *= 1 - solved / at_risk
        expected.append((len(expected) + 1, seconds, at_risk, solved, pytest.approx(share, abs=1e-12)))
    found = pacing.time_to_solve_survival(spark.createDataFrame(events, EVENTS)).orderBy("step").collect()
    assert [tuple(r)[2:] for r in found] == expected


def test_busy_student_is_split_without_losing_a_transition(spark):
    rng = random.Random(3)
    events = [(i, "busy", 1, 7, rng.choice("ABC"), None, f"2026-02-03T10:{i // 60 % 60:02}:{i % 60:02}") for i in range(3000)]
    order = [e[4] for e in sorted(events, key=lambda e: (e[6], e[0]))]
    found = pacing.event_transitions(spark.createDataFrame(events, EVENTS)).collect()
    assert {(r["from_type"], r["to_type"]): r["transitions"] for r in found} == collections.Counter(zip(order, order[1:]))
    assert all(r["students"] == 1 for r in found)

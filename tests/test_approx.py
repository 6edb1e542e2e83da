"""Bounded-memory estimates against exact answers computed by brute force in DuckDB."""

from __future__ import annotations

import math
import random

from conftest import duckdb_for
from coursepulse.functions.sqltext import TIMED_EVENTS, new_york
from coursepulse.operators import approx as A
from coursepulse.operators import timeline as L
from coursepulse.plans import more_jobs as J


def _within(estimate, exact, rel=0.05):
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= rel * exact


def test_students_per_problem(spark, small_dir):
    exact = dict(
        ((a, p), n)
        for a, p, n in duckdb_for(small_dir).execute(
            "SELECT assignment_id, problem_id, COUNT(DISTINCT subject_id) FROM event_log "
            "WHERE subject_id IS NOT NULL AND assignment_id IS NOT NULL AND problem_id IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    got = {(r[0], r[1]): r[2] for r in J.run_approx_students_per_problem(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert _within(got[key], n), (key, got[key], n)


def test_students_estimate_large_group(spark):
    rows = [(f"{i:032x}",) for i in range(20000)] * 2
    df = spark.createDataFrame(rows, "subject_id string").selectExpr("subject_id", "1L AS assignment_id", "7L AS problem_id")
    est = A.approx_students_per_problem(df).first()["students_estimate"]
    assert abs(est - 20000) <= 0.05 * 20000


def test_daily_active_students(spark, small_dir):
    exact = {
        d: (n, e)
        for d, n, e in duckdb_for(small_dir).execute(
            f"SELECT CAST({new_york('event_time')} AS DATE), COUNT(DISTINCT subject_id), COUNT(*) FROM {TIMED_EVENTS} t "
            "WHERE subject_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1"
        ).fetchall()
    }
    got = {r["day"]: (r["students_estimate"], r["events"]) for r in J.run_approx_daily_active_students(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for day, (n, e) in exact.items():
        assert _within(got[day][0], n)
        assert got[day][1] == e


def _rank_ok(values, value, p):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_score_quantiles(spark, small_dir):
    con = duckdb_for(small_dir)
    scores = {}
    for hour, score in con.execute(
        f"SELECT CAST(hour({new_york('event_time')}) AS INTEGER), score FROM {TIMED_EVENTS} t "
        "WHERE event_type = 'Run.Program' AND score IS NOT NULL AND event_time IS NOT NULL"
    ).fetchall():
        scores.setdefault(hour, []).append(score)
    got = J.run_approx_score_quantiles_by_hour(spark, small_dir).collect()
    assert {r["hour"] for r in got} == set(scores)
    for r in got:
        vals = scores[r["hour"]]
        assert r["n"] == len(vals)
        assert r["q1"] <= r["median"] <= r["q3"]
        for p, key in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_ok(vals, r[key], p)


def test_time_to_solve_quantiles(spark, small_dir):
    solve = L.time_to_first_success(J.load_table(spark, small_dir, "event_log"))
    values = {}
    for r in solve.where("seconds_to_success IS NOT NULL").collect():
        values.setdefault((r["assignment_id"], r["problem_id"]), []).append(r["seconds_to_success"])
    got = A.approx_time_to_solve_quantiles(solve).collect()
    assert {(r[0], r[1]) for r in got} == set(values)
    for r in got:
        vals = values[(r["assignment_id"], r["problem_id"])]
        assert r["solved"] == len(vals)
        assert r["p50"] <= r["p90"]
        assert _rank_ok(vals, r["p50"], 0.5) and _rank_ok(vals, r["p90"], 0.9)


def test_frequent_problems(spark, small_dir):
    con = duckdb_for(small_dir)
    counts = dict(con.execute("SELECT problem_id, COUNT(*) FROM event_log WHERE problem_id IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r[0]: r[1] for r in J.run_frequent_problems(spark, small_dir).collect()}
    assert got == {problem: n for problem, n in counts.items() if n >= 0.05 * total}


def test_frequent_problems_many_values_any_order(spark):
    rng = random.Random(4)
    rows = [(1,)] * 3000 + [(2,)] * 1200 + [(3,)] * 900 + [(rng.randint(10, 5000),) for _ in range(15000)]
    for seed in (1, 2):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "problem_id bigint").repartition(3 + seed)
        assert {r[0]: r[1] for r in A.frequent_problems(df).collect()} == {1: 3000, 2: 1200}

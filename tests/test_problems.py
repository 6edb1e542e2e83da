"""Per-problem reports against their DuckDB expected-result SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duckdb_for
from coursepulse.operators import problems as P
from coursepulse.plans import problem_jobs as J

CASES = [
    (J.run_problem_failed_compiles, P.PROBLEM_FAILED_COMPILES_SQL),
    (J.run_problem_compile_burden, P.PROBLEM_COMPILE_BURDEN_SQL),
    (J.run_early_problem_signals, P.EARLY_PROBLEM_SIGNALS_SQL),
    (J.run_top_problems_by_failed_compiles, P.TOP_PROBLEMS_BY_FAILED_COMPILES_SQL),
    (J.run_problem_attempts, P.PROBLEM_ATTEMPTS_SQL),
    (J.run_top_problems_by_attempts, P.TOP_PROBLEMS_BY_ATTEMPTS_SQL),
    (J.run_problem_total_failed_compiles, P.PROBLEM_TOTAL_FAILED_COMPILES_SQL),
    (J.run_problem_submissions, P.PROBLEM_SUBMISSIONS_SQL),
    (J.run_problem_struggle, P.PROBLEM_STRUGGLE_SQL),
    (J.run_problem_difficulty_report, P.PROBLEM_DIFFICULTY_REPORT_SQL),
    (J.run_problem_summary, P.PROBLEM_SUMMARY_SQL),
    (J.run_assignment_summary, P.ASSIGNMENT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), duckdb_for(small_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duckdb_for(odd_dir), sql)


def test_failed_compiles_at_least_one(spark, small_dir):
    df = J.run_problem_failed_compiles(spark, small_dir)
    assert df.where("mean_failed_compiles < 1").count() == 0

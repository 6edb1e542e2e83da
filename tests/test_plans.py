"""Physical-plan properties of every batch job: built-in expressions only, bounded global windows."""

from __future__ import annotations

import re

import pytest

from coursepulse.plans import model_jobs, more_jobs, problem_jobs, student_jobs

# Jobs whose only unpartitioned windows run over inputs of bounded size: the k
# rows kept by a top-k, the histogram of distinct counts, the 65,536 hash
# buckets of the split, 12 feature importances, at most k clusters.
BOUNDED_GLOBAL_WINDOWS = {
    "run_top_problems_by_failed_compiles",
    "run_top_problems_by_attempts",
    "run_problem_total_failed_compiles",
    "run_feature_preview",
    "run_holdout_split",
    "run_forest_grade_model",
    "run_actual_vs_predicted",
    "run_grade_model_metrics",
    "run_linear_grade_model",
    "run_linear_model_metrics",
    "run_early_warning_grade_model",
    "run_early_warning_metrics",
    "run_struggle_classifier",
    "run_struggle_classifier_accuracy",
    "run_feature_importances",
    "run_grade_insight_report",
    "run_student_segments",
    "run_cluster_summary",
    "run_segment_grades",
}
# The one job that runs Python inside tasks: per-partition Misra-Gries summaries.
PYTHON_IN_TASKS = {"run_frequent_problems"}


def _jobs():
    for module in (problem_jobs, student_jobs, more_jobs, model_jobs):
        for name in sorted(dir(module)):
            job = getattr(module, name)
            if name.startswith("run_") and getattr(job, "__module__", None) == module.__name__:
                yield name, job


@pytest.mark.parametrize("name,job", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_plan_properties(spark, tiny_dir, name, job):
    plan = job(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in PYTHON_IN_TASKS:
        assert "MapInPandas" not in plan and "PythonUDF" not in plan
    global_windows = re.findall(r"Window \[.*?\], \[\], \[", plan)
    if name not in BOUNDED_GLOBAL_WINDOWS:
        assert not global_windows, global_windows[:1]


def test_scans_prune_and_push_down(spark, tiny_dir):
    plan = problem_jobs.run_problem_failed_compiles(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(compile_result), EqualTo(compile_result,Error)" in plan
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "server_timestamp" not in scanned and "code_state_id" not in scanned and "event_id" in scanned


def test_command_line_runs_a_job(tiny_dir, tmp_path):
    from coursepulse.__main__ import available_jobs, main

    assert "problem_struggle" in available_jobs() and "stream_runs_by_hour" in available_jobs()
    out = tmp_path / "struggle"
    assert main(["run", "problem_struggle", "--data", tiny_dir, "--out", str(out)]) == 0
    assert any(p.suffix == ".parquet" for p in out.iterdir())


def test_weekly_activity_reads_the_log_once(spark, tiny_dir):
    plan = more_jobs.run_weekly_active_students(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "event_log" in line]
    assert len(scans) == 1, scans

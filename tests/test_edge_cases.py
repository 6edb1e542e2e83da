"""Edge cases on small built inputs: band edges, constant columns, ties, flipped labels, empty input."""

from __future__ import annotations

from pyspark.sql import functions as F

from coursepulse.functions.boxstats import box_stats
from coursepulse.operators import charts, models, problems, students
from coursepulse.operators.ranking import top_k
from coursepulse.sources.dataset import bind_schema
from coursepulse.sources.schemas import SCHEMAS

EVENT_SCHEMA = (
    "event_id bigint, subject_id string, assignment_id bigint, problem_id bigint, code_state_id string, "
    "event_type string, score double, server_timestamp string, server_timezone string, compile_result string"
)


def _events(spark, rows):
    return bind_schema(spark.createDataFrame(rows, EVENT_SCHEMA), "event_log")


def test_null_compile_result_and_only_malformed_times(spark):
    # Made-up events: a Compile without a result counts as a failed-to-succeed compile;
    # student y has only unreadable times.
    events = _events(
        spark,
        [
            (1, "x", 1, 1, "c1", "Compile", None, "2026-02-03T10:00:00", "0", "Success"),
            (2, "x", 1, 1, "c2", "Compile", None, "2026-02-03T10:01:00", "0", None),
            (3, "y", 1, 1, "c3", "Compile", None, "n/a", "0", "Success"),
            (4, "y", 1, 2, "c4", "Run.Program", 0.25, "2026-02-30T10:00:00", "0", None),
        ],
    )
    got = {r["subject_id"]: r for r in students.activity_features(events).collect()}
    assert got["x"]["compile_success_rate"] == 0.5 and got["x"]["total_active_duration"] == 60.0
    assert got["y"]["total_active_duration"] is None and got["y"]["avg_time_between_events"] is None
    assert got["y"]["unique_problems_attempted"] == 2 and got["y"]["avg_score"] == 0.25
    times = {r["subject_id"]: r for r in students.time_features(events).collect()}
    assert times["y"]["timed_events"] == 0 and times["y"]["first_event"] is None


def test_constant_columns(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 5.0, None), ("b", 2.0, 5.0, 1.0), ("c", 3.0, 5.0, 2.0)],
        "subject_id string, x double, c double, y double",
    )
    cells = {(r["feature_a"], r["feature_b"]): (r["n"], r["r"]) for r in charts.correlation_matrix(df, ["x", "c", "y"]).collect()}
    assert cells[("x", "c")] == (3, None) and cells[("c", "c")] == (3, None)
    assert cells[("x", "y")][0] == 2 and abs(cells[("x", "y")][1] - 1.0) < 1e-12
    behaviour = spark.createDataFrame(
        [("a", 0.1, 2.0, 0.5), ("b", 0.1, 4.0, 0.5)], "subject_id string, error_rate double, runs_per_problem double, avg_score double"
    )
    z = {r["subject_id"]: r for r in charts.standardized_features(behaviour).collect()}
    assert z["a"]["error_rate_z"] == 0.0 and z["a"]["avg_score_z"] == 0.0
    assert (z["a"]["runs_per_problem_z"], z["b"]["runs_per_problem_z"]) == (-1.0, 1.0)


def test_r_squared_with_constant_target(spark):
    train = spark.createDataFrame([(0.5,), (0.7,)], "grade double")
    exact = spark.createDataFrame([(0.6, 0.6), (0.6, 0.6)], "grade double, predicted_grade double")
    off = spark.createDataFrame([(0.6, 0.5), (0.6, 0.6)], "grade double, predicted_grade double")
    single = spark.createDataFrame([(0.6, 0.5)], "grade double, predicted_grade double")
    assert models.regression_metrics(exact, train).first()["r2"] == 1.0
    assert models.regression_metrics(off, train).first()["r2"] == 0.0
    row = models.regression_metrics(single, train).first()
    assert row["r2"] is None and abs(row["baseline_mse"] - 0.0) < 1e-12


def test_top_k_ties_break_on_keys(spark):
    df = spark.createDataFrame([(1, 3, 2.0), (1, 2, 2.0), (2, 1, 5.0), (1, 1, 1.0)], "assignment_id bigint, problem_id bigint, m double")
    got = [(r["rank"], r["assignment_id"], r["problem_id"]) for r in top_k(df, "m", ["assignment_id", "problem_id"], 3).orderBy("rank").collect()]
    assert got == [(1, 2, 1), (2, 1, 2), (3, 1, 3)]


def test_empty_inputs(spark):
    events = spark.createDataFrame([], SCHEMAS["event_log"])
    assert problems.problem_failed_compiles(events).count() == 0
    assert students.activity_features(events).count() == 0
    assert charts.runs_by_hour(events).count() == 0
    assert box_stats(spark.createDataFrame([], "g string, v double"), ["g"], "v").count() == 0
    empty_features = spark.createDataFrame([], "subject_id string, grade double, x double").select(
        "subject_id", "grade", F.col("x")
    )
    cells = charts.correlation_matrix(empty_features, ["grade", "x"]).collect()
    assert len(cells) == 4 and all(c["n"] == 0 and c["r"] is None for c in cells)

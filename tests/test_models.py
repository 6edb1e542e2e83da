"""Hold-out split, grade models, classifier and segments: laws and planted data."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.operators import models as M
from coursepulse.operators.split import holdout_split
from coursepulse.operators.students import FEATURE_COLUMNS
from coursepulse.plans import model_jobs as J


def _ids(n):
    return [f"{i:032x}" for i in range(n)]


def test_split_exact_size_and_partition_independent(spark):
    rows = [(sid, round(random.Random(i).random(), 2)) for i, sid in enumerate(_ids(373))]
    df = spark.createDataFrame(rows, "subject_id string, grade double")
    chosen = []
    for parts in (1, 2, 7):
        split = holdout_split(df.repartition(parts), ["subject_id", "grade"])
        test = sorted(r["subject_id"] for r in split.where("is_test").collect())
        assert len(test) == 75
        assert split.count() == 373
        chosen.append(test)
    assert chosen[0] == chosen[1] == chosen[2]
    other = holdout_split(df, ["subject_id", "grade"], seed=7).where("is_test").collect()
    assert sorted(r["subject_id"] for r in other) != chosen[0]


@pytest.mark.parametrize("n", [0, 1, 4, 5, 6, 11])
def test_split_small_inputs(spark, n):
    df = spark.createDataFrame([(sid, 0.5) for sid in _ids(n)], "subject_id string, grade double")
    split = holdout_split(df, ["subject_id", "grade"])
    assert split.where("is_test").count() == math.ceil(0.2 * n)
    assert split.count() == n


def _planted_features(spark, n=300, seed=1):
    rng = random.Random(seed)
    rows = []
    for sid in _ids(n):
        x = rng.random()
        values = {c: rng.random() for c in FEATURE_COLUMNS}
        values["avg_score"] = x
        if rng.random() < 0.1:
            values["attempts_late"] = None
        rows.append((sid, 0.1 + 0.8 * x, *[values[c] for c in FEATURE_COLUMNS]))
    schema = "subject_id string, grade double, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_forest_beats_mean_and_ranks_planted_feature(spark):
    fitted = M.forest_grade_model(_planted_features(spark))
    metrics = M.regression_metrics(fitted.predictions, fitted.train).first()
    assert metrics["test_rows"] == 60
    assert metrics["mse"] < metrics["baseline_mse"]
    assert metrics["mae"] ** 2 <= metrics["mse"] + 1e-12
    importances = M.feature_importances(spark, fitted).orderBy("rank").collect()
    assert importances[0]["feature"] == "avg_score"
    assert abs(sum(r["importance"] for r in importances) - 1) < 1e-6
    assert [r["rank"] for r in importances] == list(range(1, 13))
    lo, hi = fitted.train.agg(F.min("grade"), F.max("grade")).first()
    for row in fitted.predictions.collect():
        assert lo - 1e-12 <= row["predicted_grade"] <= hi + 1e-12


def test_linear_model_is_exact_least_squares(spark):
    rng = np.random.default_rng(3)
    rows = []
    for sid in _ids(120):
        x = [int(rng.integers(10, 500)), float(rng.random()), float(rng.random()), float(rng.random()),
             int(rng.integers(0, 50)), float(rng.random() * 1e6)]
        grade = 0.2 + 0.001 * x[0] + 0.3 * x[1] + 0.1 * x[2] - 0.05 * x[3] + 0.002 * x[4] + 1e-7 * x[5]
        rows.append((sid, grade + float(rng.normal(0, 0.01)), *x))
    schema = ("subject_id string, grade double, total_attempts bigint, avg_score double, early_success_rate double, "
              "late_success_rate double, compile_errors bigint, time_spent double")
    df = spark.createDataFrame(rows, schema)
    predictions, train = M.linear_grade_model(df)
    tr = train.toPandas()
    X = np.column_stack([np.ones(len(tr)), tr[M.LINEAR_FEATURES].to_numpy(dtype=float)])
    beta, *_ = np.linalg.lstsq(X, tr["grade"].to_numpy(), rcond=None)
    held = predictions.toPandas().merge(df.toPandas(), on=["subject_id", "grade"])
    Xt = np.column_stack([np.ones(len(held)), held[M.LINEAR_FEATURES].to_numpy(dtype=float)])
    expected = Xt @ beta
    assert len(held) == 24
    assert np.allclose(held["predicted_grade"].to_numpy(), expected, rtol=1e-6, atol=1e-9)


def test_segments_recover_planted_groups(spark):
    rows = []
    rng = random.Random(5)
    centres = [(0.05, 1.0, 0.9), (0.3, 3.0, 0.5), (0.6, 6.0, 0.1)]
    for g, (e, r, s) in enumerate(centres):
        for i in range(40 + 10 * g):
            rows.append((f"g{g}-{i}", e + rng.uniform(-0.01, 0.01), r + rng.uniform(-0.1, 0.1), s + rng.uniform(-0.01, 0.01)))
    df = spark.createDataFrame(rows, "subject_id string, error_rate double, runs_per_problem double, avg_score double")
    segments = M.student_segments(df).collect()
    by_group = {}
    for row in segments:
        by_group.setdefault(row["subject_id"].split("-")[0], set()).add(row["cluster"])
    assert by_group == {"g0": {2}, "g1": {1}, "g2": {0}}
    summary = {r["cluster"]: r["students"] for r in M.cluster_summary(M.student_segments(df)).collect()}
    assert summary == {0: 60, 1: 50, 2: 40}


def test_segments_fewer_distinct_points(spark):
    df = spark.createDataFrame(
        [("a", 0.1, 1.0, 0.5), ("b", 0.1, 1.0, 0.5), ("c", 0.2, 2.0, 0.7)],
        "subject_id string, error_rate double, runs_per_problem double, avg_score double",
    )
    clusters = {r["subject_id"]: r["cluster"] for r in M.student_segments(df).collect()}
    assert clusters["a"] == clusters["b"] != clusters["c"]


def test_classifier_beats_majority(spark):
    rng = random.Random(9)
    rows = []
    for i in range(400):
        attempts = rng.randint(1, 12)
        correct = rng.random() < 0.7
        label = attempts >= 5 or not correct
        rows.append((f"s{i}", 2104, i % 30, attempts, correct, label, "early"))
    df = spark.createDataFrame(
        rows,
        "subject_id string, assignment_id bigint, problem_id bigint, attempts bigint, correct_eventually boolean, "
        "label boolean, phase string",
    )
    predictions = M.struggle_classifier(df)
    assert predictions.count() == 80
    accuracy = M.classifier_accuracy(predictions).first()["accuracy"]
    assert accuracy >= 0.95


def test_jobs_run_on_course_tables(spark, small_dir):
    for job in (
        J.run_forest_grade_model,
        J.run_linear_grade_model,
        J.run_early_warning_grade_model,
        J.run_struggle_classifier,
        J.run_student_segments,
        J.run_cluster_summary,
        J.run_segment_grades,
        J.run_actual_vs_predicted,
        J.run_grade_model_metrics,
        J.run_feature_importances,
        J.run_holdout_split,
    ):
        assert job(spark, small_dir).count() >= 0


def test_actual_vs_predicted_line(spark, small_dir):
    rows = J.run_actual_vs_predicted(spark, small_dir).collect()
    assert rows
    for row in rows:
        assert row["line_min"] <= row["grade"] <= row["line_max"]


def test_metric_reports(spark, small_dir):
    for job in (J.run_linear_model_metrics, J.run_early_warning_metrics):
        row = job(spark, small_dir).first()
        assert row["test_rows"] > 0 and row["mse"] >= 0 and row["mae"] ** 2 <= row["mse"] + 1e-12
        assert row["r2"] is None or row["r2"] <= 1
    acc = J.run_struggle_classifier_accuracy(spark, small_dir).first()
    assert acc["test_rows"] > 0 and 0 <= acc["accuracy"] <= 1


def test_numeric_columns_skip_booleans_and_keys(spark):
    df = spark.createDataFrame([("a", 0.5, 1, True, 2.0, "x")], "subject_id string, grade double, n bigint, flag boolean, r double, t string")
    assert M.numeric_columns(df) == ["n", "r"]
    features = spark.createDataFrame([], "subject_id string, grade double, " + ", ".join(
        f"{c} {'bigint' if c in ('total_compile_errors', 'unique_problems_attempted', 'run_program_count', 'compile_count') else 'double'}"
        for c in FEATURE_COLUMNS))
    assert M.numeric_columns(features) == FEATURE_COLUMNS


def _struggle_by_student(folder):
    from coursepulse.functions.sqltext import DISTINCT_PAIRS
    from conftest import duckdb_for

    sql = f"""
    SELECT subject_id, COUNT(*) AS early_problems, AVG(CAST(label AS INTEGER)) AS struggle_rate
    FROM {DISTINCT_PAIRS} p WHERE phase = 'early' AND subject_id IS NOT NULL GROUP BY subject_id
    """
    return {r[0]: (r[1], r[2]) for r in duckdb_for(folder).execute(sql).fetchall()}


def test_early_warning_list_against_brute_force(spark, small_dir):
    listed = J.run_struggle_early_warning_list(spark, small_dir).collect()
    assert listed
    ids = [r["subject_id"] for r in listed]
    assert len(ids) == len(set(ids))
    struggle = _struggle_by_student(small_dir)
    for row in listed:
        low = row["predicted_grade"] <= 0.3
        high = row["struggle_rate"] is not None and row["struggle_rate"] >= 0.5
        assert row["low_predicted_grade"] == low and row["high_struggle"] == high
        assert row["risk_level"] == int(low) + int(high) >= 1
        if row["subject_id"] in struggle:
            problems, rate = struggle[row["subject_id"]]
            assert row["early_problems"] == problems
            assert rate is None and row["struggle_rate"] is None or math.isclose(rate, row["struggle_rate"])
    # Every student who struggled on half or more of their early problems is listed.
    must = {sid for sid, (_, rate) in struggle.items() if rate is not None and rate >= 0.5}
    assert must <= set(ids)
    # Most at risk first, then lowest predicted grade.
    keys = [(-r["risk_level"], r["predicted_grade"]) for r in listed]
    assert keys == sorted(keys)
    # Held-out students get the same prediction as the early-warning model reports.
    held_out = {r["subject_id"]: r["predicted_grade"] for r in J.run_early_warning_grade_model(spark, small_dir).collect()}
    for row in listed:
        if not row["in_training"] and row["subject_id"] in held_out:
            assert math.isclose(row["predicted_grade"], held_out[row["subject_id"]], abs_tol=1e-9)


def test_early_warning_list_on_odd_tables(spark, odd_dir):
    listed = J.run_struggle_early_warning_list(spark, odd_dir).collect()
    ids = [r["subject_id"] for r in listed]
    assert None not in ids and len(ids) == len(set(ids))


def test_reports_come_from_the_same_fit(spark, tiny_dir):
    """Every model job leaves its reports as tables, and they agree with the predictions it returns."""
    predictions = J.run_linear_grade_model(spark, tiny_dir).toPandas()
    metrics = J.read_report(spark, tiny_dir, "linear_grade_model", "metrics").first()
    errors = (predictions["grade"] - predictions["predicted_grade"]).abs()
    assert abs(errors.mean() - metrics["mae"]) < 1e-9
    J.run_forest_grade_model(spark, tiny_dir)
    for name in ("metrics", "importances", "correlations"):
        assert J.read_report(spark, tiny_dir, "forest_grade_model", name).count() > 0
    segments = J.run_student_segments(spark, tiny_dir)
    assert J.read_report(spark, tiny_dir, "student_segments", "summary").agg({"students": "sum"}).first()[0] == segments.count()
    J.run_struggle_classifier(spark, tiny_dir)
    assert J.read_report(spark, tiny_dir, "struggle_classifier", "accuracy").count() == 1
    assert J.read_report(spark, tiny_dir, "struggle_classifier", "cohort").count() == 1


def test_predictions_below_zero_are_low(spark):
    """A student with a predicted grade just below 0 is on the early-warning list, in the lowest band."""
    rows = [(f"s{i}", -0.05 if i % 2 else 0.9) for i in range(60)]  # made-up grades
    roster = spark.createDataFrame(rows, "subject_id string, grade double")
    outcomes = spark.createDataFrame(
        [(s, 1, 7, 9 if g < 0 else 1, g > 0, False, "early") for s, g in rows],
        "subject_id string, assignment_id bigint, problem_id bigint, attempts bigint, correct_eventually boolean, label boolean, phase string",
    )
    events = spark.createDataFrame(
        [(i, s, 1, 7, f"c{i}", "Run.Program", max(g, 0.0), "2026-02-03T10:00:00", "0", None) for i, (s, g) in enumerate(rows)],
        "event_id bigint, subject_id string, assignment_id bigint, problem_id bigint, code_state_id string, event_type string, "
        "score double, server_timestamp string, server_timezone string, compile_result string",
    )
    listed = {r["subject_id"]: r for r in M.early_warning_list(roster, outcomes, events).collect()}
    assert set(listed) == {s for s, g in rows if g < 0}
    assert all(r["predicted_grade"] < 0 and r["predicted_band"] == "Low (0-0.3)" for r in listed.values())


def test_training_rows_are_split_by_their_number(spark, monkeypatch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(M, "ROWS_PER_PART", 10)
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        parts = [M.fit_layout(spark.range(rows), ["id"]).rdd.getNumPartitions() for rows in (0, 50, 195)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert parts == [8, 8, 20]

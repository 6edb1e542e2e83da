"""Forecasts use only what they may know, reuse saved models exactly, and beat plain guesses where there is a pattern."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from coursepulse.operators import forecasts, models
from coursepulse.operators.report import grade_insight_report
from coursepulse.operators.split import exact_folds
from coursepulse.operators.students import student_feature_table
from coursepulse.sources.dataset import load_table


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return [load_table(spark, odd_dir, name).cache() for name in ("roster", "outcomes", "event_log")]


def test_folds_are_even_and_depend_on_keys_only(spark):
    rows = spark.range(1003).select(F.col("id").alias("key"))
    folds = {r["key"]: r["fold"] for r in exact_folds(rows, ["key"]).collect()}
    sizes = [list(folds.values()).count(i) for i in range(5)]
    assert sum(sizes) == 1003 and max(sizes) - min(sizes) == 1
    assert folds == {r["key"]: r["fold"] for r in exact_folds(rows.orderBy(F.desc("key")).repartition(7), ["key"]).collect()}


def test_every_ungraded_student_is_predicted_by_the_saved_model(spark, tables):
    roster, outcomes, events = tables
    path = os.path.join(tempfile.mkdtemp(prefix="run-model-"), "model")
    idle = spark.createDataFrame([("idle one", None), ("idle two", None)], "subject_id string, grade double")
    listed = roster.select("subject_id", "grade").unionByName(idle)
    found = {r["subject_id"]: r["predicted_grade"] for r in forecasts.grade_ungraded_students(listed, outcomes, events, path).collect()}
    graded = {r[0] for r in roster.where("grade is not null").select("subject_id").collect()}
    everyone = {r[0] for t in (listed, outcomes, events) for r in t.select("subject_id").distinct().collect()} - {None}
    assert found.keys() == everyone - graded
    assert found["idle one"] == found["idle two"]
    low, high = roster.agg(F.min("grade"), F.max("grade")).first()
    assert all(low <= grade <= high for grade in found.values())
    features = student_feature_table(idle, outcomes, events)
    again = {r["subject_id"]: r["prediction"] for r in PipelineModel.load(path).transform(features).collect()}
    assert again == {name: found[name] for name in again}
    nobody = forecasts.grade_ungraded_students(listed.withColumn("grade", F.lit(None).cast("double")), outcomes, events, path + "-2")
    assert nobody.where("predicted_grade is null").count() == len(everyone)


def test_late_forecast_ignores_the_late_work_of_held_out_students(tables):
    _, outcomes, events = tables
    forecast = forecasts.late_success_forecast(outcomes, events)
    rows = {tuple(r)[:3]: r["success_probability"] for r in forecast.collect()}
    late_students = outcomes.where("phase = 'late'").select("subject_id").distinct().count()
    held_out = {s for s, _, _ in rows}
    assert len(held_out) == -(-late_students // 5) and all(0 <= p <= 1 for p in rows.values())
    score = forecasts.forecast_accuracy(forecast).first()
    assert score["squared_error"] < score["variance"] and score["accuracy"] > 0.5
    theirs = F.col("subject_id").isin(*held_out)
    late = theirs & (F.col("phase") == "late")
    changed = outcomes.withColumns({
        "correct_eventually": F.when(late, ~F.col("correct_eventually")).otherwise(F.col("correct_eventually")),
        "attempts": F.when(late, F.lit(99)).otherwise(F.col("attempts")),
    })
    fewer = events.where(~(F.coalesce(theirs, F.lit(False)) & F.coalesce(F.col("assignment_id").isin(2125, 2132), F.lit(False))))
    again = {tuple(r)[:3]: r["success_probability"] for r in forecasts.late_success_forecast(changed, fewer).collect()}
    assert again.keys() == rows.keys() and max(abs(again[k] - p) for k, p in rows.items()) < 1e-9


def test_models_are_compared_on_the_same_students(tables):
    found = {r["model"]: r for r in forecasts.grade_model_comparison(*tables).collect()}
    assert found.keys() == {"mean", "linear", "forest"} and len({r["rows"] for r in found.values()}) == 1
    assert all(r["mae"] ** 2 <= r["mse"] for r in found.values()) and found["mean"]["r2"] <= 0
    assert found["linear"]["mse"] < found["mean"]["mse"]
    roster, outcomes, events = tables
    assert forecasts.grade_model_comparison(roster.limit(0), outcomes, events).count() == 0


def test_insight_report_is_consistent(tables):
    features = models.materialise(student_feature_table(*tables))
    report = grade_insight_report(features, models.forest_grade_model(features, num_trees=10)).collect()
    own = lambda section: [r for r in report if r["section"] == section]
    errors = [(r["x"] - r["y"]) ** 2 for r in own("prediction")]
    metric = {r["item"]: r["y"] for r in own("metric")}
    assert metric["mse"] == pytest.approx(sum(errors) / len(errors))
    assert sum(r["y"] for r in own("importance")) == pytest.approx(1) and len(own("importance")) == 12
    assert len(own("correlation")) == 169 and own("early_attempts") and own("errors_by_band")


def test_dropout_forecast_ignores_later_work_of_held_out_students(spark, tables, odd_dir):
    _, outcomes, events = tables
    problems = load_table(spark, odd_dir, "problems")
    find = lambda events, outcomes: {tuple(r)[:2]: r["dropout_probability"] for r in forecasts.dropout_forecast(events, outcomes, problems).collect()}
    chances = find(events, outcomes)
    assignments = [r[0] for r in problems.select("assignment_id").distinct().orderBy("assignment_id").collect()]
    worked = {tuple(r) for r in events.where("subject_id is not null").select("subject_id", "assignment_id").distinct().collect()}
    students = {s for s, a in worked if a in assignments[:-1]}
    held_out = {s for s, _ in chances}
    assert len(held_out) == -(-len(students) // 5) and all(0 <= p <= 1 for p in chances.values())
    assert chances.keys() == {(s, a) for s, a in worked if s in held_out and a in assignments[:-1]}
    theirs = F.coalesce(F.col("subject_id").isin(*held_out), F.lit(False)) & F.coalesce(F.col("assignment_id") > assignments[1], F.lit(False))
    again = find(events.where(~theirs), outcomes.where(~theirs))
    early = {case for case in chances if case[1] <= assignments[1]}
    assert early and again.keys() == early and max(abs(again[c] - chances[c]) for c in early) < 1e-9
    assert find(events.limit(0), outcomes) == {}


def test_dropout_forecast_beats_the_plain_share(spark):
    """Made-up course in which students who solve little stop early."""
    events, outcomes = [], []
    for s in range(150):
        weak = s % 3 == 0
        for a in range(1, 3 + s % 2 if weak else 6):
            events.append((len(events), f"s{s}", a, a * 10, "Run.Program", 0.2 if weak else 0.9))
            outcomes.append((f"s{s}", a, a * 10, not weak, 5 if weak else 1))
    log = spark.createDataFrame(events, "event_id bigint, subject_id string, assignment_id bigint, problem_id bigint, event_type string, score double")
    results = spark.createDataFrame(outcomes, "subject_id string, assignment_id bigint, problem_id bigint, correct_eventually boolean, attempts bigint")
    problems = spark.createDataFrame([(a, a * 10) for a in range(1, 6)], "assignment_id bigint, problem_id bigint")
    forecast = forecasts.dropout_forecast(log, results, problems)
    errors = forecasts.dropout_errors(forecast).first()
    last = {}
    for _, s, a, *_ in events:
        last[s] = a
    assert all(r["dropped_out"] == (last[r["subject_id"]] == r["assignment_id"]) for r in forecast.collect())
    assert errors["cases"] > 80 and errors["squared_error"] < 0.6 * errors["training_share_error"]

"""Forecasts: grades of students without one, success on late problems, dropping out, and which grade model to trust."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.operators.events import COMPILE_ERROR, RUN, attach_single_row, count_where, distinct_events, distinct_pairs, has_keys, is_type
from coursepulse.operators.models import (
    EARLY_WARNING_FEATURES,
    LINEAR_FEATURES,
    SEED,
    early_evidence,
    fit_layout,
    impute_from,
    materialise,
    train_forest,
)
from coursepulse.operators.split import exact_folds, graded_students, holdout_split
from coursepulse.operators.students import FEATURE_COLUMNS, linear_features, student_feature_table

PAIR = ["subject_id", "assignment_id", "problem_id"]


def students_without_grade(roster: DataFrame, outcomes: DataFrame, events: DataFrame) -> DataFrame:
    """Ids found in any of the tables that have no grade in the roster."""
    everyone = reduce(DataFrame.unionByName, [t.select("subject_id") for t in (roster, outcomes, events)]).where("subject_id is not null").distinct()
    return everyone.join(graded_students(roster).select("subject_id"), "subject_id", "left_anti")


def fit_grade_pipeline(train: DataFrame, features: list[str] = FEATURE_COLUMNS) -> PipelineModel:
    """The forest grade model with all it needs to be applied to raw features: it fills missing ones itself."""
    means = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in features]).first()
    filled = ", ".join(f"coalesce(cast(`{c}` AS double), {0.0 if means[c] is None else means[c]!r}D) AS `_{c}`" for c in features)
    fill = SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")
    assemble = VectorAssembler(inputCols=[f"_{c}" for c in features], outputCol="features")
    forest = train_forest(assemble.transform(fill.transform(train)), ["subject_id", "grade"])
    return PipelineModel([fill, assemble, forest])


def grade_ungraded_students(roster: DataFrame, outcomes: DataFrame, events: DataFrame, model_path: str) -> DataFrame:
    """A predicted grade for every student who has none, by a model saved at ``model_path``.

    The model learns from all graded students. It is saved first and read back, so that
    it can be applied again later. Where nobody has a grade, predictions are null.
    """
    ungraded = students_without_grade(roster, outcomes, events).withColumn("grade", F.lit(None).cast("double"))
    listed = graded_students(roster).unionByName(ungraded)
    rows = materialise(student_feature_table(listed, outcomes, events))
    train, rest = rows.where("grade is not null"), rows.where("grade is null")
    if train.isEmpty():
        return rest.select("subject_id", F.lit(None).cast("double").alias("predicted_grade"))
    fit_grade_pipeline(train).write().save(model_path)
    return PipelineModel.load(model_path).transform(rest).select("subject_id", F.col("prediction").alias("predicted_grade"))


def late_success_forecast(outcomes: DataFrame, events: DataFrame, early_assignments: list[int] | None = None, seed: int = SEED) -> DataFrame:
    """Chance that held-out students solve each late problem, from what they did early in the course.

    A fifth of the students with late problems is held out. The model learns from the
    others how early evidence and the problem itself bear on success. Of a held-out
    student's late work, only the actual result is shown, and none of it is used.
    """
    late = materialise(distinct_pairs(outcomes.where("phase = 'late'").select(*PAIR, "correct_eventually")))
    split = holdout_split(late.select("subject_id").distinct(), ["subject_id"], 0.2, seed)
    phase, activity = early_evidence(outcomes, events, early_assignments)
    students = split.join(phase, "subject_id", "left").join(activity, "subject_id", "left")
    rows = materialise(late.join(students, "subject_id"))
    train = rows.where(~F.col("is_test"))
    solved = F.col("correct_eventually").cast("double")
    shown = [*PAIR, "correct_eventually"]
    if train.isEmpty():
        return rows.select(*shown, F.lit(0.5).alias("success_probability"), F.lit(True).alias("predicted_correct"))
    # The problem's odds among training students, drawn towards even for problems few of them tried.
    odds = F.log((F.sum(solved) + 1) / (F.count(F.lit(1)) - F.sum(solved) + 1))
    problems = train.groupBy("assignment_id", "problem_id").agg(odds.alias("problem_odds"))
    features = [*EARLY_WARNING_FEATURES, "problem_odds"]
    rows = materialise(rows.join(problems, ["assignment_id", "problem_id"], "left"))
    train = rows.where(~F.col("is_test"))
    assemble = VectorAssembler(inputCols=features, outputCol="features")
    learned = fit_layout(assemble.transform(impute_from(train, train, features)).withColumn("solved", solved), PAIR).persist()
    model = LogisticRegression(labelCol="solved", regParam=0.01).fit(learned)
    learned.unpersist()
    scored = model.transform(assemble.transform(impute_from(train, rows.where("is_test"), features)))
    chance = vector_to_array("probability")[1]
    return scored.select(*shown, chance.alias("success_probability"), (chance >= 0.5).alias("predicted_correct"))


def forecast_accuracy(forecast: DataFrame) -> DataFrame:
    """Held-out pairs, the share predicted correctly, and the mean squared error of the chances."""
    actual = F.col("correct_eventually").cast("double")
    return forecast.agg(
        F.count(F.lit(1)).alias("pairs"), F.avg((F.col("predicted_correct") == F.col("correct_eventually")).cast("double")).alias("accuracy"),
        F.avg((F.col("success_probability") - actual) ** 2).alias("squared_error"), F.var_pop(actual).alias("variance"),
    )


def grade_model_comparison(roster: DataFrame, outcomes: DataFrame, events: DataFrame, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Errors of the mean, the linear and the forest grade model on the same students, each predicted once.

    Only students with all six linear features take part. Every fold is predicted by
    models that learned from the others. No rows if there are fewer than two students.
    """
    complete = linear_features(graded_students(roster), events, outcomes).dropna().distinct()
    renamed = complete.select("subject_id", "grade", *[F.col(c).cast("double").alias(f"linear_{c}") for c in LINEAR_FEATURES])
    wide = student_feature_table(renamed.select("subject_id", "grade"), outcomes, events)
    rows = materialise(exact_folds(renamed.join(wide, ["subject_id", "grade"]), ["subject_id", "grade"], folds, seed))
    if rows.count() < 2:
        return rows.sparkSession.createDataFrame([], "model string, rows bigint, mse double, mae double, r2 double")
    assemble_linear = VectorAssembler(inputCols=[f"linear_{c}" for c in LINEAR_FEATURES], outputCol="linear_input")
    assemble_forest = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    least_squares = LinearRegression(featuresCol="linear_input", labelCol="grade", predictionCol="linear", solver="normal", regParam=0.0)
    keys = ["subject_id", "grade"]
    predicted = []
    for fold in sorted(r["fold"] for r in rows.select("fold").distinct().collect()):
        train, test = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        known = fit_layout(assemble_linear.transform(assemble_forest.transform(impute_from(train, train, FEATURE_COLUMNS))), keys).persist()
        linear, forest = least_squares.fit(known), train_forest(known, keys, prediction="forest", seed=seed)
        known.unpersist()
        asked = assemble_linear.transform(assemble_forest.transform(impute_from(train, test, FEATURE_COLUMNS)))
        with_mean = attach_single_row(asked, train.agg(F.avg("grade").alias("mean")))
        predicted.append(forest.transform(linear.transform(with_mean)).select(*keys, "mean", "linear", "forest"))
    long = reduce(DataFrame.unionByName, predicted).unpivot(keys, ["mean", "linear", "forest"], "model", "predicted")
    error = F.col("predicted") - F.col("grade")
    errors = long.groupBy("model").agg(F.count(F.lit(1)).alias("rows"), F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"), F.var_pop("grade").alias("_var"), (F.min("grade") == F.max("grade")).alias("_same"))
    return errors.select("model", "rows", "mse", "mae", F.when(~F.col("_same"), 1 - F.col("mse") / F.col("_var")).alias("r2"))


DROPOUT_FEATURES = ["events", "solved_share", "mean_attempts", "run_score", "error_share", "problems", "events_so_far", "solved_so_far", "assignments_missed", "assignment_odds"]


def _assignment_records(events: DataFrame, outcomes: DataFrame, problems: DataFrame) -> DataFrame:
    """Per student and assignment with an event: how it went, and the student's record up to then.

    ``place`` numbers the assignments from 1. Nothing from later assignments is in a row but ``last_place``.
    """
    numbered = Window.orderBy("assignment_id")  # over the catalogue's assignments
    places = materialise(problems.select("assignment_id").distinct().where("assignment_id is not null").withColumn("place", F.row_number().over(numbered)))
    logged = distinct_events(events, ["assignment_id", "subject_id", "problem_id", "event_type", "score"], where=has_keys("subject_id", "assignment_id"))
    runs = is_type(RUN)
    per_problem = logged.groupBy("subject_id", "assignment_id", "problem_id").agg(
        F.count(F.lit(1)).alias("events"), count_where(runs).alias("runs"), F.sum(F.when(runs, F.col("score"))).alias("score"), count_where(is_type(COMPILE_ERROR)).alias("errors")
    )
    work = per_problem.groupBy("subject_id", "assignment_id").agg(*[F.sum(c).alias(c) for c in ("events", "runs", "score", "errors")], F.count("problem_id").alias("problems"))
    results = distinct_pairs(outcomes.select(*PAIR, "correct_eventually", "attempts")).groupBy("subject_id", "assignment_id").agg(
        F.count(F.lit(1)).alias("pairs"), count_where(F.col("correct_eventually")).alias("solved"), F.sum("attempts").alias("attempts")
    )
    rows = work.join(results, ["subject_id", "assignment_id"], "full").join(places, "assignment_id")
    student = Window.partitionBy("subject_id")  # at most one row per assignment
    so_far = student.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    records = rows.select(
        "subject_id", "assignment_id", "place", "events", "problems",
        F.max(F.when(F.col("events") > 0, F.col("place"))).over(student).alias("last_place"),
        F.try_divide("solved", "pairs").alias("solved_share"), F.try_divide("attempts", "pairs").alias("mean_attempts"),
        F.try_divide("score", "runs").alias("run_score"), F.try_divide("errors", "events").alias("error_share"),
        F.sum("events").over(so_far).alias("events_so_far"), F.try_divide(F.sum("solved").over(so_far), F.sum("pairs").over(so_far)).alias("solved_so_far"),
        (F.col("place") - F.count("events").over(so_far)).alias("assignments_missed"),
    )
    return attach_single_row(records.where("events > 0"), places.agg(F.max("place").alias("places"))).where("place < places")


def dropout_forecast(events: DataFrame, outcomes: DataFrame, problems: DataFrame, seed: int = SEED) -> DataFrame:
    """Chance that held-out students do nothing more in the course after each assignment they worked on.

    A fifth of the students is held out; the model learns from the others. A case knows the
    student's work on its own and earlier assignments only. ``training_share`` is the share
    of dropouts among the training cases, the plain guess to compare with. No rows if
    fewer than two students have cases.
    """
    cases = materialise(_assignment_records(events, outcomes, problems).withColumn("dropped_out", F.col("place") == F.col("last_place")))
    rows = materialise(cases.join(holdout_split(cases.select("subject_id").distinct(), ["subject_id"], 0.2, seed), "subject_id"))
    train = rows.where(~F.col("is_test"))
    if train.isEmpty():
        return rows.sparkSession.createDataFrame([], "subject_id string, assignment_id bigint, dropped_out boolean, dropout_probability double, training_share double")
    dropped = F.col("dropped_out").cast("double")
    odds = F.log((F.sum(dropped) + 1) / (F.count(F.lit(1)) - F.sum(dropped) + 1))
    rows = materialise(rows.join(train.groupBy("assignment_id").agg(odds.alias("assignment_odds")), "assignment_id", "left"))
    train = rows.where(~F.col("is_test"))
    assemble = VectorAssembler(inputCols=DROPOUT_FEATURES, outputCol="features")
    learned = fit_layout(assemble.transform(impute_from(train, train, DROPOUT_FEATURES)).withColumn("label", dropped), ["subject_id", "assignment_id"]).persist()
    model = LogisticRegression(regParam=0.01).fit(learned)
    learned.unpersist()
    scored = model.transform(assemble.transform(impute_from(train, rows.where("is_test"), DROPOUT_FEATURES)))
    chances = scored.select("subject_id", "assignment_id", "dropped_out", vector_to_array("probability")[1].alias("dropout_probability"))
    return attach_single_row(chances, train.agg(F.avg(dropped).alias("training_share")))


def dropout_errors(forecast: DataFrame) -> DataFrame:
    """Held-out cases, and the mean squared error of their chances beside that of the training share."""
    actual = F.col("dropped_out").cast("double")
    return forecast.agg(
        F.count(F.lit(1)).alias("cases"), F.avg((F.col("dropout_probability") - actual) ** 2).alias("squared_error"), F.avg((F.col("training_share") - actual) ** 2).alias("training_share_error")
    )

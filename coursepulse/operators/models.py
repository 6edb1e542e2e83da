"""Grade models, the struggle classifier and behaviour segments, on Spark MLlib.

Models train on per-student (or per-pair) rows, one row per student, so the
training set grows with the number of students, not with the event log. Rows
are hash-partitioned by key and sorted before fitting so that a rerun on the
same data and settings fits the same model. Missing feature values are filled
with the training rows' means (0 for a feature missing on every training row).

The split rows are checkpointed to the shared checkpoint folder: the fit and
the later predictions and metrics read them from there instead of recomputing
the per-student features from the whole event log, and a lost executor does
not force that recomputation either. Training rows are cached only while a
model is fitted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.functions.grading import grade_band, is_low_grade
from coursepulse.operators.charts import standardized_features
from coursepulse.operators.cohort import early_pairs
from coursepulse.operators.events import attach_single_row
from coursepulse.operators.split import graded_students, holdout_split
from coursepulse.operators.students import FEATURE_COLUMNS, activity_features, phase_features
from coursepulse.session import checkpoint_root

SEED = 42
NUM_TREES = 100
MAX_DEPTH = 12
# Training rows are split into FEWEST_PARTS parts, or more of ROWS_PER_PART rows each.
FEWEST_PARTS = 8
ROWS_PER_PART = 25_000
BEHAVIOUR_COLUMNS = ["error_rate", "runs_per_problem", "avg_score"]


@dataclass
class FittedGradeModel:
    """A fitted grade regressor with its training rows and held-out predictions."""

    model: object
    features: list[str]
    train: DataFrame
    predictions: DataFrame


def fit_layout(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows in an order that depends on their keys alone, so that a rerun fits the same model.

    Every part sends its own statistics of each tree node, so a forest takes longer with many small parts.
    """
    spark = df.sparkSession
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions", "8")), max(FEWEST_PARTS, -(-df.count() // ROWS_PER_PART)))
    return df.repartition(parts, *key_cols).sortWithinPartitions(*key_cols)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def impute_from(train: DataFrame, rows: DataFrame, features: list[str]) -> DataFrame:
    """Fill missing feature values in ``rows`` with the means over ``train``."""
    means = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"_mean_{c}") for c in features])
    filled = attach_single_row(rows, means)
    for c in features:
        filled = filled.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"_mean_{c}"), F.lit(0.0)))
    return filled.drop(*[f"_mean_{c}" for c in features])


def train_forest(
    rows: DataFrame, key_cols: list[str], label: str = "grade", prediction: str = "prediction", num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> RandomForestRegressionModel:
    """A random forest on assembled ``features``, the same whatever the order of the rows."""
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol=label,
        predictionCol=prediction,
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="all",
        seed=seed,
    )
    ordered = fit_layout(rows, key_cols).persist()
    model = forest.fit(ordered)
    ordered.unpersist()
    return model


def fit_forest_regressor(
    rows: DataFrame,
    features: list[str],
    key_cols: list[str],
    label: str = "grade",
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    fraction: float = 0.2,
) -> FittedGradeModel:
    """Hold out a seeded fifth of ``rows`` and fit a random-forest regressor on the rest."""
    split = materialise(holdout_split(rows, key_cols, fraction, seed))
    train_raw = split.where(~F.col("is_test"))
    test_raw = split.where(F.col("is_test"))
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    train = assembler.transform(impute_from(train_raw, train_raw, features))
    model = train_forest(train, key_cols, label, num_trees=num_trees, max_depth=max_depth, seed=seed)
    test = assembler.transform(impute_from(train_raw, test_raw, features))
    predictions = model.transform(test).select(*key_cols, F.col("prediction").alias("predicted_grade"))
    return FittedGradeModel(model, features, train_raw, predictions)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ("subject_id", "grade")) -> list[str]:
    """Names of the numeric columns of ``df`` (booleans are not numeric), minus ``exclude``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def grade_model_rows(features_table: DataFrame) -> DataFrame:
    """Feature-table rows for grade models: repeats once, grade present."""
    return features_table.where(F.col("grade").isNotNull()).distinct()


def forest_grade_model(features_table: DataFrame, seed: int = SEED, num_trees: int = NUM_TREES) -> FittedGradeModel:
    """The 100-tree forest on every numeric feature of the student feature table (twelve)."""
    rows = grade_model_rows(features_table)
    features = numeric_columns(rows)
    return fit_forest_regressor(rows, features, ["subject_id", "grade"], num_trees=num_trees, seed=seed)


def held_out_predictions(fitted: FittedGradeModel) -> DataFrame:
    """subject_id, actual grade and predicted grade of the held-out rows."""
    return fitted.predictions.select("subject_id", "grade", "predicted_grade")


def feature_importances(spark: SparkSession, fitted: FittedGradeModel) -> DataFrame:
    """Impurity-based importance of each feature (summing to 1), ranked."""
    weights = fitted.model.featureImportances.toArray().tolist()
    total = sum(weights)
    shares = [w / total for w in weights] if total > 0 else [1.0 / len(weights)] * len(weights)
    table = spark.createDataFrame(list(zip(fitted.features, shares)), "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc())).cast("int")
    return table.withColumn("rank", rank)


def actual_vs_predicted(fitted: FittedGradeModel) -> DataFrame:
    """Held-out actual and predicted grades with the ends of the identity line."""
    held = held_out_predictions(fitted)
    ends = held.agg(F.min("grade").alias("line_min"), F.max("grade").alias("line_max"))
    return attach_single_row(held, ends)


def regression_metrics(predictions: DataFrame, train: DataFrame, label: str = "grade", predicted: str = "predicted_grade") -> DataFrame:
    """Held-out MSE, MAE, R squared against the held-out mean, and the mean-predictor MSE."""
    train_mean = train.agg(F.avg(label).alias("_train_mean"))
    scored = attach_single_row(predictions, train_mean)
    err = F.col(label) - F.col(predicted)
    stats = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(label).alias("_var"),
        F.avg((F.col(label) - F.col("_train_mean")) ** 2).alias("baseline_mse"),
        F.max(F.abs(err)).alias("_max_err"),
    )
    r2 = (
        F.when(F.col("test_rows") < 2, F.lit(None).cast("double"))
        .when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var"))
        .when(F.col("_max_err") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return stats.select(F.col("test_rows").cast("bigint").alias("test_rows"), "mse", "mae", r2.alias("r2"), "baseline_mse")


LINEAR_FEATURES = ["total_attempts", "avg_score", "early_success_rate", "late_success_rate", "compile_errors", "time_spent"]


def linear_grade_model(linear_rows: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Unregularised least squares on the six linear features, complete rows only.

    Returns the held-out predictions (subject_id, grade, predicted_grade) and the
    training rows. The normal-equation solver gives the exact least-squares fit.
    """
    complete = linear_rows.dropna().distinct()
    split = materialise(holdout_split(complete, ["subject_id", "grade"], 0.2, seed))
    assembler = VectorAssembler(inputCols=LINEAR_FEATURES, outputCol="features")
    prepared = assembler.transform(split.withColumns({c: F.col(c).cast("double") for c in LINEAR_FEATURES}))
    train = fit_layout(prepared.where(~F.col("is_test")), ["subject_id", "grade"]).persist()
    model = LinearRegression(
        featuresCol="features", labelCol="grade", solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True
    ).fit(train)
    train.unpersist()
    predictions = model.transform(prepared.where(F.col("is_test"))).select(
        "subject_id", "grade", F.col("prediction").alias("predicted_grade")
    )
    return predictions, train.select("subject_id", "grade", *LINEAR_FEATURES)


EARLY_WARNING_FEATURES = ["attempts_early", "correct_eventually_early", *FEATURE_COLUMNS[4:]]


def early_evidence(
    outcomes: DataFrame, events: DataFrame, early_assignments: list[int] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Per-student early-phase outcome features and activity features of early assignments.

    Early assignments default to those of the early-phase outcome rows, a table
    bounded by the number of assignments.
    """
    if early_assignments is None:
        early_ids = outcomes.where(F.col("phase") == "early").select("assignment_id").distinct()
    else:
        early_ids = events.sparkSession.createDataFrame([(int(a),) for a in early_assignments], "assignment_id bigint")
    early_events = events.join(early_ids, "assignment_id", "left_semi")
    phase = phase_features(outcomes.where(F.col("phase") == "early")).select(
        "subject_id", "attempts_early", "correct_eventually_early"
    )
    return phase, activity_features(early_events)


def early_warning_grade_model(
    roster: DataFrame,
    outcomes: DataFrame,
    events: DataFrame,
    early_assignments: list[int] | None = None,
    seed: int = SEED,
) -> FittedGradeModel:
    """A grade forest using only early-phase evidence.

    Outcome features come from early-phase pairs; activity features from events
    of the early assignments only.
    """
    phase, activity = early_evidence(outcomes, events, early_assignments)
    rows = graded_students(roster).join(phase, "subject_id", "left").join(activity, "subject_id", "left")
    return fit_forest_regressor(rows, EARLY_WARNING_FEATURES, ["subject_id", "grade"], seed=seed)


def early_warning_list(
    roster: DataFrame,
    outcomes: DataFrame,
    events: DataFrame,
    struggle_threshold: float = 0.5,
    struggling_label: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Students whose early-phase evidence puts them at risk, most at risk first.

    The early-warning forest (fitted on the graded students' training rows) is
    applied to every student with early-phase evidence -- outcome rows of the
    early phase or events of early assignments -- graded or not, since the list
    is meant for the weeks before final grades exist. A student is at risk when
    the predicted grade falls in the lowest band or when the student struggled
    on at least ``struggle_threshold`` of their labelled early problems.
    ``in_training`` marks students whose grade the forest was fitted on (their
    prediction is in-sample). Every at-risk student is listed; nothing is capped.
    """
    phase, activity = early_evidence(outcomes, events)
    students = (
        phase.select("subject_id").unionByName(activity.select("subject_id")).where(F.col("subject_id").isNotNull()).distinct()
    )
    # One pass over the event log: the fit and the scoring both read this copy.
    rows = materialise(students.join(phase, "subject_id", "left").join(activity, "subject_id", "left"))
    graded = graded_students(roster).join(rows, "subject_id", "left")
    fitted = fit_forest_regressor(graded, EARLY_WARNING_FEATURES, ["subject_id", "grade"], seed=seed)
    assembler = VectorAssembler(inputCols=EARLY_WARNING_FEATURES, outputCol="features")
    scored = fitted.model.transform(assembler.transform(impute_from(fitted.train, rows, EARLY_WARNING_FEATURES))).select(
        "subject_id", F.col("prediction").alias("predicted_grade")
    )
    struggled = (F.col("label") == F.lit(struggling_label)).cast("int")
    profile = early_pairs(outcomes).where(F.col("subject_id").isNotNull()).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("early_problems"),
        F.avg(F.col("correct_eventually").cast("int")).alias("success_rate"),
        F.avg(struggled).alias("struggle_rate"),
    )
    trained = fitted.train.select("subject_id").distinct().withColumn("in_training", F.lit(True))
    # A prediction may fall below 0; it is as low as 0.
    floored = F.greatest(F.col("predicted_grade"), F.lit(0.0))
    low = F.coalesce(is_low_grade(floored), F.lit(False))
    high_struggle = F.coalesce(F.col("struggle_rate") >= F.lit(struggle_threshold), F.lit(False))
    listed = (
        scored.join(profile, "subject_id", "left")
        .join(trained, "subject_id", "left")
        .select(
            "subject_id",
            "predicted_grade",
            grade_band(floored).alias("predicted_band"),
            F.coalesce("early_problems", F.lit(0)).cast("bigint").alias("early_problems"),
            "success_rate",
            "struggle_rate",
            low.alias("low_predicted_grade"),
            high_struggle.alias("high_struggle"),
            (low.cast("int") + high_struggle.cast("int")).alias("risk_level"),
            F.coalesce("in_training", F.lit(False)).alias("in_training"),
        )
        .where(F.col("risk_level") > 0)
    )
    return listed.orderBy(
        F.col("risk_level").desc(),
        F.col("predicted_grade").asc(),
        F.col("struggle_rate").desc_nulls_last(),
        F.col("subject_id").asc(),
    )


def struggle_classifier(outcomes: DataFrame, seed: int = SEED, num_trees: int = NUM_TREES) -> DataFrame:
    """Held-out early pairs with actual and predicted struggle label.

    Features: attempts and eventual correctness (0/1); target: the label.
    """
    keys = ["subject_id", "assignment_id", "problem_id"]
    pairs = early_pairs(outcomes).where(F.col("label").isNotNull()).select(
        *keys,
        F.col("attempts").cast("double").alias("attempts_f"),
        F.col("correct_eventually").cast("double").alias("correct_f"),
        "label",
        F.col("label").cast("double").alias("label_f"),
    )
    split = materialise(holdout_split(pairs, keys, 0.2, seed))
    assembler = VectorAssembler(inputCols=["attempts_f", "correct_f"], outputCol="features")
    prepared = assembler.transform(split)
    train = fit_layout(prepared.where(~F.col("is_test")), keys).persist()
    model = RandomForestClassifier(
        featuresCol="features", labelCol="label_f", numTrees=num_trees, seed=seed, maxDepth=MAX_DEPTH
    ).fit(train)
    train.unpersist()
    return model.transform(prepared.where(F.col("is_test"))).select(
        *keys, "label", (F.col("prediction") > 0.5).alias("predicted_label")
    )


def classifier_accuracy(predictions: DataFrame) -> DataFrame:
    """Held-out rows and the share predicted correctly."""
    return predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("label") == F.col("predicted_label")).cast("double")).alias("accuracy"),
    )


def student_segments(behaviour: DataFrame, k: int = 3, seed: int = SEED, max_iter: int = 300) -> DataFrame:
    """k-means segments on standardised behaviour features, numbered by mean avg_score.

    Cluster ids run 0, 1, 2 in ascending order of the segment's mean unscaled
    avg_score, so ids are stable across reruns.
    """
    students = materialise(behaviour.where(F.col("subject_id").isNotNull()))
    scaled = standardized_features(students, BEHAVIOUR_COLUMNS)
    assembler = VectorAssembler(inputCols=[f"{c}_z" for c in BEHAVIOUR_COLUMNS], outputCol="features")
    prepared = fit_layout(assembler.transform(scaled.na.fill(0.0)), ["subject_id"]).persist()
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-12, featuresCol="features", predictionCol="raw_cluster").fit(prepared)
    assigned = model.transform(prepared).select("subject_id", "raw_cluster").join(students, "subject_id", "inner")
    prepared.unpersist()
    # One row per fitted cluster (at most k), so the renumbering table is tiny.
    order = assigned.groupBy("raw_cluster").agg(F.avg("avg_score").alias("_mean_score"))
    renumber = order.select(
        "raw_cluster",
        (F.row_number().over(Window.orderBy("_mean_score", "raw_cluster")) - 1).cast("int").alias("cluster"),
    )
    return assigned.join(F.broadcast(renumber), "raw_cluster", "inner").select("subject_id", *BEHAVIOUR_COLUMNS, "cluster")


def cluster_summary(segments: DataFrame) -> DataFrame:
    """Per segment: students and the mean of each unscaled behaviour feature."""
    return segments.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("students"),
        F.avg("error_rate").alias("mean_error_rate"),
        F.avg("runs_per_problem").alias("mean_runs_per_problem"),
        F.avg("avg_score").alias("mean_avg_score"),
    )


def segment_grades(segments: DataFrame, roster: DataFrame) -> DataFrame:
    """Per segment: graded students, mean final grade and share of low grades."""
    graded = segments.select("subject_id", "cluster").join(graded_students(roster), "subject_id", "inner")
    return graded.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("graded_students"),
        F.avg("grade").alias("mean_grade"),
        F.avg(is_low_grade("grade").cast("double")).alias("low_share"),
    )

"""Jobs for the hold-out split, the grade models, the classifier and the segments.

A model job fits once and returns its predictions. The reports on that fit (errors,
importances, summaries) are written beside them as tables, which ``read_report`` reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.operators import charts as C
from coursepulse.operators import cohort as H
from coursepulse.operators import forecasts as P
from coursepulse.operators import models as M
from coursepulse.operators.advice import practice_plan, student_report
from coursepulse.operators.ratings import ability_and_difficulty
from coursepulse.operators.report import grade_insight_report
from coursepulse.operators.split import graded_students, holdout_split
from coursepulse.operators.students import behaviour_features, linear_features
from coursepulse.plans.student_jobs import feature_table
from coursepulse.session import job_folder, run_folder
from coursepulse.sources.dataset import load_table
from coursepulse.sources.tables import read_table, write_table_version


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_table(spark, folder, name)


def _report(spark: SparkSession, folder: str, job: str, **reports: DataFrame) -> None:
    for name, report in reports.items():
        write_table_version(report, f"{job_folder(spark, job, folder)}/{name}")


def read_report(spark: SparkSession, folder: str, job: str, name: str) -> DataFrame:
    """A report of the newest run of a model job on ``folder``, such as ("forest_grade_model", "metrics")."""
    return read_table(spark, f"{job_folder(spark, job, folder)}/{name}")


def run_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return holdout_split(graded_students(_t(spark, folder, "roster")), ["subject_id", "grade"]).select(
        "subject_id", "grade", "is_test"
    )


def run_forest_grade_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions. Reports: metrics, importances and correlations."""
    features = M.materialise(feature_table(spark, folder))
    fitted = M.forest_grade_model(features)
    _report(
        spark, folder, "forest_grade_model",
        metrics=M.regression_metrics(fitted.predictions, fitted.train),
        importances=M.feature_importances(spark, fitted),
        correlations=C.correlation_matrix(features),
    )
    return M.held_out_predictions(fitted)


def run_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    return M.feature_importances(spark, M.forest_grade_model(feature_table(spark, folder)))


def run_actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    return M.actual_vs_predicted(M.forest_grade_model(feature_table(spark, folder)))


def run_grade_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    fitted = M.forest_grade_model(feature_table(spark, folder))
    return M.regression_metrics(fitted.predictions, fitted.train)


def run_linear_grade_model(spark: SparkSession, folder: str) -> DataFrame:
    rows = linear_features(_t(spark, folder, "roster"), _t(spark, folder, "event_log"), _t(spark, folder, "outcomes"))
    predictions, train = M.linear_grade_model(rows)
    _report(spark, folder, "linear_grade_model", metrics=M.regression_metrics(predictions, train))
    return predictions


def run_early_warning_grade_model(spark: SparkSession, folder: str) -> DataFrame:
    fitted = M.early_warning_grade_model(_t(spark, folder, "roster"), _t(spark, folder, "outcomes"), _t(spark, folder, "event_log"))
    _report(spark, folder, "early_warning_grade_model", metrics=M.regression_metrics(fitted.predictions, fitted.train))
    return M.held_out_predictions(fitted)


def run_struggle_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions. Reports: accuracy, and the cohort summary of the early phase."""
    outcomes = _t(spark, folder, "outcomes")
    predictions = M.materialise(M.struggle_classifier(outcomes))
    _report(spark, folder, "struggle_classifier", accuracy=M.classifier_accuracy(predictions), cohort=H.cohort_summary(outcomes))
    return predictions


def run_student_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's segment. Report: summary, the segments' sizes and mean features."""
    segments = M.materialise(M.student_segments(behaviour_features(_t(spark, folder, "event_log"))))
    _report(spark, folder, "student_segments", summary=M.cluster_summary(segments))
    return segments


def run_cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.cluster_summary(M.student_segments(behaviour_features(_t(spark, folder, "event_log"))))


def run_segment_grades(spark: SparkSession, folder: str) -> DataFrame:
    segments = M.student_segments(behaviour_features(_t(spark, folder, "event_log")))
    return M.segment_grades(segments, _t(spark, folder, "roster"))


def run_linear_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    rows = linear_features(_t(spark, folder, "roster"), _t(spark, folder, "event_log"), _t(spark, folder, "outcomes"))
    predictions, train = M.linear_grade_model(rows)
    return M.regression_metrics(predictions, train)


def run_early_warning_metrics(spark: SparkSession, folder: str) -> DataFrame:
    fitted = M.early_warning_grade_model(_t(spark, folder, "roster"), _t(spark, folder, "outcomes"), _t(spark, folder, "event_log"))
    return M.regression_metrics(fitted.predictions, fitted.train)


def run_struggle_classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return M.classifier_accuracy(M.struggle_classifier(_t(spark, folder, "outcomes")))


def run_struggle_early_warning_list(spark: SparkSession, folder: str) -> DataFrame:
    return M.early_warning_list(_t(spark, folder, "roster"), _t(spark, folder, "outcomes"), _t(spark, folder, "event_log"))


def run_grade_insight_report(spark: SparkSession, folder: str) -> DataFrame:
    features = M.materialise(feature_table(spark, folder))
    return grade_insight_report(features, M.forest_grade_model(features))


def run_grade_ungraded_students(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted grades. Report: model, the folder that holds the saved model."""
    path = run_folder(spark, "grade_model")
    predicted = M.materialise(P.grade_ungraded_students(_t(spark, folder, "roster"), _t(spark, folder, "outcomes"), _t(spark, folder, "event_log"), path))
    _report(spark, folder, "grade_ungraded_students", model=spark.createDataFrame([(path,)], "path string"))
    return predicted


def run_grade_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return P.grade_model_comparison(_t(spark, folder, "roster"), _t(spark, folder, "outcomes"), _t(spark, folder, "event_log"))


def run_late_success_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Chances of held-out students. Report: accuracy."""
    forecast = M.materialise(P.late_success_forecast(_t(spark, folder, "outcomes"), _t(spark, folder, "event_log")))
    _report(spark, folder, "late_success_forecast", accuracy=P.forecast_accuracy(forecast))
    return forecast


def run_ability_and_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    return ability_and_difficulty(_t(spark, folder, "outcomes"))


def run_practice_plan(spark: SparkSession, folder: str) -> DataFrame:
    return practice_plan(_t(spark, folder, "outcomes"), _t(spark, folder, "problems"))


def run_student_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report on every student, with grades predicted for those who have none."""
    predicted = run_grade_ungraded_students(spark, folder)
    return student_report(_t(spark, folder, "roster"), _t(spark, folder, "outcomes"), _t(spark, folder, "event_log"), _t(spark, folder, "problems"), predicted)


def run_dropout_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Chances of held-out students. Report: errors, the forecast's beside that of the plain training share."""
    forecast = M.materialise(P.dropout_forecast(_t(spark, folder, "event_log"), _t(spark, folder, "outcomes"), _t(spark, folder, "problems")))
    _report(spark, folder, "dropout_forecast", errors=P.dropout_errors(forecast))
    return forecast.drop("training_share")

"""Jobs for per-student features, the cohort summary and the chart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.operators import charts as C
from coursepulse.operators import cohort as H
from coursepulse.operators import students as S
from coursepulse.sources.dataset import load_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_table(spark, folder, name)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The student feature table computed from the data set in ``folder``."""
    return S.student_feature_table(_t(spark, folder, "roster"), _t(spark, folder, "outcomes"), _t(spark, folder, "event_log"))


def run_student_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.student_counts(_t(spark, folder, "event_log"), _t(spark, folder, "roster"))


def run_roster_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return S.roster_coverage(_t(spark, folder, "event_log"), _t(spark, folder, "roster"))


def run_phase_features(spark: SparkSession, folder: str) -> DataFrame:
    return S.phase_features(_t(spark, folder, "outcomes"))


def run_events_with_grade(spark: SparkSession, folder: str) -> DataFrame:
    return S.events_with_grade(_t(spark, folder, "event_log"), _t(spark, folder, "roster"))


def run_parse_event_times(spark: SparkSession, folder: str) -> DataFrame:
    return S.parse_event_times(_t(spark, folder, "event_log"))


def run_event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return S.event_gaps(_t(spark, folder, "event_log"))


def run_time_features(spark: SparkSession, folder: str) -> DataFrame:
    return S.time_features(_t(spark, folder, "event_log"))


def run_activity_features(spark: SparkSession, folder: str) -> DataFrame:
    return S.activity_features(_t(spark, folder, "event_log"))


def run_behaviour_features(spark: SparkSession, folder: str) -> DataFrame:
    return S.behaviour_features(_t(spark, folder, "event_log"))


def run_linear_features(spark: SparkSession, folder: str) -> DataFrame:
    return S.linear_features(_t(spark, folder, "roster"), _t(spark, folder, "event_log"), _t(spark, folder, "outcomes"))


def run_feature_preview(spark: SparkSession, folder: str) -> DataFrame:
    return S.feature_preview(*(load_table(spark, folder, name) for name in ("roster", "outcomes", "event_log")))


def run_early_attempts_vs_grade(spark: SparkSession, folder: str) -> DataFrame:
    return S.early_attempts_vs_grade(feature_table(spark, folder))


def run_struggle_profile(spark: SparkSession, folder: str) -> DataFrame:
    return H.struggle_profile(_t(spark, folder, "outcomes"))


def run_cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    return H.cohort_summary(_t(spark, folder, "outcomes"))


def run_grade_bands(spark: SparkSession, folder: str) -> DataFrame:
    return H.grade_bands(_t(spark, folder, "roster"))


def run_runs_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return C.runs_by_hour(_t(spark, folder, "event_log"))


def run_score_box_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return C.score_box_by_hour(_t(spark, folder, "event_log"))


def run_errors_box_by_band(spark: SparkSession, folder: str) -> DataFrame:
    return C.errors_box_by_band(feature_table(spark, folder))


def run_attempts_box_by_problem(spark: SparkSession, folder: str) -> DataFrame:
    return C.attempts_box_by_problem(_t(spark, folder, "outcomes"))


def run_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return C.correlation_matrix(feature_table(spark, folder))


def run_standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    return C.standardized_features(S.behaviour_features(_t(spark, folder, "event_log")))

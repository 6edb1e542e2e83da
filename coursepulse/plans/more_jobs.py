"""Jobs for the timeline, concept, code-snapshot, data-set and quality analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators import approx as A
from coursepulse.operators import concepts as K
from coursepulse.operators import quality as Q
from coursepulse.operators import report as R
from coursepulse.operators import students as S
from coursepulse.operators import timeline as L
from coursepulse.session import job_folder, run_folder
from coursepulse.sources.csv_export import csv_roundtrip
from coursepulse.sources.dataset import dataset_inventory, load_course_dataset, load_table
from coursepulse.sources.tables import read_if_written, write_table_version


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_table(spark, folder, name)


def run_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return L.daily_activity(_t(spark, folder, "event_log"))


def run_weekly_active_students(spark: SparkSession, folder: str) -> DataFrame:
    return L.weekly_active_students(_t(spark, folder, "event_log"))


def run_study_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return L.study_sessions(_t(spark, folder, "event_log"))


def run_time_to_first_success(spark: SparkSession, folder: str) -> DataFrame:
    return L.time_to_first_success(_t(spark, folder, "event_log"))


def run_problem_time_to_solve(spark: SparkSession, folder: str) -> DataFrame:
    """The times per student and problem are written first, as counts and quartiles both need them."""
    times = L.time_to_first_success(_t(spark, folder, "event_log"))
    return L.problem_time_to_solve(spark.read.parquet(write_table_version(times, run_folder(spark, "solve_times"))))


def run_score_progression(spark: SparkSession, folder: str) -> DataFrame:
    return L.score_progression(_t(spark, folder, "event_log"))


def run_student_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return L.student_hour_profile(_t(spark, folder, "event_log"))


def run_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return L.submissions(_t(spark, folder, "event_log"))


def run_problem_concepts(spark: SparkSession, folder: str) -> DataFrame:
    return K.problem_concepts(_t(spark, folder, "problems"))


def run_concept_success_rates(spark: SparkSession, folder: str) -> DataFrame:
    return K.concept_success_rates(_t(spark, folder, "problems"), _t(spark, folder, "outcomes"))


def run_student_concept_mastery(spark: SparkSession, folder: str) -> DataFrame:
    return K.student_concept_mastery(_t(spark, folder, "problems"), _t(spark, folder, "outcomes"))


def run_learning_curves(spark: SparkSession, folder: str) -> DataFrame:
    return K.learning_curves(_t(spark, folder, "problems"), _t(spark, folder, "outcomes"), _t(spark, folder, "event_log"))


def run_dataset_properties(spark: SparkSession, folder: str) -> DataFrame:
    return K.dataset_properties(_t(spark, folder, "dataset_metadata"))


def run_events_with_code(spark: SparkSession, folder: str) -> DataFrame:
    return K.events_with_code(_t(spark, folder, "event_log"), _t(spark, folder, "code_states"))


def run_load_course_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return dataset_inventory(load_course_dataset(spark, folder))


def run_csv_dataset_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return csv_roundtrip(spark, load_course_dataset(spark, folder))


def run_attempts_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return Q.attempts_reconciliation(_t(spark, folder, "outcomes"), _t(spark, folder, "event_log"))


def write_checked(checked: DataFrame, table_root: str) -> dict[str, str]:
    """Write checked records once, split by check_status into two folders.

    Returns the folders of the ``quarantined`` and ``passed`` tables.
    """
    check_status = F.when(F.size("reasons") > 0, F.lit("quarantined")).otherwise(F.lit("passed"))
    path = write_table_version(checked.withColumn("check_status", check_status), table_root, partition_by=["check_status"])
    return {"quarantined": f"{path}/check_status=quarantined", "passed": f"{path}/check_status=passed"}


def run_validate_event_log(spark: SparkSession, folder: str) -> DataFrame:
    checked = Q.check_event_log(_t(spark, folder, "event_log"), _t(spark, folder, "problems"), _t(spark, folder, "code_states"))
    paths = write_checked(checked, run_folder(spark, "validate_event_log"))
    quarantined = read_if_written(spark, paths["quarantined"], checked.schema)
    return quarantined.select("event_id", "reasons")


def run_validate_roster(spark: SparkSession, folder: str) -> DataFrame:
    checked = Q.check_roster(_t(spark, folder, "roster"), _t(spark, folder, "event_log"))
    paths = write_checked(checked, run_folder(spark, "validate_roster"))
    return read_if_written(spark, paths["quarantined"], checked.schema)


def run_validate_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    checked = Q.check_outcomes(_t(spark, folder, "outcomes"), _t(spark, folder, "problems"), _t(spark, folder, "event_log"))
    paths = write_checked(checked, run_folder(spark, "validate_outcomes"))
    quarantined = read_if_written(spark, paths["quarantined"], checked.schema)
    return quarantined.select("subject_id", "assignment_id", "problem_id", "copies", "reasons")


def run_dedupe_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log without redeliveries, replacing the copy of an earlier run on this folder."""
    table = job_folder(spark, "dedupe_event_log", folder)
    return spark.read.parquet(write_table_version(Q.dedupe_event_log(_t(spark, folder, "event_log")), table))


def run_student_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table, replacing the copy of an earlier run on this folder."""
    features = S.student_feature_table(_t(spark, folder, "roster"), _t(spark, folder, "outcomes"), _t(spark, folder, "event_log"))
    return spark.read.parquet(write_table_version(features, job_folder(spark, "student_feature_table", folder)))


def run_approx_students_per_problem(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_students_per_problem(_t(spark, folder, "event_log"))


def run_approx_score_quantiles_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_score_quantiles_by_hour(_t(spark, folder, "event_log"))


def run_approx_daily_active_students(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_daily_active_students(_t(spark, folder, "event_log"))


def run_approx_time_to_solve_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_time_to_solve_quantiles(L.time_to_first_success(_t(spark, folder, "event_log")))


def run_frequent_problems(spark: SparkSession, folder: str) -> DataFrame:
    return A.frequent_problems(_t(spark, folder, "event_log"))


def run_course_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.course_activity_report(_t(spark, folder, "event_log"), _t(spark, folder, "roster"), _t(spark, folder, "outcomes"))

"""Streaming jobs: ingest the data set's event log as a stream, then bring an analysis up to date.

A job keeps its clean table, state and results in one folder for each data set, so
the next call goes on where the last one stopped and reads only new files. The log
may be one file or a folder of part files that grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.session import job_folder
from coursepulse.sources.schemas import SCHEMAS
from coursepulse.streaming import events as S

EVENT_LOG = "event_log.parquet"


def _work_folder(spark: SparkSession, folder: str, job: str) -> str:
    """The job's folder for this data set. Its oldest event file tells whether the data set was swapped."""
    log = spark.read.schema(SCHEMAS["event_log"]).parquet(f"{folder}/{EVENT_LOG}")
    files = log.select(F.struct("_metadata.file_modification_time", "_metadata.file_name", "_metadata.file_size").alias("file"))
    return job_folder(spark, job, folder, files.agg(F.min("file")).first()[0])


def _ingest(spark: SparkSession, folder: str, job: str, by_student: bool = True) -> tuple[str, str]:
    """Bring the job's clean table up to date. Without ``by_student`` it and what is made from it have a folder of their own."""
    work = _work_folder(spark, folder, job)
    if not by_student:
        work = f"{work}/undivided"
    clean = f"{work}/clean_events"
    files = spark.read.schema(SCHEMAS["event_log"]).parquet(f"{folder}/{EVENT_LOG}").inputFiles()
    one_file = len(files) == 1 and files[0].endswith(f"/{EVENT_LOG}")
    # A stream reads folders only, so a single file is picked from its folder by name.
    landing, pattern = (folder, EVENT_LOG) if one_file else (f"{folder}/{EVENT_LOG}", "*")
    S.ingest_events(spark, landing, clean, f"{work}/_checkpoints/ingest", file_pattern=pattern, by_student=by_student)
    return work, clean


def _aggregate(spark: SparkSession, folder: str, job: str, name: str) -> DataFrame:
    """Bring a streaming aggregate up to date. It reads each clean event once, so these need not lie by student."""
    work, clean = _ingest(spark, folder, job, by_student=False)
    return S.run_stream_aggregate(spark, name, clean, work)


def run_stream_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    _, clean = _ingest(spark, folder, "stream_event_ingest")
    return spark.read.schema(S.CLEAN_EVENT_SCHEMA).parquet(clean).drop("subject_bucket")


def run_stream_runs_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return _aggregate(spark, folder, "stream_runs_by_hour", "runs_by_hour")


def run_stream_problem_failed_compiles(spark: SparkSession, folder: str) -> DataFrame:
    return _aggregate(spark, folder, "stream_problem_failed_compiles", "problem_failed_compiles")


def run_stream_student_activity(spark: SparkSession, folder: str) -> DataFrame:
    return _aggregate(spark, folder, "stream_student_activity", "student_activity")


def run_stream_stuck_students(spark: SparkSession, folder: str) -> DataFrame:
    return _aggregate(spark, folder, "stream_stuck_students", "stuck_students")


def run_stream_student_status(spark: SparkSession, folder: str) -> DataFrame:
    return _aggregate(spark, folder, "stream_student_status", "student_status")


def run_hourly_event_windows(spark: SparkSession, folder: str) -> DataFrame:
    return _aggregate(spark, folder, "hourly_event_windows", "hourly_event_windows")


def run_stream_study_sessions(spark: SparkSession, folder: str) -> DataFrame:
    work, clean = _ingest(spark, folder, "stream_study_sessions")
    S.refresh_sessions(spark, clean, f"{work}/study_sessions", f"{work}/_checkpoints/sessions")
    return S.current_sessions(spark, f"{work}/study_sessions")

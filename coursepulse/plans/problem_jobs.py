"""Jobs for the per-problem and per-assignment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.operators import pacing as A
from coursepulse.operators import problems as P
from coursepulse.operators.repairs import breaking_lines
from coursepulse.operators.similarity import similar_solutions
from coursepulse.sources.dataset import load_table


def run_problem_failed_compiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.problem_failed_compiles(load_table(spark, folder, "event_log"))


def run_problem_compile_burden(spark: SparkSession, folder: str) -> DataFrame:
    return P.problem_compile_burden(load_table(spark, folder, "event_log"))


def run_early_problem_signals(spark: SparkSession, folder: str) -> DataFrame:
    return P.early_problem_signals(load_table(spark, folder, "outcomes"))


def run_top_problems_by_failed_compiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.top_problems_by_failed_compiles(load_table(spark, folder, "event_log"))


def run_problem_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return P.problem_attempts(load_table(spark, folder, "outcomes"))


def run_top_problems_by_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return P.top_problems_by_attempts(load_table(spark, folder, "outcomes"))


def run_problem_total_failed_compiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.problem_total_failed_compiles(load_table(spark, folder, "event_log"))


def run_problem_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return P.problem_submissions(load_table(spark, folder, "event_log"))


def run_problem_struggle(spark: SparkSession, folder: str) -> DataFrame:
    return P.problem_struggle(load_table(spark, folder, "event_log"))


def run_problem_difficulty_report(spark: SparkSession, folder: str) -> DataFrame:
    return P.problem_difficulty_report(load_table(spark, folder, "outcomes"), load_table(spark, folder, "event_log"))


def run_problem_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.problem_summary(
        load_table(spark, folder, "problems"),
        load_table(spark, folder, "event_log"),
        load_table(spark, folder, "outcomes"),
    )


def run_assignment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.assignment_summary(load_table(spark, folder, "event_log"), load_table(spark, folder, "outcomes"))


def run_time_to_solve_survival(spark: SparkSession, folder: str) -> DataFrame:
    return A.time_to_solve_survival(load_table(spark, folder, "event_log"))


def run_event_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return A.event_transitions(load_table(spark, folder, "event_log"))


def run_similar_solutions(spark: SparkSession, folder: str) -> DataFrame:
    return similar_solutions(load_table(spark, folder, "event_log"), load_table(spark, folder, "code_states"))


def run_breaking_lines(spark: SparkSession, folder: str) -> DataFrame:
    return breaking_lines(load_table(spark, folder, "event_log"), load_table(spark, folder, "code_states"))

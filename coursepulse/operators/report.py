"""The exploratory course activity report as one job, in long format.

Every figure of the report is one row: section, its keys (problem or hour,
NULL where they do not apply), metric name and value. Sections: student counts,
problem difficulty (mean attempts and failed compiles), problem struggle, runs
by New York hour and the score spread by hour. The event log is read and rid of
redelivered events once; all sections work on the few columns stored then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.boxstats import box_stats
from coursepulse.functions.timeparse import local_hour
from coursepulse.operators.charts import correlation_matrix, errors_box_by_band
from coursepulse.operators.events import FAILED, RUN, count_where, has_keys, timed_events
from coursepulse.operators.models import FittedGradeModel, feature_importances, held_out_predictions, materialise, regression_metrics
from coursepulse.operators.problems import PAIR, PROBLEM, difficulty_from_failures, struggle_from_counts
from coursepulse.operators.students import early_attempts_vs_grade, student_counts

KEYS = ["assignment_id", "problem_id", "hour"]


def _long(df: DataFrame, section: str, metrics: list[str]) -> DataFrame:
    keyed = df.select(
        *[(F.col(k) if k in df.columns else F.lit(None)).cast("bigint" if k != "hour" else "int").alias(k) for k in KEYS],
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    long = keyed.unpivot(KEYS, metrics, "metric", "value")
    return long.select(F.lit(section).alias("section"), *KEYS, "metric", "value")


def course_activity_report(events: DataFrame, roster: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per reported figure: section, assignment_id, problem_id, hour, metric, value."""
    timed = timed_events(events, [*PAIR, "event_type", "compile_result", "score"], keep_untimed=True)
    is_run = F.col("event_type") == RUN
    logged = materialise(timed.select(*PAIR, (F.col("compile_result") == FAILED).alias("failed"), F.when(is_run, local_hour("event_time")).alias("hour"), "score"))
    counts = logged.where(has_keys(*PAIR)).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"), count_where(F.col("failed")).alias("failed"))
    failures = counts.where("failed > 0").groupBy(*PROBLEM).agg(F.avg("failed").alias("mean_failed_compiles"))
    runs = logged.where("hour is not null")
    parts = [
        _long(student_counts(logged, roster), "student_counts", ["students_in_log", "students_in_roster"]),
        _long(difficulty_from_failures(outcomes, failures), "problem_difficulty", ["mean_attempts", "mean_failed_compiles"]),
        _long(struggle_from_counts(counts), "problem_struggle", ["mean_events", "mean_failed_compiles", "stacked_total"]),
        _long(runs.groupBy("hour").agg(F.count(F.lit(1)).alias("runs")), "runs_by_hour", ["runs"]),
        _long(box_stats(runs, ["hour"], "score"), "score_box_by_hour", ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def grade_insight_report(features: DataFrame, fitted: FittedGradeModel) -> DataFrame:
    """What one fitted grade forest and its feature table tell about grades, one figure per row.

    Sections: correlation, metric, importance, prediction, early_attempts and
    errors_by_band. ``item`` and ``other_item`` name what a figure is about; points have x and y.
    """

    def section(name: str, df: DataFrame, item: str, y: str, other: str | None = None, x: str | None = None) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"), F.col(item).alias("item"), (F.col(other) if other else F.lit(None)).cast("string").alias("other_item"),
            (F.col(x) if x else F.lit(None)).cast("double").alias("x"), F.col(y).cast("double").alias("y"),
        )

    metrics = regression_metrics(fitted.predictions, fitted.train).select("mse", "r2").unpivot([], ["mse", "r2"], "item", "value")
    boxes = errors_box_by_band(features)
    figures = [c for c in boxes.columns if c != "band"]
    by_band = boxes.select("band", *[F.col(c).cast("double").alias(c) for c in figures]).unpivot("band", figures, "figure", "value")
    parts = [
        section("correlation", correlation_matrix(features), "feature_a", "r", other="feature_b"),
        section("metric", metrics, "item", "value"),
        section("importance", feature_importances(features.sparkSession, fitted), "feature", "importance"),
        section("prediction", held_out_predictions(fitted), "subject_id", "predicted_grade", x="grade"),
        section("early_attempts", early_attempts_vs_grade(features), "subject_id", "grade", x="attempts_early"),
        section("errors_by_band", by_band, "band", "value", other="figure"),
    ]
    return reduce(DataFrame.unionByName, parts)

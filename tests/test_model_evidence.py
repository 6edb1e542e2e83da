"""What the early-warning model may know, and the grades of behaviour segments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coursepulse.operators import models
from coursepulse.sources.dataset import load_table


def test_late_work_leaves_early_warnings_unchanged(spark, odd_dir):
    roster, outcomes, events = (load_table(spark, odd_dir, name) for name in ("roster", "outcomes", "event_log"))
    late = F.col("phase") == "late"
    changed = outcomes.withColumn("attempts", F.when(late, F.lit(77)).otherwise(F.col("attempts"))).withColumn(
        "correct_eventually", F.when(late, ~F.col("correct_eventually")).otherwise(F.col("correct_eventually"))
    )
    early = [r[0] for r in outcomes.where("phase = 'early'").select("assignment_id").distinct().collect()]
    fewer = events.where(F.col("assignment_id").isin(*early))
    predicted = lambda *tables: {(r[0], r[1]): r[2] for r in models.held_out_predictions(models.early_warning_grade_model(*tables)).collect()}
    assert predicted(roster, changed, fewer) == pytest.approx(predicted(roster, outcomes, events))


def test_segment_grades_equal_plain_means(spark):
    segments = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("d", 1), ("e", 2)], "subject_id string, cluster int")
    roster = spark.createDataFrame([("a", 0.2), ("a", 0.2), ("b", 0.9), ("c", 0.3), ("d", None), ("x", 0.5)], "subject_id string, grade double")
    found = {r["cluster"]: tuple(r)[1:] for r in models.segment_grades(segments, roster).collect()}
    assert found == {0: (2, pytest.approx(0.55), 0.5), 1: (1, pytest.approx(0.3), 1.0)}

"""Per-student features, cohort figures and chart tables against their expected-result SQL."""

from __future__ import annotations

import pytest
from coursepulse.operators import students as S
from coursepulse.plans import student_jobs as J


def test_coverage_law(spark, small_dir):
    counts = J.run_student_counts(spark, small_dir).first()
    coverage = J.run_roster_coverage(spark, small_dir)
    assert coverage.where("in_log").count() == counts["students_in_log"]
    assert coverage.where("in_roster").count() == counts["students_in_roster"]


def test_mean_gap_equals_mean_of_gaps(spark, small_dir):
    gaps = J.run_event_gaps(spark, small_dir).groupBy("subject_id").agg({"gap_seconds": "avg"})
    times = J.run_time_features(spark, small_dir)
    joined = times.join(gaps, "subject_id").collect()
    for row in joined:
        a, b = row["avg_time_between_events"], row["avg(gap_seconds)"]
        assert (a is None and b is None) or abs(a - b) < 1e-6 * max(1.0, abs(a))


def test_standardized_laws(spark, small_dir):
    z = J.run_standardized_features(spark, small_dir)
    stats = z.selectExpr(
        "avg(error_rate_z) m1", "stddev_pop(error_rate_z) s1", "avg(avg_score_z) m3", "stddev_pop(avg_score_z) s3"
    ).first()
    assert abs(stats["m1"]) < 1e-9 and abs(stats["s1"] - 1) < 1e-9
    assert abs(stats["m3"]) < 1e-9 and abs(stats["s3"] - 1) < 1e-9


def test_correlation_laws(spark, small_dir):
    rows = {(r["feature_a"], r["feature_b"]): r for r in J.run_correlation_matrix(spark, small_dir).collect()}
    assert len(rows) == 169
    for (a, b), row in rows.items():
        other = rows[(b, a)]
        assert row["n"] == other["n"]
        if row["r"] is not None:
            assert -1 <= row["r"] <= 1
            assert abs(row["r"] - other["r"]) < 1e-12
        if a == b and row["r"] is not None:
            assert abs(row["r"] - 1) < 1e-9

"""Incremental refresh of the written student feature table.

When new events, outcomes or roster rows arrive, only the students they touch
need new features. Their rows are recomputed from all of their data, old and
new; every other row of the previous table is carried over unchanged. The
result equals building the table from scratch on all data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.students import student_feature_table
from coursepulse.sources.tables import latest_version_path, write_table_version


def touched_students(*new_parts: DataFrame) -> DataFrame:
    """Distinct non-null student ids appearing in any of the new rows."""
    ids = [df.where(F.col("subject_id").isNotNull()).select("subject_id") for df in new_parts]
    return reduce(DataFrame.unionByName, ids).distinct()


def refresh_student_features(
    previous: DataFrame,
    roster: DataFrame,
    outcomes: DataFrame,
    events: DataFrame,
    touched: DataFrame,
) -> DataFrame:
    """The feature table with the ``touched`` students' rows rebuilt from all data.

    ``roster``, ``outcomes`` and ``events`` hold all data (old and new).
    """
    rebuilt = student_feature_table(
        roster.join(touched, "subject_id", "left_semi"),
        outcomes.join(touched, "subject_id", "left_semi"),
        events.join(touched, "subject_id", "left_semi"),
    )
    kept = previous.join(touched, "subject_id", "left_anti")
    return kept.unionByName(rebuilt)


def refresh_feature_table(
    spark: SparkSession,
    table_root: str,
    roster: DataFrame,
    outcomes: DataFrame,
    events: DataFrame,
    new_roster: DataFrame,
    new_outcomes: DataFrame,
    new_events: DataFrame,
) -> str:
    """Merge new rows into the written feature table at ``table_root``.

    Writes a new table version only when some student is touched; returns the
    folder of the current version.
    """
    current = latest_version_path(spark, table_root)
    if current is None:
        return write_table_version(student_feature_table(roster, outcomes, events), table_root)
    touched = touched_students(new_roster, new_outcomes, new_events).persist()
    if touched.isEmpty():
        touched.unpersist()
        return current
    refreshed = refresh_student_features(spark.read.parquet(current), roster, outcomes, events, touched)
    path = write_table_version(refreshed, table_root)
    touched.unpersist()
    return path

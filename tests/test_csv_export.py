"""CSV export in the course's header style: exact round trips and a sensitive comparison."""

from __future__ import annotations

import os
import tempfile
from coursepulse.sources.schemas import SCHEMAS
from coursepulse.plans import more_jobs


def _new_folder():
    return os.path.join(tempfile.mkdtemp(prefix="csv-export-test-"), "export")


def _report(df):
    return {r["table_name"]: r.asDict() for r in df.collect()}


def test_course_tables_round_trip(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        report = _report(more_jobs.run_csv_dataset_roundtrip(spark, folder))
        assert set(report) == set(SCHEMAS)
        for row in report.values():
            assert row["identical"], row

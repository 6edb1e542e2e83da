"""Streaming jobs: final results equal the batch analyses, and restarts neither lose nor repeat events."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duckdb_for, normalised_rows
from coursepulse.functions.sqltext import TIMED_EVENTS
from coursepulse.operators import charts as C
from coursepulse.operators import problems as P
from coursepulse.operators import streaks as K
from coursepulse.operators import students as S
from coursepulse.operators import timeline as L
from coursepulse.plans import stream_jobs as J
from coursepulse.streaming import events as E


def _rows(df, digits=6):
    return normalised_rows([tuple(r) for r in df.collect()], digits)


def test_ingest_equals_distinct_events(spark, odd_dir):
    got = J.run_stream_event_ingest(spark, odd_dir)
    con = duckdb_for(odd_dir)
    assert got.count() == con.execute("SELECT COUNT(DISTINCT event_id) FROM event_log").fetchone()[0]
    assert got.columns[-1] == "event_time"
    assert_same_rows(
        got.select("event_id", "server_timestamp", "event_time"),
        con,
        f"SELECT event_id, server_timestamp, event_time FROM {TIMED_EVENTS} t",
    )


def test_ingest_writes_one_file_per_bucket_and_batch(spark, odd_dir, tmp_path):
    E.ingest_events(spark, odd_dir, str(tmp_path / "clean"), str(tmp_path / "progress"), "event_log.parquet")
    files = list((tmp_path / "clean").glob("*/*.parquet"))
    buckets = {file.parent for file in files}
    assert 1 < len(files) == len(buckets) <= E.STUDENT_BUCKETS


def test_streams_that_read_each_event_once_do_not_divide_the_log_by_student(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(J, "job_folder", lambda spark, job, *inputs: str(tmp_path / job))
    J.run_stream_student_activity(spark, odd_dir)
    plain, by_student = J.run_stream_event_ingest(spark, odd_dir), tmp_path / "stream_event_ingest" / "clean_events"
    assert list(by_student.glob("subject_bucket=*"))
    clean = tmp_path / "stream_student_activity" / "undivided" / "clean_events"
    assert not list(clean.glob("subject_bucket=*"))
    assert 1 < len(list(clean.glob("*.parquet"))) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    both = [spark.read.schema(E.CLEAN_EVENT_SCHEMA).parquet(str(table)).select(E.CLEAN_EVENT_SCHEMA.names) for table in (clean, by_student)]
    assert _rows(both[0]) == _rows(both[1]) and plain.count() == both[0].count()


@pytest.mark.parametrize(
    "job,sql",
    [
        (J.run_stream_runs_by_hour, C.RUNS_BY_HOUR_SQL),
        (J.run_stream_problem_failed_compiles, P.PROBLEM_FAILED_COMPILES_SQL),
        (J.run_stream_student_activity, S.ACTIVITY_FEATURES_SQL),
        (J.run_stream_study_sessions, L.STUDY_SESSIONS_SQL),
        (J.run_stream_stuck_students, K.STUCK_STUDENTS_SQL),
        (J.run_stream_student_status, E.STUDENT_STATUS_SQL),
    ],
    ids=["runs_by_hour", "failed_compiles", "student_activity", "study_sessions", "stuck_students", "student_status"],
)
def test_stream_final_result_equals_batch(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duckdb_for(odd_dir), sql)


HOURLY_SQL = """
SELECT CAST(date_trunc('hour', event_time) AS TIMESTAMP) AS window_start, event_type, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(DISTINCT subject_id) AS BIGINT) AS students
FROM {timed} t WHERE event_time IS NOT NULL GROUP BY ALL
"""


def test_hourly_windows(spark, odd_dir):
    assert_same_rows(J.run_hourly_event_windows(spark, odd_dir), duckdb_for(odd_dir), HOURLY_SQL.format(timed=TIMED_EVENTS))
    assert_same_rows(J.run_hourly_event_windows(spark, odd_dir), duckdb_for(odd_dir), E.HOURLY_EVENT_WINDOWS_SQL)


def test_ingest_matches_expected_sql(spark, odd_dir):
    assert_same_rows(J.run_stream_event_ingest(spark, odd_dir), duckdb_for(odd_dir), E.STREAM_EVENT_INGEST_SQL)


def _split_log(source: str, landing: str, parts: int) -> list[str]:
    """Write the event log as ``parts`` files in file order (redeliveries stay later in the log)."""
    con = duckdb.connect()
    total = con.execute(f"SELECT COUNT(*) FROM read_parquet('{source}')").fetchone()[0]
    names = []
    step = (total + parts - 1) // parts
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        con.execute(
            f"COPY (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER () AS rn FROM read_parquet('{source}')) "
            f"WHERE rn > {i * step} AND rn <= {(i + 1) * step}) TO '{landing}/{name}' (FORMAT parquet)"
        )
        names.append(name)
    return names


def test_restart_resumes_without_loss_or_repeats(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="run-stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    staging = os.path.join(base, "staging")
    os.makedirs(staging)
    names = _split_log(os.path.join(odd_dir, "event_log.parquet"), staging, 4)
    clean = os.path.join(base, "clean")
    checkpoint = os.path.join(base, "checkpoint")
    work = os.path.join(base, "work")
    for step, name in enumerate(names):
        os.link(os.path.join(staging, name), os.path.join(landing, name))
        E.ingest_events(spark, landing, clean, checkpoint, max_files_per_trigger=1)
        hours = E.run_stream_aggregate(spark, "runs_by_hour", clean, work)
        if step == 1:
            # A second pass with nothing new changes nothing.
            E.ingest_events(spark, landing, clean, checkpoint)
            again = E.run_stream_aggregate(spark, "runs_by_hour", clean, work)
            assert _rows(again) == _rows(hours)
    table = spark.read.parquet(clean)
    con = duckdb_for(odd_dir)
    assert table.count() == table.select("event_id").distinct().count()
    assert table.count() == con.execute("SELECT COUNT(DISTINCT event_id) FROM event_log").fetchone()[0]
    assert_same_rows(hours, con, C.RUNS_BY_HOUR_SQL)


def _write_events(path, rows):
    import pyarrow as pa
    import pyarrow.parquet as pq

    names = ["event_id", "subject_id", "assignment_id", "problem_id", "code_state_id", "event_type", "score",
             "server_timestamp", "server_timezone", "compile_result"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(),
             pa.string(), pa.string(), pa.string()]
    columns = {n: pa.array([r[i] for r in rows], type=t) for i, (n, t) in enumerate(zip(names, types))}
    pq.write_table(pa.table(columns), path)


def test_late_event_bridges_sessions(spark):
    base = tempfile.mkdtemp(prefix="run-sessions-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    clean, sessions, work = (os.path.join(base, n) for n in ("clean", "sessions", "work"))
    # Made-up events of one student: 10:00 and 10:50 are two sessions until 10:25 arrives late.
    first = [
        (1, "s", 1, 1, "c1", "Run.Program", 0.5, "2026-02-03T10:00:00", "0", None),
        (2, "s", 1, 1, "c2", "Run.Program", 1.0, "2026-02-03T10:50:00", "0", None),
    ]
    _write_events(os.path.join(landing, "part-000.parquet"), first)
    E.ingest_events(spark, landing, clean, os.path.join(work, "ingest"))
    E.refresh_sessions(spark, clean, sessions, os.path.join(work, "sessions"))
    assert E.current_sessions(spark, sessions).count() == 2
    late = [
        (3, "s", 1, 1, "c3", "Compile", None, "2026-02-03T10:25:00", "0", "Success"),
        (1, "s", 1, 1, "c1", "Run.Program", 0.5, "2026-02-03T10:00:00", "0", None),
    ]
    _write_events(os.path.join(landing, "part-001.parquet"), late)
    E.ingest_events(spark, landing, clean, os.path.join(work, "ingest"))
    E.refresh_sessions(spark, clean, sessions, os.path.join(work, "sessions"))
    rows = E.current_sessions(spark, sessions).collect()
    assert [(r["events"], r["runs"], r["duration_seconds"]) for r in rows] == [(3, 2, 3000.0)]


def test_late_success_splits_a_streak(spark):
    base = tempfile.mkdtemp(prefix="run-streaks-")
    landing, clean, work = (os.path.join(base, n) for n in ("landing", "clean", "work"))
    os.makedirs(landing)

    def streaks(part, compiles):
        # Made-up compiles of one student on one problem.
        rows = [(i, "s", 1, 1, f"c{i}", "Compile", None, f"2026-02-{time}", "0", result) for i, time, result in compiles]
        _write_events(os.path.join(landing, f"part-{part}.parquet"), rows)
        E.ingest_events(spark, landing, clean, os.path.join(work, "ingest"))
        return [tuple(r)[3:-1] + (str(r["stuck_since"]),) for r in E.run_stream_aggregate(spark, "stuck_students", clean, work).collect()]

    failures = [(1, "03T23:50:00", "Error"), (2, "03T23:58:00", "Error"), (4, "04T00:10:00", "Error"), (6, "05T09:00:00", "Error")]
    assert streaks(0, failures) == [(4, 4, 4, "2026-02-03 23:50:00")]
    # The success comes late and twice; it lies between the second and the third failure.
    late = (3, "03T23:59:00", "Success")
    assert streaks(1, [late, late]) == [(5, 2, 2, "2026-02-04 00:10:00")]
    assert streaks(2, [(7, "05T10:00:00", "Success"), failures[0]]) == [(6, 0, 2, "None")]


def test_a_day_of_compiles_is_published_as_one_summary(spark):
    # Made-up compiles of one student: three failures, a success, two failures; those without a problem or a time don't count.
    results = ["Error", "Error", "Error", "Success", "Error", "Error", None]
    rows = [(i, "s", 1, 1, f"2026-02-03 10:0{i}:00", result) for i, result in enumerate(results)]
    rows += [(8, "s", 1, None, "2026-02-03 10:08:00", "Error"), (9, "s", 1, 1, None, "Error")]
    names = "event_id long, subject_id string, assignment_id long, problem_id long, event_time string, compile_result string"
    timed = spark.createDataFrame(rows, names).withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))
    [day] = K.daily_compiles(timed.repartition(3)).select(*K.PAIR, "summary.*").collect()
    assert [*map(str, day)] == ["s", "1", "1", "6", "3", "3", "2", "2026-02-03 10:04:00", "2026-02-03 10:00:00"]


def test_readers_see_the_same_rows_while_changes_are_compacted(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(E, "COMPACT_EVERY", 2)
    compact, seen = E.compact, []

    def watched(spark, table_dir, schema, keys, batch_id):
        rows = lambda: _rows(E.current_state(spark, table_dir, schema, keys))
        before = rows()
        compact(spark, table_dir, schema, keys, batch_id)
        seen.append(len(before))
        assert rows() == before

    monkeypatch.setattr(E, "compact", watched)
    data = tempfile.mkdtemp(prefix="run-parts-")
    staging, log = os.path.join(data, "staging"), os.path.join(data, "event_log.parquet")
    os.makedirs(staging)
    os.makedirs(log)
    for name in _split_log(os.path.join(odd_dir, "event_log.parquet"), staging, 5):
        os.link(os.path.join(staging, name), os.path.join(log, name))
        found = J.run_stream_student_status(spark, data)
    assert len(seen) >= 2 and all(seen)
    assert_same_rows(found, duckdb_for(odd_dir), E.STUDENT_STATUS_SQL)


def test_streaks_resume_after_each_part(spark, odd_dir):
    data = tempfile.mkdtemp(prefix="run-parts-")
    staging, log = os.path.join(data, "staging"), os.path.join(data, "event_log.parquet")
    os.makedirs(staging)
    os.makedirs(log)
    for name in _split_log(os.path.join(odd_dir, "event_log.parquet"), staging, 3):
        os.link(os.path.join(staging, name), os.path.join(log, name))
        found = J.run_stream_stuck_students(spark, data)
    assert_same_rows(found, duckdb_for(odd_dir), K.STUCK_STUDENTS_SQL)


def test_log_in_part_files_grows_between_calls(spark, odd_dir):
    """A log folder gives the batch result; a second call adds nothing and a new part counts once."""
    data = tempfile.mkdtemp(prefix="run-parts-")
    staging, log = os.path.join(data, "staging"), os.path.join(data, "event_log.parquet")
    os.makedirs(staging)
    os.makedirs(log)
    names = _split_log(os.path.join(odd_dir, "event_log.parquet"), staging, 3)
    for name in names[:2]:
        os.link(os.path.join(staging, name), os.path.join(log, name))
    first = _rows(J.run_stream_runs_by_hour(spark, data))
    assert first == _rows(J.run_stream_runs_by_hour(spark, data))
    os.link(os.path.join(staging, names[2]), os.path.join(log, names[2]))
    assert_same_rows(J.run_stream_runs_by_hour(spark, data), duckdb_for(odd_dir), C.RUNS_BY_HOUR_SQL)

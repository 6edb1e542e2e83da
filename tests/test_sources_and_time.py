"""Event-time parsing, declared-schema binding and CSV reading on inputs built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from coursepulse.functions.timeparse import local_date, local_hour, local_week_start, parse_event_time
from coursepulse.sources.dataset import MissingColumnError, bind_schema, read_csv_table, write_csv_table
from coursepulse.sources.tables import read_table, write_table_version

TEXTS = [
    ("2026-02-03T21:07:44", dt.datetime(2026, 2, 3, 21, 7, 44)),
    ("2026-02-03 21:07:44.125", dt.datetime(2026, 2, 3, 21, 7, 44, 125000)),
    ("2026-02-03T21:07:44Z", dt.datetime(2026, 2, 3, 21, 7, 44)),
    ("2026-02-03T16:07:44-05:00", dt.datetime(2026, 2, 3, 21, 7, 44)),
    ("2026-03-09T23:30:00+01:30", dt.datetime(2026, 3, 9, 22, 0, 0)),
    ("2026-02-03T21:07:44.1234567", None),
    ("2026-02-30T10:00:00", None),
    ("2026-02-03T25:00:00", None),
    ("2026-02-03T21:07:60", None),
    ("2026-13-01T08:00:00", None),
    ("1/28/2026 14:05", None),
    ("NaT", None),
    ("n/a", None),
    ("", None),
    (None, None),
    ("2026-02-03  21:07:44", None),
    (" 2026-02-03T21:07:44", None),
    ("2026-02-03T21:07:44\n", None),
]


def test_parse_event_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in TEXTS], "s string")
    got = [r["t"] for r in df.select(parse_event_time("s").alias("t")).collect()]
    assert got == [e for _, e in TEXTS]


def test_time_independent_of_session_zone(spark):
    df = spark.createDataFrame([("2026-03-08T06:59:00",), ("2026-03-08T07:00:00",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        t = parse_event_time("s")
        results.append(
            [tuple(r) for r in df.select(t, local_hour(t), local_date(t), local_week_start(t)).collect()]
        )
    spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
    # 06:59 UTC is 01:59 EST; 07:00 UTC is 03:00 EDT after the spring-forward switch.
    assert [r[1] for r in results[0]] == [1, 3]
    assert results[0][0][3] == dt.date(2026, 3, 2)


def test_bind_schema_by_name_keeps_extras_and_names_missing(spark):
    df = spark.createDataFrame([(0.5, "a", "x")], "grade float, subject_id string, note string")
    bound = bind_schema(df, "roster")
    assert bound.columns == ["subject_id", "grade", "note"]
    assert dict(bound.dtypes)["grade"] == "double"
    with pytest.raises(MissingColumnError, match="grade"):
        bind_schema(spark.createDataFrame([("a",)], "subject_id string"), "roster")


def test_nan_score_becomes_null(spark):
    df = spark.createDataFrame([(1, float("nan"))], "event_id bigint, score double")
    full = df.select(
        "event_id",
        *[F.lit(None).cast(t).alias(c) for c, t in [("subject_id", "string"), ("assignment_id", "bigint"),
                                                     ("problem_id", "bigint"), ("code_state_id", "string"),
                                                     ("event_type", "string")]],
        "score",
        *[F.lit(None).cast("string").alias(c) for c in ("server_timestamp", "server_timezone", "compile_result")],
    )
    assert bind_schema(full, "event_log").first()["score"] is None


def test_read_csv_export(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    path = os.path.join(folder, "Subject.csv")
    # Made-up roster and outcome rows in the course's export style, CRLF line ends.
    with open(path, "w", newline="") as fh:
        fh.write('Extra,X-Grade,SubjectID\r\n"a, b",0.5,s1\r\nz,NA,s2\r\nq,,s3\r\n')
    roster = read_csv_table(spark, path, "roster")
    assert roster.columns == ["subject_id", "grade", "Extra"]
    assert sorted(map(tuple, roster.collect())) == [("s1", 0.5, "a, b"), ("s2", None, "z"), ("s3", None, "q")]

    out_path = os.path.join(folder, "early.csv")
    with open(out_path, "w", newline="") as fh:
        fh.write(
            "SubjectID,AssignmentID,ProblemID,Attempts,CorrectEventually,Label,phase\r\n"
            "s1,439.0,1,2,TRUE,False,early\r\ns2,439,2,1,1,0,early\r\ns3,439,3,NA,,NA,early\r\n"
        )
    outcomes = read_csv_table(spark, out_path, "outcomes")
    rows = sorted(map(tuple, outcomes.collect()))
    assert rows == [
        ("s1", 439, 1, 2, True, False, "early"),
        ("s2", 439, 2, 1, True, False, "early"),
        ("s3", 439, 3, None, None, None, "early"),
    ]

    problems_path = os.path.join(folder, "Concepts.csv")
    with open(problems_path, "w", newline="") as fh:
        header = "AssignmentID,ProblemID,Requirement,If/Else,NestedIf,While,For,NestedFor,Math+-*/,Math%,LogicAndNotOr," \
                 "LogicCompareNum,LogicBoolean,StringFormat,StringConcat,StringIndex,StringLen,StringEqual,CharEqual," \
                 "ArrayIndex,DefFunction"
        fh.write(header + "\r\n")
        fh.write('439,1,"Print ""hi"",\nthen stop",1,,,,,,,,,,,,,,,,,1\r\n')
    problems = read_csv_table(spark, problems_path, "problems").first()
    assert problems["requirement"] == 'Print "hi",\nthen stop'
    assert problems["if_else"] == 1 and problems["nested_if"] is None and problems["def_function"] == 1

    written = os.path.join(folder, "roster_out")
    write_csv_table(roster.select("subject_id", "grade"), written)
    back = read_csv_table(spark, written, "roster")
    assert sorted(map(tuple, back.collect())) == [("s1", 0.5), ("s2", None), ("s3", None)]


def test_versioned_table_replaces_without_deleting(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-table-"), "t")
    first = write_table_version(spark.createDataFrame([(1,)], "x int"), root)
    second = write_table_version(spark.createDataFrame([(2,), (3,)], "x int"), root)
    assert first != second and os.path.isdir(first.replace("file:", ""))
    assert sorted(r["x"] for r in read_table(spark, root).collect()) == [2, 3]


def test_strict_event_time(spark):
    from pyspark.errors import PySparkException

    from coursepulse.functions.timeparse import require_event_time

    ok = spark.createDataFrame([("2026-02-03T21:07:44",), (None,)], "s string")
    assert [r[0] for r in ok.select(require_event_time("s")).collect()] == [dt.datetime(2026, 2, 3, 21, 7, 44), None]
    bad = spark.createDataFrame([("n/a",)], "s string")
    with pytest.raises(PySparkException, match="not an ISO 8601 event time"):
        bad.select(require_event_time("s")).collect()


def test_read_saved_feature_csv(spark):
    from coursepulse.sources.dataset import read_csv_inferred

    folder = tempfile.mkdtemp(prefix="run-features-")
    path = os.path.join(folder, "features.csv")
    # Made-up feature rows in the export's header style.
    with open(path, "w", newline="") as fh:
        fh.write("SubjectID,X-Grade,Attempts_early\r\ns1,0.5,2.5\r\ns2,NA,\r\n")
    df = read_csv_inferred(spark, path)
    assert df.columns == ["subject_id", "grade", "Attempts_early"]
    assert dict(df.dtypes)["grade"] == "double"
    assert sorted(map(tuple, df.collect())) == [("s1", 0.5, 2.5), ("s2", None, None)]


def test_early_and_late_csv_become_one_outcome_table(spark):
    from coursepulse.sources.dataset import load_csv_outcomes

    folder = tempfile.mkdtemp(prefix="run-outcomes-")
    early, late = os.path.join(folder, "early.csv"), os.path.join(folder, "late.csv")
    # Made-up outcome rows; the late file has no Label column.
    with open(early, "w", newline="") as fh:
        fh.write("SubjectID,AssignmentID,ProblemID,Attempts,CorrectEventually,Label\r\ns1,439,1,2,True,False\r\n")
    with open(late, "w", newline="") as fh:
        fh.write("SubjectID,AssignmentID,ProblemID,Attempts,CorrectEventually\r\ns1,494,9,4,False\r\n")
    rows = sorted(map(tuple, load_csv_outcomes(spark, early, late).collect()))
    assert rows == [("s1", 439, 1, 2, True, False, "early"), ("s1", 494, 9, 4, False, None, "late")]


def test_second_write_replaces_the_first(spark, tiny_dir):
    from coursepulse.plans import more_jobs
    from coursepulse.session import job_folder

    first = more_jobs.run_student_feature_table(spark, tiny_dir).count()
    more_jobs.run_student_feature_table(spark, tiny_dir)
    root = job_folder(spark, "student_feature_table", tiny_dir)
    assert spark.read.text(f"{root}/_versions").count() >= 2
    assert read_table(spark, root).count() == first


def test_damaged_tables_raise(spark, tmp_path):
    """Only a missing table counts as empty; files that cannot be read are an error."""
    from coursepulse.sources.tables import latest_version_path, read_if_written

    assert latest_version_path(spark, str(tmp_path / "none")) is None
    assert read_if_written(spark, str(tmp_path / "none"), spark.range(1).schema).count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("made up for the test, not Parquet")
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path / "bad"), spark.range(1).schema).collect()
    (tmp_path / "table" / "_versions").mkdir(parents=True)
    (tmp_path / "table" / "_versions" / "part-0.txt.gz").write_text("made up for the test, not gzip")
    with pytest.raises(Exception):
        latest_version_path(spark, str(tmp_path / "table"))

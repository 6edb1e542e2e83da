"""Timeline, concept, snapshot and quality analyses against their expected-result SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duckdb_for
from coursepulse.operators import concepts as K
from coursepulse.operators import quality as Q
from coursepulse.operators import students as S
from coursepulse.operators import timeline as L
from coursepulse.plans import more_jobs as J

CASES = [
    (J.run_daily_activity, L.DAILY_ACTIVITY_SQL),
    (J.run_weekly_active_students, L.WEEKLY_ACTIVE_STUDENTS_SQL),
    (J.run_study_sessions, L.STUDY_SESSIONS_SQL),
    (J.run_time_to_first_success, L.TIME_TO_FIRST_SUCCESS_SQL),
    (J.run_problem_time_to_solve, L.PROBLEM_TIME_TO_SOLVE_SQL),
    (J.run_score_progression, L.SCORE_PROGRESSION_SQL),
    (J.run_student_hour_profile, L.STUDENT_HOUR_PROFILE_SQL),
    (J.run_submissions, L.SUBMISSIONS_SQL),
    (J.run_problem_concepts, K.PROBLEM_CONCEPTS_SQL),
    (J.run_concept_success_rates, K.CONCEPT_SUCCESS_RATES_SQL),
    (J.run_student_concept_mastery, K.STUDENT_CONCEPT_MASTERY_SQL),
    (J.run_learning_curves, K.LEARNING_CURVES_SQL),
    (J.run_dataset_properties, K.DATASET_PROPERTIES_SQL),
    (J.run_events_with_code, K.EVENTS_WITH_CODE_SQL),
    (J.run_attempts_reconciliation, Q.ATTEMPTS_RECONCILIATION_SQL),
    (J.run_validate_event_log, Q.VALIDATE_EVENT_LOG_SQL),
    (J.run_validate_roster, Q.VALIDATE_ROSTER_SQL),
    (J.run_validate_outcomes, Q.VALIDATE_OUTCOMES_SQL),
    (J.run_dedupe_event_log, Q.DEDUPE_EVENT_LOG_SQL),
    (J.run_student_feature_table, S.STUDENT_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), duckdb_for(small_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duckdb_for(odd_dir), sql)


def test_inventory_counts_every_row(spark, odd_dir):
    con = duckdb_for(odd_dir)
    rows = {r["table_name"]: r for r in J.run_load_course_dataset(spark, odd_dir).collect()}
    assert set(rows) == {"event_log", "roster", "outcomes", "code_states", "problems", "dataset_metadata"}
    for name, row in rows.items():
        assert row["rows"] == con.execute(f"SELECT COUNT(*) FROM {name}").fetchone()[0]
        assert row["columns"] == len(con.execute(f"SELECT * FROM {name} LIMIT 0").description)


def test_sessions_law(spark, small_dir):
    sessions = J.run_study_sessions(spark, small_dir)
    timed = S.time_features(J.load_table(spark, small_dir, "event_log"))
    per_student = sessions.groupBy("subject_id").agg({"events": "sum"}).withColumnRenamed("sum(events)", "n")
    mismatch = per_student.join(timed, "subject_id").where("n != timed_events").count()
    assert mismatch == 0


def test_activity_report_sections_match_their_queries(spark, small_dir):
    from coursepulse.plans import problem_jobs, student_jobs

    report = J.run_course_activity_report(spark, small_dir)
    sections = {r["section"]: r["n"] for r in report.groupBy("section").agg({"*": "count"}).withColumnRenamed("count(1)", "n").collect()}
    assert sections["student_counts"] == 2
    assert sections["runs_by_hour"] == student_jobs.run_runs_by_hour(spark, small_dir).count()
    assert sections["problem_struggle"] == 3 * problem_jobs.run_problem_struggle(spark, small_dir).count()
    counts = student_jobs.run_student_counts(spark, small_dir).first()
    got = {r["metric"]: r["value"] for r in report.where("section = 'student_counts'").collect()}
    assert got == {"students_in_log": counts[0], "students_in_roster": counts[1]}
    queries = {
        "problem_difficulty": problem_jobs.run_problem_difficulty_report, "problem_struggle": problem_jobs.run_problem_struggle,
        "runs_by_hour": student_jobs.run_runs_by_hour, "score_box_by_hour": student_jobs.run_score_box_by_hour,
    }
    figures = {}
    for r in report.collect():
        figures.setdefault(r["section"], {})[r["assignment_id"], r["problem_id"], r["hour"], r["metric"]] = r["value"]
    for section, query in queries.items():
        rows = [r.asDict() for r in query(spark, small_dir).collect()]
        for (assignment, problem, hour, metric), value in figures[section].items():
            own = [r for r in rows if (r.get("assignment_id"), r.get("problem_id"), r.get("hour")) == (assignment, problem, hour)]
            assert len(own) == 1 and own[0][metric] == pytest.approx(value), (section, metric)


@pytest.mark.parametrize(
    "check,keys",
    [
        (lambda spark, d: Q.check_event_log(J.load_table(spark, d, "event_log"), J.load_table(spark, d, "problems"),
                                            J.load_table(spark, d, "code_states")), ["event_id"]),
        (lambda spark, d: Q.check_roster(J.load_table(spark, d, "roster"), J.load_table(spark, d, "event_log")),
         ["subject_id", "grade"]),
        (lambda spark, d: Q.check_outcomes(J.load_table(spark, d, "outcomes"), J.load_table(spark, d, "problems"),
                                           J.load_table(spark, d, "event_log")), ["subject_id", "assignment_id", "problem_id"]),
    ],
    ids=["event_log", "roster", "outcomes"],
)
def test_passed_and_quarantined_make_up_all_records(spark, odd_dir, tmp_path, check, keys):
    checked = check(spark, odd_dir)
    paths = J.write_checked(checked, str(tmp_path / "checked"))
    passed = spark.read.parquet(paths["passed"])
    quarantined = spark.read.parquet(paths["quarantined"])
    assert passed.where("size(reasons) > 0").count() == 0
    assert quarantined.where("size(reasons) = 0").count() == 0
    both = passed.select(*keys).unionByName(quarantined.select(*keys))
    assert both.count() == both.distinct().count() == checked.select(*keys).distinct().count()


def test_property_check_turns_false(spark):
    # Made-up metadata rows.
    rows = [("IsEventOrderingConsistent", "True"), ("EventOrderScopeColumns", "SubjectID;AssignmentID")]
    meta = spark.createDataFrame(rows, "property string, value string")
    assert {r["ordering_ok"] for r in K.dataset_properties(meta).collect()} == {False}
    rows[1] = ("EventOrderScopeColumns", "ProblemID;SubjectID;AssignmentID")
    meta = spark.createDataFrame(rows, "property string, value string")
    assert {r["ordering_ok"] for r in K.dataset_properties(meta).collect()} == {True}


def test_whole_events_meet_before_copies_are_dropped(spark):
    """No task looks for copies in its part of the files, where it would hold all of it."""
    from coursepulse.operators.quality import dedupe_event_log

    events = spark.createDataFrame([(1, "a"), (2, None), (1, "a"), (2, None), (3, "a")], "event_id bigint, event_type string")
    clean = dedupe_event_log(events)
    before_shuffle = clean._jdf.queryExecution().executedPlan().toString().split("Exchange ")[-1]
    assert "Aggregate" not in before_shuffle
    assert sorted(map(tuple, clean.collect())) == [(1, "a"), (2, None), (3, "a")]

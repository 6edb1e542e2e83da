"""The weekly history doesn't show how events were delivered, and its last rows are the present features."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from coursepulse.functions.timeparse import parse_event_time
from coursepulse.operators.history import refresh_weekly_history, take_in_delivery, weekly_feature_history
from coursepulse.operators.students import ACTIVITY_COLUMNS, activity_features
from coursepulse.sources.dataset import load_table
from coursepulse.sources.tables import all_version_paths


def by_week(df):
    return {(r["subject_id"], r["week_start"]): tuple(r[c] for c in ACTIVITY_COLUMNS) for r in df.collect()}


def test_order_and_repeats_of_deliveries_leave_no_trace(spark, odd_dir, tmp_path):
    events = load_table(spark, odd_dir, "event_log").cache()
    third = F.pmod(F.xxhash64("event_id"), F.lit(3))
    first, second, rest = (events.where(third == i) for i in range(3))
    take_in_delivery(events, str(tmp_path / "whole"))
    whole = by_week(weekly_feature_history(spark, str(tmp_path / "whole")))
    for delivery in (rest, first.unionByName(rest), second, second):
        history = refresh_weekly_history(delivery, str(tmp_path / "parts"), str(tmp_path / "history"))
    assert by_week(history) == whole
    assert len(all_version_paths(spark, str(tmp_path / "parts"))) == 3
    assert not take_in_delivery(events, str(tmp_path / "parts")) and not take_in_delivery(events.limit(0), str(tmp_path / "parts"))
    timed = events.where(parse_event_time("server_timestamp").isNotNull())
    now = {r["subject_id"]: [r[c] for c in ACTIVITY_COLUMNS] for r in activity_features(timed).collect()}
    last = {}
    for (student, week), features in sorted(whole.items()):
        last[student] = features
    assert last.keys() == now.keys()
    for student, features in last.items():
        assert all(a == b or abs(a - b) < 1e-9 for a, b in zip(features, now[student]))


def test_late_event_changes_its_own_and_later_weeks_only(spark, tmp_path):
    schema = "event_id bigint, subject_id string, problem_id bigint, event_type string, score double, compile_result string, server_timestamp string"
    run = lambda i, problem, score, day: (i, "s", problem, "Run.Program", score, None, f"{day}T12:00:00")
    rows = [run(1, 7, 0.5, "2026-02-02"), run(2, 7, 1.0, "2026-02-16"), run(3, None, float("nan"), "2026-02-16")]
    root = str(tmp_path / "sums")
    take_in_delivery(spark.createDataFrame(rows, schema), root)
    before = by_week(weekly_feature_history(spark, root))
    take_in_delivery(spark.createDataFrame([run(0, 8, 0.0, "2026-02-09")], schema), root)
    after = by_week(weekly_feature_history(spark, root))
    first, late, last = (("s", datetime.date(2026, 2, day)) for day in (2, 9, 16))
    assert before.keys() == {first, last} and after.keys() == {first, late, last}
    assert before[first] == after[first] and after[late][0] == 0.25 and after[late][2] == 2
    assert before[last][0] == 0.75 and after[last][0] == 0.5 and after[last][3] == 4

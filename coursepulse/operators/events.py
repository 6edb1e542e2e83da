"""Event-log building blocks shared by the analyses.

The log is delivered at least once: about one event in a hundred arrives twice
with the same ``event_id`` and identical values. Analyses filter first (copies
are identical, so a filter keeps or drops all copies alike), project the
columns they need, and only then drop copies with one shuffle. Because copies
are identical, ``distinct()`` over the projected columns (event_id included)
drops exactly the copies; it plans as a hash aggregate, where keeping the
first row per event_id would need a sort-based aggregate for text columns.
The shuffle is keyed by a hash that includes event_id, so it spreads evenly
however skewed students or problems are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.timeparse import parse_event_time

RUN = "Run.Program"
COMPILE = "Compile"
COMPILE_ERROR = "Compile.Error"
FAILED = "Error"
SUCCESS = "Success"


def distinct_events(events: DataFrame, columns: list[str] | None = None, where: Column | None = None) -> DataFrame:
    """Events passing ``where``, narrowed to ``columns`` (plus event_id), each event_id once.

    Whole events are brought together by event_id before copies are dropped. Otherwise each
    task would first look for copies in its part of the files and hold all of it in memory.
    """
    df = events if where is None else events.where(where)
    if columns is None:
        return df.repartition("event_id").distinct()
    return df.select("event_id", *[c for c in columns if c != "event_id"]).distinct()


def timed_events(events: DataFrame, columns: list[str], where: Column | None = None, keep_untimed: bool = False) -> DataFrame:
    """Distinct events with ``event_time`` parsed from the server timestamp.

    The time is parsed before copies are dropped, so the shuffle carries an
    8-byte timestamp instead of the text. Untimed events are dropped unless
    ``keep_untimed``.
    """
    df = events if where is None else events.where(where)
    df = df.withColumn("event_time", parse_event_time("server_timestamp"))
    if not keep_untimed:
        df = df.where(F.col("event_time").isNotNull())
    wanted = ["event_id", *[c for c in columns if c not in ("event_id", "event_time")], "event_time"]
    return df.select(*wanted).distinct()


def has_keys(*names: str) -> Column:
    """All of the named columns are non-null."""
    condition = F.lit(True)
    for name in names:
        condition = condition & F.col(name).isNotNull()
    return condition


def is_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def count_where(condition: Column) -> Column:
    """Rows where ``condition`` is true, as bigint (0 when none)."""
    return F.count_if(condition).cast("bigint")


def distinct_pairs(outcomes: DataFrame) -> DataFrame:
    """Outcome rows, each (subject_id, assignment_id, problem_id) pair once.

    Rows equal in the pair are copies of one another (identical rows), so
    ``distinct()`` keeps one of each and plans as a hash aggregate.
    """
    return outcomes.distinct()


def attach_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    The single row is broadcast and matched on a constant key, so the plan is a
    broadcast hash join whose build side is one row whatever the data size.
    """
    key = "_single_row_key"
    left = df.withColumn(key, F.lit(1))
    right = F.broadcast(one_row.withColumn(key, F.lit(1)))
    return left.join(right, key, "left").drop(key)


def left_join_keyed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key``, with NULL-key rows kept out of the shuffle.

    A NULL key never matches, yet a sort-merge join would hash every NULL-key
    row to the same partition; those rows skip the join and get NULL columns
    from ``right`` instead.
    """
    keyed = left.where(F.col(key).isNotNull()).join(right, key, "left")
    return keyed.unionByName(left.where(F.col(key).isNull()), allowMissingColumns=True)

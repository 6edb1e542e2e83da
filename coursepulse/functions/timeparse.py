"""Event-time parsing and local-time helpers, all built-in column expressions.

Server timestamps are text. Accepted form: ``YYYY-MM-DD``, ``T`` or one space,
``hh:mm:ss``, an optional ``.`` with 1 to 6 fraction digits, then optionally
``Z`` or an offset ``+hh:mm`` / ``-hh:mm``. Text without an offset is UTC. An
offset is applied, so ``16:07:44-05:00`` is 21:07:44 UTC. Anything else,
impossible dates and times included, has no time.

Results are ``timestamp_ntz`` values holding UTC, so they do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text; \z (not $) so that a trailing line break is rejected.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"

COURSE_TIME_ZONE = "America/New_York"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_event_time(text: Column | str) -> Column:
    """UTC instant of an ISO 8601 event-time text, NULL when it is not a valid time."""
    text = _to_column(text)
    shaped = text.rlike(ISO_EVENT_TIME)
    year = F.substring(text, 1, 4).try_cast("int")
    month = F.substring(text, 6, 2).try_cast("int")
    day = F.substring(text, 9, 2).try_cast("int")
    hour = F.substring(text, 12, 2).try_cast("int")
    minute = F.substring(text, 15, 2).try_cast("int")
    second_text = F.substring(text, 18, 2)
    rest = F.substring(text, 20, 64)
    fraction = F.regexp_extract(rest, r"^\.(\d{1,6})", 1)
    zone = F.regexp_extract(rest, r"(Z|[+-]\d{2}:\d{2})$", 1)
    seconds = F.concat(second_text, F.lit("."), F.rpad(fraction, 6, "0")).try_cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds)
    zone_hours = F.substring(zone, 2, 2).try_cast("int")
    zone_minutes = F.substring(zone, 5, 2).try_cast("int")
    no_offset = (zone == "") | (zone == "Z")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(no_offset, F.lit(0)).otherwise(sign * (zone_hours * 60 + zone_minutes))
    offset_ok = no_offset | ((zone_hours < 24) & (zone_minutes < 60))
    valid = shaped & (second_text.try_cast("int") < 60) & offset_ok
    return F.when(valid, F.timestamp_add("MINUTE", -offset_minutes, local))


def local_time(utc: Column | str, zone: str = COURSE_TIME_ZONE) -> Column:
    """Wall-clock time in ``zone`` (daylight saving applied) of a UTC ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _to_column(utc))


def local_hour(utc: Column | str, zone: str = COURSE_TIME_ZONE) -> Column:
    """Hour of day, 0 to 23, in ``zone``."""
    return F.hour(local_time(utc, zone))


def local_date(utc: Column | str, zone: str = COURSE_TIME_ZONE) -> Column:
    """Calendar date in ``zone``."""
    return F.to_date(local_time(utc, zone))


def local_week_start(utc: Column | str, zone: str = COURSE_TIME_ZONE) -> Column:
    """The Monday on or before the local date in ``zone``."""
    return F.to_date(F.date_trunc("week", local_time(utc, zone)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional seconds, microsecond precision."""
    return F.timestamp_diff("MICROSECOND", _to_column(start), _to_column(end)) / F.lit(1_000_000.0)


def require_event_time(text: Column | str) -> Column:
    """Like ``parse_event_time``, but a non-null text that is not a valid time fails the job."""
    text = _to_column(text)
    parsed = parse_event_time(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("not an ISO 8601 event time: "), text)),
    ).otherwise(parsed)

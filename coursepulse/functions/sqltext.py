"""Shared pieces of the DuckDB statements that state what each query returns.

The expected-result SQL of each query lives beside the query's code and is
built from these pieces. It runs over views named after the data-set tables.
"""

from __future__ import annotations

# Event time as a UTC timestamp from ISO 8601 text; NULL for anything else.
EVENT_TIME = r"""(CASE WHEN regexp_full_match(server_timestamp,
        '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
      AND CAST(substr(server_timestamp, 18, 2) AS INTEGER) < 60
      AND (regexp_extract(substr(server_timestamp, 20), '[+-](\d{2}):(\d{2})$', 1) = ''
           OR (CAST(regexp_extract(substr(server_timestamp, 20), '[+-](\d{2}):(\d{2})$', 1) AS INTEGER) < 24
               AND CAST(regexp_extract(substr(server_timestamp, 20), '[+-](\d{2}):(\d{2})$', 2) AS INTEGER) < 60))
    THEN try_strptime(replace(substr(server_timestamp, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')
      + to_microseconds(CAST(rpad(regexp_extract(substr(server_timestamp, 20), '^\.(\d{1,6})', 1), 6, '0') AS BIGINT))
      - to_minutes(CASE WHEN regexp_extract(substr(server_timestamp, 20), '([+-])\d{2}:\d{2}$', 1) = '' THEN 0
             ELSE (CASE WHEN regexp_extract(substr(server_timestamp, 20), '([+-])\d{2}:\d{2}$', 1) = '-' THEN -1 ELSE 1 END)
                  * (CAST(regexp_extract(substr(server_timestamp, 20), '[+-](\d{2}):(\d{2})$', 1) AS INTEGER) * 60
                     + CAST(regexp_extract(substr(server_timestamp, 20), '[+-](\d{2}):(\d{2})$', 2) AS INTEGER)) END)
  END)"""

# The event log with each event_id once.
DISTINCT_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM event_log ORDER BY event_id)"

# The event log with each event_id once and the parsed event time.
TIMED_EVENTS = f"(SELECT *, CAST({EVENT_TIME} AS TIMESTAMP) AS event_time FROM {DISTINCT_EVENTS})"

# Outcome rows with each (subject_id, assignment_id, problem_id) once.
DISTINCT_PAIRS = "(SELECT DISTINCT ON (subject_id, assignment_id, problem_id) * FROM outcomes)"

def new_york(ts: str) -> str:
    """DuckDB expression for the New York wall-clock time of a UTC timestamp."""
    return f"CAST(timezone('America/New_York', CAST({ts} AS TIMESTAMP) AT TIME ZONE 'UTC') AS TIMESTAMP)"

"""Structured Streaming over the event log: ingest once, then keep analyses current.

The raw log arrives as Parquet files in a landing folder, in arrival order,
with late and redelivered events. One ingest stream parses event times, drops
redelivered copies (streaming deduplication on event_id, its state kept in the
state store and checkpointed) and appends to a clean table through the
exactly-once file sink. Downstream streams read that clean table as a stream,
so every analysis sees each event once. Where work revisits some students'
history, the clean table is partitioned by a hash bucket of the student id, so it
reads only their buckets. Streams that read each event once need no such order, and
dividing events by student would shuffle the whole log a second time.

Aggregating streams keep their per-key partial results in streaming state and
append only the keys that a micro-batch changed, so a batch costs what it brings
and not what the log holds. Readers take each key's newest row. A replayed
micro-batch after a restart appends the same rows again, so results never double
count. No watermark is set: events count however late they arrive, at the cost of
keeping every key's state.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.functions.sqltext import TIMED_EVENTS
from coursepulse.functions.timeparse import COURSE_TIME_ZONE, local_hour, parse_event_time
from coursepulse.operators.events import FAILED, RUN, has_keys
from coursepulse.operators.students import (
    ROLLUP_INPUT,
    activity_from_rollup,
    student_problem_rollup,
    student_rollup_from_problems,
)
from coursepulse.operators.streaks import PAIR, daily_compiles, stuck_students
from coursepulse.operators.timeline import sessions_from_timed
from coursepulse.sources.schemas import SCHEMAS
from coursepulse.session import ROCKSDB_PROVIDER
from coursepulse.sources.tables import read_if_written

# Hash buckets of the student id partitioning the clean event table.
STUDENT_BUCKETS = 64

CLEAN_EVENT_SCHEMA = T.StructType(
    SCHEMAS["event_log"].fields
    + [T.StructField("event_time", T.TimestampNTZType()), T.StructField("subject_bucket", T.LongType())]
)


# Column that numbers the micro-batches in tables of changes.
BATCH = "_batch"
# Micro-batches between two snapshots of a table of changes. It must stay the same for the life of a table.
COMPACT_EVERY = 20


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, so that ids of all past events need not fit in memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def student_bucket(subject_id: str = "subject_id"):
    """Bucket of a student id in the clean event table (NULL ids share one bucket)."""
    return F.pmod(F.xxhash64(F.col(subject_id)), F.lit(STUDENT_BUCKETS))


def raw_event_stream(spark: SparkSession, landing_dir: str, file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the event-log files of ``landing_dir`` matching ``file_pattern``."""
    reader = spark.readStream.schema(SCHEMAS["event_log"]).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def clean_event_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream the clean table written by ``ingest_events`` (each event once, parsed time)."""
    return spark.readStream.schema(CLEAN_EVENT_SCHEMA).parquet(table_dir)


def ingest_events(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    by_student: bool = True,
) -> str:
    """Append every new event of the landing folder to the clean table, each event_id once.

    Processes what is available and returns; rerunning with the same
    checkpoint resumes where the last run stopped. ``by_student`` partitions the
    table by student bucket; it must stay the same for the life of a table.
    """
    keep_state_on_disk(spark)
    events = raw_event_stream(spark, landing_dir, file_pattern, max_files_per_trigger).dropDuplicates(["event_id"])
    if by_student:
        # Tasks that write many buckets each would leave many small files, so each bucket goes to a few tasks only.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spread = F.pmod(F.xxhash64("event_id"), F.lit(max(1, tasks // STUDENT_BUCKETS)))
        events = events.repartition(tasks, student_bucket(), spread)
    # Columns that follow from others are added last, so that no shuffle carries them.
    clean = events.withColumn("event_time", parse_event_time("server_timestamp")).withColumn("subject_bucket", student_bucket())
    query = (
        clean.writeStream.format("parquet")
        .partitionBy(*(["subject_bucket"] if by_student else []))
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(table_dir)
    )
    query.awaitTermination()
    return table_dir


def append_changes(state: DataFrame, table_dir: str, checkpoint_dir: str, keys: list[str]) -> None:
    """Run a streaming aggregate and append the keys that each micro-batch changed, with the batch's number.

    A replayed micro-batch appends the same values under the same number again. Every
    ``COMPACT_EVERY`` batches, all earlier changes are compacted into a snapshot.
    """
    schema = state.schema

    def publish(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % COMPACT_EVERY == 0:
            compact(batch.sparkSession, table_dir, schema, keys, batch_id)
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(_changes_since(table_dir, batch_id))

    query = (
        state.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _changes_since(table_dir: str, batch_id: int) -> str:
    """The folder for the changes of this batch and its neighbours up to the next compaction."""
    return f"{table_dir}/changes/{batch_id - batch_id % COMPACT_EVERY:012d}"


def compact(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str], batch_id: int) -> None:
    """Write a snapshot of all changes before ``batch_id``, which must be complete, and point readers to it.

    The snapshot is written to a folder of its own. One line in ``snapshots/_versions`` then
    makes it current, so readers see the same rows before, during and after. Nothing is
    deleted: older snapshots and changes are no longer read and may expire.
    """
    name = f"{batch_id:012d}-{uuid.uuid4().hex}"
    _newest_changes(spark, table_dir, schema, keys).write.parquet(f"{table_dir}/snapshots/{name}")
    spark.createDataFrame([(name,)], "value string").coalesce(1).write.mode("append").text(f"{table_dir}/snapshots/_versions")


def _newest_changes(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest value of every key with the batch that it comes from."""
    stored = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    versions = read_if_written(spark, f"{table_dir}/snapshots/_versions", T.StructType([T.StructField("value", T.StringType())]), "text")
    snapshot = versions.agg(F.max("value")).first()[0]
    since = int(snapshot.split("-")[0]) if snapshot else 0
    changes = spark.read.schema(stored).parquet(f"{table_dir}/snapshots/{snapshot}") if snapshot else spark.createDataFrame([], stored)
    while (later := read_if_written(spark, _changes_since(table_dir, since), stored)).inputFiles():
        changes = changes.unionByName(later)
        since += COMPACT_EVERY
    values = F.struct(*[name for name in stored.names if name not in keys])
    return changes.groupBy(*keys).agg(F.max_by(values, BATCH).alias("_newest")).select(*keys, "_newest.*")


def current_state(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest value of every key in a table of changes: the last snapshot and what came since."""
    return _newest_changes(spark, table_dir, schema, keys).drop(BATCH)


def runs_by_hour_state(clean: DataFrame, zone: str = COURSE_TIME_ZONE) -> DataFrame:
    runs = clean.where((F.col("event_type") == RUN) & F.col("event_time").isNotNull())
    return runs.groupBy(local_hour("event_time", zone).alias("hour")).agg(F.count(F.lit(1)).alias("runs"))


def finalise_runs_by_hour(state: DataFrame) -> DataFrame:
    return state.select("hour", F.col("runs").cast("bigint").alias("runs"))


def failed_compiles_state(clean: DataFrame) -> DataFrame:
    pair = ["assignment_id", "problem_id", "subject_id"]
    failed = clean.where((F.col("compile_result") == FAILED) & has_keys(*pair))
    return failed.groupBy(*pair).agg(F.count(F.lit(1)).alias("failed"))


def finalise_failed_compiles(state: DataFrame) -> DataFrame:
    return state.groupBy("assignment_id", "problem_id").agg(
        F.count(F.lit(1)).alias("students_failing"), F.avg("failed").alias("mean_failed_compiles")
    )


def student_activity_state(clean: DataFrame) -> DataFrame:
    return student_problem_rollup(clean.where(F.col("subject_id").isNotNull()).select(*ROLLUP_INPUT, "event_time"))


def finalise_student_activity(state: DataFrame) -> DataFrame:
    return activity_from_rollup(student_rollup_from_problems(state))


def hourly_windows_state(clean: DataFrame) -> DataFrame:
    timed = clean.where(F.col("event_time").isNotNull())
    return timed.groupBy(F.window("event_time", "1 hour").alias("w"), "event_type", "subject_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def finalise_hourly_windows(state: DataFrame) -> DataFrame:
    return state.groupBy(F.col("w.start").alias("window_start"), "event_type").agg(
        F.sum("n").cast("bigint").alias("events"), F.count("subject_id").alias("students")
    )


def refresh_sessions(
    spark: SparkSession, clean_table_dir: str, sessions_dir: str, checkpoint_dir: str, gap_minutes: float = 30.0
) -> None:
    """Keep the sessions current: each micro-batch recomputes its students' sessions.

    A late event can bridge or extend sessions, so the sessions of every student
    with new events are rebuilt from all their events in the clean table and
    appended. ``current_sessions`` reads each student's newest ones.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        touched = batch.distinct().persist()
        # At most STUDENT_BUCKETS values: the partitions to read back.
        buckets = [r["subject_bucket"] for r in touched.select("subject_bucket").distinct().collect()]
        if not buckets:
            touched.unpersist()
            return
        history = spark.read.schema(CLEAN_EVENT_SCHEMA).parquet(clean_table_dir).where(F.col("subject_bucket").isin(buckets))
        timed = history.where(F.col("event_time").isNotNull()).join(touched.select("subject_id"), "subject_id", "left_semi")
        rebuilt = sessions_from_timed(timed.select("subject_id", "event_type", "problem_id", "event_time"), gap_minutes)
        # A replay is newer than what a crash may have left of the same batch.
        stamp = f"{batch_id:012d}-{time.time_ns():020d}-{uuid.uuid4().hex}"
        rebuilt.withColumn(BATCH, F.lit(stamp)).write.mode("append").parquet(sessions_dir)
        touched.unpersist()

    # A micro-batch comes with all columns of its stream, so the stream has only those that tell its students.
    students = clean_event_stream(spark, clean_table_dir).where(F.col("subject_id").isNotNull()).select("subject_id", "subject_bucket")
    query = (
        students.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_sessions(spark: SparkSession, sessions_dir: str) -> DataFrame:
    """Every student's sessions as of the last micro-batch that touched them."""
    empty = sessions_from_timed(spark.createDataFrame([], CLEAN_EVENT_SCHEMA).select("subject_id", "event_type", "problem_id", "event_time"))
    written = read_if_written(spark, sessions_dir, T.StructType(empty.schema.fields + [T.StructField(BATCH, T.StringType())]))
    newest = written.groupBy("subject_id").agg(F.max(BATCH).alias(BATCH))
    return written.join(newest, ["subject_id", BATCH], "left_semi").drop(BATCH)


def student_status_state(clean: DataFrame) -> DataFrame:
    """What each student did on each problem, in figures that don't depend on the order of events."""
    is_run = F.col("event_type") == RUN
    return clean.where(has_keys(*PAIR, "event_time")).groupBy(*PAIR).agg(
        F.max(F.struct("event_time", "event_id")).alias("last"),
        F.min("event_time").alias("started"),
        F.count_if(is_run).alias("runs"),
        F.count_if(F.col("compile_result") == FAILED).alias("failed_compiles"),
        F.max(F.when(is_run, F.col("score"))).alias("best_score"),
    )


def finalise_student_status(state: DataFrame) -> DataFrame:
    """One row per student: the problem of the last event and how it went there."""
    shown = F.struct(F.col("last.event_time").alias("last_event"), "assignment_id", "problem_id", "started", "runs", "failed_compiles", "best_score")
    return state.groupBy("subject_id").agg(F.max_by(shown, "last").alias("now")).select("subject_id", "now.*")


# How to aggregate each analysis as a stream, its keys, and how to finish it.
STATE_BUILDERS = {
    "runs_by_hour": (runs_by_hour_state, ["hour"], finalise_runs_by_hour),
    "problem_failed_compiles": (failed_compiles_state, ["assignment_id", "problem_id", "subject_id"], finalise_failed_compiles),
    "student_activity": (student_activity_state, ["subject_id", "problem_id"], finalise_student_activity),
    "student_status": (student_status_state, PAIR, finalise_student_status),
    "stuck_students": (daily_compiles, [*PAIR, "day"], stuck_students),
    "hourly_event_windows": (hourly_windows_state, ["w", "event_type", "subject_id"], finalise_hourly_windows),
}
# Analyses whose table of changes got other columns. A new table is filled from all clean events; the old one is not read.
TABLE_NAMES = {"stuck_students": "daily_streaks"}


def run_stream_aggregate(spark: SparkSession, name: str, clean_table_dir: str, work_dir: str) -> DataFrame:
    """Bring the named streaming aggregate up to date with the clean table and return it."""
    build, keys, finalise = STATE_BUILDERS[name]
    keep_state_on_disk(spark)
    state = build(clean_event_stream(spark, clean_table_dir))
    table = f"{work_dir}/state/{TABLE_NAMES.get(name, name)}"
    append_changes(state, table, f"{table}/_checkpoint", keys)
    return finalise(current_state(spark, table, state.schema, keys))


# Expected final results in DuckDB, over views named after the data-set tables.
STUDENT_STATUS_SQL = f"""
WITH e AS (SELECT * FROM {TIMED_EVENTS} t WHERE subject_id IS NOT NULL AND assignment_id IS NOT NULL AND problem_id IS NOT NULL AND event_time IS NOT NULL),
now AS (SELECT DISTINCT ON (subject_id) subject_id, event_time AS last_event, assignment_id, problem_id FROM e ORDER BY subject_id, event_time DESC, event_id DESC)
SELECT n.subject_id, n.last_event, n.assignment_id, n.problem_id, MIN(event_time) AS started, COUNT(*) FILTER (WHERE event_type = 'Run.Program') AS runs,
       COUNT(*) FILTER (WHERE compile_result = 'Error') AS failed_compiles, MAX(score) FILTER (WHERE event_type = 'Run.Program') AS best_score
FROM now n JOIN e ON e.subject_id = n.subject_id AND e.assignment_id = n.assignment_id AND e.problem_id = n.problem_id GROUP BY ALL
"""

STREAM_EVENT_INGEST_SQL = f"SELECT * FROM {TIMED_EVENTS} t"

HOURLY_EVENT_WINDOWS_SQL = f"""
SELECT CAST(date_trunc('hour', event_time) AS TIMESTAMP) AS window_start, event_type, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(DISTINCT subject_id) AS BIGINT) AS students
FROM {TIMED_EVENTS} t WHERE event_time IS NOT NULL GROUP BY ALL
"""

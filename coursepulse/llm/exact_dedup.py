"""Exact deduplication against a persistent digest index.

The index is a table of text digests, bucketed and sorted by digest, that outlives
the job. A new delivery is reduced to one row per digest and matched with the index by
a sort-merge join, for which only the delivery is shuffled; what the index lacks is
appended. Texts themselves are never shuffled.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.common import stored


def text_digest(text: Column) -> Column:
    """The SHA-256 of a text in UTF-8, 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


class DigestIndex:
    """The digests of all texts seen so far, in the folder ``path`` on shared storage.

    ``buckets`` must stay the same for the life of an index; choose it so that a
    bucket's digests (about 45 bytes each) fit a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, delivery STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def match(self, groups: DataFrame) -> DataFrame:
        """``groups``, one row per digest, with ``known_id`` and ``known_from`` of those in the index.

        The groups are dealt into the index's own buckets, so that the index stays where it is.
        """
        known = self.read().select("digest", F.col("keep_id").alias("known_id"), F.col("delivery").alias("known_from"))
        return groups.repartition(self.buckets, "digest").join(known.hint("merge"), "digest", "left")

    def add(self, docs: DataFrame, id_col: str, text_col: str, delivery: str | None = None) -> DataFrame:
        """Index the texts of ``docs`` and say which rows stay.

        Returns one row per row of ``docs``: ``id``, ``digest``, ``keep_id`` (the id
        of the row that stays for this text), ``group_size`` (rows of this delivery
        with the text), ``kept`` and ``same_id`` (rows of the group that carry
        keep_id). The largest id of a new text stays; rows without an id stay only
        if no row of their text has one. For a text of an earlier delivery no row stays.

        ``delivery`` names the batch. Adding the same batch again under its name, as a job
        does that is repeated after a failure, gives the same answer as the first time.
        Ids must be whole numbers.
        """
        delivery = delivery or uuid.uuid4().hex
        rows = stored(docs.select(F.col(id_col).cast("bigint").alias("id"), text_digest(F.col(text_col)).alias("digest")), "digests")
        groups = rows.groupBy("digest", "id").agg(F.count(F.lit(1)).alias("n")).groupBy("digest").agg(
            F.max("id").alias("keep_id"), F.sum("n").alias("group_size"), F.max_by("n", F.coalesce("id", F.lit(-(2**63)))).alias("same_id")
        )
        indexed = F.col("known_from").isNotNull()
        decided = self.match(groups).select(
            "digest", "group_size", "same_id", indexed.alias("indexed"), F.when(indexed, F.col("known_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce(F.col("known_from") == delivery, F.lit(True)).alias("fresh"),
        )
        decided = stored(decided, "digest_decisions")
        (
            decided.where("not indexed").select("digest", "keep_id", F.lit(delivery).alias("delivery")).repartition(self.buckets, "digest")
            .write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path).saveAsTable(self.table)
        )
        return rows.join(decided, "digest").select(
            "id", "digest", "keep_id", "group_size", (F.col("fresh") & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"), "same_id"
        )


def drop_copies(docs: DataFrame, index: DigestIndex, id_col: str, text_col: str, delivery: str | None = None) -> DataFrame:
    """``docs`` without texts that repeat each other or the index: one row stays per new text.

    Rows equal in both id and text are copies too, and one of them stays.
    """
    decisions = index.add(docs, id_col, text_col, delivery)
    out = decisions.where("not kept").select(F.col("id").alias("__id"), F.col("digest").alias("__digest")).distinct()
    keyed = docs.withColumn("__own", text_digest(F.col(text_col)))
    kept = keyed.join(out, F.col(id_col).cast("bigint").eqNullSafe(F.col("__id")) & (F.col("__own") == F.col("__digest")), "left_anti")
    twice = decisions.where("kept and same_id > 1").select(F.col("digest").alias("__digest")).distinct()
    if twice.isEmpty():
        return kept.drop("__own")
    same = F.col("__own") == F.col("__digest")
    return kept.join(twice, same, "left_anti").unionByName(kept.join(twice, same, "left_semi").dropDuplicates(["__own"])).drop("__own")

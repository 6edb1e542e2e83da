"""Exact, seeded, partition-independent hold-out split.

Each row gets a 64-bit hash of the seed and its key values. The held-out rows
are the ceil(fraction x n) rows with the smallest hashes (ties broken by the
key). To find them without sorting the table in one task, rows are counted per
hash bucket (the top 16 bits: at most 65,536 buckets), running totals over that
small table locate the boundary bucket, and only the boundary bucket's rows are
ranked individually.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def holdout_split(df: DataFrame, key_cols: list[str], fraction: float = 0.2, seed: int = 42, flag: str = "is_test") -> DataFrame:
    """``df`` with a boolean ``flag``: true on exactly ceil(fraction x n) rows.

    The choice depends only on the seed and each row's key values, never on row
    order or partitioning. Rows with equal keys are interchangeable.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.lit(f"holdout-seed:{seed}"), *[F.col(c) for c in key_cols])).withColumn(
        "_bucket", F.shiftright(F.col("_h"), 64 - BUCKET_BITS)
    )
    counts = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    # At most 2^16 bucket rows, so one unpartitioned window over them is cheap.
    ordered = Window.orderBy("_bucket")
    everything = Window.partitionBy(F.lit(1))
    buckets = counts.select(
        "_bucket",
        "_rows",
        (F.sum("_rows").over(ordered.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.ceil(F.lit(fraction) * F.sum("_rows").over(everything)).alias("_take"),
    ).select(
        "_bucket",
        F.coalesce("_before", F.lit(0)).alias("_before"),
        "_rows",
        "_take",
    )
    buckets = buckets.withColumn(
        "_mode",
        F.when(F.col("_before") + F.col("_rows") <= F.col("_take"), F.lit("all"))
        .when(F.col("_before") >= F.col("_take"), F.lit("none"))
        .otherwise(F.lit("part")),
    )
    tagged = hashed.join(F.broadcast(buckets.select("_bucket", "_before", "_take", "_mode")), "_bucket", "inner")
    settled = tagged.where(F.col("_mode") != "part").withColumn(flag, F.col("_mode") == "all")
    boundary = tagged.where(F.col("_mode") == "part")
    within = Window.partitionBy("_bucket").orderBy("_h", *key_cols)
    ranked = boundary.withColumn(flag, (F.col("_before") + F.row_number().over(within)) <= F.col("_take"))
    helper = ["_h", "_bucket", "_before", "_take", "_mode"]
    return settled.unionByName(ranked).drop(*helper)


def exact_folds(df: DataFrame, key_cols: list[str], folds: int = 5, seed: int = 42) -> DataFrame:
    """``df`` with ``fold``, from 0, dealt at random so that no two folds differ by more than one row.

    As with the hold-out split, only the seed and a row's key values decide.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.lit(f"fold-seed:{seed}"), *key_cols)).withColumn("_bucket", F.shiftright("_h", 64 - BUCKET_BITS))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # over at most 2^16 counts
    starts = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.row_number().over(Window.partitionBy("_bucket").orderBy("_h", *key_cols)) - 1
    return hashed.join(F.broadcast(starts), "_bucket").withColumn("fold", (place % folds).cast("int")).drop("_h", "_bucket", "_start")


def graded_students(roster: DataFrame) -> DataFrame:
    """Distinct (subject_id, grade) roster rows with a grade."""
    return roster.where(F.col("grade").isNotNull()).select("subject_id", "grade").distinct()

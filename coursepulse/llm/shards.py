"""Shard documents by a k-d tree over their metadata, in equal bytes.

All documents start in one node. A node that must give several shards is split in
the metadata dimension in which it is widest, at the weighted median: the value
below which the wanted share of its bytes lies. Documents that share the median
value are parted by a hash of their id. So a shard holds documents of like source,
language and length, and one source of a third of all bytes is split like any other.

The medians come from grouped sums over at most 65,536 values a node. The tree is a
few small tables, and a document finds its shard by joining them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.common import stored

#: Values of one dimension, and of the hash that parts equal ones.
STEPS = 65_536


def category_axis(value: Column) -> Column:
    """A place for each distinct value; null comes first."""
    return F.when(value.isNull(), 0).otherwise(F.shiftrightunsigned(F.xxhash64(value), 48)).cast("int")


def number_axis(value: Column, low: float | None, high: float | None) -> Column:
    """The value's place between the table's lowest and highest one; null comes first."""
    if low is None or high is None or high <= low:
        return F.lit(0)
    return F.coalesce(F.floor((value - low) / (high - low) * (STEPS - 1)), F.lit(0)).cast("int")


def split_level(placed: DataFrame, width: int) -> DataFrame:
    """One row per node that is split: where, in which dimension, and how many shards go left.

    ``placed`` has shard (the first one of the node), leaves (its number of shards),
    size, axes (an array of ``width`` places) and tie.
    """
    nodes = placed.where("leaves > 1").groupBy("shard", "leaves")
    spread = [(F.max(F.get("axes", F.lit(i))) - F.min(F.get("axes", F.lit(i)))).alias(f"w{i}") for i in range(width)]
    widest = F.array(*[F.col(f"w{i}") for i in range(width)])
    plan = nodes.agg(F.sum("size").alias("bytes"), *spread).select(
        "shard", F.floor(F.col("leaves") / 2).cast("int").alias("left_leaves"), (F.array_position(widest, F.array_max(widest)) - 1).cast("int").alias("axis"),
        (F.col("bytes") * F.floor(F.col("leaves") / 2) / F.col("leaves")).alias("wanted"),
    )
    plan = stored(plan, "tree_nodes")
    inside = placed.join(plan, "shard").withColumn("at", F.get("axes", F.col("axis")))
    below = Window.partitionBy("shard").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    values = inside.groupBy("shard", "at", "wanted").agg(F.sum("size").alias("bytes")).withColumn("before", F.coalesce(F.sum("bytes").over(below), F.lit(0)))
    median = stored(values.where("before < wanted and before + bytes >= wanted").groupBy("shard").agg(F.min("at").alias("cut"), F.min("before").alias("before")), "tree_medians")
    ties = inside.join(median, "shard").where("at = cut").groupBy("shard", "tie", "wanted", "before").agg(F.sum("size").alias("bytes"))
    up_to = Window.partitionBy("shard").orderBy("tie").rowsBetween(Window.unboundedPreceding, 0)
    # A value goes left if more than half of it lies below the wanted share.
    goes_left = F.col("before") + F.sum("bytes").over(up_to) - F.col("bytes") / 2 <= F.col("wanted")
    cut_tie = ties.withColumn("left", goes_left).groupBy("shard").agg(F.coalesce(F.max(F.when(F.col("left"), F.col("tie"))), F.lit(-1)).alias("cut_tie"))
    return stored(plan.join(median.select("shard", "cut"), "shard").join(cut_tie, "shard").drop("wanted"), "tree_cuts")


def descend(placed: DataFrame, cuts: DataFrame) -> DataFrame:
    """Move every document of a split node to the node's left or right part."""
    rules = cuts.select("shard", "left_leaves", "axis", "cut", "cut_tie")
    at = F.get("axes", F.col("axis"))
    right = F.coalesce((at > F.col("cut")) | ((at == F.col("cut")) & (F.col("tie") > F.col("cut_tie"))), F.lit(False))
    leaves = F.when(F.col("left_leaves").isNull(), F.col("leaves")).when(right, F.col("leaves") - F.col("left_leaves")).otherwise(F.col("left_leaves"))
    moved = placed.join(rules, "shard", "left").withColumn("leaves", leaves).withColumn("shard", F.col("shard") + F.when(right, F.col("left_leaves")).otherwise(0))
    return moved.drop("left_leaves", "axis", "cut", "cut_tie")


def shard_documents(
    docs: DataFrame, id_col: str, size: Column, categories: list[str], numbers: list[str], target_bytes: int | None = None, shards: int | None = None
) -> DataFrame:
    """``docs`` with ``shard`` from 0, in shards of about ``target_bytes`` or in ``shards`` parts.

    An input column ``shard`` is replaced. Nulls in a dimension lie together at its
    start. One document is never split, and rows with the same id and metadata stay
    together. An empty table stays empty. ``docs`` should be a stored table: it is
    read several times for each level of the tree.
    """
    bounds = [F.min(c).cast("double") for c in numbers] + [F.max(c).cast("double") for c in numbers]
    total, *ends = docs.agg(F.coalesce(F.sum(size), F.lit(0)), *bounds).first()
    leaves = shards or max(1, math.ceil(total / target_bytes))
    axes = [category_axis(F.col(c)) for c in categories]
    axes += [number_axis(F.col(c), ends[i], ends[i + len(numbers)]) for i, c in enumerate(numbers)]
    own = [c for c in docs.columns if c.lower() != "shard"]
    packed = docs.select(F.struct(*own).alias("row"), size.alias("size"), F.array(*axes).alias("axes"),
                         F.shiftrightunsigned(F.xxhash64(F.lit(1), F.col(id_col)), 48).cast("int").alias("tie"), F.lit(0).alias("shard"), F.lit(leaves).alias("leaves"))
    for _ in range(math.ceil(math.log2(leaves)) if total else 0):
        packed = descend(packed, split_level(packed, len(axes)))
    return packed.select("row.*", "shard")

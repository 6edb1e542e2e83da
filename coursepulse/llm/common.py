"""Helpers shared by the corpus operators: words, stored tables, distributed row numbers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.session import run_folder

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later plans start from files that every executor can read, so a lost
    executor costs one task and not the work before it.
    """
    path = run_folder(df.sparkSession, f"corpus_{label}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def number_rows(df: DataFrame, group: str, row_hash: str, order: list[str], name: str, rows_per_task: int = 200_000) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, however large one group is.

    Rows are dealt into buckets by ``row_hash``. Each bucket numbers its own rows,
    and starts where the counts of the group's earlier buckets end. ``df`` should
    be a stored table: it is read three times.
    """
    buckets = 1 + df.count() // rows_per_task
    dealt = df.withColumn("__bucket", F.pmod(F.col(row_hash), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "__bucket")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select(group, "__bucket", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )
    within = Window.partitionBy(group, "__bucket").orderBy(*order)
    return (
        dealt.join(starts, [group, "__bucket"])
        .withColumn(name, F.col("__start") + F.row_number().over(within) - 1)
        .drop("__bucket", "__start")
    )

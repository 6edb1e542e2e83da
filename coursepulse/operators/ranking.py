"""Ranking helpers that never move a whole table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, metric: str, tie_keys: list[str], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``metric``, ties broken by ``tie_keys`` ascending.

    ``orderBy().limit()`` plans as a take-ordered: each partition keeps its own
    top k and only those k rows per partition meet, so numbering the final k
    rows in one window is cheap.
    """
    order = [F.col(metric).desc_nulls_last(), *[F.col(c).asc() for c in tie_keys]]
    kept = df.orderBy(*order).limit(k)
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def competition_rank(df: DataFrame, metric: str, rank_col: str = "rank") -> DataFrame:
    """Rank = 1 + number of rows with a strictly larger ``metric`` (ties share a rank).

    Ranks come from the histogram of distinct metric values, which is far
    smaller than the table, and are joined back on the value.
    """
    histogram = df.groupBy(metric).agg(F.count(F.lit(1)).alias("_rows"))
    above = Window.orderBy(F.col(metric).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(
        metric, (F.lit(1) + F.coalesce(F.sum("_rows").over(above), F.lit(0))).cast("int").alias(rank_col)
    )
    return df.join(ranks, metric, "inner")

"""Exact quantiles and box-plot statistics per group, without holding a group in one task.

Quantiles interpolate linearly between order statistics (position p(n-1)).
Each whisker is the most extreme value within 1.5 IQR of the box, clamped so it
never lies inside the box; values beyond the whiskers are outliers.

Exact order statistics are found in three distributed steps:

1. The values are reduced to a histogram of (group, value, frequency) with
   map-side partial aggregation; scores and counts collapse to a few rows.
2. A mergeable Greenwald-Khanna summary per group (``percentile_approx``)
   brackets each wanted rank r between two values L <= U whose ranks are known
   to lie below and above r; its rank error is at most n / accuracy, so the
   bracket is certain once a group has 2 x accuracy values. Smaller groups
   (at most 20,000 values) use their whole histogram as the bracket.
3. Per group, the frequencies below L are summed exactly, and only the
   histogram rows between L and U (at most about 8 n / accuracy values) are
   ranked by a running sum to pick the exact value at rank r.

No step keeps more than a bounded summary or a narrow slice of a group in
memory, however large the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHISKER_REACH = 1.5
BRACKET_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, probs: list[float], accuracy: int = BRACKET_ACCURACY
) -> DataFrame:
    """Per group with a non-null value: ``n`` and one column ``q{i}`` per probability.

    ``q{i}`` is the linearly interpolated quantile at position probs[i] x (n - 1).
    """
    values = df.where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).cast("double").alias("v"))
    histogram = values.groupBy(*group_cols, "v").agg(F.count(F.lit(1)).alias("freq"))
    margin = 3.0 / accuracy
    certain = F.col("n") >= 2 * accuracy
    brackets = []
    for p in probs:
        brackets += [max(0.0, p - margin), min(1.0, p + margin)]
    summary = values.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", brackets, accuracy).alias("_b")
    )
    # Wanted 0-based ranks: floor and ceiling of p(n - 1) for each probability.
    targets = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            targets.append(
                F.struct(
                    F.lit(i).alias("qi"),
                    F.lit(side).alias("side"),
                    rank.cast("bigint").alias("rank"),
                    F.when(certain, F.col("_b")[2 * i]).otherwise(F.lit(float("-inf"))).alias("low"),
                    F.when(certain, F.col("_b")[2 * i + 1]).otherwise(F.lit(float("inf"))).alias("high"),
                )
            )
    wanted = summary.select(*group_cols, "n", F.inline(F.array(*targets)))
    # Lower bracket: the value found at p - margin has rank <= the wanted rank; the
    # upper bracket has rank >= it. Count exactly below the lower one, rank inside.
    joined = histogram.join(wanted, group_cols, "inner")
    below = joined.groupBy(*group_cols, "qi", "side").agg(
        F.sum(F.when(F.col("v") < F.col("low"), F.col("freq")).otherwise(F.lit(0))).alias("_below")
    )
    slice_rows = joined.where((F.col("v") >= F.col("low")) & (F.col("v") <= F.col("high")))
    running = Window.partitionBy(*group_cols, "qi", "side").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        slice_rows.join(below, [*group_cols, "qi", "side"], "inner")
        .withColumn("_through", F.col("_below") + F.sum("freq").over(running))
        .where((F.col("_through") - F.col("freq") <= F.col("rank")) & (F.col("rank") < F.col("_through")))
    )
    picked = ranked.groupBy(*group_cols, "n", "qi").agg(
        F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("v_hi"),
    )
    probs_col = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("qi") + 1)
    pos = probs_col * (F.col("n") - 1)
    interpolated = picked.withColumn("q", F.col("v_lo") + (pos - F.floor(pos)) * (F.col("v_hi") - F.col("v_lo")))
    wide = interpolated.groupBy(*group_cols, "n").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))]
    )
    return wide


def box_stats(df: DataFrame, group_cols: list[str], value_col: str, reach: float = WHISKER_REACH) -> DataFrame:
    """One row per group with a non-null value: n, q1, median, q3, whiskers, outliers."""
    quartiles = exact_quantiles(df, group_cols, value_col, [0.25, 0.5, 0.75]).select(
        *group_cols, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quartiles.withColumns({"low_fence": F.col("q1") - F.lit(reach) * iqr, "high_fence": F.col("q3") + F.lit(reach) * iqr})
    values = df.where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).cast("double").alias("v"))
    histogram = values.groupBy(*group_cols, "v").agg(F.count(F.lit(1)).alias("freq"))
    fenced = histogram.join(fences, group_cols, "inner")
    # Every value below the low fence lies below the lowest value inside it, and
    # a clamped whisker sits at q1 with no value between q1 and the fence, so the
    # outliers are exactly the values outside the fences.
    outside = (F.col("v") < F.col("low_fence")) | (F.col("v") > F.col("high_fence"))
    stats = fenced.groupBy(*group_cols, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= F.col("low_fence"), F.col("v"))).alias("lowest_inside"),
        F.max(F.when(F.col("v") <= F.col("high_fence"), F.col("v"))).alias("highest_inside"),
        F.sum(F.when(outside, F.col("freq")).otherwise(F.lit(0))).alias("outliers"),
    )
    return stats.select(
        *group_cols,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        F.least(F.coalesce("lowest_inside", "q1"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.coalesce("highest_inside", "q3"), F.col("q3")).alias("whisker_high"),
        F.col("outliers").cast("bigint").alias("outliers"),
    )

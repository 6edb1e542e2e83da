"""Exact quantiles and box statistics against NumPy on built inputs, small and large groups."""

from __future__ import annotations

import random

import numpy as np
import pytest

from coursepulse.functions.boxstats import box_stats, exact_quantiles


def _frame(spark, groups):
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    return spark.createDataFrame(rows, "g string, v double")


def test_box_of_textbook_values(spark):
    stats = box_stats(_frame(spark, {"a": [1, 2, 3, 4, 5, 100]}), ["g"], "v").first()
    assert (stats["n"], stats["q1"], stats["median"], stats["q3"]) == (6, 2.25, 3.5, 4.75)
    assert (stats["whisker_low"], stats["whisker_high"], stats["outliers"]) == (1.0, 5.0, 1)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 50, 25_000])
def test_quantiles_match_numpy(spark, size):
    rng = random.Random(size)
    values = [rng.random() * 1000 for _ in range(size)]
    values += values[: size // 10]
    df = _frame(spark, {"x": values, "y": [rng.randint(0, 5) for _ in range(size)]})
    probs = [0.25, 0.5, 0.75, 0.9]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g, vals in (("x", values), ("y", [r for r in df.where("g = 'y'").toPandas()["v"]])):
        expected = np.quantile(np.array(vals), probs)
        assert got[g]["n"] == len(vals)
        for i, e in enumerate(expected):
            assert abs(got[g][f"q{i}"] - e) <= 1e-9 * max(1.0, abs(e))


def test_whiskers_never_inside_box(spark):
    rng = random.Random(3)
    groups = {str(k): [rng.choice([0.0, 0.0, 0.0, 1.0, 0.5]) for _ in range(rng.randint(1, 40))] for k in range(30)}
    for row in box_stats(_frame(spark, groups), ["g"], "v").collect():
        assert row["whisker_low"] <= row["q1"] <= row["median"] <= row["q3"] <= row["whisker_high"]
        vals = np.array(groups[row["g"]])
        assert row["outliers"] == int(((vals < row["whisker_low"]) | (vals > row["whisker_high"])).sum())

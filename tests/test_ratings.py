"""Ratings meet the conditions of the maximum and equal Newton's method on all of them at once."""

from __future__ import annotations

import numpy as np
import pytest

from coursepulse.operators.ratings import ability_and_difficulty

OUTCOMES = "subject_id string, assignment_id bigint, problem_id bigint, correct_eventually boolean, attempts bigint"


def newton(pairs):
    """All abilities and difficulties at once, from the full matrix of second derivatives."""
    items = sorted({("student", s) for s, _, _ in pairs} | {("problem", p) for _, p, _ in pairs})
    place = {item: i for i, item in enumerate(items)}
    a = np.array([place["student", s] for s, _, _ in pairs])
    d = np.array([place["problem", p] for _, p, _ in pairs])
    y = np.array([solved for _, _, solved in pairs], float)
    x = np.zeros(len(items))
    for _ in range(100):
        p = 1 / (1 + np.exp(x[d] - x[a]))
        slope = np.bincount(a, y - p, len(x)) - np.bincount(d, y - p, len(x)) - x
        bend = np.eye(len(x))
        for i, j, w in zip(a, d, p * (1 - p)):
            bend[i, i] += w
            bend[j, j] += w
            bend[i, j] -= w
            bend[j, i] -= w
        step = np.linalg.solve(bend, slope)
        x += step * min(1, 1 / max(np.abs(step).max(), 1e-300))
    return {item: x[i] for item, i in place.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_ratings_equal_the_full_solution(spark, seed):
    rng = np.random.RandomState(seed)
    pairs = []
    for s in range(40):
        for p in rng.choice(12, rng.randint(1, 12), replace=False):
            pairs.append((f"s{s}", f"{p % 3}-{p}", bool(rng.rand() < 1 / (1 + np.exp(p / 3 - s / 10)))))
    # A student and a problem apart from all others, a student who solved all, and one who solved none.
    pairs += [("alone", "9-9", True)] + [("best", f"{p % 3}-{p}", True) for p in range(12)] + [("last", f"{p % 3}-{p}", False) for p in range(12)]
    rows = [(s, int(p.split("-")[0]), int(p.split("-")[1]), solved, 1) for s, p, solved in pairs]
    found = ability_and_difficulty(spark.createDataFrame(rows + rows[:30], OUTCOMES)).collect()
    expected = newton(pairs)
    assert {(r["kind"], r["item"]) for r in found} == expected.keys()
    assert max(abs(r["rating"] - expected[r["kind"], r["item"]]) for r in found) < 1e-8
    assert abs(sum(r["rating"] for r in found)) < 1e-8
    for r in found:
        own = [solved for s, p, solved in pairs if r["item"] in (s, p)]
        assert (r["pairs"], r["solved"]) == (len(own), sum(own))


def test_no_outcomes(spark):
    assert ability_and_difficulty(spark.createDataFrame([], OUTCOMES)).count() == 0

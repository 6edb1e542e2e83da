"""Results do not depend on row order, partitioning or how often an event was redelivered."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from coursepulse.operators import charts, problems, students, timeline
from coursepulse.sources.dataset import load_table

OPERATORS = [
    ("problem_failed_compiles", problems.problem_failed_compiles),
    ("problem_struggle", problems.problem_struggle),
    ("activity_features", students.activity_features),
    ("behaviour_features", students.behaviour_features),
    ("event_gaps", students.event_gaps),
    ("study_sessions", timeline.study_sessions),
    ("score_progression", timeline.score_progression),
    ("score_box_by_hour", charts.score_box_by_hour),
]


def _rows(df):
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("name,op", OPERATORS, ids=[n for n, _ in OPERATORS])
def test_order_partitioning_and_copies(spark, tiny_dir, name, op):
    events = load_table(spark, tiny_dir, "event_log")
    baseline = _rows(op(events))
    rng = random.Random(zlib.crc32(name.encode()))
    copies = events.sample(fraction=0.3, seed=rng.randint(0, 10_000))
    shuffled = events.unionByName(copies).orderBy(F.rand(rng.randint(0, 10_000))).repartition(rng.choice([1, 3, 11]))
    assert _rows(op(shuffled)) == baseline

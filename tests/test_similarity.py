"""Similar solutions against a comparison of all pairs, on course tables and on made-up code."""

from __future__ import annotations

import random

import pytest

from conftest import assert_same_rows, duckdb_for
from coursepulse.operators import similarity
from coursepulse.sources.dataset import load_table

EVENTS = "subject_id string, assignment_id bigint, problem_id bigint, code_state_id string, event_type string, score double"


@pytest.mark.parametrize("name", ["odd_dir", "small_dir"])
def test_equals_all_pairs_in_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    found = similarity.similar_solutions(load_table(spark, folder, "event_log"), load_table(spark, folder, "code_states"))
    assert_same_rows(found, duckdb_for(folder), similarity.SIMILAR_SOLUTIONS_SQL)


def test_equals_all_pairs_on_made_up_code(spark, monkeypatch):
    """Copied, edited and tiny solutions, most of them to one popular problem."""
    monkeypatch.setattr(similarity, "STUDENTS_PER_TASK", 4)
    rng = random.Random(5)
    pool = [f"x{i} = {i};" for i in range(30)]
    base = [rng.sample(pool, n) for n in (1, 2, 5, 10, 20, 20)]
    events, codes, solutions = [], [], {}
    for i in range(160):
        lines = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            lines[rng.randrange(len(lines))] = rng.choice(pool)
        student, problem = f"s{rng.randrange(60)}", rng.choice([1, 1, 1, 1, 2])
        rng.shuffle(lines)
        indented = [" " * rng.randrange(3) + line + rng.choice(["", "\r", "\t"]) for line in lines + lines[:1]]
        events.append((student, 1, problem, f"c{i}", "Run.Program", 1.0))
        codes.append((f"c{i}", "\n\n".join(indented)))
        solutions.setdefault((problem, student), []).append({line.replace(" ", "") for line in lines})
    unusable = [("s1", 1, 1, "blank", "Run.Program", 1.0), ("s2", 1, 1, "null", "Run.Program", 1.0), ("s3", 1, 1, "gone", "Run.Program", 1.0), (None, 1, 1, "c0", "Run.Program", 1.0), ("s4", 1, 1, "c0", "Run.Program", 0.9)]
    found = similarity.similar_solutions(
        spark.createDataFrame(events + events[:20] + unusable, EVENTS), spark.createDataFrame([*codes, ("blank", " \n\t\r\n"), ("null", None)], "code_state_id string, code string")
    )
    expected = {}
    for (problem, a), own in solutions.items():
        for (other_problem, b), others in solutions.items():
            best = max(len(x & y) / len(x | y) for x in own for y in others)
            if problem == other_problem and a < b and best >= 0.8:
                expected[problem, a, b] = best
    assert {(r["problem_id"], r["student_a"], r["student_b"]): r["similarity"] for r in found.collect()} == expected and len(expected) > 100


@pytest.mark.parametrize("size", [5, 9, 11, 18, 40, 47, 150])
def test_sets_at_the_limit_share_a_signature(spark, size):
    """Made-up line sets that differ from the first in as many lines as similar sets may, and sets that share one rare line."""
    rng = random.Random(size)
    draw = lambda count: [rng.getrandbits(64) - 2**63 for _ in range(count)]
    first = draw(size)
    most = size // 9 if size >= 9 else 0
    near = [sorted(rng.sample(first, size - most) + draw(most)) for _ in range(30)] + [sorted(first + draw(size // 4)), sorted(first[size // 5 :])]
    rare = [sorted(first[:1] + draw(size - 1)) for _ in range(300)]
    rows = [(1, 1, number, lines) for number, lines in enumerate([sorted(first), *near, *rare])]
    signed = similarity.signatures(spark.createDataFrame(rows, "assignment_id bigint, problem_id bigint, solution bigint, lines array<bigint>")).collect()
    own = {r["signature"] for r in signed if r["solution"] == 0}
    sharing = {r["solution"] for r in signed if r["signature"] in own} - {0}
    alike = {number for _, _, number, lines in rows[1:] if 5 * len({*lines} & {*first}) >= 4 * len({*lines} | {*first}) and {*lines} != {*first}}
    assert alike and alike <= sharing
    assert len(sharing - alike) < 60

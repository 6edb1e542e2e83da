"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from coursepulse.llm import repetition


def all_runs(words, shortest):
    runs = []
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            end = j + period
            smallest = not any(words[i : end - p] == words[i + p : end] for p in range(1, period))
            if j > i and end - i >= max(shortest, 3 * period) and smallest:
                runs.append((i, end - i, period))
            i = max(j, i + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("shortest", [3, 4, 10, 24])
def test_runs_equal_all_periods(shortest):
    rng = random.Random(shortest)
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 8)):
            unit = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 12))]
            words += (unit * rng.randint(1, 12))[: rng.randint(1, 90)]
        assert [tuple(run) for run in repetition.find_runs(np.array(words, int), shortest).tolist()] == all_runs(words, shortest)


def test_texts(spark, monkeypatch, documents, no_documents, repeated):
    monkeypatch.setattr(repetition, "WORDS_AT_ONCE", 50)
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    found = {r["id"]: r for r in repetition.collapse_runs(documents, "doc_id", "text").collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = (text or "").encode().split()
        runs = all_runs(words, 24) if len(words) < 2000 else [(0, 10_000, 500)]
        assert [tuple(run) for run in found[doc_id]["runs"]] == runs
        if not runs:
            assert found[doc_id]["text"].encode() == b" ".join(words)
    assert found[next(i for i, t in texts.items() if t == "same same " * 40)]["text"] == "same"
    assert repetition.collapse_runs(no_documents, "doc_id", "text").count() == 0
    again = repetition.collapse_runs(repeated, "doc_id", "text").collect()
    assert sorted(r["text"] for r in again) == ["", "a b c d e f g h", "a b c d e f g h", "a b c d e f g h", "a lonely text"]

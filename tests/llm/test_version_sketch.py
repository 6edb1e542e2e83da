"""Subtracted fingerprints give back exactly the paragraphs that differ."""

from __future__ import annotations

import collections
import signal

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.llm import version_sketch


def differing(one, other):
    one, other = (collections.Counter(version_sketch.PARAGRAPH.findall((t or "").encode())) for t in (one, other))
    return (one - other).total(), (other - one).total(), one.total() + other.total()


def test_differences_equal_plain_counts(monkeypatch, documents):
    monkeypatch.setattr(version_sketch, "AT_ONCE", 100)
    other = F.when(F.col("doc_id") % 3 == 0, F.concat(F.lit("New start. "), "text")).otherwise(F.reverse("text"))
    pairs = documents.withColumn("stop", other)
    texts = {r["doc_id"]: (r["text"], r["stop"]) for r in pairs.collect()}
    rows = version_sketch.compare_versions(pairs, "doc_id", "text", ["stop", "text"]).collect()
    assert {r["id"] for r in rows} == texts.keys()
    for row in rows:
        removed, added, size = differing(*texts[row["id"]])
        assert (len(row["stop_removed"]), len(row["stop_added"])) == (removed, added)
        assert abs(row["stop_likeness"] - (1 - (removed + added) / max(size, 1))) < 1e-12
        assert row["text_likeness"] == 1 and row["text_fingerprint"] == row["fingerprint"] and not row["text_added"]
    prints = collections.defaultdict(set)
    for row in rows:
        prints[texts[row["id"]][0] or ""].add(row["fingerprint"])
    assert all(len(own) == 1 for own in prints.values()) and len(set.union(*prints.values())) == len(prints)


def test_odd_tables(repeated, no_documents):
    assert version_sketch.compare_versions(no_documents, "doc_id", "text", ["source"]).count() == 0
    rows = version_sketch.compare_versions(repeated, "doc_id", "text", ["source"]).collect()
    assert sorted(r["source_likeness"] for r in rows) == [0, 0, 0, 0, 1]  # the last has neither text


@pytest.mark.parametrize("among_own_cells", [False, True])
def test_mix_that_looks_like_one_digest(among_own_cells):
    """Made-up tables: one cell seems to hold a single digest, but the digest is not in its other cells."""
    digest = version_sketch._signed(np.array([123456789 << 24], np.uint64))
    own = np.zeros((1, version_sketch.CELLS), np.int64)
    version_sketch._add(own, own.astype(np.uint64), np.array([0]), digest, np.array([1]))
    counts, sums = np.zeros_like(own), np.zeros(own.shape, np.uint64)
    at = np.flatnonzero((own[0] != 0) == among_own_cells)[0]
    counts[0, at], sums[0, at] = 1, digest[0]

    def too_long(*_):
        raise TimeoutError("the table is emptied without end")

    before = signal.signal(signal.SIGALRM, too_long)
    signal.alarm(20)
    try:
        emptied, *_ = version_sketch.recover(counts, sums)
    finally:
        signal.alarm(0)
        signal.signal(signal.SIGALRM, before)
    assert emptied.tolist() == [False]

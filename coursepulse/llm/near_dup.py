"""Near-duplicate documents: a Jaccard join on word shingles by parity sketches.

A document is the set of its shingles (runs of ``shingle`` words). A parity sketch
deals shingles into cells and keeps the XOR of each cell. Adding or removing one
shingle changes one cell, so the number of cells in which two sketches differ is
never more than the size of the sets' symmetric difference.

Two sets of a size band with Jaccard similarity ``threshold`` or more differ in at
most D shingles. With more than D cells, at least one cell of theirs is equal
(pigeonhole), so equal cells find every pair. A second sketch of single parity bits
rejects most false pairs by its Hamming distance. Long texts have a third one, as wide
as they are long, since a narrow one can't tell large sets apart. The texts decide the rest.

Documents are joined into classes while pairs are checked: first with the smallest
document that shares a cell, then with a few hubs of each cell where classes still
meet, for as long as that joins many of them. Only then is every pair across the
remaining classes checked, so a large family of near copies isn't compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.common import stored

#: 64-bit words of parity bits in the second sketch.
PARITY_WORDS = 16
#: Documents of a cell that each of its others is compared with in one turn.
HUBS = 8
#: Turns with hubs end when one leaves more than this share of the classes that met.
FEW_JOINED = 0.9
#: Odd 64-bit multipliers of a published mixing function (splitmix64).
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def text_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case and other letters unchanged."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingle_set(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    """The distinct runs of ``size`` words; a shorter text is one shingle, an empty one has none."""
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """The set of ``shingle_set`` as sorted 64-bit hashes."""
    if not words:
        return np.empty(0, np.uint64)
    own = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(own))
    run = np.full(len(own) - size + 1, size, np.uint64)
    for k in range(size):
        run = run * STEP + own[k : len(own) - size + 1 + k]
    return np.unique(_mixed(run))


def size_bands(n: int, threshold: float) -> Iterator[tuple[int, int]]:
    """The size bands that a set of ``n`` shingles is in, each with the most shingles in which a pair may differ.

    Band k holds sizes from r^k to r^(k+1) / threshold, where r = 1 / threshold. A
    pair's smaller set starts in one band, and its larger set is in that band too.
    """
    ratio = 1 / threshold
    top = int(np.log(n) / np.log(ratio) + 1e-9) + 1
    for k in range(max(0, top - 3), top + 1):
        if ratio**k <= n * (1 + 1e-9) and n <= ratio ** (k + 2) * (1 + 1e-9):
            yield k, int((1 - threshold) / threshold * ratio ** (k + 1) + 1e-9)


def cell_keys(hashes: np.ndarray, threshold: float) -> np.ndarray:
    """One key for each cell of each band's sketch.

    A fifth more cells than the pigeonhole needs leaves room to skip empty cells,
    which all documents would share. If a document has too few others, it keeps them.
    Each further cell is one more that a pair must share, so the ``most`` + 1 smallest
    keys are enough: two documents can't miss each other in all of them.
    """
    keys = []
    for band, most in size_bands(len(hashes), threshold) if len(hashes) else ():
        if most == 0:
            continue  # only equal sets are this similar
        cells = int(1.2 * (most + 1)) + 2
        place = (hashes % np.uint64(cells)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        filled, first = np.unique(place[order], return_index=True)
        value = np.bitwise_xor.reduceat(hashes[order], first)
        if len(filled) <= most:
            empty = np.setdiff1d(np.arange(cells), filled)
            filled, value = np.concatenate([filled, empty]), np.concatenate([value, np.zeros(len(empty), np.uint64)])
            own = cells
        else:
            own = most + 1
        keys.append(np.sort(_mixed(_mixed(value + STEP) + np.uint64(band << 32) + filled.astype(np.uint64)))[:own])
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def parity_bits(hashes: np.ndarray, width: int = PARITY_WORDS) -> np.ndarray:
    """Bit b is the parity of the number of shingles dealt to b; ``width`` counts 64-bit words."""
    bits = np.bincount((hashes >> np.uint64(32)).astype(np.int64) % (64 * width), minlength=64 * width) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def wide_parity_bits(hashes: np.ndarray) -> np.ndarray | None:
    """Parity bits for a set too large for ``PARITY_WORDS``: the next power of two above its size."""
    if len(hashes) <= 64 * PARITY_WORDS:
        return None
    return parity_bits(hashes, (1 << (len(hashes) - 1).bit_length()) // 64)


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """Per row: id, n_shingles, ``same`` (a 128-bit fingerprint of the set, null if empty), ``parity`` and ``wide``."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(text_words(t), shingle) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "n_shingles": [len(s) for s in sets],
                    "same": [xxhash.xxh128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "parity": [parity_bits(s) if len(s) else None for s in sets],
                    "wide": [wide_parity_bits(s) for s in sets],
                }
            )

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(sketch, "id bigint, n_shingles bigint, same binary, parity array<bigint>, wide array<bigint>")


def shared_cells(docs: DataFrame, id_col: str, text_col: str, skip: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """Rows (cell, id) of the cells that two or more documents share, without the ids in ``skip``."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "cells": [cell_keys(shingle_hashes(text_words(t), shingle), threshold).view(np.int64) for t in batch["text"]]})

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketched = rows.mapInPandas(keys, "id bigint, cells array<bigint>").join(skip, "id", "left_anti")
    cell = Window.partitionBy("cell")
    return (
        sketched.select("id", F.explode("cells").alias("cell"))
        .withColumn("hub", F.min("id").over(cell)).withColumn("last", F.max("id").over(cell))
        .where("hub < last").select("cell", "id", "hub")
    )


def _close_enough(a: str, b: str, threshold: float) -> Column:
    """False only if the parity bits prove that two sets are less similar than ``threshold``."""
    differing = sum((F.bit_count(F.get(f"{a}.parity", F.lit(i)).bitwiseXOR(F.get(f"{b}.parity", F.lit(i)))) for i in range(PARITY_WORDS)), F.lit(0))
    return differing <= _most_differing(a, b, threshold)


def _most_differing(a: str, b: str, threshold: float) -> Column:
    """The most shingles in which two sets of these sizes differ at a similarity of ``threshold``."""
    return (1 - threshold) / (1 + threshold) * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) + 1e-6


def without_distant(pairs: DataFrame, facts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) without those of long texts whose wide parity bits prove them too different.

    If one text has twice as many bits, its halves are folded together, which gives the
    bits that it would have at half the width.
    """
    long = facts.where("wide is not null").select("id", "n_shingles", "wide")
    x, y = F.col("x.wide"), F.col("y.wide")
    half = lambda bits: (F.size(bits) / 2).cast("int")
    folded = lambda bits: F.zip_with(F.slice(bits, F.lit(1), half(bits)), F.slice(bits, half(bits) + 1, half(bits)), lambda p, q: p.bitwiseXOR(q))
    distance = lambda p, q: F.aggregate(F.zip_with(p, q, lambda i, j: F.bit_count(i.bitwiseXOR(j))), F.lit(0), lambda total, n: total + n)
    differing = (
        F.when(F.size(x) == F.size(y), distance(x, y))
        .when(F.size(x) == 2 * F.size(y), distance(folded(x), y))
        .when(F.size(y) == 2 * F.size(x), distance(x, folded(y)))
    )
    told = pairs.join(long.alias("x"), F.col("a") == F.col("x.id"), "left").join(long.alias("y"), F.col("b") == F.col("y.id"), "left")
    return told.where(F.coalesce(differing <= _most_differing("x", "y", threshold), F.lit(True))).select("a", "b")


def verified_links(pairs: DataFrame, texts: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts have a Jaccard similarity of ``threshold`` or more."""
    percent = round(100 * threshold)

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["text_a"], batch["text_b"]):
                x, y = shingle_set(text_words(one), shingle), shingle_set(text_words(other), shingle)
                both = len(x & y)
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[linked, ["a", "b"]]

    with_texts = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return with_texts.select("a", "b", "text_a", "text_b").mapInPandas(check, "a bigint, b bigint").distinct()


def connected_classes(links: DataFrame) -> DataFrame:
    """Rows (id, component): the smallest id that each linked id reaches.

    Every round takes the smallest label among an id's neighbours and then the label
    of that label, so long chains close in few rounds. Labels stay in stored tables.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("component"))
    labels = stored(labels, "labels")
    while True:
        seen = edges.join(labels, edges["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        nearer = labels.join(seen, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("near"))
        jump = labels.select(F.col("id").alias("near"), F.col("component").alias("far"))
        moved = stored(nearer.join(jump, "near", "left").select("id", "old", F.least("near", F.coalesce("far", "near")).alias("component")), "labels")
        labels = moved.select("id", "component")
        if moved.where("component < old").isEmpty():
            return labels


def hub_pairs(meeting: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b), a > b, of each document and up to ``HUBS`` documents of other classes that share a cell with it.

    Takes rows (cell, id, component). Hubs are the first of their cell in an order by
    hash that differs in every turn, so documents that miss one hub may meet another.
    """
    names = [f"hub_{i}" for i in range(HUBS)]
    ranked = [F.struct(F.xxhash64("id", F.lit(turn * HUBS + i)).alias("rank"), "id", "component") for i in range(HUBS)]
    hubs = meeting.groupBy("cell").agg(*[F.min(hub).alias(name) for hub, name in zip(ranked, names)])
    others = [F.min(F.when(F.col(f"{name}.component") != F.col("component"), F.col(name))) for name in names]
    met = meeting.join(hubs, "cell").groupBy("id").agg(F.array(*others).alias("hubs"))
    pairs = met.select("id", F.explode("hubs").alias("hub")).where("hub is not null")
    return pairs.select(F.greatest("id", "hub.id").alias("a"), F.least("id", "hub.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_shingles`` and ``component_id``.

    Rows with a similarity of ``threshold`` or more are linked; component_id is the
    smallest id reachable over links, the row's own id if it has none. Null and
    empty texts have no shingles and no links. Rows with the same id count as one
    document. Rows without an id are not linked and have no component.
    """
    sketches = stored(sketch_documents(docs, id_col, text_col, shingle), "sketches")
    with_id = sketches.where("id is not null and same is not null")
    sets = stored(with_id.groupBy("same").agg(F.min("id").alias("head")), "sets")
    equal = stored(with_id.join(sets, "same").where("id <> head").select("id", "head").distinct(), "equal_sets")
    told = equal.select("id").distinct().join(sets.select(F.col("head").alias("id")), "id", "left_anti")
    cells = stored(shared_cells(docs, id_col, text_col, told, shingle, threshold), "cells")

    facts = with_id.select("id", "n_shingles", "parity", "wide").join(cells.select("id").distinct(), "id", "left_semi")
    facts = stored(facts, "candidates")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    a, b = facts.alias("x"), facts.alias("y")

    def links_among(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        met = pairs.join(facts.alias("x"), F.col("a") == F.col("x.id")).join(facts.alias("y"), F.col("b") == F.col("y.id"))
        close = stored(met.where(_close_enough("x", "y", threshold)).select("a", "b").distinct(), "hub_pairs")
        near = stored(without_distant(close, facts, threshold), "hub_near")
        return close, stored(verified_links(near, _only(texts, near), shingle, threshold), "hub_links")

    own = F.coalesce("component", "id")
    tried, links = links_among(cells.where("id <> hub").groupBy(F.col("id").alias("a")).agg(F.min("hub").alias("b")))
    turn, before = 0, float("inf")
    while True:
        placed = cells.select("cell", "id").join(connected_classes(links), "id", "left").select("cell", "id", own.alias("component"))
        placed = stored(placed, "placed")
        mixed = placed.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("cell")
        meeting = stored(placed.join(mixed, "cell"), "meeting")
        classes_left = meeting.select("component").distinct().count()
        if classes_left == 0 or classes_left > FEW_JOINED * before:
            break
        close, found = links_among(hub_pairs(meeting, turn))
        tried, links = tried.union(close), links.union(found)
        turn, before = turn + 1, classes_left

    open_cells = stored(meeting.join(facts.drop("wide"), "id"), "open_cells")
    across = open_cells.alias("x").join(
        open_cells.alias("y"),
        (F.col("x.cell") == F.col("y.cell")) & (F.col("x.component") < F.col("y.component")) & _close_enough("x", "y", threshold),
    )
    across = across.select(F.least("x.id", "y.id").alias("b"), F.greatest("x.id", "y.id").alias("a")).distinct()
    rest = stored(across.join(tried, ["a", "b"], "left_anti").select("a", "b"), "other_pairs")
    rest = stored(without_distant(rest, facts, threshold), "other_near")
    links = links.union(verified_links(rest, _only(texts, rest), shingle, threshold)).union(equal.select(F.col("id").alias("a"), F.col("head").alias("b")))
    return sketches.join(connected_classes(links), "id", "left").select("id", "n_shingles", own.alias("component_id"))


def _only(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts of the documents in ``pairs``."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return texts.join(wanted, "id", "left_semi")


def drop_near_copies(docs: DataFrame, id_col: str, text_col: str, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near-duplicates: the one with the smallest id."""
    classes = near_duplicates(docs, id_col, text_col, shingle, threshold)
    out = classes.where("id <> component_id").select(F.col("id").alias("__id")).distinct()
    return docs.join(out, F.col(id_col).cast("bigint") == F.col("__id"), "left_anti")

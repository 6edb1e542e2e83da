"""Fingerprints of texts that can be subtracted: what is left tells what differs.

A fingerprint is an invertible Bloom lookup table. The digest of each paragraph is
added to three cells, so equal paragraphs of two versions cancel out when one table
is taken from the other. From the rest, cells that hold a single digest are emptied
one after another until all differences are known. Where too many differ for the
cells, larger tables are made of both versions.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells of a fingerprint, a multiple of three. They tell about 15 differences apart.
CELLS = 24
#: A paragraph ends with its line. Within it, sentences and stretches of 40 bytes count
#: on their own, so that a small change does not hide what stayed the same around it.
PARAGRAPH = re.compile(rb"[^\n.!?]{1,40}[\n.!?]*|[\n.!?]+")
#: Paragraphs whose digests are held in memory together. A longer text is taken alone.
AT_ONCE = 200_000


def _mixed(numbers: np.ndarray, salt: int) -> np.ndarray:
    """Well-spread 64-bit numbers, others for each salt."""
    x = numbers + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Digests:
    """The paragraph digests of several texts, each text's own ones distinct.

    The upper 40 bits of a digest identify the paragraph and how often the text had it
    before; the lower 24 bits follow from them and show whether a cell holds one digest alone.
    """

    def __init__(self, texts: list[bytes]):
        paragraphs = [PARAGRAPH.findall(text) for text in texts]
        self.counts = np.array([len(p) for p in paragraphs], np.int64)
        owner = np.repeat(np.arange(len(texts)), self.counts)
        plain = np.fromiter((xxhash.xxh3_64_intdigest(p) for own in paragraphs for p in own), np.uint64, len(owner))
        order = np.lexsort((plain, owner))
        plain, self.owner = plain[order], owner[order]
        place = np.arange(len(plain))
        new = np.append(True, (plain[1:] != plain[:-1]) | (self.owner[1:] != self.owner[:-1]))[: len(plain)]
        earlier = place - np.maximum.accumulate(np.where(new, place, 0))
        self.values = _signed(_mixed(plain + earlier.astype(np.uint64), 1))

    def tables(self, chosen: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        """Counts and combined digests of the chosen texts' cells, one row for each text."""
        row = np.full(len(self.counts), -1)
        row[chosen] = np.arange(len(chosen))
        own = row[self.owner] >= 0
        counts = np.zeros((len(chosen), cells), np.int64)
        sums = np.zeros((len(chosen), cells), np.uint64)
        _add(counts, sums, row[self.owner[own]], self.values[own], np.ones(own.sum(), np.int64))
        return counts, sums


def _signed(identity: np.ndarray) -> np.ndarray:
    high = identity & np.uint64(0xFFFFFFFFFF000000)
    return high | (_mixed(high, 2) >> np.uint64(40))


def _add(counts: np.ndarray, sums: np.ndarray, row: np.ndarray, digests: np.ndarray, sign: np.ndarray) -> None:
    """Add digests to, or take them from, their three cells."""
    cells = counts.shape[1]
    third = cells // 3
    signed = digests * sign.astype(np.uint64)  # sums wrap around, so subtracting undoes adding
    for part in range(3):
        at = row * cells + part * third + ((_mixed(digests, 3 + part + cells) >> np.uint64(32)) * np.uint64(third) >> np.uint64(32)).astype(np.int64)
        np.add.at(counts.reshape(-1), at, sign)
        np.add.at(sums.reshape(-1), at, signed)


def recover(counts: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Empty subtracted tables: whether each was emptied, and row, digest and sign of what they held.

    The sign is 1 for digests of the first version only and -1 for those of the second.

    Now and then a mix of digests looks like a single one. Each cell is therefore emptied
    at most once, and a table that gave a digest twice does not count as emptied.
    """
    counts, sums, cells = counts.copy(), sums.copy(), counts.shape[1]
    unused = np.ones(counts.size, bool)
    found = []
    while True:
        at = np.flatnonzero((np.abs(counts.reshape(-1)) == 1) & unused)
        digest = sums.reshape(-1)[at] * counts.reshape(-1)[at].astype(np.uint64)
        alone = _signed(digest) == digest
        at, digest = at[alone], digest[alone]
        if not len(at):
            break
        unused[at] = False
        row, sign = at // cells, counts.reshape(-1)[at]
        order = np.lexsort((digest, row))
        row, digest, sign = row[order], digest[order], sign[order]
        once = np.append(True, (row[1:] != row[:-1]) | (digest[1:] != digest[:-1]))  # a digest may be alone in several of its cells
        found.append((row[once], digest[once], sign[once]))
        _add(counts, sums, row[once], digest[once], -sign[once])
    emptied = ~(counts.any(axis=1) | sums.any(axis=1))
    row, digest, sign = _joined(found)
    order = np.lexsort((digest, row))
    twice = (np.diff(row[order]) == 0) & (np.diff(digest[order]) == 0)
    emptied[row[order][1:][twice]] = False
    return emptied, row, digest, sign


def _joined(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    empty = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    return tuple(np.concatenate(parts) for parts in zip(empty, *found))


def differences(one: Digests, other: Digests, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair number, digest and sign of every paragraph that one text of a pair has and the other lacks."""
    open_pairs = np.arange(len(one.counts))
    found = []
    while len(open_pairs):
        counts, sums = one.tables(open_pairs, cells)
        less_counts, less_sums = other.tables(open_pairs, cells)
        emptied, row, digest, sign = recover(counts - less_counts, sums - less_sums)
        known = emptied[row]
        found.append((open_pairs[row[known]], digest[known], sign[known]))
        open_pairs = open_pairs[~emptied]
        cells *= 4
        if len(open_pairs) and cells > 1000 * (CELLS + (one.counts + other.counts).max()):
            raise ArithmeticError("two paragraphs have the same digest")  # one text in billions of billions
    return _joined(found)


def _written(digests: Digests) -> list[str]:
    """The fingerprint of each text: its cells' counts and combined digests in base 64."""
    counts, sums = digests.tables(np.arange(len(digests.counts)), CELLS)
    return [base64.b64encode(c.tobytes() + s.tobytes()).decode() for c, s in zip(counts.astype("<i4"), sums.astype("<u8"))]


def _lists(pair: np.ndarray, digest: np.ndarray, pairs: int) -> pa.Array:
    """The digests of each pair in rising order, as a list column of signed numbers."""
    order = np.lexsort((digest, pair))
    offsets = np.searchsorted(pair[order], np.arange(pairs + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(digest[order].view(np.int64)))


def compare_versions(df: DataFrame, id_col: str, text_col: str, version_cols: list[str]) -> DataFrame:
    """Fingerprint a text and other versions of it, and tell which paragraphs differ.

    One row per row of ``df``: id, ``fingerprint``, and for each version column ``v``
    ``v_fingerprint``, ``v_likeness``, ``v_removed`` and ``v_added``. The last two hold the
    digests of paragraphs that only the text or only the version has. The likeness is the
    share of both texts' paragraphs that have a partner in the other one: 1 for equal
    texts, 0 if nothing is shared. Equal texts have equal fingerprints. A null text counts
    as empty, and two empty texts are alike. A paragraph that a text repeats counts each
    time. Repeated rows and ids are taken one by one, and no other column is passed on.
    """
    id_type = df.schema[id_col].dataType.simpleString()
    outputs = [("fingerprint", "string")]
    for name in version_cols:
        outputs += [(f"{name}_fingerprint", "string"), (f"{name}_likeness", "double"), (f"{name}_removed", "array<bigint>"), (f"{name}_added", "array<bigint>")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [[text or b"" for text in batch.column(i).to_pylist()] for i in range(1, batch.num_columns)]
            sizes = np.cumsum([sum(map(len, row)) for row in zip(*texts)]) // (16 * AT_ONCE)
            for part in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(sizes)) + 1):
                if not len(part):
                    continue
                own, *versions = [Digests(column[part[0] : part[-1] + 1]) for column in texts]
                columns = [batch.column(0).slice(part[0], len(part)), pa.array(_written(own))]
                for version in versions:
                    pair, digest, sign = differences(own, version)
                    both = own.counts + version.counts
                    likeness = 1 - np.bincount(pair, minlength=len(part)) / np.maximum(both, 1)
                    columns += [pa.array(_written(version)), pa.array(likeness)]
                    columns += [_lists(pair[sign == side], digest[sign == side], len(part)) for side in (1, -1)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", *(name for name, _ in outputs)])

    chosen = df.select(F.col(id_col).alias("__id"), *[F.col(c).cast("binary").alias(f"__{i}") for i, c in enumerate([text_col, *version_cols])])
    return chosen.mapInArrow(compare, f"id {id_type}, " + ", ".join(f"`{name}` {kind}" for name, kind in outputs))

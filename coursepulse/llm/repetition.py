"""Find stretches of a text that repeat with a fixed period, and keep one period of each.

Every run of words that repeats at least three times is found by a dictionary of
basic factors: the words of each length 1, 2, 4, ... are named, so that equal ones
share a name, and each length's names are pairs of the length before. Inside a run
of period q, a factor at least q long comes again exactly q words on. So the places
whose next occurrence is equally far form progressions, one for each run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that a task looks at together. A longer text is taken alone.
WORDS_AT_ONCE = 500_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(names: np.ndarray, shortest: int = 24) -> np.ndarray:
    """Rows of start, length and period of every run in a sequence of numbers, by start and period.

    A run has its smallest period, can't be made longer at either end, and holds at
    least ``shortest`` items and three periods. ``shortest`` must be at least 3.
    """
    # a run holds a factor of this length and its next occurrence, whatever its period up to that length
    detect = 1 << (2 * shortest // 3).bit_length() - 1
    first = 1
    length = 1
    places = np.arange(len(names))
    name = np.asarray(names)
    found = []
    while len(places):
        # names of factors that occur once are dropped: no longer factor that holds one can repeat
        _, name, counts = np.unique(name, return_inverse=True, return_counts=True)
        again = counts[name] > 1
        places, name = places[again], name[again]
        if length >= detect and len(places):
            found.append(_progressions(places, name, length, first))
            first = length + 1
        full = np.full(len(names) + length, -1)
        full[places] = name
        behind = full[places + length]
        whole = behind >= 0
        places, name = places[whole], name[whole] * len(names) + behind[whole]
        length *= 2
    runs = np.concatenate(found) if found else np.empty((0, 3), int)
    runs = runs[runs[:, 1] >= np.maximum(shortest, 3 * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _progressions(places: np.ndarray, name: np.ndarray, length: int, first: int) -> np.ndarray:
    """Runs with a period from ``first`` to ``length``, from factors of that length and their places."""
    order = np.argsort(name, kind="stable")
    step = np.zeros(len(places), int)
    same = name[order][1:] == name[order][:-1]
    step[order[:-1]] = np.where(same, np.diff(places[order]), 0)
    near = (step >= first) & (step <= length)
    places, step = places[near], step[near]
    if not len(places):
        return np.empty((0, 3), int)
    heads = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(step, prepend=0) != 0))
    tails = np.append(heads[1:], len(places)) - 1
    # the last factor and its next occurrence reach this far beyond the last place
    return np.stack([places[heads], places[tails] - places[heads] + step[heads] + length, step[heads]], axis=1)


def _find_in_texts(texts: list[list[bytes]], shortest: int) -> list[np.ndarray]:
    """The runs of each text's words. Words are named apart for each text, so copies of a text add no work."""
    numbers = {word: i for i, word in enumerate(set().union(*texts))}
    sizes = np.array([len(words) + 1 for words in texts])
    names = np.empty(sizes.sum(), np.int64)
    begins = np.cumsum(sizes) - sizes
    for i, (words, begin) in enumerate(zip(texts, begins)):
        names[begin : begin + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) + i * len(numbers)
        names[begin + len(words)] = -1 - i  # ends the text
    runs = find_runs(names, shortest)
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    runs[:, 0] -= begins[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))))


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words but for what follows the first period of a run, joined by single spaces."""
    if len(runs):
        change = np.zeros(len(words) + 1, int)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, id_col: str, text_col: str, shortest: int = 24) -> DataFrame:
    """One row per document: id, ``runs`` and ``text`` without the repeats.

    Words are separated by ASCII white space and compared exactly. A run is a stretch of
    at least ``shortest`` words and three periods; runs are sorted by start, then period.
    Only a run's first period stays in the text, whose words are then joined by single
    spaces. A null, empty or blank text has no runs and becomes empty. Rows with the same
    id are taken one by one; a long text is taken whole, in memory that grows with it
    alone. Other columns are left out, so none can clash.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, texts, size = 0, [], 0
            for i in range(batch.num_rows):
                texts.append((batch.column(1)[i].as_py() or b"").split())
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE or i + 1 == batch.num_rows:
                    found = _find_in_texts(texts, shortest)
                    offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                    fields = [pa.array(column) for column in np.concatenate(found).T]
                    runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(RUN)))
                    kept = pa.array(map(_collapsed, texts, found), pa.binary())
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), runs, kept], names=["id", "runs", "text"])
                    begin, texts, size = i + 1, [], 0

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    cleaned = chosen.mapInArrow(collapse, f"id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text binary")
    return cleaned.withColumn("text", F.col("text").cast("string"))

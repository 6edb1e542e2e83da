"""Small made-up documents that the corpus operators are tested on."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, stop string"


def made_up_texts(seed: int = 3) -> list[str | None]:
    """Invented prose with exact and near copies, shared passages, odd white space and empty texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [prose(rng.choice([5, 30, 60, 120])) for _ in range(40)]
    for text in texts[:8]:
        words = text.split()
        words[len(words) // 2] = "changed"
        texts += [text, " ".join(words)]
    passage = prose(60)
    texts += [f"{prose(30)}\n{passage}\n{prose(20)}" for _ in range(4)]
    texts += [None, "", " \n\t ", "one", "Café\x0bÉTÉ  naïve\n\nend", " ".join([prose(500)] * 20), "same same " * 40]
    return texts


@pytest.fixture(scope="session")
def documents(spark):
    """Extra columns carry names that operators use for their results."""
    rows = [(i, t, "en", [None, "", "b", "a"][min(3, i % 5)], len(t or ""), "x", "y") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def repeated(spark):
    """The same row three times, and rows without an id."""
    row = (1, "a b c d e f g h " * 5, None, None, None, None, None)
    return spark.createDataFrame([row, row, row, (None, "a lonely text", None, None, None, None, None), (None, None, None, None, None, None, None)], SCHEMA)

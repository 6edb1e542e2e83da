"""Pack tokenised documents into training sequences without mixing documents.

A document of n tokens is cut into pieces whose lengths are powers of two: as many
of the longest length as fit, then the binary digits of the rest. Each piece is a
sequence of its own. Sequences of one length form a bucket, from which batches are
drawn without padding, and no sequence crosses two documents.
"""

from __future__ import annotations

import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose tokens a worker remembers before it starts afresh; about 200 bytes each.
REMEMBERED_WORDS = 200_000

#: A letter and the mark after it, which are never in one token: a-z or a Latin letter of two bytes.
LETTER_AND_MARK = re.compile(rb"([a-z]|\xc3[\x9f-\xb6\xb8-\xbf])([.,!?:;*$%&#|])")


class WordTokens:
    """Token ids of whole texts, for byte-level tokenizers that ignore case and white space.

    Texts are cut at ASCII white space, and each distinct word is tokenised once.
    Ids are kept as little-endian unsigned 32-bit numbers.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {}
        own = {b for b in range(256) if chr(b) in ByteLevel.alphabet()}
        rest = (b for b in range(256) if b not in own)
        self.letters = {b: 256 + i for i, b in enumerate(rest)}  # the bytes that the model writes as other characters
        if self._whole(["Déjà  vu."])[0] != b"".join([self._letters("déjà"), self._letters("vu"), *self._whole(["."])]):
            raise ValueError(f"{tokenizer_file} is not a byte-level tokenizer that ignores case and white space")

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        for text in texts:
            data = (text or "").encode("utf-8")
            if b"<|" not in data:  # special tokens are told by their case
                data = LETTER_AND_MARK.sub(rb"\1 \2", data.lower())
            words = data.split()
            new = set(words).difference(self.known)
            if new:
                if len(self.known) + len(new) > REMEMBERED_WORDS:
                    self.known.clear()
                    new = set(words)
                self._learn(new)
            yield b"".join(map(self.known.__getitem__, words))

    def _learn(self, new: set[bytes]) -> None:
        """Tokenise new words. Lower-case letters need no normalising and go to the model at once."""
        other = []
        for word in new:
            text = word.decode("utf-8")
            if text.isalpha() and text.islower() and unicodedata.is_normalized("NFC", text):
                self.known[word] = self._letters(text)
            else:
                other.append(text)
        self.known.update(zip((text.encode("utf-8") for text in other), self._whole(other)))

    def _letters(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode("utf-8").decode("latin-1").translate(self.letters)
        return _packed([token.id for token in self.tokenizer.model.tokenize(word)])

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [_packed(e.ids) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_tokens(tokenizer_file: str) -> WordTokens:
    """One per worker process, so that words stay known from task to task."""
    return WordTokens(tokenizer_file)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``tokens``, longest first, none above ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(
    docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str, longest: int = 4096, end_id: int = 2
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers.
    ``start`` counts the document's tokens before the piece; ``doc_tokens`` counts
    them all, with ``end_id``, which closes every document. A null or empty text
    gives one piece that holds ``end_id`` alone. Each piece is a whole sequence, so
    ``offset`` is 0. sequence_id is unique and ordered by length: the bucket's
    exponent stands above a row number, so a range of ids is a bucket. Rows with
    the same id are packed separately. ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    id_type = docs.schema[id_col].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # a few texts at a time bound the memory of their tokens
                part = batch.slice(at, 256)
                row, start, length, ids, total = [], [], [], [], []
                for i, data in enumerate(tokens.encode(part.column(1).to_pylist())):
                    data += end
                    begin = 0
                    for n in piece_lengths(len(data) // 4, longest):
                        row.append(i)
                        start.append(begin)
                        length.append(n)
                        ids.append(data[4 * begin : 4 * (begin + n)])
                        total.append(len(data) // 4)
                        begin += n
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int32())), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    pieces = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint"
    )
    exponent = (F.length(F.bin("length")) - 1).cast("bigint")
    sequence = F.shiftleft(exponent, 56) + F.monotonically_increasing_id()
    return pieces.withColumn("sequence_id", sequence).withColumn("offset", F.lit(0).cast("bigint"))


def write_length_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed pieces with one folder per length, from which a loader fills batches of equal length."""
    pieces.write.partitionBy("length").parquet(path)

"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the rows for the next one; a
runner writes them in between. All stages but the last keep the columns of documents,
further ones included, whatever their names. Any column may hold nulls. An empty table
stays empty, and very long texts are treated whole, like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.llm import exact_dedup, near_dup, packing, quality_rules, source_mix
from coursepulse.llm.common import load_table, stored
from coursepulse.llm.queries import tokenizer_file
from coursepulse.session import run_folder


def pass_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that no quality rule rejects. Null and empty texts are rejected."""
    return quality_rules.accepted(docs, "text")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text: the one with the largest id. A null text counts as empty."""
    index = exact_dedup.DigestIndex(spark, run_folder(spark, "digest_index"))
    return exact_dedup.drop_copies(docs, index, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class that shares four fifths of its five-word shingles. Empty texts are like no other."""
    return near_dup.drop_near_copies(docs, "doc_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target proportions, in whole documents, of which some may repeat. A null source is one source."""
    return source_mix.mix_documents(docs, "doc_id", "text", "source")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences with their token ids. An empty text gives its end token only."""
    return packing.pack_documents(docs, "doc_id", "text", tokenizer_file())


STAGES = [
    ("quality rules", pass_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each result stored before the next stage reads it."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage_" + name.replace(" ", "_"))
    return docs

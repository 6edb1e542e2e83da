"""The corpus operators applied to a data-set folder with their production settings."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from coursepulse.llm import exact_dedup, html_text, line_dedup, near_dup, packing, quality_rules, shards, site_quality, source_mix, surrogates
from coursepulse.llm.common import load_table, number_rows, stored
from coursepulse.session import job_folder, run_folder
from coursepulse.sources.tables import read_if_written

TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "documents")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's languages."""
    scored = site_quality.site_quality(documents(spark, folder), load_table(spark, folder, "labels"), "doc_id", "text", "source", "lang", "quality")
    return scored.withColumnRenamed("id", "doc_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    planned = source_mix.plan_mix(documents(spark, folder).select("doc_id", "text", "source"), "doc_id", "text", "source")
    return planned.select("doc_id", "size", "source_size", "target", "taken", "source", "passes", "part")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = documents(spark, folder).select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, "doc_id", "text").select("doc_id", "removed_lines", "text")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The counted figures of every document and the verdict of the quality rules."""
    docs = documents(spark, folder).select("doc_id", "text")
    figures = quality_rules.text_figures(F.col("text"))
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = docs.withColumns({name: figures[name] for name in shown})
    known = figures | {name: F.col(name) for name in shown}
    base_failed = quality_rules.BASE_RULES[0].rejects(known) | quality_rules.BASE_RULES[1].rejects(known)
    rejected_by = quality_rules.first_rejection(quality_rules.order_rules(docs, "text"), known)
    judged = counted.withColumn("base_failed", base_failed).withColumn("rejected_by", rejected_by)
    return judged.select("doc_id", *shown, "base_failed", F.col("rejected_by").isNull().alias("kept"), "rejected_by")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of documents that share nine tenths of their three-word shingles."""
    classes = near_dup.near_duplicates(documents(spark, folder), "doc_id", "text", shingle=3, threshold=0.9)
    return classes.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data and secrets replaced."""
    return surrogates.replace_entities(documents(spark, folder).select("doc_id", "text"), "doc_id", "text", surrogate_key(spark, folder))


def surrogate_key(spark: SparkSession, folder: str) -> bytes:
    """The key in ``SURROGATE_KEY`` or, without one, a random key kept for all later runs on the folder."""
    if own := os.environ.get("SURROGATE_KEY"):
        return own.encode()
    path, schema = job_folder(spark, "surrogate_key", folder), StructType([StructField("key", StringType())])
    if read_if_written(spark, path, schema).isEmpty():
        spark.createDataFrame([(secrets.token_hex(32),)], schema).write.mode("append").parquet(path)
    return read_if_written(spark, path, schema).agg(F.min("key")).first()[0].encode()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences of all documents, with a checksum in place of their token ids."""
    pieces = packing.pack_documents(documents(spark, folder), "doc_id", "text", tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with each document's place in its shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = documents(spark, folder).select(
        "doc_id", "source", "lang", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("doc_id").alias("deal"),
    )
    placed = shards.shard_documents(stored(facts, "shard_facts"), "doc_id", F.col("size"), ["source", "lang"], ["n_chars"], shards=8)
    slots = number_rows(stored(placed, "shards"), "shard", "deal", ["deal", "doc_id"], "slot")
    return slots.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(load_table(spark, folder, "pages"), "html").select("page_id", "url", "text")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts.

    The half with the larger ids is delivered first, so that the second half meets a filled index.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    middle = F.lit(docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0])
    index = exact_dedup.DigestIndex(spark, run_folder(spark, "digest_index"))
    first = index.add(docs.where(F.col("doc_id") > middle), "doc_id", "text")
    decided = first.unionByName(index.add(docs.where(F.col("doc_id") <= middle), "doc_id", "text"))
    sizes = decided.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
    return decided.join(sizes, "digest").select(
        F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )

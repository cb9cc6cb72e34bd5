"""The operators of this subpackage applied to whole tables with production settings.

Each function takes ``(spark, root)``, where ``root`` holds the tables as
``<root>/<name>.parquet``, and returns one table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.llm import (byte_language, factor_quality, host_text, mixing, packing, quality_rules, ring_shards,
                            secret_scan, simhash, small_world, stratified_search, token_files)
from corpusloom.llm.shared import staged
from corpusloom.session import read_table

END_ID = 2


def vocabulary() -> str:
    """The byte-level BPE vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    placed = ring_shards.shard_documents(read_table(spark, root, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return host_text.main_text(read_table(spark, root, "pages"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    return factor_quality.classify(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                                   byte_language.held_out(), threshold=0.3)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document: three-word shingles, at most 3 bits apart."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), distance=3, shingle=3)


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to token files, and what these hold when read back."""
    return token_files.round_trip(read_table(spark, root, "documents"), vocabulary(), END_ID)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), vocabulary(), END_ID, 1024)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text facts of every document and whether the rules keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    judged = quality_rules.judge(staged(quality_rules.text_facts(docs), "facts"))
    return judged.select("doc_id", *quality_rules.FACTS, "base_failed", "kept", "quality")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    return byte_language.identify(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched among all."""
    vectors = read_table(spark, root, "embeddings")
    return small_world.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document when sources are mixed by their target weights."""
    return mixing.mixed_order(read_table(spark, root, "documents"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that score highest for the words of each benchmark passage."""
    return stratified_search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Places of passwords, keys and tokens in every document, and a digest of what the base rules find."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents"))
    base = F.filter("secrets", lambda s: s["rule"] < len(secret_scan.BASE_RULES))
    counts = [secret_scan.of_rule(n).alias(f"n_{rule.kind}") for n, rule in enumerate(secret_scan.BASE_RULES)]
    return found.select("doc_id", *counts, F.sha2(secret_scan.written(base), 256).alias("base_sha256"),
                        secret_scan.written(F.col("secrets")).alias("spans"))


# Weights of the sources that are mixed by fixed targets; every other source has the weight 1.
SOURCE_WEIGHTS = {"src0": "5", "src1": "2", "src2": "0.01"}


def weighted_source_order(spark: SparkSession, root: str) -> DataFrame:
    """Every document's position when sources are mixed by fixed weights, one document at a time."""
    placed = mixing.mixed_order(read_table(spark, root, "documents"), SOURCE_WEIGHTS, block_rows=1)
    return placed.select("doc_id", "source", F.col("place").alias("pos"))

"""From raw documents to packed training sequences.

Each stage takes all documents that the stage before it kept. Its result is
written as Parquet and read again before the next one. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusloom.llm import byte_language, mixing, packing, quality_rules, queries, simhash
from corpusloom.llm.shared import staged
from corpusloom.session import read_table


def good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter or without a clear language."""
    return byte_language.keep_identified(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs, distance=3, shingle=3)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Order documents so that sources mix by their target weights."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode documents and pack them into sequences of 1,024 tokens, in the order in which they are stored."""
    placed = mixing.stored_positions(docs, ["doc_id", "text"], "position")
    return packing.pack_documents(placed, queries.vocabulary(), queries.END_ID, 1024, order="position")


STAGES = [
    ("quality rules", good_text),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), "stage")
    return STAGES[-1][1](spark, docs, root)

"""From records to the arrays that a model is trained on, and back.

Every job encodes a text once and stores its ids. Splits, order and offsets are then
worked out on small rows of keys and lengths, and ids move once, to the array file
that holds them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.operators import splits
from corpusloom.operators.ordering import prefix_scan, rank_by, width_bucket
from corpusloom.operators.pieces import piece_ids, piece_text
from corpusloom.operators.ranges import cut_at_grid
from corpusloom.plans import prepare
from corpusloom.plans.corpus_jobs import tokenize_offsets_real, web_documents
from corpusloom.session import fresh_dir, read_table
from corpusloom.sources import arrays, corpus, jsonl
from corpusloom.sources.files import write_whole

CHUNK_TOKENS = 2048


def _key(keys: Sequence[str]) -> F.Column:
    """One string for a document's keys, which fixes its place in seeded orders."""
    return F.concat_ws("\u0000", *[F.col(k).cast("string") for k in keys]).alias("_doc_key")


def encode_records(records: DataFrame, piece_vocab: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Encode ``text`` once into ``path``: ``keys``, their joint ``_doc_key``, other columns, ``ids`` and ``len``.

    Where ``text`` is null, ``ids`` and ``len`` are null.
    """
    others = [c for c in records.columns if c != "text"]
    records.select(*others, _key(keys), piece_ids("text", piece_vocab).alias("ids")).withColumn(
        "len", F.array_size("ids").cast("long")).write.parquet(path)
    return records.sparkSession.read.parquet(path)


def set_aside_without_text(encoded: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """List the encoded records that had no text, by ``columns``, under ``path/without_text``; returns the others."""
    encoded.where("len is null").select(*columns).write.parquet(os.path.join(path, "without_text"))
    return encoded.where("len is not null")


def write_split_arrays(encoded: DataFrame, placed: DataFrame, path: str, aliases: dict[str, str] | None = None) -> dict:
    """Write the ids of ``encoded`` where ``placed`` (``_doc_key, split, start, len``) puts them; returns the list of splits."""
    rows = encoded.select("_doc_key", "ids").join(placed.select("_doc_key", "split", "start"), "_doc_key")
    # one row for each split, from the places alone
    totals = dict(map(tuple, placed.groupBy("split").agg(F.max(F.col("start") + F.col("len"))).collect()))
    return arrays.write_arrays(rows.select("split", "start", "ids"), path, aliases=aliases, totals=totals)


def records_to_arrays(records: DataFrame, piece_vocab: DataFrame, keys: Sequence[str], path: str, val_ratio: float = 0.0005,
                      finetune_ratio: float | None = 0.167, seed: int = 2357) -> DataFrame:
    """Split, encode and write records (``keys``, ``text``) as one array for each split under ``path/arrays``.

    Records without text are left out and listed under ``path/without_text``. Returns each record's ``split``, ``start``, ``len`` and the SHA-256 of its ids as read back from
    the arrays. ``test`` has the same array as ``validation`` and no rows of its own.
    """
    spark = records.sparkSession
    encoded = set_aside_without_text(encode_records(records, piece_vocab, keys, os.path.join(path, "encoded")), keys, path)
    labelled = splits.split_holdout(encoded.select(*keys, "_doc_key", "len"), "_doc_key", val_ratio, seed, finetune_ratio)
    prepare.lay_out(labelled).write.parquet(os.path.join(path, "documents"))
    placed = spark.read.parquet(os.path.join(path, "documents"))
    write_split_arrays(encoded, placed, os.path.join(path, "arrays"), {"test": "validation"})
    place = [*keys, "split", "start", "len"]
    stored = arrays.read_documents(spark, os.path.join(path, "arrays"), placed, place)
    return stored.select(*place, arrays.ids_sha256("ids").alias("sha256"))


def jsonl_to_arrays(spark: SparkSession, paths: Sequence[str], piece_vocab: DataFrame, path: str, **ratios) -> DataFrame:
    """JSON-lines files to split arrays under ``path``; see :func:`records_to_arrays`.

    A record is known by its file's name and its line there, so the split stays the
    same wherever the files lie; names must differ. Records without text are left
    out and listed under ``path/without_text``.
    """
    if len({os.path.basename(p) for p in paths}) < len(paths):
        raise ValueError("two input files have the same name")
    read = jsonl.read_jsonl(spark, paths).withColumn("file", F.element_at(F.split("file", "/"), -1))
    return records_to_arrays(read.select("file", "line", "text"), piece_vocab, ["file", "line"], path, **ratios)


def prepare_configuration(spark: SparkSession, folder: str, config: str, piece_vocab: DataFrame, path: str, id_col: str,
                          val_ratio: float = 0.0005, seed: int = 2357) -> DataFrame:
    """Prepare one configuration of a stored data set: one array for each split under ``path/arrays``.

    Splits stay as they ship, in ``id_col`` order. If no validation ships, a part of ``train`` is
    held out, and both are then in a seeded order; it is also the test split where
    none ships. Rows without text are set aside under ``path/without_text``. Without training
    rows, ``path/left_out.json`` says so and there are no arrays and no rows. Returns
    ``id_col``, ``split``, ``start`` and ``len``.
    """
    rows = corpus.load_corpus(spark, folder, config, f"{id_col} long, text string")
    encoded = encode_records(rows, piece_vocab, [id_col], os.path.join(path, "encoded"))
    encoded = set_aside_without_text(encoded, [id_col, "split"], path)
    lengths = encoded.select(id_col, "_doc_key", "split", "len")
    counts = dict(map(tuple, lengths.groupBy("split").count().collect()))
    train, ships = counts.get("train", 0), "validation" in counts
    if train <= (0 if ships else splits.holdout_size(val_ratio, train)):
        write_whole(os.path.join(path, "left_out.json"), json.dumps({"configuration": config, "reason": "no rows to train on"}))
        return spark.createDataFrame([], f"{id_col} long, split string, start long, len long")
    if ships:
        ordered = rank_by(lengths, id_col, ["split"])
    else:
        held = splits.split_holdout(lengths.where("split = 'train'").drop("split"), id_col, val_ratio, seed)
        ordered = held.unionByName(rank_by(lengths.where("split != 'train'"), id_col, ["split"]))
    prepare.lay_out(ordered).write.parquet(os.path.join(path, "documents"))
    placed = spark.read.parquet(os.path.join(path, "documents"))
    write_split_arrays(encoded, placed, os.path.join(path, "arrays"), None if "test" in counts else {"test": "validation"})
    return placed.select(id_col, "split", "start", "len")


def decoded_documents(spark: SparkSession, path: str, documents: DataFrame, piece_vocab: DataFrame,
                      keys: Sequence[str]) -> DataFrame:
    """The texts of documents (``keys, split, start, len``), decoded from the arrays under ``path``."""
    stored = arrays.read_documents(spark, path, documents, [*keys, "split"])
    return stored.select(*keys, "split", piece_text("ids", piece_vocab).alias("text"))


def decode_split_arrays(spark: SparkSession, root: str) -> DataFrame:
    """The web recipe's documents written as arrays and read back from them as text.

    Documents whose text comes back different, other than by U+2581 turned into a
    space, are listed under ``differing/``.
    """
    path, vocab, keys = fresh_dir(spark, "split-arrays"), read_table(spark, root, "piece_vocab"), ["shard", "line_no"]
    # texts are compared by hashes, taken while the lines are parsed
    docs = web_documents(read_table(spark, root, "shard_lines")).withColumn("wanted", F.xxhash64(F.translate("text", "▁", " ")))
    encoded = encode_records(docs, vocab, keys, os.path.join(path, "encoded"))
    labelled = splits.split_holdout(encoded.select(*keys, "_doc_key", "len"), "_doc_key", val_ratio=0.05, seed=2357)
    prepare.lay_out(labelled).write.parquet(os.path.join(path, "documents"))
    placed = spark.read.parquet(os.path.join(path, "documents"))
    write_split_arrays(encoded, placed, os.path.join(path, "arrays"))
    decoded_documents(spark, os.path.join(path, "arrays"), placed, vocab, keys).write.parquet(os.path.join(path, "texts"))
    texts = spark.read.parquet(os.path.join(path, "texts"))
    (texts.select(*keys, "split", F.xxhash64("text").alias("found")).join(encoded.select(*keys, "wanted"), keys, "full")
     .where(~F.col("found").eqNullSafe(F.col("wanted"))).select(*keys, "split").write.parquet(os.path.join(path, "differing")))
    return texts


def chunk_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents in every 2,048-token chunk of the web recipe's streams, and where they lie in it."""
    placed = tokenize_offsets_real(spark, root)
    return cut_at_grid(placed, CHUNK_TOKENS, "chunk").select(
        "split", "chunk", "shard", "line_no", (F.col("at") - F.col("chunk") * CHUNK_TOKENS).cast("int").alias("chunk_from"),
        (F.col("at") - F.col("start")).alias("doc_from"), F.col("n").cast("int").alias("n"))


def hold_out_tokens(lengths: DataFrame, id_col: str, share: tuple[int, int], seed: int = 2357) -> DataFrame:
    """Hold out the first documents of a seeded order until they have ``share`` (a fraction) of all tokens.

    ``lengths`` has ``id_col`` and ``len``. Adds ``pos``, the place in the order, and ``split``.
    """
    part, whole = share
    total = lengths.agg(F.coalesce(F.sum("len"), F.lit(0))).first()[0]
    ordered = splits.seeded_shuffle_pos(lengths, id_col, seed, out="pos")
    before = prefix_scan(ordered, ["pos"], width_bucket("pos", prepare.POS_BUCKET), pos=None, sum_of="len", start="_before")
    held = F.col("_before").cast("decimal(38,0)") * whole < F.lit(part).cast("decimal(38,0)") * F.lit(total)
    return before.withColumn("split", F.when(held, F.lit("validation")).otherwise(F.lit("train"))).drop("_before")


def split_by_token_budget(spark: SparkSession, root: str) -> DataFrame:
    """Validation documents held out until they have 2.5% of all tokens; the rest is for training."""
    docs = web_documents(read_table(spark, root, "shard_lines"))
    path = fresh_dir(spark, "piece-lengths")
    ids = piece_ids("text", read_table(spark, root, "piece_vocab"))
    docs.select("shard", "line_no", _key(["shard", "line_no"]), F.size(ids).cast("long").alias("len")).write.parquet(path)
    return hold_out_tokens(spark.read.parquet(path), "_doc_key", (1, 40)).select("shard", "line_no", "pos", "split", "len")

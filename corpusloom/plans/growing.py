"""A prepared corpus that grows: earlier documents keep their place, and a text is encoded once.

Ids are stored by the content of the text, so only texts that no earlier document
has are encoded, however many documents repeat them. New documents follow the old
ones of their split in arrays of their own, and one commit makes them visible.

Under the corpus's folder, each extension has ``texts/`` (hash, ids and length of
each new text), ``documents/`` and ``arrays/``. ``commits/`` lists extensions with the tokens that
they added to each split and the totals since.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.operators import splits
from corpusloom.operators.pieces import piece_ids
from corpusloom.plans import prepare
from corpusloom.sources import arrays
from corpusloom.sources.commits import CommitLog

HASH = ["h1", "h2"]


def _tables(spark: SparkSession, path: str, part: str) -> DataFrame | None:
    """One table of all committed extensions; none before the first."""
    found = [os.path.join(path, e["extension"], part) for e in CommitLog(os.path.join(path, "commits")).entries()]
    return spark.read.option("mergeSchema", "false").parquet(*found) if found else None


def prepared_documents(spark: SparkSession, path: str) -> DataFrame | None:
    """All documents of the corpus: their keys, ``extension`` (from 1), ``split``, ``start``, ``len`` and their text's hash."""
    return _tables(spark, path, "documents")


def grow_corpus(docs: DataFrame, piece_vocab: DataFrame, path: str, keys: Sequence[str], val_ratio: float = 0.05,
                seed: int = 2357) -> dict:
    """Add the documents (``keys``, ``text``) that the corpus under ``path`` does not have yet; returns the new commit's entry.

    Of all documents, old and new, ``val_ratio`` is then held out: as many new ones as
    that takes become ``validation``, by a seeded order, the others ``train``. A run that
    stops adds nothing, and running again without new documents changes nothing.
    """
    spark, keys = docs.sparkSession, list(keys)
    commits = CommitLog(os.path.join(path, "commits"))
    while True:
        entries = commits.entries()
        entry = _write_growth(spark, docs, piece_vocab, path, keys, val_ratio, seed, entries)
        if entry is None:
            return entries[-1] if entries else {}
        if commits.add(len(entries) + 1, entry):
            return entry


def _write_growth(spark, docs, piece_vocab, path, keys, val_ratio, seed, entries) -> dict | None:
    extension = f"extensions/{uuid.uuid4().hex}"
    folder = os.path.join(path, extension)
    held, texts = prepared_documents(spark, path), _tables(spark, path, "texts")
    n_held = held.count() if held is not None else 0

    hashed = docs.where("text is not null").select(*keys, "text", F.xxhash64("text").alias("h1"),
                                                   F.xxhash64(F.lit(1), "text").alias("h2"))
    new = hashed if held is None else hashed.join(held.select(*keys), keys, "left_anti")
    new.select(*keys, *HASH).write.parquet(os.path.join(folder, "added"))
    added = spark.read.parquet(os.path.join(folder, "added"))
    n_new = added.count()
    if not n_new:
        return None

    # each text that is new to the corpus is encoded once
    unseen = added.select(*HASH).distinct()
    if texts is not None:
        unseen = unseen.join(texts.select(*HASH), HASH, "left_anti")
    once = hashed.select(*HASH, "text").join(unseen, HASH).dropDuplicates(HASH)
    once.select(*HASH, piece_ids("text", piece_vocab).alias("ids")).withColumn("len", F.size("ids").cast("long")).write.parquet(
        os.path.join(folder, "texts"))
    mine = spark.read.parquet(os.path.join(folder, "texts"))
    texts = mine if texts is None else texts.unionByName(mine)

    held_out = splits.holdout_size(val_ratio, n_held + n_new) - splits.holdout_size(val_ratio, n_held)
    key = F.concat_ws("\u0000", *[F.col(k).cast("string") for k in keys])
    ranked = splits.seeded_shuffle_pos(added.join(texts.select(*HASH, "len"), HASH).withColumn("_doc_key", key), "_doc_key", seed,
                                       n_rows=n_new)
    chosen = F.col("_gpos") < held_out
    labelled = ranked.withColumn("split", F.when(chosen, F.lit("validation")).otherwise(F.lit("train"))).withColumn(
        "pos", F.when(chosen, F.col("_gpos")).otherwise(F.col("_gpos") - held_out))
    before = {s: facts["total"] for s, facts in entries[-1]["splits"].items()} if entries else {}
    base = F.coalesce(*[F.when(F.col("split") == s, F.lit(n)) for s, n in before.items()], F.lit(0)).cast("long")
    prepare.lay_out(labelled).select(
        *keys, F.lit(len(entries) + 1).alias("extension"), "split", (F.col("start") + base).alias("start"), "len",
        *HASH).write.parquet(os.path.join(folder, "documents"))

    placed = spark.read.parquet(os.path.join(folder, "documents")).select(*HASH, "split", (F.col("start") - base).alias("start"))
    written = arrays.write_arrays(placed.join(texts.select(*HASH, "ids"), HASH).select("split", "start", "ids"),
                                  os.path.join(folder, "arrays"))
    facts = {s: {"added": written.get(s, {}).get("n_tokens", 0), "first": before.get(s, 0)} for s in {*before, *written}}
    return {"extension": extension, "texts_encoded": mine.count(),
            "splits": {s: {**f, "total": f["first"] + f["added"]} for s, f in sorted(facts.items())}}

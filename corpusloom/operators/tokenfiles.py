"""Reports over stored token files: counts, integrity, id ranges, frequent ids.

A stored file is a set of segments ``(file_name, tokenizer, dtype, start,
ids)``. Retried writes repeat a segment exactly and empty segments share a
start with the next one; :func:`corpusloom.operators.segments.clean_segments`
removes both before anything is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusloom.operators.ordering import width_bucket
from corpusloom.operators.segments import (INT16_MAX, INT16_MIN, START_BUCKET_TOKENS, UINT16_MAX, canonical_segments,
                                           chunk_stream, clean_segments, concat_streams, count_where, narrow_dtype,
                                           segment_facts)


def full_vocab(specs: DataFrame) -> DataFrame:
    """``tokenizer, full_vocab, eos_id`` where the full size counts added tokens."""
    return specs.select("tokenizer", (F.col("base_vocab") + F.col("added_tokens")).alias("full_vocab"), "eos_id")


def token_counts(token_files: DataFrame, specs: DataFrame) -> DataFrame:
    """Per file: clean segments, tokens and end-of-sequence ids (each segment's tokenizer's EOS)."""
    known = token_files.join(full_vocab(specs).select("tokenizer", "eos_id"), "tokenizer", "left")
    per_seg = segment_facts(known, _e=count_where("ids", lambda x: x == F.col("eos_id")))
    return per_seg.groupBy("file_name").agg(
        F.min("tokenizer").alias("tokenizer"),
        F.count(F.lit(1)).alias("n_segments"),
        F.sum("n_ids").cast("long").alias("n_tokens"),
        F.coalesce(F.sum("_e"), F.lit(0)).cast("long").alias("n_eos"))


def validate_ids(token_files: DataFrame, specs: DataFrame) -> DataFrame:
    """Per file: largest id and counts of ids outside the vocabulary or the narrow types."""
    known = token_files.join(full_vocab(specs).select("tokenizer", "full_vocab"), "tokenizer", "left")
    per_seg = segment_facts(
        known, _max=F.array_max("ids"), _neg=count_where("ids", lambda x: x < 0),
        _oov=count_where("ids", lambda x: x >= F.col("full_vocab")),
        _o16=count_where("ids", lambda x: x > INT16_MAX), _ou16=count_where("ids", lambda x: x > UINT16_MAX))
    per = per_seg.groupBy("file_name").agg(
        F.min("tokenizer").alias("tokenizer"),
        F.max("_max").alias("max_id"), F.sum("_neg").cast("long").alias("n_negative"),
        F.sum("_oov").cast("long").alias("n_out_of_vocab"), F.sum("_o16").cast("long").alias("n_over_int16"),
        F.sum("_ou16").alias("_ou16"))
    return per.select("file_name", "tokenizer", "max_id", "n_negative", "n_out_of_vocab", "n_over_int16",
                      ((F.col("n_negative") == 0) & (F.col("_ou16") == 0)).alias("fits_uint16"),
                      ((F.col("n_over_int16") == 0) & (F.col("n_negative") == 0)).alias("fits_int16"))


def cast_report(token_files: DataFrame, specs: DataFrame) -> DataFrame:
    """Per file: the narrowest id type its tokenizer needs, the stored type, and whether ids fit."""
    per = token_files.groupBy("file_name").agg(
        F.min("tokenizer").alias("tokenizer"), F.min("dtype").alias("stored_dtype"),
        F.max(F.array_max("ids")).alias("_max"), F.min(F.array_min("ids")).alias("_min"))
    j = per.join(full_vocab(specs).select("tokenizer", "full_vocab"), "tokenizer", "left")
    chosen = narrow_dtype(F.col("full_vocab"))
    fits = F.when(chosen == "uint16", F.coalesce((F.col("_min") >= 0) & (F.col("_max") <= UINT16_MAX),
                                                 F.lit(True))).otherwise(F.lit(True))
    return j.select("file_name", "tokenizer", F.col("full_vocab").cast("int"), chosen.alias("chosen_dtype"),
                    "stored_dtype", (chosen == F.col("stored_dtype")).alias("matches"), fits.alias("fits"))


def integrity(token_files: DataFrame) -> DataFrame:
    """Per file: do the stored segments tile ``[0, total)`` without gap, overlap or conflict?

    After setting aside empty and exactly repeated rows, consecutive
    segments in start order are compared: a start beyond the previous end is
    a gap, before it an overlap. Distinct segments sharing a start are
    conflicts. The previous end crosses bucket borders through a small
    per-bucket table, so no file is ever one task.
    """
    base = token_files.withColumn("_len", F.size("ids").cast("long"))
    per_file_raw = base.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"),
                                                 F.count_if(F.col("_len") == 0).alias("n_empty"))
    distinct = clean_segments(base).select("file_name", "start", "ids", "_len")
    n_distinct = distinct.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n_distinct"))
    conflicts = (distinct.groupBy("file_name", "start").agg(F.count(F.lit(1)).alias("_k"))
                 .groupBy("file_name").agg(F.sum(F.col("_k") - 1).alias("n_conflicts")))

    # one segment per start (the first by ids) for the tiling walk
    firsts = distinct.groupBy("file_name", "start").agg(F.min(F.struct("ids", "_len")).alias("_s")).select(
        "file_name", "start", F.col("_s._len").alias("_len"))
    firsts = firsts.withColumn("_bkt", width_bucket("start", START_BUCKET_TOKENS)).withColumn(
        "_end", F.col("start") + F.col("_len"))
    last_in_bucket = firsts.groupBy("file_name", "_bkt").agg(F.max(F.struct("start", "_end")).alias("_last"))
    earlier = Window.partitionBy("file_name").orderBy("_bkt")
    prev_bucket_end = last_in_bucket.select("file_name", "_bkt",
                                            F.lag(F.col("_last._end")).over(earlier).alias("_prev_bucket_end"))
    inside = Window.partitionBy("file_name", "_bkt").orderBy("start")
    walked = (firsts.withColumn("_prev_in", F.lag("_end").over(inside))
              .join(prev_bucket_end, ["file_name", "_bkt"])
              .withColumn("_expected", F.coalesce(F.col("_prev_in"), F.col("_prev_bucket_end"), F.lit(0))))
    per_walk = walked.groupBy("file_name").agg(
        F.count_if(F.col("start") > F.col("_expected")).alias("n_gaps"),
        F.count_if(F.col("start") < F.col("_expected")).alias("n_overlaps"),
        F.max(F.struct("start", "_end"))["_end"].alias("total"))

    out = (per_file_raw.join(n_distinct, "file_name", "left").join(conflicts, "file_name", "left")
           .join(per_walk, "file_name", "left"))
    nonempty_rows = F.col("n_rows") - F.col("n_empty")
    return out.select(
        "file_name", "n_rows", "n_empty",
        (nonempty_rows - F.coalesce(F.col("_n_distinct"), F.lit(0))).cast("long").alias("n_repeats"),
        F.coalesce(F.col("n_gaps"), F.lit(0)).cast("long").alias("n_gaps"),
        F.coalesce(F.col("n_overlaps"), F.lit(0)).cast("long").alias("n_overlaps"),
        F.coalesce(F.col("n_conflicts"), F.lit(0)).cast("long").alias("n_conflicts"),
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"),
    ).withColumn("ok", (F.col("n_gaps") == 0) & (F.col("n_overlaps") == 0) & (F.col("n_conflicts") == 0))


def file_chunks(token_files: DataFrame, size: int = 2048) -> DataFrame:
    """Each file's stream cut into chunks of ``size`` ids: ``file_name, chunk, start, ids``."""
    canon = canonical_segments(token_files)
    return chunk_stream(canon, size, ["file_name"]).select("file_name", "chunk", "start", "ids")


def train_streams(token_files: DataFrame, prefix: str = "train") -> DataFrame:
    """Per tokenizer, the files whose base name starts with ``prefix``, joined in name order."""
    canon = canonical_segments(token_files)
    base_name = F.element_at(F.split("file_name", "/"), -1)
    chosen = canon.where(base_name.startswith(prefix))
    joined = concat_streams(chosen, "file_name", ["tokenizer"])
    return joined.select("tokenizer", "file_name", "start", "ids")


def file_streams(token_files: DataFrame) -> DataFrame:
    """Per file: tokenizer, stored type, stream length, range of ids and ids above 32,767 of its clean segments."""
    per_seg = segment_facts(token_files, dtype=F.col("dtype"), max_id=F.array_max("ids"), min_id=F.array_min("ids"),
                            over=count_where("ids", lambda x: x > INT16_MAX))
    return per_seg.groupBy("file_name").agg(
        F.min("tokenizer").alias("tokenizer"), F.min("dtype").alias("dtype"),
        F.sum("n_ids").cast("long").alias("n_tokens"), F.max("max_id").alias("max_id"), F.min("min_id").alias("min_id"),
        F.sum("over").cast("long").alias("n_over_int16"))


def with_copies(token_files: DataFrame) -> DataFrame:
    """Non-empty segments (``tokenizer, ids``) with ``copies``, how often each is stored.

    Copies are found by hash, so only keys are grouped. The few segments that have
    some are joined back, which leaves the arrays where they are read while these
    are few enough to send to all tasks.
    """
    key = ["file_name", "start", "n_ids", "_h1", "_h2"]
    keyed = token_files.where(F.size("ids") > 0).select(
        "file_name", "start", "tokenizer", "ids", F.size("ids").alias("n_ids"), F.xxhash64("ids").alias("_h1"), F.hash("ids").alias("_h2"))
    repeated = keyed.groupBy(*key).agg(F.count("*").alias("copies")).where("copies > 1")
    return keyed.join(repeated, key, "left").select("tokenizer", "ids", F.coalesce("copies", F.lit(1)).alias("copies"))


def id_frequencies(token_files: DataFrame) -> DataFrame:
    """Occurrences of every id per tokenizer over the clean streams.

    Ids are exploded and counted in the same stage, so only per-task
    partial counts (bounded by the vocabulary) are shuffled, never tokens.
    """
    return (with_copies(token_files).select("tokenizer", "copies", F.explode("ids").alias("id"))
            .groupBy("tokenizer", "id", "copies").agg(F.count("*").alias("n"))
            .groupBy("tokenizer", "id").agg(F.sum(F.expr("n div copies")).alias("n")))


def top_ids(token_files: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent ids per tokenizer (ties by smaller id) and their share."""
    freq = id_frequencies(token_files)
    totals = Window.partitionBy("tokenizer")
    ranked = (freq.withColumn("share", F.col("n") / F.sum("n").over(totals))
              .withColumn("rank", F.row_number().over(Window.partitionBy("tokenizer")
                                                      .orderBy(F.col("n").desc(), F.col("id")))))
    return ranked.where(F.col("rank") <= k).select("tokenizer", F.col("rank").cast("int"), "id",
                                                   F.col("n").cast("long"), "share")


def _sketch(counters: int):
    """Task function: at most ``counters`` ids of each tokenizer with counts, the tokens seen, and how much a count may lack.

    Whenever there are more ids than counters, all counts are lowered until enough
    of them reach zero. What was taken off in all is the most that any count lacks.
    Everything that it uses is inside it, so workers need no copy of this package.
    """
    import pyarrow as pa

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        held: dict[str, list] = {}
        for batch in batches:
            ids, copies = batch.column("ids"), batch.column("copies").to_numpy()
            at, values = ids.offsets.to_numpy(), ids.values.to_numpy()
            weights = np.repeat(1 / copies, np.diff(at))
            names = np.array(batch.column("tokenizer").to_pylist(), dtype=object)
            for name in set(names):
                own = np.repeat(names == name, np.diff(at))
                known, counts, total, lowered = held.get(name, (np.empty(0, np.int64), np.empty(0), 0.0, 0.0))
                both, where = np.unique(np.append(known, values[at[0]:at[-1]][own]), return_inverse=True)
                counts = np.bincount(where, np.append(counts, weights[own]), len(both))
                if len(both) > counters:
                    cut = np.partition(counts, -counters - 1)[-counters - 1]
                    both, counts, lowered = both[counts > cut], counts[counts > cut] - cut, lowered + cut
                held[name] = [both, counts, total + weights[own].sum(), lowered]
        for name, (known, counts, total, lowered) in held.items():
            # the row without an id carries the totals
            yield pa.RecordBatch.from_arrays([
                pa.array([name] * (len(known) + 1), pa.string()), pa.array([*known.tolist(), None], pa.int32()),
                pa.array([*counts.tolist(), total]), pa.array([0.0] * len(known) + [lowered])], ["tokenizer", "id", "n", "lacks"])

    return sketch


def heavy_hitters(token_files: DataFrame, min_share: float = 0.01, slack: float = 0.05, counters: int = 8192) -> DataFrame:
    """Ids whose share of their tokenizer's tokens is at least about ``min_share``, with an estimate of it.

    Every task keeps ``counters`` counts for each tokenizer, whatever the size of the
    vocabulary and the data, and only these are added up. A share is at most
    ``1 / counters`` too low. Ids are reported from ``min_share * (1 - slack / 2)`` up, so
    every id at ``min_share`` is reported and none far below it.
    """
    if 1 / counters > min_share * slack / 4:
        raise ValueError(f"{counters} counters are too few for shares of {min_share} within {slack}")
    found = with_copies(token_files).mapInArrow(_sketch(counters), "tokenizer string, id int, n double, lacks double")
    summed = found.groupBy("tokenizer", "id").agg(F.sum("n").alias("n"), F.sum("lacks").alias("lacks"))
    totals = summed.where("id is null").select("tokenizer", F.col("n").alias("total"), F.col("lacks").alias("lacking"))
    # a count lacks between nothing and all that was taken off
    share = (F.col("n") + F.col("lacking") / 2) / F.col("total")
    return (summed.where("id is not null").join(totals, "tokenizer").withColumn("share", share)
            .where(F.col("share") >= min_share * (1 - slack / 2)).select("tokenizer", "id", "share"))


def compact_refusals(token_files: DataFrame) -> DataFrame:
    """Files that cannot be stored as int16, with their largest and smallest id."""
    streams = file_streams(token_files)
    return streams.where((F.col("max_id") > INT16_MAX) | (F.col("min_id") < INT16_MIN)).select(
        "file_name", "max_id", "min_id")


def compact_chunks(token_files: DataFrame, size: int = 2048) -> DataFrame:
    """Chunks of every file that fits int16, with ids as 16-bit values; other files are refused."""
    refused = compact_refusals(token_files).select("file_name")
    fitting = token_files.join(refused, "file_name", "left_anti")
    chunks = file_chunks(fitting, size)
    return chunks.select("file_name", "chunk", "start", F.col("ids").cast("array<smallint>").alias("ids"))

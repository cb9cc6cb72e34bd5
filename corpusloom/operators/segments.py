"""Token segment tables: cleaning, exact offsets, chunking, unions and checks.

A *segment table* holds one token stream per group (a split, a stored file):
rows ``(group..., start, ids)`` that, sorted by ``start``, tile ``[0, total)``.
Documents, batches and fixed-size chunks are all segments, so every operator
here takes and returns this one shape and never one row per token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusloom.operators.ordering import prefix_scan, width_bucket
from corpusloom.session import fresh_dir

# Order buckets for stored segments: start offsets div 2^20 tokens.
START_BUCKET_TOKENS = 1 << 20

INT16_MIN, INT16_MAX = -32768, 32767
UINT16_MAX = 65535
INT32_MIN, INT32_MAX = -(1 << 31), (1 << 31) - 1


def clean_segments(segments: DataFrame, file_col: str = "file_name", ids_col: str = "ids") -> DataFrame:
    """Drop empty segments and keep one copy of rows repeated exactly.

    Exact repeats (same file, start and ids) come from retried writes.
    """
    non_empty = segments.where(F.size(ids_col) > 0)
    return non_empty.dropDuplicates([file_col, "start", ids_col])


def segment_facts(segments: DataFrame, **facts: Column) -> DataFrame:
    """Facts of every clean segment (see :func:`clean_segments`): ``file_name, tokenizer, start, n_ids`` and ``facts``.

    The arrays are reduced to facts and a 96-bit hash where they are read, and
    repeats are found by the hash, so no token is shuffled.
    """
    rows = segments.where(F.size("ids") > 0).select(
        "file_name", "tokenizer", "start", F.size("ids").cast("long").alias("n_ids"),
        F.xxhash64("ids").alias("_h1"), F.hash("ids").alias("_h2"), *[c.alias(name) for name, c in facts.items()])
    return rows.dropDuplicates(["file_name", "start", "n_ids", "_h1", "_h2"]).drop("_h1", "_h2")


def stream_offsets(segments: DataFrame, group: Sequence[str] = ("file_name",), ids_col: str = "ids",
                   order: Sequence[str] = ("start",), bucket_tokens: int = START_BUCKET_TOKENS,
                   out: str = "offset") -> DataFrame:
    """Exact 64-bit offset of every segment in its group's stream.

    The stream is the segments' ids in ``order`` (ties by ids); the offset is
    the sum of the lengths of all earlier segments of the group, computed with
    the two-level prefix scan so a huge group never lands in one task.
    """
    first = order[0]
    bucket = width_bucket(F.col(first), bucket_tokens)
    with_len = segments.withColumn("_len", F.size(ids_col).cast("long"))
    out_df = prefix_scan(with_len, [*order, ids_col], bucket, list(group), pos=None, sum_of="_len", start=out)
    return out_df.drop("_len")


def canonical_segments(token_files: DataFrame) -> DataFrame:
    """Clean segments of each stored file, with their exact stream offset as ``start``.

    Output: ``file_name, tokenizer, dtype, start, n_ids, ids``; ``(file_name,
    start)`` is unique and the rows of a file tile ``[0, total)``.
    """
    spark = token_files.sparkSession
    key = ["file_name", "start", "n_ids", "_h1", "_h2"]
    keyed = token_files.where(F.size("ids") > 0).select(
        "file_name", "tokenizer", "dtype", "start", "ids", F.size("ids").cast("long").alias("n_ids"),
        F.xxhash64("ids").alias("_h1"), F.hash("ids").alias("_h2"))
    # repeats and offsets follow from small rows, one for each segment; arrays move once at most
    copies = keyed.groupBy(*key).agg(F.count("*").alias("_copies"))
    path = fresh_dir(spark, "segment-offsets")
    prefix_scan(copies, ["start", "n_ids", "_h1", "_h2"], width_bucket("start", START_BUCKET_TOKENS), ["file_name"], pos=None,
                sum_of="n_ids", start="_offset").write.parquet(path)
    placed = keyed.join(spark.read.parquet(path), key)
    once = placed.where("_copies = 1").unionByName(placed.where("_copies > 1").dropDuplicates(key))
    return once.select("file_name", "tokenizer", "dtype", F.col("_offset").alias("start"), "n_ids", "ids")


def split_at_grid(segments: DataFrame, size: int, group: Sequence[str] = ("file_name",), ids_col: str = "ids",
                  start_col: str = "start", chunk_col: str = "chunk") -> DataFrame:
    """Slice every segment at the grid ``k * size`` of its stream: ``group..., chunk, at, piece``.

    ``segments`` must carry exact offsets in ``start_col``. Rows stay
    pieces of segments, never whole chunks, so writers can append them in
    ``at`` order without building a chunk in memory.
    """
    if size <= 0:
        raise ValueError("chunk size must be positive")
    g = list(group)
    n = F.lit(size).cast("long")
    s = F.col(start_col).cast("long")
    length = F.size(ids_col).cast("long")
    pieces = (segments.where(F.size(ids_col) > 0)
              .select(*g, s.alias("_s"), F.col(ids_col).alias("_ids"), length.alias("_l"))
              .withColumn(chunk_col, F.explode(F.sequence(F.floor(F.col("_s") / n).cast("long"),
                                                          F.floor((F.col("_s") + F.col("_l") - 1) / n).cast("long")))))
    lo = F.greatest(F.col("_s"), F.col(chunk_col) * n)
    hi = F.least(F.col("_s") + F.col("_l"), (F.col(chunk_col) + 1) * n)
    piece = F.slice("_ids", (lo - F.col("_s") + 1).cast("int"), (hi - lo).cast("int"))
    return pieces.select(*g, chunk_col, lo.alias("at"), piece.alias("piece"))


def chunk_stream(segments: DataFrame, size: int, group: Sequence[str] = ("file_name",), ids_col: str = "ids",
                 start_col: str = "start", chunk_col: str = "chunk") -> DataFrame:
    """Cut each group's stream into chunks of ``size`` ids, ignoring segment boundaries.

    ``segments`` must carry exact offsets in ``start_col`` (see
    :func:`stream_offsets`). The pieces of a chunk (:func:`split_at_grid`)
    are gathered and joined in offset order. A chunk holds at most ``size``
    ids, so no group is unbounded. The short last chunk is kept; empty
    chunks never appear.
    """
    g = list(group)
    pieces = split_at_grid(segments, size, group, ids_col, start_col, chunk_col)
    joined = pieces.groupBy(*g, chunk_col).agg(
        F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("_ps"))
    return joined.select(*g, chunk_col, (F.col(chunk_col) * F.lit(size).cast("long")).alias("start"),
                         F.flatten(F.transform("_ps", lambda p: p["piece"])).alias(ids_col))


def concat_streams(segments: DataFrame, member_col: str, group: Sequence[str] = (),
                   length_col: str = "n_ids") -> DataFrame:
    """Ordered union of streams: each member's offsets shifted by the members before it.

    ``segments`` holds ``(group..., member, start, ids)`` with exact offsets per
    member. Members are joined in ``member_col`` order within ``group``;
    duplicates of content stay and no separator is added. The totals table has
    one row per member, and its running sum is a window over that small table.
    """
    g = list(group)
    with_len = segments.withColumn("_len", F.size("ids").cast("long"))
    totals = with_len.groupBy(*g, member_col).agg(F.sum("_len").alias("_total"))
    before = Window.partitionBy(*g).orderBy(member_col).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*g, member_col, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    return (with_len.join(bases, [*g, member_col])
            .withColumn("start", (F.col("start") + F.col("_base")).cast("long"))
            .drop("_len", "_base"))


def count_equal(ids: str | Column, value: Column) -> Column:
    """Number of elements of ``ids`` equal to ``value``."""
    ids = F.col(ids) if isinstance(ids, str) else ids
    return F.size(F.filter(ids, lambda x: x == value)).cast("long")


def count_where(ids: str | Column, pred) -> Column:
    """Number of elements of ``ids`` for which ``pred(x)`` holds."""
    ids = F.col(ids) if isinstance(ids, str) else ids
    return F.size(F.filter(ids, pred)).cast("long")


def narrow_dtype(full_vocab: Column) -> Column:
    """Narrowest stored id type for a vocabulary: uint16 below 65,536 ids, else int32."""
    return F.when(full_vocab < F.lit(UINT16_MAX + 1), F.lit("uint16")).otherwise(F.lit("int32"))


def cast_ids(ids: str | Column, dtype: str) -> Column:
    """Cast an id array to a stored type, failing on any id outside its range.

    ``dtype`` is ``int16``, ``uint16`` or ``int32``. Spark has no unsigned
    type, so uint16 ids stay 32-bit integers after the range check.
    """
    ids = F.col(ids) if isinstance(ids, str) else ids
    lo, hi, target = {"int16": (INT16_MIN, INT16_MAX, "array<smallint>"),
                      "uint16": (0, UINT16_MAX, "array<int>"),
                      "int32": (INT32_MIN, INT32_MAX, "array<int>")}[dtype]
    fits = F.forall(ids, lambda x: (x >= lo) & (x <= hi))
    return F.when(fits | ids.isNull(), ids.cast(target)).otherwise(
        F.raise_error(F.lit(f"token id outside the {dtype} range")).cast(target))

"""Global order on a DataFrame: exact positions and running sums without one task.

A token stream is positional: every document has a 0-based position and an
exact 64-bit start offset inside its split. ``Window.partitionBy("split")``
would send a whole split to one task, so every prefix computation here runs in
two levels:

1. a *bucket* column that is monotone in the order (rows of a smaller bucket
   come first) cuts each group into many independent slices;
2. a small table of per-bucket totals is scanned in bucket order (it has one
   row per bucket, bounded by the bucket count, not by the data);
3. each row gets its bucket's base plus a window result inside its bucket.

Totals are joined back on (group, bucket); the joined side is an aggregate, so
adaptive execution broadcasts it when its measured size is small and falls
back to a shuffle join when it is not. Buckets keep a hot group (one split,
one file, one store holding a third of all rows) spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of hex digits of an md5 order key used as its bucket when the row count
# is not known: 16 bits give 65,536 buckets.
HASH_BUCKET_HEX_DIGITS = 4

# Rows per bucket that bucket counts are sized for when the row count is known:
# a bucket is one window partition, so this bounds the rows one task sorts.
ROWS_PER_BUCKET = 100_000


def hex_digits_for(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hex digits of a hash bucket that give about ``rows_per_bucket`` rows per bucket (2 to 8)."""
    digits = 2
    while digits < 8 and n_rows / (16 ** digits) > rows_per_bucket:
        digits += 1
    return digits


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def seeded_key(seed: int, tag: str, *id_cols: str | Column) -> Column:
    """Pseudo-random, repeatable order key: md5 hex of ``"<seed>:<tag>:<id...>"``.

    It depends only on the seed, the tag and the id values, never on
    partitioning or input order. Ties (impossible for distinct ids unless md5
    collides) are broken by the ids themselves wherever the key is used.
    """
    parts: list[Column] = [F.lit(f"{seed}:{tag}:")]
    for i, c in enumerate(id_cols):
        if i:
            parts.append(F.lit(":"))
        parts.append((F.col(c) if isinstance(c, str) else c).cast("string"))
    return F.md5(F.concat(*parts))


def hash_bucket(key: str | Column, hex_digits: int = HASH_BUCKET_HEX_DIGITS) -> Column:
    """Bucket of an md5 hex key: its leading hex digits as a number (monotone in the key)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.conv(F.substring(key, 1, hex_digits), 16, 10).cast("long")


def width_bucket(value: str | Column, width: int) -> Column:
    """Bucket ``value div width`` for a non-negative, roughly uniform numeric order column."""
    value = F.col(value) if isinstance(value, str) else value
    return F.floor(value / F.lit(width)).cast("long")


def range_bucket(df: DataFrame, value: str, n_buckets: int | None = None,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> Column:
    """Bucket for any numeric order column: equal-width ranges between its min and max.

    One small aggregate finds the range and the row count; without
    ``n_buckets`` there are about ``rows_per_bucket`` rows per bucket (at
    least 4,096 buckets), so the buckets grow with the data. The bucket is
    then plain arithmetic, monotone in the value, so every branch of the
    plan sees the same buckets. Positions stay exact however the values
    cluster; clustering only affects how evenly the buckets fill.
    """
    row = df.agg(F.min(F.col(value)).alias("lo"), F.max(F.col(value)).alias("hi"),
                 F.count(F.col(value)).alias("n")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return F.lit(0).cast("long")
    if n_buckets is None:
        n_buckets = max(4096, -(-int(row["n"]) // rows_per_bucket))
    width = max(1, -(-(int(hi) - int(lo) + 1) // n_buckets))
    return F.floor((F.col(value) - F.lit(int(lo))) / F.lit(width)).cast("long")


def prefix_scan(
    df: DataFrame,
    order: Sequence[str | Column],
    bucket: Column,
    partition_by: Sequence[str] = (),
    pos: str | None = "pos",
    sum_of: str | Column | None = None,
    start: str = "start",
) -> DataFrame:
    """Add exact 0-based ``pos`` and/or exclusive running sum ``start`` in ``order``.

    ``pos`` counts earlier rows and ``start`` sums ``sum_of`` over earlier rows,
    both within ``partition_by``. ``bucket`` must be monotone in ``order``.
    Rows tied in ``order`` are numbered in an arbitrary but consistent way, so
    callers pass a total order (e.g. key, then id).
    """
    pb = list(partition_by)
    keyed = df.withColumn("_bkt", bucket)
    value = None
    if sum_of is not None:
        value = F.col(sum_of) if isinstance(sum_of, str) else sum_of
        keyed = keyed.withColumn("_val", value.cast("long"))

    aggs = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        aggs.append(F.sum("_val").alias("_s"))
    totals = keyed.groupBy(*pb, "_bkt").agg(*aggs)
    before = Window.partitionBy(*pb).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        *pb,
        "_bkt",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base_n"),
        *([F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_base_s")] if value is not None else []),
    )

    inside = Window.partitionBy(*pb, "_bkt").orderBy(*_cols(order))
    out = keyed
    if pos is not None:
        out = out.withColumn("_in_n", F.row_number().over(inside) - 1)
    if value is not None:
        running = inside.rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn("_in_s", F.coalesce(F.sum("_val").over(running), F.lit(0)))
    # null-safe on the group columns: a null group (no source, no split) is a group of its own
    renamed = bases.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(pb)],
                           *[c for c in bases.columns if c not in pb])
    on = [out[c].eqNullSafe(renamed[f"_g{i}"]) for i, c in enumerate(pb)]
    out = out.join(renamed.withColumnRenamed("_bkt", "_bkt_b"), [*on, out["_bkt"] == F.col("_bkt_b")], "inner")
    out = out.drop(*[f"_g{i}" for i in range(len(pb))], "_bkt_b")
    if pos is not None:
        out = out.withColumn(pos, (F.col("_base_n") + F.col("_in_n")).cast("long"))
    if value is not None:
        out = out.withColumn(start, (F.col("_base_s") + F.col("_in_s")).cast("long"))
    return out.drop("_bkt", "_val", "_in_n", "_in_s", "_base_n", "_base_s")


def seeded_shuffle(df: DataFrame, id_col: str, seed: int, tag: str = "split", partition_by: Sequence[str] = (),
                   pos: str = "pos", n_rows: int | None = None) -> DataFrame:
    """Give every row a repeatable pseudo-random 0-based position ``pos``.

    The order is the md5 key of (seed, tag, id), ties by id; it does not depend
    on partitioning, input order or any other column. ``id_col`` must be unique
    and non-null within ``partition_by``.
    """
    key = seeded_key(seed, tag, id_col)
    keyed = df.withColumn("_key", key)
    digits = hex_digits_for(n_rows) if n_rows is not None else HASH_BUCKET_HEX_DIGITS
    out = prefix_scan(keyed, ["_key", id_col], hash_bucket("_key", digits), partition_by, pos=pos)
    return out.drop("_key")


def rank_by(df: DataFrame, order_col: str, partition_by: Sequence[str] = (), pos: str = "pos",
            n_buckets: int | None = None, ties: Sequence[str] = ()) -> DataFrame:
    """Exact 0-based rank of an integer ``order_col`` (unique within ``partition_by``, or ordered by ``ties`` where equal)."""
    bucket = range_bucket(df, order_col, n_buckets)
    return prefix_scan(df, [order_col, *ties], bucket, partition_by, pos=pos)


def largest_before(df: DataFrame, order: str, bucket: Column, partition_by: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` of all earlier rows in ``order`` within ``partition_by``, null if there is none.

    Two levels as in :func:`prefix_scan`: buckets of the order carry what was
    largest before them, so no group is one task. Null values are passed over.
    """
    pb = list(partition_by)
    keyed = df.withColumn("_bkt", bucket)
    earlier = Window.partitionBy(*pb).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = keyed.groupBy(*pb, "_bkt").agg(F.max(value).alias("_top")).select(
        *pb, "_bkt", F.max("_top").over(earlier).alias("_carried"))
    inside = Window.partitionBy(*pb, "_bkt").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (keyed.withColumn("_inside", F.max(value).over(inside)).join(carried, [*pb, "_bkt"])
            .withColumn(out, F.coalesce("_inside", "_carried")).drop("_bkt", "_inside", "_carried"))

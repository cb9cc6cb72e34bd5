"""Exact, seeded train / validation / finetune splits and split aliases.

A holdout of ratio r over N documents has exactly ``ceil(r * N)`` members,
computed in double precision (so 0.07 x 100 gives 8, as in Python). Members
are the first positions of one seeded shuffle: validation first, then
finetune, then train, each rebased to start at 0. ``randomSplit`` is not used,
because its sizes and members change with the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusloom.operators.ordering import (HASH_BUCKET_HEX_DIGITS, hash_bucket, hex_digits_for, prefix_scan, rank_by,
                                          seeded_key)

DEFAULT_VAL_RATIO = 0.0005
DEFAULT_SEED = 2357


class SplitError(ValueError):
    """The input cannot be split as asked."""


def holdout_size(ratio: float, n: int) -> int:
    """``ceil(ratio * n)`` in double precision; an integer ratio >= 1 is a row count."""
    if isinstance(ratio, int) and ratio >= 1:
        return int(ratio)
    return int(math.ceil(float(ratio) * n))


def split_counts(n: int, val_ratio: float, finetune_ratio: float | None = None) -> dict[str, int]:
    """Sizes of validation, finetune and train for ``n`` documents."""
    v = holdout_size(val_ratio, n)
    f = holdout_size(finetune_ratio, n - v) if finetune_ratio is not None else 0
    return {"validation": v, "finetune": f, "train": n - v - f}


def _check_sizes(n: int, v: int) -> None:
    if n < 2:
        raise SplitError(f"need at least two documents to hold out a validation split, got {n}")
    if v <= 0 or v >= n:
        raise SplitError(f"validation size {v} leaves an empty side of {n} documents")


def split_holdout(df: DataFrame, id_col: str, val_ratio: float = DEFAULT_VAL_RATIO, seed: int = DEFAULT_SEED,
                  finetune_ratio: float | None = None, n: int | None = None) -> DataFrame:
    """Label every row ``validation``, ``finetune`` or ``train`` and number it within its split.

    Adds ``split`` and ``pos``. ``id_col`` must be unique and non-null. ``n``
    (the row count) is counted when not given.
    """
    if n is None:
        n = df.count()
    sizes = split_counts(n, val_ratio, finetune_ratio)
    v, f = sizes["validation"], sizes["finetune"]
    _check_sizes(n, v)
    if finetune_ratio is not None and (f <= 0 or f >= n - v):
        raise SplitError(f"finetune size {f} leaves an empty side of {n - v} train documents")
    ranked = seeded_shuffle_pos(df, id_col, seed, n_rows=n)
    g = F.col("_gpos")
    split = (F.when(g < v, F.lit("validation"))
             .when(g < v + f, F.lit("finetune"))
             .otherwise(F.lit("train")))
    pos = (F.when(g < v, g).when(g < v + f, g - v).otherwise(g - v - f)).cast("long")
    return ranked.withColumn("split", split).withColumn("pos", pos).drop("_gpos")


def seeded_shuffle_pos(df: DataFrame, id_col: str, seed: int, partition_by: Sequence[str] = (),
                       out: str = "_gpos", n_rows: int | None = None) -> DataFrame:
    """Position of each row in the seeded shuffle used by the splits.

    With the row count known, the hash buckets are sized to hold about
    :data:`ROWS_PER_BUCKET` rows each.
    """
    keyed = df.withColumn("_key", seeded_key(seed, "split", id_col))
    digits = hex_digits_for(n_rows) if n_rows is not None else HASH_BUCKET_HEX_DIGITS
    return prefix_scan(keyed, ["_key", id_col], hash_bucket("_key", digits), partition_by, pos=out).drop("_key")


def split_shipped(df: DataFrame, id_col: str, split_col: str = "split", val_ratio: float = DEFAULT_VAL_RATIO,
                  seed: int = DEFAULT_SEED, finetune_ratio: float | None = None) -> DataFrame:
    """Books-style split of a table that may ship its own splits.

    Shipped ``validation`` and ``test`` rows never move. If no row is
    ``validation``, ``ceil(val_ratio * T)`` of the T train rows become
    validation; then ``ceil(finetune_ratio * R)`` of the remaining R train rows
    become finetune. Returns every row with ``split`` and ``pos`` (0-based
    within its split; shipped splits are numbered by id).
    """
    counts = {r[0]: r[1] for r in df.groupBy(split_col).count().collect()}
    if not counts.get("train") and not counts.get("validation"):
        raise SplitError("the source has neither a train nor a validation split")
    t = counts.get("train", 0)
    need_val = not counts.get("validation")
    v = holdout_size(val_ratio, t) if need_val else 0
    if need_val:
        _check_sizes(t, v)
    f = holdout_size(finetune_ratio, t - v) if finetune_ratio is not None else 0

    train = df.where(F.col(split_col) == "train")
    ranked = seeded_shuffle_pos(train, id_col, seed)
    g = F.col("_gpos")
    new_split = (F.when(g < v, F.lit("validation"))
                 .when(g < v + f, F.lit("finetune"))
                 .otherwise(F.lit("train")))
    base = F.when(g < v, F.lit(0)).when(g < v + f, F.lit(v)).otherwise(F.lit(v + f))
    train_out = (ranked.withColumn("_new", new_split)
                 .withColumn("_order", (g - base).cast("long"))
                 .drop("_gpos"))
    # shipped rows keep their split; they are numbered by id after any moved-in
    # validation rows (there are none when validation ships)
    shipped = (df.where(F.col(split_col) != "train")
               .withColumn("_new", F.col(split_col)))
    shipped = rank_by(shipped, id_col, ["_new"], pos="_order")
    out = train_out.unionByName(shipped)
    return out.withColumn(split_col, F.col("_new")).withColumnRenamed("_order", "pos").drop("_new")


def alias_splits(df: DataFrame, aliases: dict[str, str] | None = None, val_only: bool = False,
                 split_col: str = "split", present: set[str] | None = None) -> DataFrame:
    """Expose splits under extra names without storing their rows twice.

    ``aliases`` maps a new split to an existing one (default test ->
    validation). A split that is already present wins over its alias. With
    ``val_only`` the train rows are replaced by the validation rows.
    """
    aliases = {"test": "validation"} if aliases is None else aliases
    if present is None:
        present = {r[0] for r in df.select(split_col).distinct().collect()}
    out = df
    if val_only:
        out = out.where(F.col(split_col) != "train").unionByName(
            df.where(F.col(split_col) == "validation").withColumn(split_col, F.lit("train")))
    for dst, src in aliases.items():
        if dst in present:
            continue
        out = out.unionByName(df.where(F.col(split_col) == src).withColumn(split_col, F.lit(dst)))
    return out

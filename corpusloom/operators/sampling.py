"""Exact, repeatable samples without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusloom.operators.ordering import HASH_BUCKET_HEX_DIGITS, hash_bucket, hex_digits_for, prefix_scan, seeded_key


def sample_size(n: int, one_in: int) -> int:
    """``ceil(n / one_in)`` in integers."""
    return -(-n // one_in)


def sample_exact(df: DataFrame, id_col: str, one_in: int = 20, seed: int = 0, k: int | None = None,
                 n: int | None = None, pos: str = "pos") -> DataFrame:
    """Exactly ``k = ceil(N / one_in)`` rows (or the given ``k``), in draw order ``pos``.

    The draw order is the md5 key of (seed, id), so members and order depend
    only on the seed and the ids, never on partitioning. ``id_col`` must be
    unique. Positions are exact global ranks, so large samples need no
    driver-side sort or limit.
    """
    if k is None:
        if n is None:
            n = df.count()
        k = sample_size(n, one_in)
    keyed = df.withColumn("_key", seeded_key(seed, "sample", id_col))
    digits = hex_digits_for(n) if n is not None else HASH_BUCKET_HEX_DIGITS
    ranked = prefix_scan(keyed, ["_key", id_col], hash_bucket("_key", digits), (), pos=pos)
    return ranked.where(F.col(pos) < F.lit(k)).drop("_key")

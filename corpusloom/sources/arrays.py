"""Token arrays of a corpus: one array for each split, written in parallel and read by range or document.

A split's array is stored as NPY files of :data:`ARRAY_IDS` ids, named
``<split>/<number>.npy``. Joined in order they are one flat array. Each document's
offset is known before anything is written, so all files are written at the
same time, by tasks that each receive just the ids of their file.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.operators.ranges import read_ranges
from corpusloom.operators.segments import split_at_grid
from corpusloom.sources.files import read_token_export, write_files, write_whole

# Ids in one file of an array, and in one row when arrays are read.
ARRAY_IDS = 1 << 24
READ_IDS = 1 << 14

SPLITS_NAME = "splits.json"


def write_arrays(placed: DataFrame, path: str, dtype: str = "uint16", aliases: dict[str, str] | None = None,
                 array_ids: int = ARRAY_IDS, totals: dict[str, int] | None = None) -> dict[str, dict]:
    """Write every split of ``placed`` (``split, start, ids``) as NPY files under ``path``.

    ``start`` is where a document's ids begin in its split; the rows of a split tile its
    array. ``aliases`` names further splits that hold the same as another one. The
    list of splits with type and token total is written last, as ``splits.json``, and
    returned. An id that ``dtype`` cannot hold stops the job. Callers that know every split's
    number of ids give it as ``totals``; otherwise ``placed`` is computed once more to find it.
    """
    if totals is None:
        # one row for each split
        ends = placed.groupBy("split").agg(F.max(F.col("start") + F.size("ids")).alias("total"))
        totals = {r["split"]: r["total"] for r in ends.collect()}
    if aliases:
        names = F.array("split", *[F.when(F.col("split") == of, F.lit(alias)) for alias, of in aliases.items()])
        placed = placed.withColumn("split", F.explode(F.array_compact(names)))
    counts = totals | {alias: totals[of] for alias, of in (aliases or {}).items() if of in totals}
    left = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])[F.col("split")] - F.col("part") * array_ids
    files = split_at_grid(placed, array_ids, ["split"], chunk_col="part").select(
        F.format_string("%s/%08d.npy", "split", "part").alias("name"), "at", F.col("piece").alias("data"),
        F.least(left, F.lit(array_ids)).cast("long").alias("n_total"))
    write_files(files, path, "at", payload="ids", header="npy", dtype=dtype)
    splits = {split: {"dtype": dtype, "n_tokens": n} for split, n in sorted(counts.items())}
    write_whole(os.path.join(path, SPLITS_NAME), json.dumps(splits, indent=1))
    return splits


def read_arrays(spark: SparkSession, path: str) -> DataFrame:
    """The arrays under ``path`` as rows ``(split, start, ids)`` of :data:`READ_IDS` ids.

    A filter on ``split`` and ``start`` opens only the files that hold such rows.
    """
    return read_token_export(spark, path, READ_IDS).withColumnRenamed("file_name", "split")


def read_documents(spark: SparkSession, path: str, documents: DataFrame, keys: list[str]) -> DataFrame:
    """The ids of documents (``split, start, len`` and ``keys``) as the arrays under ``path`` hold them."""
    return read_ranges(read_arrays(spark, path), documents, ["split"], keys, READ_IDS)


def ids_sha256(ids: str, dtype: str = "<u2") -> Column:
    """Lower-case SHA-256 of an id array as little-endian integers."""
    import hashlib

    import pyarrow as pa

    def digest(lists: pa.Array) -> pa.Array:
        import numpy as np

        at, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype(np.dtype(dtype))
        return pa.array([hashlib.sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(at, at[1:])], pa.string())

    digest.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(digest, "string")(F.col(ids))

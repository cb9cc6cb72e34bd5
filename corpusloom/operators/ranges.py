"""Ranges of a stream: cut at a grid, matched with other ranges, and read from stored segments.

A range is ``(group..., start, len)`` in the stream of its group. Two tables of
ranges are matched through the cells of a grid, so the join is an equality on
the cell, not a comparison of all pairs. A range that is much longer than a cell
becomes many rows, which spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut_at_grid(ranges: DataFrame, size: int, cell: str = "cell") -> DataFrame:
    """One row for each range and grid cell that it reaches into.

    Adds the cell's number, ``at`` (where in the stream the part begins) and ``n`` (its
    length). Empty ranges give no rows.
    """
    if size <= 0:
        raise ValueError("cell size must be positive")
    end = F.col("start") + F.col("len")
    cells = ranges.where("len > 0").withColumn(cell, F.explode(F.sequence(
        F.floor(F.col("start") / size).cast("long"), F.floor((end - 1) / size).cast("long"))))
    at = F.greatest(F.col("start"), F.col(cell) * size)
    return cells.withColumns({"at": at.cast("long"), "n": (F.least(end, (F.col(cell) + 1) * size) - at).cast("long")})


def overlaps(left: DataFrame, right: DataFrame, group: Sequence[str], size: int) -> DataFrame:
    """Every pair of ranges that share a part of their group's stream, once, with that part.

    The result has the columns of both sides (``group`` once, ``start`` and ``len`` as
    ``left_start``, ``left_len``, ``right_start``, ``right_len``), ``at`` and ``n``. Other names
    must differ between the sides. ``size`` should be near the usual length of a range.
    """
    def cells(ranges: DataFrame, side: str) -> DataFrame:
        return cut_at_grid(ranges, size).drop("at", "n").withColumnsRenamed({"start": f"{side}_start", "len": f"{side}_len"})

    at = F.greatest("left_start", "right_start")
    end = F.least(F.col("left_start") + F.col("left_len"), F.col("right_start") + F.col("right_len"))
    pairs = cells(left, "left").join(cells(right, "right"), [*group, "cell"])
    # long ranges meet in several cells; the pair counts where the shared part begins
    return (pairs.withColumns({"at": at, "n": end - at})
            .where((F.col("n") > 0) & (F.floor(F.col("at") / size) == F.col("cell"))).drop("cell"))


def read_ranges(segments: DataFrame, ranges: DataFrame, group: Sequence[str], keys: Sequence[str], size: int) -> DataFrame:
    """The ids of every range: ``keys`` and ``ids``.

    ``segments`` holds the stream as rows ``(group..., start, ids)`` that begin at multiples
    of ``size``, as token files are read. ``keys`` tell ranges apart. Ids are cut out of a
    segment where it is read, so only those of the ranges move.
    """
    cut = cut_at_grid(ranges, size).select(*group, *[k for k in keys if k not in group], "cell", "at", "n")
    stored = segments.select(*group, F.floor(F.col("start") / size).cast("long").alias("cell"), "ids")
    parts = cut.join(stored, [*group, "cell"]).select(
        *keys, "at", F.slice("ids", (F.col("at") - F.col("cell") * size + 1).cast("int"), F.col("n").cast("int")).alias("part"))
    read = parts.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("at", "part"))).alias("parts"))
    return read.select(*keys, F.flatten(F.transform("parts", lambda p: p["part"])).alias("ids")).unionByName(
        ranges.where("len = 0").select(*keys, F.array().cast("array<int>").alias("ids")))

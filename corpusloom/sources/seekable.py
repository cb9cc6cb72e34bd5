"""Compressed shards that many tasks can read at once: independent frames with an index.

A shard is one zstd file. It consists of frames that each hold whole lines and can be
decompressed alone; any zstd reader that knows nothing of them reads the whole text.
Beside each file lies ``<name>.frames.jsonl``, which says where every frame is and
which lines it has.

Frames are compressed by many tasks. Their sizes say where each one belongs in its
file, so they are then written into place at the same time as well, and no task
has to handle a whole shard.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.operators.ordering import prefix_scan, range_bucket
from corpusloom.session import fresh_dir, ship_package
from corpusloom.sources.files import write_files

FRAME_BYTES = 1 << 20
INDEX_SUFFIX = ".frames.jsonl"

FRAME = "shard string, frame long, first_line long, n_lines long, start long, n_bytes long, sha256 string"


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each frame from sorted lines ``(shard, frame, pos, start, line)``; a frame may span batches."""
    import zstandard

    key, facts, text = None, None, []

    def frame() -> pa.RecordBatch:
        raw = "".join(text).encode()
        row = {"shard": key[0], "frame": key[1], "first_line": facts[0], "n_lines": len(text), "start": facts[1],
               "n_bytes": len(raw), "sha256": hashlib.sha256(raw).hexdigest(), "data": zstandard.compress(raw)}
        return pa.RecordBatch.from_pylist([row], pa.schema(
            [("shard", pa.string()), *[(c, pa.int64()) for c in ("frame", "first_line", "n_lines", "start", "n_bytes")],
             ("sha256", pa.string()), ("data", pa.binary())]))

    for batch in batches:
        for shard, number, pos, start, line in zip(*(c.to_pylist() for c in batch.columns)):
            if (shard, number) != key:
                if key:
                    yield frame()
                key, facts, text = (shard, number), (pos, start), []
            text.append(line + "\n")
    if key:
        yield frame()


def write_seekable_shards(lines: DataFrame, path: str, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write the lines (``shard, line_no, line``) of each shard as ``path/<shard>`` with an index beside it.

    Lines follow in ``line_no`` order, each with one newline. A line belongs to the frame in
    whose stretch of ``frame_bytes`` bytes of text it begins, so a frame is as long as
    these and its last line at most. Returns one row for each frame: ``shard, frame,
    first_line, n_lines, start, n_bytes, sha256``.
    """
    spark = lines.sparkSession
    ship_package(spark)
    sized = lines.select("shard", "line_no", "line", (F.octet_length("line") + 1).cast("long").alias("size"))
    placed = prefix_scan(sized, ["line_no"], range_bucket(sized, "line_no"), ["shard"], pos="pos", sum_of="size", start="start")
    numbered = placed.withColumn("frame", F.floor(F.col("start") / frame_bytes).cast("long"))
    staged = fresh_dir(spark, "frames")
    (numbered.repartition("shard", "frame").sortWithinPartitions("shard", "frame", "line_no")
     .select("shard", "frame", "pos", "start", "line").mapInArrow(_compress, FRAME + ", data binary").write.parquet(staged))
    frames = spark.read.parquet(staged)

    # where each frame begins in its file, from the sizes alone
    sizes = frames.select("shard", "frame", F.octet_length("data").cast("long").alias("stored"))
    offsets = staged + "-offsets"
    prefix_scan(sizes, ["frame"], F.floor(F.col("frame") / 100_000), ["shard"], pos=None, sum_of="stored", start="offset").write.parquet(offsets)
    offsets = spark.read.parquet(offsets)
    draft = F.concat("shard", F.lit("." + os.path.basename(staged)))
    _put(frames.join(offsets, ["shard", "frame"]).select(draft.alias("name"), "offset", "data"), path)

    # the index comes last but for the name under which the file is found
    index = frames.drop("data").join(offsets, ["shard", "frame"])
    write_files(index.select(F.concat("shard", F.lit(INDEX_SUFFIX)).alias("name"), "frame", F.to_json(F.struct(
        "frame", "first_line", "n_lines", "start", "n_bytes", "sha256", "offset", "stored")).alias("data")), path, "frame")
    _rename(frames.select("shard", draft.alias("draft")).distinct(), path)
    return frames.drop("data")


def _put(frames: DataFrame, path: str) -> None:
    """Write every frame at its offset. Doing it twice changes nothing, so tasks can be repeated."""

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, offset, data in zip(*(c.to_pylist() for c in batch.columns)):
                target = os.path.join(path, name)
                os.makedirs(os.path.dirname(target), exist_ok=True)
                handle = os.open(target, os.O_WRONLY | os.O_CREAT, 0o644)
                try:
                    while data:
                        done = os.pwrite(handle, data, offset)
                        offset, data = offset + done, data[done:]
                    os.fsync(handle)
                finally:
                    os.close(handle)
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["n"])

    frames.mapInArrow(put, "n long").agg(F.sum("n")).collect()


def _rename(drafts: DataFrame, path: str) -> None:
    """Give finished files their names."""

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, draft in zip(*(c.to_pylist() for c in batch.columns)):
                if os.path.exists(os.path.join(path, draft)):  # else an earlier try of this task has done it
                    os.replace(os.path.join(path, draft), os.path.join(path, shard))
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["n"])

    drafts.mapInArrow(rename, "n long").agg(F.sum("n")).collect()


def read_seekable_shard(spark: SparkSession, path: str, shard: str, first: int = 0, last: int | None = None) -> DataFrame:
    """Lines of one shard with their positions (``line, value``), each frame read by itself.

    With ``first`` and ``last``, only the frames that hold lines in that range are opened.
    """
    ship_package(spark)
    file = os.path.join(path, shard)
    index = spark.read.schema("first_line long, n_lines long, offset long, stored long").json(file + INDEX_SUFFIX)
    wanted = index.where(F.col("first_line") + F.col("n_lines") > first)
    wanted = wanted if last is None else wanted.where(F.col("first_line") <= last)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        with open(file, "rb") as fh:
            for batch in batches:
                for first_line, n, offset, stored in zip(*(c.to_pylist() for c in batch.columns)):
                    fh.seek(offset)
                    lines = zstandard.decompress(fh.read(stored)).decode().split("\n")[:-1]
                    yield pa.RecordBatch.from_arrays([pa.array(range(first_line, first_line + n), pa.int64()),
                                                      pa.array(lines, pa.string())], ["line", "value"])

    lines = wanted.repartition(F.col("offset")).mapInArrow(read, "line long, value string").where(F.col("line") >= first)
    return lines if last is None else lines.where(F.col("line") <= last)

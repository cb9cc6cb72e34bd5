"""A Spark data source that writes one named file per group of rows, and reads token arrays back.

Writing (format ``corpusloom_files``): every input row carries ``name`` (the
output file name, relative to the target folder) and ``data`` (a text line or
an id array). Rows arrive repartitioned by name and sorted by position, so
one task writes each file front to back. A file is written under a hidden,
attempt-unique name and renamed into place only when complete, so retried or
speculative tasks never expose half a file. When all tasks have succeeded,
the driver writes ``manifest.jsonl`` listing every file with its size and
SHA-256, last.

Payloads:

* ``text``: each ``data`` string is one line, written as UTF-8 with ``\\n``;
* ``ids``: each ``data`` id array is appended in the file's ``dtype``
  (``uint16``, ``int16`` or ``int32``, little-endian), optionally after an NPY
  version 1.0 header for ``n_total`` items.

``compression=zstd`` compresses whole files (one zstd frame per file).

Reading (format ``corpusloom_tokens``): given the ``manifest.jsonl`` of an id
export, each Spark partition reads a range of the original stream with
seek-and-read, never a whole file, and yields fixed-size segments as Arrow
batches.
"""

from __future__ import annotations

import contextlib
import hashlib
import io
import json
import os
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, GreaterThan,
                                    GreaterThanOrEqual, In, InputPartition, LessThan, LessThanOrEqual, WriterCommitMessage)
from pyspark.sql.types import StructType

from corpusloom.session import limit_batches, ship_package

MANIFEST_NAME = "manifest.jsonl"

# Hidden folder of file pieces and the list of pieces a write produced, before files are joined.
PIECES_DIR = ".pieces"
PIECES_LIST = ".pieces.jsonl"

# Bytes of text that a writing task turns into lines at a time.
WRITE_BYTES = 1 << 20

# Little-endian NumPy type codes of the stored id types.
DTYPE_CODES = {"uint16": "<u2", "int16": "<i2", "int32": "<i4"}
ITEM_SIZES = {"uint16": 2, "int16": 2, "int32": 4}


@dataclass
class FilesWritten(WriterCommitMessage):
    files: list[dict] = field(default_factory=list)


def npy_header(dtype: str, n_items: int) -> bytes:
    """NPY version 1.0 header of a 1-D little-endian array, padded as NumPy pads it."""
    import numpy as np

    buf = io.BytesIO()
    np.lib.format.write_array_header_1_0(
        buf, {"descr": DTYPE_CODES[dtype], "fortran_order": False, "shape": (int(n_items),)})
    return buf.getvalue()


class _OpenFile:
    """One output file being written under a temporary name."""

    def __init__(self, root: str, name: str, compression: str, piece: int | None = None):
        self.root, self.name, self.compression, self.piece = root, name, compression, piece
        self.final = os.path.join(root, name) if piece is None else piece_path(root, name, piece)
        folder = os.path.dirname(self.final)
        os.makedirs(folder, exist_ok=True)
        self.tmp = os.path.join(folder, f".{os.path.basename(name)}.{uuid.uuid4().hex}.tmp")
        self.raw = open(self.tmp, "wb")
        self.out = self.raw
        if compression == "zstd":
            import zstandard

            self.out = zstandard.ZstdCompressor().stream_writer(self.raw, closefd=False)
        self.dtype = None
        self.digest = hashlib.sha256()
        self.n_items = 0
        self.n_data_bytes = 0
        self.header_bytes = 0

    def write_header(self, blob: bytes) -> None:
        self.out.write(blob)
        self.header_bytes += len(blob)

    def write(self, blob: bytes, n_items: int) -> None:
        self.out.write(blob)
        self.digest.update(blob)
        self.n_items += n_items
        self.n_data_bytes += len(blob)

    def close(self) -> dict:
        if self.out is not self.raw:
            self.out.close()
        self.raw.flush()
        os.fsync(self.raw.fileno())
        self.raw.close()
        os.replace(self.tmp, self.final)
        out = {"name": self.name, "dtype": self.dtype, "n_items": self.n_items, "data_bytes": self.n_data_bytes,
               "header_bytes": self.header_bytes, "file_bytes": os.path.getsize(self.final),
               "data_sha256": self.digest.hexdigest()}
        if self.piece is not None:
            out["piece"] = self.piece
        return out


class FilesWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.root = options["path"]
        self.payload = options.get("payload", "text")
        self.compression = options.get("compression", "none")
        self.header = options.get("header", "none")
        self.default_dtype = options.get("dtype", "int32")
        self.pieces = options.get("pieces", "false") == "true"

    def write(self, iterator) -> FilesWritten:
        import numpy as np

        done: list[dict] = []
        current: _OpenFile | None = None
        for batch in iterator:
            names = batch.column("name").to_pylist()
            data = batch.column("data")
            dtypes = batch.column("dtype").to_pylist() if "dtype" in batch.schema.names else None
            totals = batch.column("n_total").to_pylist() if "n_total" in batch.schema.names else None
            pieces = batch.column("_piece").to_pylist() if self.pieces else [None] * len(names)
            # runs of equal names inside the batch
            start = 0
            n = len(names)
            while start < n:
                end = start
                while end < n and names[end] == names[start] and pieces[end] == pieces[start]:
                    end += 1
                name, piece = names[start], pieces[start]
                if current is None or current.name != name or current.piece != piece:
                    if current is not None:
                        done.append(current.close())
                    current = _OpenFile(self.root, name, self.compression, piece)
                    if self.payload == "ids":
                        current.dtype = (dtypes[start] if dtypes else None) or self.default_dtype
                        if self.header == "npy":
                            current.write_header(npy_header(current.dtype, totals[start]))
                piece = data.slice(start, end - start)
                if self.payload == "text":
                    rows = max(1, len(piece) * WRITE_BYTES // max(1, piece.nbytes))
                    for at in range(0, len(piece), rows):
                        lines = piece.slice(at, rows).to_pylist()
                        current.write("".join(f"{line}\n" for line in lines).encode("utf-8"), len(lines))
                else:
                    values = np.asarray(piece.flatten().to_numpy(zero_copy_only=False), dtype=np.int64)
                    fits = np.iinfo(DTYPE_CODES[current.dtype])
                    if len(values) and not fits.min <= values.min() <= values.max() <= fits.max:
                        raise ValueError(f"{name} has ids from {values.min()} to {values.max()}, which {current.dtype} cannot hold")
                    blob = values.astype(DTYPE_CODES[current.dtype]).tobytes()
                    current.write(blob, len(values))
                start = end
        if current is not None:
            done.append(current.close())
        return FilesWritten(files=done)

    def commit(self, messages: list[FilesWritten]) -> None:
        rows = [f for m in messages if m is not None for f in m.files]
        os.makedirs(self.root, exist_ok=True)
        if not self.pieces:
            _write_jsonl_last(os.path.join(self.root, MANIFEST_NAME), rows)
            return
        # a file written as one piece is moved into place; files of several pieces are joined later
        by_name: dict[str, list[dict]] = {}
        for r in rows:
            by_name.setdefault(r["name"], []).append(r)
        listed = []
        for name, parts in by_name.items():
            if len(parts) == 1:
                final = os.path.join(self.root, name)
                os.makedirs(os.path.dirname(final), exist_ok=True)
                os.replace(piece_path(self.root, name, parts[0]["piece"]), final)
                _remove_piece_folders(self.root, name)
                parts[0].pop("piece")
            listed.extend(parts)
        _write_jsonl_last(os.path.join(self.root, PIECES_LIST), listed)

    def abort(self, messages: list[FilesWritten]) -> None:
        # completed files of failed jobs stay; no manifest lists them, so readers ignore them
        return None


class FilesDataSource(DataSource):
    """Writes one named file per group of rows; see the module documentation."""

    @classmethod
    def name(cls) -> str:
        return "corpusloom_files"

    def writer(self, schema: StructType, overwrite: bool) -> FilesWriter:
        return FilesWriter(dict(self.options))


@dataclass
class TokenRange(InputPartition):
    """Ranges ``[start, end)`` of one original file, split into segments, and the files holding them."""

    file_name: str
    start: int
    end: int
    segment: int
    pieces: list[dict]


class TokenReader(DataSourceReader):
    def __init__(self, options: dict):
        self.manifest = options["manifest"]
        self.segment = int(options.get("segment_tokens", 65536))
        self.partition_tokens = int(options.get("partition_tokens", 1 << 24))
        self.names: set[str] | None = None
        self.first, self.last = 0, None

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Note which files and starts are asked for, so that no others are opened; Spark filters the rows."""
        for f in filters:
            if isinstance(f, EqualTo | In) and f.attribute == ("file_name",):
                wanted = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.names = wanted if self.names is None else self.names & wanted
            elif getattr(f, "attribute", None) == ("start",):
                if isinstance(f, EqualTo | GreaterThan | GreaterThanOrEqual):
                    self.first = max(self.first, f.value)
                if isinstance(f, EqualTo | LessThan | LessThanOrEqual):
                    self.last = f.value if self.last is None else min(self.last, f.value)
            yield f

    def partitions(self) -> list[TokenRange]:
        # shards are named <original file>/<shard number>.<ext>; offsets follow from their sizes
        folder = os.path.dirname(self.manifest)
        by_file: dict[str, list[dict]] = {}
        with open(self.manifest, encoding="utf-8") as fh:
            for line in fh:
                r = json.loads(line)
                r["path"] = os.path.join(folder, r["name"])
                by_file.setdefault(os.path.dirname(r["name"]), []).append(r)
        parts: list[TokenRange] = []
        step = max(self.segment, (self.partition_tokens // self.segment) * self.segment)
        for file_name, shards in sorted(by_file.items()):
            if self.names is not None and file_name not in self.names:
                continue
            shards.sort(key=lambda r: os.path.basename(r["name"]))
            ends = list(accumulate(s["n_items"] for s in shards))
            for shard, end in zip(shards, ends):
                shard["start"] = end - shard["n_items"]
            # rows begin at multiples of the segment, the first asked for at or before `first`
            stop = ends[-1] if self.last is None else min(ends[-1], (self.last // self.segment + 1) * self.segment)
            for lo in range(self.first // self.segment * self.segment, stop, step):
                hi = min(stop, lo + step)
                pieces = shards[bisect_right(ends, lo):bisect_left(ends, hi) + 1]
                parts.append(TokenRange(file_name, lo, hi, self.segment, pieces))
        return parts

    def read(self, partition: TokenRange | None) -> Iterator:
        import numpy as np
        import pyarrow as pa

        if partition is None:  # no file fits the filters
            return

        def read_span(lo: int, hi: int) -> np.ndarray:
            out = []
            for s in partition.pieces:
                a, b = max(lo, s["start"]), min(hi, s["start"] + s["n_items"])
                if a >= b:
                    continue
                size = ITEM_SIZES[s["dtype"]]
                with open(s["path"], "rb") as fh:
                    fh.seek(s["header_bytes"] + (a - s["start"]) * size)
                    raw = fh.read((b - a) * size)
                out.append(np.frombuffer(raw, dtype=DTYPE_CODES[s["dtype"]]).astype(np.int32))
            return np.concatenate(out) if out else np.zeros(0, np.int32)

        starts, arrays = [], []
        for lo in range(partition.start, partition.end, partition.segment):
            hi = min(partition.end, lo + partition.segment)
            starts.append(lo)
            arrays.append(read_span(lo, hi))
            if len(starts) >= 16:
                yield _token_batch(partition.file_name, starts, arrays, pa, np)
                starts, arrays = [], []
        if starts:
            yield _token_batch(partition.file_name, starts, arrays, pa, np)


def _token_batch(file_name, starts, arrays, pa, np):
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.int32)
    ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))
    return pa.RecordBatch.from_arrays(
        [pa.array([file_name] * len(starts), pa.string()), pa.array(starts, pa.int64()), ids],
        names=["file_name", "start", "ids"])


class TokensDataSource(DataSource):
    """Reads exported id files back by ranges as ``file_name, start, ids``."""

    @classmethod
    def name(cls) -> str:
        return "corpusloom_tokens"

    def schema(self) -> str:
        return "file_name string, start bigint, ids array<int>"

    def reader(self, schema: StructType) -> TokenReader:
        return TokenReader(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make both formats available in ``spark``, and let it hand filters to them."""
    ship_package(spark)
    limit_batches(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(FilesDataSource)
    spark.dataSource.register(TokensDataSource)


def piece_path(root: str, name: str, piece: int) -> str:
    """Where piece ``piece`` of file ``name`` is written before the file is assembled."""
    return os.path.join(root, PIECES_DIR, name, f"{piece:012d}")


def _remove_piece_folders(root: str, name: str) -> None:
    """Remove the emptied piece folders of ``name``, up to the pieces folder and never above it."""
    top = os.path.join(root, PIECES_DIR)
    folder = os.path.dirname(piece_path(root, name, 0))
    while len(folder) >= len(top):
        with contextlib.suppress(OSError):
            os.rmdir(folder)
        folder = os.path.dirname(folder)


def write_whole(path: str, text: str) -> None:
    """Write a small text file under a temporary name, then move it into place."""
    tmp = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.{uuid.uuid4().hex}.tmp")
    with open(tmp, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.replace(tmp, path)


def _write_jsonl_last(path: str, rows: list[dict]) -> None:
    """Write ``rows`` as JSON lines, which appear all at once."""
    ordered = sorted(rows, key=lambda r: (r["name"], r.get("piece", -1)))
    write_whole(path, "".join(json.dumps(r, sort_keys=True) + "\n" for r in ordered))


JOINED_SCHEMA = ("name string, dtype string, n_items bigint, data_bytes bigint, header_bytes bigint, "
                 "file_bytes bigint, data_sha256 string")


def _join_pieces(spark: SparkSession, root: str, compression: str) -> None:
    """Assemble files written as several pieces, then write the manifest, last.

    One task per such file appends its pieces in order by plain byte copy
    (each zstd piece is a complete frame, so the result is a multi-frame
    stream) and digests the uncompressed data; the pieces are then removed.
    """
    listed_path = os.path.join(root, PIECES_LIST)
    with open(listed_path, encoding="utf-8") as fh:
        listed = [json.loads(line) for line in fh]
    done = [r for r in listed if "piece" not in r]
    groups: dict[str, list[dict]] = {}
    for r in listed:
        if "piece" in r:
            groups.setdefault(r["name"], []).append(r)
    if groups:
        def join(batches: Iterator) -> Iterator:
            import pyarrow as pa

            for batch in batches:
                out = []
                for name, parts_json in zip(batch.column("name").to_pylist(), batch.column("parts").to_pylist()):
                    parts = sorted(json.loads(parts_json), key=lambda r: r["piece"])
                    out.append(_join_one(root, name, parts, compression))
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                    ("name", pa.string()), ("dtype", pa.string()), ("n_items", pa.int64()),
                    ("data_bytes", pa.int64()), ("header_bytes", pa.int64()), ("file_bytes", pa.int64()),
                    ("data_sha256", pa.string())]))

        todo = spark.createDataFrame([(k, json.dumps(v)) for k, v in groups.items()], "name string, parts string")
        joined = todo.repartition(len(groups), "name").mapInArrow(join, JOINED_SCHEMA).collect()
        done.extend(r.asDict() for r in joined)
    _write_jsonl_last(os.path.join(root, MANIFEST_NAME), done)
    os.remove(listed_path)


def _join_one(root: str, name: str, parts: list[dict], compression: str) -> dict:
    """Append the pieces of one file in order into the file; return its manifest row."""
    final = os.path.join(root, name)
    os.makedirs(os.path.dirname(final), exist_ok=True)
    tmp = os.path.join(os.path.dirname(final), f".{os.path.basename(final)}.{uuid.uuid4().hex}.tmp")
    digest = hashlib.sha256()
    with open(tmp, "wb") as out:
        for r in parts:
            src = piece_path(root, name, r["piece"])
            with open(src, "rb") as fh:
                for block in iter(lambda: fh.read(1 << 23), b""):
                    out.write(block)
            if compression == "zstd":
                import zstandard

                with open(src, "rb") as fh, zstandard.ZstdDecompressor().stream_reader(
                        fh, read_across_frames=True) as plain:
                    for block in iter(lambda: plain.read(1 << 23), b""):
                        digest.update(block)
            else:
                with open(src, "rb") as fh:
                    for block in iter(lambda: fh.read(1 << 23), b""):
                        digest.update(block)
        out.flush()
        os.fsync(out.fileno())
    os.replace(tmp, final)
    for r in parts:
        os.remove(piece_path(root, name, r["piece"]))
    _remove_piece_folders(root, name)
    return {"name": name, "dtype": parts[0].get("dtype"), "n_items": sum(r["n_items"] for r in parts),
            "data_bytes": sum(r["data_bytes"] for r in parts), "header_bytes": 0,
            "file_bytes": os.path.getsize(final), "data_sha256": digest.hexdigest()}


def write_files(df: DataFrame, path: str, order_col: str, payload: str = "text", compression: str = "none",
                header: str = "none", dtype: str | None = None, n_partitions: int | None = None,
                piece_span: int | None = None) -> DataFrame:
    """Write ``df`` (``name``, ``data``, ``order_col``, optional ``dtype``/``n_total``) as named files.

    With ``piece_span`` (text files only), the rows of one file are cut into
    pieces of ``piece_span`` consecutive ``order_col`` values, written by
    different tasks and joined in order afterwards, so one very large file
    does not serialize and compress in a single task.

    Returns the manifest as a DataFrame: ``name, n_items, data_bytes,
    header_bytes, file_bytes, data_sha256``.
    """
    spark = df.sparkSession
    register(spark)
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keep = ["name", "data"] + [c for c in ("dtype", "n_total") if c in df.columns]
    if piece_span:
        if payload != "text" or header != "none":
            raise ValueError("pieces are for text files without a header")
        piece = F.floor(F.col(order_col) / F.lit(piece_span)).cast("long")
        ordered = (df.withColumn("_piece", piece).repartition(n, "name", "_piece")
                   .sortWithinPartitions("name", "_piece", order_col).select(*keep, "_piece"))
    else:
        ordered = df.repartition(n, "name").sortWithinPartitions("name", order_col).select(*keep)
    writer = (ordered.write.format(FilesDataSource.name()).mode("append").option("path", path)
              .option("payload", payload).option("compression", compression).option("header", header)
              .option("pieces", "true" if piece_span else "false"))
    if dtype:
        writer = writer.option("dtype", dtype)
    writer.save()
    if piece_span:
        _join_pieces(spark, path, compression)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The ``manifest.jsonl`` of a finished write."""
    schema = ("name string, dtype string, n_items bigint, data_bytes bigint, header_bytes bigint, "
              "file_bytes bigint, data_sha256 string")
    return spark.read.schema(schema).json(os.path.join(path, MANIFEST_NAME))


def write_named_text_files(df: DataFrame, out_dir: str, name_col: str, order_col: str, line_col: str,
                           compression: str = "none") -> DataFrame:
    """Write one text file per ``name_col`` value, its ``line_col`` lines in ``order_col`` order."""
    rows = df.select(F.col(name_col).alias("name"), F.col(line_col).alias("data"), F.col(order_col).alias("_o"))
    return write_files(rows, out_dir, "_o", payload="text", compression=compression)


def read_token_export(spark: SparkSession, folder: str, segment_tokens: int = 65536,
                      partition_tokens: int = 1 << 24) -> DataFrame:
    """Read an id export back as ``file_name, start, ids`` segments of ``segment_tokens``, by ranges."""
    register(spark)
    return (spark.read.format(TokensDataSource.name()).option("manifest", os.path.join(folder, MANIFEST_NAME))
            .option("segment_tokens", str(segment_tokens)).option("partition_tokens", str(partition_tokens)).load())

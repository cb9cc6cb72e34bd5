"""Token ids in binary files of separately compressed documents with a shared dictionary.

Short documents compress badly alone. Here they share a zstandard dictionary,
trained on the ids of a sample of documents, so each can be compressed alone and
read without its neighbours.

A folder holds ``dictionary``, with one file, and ``tokens``, whose files in name
order hold all documents in ascending id order. A token file is

* for each document a zstandard frame of its ids as little-endian integers,
* the index: three arrays of little-endian 64-bit integers with the documents'
  ids, the offsets of their frames and their numbers of tokens,
* the tail of 32 bytes: ``TOKENZST``, the first eight bytes of the dictionary's
  SHA-256, the number of documents and the bytes of one token id (64-bit each).

A line break follows each frame, the index with the tail, and the dictionary.
Spark's own writer makes these files, on any file system that it knows, and
publishes them only when their tasks end well.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.llm.shared import staged
from corpusloom.llm.tokens import encoder, send_vocabulary
from corpusloom.session import fresh_dir, ship_package

MAGIC = b"TOKENZST"
TAIL = "<8s8sqq"
TAIL_BYTES = struct.calcsize(TAIL)

DICTIONARY_BYTES = 32_768


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for serialized ids; with too few samples, the samples themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def _hash(dictionary: bytes) -> bytes:
    return hashlib.sha256(dictionary).digest()[:8]


def _write_binary(rows: DataFrame, path: str) -> None:
    """Write the rows' only column, raw bytes, each value followed by a line break."""
    rows.select(F.col(rows.columns[0]).cast("string").alias("value")).write.option("compression", "none").text(path)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 2, id_bytes: int = 2,
                      sample: int = 1000) -> None:
    """Encode all documents, each followed by ``end_id``, into token files under ``path``.

    Null text counts as empty. The dictionary learns from ``sample`` documents
    at most, drawn from the whole table by a hash of their id. Ids that do not fit ``id_bytes`` stop the job.
    """
    spark = docs.sparkSession
    name = send_vocabulary(spark, vocabulary)
    kind, end = f"<u{id_bytes}", np.array([end_id], dtype="<u4").tobytes()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def serialized(texts: list[str | None]) -> Iterator[tuple[int, bytes]]:
        for ids in encoder(name).encode(texts):
            numbers = np.frombuffer(ids + end, dtype="<u4")
            if numbers.max() >= 256 ** id_bytes:
                raise ValueError(f"token id {numbers.max()} does not fit {id_bytes} bytes")
            yield len(numbers), numbers.astype(kind).tobytes()

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([raw for _, raw in serialized(batch.column(1).to_pylist())], pa.binary())], ["ids"])

    # hashes first, so that no texts but the sample's are moved
    key = F.xxhash64("doc_id")
    last = max((r[0] for r in docs.select(key.alias("key")).orderBy("key").limit(sample).collect()), default=0)
    drawn = docs.where(key <= last).limit(sample)
    dictionary = train_dictionary([bytes(r[0]) for r in drawn.mapInArrow(samples, "ids binary").collect()])

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        ids, offsets, counts, at = [], [], [], 0
        for batch in batches:
            out = []
            for n, raw in serialized(batch.column(1).to_pylist()):
                out.append(compress(raw))
                offsets.append(at)
                counts.append(n)
                at += len(out[-1]) + 1
            ids += batch.column(0).fill_null(-1).to_pylist()
            yield pa.record_batch([pa.array(out, pa.binary())], ["value"])
        if ids:
            index = np.array([ids, offsets, counts], dtype="<i8").tobytes()
            yield pa.record_batch([pa.array([index + struct.pack(TAIL, MAGIC, _hash(dictionary), len(ids), id_bytes)], pa.binary())],
                                  ["value"])

    _write_binary(spark.createDataFrame([(bytearray(dictionary),)], "value binary").coalesce(1), f"{path}/dictionary")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    _write_binary(ordered.mapInArrow(frames, "value binary"), f"{path}/tokens")


def read_dictionary(spark: SparkSession, path: str) -> bytes:
    """The dictionary of the token files under ``path``."""
    files = spark.read.format("binaryFile").load(f"{path}/dictionary").where("length > 0")
    return bytes(files.select("content").first()[0])[:-1]


class TokenFile:
    """Documents of one token file, which can be any binary file that can seek."""

    def __init__(self, file: BinaryIO, dictionary: bytes):
        self.file = file
        self.length = file.seek(0, 2)
        file.seek(self.length - TAIL_BYTES - 1)
        magic, known, n, id_bytes = struct.unpack(TAIL, file.read(TAIL_BYTES))
        if magic != MAGIC or known != _hash(dictionary):
            raise ValueError("not a token file, or written with another dictionary")
        self.index_at = self.length - TAIL_BYTES - 1 - 24 * n
        file.seek(self.index_at)
        self.doc_ids, self.offsets, self.counts = np.frombuffer(file.read(24 * n), dtype="<i8").reshape(3, n)
        self.kind = f"<u{id_bytes}"
        self._decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress

    def tokens(self, row: int) -> np.ndarray:
        """Ids of the document in a row of the index; only its frame is read."""
        end = self.offsets[row + 1] if row + 1 < len(self.offsets) else self.index_at
        self.file.seek(int(self.offsets[row]))
        return np.frombuffer(self._decompress(self.file.read(int(end - self.offsets[row]) - 1)), dtype=self.kind)

    def document(self, doc_id: int) -> np.ndarray | None:
        """Ids of a document, or None if the file does not have it."""
        row = int(np.searchsorted(self.doc_ids, doc_id))
        return self.tokens(row) if row < len(self.doc_ids) and self.doc_ids[row] == doc_id else None


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the token files under ``path`` hold: ``(doc_id, start, n_tokens, ids_crc32)``.

    ``start`` counts the tokens of all documents before. ``ids_crc32`` is over
    the ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    dictionary = read_dictionary(spark, path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = TokenFile(pa.BufferReader(content.as_buffer()), dictionary)
                sums = [zlib.crc32(file.tokens(i).astype("<u4").tobytes()) for i in range(len(file.counts))]
                yield pa.record_batch([pa.array([name] * len(sums)), pa.array(file.doc_ids),
                                       pa.array(np.cumsum(file.counts) - file.counts), pa.array(file.counts),
                                       pa.array(sums, pa.int64())], ["file", "doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(f"{path}/tokens").where("length > 0").select("path", "content")
    rows = staged(files.mapInArrow(read, "file string, doc_id long, start long, n_tokens long, ids_crc32 long"), "tokens")
    # one number for each file: files are many rows, so these are few
    before, bases = 0, []
    for name, n in sorted(map(tuple, rows.groupBy("file").agg(F.sum("n_tokens")).collect())):
        bases.append((name, before))
        before += n
    bases = spark.createDataFrame(bases, "file string, base long")
    return rows.join(F.broadcast(bases), "file").select(
        F.when(F.col("doc_id") >= 0, F.col("doc_id")).alias("doc_id"), (F.col("base") + F.col("start")).alias("start"),
        "n_tokens", "ids_crc32")


def round_trip(docs: DataFrame, vocabulary: str, end_id: int = 2) -> DataFrame:
    """Write all documents to new token files in the shared folder and return what they hold."""
    path = fresh_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, vocabulary, end_id)
    return read_token_files(docs.sparkSession, path)

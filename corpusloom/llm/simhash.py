"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it. Fingerprints that differ in few bits are linked, and
documents whose fingerprints are linked, directly or through others, form a
group.

Links are found without comparing all fingerprints. Two fingerprints that
differ in at most ``d`` bits differ in at most one bit in one of their
``d // 2 + 1`` segments. Each fingerprint is filed under each segment's value,
and under every value that results from clearing one set bit of it: of two
segments one bit apart, the one with the extra bit set is then filed under the
other's value too. What meets under a value is compared over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corpusloom.llm.shared import components, staged
from corpusloom.session import ship_package

SEED = 42

# Words hashed at a time, so that a text of any length needs bounded memory.
BLOCK_WORDS = 500_000

# Largest bucket whose fingerprints are compared by shifting the whole batch.
SMALL_BUCKET = 16

# Bits of every byte value, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text; 0 for null and for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Shingles are ``shingle`` consecutive words, or all words of a shorter text.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    total = len(words) - width + 1
    ones = np.zeros((8, 8), dtype=np.int64)
    for at in range(0, total, BLOCK_WORDS):
        part = words[at:min(at + BLOCK_WORDS, total) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64,
                             count=len(part) - width + 1)
        by_place = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        ones += np.bincount(by_place.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * ones.ravel() > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: str | Column, shingle: int = 3) -> Column:
    """:func:`fingerprint` of a text column as a signed long."""

    def of_batch(texts: pa.Array) -> pa.Array:
        prints = [fingerprint(t, shingle) for t in texts.cast(pa.large_binary()).to_pylist()]
        return pa.array(np.array(prints, dtype=np.uint64).view(np.int64))

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "long")(text)


def _file_under_segments(segments: int):
    """Rows (bucket, fp, id) for every bucket in which a fingerprint has to be found."""
    width = -(-64 // segments)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy()
            bits = fp.view(np.uint64)
            for s in range(segments):
                low, size = s * width, min(width, 64 - s * width)
                value = (bits >> np.uint64(low)) & np.uint64(2 ** size - 1)
                tag = np.uint64(0 if segments == 1 else s << width)
                rows, keys = [np.arange(len(fp))], [value]
                for bit in range(size):
                    has = np.flatnonzero(value >> np.uint64(bit) & np.uint64(1))
                    rows.append(has)
                    keys.append(value[has] ^ np.uint64(1 << bit))
                at = np.concatenate(rows)
                yield pa.record_batch([pa.array((np.concatenate(keys) | tag).view(np.int64)), pa.array(fp[at]),
                                       batch.column(1).take(pa.array(at))], names=["bucket", "fp", "id"])

    return filed


def _spanning_links(fp: np.ndarray, ids: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Enough links of one bucket to connect all that its links connect.

    Starting from any fingerprint, those within reach leave the rest and are
    searched from in turn; so a bucket full of near copies takes few passes.
    """
    links, rest, queue = [], np.arange(len(fp)), []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        at = queue.pop()
        near = np.bitwise_count(fp[rest] ^ fp[at]) <= distance
        if near.any():
            found, rest = rest[near], rest[~near]
            links.append((np.repeat(ids[at], len(found)), ids[found]))
            queue.extend(found)
    return links


def _link_buckets(distance: int):
    """Links (a, b) between the fingerprints of each bucket; rows come sorted by bucket."""

    def of_whole(bucket: np.ndarray, fp: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(bucket, prepend=~bucket[:1]))
        sizes = np.diff(starts, append=len(bucket))
        links = []
        for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
            links += _spanning_links(fp[start:start + size], ids[start:start + size], distance)
        small = np.repeat(sizes <= SMALL_BUCKET, sizes)
        for shift in range(1, SMALL_BUCKET):
            near = (bucket[shift:] == bucket[:-shift]) & small[shift:]
            if not near.any():
                break
            near &= np.bitwise_count(fp[shift:] ^ fp[:-shift]) <= distance
            links.append((ids[:-shift][near], ids[shift:][near]))
        a, b = (np.concatenate([x[i] for x in links]) if links else np.array([], np.int64) for i in (0, 1))
        return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []  # the last bucket seen may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            now = (batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy())
            if now[0][0] == now[0][-1] and held and held[-1][0][-1] == now[0][0]:
                held.append(now)
                continue
            cut = int(np.searchsorted(now[0], now[0][-1]))
            whole = [*held, tuple(x[:cut] for x in now)]
            held = [tuple(x[cut:] for x in now)]
            if sum(len(x[0]) for x in whole):
                yield of_whole(*(np.concatenate(x) for x in zip(*whole)))
        if held:
            yield of_whole(*(np.concatenate(x) for x in zip(*held)))

    return linked


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect the ids of all fingerprints at most ``distance`` bits apart.

    ``prints`` has distinct non-null longs ``fp`` with one ``id`` each. Within
    a bucket, links that only repeat a connection are left out, so there are at
    most about as many as filed rows and not the square of a bucket's size.
    """
    ship_package(prints.sparkSession)
    segments = distance // 2 + 1
    filed = prints.select("fp", "id").mapInArrow(_file_under_segments(segments), "bucket long, fp long, id long")
    return (filed.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_link_buckets(distance), "a long, b long"))


def near_duplicates(docs: DataFrame, distance: int = 3, shingle: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document: ``(doc_id, fingerprint, component_id)``.

    ``fingerprint`` has 16 lower-case hex digits. ``component_id`` is the
    smallest id that links of at most ``distance`` differing bits reach. Rows
    with equal fingerprints meet in one row before anything is compared, so
    exact copies cost nothing more. Null and wordless texts have fingerprint
    zero and are linked like others. Repeated rows each give a row. Rows
    without an id get their group's smallest id, null if it has none.
    """
    ship_package(docs.sparkSession)
    prints = staged(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                fingerprint_column(F.col(text_col), shingle).alias("fp")), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("id"))
    links = near_links(distinct.where("id is not null"), distance)
    moved = components(links).where("id != component_id")
    groups = (distinct.join(moved, "id", "left")
              .select("fp", F.coalesce("component_id", "id").alias("component_id")))
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, distance: int = 3, shingle: int = 3) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    Rows that repeat an id count as copies of it, whatever their text. Rows
    without an id cannot be told apart and all stay. Columns stay as they are.
    """
    found = staged(near_duplicates(docs, distance, shingle), "groups")
    ids = found.groupBy("doc_id").agg(F.min("component_id").alias("c"), F.count("*").alias("n"))
    dropped = ids.where("doc_id != c").select(F.col("doc_id").alias("_id"))
    same = F.col("_doc") == F.col("_id")
    kept = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_doc")).join(dropped, same, "left_anti")
    repeated = ids.where("doc_id = c and n > 1").select(F.col("doc_id").alias("_id"))
    if not repeated.isEmpty():
        kept = kept.join(repeated, same, "left_anti").unionByName(
            kept.join(repeated, same, "left_semi").dropDuplicates(["_doc"]))
    return kept.select("_row.*")

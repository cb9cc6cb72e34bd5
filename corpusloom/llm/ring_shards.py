"""Sharding by a consistent-hash ring whose shards all get their share.

Every shard has many virtual nodes on a ring of hash values. A row belongs to the
first node at or after its own place on the ring. Shards have a bounded load:
rows that a full shard cannot take continue clockwise to the next node of a
shard with room. With one more shard, most rows stay where they are.

Rows are never moved one by one. The ring is divided into cells, and the number
of rows in each cell says how the overflow runs around the ring. A row's shard
then follows from its rank in its cell. All work on rows is DataFrame operations.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusloom.llm.shared import staged

# Bits of a place on the ring, and rows that a cell should have at most.
RING_BITS = 32
ROWS_PER_CELL = 100_000


def cell_owners(shards: int, virtual_nodes: int, cells: int) -> list[int]:
    """The shard of the first virtual node at or after the start of each cell.

    A shard's nodes do not depend on how many other shards there are.
    """
    nodes = sorted((int.from_bytes(hashlib.blake2b(f"{s}:{v}".encode(), digest_size=RING_BITS // 8).digest(), "big"), s)
                   for s in range(shards) for v in range(virtual_nodes))
    places = [at for at, _ in nodes]
    width = 2 ** RING_BITS // cells
    return [nodes[bisect_left(places, cell * width) % len(nodes)][1] for cell in range(cells)]


def plan_overflow(rows: list[int], owners: list[int], capacity: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: ``(cell, first rank, end rank, shard, first slot)``.

    First, shards take rows from their own cells until they are full; what is
    over then moves clockwise. ``capacity`` must have room for all rows.
    """
    room, used, plan = list(capacity), [0] * len(capacity), []

    def take(cell: int, first: int, end: int, shard: int) -> int:
        """Give the shard what it has room for; returns the first rank that is over."""
        n = min(end - first, room[shard])
        if n:
            plan.append((cell, first, first + n, shard, used[shard]))
            room[shard] -= n
            used[shard] += n
        return first + n

    over = [take(cell, 0, n, owners[cell]) for cell, n in enumerate(rows)]
    waiting: deque[tuple[int, int]] = deque()
    for turn in (0, 1):
        for at, shard in enumerate(owners):
            while waiting and room[shard]:
                cell, first = waiting.popleft()
                first = take(cell, first, rows[cell], shard)
                if first < rows[cell]:
                    waiting.appendleft((cell, first))
            if turn == 0 and over[at] < rows[at]:
                waiting.append((at, over[at]))
    if waiting:
        raise ValueError(f"no shard has room for the rows of {len(waiting)} cells")
    return plan


def shard_documents(docs: DataFrame, shards: int = 8, virtual_nodes: int = 128, slack: float = 0.0) -> DataFrame:
    """Shard of every document: ``(doc_id, size, text_crc32, shard, slot)``.

    A shard takes at most its even share of rows, times one plus ``slack``. With
    no slack all shards are full, so their row counts differ by one at most;
    with some, fewer rows leave the shard that the ring gives them. ``slot``
    numbers a shard's rows from 0. ``size`` is the text's bytes in UTF-8 plus one,
    ``text_crc32`` their checksum; null text counts as empty. Rows without an id
    are placed by their text. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    crc = F.crc32(text)
    rows = staged(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), crc.alias("text_crc32"),
                              F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), crc)), F.lit(2 ** RING_BITS))
                              .alias("place")), "ring")
    total = rows.count()
    # cells are much smaller than the stretches between nodes, so that every shard owns some
    bits = max(12, (total // ROWS_PER_CELL).bit_length(), (4 * shards * virtual_nodes).bit_length())
    rows = rows.withColumn("cell", F.shiftright("place", RING_BITS - bits).cast("int"))
    counts = [0] * 2 ** bits
    for cell, n in rows.groupBy("cell").count().collect():
        counts[cell] = n
    share = int(total / shards * (1 + slack))
    capacity = [max(share, total // shards + (s < total % shards)) for s in range(shards)]
    plan = docs.sparkSession.createDataFrame(
        plan_overflow(counts, cell_owners(shards, virtual_nodes, 2 ** bits), capacity),
        "cell int, first long, end long, shard int, slot long")
    inside = Window.partitionBy("cell").orderBy("place", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(inside) - 1)
    return (ranked.join(plan, "cell").where("rank >= first and rank < end")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot")))

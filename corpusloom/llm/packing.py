"""Pack whole documents into as few fixed-length training sequences as possible.

Lengths are whole numbers up to the capacity, so a table of how many pieces
have each length says all that a plan needs, and it stays small however many
documents there are. The plan is made from it by linear grouping:

1. large lengths are cut into groups with equally many pieces and rounded up to
   the longest of their group, which leaves few sizes;
2. a linear program over the ways to fill one sequence with these sizes
   (generated one by one, each by solving a knapsack) says how often each is used;
3. real lengths take the places of the rounded ones; sequences that they fill stay,
   and all other pieces go, longest first, where they leave the least room.

The plan lists runs of equally filled sequences. Every piece finds its place from
its rank among the pieces of its length.

Documents can come in an order that has to last, such as a mix of sources. Then
each stretch of the order is packed by itself, with its runs spread over the
stretch, pieces of a length are ranked by their document's position, and sequences
are numbered by the positions of what they hold.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusloom.llm.shared import staged
from corpusloom.llm.tokens import encoder, send_vocabulary
from corpusloom.operators.ordering import ROWS_PER_BUCKET, hex_digits_for, prefix_scan, width_bucket

PIECE_SCHEMA = "doc_id long, piece int, start long, length int, ids_crc32 long"

# Documents in order are packed in so many stretches at most, since each needs a plan, and in
# stretches of so many documents at least, since shorter ones leave more room in their sequences.
STRETCHES = 8
STRETCH_ROWS = 1_000

# Parts of a stretch over which each of its runs is spread.
PARTS = 16


def cut_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024, order: str | None = None) -> DataFrame:
    """Encode every document, append ``end_id`` and cut what is longer than ``capacity``.

    All pieces but the first are full, so a document leaves one shorter piece.
    Null text counts as empty: its document is the end id alone. The column that
    ``order`` names (long) goes on to the pieces as ``position``.
    """
    more = ["position"] if order else []
    name = send_vocabulary(docs.sparkSession, vocabulary)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(name).encode
        for batch in batches:
            rows, row_of = [], []
            for row, (doc_id, ids) in enumerate(zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist()))):
                ids += end
                total = len(ids) // 4
                first = (total - 1) % capacity + 1
                for piece, stop in enumerate(range(first, total + 1, capacity)):
                    start = max(0, stop - capacity)
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    row_of.append(row)
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
            carried = [c.take(pa.array(row_of, pa.int64())) for c in batch.columns[2:]]
            yield pa.record_batch([*(pa.array(c, k) for c, k in zip(columns, kinds)), *carried],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32", *more])

    place = [F.col(order).alias("position")] if order else []
    return docs.select(F.col("doc_id").cast("long"), "text", *place).mapInArrow(
        cut, ", ".join([PIECE_SCHEMA, *(f"{c} long" for c in more)]))


def _fill_best(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill one sequence with any number of each size."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        value = best[room - sizes[fits]] + worth[fits]
        top = int(value.argmax())
        best[room] = best[room - 1]
        if value[top] > best[room] + 1e-12:
            best[room], last[room] = value[top], fits[top]
    used, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            used[last[room]] += 1
            room -= sizes[last[room]]
    return float(best[capacity]), used


def _configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Ways to fill a sequence and how often to use each, from the linear program rounded down."""
    ways = np.diag((capacity // sizes).astype(float))
    amount = counts / np.diag(ways)
    for _ in range(40 * len(sizes)):
        worth = np.linalg.solve(ways.T, np.ones(len(sizes)))
        value, new = _fill_best(sizes, worth, capacity)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(ways, new)
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = max(0.0, ratio[out])
        amount = np.maximum(amount - step * change, 0)
        amount[out], ways[:, out] = step, new
    return [(ways[:, i].astype(int), int(n + 1e-6)) for i, n in enumerate(amount) if int(n + 1e-6)]


def _substitute(way: np.ndarray, times: int, stock: list[list[int]], counts: dict[int, int], capacity: int) -> Iterator[tuple[int, list[int]]]:
    """Runs of sequences filled as a configuration says, with the lengths of actual pieces.

    Each place takes the longest piece left of its group. The last one takes what
    fits best into the room that is really left, which may be a longer piece, so
    rounding up costs nothing. ``counts`` is lowered by what is used.
    """
    places = [i for i, k in enumerate(way) for _ in range(k)]
    while times:
        used: dict[int, int] = defaultdict(int)
        for i in places[:-1]:
            found = next((x for x in stock[i] if counts[x] > used.get(x, 0)), None)
            if found is None:
                return
            used[found] += 1
        room = capacity - sum(x * n for x, n in used.items())
        last = next((x for x in range(room, stock[places[-1]][-1] - 1, -1) if counts.get(x, 0) > used.get(x, 0)), None)
        if last is None:
            return
        used[last] += 1
        same = min(times, *(counts[x] // n for x, n in used.items()))
        for x, n in used.items():
            counts[x] -= n * same
        times -= same
        yield same, [x for x, n in used.items() for _ in range(n)]


def plan_packing(histogram: dict[int, int], capacity: int = 1024, groups: int = 48,
                 small: int | None = None) -> list[tuple[int, list[int]]]:
    """Runs ``(sequences, lengths in each)`` that hold every piece of ``histogram`` (length: pieces).

    Lengths above ``small`` (default: a quarter of the capacity) are rounded up within
    groups of equally many pieces, and a linear program says how sequences are
    filled with these few sizes. Actual pieces take the places. What is left over,
    and all small pieces, then goes where it fits best.
    """
    small = capacity // 4 if small is None else small
    runs: list[tuple[int, list[int]]] = []
    left = {length: n for length, n in histogram.items() if n}
    if full := left.pop(capacity, 0):
        runs.append((full, [capacity]))

    # the size of a group is its longest length; a length across groups counts for its middle piece's
    large = sorted((x for x in left if x > small), reverse=True)
    share, before, by_size = -(-sum(left[x] for x in large) // groups) or 1, 0, defaultdict(list)
    for length in large:
        by_size[(before + left[length] // 2) // share].append(length)
        before += left[length]
    open_runs: list[tuple[int, list[int]]] = []
    if large:
        stock = list(by_size.values())
        sizes = np.array([lengths[0] for lengths in stock])
        counts = np.array([sum(left[x] for x in lengths) for lengths in stock], dtype=float)
        # configurations of the longest pieces first, while there is most to choose from
        planned = sorted(_configurations(sizes, counts, capacity), key=lambda c: -sizes[np.flatnonzero(c[0])].max())
        open_runs = [run for way, times in planned for run in _substitute(way, times, stock, left, capacity)]

    # best fit, longest first, on runs of sequences by the room that they have left
    rooms: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for n, lengths in open_runs:
        rooms[capacity - sum(lengths)].append((n, lengths))
    for length in sorted((x for x, n in left.items() if n), reverse=True):
        n = left[length]
        while n:
            room = min((r for r, held in rooms.items() if held and r >= length), default=None)
            if room is None:
                each = min(n, capacity // length)
                rooms[capacity - each * length].append((n // each, [length] * each))
                n -= n // each * each
                continue
            times, lengths = rooms[room].pop()
            each = min(room // length, n)
            take = min(times, n // each)
            if take < times:
                rooms[room].append((times - take, lengths))
            rooms[room - each * length].append((take, [*lengths, *[length] * each]))
            n -= each * take
    return runs + [run for held in rooms.values() for run in held]


def spread(runs: list[tuple[int, list[int]]], parts: int = PARTS) -> list[tuple[int, list[int]]]:
    """The same sequences with each run's share in each of ``parts`` parts of the plan, one part after another."""
    found = []
    for part in range(parts):
        for i, (times, lengths) in enumerate(runs):
            shift = i * 5 % parts  # so that runs of few sequences do not all fall into the same parts
            if n := ((part + 1) * times + shift) // parts - (part * times + shift) // parts:
                found.append((n, lengths))
    return found


def _places(runs: list[tuple[int, list[int]]], sequence: int = 0) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, where the pieces of each range of ranks go; sequences count from ``sequence``.

    Arrays: first rank, pieces a sequence, first sequence, first offset.
    """
    found, ranks = defaultdict(list), defaultdict(int)
    for times, lengths in runs:
        offset = 0
        for length in dict.fromkeys(lengths):
            each = lengths.count(length)
            found[length].append((ranks[length], each, sequence, offset))
            ranks[length] += times * each
            offset += each * length
        sequence += times
    return {length: tuple(np.array(x, dtype=np.int64) for x in zip(*rows)) for length, rows in found.items()}


def _locate(pieces: DataFrame, places: dict[tuple[int, int], tuple[np.ndarray, ...]]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``_stretch``, ``length`` and their ``_rank`` among these."""

    def locate(stretch: pa.Array, length: pa.Array, rank: pa.Array) -> pa.Array:
        stretch, length, rank = stretch.to_numpy(), length.to_numpy(), rank.to_numpy()
        sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
        for part in np.unique(stretch):
            for size in np.unique(length[stretch == part]):
                own = (stretch == part) & (length == size)
                first, each, base, start = places[int(part), int(size)]
                at = np.searchsorted(first, rank[own], side="right") - 1
                beyond = rank[own] - first[at]
                sequence[own] = base[at] + beyond // each[at]
                offset[own] = start[at] + beyond % each[at] * size
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], names=["sequence_id", "offset"])

    locate.__annotations__ = {"stretch": pa.Array, "length": pa.Array, "rank": pa.Array, "return": pa.Array}
    place = F.arrow_udf(locate, "struct<sequence_id: long, offset: long>")
    return (pieces.withColumn("_place", place("_stretch", "length", "_rank"))
            .select("*", "_place.sequence_id", "_place.offset").drop("_place", "_stretch", "_rank"))


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).

    Pieces are read several times, so they should come from a stored table. A
    sequence's pieces fill it from offset 0 without gaps. Only the number of
    pieces of each length comes to the driver.
    """
    counted = {int(r[0]): int(r[1]) for r in pieces.groupBy("length").count().collect()}
    places = {(0, length): found for length, found in _places(plan_packing(counted, capacity)).items()}
    digits = hex_digits_for(max(counted.values(), default=0))
    keyed = pieces.withColumn("_key", F.md5(F.concat_ws(":", "doc_id", "piece"))).withColumn("_stretch", F.lit(0).cast("long"))
    ranked = prefix_scan(keyed, ["_key", "doc_id", "piece"], F.conv(F.substring("_key", 1, digits), 16, 10).cast("long"),
                         ["length"], pos="_rank")
    return _locate(ranked.drop("_key"), places)


def pack_in_order(pieces: DataFrame, capacity: int = 1024, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """Like :func:`pack`, for pieces with the ``position`` of their document: sequences keep to that order.

    Positions count from 0 without large gaps. A sequence holds pieces of one
    stretch only, and ``sequence_id`` follows the mean position of its tokens.
    """
    rows = (pieces.agg(F.max("position")).first()[0] or 0) + 1
    stretch_rows = max(stretch_rows, -(-rows // STRETCHES))
    keyed = pieces.withColumn("_stretch", F.floor(F.col("position") / stretch_rows).cast("long"))
    counted: dict[int, dict[int, int]] = defaultdict(dict)
    for stretch, length, n in keyed.groupBy("_stretch", "length").count().collect():
        counted[stretch][length] = n
    places, sequences = {}, 0
    for stretch, lengths in sorted(counted.items()):
        runs = spread(plan_packing(lengths, capacity))
        places |= {(stretch, length): found for length, found in _places(runs, sequences).items()}
        sequences += sum(n for n, _ in runs)

    width = min(ROWS_PER_BUCKET, -(-rows // 256))
    ranked = prefix_scan(keyed, ["position", "piece"], width_bucket("position", width), ["_stretch", "length"], pos="_rank")
    located = staged(_locate(ranked, places).withColumnRenamed("sequence_id", "_sequence"), "places")
    middle = F.sum(F.col("position").cast("double") * F.col("length")) / F.sum("length")
    held = located.groupBy("_sequence").agg(middle.alias("_middle"))
    numbered = prefix_scan(held, ["_middle", "_sequence"], width_bucket("_middle", width), pos="sequence_id")
    return located.join(numbered.drop("_middle"), "_sequence").select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, capacity: int = 1024, order: str | None = None) -> DataFrame:
    """Pack all documents: one row for each piece with its place.

    ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``: ``start``
    counts the document's ids before the piece; ``ids_crc32`` is over the
    piece's ids as little-endian unsigned 32-bit integers. Rows that repeat an
    id or have none are documents of their own. An empty table gives no rows.
    With ``order``, sequences keep to the order of documents that this column gives.
    """
    pieces = staged(cut_pieces(docs, vocabulary, end_id, capacity, order), "pieces")
    packed = pack_in_order(pieces, capacity).drop("position") if order else pack(pieces, capacity)
    return packed.withColumn("length", F.col("length").cast("long"))

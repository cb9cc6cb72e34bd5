"""Order documents so that every stretch of the result mixes sources by target weights.

Each source's documents, in seeded random order, are cut into blocks. A source
of weight ``w`` owes its block number ``k`` between places ``k / w`` and
``(k + 1) / w``: the first is the block's release time, the second its deadline.
At every place the released block with the earliest deadline comes next. So after
any number of blocks each source is less than one block off its share.

Weights are whole parts of a period, after which the order repeats. One period is
worked out; the place of any block follows from it by arithmetic, whatever the
number of documents. When a source has no more blocks, the others
share its weight in proportion. Nothing is left out or repeated.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from fractions import Fraction
from heapq import heappop, heappush
from math import gcd, lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusloom.operators.ordering import hash_bucket, hex_digits_for, prefix_scan, seeded_key


# Places of the longest order that is worked out before it repeats.
LONGEST_PERIOD = 1_000_000

# Weights that follow from the sources' sizes are parts of about so many.
AUTOMATIC_PARTS = 1_000


def whole_parts(weights: dict[str | None, float | str | Fraction]) -> dict[str | None, int]:
    """Weights in the proportions that they are written in, as the smallest whole numbers.

    Only weights that have no common unit within :data:`LONGEST_PERIOD` places are
    rounded, to parts of that many places, each at least one.
    """
    exact = {s: w if isinstance(w, Fraction) else Fraction(str(w)) for s, w in weights.items()}
    if min(exact.values(), default=1) <= 0:
        raise ValueError("weights must be above zero")
    unit = lcm(*[w.denominator for w in exact.values()])
    parts = {s: int(w * unit) for s, w in exact.items()}
    common = gcd(*parts.values()) or 1
    parts = {s: n // common for s, n in parts.items()}
    total = sum(parts.values())
    return parts if total <= LONGEST_PERIOD else {s: max(1, round(n * LONGEST_PERIOD / total)) for s, n in parts.items()}


def one_period(parts: dict[str | None, int], length: int) -> dict[str | None, list[int]]:
    """The places of each source's blocks in a period, or in its first ``length`` places.

    Blocks wait for their release, and of those released the one with the earliest
    deadline comes next; equal deadlines go by name.
    """
    period, places = sum(parts.values()), {s: [] for s in parts}
    names = sorted(parts, key=lambda s: (s is not None, s or ""))
    waiting = [(0, i) for i in range(len(names))]
    released: list[tuple[int, int]] = []
    for place in range(min(period, length)):
        while waiting and waiting[0][0] <= place:
            i = heappop(waiting)[1]
            part = parts[names[i]]
            heappush(released, (-(-(len(places[names[i]]) + 1) * period // part), i))
        i = heappop(released)[1]
        own = places[names[i]]
        own.append(place)
        if len(own) < parts[names[i]]:
            heappush(waiting, (len(own) * period // parts[names[i]], i))
    return places


def plan_mix(blocks: dict[str | None, int], weights: dict[str | None, float | str | Fraction]) -> dict:
    """For each source its stretches ``(first block, first place, period, places in a period, blocks in a period)``.

    A stretch ends with the last block of some source; the others then share its
    weight in proportion. After any number of a stretch's blocks, each source is
    less than one block off its share of them.
    """
    left, done = {s: n for s, n in blocks.items() if n}, dict.fromkeys(blocks, 0)
    plan: dict = {s: [] for s in blocks}
    base, parts = 0, whole_parts(weights)
    while left:
        common = gcd(*[parts[s] for s in left])
        own = {s: parts[s] // common for s in left}
        period = sum(own.values())
        places = one_period(own, sum(left.values()))

        def place_of(s: str | None, block: int) -> int:
            turn, part = divmod(block, own[s])
            return turn * period + places[s][part] if part < len(places[s]) else sum(blocks.values())

        end = min(place_of(s, n - 1) for s, n in left.items()) + 1
        for s in left:
            plan[s].append((done[s], base, period, places[s], own[s]))
            taken = end // period * own[s] + bisect_left(places[s], end % period)
            done[s] += taken
            left[s] -= taken
        base += end
        left = {s: n for s, n in left.items() if n}
    return plan


def mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.7,
                block_rows: int = 16, seed: int = 2357, rest: float | str = 1) -> DataFrame:
    """Place of every document in the mix: ``(doc_id, source, n, block, place, row)``.

    ``weights`` names every source's target weight; without it, weights are the
    sources' numbers of documents to the power ``exponent``, which gives small
    sources more than their share. Weights are taken as they are written, 0.1 as a tenth.
    A source that ``weights`` leaves out has the weight ``rest``.
    ``place`` orders blocks over the whole mix, ``row`` orders documents within a
    block of ``block_rows``. ``n`` counts rows that share an id and source; they
    have one place. A null source is a source like others.
    """
    ids = docs.groupBy(F.col("source").cast("string").alias("source"), "doc_id").count().withColumnRenamed("count", "n")
    sizes = {r["source"]: r["n"] for r in docs.groupBy(F.col("source").cast("string").alias("source"))
             .agg(F.count("*").alias("n")).collect()}
    if weights is None:
        powers = {s: n ** exponent for s, n in sizes.items()}
        weights = {s: max(1, round(AUTOMATIC_PARTS * x / sum(powers.values()))) for s, x in powers.items()}
    plan = plan_mix({s: -(-n // block_rows) for s, n in sizes.items()},
                    {s: weights.get(s, rest) for s in sizes} if sizes else {})
    stretches = {s: (np.array([x[0] for x in plan[s]]), plan[s]) for s in plan}

    def locate(source: pa.Array, block: pa.Array) -> pa.Array:
        block = block.to_numpy(zero_copy_only=False)
        codes = source.dictionary_encode("encode")
        which, names = codes.indices.to_numpy(zero_copy_only=False), codes.dictionary.to_pylist()
        out = np.empty(len(block), np.int64)
        for code, name in enumerate(names):
            own = np.flatnonzero(which == code)
            first, known = stretches[name]
            at = np.searchsorted(first, block[own], side="right") - 1
            for i in np.unique(at):
                start, base, period, places, parts = known[i]
                rows = own[at == i]
                turn, part = np.divmod(block[rows] - start, parts)
                out[rows] = base + turn * period + np.array(places)[part]
        return pa.array(out)

    locate.__annotations__ = {"source": pa.Array, "block": pa.Array, "return": pa.Array}
    digits = hex_digits_for(max(sizes.values(), default=0))
    ranked = prefix_scan(ids.withColumn("_key", seeded_key(seed, "split", F.coalesce("doc_id", F.lit(-1)))),
                         ["_key", "doc_id"], hash_bucket("_key", digits), ["source"], pos=None, sum_of="n", start="_rank")
    block = F.floor(F.col("_rank") / block_rows).cast("long")
    return ranked.select("doc_id", "source", "n", block.alias("block"),
                         F.arrow_udf(locate, "long")("source", block).alias("place"),
                         (F.col("_rank") % block_rows).cast("int").alias("row"))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """All rows of ``docs`` in the order of :func:`mixed_order`; settings are passed on to it.

    Read file after file, the written result is the mix; :func:`stored_positions`
    gives each row's place in it.
    """
    order = mixed_order(docs, **settings).select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
                                                 F.col("place").alias("_place"), F.col("row").alias("_row"))
    rows = docs.select(F.struct("*").alias("_all"), F.col("doc_id").alias("_own"), F.col("source").cast("string").alias("_from"))
    placed = rows.join(order, F.col("_own").eqNullSafe(F.col("_id")) & F.col("_from").eqNullSafe(F.col("_source")))
    return placed.repartitionByRange("_place", "_row").sortWithinPartitions("_place", "_row").select("_all.*")


def stored_positions(docs: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``columns`` of a table read from Parquet files, and as ``name`` the number of rows before each, file after file.

    Only the number of rows of each file comes to the driver.
    """
    placed = docs.select(F.struct(*columns).alias("_row"), F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.row_index").alias("_index"))

    def written(path: str) -> tuple[int, str]:
        part = re.search(r"part-(\d+)[^/]*$", path)
        return int(part[1]) if part else -1, path

    counts, before, bases = dict(map(tuple, placed.groupBy("_file").count().collect())), 0, []
    for path in sorted(counts, key=written):
        bases.append((path, before))
        before += counts[path]
    bases = docs.sparkSession.createDataFrame(bases, "_file string, _base long")
    return placed.join(bases, "_file").select("_row.*", (F.col("_base") + F.col("_index")).alias(name))

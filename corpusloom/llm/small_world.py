"""Nearest neighbours by hierarchical navigable small-world graphs, one for each shard of the vectors.

A graph links every vector to near ones in different directions, with a few far
ones. Each higher layer holds a random sixteenth of the layer below, so a search
that starts at the top crosses the shard in long steps and ends in short ones.
Vectors lie in random order and each layer is the first part of it, so a layer
is one flat array: row ``i`` has the neighbours of vector ``i``.

Every query searches every shard, and the nearest of all shards' answers win.
Equal vectors are one node, so copies of one vector do not crowd out the rest.
"""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusloom.llm.shared import staged
from corpusloom.session import ship_package

LINKS = 16  # links that a vector chooses; links chosen by others come on top, up to as many again
SHRINK = 16
SHARD_ROWS = 4096
QUERY_BLOCK = 2048


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None] - 2 * a @ b.T, 0)


def build_layers(vectors: np.ndarray, seed: int = 5) -> list[np.ndarray]:
    """Neighbour arrays of all layers, the lowest first; unused places hold the vector's own number."""
    layers, n, rng = [], len(vectors), np.random.default_rng(seed)
    while True:
        x = vectors[:n]
        chosen: list[list[int]] = [[] for _ in range(n)]
        for start in range(0, n, 512):
            distances = _squared(x[start:start + 512], x)
            near = np.argpartition(distances, min(3 * LINKS, n - 1), axis=1)[:, :3 * LINKS + 1]
            far = rng.integers(0, n, (len(near), LINKS // 2))
            for row, places in enumerate(np.concatenate([near, far], axis=1)):
                at = start + row
                places = np.unique(places[places != at])
                places = places[np.argsort(distances[row][places], kind="stable")]
                own, between = distances[row][places], _squared(x[places], x[places])
                # a place that is nearer to a chosen one is reached through it
                open_, kept = np.ones(len(places), bool), []
                while len(kept) < LINKS and open_.any():
                    best = int(open_.argmax())
                    kept.append(best)
                    open_[best] = False
                    open_ &= between[best] > own
                chosen[at] = places[kept].tolist()
        links = [list(c) for c in chosen]
        for at, places in enumerate(chosen):
            for other in places:
                if len(links[other]) < 2 * LINKS and at not in links[other]:
                    links[other].append(at)
        layers.append(np.array([row + [i] * (2 * LINKS - len(row)) for i, row in enumerate(links)], np.int32).reshape(n, -1))
        if n <= 2 * SHRINK:
            return layers
        n //= SHRINK


def search(vectors: np.ndarray, layers: list[np.ndarray], query: np.ndarray, k: int, breadth: int) -> list[int]:
    """Numbers of about the ``k`` vectors nearest to ``query``, nearest first."""
    top = len(layers[-1])
    entry = int(((vectors[:top] - query) ** 2).sum(axis=1).argmin())
    for level in range(len(layers) - 1, -1, -1):
        width = breadth if level == 0 else 4
        links, seen = layers[level], np.zeros(len(layers[level]), bool)
        seen[entry] = True
        first = float(((vectors[entry] - query) ** 2).sum())
        waiting, best = [(first, entry)], [(-first, entry)]
        while waiting:
            distance, at = heappop(waiting)
            if len(best) == width and distance > -best[0][0]:
                break
            new = links[at][~seen[links[at]]]
            seen[new] = True
            for d, other in zip(((vectors[new] - query) ** 2).sum(axis=1).tolist(), new.tolist()):
                if len(best) < width:
                    heappush(best, (-d, other))
                elif d < -best[0][0]:
                    heapreplace(best, (-d, other))
                else:
                    continue
                heappush(waiting, (d, other))
        best.sort(reverse=True)
        entry = best[0][1]
    return [at for _, at in best[:k]]


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Vectors that can be compared: not null, without null or non-finite parts, not all zero, of the usual length."""
    v = F.col(vector_col)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.where(v.isNotNull()).where(~bad & F.exists(v, lambda x: x != 0))
    usual = good.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size(v) == (usual["n"] if usual else 0))


def build_index(vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each shard: ``(shard, n, ids, vectors, layers)`` with flat arrays as binary.

    Of equal vectors the smallest ``k + 1`` ids are kept: no answer has more of them.
    """
    same = Window.partitionBy("vector").orderBy("id")
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
            .withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1))
    nodes = staged(rows.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    shards = max(1, -(-nodes.count() // SHARD_ROWS))

    def build(table: pa.Table) -> pa.Table:
        order = np.random.default_rng(3).permutation(
            np.argsort([i[0] for i in table["ids"].to_pylist()], kind="stable"))
        ids = table["ids"].to_pylist()
        x = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)[order]
        padded = np.array([ids[i] + [ids[i][0]] * (k + 1 - len(ids[i])) for i in order], dtype=np.int64)
        layers = [layer.tobytes() for layer in build_layers(x)]
        return pa.table({"shard": [table["shard"][0].as_py()], "n": [len(x)], "ids": [padded.tobytes()],
                         "vectors": [np.ascontiguousarray(x).tobytes()], "layers": [layers]},
                        schema=pa.schema([("shard", pa.int32()), ("n", pa.int32()), ("ids", pa.binary()),
                                          ("vectors", pa.binary()), ("layers", pa.list_(pa.binary()))]))

    sharded = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    return staged(sharded.groupBy("shard").applyInArrow(
        build, "shard int, n int, ids binary, vectors binary, layers array<binary>"), "graphs")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, breadth: int = 64, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``(query_id, rank, vec_id, score)``.

    ``score`` is the Euclidean distance in double precision. A query's own id
    never answers it; ties go to the smaller id. ``breadth`` vectors stay in
    view during a search: more find more of the true neighbours and take longer.
    Vectors that :func:`usable` leaves out take no part, as query or as answer.
    """
    ship_package(vectors.sparkSession)
    index = build_index(usable(vectors, vector_col), k, id_col, vector_col)
    asked = staged(usable(queries, vector_col).select(F.col(id_col).cast("long").alias("query_id"),
                                                      F.col(vector_col).cast("array<float>").alias("query")), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    shards = [r[0] for r in index.select("shard").collect()]

    def answer(graphs: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(graphs) and len(asked):
            n = graphs["n"][0].as_py()
            x = np.frombuffer(graphs["vectors"][0].as_py(), np.float32).reshape(n, -1)
            ids = np.frombuffer(graphs["ids"][0].as_py(), np.int64).reshape(n, -1)
            layers = [np.frombuffer(b, np.int32).reshape(-1, 2 * LINKS) for b in graphs["layers"][0].as_py()]
            for query_id, query in zip(asked["query_id"].to_pylist(), asked["query"].to_pylist()):
                q = np.array(query, np.float32)
                at = search(x, layers, q, k + 1, breadth)
                exact = np.sqrt(((x[at].astype(np.float64) - q.astype(np.float64)) ** 2).sum(axis=1))
                own = sorted({(d, i) for d, row in zip(exact.tolist(), ids[at].tolist()) for i in row if i != query_id})
                found += [(query_id, i, d) for d, i in own[:k]]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    # every block of queries meets every shard's graph
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    spread = (asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
              .withColumn("shard", F.explode(F.array(*[F.lit(s) for s in shards]).cast("array<int>"))))
    found = (graphs.groupBy("shard", "block").cogroup(spread.groupBy("shard", "block"))
             .applyInArrow(answer, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

"""Ranked search over documents by words, with an index that is divided by document length.

A document's length enters its score only through one whole number, its
normaliser. Documents with equal normalisers form a stratum. Within a stratum, a
term's contribution to a score follows from how often a document holds the
term, so postings are grouped by that frequency and each contribution is
computed once for a group, not for every document.

The highest frequency of each term in a stratum bounds what any of its documents
can score. A search visits strata by falling bound and skips those that can't
reach its ten best so far, so the result is that of scoring everything.

Large strata are stored as several blocks. A block is one row of the index, and
tasks search blocks independently; their best documents are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusloom.llm.shared import staged
from corpusloom.session import ship_package

# Documents in a block, and bytes of query text that are searched for together.
BLOCK_DOCUMENTS = 4096
QUERY_BYTES = 4_000_000

# Blocks in one file. A block can take megabytes, and Spark reads up to 4,096 rows of a file at once.
BLOCKS_PER_FILE = 16

# Documents whose blocks one task searches.
DOCUMENTS_PER_TASK = 10_000

COUNTED = "doc_id long, n_terms long, terms array<int>, tfs array<int>"
BLOCKS = "m long, docs array<long>, terms array<int>, tfs array<int>, ends array<int>, members array<int>"

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII, whose bytes in UTF-8 are
# all 128 or more. Only A to Z are lower-cased; all other bytes separate terms.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, with repeats."""
    return (text or b"").translate(_FOLD).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often it holds each one of ``vocabulary`` that it has."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.get
        for batch in batches:
            sizes, terms, tfs = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                known = np.array([n for n in map(number, words) if n is not None], np.int32)
                found, often = np.unique(known, return_counts=True)
                sizes.append(len(words))
                terms.append(found)
                tfs.append(often.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(tfs, pa.list_(pa.int32()))], ["doc_id", "n_terms", "terms", "tfs"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(count, COUNTED)


def _block(m: int, docs: list, terms: list[np.ndarray], tfs: list[np.ndarray]) -> tuple:
    """A row of the index: postings sorted by term and frequency, one entry for each such pair."""
    member = np.repeat(np.arange(len(docs), dtype=np.int32), [len(t) for t in terms])
    term, tf = np.concatenate(terms), np.concatenate(tfs)
    order = np.lexsort((tf, term))
    term, tf, member = term[order], tf[order], member[order]
    ends = np.flatnonzero(np.append((term[1:] != term[:-1]) | (tf[1:] != tf[:-1]), len(term) > 0)) + 1
    return m, docs, term[ends - 1], tf[ends - 1], ends.astype(np.int32), member


def build_blocks(counted: DataFrame) -> DataFrame:
    """The index of rows ``(m, doc_id, terms, tfs)``.

    Rows are dealt out by ranges of normaliser and id, so one normaliser that
    very many documents have is spread over several tasks.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stratum, docs, terms, tfs = None, [], [], []

        def row() -> pa.RecordBatch:
            columns = _block(stratum, docs, terms, tfs)
            types = [pa.int64(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 4]
            return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, types)],
                                              ["m", "docs", "terms", "tfs", "ends", "members"])

        for batch in batches:
            lists = [(c.offsets.to_numpy(), c.values.to_numpy()) for c in map(batch.column, (2, 3))]
            for i, (m, doc_id) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if docs and (m != stratum or len(docs) == BLOCK_DOCUMENTS):
                    yield row()
                    docs, terms, tfs = [], [], []
                stratum = m
                docs.append(doc_id)
                for kept, (at, values) in zip((terms, tfs), lists):
                    kept.append(values[at[i]:at[i + 1]])
        if docs:
            yield row()

    return (counted.select("m", "doc_id", "terms", "tfs").repartitionByRange("m", "doc_id")
            .sortWithinPartitions("m", "doc_id").mapInArrow(build, BLOCKS))


class Best:
    """The highest-scoring documents of one query so far, equal scores by ascending id."""

    def __init__(self, k: int):
        self.k, self.scores, self.docs = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def bar(self) -> int:
        """What a document must reach to matter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.append(self.scores, scores), np.append(self.docs, docs)
        order = np.lexsort((docs, -scores))[:self.k]
        self.scores, self.docs = scores[order], docs[order]


def search_blocks(blocks: DataFrame, queries: list[tuple[int, np.ndarray]], weights: np.ndarray,
                  impact: Callable, k: int) -> DataFrame:
    """Each task's best ``k`` documents of its blocks for each query: ``(item_id, doc_id, score)``.

    ``queries`` are ids with the numbers of their terms, ``weights`` each term's
    weight, and ``impact(tf, m)`` what a term adds for each unit of weight. It must
    not fall when ``tf`` rises.
    """
    ship_package(blocks.sparkSession)
    asked = np.concatenate([t for _, t in queries])
    first = np.cumsum([0, *[len(t) for _, t in queries]])[:-1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for batch in batches:
            index = []
            for row in range(batch.num_rows):
                m = batch.column(0)[row].as_py()
                docs, terms, tfs, ends, members = (batch.column(c)[row].values.to_numpy() for c in range(1, 6))
                if not len(terms):
                    continue
                gains = impact(tfs.astype(np.int64), m)
                # where each term's postings begin and end, and the most that it adds
                last = np.flatnonzero(np.append(terms[1:] != terms[:-1], True))
                span = np.zeros((2, len(weights)), np.int64)
                most = np.zeros(len(weights), np.int64)
                span[1, terms[last]] = ends[last]
                span[0, terms[last]] = np.append(0, ends[last[:-1]])
                most[terms[last]] = gains[last] * weights[terms[last]]
                bounds = np.add.reduceat(most[asked], first)
                index.append((bounds, docs, members, np.repeat(gains, np.diff(ends, prepend=0)), span))
            for q, (_, terms) in enumerate(queries):
                for bounds, docs, members, gains, span in sorted(index, key=lambda b: -b[0][q]):
                    if bounds[q] < best[q].bar():
                        break
                    scores = np.zeros(len(docs), np.int64)
                    for term in terms[span[1, terms] > 0]:
                        a, b = span[:, term]
                        scores[members[a:b]] += weights[term] * gains[a:b]
                    good = np.flatnonzero(scores >= best[q].bar())
                    best[q].add(scores[good], docs[good])
        found = [(item, d, s) for (item, _), b in zip(queries, best) for d, s in zip(b.docs.tolist(), b.scores.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in found], pa.int64()) for c in range(3)],
                                         ["item_id", "doc_id", "score"])

    return blocks.mapInArrow(search, "item_id long, doc_id long, score long")


def impact(tf: np.ndarray, m: int) -> np.ndarray:
    """What a term that a document holds ``tf`` times adds to its score for each unit of the term's weight."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item's text: ``(item_id, rank, doc_id, score)``.

    With ``N`` documents that have terms, ``L`` terms in all and ``n`` in one document,
    its normaliser is ``10 + 90 n N / L`` in whole numbers. A term in ``df`` documents
    weighs ``1000 ln((2 N + 2) / (2 df + 1))``, rounded down; a document's score is the
    sum over the item's different terms of weight times :func:`impact`.

    Only documents that score above 0 are returned; equal scores are ranked by
    ascending ``doc_id``, and each repeated row of ``docs`` is a document of its own.
    Null and empty texts have no terms, neither have items with null text. An
    ``item_id`` that occurs more than once is one item with the terms of all its rows;
    rows without an id are left out. Empty tables give no rows.

    Items are searched for in groups of about four megabytes of text, each with one
    pass over the documents. The terms of one group are sent to all tasks.
    """
    spark = docs.sparkSession
    items = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // QUERY_BYTES
    found = [_rank_group(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == g), k) for g in range(groups)]
    found = [f for f in found if f is not None]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _rank_group(docs: DataFrame, items: DataFrame, k: int) -> DataFrame | None:
    """Candidates for one group of items, among them the best ``k`` of each; nothing if no item has terms."""
    wanted: dict[int, set[bytes]] = {}
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        wanted.setdefault(item_id, set()).update(terms_of(text))
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*wanted.values())))}
    if not vocabulary:
        return None
    counted = staged(count_terms(docs, vocabulary).where("n_terms > 0"), "terms")
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n_terms")).first()
    if not n_docs:
        return None
    normaliser = F.lit(10) + F.expr(f"(90 * n_terms * {n_docs}L) div {n_terms}L")
    blocks = staged(build_blocks(counted.withColumn("m", normaliser)), "blocks", BLOCKS_PER_FILE)

    # postings of a pair of term and frequency are as many as the step to its end
    pairs = blocks.select(F.explode(F.arrays_zip("terms", F.zip_with(
        "ends", F.concat(F.array(F.lit(0)), F.slice("ends", F.lit(1), F.greatest(F.size("ends") - 1, F.lit(0)))),
        lambda end, before: end - before).alias("n"))).alias("pair"))
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in pairs.groupBy("pair.terms").agg(F.sum("pair.n")).toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    # small strata take as long as large ones, so tasks get blocks of all kinds
    blocks = blocks.repartition(1 + n_docs // DOCUMENTS_PER_TASK)
    queries = [(item, np.array(sorted(vocabulary[t] for t in terms), np.int64)) for item, terms in wanted.items() if terms]
    return search_blocks(blocks, queries, weights, impact, k)

"""Text quality scored by a factorisation machine.

A document is a sparse vector: its words, hashed, and ranges of figures on its
structure and length. The machine has a weight for every feature and, for every
pair of features, the product of their short factor vectors. The sum over all
pairs takes no loop over pairs: it is half of the squared sum of the factor
vectors less the sum of their squares, so a score takes time linear in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusloom.session import ship_package

WORDS = 2 ** 15  # places for hashed words
RANGES = 16  # places for the ranges of one figure
FIGURES = 9

_SYMBOLS, _CAPITALS, _DIGITS = b"#*$%&|<>", bytes(range(65, 91)), b"0123456789"
_MARKS = b"!?.,;:"


def features(text: bytes | None, n_chars: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a document's features; ``n_chars`` is its length as the table states it."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    size, n = max(1, len(text)), max(1, len(words))
    # figures between 0 and 1, cut into ranges by their square roots so that small shares differ
    shares = [*((len(text) - len(text.translate(None, kind))) / size for kind in (_SYMBOLS, _CAPITALS, _DIGITS, _MARKS)),
              len(set(words)) / n, len(set(pairwise(words))) / max(1, n - 1), len(set(lines)) / len(lines)]
    ranges = [min(RANGES - 1, int(RANGES * s ** 0.5)) for s in shares]
    ranges += [min(RANGES - 1, len(words).bit_length()), min(RANGES - 1, ((n_chars or 0) // 8).bit_length())]
    # a figure has all ranges up to its own, so that near ones are alike
    places = WORDS + np.flatnonzero(np.arange(RANGES) <= np.array(ranges)[:, None])
    known = np.full(len(places), 0.25, np.float32)
    if not words:
        return places, known
    hashed, counts = np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)) % WORDS, return_counts=True)
    values = np.log1p(counts)
    values /= np.sqrt((values ** 2).sum())
    return np.concatenate([hashed, places]), np.concatenate([values, known]).astype(np.float32)


@dataclass
class FactorMachine:
    """Bias, a weight and a factor vector for every feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        """Probability that the document is of quality."""
        own = self.factors[places] * values[:, None]
        pairs = 0.5 * ((own.sum(axis=0) ** 2).sum() - (own ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[places] @ values + pairs, -30, 30))))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 8, steps: int = 800, batch: int = 64,
          rate: float = 0.05, shrink: float = 1e-5, seed: int = 11) -> FactorMachine:
    """Fit a machine to labelled documents, with step sizes that shrink for features seen often."""
    rng = np.random.default_rng(seed)
    size = WORDS + FIGURES * RANGES
    weights, factors = np.zeros(size, np.float32), rng.normal(0, 0.05, (size, rank)).astype(np.float32)
    seen_w, seen_f, bias = np.full(size, 1e-6, np.float32), np.full((size, rank), 1e-6, np.float32), 0.0
    for _ in range(-(-steps * batch // len(rows))):
        for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
            lengths = np.array([len(rows[i][0]) for i in part])
            starts = np.cumsum(lengths) - lengths
            places, values = (np.concatenate([rows[i][k] for i in part]) for k in (0, 1))
            own = factors[places] * values[:, None]
            total = np.add.reduceat(own, starts)
            odds = bias + np.add.reduceat(weights[places] * values, starts) + 0.5 * (
                (total ** 2).sum(axis=1) - np.add.reduceat((own ** 2).sum(axis=1), starts))
            wrong = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[part]
            each = np.repeat(wrong, lengths) * values
            unique, at = np.unique(places, return_inverse=True)
            slope_w = np.bincount(at, each) + shrink * weights[unique]
            terms = each[:, None] * (np.repeat(total, lengths, axis=0) - own)
            slope_f = np.stack([np.bincount(at, t) for t in terms.T], axis=1) + shrink * factors[unique]
            seen_w[unique] += slope_w ** 2
            seen_f[unique] += slope_f ** 2
            weights[unique] -= rate * slope_w / np.sqrt(seen_w[unique])
            factors[unique] -= rate * slope_f / np.sqrt(seen_f[unique])
            bias -= rate * wrong.mean()
    return FactorMachine(float(bias), weights, factors)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 8_000) -> FactorMachine | None:
    """Train on at most ``sample`` labelled documents, drawn by a hash of their id.

    Rows without a label are left out, and ids with several labels have the
    smallest. Without labelled documents there is no machine.
    """
    chosen = (labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).withColumnRenamed("doc_id", "_id"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).to_pylist()
            rows = [features(t, n) for t, n in zip(texts, batch.column(2).to_pylist())]
            yield pa.record_batch([batch.column(0), pa.array([p.astype("<i4").tobytes() for p, _ in rows], pa.binary()),
                                   pa.array([v.tobytes() for _, v in rows], pa.binary()), batch.column(3)],
                                  ["doc_id", "places", "values", "label"])

    # at most ``sample`` ids, so one side of the join is small on any table
    found = (docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
             .select("doc_id", "text", F.col("n_chars").cast("long"), F.col("_label").cast("int"))
             .mapInArrow(extract, "doc_id long, places binary, values binary, label int").collect())
    if not found:
        return None
    found.sort(key=lambda r: (r[0], bytes(r[1])))
    rows = [(np.frombuffer(r[1], "<i4"), np.frombuffer(r[2], np.float32)) for r in found]
    return train(rows, np.array([r[3] for r in found], dtype=np.float32))


def score_column(machine: FactorMachine | None, text: str | Column, n_chars: str | Column) -> Column:
    """Score of a text from 0 to 1, higher for better text; 0.5 everywhere without a machine."""

    def score(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        if machine is None:
            return pa.array(np.full(len(texts), 0.5))
        return pa.array([machine.score(*features(t, n)) for t, n in
                         zip(texts.cast(pa.large_binary()).to_pylist(), sizes.to_pylist())], pa.float64())

    score.__annotations__ = {"texts": pa.Array, "sizes": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(text, n_chars)


def classify(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3, **settings) -> DataFrame:
    """Quality of every document: ``(doc_id, held_out, score, predicted)``.

    Labels of documents for which ``held_out`` is true are never learned from;
    settings are passed on to :func:`fit`. Null and empty texts are scored by
    their figures. Repeated rows each give a row.
    """
    ship_package(docs.sparkSession)
    machine = fit(docs, labels.where(~held_out), **settings)
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         score_column(machine, F.col("text"), F.col("n_chars").cast("long")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

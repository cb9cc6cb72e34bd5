"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of a window, each filter's
largest answer in the window is kept, and a softmax layer turns these into
probabilities of the languages. A text is cut into windows of equal length that
cover all of it; its language is the one with the largest mean probability.

A filter's answer is a sum with one term for each byte under it. For prediction
the terms of two neighbouring bytes are added up beforehand in a table over all
pairs of bytes, so that a filter of width four needs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusloom.session import ship_package

WIDTHS = (2, 3, 4)
WINDOW = 256

# Shares of a language's documents that are ordered apart when training windows are drawn.
SHARES = 64

# Windows that a prediction handles at once.
TOGETHER = 64


@dataclass
class ByteNetwork:
    """Weights: for each width an array (width, 256, filters) and a bias; the softmax layer; language names."""

    filters: list[np.ndarray]
    biases: list[np.ndarray]
    dense: np.ndarray
    languages: list[str]


def windows_of(raw: bytes, size: int = WINDOW) -> np.ndarray:
    """All bytes of a text as rows of ``size``, the last one filled up with spaces."""
    data = np.frombuffer(raw, dtype=np.uint8)
    rows = np.full(max(1, -(-len(data) // size)) * size, 32, dtype=np.uint8)
    rows[:len(data)] = data
    return rows.reshape(-1, size)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, targets: np.ndarray, languages: list[str], filters: int = 8, steps: int = 400,
          batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit a network to labelled windows by gradient descent with Adam's step sizes."""
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
    biases = [np.zeros(filters, np.float32) for _ in WIDTHS]
    dense = rng.normal(0, 0.1, (len(WIDTHS) * filters + 1, len(languages))).astype(np.float32)
    values = [*weights, *biases, dense]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(-(-steps * batch // len(windows))):
        for rows in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // batch)):
            x, pooled, peaks = windows[rows], [], []
            for w, table, bias in zip(WIDTHS, weights, biases):
                answers = sum(table[j][x[:, j:x.shape[1] - w + 1 + j]] for j in range(w)) + bias
                peak = answers.argmax(axis=1)
                peaks.append(peak)
                pooled.append(np.take_along_axis(answers, peak[:, None], axis=1)[:, 0])
            hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
            hidden = np.concatenate([hidden, np.ones((len(rows), 1), np.float32)], axis=1)
            wrong = _softmax(hidden @ dense)
            wrong[np.arange(len(rows)), targets[rows]] -= 1
            wrong /= len(rows)
            back = (wrong @ dense.T)[:, :-1] * (hidden[:, :-1] > 0)
            slopes = [np.zeros_like(w) for w in weights]
            for i, w in enumerate(WIDTHS):
                own = back[:, i * filters:(i + 1) * filters]
                for j in range(w):  # only the bytes under each filter's largest answer count
                    under = np.take_along_axis(x, peaks[i] + j, axis=1)
                    np.add.at(slopes[i][j], (under, np.arange(filters)[None]), own)
            slopes += [back[:, i * filters:(i + 1) * filters].sum(axis=0) for i in range(len(WIDTHS))]
            slopes.append(hidden.T @ wrong)
            step += 1
            for value, slope, m, v in zip(values, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                value -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ByteNetwork(weights, biases, dense, languages)


class Predictor:
    """A network with its look-up tables for pairs of bytes."""

    def __init__(self, network: ByteNetwork):
        self.network = network
        self.steps = []  # for each width: (offset, table, whether the table is over pairs)
        for table in network.filters:
            pairs = [(j, (table[j][:, None] + table[j + 1][None]).reshape(65536, -1), True)
                     for j in range(0, len(table) - 1, 2)]
            self.steps.append(pairs + ([(len(table) - 1, table[-1], False)] if len(table) % 2 else []))

    def of_texts(self, texts: Iterator[bytes]) -> Iterator[np.ndarray]:
        """Mean probabilities over each text's windows; short texts are handled together."""
        held: list[np.ndarray] = []

        def done() -> np.ndarray:
            sizes = np.array([len(w) for w in held])
            return np.add.reduceat(self.probabilities(np.concatenate(held)), np.cumsum(sizes) - sizes) / sizes[:, None]

        for raw in texts:
            held.append(windows_of(raw))
            if sum(map(len, held)) >= TOGETHER:
                yield from done()
                held.clear()
        if held:
            yield from done()

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        out = []
        for at in range(0, len(windows), TOGETHER):
            x = windows[at:at + TOGETHER].astype(np.intp)
            pairs, pooled = x[:, :-1] * 256 + x[:, 1:], []
            for width, steps, bias in zip(WIDTHS, self.steps, self.network.biases):
                n, answers = x.shape[1] - width + 1, None
                for offset, table, paired in steps:
                    found = table.take((pairs if paired else x)[:, offset:offset + n], axis=0)
                    answers = found if answers is None else np.add(answers, found, out=answers)
                pooled.append(answers.max(axis=1) + bias)
            hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
            out.append(_softmax(hidden @ self.network.dense[:-1] + self.network.dense[-1]))
        return np.concatenate(out)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 800) -> ByteNetwork | None:
    """Train on at most ``per_language`` documents of each language, one window from each.

    Documents are drawn by a hash of their text and the window's place by the
    same hash, so that beginnings do not count more than the rest. Copies of a text
    count once for each language. Rows with null language or text are left out. Without any row there is no network.
    """
    text = F.col(text_col)
    key = F.xxhash64(text)
    drawn = (labelled.where(F.col(lang_col).isNotNull() & text.isNotNull())
             .select(F.col(lang_col).alias("lang"), key.alias("key"),
                     F.substring(text, F.pmod(key, F.greatest(F.length(text) - WINDOW, F.lit(1))).cast("int") + 1,
                                 F.lit(WINDOW)).alias("part"))
             .dropDuplicates(["lang", "key"])
             .withColumn("share", F.pmod("key", F.lit(SHARES)))
             # the first of each share, then the first of these: no task gets all rows of a language
             .withColumn("n", F.row_number().over(Window.partitionBy("lang", "share").orderBy("key", "part")))
             .where(F.col("n") <= per_language)
             .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("key", "part")))
             .where(F.col("n") <= per_language).toPandas())
    if drawn.empty:
        return None
    languages = sorted(drawn["lang"].unique())
    drawn = drawn.sort_values(["lang", "key"])
    windows = np.concatenate([windows_of(t.encode())[:1] for t in drawn["part"]])
    return train(windows, np.searchsorted(languages, drawn["lang"]), languages)


def predict_column(network: ByteNetwork | None, text: str | Column) -> Column:
    """Struct ``(lang, score)`` of a text: ``und`` and 0 if it is null or has no letter."""

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictor = network and Predictor(network)
        for texts in batches:
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
            languages, scores = ["und"] * len(texts), np.zeros(len(texts))
            if predictor:
                raws = texts.filter(lettered).cast(pa.large_binary())
                for i, mean in zip(np.flatnonzero(lettered), predictor.of_texts(x.as_py() for x in raws)):
                    languages[i], scores[i] = network.languages[int(mean.argmax())], mean.max()
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(np.minimum(scores, 1.0))],
                                             names=["lang", "score"])

    predict.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(predict, "struct<lang: string, score: double>")(text)


def held_out() -> Column:
    """Documents that training never sees: a fifth, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify(docs: DataFrame, **settings) -> DataFrame:
    """Language of every document: ``(doc_id, held_out, lang_pred, score)``.

    The network learns from the ``lang`` of documents that are not held out;
    settings are passed on to :func:`fit`. ``score`` is the mean probability of
    the language over the text. Repeated rows each give a row.
    """
    ship_package(docs.sparkSession)
    network = fit(docs.where(~held_out()), **settings)
    return docs.select("doc_id", held_out().alias("held_out"), predict_column(network, F.col("text")).alias("_found")).select(
        "doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))


def keep_identified(docs: DataFrame, least_score: float = 0.5, **settings) -> DataFrame:
    """The documents whose language is found with a score of at least ``least_score``; columns stay as they are."""
    ship_package(docs.sparkSession)
    network = fit(docs.where(~held_out()), **settings)
    found = docs.select(F.struct("*").alias("_row"), predict_column(network, F.col("text")).alias("_found"))
    return found.where((F.col("_found.lang") != "und") & (F.col("_found.score") >= least_score)).select("_row.*")

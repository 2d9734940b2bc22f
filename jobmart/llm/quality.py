"""Text quality scores from random-indexing word vectors and a small neural network.

Every token has a fixed sparse random index vector; its word vector is the sum
of the index vectors of its neighbours in the whole corpus.  A document is the
mean of its tokens' word vectors, which a two-layer network turns into the
probability of good quality, calibrated by a temperature on rows kept from
training.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from jobmart.llm.samples import by_class

WORDS = 1 << 13  # tokens are hashed into this many word vectors
SIZE = 48
NONZERO = 2
REACH = 2  # neighbours on each side
SAMPLE = 20_000
HIDDEN = 32
_BLOCK = 1 << 18

# Runs of letters and digits (any non-ASCII byte counts as a letter), and runs of other signs.
_TOKENS = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^\s0-9A-Za-z_\x80-\xff]+")

_random = np.random.default_rng(7)
_PLACES = _random.integers(0, SIZE, (WORDS, NONZERO))
_SIGNS = _random.choice([-1.0, 1.0], (WORDS, NONZERO))


def token_numbers(text: str | None) -> np.ndarray:
    """Hashed numbers of all tokens of a text."""
    tokens = _TOKENS.findall((text or "").encode("utf-8", "replace"))
    return np.fromiter(map(zlib.crc32, tokens), np.int64, len(tokens)) % WORDS


def add_contexts(total: np.ndarray, numbers: np.ndarray) -> None:
    """Add the neighbours' index vectors of every token to ``total`` (flat: word x place)."""
    for start in range(0, len(numbers), _BLOCK):
        part = numbers[start:start + _BLOCK + REACH]
        for step in range(1, REACH + 1):
            left, right = part[:-step][:_BLOCK], part[step:][:_BLOCK]
            for word, other in ((left, right), (right, left)):
                for i in range(NONZERO):
                    total += np.bincount(word * SIZE + _PLACES[other, i], _SIGNS[other, i], WORDS * SIZE)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit word vectors learned from every whole ``text``: one row per hashed token.

    Each task sums its texts into one table of fixed size.  The tables are
    added up in two steps, so no task reads more than the square root of their
    number.
    """
    def packed(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([zlib.compress(total.astype(np.int64).tobytes(), 1)])], ["sums"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = np.zeros(WORDS * SIZE), [], 0
        for batch in batches:
            for text in batch.column(0):
                # A gap of the reach would keep documents apart; at this size the few pairs across do not matter.
                held.append(token_numbers(text.as_py()))
                size += len(held[-1])
                if size >= _BLOCK:
                    add_contexts(total, np.concatenate(held))
                    held, size = [], 0
        if size:
            add_contexts(total, np.concatenate(held))
        yield packed(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORDS * SIZE)
        for batch in batches:
            for sums in batch.column(0):
                total += np.frombuffer(zlib.decompress(sums.as_py()), np.int64)
        yield packed(total)

    tables = docs.select("text").mapInArrow(scan, "sums binary")
    steps = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) ** 0.5, 1)
    rows = (tables.repartition(int(steps)).mapInArrow(add, "sums binary")
            .repartition(1).mapInArrow(add, "sums binary").collect())
    total = sum((np.frombuffer(zlib.decompress(r.sums), np.int64) for r in rows), np.zeros(WORDS * SIZE))
    table = total.reshape(WORDS, SIZE)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(np.float32)


def pool(vectors: np.ndarray, text: str | None) -> np.ndarray:
    """Mean word vector of a text; zeros when it has no token."""
    counts = np.bincount(token_numbers(text), minlength=WORDS)
    return (counts @ vectors / max(counts.sum(), 1)).astype(np.float32)


@dataclass
class QualityModel:
    """Word vectors, the network's weights, the temperature of its output and the log odds of good quality overall.

    The temperature draws scores towards the overall share, not towards one half.
    """

    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0
    prior: float = 0.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers
        return np.tanh((pooled - self.center) / self.scale @ first + bias) @ second + last

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return self.calibrated(self.logits(pooled), self.temperature)

    def calibrated(self, logits: np.ndarray, temperature: float) -> np.ndarray:
        return _sigmoid(self.prior + (logits - self.prior) / temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _train(x: np.ndarray, y: np.ndarray, counts: np.ndarray, steps: int = 600, rate: float = 0.01,
           decay: float = 1e-3) -> list[np.ndarray]:
    """Weights of the two layers by Adam on the whole sample, each row as often as ``counts`` says."""
    share = counts / counts.sum()
    random = np.random.default_rng(1)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    mean, square = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        hidden = np.tanh(x @ layers[0] + layers[1])
        error = (_sigmoid(hidden @ layers[2] + layers[3]) - y) * share
        back = np.outer(error, layers[2]) * (1 - hidden ** 2)
        slopes = [x.T @ back + decay * layers[0], back.sum(axis=0), hidden.T @ error + decay * layers[2],
                  np.array([error.sum()])]
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope ** 2
            layers[i] = layers[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return layers


def fit(labelled: DataFrame, vectors: np.ndarray, sample: int = SAMPLE) -> QualityModel:
    """Train on ``text`` and ``quality`` (0 or 1) of about ``sample`` rows, in equal shares per label at most.

    A column ``weight``, where present, tells how many rows a row stands for.
    Rows weigh as many as they were drawn from, so scores follow the labels'
    shares in all of ``labelled``, whatever its size.  One row in five, by text, is kept from training to set the temperature.
    Rows without a label are ignored; without any, every text scores 0.5.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([zlib.crc32((t.as_py() or "").encode()) for t in batch.column(1)], pa.int64()),
                 pa.array([pool(vectors, t.as_py()).tobytes() for t in batch.column(1)], pa.binary()), batch.column(2)],
                ["quality", "mark", "pooled", "weight"])

    known = labelled.select(F.col("quality").cast("int").alias("quality"), "text",
                            (F.col("weight") if "weight" in labelled.columns else F.lit(1.0)).cast("double").alias("weight")
                            ).where("quality in (0, 1)")
    rows = sorted(by_class(known, "quality", F.col("text"), sample, "weight")
                  .mapInArrow(describe, "quality int, mark bigint, pooled binary, weight double").collect())
    if not rows:
        return QualityModel(vectors, np.zeros(SIZE), np.ones(SIZE),
                            [np.zeros((SIZE, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    x = np.array([np.frombuffer(r.pooled, np.float32) for r in rows], np.float64)
    y = np.array([r.quality for r in rows], np.float64)
    counts = np.array([r.weight for r in rows])
    kept = np.array([r.mark % 5 == 0 for r in rows])
    if kept.all() or not kept.any():
        kept[:] = False
    center, scale = x[~kept].mean(axis=0), x[~kept].std(axis=0) + 1e-6
    model = QualityModel(vectors, center, scale, _train((x[~kept] - center) / scale, y[~kept], counts[~kept]))
    good = np.clip(np.average(y, weights=counts), 1e-3, 1 - 1e-3)
    model.prior = float(np.log(good / (1 - good)))
    if kept.any():
        logits = model.logits(x[kept])

        def loss(temperature: float) -> float:
            p = np.clip(model.calibrated(logits, temperature), 1e-9, 1 - 1e-9)
            return -float(np.average(y[kept] * np.log(p) + (1 - y[kept]) * np.log(1 - p), weights=counts[kept]))

        model.temperature = float(min(np.geomspace(1, 8, 31), key=loss))
    return model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that the whole ``text`` is of good quality.

    Null and empty texts get the score of a text without tokens.  A column
    ``score`` that ``docs`` already has is replaced; all others, and repeated
    rows, stay.  An empty input gives an empty result.
    """
    docs = docs.drop("score")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = np.array([pool(model.vectors, t.as_py()) for t in batch.column(at)]).reshape(-1, SIZE)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(pooled).astype(np.float64))],
                                             [*batch.schema.names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("score", DoubleType())]))

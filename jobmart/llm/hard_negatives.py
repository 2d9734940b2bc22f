"""Hard negatives for contrastive training, found through rotated one-bit codes.

For an anchor and one of its positives (near vectors of the same label), hard
negatives are vectors of another label that score almost as high as the
positive.  Scores are inner products of vectors of whole numbers.

A random rotation spreads each vector evenly over its components; the signs of
the rotated components are its code, one bit each.  With the code goes the
alignment of the vector with its code vector.  Counting common bits estimates
a score, and the Cauchy-Schwarz inequality bounds what the code leaves out, so
the score lies in a known interval.  Only pairs whose interval reaches a place
among the results are scored, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.frames import stored
from jobmart.operators.keys import number_rows

ANCHORS_AT_ONCE = 4096  # anchors that every task holds at a time
_PAIRS_AT_ONCE = 1 << 21
_PLANES = 4  # bits to which the components of an anchor are rounded for counting


def whole_numbers(vector: str, scale: int = 256):
    """The components of column ``vector`` times ``scale``, rounded down; null unless all are finite numbers."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) != float("inf")), F.lit(False)))
    return F.when(finite, F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")))


def _rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


@dataclass
class Codes:
    """One-bit codes of vectors: ``words`` of 64 bits, alignment with the code vector and length of the rest."""

    words: np.ndarray
    aligned: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, rotation: np.ndarray) -> Codes:
        turned = vectors @ rotation
        aligned = np.abs(turned).sum(axis=1) / np.sqrt(max(turned.shape[1], 1))
        rest = np.sqrt(np.maximum((turned ** 2).sum(axis=1) - aligned ** 2, 0))
        return cls(_packed(turned > 0), aligned, rest)


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    padded = np.zeros((len(bits), -(-max(bits.shape[1], 1) // 64) * 64), bool)
    padded[:, :bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


class Anchors:
    """A bounded block of anchors, prepared for comparison with codes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.rotation = _rotation(vectors.shape[1])
        turned = vectors @ self.rotation
        low = turned.min(axis=1, initial=0)
        step = (turned.max(axis=1, initial=0) - low) / (2 ** _PLANES - 1)
        steps = np.rint((turned - low[:, None]) / np.where(step > 0, step, 1)[:, None]).astype(np.uint8)
        rounded = low[:, None] + step[:, None] * steps
        root = np.sqrt(max(turned.shape[1], 1))
        self.planes = [_packed(steps >> plane & 1) for plane in range(_PLANES)]
        self.low, self.step = 2 * low / root, 2 * step / root
        self.sum = rounded.sum(axis=1) / root
        self.error = np.abs(turned - rounded).sum(axis=1) / root
        self.square = (turned ** 2).sum(axis=1)

    def intervals(self, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of every anchor (row) with every code (column)."""
        def common(words: np.ndarray) -> np.ndarray:
            return sum(np.bitwise_count(words[:, None, i] & codes.words[None, :, i]).astype(np.int32)
                       for i in range(codes.words.shape[1]))

        counts = sum(common(plane) << n for n, plane in enumerate(self.planes))
        ones = np.bitwise_count(codes.words).sum(axis=1)
        along = self.low[:, None] * ones + self.step[:, None] * counts - self.sum[:, None]
        beside = np.sqrt(np.maximum(self.square[:, None]
                                    - np.maximum(np.abs(along) - self.error[:, None], 0) ** 2, 0))
        # A little more, for the rounding of these sums themselves.
        width = codes.aligned * self.error[:, None] + codes.rest * beside
        width += 1e-9 * (1 + self.square[:, None] + codes.aligned ** 2 + codes.rest ** 2)
        middle = codes.aligned * along
        return middle - width, middle + width

    def scores(self, anchors: np.ndarray, vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact scores of pairs; the sums stay whole below 2 ** 53."""
        out = np.empty(len(anchors), np.int64)
        for at in range(0, len(anchors), 1 << 17):
            part = slice(at, at + (1 << 17))
            out[part] = np.einsum("ij,ij->i", self.vectors[anchors[part]], vectors[rows[part]])
        return out


class Best:
    """The ``size`` highest scores of every anchor so far; of equal scores the smaller ids."""

    def __init__(self, anchors: int, size: int):
        self.size = size
        self.held = np.empty((3, 0), np.int64)  # anchor, score, id
        self.least = np.full(anchors, np.iinfo(np.int64).min)  # a score below cannot enter any more

    def add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        found = scores >= self.least[anchors]
        if not found.any():
            return
        rows = np.concatenate([self.held, np.array([anchors[found], scores[found], ids[found]])], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        starts = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - starts
        self.held = rows[:, place < self.size]
        last = rows[:, place == self.size - 1]
        self.least[last[0]] = last[1]


def _filled(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` components, shorter ones filled with zeros and longer ones cut."""
    lengths = np.diff(vectors.offsets.to_numpy())
    if (lengths == size).all():
        return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return np.array([np.pad(v[:size], (0, max(size - len(v), 0))) for v in vectors.to_pylist()], np.float64)


def _batches(batches: Iterator[pa.RecordBatch], anchors: Anchors):
    """Ids, labels, vectors and codes in pieces that keep the comparison with all anchors small."""
    at_once = max(_PAIRS_AT_ONCE // max(len(anchors.ids), 1), 1)
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            part = batch.slice(start, at_once)
            ids, labels = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            vectors = _filled(part.column(2), anchors.vectors.shape[1])
            yield ids, labels, vectors, Codes.of(vectors, anchors.rotation)


def _find_positives(anchors, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = anchors.value
        best = Best(len(block.ids), size)
        for ids, labels, vectors, codes in _batches(batches, block):
            high = block.intervals(codes)[1]
            able = (block.labels[:, None] == labels) & (block.ids[:, None] != ids) & (high >= best.least[:, None])
            at, rows = np.nonzero(able)
            best.add(at, block.scores(at, vectors, rows), ids[rows])
        at, scores, ids = best.held
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (block.ids[at], scores, ids)],
                                         ["anchor_id", "positive_score", "positive_id"])
    return run


def _find_negatives(anchors, positives, size: int, least_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = anchors.value
        high = positives.value  # anchor x rank: the positive's score, -1 without one
        low = -(-least_percent * high // 100)
        best = [Best(len(block.ids), size) for _ in range(high.shape[1])]
        none = high < 0  # no score is both at most a negative one and near it
        for ids, labels, vectors, codes in _batches(batches, block):
            lowest, highest = block.intervals(codes)
            near = np.zeros(lowest.shape, bool)
            for rank, found in enumerate(best):
                floor = np.where(none[:, rank], np.inf, np.maximum(low[:, rank], found.least))
                near |= (highest >= floor[:, None]) & (lowest <= high[:, rank, None])
            at, rows = np.nonzero(near & (block.labels[:, None] != labels))
            scores = block.scores(at, vectors, rows)
            for rank, found in enumerate(best):
                fits = ~none[at, rank] & (scores >= low[at, rank]) & (scores <= high[at, rank])
                found.add(at[fits], scores[fits], ids[rows[fits]])
        for rank, found in enumerate(best):
            at, scores, ids = found.held
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (block.ids[at], np.full(len(at), rank + 1, np.int32), scores, ids)],
                ["anchor_id", "positive_rank", "negative_score", "negative_id"])
    return run


def _first(rows: DataFrame, by: list[str], score: str, key: str, size: int, rank: str) -> DataFrame:
    """The first ``size`` rows of each group by descending score, numbered from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), key)
    return rows.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= size)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
         least_percent: int = 80, at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """Hard negatives of every anchor for each of its best positives.

    ``vectors`` has ``vec_id``, ``label`` (whole numbers) and ``vector``, an
    array of whole numbers as doubles (see :func:`whole_numbers`); ``anchors``
    is the part of it to search for.  Rows with a null in one of the three take
    no part.  Vectors shorter than the longest anchor are filled with zeros and
    longer ones cut to it, as the anchors have nothing there.  Scores must stay
    below 2 ** 53.

    An anchor's positives are the ``positives`` other rows of its label with
    the highest scores; its negatives for a positive are the ``negatives``
    highest-scoring rows of other labels that reach ``least_percent`` of the
    positive's score and do not exceed it.  Equal scores go by ascending id.
    Repeated anchors count once; repeated rows are candidates each.  Rows with
    the anchor's own id are never its positives.

    Every task compares its rows with a block of ``at_once`` anchors, so what is
    sent to the tasks is bounded, and the blocks follow one another.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Empty inputs give an empty result.
    """
    spark = vectors.sparkSession
    columns = [F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), "vector"]
    complete = "vec_id is not null and label is not null and vector is not null"
    rows = stored(vectors.select(*columns).where(complete), "vectors")
    asked = stored(anchors.select(*columns).where(complete).dropDuplicates(["vec_id"]), "anchors")
    asked = stored(number_rows(asked, ["vec_id"], "number", -1), "numbered-anchors")
    blocks = asked.agg(F.max("number")).first()[0]
    found = []
    for start in range(0, 0 if blocks is None else blocks + 1, at_once):
        block = asked.where(F.col("number").between(start, start + at_once - 1)).toArrow()
        ids, labels = (block[name].to_numpy() for name in ("vec_id", "label"))
        values = block["vector"].combine_chunks()
        shared = spark.sparkContext.broadcast(
            Anchors(ids, labels, _filled(values, max(np.diff(values.offsets.to_numpy())))))
        near = _first(rows.mapInArrow(_find_positives(shared, positives),
                                      "anchor_id bigint, positive_score bigint, positive_id bigint"),
                      ["anchor_id"], "positive_score", "positive_id", positives, "positive_rank")
        near = stored(near, "positives")
        place = {int(anchor): i for i, anchor in enumerate(ids)}
        top = np.full((len(place), positives), -1)
        for row in near.collect():  # at most at_once x positives rows
            top[place[row.anchor_id], row.positive_rank - 1] = row.positive_score
        scores = spark.sparkContext.broadcast(top)
        far = _first(rows.mapInArrow(_find_negatives(shared, scores, negatives, least_percent),
                                     "anchor_id bigint, positive_rank int, negative_score bigint, negative_id bigint"),
                     ["anchor_id", "positive_rank"], "negative_score", "negative_id", negatives, "rank")
        found.append(stored(near.join(far, ["anchor_id", "positive_rank"])
                            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                                    "negative_id", "positive_score", "negative_score"), "hard-negatives"))
        shared.unpersist()
        scores.unpersist()
    if not found:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                         "positive_score bigint, negative_score bigint")
    return reduce(DataFrame.unionByName, found)

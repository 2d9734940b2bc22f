"""Language identification with a string kernel.

Two texts are as alike as the share of letter n-grams (lengths one to three)
that occur in both: the blended-spectrum presence kernel.  Kernel ridge
regression, one language against the rest, is fitted on a Nyström
approximation: texts are described by their kernel values with a few landmark
texts.  Scoring a batch of texts is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StringType, StructType

from jobmart.llm.samples import by_class

UNKNOWN = "und"
GRAM_BITS = 14  # n-grams are hashed into 2 ** GRAM_BITS places
LONGEST_GRAM = 3
LANDMARKS = 256
SAMPLE = 6000
RIDGE = 1e-2
_ROWS = 128

_LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(text: str | None) -> np.ndarray | None:
    """Presence of each hashed letter n-gram in the whole text, or None if it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    letters = _LETTERS[codes]
    if not letters.any():
        return None
    codes = np.where(letters, codes, np.uint32(32))
    codes = np.concatenate([[np.uint32(32)], codes, [np.uint32(32)]])
    present = np.zeros(1 << GRAM_BITS, bool)
    mixed = np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST_GRAM + 1):
        size = len(codes) - n + 1
        if size <= 0:
            break
        mixed = (mixed[:size] ^ codes[n - 1:]) * np.uint32(0x9E3779B1) + np.uint32(n)
        present[(mixed ^ mixed >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - GRAM_BITS)] = True
    return present


@dataclass
class LanguageModel:
    """Landmark texts (packed n-gram presence) and the regression weights of each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Score of each language for a batch of n-gram presence rows."""
        return _kernel(present, np.unpackbits(self.landmarks, axis=1).astype(np.float32)) @ self.weights


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a = a.astype(np.float32)
    return (a @ b.T) / np.sqrt(np.outer(a.sum(axis=1), b.sum(axis=1)))


def fit(labelled: DataFrame, sample: int = SAMPLE, landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang``, on about ``sample`` rows in equal shares per language.

    Only the n-gram presence of the sampled texts (2 kB each) reaches the
    driver.  Without usable rows the model knows no language.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang.as_py(), grams(text.as_py())) for lang, text in zip(*batch.columns)]
            found = [(lang, np.packbits(g).tobytes()) for lang, g in found if g is not None]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], t) for i, t in
                                              enumerate((pa.string(), pa.binary()))], ["lang", "grams"])

    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    rows = sorted(by_class(known, "lang", F.col("text"), sample)
                  .mapInArrow(pack, "lang string, grams binary").distinct().collect())
    languages = sorted({r.lang for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((0, 0), np.uint8), np.zeros((0, 0), np.float32))
    packed = np.array([np.frombuffer(r.grams, np.uint8) for r in rows])
    order = np.random.default_rng(0).permutation(len(rows))
    marks = packed[order[:landmarks]]
    full = np.unpackbits(marks, axis=1).astype(np.float32)
    similar = np.concatenate([_kernel(np.unpackbits(packed[i:i + _ROWS], axis=1), full)
                              for i in range(0, len(packed), _ROWS)]).astype(np.float64)
    values, vectors = np.linalg.eigh(_kernel(full, full).astype(np.float64))
    sound = values > 1e-6
    to_features = vectors[:, sound] / np.sqrt(values[sound])
    features = similar @ to_features
    target = np.array([[r.lang == lang for lang in languages] for r in rows], np.float64)
    gram = features.T @ features + RIDGE * len(rows) / len(marks) * np.eye(features.shape[1])
    weights = to_features @ np.linalg.solve(gram, features.T @ target)
    return LanguageModel(languages, marks, weights.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) for every whole ``text``.

    ``lang_pred`` is ``und`` with score 0 when the text is null or has no
    letter, or the model knows no language.  Columns of these names that
    ``docs`` already has are replaced; all others, and repeated rows, stay.  An
    empty input gives an empty result.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, b.num_rows, _ROWS)):
            found = [grams(text.as_py()) for text in batch.column(at)]
            names, scores = [UNKNOWN] * len(found), np.zeros(len(found))
            with_text = [i for i, g in enumerate(found) if g is not None and model.languages]
            if with_text:
                table = model.scores(np.array([found[i] for i in with_text]))
                for i, best, value in zip(with_text, table.argmax(axis=1), table.max(axis=1)):
                    names[i], scores[i] = model.languages[best], value
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names), pa.array(np.clip(scores, 0, 1))],
                [*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(score, schema)

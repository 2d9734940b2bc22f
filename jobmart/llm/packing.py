"""Packing of documents, in their order, into training sequences of one length.

The ids of all documents form one stream.  Dynamic programming chooses where
to cut it into windows: the cost of a window is its padding plus a penalty when
its end splits a document.  Cuts are allowed between documents, after
sentences, and, within long sentences, at regular distances.  The best previous
cut is a sliding-window minimum, which a monotone queue gives in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.tokens import END_ID, ID_TYPE, REMEMBERED, WordEncoder, word_encoder

WINDOW = 4096
# Penalties in tokens of padding: a cut between sentences, and one inside a sentence.
SENTENCE_CUT = 8
HARD_CUT = 32
# Distance of the cuts offered inside a sentence longer than twice that.
HARD_STEP = 32
# Windows planned together; the first half is final, the rest is planned again with what follows.
HORIZON = 64
PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> list[int]:
    """Cheapest cuts of a stream: indexes into ``positions``, the last position included.

    ``positions`` ascend from 0, at most ``window`` apart; ``penalties`` holds
    the price of a cut at each.
    """
    at, price = positions.tolist(), penalties.tolist()
    key, back = [0.0] * len(at), [0] * len(at)
    queue = deque([0])
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > window:
            queue.popleft()
        back[j] = queue[0]
        # key = cost up to here + position: what differs between the previous cuts to choose from
        key[j] = key[queue[0]] + window + price[j]
        while queue and key[queue[-1]] >= key[j]:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(j)
        j = back[j]
    return cuts[::-1]


def _binary_parts(length: int) -> list[int]:
    """Powers of two, largest first, that add up to ``length``."""
    return [1 << b for b in reversed(range(length.bit_length())) if length >> b & 1]


class _Packer:
    """Packs one partition's documents as they arrive, holding ``HORIZON`` windows at most besides a document."""

    def __init__(self, sentence_end: np.ndarray, window: int, first_sequence: int):
        self.sentence_end, self.window, self.sequence = sentence_end, window, first_sequence
        self.docs: list[list] = []  # [doc_id, ids still to pack, ids packed before, all ids]
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> list[tuple]:
        self.docs.append([doc_id, ids, 0, len(ids)])
        self.held += len(ids)
        return self._plan(final=False) if self.held >= HORIZON * self.window else []

    def finish(self) -> list[tuple]:
        return self._plan(final=True) if self.docs else []

    def _plan(self, final: bool) -> list[tuple]:
        ids = np.concatenate([d[1] for d in self.docs])
        ends = np.cumsum([len(d[1]) for d in self.docs])
        price = np.full(len(ids) + 1, -1.0)
        price[np.flatnonzero(self.sentence_end[ids]) + 1] = SENTENCE_CUT
        price[0] = price[ends] = 0
        known = np.flatnonzero(price >= 0)
        for i in np.flatnonzero(np.diff(known) > 2 * HARD_STEP):
            price[known[i] + HARD_STEP:known[i + 1]:HARD_STEP] = HARD_CUT
        positions = np.flatnonzero(price >= 0)
        cuts = positions[choose_cuts(positions, price[positions], self.window)]
        if final:
            # The last sequence would be mostly padding; lengths that are powers of two need none.
            start = int(cuts[-2]) if len(cuts) > 1 else 0
            if int(cuts[-1]) - start < self.window:
                cuts = np.concatenate([cuts[:-1], start + np.cumsum(_binary_parts(int(cuts[-1]) - start))])
        else:
            cuts = cuts[:max(len(cuts) // 2, 1)]
        return self._cut(cuts, ends)

    def _cut(self, cuts: np.ndarray, ends: np.ndarray) -> list[tuple]:
        out, offset, begin, done = [], 0, 0, int(cuts[-1])
        full = set(cuts.tolist())
        doc = 0
        for end in np.union1d(cuts, ends[ends <= done]).tolist():
            doc_id, ids, packed, total = entry = self.docs[doc]
            size = end - begin
            out.append((doc_id, packed, size, ids[:size].astype(ID_TYPE).tobytes(), total, self.sequence, offset))
            entry[1], entry[2], offset, begin = ids[size:], packed + size, offset + size, end
            if not len(entry[1]):
                doc += 1
            if end in full:
                self.sequence, offset = self.sequence + 1, 0
        self.docs, self.held = self.docs[doc:], self.held - done
        return out


def _sentence_ends(encoder: WordEncoder) -> np.ndarray:
    """For each token id, whether it is punctuation that ends a sentence."""
    vocabulary = encoder.tokenizer.get_vocab()
    table = np.zeros(max(vocabulary.values()) + 1, bool)
    for token, i in vocabulary.items():
        mark = token.replace("</w>", "")
        table[i] = bool(mark) and not mark.strip(".!?")
    return table


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID,
         remember: int = REMEMBERED) -> DataFrame:
    """Pack every document, with ``end_id`` after it, into sequences of at most ``window`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Documents follow each other in ascending ``doc_id``; null ids come first,
    and rows with equal ids, repeated rows included, are each packed.  A null
    or empty text has only its end id.  Sequences are to be padded to ``window``
    unless their length is a power of two, which only the last ones of a
    partition use.  An empty input gives an empty result.  Each Python worker
    keeps the ids of up to ``remember`` words.

    Returns one row per piece of a document: ``doc_id``, ``start`` (the
    document's ids before it), ``length``, ``ids`` (little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` there.
    """
    names = [f.split()[0] for f in PIECES.split(", ")]
    types = [pa.binary() if n == "ids" else pa.int64() for n in names]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, remember)
        packer = _Packer(_sentence_ends(encoder), window, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.append(np.frombuffer(encoder.encode(text.as_py()), ID_TYPE), ID_TYPE.type(end_id))
                if rows := packer.add(doc_id.as_py(), ids):
                    yield batch_of(rows)
        if rows := packer.finish():
            yield batch_of(rows)

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(fill, PIECES))

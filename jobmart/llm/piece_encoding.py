"""SentencePiece encoding that keeps each piece's place in the original text, and decoding.

Texts are normalised here, by the model's compiled character map (longest
matching prefix first) and its white-space rules, while recording which source
bytes every normalised byte comes from.  The pieces of the normalised text are
then projected to byte spans of the source.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Texts of one output batch, in characters: bounds the memory of a task.
_BATCH_CHARS = 4_000_000


def read_character_map(blob: bytes) -> dict[str, str]:
    """Replacement of each source string in a model's compiled character map.

    The map is a double-array trie of 32-bit units, preceded by its size in
    bytes and followed by the replacements, each ended by a zero byte.  In a
    unit, bit 31 marks a value, the low 8 bits are the label, bit 8 says that a
    value hangs below it, and bits 10 to 30 are the offset to the children
    (times 256 when bit 9 is set).
    """
    if not blob:
        return {}
    size = int.from_bytes(blob[:4], "little")
    units, texts = np.frombuffer(blob[4:4 + size], "<u4").tolist(), blob[4 + size:]
    shift = lambda unit: (unit >> 10) << ((unit & 1 << 9) >> 6)
    found, todo = {}, [(shift(units[0]), b"")]
    while todo:
        node, prefix = todo.pop()
        for label in range(1, 256):
            at = node ^ label
            if at < len(units) and units[at] & (1 << 31 | 0xFF) == label:
                below = at ^ shift(units[at])
                if units[at] >> 8 & 1:
                    start = units[below] & 0x7FFFFFFF
                    found[(prefix + bytes([label])).decode()] = texts[start:texts.index(b"\0", start)].decode()
                todo.append((below, prefix + bytes([label])))
    return found


class Normalizer:
    """Normalisation with source alignment, by a model's normaliser settings."""

    def __init__(self, rules: dict[str, str], prefix: bool = True, trim: bool = False):
        self.rules, self.prefix, self.trim = rules, prefix, trim
        self.longest = max(map(len, rules), default=0)
        starts = "".join(sorted({re.escape(source[0]) for source in rules}))
        self._starts = re.compile(f"[{starts}]") if rules else None

    def __call__(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text, and positions (normalised byte, source byte) where a new stretch begins.

        Between two positions, bytes correspond one to one until the source
        stretch ends.
        """
        out, normal, source = [], [], []
        here = there = 0  # bytes of the source and of the normalised text so far

        def put(part: str, taken: int) -> None:
            nonlocal here, there
            if part:
                normal.append(there)
                source.append(here)
                out.append(part)
                there += len(part.encode())
            here += taken

        spaced = self.trim  # leading spaces go as repeated ones do
        for part, taken in self._mapped(text):
            for word in re.findall(" |[^ ]+", part) if part else [""]:
                size = len(word.encode()) if part == taken else 0
                if word == " ":
                    put("" if spaced else SPACE, size)
                    spaced = self.trim
                else:
                    put(word, size)
                    spaced = spaced and not word
            if part != taken:
                here += len(taken.encode())
        while self.trim and out and out[-1] == SPACE:
            there -= len(SPACE.encode())
            out.pop(), normal.pop(), source.pop()
        shift = len(SPACE.encode()) if self.prefix and out else 0
        text = (SPACE if shift else "") + "".join(out)
        return (text, np.array(([0] if shift else []) + [n + shift for n in normal] + [there + shift]),
                np.array(([0] if shift else []) + source + [here]))

    def _mapped(self, text: str) -> Iterator[tuple[str, str]]:
        """Stretches of the text as (normalised, source), rules applied to the longest match."""
        at = done = 0
        while self._starts and (match := self._starts.search(text, at)):
            at = match.start()
            for size in range(min(self.longest, len(text) - at), 0, -1):
                if (source := text[at:at + size]) in self.rules:
                    if done < at:
                        yield text[done:at], text[done:at]
                    yield self.rules[source], source
                    at = done = at + size
                    break
            else:
                at += 1
        if done < len(text):
            yield text[done:], text[done:]


class PieceEncoder:
    """Encodes and decodes with a SentencePiece BPE model, remembering up to ``remember`` words.

    No piece of such a model has a space after another character, so words can
    be encoded one by one.
    """

    def __init__(self, path: str, remember: int = 200_000):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        self.processor = SentencePieceProcessor(model_proto=model.SerializeToString())
        spec = model.normalizer_spec
        self.normalize = Normalizer(read_character_map(spec.precompiled_charsmap), spec.add_dummy_prefix,
                                    spec.remove_extra_whitespaces)
        self.plain = not self.normalize.rules and spec.add_dummy_prefix and not spec.remove_extra_whitespaces
        self.widths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in model.pieces], np.int64)
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.core = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.remember = remember
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, and the source byte at which each piece ends (and the next one begins)."""
        if self.plain:
            normal = SPACE + text.replace(" ", SPACE) if text else ""
        else:
            normal, at, source = self.normalize(text)
        words = _WORDS.findall(normal)
        new = [word for word in set(words) if word not in self._known]
        if new:
            if len(self._known) + len(new) > self.remember:
                self._known.clear()
                new = list(set(words))
            for word, ids in zip(new, self.core.encode(new, num_threads=1)):
                self._known[word] = np.array(ids, np.int32).tobytes()
        ids = np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.int32)
        ends = np.cumsum(self.widths[ids])
        if self.plain:
            # Every space grew from one byte to three, and three were put in front.
            spaces = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 32)
            grown = spaces + 2 * np.arange(len(spaces)) + 6
            return ids, ends - 3 - 2 * np.searchsorted(grown, ends, "right")
        stretch = np.searchsorted(at, ends, "right") - 1
        limit = source[np.minimum(stretch + 1, len(source) - 1)]
        exact = at[stretch] == ends
        return ids, np.where(exact, source[stretch], np.minimum(source[stretch] + ends - at[stretch], limit))

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist())


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker, which keeps its words from one task to the next."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode every text with the SentencePiece model file ``model`` and decode the ids again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty and has no pieces.  Every row, repeated ones included,
    gives one row; an empty input gives an empty result.

    Returns ``doc_id``, ``ids``, ``ends`` (piece i covers the UTF-8 bytes of
    the original text from ``ends[i - 1]``, or 0, up to ``ends[i]``) and
    ``decoded``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            doc_ids, ids, ends, decoded = zip(*rows)
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(x).astype(np.int32)))
                     for x in (ids, ends)]
            return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), *lists, pa.array(decoded)],
                                              ["doc_id", "ids", "ends", "decoded"])

        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                text = text.as_py() or ""
                ids, ends = encoder.encode(text)
                rows.append((doc_id.as_py(), ids, ends, encoder.decode(ids)))
                held += len(text)
                if held > _BATCH_CHARS:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id bigint, ids array<int>, ends array<int>, decoded string"))

"""Token ids in Arrow files of equal-length sequences.

Documents are laid end to end in ascending ``doc_id`` order and cut into
sequences of one length.  Every range of ids becomes one Arrow file whose
record batches hold ``ids`` and ``mask`` as fixed-size lists, so sequence i is
row ``i % BATCH`` of batch ``i // BATCH`` and can be read from a memory map
without copying.  A second Arrow file lists where each document starts.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.frames import stored
from jobmart.llm.tokens import END_ID, ID_TYPE, word_encoder

SEQUENCE = 2048
BATCH = 64
MANIFEST = "shard int, file string, index string, documents bigint, tokens bigint"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named as Spark names it."""
    if re.match(r"(file:)?/", folder):
        return fs.LocalFileSystem(), re.sub("^(file:)?/+", "/", folder)
    return fs.FileSystem.from_uri(folder)


class _Sequences:
    """Cuts a stream of ids into padded sequences and writes them in full batches."""

    def __init__(self, sink, id_type: pa.DataType, length: int):
        self.id_type, self.length = id_type, length
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.parts: list[np.ndarray] = []
        self.held = 0

    def add(self, ids: np.ndarray) -> None:
        self.parts.append(ids)
        self.held += len(ids)
        size = BATCH * self.length
        if self.held >= size:
            flat = np.concatenate(self.parts)
            whole = len(flat) // size * size
            for start in range(0, whole, size):
                self._write(flat[start:start + size], size)
            self.parts, self.held = [flat[whole:]], len(flat) - whole

    def _write(self, ids: np.ndarray, size: int) -> None:
        flat = np.zeros(size, self.id_type.to_pandas_dtype())
        flat[:len(ids)] = ids
        columns = [pa.array(flat), pa.array(np.arange(size) < len(ids))]
        self.writer.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns], schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._write(np.concatenate(self.parts), -(-self.held // self.length) * self.length)
        self.writer.close()


class TokenFile:
    """Random access to one file of sequences."""

    def __init__(self, filesystem: fs.FileSystem, path: str):
        local = isinstance(filesystem, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else filesystem.open_input_file(path))
        self.length = self.reader.schema.field("ids").type.list_size
        self._at, self._flat = -1, None

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file's stream."""
        size, out = BATCH * self.length, []
        while count > 0:
            at, offset = divmod(start, size)
            if at != self._at:
                self._at, self._flat = at, self.reader.get_batch(at).column("ids").flatten().to_numpy()
            out.append(self._flat[offset:offset + count])
            start, count = start + len(out[-1]), count - len(out[-1])
        return np.concatenate(out) if out else np.empty(0, ID_TYPE)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, length: int = SEQUENCE,
                      end_id: int = END_ID) -> DataFrame:
    """Encode ``text``, append ``end_id`` to each document and write the ids under ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text has only its end id.  Null ids come first; rows with equal
    ids, repeated rows included, are each written, in no fixed order.  The
    last sequence of a file is padded, with a mask of false.  ``folder`` must be
    shared by all executors.  An empty input writes no file.

    Returns the manifest, one row per file in stream order.  A task that is
    run again writes under new names; only files in the manifest count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        id_type = pa.uint16() if encoder.tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()
        filesystem, path = _open(folder)
        name, position, documents, sequences = uuid.uuid4().hex, 0, 0, None
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        for batch in batches:
            if not batch.num_rows:
                continue
            if sequences is None:
                filesystem.create_dir(path)
                streams = [filesystem.open_output_stream(f"{path}/{name}.{kind}.arrow") for kind in ("tokens", "documents")]
                sequences, index = _Sequences(streams[0], id_type, length), pa.ipc.new_file(streams[1], schema)
            counts = []
            for text in batch.column("text"):
                ids = np.frombuffer(encoder.encode(text.as_py()), ID_TYPE)
                sequences.add(np.append(ids, end_id).astype(id_type.to_pandas_dtype()))
                counts.append(len(ids) + 1)
            starts = position + np.cumsum(counts) - counts
            index.write_batch(pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(starts), pa.array(counts, pa.int64())], schema=schema))
            position, documents = position + sum(counts), documents + len(counts)
        if sequences is not None:
            sequences.close()
            index.close()
            for stream in streams:
                stream.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([f"{name}.tokens.arrow"]),
                 pa.array([f"{name}.documents.arrow"]), pa.array([documents]), pa.array([position])],
                ["shard", "file", "index", "documents", "tokens"])

    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Documents read back from the files of a manifest.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _open(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            tokens = TokenFile(filesystem, f"{path}/{shard['file']}")
            index = pa.ipc.open_file(filesystem.open_input_file(f"{path}/{shard['index']}"))
            for i in range(index.num_record_batches):
                rows = index.get_batch(i)
                for at in range(0, rows.num_rows, 1000):
                    part = rows.slice(at, 1000)
                    starts, counts = part.column("start").to_numpy(), part.column("n_tokens").to_numpy()
                    ids = [tokens.ids(s, n).astype(ID_TYPE).tobytes() for s, n in zip(starts.tolist(), counts.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.array(starts + shard["base"]), part.column("n_tokens"),
                         pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    shards = manifest.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    # The number is given, or Spark would merge the few manifest rows into one task that reads all files.
    return (shards.repartitionByRange(max(manifest.count(), 1), "shard")
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))

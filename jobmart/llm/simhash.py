"""Near-duplicate documents by SimHash fingerprints compared around the anchors of a covering code.

The anchors are the code words of a product of nine [7,4] Hamming codes over
63 of the 64 bits (the last bit is part of the anchor as it is).  The code is
perfect: every 7-bit word lies within one bit of exactly one code word, so the
product covers all fingerprints with radius nine.

Two fingerprints at most ``2 r`` bits apart have a midpoint within ``r`` bits
of both.  Each fingerprint is therefore sent to the anchors of all points
within ``r`` bits of it (a subset of the anchors within covering radius plus
threshold, and about 26 of them for a threshold of two bits, where the full
ball would hold millions), and the pair meets at its midpoint's anchor.  There
the distinct fingerprints are compared by their differing bits.  An anchor with
very many of them sorts the points around them instead, where fingerprints
within the threshold meet, so that its work does not grow with their square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.components import components
from jobmart.llm.frames import join_by_key, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
_CHUNK = 1 << 15
_POINTS_AT_ONCE = 1 << 12
_COMPARED = 1 << 11  # fingerprints of an anchor up to which each is compared with each
_SORTED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    ASCII letters are lower-cased and words are split at ASCII white space.  A
    bit is set when more than half of the shingle hashes (XXH64, seed 42,
    repeats included) have it set.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = iter([b" ".join(tokens)])
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    n = max(len(tokens) - words + 1, 1)
    hashes = np.fromiter(map(_shingle_hash, shingles), np.dtype("<u8"), n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, _CHUNK):
        bits = np.unpackbits(hashes[start:start + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def _shingle_hash(shingle: bytes) -> int:
    return xxhash.xxh64_intdigest(shingle, 42)


def anchor(points: np.ndarray) -> np.ndarray:
    """Number of the covering-code word nearest to each 64-bit point.

    Bit ``b + 9 i`` is bit i of block b, so all nine blocks are decoded
    together: the three parity checks name the bit to correct, and the four
    information bits of the corrected blocks, with the last bit, number the
    anchor.
    """
    full = np.uint64(0x1FF)
    plane = [(points >> np.uint64(9 * i)) & full for i in range(7)]
    checks = [plane[0] ^ plane[2] ^ plane[4] ^ plane[6],
              plane[1] ^ plane[2] ^ plane[5] ^ plane[6],
              plane[3] ^ plane[4] ^ plane[5] ^ plane[6]]
    out = points >> np.uint64(63)
    for i in (2, 4, 5, 6):  # the positions that are no power of two carry information
        wrong = full
        for bit, check in enumerate(checks):
            wrong = wrong & (check if (i + 1) >> bit & 1 else check ^ full)
        out = out << np.uint64(9) | (plane[i] ^ wrong)
    return out


def _ball(radius: int) -> np.ndarray:
    """Masks of at most ``radius`` set bits."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return np.array(masks, np.uint64)


def _to_anchors(radius: int):
    masks = _ball(radius)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for start in range(0, len(prints), _POINTS_AT_ONCE):
                own = prints[start:start + _POINTS_AT_ONCE]
                anchors = np.sort(anchor(own[:, None] ^ masks), axis=1)
                first = np.ones(anchors.shape, bool)
                first[:, 1:] = anchors[:, 1:] != anchors[:, :-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[first].view(np.int64)),
                     pa.array(np.repeat(own, first.sum(axis=1)).view(np.int64))], ["anchor", "print"])

    return replicate


def _compared(anchors: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints of one anchor at most ``max_bits`` bits apart; rows are sorted by anchor.

    Every fingerprint is compared with the next one of its anchor, then with the
    one after that, until no anchor has any more.
    """
    left = np.arange(len(prints))
    for step in range(1, len(prints)):
        left = left[left < len(prints) - step]
        left = left[anchors[left] == anchors[left + step]]
        if not len(left):
            return
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits]
        yield prints[near], prints[near + step]


def _meeting(anchor_number: np.uint64, prints: np.ndarray, masks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links for an anchor with very many fingerprints: those that share a midpoint, found by sorting.

    The points around the fingerprints are sorted in parts of bounded size.
    """
    parts = np.uint64(-(-len(prints) // _SORTED_AT_ONCE))
    for part in range(int(parts)):
        points, owners = [], []
        for start in range(0, len(prints), _POINTS_AT_ONCE):
            own = prints[start:start + _POINTS_AT_ONCE]
            around = own[:, None] ^ masks
            here = (anchor(around) == anchor_number) & (around % parts == np.uint64(part))
            points.append(around[here])
            owners.append(np.repeat(own, here.sum(axis=1)))
        points, owners = np.concatenate(points), np.concatenate(owners)
        order = np.argsort(points)
        points, owners = points[order], owners[order]
        same = np.nonzero(points[1:] == points[:-1])[0]
        yield owners[same], owners[same + 1]


def _at_anchors(max_bits: int):
    masks = _ball(max_bits // 2)

    def links(anchors: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        numbers, starts, sizes = np.unique(anchors, return_index=True, return_counts=True)
        few = np.repeat(sizes <= _COMPARED, sizes)
        found = list(_compared(anchors[few], prints[few], max_bits))
        for at in np.nonzero(sizes > _COMPARED)[0]:
            found += _meeting(numbers[at], prints[starts[at]:starts[at] + sizes[at]], masks)
        if found:
            ends = [np.concatenate([pair[i] for pair in found]) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(*ends).view(np.int64)),
                                              pa.array(np.minimum(*ends).view(np.int64))], ["print", "other"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty((2, 0), np.uint64)]
        for batch in batches:
            rows = np.array([c.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns])
            last = np.searchsorted(rows[0], rows[0, -1]) if rows.size else 0
            if last:  # all anchors but the last one are complete
                yield from links(*np.concatenate([*held, rows[:, :last]], axis=1))
                held = []
            elif rows.size and held[-1].size and held[-1][0, -1] != rows[0, 0]:
                yield from links(*np.concatenate(held, axis=1))
                held = []
            held.append(rows[:, last:])
        yield from links(*np.concatenate(held, axis=1))

    return compare


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one bigint column of distinct fingerprints.  The result
    (``print``, ``other``) has a path between any two fingerprints within the
    threshold, not a row for each pair.  ``max_bits`` must be even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: links meet at the midpoint of two fingerprints")
    replicas = prints.mapInArrow(_to_anchors(max_bits // 2), "anchor bigint, print bigint")
    return (replicas.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_at_anchors(max_bits), "print bigint, other bigint")
            .where("print != other").distinct())


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and blank texts have fingerprint zero and are linked like any other.  Rows
    with equal texts, repeated rows included, are in one group.  A group's
    ``component_id`` is its smallest non-null ``doc_id``.  An empty input gives
    an empty result.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id``, ``group_size`` (documents with that fingerprint).
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])

    rows = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
                  .mapInArrow(scan, "doc_id bigint, print bigint"), "simhash")
    groups = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id"),
                                              F.count(F.lit(1)).alias("group_size")), "simhash-groups")
    roots = components(near_links(groups.select("print"), max_bits)).withColumnRenamed("node", "print")
    labelled = (groups.join(roots, "print", "left")
                .withColumn("root", F.coalesce("root", "print")))
    least = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    table = stored(labelled.join(least, "root").select("print", "group_size", "component_id"), "simhash-labels")
    return (join_by_key(rows, table, "print", "group_size", max(rows.count(), 1))
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id", "group_size"))

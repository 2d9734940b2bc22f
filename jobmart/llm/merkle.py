"""Merkle manifest of a dataset, with a witness for every row.

The rows of one group (a source, say) are the leaves of a tree; the roots of
all groups are the leaves of one more tree, whose root stands for the dataset.
A witness lists, level by level, the digests that a row's digest has to be
combined with to give that root, so anyone holding a row and its witness can
check the row without the dataset.

Trees are built by appending.  A task appends the nodes of one aligned block
to an :class:`OpenTree`; the roots of the blocks are then appended in the same
way, until one node per tree is left.  On the way back the witness of a block's
root completes the witnesses of all nodes in the block.  A block has a fixed
size, so a group with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from jobmart.llm.frames import stored

FANOUT = 16
BLOCK_LEVELS = 3  # a task appends FANOUT ** BLOCK_LEVELS nodes

STEP = StructType([StructField("before", StringType()), StructField("after", StringType())])


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lower-case hex) of a row: for each value its UTF-8 byte count, a colon and itself; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(digest: Column, witness: Column) -> Column:
    """The root that a row's ``digest`` and its ``witness`` lead to."""
    return F.aggregate(witness, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(witness: Column) -> Column:
    """All digests of a witness as one text, from the leaf's level up and from left to right."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), "")


class OpenTree:
    """A tree of ``levels`` levels that grows by appending nodes from left to right.

    A node starts with a partial witness, the siblings before it.  Every later
    sibling extends the witnesses of those before it, and a complete run of
    siblings becomes one node of the level above.
    """

    def __init__(self, levels: int, fanout: int = FANOUT):
        self.levels, self.fanout = levels, fanout
        self.runs: list[list[str]] = [[] for _ in range(levels + 1)]
        self.before: list[list[str]] = [[] for _ in range(levels)]
        self.after: list[list[str]] = [[] for _ in range(levels)]

    def append(self, digest: str, level: int = 0) -> None:
        run = self.runs[level]
        if level < self.levels:
            after = self.after[level]
            for earlier in range(len(after) - len(run), len(after)):
                after[earlier] += digest
            self.before[level].append("".join(run))
            after.append("")
        run.append(digest)
        if level < self.levels and len(run) == self.fanout:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        self.append(sha256("".join(run).encode()).hexdigest(), level + 1)

    def root(self) -> str:
        """Close all open runs; what is left is the root."""
        for level in range(self.levels):
            if self.runs[level]:
                self._close(level)
        return self.runs[-1][0]

    def witness(self, leaf: int) -> list[tuple[str, str]]:
        """The siblings before and after the leaf's branch on every level, complete once the root is."""
        places = [leaf // self.fanout ** level for level in range(self.levels)]
        return [(self.before[level][at], self.after[level][at]) for level, at in enumerate(places)]


def _levels(total: int, most: int, fanout: int) -> int:
    """Levels between ``total`` nodes and their root, at most ``most``."""
    return next((n for n in range(most) if fanout ** n >= total), most)


def _grown(digests: pa.ChunkedArray, total: int, block_levels: int, fanout: int) -> OpenTree:
    tree = OpenTree(_levels(total, block_levels, fanout), fanout)
    for digest in digests.to_pylist():
        tree.append(digest)
    return tree


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``position`` (from 0) within their ``tree`` by ``order``, and ``total``, the tree's rows.

    Rows are dealt out by ranges of tree and order, so a large tree spreads over
    many tasks; only the number of rows that each range holds of a tree is summed up.
    """
    ranged = stored(rows.repartitionByRange(F.col(tree).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order])
                    .sortWithinPartitions(F.col(tree).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order])
                    .withColumn("_at", F.monotonically_increasing_id())
                    .withColumn("_part", F.spark_partition_id()), "ranged-rows")
    parts = ranged.groupBy(tree, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    by_tree = Window.partitionBy(tree)
    earlier = by_tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col(tree).alias("_tree"), F.col("_part").alias("_range"),
                         (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_rows").over(by_tree).alias("total"))
    return (ranged.join(parts, ranged[tree].eqNullSafe(parts["_tree"]) & (ranged["_part"] == parts["_range"]))
            .withColumn("position", F.col("_at") + F.col("_shift"))
            .drop("_at", "_part", "_tree", "_range", "_shift"))


def _prove(nodes: DataFrame, tops, block_levels: int, fanout: int) -> DataFrame:
    """``nodes`` (``tree``, ``position``, ``total``, ``digest``, ...) with the columns of ``tops`` and a full ``witness``.

    ``tops`` turns the last node of every tree into its final columns, with the
    witness that goes on from there.
    """
    if (nodes.agg(F.max("total")).first()[0] or 1) == 1:
        return tops(nodes)
    size = fanout ** block_levels
    blocks = nodes.withColumn("block", F.floor(F.col("position") / size).cast("bigint"))

    def close(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        total = table["total"][0].as_py()
        tree = _grown(table["digest"], total, block_levels, fanout)
        return pa.table({"tree": table["tree"][:1], "position": table["block"][:1],
                         "total": [-(-total // size)], "digest": [tree.root()]})

    roots = stored(blocks.select("tree", "position", "total", "digest", "block").groupBy("tree", "block")
                   .applyInArrow(close, "tree string, position bigint, total bigint, digest string"), "block-roots")
    above = (_prove(roots, tops, block_levels, fanout).drop("total", "digest")
             .withColumnRenamed("position", "block"))
    own, known = nodes.columns, [c for c in above.columns if c not in ("tree", "block", "witness")]
    schema = StructType([*nodes.schema, *[above.schema[c] for c in known], StructField("witness", ArrayType(STEP))])

    def extend(table: pa.Table, block: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        tree = _grown(table["digest"], table["total"][0].as_py(), block_levels, fanout)
        tree.root()
        upper = [(s["before"], s["after"]) for s in block["witness"][0].as_py()]
        steps = [step for leaf in range(table.num_rows) for step in (*tree.witness(leaf), *upper)]
        length = tree.levels + len(upper)
        step = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)],
                                          ["before", "after"])
        witness = pa.ListArray.from_arrays(pa.array(range(0, len(steps) + 1, length) if length else
                                                    [0] * (table.num_rows + 1), pa.int32()), step)
        columns = {name: table[name] for name in own}
        columns |= {name: pa.array(block[name].to_pylist() * table.num_rows, block[name].type) for name in known}
        return pa.table(columns | {"witness": witness})

    return (blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(extend, schema))


def manifest(rows: DataFrame, group: str, order: str, block_levels: int = BLOCK_LEVELS, fanout: int = FANOUT) -> DataFrame:
    """Root and witness of every row of a dataset.

    ``rows`` has a ``digest`` (see :func:`row_digest`), a ``group`` whose rows
    form one tree in ascending ``order``, and any further columns.  Every
    ``fanout`` consecutive nodes (the last run may have fewer, even one) become
    one, until one is left: the group's ``subroot``.  The subroots, ordered by
    group, give the ``root`` in the same way.

    Returns ``rows`` with ``subroot``, ``root`` and ``witness``, an array of
    steps (``before``, ``after``) for :func:`folded`; columns that have these
    names already are replaced.  Null groups form
    one tree, the first.  Null and repeated values of ``order`` are kept, nulls
    first, equal ones ordered by digest.  An empty input gives an empty result.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "witness")]
    # The input's columns travel in one struct, so that none of them can clash.
    leaves = rows.select(F.col(group).cast("string").alias("tree"), F.col(order).alias("order"), "digest",
                         F.struct(*kept).alias("row"))
    leaves = stored(_numbered(leaves, "tree", ["order", "digest"]).drop("order"), "numbered-leaves")

    def subroots(last: DataFrame) -> DataFrame:
        """The last node of each group with its witness in the tree of subroots."""
        top = _numbered(last.select(F.lit("").alias("all"), F.col("tree").alias("group"), "digest",
                                    F.struct(*last.columns).alias("node")), "all", ["group"])
        top = stored(top.select(F.col("all").alias("tree"), "position", "total", "digest", "node"), "subroots")
        proven = _prove(top, lambda one: one.withColumn("root", F.col("digest"))
                        .withColumn("witness", F.array().cast(ArrayType(STEP))), block_levels, fanout)
        return proven.select("node.*", F.col("digest").alias("subroot"), "root", "witness")

    return _prove(leaves, subroots, block_levels, fanout).select("row.*", "subroot", "root", "witness")

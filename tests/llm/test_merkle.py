"""Merkle manifests against a plain recursive construction.  All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from jobmart.llm import merkle

COLUMNS = ["doc_id", "source", "text"]


def join(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def digest(row):
    return join(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes, fanout):
    """All levels of a tree, leaves first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([join(*levels[-1][i:i + fanout]) for i in range(0, len(levels[-1]), fanout)])
    return levels


def path(levels, place, fanout):
    out = ""
    for level in levels[:-1]:
        first = place // fanout * fanout
        out += "".join(level[first:place] + level[place + 1:first + fanout])
        place //= fanout
    return out


def expected(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for group in order:
        groups[group].sort(key=lambda r: (r[0] is not None, r[0], digest(r)))
        trees[group] = tree([digest(r) for r in groups[group]], fanout)
    top = tree([trees[g][-1][0] for g in order], fanout)
    return sorted((digest(row), trees[g][-1][0], top[-1][0], path(trees[g], i, fanout) + path(top, n, fanout))
                  for n, g in enumerate(order) for i, row in enumerate(groups[g]))


def proven(rows, **sizes):
    leaves = rows.withColumn("digest", merkle.row_digest(*[F.col(c) for c in COLUMNS]))
    return merkle.manifest(leaves, "source", "doc_id", **sizes)


# "é" sorts after "z" by bytes; one group is large, one has a single row, one has no name.
ROWS = ([(i, "large", f"text {i}") for i in range(70)] + [(i, "é", None) for i in range(100, 105)]
        + [(200, "z", ""), (300, None, "x"), (301, None, "É y")])


@pytest.mark.parametrize("block_levels, fanout", [(3, 16), (1, 3), (2, 2)])
def test_roots_and_witnesses_equal_a_plain_construction(spark, block_levels, fanout):
    got = proven(spark.createDataFrame(ROWS, "doc_id bigint, source string, text string").repartition(7),
                 block_levels=block_levels, fanout=fanout)
    rows = got.select("digest", "subroot", "root", merkle.siblings(F.col("witness")).alias("path"),
                      merkle.folded(F.col("digest"), F.col("witness")).alias("folded")).collect()
    assert sorted(tuple(r)[:4] for r in rows) == expected(ROWS, fanout)
    assert all(r.folded == r.root for r in rows)


def test_a_changed_row_leads_to_another_root(spark):
    got = proven(spark.createDataFrame(ROWS, "doc_id bigint, source string, text string"))
    changed = merkle.row_digest(F.col("doc_id"), F.col("source"), F.concat("text", F.lit(".")))
    folded = merkle.folded(changed, F.col("witness"))
    assert got.where("text is not null").where(folded == F.col("root")).count() == 0


def test_repeated_rows_clashing_columns_and_empty_input(spark):
    rows = [(1, "a", "x", 7, "r"), (1, "a", "x", 7, "r"), (None, "a", "y", 8, None), (2, "b", "x" * 100_000, 9, "r")]
    odd = spark.createDataFrame(rows, "doc_id bigint, source string, text string, total int, root string")
    got = proven(odd)
    assert got.columns == ["doc_id", "source", "text", "total", "digest", "subroot", "root", "witness"]
    found = got.select("digest", "subroot", "root", merkle.siblings(F.col("witness"))).collect()
    assert sorted(map(tuple, found)) == expected([r[:3] for r in rows], merkle.FANOUT)
    assert sorted(r.total for r in got.collect()) == [7, 7, 8, 9]
    assert proven(odd.limit(0)).count() == 0

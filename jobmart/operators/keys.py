"""Repeatable row numbering and surrogate keys, without a one-task window.

``row_number().over(Window.orderBy(...))`` sends every row to one task, and
``monotonically_increasing_id`` depends on partitioning.  Here the rows are
cut into value ranges of the leading order column at approximate quantile
edges (a few numbers on the driver); each range is numbered by a partitioned
window, and a tiny frame of per-range counts supplies each range's offset.
Ranges and counts are pure functions of the data and the edges, so the
numbering is the same however the input is partitioned.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_edges(df: DataFrame, col: str, buckets: int) -> list:
    """Sorted distinct cut points splitting the non-null values of ``col`` into ~``buckets`` ranges.

    The error of the quantiles is a quarter of a range, so more ranges are finer ones.
    """
    if buckets <= 1:
        return []
    relative_error = 0.25 / buckets
    probs = [i / buckets for i in range(1, buckets)]
    edges = df.where(F.col(col).isNotNull()).approxQuantile(col, probs, relative_error)
    return sorted(set(e for e in edges if e is not None))


def with_range(df: DataFrame, col: str, edges: list, out: str, descending: bool = False) -> DataFrame:
    """Attach ``out``, the index of the value range holding ``col``, found by binary search.

    Equal values always share a range.  Nulls get an index after all others.
    """
    place = F.lit(0.0)
    if edges:
        splits = [float("-inf"), *map(float, edges), float("inf")]
        df = (df.withColumn("_range_value", F.col(col).cast("double")))
        df = Bucketizer(splits=splits, inputCol="_range_value", outputCol="_range_place",
                        handleInvalid="keep").transform(df)
        place = len(edges) - F.col("_range_place") if descending else F.col("_range_place")
    return (df.withColumn(out, F.when(F.col(col).isNull(), F.lit(len(edges) + 1)).otherwise(place.cast("int")))
            .drop("_range_value", "_range_place"))


def _default_buckets(df: DataFrame) -> int:
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(df: DataFrame, order: list[str], out: str, start=0,
                buckets: int | None = None) -> DataFrame:
    """Attach ``out`` = start + 1, start + 2, ... in ``order``, which must be unique per row.

    ``start`` is an integer or a column (for example the largest existing key,
    attached beforehand).  ``order[0]`` must be numeric or orderable by
    ``approxQuantile`` (numeric).
    """
    buckets = buckets or _default_buckets(df)
    edges = range_edges(df, order[0], buckets)
    b = with_range(df, order[0], edges, "_rb")
    counts = b.groupBy("_rb").agg(F.count(F.lit(1)).alias("_rc"))
    offsets = counts.select(
        "_rb",
        F.coalesce(F.sum("_rc").over(Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_ro"))
    local = F.row_number().over(Window.partitionBy("_rb").orderBy(*order))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (b.join(F.broadcast(offsets), "_rb")
            .withColumn(out, (start_col + F.col("_ro") + local).cast("bigint"))
            .drop("_rb", "_ro"))


def assign_surrogate_keys(new: DataFrame, existing: DataFrame, key: str, order: list[str],
                          buckets: int | None = None) -> DataFrame:
    """Give keyless rows of ``new`` keys above the largest key of ``existing``; keep supplied keys.

    Rows without a key get m + 1, m + 2, ... in ``order`` (unique among the
    new rows), m being the largest existing key or 0.  The maximum is one
    scalar aggregate (partial maxima merge in one small task).
    """
    top = existing.agg(F.max(key)).first()[0] or 0
    if key not in new.columns:
        new = new.withColumn(key, F.lit(None).cast("bigint"))
    keyed = new.where(F.col(key).isNotNull())
    keyless = new.where(F.col(key).isNull()).drop(key)
    numbered = number_rows(keyless, order, key, int(top), buckets)
    return keyed.unionByName(numbered.select(*new.columns))

"""Ratios, running totals, moving averages and ranks.

Money stays decimal through every product and sum.  A ratio is returned as a
double computed from the exact operands: both are scaled to whole numbers by
the same power of ten, so equal fractions give equal doubles and near-ties are
not merged by a decimal quotient's limited scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.operators.keys import range_edges, with_range


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den, scale: int = 0) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or either side is null.

    ``scale`` is the largest number of decimal places of the two operands.
    Both are multiplied by ``10**scale`` and made whole before the division, so
    the quotient is the correctly rounded double of the exact fraction while
    the operands stay below 2**53.
    """
    factor = F.lit(10 ** scale)
    n = (_col(num) * factor).cast("decimal(38,0)").cast("double") if scale else _col(num).cast("double")
    d = (_col(den) * factor).cast("decimal(38,0)").cast("double") if scale else _col(den).cast("double")
    return F.try_divide(n, d)


def round_half_up(col, places: int, precision: int = 38) -> Column:
    """Round a decimal half away from zero and fix its type to ``decimal(precision, places)``."""
    return F.round(_col(col), places).cast(f"decimal({precision},{places})")


def running_total(value, by, order) -> Column:
    """Sum of ``value`` from the first row of the ``by`` partition to the current row."""
    w = (Window.partitionBy(*by).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum(_col(value)).over(w)


def moving_average(value, by, order, periods: int, scale: int) -> Column:
    """Mean of ``value`` over the current row and up to ``periods - 1`` rows before it.

    ``value`` is a decimal with ``scale`` places; the mean is the exact frame
    sum divided by the frame's row count, as a double.
    """
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(-(periods - 1), Window.currentRow)
    return safe_ratio(F.sum(_col(value)).over(w), F.count(_col(value)).over(w), scale)


def rank_within(by, value) -> Column:
    """Rank high to low inside each ``by`` partition; ties share, gaps follow, nulls last."""
    return F.rank().over(Window.partitionBy(*by).orderBy(_col(value).desc_nulls_last()))


def dense_rank_within(by, value) -> Column:
    """Like :func:`rank_within` without gaps after ties."""
    return F.dense_rank().over(Window.partitionBy(*by).orderBy(_col(value).desc_nulls_last()))


def ratio_to_report(value, by) -> Column:
    """``value`` divided by the total of its ``by`` partition, as a double."""
    return safe_ratio(_col(value), F.sum(_col(value)).over(Window.partitionBy(*by)))


def global_rank(df: DataFrame, value: str, rank_col: str = "rank", count_col: str = "rows",
                buckets: int | None = None) -> DataFrame:
    """Attach the descending rank of ``value`` over all rows, without a one-task window.

    ``rank`` = 1 + the number of rows with a strictly greater value; null values
    rank after all others and tie with each other.  ``rows`` is the total row
    count.

    Plan: rows collapse to one row per distinct value with its multiplicity, so
    a value held by many rows costs one row.  The distinct values are cut into
    value ranges at approximate quantiles of the rows (only ``buckets - 1``
    numbers reach the driver).  Inside each range a windowed running sum counts the rows
    above a value; a tiny frame of per-range totals adds the rows of all
    higher ranges.  The cut points only balance the work: ties never straddle
    a cut, so the ranks are exact.  Finally every row picks up its value's
    rank by a join on the value.  When the session has a checkpoint folder the
    input is checkpointed first, so its plan runs once.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.sparkContext.getCheckpointDir():
        # The rows are read three times (cut points, ranking, join back); a
        # reliable checkpoint computes them once and cuts their lineage.
        df = df.checkpoint()
    v = F.col(value)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    # Cut points from the rows themselves: a scan of the checkpointed rows, no shuffle.
    counts = with_range(counts, value, range_edges(df, value, buckets), "_b", descending=True)
    totals = counts.groupBy("_b").agg(F.sum("_cnt").alias("_bcnt"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_b",
        F.coalesce(F.sum("_bcnt").over(before), F.lit(0)).alias("_before"),
        F.sum("_bcnt").over(Window.partitionBy()).alias(count_col),
    )
    inside = (Window.partitionBy("_b").orderBy(v.desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (counts.withColumn("_within", F.coalesce(F.sum("_cnt").over(inside), F.lit(0)))
              .join(F.broadcast(offsets), "_b")
              .select(F.col(value).alias("_value"),
                      (F.lit(1) + F.col("_before") + F.col("_within")).cast("bigint").alias(rank_col),
                      F.col(count_col).cast("bigint").alias(count_col)))
    return df.join(ranked, df[value].eqNullSafe(ranked["_value"]), "inner").drop("_value")


def global_percent_rank(df: DataFrame, value: str, out: str = "percent_rank",
                        buckets: int | None = None) -> DataFrame:
    """(rank - 1) / (rows - 1) over all rows, best (highest) first; 0 for a single row."""
    ranked = global_rank(df, value, "_rank", "_rows", buckets)
    pr = F.when(F.col("_rows") <= 1, F.lit(0.0)).otherwise(
        (F.col("_rank") - 1).cast("double") / (F.col("_rows") - 1).cast("double"))
    return ranked.withColumn(out, pr).drop("_rank", "_rows")


def top_fraction(df: DataFrame, percent_rank_col: str, fraction: float) -> DataFrame:
    """Rows whose percent rank is at most ``fraction``; ties at the cut are kept."""
    return df.where(F.col(percent_rank_col) <= F.lit(fraction))


def div_half_up(num, den, places: int) -> Column:
    """``num / den`` for whole-number operands, rounded half away from zero to ``places``.

    Stays in exact integers: with ``a = 2 * |num| * 10**places + |den|`` and
    ``b = 2 * |den|``, the rounded quotient in units of ``10**-places`` is the
    whole part of ``a / b``, taken as ``(a - a % b) / b`` so no decimal
    division rounds on the way.  Null when ``den`` is 0.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    a = (F.abs(n) * F.lit(2 * 10 ** places) + F.abs(d)).cast("decimal(38,0)")
    b = (F.abs(d) * F.lit(2)).cast("decimal(38,0)")
    units = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    value = (signed / F.lit(10 ** places)).cast(f"decimal(38,{places})")
    return F.when(d == 0, F.lit(None).cast(f"decimal(38,{places})")).otherwise(value)

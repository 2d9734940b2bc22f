"""Exact ratios, half-up division, ranks and row numbering."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobmart.functions.measures import div_half_up, global_percent_rank, global_rank, safe_ratio
from jobmart.operators.keys import assign_surrogate_keys, number_rows


def test_safe_ratio_is_null_on_zero_and_exact_otherwise(spark):
    df = spark.createDataFrame([(Decimal("1.0000"), Decimal("3.00")), (Decimal("5.0000"), Decimal("0.00"))],
                               "n decimal(38,4), d decimal(38,2)")
    got = [r[0] for r in df.select(safe_ratio("n", "d", 4)).collect()]
    assert got == [1 / 3, None]


@settings(max_examples=40, deadline=None)
@given(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6).filter(lambda d: d != 0))
def test_div_half_up_matches_decimal_rounding(spark, n, d):
    expected = (Decimal(n) / Decimal(d)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    got = spark.range(1).select(div_half_up(F.lit(n), F.lit(d), 6).alias("v")).first().v
    assert got == expected


def test_div_half_up_null_on_zero_divisor(spark):
    assert spark.range(1).select(div_half_up(F.lit(5), F.lit(0), 6)).first()[0] is None


def _builtin_percent_rank(df):
    w = Window.orderBy(F.col("v").desc_nulls_last())
    return {r.id: r.pr for r in df.select("id", F.percent_rank().over(w).alias("pr")).collect()}


def test_global_percent_rank_equals_builtin_with_ties_nulls_and_hot_value(spark):
    rng = random.Random(7)
    values = [None] * 20 + [0.25] * 400 + [rng.choice([0.1, 0.2, 0.3]) for _ in range(300)]
    values += [rng.uniform(-1, 1) for _ in range(1000)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    got = {r.id: r.pr for r in global_percent_rank(df, "v", "pr", buckets=16).collect()}
    assert got == _builtin_percent_rank(df)


def test_global_rank_single_row_and_independent_of_partitioning(spark):
    one = spark.createDataFrame([(1, 0.5)], "id long, v double")
    assert global_percent_rank(one, "v", "pr").first().pr == 0.0
    rng = random.Random(3)
    df = spark.createDataFrame([(i, float(rng.randint(0, 50))) for i in range(500)], "id long, v double")
    a = {r.id: r.rank for r in global_rank(df.repartition(1), "v", buckets=4).collect()}
    b = {r.id: r.rank for r in global_rank(df.repartition(7), "v", buckets=13).collect()}
    assert a == b


def test_number_rows_is_dense_ordered_and_partition_independent(spark):
    ids = random.Random(1).sample(range(10**6), 2000)
    df = spark.createDataFrame([(i,) for i in ids], "k long")
    for parts, buckets in ((1, 1), (5, 8), (9, 50)):
        got = {r.k: r.n for r in number_rows(df.repartition(parts), ["k"], "n", 100, buckets).collect()}
        assert got == {k: 101 + i for i, k in enumerate(sorted(ids))}


def test_assign_surrogate_keys_keeps_supplied_keys(spark):
    existing = spark.createDataFrame([(5,), (9,)], "job_id long")
    new = spark.createDataFrame([(30, None), (10, 77), (20, None)], "change_id long, job_id long")
    got = sorted(tuple(r) for r in assign_surrogate_keys(new, existing, "job_id", ["change_id"]).collect())
    assert got == [(10, 77), (20, 10), (30, 11)]
    empty = spark.createDataFrame([], "job_id long")
    got = sorted(tuple(r) for r in assign_surrogate_keys(new, empty, "job_id", ["change_id"]).collect())
    assert got == [(10, 77), (20, 1), (30, 2)]

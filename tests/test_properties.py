"""Properties the reports must keep on the real tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobmart.functions.workdays import build_calendar
from jobmart.plans import profit, returns, revenue, sales
from jobmart.sources.tables import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse(spark, f"{data_dir}/sf0.01")


def test_return_shares_sum_to_one_per_year(wh):
    for r in returns.return_quantity_share(wh).groupBy("time_year").agg(F.sum("return_share").alias("s")).collect():
        assert r.s == pytest.approx(1.0)


def test_last_year_to_date_equals_annual_total(wh):
    df = revenue.cumulative_job_amount(wh)
    totals = {(r.location_name, r.time_year): r.t for r in
              df.groupBy("location_name", "time_year").agg(F.sum("job_amount").alias("t")).collect()}
    last = {(r.location_name, r.time_year): r.ytd_amount for r in
            df.withColumn("_m", F.max("time_month").over(Window.partitionBy("location_name", "time_year")))
            .where(F.col("time_month") == F.col("_m")).collect()}
    assert last == totals


@pytest.mark.parametrize("report", [profit.job_margin_percent_rank, returns.returns_summary,
                                    revenue.invoice_revenue_summary, sales.machine_utilization,
                                    sales.job_cycle_times, profit.top_customers_by_profit, profit.class_profit_rank,
                                    lambda wh: sales.order_backlog(wh, sales.latest_ship_day(wh)),
                                    lambda wh: sales.invoice_aging(wh, sales.latest_invoice_day(wh))])
def test_results_do_not_depend_on_partition_count(spark, wh, report):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, report(wh).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, report(wh).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_calendar_is_weekdays_with_iso_weeks_and_holidays_left_out(spark):
    keys = spark.createDataFrame([(20201230,), (20210105,), (99999999,), (None,)], "k long")
    holidays = spark.createDataFrame([(20210101,)], "k long")
    got = [tuple(r) for r in build_calendar(keys, holidays).orderBy("time_id").collect()]
    want = []
    day = dt.date(2020, 12, 30)
    while day <= dt.date(2021, 1, 5):
        if day.weekday() < 5 and day != dt.date(2021, 1, 1):
            want.append((int(day.strftime("%Y%m%d")), day.year, (day.month - 1) // 3 + 1, day.month,
                         day.day, day.isocalendar()[1]))
        day += dt.timedelta(days=1)
    assert got == want

"""Margins ranked against all jobs contracted so far, from small summaries of earlier months.

Each month's margins are summarised by evenly spaced quantiles.  The summaries
are stored, and a month is ranked against those of the months up to it, so the
jobs behind them are never read again.  Summaries have the same size however
many jobs a month has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.workdays import calendar_period
from jobmart.plans.profit import job_profit
from jobmart.session import checkpoint_root
from jobmart.sources.schema import CALENDAR, JOBS
from jobmart.sources.tables import Warehouse

POINTS = 400  # a share is off by at most about two of these steps
_MIDDLES = [(i + 0.5) / POINTS for i in range(POINTS)]


def margins_by_month(wh: Warehouse) -> DataFrame:
    """``job_id``, ``time_year``, ``time_month`` and ``margin`` of all jobs that have one."""
    dates = wh.table(JOBS).select("job_id", "contract_date")
    margins = job_profit(wh).where("margin is not null").select("job_id", "margin").join(dates, "job_id")
    return calendar_period(margins, wh.dim(CALENDAR), "contract_date").select("job_id", "time_year", "time_month", "margin")


def month_summaries(margins: DataFrame) -> DataFrame:
    """Per month its number of ``jobs`` and ``points``, the quantiles of their margins."""
    return margins.groupBy("time_year", "time_month").agg(
        F.count(F.lit(1)).alias("jobs"), F.percentile_approx("margin", F.lit(_MIDDLES), 20 * POINTS).alias("points"))


def rank_to_date(margins: DataFrame, summaries: DataFrame) -> DataFrame:
    """``margins`` with ``better_share``, the share of jobs up to their month whose margin is higher.

    ``summaries`` has the months of ``margins`` and all before them, one row each.
    """
    month = F.col("time_year") * 12 + F.col("time_month")
    earlier = summaries.select(month.alias("_earlier"), "jobs", F.explode("points").alias("_point"))
    months = F.broadcast(summaries.select("time_year", "time_month", month.alias("_month")))
    to_date = (earlier.join(months, F.col("_earlier") <= F.col("_month")).groupBy("time_year", "time_month")
               .agg(F.percentile("_point", F.lit(_MIDDLES), F.col("jobs")).alias("_points")))
    higher = F.size(F.filter("_points", lambda point: point > F.col("margin")))
    return (margins.join(F.broadcast(to_date), ["time_year", "time_month"])
            .select("job_id", "time_year", "time_month", "margin", (higher / POINTS).alias("better_share")))


def margin_rank_to_date(wh: Warehouse, out_path: str) -> DataFrame:
    """Store the summaries of all months in ``out_path`` and rank every month's jobs by them."""
    checkpoint_root(wh.spark)
    margins = margins_by_month(wh).checkpoint()
    month_summaries(margins).write.mode("overwrite").parquet(out_path)
    return rank_to_date(margins, wh.spark.read.parquet(out_path))

"""Staged jobs loaded month by month as they arrived, each load building on the ones before it."""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.operators.quality import union_all
from jobmart.plans.batch_load import ADDED_JOBS, CONVERTED_QUOTES, ERROR_LOG, batch_table, load_new_jobs
from jobmart.sources.commits import committed_rows
from jobmart.sources.schema import CHANGES, JOBS, QUOTES, SPECS
from jobmart.sources.tables import Warehouse
from jobmart.sources.versions import versions
from jobmart.streaming.arrivals import utc_date


def _batch_id(month: dt.date, part: int) -> str:
    """A month's first batch, and further ones for rows that came in after it."""
    return f"arrived-{month:%Y-%m}" + (f"-{part}" if part else "")


def _load_month(batch_id: str) -> dt.date:
    return dt.date(*map(int, batch_id.split("-")[1:3]), 1)


def _untried(wh: Warehouse, out_root: str) -> DataFrame:
    """Staged rows that no load has read yet: their ids are neither among the loaded nor the rejected ones."""
    tried = [committed_rows(wh.spark, out_root, table, "change_id bigint").select("change_id") for table in (ADDED_JOBS, ERROR_LOG)]
    return wh.table(CHANGES).join(union_all(tried), "change_id", "left_anti").select(*SPECS[CHANGES].columns)


def _looked_up(wh: Warehouse, changes: DataFrame) -> Warehouse:
    """``wh`` with only what loads of ``changes`` look up in the two tables that grow: the named leads and the highest job id.

    They are stored, so that successive loads read the whole tables once and not with every load.
    """
    # Every named lead is there once, so a task's share is small enough to hash and the quotes need no sort.
    quotes, named = wh.table(QUOTES), changes.select("lead_id").distinct().hint("shuffle_hash")
    named_quotes = quotes.join(named, "lead_id", "left_semi").select(*quotes.columns)
    last_job = wh.table(JOBS).orderBy(F.desc("job_id")).limit(1)
    return wh.with_table(QUOTES, named_quotes.checkpoint()).with_table(JOBS, last_job.checkpoint())


def successive_job_loads(wh: Warehouse, out_root: str) -> DataFrame:
    """Load the staged jobs into ``out_root``, one batch per UTC month of arrival, and return all jobs.

    A batch sees the jobs and converted leads of the batches before it, and its
    new jobs, converted leads and error log are published together.  A run that stopped
    goes on after the last published batch, and no row is loaded or rejected twice.
    Rows of a month that reach the staging table after the month's load make a
    further batch of that month.  ``change_id`` and ``load_month`` are null for jobs stored
    before the first batch.
    """
    changes = _untried(wh, out_root).withColumn("_month", F.trunc(utc_date(F.col("received_at")), "month"))
    # One row per calendar month; the loads have to follow one another.
    months = [row[0] for row in changes.select("_month").distinct().orderBy("_month").collect()]
    done = set(versions(wh.spark, out_root, ADDED_JOBS))
    looked_up = _looked_up(wh, changes) if months else wh
    for month in months:
        batch = changes.where(F.col("_month") == F.lit(month)).drop("_month")
        batch_id = next(b for b in (_batch_id(month, part) for part in count()) if b not in done)
        load_new_jobs(looked_up.with_table(CHANGES, batch), out_root, batch_id)
    jobs = wh.table(JOBS)
    parts = [jobs.select("*", F.lit(None).cast("bigint").alias("change_id"), F.lit(None).cast("date").alias("load_month"))]
    parts += [batch_table(wh, out_root, b, ADDED_JOBS).select(*jobs.columns, "change_id", F.lit(_load_month(b)).alias("load_month"))
              for b in versions(wh.spark, out_root, ADDED_JOBS)]
    return union_all(parts)


def order_book_history(wh: Warehouse, out_root: str) -> DataFrame:
    """Each location's order book after every load in ``out_root``; version 0 is ``wh`` before the first one.

    Returns ``version``, ``location_id``, ``load_month``, ``jobs``,
    ``ordered_amount`` and ``open_quotes``.  The stored tables are read once;
    what a load changed comes from the rows it stored.
    """
    batches = versions(wh.spark, out_root, ADDED_JOBS)

    def jobs_in(jobs: DataFrame, version: int) -> DataFrame:
        amount = (F.col("quantity_ordered") * F.col("unit_price")).cast("decimal(38,2)")
        return jobs.select(F.lit(version).cast("bigint").alias("version"), "location_id", F.lit(1).alias("jobs"),
                           amount.alias("ordered_amount"), F.lit(0).alias("open_quotes"))

    def quotes_in(quotes: DataFrame, version: int, opened) -> DataFrame:
        return quotes.select(F.lit(version).cast("bigint").alias("version"), "location_id", F.lit(0).alias("jobs"),
                             F.lit(0).cast("decimal(38,2)").alias("ordered_amount"), opened.alias("open_quotes"))

    changes = [jobs_in(wh.table(JOBS), 0), quotes_in(wh.table(QUOTES), 0, F.col("job_id").isNull().cast("int"))]
    for version, batch in enumerate(batches, 1):
        changes += [jobs_in(batch_table(wh, out_root, batch, ADDED_JOBS), version),
                    quotes_in(batch_table(wh, out_root, batch, CONVERTED_QUOTES), version, F.lit(-1))]
    measures = ["jobs", "ordered_amount", "open_quotes"]
    by_version = union_all(changes).groupBy("version", "location_id").agg(*[F.sum(m).alias(m) for m in measures]).checkpoint()
    every = (by_version.groupBy("location_id").agg(F.min("version").alias("_first"))
             .select("location_id", F.explode(F.sequence("_first", F.lit(len(batches)).cast("bigint"))).alias("version")))
    so_far = Window.partitionBy("location_id").orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = F.lit([None, *map(_load_month, batches)]) if batches else F.array(F.lit(None).cast("date"))
    total = lambda m, kind: F.sum(F.coalesce(m, F.lit(0))).over(so_far).cast(kind).alias(m)
    return (every.join(by_version, ["version", "location_id"], "left")
            .select("version", "location_id", F.get(months, F.col("version").cast("int")).cast("date").alias("load_month"),
                    total("jobs", "bigint"), total("ordered_amount", "decimal(38,2)"), total("open_quotes", "bigint")))

"""Streaming upkeep of monthly invoiced units and amounts, and of late-shipment delays.

Both jobs use Structured Streaming's own state: re-sent rows are dropped by a
streaming ``dropDuplicates`` on the row's id, static dimensions are joined to
the stream, and a streaming aggregation keeps the running totals in the
checkpointed state store.  Each micro-batch emits the groups it changed
(update mode); the sink writes them per batch id, and readers take the latest
row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from jobmart.functions.workdays import month_bounds
from jobmart.plans.delays import label_late_jobs, late_shipment_candidates
from jobmart.sources.schema import CALENDAR, INVOICES, SHIPMENTS
from jobmart.sources.tables import Warehouse
from jobmart.streaming.sinks import (
    all_batches,
    batch_writer,
    latest_per_key,
    read_table_stream,
    run_available,
)

INVOICE_REVENUE_KEYS = ["location_id", "sales_class_id", "report_begin_date_id"]
INVOICE_REVENUE_SCHEMA = StructType([
    StructField("location_id", LongType()), StructField("sales_class_id", LongType()),
    StructField("report_begin_date_id", LongType()), StructField("actual_units", LongType()),
    StructField("actual_amount", DecimalType(18, 2))])


def _writer(df: DataFrame, work_root: str, name: str):
    return (df.writeStream.outputMode("update")
            .foreachBatch(batch_writer(f"{work_root}/{name}"))
            .option("checkpointLocation", f"{work_root}/_checkpoints/{name}"))


def stream_invoice_revenue(wh: Warehouse, source_root: str, work_root: str) -> DataFrame:
    """Process all invoice lines available in ``source_root`` and return the current monthly totals.

    A rerun with the same ``work_root`` resumes from the checkpoint and only
    reads new files.
    """
    spark = wh.spark
    lines = read_table_stream(spark, source_root, INVOICES).dropDuplicates(["invoice_id"])
    day_month = (wh.dim(CALENDAR).select("time_id", "time_year", "time_month")
                 .join(month_bounds(wh.dim(CALENDAR)), ["time_year", "time_month"])
                 .select("time_id", "report_begin_date_id"))
    monthly = (lines.join(F.broadcast(day_month), lines["invoice_sent_date"] == day_month["time_id"])
               .groupBy(*INVOICE_REVENUE_KEYS)
               .agg(F.sum("invoice_quantity").cast("bigint").alias("actual_units"),
                    F.sum("invoice_amount").cast("decimal(18,2)").alias("actual_amount")))
    run_available(spark, _writer(monthly, work_root, "invoice_revenue"))
    return current_invoice_revenue(wh, work_root)


def current_invoice_revenue(wh: Warehouse, work_root: str) -> DataFrame:
    return latest_per_key(all_batches(wh.spark, f"{work_root}/invoice_revenue", INVOICE_REVENUE_SCHEMA),
                          INVOICE_REVENUE_KEYS)


LATE_TOTAL_SCHEMA = StructType([StructField(c, LongType()) for c in (
    "job_id", "location_id", "sales_class_id", "date_promised", "quantity_ordered",
    "last_ship_date", "late_qty")])


def stream_shipment_delays(wh: Warehouse, source_root: str, work_root: str) -> DataFrame:
    """Process all shipments available in ``source_root``; return last-shipment delays per job.

    The per-job state (latest late date, late units) lives in the streaming
    aggregation's state store, so a restart continues from the checkpoint.
    Labels and business days are attached when the result is read.
    """
    spark = wh.spark
    ships = (read_table_stream(spark, source_root, SHIPMENTS).dropDuplicates(["job_shipment_id"])
             .select("job_shipment_id", "sub_job_id", "actual_ship_date", "actual_quantity"))
    late = (ships.join(late_shipment_candidates(wh), "sub_job_id")
            .where(F.col("actual_ship_date") > F.col("date_promised")))
    totals = (late.groupBy("job_id", "location_id", "sales_class_id", "date_promised", "quantity_ordered")
              .agg(F.max("actual_ship_date").alias("last_ship_date"),
                   F.sum("actual_quantity").cast("bigint").alias("late_qty")))
    run_available(spark, _writer(totals, work_root, "late_shipments"))
    return current_shipment_delays(wh, work_root)


def current_shipment_delays(wh: Warehouse, work_root: str) -> DataFrame:
    per_job = latest_per_key(all_batches(wh.spark, f"{work_root}/late_shipments", LATE_TOTAL_SCHEMA),
                             ["job_id"])
    return label_late_jobs(wh, per_job)

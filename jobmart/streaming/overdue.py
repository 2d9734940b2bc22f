"""Alerts for jobs whose ship-by date passed without a shipment, while shipments arrive as a stream.

The stream keeps the earliest ship date of every job and the latest ship date
of all, which is the clock.  Nothing has to arrive for a job to become overdue:
alerts follow from the clock whenever they are read, so they appear once their
day has come and go away again when a shipment that left in time comes in late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from jobmart.sources.schema import CALENDAR, JOBS, RUNS, SHIPMENTS
from jobmart.sources.tables import Warehouse
from jobmart.streaming.sinks import all_batches, batch_writer, latest_per_key, read_table_stream, run_available

SHIPPED_SCHEMA = StructType([StructField(c, LongType()) for c in ("sub_job_id", "first_ship_date", "last_ship_date")])


def overdue_job_alerts(wh: Warehouse, source_root: str, work_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all shipments available in ``source_root`` and return the alerts as of the clock.

    A micro-batch writes only the production runs it has shipments of.  A rerun
    with the same ``work_root`` goes on where the last one ended.
    """
    shipped = (read_table_stream(wh.spark, source_root, SHIPMENTS, max_files_per_trigger).groupBy("sub_job_id")
               .agg(F.min("actual_ship_date").alias("first_ship_date"), F.max("actual_ship_date").alias("last_ship_date")))
    run_available(wh.spark, shipped.writeStream.outputMode("update").foreachBatch(batch_writer(f"{work_root}/shipped"))
                  .option("checkpointLocation", f"{work_root}/_checkpoints/shipped"))
    return current_alerts(wh, work_root)


def current_alerts(wh: Warehouse, work_root: str) -> DataFrame:
    """``job_id``, ``location_id``, ``date_ship_by``, ``alert_date`` and ``first_ship_date`` of the jobs overdue by now."""
    shipped = latest_per_key(all_batches(wh.spark, f"{work_root}/shipped", SHIPPED_SCHEMA), ["sub_job_id"])
    clock = shipped.agg(F.max("last_ship_date")).first()[0] or 0
    first = (shipped.join(wh.table(RUNS).select("sub_job_id", "job_id"), "sub_job_id")
             .groupBy("job_id").agg(F.min("first_ship_date").alias("first_ship_date")))
    days = wh.table(CALENDAR).select(F.col("time_id").alias("date_ship_by"),
                                     F.lead("time_id").over(Window.orderBy("time_id")).alias("alert_date"))
    due = (wh.table(JOBS).select("job_id", "location_id", "date_ship_by")
           .join(F.broadcast(days.where(F.col("alert_date") <= clock)), "date_ship_by"))
    return (due.join(first, "job_id", "left").where(F.col("first_ship_date").isNull() | (F.col("first_ship_date") > F.col("date_ship_by")))
            .select("job_id", "location_id", "date_ship_by", "alert_date", "first_ship_date"))

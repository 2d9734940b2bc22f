"""Revenue reports: ordered amounts by month, invoiced amounts by job.

Plans attach the fixed dimensions (location, class, calendar) by broadcast
joins, which run inside the scan's stage, and aggregate with Spark's partial
(map-side) aggregation, so each report shuffles only pre-summed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.measures import moving_average, round_half_up, running_total
from jobmart.functions.workdays import calendar_period
from jobmart.sources.schema import CALENDAR, CLASSES, INVOICES, JOBS, LOCATIONS, RUNS, SHIPMENTS
from jobmart.sources.tables import Warehouse

def job_amount():
    """Ordered amount of a job: quantity x unit price, exact."""
    return F.col("quantity_ordered") * F.col("unit_price")


def _jobs_by_month(wh: Warehouse, *cols: str) -> DataFrame:
    """Jobs with their location name and contract year and month; unmatched jobs drop."""
    jobs = wh.table(JOBS).select("job_id", "location_id", "contract_date", *cols)
    jobs = jobs.join(wh.dim(LOCATIONS), "location_id")
    return calendar_period(jobs, wh.dim(CALENDAR), "contract_date")


def job_revenue_summary(wh: Warehouse) -> DataFrame:
    """Ordered quantity and amount per location, product class and contract month.

    A job whose location, class or contract date is null or unknown drops out.
    Rows are sorted by the seven group columns.
    """
    jobs = _jobs_by_month(wh, "sales_class_id", "quantity_ordered", "unit_price")
    jobs = jobs.join(wh.dim(CLASSES), "sales_class_id")
    keys = ["location_id", "location_name", "sales_class_id", "sales_class_desc",
            "time_year", "time_month", "base_price"]
    return (jobs.groupBy(*keys)
            .agg(F.sum("quantity_ordered").cast("bigint").alias("ordered_qty"),
                 F.sum(job_amount()).cast("decimal(38,2)").alias("job_amount"))
            .orderBy(*[F.col(k).asc_nulls_first() for k in keys]))


def invoiced_shipments(wh: Warehouse) -> DataFrame:
    """``sub_job_id, invoice_amount, invoice_quantity`` for each distinct shipment with an invoice line.

    An invoice line counts once per shipment that points to it, so a line
    shared by several shipments counts several times.
    """
    ships = (wh.rows(SHIPMENTS, where=F.col("invoice_id").isNotNull(), by="invoice_id")
             .select("sub_job_id", "invoice_id"))
    lines = wh.rows(INVOICES).select("invoice_id", "invoice_amount", "invoice_quantity")
    return ships.join(lines, "invoice_id").drop("invoice_id")


def job_invoiced_totals(wh: Warehouse) -> DataFrame:
    """``job_id, invoiced_amount, invoiced_qty`` for jobs with at least one invoiced shipment.

    Shipment amounts are summed per production run before the run-to-job
    join, so that join sees one row per run instead of one per shipment.
    """
    per_run = (invoiced_shipments(wh).groupBy("sub_job_id")
               .agg(F.sum("invoice_amount").alias("_amount"),
                    F.sum("invoice_quantity").alias("_qty")))
    runs = wh.table(RUNS).select("sub_job_id", "job_id").where(F.col("job_id").isNotNull())
    return (per_run.join(runs, "sub_job_id").groupBy("job_id")
            .agg(F.sum("_amount").cast("decimal(38,2)").alias("invoiced_amount"),
                 F.sum("_qty").cast("bigint").alias("invoiced_qty")))


def invoice_revenue_summary(wh: Warehouse) -> DataFrame:
    """Invoiced amount and quantity per job, through its production runs and shipments.

    Repeated shipment and invoice rows count once; orphan links drop.  The
    location and contract month are the job's.
    """
    jobs = _jobs_by_month(wh, "unit_price", "quantity_ordered")
    return job_invoiced_totals(wh).join(jobs, "job_id").select(
        "job_id", "location_id", "location_name", "unit_price", "quantity_ordered",
        "time_year", "time_month", "invoiced_amount", "invoiced_qty")


def invoiced_shipment_lines(wh: Warehouse) -> DataFrame:
    """Each distinct invoiced shipment with its production run, job and invoice line."""
    ships = wh.rows(SHIPMENTS, by="sub_job_id").select("job_shipment_id", "sub_job_id", "invoice_id",
                                                       "actual_quantity", "actual_ship_date", "shipped_amount")
    runs = wh.table(RUNS).select("sub_job_id", "job_id")
    jobs = wh.table(JOBS).select("job_id", "contract_date",
                                 F.col("location_id").alias("job_location_id"))
    lines = wh.rows(INVOICES).select("invoice_id", "invoice_quantity", "invoice_amount")
    return (ships.join(runs, "sub_job_id").join(jobs, "job_id").join(lines, "invoice_id")
            .select("job_shipment_id", "sub_job_id", "job_id", "invoice_id", "actual_quantity",
                    "actual_ship_date", "shipped_amount", "invoice_quantity", "invoice_amount",
                    "contract_date", "job_location_id"))


def _monthly_by_location(wh: Warehouse) -> DataFrame:
    return _jobs_by_month(wh, "quantity_ordered", "unit_price").select(
        "location_name", "time_year", "time_month", job_amount().alias("_amount"))


def cumulative_job_amount(wh: Warehouse) -> DataFrame:
    """Monthly ordered amount per location and its running total within the year."""
    monthly = (_monthly_by_location(wh).groupBy("location_name", "time_year", "time_month")
               .agg(F.sum("_amount").cast("decimal(38,2)").alias("job_amount")))
    ytd = running_total("job_amount", ["location_name", "time_year"], ["time_month"])
    return monthly.withColumn("ytd_amount", ytd.cast("decimal(38,2)"))


def moving_avg_job_amount(wh: Warehouse, periods: int = 12) -> DataFrame:
    """Monthly mean job amount per location and the mean of it over the last ``periods`` rows.

    Months without jobs have no row and are skipped by the frame, which runs
    across year ends.
    """
    monthly = (_monthly_by_location(wh).groupBy("location_name", "time_year", "time_month")
               .agg(round_half_up(F.sum("_amount") / F.count(F.lit(1)), 6).alias("avg_job_amount")))
    moving = moving_average("avg_job_amount", ["location_name"], ["time_year", "time_month"],
                            periods, scale=6)
    return monthly.withColumn("moving_avg_amount", moving)

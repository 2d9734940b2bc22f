"""Shipment delay reports in business days.

Business days are calendar rows (see :mod:`jobmart.functions.workdays`).
Shipments reach their job through the production run.  Lateness is strict:
a shipment on the promised or ship-by day is on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.measures import dense_rank_within, rank_within, safe_ratio
from jobmart.functions.workdays import business_days_between, calendar_ordinals, calendar_period
from jobmart.sources.schema import CALENDAR, CLASSES, JOBS, LOCATIONS, RUNS, SHIPMENTS
from jobmart.sources.tables import Warehouse

_DELAY_LABELS = ["job_id", "location_id", "location_name", "sales_class_id", "sales_class_desc"]


def workdays(wh: Warehouse) -> DataFrame:
    """``time_id, workday``: each calendar row numbered from 1 in date order."""
    return calendar_ordinals(wh.table(CALENDAR))


def _runs_of_jobs(wh: Warehouse, date_col: str) -> DataFrame:
    """Production runs with the job columns a delay report needs; jobs without ``date_col`` drop."""
    jobs = (wh.table(JOBS).where(F.col(date_col).isNotNull())
            .select("job_id", "location_id", "sales_class_id", "quantity_ordered", date_col))
    runs = wh.table(RUNS).select("sub_job_id", "job_id")
    return runs.join(jobs, "job_id")


def _label(df: DataFrame, wh: Warehouse) -> DataFrame:
    classes = wh.dim(CLASSES).select("sales_class_id", "sales_class_desc")
    return df.join(wh.dim(LOCATIONS), "location_id").join(classes, "sales_class_id")


def last_shipment_delays(wh: Warehouse) -> DataFrame:
    """Jobs with shipments after their promised date: latest late date, late units, business days late.

    Shipments are filtered before aggregating, so only late ones count.
    Runs meet their jobs first (both smaller than shipments), so the shipment
    stream is shuffled once, on ``sub_job_id``, and then summed per job with a
    map-side partial aggregate.
    """
    ships = wh.rows(SHIPMENTS, by="sub_job_id").select("sub_job_id", "actual_ship_date", "actual_quantity")
    late = (ships.join(_runs_of_jobs(wh, "date_promised"), "sub_job_id")
            .where(F.col("actual_ship_date") > F.col("date_promised")))
    return label_late_jobs(wh, late_shipment_totals(late))


def late_shipment_totals(late: DataFrame) -> DataFrame:
    """Per job, from its late shipments: the latest ship date and the units shipped late."""
    return (late.groupBy("job_id", "location_id", "sales_class_id", "date_promised",
                         "quantity_ordered")
            .agg(F.max("actual_ship_date").alias("last_ship_date"),
                 F.sum("actual_quantity").cast("bigint").alias("late_qty")))


def late_shipment_candidates(wh: Warehouse) -> DataFrame:
    """Production runs joined to their jobs' promised dates: the static side of late-shipment checks."""
    return _runs_of_jobs(wh, "date_promised")


def label_late_jobs(wh: Warehouse, per_job: DataFrame) -> DataFrame:
    """Attach class, location and business days late to per-job late-shipment totals."""
    per_job = business_days_between(_label(per_job, wh), workdays(wh),
                                    "date_promised", "last_ship_date")
    return per_job.select(*_DELAY_LABELS, "date_promised", "last_ship_date", "quantity_ordered",
                          "late_qty", "days_late")


def first_shipment_delays(wh: Warehouse) -> DataFrame:
    """Jobs whose earliest shipment left after their ship-by date, with business days late.

    The earliest date is taken over all shipments and filtered afterwards.
    A minimum ignores re-sent copies, so shipments need no de-duplication,
    and it is pre-aggregated per run before the run-to-job join.
    """
    first_per_run = (wh.table(SHIPMENTS).groupBy("sub_job_id")
                     .agg(F.min("actual_ship_date").alias("_first")))
    per_job = (first_per_run.join(_runs_of_jobs(wh, "date_ship_by"), "sub_job_id")
               .groupBy("job_id", "location_id", "sales_class_id", "date_ship_by")
               .agg(F.min("_first").alias("first_ship_date"))
               .where(F.col("first_ship_date") > F.col("date_ship_by")))
    per_job = business_days_between(_label(per_job, wh), workdays(wh),
                                    "date_ship_by", "first_ship_date")
    return per_job.select(*_DELAY_LABELS, "date_ship_by", "first_ship_date", "days_late")


def first_shipment_delay_rank(wh: Warehouse) -> DataFrame:
    """First-shipment delay days summed per location and ship-by year, worst first."""
    yearly = (calendar_period(first_shipment_delays(wh), wh.dim(CALENDAR), "date_ship_by",
                              ("time_year",))
              .groupBy("location_name", "time_year")
              .agg(F.sum("days_late").cast("bigint").alias("days_late")))
    return yearly.select(
        "location_name", "time_year", "days_late",
        rank_within(["time_year"], "days_late").cast("bigint").alias("delay_rank"),
        dense_rank_within(["time_year"], "days_late").cast("bigint").alias("delay_dense_rank"))


def on_time_rate_rank(wh: Warehouse) -> DataFrame:
    """Per location and promised year, over late jobs only: count, days late, on-time unit rate, rank.

    The rate is sum(ordered - late units) / sum(ordered); it goes negative
    when late units exceed ordered ones.
    """
    yearly = (calendar_period(last_shipment_delays(wh), wh.dim(CALENDAR), "date_promised",
                              ("time_year",))
              .groupBy("location_name", "time_year")
              .agg(F.count("job_id").cast("bigint").alias("late_jobs"),
                   F.sum("days_late").cast("bigint").alias("days_late"),
                   safe_ratio(F.sum(F.col("quantity_ordered") - F.col("late_qty")),
                              F.sum("quantity_ordered")).alias("on_time_rate")))
    return yearly.withColumn("on_time_rank", rank_within(["time_year"], "on_time_rate").cast("bigint"))


def shipment_business_days_late(wh: Warehouse) -> DataFrame:
    """Per distinct shipment: business days from requested to actual ship date (negative when early)."""
    ships = wh.rows(SHIPMENTS).select("job_shipment_id", "requested_ship_date", "actual_ship_date")
    return business_days_between(ships, workdays(wh), "requested_ship_date", "actual_ship_date")


def late_shipment_share_monthly(wh: Warehouse) -> DataFrame:
    """Share of shipments leaving after their requested date, per location and ship month."""
    ships = wh.rows(SHIPMENTS).select("location_id", "actual_ship_date", "requested_ship_date")
    ships = ships.join(wh.dim(LOCATIONS).select("location_id"), "location_id")
    ships = calendar_period(ships, wh.dim(CALENDAR), "actual_ship_date")
    monthly = (ships.groupBy("location_id", "time_year", "time_month")
               .agg(F.count(F.lit(1)).alias("shipments"),
                    F.count_if(F.col("actual_ship_date") > F.col("requested_ship_date")).alias("late")))
    return monthly.select("location_id", "time_year", "time_month",
                          F.col("shipments").cast("bigint"), F.col("late").cast("bigint"),
                          safe_ratio("late", "shipments").alias("late_share"))


def approx_median_days_late(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of business days late per location.

    Over jobs late on their last shipment.  ``percentile_approx`` merges
    per-partition sketches, so a location holding most jobs is still summed
    in parallel; with relative error ``1 / accuracy`` groups of up to
    ``accuracy`` jobs are exact.
    """
    pct = F.percentile_approx("days_late", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (last_shipment_delays(wh).groupBy("location_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("jobs"), pct.alias("_p"))
            .select("location_name", "jobs",
                    F.col("_p")[0].cast("bigint").alias("p50"),
                    F.col("_p")[1].cast("bigint").alias("p90")))

"""Single steps of the reports, runnable on their own over the warehouse tables.

Each function isolates one operation the reports are built from -- a star
join, a grouped minimum, a rank, a ratio -- applied to the whole tables the
way a report applies it.  They are handy for checking one step of a report
in isolation and for reusing a step in new analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.measures import (
    dense_rank_within,
    ratio_to_report,
    safe_ratio,
)
from jobmart.functions.workdays import calendar_ordinals, calendar_period, with_workday
from jobmart.operators.quality import EMAIL_PATTERN, union_all
from jobmart.plans.delays import late_shipment_candidates
from jobmart.plans.load import (
    DATE_COLUMNS,
    LOOKUPS,
    REQUIRED_COLUMNS,
    check_staged_jobs,
    resolve_dates,
)
from jobmart.plans.profit import job_cost_totals, job_profit, total_cost
from jobmart.plans.revenue import _jobs_by_month, job_amount, job_invoiced_totals
from jobmart.sources.schema import (
    ACCOUNTS,
    CALENDAR,
    CHANGES,
    CLASSES,
    INVOICES,
    JOBS,
    LOCATIONS,
    RUNS,
    SHIPMENTS,
    SOURCE_TABLES,
)
from jobmart.sources.tables import Warehouse


# Projections and filters ---------------------------------------------------

def project_columns(wh: Warehouse) -> DataFrame:
    """Jobs reduced to the columns a delay report keeps, with the ordered amount computed."""
    return wh.table(JOBS).select("job_id", "location_id", "sales_class_id", "date_promised",
                                 "quantity_ordered", job_amount().cast("decimal(27,2)").alias("job_amount"))


def filter_rows(wh: Warehouse) -> DataFrame:
    """Distinct shipments that left after their requested date but with the full requested quantity.

    A conjunction of a strict ``>`` and an ``=``; a null in either column fails.
    """
    late_in_full = ((F.col("actual_ship_date") > F.col("requested_ship_date"))
                    & (F.col("actual_quantity") == F.col("requested_quantity")))
    return (wh.rows(SHIPMENTS, where=late_in_full)
            .select("job_shipment_id", "requested_ship_date", "actual_ship_date", "actual_quantity"))


def filter_groups(wh: Warehouse) -> DataFrame:
    """Class and invoice-year groups of distinct invoice lines whose net returned units are positive."""
    lines = calendar_period(wh.rows(INVOICES), wh.dim(CALENDAR), "invoice_sent_date", ("time_year",))
    return (lines.groupBy("sales_class_id", "time_year")
            .agg(F.sum(F.col("quantity_shipped") - F.col("invoice_quantity")).cast("bigint")
                 .alias("returned_qty"))
            .where(F.col("returned_qty") > 0))


def reuse_subquery(wh: Warehouse) -> DataFrame:
    """Monthly ordered amount per location, used twice: each month beside its year's total."""
    monthly = (_jobs_by_month(wh, "quantity_ordered", "unit_price")
               .groupBy("location_name", "time_year", "time_month")
               .agg(F.sum(job_amount()).cast("decimal(38,2)").alias("job_amount")))
    yearly = (monthly.groupBy("location_name", "time_year")
              .agg(F.sum("job_amount").cast("decimal(38,2)").alias("year_amount")))
    return monthly.join(yearly, ["location_name", "time_year"])


# Joins -----------------------------------------------------------------------

def star_join(wh: Warehouse) -> DataFrame:
    """Jobs with their location, class and contract period attached; unmatched jobs drop."""
    jobs = _jobs_by_month(wh, "sales_class_id", "quantity_ordered", "unit_price")
    jobs = jobs.join(wh.dim(CLASSES), "sales_class_id")
    return jobs.select("job_id", "location_id", "location_name", "sales_class_id", "sales_class_desc",
                       "base_price", "time_year", "time_month", "quantity_ordered", "unit_price")


def role_playing_join(wh: Warehouse) -> DataFrame:
    """Distinct shipments with the calendar joined twice: requested and actual day ordinals."""
    ordinals = calendar_ordinals(wh.table(CALENDAR))
    ships = wh.rows(SHIPMENTS).select("job_shipment_id", "requested_ship_date", "actual_ship_date")
    ships = with_workday(ships, ordinals, "requested_ship_date", "requested_workday")
    return with_workday(ships, ordinals, "actual_ship_date", "actual_workday")


def late_shipment_join(wh: Warehouse) -> DataFrame:
    """Distinct shipments joined to their job with the residual condition shipped after promised."""
    ships = wh.rows(SHIPMENTS, by="sub_job_id").select("job_shipment_id", "sub_job_id", "actual_ship_date",
                                      "actual_quantity")
    return (ships.join(late_shipment_candidates(wh), "sub_job_id")
            .where(F.col("actual_ship_date") > F.col("date_promised"))
            .select("job_shipment_id", "job_id", "date_promised", "actual_ship_date", "actual_quantity"))


def aggregate_join_back(wh: Warehouse) -> DataFrame:
    """Each job's earliest shipment date joined back to the job's ship-by date."""
    first = (wh.table(SHIPMENTS).groupBy("sub_job_id").agg(F.min("actual_ship_date").alias("_f"))
             .join(wh.table(RUNS).select("sub_job_id", "job_id"), "sub_job_id")
             .groupBy("job_id").agg(F.min("_f").alias("first_ship_date")))
    return first.join(wh.table(JOBS).select("job_id", "date_ship_by"), "job_id")


def drill_across(wh: Warehouse) -> DataFrame:
    """Invoiced revenue and production cost, each summed to job grain, joined on the job."""
    cost = job_cost_totals(wh).select("job_id", total_cost().alias("total_cost"))
    return job_invoiced_totals(wh).select("job_id", "invoiced_amount").join(cost, "job_id")


# Aggregations ----------------------------------------------------------------

def grouped_avg(wh: Warehouse) -> DataFrame:
    """Mean ordered amount of the jobs per location and contract month (six places, half up)."""
    monthly = _jobs_by_month(wh, "quantity_ordered", "unit_price")
    return (monthly.groupBy("location_name", "time_year", "time_month")
            .agg(F.avg(job_amount()).cast("decimal(38,6)").alias("avg_job_amount")))


def grouped_min(wh: Warehouse) -> DataFrame:
    """Earliest shipment date per job (every shipment of the job's runs)."""
    return aggregate_join_back(wh).select("job_id", "first_ship_date")


def grouped_max(wh: Warehouse) -> DataFrame:
    """Latest late shipment date per job (shipments after the promised date only)."""
    return (late_shipment_join(wh).groupBy("job_id")
            .agg(F.max("actual_ship_date").alias("last_ship_date")))


def grouped_count(wh: Warehouse) -> DataFrame:
    """Jobs with at least one late shipment, counted per location and promised year."""
    late = grouped_max(wh).join(wh.table(JOBS).select("job_id", "location_id", "date_promised"), "job_id")
    late = late.join(wh.dim(LOCATIONS), "location_id")
    late = calendar_period(late, wh.dim(CALENDAR), "date_promised", ("time_year",))
    return (late.groupBy("location_name", "time_year")
            .agg(F.count("job_id").cast("bigint").alias("late_jobs")))


def table_count(wh: Warehouse) -> DataFrame:
    """Rows per source table, copies included; an empty table counts 0."""
    counts = [wh.table(t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in SOURCE_TABLES]
    return union_all(counts)


def ratio_of_sums(wh: Warehouse) -> DataFrame:
    """Cost per unit produced per location and contract year: total cost / units, as a double."""
    jobs = _jobs_by_month(wh)
    costs = job_cost_totals(wh).join(jobs, "job_id").withColumn("total_cost", total_cost())
    return (costs.groupBy("location_name", "time_year")
            .agg(safe_ratio(F.sum("total_cost"), F.sum("produced_qty"), 4).alias("unit_cost")))


def reaggregate(wh: Warehouse) -> DataFrame:
    """Job-level profit rolled up to location and contract year, with the job count."""
    return (job_profit(wh).groupBy("location_name", "time_year")
            .agg(F.sum("profit").cast("decimal(38,4)").alias("profit"),
                 F.count("job_id").cast("bigint").alias("jobs")))


# Windows, sorts and scalars ----------------------------------------------------

def dense_rank_delays(wh: Warehouse) -> DataFrame:
    """Late jobs per location and promised year, densely ranked within the year (most first)."""
    counts = grouped_count(wh)
    return counts.withColumn("late_rank", dense_rank_within(["time_year"], "late_jobs").cast("bigint"))


def year_share(wh: Warehouse) -> DataFrame:
    """Each location's share of the year's ordered amount."""
    yearly = (_jobs_by_month(wh, "quantity_ordered", "unit_price")
              .groupBy("location_name", "time_year")
              .agg(F.sum(job_amount()).cast("decimal(38,2)").alias("job_amount")))
    return yearly.withColumn("year_share", ratio_to_report("job_amount", ["time_year"]))


def sort_by_aggregate(wh: Warehouse) -> DataFrame:
    """Locations' yearly ordered amounts sorted by year, then amount, ascending."""
    return year_share(wh).select("location_name", "time_year", "job_amount").orderBy(
        "time_year", "job_amount", "location_name")


def exact_arithmetic(wh: Warehouse) -> DataFrame:
    """Per job: ordered amount (quantity x price), invoiced amount minus total cost, both exact."""
    profit = drill_across(wh).select(
        "job_id", (F.col("invoiced_amount") - F.col("total_cost")).cast("decimal(38,4)").alias("profit"))
    jobs = wh.table(JOBS).select("job_id", job_amount().cast("decimal(27,2)").alias("job_amount"))
    return jobs.join(profit, "job_id")


def safe_ratio_step(wh: Warehouse) -> DataFrame:
    """Per job: total cost / units produced as a double, null when nothing was produced."""
    costs = job_cost_totals(wh).withColumn("total_cost", total_cost())
    return costs.select("job_id", "total_cost", "produced_qty",
                        safe_ratio("total_cost", "produced_qty", 4).alias("unit_cost"))


def regex_match(wh: Warehouse) -> DataFrame:
    """Customers whose e-mail address contains an e-mail-like part (unanchored, any case)."""
    return (wh.table(ACCOUNTS).where(F.col("e_mail_address").rlike(EMAIL_PATTERN))
            .select("cust_key", "e_mail_address"))


def calendar_period_step(wh: Warehouse) -> DataFrame:
    """Distinct invoice lines with the year and month of their sent date; unknown dates drop."""
    lines = wh.rows(INVOICES).select("invoice_id", "invoice_sent_date")
    return calendar_period(lines, wh.dim(CALENDAR), "invoice_sent_date")


# Load rules, one at a time --------------------------------------------------------

def stage_required_fields(wh: Warehouse) -> DataFrame:
    """Distinct staged changes with the required columns they leave null (sorted; empty if none)."""
    staged = wh.rows(CHANGES)
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS]))
    return staged.select("change_id", F.array_sort(missing).alias("missing_columns"))


def stage_lookup_keys(wh: Warehouse) -> DataFrame:
    """Distinct staged changes with their unknown-reference and lead rules (sorted; empty if none)."""
    rules = {rule for _, _, _, rule in LOOKUPS} | {"unknown_lead", "lead_taken"}
    checked = check_staged_jobs(wh)
    return checked.select("change_id", F.filter("errors", lambda e: e.isin(*sorted(rules)))
                          .alias("lookup_errors"))


def stage_date_order(wh: Warehouse) -> DataFrame:
    """Distinct staged changes whose three dates resolve but are not contract < ship-by < promised."""
    staged = resolve_dates(wh.rows(CHANGES), wh.dim(CALENDAR))
    resolved = [F.col(f"{s}_status") == "ok" for s in DATE_COLUMNS.values()]
    ordered = ((F.col("contract_key") < F.col("ship_by_key"))
               & (F.col("ship_by_key") < F.col("promised_key")))
    return (staged.where(resolved[0] & resolved[1] & resolved[2] & ~ordered)
            .select("change_id", "contract_key", "ship_by_key", "promised_key"))


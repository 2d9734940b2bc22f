"""Cost and profit reports.

Revenue and cost are each summed to job grain first and only then joined,
so the drill-across join sees one row per job on each side.  A job with no
invoiced shipment has no revenue row and drops out of every profit report,
cost included; a partly invoiced job bears its full cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.measures import (
    global_percent_rank,
    rank_within,
    safe_ratio,
    top_fraction,
)
from jobmart.functions.workdays import calendar_period
from jobmart.plans.revenue import _jobs_by_month, job_invoiced_totals
from jobmart.sources.schema import ACCOUNTS, CALENDAR, CLASSES, JOBS, MACHINES, RUNS
from jobmart.sources.tables import Warehouse


def job_cost_totals(wh: Warehouse) -> DataFrame:
    """Per job: labor, material, machine (hours x hourly rate) and overhead cost, units produced."""
    runs = wh.table(RUNS).select("job_id", "machine_type_id", "cost_labor", "cost_material",
                                 "cost_overhead", "machine_hours", "quantity_produced")
    rates = wh.dim(MACHINES).select("machine_type_id", "rate_per_hour")
    return (runs.join(rates, "machine_type_id").groupBy("job_id")
            .agg(F.sum("cost_labor").cast("decimal(38,2)").alias("labor_cost"),
                 F.sum("cost_material").cast("decimal(38,2)").alias("material_cost"),
                 F.sum(F.col("machine_hours") * F.col("rate_per_hour"))
                  .cast("decimal(38,4)").alias("machine_cost"),
                 F.sum("cost_overhead").cast("decimal(38,2)").alias("overhead_cost"),
                 F.sum("quantity_produced").cast("bigint").alias("produced_qty")))


def total_cost():
    """Labor + material + machine + overhead cost, exact."""
    return (F.col("labor_cost") + F.col("material_cost") + F.col("machine_cost")
            + F.col("overhead_cost")).cast("decimal(38,4)")


def subjob_cost_summary(wh: Warehouse) -> DataFrame:
    """Production cost per job and cost per unit produced (null when nothing was produced)."""
    jobs = _jobs_by_month(wh)
    return (job_cost_totals(wh).join(jobs, "job_id")
            .withColumn("total_cost", total_cost())
            .select("job_id", "location_id", "location_name", "time_year", "time_month",
                    "labor_cost", "material_cost", "machine_cost", "overhead_cost",
                    "total_cost", "produced_qty",
                    safe_ratio("total_cost", "produced_qty", 4).alias("unit_cost")))


def job_profit(wh: Warehouse) -> DataFrame:
    """Per job with both invoiced revenue and production cost: revenue, cost, profit, margin."""
    cost = job_cost_totals(wh).select("job_id", total_cost().alias("total_cost"))
    revenue = job_invoiced_totals(wh).select("job_id", "invoiced_amount")
    jobs = _jobs_by_month(wh)
    profit = (F.col("invoiced_amount") - F.col("total_cost")).cast("decimal(38,4)")
    return (revenue.join(cost, "job_id").join(jobs, "job_id")
            .withColumn("profit", profit)
            .select("job_id", "location_id", "location_name", "time_year", "time_month",
                    "invoiced_amount", "total_cost", "profit",
                    safe_ratio("profit", "invoiced_amount", 4).alias("margin")))


def location_profit_rank(wh: Warehouse) -> DataFrame:
    """Annual profit per location, ranked high to low within each contract year."""
    yearly = (job_profit(wh).groupBy("location_name", "time_year")
              .agg(F.sum("profit").cast("decimal(38,4)").alias("profit")))
    return yearly.withColumn("profit_rank", rank_within(["time_year"], "profit").cast("bigint"))


def location_margin_rank(wh: Warehouse) -> DataFrame:
    """Annual margin (total profit / total invoiced) per location, ranked within each year."""
    yearly = (job_profit(wh).groupBy("location_name", "time_year")
              .agg(safe_ratio(F.sum("profit"), F.sum("invoiced_amount"), 4).alias("margin")))
    return yearly.withColumn("margin_rank", rank_within(["time_year"], "margin").cast("bigint"))


def job_margin_percent_rank(wh: Warehouse) -> DataFrame:
    """Each job's margin and its percent rank over all jobs; the best margin gets 0.

    The ranking is over every job together.  It runs as a range-bucketed
    exact rank (see :func:`jobmart.functions.measures.global_rank`) instead of
    an unpartitioned window, which would put every job in one task.
    """
    jobs = job_profit(wh).select("job_id", "location_name", "time_year", "time_month", "margin")
    return global_percent_rank(jobs, "margin", "margin_percent_rank")


def top_margin_jobs(wh: Warehouse, fraction: float = 0.05) -> DataFrame:
    """Jobs whose margin percent rank is at most ``fraction``; ties at the cut are kept."""
    return top_fraction(job_margin_percent_rank(wh), "margin_percent_rank", fraction)


def class_profit_rank(wh: Warehouse) -> DataFrame:
    """Annual profit and margin per product class of the job, each ranked high to low within the year.

    Jobs need both invoiced revenue and production cost, as in
    :func:`job_profit`; the class and contract year are the job's, and jobs
    whose class or contract date is unknown drop.  ``margin`` is total profit
    over total invoiced.  Jobs are summed to class and year before ranking,
    so each year's window holds one row per class.
    """
    cost = job_cost_totals(wh).select("job_id", total_cost().alias("total_cost"))
    revenue = job_invoiced_totals(wh).select("job_id", "invoiced_amount")
    jobs = wh.table(JOBS).select("job_id", "sales_class_id", "contract_date")
    jobs = jobs.join(wh.dim(CLASSES).select("sales_class_id", "sales_class_desc"), "sales_class_id")
    jobs = calendar_period(jobs, wh.dim(CALENDAR), "contract_date", ("time_year",))
    yearly = (revenue.join(cost, "job_id").join(jobs, "job_id")
              .groupBy("sales_class_id", "sales_class_desc", "time_year")
              .agg(F.sum("invoiced_amount").cast("decimal(38,2)").alias("invoiced_amount"),
                   F.sum(F.col("invoiced_amount") - F.col("total_cost")).cast("decimal(38,4)").alias("profit")))
    yearly = yearly.withColumn("margin", safe_ratio("profit", "invoiced_amount", 4))
    return yearly.select(
        "sales_class_id", "sales_class_desc", "time_year", "invoiced_amount", "profit", "margin",
        rank_within(["time_year"], "profit").cast("bigint").alias("profit_rank"),
        rank_within(["time_year"], "margin").cast("bigint").alias("margin_rank"))


def top_customers_by_profit(wh: Warehouse, top: int = 10) -> DataFrame:
    """The ``top`` ordering customers by profit in each contract year, ties at the cut kept.

    Profit is summed over the customer's jobs that have both invoiced revenue
    and production cost, as in :func:`job_profit`, by the job's contract year;
    jobs whose contract date is not a calendar row drop.  ``margin`` is total
    profit over total invoiced.  Jobs are summed per customer and year first
    (partial aggregation collapses a customer holding many jobs inside each
    task), and the rank filter sits directly on the window, so Spark keeps a
    partial top-k per task before the year exchange instead of sending every
    customer of a year to one task.  Names come from the customer table,
    null for an unknown customer.
    """
    cost = job_cost_totals(wh).select("job_id", total_cost().alias("total_cost"))
    revenue = job_invoiced_totals(wh).select("job_id", "invoiced_amount")
    jobs = wh.table(JOBS).select("job_id", F.col("cust_id_ordered_by").alias("cust_key"), "contract_date")
    jobs = calendar_period(jobs, wh.dim(CALENDAR), "contract_date", ("time_year",))
    yearly = (revenue.join(cost, "job_id").join(jobs, "job_id")
              .groupBy("time_year", "cust_key")
              .agg(F.sum("invoiced_amount").cast("decimal(38,2)").alias("invoiced_amount"),
                   F.sum("total_cost").cast("decimal(38,4)").alias("total_cost")))
    yearly = yearly.withColumn("profit", (F.col("invoiced_amount") - F.col("total_cost")).cast("decimal(38,4)"))
    ranked = yearly.withColumn("profit_rank", rank_within(["time_year"], "profit"))
    best = ranked.where(F.col("profit_rank") <= top)
    names = wh.dim(ACCOUNTS).select("cust_key", "cust_name")
    return best.join(names, "cust_key", "left").select(
        "time_year", "cust_key", "cust_name", "invoiced_amount", "total_cost", "profit",
        safe_ratio("profit", "invoiced_amount", 4).alias("margin"),
        F.col("profit_rank").cast("bigint").alias("profit_rank"))


QUANTILES = [round(i / 100, 2) for i in range(1, 100)]


def margin_quantiles(wh: Warehouse, accuracy: int = 100_000) -> DataFrame:
    """Approximate percentiles 0.01 .. 0.99 of the non-null job margins.

    ``percentile_approx`` keeps a mergeable quantile sketch per partition, so
    only sketches are shuffled; with relative error ``1 / accuracy`` every
    returned margin occurs in the data and has a rank within ``n / accuracy``
    of the asked one.
    """
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    sketch = (job_profit(wh).where(F.col("margin").isNotNull())
              .agg(F.percentile_approx("margin", qs, accuracy).alias("_m")))
    return sketch.select(F.posexplode("_m").alias("_i", "margin")).select(
        F.element_at(qs, F.col("_i") + 1).alias("q"), "margin")

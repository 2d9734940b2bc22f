"""Period summary tables, the business-day calendar and incremental summary refresh.

The sales and cost summaries are stored tables (one row per location, class,
machine where relevant, and calendar month).  They are filled by one
aggregation each and written as new tables; the revenue summary can instead
be refreshed incrementally by merging the groups a new batch of jobs touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.measures import round_half_up, safe_ratio
from jobmart.functions.workdays import build_calendar as calendar_from_keys
from jobmart.functions.workdays import calendar_period, month_bounds
from jobmart.operators.keys import number_rows
from jobmart.plans.revenue import job_revenue_summary
from jobmart.session import checkpoint_root
from jobmart.sources.commits import (
    batch_fingerprint,
    batch_table_path,
    commit_log,
    is_committed,
    record_commit,
    write_batch_table,
)
from jobmart.sources.schema import (
    BUDGETS,
    CALENDAR,
    COST_SUMMARY_SCHEMA,
    INVOICES,
    JOBS,
    MACHINES,
    QUOTES,
    RUNS,
    SALES_SUMMARY_SCHEMA,
    SHIPMENTS,
    SPECS,
)
from jobmart.sources.tables import Warehouse


def number_groups(groups: DataFrame, order: list[str], out: str) -> DataFrame:
    """Number summary rows in ``order``.

    Numbering reads its input three times, so the groups are checkpointed and
    the facts behind them are aggregated once.
    """
    checkpoint_root(groups.sparkSession)
    return number_rows(groups.checkpoint(), order, out)


def _with_month_bounds(df: DataFrame, wh: Warehouse) -> DataFrame:
    return df.join(F.broadcast(month_bounds(wh.dim(CALENDAR))), ["time_year", "time_month"])


def sales_summary(wh: Warehouse) -> DataFrame:
    """Actual units and amount per location, class and invoice month; forecast columns empty.

    Re-sent invoice lines count once; credit notes are included.  Ids number
    the rows in (month, location, class) order.
    """
    lines = wh.rows(INVOICES).select("location_id", "sales_class_id", "invoice_sent_date",
                                     "invoice_quantity", "invoice_amount")
    lines = calendar_period(lines, wh.dim(CALENDAR), "invoice_sent_date")
    monthly = (lines.groupBy("location_id", "sales_class_id", "time_year", "time_month")
               .agg(F.sum("invoice_quantity").cast("bigint").alias("actual_units"),
                    F.sum("invoice_amount").cast("decimal(18,2)").alias("actual_amount")))
    monthly = _with_month_bounds(monthly, wh)
    numbered = number_groups(monthly, ["report_begin_date_id", "location_id", "sales_class_id"],
                             "financial_summary_sales_id")
    return numbered.select(
        "financial_summary_sales_id", "actual_units", "actual_amount",
        F.lit(None).cast("bigint").alias("forcast_unit"),
        F.lit(None).cast("decimal(18,2)").alias("forcast_amount"),
        "location_id", "sales_class_id", "report_begin_date_id", "report_end_date_id",
    ).to(SALES_SUMMARY_SCHEMA)


COST_KEYS = ["location_id", "machine_type_id", "sales_class_id"]


def monthly_costs(wh: Warehouse) -> DataFrame:
    """Actual production cost per location, machine type, class and production-end month.

    Labor and machine cost are rounded half up to whole units after summing;
    runs with an unknown machine type or an off-calendar end date drop.
    """
    runs = wh.table(RUNS).select("location_id", "machine_type_id", "sales_class_id", "date_prod_end",
                                 "quantity_produced", "cost_labor", "cost_material",
                                 "cost_overhead", "machine_hours")
    runs = runs.join(wh.dim(MACHINES).select("machine_type_id", "rate_per_hour"), "machine_type_id")
    runs = calendar_period(runs, wh.dim(CALENDAR), "date_prod_end")
    monthly = (runs.groupBy(*COST_KEYS, "time_year", "time_month")
               .agg(F.sum("quantity_produced").cast("bigint").alias("actual_units"),
                    round_half_up(F.sum("cost_labor"), 0, 12).alias("actual_labor_cost"),
                    F.sum("cost_material").cast("decimal(18,2)").alias("actual_material_cost"),
                    round_half_up(F.sum(F.col("machine_hours") * F.col("rate_per_hour")), 0, 12)
                    .alias("actual_machine_cost"),
                    F.sum("cost_overhead").cast("decimal(18,2)").alias("actual_overhead_cost")))
    return _with_month_bounds(monthly, wh)


def cost_summary(wh: Warehouse) -> DataFrame:
    """:func:`monthly_costs` as numbered summary rows with empty budget columns."""
    numbered = number_groups(monthly_costs(wh), ["report_begin_date_id", *COST_KEYS], "financial_summary_cost_id")
    return numbered.select(
        "financial_summary_cost_id", "actual_units", "actual_labor_cost", "actual_material_cost",
        "actual_machine_cost", "actual_overhead_cost",
        F.lit(None).cast("bigint").alias("budget_units"),
        F.lit(None).cast("decimal(12,0)").alias("budget_labor_cost"),
        F.lit(None).cast("decimal(18,2)").alias("budget_material_cost"),
        F.lit(None).cast("decimal(12,0)").alias("budget_machine_cost"),
        F.lit(None).cast("decimal(18,2)").alias("budget_overhead_cost"),
        "location_id", "machine_type_id", "sales_class_id", "report_begin_date_id",
        "report_end_date_id",
    ).to(COST_SUMMARY_SCHEMA)


def populate_sales_summary(wh: Warehouse, out_path: str) -> DataFrame:
    """Write the sales summary table to ``out_path`` and return it read back."""
    sales_summary(wh).write.mode("overwrite").parquet(out_path)
    return wh.spark.read.schema(SALES_SUMMARY_SCHEMA).parquet(out_path)


def populate_cost_summary(wh: Warehouse, out_path: str) -> DataFrame:
    """Write the cost summary table to ``out_path`` and return it read back."""
    cost_summary(wh).write.mode("overwrite").parquet(out_path)
    return wh.spark.read.schema(COST_SUMMARY_SCHEMA).parquet(out_path)


ACTUALS = ["actual_units", "actual_labor_cost", "actual_material_cost", "actual_machine_cost", "actual_overhead_cost"]
BUDGET_FIGURES = [c.replace("actual", "budget") for c in ACTUALS]


def budgeted_cost_summary(wh: Warehouse) -> DataFrame:
    """The cost summary with its budget columns filled, for every group with actual figures or a budget.

    Budget lines of one group add up, negative ones included; re-sent lines
    count once, and lines with an unknown machine type or an off-calendar date
    drop.  Figures of a missing side are 0.  Both sides are stacked and summed,
    so no outer join is needed.
    """
    keys = [*COST_KEYS, "report_begin_date_id", "report_end_date_id"]
    types = {f.name: f.dataType for f in COST_SUMMARY_SCHEMA}
    lines = wh.rows(BUDGETS).withColumnRenamed("report_begin_date_id", "_date")
    lines = lines.join(wh.dim(MACHINES).select("machine_type_id"), "machine_type_id", "left_semi")
    lines = calendar_period(lines, wh.dim(CALENDAR), "_date")
    budget = (lines.groupBy(*COST_KEYS, "time_year", "time_month")
              .agg(*[F.sum(c).alias(c) for c in BUDGET_FIGURES]))
    stacked = (monthly_costs(wh).select(*keys, *ACTUALS)
               .unionByName(_with_month_bounds(budget, wh).select(*keys, *BUDGET_FIGURES), allowMissingColumns=True))
    groups = stacked.groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(types[c]).alias(c) for c in ACTUALS + BUDGET_FIGURES])
    return number_groups(groups, [keys[3], *keys[:3]], "financial_summary_cost_id").to(COST_SUMMARY_SCHEMA)


def budget_vs_actual_cost(wh: Warehouse, out_path: str) -> DataFrame:
    """Write the budgeted cost summary to ``out_path`` and compare actual with budgeted cost.

    ``cost_variance`` is positive when a group is over budget;
    ``variance_rate`` is its share of the budget, null without one.
    """
    budgeted_cost_summary(wh).write.mode("overwrite").parquet(out_path)
    stored = wh.spark.read.schema(COST_SUMMARY_SCHEMA).parquet(out_path)
    actual, budget = (sum((F.col(c) for c in cols[2:]), F.col(cols[1])) for cols in (ACTUALS, BUDGET_FIGURES))
    variance = (actual - budget).cast("decimal(38,2)")
    return stored.select("location_id", "machine_type_id", "sales_class_id", "report_begin_date_id",
                         "report_end_date_id", *ACTUALS, *BUDGET_FIGURES, variance.alias("cost_variance"),
                         safe_ratio(variance, budget).alias("variance_rate"))


# Date columns of the facts, which the calendar must cover.
FACT_DATE_COLUMNS = [
    (QUOTES, "created_date"), (JOBS, "contract_date"), (JOBS, "date_promised"),
    (JOBS, "date_ship_by"), (RUNS, "date_prod_begin"), (RUNS, "date_prod_end"),
    (SHIPMENTS, "actual_ship_date"), (SHIPMENTS, "requested_ship_date"),
    (INVOICES, "invoice_sent_date"), (INVOICES, "invoice_due_date"),
]


def build_calendar(wh: Warehouse, holidays: DataFrame | None = None) -> DataFrame:
    """Business-day calendar (Monday to Friday) spanning every valid date key of the facts.

    ``holidays`` optionally lists ``yyyymmdd`` keys to leave out.

    Each date column contributes only its minimum and maximum valid date, so
    the facts are reduced by partial aggregation before anything reaches a
    single task.
    """
    from jobmart.functions.workdays import date_key_to_date

    bounds = [wh.table(t).select(date_key_to_date(F.col(c)).alias("d"))
              .agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
              for t, c in FACT_DATE_COLUMNS]
    keys = None
    for b in bounds:
        part = b.select(F.explode(F.array("lo", "hi")).alias("d"))
        keys = part if keys is None else keys.unionByName(part)
    keys = keys.select(F.date_format("d", "yyyyMMdd").cast("bigint").alias("date_key"))
    return calendar_from_keys(keys.where(F.col("date_key").isNotNull()), holidays)


REVENUE_SUMMARY = "job_revenue_summary"


def stored_revenue_summary(wh: Warehouse, store: str) -> DataFrame:
    """The current stored revenue summary: the latest committed version in ``store``."""
    versions = (commit_log(wh.spark, store).where(F.array_contains("tables", REVENUE_SUMMARY))
                .orderBy(F.col("committed_at").desc()).select("batch_id").limit(1).collect())
    if not versions:
        raise ValueError(f"no revenue summary stored in {store}")
    return wh.spark.read.parquet(batch_table_path(store, versions[0].batch_id, REVENUE_SUMMARY))


def store_revenue_summary(wh: Warehouse, store: str, version: str = "initial") -> DataFrame:
    """Compute the revenue summary over the stored jobs and publish it as the first version."""
    if not is_committed(wh.spark, store, version):
        write_batch_table(job_revenue_summary(wh), store, version, REVENUE_SUMMARY)
        record_commit(wh.spark, store, version, [REVENUE_SUMMARY])
    return stored_revenue_summary(wh, store)


SUMMARY_KEYS = ["location_id", "sales_class_id", "time_year", "time_month"]
SUMMARY_LABELS = ["location_name", "sales_class_desc", "base_price"]


def refresh_job_revenue_summary(wh: Warehouse, store: str, new_jobs: DataFrame,
                                batch_id: str | None = None) -> DataFrame:
    """Merge a batch of new jobs into the stored revenue summary and publish the new version.

    Only the batch is aggregated; its groups are added to the matching stored
    groups (a full outer join on the group key), new groups are inserted and
    the rest are kept.  The summary has at most one row per location, class
    and month, so its size is bounded by the dimensions, not by the jobs.
    A batch already merged is recognised by its id and skipped.
    """
    jobs = new_jobs.select(*SPECS[JOBS].columns)
    batch_id = batch_id or "merge-" + batch_fingerprint(jobs)
    if not is_committed(wh.spark, store, batch_id):
        current = stored_revenue_summary(wh, store)
        delta = job_revenue_summary(wh.with_table(JOBS, jobs))
        d = delta.select(*SUMMARY_KEYS, *[F.col(c).alias(f"_d_{c}") for c in SUMMARY_LABELS],
                         F.col("ordered_qty").alias("_d_qty"), F.col("job_amount").alias("_d_amount"))
        merged = current.join(d, SUMMARY_KEYS, "full_outer").select(
            *SUMMARY_KEYS[:1],
            F.coalesce("location_name", "_d_location_name").alias("location_name"),
            "sales_class_id",
            F.coalesce("sales_class_desc", "_d_sales_class_desc").alias("sales_class_desc"),
            "time_year", "time_month",
            F.coalesce("base_price", "_d_base_price").alias("base_price"),
            (F.coalesce("ordered_qty", F.lit(0)) + F.coalesce("_d_qty", F.lit(0)))
            .cast("bigint").alias("ordered_qty"),
            (F.coalesce("job_amount", F.lit(0)) + F.coalesce("_d_amount", F.lit(0)))
            .cast("decimal(38,2)").alias("job_amount"))
        write_batch_table(merged, store, batch_id, REVENUE_SUMMARY)
        record_commit(wh.spark, store, batch_id, [REVENUE_SUMMARY])
    keys = ["location_id", "location_name", "sales_class_id", "sales_class_desc",
            "time_year", "time_month", "base_price"]
    return stored_revenue_summary(wh, store).orderBy(*[F.col(k).asc_nulls_first() for k in keys])

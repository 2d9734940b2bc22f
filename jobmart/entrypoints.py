"""Runnable jobs: one function per report or job, taking ``(spark, root)``.

``root`` is a folder holding one ``<table>.parquet`` per warehouse table.
Each function builds a :class:`~jobmart.sources.tables.Warehouse` over it and
returns the job's result as a DataFrame.  Jobs that write tables write under
a new folder inside the session's checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmart.plans import (
    batch_load,
    checked_load,
    column_rules,
    delays,
    forecast,
    integrity,
    late_risk,
    load,
    margin_ranks,
    monthly_loads,
    order_intake,
    payers,
    profit,
    receivables,
    returns,
    revenue,
    sales,
    statements,
    steps,
    summaries,
)
from jobmart.session import checkpoint_root, work_dir
from jobmart.streaming import arrivals, job_revenue, overdue
from jobmart.streaming import jobs as stream_jobs
from jobmart.streaming import revenue as stream_revenue
from jobmart.sources import ingest, tables
from jobmart.sources.fact_chain import FactChain
from jobmart.sources.schema import DERIVED_TABLES, LOAD_ERRORS, QUOTES, SOURCE_TABLES
from jobmart.sources.tables import Warehouse


def _wh(spark: SparkSession, root: str) -> Warehouse:
    checkpoint_root(spark)
    return Warehouse(spark, root)


# Revenue -----------------------------------------------------------------

def job_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    return revenue.job_revenue_summary(_wh(spark, root))


def invoice_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    return revenue.invoice_revenue_summary(_wh(spark, root))


def invoiced_shipment_lines(spark: SparkSession, root: str) -> DataFrame:
    return revenue.invoiced_shipment_lines(_wh(spark, root))


def colocated_job_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced shipments, units and amount per job, from facts stored in buckets by job."""
    return FactChain(_wh(spark, root), work_dir(spark, "fact-chain")).invoiced_totals()


def cumulative_job_amount(spark: SparkSession, root: str) -> DataFrame:
    return revenue.cumulative_job_amount(_wh(spark, root))


def moving_avg_job_amount(spark: SparkSession, root: str) -> DataFrame:
    return revenue.moving_avg_job_amount(_wh(spark, root))


# Cost and profit ---------------------------------------------------------

def subjob_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    return profit.subjob_cost_summary(_wh(spark, root))


def job_profit(spark: SparkSession, root: str) -> DataFrame:
    return profit.job_profit(_wh(spark, root))


def class_profit_rank(spark: SparkSession, root: str) -> DataFrame:
    return profit.class_profit_rank(_wh(spark, root))


def top_customers_by_profit(spark: SparkSession, root: str) -> DataFrame:
    return profit.top_customers_by_profit(_wh(spark, root))


def location_profit_rank(spark: SparkSession, root: str) -> DataFrame:
    return profit.location_profit_rank(_wh(spark, root))


def location_margin_rank(spark: SparkSession, root: str) -> DataFrame:
    return profit.location_margin_rank(_wh(spark, root))


def job_margin_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    return profit.job_margin_percent_rank(_wh(spark, root))


def top_margin_jobs(spark: SparkSession, root: str) -> DataFrame:
    return profit.top_margin_jobs(_wh(spark, root))


def margin_rank_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Share of the jobs contracted up to a job's month that have a higher margin."""
    return margin_ranks.margin_rank_to_date(_wh(spark, root), work_dir(spark, "margin-summaries"))


def margin_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profit.margin_quantiles(_wh(spark, root))


# Returns -----------------------------------------------------------------

def returns_summary(spark: SparkSession, root: str) -> DataFrame:
    return returns.returns_summary(_wh(spark, root))


def return_quantity_rank(spark: SparkSession, root: str) -> DataFrame:
    return returns.return_quantity_rank(_wh(spark, root))


def return_quantity_share(spark: SparkSession, root: str) -> DataFrame:
    return returns.return_quantity_share(_wh(spark, root))


# Delays ------------------------------------------------------------------

def workday_ordinal(spark: SparkSession, root: str) -> DataFrame:
    return delays.workdays(_wh(spark, root))


def last_shipment_delays(spark: SparkSession, root: str) -> DataFrame:
    return delays.last_shipment_delays(_wh(spark, root))


def first_shipment_delays(spark: SparkSession, root: str) -> DataFrame:
    return delays.first_shipment_delays(_wh(spark, root))


def first_shipment_delay_rank(spark: SparkSession, root: str) -> DataFrame:
    return delays.first_shipment_delay_rank(_wh(spark, root))


def on_time_rate_rank(spark: SparkSession, root: str) -> DataFrame:
    return delays.on_time_rate_rank(_wh(spark, root))


def shipment_business_days_late(spark: SparkSession, root: str) -> DataFrame:
    return delays.shipment_business_days_late(_wh(spark, root))


def late_shipment_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    return delays.late_shipment_share_monthly(_wh(spark, root))


def approx_median_days_late(spark: SparkSession, root: str) -> DataFrame:
    return delays.approx_median_days_late(_wh(spark, root))


# Job load ----------------------------------------------------------------

def validate_staged_jobs(spark: SparkSession, root: str) -> DataFrame:
    return load.validate_staged_jobs(_wh(spark, root))


def stage_resolve_dates(spark: SparkSession, root: str) -> DataFrame:
    return load.stage_resolve_dates(_wh(spark, root))


def stage_lead_claims(spark: SparkSession, root: str) -> DataFrame:
    return load.stage_lead_claims(_wh(spark, root))


def load_error_log(spark: SparkSession, root: str) -> DataFrame:
    return load.load_error_log(_wh(spark, root))


def load_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return load.load_quality_summary(_wh(spark, root))


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    return load.new_job_keys(_wh(spark, root))


def load_count_audit(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_count_audit(_wh(spark, root))


def load_new_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Load the staged batch into a new folder under the checkpoint folder; returns the loaded jobs."""
    return batch_load.load_new_jobs(_wh(spark, root), work_dir(spark, "job-load"))


def successive_job_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load the staged jobs month by month into a new folder; returns the grown table of jobs."""
    return monthly_loads.successive_job_loads(_wh(spark, root), work_dir(spark, "monthly-loads"))


def order_book_history(spark: SparkSession, root: str) -> DataFrame:
    """Load the staged jobs month by month and show each location's order book after every load."""
    wh, out = _wh(spark, root), work_dir(spark, "monthly-loads")
    monthly_loads.successive_job_loads(wh, out)
    batch_load.compact_loads(wh, out)
    return monthly_loads.order_book_history(wh, out)


def convert_leads(spark: SparkSession, root: str) -> DataFrame:
    """Run the job load and return the quotes as it left them."""
    wh = _wh(spark, root)
    out = work_dir(spark, "job-load")
    batch_load.load_new_jobs(wh, out, "batch")
    return batch_load.current_warehouse(wh, out).table(QUOTES)


# Integrity ---------------------------------------------------------------

def load_checked_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the tables without the rows that break a declared rule; returns the refused rows' keys and rules."""
    return checked_load.load_checked_warehouse(_wh(spark, root), work_dir(spark, "checked-load"))


def find_column_rules(spark: SparkSession, root: str) -> DataFrame:
    """Undeclared rules between columns of the fact tables, with the number of rows that break them."""
    return column_rules.find_column_rules(_wh(spark, root), work_dir(spark, "column-rules"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_not_null(_wh(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_primary_key(_wh(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_unique(_wh(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_key(_wh(spark, root))


def check_email(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_email(_wh(spark, root))


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_domain(_wh(spark, root))


def warehouse_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Run every check, write the violation detail under the checkpoint folder, return the counts."""
    detail = work_dir(spark, "quality") + "/violations"
    return integrity.warehouse_quality_report(_wh(spark, root), detail)


def cascade_delete_customers(spark: SparkSession, root: str) -> DataFrame:
    """Purge the customers no fact refers to; the new accounts table goes under the checkpoint folder."""
    wh = _wh(spark, root)
    out = work_dir(spark, "accounts") + "/accounts.parquet"
    return integrity.cascade_delete_customers(wh, integrity.inactive_customers(wh), out)


def subjob_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return integrity.subjob_count_mismatch(_wh(spark, root))


def orphan_fact_links(spark: SparkSession, root: str) -> DataFrame:
    return integrity.orphan_fact_links(_wh(spark, root))


# Sales, customers and operations -----------------------------------------

def agent_invoice_rank(spark: SparkSession, root: str) -> DataFrame:
    return sales.agent_invoice_rank(_wh(spark, root))


def top_customers_by_invoice(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_customers_by_invoice(_wh(spark, root))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return sales.approx_distinct_customers(_wh(spark, root))


def lead_conversion_summary(spark: SparkSession, root: str) -> DataFrame:
    return sales.lead_conversion_summary(_wh(spark, root))


def lead_to_contract_days(spark: SparkSession, root: str) -> DataFrame:
    return sales.lead_to_contract_days(_wh(spark, root))


def quote_to_order_gap(spark: SparkSession, root: str) -> DataFrame:
    return sales.quote_to_order_gap(_wh(spark, root))


def customer_credit_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Exposure as of the latest invoice day in the data."""
    wh = _wh(spark, root)
    return sales.customer_credit_exposure(wh, sales.latest_invoice_day(wh))


def enriched_jobs(spark: SparkSession, root: str) -> DataFrame:
    return sales.enriched_jobs(_wh(spark, root))


def job_fulfilment_status(spark: SparkSession, root: str) -> DataFrame:
    return sales.job_fulfilment_status(_wh(spark, root))


def invoice_shipment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return sales.invoice_shipment_reconciliation(_wh(spark, root))


def machine_hours_monthly(spark: SparkSession, root: str) -> DataFrame:
    return sales.machine_hours_monthly(_wh(spark, root))


def machine_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Used against available machine hours per machine type and month, one eight-hour shift a day."""
    return sales.machine_utilization(_wh(spark, root))


def order_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Order backlog per location and class as of the latest ship date in the data."""
    wh = _wh(spark, root)
    return sales.order_backlog(wh, sales.latest_ship_day(wh))


def customer_on_time_rate(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_on_time_rate(_wh(spark, root))


def job_cycle_times(spark: SparkSession, root: str) -> DataFrame:
    return sales.job_cycle_times(_wh(spark, root))


def apply_payments(spark: SparkSession, root: str) -> DataFrame:
    """What each invoice still owes after payments and credit notes."""
    return receivables.apply_payments(_wh(spark, root), work_dir(spark, "receivables"))


def identify_payers(spark: SparkSession, root: str) -> DataFrame:
    """Customers behind payments that the bank could not assign."""
    return payers.identify_payers(_wh(spark, root))


def invoice_aging(spark: SparkSession, root: str) -> DataFrame:
    """Receivables age buckets per customer as of the latest invoice day in the data."""
    wh = _wh(spark, root)
    return sales.invoice_aging(wh, sales.latest_invoice_day(wh))


def customer_name_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_name_duplicates(_wh(spark, root))


# Summaries, calendar, ingest and batches -----------------------------------

def populate_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "summary") + "/financial_summary_sales"
    return summaries.populate_sales_summary(_wh(spark, root), out)


def populate_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "summary") + "/financial_summary_cost"
    return summaries.populate_cost_summary(_wh(spark, root), out)


def budget_vs_actual_cost(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "summary") + "/financial_summary_cost"
    return summaries.budget_vs_actual_cost(_wh(spark, root), out)


def financial_statement(spark: SparkSession, root: str) -> DataFrame:
    return statements.financial_statement(_wh(spark, root))


def finished_stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    return statements.finished_stock_ledger(_wh(spark, root))


def build_calendar(spark: SparkSession, root: str) -> DataFrame:
    return summaries.build_calendar(_wh(spark, root))


def refresh_job_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store the revenue summary, load the staged batch, and merge the loaded jobs into it."""
    wh = _wh(spark, root)
    store = work_dir(spark, "revenue-summary")
    summaries.store_revenue_summary(wh, store)
    loaded = batch_load.load_new_jobs(wh, work_dir(spark, "job-load"))
    return summaries.refresh_job_revenue_summary(wh, store, loaded)


def ingest_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_raw_tables(spark, root, work_dir(spark, "ingest"))


def append_batch(spark: SparkSession, root: str) -> DataFrame:
    """Append the leads and the staged jobs, each as one batch, to new empty tables.

    Returns per table the rows appended and the rows the table holds after
    the append, read back.
    """
    out = work_dir(spark, "append")
    wh = _wh(spark, root)
    rows = []
    for name in ("quotes", "job_changes"):
        tables.create_tables(spark, out, [name])
        appended = tables.append_batch(wh.table(name), out, name)
        rows.append((name, appended, tables.table_scan(spark, out, name).count()))
    return spark.createDataFrame(rows, "table_name string, rows_appended bigint, rows_in_table bigint")


# Streaming ---------------------------------------------------------------

def stream_change_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Stream the staged changes of ``root`` to completion; return the arrival-day counts."""
    return arrivals.stream_change_arrivals(spark, root, work_dir(spark, "arrivals-stream"))


def stream_shipment_delays(spark: SparkSession, root: str) -> DataFrame:
    """Stream the shipments of ``root`` to completion; return last-shipment delays per job."""
    return stream_revenue.stream_shipment_delays(_wh(spark, root), root,
                                                 work_dir(spark, "shipments-stream"))


def stream_invoice_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Stream the invoice lines of ``root`` to completion; return the monthly totals."""
    return stream_revenue.stream_invoice_revenue(_wh(spark, root), root,
                                                 work_dir(spark, "invoices-stream"))


def stream_job_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stream the staged changes of ``root`` through the job load; return each change's outcome."""
    return stream_jobs.stream_job_changes(_wh(spark, root), root, work_dir(spark, "jobs-stream"))


def stream_job_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced revenue per job from the streams of all four fact tables."""
    return job_revenue.stream_job_revenue(_wh(spark, root), root, work_dir(spark, "job-revenue"))


def overdue_job_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for jobs not shipped by their ship-by date, from the stream of shipments."""
    return overdue.overdue_job_alerts(_wh(spark, root), root, work_dir(spark, "overdue"))


# Forecasts ---------------------------------------------------------------

def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The sales summary table with its forecast columns filled, months ahead included."""
    return forecast.store_sales_forecast(_wh(spark, root), work_dir(spark, "summary") + "/financial_summary_sales")


def order_intake_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Amount of the open quotes expected to become contracts within 40 business days, per location."""
    return order_intake.order_intake_forecast(_wh(spark, root))


def publish_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Sales summary with a forecast for every location, class and calendar month."""
    return forecast.publish_sales_forecast(_wh(spark, root), work_dir(spark, "sales-forecast"))


def late_delivery_risk(spark: SparkSession, root: str) -> DataFrame:
    """Chance of late delivery of the jobs contracted in the latest year, learned from earlier ones."""
    return late_risk.late_delivery_risk(_wh(spark, root), work_dir(spark, "late-risk"))


def lead_success_model(spark: SparkSession, root: str) -> DataFrame:
    return forecast.lead_success_model(_wh(spark, root))


# Operations checks -------------------------------------------------------

def shipment_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    return sales.shipment_fill_rate(_wh(spark, root))


def shipment_packing_check(spark: SparkSession, root: str) -> DataFrame:
    return integrity.shipment_packing_check(_wh(spark, root))


# Report steps, one operation each ------------------------------------------

def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read the work_orders table with its declared column names and types."""
    return tables.table_scan(spark, root, "work_orders")


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    return steps.project_columns(_wh(spark, root))


def filter_rows(spark: SparkSession, root: str) -> DataFrame:
    return steps.filter_rows(_wh(spark, root))


def filter_groups(spark: SparkSession, root: str) -> DataFrame:
    return steps.filter_groups(_wh(spark, root))


def reuse_subquery(spark: SparkSession, root: str) -> DataFrame:
    return steps.reuse_subquery(_wh(spark, root))


def star_join(spark: SparkSession, root: str) -> DataFrame:
    return steps.star_join(_wh(spark, root))


def fact_chain_join(spark: SparkSession, root: str) -> DataFrame:
    """Job, run, shipment and invoice line chained into one row per invoiced shipment."""
    return revenue.invoiced_shipment_lines(_wh(spark, root))


def role_playing_join(spark: SparkSession, root: str) -> DataFrame:
    return steps.role_playing_join(_wh(spark, root))


def late_shipment_join(spark: SparkSession, root: str) -> DataFrame:
    return steps.late_shipment_join(_wh(spark, root))


def aggregate_join_back(spark: SparkSession, root: str) -> DataFrame:
    return steps.aggregate_join_back(_wh(spark, root))


def drill_across(spark: SparkSession, root: str) -> DataFrame:
    return steps.drill_across(_wh(spark, root))


def scalar_cross_join(spark: SparkSession, root: str) -> DataFrame:
    """Two one-row counts side by side (staged rows and leads)."""
    return tables.load_count_audit(_wh(spark, root))


def grouped_sum(spark: SparkSession, root: str) -> DataFrame:
    """Production cost sums per job."""
    return profit.job_cost_totals(_wh(spark, root))


def grouped_avg(spark: SparkSession, root: str) -> DataFrame:
    return steps.grouped_avg(_wh(spark, root))


def grouped_min(spark: SparkSession, root: str) -> DataFrame:
    return steps.grouped_min(_wh(spark, root))


def grouped_max(spark: SparkSession, root: str) -> DataFrame:
    return steps.grouped_max(_wh(spark, root))


def grouped_count(spark: SparkSession, root: str) -> DataFrame:
    return steps.grouped_count(_wh(spark, root))


def table_count(spark: SparkSession, root: str) -> DataFrame:
    return steps.table_count(_wh(spark, root))


def ratio_of_sums(spark: SparkSession, root: str) -> DataFrame:
    return steps.ratio_of_sums(_wh(spark, root))


def reaggregate(spark: SparkSession, root: str) -> DataFrame:
    return steps.reaggregate(_wh(spark, root))


def running_total(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ordered amount with its running total within the year."""
    return revenue.cumulative_job_amount(_wh(spark, root))


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean job amount with its twelve-row moving mean."""
    return revenue.moving_avg_job_amount(_wh(spark, root))


def rank_within(spark: SparkSession, root: str) -> DataFrame:
    """Annual location profit ranked within the year."""
    return profit.location_profit_rank(_wh(spark, root))


def dense_rank_within(spark: SparkSession, root: str) -> DataFrame:
    """Late jobs per location and year, densely ranked within the year."""
    return steps.dense_rank_delays(_wh(spark, root))


def global_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    """Percent rank of every job's margin over all jobs."""
    return profit.job_margin_percent_rank(_wh(spark, root))


def ratio_to_report(spark: SparkSession, root: str) -> DataFrame:
    """Each location's share of the year's ordered amount."""
    return steps.year_share(_wh(spark, root))


def sort_by_keys(spark: SparkSession, root: str) -> DataFrame:
    """The revenue summary, sorted by its seven group columns."""
    return revenue.job_revenue_summary(_wh(spark, root))


def sort_by_aggregate(spark: SparkSession, root: str) -> DataFrame:
    return steps.sort_by_aggregate(_wh(spark, root))


def top_fraction(spark: SparkSession, root: str) -> DataFrame:
    """Jobs in the best five percent of margins."""
    return profit.top_margin_jobs(_wh(spark, root))


def exact_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    return steps.exact_arithmetic(_wh(spark, root))


def safe_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Cost per unit produced per job, null when nothing was produced."""
    return steps.safe_ratio_step(_wh(spark, root))


def regex_match(spark: SparkSession, root: str) -> DataFrame:
    return steps.regex_match(_wh(spark, root))


def business_days_between(spark: SparkSession, root: str) -> DataFrame:
    """Business days from requested to actual ship date per shipment."""
    return delays.shipment_business_days_late(_wh(spark, root))


def calendar_period(spark: SparkSession, root: str) -> DataFrame:
    return steps.calendar_period_step(_wh(spark, root))


def stage_required_fields(spark: SparkSession, root: str) -> DataFrame:
    return steps.stage_required_fields(_wh(spark, root))


def stage_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    return steps.stage_lookup_keys(_wh(spark, root))


def stage_date_order(spark: SparkSession, root: str) -> DataFrame:
    return steps.stage_date_order(_wh(spark, root))


def _filled_tables(spark: SparkSession, root: str) -> str:
    """A new folder with all tables: the given ones appended to them, and the log of rejected changes."""
    out = work_dir(spark, "tables")
    tables.create_tables(spark, out)
    wh = _wh(spark, root)
    for name in SOURCE_TABLES:
        tables.append_batch(wh.table(name), out, name)
    tables.append_batch(load.load_error_log(wh), out, LOAD_ERRORS)
    return out


def _table_sizes(spark: SparkSession, out: str) -> DataFrame:
    rows = [(name, tables.table_scan(spark, out, name).count()) for name in SOURCE_TABLES + DERIVED_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create all typed tables empty in a new folder, then append the given rows and the error log.

    Returns per table the rows the new table holds, read back.  The two period
    summaries stay empty.
    """
    return _table_sizes(spark, _filled_tables(spark, root))


def reset_tables(spark: SparkSession, root: str) -> DataFrame:
    """Fill new tables, then reset the staging table and the error log; returns rows per table."""
    out = _filled_tables(spark, root)
    tables.reset_tables(spark, out, ["job_changes", LOAD_ERRORS])
    return _table_sizes(spark, out)


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Delete the customers no fact refers to, with their rows, all or nothing."""
    return cascade_delete_customers(spark, root)


def load_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Append the staged changes that pass every rule as new jobs."""
    return load_new_jobs(spark, root)

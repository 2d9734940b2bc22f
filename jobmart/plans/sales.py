"""Sales, customer, lead and operations analyses.

Customer keys are skewed (one customer holds about a tenth of the invoice and
shipment rows), so every customer-level result is reached by aggregating
first -- partial aggregation collapses the hot customer within each task --
and joining customer attributes to the aggregated rows afterwards.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from jobmart.functions.measures import rank_within, safe_ratio
from jobmart.functions.workdays import (
    business_days_between,
    calendar_ordinals,
    calendar_period,
    date_key_to_date,
)
from jobmart.operators.rows import table_is_small
from jobmart.sources.schema import (
    ACCOUNTS,
    AGENTS,
    CALENDAR,
    CLASSES,
    INVOICES,
    JOBS,
    LOCATIONS,
    MACHINES,
    QUOTES,
    RUNS,
    SHIPMENTS,
)
from jobmart.sources.tables import Warehouse


def agent_invoice_rank(wh: Warehouse) -> DataFrame:
    """Invoiced amount per sales agent and invoice year, ranked high to low within each year."""
    lines = wh.rows(INVOICES).select("sales_agent_id", "invoice_sent_date", "invoice_amount")
    lines = calendar_period(lines, wh.dim(CALENDAR), "invoice_sent_date", ("time_year",))
    yearly = (lines.groupBy("sales_agent_id", "time_year")
              .agg(F.sum("invoice_amount").cast("decimal(38,2)").alias("invoiced_amount")))
    agents = wh.dim(AGENTS).select("sales_agent_id", "sales_agent_name")
    return (yearly.join(agents, "sales_agent_id")
            .withColumn("agent_rank", rank_within(["time_year"], "invoiced_amount").cast("bigint"))
            .select("sales_agent_id", "sales_agent_name", "time_year", "invoiced_amount", "agent_rank"))


def top_customers_by_invoice(wh: Warehouse, top: int = 10) -> DataFrame:
    """The ``top`` customers by invoiced amount in each invoice year, ties at the cut kept.

    The rank filter sits directly on the window, so Spark plans a partial
    per-year top-k before the year exchange instead of shipping every
    customer-year row to one task per year.
    """
    lines = wh.rows(INVOICES).select("cust_key", "invoice_sent_date", "invoice_amount")
    lines = calendar_period(lines, wh.dim(CALENDAR), "invoice_sent_date", ("time_year",))
    yearly = (lines.groupBy("time_year", "cust_key")
              .agg(F.sum("invoice_amount").cast("decimal(38,2)").alias("invoiced_amount")))
    ranked = yearly.withColumn("customer_rank", rank_within(["time_year"], "invoiced_amount"))
    return (ranked.where(F.col("customer_rank") <= top)
            .select("time_year", "cust_key", "invoiced_amount",
                    F.col("customer_rank").cast("bigint").alias("customer_rank")))


def approx_distinct_customers(wh: Warehouse, lg_k: int = 14) -> DataFrame:
    """Approximate distinct invoiced customers per location and invoice year.

    Each task builds a small HyperLogLog sketch per group and only sketches
    are shuffled and merged.  With ``lg_k`` = 14 the relative standard error
    is about 0.8%, and small groups are counted exactly while the sketch is
    still in its exact list/set mode.  Repeated rows do not change a sketch.
    """
    lines = wh.table(INVOICES).select("location_id", "invoice_sent_date", "cust_key")
    lines = lines.join(wh.dim(LOCATIONS), "location_id")
    lines = calendar_period(lines, wh.dim(CALENDAR), "invoice_sent_date", ("time_year",))
    return (lines.groupBy("location_name", "time_year")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("cust_key", lg_k)).cast("bigint")
                 .alias("customers")))


def lead_conversion_summary(wh: Warehouse) -> DataFrame:
    """Leads, converted leads (with a job id) and conversion rate per agent and quote year."""
    quotes = wh.table(QUOTES).select("sales_agent_id", "created_date", "job_id")
    quotes = calendar_period(quotes, wh.dim(CALENDAR), "created_date", ("time_year",))
    return (quotes.groupBy("sales_agent_id", "time_year")
            .agg(F.count(F.lit(1)).cast("bigint").alias("leads"),
                 F.count("job_id").cast("bigint").alias("converted"))
            .withColumn("conversion_rate", safe_ratio("converted", "leads")))


def _converted_quotes(wh: Warehouse, *job_cols: str) -> DataFrame:
    quotes = wh.table(QUOTES).where(F.col("job_id").isNotNull())
    jobs = wh.table(JOBS).select("job_id", *job_cols)
    return quotes.join(jobs, "job_id")


def lead_to_contract_days(wh: Warehouse) -> DataFrame:
    """Business days from a converted quote's creation to its job's contract date."""
    pairs = _converted_quotes(wh, "contract_date").select("lead_id", "job_id", "created_date",
                                                           "contract_date")
    return business_days_between(pairs, calendar_ordinals(wh.table(CALENDAR)), "created_date",
                                 "contract_date", "days")


def quote_to_order_gap(wh: Warehouse) -> DataFrame:
    """For converted quotes: ordered minus quoted quantity, and unit price minus quoted price."""
    pairs = _converted_quotes(wh, "quantity_ordered", "unit_price")
    return pairs.select(
        "lead_id", "job_id", "quote_qty", "quantity_ordered",
        (F.col("quantity_ordered") - F.col("quote_qty")).cast("bigint").alias("qty_gap"),
        "quote_price", "unit_price",
        (F.col("unit_price") - F.col("quote_price")).cast("decimal(12,2)").alias("price_gap"))


def latest_invoice_day(wh: Warehouse) -> int:
    """The most recent invoice sent date: the natural 'as of' day for exposure reports."""
    return wh.table(INVOICES).agg(F.max("invoice_sent_date")).first()[0]


def customer_credit_exposure(wh: Warehouse, as_of: int) -> DataFrame:
    """Per customer, invoiced amount sent by ``as_of`` and not yet due, against the credit limit."""
    open_lines = (F.col("invoice_sent_date") <= as_of) & (F.col("invoice_due_date") > as_of)
    lines = (wh.rows(INVOICES, where=open_lines)
             .groupBy("cust_key")
             .agg(F.sum("invoice_amount").cast("decimal(38,2)").alias("open_amount")))
    accounts = wh.table(ACCOUNTS).select("cust_key", "credit_limit")
    over = F.when(F.col("credit_limit").isNotNull(), F.col("open_amount") > F.col("credit_limit"))
    return lines.join(accounts, "cust_key").select("cust_key", "open_amount", "credit_limit",
                                                   over.alias("over_limit"))


def enriched_jobs(wh: Warehouse) -> DataFrame:
    """Every job with its location, class, agent, customer and contract calendar attributes.

    Attributes are attached by left joins, so every job is kept; fixed
    dimensions are broadcast and customers are broadcast only when their
    count is within the broadcast bound.
    """
    jobs = wh.table(JOBS)

    def attach(df, dim, key, on, cols):
        d = dim.select(F.col(key).alias(f"_{on}"), *cols)
        return df.join(d, df[on] == d[f"_{on}"], "left").drop(f"_{on}")

    jobs = attach(jobs, wh.dim(LOCATIONS), "location_id", "location_id", ["location_name"])
    jobs = attach(jobs, wh.dim(CLASSES), "sales_class_id", "sales_class_id", ["sales_class_desc"])
    jobs = attach(jobs, wh.dim(AGENTS), "sales_agent_id", "sales_agent_id", ["sales_agent_name"])
    jobs = attach(jobs, wh.dim(ACCOUNTS), "cust_key", "cust_id_ordered_by", ["cust_name"])
    jobs = attach(jobs, wh.dim(CALENDAR), "time_id", "contract_date",
                  ["time_year", "time_month", "time_week"])
    return jobs.select("job_id", "location_name", "sales_class_desc", "sales_agent_name", "cust_name",
                       "time_year", "time_month", "time_week", "quantity_ordered", "unit_price",
                       (F.col("quantity_ordered") * F.col("unit_price")).cast("decimal(27,2)")
                       .alias("job_amount"))


def job_fulfilment_status(wh: Warehouse) -> DataFrame:
    """Per job: units ordered, produced, shipped and invoiced, and shipments not yet invoiced.

    An invoice line reached by several of a job's shipments counts once for
    that job.  Shipments are read once: they are summed per production run
    and invoice, then per job and invoice (partial aggregation collapses a
    run or invoice holding many shipments inside each task), and only those
    pairs meet the invoice lines.
    """
    runs = wh.table(RUNS).select("sub_job_id", "job_id", "quantity_produced")
    produced = runs.groupBy("job_id").agg(F.sum("quantity_produced").alias("_produced"))
    per_run = (wh.rows(SHIPMENTS, by="sub_job_id").groupBy("sub_job_id", "invoice_id")
               .agg(F.sum("actual_quantity").alias("_q"), F.count(F.lit(1)).alias("_n")))
    per_pair = (per_run.join(runs.select("sub_job_id", "job_id"), "sub_job_id")
                .groupBy("job_id", "invoice_id").agg(F.sum("_q").alias("_q"), F.sum("_n").alias("_n")))
    lines = wh.rows(INVOICES).select("invoice_id", "invoice_quantity")
    # Pairs without an invoice skip the join, where they would all meet in one task.
    invoiced = F.col("invoice_id").isNotNull()
    found = per_pair.where(invoiced).join(lines, "invoice_id", "left")
    open_pairs = per_pair.where(~invoiced).withColumn("invoice_quantity", F.lit(None).cast("bigint"))
    per_job = (found.unionByName(open_pairs).groupBy("job_id")
               .agg(F.sum("_q").alias("_shipped"),
                    F.sum(F.when(F.col("invoice_id").isNull(), F.col("_n"))).alias("_uninvoiced"),
                    F.sum("invoice_quantity").alias("_invoiced")))
    jobs = wh.table(JOBS).select("job_id", "quantity_ordered")
    return (jobs.join(produced, "job_id", "left").join(per_job, "job_id", "left")
            .select("job_id", "quantity_ordered",
                    F.coalesce("_produced", F.lit(0)).cast("bigint").alias("produced_qty"),
                    F.coalesce("_shipped", F.lit(0)).cast("bigint").alias("shipped_qty"),
                    F.coalesce("_uninvoiced", F.lit(0)).cast("bigint").alias("shipments_uninvoiced"),
                    F.coalesce("_invoiced", F.lit(0)).cast("bigint").alias("invoiced_qty")))


def invoice_shipment_reconciliation(wh: Warehouse) -> DataFrame:
    """Each invoice line's shipped quantity against the shipments pointing to it."""
    per_invoice = (wh.rows(SHIPMENTS, where=F.col("invoice_id").isNotNull(), by="invoice_id")
                   .groupBy("invoice_id")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("actual_quantity").alias("_q")))
    lines = wh.rows(INVOICES).select("invoice_id", "quantity_shipped")
    return lines.join(per_invoice, "invoice_id").select(
        "invoice_id", "quantity_shipped", F.col("_n").cast("bigint").alias("shipments"),
        F.col("_q").cast("bigint").alias("shipped_by_shipments"),
        (F.col("quantity_shipped") - F.col("_q")).cast("bigint").alias("difference"))


def machine_hours_monthly(wh: Warehouse) -> DataFrame:
    """Machine hours and cost per machine type and production month, and hours per installed machine."""
    runs = wh.table(RUNS).select("machine_type_id", "date_prod_end", "machine_hours")
    machines = wh.dim(MACHINES).select("machine_type_id", "rate_per_hour", "number_of_machines")
    runs = calendar_period(runs.join(machines, "machine_type_id"), wh.dim(CALENDAR), "date_prod_end")
    monthly = (runs.groupBy("machine_type_id", "number_of_machines", "time_year", "time_month")
               .agg(F.sum("machine_hours").cast("decimal(38,2)").alias("hours"),
                    F.sum(F.col("machine_hours") * F.col("rate_per_hour")).cast("decimal(38,4)")
                    .alias("machine_cost")))
    return monthly.select("machine_type_id", "time_year", "time_month", "hours", "machine_cost",
                          safe_ratio("hours", "number_of_machines", 2).alias("hours_per_machine"))


def machine_utilization(wh: Warehouse, hours_per_day: int = 8) -> DataFrame:
    """Machine hours per machine type and month against the hours the installed machines offer.

    A run's machine hours are spread evenly over the business days from its
    begin to its end date (in either order), so a run crossing a month end
    charges each month its share.  Available hours are installed machines x
    the month's business days x ``hours_per_day``; ``utilization`` is used over
    available hours (null when nothing is available).  Runs whose dates are
    not calendar rows, or whose machine type is unknown, drop.

    Each run is exploded only into the months it touches (one or two for a
    run of a few days), then joined to a per-month table derived from the
    calendar on an equality key, so no range join is planned; the month table
    and machine types are tiny and broadcast.
    """
    calendar = wh.dim(CALENDAR)
    days = calendar_ordinals(wh.table(CALENDAR)).join(
        calendar.select("time_id", "time_year", "time_month"), "time_id")
    month_idx = F.col("time_year") * 12 + F.col("time_month") - 1
    months = (days.groupBy("time_year", "time_month")
              .agg(F.min("workday").alias("_first"), F.max("workday").alias("_last"),
                   F.count(F.lit(1)).cast("bigint").alias("business_days"))
              .withColumn("_month", month_idx))
    ordinals = days.select("time_id", "workday", month_idx.alias("_m"))
    if table_is_small(wh.table(CALENDAR), wh.broadcast_rows):
        # Neither frame has more rows than the calendar, so its bound holds.
        months, ordinals = F.broadcast(months), F.broadcast(ordinals)

    runs = wh.table(RUNS).select("machine_type_id", "machine_hours", "date_prod_begin", "date_prod_end")
    for date_col, tag in (("date_prod_begin", "b"), ("date_prod_end", "e")):
        o = ordinals.select(F.col("time_id").alias(f"_{tag}_id"), F.col("workday").alias(f"_{tag}"),
                            F.col("_m").alias(f"_{tag}_m"))
        runs = runs.join(o, runs[date_col] == o[f"_{tag}_id"], "inner").drop(f"_{tag}_id")
    runs = runs.select(
        "machine_type_id", "machine_hours",
        F.least("_b", "_e").alias("_lo"), F.greatest("_b", "_e").alias("_hi"),
        F.explode(F.sequence(F.least("_b_m", "_e_m"), F.greatest("_b_m", "_e_m"))).alias("_month"))
    overlap = (F.least(F.col("_hi"), F.col("_last")) - F.greatest(F.col("_lo"), F.col("_first"))
               + F.lit(1))
    # Each run's share is an exact decimal quotient (13 places, rounded per
    # row), so the monthly sum is exact and does not depend on the order in
    # which partitions add up; it becomes a double only at the end.
    share = ((F.col("machine_hours") * overlap).cast("decimal(18,2)")
             / (F.col("_hi") - F.col("_lo") + F.lit(1)).cast("decimal(10,0)"))
    monthly = (runs.join(months, "_month")
               .groupBy("machine_type_id", "time_year", "time_month", "business_days")
               .agg(F.sum(share).cast("double").alias("machine_hours")))
    machines = wh.dim(MACHINES).select("machine_type_id", "number_of_machines")
    available = (F.col("number_of_machines") * F.col("business_days") * F.lit(hours_per_day)).cast("double")
    return (monthly.join(machines, "machine_type_id")
            .select("machine_type_id", "time_year", "time_month", "machine_hours", "business_days",
                    available.alias("available_hours"),
                    F.try_divide(F.col("machine_hours"), available).alias("utilization")))


def job_cycle_times(wh: Warehouse) -> DataFrame:
    """Per job: first production run, first shipment and first invoice, and business days to each.

    Durations count business days (calendar rows) from the job's contract
    date; a stage that has not happened, or a date that is not a calendar
    row, gives null.  Every job is kept.  Re-sent shipment and invoice rows
    count once.

    Dates are reduced to their minimum per production run, then per job, so
    each join after the shipment-to-invoice lookup sees one row per run or
    per job; the calendar ordinals are broadcast once their size is proven.
    """
    ships = (wh.rows(SHIPMENTS, by="sub_job_id").groupBy("sub_job_id", "invoice_id")
             .agg(F.min("actual_ship_date").alias("actual_ship_date")))
    lines = wh.rows(INVOICES).select("invoice_id", "invoice_sent_date")
    # Shipments without an invoice skip the join, where they would all meet in one task.
    invoiced = F.col("invoice_id").isNotNull()
    found = ships.where(invoiced).join(lines, "invoice_id", "left")
    not_invoiced = ships.where(~invoiced).withColumn("invoice_sent_date", F.lit(None).cast("bigint"))
    per_run = (found.unionByName(not_invoiced).groupBy("sub_job_id")
               .agg(F.min("actual_ship_date").alias("_ship"), F.min("invoice_sent_date").alias("_invoice")))
    runs = wh.table(RUNS).select("sub_job_id", "job_id", "date_prod_begin").where(F.col("job_id").isNotNull())
    per_job = (runs.join(per_run, "sub_job_id", "left").groupBy("job_id")
               .agg(F.min("date_prod_begin").alias("first_run_date"),
                    F.min("_ship").alias("first_ship_date"),
                    F.min("_invoice").alias("first_invoice_date")))
    jobs = wh.table(JOBS).select("job_id", "location_id", "contract_date").join(per_job, "job_id", "left")
    ordinals = calendar_ordinals(wh.table(CALENDAR))
    stages = {"contract_date": "_c", "first_run_date": "_r", "first_ship_date": "_s",
              "first_invoice_date": "_i"}
    for date_col, tag in stages.items():
        o = ordinals.select(F.col("time_id").alias(f"{tag}_id"), F.col("workday").alias(tag))
        jobs = jobs.join(o, jobs[date_col] == o[f"{tag}_id"], "left").drop(f"{tag}_id")
    return jobs.select(
        "job_id", "location_id", "contract_date", "first_run_date", "first_ship_date", "first_invoice_date",
        (F.col("_r") - F.col("_c")).cast("bigint").alias("days_to_first_run"),
        (F.col("_s") - F.col("_c")).cast("bigint").alias("days_to_first_shipment"),
        (F.col("_i") - F.col("_c")).cast("bigint").alias("days_to_first_invoice"))


def latest_ship_day(wh: Warehouse) -> int:
    """The most recent actual ship date: the natural 'as of' day for the order backlog."""
    return wh.table(SHIPMENTS).agg(F.max("actual_ship_date")).first()[0]


def order_backlog(wh: Warehouse, as_of: int) -> DataFrame:
    """Units and amount ordered but not yet shipped on ``as_of``, per location and class.

    A job counts when its contract date is on or before ``as_of``.  Its
    backlog is the ordered quantity minus the units of its distinct shipments
    that left on or before ``as_of`` (through its production runs), never
    below zero; the amount is backlog units x unit price, exact.
    ``open_jobs`` counts jobs with a positive backlog.  Null locations and
    classes form their own groups.

    The ship-date condition is applied before re-sent copies are removed, so
    it reaches the scan; shipped units are summed per run and then per job,
    so each join sees one row per run or per job.
    """
    ships = wh.rows(SHIPMENTS, where=F.col("actual_ship_date") <= F.lit(as_of), by="sub_job_id")
    per_run = ships.groupBy("sub_job_id").agg(F.sum("actual_quantity").alias("_q"))
    runs = wh.table(RUNS).select("sub_job_id", "job_id").where(F.col("job_id").isNotNull())
    per_job = per_run.join(runs, "sub_job_id").groupBy("job_id").agg(F.sum("_q").alias("_shipped"))
    jobs = (wh.table(JOBS).where(F.col("contract_date") <= F.lit(as_of))
            .select("job_id", "location_id", "sales_class_id", "quantity_ordered", "unit_price"))
    open_units = F.greatest(F.col("quantity_ordered") - F.coalesce(F.col("_shipped"), F.lit(0)), F.lit(0))
    per_job = jobs.join(per_job, "job_id", "left").withColumn("_open", open_units)
    return (per_job.groupBy("location_id", "sales_class_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("contracted_jobs"),
                 F.count_if(F.col("_open") > 0).cast("bigint").alias("open_jobs"),
                 F.sum("_open").cast("bigint").alias("backlog_units"),
                 F.sum(F.col("_open") * F.col("unit_price")).cast("decimal(38,2)").alias("backlog_amount")))


# Receivables age buckets: (column, first and last whole days past the due
# date); ``None`` leaves a side open.  A line due on or after the as-of day is
# not due yet.
AGING_BUCKETS = [
    ("not_due", None, 0),
    ("due_1_30", 1, 30),
    ("due_31_60", 31, 60),
    ("due_61_90", 61, 90),
    ("due_over_90", 91, None),
]


def invoice_aging(wh: Warehouse, as_of: int) -> DataFrame:
    """Per customer, invoiced amount sent by ``as_of`` in buckets of days past its due date.

    The invoice lines carry no payment records, so every line sent by the
    as-of day counts as outstanding; credit notes (negative lines) reduce
    their bucket.  Days past due are calendar days from the due date to
    ``as_of``; a due date that names no real date counts as not due.  Re-sent
    identical lines count once.  Amounts are summed per customer first, so
    partial aggregation collapses a customer holding many lines inside each
    task before the customer exchange.
    """
    lines = wh.rows(INVOICES, where=F.col("invoice_sent_date") <= F.lit(as_of))
    late = F.datediff(date_key_to_date(F.lit(as_of)), date_key_to_date(F.col("invoice_due_date")))
    lines = lines.select("cust_key", "invoice_amount", F.coalesce(late, F.lit(0)).alias("_late"))
    sums = []
    for name, low, high in AGING_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("_late") >= low)
        if high is not None:
            cond = cond & (F.col("_late") <= high)
        amount = F.when(cond, F.col("invoice_amount")).otherwise(F.lit(0))
        sums.append(F.sum(amount).cast("decimal(38,2)").alias(name))
    sums.append(F.sum("invoice_amount").cast("decimal(38,2)").alias("open_amount"))
    per_customer = lines.groupBy("cust_key").agg(*sums)
    accounts = wh.dim(ACCOUNTS).select("cust_key", "cust_name")
    return per_customer.join(accounts, "cust_key").select(
        "cust_key", "cust_name", *[name for name, _, _ in AGING_BUCKETS], "open_amount")


def name_form(name: str | None) -> str | None:
    """A name compared without case, accents or spacing.

    Compatibility decomposition, combining marks removed, full case folding,
    outer white space trimmed and inner runs of white space made one space.
    """
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return " ".join(stripped.casefold().split())


@pandas_udf(StringType())
def name_form_udf(names: pd.Series) -> pd.Series:
    return names.map(name_form, na_action="ignore")


def customer_name_duplicates(wh: Warehouse) -> DataFrame:
    """Customers whose names match another customer's apart from case, accents and spacing.

    Spark has no Unicode normalisation function, so the name form is a
    vectorised (Arrow-batched) Python helper; grouping and joining stay in
    Spark.
    """
    forms = wh.table(ACCOUNTS).select("cust_key", name_form_udf("cust_name").alias("name_form"))
    forms = forms.where(F.col("name_form").isNotNull())
    groups = (forms.groupBy("name_form")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("cust_key").alias("group_key"))
              .where(F.col("_n") > 1).drop("_n"))
    return forms.join(groups, "name_form").select("cust_key", "group_key", "name_form")


def customer_on_time_rate(wh: Warehouse) -> DataFrame:
    """Per ship-to customer and ship year: shipments and units, those leaving on time, and the rate.

    A shipment is on time when it left on or before its requested date; a
    null date is not on time.  Re-sent shipment rows count once, and
    shipments whose ship date is not a calendar row drop.  The year comes
    from the broadcast calendar inside the scan's stage, and partial
    aggregation collapses a customer holding many shipments inside each task
    before the customer exchange.  ``on_time_rate`` is on-time over all
    shipments.
    """
    ships = wh.rows(SHIPMENTS).select("cust_id_ship_to", "actual_ship_date", "requested_ship_date",
                                      "actual_quantity")
    ships = calendar_period(ships, wh.dim(CALENDAR), "actual_ship_date", ("time_year",))
    on_time = F.coalesce(F.col("actual_ship_date") <= F.col("requested_ship_date"), F.lit(False))
    yearly = (ships.groupBy(F.col("cust_id_ship_to").alias("cust_key"), "time_year")
              .agg(F.count(F.lit(1)).cast("bigint").alias("shipments"),
                   F.count_if(on_time).cast("bigint").alias("on_time_shipments"),
                   F.sum("actual_quantity").cast("bigint").alias("shipped_units"),
                   F.sum(F.when(on_time, F.col("actual_quantity")).otherwise(F.lit(0)))
                   .cast("bigint").alias("on_time_units")))
    return yearly.withColumn("on_time_rate", safe_ratio("on_time_shipments", "shipments"))


def shipment_fill_rate(wh: Warehouse) -> DataFrame:
    """Requested and shipped units per location and ship month, fill rate and short shipments.

    Re-sent shipment rows count once.  ``fill_rate`` = shipped / requested
    units as a double (null when nothing was requested); ``short_shipments``
    counts shipments that left with fewer units than requested.
    """
    ships = wh.rows(SHIPMENTS).select("location_id", "actual_ship_date", "actual_quantity",
                                      "requested_quantity")
    ships = calendar_period(ships, wh.dim(CALENDAR), "actual_ship_date")
    monthly = (ships.groupBy("location_id", "time_year", "time_month")
               .agg(F.sum("requested_quantity").cast("bigint").alias("requested_units"),
                    F.sum("actual_quantity").cast("bigint").alias("shipped_units"),
                    F.count_if(F.col("actual_quantity") < F.col("requested_quantity")).cast("bigint")
                    .alias("short_shipments")))
    return monthly.withColumn("fill_rate", safe_ratio("shipped_units", "requested_units"))

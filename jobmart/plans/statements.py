"""Monthly statements per location: orders, revenue and cost, and the stock of finished goods.

Each fact counts at its own location and in the month of its own date, so the
facts are summed on their own and the monthly sums are stacked; no fact is
joined with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.measures import safe_ratio
from jobmart.functions.workdays import calendar_period, month_bounds
from jobmart.sources.schema import CALENDAR, INVOICES, JOBS, LOCATIONS, MACHINES, RUNS, SHIPMENTS
from jobmart.sources.tables import Warehouse

MONTH = ["location_id", "time_year", "time_month"]


def _monthly(wh: Warehouse, fact: DataFrame, date: str, amount, out: str) -> DataFrame:
    """``amount`` summed as ``out`` per known location and calendar month of ``date``."""
    known = fact.join(wh.dim(LOCATIONS).select("location_id"), "location_id", "left_semi")
    return calendar_period(known, wh.dim(CALENDAR), date).groupBy(*MONTH).agg(F.sum(amount).alias(out))


def financial_statement(wh: Warehouse) -> DataFrame:
    """Orders, invoiced revenue, production cost and gross profit per location and month, with totals.

    A null ``time_month`` marks a year's total and a null ``location_id`` the
    total of all locations.  The totals come from the monthly sums, which are
    bounded by the dimensions.  Facts whose location, date or machine type is
    unknown drop, and re-sent invoice lines count once.  Amounts without facts
    are 0, and the margin is null without revenue.
    """
    runs = wh.table(RUNS).join(wh.dim(MACHINES).select("machine_type_id", "rate_per_hour"), "machine_type_id")
    cost = (F.col("cost_labor") + F.col("cost_material") + F.col("cost_overhead")
            + F.col("machine_hours") * F.col("rate_per_hour"))
    amounts = {"ordered_amount": "decimal(38,2)", "invoiced_amount": "decimal(38,2)", "production_cost": "decimal(38,4)"}
    facts = [
        _monthly(wh, wh.table(JOBS), "contract_date", F.col("quantity_ordered") * F.col("unit_price"), "ordered_amount"),
        _monthly(wh, wh.rows(INVOICES), "invoice_sent_date", F.col("invoice_amount"), "invoiced_amount"),
        _monthly(wh, runs, "date_prod_end", cost, "production_cost"),
    ]
    stacked = facts[0]
    for fact in facts[1:]:
        stacked = stacked.unionByName(fact, allowMissingColumns=True)
    location, year, month = (F.col(c) for c in MONTH)
    totals = (stacked.groupingSets([[location, year, month], [location, year], [year, month], [year]],
                                   location, year, month)
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in amounts.items()]))
    profit = (F.col("invoiced_amount") - F.col("production_cost")).cast("decimal(38,4)")
    return (totals.withColumn("gross_profit", profit)
            .select(*MONTH, *amounts, "gross_profit", safe_ratio("gross_profit", "invoiced_amount").alias("margin")))


def finished_stock_ledger(wh: Warehouse) -> DataFrame:
    """Opening stock, units produced, units shipped and closing stock per location and month.

    A location's rows run from its first month with a production run or a
    shipment to the last month in which any location has one, months without
    either included.  Stock starts at 0 and is negative where more was shipped
    than produced.  Re-sent shipments count once; rows with an unknown
    location or date drop.
    """
    months = month_bounds(wh.dim(CALENDAR)).select(
        "time_year", "time_month",
        F.row_number().over(Window.orderBy("time_year", "time_month")).alias("month_no"))  # one row per calendar month
    moves = (_monthly(wh, wh.table(RUNS), "date_prod_end", F.col("quantity_produced"), "produced_qty")
             .unionByName(_monthly(wh, wh.rows(SHIPMENTS), "actual_ship_date", F.col("actual_quantity"), "shipped_qty"),
                          allowMissingColumns=True)
             .join(F.broadcast(months), ["time_year", "time_month"]))
    # One row per location; the last month is that of all of them.
    spans = moves.groupBy("location_id").agg(F.min("month_no").alias("first"), F.max("month_no").alias("last"))
    last = F.max("last").over(Window.partitionBy(F.lit(0)))
    grid = (spans.withColumn("last", last)
            .select("location_id", F.explode(F.sequence("first", "last")).alias("month_no"))
            .join(F.broadcast(months), "month_no"))
    quantities = ["produced_qty", "shipped_qty"]
    monthly = (grid.unionByName(moves, allowMissingColumns=True).groupBy(*MONTH)
               .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in quantities]))
    change = F.col("produced_qty") - F.col("shipped_qty")
    closing = F.sum(change).over(Window.partitionBy("location_id").orderBy("time_year", "time_month"))
    return (monthly.withColumn("closing_qty", closing)
            .select(*MONTH, (F.col("closing_qty") - change).alias("opening_qty"), *quantities, "closing_qty"))

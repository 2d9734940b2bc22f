"""Returns reports: units shipped but not invoiced, by invoice location, class and date.

Returns use the invoice line's own location, class and sent date.  Groups
are filtered on their net returned units, so credit notes and other negative
lines offset positive ones before the filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.measures import div_half_up, rank_within, ratio_to_report
from jobmart.functions.workdays import calendar_period
from jobmart.sources.schema import CALENDAR, CLASSES, INVOICES, LOCATIONS
from jobmart.sources.tables import Warehouse


def _returned():
    return F.col("quantity_shipped") - F.col("invoice_quantity")


def returns_summary(wh: Warehouse) -> DataFrame:
    """Returned units and their value per location, class and sent month, for groups with net returns.

    A line's value is returned units x amount / invoiced units, rounded half
    up to six places; a fully returned line (0 invoiced) has no value but its
    units still count.
    """
    lines = wh.rows(INVOICES).select("location_id", "sales_class_id", "invoice_sent_date",
                                     "quantity_shipped", "invoice_quantity", "invoice_amount")
    lines = lines.join(wh.dim(LOCATIONS), "location_id").join(wh.dim(CLASSES), "sales_class_id")
    lines = calendar_period(lines, wh.dim(CALENDAR), "invoice_sent_date")
    value = div_half_up(_returned() * F.col("invoice_amount") * F.lit(100),
                        F.col("invoice_quantity") * F.lit(100), 6)
    keys = ["location_id", "location_name", "sales_class_id", "sales_class_desc",
            "time_year", "time_month"]
    return (lines.groupBy(*keys)
            .agg(F.sum(_returned()).cast("bigint").alias("returned_qty"),
                 F.sum(value).cast("decimal(38,6)").alias("returned_amount"))
            .where(F.col("returned_qty") > 0)
            .orderBy(*[F.col(k).asc_nulls_first() for k in keys]))


def _returns_by_class_year(wh: Warehouse) -> DataFrame:
    lines = wh.rows(INVOICES).select("sales_class_id", "invoice_sent_date",
                                     "quantity_shipped", "invoice_quantity")
    lines = lines.join(wh.dim(CLASSES).select("sales_class_id", "sales_class_desc"), "sales_class_id")
    lines = calendar_period(lines, wh.dim(CALENDAR), "invoice_sent_date", ("time_year",))
    return (lines.groupBy("sales_class_desc", "time_year")
            .agg(F.sum(_returned()).cast("bigint").alias("returned_qty"))
            .where(F.col("returned_qty") > 0))


def return_quantity_rank(wh: Warehouse) -> DataFrame:
    """Returned units per class description and invoice year, ranked high to low within the year.

    Classes sharing a description are one group; descriptions compare exactly.
    """
    return _returns_by_class_year(wh).withColumn(
        "return_rank", rank_within(["time_year"], "returned_qty").cast("bigint"))


def return_quantity_share(wh: Warehouse) -> DataFrame:
    """Each class description's share of the year's returned units, sorted by year then units."""
    return (_returns_by_class_year(wh)
            .withColumn("return_share", ratio_to_report("returned_qty", ["time_year"]))
            .orderBy("time_year", "returned_qty"))

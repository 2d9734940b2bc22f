"""Business-day arithmetic over the calendar dimension.

A business day is a row of ``calendar_days``; there is no weekday logic.  The
distance between two dates is the difference of their row ordinals, so Friday
to the next Monday is one day.  The calendar holds about 260 rows a year and
does not grow with the business, so its ordinal frame is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.operators.rows import broadcast_table_if_small


def workday_ordinal(calendar: DataFrame) -> DataFrame:
    """``time_id`` and ``workday``: the row's position in ``time_id`` order, from 1.

    The window has no partition, which Spark runs in one task; that is the
    right plan for a calendar of a few thousand rows.
    """
    return calendar.select(
        "time_id",
        F.row_number().over(Window.orderBy("time_id")).cast("bigint").alias("workday"),
    )


def calendar_ordinals(calendar: DataFrame) -> DataFrame:
    """:func:`workday_ordinal` of a stored calendar, marked for broadcast when its size is proven small."""
    return broadcast_table_if_small(workday_ordinal(calendar))


def with_workday(df: DataFrame, ordinals: DataFrame, date_col: str, out: str) -> DataFrame:
    """Attach the ordinal of ``date_col`` as ``out``; rows whose date is not a calendar row drop.

    Pass ordinals from :func:`calendar_ordinals` to have them broadcast once
    their size is proven.
    """
    o = ordinals.select(F.col("time_id").alias(f"_{out}_id"), F.col("workday").alias(out))
    return df.join(o, df[date_col] == o[f"_{out}_id"], "inner").drop(f"_{out}_id")


def business_days_between(df: DataFrame, ordinals: DataFrame, start: str, end: str,
                          out: str = "days_late") -> DataFrame:
    """``out`` = ordinal(end) - ordinal(start); both dates must be calendar rows."""
    df = with_workday(df, ordinals, start, "_start_day")
    df = with_workday(df, ordinals, end, "_end_day")
    return (df.withColumn(out, F.col("_end_day") - F.col("_start_day"))
              .drop("_start_day", "_end_day"))


def calendar_period(df: DataFrame, calendar: DataFrame, date_col: str,
                    cols=("time_year", "time_month")) -> DataFrame:
    """Attach the calendar attributes of ``date_col``; unknown and null dates drop."""
    c = calendar.select(F.col("time_id").alias("_period_id"), *cols)
    return df.join(c, df[date_col] == c["_period_id"], "inner").drop("_period_id")


def month_bounds(calendar: DataFrame) -> DataFrame:
    """Per calendar month: ``time_year, time_month``, first and last calendar row."""
    return calendar.groupBy("time_year", "time_month").agg(
        F.min("time_id").alias("report_begin_date_id"),
        F.max("time_id").alias("report_end_date_id"))


def date_key_to_date(col):
    """A ``yyyymmdd`` integer key as a date; null when it names no real date or has not eight digits."""
    return F.when(col.between(10000101, 99991231), F.try_to_date(col.cast("string"), "yyyyMMdd"))


def build_calendar(date_keys: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Business-day calendar covering the date keys in the one column of ``date_keys``.

    The span is the earliest to the latest valid key; every Monday to Friday
    in it is a row, except the ``yyyymmdd`` keys in the one column of
    ``holidays``.  Only the two bounds reach a single task; the days are
    generated by ``sequence`` and ``explode`` from them.
    """
    col = F.col(date_keys.columns[0])
    dates = date_keys.select(date_key_to_date(col).alias("d")).where(F.col("d").isNotNull())
    span = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    days = days.where(F.dayofweek("d").between(2, 6))
    if holidays is not None:
        off = holidays.select(date_key_to_date(F.col(holidays.columns[0])).alias("d"))
        days = days.join(off.where(F.col("d").isNotNull()).distinct(), "d", "left_anti")
    return days.select(
        F.date_format("d", "yyyyMMdd").cast("bigint").alias("time_id"),
        F.year("d").cast("bigint").alias("time_year"),
        F.quarter("d").cast("bigint").alias("time_quarter"),
        F.month("d").cast("bigint").alias("time_month"),
        F.dayofmonth("d").cast("bigint").alias("time_day"),
        F.weekofyear("d").cast("bigint").alias("time_week"),
    )

"""How much of the quotes open on a day will become contracts soon, per location.

Whether an open quote is won depends on its age.  The chance at each age is
read off the quotes that were open on earlier days, whose outcome is known, and
applied to the amounts of those open now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.workdays import workday_ordinal
from jobmart.sources.schema import CALENDAR, QUOTE_HISTORY, QUOTES
from jobmart.sources.tables import Warehouse

AHEAD = 40  # business days that the forecast looks ahead
LOOKS_BACK = 14  # earlier days that the chances are read off, AHEAD days apart
AGE_STEP, OLDEST = 5, 24  # business days per age group; the last group has all older quotes


def default_day(wh: Warehouse) -> int:
    """The first calendar row of the latest contracted entry's year."""
    latest = wh.table(QUOTE_HISTORY).where(_status() == "contracted").agg(F.max("entry_date")).first()[0] or 0
    return wh.table(CALENDAR).where(F.col("time_id") >= latest // 10000 * 10000).agg(F.min("time_id")).first()[0] or latest


def _status():
    return F.lower(F.trim("status"))


def order_intake_forecast(wh: Warehouse, as_of: int | None = None) -> DataFrame:
    """Open quotes per location on the day ``as_of``, their amount, and the amount expected to be won.

    Only quotes and history entries dated up to that day are read.  Returns
    ``location_id``, ``open_quotes``, ``open_amount`` and ``expected_amount``.
    """
    as_of = as_of or default_day(wh)
    days = F.broadcast(workday_ordinal(wh.table(CALENDAR)))
    entries = (wh.table(QUOTE_HISTORY).where((F.col("entry_date") <= as_of) & _status().isin("contracted", "lost"))
               .join(days, F.col("entry_date") == F.col("time_id")))
    ends = entries.groupBy("lead_id").agg(F.min("workday").alias("ended"),
                                          F.min(F.when(_status() == "contracted", F.col("workday"))).alias("won"))
    quotes = (wh.table(QUOTES).where(F.col("created_date") <= as_of).join(days, F.col("created_date") == F.col("time_id"), "left")
              .select("lead_id", "location_id", "quote_price", F.col("workday").alias("created")).join(ends, "lead_id", "left"))
    today = wh.table(CALENDAR).where(F.col("time_id") <= as_of).count()
    age = lambda day: F.least(F.floor((day - F.col("created")) / AGE_STEP), F.lit(OLDEST)).cast("int")

    looks = [today - AHEAD * n for n in range(1, LOOKS_BACK + 1) if today > AHEAD * n]
    past = (quotes.withColumn("day", F.explode(F.lit(looks or [0])))
            .where((F.col("created") <= F.col("day")) & F.coalesce(F.col("ended") > F.col("day"), F.lit(True))))
    soon = F.coalesce(F.col("won") <= F.col("day") + AHEAD, F.lit(False))
    chances = past.groupBy(age(F.col("day")).alias("age")).agg(F.avg(soon.cast("double")).alias("chance"))
    still = quotes.where("ended is null").withColumn("age", age(F.lit(today)))
    return (still.join(F.broadcast(chances), "age", "left").groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("open_quotes"), F.sum("quote_price").cast("decimal(38,2)").alias("open_amount"),
                 F.sum(F.coalesce("chance", F.lit(0.0)) * F.col("quote_price").cast("double")).alias("expected_amount")))

"""Streaming count of staged job changes per arrival day, including late arrivals.

A change is *late* when a change with a higher id was received strictly
earlier.  That needs, for every change, the highest id received before it --
a running maximum over arrival time across all changes -- which a per-group
streaming aggregation cannot give.  Each micro-batch therefore

1. gets the changes that come for the first time (the stream's state drops
   re-deliveries) and appends them to an arrivals
   table partitioned by arrival day, plus the highest id of each day to a
   small per-day table;
2. recounts only the days from its earliest new arrival on -- earlier days
   cannot change -- reading just those day partitions, with the highest id
   received before that day taken from the per-day table;
3. publishes the recounted days; readers take each day's latest count.

Within the recounted days the running maximum is bucketed: the highest id per
hour gives, by a small window over hours, the highest id of earlier hours,
and a window partitioned by hour covers earlier arrivals in the same hour.
No task sees all changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from jobmart.sources.schema import CHANGES
from jobmart.streaming.sinks import (
    all_batches,
    batch_writer,
    latest_per_key,
    read_table_stream,
    run_available,
)

ARRIVAL_SCHEMA = StructType([StructField("change_id", LongType()),
                             StructField("received_at", TimestampType())])
ARRIVAL_DAY_SCHEMA = StructType(list(ARRIVAL_SCHEMA.fields) + [StructField("arrival_date", DateType())])
DAY_MAX_SCHEMA = StructType([StructField("arrival_date", DateType()),
                             StructField("max_change_id", LongType())])


_DAY, _HOUR = 86_400_000_000, 3_600_000_000  # microseconds


def _periods(arrived, length: int):
    """Whole periods between 1970 in UTC and an arrival, whatever the session's time zone."""
    micros = F.unix_micros(arrived)
    return ((micros - F.pmod(micros, F.lit(length))) / length).cast("bigint")


def utc_date(arrived):
    """The UTC calendar date of an arrival."""
    return F.date_from_unix_date(_periods(arrived, _DAY).cast("int"))


def daily_arrival_counts(arrivals: DataFrame, highest_before=None) -> DataFrame:
    """``arrival_date, changes, late_changes`` from one row per change and its first arrival.

    ``highest_before`` is the highest change id received before the earliest
    arrival in ``arrivals`` (None when there is none).
    """
    micros = F.unix_micros(F.col("received_at"))
    a = arrivals.select("change_id", "received_at", micros.alias("_us"),
                        _periods(F.col("received_at"), _HOUR).alias("_hour"))
    hourly = a.groupBy("_hour").agg(F.max("change_id").alias("_hour_max"))
    before_hour = hourly.select(
        "_hour",
        F.max("_hour_max").over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_hour"))
    within = Window.partitionBy("_hour").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    a = a.withColumn("_before_in_hour", F.max("change_id").over(within))
    a = a.join(before_hour, "_hour")
    earlier_max = F.greatest(F.col("_before_hour"), F.col("_before_in_hour"),
                             F.lit(highest_before).cast("bigint"))
    late = F.coalesce(F.col("change_id") < earlier_max, F.lit(False))
    return (a.groupBy(utc_date(F.col("received_at")).alias("arrival_date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("changes"),
                 F.count_if(late).cast("bigint").alias("late_changes")))


def stream_change_arrivals(spark, source_root: str, work_root: str) -> DataFrame:
    """Process all staged changes available in ``source_root``; return the arrival-day counts.

    Progress is kept in ``work_root``: a restart neither loses nor re-counts
    changes, and every micro-batch publishes the updated day counts.
    """
    arrivals_root = f"{work_root}/arrivals"
    day_max_root = f"{work_root}/day_max"
    counts_root = f"{work_root}/day_counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        first = batch.withColumn("arrival_date", utc_date(F.col("received_at"))).persist()
        try:
            earliest = first.agg(F.min("arrival_date")).first()[0]
            if earliest is None:
                return
            # By ranges a day is in one file, or in a few if it is large, instead of one from every task.
            (first.repartitionByRange("arrival_date", "change_id").write.mode("overwrite").partitionBy("arrival_date")
             .parquet(f"{arrivals_root}/batch_id={batch_id}"))
            batch_writer(day_max_root)(
                first.groupBy("arrival_date").agg(F.max("change_id").alias("max_change_id")), batch_id)
        finally:
            first.unpersist()
        day_max = all_batches(spark, day_max_root, DAY_MAX_SCHEMA).where(F.col("batch_id") <= batch_id)
        before = day_max.where(F.col("arrival_date") < F.lit(earliest)).agg(F.max("max_change_id")).first()[0]
        recent = (all_batches(spark, arrivals_root, ARRIVAL_DAY_SCHEMA)
                  .where((F.col("arrival_date") >= F.lit(earliest)) & (F.col("batch_id") <= batch_id))
                  .select("change_id", "received_at"))
        batch_writer(counts_root)(daily_arrival_counts(recent, before), batch_id)

    # The state store knows all ids seen before, so no micro-batch reads earlier arrivals to find re-deliveries.
    stream = read_table_stream(spark, source_root, CHANGES).select("change_id", "received_at").dropDuplicates(["change_id"])
    run_available(spark, stream.writeStream.foreachBatch(process)
                  .option("checkpointLocation", f"{work_root}/_checkpoints/arrivals"))
    return current_arrival_counts(spark, work_root)


COUNT_SCHEMA = StructType([StructField("arrival_date", DateType()),
                           StructField("changes", LongType()), StructField("late_changes", LongType())])


def current_arrival_counts(spark, work_root: str) -> DataFrame:
    """Each day's count as last published (a day is recounted only while arrivals reach it)."""
    return latest_per_key(all_batches(spark, f"{work_root}/day_counts", COUNT_SCHEMA), ["arrival_date"])

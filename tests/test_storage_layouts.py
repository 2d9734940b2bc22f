"""Tables stored as folders, successive loads, other time zones and malformed keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from staged_fixture import staged_warehouse

from jobmart.functions.workdays import build_calendar
from jobmart.plans import batch_load, delays, sql
from jobmart.plans.sales import name_form
from jobmart.sources.ingest import missing_columns
from jobmart.sources.tables import Warehouse
from jobmart.streaming import arrivals
from oracle import diff


def test_stream_reads_a_table_stored_as_a_folder(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{source}/job_changes.parquet").repartition(3).write.parquet(f"{scratch}/in/job_changes.parquet")
    got = arrivals.stream_change_arrivals(spark, f"{scratch}/in", f"{scratch}/work")
    assert got.count() and diff(got, source, sql.load("stream_change_arrivals")) is None


def test_arrival_days_are_utc_in_any_session(spark, data_dir):
    rows = Warehouse(spark, f"{data_dir}/sf0.001").rows("job_changes").select("change_id", "received_at")
    want = sorted(map(tuple, arrivals.daily_arrival_counts(rows).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert sorted(map(tuple, arrivals.daily_arrival_counts(rows).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_calendar_ignores_keys_without_eight_digits(spark):
    keys = spark.createDataFrame([(20190102,), (201901011,), (9990101,), (None,)], "k bigint")
    assert [r.time_id for r in build_calendar(keys).collect()] == [20190102]


def test_one_file_without_a_column_fails_the_ingest(spark, scratch):
    path = f"{scratch}/plant_locations.parquet"
    spark.createDataFrame([(1, "A")], "location_id bigint, location_name string").write.parquet(path)
    assert missing_columns(spark, scratch, "plant_locations") == []
    spark.createDataFrame([(2,)], "location_id bigint").write.mode("append").parquet(path)
    assert missing_columns(spark, scratch, "plant_locations") == ["location_name"]


def test_second_load_goes_on_from_the_first(spark, scratch):
    wh = staged_warehouse(spark)
    first = batch_load.load_new_jobs(wh, scratch, "first").select("job_id", "lead_id").collect()
    again = wh.with_table("job_changes", wh.table("job_changes").withColumn("change_id", F.col("change_id") + 1000))
    second = batch_load.load_new_jobs(again, scratch, "second").select("job_id", "lead_id").collect()
    assert first and not {r.job_id for r in first} & {r.job_id for r in second}
    assert not {r.lead_id for r in first} & {r.lead_id for r in second} - {None}


@pytest.mark.parametrize("mark", ["️", "⃝", "́"])
def test_name_form_drops_every_kind_of_mark(mark):
    assert name_form(f"A{mark}cme") == "acme"


def test_shipments_are_shuffled_once_before_their_first_join(spark, data_dir):
    plan = delays.last_shipment_delays(Warehouse(spark, f"{data_dir}/sf0.001"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning(job_shipment_id" in line]
    assert not exchanges and "Exchange hashpartitioning(sub_job_id" in text

"""Streaming jobs: final results equal the batch jobs, restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from oracle import diff

from jobmart.plans import delays, load, sql
from jobmart.sources.tables import Warehouse
from jobmart.streaming import arrivals, jobs, revenue


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.001"


def test_arrival_counts_match_reference_and_restart(spark, source, scratch):
    work = scratch + "/work"
    first = arrivals.stream_change_arrivals(spark, source, work)
    assert diff(first, source, sql.load("stream_change_arrivals")) is None
    again = arrivals.stream_change_arrivals(spark, source, work)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_shipment_delays_stream_equals_batch(spark, source, scratch):
    wh = Warehouse(spark, source)
    got = revenue.stream_shipment_delays(wh, source, scratch + "/work")
    want = delays.last_shipment_delays(wh)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_invoice_revenue_stream_over_two_runs(spark, source, scratch):
    wh = Warehouse(spark, source)
    feed = scratch + "/feed"
    Path(feed).mkdir()
    src = next(Path(source).glob("invoice_lines.parquet"))
    shutil.copy(src, f"{feed}/invoice_lines.parquet")
    work = scratch + "/work"
    revenue.stream_invoice_revenue(wh, feed, work)
    # The same lines delivered again in a new file: re-sent rows must not count twice.
    shutil.copy(src, f"{feed}/invoice_lines-again.parquet")
    got = revenue.stream_invoice_revenue(wh, feed, work)
    assert diff(got, source, sql.load("stream_invoice_revenue")) is None


def test_job_changes_stream(spark, source, scratch):
    wh = Warehouse(spark, source)
    got = {r.change_id: r for r in jobs.stream_job_changes(wh, source, scratch + "/work").collect()}
    checked = {r.change_id: r for r in load.check_staged_jobs(
        wh, claim_order=jobs.CLAIM_ORDER).collect()}
    assert set(got) == set(checked)
    for cid, row in got.items():
        assert list(row.errors) == list(checked[cid].errors)
        assert row.status == ("loaded" if checked[cid].passes else "rejected")
    top = wh.table("work_orders").agg({"job_id": "max"}).first()[0]
    ids = [r.job_id for r in got.values() if r.status == "loaded"]
    assert len(ids) == len(set(ids)) and min(ids) > top
    again = jobs.stream_job_changes(wh, source, scratch + "/work")
    assert again.count() == len(got)


def test_arrival_counts_over_two_batches_with_late_and_repeated_rows(spark, data_dir, scratch):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    source = f"{data_dir}/sf0.01"
    table = pq.read_table(f"{source}/job_changes.parquet")
    cut = pc.quantile(table["change_id"], q=0.6)[0].as_py()
    first = table.filter(pc.less_equal(table["change_id"], cut))
    # The second file holds the higher change ids, which include earlier arrival
    # days than the first file's latest, plus a re-delivery of the first rows.
    second = table.filter(pc.greater(table["change_id"], cut))
    feed = scratch + "/feed"
    Path(feed).mkdir()
    pq.write_table(first, f"{feed}/job_changes-1.parquet")
    work = scratch + "/work"
    arrivals.stream_change_arrivals(spark, feed, work)
    pq.write_table(pa_concat(second, first.slice(0, 50)), f"{feed}/job_changes-2.parquet")
    got = arrivals.stream_change_arrivals(spark, feed, work)
    assert diff(got, source, sql.load("stream_change_arrivals")) is None


def test_a_day_of_arrivals_is_not_spread_over_the_files_of_all_tasks(spark, scratch):
    # Made-up changes: every id arrives one hour after the last, the even ones of a day in reverse;
    # one is sent twice, one has no id and one has no time.
    start = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(hours=i if i % 2 else i // 24 * 24 + 22 - i % 24)) for i in range(40 * 24)]
    sent = [*rows, rows[5], (None, start), (5000, None)]
    columns = "change_id bigint, received_at timestamp"
    spark.createDataFrame(sent, columns).repartition(3).write.parquet(f"{scratch}/in/job_changes.parquet")
    got = arrivals.stream_change_arrivals(spark, f"{scratch}/in", f"{scratch}/work")

    want = {}
    for i, at in [*rows, (None, start)]:
        changes, late = want.get(at.date(), (0, 0))
        is_late = i is not None and any(j > i and earlier < at for j, earlier in rows)
        want[at.date()] = changes + 1, late + is_late
    assert {r.arrival_date: (r.changes, r.late_changes) for r in got.collect()} == want
    # Each task writes a range of days, so only the days at the ends of a range have two files.
    files = list(Path(f"{scratch}/work/arrivals").rglob("*.parquet"))
    assert len(files) <= len(want) + 1 + int(spark.conf.get("spark.sql.shuffle.partitions"))


def pa_concat(a, b):
    import pyarrow as pa
    return pa.concat_tables([a, b])


def test_job_changes_in_two_batches_with_repeated_rows(spark, data_dir, scratch):
    import pyarrow.parquet as pq

    source = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, source)
    table = pq.read_table(f"{source}/job_changes.parquet")
    half = table.num_rows // 2
    feed, work = scratch + "/feed", scratch + "/work"
    Path(feed).mkdir()
    pq.write_table(table.slice(0, half), f"{feed}/job_changes-1.parquet")
    before = {r.change_id: r for r in jobs.stream_job_changes(wh, feed, work).collect()}
    pq.write_table(pa_concat(table.slice(half), table.slice(0, 20)), f"{feed}/job_changes-2.parquet")
    rows = jobs.stream_job_changes(wh, feed, work).collect()
    after = {r.change_id: r for r in rows}
    assert len(rows) == len(after) == len(set(table["change_id"].to_pylist()))
    assert all(after[c] == r for c, r in before.items())
    loaded = [r.job_id for r in rows if r.status == "loaded"]
    assert len(loaded) == len(set(loaded))
    leads = [r.lead_id for r in jobs.streamed_jobs(wh, work).collect()]
    assert len(leads) == len(set(leads)) == len(loaded)
    assert spark.read.parquet(work + "/errors").groupBy("log_id").count().where("count > 1").isEmpty()

"""Reports kept current as rows arrive: equal to the batch reports, whatever the order and portions."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobmart.plans import delays, margin_ranks
from jobmart.sources.tables import Warehouse
from jobmart.streaming import overdue


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.001"


def _deliver(source, feed, table, portion, portions):
    """One of several portions of a table's rows in random order, with some rows sent again."""
    Path(feed).mkdir(exist_ok=True)
    rows = pq.read_table(f"{source}/{table}.parquet")
    order = np.random.default_rng(3).permutation(rows.num_rows)
    part = rows.take(np.array_split(order, portions)[portion])
    pq.write_table(pa.concat_tables([part, part.slice(0, 10)]), f"{feed}/{table}-{portion}.parquet")


def _overdue(source, tables):
    """Alerts worked out row by row."""
    shipments = [s for p in tables for s in pq.read_table(p).to_pylist()]
    job_of = {r["sub_job_id"]: r["job_id"] for r in pq.read_table(f"{source}/production_runs.parquet").to_pylist()}
    days = sorted(r["time_id"] for r in pq.read_table(f"{source}/calendar_days.parquet").to_pylist())
    following, clock, first = dict(zip(days, days[1:])), max(s["actual_ship_date"] for s in shipments), {}
    for s in shipments:
        job = job_of.get(s["sub_job_id"])
        first[job] = min(first.get(job, s["actual_ship_date"]), s["actual_ship_date"])
    out = []
    for j in pq.read_table(f"{source}/work_orders.parquet").to_pylist():
        alert, shipped = following.get(j["date_ship_by"]), first.get(j["job_id"])
        if alert and alert <= clock and (shipped is None or shipped > j["date_ship_by"]):
            out.append((j["job_id"], j["location_id"], j["date_ship_by"], alert, shipped))
    return sorted(out)


def test_alerts_come_and_go_as_shipments_arrive(spark, source, scratch):
    wh, feed = Warehouse(spark, source), f"{scratch}/feed"
    seen = []
    for portion in range(3):
        _deliver(source, feed, "shipments", portion, 3)
        got = sorted(map(tuple, overdue.overdue_job_alerts(wh, feed, f"{scratch}/work").collect()))
        assert got == _overdue(source, sorted(Path(feed).glob("*.parquet")))
        seen.append({row[0] for row in got})
    assert seen[0] - seen[1]  # alerts withdrawn, as a shipment that left in time came later
    assert {r.job_id for r in delays.first_shipment_delays(wh).collect()} <= seen[-1]


def test_margin_shares_are_near_the_exact_ones_and_never_change(spark, data_dir, scratch):
    wh = Warehouse(spark, f"{data_dir}/sf0.01")
    rows = [r.asDict() for r in margin_ranks.margin_rank_to_date(wh, f"{scratch}/all").collect()]
    months = sorted({(r["time_year"], r["time_month"]) for r in rows})
    for month in months:
        peers = np.sort([r["margin"] for r in rows if (r["time_year"], r["time_month"]) <= month])
        mine = sorted((r["margin"], r["better_share"]) for r in rows if (r["time_year"], r["time_month"]) == month)
        for margin, share in mine:
            assert abs(share - (len(peers) - np.searchsorted(peers, margin, "right")) / len(peers)) <= 0.01
        assert all(a[1] >= b[1] and (a[0] != b[0] or a[1] == b[1]) for a, b in zip(mine, mine[1:]))
    margins = margin_ranks.margins_by_month(wh)
    stored = spark.read.parquet(f"{scratch}/all")
    year, month = months[len(months) // 2]
    up_to = f"time_year * 12 + time_month <= {year * 12 + month}"
    alone = margin_ranks.rank_to_date(margins.where(f"time_year = {year} and time_month = {month}"), stored.where(up_to))
    want = {r["job_id"]: r["better_share"] for r in rows if (r["time_year"], r["time_month"]) == (year, month)}
    assert {r.job_id: r.better_share for r in alone.collect()} == want

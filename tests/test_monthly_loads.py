"""Monthly job loads build on one another; all staged rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from staged_fixture import GOOD, staged_warehouse

from jobmart.plans import monthly_loads
from jobmart.plans.batch_load import ERROR_LOG, compact_loads, current_warehouse, load_new_jobs
from jobmart.plans.monthly_loads import order_book_history, successive_job_loads
from jobmart.sources.commits import committed_rows, record_commit, write_batch_table
from jobmart.sources.schema import ERROR_LOG_SCHEMA, SPECS
from jobmart.sources.versions import as_of, compact


def _staged(spark, rows):
    """Staged good rows from (change id, lead, arrival)."""
    full = [dict(GOOD, change_id=c, lead_id=lead, received_at=at) for c, lead, at in rows]
    columns = SPECS["job_changes"].columns
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in full], SPECS["job_changes"].schema)


def test_later_months_build_on_earlier_ones(spark, scratch):
    january, february = dt.datetime(2021, 1, 31, 23, 59), dt.datetime(2021, 2, 1)
    rows = [(9, 501, january), (9, 501, january), (8, 502, january),
            (1, 501, february),  # the lead went to change 9 a month before
            (2, 503, february)]
    wh = staged_warehouse(spark).with_table("job_changes", _staged(spark, rows))
    before = wh.table("work_orders").count()

    result = successive_job_loads(wh, scratch)
    added = {r.change_id: (r.job_id, r.load_month) for r in result.where("change_id is not null").collect()}
    assert added == {8: (6, dt.date(2021, 1, 1)), 9: (7, dt.date(2021, 1, 1)), 2: (8, dt.date(2021, 2, 1))}
    assert result.where("change_id is null and load_month is null").count() == before

    errors = committed_rows(spark, scratch, ERROR_LOG, ERROR_LOG_SCHEMA)
    assert [(r.change_id, r.note) for r in errors.collect()] == [(1, "lead_taken")]
    leads = current_warehouse(wh, scratch).table("quotes").where("lead_id in (501, 502, 503)")
    assert {(r.lead_id, r.job_id, r.lead_success) for r in leads.collect()} == {(501, 7, "Y"), (502, 6, "Y"), (503, 8, "Y")}

    again = successive_job_loads(wh, scratch)
    assert sorted(map(str, again.collect())) == sorted(map(str, result.collect()))


def test_monthly_loads_share_the_rows_they_look_up(spark, scratch, monkeypatch):
    january, february = dt.datetime(2021, 1, 5), dt.datetime(2021, 2, 5)
    # A lead that two months name, a row sent twice, one without a lead and one with a lead that does not exist.
    rows = [(1, 501, january), (1, 501, january), (2, None, january), (3, 501, february), (4, 502, february), (5, 999999, february)]
    wh = staged_warehouse(spark).with_table("job_changes", _staged(spark, rows))
    top = wh.table("work_orders").agg({"job_id": "max"}).first()[0]
    seen = []
    monkeypatch.setattr(monthly_loads, "load_new_jobs", lambda wh, *args: seen.append(wh) or load_new_jobs(wh, *args))

    added = {r.change_id: r.job_id for r in successive_job_loads(wh, scratch).where("change_id is not null").collect()}
    assert added == {1: top + 1, 4: top + 2}
    assert len(seen) == 2
    for given in seen:
        assert sorted(r.lead_id for r in given.table("quotes").collect()) == [501, 502]
        assert [r.job_id for r in given.table("work_orders").collect()] == [top]
        assert given.table("quotes").columns == wh.table("quotes").columns


def test_no_staged_rows_leave_the_jobs_unchanged(spark, scratch):
    wh = staged_warehouse(spark).with_table("job_changes", _staged(spark, []))
    assert successive_job_loads(wh, scratch).count() == wh.table("work_orders").count()


def _book(wh):
    """The order book read from whole tables: location -> (jobs, ordered amount, open quotes)."""
    book = {}
    for r in wh.table("work_orders").collect():
        jobs, amount, quotes = book.get(r.location_id, (0, 0, 0))
        book[r.location_id] = (jobs + 1, amount + r.quantity_ordered * r.unit_price, quotes)
    for r in wh.table("quotes").collect():
        jobs, amount, quotes = book.get(r.location_id, (0, 0, 0))
        book[r.location_id] = (jobs, amount, quotes + (r.job_id is None))
    return book


def test_rows_after_their_months_load_are_loaded_and_every_version_stays_readable(spark, scratch):
    january, february = dt.datetime(2021, 1, 5), dt.datetime(2021, 2, 5)
    first, late = [(1, 501, january), (2, 502, february), (3, 501, february)], [(4, 503, january), (5, 502, january)]
    wh = staged_warehouse(spark).with_table("job_changes", _staged(spark, first))
    successive_job_loads(wh, scratch)
    two = _book(current_warehouse(wh, scratch, 2))
    compact_loads(wh, scratch)
    wh = wh.with_table("job_changes", _staged(spark, first + late))
    result = successive_job_loads(wh, scratch)
    added = {r.change_id: (r.job_id, r.load_month.month) for r in result.where("change_id is not null").collect()}
    assert added == {1: (6, 1), 2: (7, 2), 4: (8, 1)}  # lead 502 is taken
    errors = committed_rows(spark, scratch, ERROR_LOG, ERROR_LOG_SCHEMA)
    assert sorted(r.change_id for r in errors.collect()) == [3, 5]

    history = {}
    for r in order_book_history(wh, scratch).collect():
        history.setdefault(r.version, {})[r.location_id] = (r.jobs, r.ordered_amount, r.open_quotes)
    assert history == {n: _book(current_warehouse(wh, scratch, n)) for n in range(4)}
    assert _book(current_warehouse(wh, scratch, 2)) == two and _book(current_warehouse(wh, scratch, 0)) == _book(wh)
    compact_loads(wh, scratch)
    assert {n: _book(current_warehouse(wh, scratch, n)) for n in range(4)} == history


def test_the_latest_change_of_a_row_counts(spark, scratch):
    base = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a")], "id bigint, state string")
    for batch, rows in (("x", [(1, "b"), (4, "b")]), ("y", [(1, "c"), (2, "c")])):
        write_batch_table(spark.createDataFrame(rows, base.schema), scratch, batch, "changed")
        record_commit(spark, scratch, batch, ["changed"])
        compact(base, scratch, "items", "changed", "id")
    read = lambda version: sorted(map(tuple, as_of(base, scratch, "items", "changed", "id", version).collect()))
    assert read(0) == [(1, "a"), (2, "a"), (3, "a")]
    assert read(1) == [(1, "b"), (2, "a"), (3, "a"), (4, "b")]
    assert read(None) == read(2) == [(1, "c"), (2, "c"), (3, "a"), (4, "b")]

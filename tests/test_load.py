"""Validation rules, job numbering, error log, lead conversion and the restartable batch load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from staged_fixture import CASES, staged_warehouse

from jobmart.plans import batch_load, load
from jobmart.sources import tables
from jobmart.sources.commits import batch_table_path, is_committed, write_batch_table


@pytest.fixture(scope="module")
def wh(spark):
    return staged_warehouse(spark)


def test_each_planted_fault_breaks_exactly_its_rules(wh):
    got = {r.change_id: list(r.errors) for r in load.validate_staged_jobs(wh).collect()}
    assert got == {c: sorted(rules) for c, (_, rules) in CASES.items()}


def test_dates_resolve_to_calendar_keys(wh):
    got = {r.change_id: (r.contract_key, r.contract_status) for r in load.stage_resolve_dates(wh).collect()}
    assert got[3] == (20210201, "ok")
    assert got[6] == (None, "bad") and got[8] == (None, "bad")


def test_lead_claims(wh):
    got = {r.change_id: (r.taken, r.winner_change_id) for r in load.stage_lead_claims(wh).collect()}
    assert got[1] == (False, 1) and got[2] == (True, 1)
    assert got[15] == (True, None)
    assert got[18] == (False, 19) and got[19] == (False, 19)
    assert 14 not in got and 20 not in got


def test_new_jobs_numbered_above_existing_in_change_order(wh):
    got = sorted((r.change_id, r.job_id) for r in load.new_job_keys(wh).collect())
    assert got == [(1, 6), (3, 7), (19, 8)]


def test_error_log_and_summary(wh):
    log = load.load_error_log(wh).orderBy("log_id").collect()
    assert [r.log_id for r in log] == list(range(1, len(log) + 1))
    assert all(r.job_id is None for r in log)
    assert [(r.change_id, r.note) for r in log] == sorted((c, n) for c, (_, rules) in CASES.items() for n in rules)
    summary = {r.measure: r.row_count for r in load.load_quality_summary(wh).collect()}
    assert summary["read"] == len(CASES) + 1 and summary["distinct"] == len(CASES)
    assert summary["loaded"] + summary["rejected"] == summary["distinct"] == len(CASES)
    assert summary["rule:bad_contract_date"] == 6


def test_batch_load_publishes_together_and_replay_changes_nothing(spark, wh, scratch):
    loaded = batch_load.load_new_jobs(wh, scratch, "b1")
    assert sorted(r.job_id for r in loaded.collect()) == [6, 7, 8]
    quotes = batch_load.current_warehouse(wh, scratch).table("quotes")
    assert batch_load.batch_table(wh, scratch, "b1", batch_load.CONVERTED_QUOTES).count() == 3  # changed rows only
    converted = {r.lead_id: (r.job_id, r.lead_success) for r in quotes.collect()}
    assert converted[501] == (6, "Y") and converted[516] == (8, "Y")
    assert converted[513] == (4, "Y") and converted[503] == (None, "N")
    assert quotes.count() == wh.table("quotes").count()
    files = sorted(p.name for p in __import__("pathlib").Path(batch_table_path(scratch, "b1", "")).iterdir())
    again = batch_load.load_new_jobs(wh, scratch, "b1")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in loaded.collect())
    assert files == sorted(p.name for p in __import__("pathlib").Path(batch_table_path(scratch, "b1", "")).iterdir())


def test_batch_stopped_midway_restarts_to_the_same_tables(spark, wh, scratch):
    clean = scratch + "/clean"
    batch_load.load_new_jobs(wh, clean, "b")
    broken = scratch + "/broken"
    # A run that wrote one table and stopped before publishing.
    write_batch_table(spark.createDataFrame([(1,)], "x int"), broken, "b", batch_load.ADDED_JOBS)
    assert not is_committed(spark, broken, "b")
    batch_load.load_new_jobs(wh, broken, "b")
    for table in batch_load.BATCH_TABLES:
        a = spark.read.parquet(batch_table_path(clean, "b", table))
        b = spark.read.parquet(batch_table_path(broken, "b", table))
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_jobs_after_load_appends(wh, scratch):
    loaded = batch_load.load_new_jobs(wh, scratch, "b2")
    jobs = batch_load.jobs_after_load(wh, loaded)
    assert jobs.count() == 5 + 3
    assert jobs.agg(F.countDistinct("job_id")).first()[0] == 8


def test_error_log_table_is_created_filled_and_reset(spark, wh, scratch):
    assert set(tables.create_tables(spark, scratch)) >= {"load_error", "financial_summary_sales", "financial_summary_cost"}
    appended = tables.append_batch(load.load_error_log(wh), scratch, "load_error")
    assert appended == tables.table_scan(spark, scratch, "load_error").count() > 0
    tables.reset_tables(spark, scratch, ["load_error"])
    assert tables.table_scan(spark, scratch, "load_error").count() == 0

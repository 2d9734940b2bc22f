"""Data-quality checks find each planted fault and pass clean rows."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from staged_fixture import staged_warehouse
from warehouse_fixture import key

from jobmart.plans import integrity
from jobmart.sources.schema import SPECS


@pytest.fixture(scope="module")
def faulty(spark):
    wh = staged_warehouse(spark)
    # Made-up customers: one clean, one with a malformed address, a too-long state and a null name.
    accounts = [(1, "Acme", "Town", "US", D("1000.00"), "a@b.com", "NY", "10001", "NET30"),
                (2, None, "Town", "US", None, "no-at-sign.com", "NYC", "10001", "NET30"),
                (3, "Beta", "Town", "US", None, "x@Example.COM", "NY", "10001", "NET30"),
                (3, "Beta", "Town", "US", None, "x@Example.COM", "NY", "10001", "NET30")]
    wh = wh.with_table("accounts", spark.createDataFrame(accounts, SPECS["accounts"].schema))
    locations = [(1, "North"), (2, "South"), (3, "North")]
    wh = wh.with_table("plant_locations", spark.createDataFrame(locations, SPECS["plant_locations"].schema))
    bad_run = dict(sub_job_id=99, job_id=77, cost_labor=D("1234567.00"), cost_material=D("1"),
                   cost_overhead=D("1"), machine_hours=D("1"), quantity_produced=1, machine_type_id=5,
                   sub_job_amount=D("0"), sales_class_id=1, date_prod_begin=key("01-04"),
                   date_prod_end=20210109, location_id=1, cust_id_ordered_by=42)
    runs = wh.table("production_runs").unionByName(spark.createDataFrame(
        [tuple(bad_run[c] for c in SPECS["production_runs"].columns)], SPECS["production_runs"].schema))
    return wh.with_table("production_runs", runs)


def keys(df):
    return sorted((r.table_name, r.rule, r.row_key) for r in df.collect())


def test_not_null(faulty):
    got = keys(integrity.check_not_null(faulty))
    assert ("accounts", "not_null:cust_name", 2) in got
    assert not [g for g in got if g[0] == "work_orders"]      # job dates and class may be null


def test_primary_key_counts_copies(faulty):
    got = [(r.table_name, r.row_key, r.copies) for r in integrity.check_primary_key(faulty).collect()]
    assert ("accounts", 3, 2) in got and ("job_changes", 1, 2) in got


def test_unique(faulty):
    assert keys(integrity.check_unique(faulty)) == [
        ("plant_locations", "unique:location_name", 1), ("plant_locations", "unique:location_name", 3)]


def test_foreign_key_checks_dimensions_only(faulty):
    got = keys(integrity.check_foreign_key(faulty))
    assert ("production_runs", "foreign_key:machine_type_id", 99) in got
    assert ("production_runs", "foreign_key:date_prod_end", 99) in got     # a Saturday
    assert ("production_runs", "foreign_key:cust_id_ordered_by", 99) in got
    assert not [g for g in got if g[1] == "foreign_key:job_id"]


def test_email_is_unanchored_and_case_blind(faulty):
    assert keys(integrity.check_email(faulty)) == [("accounts", "email", 2)]


def test_domain(faulty):
    got = keys(integrity.check_domain(faulty))
    assert ("accounts", "too_long:cust_state", 2) in got
    assert ("production_runs", "overflow:cost_labor", 99) in got


def test_report_counts_every_check(faulty, scratch):
    report = {(r.table_name, r.rule): r.violations
              for r in integrity.warehouse_quality_report(faulty, scratch + "/detail").collect()}
    assert report[("plant_locations", "unique:location_name")] == 2
    assert report[("accounts", "email")] == 1


def test_orphans_and_subjob_counts(faulty):
    orphans = {r.link: r.orphans for r in integrity.orphan_fact_links(faulty).collect()}
    assert orphans == {"production_runs.job_id": 1}
    got = sorted((r.job_id, r.runs_found) for r in integrity.subjob_count_mismatch(faulty).collect())
    assert got == [(3, 0), (5, 0)]


def test_cascade_delete_is_all_or_nothing(spark, faulty, scratch):
    ask = spark.createDataFrame([(3,), (1,), (404,)], "cust_key long")
    blocked = {r.cust_key: (r.exists, r.referenced, r.deleted)
               for r in integrity.cascade_delete_customers(faulty, ask, scratch + "/a").collect()}
    assert blocked == {1: (True, True, False), 3: (True, False, False), 404: (False, False, False)}
    ask = spark.createDataFrame([(3,), (404,)], "cust_key long")
    done = {r.cust_key: r.deleted
            for r in integrity.cascade_delete_customers(faulty, ask, scratch + "/b").collect()}
    assert done == {3: True, 404: False}
    remaining = sorted(r.cust_key for r in spark.read.parquet(scratch + "/b").collect())
    assert remaining == [1, 2]


def test_packing_check_finds_boxes_that_do_not_add_up(spark, faulty):
    from warehouse_fixture import key
    ships = faulty.table("shipments")
    # Made-up shipment: 3 boxes of 10 plus a partial box of 4 cannot hold 40 units.
    bad = [(77, 40, 40, 3, 10, 4, D("0"), 11, 1, 1, 1, key("01-14"), key("01-14"), None)]
    wh = faulty.with_table("shipments", ships.unionByName(
        spark.createDataFrame(bad, SPECS["shipments"].schema)))
    assert keys(integrity.shipment_packing_check(wh)) == [("shipments", "packing:actual_quantity", 77)]

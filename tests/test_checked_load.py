"""Loads that refuse rows: worked by hand, and held against the checks themselves.  Hand-made rows are made up."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from warehouse_fixture import hand_worked, key

from jobmart.plans import checked_load, integrity
from jobmart.sources.schema import SPECS
from jobmart.sources.tables import Warehouse


def _frame(spark, name, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in SPECS[name].columns) for r in rows], SPECS[name].schema)


def _warehouse(spark):
    """One customer is refused for its address and one class for its long text; facts refer to both."""
    customer = dict(cust_name="n", city="c", country="x", cust_state="AA", zip="1", terms_code="t")
    accounts = [dict(customer, cust_key=1, e_mail_address="a@b.com"), dict(customer, cust_key=2, e_mail_address="none")]
    quote = dict(quote_qty=1, quote_price=D("1"), lead_success="Y", created_date=key("01-04"), cust_id=1, location_id=1,
                 sales_agent_id=1101, sales_class_id=1)
    quotes = [dict(quote, lead_id=10, job_id=7, cust_id=2), dict(quote, lead_id=11, job_id=7), dict(quote, lead_id=12, job_id=7),
              dict(quote, lead_id=13, job_id=7, created_date=None), dict(quote, lead_id=14), dict(quote, lead_id=14)]
    classes = [dict(sales_class_id=1, sales_class_desc="Basic", base_price=D("1")),
               dict(sales_class_id=2, sales_class_desc="x" * 251, base_price=D("2"))]
    wh = hand_worked(spark)
    for name, rows in (("accounts", accounts), ("quotes", quotes), ("product_classes", classes),
                       ("agents", [dict(sales_agent_id=1101, sales_agent_name="n", sales_agent_state="AA", country="x")])):
        wh = wh.with_table(name, _frame(spark, name, rows))
    return wh


@pytest.mark.parametrize("broadcast_rows", [0, 1000])  # parents looked up by shuffle, and inside the scan
def test_a_refused_parent_refuses_its_children(spark, scratch, broadcast_rows):
    wh = _warehouse(spark)
    wh.broadcast_rows = broadcast_rows
    got = {(r.table_name, r.row_key): r.rules for r in checked_load.load_checked_warehouse(wh, scratch).collect()}
    by_class = ["foreign_key:sales_class_id"]
    assert got == {
        ("accounts", 2): ["email"], ("product_classes", 2): ["too_long:sales_class_desc"],
        ("quotes", 10): ["foreign_key:cust_id"],
        ("quotes", 12): ["unique:job_id"],  # lead 11 keeps the job, as 10 breaks another rule
        ("quotes", 13): ["not_null:created_date", "unique:job_id"],
        ("work_orders", 3): by_class, ("work_orders", 4): by_class, ("invoice_lines", 103): by_class}
    report = {r.table_name: (r.rows_read, r.kept, r.quarantined) for r in checked_load.load_report(wh, scratch).collect()}
    assert report["quotes"] == (6, 2, 3) and report["shipments"] == (5, 5, 0)
    whole = checked_load.quarantined_rows(wh, scratch, "accounts").first()
    assert whole.cust_name == "n" and whole.rules == ["email"]


@pytest.mark.parametrize("share", [1e-4, 1])  # all customers frequent, and none
def test_refused_customers_too_many_to_broadcast(spark, scratch, monkeypatch, share):
    monkeypatch.setattr(checked_load, "HOT_SHARE", share)
    wh = _warehouse(spark)
    quote = wh.table("quotes").where("lead_id = 14").first().asDict()
    wh = wh.with_table("quotes", _frame(spark, "quotes", [quote | dict(lead_id=i, cust_id=[1, 2, None, 3][i % 4]) for i in range(40)]))
    wh.broadcast_rows = 0
    got = {r.row_key: r.rules for r in checked_load.load_checked_warehouse(wh, scratch).where("table_name = 'quotes'").collect()}
    assert got == {i: ["not_null:cust_id" if i % 4 == 2 else "foreign_key:cust_id"] for i in range(40) if i % 4}


def test_no_task_gets_all_leads_without_a_job(spark, scratch, monkeypatch):
    monkeypatch.setattr(checked_load, "ROWS_PER_TASK", 500, raising=False)
    spark.sparkContext.setCheckpointDir(scratch)
    wh = _warehouse(spark)
    quote = tuple(wh.table("quotes").where("lead_id = 14").first())
    leads = spark.createDataFrame([(i, *quote[1:]) for i in range(4000)], SPECS["quotes"].schema)
    parents = {name: wh.table(name) for name in SPECS["quotes"].references.values()}
    checked = checked_load.broken_rules(leads, SPECS["quotes"], parents, 1000)
    sizes = [r["count"] for r in checked.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 2000


def test_the_checks_find_nothing_in_what_was_kept(spark, data_dir, scratch):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    refused = checked_load.load_checked_warehouse(wh, scratch).count()
    kept = checked_load.checked_warehouse(wh, scratch)
    for name in checked_load.LOADED_TABLES:
        whole = wh.table(name).distinct()
        mine = kept.table(name)
        left = checked_load.quarantined_rows(wh, scratch, name)
        assert mine.unionByName(left.drop("rules")).exceptAll(whole).isEmpty() and mine.count() + left.count() == whole.count()
    kept = kept.with_table("job_changes", wh.table("job_changes").limit(0))
    assert refused > 0
    for check in (integrity.check_not_null, integrity.check_unique, integrity.check_foreign_key, integrity.check_email,
                  integrity.check_domain):
        assert check(kept).isEmpty()
    again = checked_load.load_checked_warehouse(wh, scratch)  # published, so not repeated
    assert again.count() == refused
    with pytest.raises(ValueError):
        checked_load.checked_warehouse(wh, f"{scratch}/elsewhere")

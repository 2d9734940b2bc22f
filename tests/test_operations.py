"""Machine utilisation and receivables aging, on hand-worked rows and on the data sets."""

from __future__ import annotations

import math
from decimal import Decimal as D

import duckdb
from warehouse_fixture import calendar_rows

from jobmart.plans import sales
from jobmart.sources.schema import SPECS
from jobmart.sources.tables import Warehouse


def _frame(spark, name, rows):
    cols = SPECS[name].columns
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SPECS[name].schema)


def _run(sub_job_id, machine, hours, begin, end):
    return dict(sub_job_id=sub_job_id, job_id=1, cost_labor=D("0"), cost_material=D("0"),
                cost_overhead=D("0"), machine_hours=D(hours), quantity_produced=1,
                sub_job_amount=D("0"), machine_type_id=machine, sales_class_id=1,
                date_prod_begin=begin, date_prod_end=end, location_id=1, cust_id_ordered_by=1)


def test_machine_utilization_spreads_runs_over_their_business_days(spark):
    # Made-up runs on the weekdays of 2021: January has 21 business days, February 20.
    runs = [
        _run(1, 1, "10", 20210128, 20210202),   # Thu 28 Jan .. Tue 2 Feb: 2 days each month
        _run(2, 1, "3", 20210210, 20210210),
        _run(3, 2, "6", 20210205, 20210203),    # dates given in reverse: 3 Feb .. 5 Feb
        _run(4, 9, "7", 20210210, 20210210),    # unknown machine type
        _run(5, 1, "5", 20210102, 20210104),    # begins on a Saturday, not a calendar row
    ]
    machines = [dict(machine_type_id=1, manufacturer="m", machine_model="a", rate_per_hour=D("1"),
                     number_of_machines=2),
                dict(machine_type_id=2, manufacturer="m", machine_model="b", rate_per_hour=D("1"),
                     number_of_machines=0)]
    calendar = spark.createDataFrame(calendar_rows(), SPECS["calendar_days"].schema)
    wh = Warehouse.from_frames(spark, {"production_runs": _frame(spark, "production_runs", runs),
                                       "machine_types": _frame(spark, "machine_types", machines),
                                       "calendar_days": calendar})
    got = {(r.machine_type_id, r.time_year, r.time_month): r
           for r in sales.machine_utilization(wh).collect()}
    assert set(got) == {(1, 2021, 1), (1, 2021, 2), (2, 2021, 2)}
    jan, feb, other = got[(1, 2021, 1)], got[(1, 2021, 2)], got[(2, 2021, 2)]
    assert (jan.machine_hours, jan.business_days, jan.available_hours) == (5.0, 21, 336.0)
    assert math.isclose(jan.utilization, 5 / 336)
    assert (feb.machine_hours, feb.business_days, feb.available_hours, feb.utilization) == (8.0, 20, 320.0, 0.025)
    assert (other.machine_hours, other.available_hours, other.utilization) == (6.0, 0.0, None)


def test_machine_utilization_keeps_every_hour(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    want = duckdb.sql(f"""
        SELECT SUM(CAST(r.machine_hours AS DOUBLE))
        FROM read_parquet('{root}/production_runs.parquet') r
        JOIN read_parquet('{root}/machine_types.parquet') m USING (machine_type_id)
        WHERE r.date_prod_begin IN (SELECT time_id FROM read_parquet('{root}/calendar_days.parquet'))
          AND r.date_prod_end IN (SELECT time_id FROM read_parquet('{root}/calendar_days.parquet'))
    """).fetchall()[0][0]
    got = sales.machine_utilization(Warehouse(spark, root)).agg({"machine_hours": "sum"}).first()[0]
    assert math.isclose(got, want, rel_tol=1e-9)


def _line(invoice_id, cust, amount, due, sent=20210601):
    return dict(invoice_id=invoice_id, invoice_quantity=1, invoice_amount=D(amount), quantity_shipped=1,
                sales_class_id=1, invoice_sent_date=sent, invoice_due_date=due, cust_key=cust,
                sales_agent_id=1, location_id=1)


def test_invoice_aging_buckets(spark):
    # Made-up invoice lines, aged as of 30 June 2021.
    lines = [
        _line(1, 1, "100", 20210630),   # due today: not due
        _line(2, 1, "10", 20210629),    # 1 day late
        _line(2, 1, "10", 20210629),    # re-sent copy of line 2
        _line(3, 1, "20", 20210531),    # 30 days
        _line(4, 1, "30", 20210530),    # 31 days
        _line(5, 1, "40", 20210401),    # 90 days
        _line(6, 1, "50", 20210331),    # 91 days
        _line(7, 1, "-4", 20210629),    # credit note, 1 day
        _line(8, 1, "999", 20210801, sent=20210701),   # sent after the as-of day
        _line(9, 2, "5", 20210101),     # customer without an account
        _line(10, 3, "7", 20210231),    # due date that is no real date
    ]
    accounts = [dict(cust_key=k, cust_name=n, city="c", country="US", e_mail_address="a@b.com",
                     cust_state="NY", zip="1", terms_code="t") for k, n in [(1, "One"), (3, "Three")]]
    wh = Warehouse.from_frames(spark, {"invoice_lines": _frame(spark, "invoice_lines", lines),
                                       "accounts": _frame(spark, "accounts", accounts)})
    got = sorted(tuple(r) for r in sales.invoice_aging(wh, 20210630).collect())
    z = D("0.00")
    assert got == [(1, "One", D("100.00"), D("26.00"), D("30.00"), D("40.00"), D("50.00"), D("246.00")),
                   (3, "Three", D("7.00"), z, z, z, z, D("7.00"))]


def test_invoice_aging_buckets_add_up(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.01")
    df = sales.invoice_aging(wh, sales.latest_invoice_day(wh))
    for r in df.collect():
        assert r.not_due + r.due_1_30 + r.due_31_60 + r.due_61_90 + r.due_over_90 == r.open_amount


def test_job_cycle_times(spark):
    # Made-up jobs on the weekdays of 2021; business day 1 is Fri 1 Jan, so Mon 4 Jan is day 2.
    jobs = [dict(job_id=j, location_id=1, contract_date=c, unit_price=D("1"), quantity_ordered=1,
                 sales_agent_id=1, cust_id_ordered_by=1, number_of_subjobs=1, quote_qty=1)
            for j, c in [(1, 20210104), (2, None), (3, 20210108), (4, 20210109)]]
    runs = [_run(s, 1, "1", b, b) | {"job_id": j}
            for s, j, b in [(11, 1, 20210106), (12, 1, 20210105), (31, 3, 20210111), (41, 4, 20210111)]]
    ships = [dict(job_shipment_id=i, sub_job_id=s, invoice_id=inv, actual_ship_date=d, actual_quantity=1,
                  requested_quantity=1, requested_ship_date=d, boxes=1, quantity_per_box=1,
                  cust_id_ship_to=1, location_id=1, sales_class_id=1, shipped_amount=D("1"))
             for i, s, inv, d in [(1, 11, 100, 20210111), (2, 12, None, 20210108), (2, 12, None, 20210108),
                                  (3, 31, 999, 20210112)]]
    lines = [_line(100, 1, "5", 20210215, sent=20210115)]
    calendar = spark.createDataFrame(calendar_rows(), SPECS["calendar_days"].schema)
    wh = Warehouse.from_frames(spark, {"work_orders": _frame(spark, "work_orders", jobs),
                                       "production_runs": _frame(spark, "production_runs", runs),
                                       "shipments": _frame(spark, "shipments", ships),
                                       "invoice_lines": _frame(spark, "invoice_lines", lines),
                                       "calendar_days": calendar})
    got = sorted(tuple(r) for r in sales.job_cycle_times(wh).collect())
    assert got == [
        (1, 1, 20210104, 20210105, 20210108, 20210115, 1, 4, 9),
        (2, 1, None, None, None, None, None, None, None),
        (3, 1, 20210108, 20210111, 20210112, None, 1, 2, None),   # its invoice line is missing
        (4, 1, 20210109, 20210111, None, None, None, None, None),  # contract on a Saturday
    ]


def test_row_condition_before_copy_removal_equals_after(spark, data_dir):
    # The odd copy of the tables holds re-sent rows, repeated keys and nulls.
    from pathlib import Path

    from pyspark.sql import functions as F
    root = f"{data_dir}/odd" if Path(f"{data_dir}/odd").exists() else f"{Path(data_dir).parent}/odd"
    wh = Warehouse(spark, root)
    cases = [("shipments", F.col("invoice_id").isNotNull()),
             ("shipments", F.col("actual_ship_date") > F.col("requested_ship_date")),
             ("invoice_lines", (F.col("invoice_sent_date") <= 20180101) & (F.col("invoice_due_date") > 20180101))]
    for name, cond in cases:
        before = sorted(map(tuple, wh.rows(name, where=cond).collect()), key=repr)
        after = sorted(map(tuple, wh.rows(name).where(cond).collect()), key=repr)
        assert before == after and before


def test_order_backlog(spark):
    # Made-up jobs, runs and shipments, as of 10 January 2021.
    jobs = [dict(job_id=j, location_id=loc, sales_class_id=1, contract_date=c, unit_price=D(p),
                 quantity_ordered=q, sales_agent_id=1, cust_id_ordered_by=1, number_of_subjobs=1, quote_qty=q)
            for j, loc, c, p, q in [(1, 1, 20210104, "2.50", 100),   # 60 shipped by the day, 30 after
                                    (2, 1, 20210105, "1.00", 10),    # over-shipped: no backlog
                                    (3, 1, 20210106, "3.00", 7),     # no runs, nothing shipped
                                    (4, 1, 20210111, "9.00", 50),    # contracted after the as-of day
                                    (5, 2, 20210104, "1.00", 5)]]
    runs = [_run(s, 1, "1", 20210104, 20210104) | {"job_id": j}
            for s, j in [(11, 1), (12, 1), (21, 2), (51, 5)]]
    ships = [dict(job_shipment_id=i, sub_job_id=s, actual_ship_date=d, actual_quantity=q, requested_quantity=q,
                  requested_ship_date=d, boxes=1, quantity_per_box=1, cust_id_ship_to=1, location_id=1,
                  sales_class_id=1, shipped_amount=D("1"))
             for i, s, d, q in [(1, 11, 20210108, 40), (2, 12, 20210110, 20), (2, 12, 20210110, 20),
                                (3, 12, 20210112, 30), (4, 21, 20210107, 12), (5, 51, 20210108, 5)]]
    wh = Warehouse.from_frames(spark, {"work_orders": _frame(spark, "work_orders", jobs),
                                       "production_runs": _frame(spark, "production_runs", runs),
                                       "shipments": _frame(spark, "shipments", ships)})
    got = sorted(tuple(r) for r in sales.order_backlog(wh, 20210110).collect())
    assert got == [(1, 1, 3, 2, 47, D("121.00")), (2, 1, 1, 0, 0, D("0.00"))]


def test_customer_on_time_rate(spark):
    # Made-up shipments on the weekdays of 2021.
    ships = [dict(job_shipment_id=i, sub_job_id=1, cust_id_ship_to=c, actual_ship_date=a, requested_ship_date=r,
                  actual_quantity=q, requested_quantity=q, boxes=1, quantity_per_box=1, location_id=1,
                  sales_class_id=1, shipped_amount=D("1"))
             for i, c, a, r, q in [(1, 1, 20210105, 20210105, 10),   # on the requested day
                                   (2, 1, 20210106, 20210105, 5),    # a day late
                                   (2, 1, 20210106, 20210105, 5),    # re-sent copy
                                   (3, 1, 20210104, 20210108, 3),    # early
                                   (4, 2, 20210109, 20210111, 9),    # Saturday, not a calendar row
                                   (5, 2, 20210111, None, 7)]]       # no requested date
    calendar = spark.createDataFrame(calendar_rows(), SPECS["calendar_days"].schema)
    wh = Warehouse.from_frames(spark, {"shipments": _frame(spark, "shipments", ships),
                                       "calendar_days": calendar})
    got = sorted(tuple(r) for r in sales.customer_on_time_rate(wh).collect())
    assert got == [(1, 2021, 3, 2, 18, 13, 2 / 3), (2, 2021, 1, 0, 7, 0, 0.0)]

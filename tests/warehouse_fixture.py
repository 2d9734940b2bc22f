"""A five-job warehouse whose report results were worked out by hand.

All rows are made up for the tests.  The calendar is every weekday of 2021;
dates below are month-day in that year.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from jobmart.sources.schema import SPECS
from jobmart.sources.tables import Warehouse


def key(md: str | None) -> int | None:
    return None if md is None else int("2021" + md.replace("-", ""))


def calendar_rows():
    day, rows = dt.date(2021, 1, 1), []
    while day.year == 2021:
        if day.weekday() < 5:
            rows.append((int(day.strftime("%Y%m%d")), day.year, (day.month - 1) // 3 + 1,
                         day.month, day.day, day.isocalendar()[1]))
        day += dt.timedelta(days=1)
    return rows


def _rows(name, rows):
    cols = SPECS[name].columns
    return [tuple(r.get(c) for c in cols) for r in rows]


def hand_worked(spark, extra_jobs=(), extra_runs=(), extra_ships=(), extra_invoices=()) -> Warehouse:
    jobs = [dict(job_id=j, location_id=loc, sales_class_id=cls, contract_date=key(c),
                 date_ship_by=key(s), date_promised=key(p), unit_price=D(price), quantity_ordered=q,
                 sales_agent_id=1101, cust_id_ordered_by=1, number_of_subjobs=1, quote_qty=q)
            for j, loc, cls, c, s, p, price, q in [
                (1, 1, 1, "01-04", "01-13", "01-15", "2.00", 100),
                (2, 1, 1, "03-01", "03-17", "03-19", "1.00", 100),
                (3, 1, 2, "03-02", "03-17", "03-19", "5.00", 100),
                (4, 2, 2, "01-04", "01-13", "01-15", "4.00", 100),
                (5, 2, 1, None, None, None, "1.00", 10)]] + list(extra_jobs)
    runs = [dict(sub_job_id=s, job_id=j, cost_labor=D(lab), cost_material=D(mat), cost_overhead=D(ov),
                 machine_hours=D(h), quantity_produced=q, machine_type_id=1, sub_job_amount=D("0"),
                 sales_class_id=1, date_prod_begin=key("01-04"), date_prod_end=key("01-04"),
                 location_id=1, cust_id_ordered_by=1)
            for s, j, lab, mat, ov, h, q in [
                (11, 1, "40", "30", "10", "2", 100),
                (21, 2, "20", "10", "10", "1", 100),
                (41, 4, "20", "10", "10", "1", 0)]] + list(extra_runs)
    ships = [dict(job_shipment_id=i, sub_job_id=s, actual_ship_date=key(d), actual_quantity=q,
                  invoice_id=inv, requested_quantity=q, boxes=1, quantity_per_box=q,
                  shipped_amount=D("0"), sales_class_id=1, location_id=1, cust_id_ship_to=1,
                  requested_ship_date=key(d))
             for i, s, d, q, inv in [
                 (1, 11, "01-14", 60, 101), (2, 11, "01-18", 40, 101), (3, 21, "03-17", 100, 102),
                 (4, 41, "01-19", 100, 103), (5, 41, "01-20", 10, None)]] + list(extra_ships)
    invoices = [dict(invoice_id=i, location_id=loc, sales_class_id=cls, invoice_sent_date=key(d),
                     quantity_shipped=shipped, invoice_quantity=inv_q, invoice_amount=D(amount),
                     invoice_due_date=key("12-31"), cust_key=1, sales_agent_id=1101)
                for i, loc, cls, d, shipped, inv_q, amount in [
                    (101, 1, 1, "01-19", 100, 90, "180.00"),
                    (102, 1, 1, "03-18", 100, 100, "100.00"),
                    (103, 2, 2, "01-20", 120, 90, "360.00")]] + list(extra_invoices)
    frames = {
        "calendar_days": spark.createDataFrame(calendar_rows(), SPECS["calendar_days"].schema),
        "plant_locations": spark.createDataFrame([(1, "North"), (2, "South")], SPECS["plant_locations"].schema),
        "product_classes": spark.createDataFrame([(1, "Basic", D("1.0000")), (2, "Premium", D("2.0000"))],
                                                 SPECS["product_classes"].schema),
        "machine_types": spark.createDataFrame([(1, "Maker", "M1", D("10.00"), 2)], SPECS["machine_types"].schema),
        "work_orders": spark.createDataFrame(_rows("work_orders", jobs), SPECS["work_orders"].schema),
        "production_runs": spark.createDataFrame(_rows("production_runs", runs), SPECS["production_runs"].schema),
        "shipments": spark.createDataFrame(_rows("shipments", ships), SPECS["shipments"].schema),
        "invoice_lines": spark.createDataFrame(_rows("invoice_lines", invoices), SPECS["invoice_lines"].schema),
    }
    return Warehouse.from_frames(spark, frames)

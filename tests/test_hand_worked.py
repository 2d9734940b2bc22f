"""The reports on a five-job warehouse, against results worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from warehouse_fixture import hand_worked

from jobmart.plans import delays, profit, returns, revenue


@pytest.fixture(scope="module")
def wh(spark):
    return hand_worked(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_job_revenue_summary(wh):
    got = revenue.job_revenue_summary(wh).collect()
    assert [(r.location_name, r.sales_class_desc, r.time_month, r.ordered_qty, r.job_amount) for r in got] == [
        ("North", "Basic", 1, 100, D("200.00")), ("North", "Basic", 3, 100, D("100.00")),
        ("North", "Premium", 3, 100, D("500.00")), ("South", "Premium", 1, 100, D("400.00"))]


def test_invoice_revenue_counts_shared_invoice_per_shipment(wh):
    assert rows(revenue.invoice_revenue_summary(wh), "job_id", "invoiced_amount", "invoiced_qty") == [
        (1, D("360.00"), 180), (2, D("100.00"), 100), (4, D("360.00"), 90)]


def test_subjob_cost_summary(wh):
    assert rows(profit.subjob_cost_summary(wh), "job_id", "total_cost", "unit_cost") == [
        (1, D("100.0000"), 1.0), (2, D("50.0000"), 0.5), (4, D("50.0000"), None)]


def test_returns_summary(wh):
    assert rows(returns.returns_summary(wh), "location_name", "sales_class_desc", "time_month",
                "returned_qty", "returned_amount") == [
        ("North", "Basic", 1, 10, D("20.000000")), ("South", "Premium", 1, 30, D("120.000000"))]


def test_last_shipment_delays(wh):
    assert rows(delays.last_shipment_delays(wh), "job_id", "last_ship_date", "late_qty", "days_late") == [
        (1, 20210118, 40, 1), (4, 20210120, 110, 3)]


def test_first_shipment_delays_friday_to_monday_is_one_day(wh):
    assert rows(delays.first_shipment_delays(wh), "job_id", "first_ship_date", "days_late") == [
        (1, 20210114, 1), (4, 20210119, 4)]


def test_cumulative_job_amount(wh):
    assert rows(revenue.cumulative_job_amount(wh), "location_name", "time_month", "job_amount",
                "ytd_amount") == [
        ("North", 1, D("200.00"), D("200.00")), ("North", 3, D("600.00"), D("800.00")),
        ("South", 1, D("400.00"), D("400.00"))]


def test_moving_avg_job_amount(wh):
    assert rows(revenue.moving_avg_job_amount(wh), "location_name", "time_month", "avg_job_amount",
                "moving_avg_amount") == [
        ("North", 1, D("200.000000"), 200.0), ("North", 3, D("300.000000"), 250.0),
        ("South", 1, D("400.000000"), 400.0)]


def test_location_profit_rank_ties_share_rank(wh):
    assert rows(profit.location_profit_rank(wh), "location_name", "profit", "profit_rank") == [
        ("North", D("310.0000"), 1), ("South", D("310.0000"), 1)]


def test_location_margin_rank(wh):
    assert rows(profit.location_margin_rank(wh), "location_name", "margin", "margin_rank") == [
        ("North", 310 / 460, 2), ("South", 310 / 360, 1)]


def test_job_margin_percent_rank_and_top_jobs(wh):
    assert rows(profit.job_margin_percent_rank(wh), "job_id", "margin", "margin_percent_rank") == [
        (1, 260 / 360, 0.5), (2, 0.5, 1.0), (4, 310 / 360, 0.0)]
    assert rows(profit.top_margin_jobs(wh), "job_id") == [(4,)]


def test_return_quantity_rank_and_share(wh):
    assert rows(returns.return_quantity_rank(wh), "sales_class_desc", "returned_qty", "return_rank") == [
        ("Basic", 10, 2), ("Premium", 30, 1)]
    got = returns.return_quantity_share(wh).collect()
    assert [(r.sales_class_desc, r.return_share) for r in got] == [("Basic", 0.25), ("Premium", 0.75)]


def test_first_shipment_delay_rank(wh):
    assert rows(delays.first_shipment_delay_rank(wh), "location_name", "days_late", "delay_rank",
                "delay_dense_rank") == [("North", 1, 2, 2), ("South", 4, 1, 1)]


def test_on_time_rate_rank_goes_negative(wh):
    got = rows(delays.on_time_rate_rank(wh), "location_name", "late_jobs", "days_late", "on_time_rate",
               "on_time_rank")
    assert got[0][:3] == ("North", 1, 1) and got[0][3] == pytest.approx(0.6) and got[0][4] == 1
    assert got[1][:3] == ("South", 1, 3) and got[1][3] == pytest.approx(-0.1) and got[1][4] == 2


def test_repeated_rows_count_once(spark):
    # A re-sent copy of shipment 2 and of invoice 103 must not change any total.
    from decimal import Decimal
    from warehouse_fixture import key
    wh = hand_worked(
        spark,
        extra_ships=[dict(job_shipment_id=2, sub_job_id=11, actual_ship_date=key("01-18"), actual_quantity=40,
                          invoice_id=101, requested_quantity=40, boxes=1, quantity_per_box=40,
                          shipped_amount=Decimal("0"), sales_class_id=1, location_id=1, cust_id_ship_to=1,
                          requested_ship_date=key("01-18"))],
        extra_invoices=[dict(invoice_id=103, location_id=2, sales_class_id=2, invoice_sent_date=key("01-20"),
                             quantity_shipped=120, invoice_quantity=90, invoice_amount=Decimal("360.00"),
                             invoice_due_date=key("12-31"), cust_key=1, sales_agent_id=1101)])
    assert rows(revenue.invoice_revenue_summary(wh), "job_id", "invoiced_amount") == [
        (1, D("360.00")), (2, D("100.00")), (4, D("360.00"))]
    assert rows(delays.last_shipment_delays(wh), "job_id", "late_qty") == [(1, 40), (4, 110)]

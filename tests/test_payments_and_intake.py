"""Payments applied, payers found and order intake forecast, each held against a plain row-by-row version."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest

from jobmart.plans import order_intake, payers, receivables
from jobmart.plans.sales import name_form
from jobmart.sources.tables import Warehouse


def _rows(source, table, key):
    return list({r[key]: r for r in pq.read_table(f"{source}/{table}.parquet").to_pylist()}.values())


def _settle(invoices, payments):
    """Invoices settled one payment at a time, then one account at a time."""
    lines = sorted((r for r in invoices if r["invoice_amount"] > 0), key=lambda r: (r["invoice_due_date"], r["invoice_id"]))
    owed, account, unassigned = {r["invoice_id"]: r["invoice_amount"] for r in lines}, defaultdict(int), 0
    for r in invoices:
        if r["invoice_amount"] <= 0:
            account[r["cust_key"]] -= r["invoice_amount"]
    for p in sorted(payments, key=lambda p: (p["paid_date"], p["payment_id"])):
        if p["returned_date"] is None and p["paid_amount"] > 0:
            used = min(p["paid_amount"], owed.get(p["invoice_id"], 0))
            if used:
                owed[p["invoice_id"]] -= used
            if p["cust_key"] is None:
                unassigned += p["paid_amount"] - used
            else:
                account[p["cust_key"]] += p["paid_amount"] - used
    out = []
    for r in lines:
        still = owed[r["invoice_id"]]
        from_account = min(still, account[r["cust_key"]])
        account[r["cust_key"]] -= from_account
        out.append((r["invoice_id"], r["cust_key"], r["invoice_amount"], r["invoice_amount"] - still, from_account, still - from_account))
    return sorted(out), {k: v for k, v in account.items() if v > 0}, unassigned


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_invoices_settled_as_one_by_one(spark, data_dir, scratch, size):
    source = f"{data_dir}/{size}"
    want, credit, unassigned = _settle(_rows(source, "invoice_lines", "invoice_id"), _rows(source, "payments", "payment_id"))
    got = receivables.apply_payments(Warehouse(spark, source), scratch)
    assert sorted(map(tuple, got.collect())) == want
    assert {r.cust_key: r.credit for r in spark.read.parquet(f"{scratch}/customer_credit").collect()} == credit
    assert sum(r.unassigned for r in spark.read.parquet(f"{scratch}/unassigned").collect()) == unassigned


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_texts_within_two_changes_share_a_key():
    letters, text = "ab", "abbab"
    for size in range(3, 8):
        for other in map("".join, product(letters, repeat=size)):
            if _distance(text, other) <= 2:
                assert set(payers.own_keys(other)) & payers.near_keys(text)


def test_payers_equal_a_comparison_with_every_account(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    accounts = [(r["cust_key"], name_form(f"{r['cust_name']} {r['city']}")) for r in _rows(source, "accounts", "cust_key")]
    want = {}
    for p in _rows(source, "payments", "payment_id"):
        if p["cust_key"] is None:
            text = name_form(f"{p['payer_name']} {p['payer_city']}")
            best = min((_distance(text, a), key) for key, a in accounts if abs(len(a) - len(text)) <= 50)
            if best[0] <= 2:
                want[p["payment_id"]] = best
    got = {r.payment_id: (r.distance, r.cust_key) for r in payers.identify_payers(Warehouse(spark, source)).collect()}
    assert got == want and {d for d, _ in got.values()} == {0, 1, 2}


def test_order_intake_is_near_what_was_won_and_does_not_look_ahead(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    wh = Warehouse(spark, source)
    day = order_intake.default_day(wh)
    got = {r.location_id: r for r in order_intake.order_intake_forecast(wh).collect()}
    days = sorted(r["time_id"] for r in _rows(source, "calendar_days", "time_id"))
    until = days[days.index(day) + order_intake.AHEAD]
    ended, won = set(), set()
    for e in _rows(source, "quote_history", "entry_id"):
        status = e["status"].strip().lower()
        if status in ("contracted", "lost") and e["entry_date"] <= day:
            ended.add(e["lead_id"])
        elif status == "contracted" and e["entry_date"] <= until:
            won.add(e["lead_id"])
    opened, amount = defaultdict(int), defaultdict(float)
    for q in _rows(source, "quotes", "lead_id"):
        if q["created_date"] <= day and q["lead_id"] not in ended:
            opened[q["location_id"]] += 1
            amount[q["location_id"]] += float(q["quote_price"]) * (q["lead_id"] in won)
    assert {k: r.open_quotes for k, r in got.items()} == opened
    assert sum(abs(got[k].expected_amount - amount[k]) for k in got) <= 0.12 * sum(amount.values())
    known = wh.with_table("quote_history", wh.table("quote_history").where(f"entry_date <= {day}"))
    again = order_intake.order_intake_forecast(known, day).collect()
    assert {r.location_id: round(r.expected_amount, 4) for r in again} == {k: round(r.expected_amount, 4) for k, r in got.items()}

"""Monthly statements worked out by hand; budget lines are made up for the test."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from warehouse_fixture import hand_worked, key

from jobmart.plans import statements, summaries
from jobmart.sources.schema import SPECS


@pytest.fixture(scope="module")
def wh(spark):
    return hand_worked(spark)


def test_financial_statement_with_totals(wh):
    got = {(r.location_id, r.time_month): (int(r.ordered_amount), int(r.invoiced_amount), int(r.production_cost),
                                           int(r.gross_profit), r.margin and round(r.margin, 4))
           for r in statements.financial_statement(wh).collect()}
    assert got == {
        (1, 1): (200, 180, 200, -20, -0.1111), (1, 3): (600, 100, 0, 100, 1.0), (2, 1): (400, 360, 0, 360, 1.0),
        (1, None): (800, 280, 200, 80, 0.2857), (2, None): (400, 360, 0, 360, 1.0),
        (None, 1): (600, 540, 200, 340, 0.6296), (None, 3): (600, 100, 0, 100, 1.0), (None, None): (1200, 640, 200, 440, 0.6875)}


def test_stock_ledger_keeps_empty_months_and_negative_stock(wh):
    rows = sorted(tuple(r) for r in statements.finished_stock_ledger(wh).collect())
    assert rows == [(1, 2021, 1, 0, 200, 210, -10), (1, 2021, 2, -10, 0, 0, -10), (1, 2021, 3, -10, 0, 100, -110)]


def test_actual_and_budgeted_cost_with_either_side_missing(spark, wh, scratch):
    line = dict(machine_type_id=1, sales_class_id=1, location_id=1, report_begin_date_id=key("01-01"), budget_units=0,
                budget_labor_cost=D(0), budget_material_cost=D(0), budget_machine_cost=D(0), budget_overhead_cost=D(0))
    lines = [dict(line, budget_id=1, budget_units=150, budget_labor_cost=D(60), budget_material_cost=D("40"),
                  budget_machine_cost=D(30), budget_overhead_cost=D("25")),
             dict(line, budget_id=2, budget_labor_cost=D(-10)),  # a later cut
             dict(line, budget_id=3, location_id=2, report_begin_date_id=key("03-01"), budget_material_cost=D("100")),
             dict(line, budget_id=4, machine_type_id=9, budget_material_cost=D("7"))]  # unknown machine type
    lines.append(lines[0])  # sent again
    columns = SPECS["cost_budgets"].columns
    budgets = spark.createDataFrame([tuple(r[c] for c in columns) for r in lines], SPECS["cost_budgets"].schema)
    got = {(r.location_id, r.report_begin_date_id): (r.actual_units, r.budget_units, r.cost_variance, round(r.variance_rate, 4))
           for r in summaries.budget_vs_actual_cost(wh.with_table("cost_budgets", budgets), scratch).collect()}
    assert got == {(1, key("01-01")): (200, 150, D("55.00"), 0.3793), (2, key("03-01")): (0, 0, D("-100.00"), -1.0)}

"""Physical plans: no Cartesian products, no Python in the reports, pruned scans."""

from __future__ import annotations

import pytest

from jobmart import entrypoints

REPORTS = [
    "job_revenue_summary", "invoice_revenue_summary", "subjob_cost_summary", "returns_summary",
    "last_shipment_delays", "first_shipment_delays", "cumulative_job_amount", "moving_avg_job_amount",
    "job_profit", "location_profit_rank", "location_margin_rank", "job_margin_percent_rank",
    "top_margin_jobs", "return_quantity_rank", "return_quantity_share", "first_shipment_delay_rank",
    "on_time_rate_rank", "check_foreign_key", "validate_staged_jobs", "top_customers_by_invoice",
    "job_fulfilment_status", "machine_utilization", "invoice_aging", "job_cycle_times",
    "top_customers_by_profit", "order_backlog",
    "customer_on_time_rate", "class_profit_rank",
]


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_product_or_python(spark, data_dir, name, capsys):
    text = plan_text(getattr(entrypoints, name)(spark, f"{data_dir}/sf0.001"), capsys)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name} plans {bad}"


def test_scan_reads_only_needed_columns(spark, data_dir, capsys):
    text = plan_text(entrypoints.job_revenue_summary(spark, f"{data_dir}/sf0.001"), capsys)
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "quantity_ordered" in line]
    assert scan and "date_promised" not in scan[0] and "quote_qty" not in scan[0]


def test_percent_rank_avoids_the_one_task_window(spark, data_dir, capsys):
    text = plan_text(entrypoints.job_margin_percent_rank(spark, f"{data_dir}/sf0.001"), capsys)
    assert "percent_rank(" not in text


def test_fixed_dimensions_are_broadcast(spark, data_dir, capsys):
    text = plan_text(entrypoints.job_revenue_summary(spark, f"{data_dir}/sf0.001"), capsys)
    assert text.count("BroadcastHashJoin") >= 3


def test_row_filters_reach_the_scan_before_copy_removal(spark, data_dir, capsys):
    text = plan_text(entrypoints.customer_credit_exposure(spark, f"{data_dir}/sf0.001"), capsys)
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("LessThanOrEqual(invoice_sent_date" in p and "GreaterThan(invoice_due_date" in p
               for p in pushed)


def test_month_lookup_of_utilization_is_broadcast(spark, data_dir, capsys):
    text = plan_text(entrypoints.machine_utilization(spark, f"{data_dir}/sf0.001"), capsys)
    assert "SortMergeJoin" not in text


def test_top_customers_by_profit_keeps_a_partial_top_k(spark, data_dir, capsys):
    text = plan_text(entrypoints.top_customers_by_profit(spark, f"{data_dir}/sf0.001"), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text

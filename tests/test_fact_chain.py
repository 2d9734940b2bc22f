"""Bucketed facts give the same joins as the plain tables, without a shuffle."""

from __future__ import annotations

from jobmart.plans import revenue
from jobmart.sources.fact_chain import FactChain
from jobmart.sources.tables import Warehouse


def test_the_chain_joins_and_sums_without_an_exchange(spark, data_dir, scratch):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    chain = FactChain(wh, scratch, buckets=4)
    plan = chain.invoiced_totals()._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    lines = revenue.invoiced_shipment_lines(wh)
    columns = ["job_shipment_id", "sub_job_id", "job_id", "invoice_id", "actual_quantity", "invoice_amount", "contract_date"]
    assert sorted(map(str, chain.invoiced_shipments().select(*columns).collect())) == sorted(map(str, lines.select(*columns).collect()))
    want = {r.job_id: (r.invoiced_amount, r.invoiced_qty) for r in revenue.job_invoiced_totals(wh).collect()}
    got = {r.job_id: (r.invoiced_amount, r.invoiced_qty) for r in chain.invoiced_totals().collect()}
    assert got == {job: total for job, total in want.items() if job in got} and len(got) > 0
    jobs = {r.job_id for r in wh.table("work_orders").select("job_id").collect()}
    assert set(got) == set(want) & jobs
    chain.close()

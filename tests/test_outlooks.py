"""Late-delivery scores and the published sales forecast: quality on data they did not see, and no look ahead."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from warehouse_fixture import hand_worked, key

from jobmart.plans import forecast, late_risk
from jobmart.plans.delays import last_shipment_delays
from jobmart.sources.tables import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse(spark, f"{data_dir}/sf0.01")


def _ranked_right(rows):
    """Share of pairs of a late and a punctual job in which the late one scores higher, ties half."""
    late = [r.late_probability for r in rows if r.late]
    other = [r.late_probability for r in rows if not r.late]
    return sum((a > b) + (a == b) / 2 for a in late for b in other) / (len(late) * len(other))


def test_late_jobs_score_higher_and_probabilities_fit(wh, scratch):
    scored = late_risk.late_delivery_risk(wh, scratch)
    jobs = wh.table("work_orders").where(F.col("contract_date") >= late_risk.default_day(wh))
    assert scored.count() == jobs.count()
    late = last_shipment_delays(wh).select("job_id", F.lit(True).alias("late"))
    rows = scored.join(late, "job_id", "left").collect()
    assert _ranked_right(rows) >= 0.75
    share = sum(bool(r.late) for r in rows) / len(rows)
    assert abs(sum(r.late_probability for r in rows) / len(rows) - share) < 0.05
    quality = wh.spark.read.parquet(f"{scratch}/quality").first()
    assert quality.jobs > 100 and quality.ranked_right >= 0.7


def test_later_shipments_do_not_change_late_scores(wh, scratch):
    day = late_risk.default_day(wh)
    known = wh.with_table("shipments", wh.table("shipments").where(F.col("actual_ship_date") < day))
    first, second = (dict(late_risk.late_delivery_risk(w, f"{scratch}/{n}").collect()) for n, w in enumerate((wh, known)))
    assert first.keys() == second.keys() and all(abs(first[j] - second[j]) < 1e-9 for j in first)


def test_late_scores_without_any_earlier_job(spark, scratch):
    scored = late_risk.late_delivery_risk(hand_worked(spark), scratch)
    assert sorted(r.job_id for r in scored.collect()) == [1, 2, 3, 4]
    assert all(0 <= r.late_probability <= 1 for r in scored.collect())


def test_sales_forecast_by_hand(spark, scratch):
    got = forecast.publish_sales_forecast(hand_worked(spark), scratch)
    north = {r.report_begin_date_id: r for r in got.where("location_id = 1").collect()}
    assert len(north) == 12 and got.count() == 24  # January to December for both pairs
    january, march, april = (north[key(d)] for d in ("01-01", "03-01", "04-01"))
    assert (january.actual_units, january.forcast_unit) == (90, 0)
    assert (march.actual_units, march.forcast_unit) == (100, 90)  # nobody sold in February, so it tells nothing
    assert (april.actual_units, april.forcast_unit, str(april.forcast_amount)) == (0, 95, "140.00")
    assert north[key("12-01")].forcast_unit == 95


def test_sales_forecast_beats_the_month_before_and_does_not_look_ahead(wh, scratch):
    got = forecast.publish_sales_forecast(wh, scratch)
    errors = wh.spark.read.parquet(f"{scratch}/errors").orderBy("report_begin_date_id").collect()[1:]
    assert sum(r.forecast_error for r in errors) < 0.8 * sum(r.repeat_error for r in errors)
    cut = 20170101
    earlier = wh.with_table("invoice_lines", wh.table("invoice_lines").where(F.col("invoice_sent_date") < cut))
    keys = ["location_id", "sales_class_id", "report_begin_date_id", "forcast_unit", "forcast_amount"]
    same = forecast.publish_sales_forecast(earlier, f"{scratch}/earlier").where(F.col("report_begin_date_id") <= cut + 5).select(*keys)
    assert same.exceptAll(got.select(*keys)).isEmpty() and same.count() > 1000

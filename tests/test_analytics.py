"""Analyses without reference SQL: checked against brute force, tolerances or held-out data."""

from __future__ import annotations

import unicodedata
from decimal import Decimal as D

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobmart.plans import forecast, profit, sales
from jobmart.sources.schema import SPECS
from jobmart.sources.tables import Warehouse


def test_name_form_rules():
    assert sales.name_form("  ÉCOLE   du\tMonde ") == "ecole du monde"
    assert sales.name_form("Straße") == "strasse"
    assert sales.name_form("ﬁne Ｃo") == "fine co"
    assert sales.name_form(None) is None


def test_customer_name_duplicates_equals_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = duckdb.sql(f"SELECT cust_key, cust_name FROM read_parquet('{root}/accounts.parquet')").fetchall()
    forms = {}
    for key, name in rows:
        if name is not None:
            form = " ".join("".join(c for c in unicodedata.normalize("NFKD", name)
                                    if not unicodedata.combining(c)).casefold().split())
            forms.setdefault(form, []).append(key)
    want = sorted((k, min(ks), f) for f, ks in forms.items() if len(ks) > 1 for k in ks)
    got = sorted(tuple(r) for r in sales.customer_name_duplicates(Warehouse(spark, root)).collect())
    assert got == want


def test_customer_name_duplicates_on_made_up_names(spark):
    # Made-up customer names that differ only by case, accents and spacing.
    rows = [(1, "Café  Noir"), (2, "cafe noir"), (3, "CAFÉ NOIR "), (4, "Other"), (5, None)]
    accounts = spark.createDataFrame(
        [(k, n, "c", "US", None, "a@b.com", "NY", "1", "t") for k, n in rows], SPECS["accounts"].schema)
    wh = Warehouse.from_frames(spark, {"accounts": accounts})
    got = sorted(tuple(r) for r in sales.customer_name_duplicates(wh).collect())
    assert got == [(1, 1, "cafe noir"), (2, 1, "cafe noir"), (3, 1, "cafe noir")]


def test_approx_distinct_customers_within_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    exact = {(r[0], r[1]): r[2] for r in duckdb.sql(f"""
        SELECT l.location_name, t.time_year, COUNT(DISTINCT i.cust_key)
        FROM read_parquet('{root}/invoice_lines.parquet') i
        JOIN read_parquet('{root}/plant_locations.parquet') l USING (location_id)
        JOIN read_parquet('{root}/calendar_days.parquet') t ON t.time_id = i.invoice_sent_date
        GROUP BY 1, 2""").fetchall()}
    got = {(r.location_name, r.time_year): r.customers
           for r in sales.approx_distinct_customers(Warehouse(spark, root)).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_margin_quantiles_ranks_within_tolerance(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.01")
    margins = sorted(r.margin for r in profit.job_profit(wh).collect() if r.margin is not None)
    n = len(margins)
    got = profit.margin_quantiles(wh).orderBy("q").collect()
    assert [r.q for r in got] == profit.QUANTILES
    assert [r.margin for r in got] == sorted(r.margin for r in got)
    for r in got:
        lo = margins.index(r.margin) + 1
        hi = n - margins[::-1].index(r.margin)
        assert lo - 0.001 * n - 1 <= r.q * n <= hi + 0.001 * n + 1


def test_sales_forecast_beats_naive_mean_on_held_out_months(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.1")
    f = forecast.sales_forecast(wh).persist()
    err = forecast.forecast_error(f).first()
    assert err.months > 1000 and err.wape < 1.0
    horizon = f.where(F.col("actual_units").isNull())
    assert horizon.where(F.col("forcast_unit").isNull()).count() == 0
    last = f.where(F.col("actual_units").isNotNull()).agg(F.max("report_begin_date_id")).first()[0]
    assert horizon.where(F.col("report_begin_date_id") <= last).count() == 0
    # The naive forecast repeats the month before.
    before = F.lag("actual_units").over(Window.partitionBy("location_id", "sales_class_id").orderBy("report_begin_date_id"))
    known = (f.withColumn("naive", before)
             .where(F.col("actual_units").isNotNull() & F.col("naive").isNotNull() & F.col("forcast_unit").isNotNull()))
    miss = known.agg(F.sum(F.abs(F.col("forcast_unit") - F.col("actual_units"))).alias("ours"),
                     F.sum(F.abs(F.col("naive") - F.col("actual_units"))).alias("naive")).first()
    assert miss.ours < miss.naive


def test_lead_model_scores_open_quotes(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.01")
    scores = forecast.lead_success_model(wh)
    open_quotes = wh.table("quotes").where(F.col("job_id").isNull()).count()
    assert scores.count() == open_quotes
    assert scores.where((F.col("conversion_score") < 0) | (F.col("conversion_score") > 1)).count() == 0
    assert 0.4 <= forecast.lead_model_auc(wh) <= 1.0


def test_lead_model_learns_from_decided_quotes(spark):
    # Made-up quotes: those of the agent in NY mostly convert, those of the agent in CA mostly do not.
    quotes = []
    for i in range(600):
        agent = 1 + i % 2
        job = 1000 + i if (i // 2 % 10 < 9) == (agent == 1) else None
        quotes.append((i, 100, D("50.00"), "Y" if job else "N", job, 20210101 + i % 12 * 100 + i % 28, 1, 1, agent, 1))
    wh = Warehouse.from_frames(spark, {
        "quotes": spark.createDataFrame(quotes, SPECS["quotes"].schema),
        "agents": spark.createDataFrame([(1, "a", "NY", "US"), (2, "b", "CA", "US")], SPECS["agents"].schema),
        "product_classes": spark.createDataFrame([(1, "Basic", D("1.0000"))], SPECS["product_classes"].schema),
        "accounts": spark.createDataFrame([(1, "n", "c", "US", None, "a@b.com", "NY", "1", "t")], SPECS["accounts"].schema)})
    known = forecast.decided(forecast.lead_features(wh))
    assert known.agg(F.max("created_date")).first()[0] < 20211001
    assert forecast.lead_model_auc(wh) > 0.8
    means = {r[0]: r[1] for r in forecast.lead_success_model(wh).groupBy("sales_agent_id")
             .agg(F.avg("conversion_score")).collect()}
    assert means[1] > 0.6 > 0.4 > means[2]


def test_stored_sales_forecast_fills_the_summary(spark, data_dir, scratch):
    wh = Warehouse(spark, f"{data_dir}/sf0.001")
    stored = forecast.store_sales_forecast(wh, scratch + "/sales")
    assert stored.columns == SPECS["financial_summary_sales"].columns
    rows = stored.collect()
    assert sorted(r.financial_summary_sales_id for r in rows) == list(range(1, len(rows) + 1))
    ahead = [r for r in rows if r.actual_units is None]
    assert ahead and all(r.forcast_unit is not None for r in ahead)
    assert all(r.report_begin_date_id < r.report_end_date_id for r in rows)

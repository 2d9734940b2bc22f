"""Forecasts: monthly sales per location and class, and the chance that an open quote converts.

Both run entirely on Spark.  The sales forecast is a pair of range windows
over a month index per (location, class) series; the lead model is an MLlib
pipeline whose training aggregates run distributed over the quotes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.workdays import calendar_period, date_key_to_date, month_bounds
from jobmart.plans.summaries import number_groups
from jobmart.session import checkpoint_root, work_dir
from jobmart.sources.schema import ACCOUNTS, AGENTS, CALENDAR, CLASSES, INVOICES, QUOTES, SALES_SUMMARY_SCHEMA
from jobmart.sources.tables import Warehouse

SERIES = ["location_id", "sales_class_id"]


def monthly_sales(wh: Warehouse) -> DataFrame:
    """Actual invoiced units and amount per location, class and month (re-sent lines once)."""
    lines = wh.rows(INVOICES).select("location_id", "sales_class_id", "invoice_sent_date",
                                     "invoice_quantity", "invoice_amount")
    lines = calendar_period(lines, wh.dim(CALENDAR), "invoice_sent_date")
    return (lines.groupBy(*SERIES, "time_year", "time_month")
            .agg(F.sum("invoice_quantity").cast("bigint").alias("actual_units"),
                 F.sum("invoice_amount").cast("decimal(18,2)").alias("actual_amount")))


def sales_forecast(wh: Warehouse, horizon: int = 3) -> DataFrame:
    """Forecast units and amount per location, class and month, from earlier months only.

    For month m the forecast blends the mean of the actuals in the up to
    twelve months of history before m with the actual of m twelve months
    earlier (seasonality): half each when the series is that old, else the mean
    alone.  A series has a row for every month from its first sale to
    ``horizon`` months past the last month of the whole data; months without
    sales count as zero.  Windows are partitioned by series, so series are
    forecast in parallel.
    """
    actual = monthly_sales(wh).withColumn("_m", F.col("time_year") * 12 + F.col("time_month") - 1)
    end = actual.agg(F.max("_m")).first()[0] or 0
    first = actual.groupBy(*SERIES).agg(F.min("_m").alias("_first"))
    grid = first.select(*SERIES, F.explode(F.sequence(F.col("_first"), F.lit(end + horizon).cast("bigint"))).alias("_m"))
    past = F.col("_m") <= end
    series = (grid.join(actual.select(*SERIES, "_m", "actual_units", "actual_amount"), [*SERIES, "_m"], "left")
              .withColumn("actual_units", F.when(past, F.coalesce("actual_units", F.lit(0))))
              .withColumn("actual_amount", F.when(past, F.coalesce("actual_amount", F.lit(0).cast("decimal(18,2)")))))
    by_month = Window.partitionBy(*SERIES).orderBy("_m")
    trailing = by_month.rangeBetween(-12, -1)
    year_ago = by_month.rangeBetween(-12, -12)
    out = series
    for col, out_col in (("actual_units", "forcast_unit"), ("actual_amount", "forcast_amount")):
        value = F.col(col).cast("double")
        mean = F.sum(value).over(trailing) / F.count(value).over(trailing)
        seasonal = F.sum(value).over(year_ago)
        blended = F.when(seasonal.isNotNull(), (mean + seasonal) / 2).otherwise(mean)
        out = out.withColumn(out_col, blended)
    months = month_bounds(wh.dim(CALENDAR)).withColumn("_m", F.col("time_year") * 12 + F.col("time_month") - 1)
    month = F.make_date(F.floor(F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"), F.lit(1))
    day_key = lambda day: F.date_format(day, "yyyyMMdd").cast("bigint")
    return (out.join(F.broadcast(months), "_m", "left")
            .select(*SERIES,
                    F.coalesce("report_begin_date_id", day_key(month)).alias("report_begin_date_id"),
                    F.coalesce("report_end_date_id", day_key(F.last_day(month))).alias("report_end_date_id"),
                    "actual_units", "actual_amount",
                    F.round("forcast_unit").cast("bigint").alias("forcast_unit"),
                    F.round("forcast_amount", 2).cast("decimal(18,2)").alias("forcast_amount")))


def store_sales_forecast(wh: Warehouse, out_path: str) -> DataFrame:
    """Write the sales summary with its forecast columns to ``out_path`` and return it read back.

    Months after the last one with data have a forecast and no actual figures.
    """
    numbered = number_groups(sales_forecast(wh), ["report_begin_date_id", *SERIES], "financial_summary_sales_id")
    numbered.to(SALES_SUMMARY_SCHEMA).write.mode("overwrite").parquet(out_path)
    return wh.spark.read.schema(SALES_SUMMARY_SCHEMA).parquet(out_path)


def sales_outlook(wh: Warehouse, months: int = 24) -> DataFrame:
    """Actual and forecast sales of every location and class, for all calendar months from the first with sales.

    A month's forecast is the median of the up to ``months`` months before it,
    months without sales of the pair included.  Most pairs sell in few months
    and in very different amounts; the median then misses by less than a mean
    or the last month, and one large order does not move it.  Months in which
    nobody has sold anything, such as those after the last invoice, tell
    nothing and are left out, so forecasts go on from the last known months.
    """
    checkpoint_root(wh.spark)
    actual = monthly_sales(wh).withColumn("_m", F.col("time_year") * 12 + F.col("time_month") - 1).checkpoint()
    sold = actual.groupBy("_m").agg(F.lit(True).alias("_sold"))  # one row per month
    calendar = (month_bounds(wh.dim(CALENDAR)).withColumn("_m", F.col("time_year") * 12 + F.col("time_month") - 1)
                .join(F.broadcast(sold), "_m", "left"))
    first = actual.agg(F.min("_m")).first()[0] or 0
    wanted = [r[0] for r in calendar.where(F.col("_m") >= first).select("_m").collect()]  # one number per month
    grid = (actual.select(*SERIES).distinct()
            .withColumn("_m", F.explode(F.lit(wanted).cast("array<bigint>")))
            .join(F.broadcast(calendar.select("_m", "_sold", "report_begin_date_id", "report_end_date_id")), "_m"))
    zero = F.lit(0).cast("decimal(18,2)")
    series = (grid.join(actual.select(*SERIES, "_m", "actual_units", "actual_amount"), [*SERIES, "_m"], "left")
              .withColumn("actual_units", F.coalesce("actual_units", F.lit(0)))
              .withColumn("actual_amount", F.coalesce("actual_amount", zero)))
    before = Window.partitionBy(*SERIES).orderBy("_m").rangeBetween(-months, -1)

    def forecast(column: str):
        known = F.array_sort(F.collect_list(F.when(F.col("_sold"), F.col(column).cast("double"))).over(before))
        half = F.size(known) / 2
        middle = [F.get(known, place.cast("int")) for place in (F.ceil(half) - 1, F.floor(half))]
        return F.coalesce((middle[0] + middle[1]) / 2, F.lit(0.0))

    return series.select(*SERIES, "report_begin_date_id", "report_end_date_id", "actual_units", "actual_amount",
                         F.round(forecast("actual_units")).cast("bigint").alias("forcast_unit"),
                         F.round(forecast("actual_amount"), 2).cast("decimal(18,2)").alias("forcast_amount"))


def publish_sales_forecast(wh: Warehouse, out_path: str) -> DataFrame:
    """Write the sales summary with its forecasts under ``out_path``/summary and their errors under ``out_path``/errors."""
    numbered = number_groups(sales_outlook(wh), ["report_begin_date_id", *SERIES], "financial_summary_sales_id")
    numbered.to(SALES_SUMMARY_SCHEMA).write.mode("overwrite").parquet(f"{out_path}/summary")
    summary = wh.spark.read.schema(SALES_SUMMARY_SCHEMA).parquet(f"{out_path}/summary")
    monthly_errors(summary).write.mode("overwrite").parquet(f"{out_path}/errors")
    return summary


def monthly_errors(summary: DataFrame) -> DataFrame:
    """Per month with sales: units sold, and by how many the forecasts and a repeat of the month before missed them."""
    before = F.coalesce(F.lag("actual_units").over(Window.partitionBy(*SERIES).orderBy("report_begin_date_id")), F.lit(0))
    return (summary.withColumn("_repeat", before).groupBy("report_begin_date_id")
            .agg(F.sum("actual_units").alias("units"),
                 F.sum(F.abs(F.col("forcast_unit") - F.col("actual_units"))).alias("forecast_error"),
                 F.sum(F.abs(F.col("_repeat") - F.col("actual_units"))).alias("repeat_error"),
                 F.max((F.col("actual_units") != 0) | (F.col("actual_amount") != 0)).alias("_sold"))
            .where("_sold").drop("_sold"))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Weighted absolute percentage error of the unit forecast over months with actuals and a forecast."""
    scored = forecast.where(F.col("actual_units").isNotNull() & F.col("forcast_unit").isNotNull())
    return scored.agg(
        (F.sum(F.abs(F.col("forcast_unit") - F.col("actual_units")))
         / F.sum(F.abs(F.col("actual_units")))).alias("wape"),
        F.count(F.lit(1)).alias("months"))


# Quote features: numeric columns and categorical ids.
NUMERIC_FEATURES = ["log_qty", "log_price", "price_to_base", "has_credit_limit", "log_credit_limit"]
CATEGORICAL_FEATURES = ["sales_class_id", "location_id", "agent_state"]
# Quotes of the last days before the newest one may still convert, so no model learns from them.
DECISION_DAYS = 90


def lead_features(wh: Warehouse) -> DataFrame:
    """Per quote: model features and the label ``converted`` (the quote has a job)."""
    quotes = wh.table(QUOTES)
    classes = wh.dim(CLASSES).select("sales_class_id", "base_price")
    accounts = wh.dim(ACCOUNTS).select(F.col("cust_key").alias("cust_id"), "credit_limit")
    agents = wh.dim(AGENTS).select("sales_agent_id", "sales_agent_state")
    q = (quotes.join(classes, "sales_class_id", "left").join(accounts, "cust_id", "left")
         .join(agents, "sales_agent_id", "left"))
    return q.select(
        "lead_id", "sales_agent_id", "created_date", "quote_qty", "quote_price", "job_id",
        F.coalesce("sales_class_id", F.lit(0)).alias("sales_class_id"),
        F.coalesce("location_id", F.lit(0)).alias("location_id"),
        F.coalesce("sales_agent_state", F.lit("unknown")).alias("sales_agent_state"),
        F.log1p(F.greatest(F.col("quote_qty").cast("double"), F.lit(0.0))).alias("log_qty"),
        F.log1p(F.greatest(F.col("quote_price").cast("double"), F.lit(0.0))).alias("log_price"),
        F.coalesce(F.try_divide(F.try_divide(F.col("quote_price").cast("double"),
                                             F.col("quote_qty").cast("double")),
                                F.col("base_price").cast("double")),
                   F.lit(0.0)).alias("price_to_base"),
        F.col("credit_limit").isNotNull().cast("double").alias("has_credit_limit"),
        F.coalesce(F.log1p(F.col("credit_limit").cast("double")), F.lit(0.0)).alias("log_credit_limit"),
        F.col("job_id").isNotNull().cast("double").alias("converted"))


def decided(features: DataFrame, days: int = DECISION_DAYS) -> DataFrame:
    """Quotes more than ``days`` older than the newest one: those without a job by then count as lost."""
    created = date_key_to_date(F.col("created_date"))
    newest = features.agg(F.max(created)).first()[0]
    return features.where(created < F.date_sub(F.lit(newest).cast("date"), days))


def lead_pipeline() -> Pipeline:
    states = StringIndexer(inputCol="sales_agent_state", outputCol="agent_state", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=CATEGORICAL_FEATURES,
                            outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_vec" for c in CATEGORICAL_FEATURES],
                                outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="converted", maxIter=50, regParam=0.01)
    return Pipeline(stages=[states, encoder, assembler, scaler, model])


def held_out(features: DataFrame, holdout_share: float = 0.2):
    """A repeatable split by lead id: (training rows, held-out rows)."""
    bucket = F.abs(F.xxhash64("lead_id")) % 1000
    return (features.where(bucket >= int(holdout_share * 1000)),
            features.where(bucket < int(holdout_share * 1000)))


def lead_model_auc(wh: Warehouse) -> float:
    """Area under the ROC curve of the lead model on held-out quotes."""
    train, test = held_out(decided(lead_features(wh)))
    model = lead_pipeline().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="converted", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(test))


def lead_success_model(wh: Warehouse) -> DataFrame:
    """Score every open quote (no job yet) with its estimated chance of conversion.

    Two models are trained, each on the decided quotes of one half of the
    leads, and score the other half, so no quote is scored by a model that
    learned from it.  Training passes are distributed aggregations over the
    quote partitions (logistic regression caches its input for the iterations
    itself).
    """
    features = lead_features(wh)
    known = decided(features)
    half = F.pmod(F.xxhash64("lead_id"), F.lit(2))
    scored = []
    for side in (0, 1):
        # A stored model carries no training summary, which must not travel to the tasks that score.
        path = work_dir(wh.spark, "lead-model")
        lead_pipeline().fit(known.where(half != side)).write().save(path)
        scored.append(PipelineModel.load(path).transform(features.where(F.col("job_id").isNull() & (half == side))))
    return scored[0].unionByName(scored[1]).select("lead_id", "sales_agent_id", "created_date", "quote_qty", "quote_price",
                         vector_to_array("probability")[1].alias("conversion_score"))

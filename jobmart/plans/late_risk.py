"""The chance that a contracted job ships after its promised date, so that planners can act in time.

The model sees what was known on one day: it learns from jobs contracted
before that day, from what had been produced and shipped by then, and scores
the jobs contracted since.  Scores only use what is known when a job is contracted.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.plans.delays import last_shipment_delays, workdays
from jobmart.session import checkpoint_root
from jobmart.sources.schema import CLASSES, JOBS, LOCATIONS, RUNS, SHIPMENTS
from jobmart.sources.tables import Warehouse

# Last shipments leave within three weeks of the promised date, so by then it is decided whether a job is late.
SETTLED_DAYS = 20
TESTED = 5  # one earlier job in so many is kept from learning, to measure the model
_DATES = ["contract_date", "date_ship_by", "date_promised"]
_NUMBERS = ["days_to_promise", "days_of_slack", "runs", "no_promise", "no_slack", "quantity", "price"]
_IDS = ["location", "sales_class"]


def default_day(wh: Warehouse) -> int:
    """1 January of the latest contract's year, as a date key."""
    latest = wh.table(JOBS).agg(F.max("contract_date")).first()[0]
    return (latest or 0) // 10000 * 10000 + 101


def job_features(wh: Warehouse, jobs: DataFrame) -> DataFrame:
    """``job_id`` and the features of each job; missing dates and unknown ids have values of their own."""
    for date in _DATES:
        days = workdays(wh).select(F.col("time_id").alias(date), F.col("workday").alias(f"_{date}"))
        jobs = jobs.join(days, date, "left")
    for column, table in (("location_id", LOCATIONS), ("sales_class_id", CLASSES)):
        known = wh.dim(table).select(column, F.col(column).alias(f"_{column}"))
        jobs = jobs.join(known, column, "left")
    promise = F.col("_date_promised") - F.col("_contract_date")
    slack = F.col("_date_promised") - F.col("_date_ship_by")
    size = lambda c: F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)).cast("double"), F.lit(0.0)))
    return jobs.select(
        "job_id",
        F.coalesce(promise, F.lit(0)).cast("double").alias("days_to_promise"),
        F.coalesce(slack, F.lit(0)).cast("double").alias("days_of_slack"),
        promise.isNull().cast("double").alias("no_promise"), slack.isNull().cast("double").alias("no_slack"),
        size("number_of_subjobs").alias("runs"), size("quantity_ordered").alias("quantity"), size("unit_price").alias("price"),
        F.coalesce("_location_id", F.lit(0)).alias("location"), F.coalesce("_sales_class_id", F.lit(0)).alias("sales_class"))


def settled_jobs(wh: Warehouse, as_of: int, days: int = SETTLED_DAYS) -> DataFrame:
    """Features and ``late`` (0 or 1) of the jobs whose lateness was decided by the day ``as_of``."""
    earlier = wh.table(JOBS).where(F.col("contract_date") < as_of)
    known = (wh.with_table(JOBS, earlier)
             .with_table(RUNS, wh.table(RUNS).where((F.col("date_prod_begin") < as_of) & (F.col("date_prod_end") < as_of)))
             .with_table(SHIPMENTS, wh.table(SHIPMENTS).where(F.col("actual_ship_date") < as_of)))
    late = last_shipment_delays(known).select("job_id", F.lit(1.0).alias("late"))
    ordinals = workdays(wh)
    today = ordinals.where(F.col("time_id") < as_of).agg(F.coalesce(F.max("workday"), F.lit(0))).first()[0]
    due = ordinals.where(F.col("workday") <= today - days).agg(F.coalesce(F.max("time_id"), F.lit(0))).first()[0]
    decided = earlier.where(F.coalesce(F.col("date_promised") <= due, F.lit(True)))
    return job_features(wh, decided).join(late, "job_id", "left").fillna(0.0, ["late"])


def _pipeline() -> Pipeline:
    groups = [f"{c}_group" for c in _IDS]
    return Pipeline(stages=[
        OneHotEncoder(inputCols=_IDS, outputCols=groups, handleInvalid="keep"),
        VectorAssembler(inputCols=_NUMBERS + groups, outputCol="values"),
        StandardScaler(inputCol="values", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="late", regParam=0.005, maxIter=50)])


def _tested() -> Column:
    return F.pmod(F.xxhash64("job_id"), F.lit(TESTED)) == 0


def train(wh: Warehouse, as_of: int, path: str) -> DataFrame:
    """Store the model under ``path``/model and its quality under ``path``/quality; returns the quality.

    The quality is measured on earlier jobs that the model did not learn from:
    ``jobs``, ``late_share``, ``mean_probability``, and ``ranked_right``, the share of
    pairs of a late and a punctual job in which the late one scores higher.
    One late and one punctual job without features are always learned from, so
    that a model exists even before the first job is settled.
    """
    checkpoint_root(wh.spark)
    jobs = settled_jobs(wh, as_of).checkpoint()
    learned = jobs.where(~_tested()).unionByName(_blank(jobs))
    _pipeline().fit(learned).write().overwrite().save(f"{path}/model")
    scored = PipelineModel.load(f"{path}/model").transform(jobs.where(_tested()))
    ranked = (BinaryClassificationEvaluator(labelCol="late").evaluate(scored)
              if scored.select("late").distinct().count() == 2 else None)
    quality = scored.agg(F.count(F.lit(1)).alias("jobs"), F.avg("late").alias("late_share"),
                         F.avg(vector_to_array("probability")[1]).alias("mean_probability"))
    quality.withColumn("ranked_right", F.lit(ranked).cast("double")).write.mode("overwrite").parquet(f"{path}/quality")
    return wh.spark.read.parquet(f"{path}/quality")


def _blank(jobs: DataFrame) -> DataFrame:
    """A late and a punctual job without features."""
    row = {c: 0.0 for c in _NUMBERS} | {c: 0 for c in _IDS} | {"job_id": 0}
    rows = [tuple((row | {"late": late})[c] for c in jobs.columns) for late in (0.0, 1.0)]
    return jobs.sparkSession.createDataFrame(rows, jobs.schema)


def late_delivery_risk(wh: Warehouse, path: str, as_of: int | None = None) -> DataFrame:
    """``late_probability`` of every job contracted on or after the date key ``as_of``.

    The model is trained with what was known before that day and stored under
    ``path`` first; the stored one scores.  By default the day is 1 January of
    the latest contract's year.
    """
    as_of = as_of or default_day(wh)
    train(wh, as_of, path)
    jobs = job_features(wh, wh.table(JOBS).where(F.col("contract_date") >= as_of))
    return (PipelineModel.load(f"{path}/model").transform(jobs)
            .select("job_id", vector_to_array("probability")[1].alias("late_probability")))

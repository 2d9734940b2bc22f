"""Continuous load of staged new jobs as they arrive.

Each micro-batch of ``job_changes`` is checked with the batch load rules
(:mod:`jobmart.plans.load`), with one difference: a lead goes to the earliest
arriving otherwise-valid row (``received_at``, then ``change_id``), and a lead
claimed by an earlier micro-batch is taken.  Per micro-batch the job writes,
under ``<work_root>``:

* ``status``  -- every new change with ``loaded``/``rejected``, its rules and job id;
* ``jobs``    -- the loaded jobs (rows to append to ``work_orders``);
* ``errors``  -- one error-log row per rejected change and broken rule;
* ``leads``   -- the converted leads (``lead_id``, new ``job_id``).

* ``last_ids`` -- one row: the highest job and log id so far.

The stream's state holds the ids of all changes seen, so changes delivered
again are skipped.  A micro-batch numbers from the last ids, and looks up only
its own leads among the quotes and the leads claimed before.  It reads outputs
of earlier batch ids only, so a replayed batch overwrites what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from jobmart.plans.load import LOADED_COLUMNS, check_staged_jobs, convert_leads, loaded_jobs
from jobmart.operators.keys import number_rows
from jobmart.sources.schema import CHANGES, JOBS, QUOTES, SPECS
from jobmart.sources.tables import Warehouse
from jobmart.streaming.sinks import all_batches, batch_writer, read_table_stream, run_available

STATUS_SCHEMA = StructType([
    StructField("change_id", LongType()), StructField("status", StringType()),
    StructField("errors", ArrayType(StringType())), StructField("job_id", LongType())])
LAST_IDS_SCHEMA = StructType([StructField("job_id", LongType()), StructField("log_id", LongType())])
LEAD_SCHEMA = StructType([StructField("lead_id", LongType()), StructField("job_id", LongType())])

CLAIM_ORDER = ("received_at", "change_id")


def _process_batch(wh: Warehouse, work_root: str, batch: DataFrame, batch_id: int) -> None:
    spark = wh.spark
    last = (all_batches(spark, f"{work_root}/last_ids", LAST_IDS_SCHEMA, before=batch_id)
            .agg(F.max("job_id").alias("job_id"), F.max("log_id").alias("log_id")).first())
    top = last.job_id if last.job_id is not None else wh.table(JOBS).agg(F.max("job_id")).first()[0] or 0
    start = last.log_id or 0
    new = batch.persist()
    named = new.select("lead_id").distinct()
    claimed = all_batches(spark, f"{work_root}/leads", LEAD_SCHEMA, before=batch_id).drop("batch_id")
    quotes = convert_leads(wh.table(QUOTES).join(named, "lead_id", "left_semi"),
                           claimed.join(named, "lead_id", "left_semi"))
    checked = check_staged_jobs(wh.with_table(CHANGES, new).with_table(QUOTES, quotes),
                                claim_order=CLAIM_ORDER).persist()
    try:
        loaded = loaded_jobs(checked, spark.createDataFrame([(top,)], "job_id bigint")).persist()
        status = (checked.select("change_id", "errors", "passes")
                  .join(loaded.select("change_id", "job_id"), "change_id", "left")
                  .select("change_id",
                          F.when(F.col("passes"), F.lit("loaded")).otherwise(F.lit("rejected"))
                          .alias("status"), "errors", "job_id"))
        failures = (checked.where(~F.col("passes"))
                    .select("change_id", F.explode("errors").alias("note")))
        errors = (number_rows(failures, ["change_id", "note"], "log_id", start)
                  .select("log_id", "change_id", F.lit(None).cast("bigint").alias("job_id"), "note"))
        batch_writer(f"{work_root}/jobs")(loaded.select(*LOADED_COLUMNS), batch_id)
        batch_writer(f"{work_root}/errors")(errors, batch_id)
        batch_writer(f"{work_root}/leads")(loaded.select("lead_id", "job_id"), batch_id)
        top = loaded.agg(F.max("job_id")).first()[0] or top
        start += errors.count()
        batch_writer(f"{work_root}/last_ids")(spark.createDataFrame([(top, start)], LAST_IDS_SCHEMA), batch_id)
        batch_writer(f"{work_root}/status")(status, batch_id)
        loaded.unpersist()
    finally:
        checked.unpersist()
        new.unpersist()


def stream_job_changes(wh: Warehouse, source_root: str, work_root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Load all staged changes available in ``source_root`` and return every change's outcome.

    ``wh`` supplies the stored jobs, quotes and dimensions.  The status table
    is written last in each micro-batch, so a change counts as processed only
    once all of its rows are written.
    """
    stream = read_table_stream(wh.spark, source_root, CHANGES, max_files_per_trigger).dropDuplicates(["change_id"])
    run_available(wh.spark, stream.writeStream
                  .foreachBatch(lambda df, batch_id: _process_batch(wh, work_root, df, batch_id))
                  .option("checkpointLocation", f"{work_root}/_checkpoints/job_changes"))
    return change_outcomes(wh, work_root)


def change_outcomes(wh: Warehouse, work_root: str) -> DataFrame:
    """``change_id, status, errors, job_id`` for every change processed so far."""
    return all_batches(wh.spark, f"{work_root}/status", STATUS_SCHEMA).drop("batch_id")


def streamed_jobs(wh: Warehouse, work_root: str) -> DataFrame:
    """Jobs loaded by the stream so far, in ``work_orders`` columns plus ``change_id`` and ``lead_id``."""
    job_fields = {f.name: f for f in [*SPECS[CHANGES].schema.fields, *SPECS[JOBS].schema.fields]}
    schema = StructType([StructField("change_id", LongType())]
                        + [job_fields[c] for c in LOADED_COLUMNS if c != "change_id"])
    return all_batches(wh.spark, f"{work_root}/jobs", schema).drop("batch_id")


def converted_quotes(wh: Warehouse, work_root: str) -> DataFrame:
    """Quotes with the leads claimed by streamed jobs converted."""
    leads = all_batches(wh.spark, f"{work_root}/leads", LEAD_SCHEMA).drop("batch_id")
    return convert_leads(wh.table(QUOTES), leads)

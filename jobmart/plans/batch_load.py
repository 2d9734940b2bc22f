"""The restartable job load: new jobs, error log and converted leads as one batch.

:func:`load_new_jobs` validates every staged row, numbers passing rows as new
jobs, and writes three tables -- the added jobs, the error log and the
converted quotes -- plus the load's quality summary, then publishes them
together through the commit log (:mod:`jobmart.sources.commits`).

The checked rows are checkpointed to the session's checkpoint folder first, so
every write reads the same frozen result and a lost executor re-reads it
instead of re-running the validation.  Job ids depend only on the data, so a
run that stops midway and starts again writes the same tables; a batch
already committed is not written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.plans.load import (
    LOADED_COLUMNS,
    check_staged_jobs,
    convert_leads,
    error_log,
    loaded_jobs,
    quality_summary,
)
from jobmart.sources.commits import (
    batch_fingerprint,
    batch_table_path,
    is_committed,
    record_commit,
    write_batch_table,
)
from jobmart.sources.schema import CHANGES, JOBS, LOAD_ERRORS, QUOTES
from jobmart.sources.tables import Warehouse
from jobmart.sources.versions import as_of, compact

ADDED_JOBS = "work_orders_added"
ERROR_LOG = LOAD_ERRORS
CONVERTED_QUOTES = "quotes_converted"
SUMMARY = "load_summary"
BATCH_TABLES = [ADDED_JOBS, ERROR_LOG, CONVERTED_QUOTES, SUMMARY]
# Tables that the load changes: where it stores their changed rows, and their key.
CHANGED = {JOBS: (ADDED_JOBS, "job_id"), QUOTES: (CONVERTED_QUOTES, "lead_id")}


def current_warehouse(wh: Warehouse, out_root: str, version: int | None = None) -> Warehouse:
    """``wh`` as the first ``version`` batches committed in ``out_root`` left it, by default all of them.

    Version 0 is ``wh`` itself.
    """
    for table, (changes, key) in CHANGED.items():
        wh = wh.with_table(table, as_of(wh.table(table), out_root, table, changes, key, version))
    return wh


def compact_loads(wh: Warehouse, out_root: str) -> None:
    """Store the changed tables whole as they are now, which makes later reads faster and changes no version."""
    for table, (changes, key) in CHANGED.items():
        compact(wh.table(table), out_root, table, changes, key)


def load_new_jobs(wh: Warehouse, out_root: str, batch_id: str | None = None) -> DataFrame:
    """Load the staged batch into ``out_root`` and return the loaded jobs.

    ``batch_id`` names the batch; by default it is a fingerprint of the staged
    rows, so replaying the same staged data is recognised and skipped.  Each
    batch builds on those committed before it: job ids go on from theirs, and a
    lead that one of them converted is taken.
    """
    spark = wh.spark
    batch_id = batch_id or batch_fingerprint(wh.table(CHANGES))
    added_path = batch_table_path(out_root, batch_id, ADDED_JOBS)
    if not is_committed(spark, out_root, batch_id):
        wh = current_warehouse(wh, out_root)
        checked = check_staged_jobs(wh).checkpoint()
        write_batch_table(loaded_jobs(checked, wh.table(JOBS)), out_root, batch_id, ADDED_JOBS)
        loaded = spark.read.parquet(added_path)
        write_batch_table(error_log(checked), out_root, batch_id, ERROR_LOG)
        won = wh.table(QUOTES).join(loaded.select("lead_id"), "lead_id", "left_semi")
        write_batch_table(convert_leads(won, loaded), out_root, batch_id, CONVERTED_QUOTES)
        write_batch_table(quality_summary(wh.table(CHANGES), checked), out_root, batch_id, SUMMARY)
        record_commit(spark, out_root, batch_id, BATCH_TABLES)
    return spark.read.parquet(added_path).select(*LOADED_COLUMNS)


def batch_table(wh: Warehouse, out_root: str, batch_id: str, table: str) -> DataFrame:
    """A table written by a committed batch."""
    if not is_committed(wh.spark, out_root, batch_id):
        raise ValueError(f"batch {batch_id} is not committed")
    return wh.spark.read.parquet(batch_table_path(out_root, batch_id, table))


def jobs_after_load(wh: Warehouse, loaded: DataFrame) -> DataFrame:
    """``work_orders`` with the loaded jobs appended (job columns only)."""
    jobs = wh.table(JOBS)
    return jobs.unionByName(loaded.select(*jobs.columns))

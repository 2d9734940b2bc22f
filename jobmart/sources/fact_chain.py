"""Jobs, production runs, shipments and invoice lines stored so that they join without a shuffle.

The four tables hang together by three different links, but every row belongs
to a job.  Each table is stored with that job's id, in the same number of buckets by it, so
rows that belong together lie in buckets of the same number.  Joins along the
chain, and sums per job, then read bucket by bucket where the rows are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.sources.schema import INVOICES, JOBS, RUNS, SHIPMENTS
from jobmart.sources.tables import Warehouse


class FactChain:
    """The four tables in ``path``, bucketed by job.

    Rows without a job are left out.  An invoice line that several jobs share is
    stored once for each of them.  Re-sent copies are stored once.
    """

    def __init__(self, wh: Warehouse, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = wh.spark, path, buckets
        self.names: dict[str, str] = {}
        self._store(JOBS, wh.table(JOBS))
        self._store(RUNS, wh.table(RUNS).join(wh.table(JOBS).select("job_id"), "job_id", "left_semi"))
        jobs_of_runs = self.table(RUNS).select("sub_job_id", "job_id")
        self._store(SHIPMENTS, wh.rows(SHIPMENTS, by="sub_job_id").join(jobs_of_runs, "sub_job_id"))
        jobs_of_invoices = self.table(SHIPMENTS).where("invoice_id is not null").select("invoice_id", "job_id").distinct()
        self._store(INVOICES, wh.rows(INVOICES).join(jobs_of_invoices, "invoice_id"))

    def _store(self, table: str, rows: DataFrame) -> None:
        name = f"{table}_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, "job_id").write.bucketBy(self.buckets, "job_id").sortBy("job_id")
         .option("path", f"{self.path}/{table}").saveAsTable(name))
        self.names[table] = name

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.names[table])

    def _join(self, rows: DataFrame, table: str, link: str | None, *columns: str) -> DataFrame:
        """``rows`` with the row of ``table`` that belongs to the same job and has the same ``link``.

        The link is compared as a difference of 0.  As a second join key it would
        make Spark deal all rows out by both columns again; a job has few rows, so
        comparing them with each other costs less.
        """
        other = self.table(table).select(F.col("job_id").alias("_job"), *([F.col(link).alias("_link")] if link else []), *columns)
        same = rows["job_id"] == other["_job"]
        if link:
            same &= rows[link] - other["_link"] == 0
        return rows.hint("merge").join(other, same).drop("_job", "_link")

    def invoiced_shipments(self) -> DataFrame:
        """Each invoiced shipment with its production run, job and invoice line."""
        rows = self.table(SHIPMENTS).select("job_id", "sub_job_id", "job_shipment_id", "invoice_id", "actual_quantity")
        rows = self._join(rows, RUNS, "sub_job_id", "quantity_produced")
        rows = self._join(rows, INVOICES, "invoice_id", "invoice_amount", "invoice_quantity")
        return self._join(rows, JOBS, None, "location_id", "contract_date")

    def invoiced_totals(self) -> DataFrame:
        """Per job the location, invoiced shipments, units and amount."""
        return self.invoiced_shipments().groupBy("job_id", "location_id").agg(
            F.count(F.lit(1)).alias("shipments"), F.sum("invoice_quantity").cast("bigint").alias("invoiced_qty"),
            F.sum("invoice_amount").cast("decimal(38,2)").alias("invoiced_amount"))

    def close(self) -> None:
        """Drop the session's table entries; the files stay."""
        for name in self.names.values():
            self.spark.sql(f"DROP TABLE {name}")

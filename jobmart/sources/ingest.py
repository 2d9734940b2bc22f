"""Ingest of the raw source files into typed warehouse tables.

Every table is read with its declared column names and types; a file that
lacks a declared column is refused.  Rows
identical in every column are written once; rows that share a key but differ
elsewhere are all kept, and values are written unchanged.  All tables of one
ingest run are written under a new run folder and published together by one
commit row, so readers never see a half-written table and a previous run
stays readable until the new one is complete.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.sources.commits import batch_table_path, commit_log, record_commit
from jobmart.sources.schema import SOURCE_TABLES, SPECS
from jobmart.sources.tables import table_path, table_scan

INGEST_STATS_SCHEMA = ("table_name string, rows_read bigint, rows_written bigint, "
                       "repeats_dropped bigint")


def missing_columns(spark: SparkSession, root: str, name: str) -> list[str]:
    """Declared columns that any file of the raw table lacks.

    A column that a file lacks reads as null in all of its rows.  One pass over
    the table finds the files with such a column, and only their footers are read
    to see whether it is missing or merely empty.
    """
    columns = SPECS[name].columns
    values = (table_scan(spark, root, name).groupBy(F.col("_metadata.file_path").alias("_file"))
              .agg(*[F.count(c).alias(c) for c in columns]))
    files = [r._file for r in values.where(reduce(or_, [F.col(c) == 0 for c in columns])).select("_file").collect()]
    found = [{c.lower() for c in spark.read.parquet(file).columns} for file in files]
    return [c for c in columns if any(c.lower() not in names for names in found)]


def ingest_table(spark: SparkSession, src_root: str, name: str, out_dir: str) -> tuple[int, int]:
    """Write the distinct rows of one raw table to ``out_dir``; returns (rows read, rows written)."""
    missing = missing_columns(spark, src_root, name)
    if missing:
        raise ValueError(f"{name}: raw file lacks declared columns {missing}")
    raw = table_scan(spark, src_root, name)
    raw.distinct().write.mode("overwrite").parquet(out_dir)
    read = raw.count()
    written = spark.read.parquet(out_dir).count()
    return read, written


def ingest_raw_tables(spark: SparkSession, src_root: str, out_root: str,
                      tables=None, run_id: str | None = None) -> DataFrame:
    """Ingest the source tables into a new run folder of ``out_root`` and publish it.

    Returns one row per table: rows read, distinct rows written and repeats
    dropped.  The published tables are readable with
    ``Warehouse(spark, published_root(spark, out_root))``.
    """
    run_id = run_id or f"ingest-{uuid.uuid4().hex}"
    names = list(tables or SOURCE_TABLES)
    stats = []
    for name in names:
        out_dir = batch_table_path(out_root, run_id, f"{name}.parquet")
        read, written = ingest_table(spark, src_root, name, out_dir)
        stats.append((name, read, written, read - written))
    record_commit(spark, out_root, run_id, names)
    return spark.createDataFrame(stats, INGEST_STATS_SCHEMA)


def published_root(spark: SparkSession, out_root: str) -> str:
    """The folder of the latest committed ingest run."""
    last = (commit_log(spark, out_root).where(F.col("batch_id").startswith("ingest-"))
            .orderBy(F.col("committed_at").desc()).limit(1).collect())
    if not last:
        raise ValueError(f"nothing published in {out_root}")
    return batch_table_path(out_root, last[0].batch_id, "").rstrip("/")

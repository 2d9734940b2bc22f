"""All-or-nothing publication of several table writes.

Parquet has no transaction across tables, so a job that changes several
tables writes each new table under ``<root>/batches/<batch_id>/<table>`` and,
only when every write has finished, appends one row for the batch to the
commit log ``<root>/_commits``.  Readers see a batch's tables only once its
commit row exists; a batch that stopped midway is simply written again
(overwriting its own unpublished folder), and a committed batch is never
written twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "batch_id string, tables array<string>, committed_at timestamp"


def commit_log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def batch_table_path(root: str, batch_id: str, table: str) -> str:
    return f"{root.rstrip('/')}/batches/{batch_id}/{table}"


def commit_log(spark: SparkSession, root: str) -> DataFrame:
    """All commit rows written so far (an empty frame when none)."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(commit_log_path(root))
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def is_committed(spark: SparkSession, root: str, batch_id: str) -> bool:
    return commit_log(spark, root).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def record_commit(spark: SparkSession, root: str, batch_id: str, tables: list[str]) -> None:
    """Publish a batch: one appended row, written after all of its tables."""
    row = [(batch_id, list(tables), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        commit_log_path(root))


def write_batch_table(df: DataFrame, root: str, batch_id: str, table: str) -> str:
    """Write (or rewrite) one table of an unpublished batch; returns its path."""
    path = batch_table_path(root, batch_id, table)
    df.write.mode("overwrite").parquet(path)
    return path


def committed_rows(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """Union of ``table`` over all committed batches (the number of batches is small)."""
    ids = [r.batch_id for r in commit_log(spark, root).where(
        F.array_contains("tables", table)).select("batch_id").distinct().collect()]
    paths = [batch_table_path(root, b, table) for b in sorted(ids)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def batch_fingerprint(df: DataFrame) -> str:
    """A content id for a batch: row count and an order-free sum of row hashes."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"n{row['n']}h{row['h'] or 0}".replace("-", "m")

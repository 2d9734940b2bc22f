"""Tables that keep all their versions.

A version is a committed batch.  It stores only the rows it added or changed;
a read merges the changes up to the wanted version over the original table.
:func:`compact` stores the merged table of one version, so that later reads
merge fewer changes.  Nothing stored is ever altered, so a version reads the
same whatever is loaded or compacted after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.quality import union_all
from jobmart.sources.commits import batch_table_path, commit_log, record_commit, write_batch_table


def _state(table: str) -> str:
    return f"{table}_state"


def versions(spark: SparkSession, root: str, changes: str) -> list[str]:
    """Ids of the batches that stored a table named ``changes``, in the order of their commits."""
    rows = commit_log(spark, root).where(F.array_contains("tables", changes)).select("committed_at", "batch_id").collect()
    return [r.batch_id for r in sorted(rows)]  # one row per batch


def as_of(base: DataFrame, root: str, table: str, changes: str, key: str, version: int | None = None) -> DataFrame:
    """``base``, a table with one row per ``key``, as its first ``version`` batches left it (by default all).

    ``changes`` names the table in which the batches stored added and changed
    rows.  Few rows change, so joining them to the others needs no shuffle of
    the table.
    """
    spark = base.sparkSession
    batches = versions(spark, root, changes)[:version]
    compacted = [int(b.rsplit("-", 1)[1]) for b in versions(spark, root, _state(table))]
    start = max((n for n in compacted if n <= len(batches)), default=0)
    if start:
        base = spark.read.schema(base.schema).parquet(batch_table_path(root, f"{_state(table)}-{start}", _state(table)))
    stored = [spark.read.parquet(batch_table_path(root, b, changes)).select(*base.columns, F.lit(n).alias("_version"))
              for n, b in enumerate(batches[start:])]
    if not stored:
        return base
    newest = (union_all(stored).groupBy(key).agg(F.max_by(F.struct(*base.columns), "_version").alias("_row"))
              .select("_row.*").to(base.schema))
    return base.join(newest.select(key), key, "left_anti").select(*base.columns).unionByName(newest)


def compact(base: DataFrame, root: str, table: str, changes: str, key: str) -> int:
    """Store the newest version of a table whole, unless it is stored already; returns the version."""
    spark = base.sparkSession
    version = len(versions(spark, root, changes))
    batch = f"{_state(table)}-{version}"
    if version and batch not in versions(spark, root, _state(table)):
        write_batch_table(as_of(base, root, table, changes, key, version), root, batch, _state(table))
        record_commit(spark, root, batch, [_state(table)])
    return version

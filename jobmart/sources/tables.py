"""Reading and writing warehouse tables.

:class:`Warehouse` is the entry point the reports use: it reads each table
with its declared schema, hands out fixed dimensions marked for broadcast once
their size is proven small, and removes re-sent copies from the fact tables
that can hold them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.rows import (
    BROADCAST_ROW_LIMIT,
    broadcast_if_small,
    broadcast_table_if_small,
    drop_copies,
)
from jobmart.sources.schema import COPY_KEYS, DERIVED_TABLES, SOURCE_TABLES, SPECS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared column names and types."""
    return spark.read.schema(SPECS[name].schema).parquet(table_path(root, name))


class Warehouse:
    """The warehouse tables of one folder, as DataFrames.

    ``root`` holds one ``<table>.parquet`` per table.  Frames are created
    lazily and reused, so a report that reads a table twice shares one scan
    plan, and Spark's exchange reuse can share the work.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None,
                 broadcast_rows: int = BROADCAST_ROW_LIMIT):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._dims: dict[str, DataFrame] = {}
        self.broadcast_rows = broadcast_rows

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Warehouse:
        """A warehouse over DataFrames already in hand (tests, derived data)."""
        typed = {name: df.to(SPECS[name].schema) if name in SPECS else df
                 for name, df in frames.items()}
        return cls(spark, None, typed)

    def with_table(self, name: str, df: DataFrame) -> Warehouse:
        """A copy of this warehouse where ``name`` is replaced by ``df``."""
        frames = dict(self._frames)
        frames[name] = df
        return Warehouse(self.spark, self.root, frames, self.broadcast_rows)

    def table(self, name: str) -> DataFrame:
        """All rows of a table, copies included."""
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} is not in this warehouse")
            self._frames[name] = table_scan(self.spark, self.root, name)
        return self._frames[name]

    def rows(self, name: str, where: Column | None = None, by: str | None = None) -> DataFrame:
        """The table with re-sent identical copies counted once.

        ``where`` is an optional condition on the table's own columns.  It is
        applied before the copies are removed: copies are identical in every
        column, so a condition keeps all or none of a set of copies and the
        result is unchanged, but the filter then reaches the Parquet scan
        (pushed filters, row-group skipping) and the copy removal shuffles
        only the rows that pass.  Spark cannot move such a filter below the
        removal by itself, since it does not know the copies are identical.

        ``by`` names the column on which the rows are joined next, which saves
        an exchange (see :func:`drop_copies`).
        """
        df = self.table(name)
        if where is not None:
            df = df.where(where)
        key = COPY_KEYS.get(name)
        return drop_copies(df, key, by) if key else df

    def dim(self, name: str) -> DataFrame:
        """A dimension, marked for broadcast when its row count is within the bound."""
        if name not in self._dims:
            check = broadcast_table_if_small if self.root is not None else broadcast_if_small
            self._dims[name] = check(self.table(name), self.broadcast_rows)
        return self._dims[name]


def create_tables(spark: SparkSession, root: str, tables=None) -> list[str]:
    """Write empty, typed tables (one folder each), by default all; existing tables are replaced."""
    names = list(tables or [*SOURCE_TABLES, *DERIVED_TABLES])
    for name in names:
        spark.createDataFrame([], SPECS[name].schema).write.mode("overwrite").parquet(
            table_path(root, name))
    return names


def reset_tables(spark: SparkSession, root: str, tables=None) -> list[str]:
    """Empty the given tables, creating those that do not exist yet."""
    return create_tables(spark, root, tables)


def append_batch(df: DataFrame, root: str, name: str) -> int:
    """Append ``df`` to table ``name`` by column name, as one write job.

    Columns are matched by name and cast to the declared types; a missing
    declared column is an error.  The rows become visible when Spark commits
    the write job, so a failed batch adds nothing.  Returns the number of
    rows written.
    """
    schema = SPECS[name].schema
    missing = [c for c in schema.fieldNames() if c not in df.columns]
    if missing:
        raise ValueError(f"batch for {name} lacks columns {missing}")
    batch = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    written = Observation()
    (batch.observe(written, F.count(F.lit(1)).alias("rows"))
     .write.mode("append").parquet(table_path(root, name)))
    return written.get["rows"]


def load_count_audit(wh: Warehouse) -> DataFrame:
    """One row: the number of staged job rows and of leads, copies included.

    Both counts come from one aggregate over the two tables' rows, so the
    result is a single row even when a table is empty.
    """
    staged = wh.table("job_changes").select(F.lit(1).alias("s"), F.lit(0).alias("q"))
    leads = wh.table("quotes").select(F.lit(0).alias("s"), F.lit(1).alias("q"))
    return staged.unionByName(leads).agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("staged_rows"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("lead_rows"))

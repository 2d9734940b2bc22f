"""Shared steps of the text operators: stored intermediates and joins that survive hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.session import work_dir

# A key is hot when it holds more than this share of all rows.  At most
# 1 / HOT_SHARE keys can be hot, whatever the size of the data, which bounds
# what ``join_by_key`` broadcasts.
HOT_SHARE = 1e-4

# ASCII white space, as a character class body.
BLANKS = r"\x20\x09-\x0D"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage, so that a lost executor costs a read instead of a
    recomputation, and so that several steps can use one computation.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_by_key(rows: DataFrame, table: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per ``key``.

    ``size`` is the column of ``table`` that counts the key's rows and
    ``total`` the number of all rows.  Hot keys are joined by broadcast (there
    are at most ``1 / HOT_SHARE`` of them), the others by shuffle, so no task
    receives all rows of a hot key.
    """
    hot = F.col(size) > total * HOT_SHARE
    few = F.broadcast(table.where(hot))
    common = rows.join(few, key)
    rest = rows.join(few.select(key), key, "left_anti").join(table.where(~hot), key)
    return common.unionByName(rest)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

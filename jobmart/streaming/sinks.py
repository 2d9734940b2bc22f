"""Streaming sources and exactly-once micro-batch sinks.

Micro-batches are written with ``foreachBatch`` into ``<root>/batch_id=<n>``
with overwrite mode.  Spark's checkpoint replays a failed micro-batch with the
same id and the same input, so a retry rewrites the same folder: nothing is
lost and nothing is counted twice.  Readers take, per key, the row of the
highest batch id (merge on read), or the union of all batches for append-only
outputs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from jobmart.sources.schema import SPECS


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files in ``root`` as a stream, with the declared schema.

    The table is a file, several files or a folder of part files, all named
    ``<table>*.parquet``.
    """
    reader = spark.readStream.schema(SPECS[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def batch_writer(root: str):
    """A ``foreachBatch`` function writing each micro-batch to its own folder, idempotently."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")
    return write


def all_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """Union of the rows written by all micro-batches (optionally only ids below ``before``)."""
    with_batch = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    try:
        df = spark.read.schema(with_batch).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], with_batch)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row written by the highest batch id (update-mode results)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


# The state holds every id seen and every row that waits for others, so it must not
# live in the executors' heap: it is kept on local disk, and all stores of an
# executor share one bounded part of its memory.  A join has one store a partition
# (format 3) instead of four, which that part would be too small for.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def run_available(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a stream until everything present is processed, re-raising its failure.

    Its state is kept as :data:`STATE_CONF` says, whatever the session's own
    settings; those are as before once the stream has started.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    try:
        for key, value in STATE_CONF.items():
            spark.conf.set(key, value)
        query = writer.trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

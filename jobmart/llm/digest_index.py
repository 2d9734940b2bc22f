"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by
the digest.  New documents are reduced to one row per digest, anti-joined with
the index (a sort-merge join that reads the index without shuffling it) and
the digests not seen before are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.frames import join_by_key, stored

COLUMNS = "digest string, keep_id bigint, keep_chars int, group_size bigint"


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text without ASCII white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), " \t\n\u000b\f\r", ""), 256)


class DigestIndex:
    """A digest table at ``path``, created when it does not exist yet.

    ``buckets`` is fixed when the index is created; later sessions that open
    the same folder must pass the same number.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.name = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.name} ({COLUMNS}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, groups: DataFrame) -> None:
        """Append the digests of ``groups`` that the index lacks (one row per digest)."""
        unseen = groups.hint("merge").join(self.table().select("digest"), "digest", "left_anti")
        # The anti-join reads the table that the write extends, so its result is stored first.
        new = stored(unseen.select("digest", "keep_id", "keep_chars", "group_size"), "new-digests")
        (new.repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name))

    def close(self) -> None:
        """Drop the session's table entry; the files stay."""
        self.spark.sql(f"DROP TABLE {self.name}")


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Mark which documents stay when texts that differ only in white space count once.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Of a
    group that the index has not seen, the row with the most code points stays,
    then the one with the smallest ``doc_id``; if the index has the text from
    an earlier batch, no new row stays.  Null texts count as empty, and empty
    texts form one group.  A repeated row is a further member of its group and
    shares its winner's flag.  Rows with a null ``doc_id`` count as members but
    stay only when their group has no other.  An empty input gives an empty
    result.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (of
    the batch that brought the text), ``kept``, ``text_sha256``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                              text_digest(F.col("text")).alias("digest"),
                              F.length(text).alias("chars")), "digests")
    order = F.struct((-F.col("chars")).alias("less"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    groups = stored(rows.groupBy("digest")
                    .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
                    .select("digest", F.col("first.doc_id").alias("keep_id"),
                            (-F.col("first.less")).alias("keep_chars"), "group_size"), "digest-groups")
    index.add(groups)
    # Of the index only the texts of this batch go on, each with its number of rows here, which tells hot texts.
    here = groups.select("digest", F.col("group_size").alias("rows_here")).hint("merge").join(index.table(), "digest")
    found = join_by_key(rows, stored(here, "found-digests"), "digest", "rows_here", max(rows.count(), 1))
    return found.select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"))

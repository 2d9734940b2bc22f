"""From raw documents to packed training sequences.

Documents in no known language go, site boilerplate and near copies are
removed, personal data is replaced, and what is left is packed into sequences.
Each stage is written as Parquet before the next one reads it, so a failed run
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm import language_id, line_dedup, packing, simhash, surrogates
from jobmart.llm.frames import read_table, stored
from jobmart.llm.tokens import tokenizer_file

# Below this score a text is in none of the known languages.
MIN_LANGUAGE_SCORE = 0.25


# Workers of all stages share an executor's memory.  Documents are long, so fewer of them
# than usual go to a Python worker at a time, and the encoder remembers fewer words.
ROWS_AT_ONCE = 2000
REMEMBERED_WORDS = 200_000


def _small_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch, unless it is lower already."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= ROWS_AT_ONCE:
        spark.conf.set(setting, ROWS_AT_ONCE)


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where present, set to the length of the changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, in a language that occurs in the ``lang`` column."""
    _small_batches(spark)
    scored = language_id.identify(docs, language_id.fit(docs))
    return (scored.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
            .select(*docs.columns))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many pages of their source share."""
    _small_batches(spark)
    return _counted(line_dedup.drop_boilerplate(docs, "source"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, or any one where no row has an id.

    Rows are told apart by a number of their own, so missing and repeated ids lose no text.
    """
    _small_batches(spark)
    rows = stored(docs.withColumn("_place", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col("_place").alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_place")
    stay = (rows.select("_place", order.alias("_order"))
            .join(groups.select(F.col("doc_id").alias("_place"), "component_id"), "_place")
            .groupBy("component_id").agg(F.min("_order")["_place"].alias("_place")))
    return rows.join(stay, "_place", "left_semi").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data (see :func:`surrogates.session_key`)."""
    _small_batches(spark)
    return _counted(surrogates.replace_personal_data(docs, surrogates.session_key(spark)))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their training sequence and offset."""
    _small_batches(spark)
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), remember=REMEMBERED_WORDS)


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_boilerplate),
    ("SimHash near-dedup", without_near_copies),
    ("PII surrogates", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs

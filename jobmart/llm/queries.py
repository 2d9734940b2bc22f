"""The text operators applied to the tables of a data folder, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm import (digest_index, language_id, line_dedup, packing, piece_encoding, quality, simhash,
                         surrogates, token_files)
from jobmart.llm.frames import read_table
from jobmart.llm.samples import by_class
from jobmart.llm.tokens import tokenizer_file
from jobmart.session import work_dir


def line_frequency_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that more than a hundredth of their source's pages carry."""
    return line_dedup.drop_boilerplate(read_table(spark, folder, "documents"), "source")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay when equal texts count once, through a new digest index."""
    index = digest_index.DigestIndex(spark, work_dir(spark, "digest-index"))
    return digest_index.deduplicate(read_table(spark, folder, "documents"), index)


def _fold(folds: int, held_out: int) -> Column:
    """Whether a document's fold, by the CRC-32 of its id as text, is the one held out."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == held_out


def language_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _fold(4, 2))
    model = language_id.fit(docs.where("not held_out"))
    return (language_id.identify(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _fold(5, 0))
    labels = (read_table(spark, folder, "labels").select("doc_id", F.col("quality").cast("int").alias("quality"))
              .where(~_fold(5, 0) & F.col("quality").isin(0, 1)))
    # The sample is drawn before its texts are read, so that a bounded number of ids is sent to the texts.
    chosen = by_class(labels, "quality", F.col("doc_id"), quality.SAMPLE, "weight")
    labelled = docs.join(F.broadcast(chosen), "doc_id")
    model = quality.fit(labelled, quality.word_vectors(docs))
    return (quality.score(docs, model)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every document's ids, read back from the written Arrow files."""
    target = work_dir(spark, "token-files")
    manifest = token_files.write_token_files(read_table(spark, folder, "documents"),
                                             tokenizer_file("byte_bpe_50k.json"), target)
    return (token_files.read_token_files(manifest, target)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequence and offset of every piece of every document."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    pieces = piece_encoding.encode_pieces(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return pieces.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                         F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    return surrogates.replace_personal_data(read_table(spark, folder, "documents"), surrogates.session_key(spark))

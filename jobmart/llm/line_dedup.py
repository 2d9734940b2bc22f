"""Removal of boilerplate lines by how many pages of their site carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.frames import stored
from jobmart.llm.simhash import near_duplicates

# A line that a hundredth of otherwise different pages share is no page's own text.
RATIO = 0.01
MIN_PAGES = 5

# On hosts with fewer pages than that, a line must be on nearly all of at least three.
FEW_PAGES = 3
NEARLY_ALL = 0.9

# Copies of the per-site line lists that the texts are spread over, so that a
# site with a large share of all pages is not handled by one task.
SPREAD = 64

# Total boilerplate lines up to which the per-site lists (8 bytes a line) are
# broadcast instead of joined by shuffle.
BROADCAST_LINES = 500_000


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(pages: DataFrame, host: str, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per host, the keys of its boilerplate lines: ``_host``, ``_drop`` (array), one row per host with any.

    A line is boilerplate when more than ``ratio`` of the host's pages and at
    least ``min_pages`` pages carry it, or when nearly all of at least three do.  Exact and near copies of a page count
    as one page, or the text of a page that was stored often would pass for
    boilerplate.  A host has at most (lines per page) / ``ratio`` such lines, so
    the lists stay short however many pages it has.
    """
    keyed = pages.select(F.xxhash64(F.col(host).isNull(), F.col(host), F.col("text")).alias("_page"),
                         F.col(host).alias("_host"), "text")
    lines = (keyed.select("_page", "_host", F.array_distinct(F.transform(_lines(F.col("text")), _line_key)).alias("_keys"))
             .groupBy("_page").agg(F.first("_host").alias("_host"), F.first("_keys").alias("_keys")))
    copies = (near_duplicates(keyed.select(F.col("_page").alias("doc_id"), "text"))
              .select(F.col("doc_id").alias("_page"), F.col("component_id").alias("_copies")).distinct())
    distinct_pages = stored(lines.join(copies, "_page").select("_host", "_copies", "_keys"), "page-lines")
    totals = (distinct_pages.select("_host", "_copies").distinct()
              .groupBy("_host").agg(F.count(F.lit(1)).alias("_pages")))
    counts = (distinct_pages.select("_host", "_copies", F.explode("_keys").alias("_key")).distinct()
              .groupBy("_host", "_key").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= min(min_pages, FEW_PAGES)))
    common = (F.col("_n") >= min_pages) & (F.col("_n") > ratio * F.col("_pages"))
    on_nearly_all = (F.col("_n") >= FEW_PAGES) & (F.col("_n") >= NEARLY_ALL * F.col("_pages"))
    return (counts.join(totals, counts["_host"].eqNullSafe(totals["_host"]))
            .where(common | on_nearly_all)
            .groupBy(counts["_host"]).agg(F.collect_list("_key").alias("_drop")))


def drop_boilerplate(pages: DataFrame, host: str, ratio: float = RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text``; all other columns are unchanged.

    Lines are compared without surrounding spaces; blank lines always stay.  A
    page with nothing but boilerplate keeps its text: it is a copy of a page,
    which document deduplication handles.  Pages without a host form one site.
    A null text stays null; repeated rows each stay; an empty input gives an
    empty result.
    """
    drop = stored(boilerplate(pages, host, ratio, min_pages), "boilerplate")
    lines = drop.agg(F.sum(F.size("_drop"))).first()[0] or 0
    if lines <= BROADCAST_LINES:
        joined = pages.join(F.broadcast(drop), F.col(host).eqNullSafe(F.col("_host")), "left")
    else:
        spread = F.pmod(F.xxhash64("text"), F.lit(SPREAD))
        copies = drop.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        joined = (pages.withColumn("_spread", spread)
                  .join(copies, F.col(host).eqNullSafe(F.col("_host")) & (F.col("_spread") == F.col("_part")), "left"))
    kept = F.filter(_lines(F.col("text")),
                    lambda line: (F.trim(line) == "") | ~F.array_contains("_drop", _line_key(line)))
    left = F.array_join(kept, "\n")
    text = F.when(F.col("_drop").isNull() | (F.trim(F.translate(left, "\n\r\t", "")) == ""), F.col("text")).otherwise(left)
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in pages.columns])

"""Warehouse integrity jobs: the declared rules checked over every table.

Each ``check_*`` job runs one kind of rule over all tables it applies to and
returns ``(table_name, rule, row_key)`` violations.
:func:`warehouse_quality_report` runs them all, writes the detail and counts
violations per table and rule.  The other jobs check the links between fact
tables, which the warehouse does not declare as references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.operators import quality as q
from jobmart.operators.rows import broadcast_if_small
from jobmart.session import checkpoint_root
from jobmart.sources.schema import (
    ACCOUNTS,
    CALENDAR,
    INVOICES,
    JOBS,
    LOCATIONS,
    QUOTES,
    RUNS,
    SHIPMENTS,
    SOURCE_TABLES,
    SPECS,
)
from jobmart.sources.tables import Warehouse

FACT_TABLES = [QUOTES, JOBS, RUNS, SHIPMENTS, INVOICES]

# Declared unique column sets besides the first column: table, columns.
UNIQUE_RULES = [
    (LOCATIONS, ["location_name"]),
    (CALENDAR, ["time_year", "time_month", "time_day"]),
    (QUOTES, ["job_id"]),
]

# Customer columns of the facts, which a deleted customer must not appear in.
CUSTOMER_COLUMNS = [
    (QUOTES, "cust_id"), (JOBS, "cust_id_ordered_by"), (RUNS, "cust_id_ordered_by"),
    (SHIPMENTS, "cust_id_ship_to"), (INVOICES, "cust_key"),
]

# Links between fact tables: child table, column, parent table, parent key.
FACT_LINKS = [
    (QUOTES, "job_id", JOBS, "job_id"),
    (RUNS, "job_id", JOBS, "job_id"),
    (SHIPMENTS, "sub_job_id", RUNS, "sub_job_id"),
    (SHIPMENTS, "invoice_id", INVOICES, "invoice_id"),
]


def check_not_null(wh: Warehouse) -> DataFrame:
    """Nulls in required columns of every table."""
    return q.union_all([q.check_not_null(wh.table(t), SPECS[t]) for t in SOURCE_TABLES])


def check_primary_key(wh: Warehouse) -> DataFrame:
    """First-column values held by more than one row, per table, with the number of copies."""
    return q.union_all([q.check_primary_key(wh.table(t), SPECS[t]) for t in SOURCE_TABLES])


def check_unique(wh: Warehouse) -> DataFrame:
    """Repeats of location name, calendar date and a lead's converted job id."""
    return q.union_all([q.check_unique(wh.table(t), t, SPECS[t].key, cols) for t, cols in UNIQUE_RULES])


def _parent_keys(wh: Warehouse) -> dict[str, DataFrame]:
    parents = {name for t in FACT_TABLES for name in SPECS[t].references.values()}
    return {name: wh.table(name).select(SPECS[name].key) for name in parents}


def check_foreign_key(wh: Warehouse) -> DataFrame:
    """Non-null references from the facts to dimensions with no parent row."""
    parents = _parent_keys(wh)
    return q.check_foreign_keys([(wh.table(t), SPECS[t]) for t in FACT_TABLES], parents)


def check_email(wh: Warehouse) -> DataFrame:
    """Customers whose e-mail address has no e-mail-like part."""
    return q.check_email(wh.table(ACCOUNTS), ACCOUNTS, "cust_key", "e_mail_address")


def check_domain(wh: Warehouse) -> DataFrame:
    """Over-long text and decimals too large for their declared type."""
    tables = [t for t in SOURCE_TABLES if SPECS[t].max_length or SPECS[t].decimal_limit]
    return q.union_all([q.check_domain(wh.table(t), SPECS[t]) for t in tables])


def all_violations(wh: Warehouse) -> DataFrame:
    """Every check's violations as ``(table_name, rule, row_key)``."""
    return q.union_all([
        check_not_null(wh), check_primary_key(wh).select(*q.VIOLATION_COLUMNS), check_unique(wh),
        check_foreign_key(wh), check_email(wh), check_domain(wh)])


def warehouse_quality_report(wh: Warehouse, detail_path: str | None = None) -> DataFrame:
    """Violations counted per table and rule; the detail rows are written to ``detail_path``.

    The counts are taken from the written detail, so the report and the
    detail always agree and the checks run once.
    """
    detail = all_violations(wh)
    if detail_path is not None:
        detail.write.mode("overwrite").parquet(detail_path)
        detail = wh.spark.read.parquet(detail_path)
    return (detail.groupBy("table_name", "rule")
            .agg(F.count(F.lit(1)).cast("bigint").alias("violations")))


def customer_references(wh: Warehouse, keys: DataFrame) -> DataFrame:
    """Requested ``cust_key`` values that some fact row refers to (distinct)."""
    wanted = broadcast_if_small(keys.select("cust_key").distinct())
    hits = [wh.table(t).select(F.col(c).alias("cust_key")).join(wanted, "cust_key", "left_semi")
            for t, c in CUSTOMER_COLUMNS]
    return q.union_all(hits).distinct()


def cascade_delete_customers(wh: Warehouse, keys: DataFrame, out_path: str | None = None) -> DataFrame:
    """Delete the requested customers unless any fact still refers to one; all or nothing.

    Returns one row per requested key: ``exists``, ``referenced`` and
    ``deleted``.  When nothing blocks the delete and ``out_path`` is given, the
    remaining customers are written there as the new accounts table; the
    input table is never overwritten.  When blocked, nothing is written.  The
    keys and their status are checkpointed, as several steps read them.
    """
    checkpoint_root(wh.spark)
    requested = keys.select(F.col("cust_key").cast("bigint")).distinct().checkpoint()
    accounts = wh.table(ACCOUNTS)
    existing = accounts.select("cust_key").join(broadcast_if_small(requested), "cust_key", "left_semi") \
        .distinct().withColumn("exists", F.lit(True))
    referenced = customer_references(wh, requested).withColumn("referenced", F.lit(True))
    status = (requested.join(existing, "cust_key", "left").join(referenced, "cust_key", "left")
              .select("cust_key", F.coalesce("exists", F.lit(False)).alias("exists"),
                      F.coalesce("referenced", F.lit(False)).alias("referenced")))
    status = status.checkpoint()
    blocked = status.where(F.col("referenced")).limit(1).count() > 0
    result = status.withColumn("deleted", F.col("exists") & F.lit(not blocked))
    if not blocked and out_path is not None:
        remaining = accounts.join(broadcast_if_small(requested), "cust_key", "left_anti")
        remaining.write.mode("overwrite").parquet(out_path)
    return result


def inactive_customers(wh: Warehouse) -> DataFrame:
    """Customers no fact row refers to: the usual candidates for deletion."""
    used = q.union_all([wh.table(t).select(F.col(c).alias("cust_key")) for t, c in CUSTOMER_COLUMNS])
    return wh.table(ACCOUNTS).select("cust_key").join(used.distinct(), "cust_key", "left_anti")


def subjob_count_mismatch(wh: Warehouse) -> DataFrame:
    """Jobs whose number of production runs differs from the number of sub-jobs they state."""
    runs = (wh.table(RUNS).where(F.col("job_id").isNotNull()).groupBy("job_id")
            .agg(F.countDistinct("sub_job_id").alias("_runs")))
    jobs = wh.table(JOBS).select("job_id", "number_of_subjobs")
    return (jobs.join(runs, "job_id", "left")
            .select("job_id", "number_of_subjobs",
                    F.coalesce("_runs", F.lit(0)).cast("bigint").alias("runs_found"))
            .where(F.col("runs_found") != F.col("number_of_subjobs")))


def orphan_fact_links(wh: Warehouse) -> DataFrame:
    """Per link between facts, the number of distinct child rows pointing to no parent."""
    counts = [q.orphan_count(wh.table(child), SPECS[child].key, col,
                             wh.table(parent).select(pkey))
              .select(F.lit(f"{child}.{col}").alias("link"), "orphans")
              for child, col, parent, pkey in FACT_LINKS]
    return q.union_all(counts).where(F.col("orphans") > 0)


def shipment_packing_check(wh: Warehouse) -> DataFrame:
    """Shipments whose full boxes x units per box plus the partial box differ from the units shipped.

    A shipment without a partial box has a null partial quantity.  Re-sent
    copies report once.
    """
    ships = wh.table(SHIPMENTS)
    packed = (F.col("boxes") * F.col("quantity_per_box")
              + F.coalesce(F.col("quantity_per_partial_box"), F.lit(0)))
    bad = F.when(packed != F.col("actual_quantity"), F.lit("packing:actual_quantity"))
    return q._violations(ships, SHIPMENTS, SPECS[SHIPMENTS].key, [bad])

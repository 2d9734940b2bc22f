"""Loading the warehouse so that only rows that keep every declared rule get in.

Parquet enforces no constraints, so each row gets the list of rules it breaks
before it is written.  Dimensions are loaded first: a fact may only refer to
rows that were let in, so a refused customer or calendar day takes the facts
that need it along.  Refused rows are kept whole, with their reasons, beside
the table, so that they can be mended and loaded again.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from jobmart.operators import quality as q
from jobmart.operators.rows import row_count_at_most
from jobmart.plans.integrity import UNIQUE_RULES
from jobmart.session import checkpoint_root
from jobmart.sources.commits import batch_table_path, is_committed, record_commit, write_batch_table
from jobmart.sources.schema import ACCOUNTS, CHANGES, SOURCE_TABLES, SPECS, TableSpec
from jobmart.sources.tables import Warehouse

LOADED_TABLES = [t for t in SOURCE_TABLES if t != CHANGES]
REPORT = "load_report"
LOAD = "checked"
# A value is frequent when it has more than this share of a table's references; there are at most 10,000 such values.
HOT_SHARE = 1e-4
# Rows in which one task looks for copies, about 100 bytes each.
ROWS_PER_TASK = 500_000


def _without_copies(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct ``rows``, in as many partitions as they need, so that a task's memory does not grow with the table."""
    return rows.repartition(rows.count() // ROWS_PER_TASK + 1, *columns).distinct()


def _spread(spec: TableSpec, columns: list[str], alone: Column) -> Column:
    """A second join key: a hash of the join's ``columns``, or of the whole row where it is ``alone``.

    Rows that cannot have a partner (null keys, say) would all meet in one task
    of a left join; with a hash of their own they are spread over all tasks.
    """
    return F.when(alone, F.xxhash64(*spec.columns)).otherwise(F.xxhash64(*columns))


def _missing_parents(rows: DataFrame, spec: TableSpec, parents: dict[str, DataFrame], limit: int) -> DataFrame:
    """``rows`` with a flag ``_no_<column>`` for each reference without a parent.

    Small parents are looked up inside the scan.  For others, the distinct
    values are looked up, so a customer with a large share of the rows counts
    once, and only the failing values return to the rows.  If these are many,
    frequent values are still looked up inside the scan, so that no task gets
    all rows of one customer.
    """
    for column, parent in spec.references.items():
        keys = parents[parent].select(F.col(SPECS[parent].key).alias(column)).distinct()
        flag = f"_no_{column}"
        if row_count_at_most(keys, limit):
            found = rows.join(F.broadcast(keys.withColumn("_found", F.lit(True))), column, "left")
            rows = found.withColumn(flag, F.col(column).isNotNull() & F.col("_found").isNull()).drop("_found")
            continue
        values = (rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
                  .join(keys.withColumn("_found", F.lit(True)), column, "left")
                  .select(column, "_rows", F.col("_found").isNull().alias(flag)).checkpoint())
        failing = values.where(flag)
        if row_count_at_most(failing, limit):
            rows = rows.join(F.broadcast(failing.drop("_rows")), column, "left")
        else:
            frequent = F.col("_rows") > HOT_SHARE * values.agg(F.sum("_rows")).first()[0]
            hot = values.where(frequent).select(column, F.col(flag).alias("_hot"))
            rare = failing.where(~frequent).select(column, flag, F.xxhash64(column).alias("_spread"))
            rows = (rows.join(F.broadcast(hot), column, "left")
                    .withColumn("_spread", _spread(spec, [column], F.col(column).isNull() | F.col("_hot").isNotNull()))
                    .join(rare, [column, "_spread"], "left")
                    .withColumn(flag, F.coalesce("_hot", flag)).drop("_hot", "_spread"))
        rows = rows.withColumn(flag, F.coalesce(flag, F.lit(False)))
    return rows


def broken_rules(rows: DataFrame, spec: TableSpec, parents: dict[str, DataFrame], limit: int) -> DataFrame:
    """Distinct ``rows`` with ``rules``, the ascending names of the declared rules that each row breaks.

    A unique value belongs to the row with the smallest first column among
    those that break no other rule; later rows with that value break the rule.
    """
    rules = q.not_null_rules(spec) + q.domain_rules(spec)
    if spec.name == ACCOUNTS:
        rules.append(q.email_rule("e_mail_address"))
    rules += [F.when(F.col(f"_no_{c}"), F.lit(f"foreign_key:{c}")) for c in spec.references]
    checked = (_missing_parents(_without_copies(rows, spec.columns), spec, parents, limit)
               .select(*spec.columns, F.array_compact(F.array(*rules)).alias("rules")))
    for columns in (cols for table, cols in UNIQUE_RULES if table == spec.name):
        checked = checked.checkpoint()
        claims = (checked.dropna(subset=columns).groupBy(*columns)
                  .agg(F.count(F.lit(1)).alias("_claims"), F.min(F.when(F.size("rules") == 0, F.col(spec.key))).alias("_owner"))
                  .where("_claims > 1").select(*columns, "_owner", F.xxhash64(*columns).alias("_spread")))
        unclaimed = reduce(or_, [F.col(c).isNull() for c in columns])
        name = "unique:" + ",".join(columns)
        checked = (checked.withColumn("_spread", _spread(spec, columns, unclaimed)).join(claims, [*columns, "_spread"], "left")
                   .withColumn("rules", F.when(F.col(spec.key) > F.col("_owner"), F.array_append("rules", F.lit(name)))
                               .otherwise(F.col("rules")))
                   .select(*spec.columns, "rules"))
    return checked.withColumn("rules", F.array_sort("rules"))



def _read(wh: Warehouse, out_root: str, table: str, status: str, *more: str) -> DataFrame:
    """Kept or quarantined rows of a table; an empty frame when there are none."""
    schema = StructType([*SPECS[table].schema, StructField("rules", ArrayType(StringType())), StructField("status", StringType())])
    whole = wh.spark.read.schema(schema).parquet(batch_table_path(out_root, LOAD, table))
    return whole.where(F.col("status") == status).select(*SPECS[table].columns, *more)


def checked_warehouse(wh: Warehouse, out_root: str) -> Warehouse:
    """The tables as loaded under ``out_root``: rows that keep every rule."""
    if not is_committed(wh.spark, out_root, LOAD):
        raise ValueError(f"no finished load in {out_root}")
    return Warehouse.from_frames(wh.spark, {t: _read(wh, out_root, t, "kept") for t in LOADED_TABLES})


def quarantined_rows(wh: Warehouse, out_root: str, table: str) -> DataFrame:
    """The refused rows of a table, whole, with their ``rules``."""
    return _read(wh, out_root, table, "quarantined", "rules")


def load_checked_warehouse(wh: Warehouse, out_root: str) -> DataFrame:
    """Write all tables under ``out_root``, refused rows apart, and return one row per refused row.

    Every table is written once, in a folder for kept and one for quarantined
    rows.  The load is published when all tables are written; a run that stopped
    midway starts again, and a published load is not repeated.  The stored
    ``load_report`` tells per table the rows read (copies included), kept and quarantined.

    Returns ``table_name``, ``row_key`` (the row's first column) and ``rules``.
    """
    checkpoint_root(wh.spark)
    if not is_committed(wh.spark, out_root, LOAD):
        kept: dict[str, DataFrame] = {}
        for table in LOADED_TABLES:
            checked = broken_rules(wh.table(table), SPECS[table], kept, wh.broadcast_rows)
            (checked.withColumn("status", F.when(F.size("rules") == 0, "kept").otherwise("quarantined"))
             .write.mode("overwrite").partitionBy("status").parquet(batch_table_path(out_root, LOAD, table)))
            kept[table] = _read(wh, out_root, table, "kept")
        write_batch_table(_report(wh, out_root), out_root, LOAD, REPORT)
        record_commit(wh.spark, out_root, LOAD, [*LOADED_TABLES, REPORT])
    return q.union_all([quarantined_rows(wh, out_root, t).select(
        F.lit(t).alias("table_name"), F.col(SPECS[t].key).alias("row_key"), "rules") for t in LOADED_TABLES])


def _report(wh: Warehouse, out_root: str) -> DataFrame:
    """``table_name``, ``rows_read``, ``kept`` and ``quarantined`` per table."""
    counted = [frame.select(F.lit(t).alias("table_name"), F.lit(kind).alias("kind"))
               for t in LOADED_TABLES
               for kind, frame in (("rows_read", wh.table(t)), ("kept", _read(wh, out_root, t, "kept")),
                                   ("quarantined", _read(wh, out_root, t, "quarantined")))]
    return (q.union_all(counted).groupBy("table_name").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in ("rows_read", "kept", "quarantined")]))


def load_report(wh: Warehouse, out_root: str) -> DataFrame:
    """The stored report of a finished load."""
    return wh.spark.read.parquet(batch_table_path(out_root, LOAD, REPORT))

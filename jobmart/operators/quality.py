"""Set-based data-quality checks.

Parquet tables do not enforce keys, references or checks, so each declared
rule runs as a job over whole tables.  Every check returns violations as
``(table_name, rule, row_key)`` -- ``row_key`` being the row's first column --
and an empty result means the table is valid.  Identical repeated rows report
once.

The checks are built to survive skew: reference and uniqueness checks first
reduce a column to its distinct values (partial aggregation turns a value held
by a third of all rows into one row), decide on those, and only then go back
to the rows that hold a failing value.  The failing values are usually few;
adaptive execution measures them at run time and broadcasts them when they
are small, so no extra counting pass is spent on them here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.operators.rows import BROADCAST_ROW_LIMIT, row_count_at_most
from jobmart.sources.schema import TableSpec

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def _violations(df: DataFrame, table: str, key: str, rules: list[Column]) -> DataFrame:
    """Rows of ``df`` exploded into one violation per non-null rule name."""
    if not rules:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, row_key bigint")
    return (df.select(F.col(key).cast("bigint").alias("row_key"),
                      F.explode(F.array_compact(F.array(*rules))).alias("rule"))
            .select(F.lit(table).alias("table_name"), "rule", "row_key")
            .distinct())


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_rules(spec: TableSpec) -> list[Column]:
    """For each required column the name of its rule, ``not_null:<column>``, where the row breaks it, else null."""
    return [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.required]


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Nulls in the required columns, in one scan."""
    return _violations(df, spec.name, spec.key, not_null_rules(spec))


def check_primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """First-column values held by two or more rows, with the number of rows holding each."""
    key = spec.key
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(spec.name).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                    F.col(key).cast("bigint").alias("row_key"),
                    F.col("copies").cast("bigint").alias("copies")))


def check_unique(df: DataFrame, table: str, key: str, cols: list[str]) -> DataFrame:
    """Rows whose values in ``cols`` (all non-null) are shared with another row.

    Comparison is exact.  Repeated values are found by one aggregate and the
    rows holding them are picked up by a join on those values.
    """
    rule = "unique:" + ",".join(cols)
    present = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    shared = (present.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    hits = present.join(shared, cols, "left_semi")
    return (hits.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                        F.col(key).cast("bigint").alias("row_key")).distinct())


def check_foreign_keys(children: list[tuple[DataFrame, TableSpec]],
                       parents: dict[str, DataFrame]) -> DataFrame:
    """Non-null references with no parent row, for several tables in one pass.

    ``children`` pairs each table's rows with its spec, whose ``references``
    map a checked column to a parent table; ``parents`` maps a parent table
    name to a one-column frame of its keys.  Parents within the broadcast bound
    are looked up inside the scan, so their references are never shuffled.  For
    larger parents the distinct ``(parent, value)`` pairs of all tables meet the
    keys in one anti join, so a value that many rows share is looked up once, and
    the few failing pairs return to their rows.  Rule: ``foreign_key:<column>``.
    """
    checked = [(child, spec) for child, spec in children if spec.references]
    if not checked:
        return children[0][0].sparkSession.createDataFrame(
            [], "table_name string, rule string, row_key bigint")
    small = {name for name, keys in parents.items() if row_count_at_most(keys, BROADCAST_ROW_LIMIT)}

    def pairs(names: set[str]) -> DataFrame | None:
        """References to the named parents, one row each."""
        frames = []
        for child, spec in checked:
            refs = [F.struct(F.lit(c).alias("column"), F.lit(p).alias("parent"), F.col(c).cast("bigint").alias("value"))
                    for c, p in spec.references.items() if p in names]
            if refs:
                frames.append(child.select(F.lit(spec.name).alias("table_name"),
                                           F.col(spec.key).cast("bigint").alias("row_key"),
                                           F.explode(F.array(*refs)).alias("_p"))
                              .select("table_name", "row_key", "_p.*").where(F.col("value").isNotNull()))
        return union_all(frames) if frames else None

    def keys(names: set[str]) -> DataFrame:
        return union_all([parents[n].select(F.lit(n).alias("parent"), F.col(parents[n].columns[0]).cast("bigint").alias("value"))
                          for n in sorted(names)]).distinct()

    on, found = ["parent", "value"], []
    if (near := pairs(small)) is not None:
        found.append(near.join(F.broadcast(keys(small)), on, "left_anti"))
    large = set(parents) - small
    if (far := pairs(large)) is not None:
        failing = far.select(*on).distinct().join(keys(large), on, "left_anti")
        found.append(far.join(failing, on, "left_semi"))
    return (union_all(found)
            .select("table_name", F.concat(F.lit("foreign_key:"), F.col("column")).alias("rule"), "row_key")
            .distinct())


def check_foreign_key(child: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """:func:`check_foreign_keys` for one table."""
    return check_foreign_keys([(child, spec)], parents)


# E-mail-like part: name characters, '@', domain characters, a dot and 2-4 letters; any case.
EMAIL_PATTERN = r"(?i)[A-Z0-9._%-]+@[A-Z0-9._%-]+\.[A-Z]{2,4}"


def email_rule(col: str) -> Column:
    """``email`` where an address contains no e-mail-like part (unanchored search), else null; null fails."""
    return F.when(F.col(col).isNull() | ~F.col(col).rlike(EMAIL_PATTERN), F.lit("email"))


def check_email(df: DataFrame, table: str, key: str, col: str) -> DataFrame:
    """Rows whose address breaks :func:`email_rule`."""
    return _violations(df, table, key, [email_rule(col)])


def domain_rules(spec: TableSpec) -> list[Column]:
    """Names of the rules against over-long text and too many integer digits, where the row breaks them, else null."""
    rules = [F.when(F.length(c) > n, F.lit(f"too_long:{c}")) for c, n in spec.max_length.items()]
    return rules + [F.when(F.abs(F.col(c)) >= F.lit(10 ** (p - s)), F.lit(f"overflow:{c}"))
                    for c, (p, s) in spec.decimal_limit.items()]


def check_domain(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Text longer than its declared length and decimals with more integer digits than declared."""
    return _violations(df, spec.name, spec.key, domain_rules(spec))


def orphan_count(child: DataFrame, row_id: str, col: str, parent_keys: DataFrame) -> DataFrame:
    """One row ``orphans``: distinct child rows whose non-null ``col`` no parent holds."""
    values = child.where(F.col(col).isNotNull()).select(col).distinct()
    missing = values.join(parent_keys.select(F.col(parent_keys.columns[0]).alias(col)).distinct(),
                          col, "left_anti")
    rows = child.join(missing, col, "left_semi")
    return rows.agg(F.countDistinct(row_id).cast("bigint").alias("orphans"))

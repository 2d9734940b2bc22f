"""Bounded training samples that do not depend on how the data is partitioned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_class(rows: DataFrame, label: str, key: Column, size: int, weight: str | None = None) -> DataFrame:
    """About ``size`` rows in equal shares per value of ``label``, chosen by a hash of ``key``.

    Classes with fewer rows than their share are taken whole.  ``label`` must
    have few values (languages, grades).

    With ``weight``, a column of that name tells how many rows each chosen row
    stands for, so that the classes keep their shares; one that ``rows`` already
    has is carried on.
    """
    if weight and weight not in rows.columns:
        rows = rows.withColumn(weight, F.lit(1.0))
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0)
    share = size / len(counts)
    rates = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, min(share / n, 1.0))])
    chosen = rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < rates[F.col(label)] * (1 << 20))
    return chosen.withColumn(weight, F.col(weight) / rates[F.col(label)]) if weight else chosen

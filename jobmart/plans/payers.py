"""Finding the customer behind a payment by the payer's name and city, misspellings included.

Two texts at most two changes apart share at least one of three parts in the same
order, moved by at most two places; without that part, the same holds for what
is left.  Both parts together, with the text's length, are a key that a payment
and its customer have in common, so only texts with a common key are compared.
Two parts make keys selective even where many names share a word such as "bank".
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from jobmart.plans.sales import name_form_udf
from jobmart.session import checkpoint_root
from jobmart.sources.schema import ACCOUNTS, PAYMENTS
from jobmart.sources.tables import Warehouse

CHANGES = 2
_DEPTH = 2


def _parts(length: int) -> Iterator[tuple[int, int]]:
    """Start and end of the parts of a text, one more than the changes allowed."""
    for i in range(CHANGES + 1):
        yield i * length // (CHANGES + 1), (i + 1) * length // (CHANGES + 1)


def own_keys(text: str, depth: int = _DEPTH) -> list[str]:
    """Keys of a text that others are compared with."""
    if not depth:
        return [""]
    return [f"{len(text)}.{i}{text[a:b]}\n{key}" for i, (a, b) in enumerate(_parts(len(text)))
            for key in own_keys(text[:a] + text[b:], depth - 1)]


def near_keys(text: str, length: int | None = None, depth: int = _DEPTH) -> set[str]:
    """All keys that a text within the allowed changes, of ``length`` if given, can have in common with this one."""
    if not depth:
        return {""}
    if length is None:
        return set().union(*(near_keys(text, n, depth) for n in range(max(len(text) - CHANGES, 0), len(text) + CHANGES + 1)))
    longer, keys = len(text) - length, set()
    for i, (a, b) in enumerate(_parts(length)):
        for moved in range(-CHANGES, CHANGES + 1):
            start, end = a + moved, b + moved
            if abs(moved) + abs(longer - moved) <= CHANGES and 0 <= start and end <= len(text):
                keys |= {f"{length}.{i}{text[start:end]}\n{key}"
                         for key in near_keys(text[:start] + text[end:], length - (b - a), depth - 1)}
    return keys


@pandas_udf(ArrayType(StringType()))
def _own_keys(texts: pd.Series) -> pd.Series:
    return texts.map(own_keys)


@pandas_udf(ArrayType(StringType()))
def _near_keys(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: list(near_keys(text)))


def _party(name: str, city: str):
    return name_form_udf(F.concat(F.coalesce(name, F.lit("")), F.lit(" "), F.coalesce(city, F.lit(""))))


def identify_payers(wh: Warehouse) -> DataFrame:
    """``payment_id``, ``cust_key`` and ``distance`` of payments without a customer that have an account within two changes.

    Case, accents and spacing do not matter.  The nearest account counts, then
    the lowest key.  Each text is looked up once, however many payments have it,
    and texts that an account has exactly are not compared with others.
    """
    checkpoint_root(wh.spark)
    payments = (wh.rows(PAYMENTS, where=F.col("cust_key").isNull())
                .select("payment_id", _party("payer_name", "payer_city").alias("text")).checkpoint())
    accounts = (wh.table(ACCOUNTS).select("cust_key", _party("cust_name", "city").alias("account"))
                .groupBy("account").agg(F.min("cust_key").alias("cust_key")).checkpoint())
    texts = payments.select("text").distinct().join(accounts.withColumnRenamed("account", "text"), "text", "left")
    same = texts.where("cust_key is not null").withColumn("distance", F.lit(0))
    pairs = (texts.where("cust_key is null").select("text", F.explode(_near_keys("text")).alias("key"))
             .select("text", F.xxhash64("key").alias("key"))
             .join(accounts.select("account", "cust_key", F.explode(_own_keys("account")).alias("key"))
                   .select("account", "cust_key", F.xxhash64("key").alias("key")), "key"))
    distance = F.levenshtein("text", "account", CHANGES)
    near = (pairs.select("text", "cust_key", distance.alias("distance")).where("distance >= 0").groupBy("text")
            .agg(F.min(F.struct("distance", "cust_key")).alias("best")).select("text", "best.cust_key", "best.distance"))
    return (payments.join(same.unionByName(near), "text")
            .select("payment_id", "cust_key", F.col("distance").cast("bigint").alias("distance")))

"""Settling invoices with customers' payments and credit notes.

Money flows in two steps: each invoice first takes the payments that name it,
then each customer's account, with what is left, settles the oldest invoices
still open.  Both are running sums.  A customer with a tenth of all invoices is
summed per due day first, so its invoices spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.session import checkpoint_root
from jobmart.sources.schema import INVOICES, PAYMENTS
from jobmart.sources.tables import Warehouse

_MONEY = "decimal(38,2)"


def _within(amount, before, limit):
    """The part of ``amount`` that fits under ``limit`` after ``before`` was taken from it."""
    return F.greatest(F.least(amount, limit - before), F.lit(0)).cast(_MONEY)


def _before(by: list[str], order: list[str], amount: str):
    window = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(window), F.lit(0)).cast(_MONEY)


def named_payments(wh: Warehouse, invoices: DataFrame) -> DataFrame:
    """Valid payments with ``used``, the part that the invoice they name takes."""
    payments = (wh.rows(PAYMENTS, where=F.col("returned_date").isNull() & (F.col("paid_amount") > 0))
                .select("payment_id", "cust_key", "invoice_id", "paid_date", "paid_amount"))
    naming = payments.where("invoice_id is not null").join(
        invoices.select("invoice_id", "invoice_amount"), "invoice_id", "left")
    taken = naming.withColumn("used", _within(F.col("paid_amount"), _before(["invoice_id"], ["paid_date", "payment_id"], "paid_amount"),
                                              F.coalesce("invoice_amount", F.lit(0)))).drop("invoice_amount")
    return taken.unionByName(payments.where("invoice_id is null").withColumn("used", F.lit(0).cast(_MONEY)))


def apply_payments(wh: Warehouse, out_path: str) -> DataFrame:
    """What each invoice was paid, directly and from its customer's account, and what it still owes.

    Lines with a positive amount are invoices, others credit notes.  Returned
    and empty payments do not count.  The money left over per customer is
    written to ``out_path``/customer_credit, and left-over payments without a
    customer to ``out_path``/unassigned.
    """
    checkpoint_root(wh.spark)
    lines = wh.rows(INVOICES).select("invoice_id", "cust_key", "invoice_amount", "invoice_due_date")
    invoices = lines.where("invoice_amount > 0")
    payments = named_payments(wh, invoices).checkpoint()
    left = (F.col("paid_amount") - F.col("used")).cast(_MONEY)
    paid = payments.where("used > 0").groupBy("invoice_id").agg(F.sum("used").cast(_MONEY).alias("paid_amount"))
    notes = lines.where("invoice_amount <= 0").select("cust_key", (-F.col("invoice_amount")).cast(_MONEY).alias("money"))
    accounts = (payments.where("cust_key is not null").select("cust_key", left.alias("money")).unionByName(notes)
                .groupBy("cust_key").agg(F.sum("money").cast(_MONEY).alias("money")))

    owing = (invoices.join(paid, "invoice_id", "left").withColumn("paid_amount", F.coalesce("paid_amount", F.lit(0).cast(_MONEY)))
             .withColumn("owed", (F.col("invoice_amount") - F.col("paid_amount")).cast(_MONEY)).checkpoint())
    days = (owing.groupBy("cust_key", "invoice_due_date").agg(F.sum("owed").alias("owed_that_day"))
            .withColumn("owed_before", _before(["cust_key"], ["invoice_due_date"], "owed_that_day"))
            .join(accounts, "cust_key", "left")
            .select("cust_key", "invoice_due_date", (F.coalesce("money", F.lit(0)) - F.col("owed_before")).cast(_MONEY).alias("money")))
    settled = (owing.join(days, ["cust_key", "invoice_due_date"])
               .withColumn("account_amount", _within(F.col("owed"), _before(["cust_key", "invoice_due_date"], ["invoice_id"], "owed"),
                                                     F.col("money")))
               .select("invoice_id", "cust_key", "invoice_amount", "paid_amount", "account_amount",
                       (F.col("owed") - F.col("account_amount")).cast(_MONEY).alias("open_amount")))
    settled.write.mode("overwrite").parquet(f"{out_path}/invoices")
    settled = wh.spark.read.parquet(f"{out_path}/invoices")

    spent = settled.groupBy("cust_key").agg(F.sum("account_amount").alias("spent"))
    credit = (F.col("money") - F.coalesce("spent", F.lit(0))).cast(_MONEY)
    (accounts.join(spent, "cust_key", "left").select("cust_key", credit.alias("credit")).where("credit > 0")
     .write.mode("overwrite").parquet(f"{out_path}/customer_credit"))
    (payments.where("cust_key is null").select("payment_id", "paid_date", "invoice_id", left.alias("unassigned")).where("unassigned > 0")
     .write.mode("overwrite").parquet(f"{out_path}/unassigned"))
    return settled

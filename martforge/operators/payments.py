"""Payments against order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators import current

TOLERANCE = "0.01"


def current_payments(raw_payments: DataFrame) -> DataFrame:
    """The newest row of each payment; exact copies count once."""
    return current.latest_per_key(raw_payments, ["order_id", "payment_sequential"], current.BATCH_ORDER)


def payment_differences(raw_payments: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Orders where what was paid and what the lines cost differ by more than a cent.

    Orders with payments only, or with lines only, are compared with zero. Amounts are compared as exact decimals.
    """
    paid = current_payments(raw_payments).groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    billed = fact_items.groupBy("order_id").agg(F.sum("item_gmv").alias("billed"))
    amount = lambda name: F.coalesce(F.col(name), F.lit(0).cast("decimal(18,2)"))
    both = paid.join(billed, "order_id", "full_outer").select(
        "order_id", amount("paid").alias("paid_value"), amount("billed").alias("billed_value")
    )
    diff = F.col("paid_value") - F.col("billed_value")
    found = both.withColumn("diff", diff).where(F.abs("diff") > F.lit(TOLERANCE).cast("decimal(3,2)"))
    return found.select("order_id", *(F.col(c).cast("double") for c in ("paid_value", "billed_value", "diff")))

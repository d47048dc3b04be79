"""Approximate statistics with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import year_month_of_key
from martforge.operators.marts import DAY

# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_orders_buyers(fact_items: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per purchase day with lines: approximate distinct orders and distinct buyers.

    Each day keeps two fixed-size sketches, merged across partitions, whatever
    the day's volume. Buyers are people (``customer_unique_id``) found through
    the customer key; a line whose customer is missing counts no buyer.
    """
    people = dim_customers.select("customer_key", "customer_unique_id")
    lines = fact_items.select(DAY, "order_id", "customer_key").join(people, "customer_key", "left")
    return lines.groupBy(DAY).agg(
        F.approx_count_distinct("order_id", DISTINCT_RSD).cast("long").alias("orders_approx"),
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("long").alias("buyers_approx"),
    )


def delivery_days_quantiles(fact_orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders and approximate median, 90th and 99th percentile of delivery days.

    Returned values are always observed delivery-day values.
    """
    delivered = fact_orders.where(F.col("delivery_days").isNotNull())
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        delivered.groupBy(year_month_of_key(DAY).alias("year_month"))
        .agg(F.count(F.lit(1)).alias("delivered_orders"), q.alias("__q"))
        .select(
            "year_month", "delivered_orders",
            *[F.col("__q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
        )
    )

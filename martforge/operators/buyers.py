"""Buyers over time: who comes back, and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import year_month_of_key
from martforge.operators.marts import DAY


def months_between_keys(earlier: Column, later: Column) -> Column:
    """Whole calendar months from one ``yyyymm`` number to another."""
    number = lambda key: F.floor(key / 100) * 12 + key % 100
    return number(later) - number(earlier)


def cohort_retention(agg_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: buyers, returning buyers, orders and sales.

    A buyer is the person behind several customer ids. Orders without a known buyer or a purchase
    day are left out. Orders are summed per buyer and month first, so a busy buyer is no burden.
    """
    people = dim_customers.where("customer_unique_id is not null").select("customer_key", "customer_unique_id")
    months = (
        agg_orders.where(F.col(DAY).isNotNull()).select("customer_key", year_month_of_key(DAY).alias("month"), "order_gmv")
        .join(people, "customer_key")
        .groupBy("customer_unique_id", "month")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_gmv").alias("gmv"))
    )
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    active = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", months_between_keys(F.col("cohort_month"), F.col("month")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders_cnt"), F.sum("gmv").alias("gmv_sum"))
    )
    # every buyer of a cohort is active in its first month
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", size).select(
        "cohort_month", F.col("months_since").cast("long"), "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"), "orders_cnt", "gmv_sum",
    )

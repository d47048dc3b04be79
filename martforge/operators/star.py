"""Star schema: three entity dimensions, the calendar, and the two facts.

Facts never look up a dimension: they hash the same natural key the dimension
hashes, so no join to a (growing) dimension table is needed to attach keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martforge.functions import (
    CALENDAR_END,
    CALENDAR_START,
    calendar_names,
    calendar_parts,
    date_key,
    date_spine,
    day_diff,
    delivery_flags,
    period_starts,
    sunday_week_of_year,
    surrogate_key,
    timestamp_to_date,
)


DIM_DATE_COLUMNS = (
    "date_key", "date_day", "year", "quarter", "month", "month_name", "day", "week_of_year",
    "day_of_week", "day_name", "is_weekend", "month_start_date", "week_start_date",
    "quarter_start_date", "year_start_date",
)


def dim_customers(customers_latest: DataFrame) -> DataFrame:
    """Current customers keyed by a hash of ``customer_id`` (not of the person id)."""
    return customers_latest.select(surrogate_key("customer_id").alias("customer_key"), "*")


def dim_sellers(sellers_latest: DataFrame) -> DataFrame:
    """Current sellers keyed by a hash of ``seller_id``; invalid state codes are kept."""
    return sellers_latest.select(surrogate_key("seller_id").alias("seller_key"), "*")


def dim_products(products_latest: DataFrame) -> DataFrame:
    """Current products keyed by a hash of ``product_id``; categories stay untranslated."""
    return products_latest.select(surrogate_key("product_id").alias("product_key"), "*")


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    Weeks start on Sunday: ``week_of_year`` counts Sundays (days before the
    year's first Sunday are week 0), ``day_of_week`` is 1 for Sunday, and
    ``week_start_date`` is the Sunday on or before the day.
    """
    days = spark.range(1).select(date_spine(start, end).alias("date_day"))
    d = F.col("date_day")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        *calendar_parts(d),
        *calendar_names(d),
        sunday_week_of_year(d).alias("week_of_year"),
        *period_starts(d),
    ).select(*DIM_DATE_COLUMNS)


def fact_orders(orders_latest: DataFrame, *kept: str) -> DataFrame:
    """One row per current order with date keys and date-based delivery metrics, then the columns ``kept``.

    Metrics compare calendar dates, never times of day: a delivery at 18:00 on
    the estimated day is on time. ``delivery_delay_days`` is estimated minus
    delivered, so a positive value means early.
    """
    purchased = timestamp_to_date("order_purchase_ts")
    approved = timestamp_to_date("order_approved_ts")
    delivered = timestamp_to_date("order_delivered_customer_ts")
    estimated = timestamp_to_date("order_estimated_delivery_ts")
    is_delivered, on_time = delivery_flags(delivered, estimated)
    return orders_latest.select(
        "order_id",
        surrogate_key("customer_id").alias("customer_key"),
        date_key(purchased).alias("order_purchase_date_key"),
        date_key(approved).alias("order_approved_date_key"),
        date_key(delivered).alias("order_delivered_customer_date_key"),
        date_key(estimated).alias("order_estimated_delivery_date_key"),
        "order_status",
        is_delivered.alias("is_delivered"),
        day_diff(delivered, purchased).alias("delivery_days"),
        day_diff(estimated, delivered).alias("delivery_delay_days"),
        on_time.alias("is_delivered_on_time"),
        *kept,
    )


def join_items_orders(
    items_latest: DataFrame, orders_latest: DataFrame, dropped: Observation | None = None
) -> DataFrame:
    """Current lines with their order's customer and purchase date; lines of unknown orders drop out.

    ``dropped`` receives their number (``lines``) from the same pass, once the result is written or collected.

    Both sides grow with the data, so the join is left to Catalyst and adaptive
    execution (sort-merge on ``order_id``, skew splitting if one order is hot).
    """
    orders = orders_latest.select("order_id", "customer_id", "order_purchase_dt")
    lines = items_latest.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_ts", "price", "freight_value"
    )
    if dropped is None:
        return lines.join(orders, "order_id", "inner")
    joined = lines.join(orders.withColumn("known", F.lit(True)), "order_id", "left")
    return joined.observe(dropped, F.count_if(F.col("known").isNull()).alias("lines")).where("known").drop("known")


def fact_order_items(
    items_latest: DataFrame, orders_latest: DataFrame, dropped: Observation | None = None
) -> DataFrame:
    """One row per current line of a known order, with hashed keys, date keys and GMV.

    ``item_gmv`` is price plus freight, NULL when either is NULL. ``dropped`` is passed to
    :func:`join_items_orders`.
    """
    joined = join_items_orders(items_latest, orders_latest, dropped)
    return joined.select(
        "order_id",
        "order_item_id",
        surrogate_key("product_id").alias("product_key"),
        surrogate_key("seller_id").alias("seller_key"),
        surrogate_key("customer_id").alias("customer_key"),
        date_key("order_purchase_dt").alias("order_purchase_date_key"),
        date_key(timestamp_to_date("shipping_limit_ts")).alias("shipping_limit_date_key"),
        F.lit(1).cast("long").alias("item_qty"),
        F.col("price").alias("item_price"),
        F.col("freight_value").alias("item_freight"),
        (F.col("price") + F.col("freight_value")).alias("item_gmv"),
    )


def orphan_order_items(items_latest: DataFrame, orders_latest: DataFrame) -> DataFrame:
    """Current lines whose order never arrived: exactly the lines the line fact drops."""
    return items_latest.join(orders_latest.select("order_id"), "order_id", "left_anti").select(
        "order_id", "order_item_id", "seller_id", "price", "load_date"
    )

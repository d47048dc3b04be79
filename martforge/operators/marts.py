"""KPI marts over the two facts.

Order-level flags (delivered, on time) and line-level measures live at
different grains. Each fact is aggregated on its own and the aggregates are
joined afterwards, so a flag is never multiplied by the order's line count.

Line measures are first summed per order (or per seller and order), which
turns the distinct order count into a plain row count, and lets the
aggregation reuse the ``order_id`` partitioning the line fact already has
after its join. Money is summed as exact decimals and cast to double at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions import safe_ratio, year_month_of_key, zero_fill

KPI_COLUMNS = (
    "orders_cnt", "items_cnt", "items_price_sum", "freight_sum", "gmv_sum",
    "avg_order_value", "avg_item_value", "delivered_orders_cnt", "on_time_orders_cnt", "on_time_rate",
)

DAY = "order_purchase_date_key"


def _line_sums() -> list[Column]:
    """Per-group sums of the four line measures; NULLs are skipped, all-NULL gives NULL."""
    return [
        F.sum("item_qty").alias("items_cnt"),
        F.sum("item_price").alias("items_price_sum"),
        F.sum("item_freight").alias("freight_sum"),
        F.sum("item_gmv").alias("gmv_sum"),
    ]


def _rollup_sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in ("items_cnt", "items_price_sum", "freight_sum", "gmv_sum")]


def _kpi_select(*keys: str) -> list[Column]:
    return [
        *[F.col(k) for k in keys],
        F.col("orders_cnt"),
        F.col("items_cnt"),
        F.col("items_price_sum").cast("double").alias("items_price_sum"),
        F.col("freight_sum").cast("double").alias("freight_sum"),
        F.col("gmv_sum").cast("double").alias("gmv_sum"),
        safe_ratio("gmv_sum", "orders_cnt").alias("avg_order_value"),
        safe_ratio("gmv_sum", "items_cnt").alias("avg_item_value"),
        F.col("delivered_orders_cnt"),
        F.col("on_time_orders_cnt"),
        safe_ratio("on_time_orders_cnt", "delivered_orders_cnt").alias("on_time_rate"),
    ]


def _delivery_counts() -> list[Column]:
    return [
        F.count_if(F.col("is_delivered")).alias("delivered_orders_cnt"),
        F.count_if(F.col("is_delivered_on_time")).alias("on_time_orders_cnt"),
    ]


def grouped_sum(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The four line measures summed per group (NULLs skipped, all-NULL gives NULL)."""
    return df.groupBy(*keys).agg(*_line_sums())


def conditional_counts(df: DataFrame, keys: Sequence[str], rows_name: str) -> DataFrame:
    """Per group: all rows, delivered rows and on-time rows (a NULL flag is not counted)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(rows_name), *_delivery_counts())


def distinct_seller_orders(fact_items: DataFrame) -> DataFrame:
    """Each distinct (seller, purchase month, order) with its summed line measures.

    One row per seller and order, so counting rows counts distinct orders, and
    an order's flags joined later count once per seller however many lines.
    """
    return grouped_sum(fact_items.withColumn("year_month", year_month_of_key(DAY)), ["seller_key", "year_month", "order_id"])


def left_join_item_totals(fact_orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Every order with its line totals; ``order_lines`` is NULL for an order without lines."""
    return fact_orders.join(totals, "order_id", "left")


def left_join_order_flags(seller_orders: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Seller-order rows with their order's delivered and on-time flags."""
    flags = fact_orders.select("order_id", "is_delivered", "is_delivered_on_time")
    return seller_orders.join(flags, "order_id", "left")


def drill_across(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of two aggregates of the same grain on their shared keys."""
    return left.join(right, list(keys), "left")


def order_line_totals(fact_items: DataFrame) -> DataFrame:
    """Line measures summed per order, plus the number of lines."""
    return fact_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("item_qty").alias("order_items_qty"),
        F.sum("item_price").alias("order_items_price"),
        F.sum("item_freight").alias("order_freight"),
        F.sum("item_gmv").alias("order_gmv"),
    )


def agg_orders(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Every order with its line totals; an order with no lines gets zeros and ``order_has_items`` false."""
    joined = left_join_item_totals(fact_orders, order_line_totals(fact_items))
    gmv = zero_fill("order_gmv")
    qty = zero_fill("order_items_qty")
    return joined.select(
        *fact_orders.columns,
        F.col("order_lines").isNotNull().alias("order_has_items"),
        qty.cast("long").alias("order_items_qty"),
        zero_fill("order_items_price").cast("double").alias("order_items_price"),
        zero_fill("order_freight").cast("double").alias("order_freight"),
        gmv.cast("double").alias("order_gmv"),
        safe_ratio(gmv, qty).alias("avg_gmv_per_item"),
    )


def sales_daily_lines(fact_items: DataFrame) -> DataFrame:
    """Line side of the daily mart: distinct orders and line sums per purchase day."""
    per_order = grouped_sum(fact_items, [DAY, "order_id"])
    return per_order.groupBy(DAY).agg(F.count(F.lit(1)).alias("orders_cnt"), *_rollup_sums())


def sales_daily_orders(fact_orders: DataFrame) -> DataFrame:
    """Order side of the daily mart: every order of the day, with or without lines."""
    return conditional_counts(fact_orders, [DAY], "orders_in_fact_cnt")


def agg_sales_daily(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Daily sales and delivery KPIs, one row per purchase day that has lines.

    A day whose orders all lack lines gets no row; on other days the delivery
    counts include line-less orders and may exceed ``orders_cnt``.
    """
    joined = drill_across(sales_daily_lines(fact_items), sales_daily_orders(fact_orders), [DAY])
    return joined.select(*_kpi_select(DAY), F.col("orders_in_fact_cnt"))


def agg_seller_monthly(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Monthly KPIs per seller; an order counts once for each seller that has lines in it.

    Lines are summed per (seller, month, order) first; each such row then picks
    up its order's delivery flags with one join on ``order_id``, and a final
    aggregation rolls them up to the seller-month. A hot seller is absorbed by
    the partial aggregation before the last shuffle.
    """
    flagged = left_join_order_flags(distinct_seller_orders(fact_items), fact_orders)
    monthly = (
        flagged.groupBy("seller_key", "year_month")
        .agg(F.count(F.lit(1)).alias("orders_cnt"), *_rollup_sums(), *_delivery_counts())
        .withColumn("year", (F.col("year_month") / 100).cast("long"))
        .withColumn("month", (F.col("year_month") % 100).cast("long"))
    )
    return monthly.select(*_kpi_select("year_month", "year", "month", "seller_key"))

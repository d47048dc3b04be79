"""Monthly sales, delivery and review figures per product category and customer state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import year_month_of_key
from martforge.operators.marts import DAY
from martforge.operators.reviews import order_scores


def sales_dashboard(
    fact_items: DataFrame, fact_orders: DataFrame, customers: DataFrame, products: DataFrame,
    translation: DataFrame, raw_reviews: DataFrame,
) -> DataFrame:
    """One row per purchase month, category and state; unknown ones are NULL and form groups of their own.

    Categories are in English where a translation exists. Lines are summed per order and category before
    the order's delivery flags and review score join them, so an order counts once per group.
    """
    english = translation.select("product_category_name", "product_category_name_english").distinct()
    named = products.join(english, "product_category_name", "left").select(
        "product_key", F.coalesce("product_category_name_english", "product_category_name").alias("category")
    )
    per_order = (
        fact_items.join(named, "product_key", "left")
        .groupBy("order_id", "customer_key", year_month_of_key(DAY).alias("year_month"), "category")
        .agg(F.sum("item_qty").alias("items"), F.sum("item_gmv").alias("gmv"))
    )
    delivery = fact_orders.select("order_id", "is_delivered", "is_delivered_on_time")
    states = customers.select("customer_key", "customer_state")
    known = per_order.join(delivery, "order_id", "left").join(order_scores(raw_reviews), "order_id", "left")
    return known.join(states, "customer_key", "left").groupBy("year_month", "category", "customer_state").agg(
        F.count(F.lit(1)).alias("orders_cnt"),
        F.sum("items").alias("items_cnt"),
        F.sum("gmv").cast("double").alias("gmv_sum"),
        F.count_if("is_delivered").alias("delivered_orders_cnt"),
        F.count_if("is_delivered_on_time").alias("on_time_orders_cnt"),
        F.avg("score").alias("avg_review_score"),
    )

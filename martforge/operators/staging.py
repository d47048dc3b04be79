"""Staging models: typed and cleaned raw rows, one output row per input row.

Nothing is filtered or de-duplicated here; every batch's rows pass through with
their four lineage columns, so the current-state step can choose between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import normalize_text, safe_timestamp, timestamp_to_date

LINEAGE_COLUMNS = ("load_date", "ingestion_ts", "source_file", "source_uri")

# Raw text column of each order timestamp, and the typed column it becomes.
ORDER_TIMESTAMP_COLUMNS = (
    ("order_purchase_timestamp", "order_purchase_ts"),
    ("order_approved_at", "order_approved_ts"),
    ("order_delivered_carrier_date", "order_delivered_carrier_ts"),
    ("order_delivered_customer_date", "order_delivered_customer_ts"),
    ("order_estimated_delivery_date", "order_estimated_delivery_ts"),
)


def _lineage() -> list:
    return [F.col(c) for c in LINEAGE_COLUMNS]


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customers: both ids and the zip prefix as given; city lower-cased, state upper-cased."""
    return raw.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        normalize_text("customer_city", "lower").alias("customer_city"),
        normalize_text("customer_state", "upper").alias("customer_state"),
        *_lineage(),
    )


def stg_sellers(raw: DataFrame) -> DataFrame:
    """Sellers: the same city and state clean-up as customers; codes are not validated here."""
    return raw.select(
        "seller_id",
        "seller_zip_code_prefix",
        normalize_text("seller_city", "lower").alias("seller_city"),
        normalize_text("seller_state", "upper").alias("seller_state"),
        *_lineage(),
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """Products: lower-cased category and the two misspelt length columns renamed."""
    return raw.select(
        "product_id",
        normalize_text("product_category_name", "lower").alias("product_category_name"),
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        *_lineage(),
    )


def stg_orders(raw: DataFrame) -> DataFrame:
    """Orders: the five lifecycle texts parsed safely, plus the purchase date.

    Unparseable text becomes NULL instead of failing the load; the status is
    kept exactly as delivered.
    """
    parsed = [safe_timestamp(src).alias(dst) for src, dst in ORDER_TIMESTAMP_COLUMNS]
    return raw.select("order_id", "customer_id", "order_status", *parsed, *_lineage()).select(
        "order_id",
        "customer_id",
        "order_status",
        *[dst for _, dst in ORDER_TIMESTAMP_COLUMNS],
        timestamp_to_date("order_purchase_ts").alias("order_purchase_dt"),
        *_lineage(),
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Order lines: shipping deadline renamed and its date derived; orphans are kept."""
    return raw.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.col("shipping_limit_date").alias("shipping_limit_ts"),
        timestamp_to_date("shipping_limit_date").alias("shipping_limit_dt"),
        "price",
        "freight_value",
        *_lineage(),
    )

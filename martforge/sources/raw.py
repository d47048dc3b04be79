"""The nine raw tables: names, landing file names, column types and readers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landing file name of each raw table, one file per table in every dated batch folder.
LANDING_FILES = {
    "raw_orders": "orders.csv",
    "raw_order_items": "order_items.csv",
    "raw_customers": "customers.csv",
    "raw_sellers": "sellers.csv",
    "raw_products": "products.csv",
    "raw_order_payments": "order_payments.csv",
    "raw_order_reviews": "order_reviews.csv",
    "raw_geolocation": "geolocation.csv",
    "raw_category_translation": "category_translation.csv",
}

RAW_TABLES = tuple(LANDING_FILES)

# The five tables the models read; the other four are loaded and profiled only.
MODELLED_TABLES = ("raw_orders", "raw_order_items", "raw_customers", "raw_sellers", "raw_products")

# Tables graded by source freshness; geolocation and the category translation are static.
FRESHNESS_TABLES = (
    "raw_customers", "raw_order_items", "raw_order_payments", "raw_order_reviews",
    "raw_orders", "raw_products", "raw_sellers",
)

# Data columns of each landing file, in table order, with their Spark types.
# Order timestamps stay text so that the staging parse sees the values as sent.
DATA_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "raw_orders": (
        ("order_id", "string"), ("customer_id", "string"), ("order_status", "string"),
        ("order_purchase_timestamp", "string"), ("order_approved_at", "string"),
        ("order_delivered_carrier_date", "string"), ("order_delivered_customer_date", "string"),
        ("order_estimated_delivery_date", "string"),
    ),
    "raw_order_items": (
        ("order_id", "string"), ("order_item_id", "bigint"), ("product_id", "string"),
        ("seller_id", "string"), ("shipping_limit_date", "timestamp"),
        ("price", "decimal(18,2)"), ("freight_value", "decimal(18,2)"),
    ),
    "raw_customers": (
        ("customer_id", "string"), ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "string"), ("customer_city", "string"), ("customer_state", "string"),
    ),
    "raw_sellers": (
        ("seller_id", "string"), ("seller_zip_code_prefix", "string"),
        ("seller_city", "string"), ("seller_state", "string"),
    ),
    "raw_products": (
        ("product_id", "string"), ("product_category_name", "string"),
        ("product_name_lenght", "bigint"), ("product_description_lenght", "bigint"),
        ("product_photos_qty", "bigint"), ("product_weight_g", "bigint"),
        ("product_length_cm", "bigint"), ("product_height_cm", "bigint"), ("product_width_cm", "bigint"),
    ),
    "raw_order_payments": (
        ("order_id", "string"), ("payment_sequential", "bigint"), ("payment_type", "string"),
        ("payment_installments", "bigint"), ("payment_value", "decimal(18,2)"),
    ),
    "raw_order_reviews": (
        ("review_id", "string"), ("order_id", "string"), ("review_score", "bigint"),
        ("review_comment_title", "string"), ("review_comment_message", "string"),
        ("review_creation_date", "string"), ("review_answer_timestamp", "string"),
    ),
    "raw_geolocation": (
        ("geolocation_zip_code_prefix", "string"), ("geolocation_lat", "double"),
        ("geolocation_lng", "double"), ("geolocation_city", "string"), ("geolocation_state", "string"),
    ),
    "raw_category_translation": (
        ("product_category_name", "string"), ("product_category_name_english", "string"),
    ),
}

LINEAGE_TYPES = (
    ("load_date", "date"), ("ingestion_ts", "timestamp"), ("source_file", "string"), ("source_uri", "string"),
)

# Business key of each modelled table within one batch.
BUSINESS_KEYS = {
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_customers": ("customer_id",),
    "raw_sellers": ("seller_id",),
    "raw_products": ("product_id",),
}


def data_column_names(table: str) -> list[str]:
    return [name for name, _ in DATA_COLUMNS[table]]


def ddl(table: str, with_lineage: bool = True) -> str:
    """Spark DDL of a raw table (data columns, then the four lineage columns)."""
    cols = list(DATA_COLUMNS[table]) + (list(LINEAGE_TYPES) if with_lineage else [])
    return ", ".join(f"`{n}` {t}" for n, t in cols)


def read_raw_folder(
    spark: SparkSession, root: str, tables: Iterable[str] = RAW_TABLES, through: str | None = None
) -> dict[str, DataFrame]:
    """Raw tables stored as ``<root>/<table>.parquet``, optionally as of a batch.

    ``through`` (``yyyy-MM-dd``) keeps only batches loaded on or before that
    date, which is how the warehouse looked after that day's load. The filter
    is pushed into the Parquet scan.
    """
    out = {}
    for name in tables:
        df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
        out[name] = as_of(df, through)
    return out


def as_of(df: DataFrame, through: str | None) -> DataFrame:
    """Rows of batches loaded on or before ``through``; all rows when it is None."""
    if through is None:
        return df
    return df.where(F.col("load_date") <= F.lit(through).cast("date"))


def raw_history_scan(spark: SparkSession, path: str) -> DataFrame:
    """A raw table folder across all its ``load_date=`` partitions.

    ``load_date`` is recovered from the folder names and typed as a date;
    filters on it prune whole partitions before any file is opened.
    """
    df = spark.read.option("basePath", path).parquet(path)
    rest = [c for c in df.columns if c != "load_date"]
    at = rest.index("ingestion_ts") if "ingestion_ts" in rest else len(rest)
    ordered = rest[:at] + ["load_date"] + rest[at:]
    return df.withColumn("load_date", F.col("load_date").cast("date")).select(*ordered)

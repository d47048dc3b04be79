"""Profiling, history and approximate-statistics jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.operators import approx, history, profiling
from martforge.plans.models import models_from_folder
from martforge.session import use_utc
from martforge.sources.raw import BUSINESS_KEYS, RAW_TABLES, read_raw_folder


def timestamp_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every raw order timestamp text the safe parse turns into NULL, per column, with its count."""
    use_utc(spark)
    return profiling.timestamp_parse_failures(read_raw_folder(spark, root, ["raw_orders"])["raw_orders"])


def duplicate_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Batches of each raw table holding exact repeated rows, with the surplus copies."""
    use_utc(spark)
    return profiling.duplicate_raw_rows(read_raw_folder(spark, root, RAW_TABLES))


def batch_delta_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table and batch: rows, and keys that are new, changed or re-sent unchanged."""
    use_utc(spark)
    return profiling.batch_delta_summary(read_raw_folder(spark, root, list(BUSINESS_KEYS)), BUSINESS_KEYS)


def dim_customers_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each customer id's cleaned attributes across batches."""
    return history.dim_customers_history(models_from_folder(spark, root).stg_customers)


def dim_sellers_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each seller's cleaned location across batches."""
    return history.dim_sellers_history(models_from_folder(spark, root).stg_sellers)


def approx_daily_orders_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct orders and buyers per purchase day, with bounded memory per day."""
    m = models_from_folder(spark, root)
    return approx.approx_daily_orders_buyers(m.fact_order_items, m.dim_customers)


def delivery_days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per purchase month."""
    return approx.delivery_days_quantiles(models_from_folder(spark, root).fact_orders)

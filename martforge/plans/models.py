"""Model jobs: read a folder of raw tables and build one model.

:class:`Models` composes every model lazily from a set of raw DataFrames, so
a job asking for a mart gets one Catalyst plan from the raw scans up, with
only the columns it needs read. Jobs for tables (dimensions, facts, marts)
write them to a warehouse under the session's shared folder and return the
stored table; jobs for staging and current-state models return the lazy view.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession

from martforge.functions import CALENDAR_END, CALENDAR_START
from martforge.operators import current, marts, staging, star
from martforge.plans import descriptions
from martforge.session import new_run_id, run_folder, use_utc
from martforge.sources.raw import MODELLED_TABLES, read_raw_folder
from martforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Models:
    """Every warehouse model, composed lazily over one set of raw tables."""

    def __init__(
        self,
        spark: SparkSession,
        raw: Mapping[str, DataFrame],
        calendar: tuple[str, str] = (CALENDAR_START, CALENDAR_END),
    ):
        self.spark = spark
        self.raw = dict(raw)
        self.calendar = calendar

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw["raw_customers"])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw["raw_sellers"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw["raw_products"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["raw_orders"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw["raw_order_items"])

    # current state
    @cached_property
    def int_customers_latest(self) -> DataFrame:
        return current.int_customers_latest(self.stg_customers)

    @cached_property
    def int_sellers_latest(self) -> DataFrame:
        return current.int_sellers_latest(self.stg_sellers)

    @cached_property
    def int_products_latest(self) -> DataFrame:
        return current.int_products_latest(self.stg_products)

    @cached_property
    def int_orders_latest(self) -> DataFrame:
        return current.int_orders_latest(self.stg_orders)

    @cached_property
    def int_order_items_latest(self) -> DataFrame:
        return current.int_order_items_latest(self.stg_order_items)

    # star schema
    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.int_customers_latest)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return star.dim_sellers(self.int_sellers_latest)

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.int_products_latest)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark, *self.calendar)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(self.int_orders_latest)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return star.fact_order_items(self.int_order_items_latest, self.int_orders_latest)

    # marts
    @cached_property
    def agg_orders(self) -> DataFrame:
        return marts.agg_orders(self.fact_orders, self.fact_order_items)

    @cached_property
    def agg_sales_daily(self) -> DataFrame:
        return marts.agg_sales_daily(self.fact_orders, self.fact_order_items)

    @cached_property
    def agg_seller_monthly(self) -> DataFrame:
        return marts.agg_seller_monthly(self.fact_orders, self.fact_order_items)

    def get(self, name: str) -> DataFrame:
        if name in self.raw:
            return self.raw[name]
        return getattr(self, name)


def models_from_folder(
    spark: SparkSession, root: str, through: str | None = None, tables=MODELLED_TABLES
) -> Models:
    """Models over the raw tables stored as ``<root>/<table>.parquet`` (optionally as of a batch)."""
    use_utc(spark)
    return Models(spark, read_raw_folder(spark, root, tables, through=through))


def new_warehouse(spark: SparkSession) -> Warehouse:
    """A fresh warehouse database in a new run folder under the shared root."""
    run_id = new_run_id()
    return Warehouse(spark, run_folder(spark, run_id), f"martforge_{run_id}")


def write_model(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Build one table model from all batches, write it in full, and return it as stored.

    A mart first writes the two facts it reads, so the current-state windows
    run (and raw orders are shuffled) once, not once per fact side.
    """
    models = models_from_folder(spark, root)
    return materialize(models, new_warehouse(spark), [name])[name]


# ----------------------------------------------------------------- staging
def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customer rows of every batch."""
    return models_from_folder(spark, root).stg_customers


def stg_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned seller rows of every batch."""
    return models_from_folder(spark, root).stg_sellers


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned product rows of every batch."""
    return models_from_folder(spark, root).stg_products


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed order rows of every batch."""
    return models_from_folder(spark, root).stg_orders


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Staged order lines of every batch."""
    return models_from_folder(spark, root).stg_order_items


# ----------------------------------------------------------- current state
def int_customers_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each customer id: the newest staged row, source file as last tie-break."""
    return models_from_folder(spark, root).int_customers_latest


def int_sellers_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each seller: the newest staged row, source file as last tie-break."""
    return models_from_folder(spark, root).int_sellers_latest


def int_products_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each product: the newest staged row."""
    return models_from_folder(spark, root).int_products_latest


def int_orders_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each order: the newest staged row by load date, then ingestion time."""
    return models_from_folder(spark, root).int_orders_latest


def int_order_items_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each order line: the newest staged line per order and line number."""
    return models_from_folder(spark, root).int_order_items_latest


def latest_payments(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each payment (order and sequence number), by load date then ingestion time."""
    use_utc(spark)
    payments = read_raw_folder(spark, root, ["raw_order_payments"])["raw_order_payments"]
    return current.latest_per_key(payments, ["order_id", "payment_sequential"], current.BATCH_ORDER)


# ------------------------------------------------------------ star schema
def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Write the customer dimension in full and return it as stored."""
    return write_model(spark, root, "dim_customers")


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Write the seller dimension in full and return it as stored."""
    return write_model(spark, root, "dim_sellers")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Write the product dimension in full and return it as stored."""
    return write_model(spark, root, "dim_products")


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write the order fact in full and return it as stored."""
    return write_model(spark, root, "fact_orders")


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Write the line fact, warning about current lines dropped because their order is unknown."""
    models = models_from_folder(spark, root)
    store = new_warehouse(spark)
    dropped = Observation()
    lines = star.fact_order_items(models.int_order_items_latest, models.int_orders_latest, dropped)
    stored = write_table(store, lines, "fact_order_items")
    orphans = dropped.get["lines"]
    if orphans:
        log.warning("fact_order_items: %d current lines dropped because their order is unknown", orphans)
    return stored


def join_items_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current lines with their order's customer and purchase date; lines of unknown orders drop out."""
    m = models_from_folder(spark, root)
    return star.join_items_orders(m.int_order_items_latest, m.int_orders_latest)


def orphan_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Current lines dropped from the line fact because their order never arrived."""
    m = models_from_folder(spark, root)
    return star.orphan_order_items(m.int_order_items_latest, m.int_orders_latest)


# ------------------------------------------------------------------- marts
def agg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write the order mart (every order with its line totals) and return it as stored."""
    return write_model(spark, root, "agg_orders")


def agg_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily sales and delivery mart in full and return it as stored."""
    return write_model(spark, root, "agg_sales_daily")


def agg_seller_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Write the seller-monthly mart in full and return it as stored."""
    return write_model(spark, root, "agg_seller_monthly")




# Table models in build order; a mart reads the stored facts, never recomputes them.
TABLE_MODELS = (
    "dim_customers", "dim_sellers", "dim_products", "dim_date",
    "fact_orders", "fact_order_items", "agg_orders", "agg_sales_daily", "agg_seller_monthly",
)
TABLE_DEPENDENCIES = {
    "agg_orders": ("fact_orders", "fact_order_items"),
    "agg_sales_daily": ("fact_orders", "fact_order_items"),
    "agg_seller_monthly": ("fact_orders", "fact_order_items"),
}


# Facts are read by purchase-day ranges (the daily lookback); clustering on the key keeps that selective.
CLUSTER_BY = {
    "fact_orders": ("order_purchase_date_key",),
    "fact_order_items": ("order_purchase_date_key",),
}


def write_table(store: Warehouse, rows: DataFrame, name: str) -> DataFrame:
    """Write a table model in full, with the texts that describe it and its columns."""
    texts = descriptions.column_texts(rows)
    return store.overwrite(rows, name, descriptions.MODELS[name], texts, cluster_by=CLUSTER_BY.get(name, ()))


def materialize(models: Models, store: Warehouse, names=TABLE_MODELS) -> dict[str, DataFrame]:
    """Write the named table models (and the facts they read) and use the stored versions from then on.

    Writing the facts once and reading them back cuts the lineage: every mart
    and every check reads Parquet instead of re-running the current-state
    windows and the line join.
    """
    wanted = set(names)
    for n in names:
        wanted.update(TABLE_DEPENDENCIES.get(n, ()))
    stored = {}

    def write(name: str) -> DataFrame:
        return write_table(store, models.get(name), name)

    # dimensions, calendar and facts are independent; the marts read the stored facts
    first = [n for n in TABLE_MODELS if n in wanted and n not in TABLE_DEPENDENCIES]
    second = [n for n in TABLE_MODELS if n in wanted and n in TABLE_DEPENDENCIES]
    for level in (first, second):
        if not level:
            continue
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            for name, table in zip(level, pool.map(write, level)):
                stored[name] = table
                models.__dict__[name] = table
    return stored

"""Report jobs over a folder of raw tables: each builds the models that it reads and answers one question."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import buyers, dashboard, lanes, payments, restatements, reviews
from martforge.plans.models import Models, materialize, models_from_folder, new_warehouse
from martforge.plans.warehouse import MODEL_ORDER, VIEWS, publish_model_view
from martforge.sources.raw import MODELLED_TABLES, read_raw_folder
from martforge.sources.warehouse import Warehouse

FIRST_SCORED_DAY = 20180701

DASHBOARD_TEXTS = {
    "year_month": "Purchase month as a yyyymm number.",
    "category": "Product category, in English where known.",
    "customer_state": "Customer's state, two capital letters.",
    "orders_cnt": "Distinct orders.",
    "items_cnt": "Number of lines.",
    "gmv_sum": "Sum of line GMV.",
    "delivered_orders_cnt": "Orders delivered.",
    "on_time_orders_cnt": "Orders delivered on time.",
    "avg_review_score": "Mean review score of the reviewed orders.",
}


def _with_stored_facts(spark: SparkSession, root: str, *extra: str) -> tuple[Models, Warehouse]:
    """Models over the raw tables (``extra`` ones too) whose facts are written once, as reports read them repeatedly."""
    models = models_from_folder(spark, root, tables=(*MODELLED_TABLES, *extra))
    store = new_warehouse(spark)
    materialize(models, store, ["fact_orders", "fact_order_items"])
    return models, store


def delivery_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Distance, freight and delivery time from each seller state to each customer state."""
    m, _ = _with_stored_facts(spark, root, "raw_geolocation")
    return lanes.delivery_lanes(m.fact_order_items, m.fact_orders, m.dim_customers, m.dim_sellers, m.raw["raw_geolocation"])


def sales_restatements(spark: SparkSession, root: str) -> DataFrame:
    """The purchase days whose daily figures each batch changed, before and after."""
    m = models_from_folder(spark, root)
    return restatements.sales_restatements(m.stg_orders, m.stg_order_items)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Returning buyers, their orders and sales, per month of first purchase and month since."""
    m, _ = _with_stored_facts(spark, root)
    return buyers.cohort_retention(m.agg_orders, m.dim_customers)


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    """Orders where payments and line totals differ."""
    m = models_from_folder(spark, root, tables=(*MODELLED_TABLES, "raw_order_payments"))
    return payments.payment_differences(m.raw["raw_order_payments"], m.fact_order_items)


def sales_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Write the dashboard table in full and return it as stored."""
    m, store = _with_stored_facts(spark, root, "raw_order_reviews", "raw_category_translation")
    rows = dashboard.sales_dashboard(
        m.fact_order_items, m.fact_orders, m.dim_customers, m.dim_products,
        m.raw["raw_category_translation"], m.raw["raw_order_reviews"],
    )
    description = "Monthly sales, delivery and review figures per product category and customer state."
    return store.overwrite(rows, "sales_dashboard", description, DASHBOARD_TEXTS)


def review_low_score_model(spark: SparkSession, root: str) -> DataFrame:
    """How likely each reviewed order since July 2018 has a low score, learned from earlier orders."""
    m, _ = _with_stored_facts(spark, root)
    raw_reviews = read_raw_folder(spark, root, ["raw_order_reviews"])["raw_order_reviews"]
    return reviews.low_score_model(m.agg_orders, raw_reviews, FIRST_SCORED_DAY)


def catalogue_of(store: Warehouse, names: tuple[str, ...]) -> DataFrame:
    """One row per column of the built models: row and NULL counts, taken in one pass a model, and the stored texts."""
    parts = []
    for name in names:
        rows = store.read(name)
        description, texts = store.texts(name)
        columns = F.array(*(
            F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_count"), F.lit(texts.get(c)).cast("string").alias("text"))
            for c in rows.columns
        ))
        counted = rows.agg(F.count(F.lit(1)).alias("row_count"), columns.alias("columns"))
        parts.append(
            counted.select(F.lit(name).alias("model"), "row_count", F.explode("columns").alias("c"), F.lit(description).alias("model_description"))
        )
    return reduce(DataFrame.union, parts).select(
        "model", "c.column_name", "row_count", "c.null_count", "model_description", F.col("c.text").alias("column_description")
    )


def warehouse_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Build all nineteen models and return the catalogue read back from them."""
    models, store = models_from_folder(spark, root), new_warehouse(spark)
    for name in VIEWS:
        publish_model_view(store, models.get(name), name)
    materialize(models, store)
    return catalogue_of(store, MODEL_ORDER)

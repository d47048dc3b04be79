"""Every model job against its reference SQL, on two scales and on the table copy with odd rows."""

from __future__ import annotations

import pytest

from martforge.plans import models, models_sql
from tests.oracle import assert_matches_sql

MODEL_QUERIES = {
    "stg_customers": models_sql.STG_CUSTOMERS_SQL,
    "stg_sellers": models_sql.STG_SELLERS_SQL,
    "stg_products": models_sql.STG_PRODUCTS_SQL,
    "stg_orders": models_sql.STG_ORDERS_SQL,
    "stg_order_items": models_sql.STG_ORDER_ITEMS_SQL,
    "int_customers_latest": models_sql.INT_CUSTOMERS_LATEST_SQL,
    "int_sellers_latest": models_sql.INT_SELLERS_LATEST_SQL,
    "int_products_latest": models_sql.INT_PRODUCTS_LATEST_SQL,
    "int_orders_latest": models_sql.INT_ORDERS_LATEST_SQL,
    "int_order_items_latest": models_sql.INT_ORDER_ITEMS_LATEST_SQL,
    "dim_customers": models_sql.DIM_CUSTOMERS_SQL,
    "dim_sellers": models_sql.DIM_SELLERS_SQL,
    "dim_products": models_sql.DIM_PRODUCTS_SQL,
    "fact_orders": models_sql.FACT_ORDERS_SQL,
    "fact_order_items": models_sql.FACT_ORDER_ITEMS_SQL,
    "join_items_orders": models_sql.JOIN_ITEMS_ORDERS_SQL,
    "orphan_order_items": models_sql.ORPHAN_ORDER_ITEMS_SQL,
    "agg_orders": models_sql.AGG_ORDERS_SQL,
    "agg_sales_daily": models_sql.AGG_SALES_DAILY_SQL,
    "agg_seller_monthly": models_sql.AGG_SELLER_MONTHLY_SQL,
    "latest_payments": models_sql.LATEST_PAYMENTS_SQL,
}


@pytest.mark.parametrize("name", sorted(MODEL_QUERIES))
def test_model_matches_sql_small(spark, sf001, name):
    assert_matches_sql(getattr(models, name)(spark, sf001), sf001, MODEL_QUERIES[name], name)


@pytest.mark.parametrize("name", sorted(MODEL_QUERIES))
def test_model_matches_sql_odd_rows(spark, odd, name):
    assert_matches_sql(getattr(models, name)(spark, odd), odd, MODEL_QUERIES[name], name)


@pytest.mark.parametrize("name", ["agg_sales_daily", "agg_seller_monthly", "agg_orders", "fact_order_items"])
def test_marts_match_sql_larger(spark, sf01, name):
    assert_matches_sql(getattr(models, name)(spark, sf01), sf01, MODEL_QUERIES[name], name)

"""Physical plans: pruning, pushed filters, the window limit, and no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from martforge.operators import incremental
from martforge.plans.models import materialize, models_from_folder, new_warehouse


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_current_state_limits_rows_before_the_shuffle(spark, sf001):
    text = plan(models_from_folder(spark, sf001).int_orders_latest)
    assert text.count("WindowGroupLimit") >= 2  # a partial limit before the exchange, a final one after


def test_as_of_filter_and_column_pruning_reach_the_scan(spark, sf001):
    text = plan(models_from_folder(spark, sf001, through="2018-10-07").agg_sales_daily)
    assert "LessThanOrEqual(load_date,2018-10-07)" in text
    item_scans = [block for block in text.split("\n\n") if "raw_order_items" in block and "ReadSchema" in block]
    assert item_scans and all("product_id" not in b and "seller_id" not in b for b in item_scans)


def test_lookback_filter_is_pushed_into_the_stored_facts(spark, sf001):
    m = models_from_folder(spark, sf001)
    materialize(m, new_warehouse(spark), ["fact_orders", "fact_order_items"])
    text = plan(incremental.sales_daily_updates(m.fact_orders, m.fact_order_items, 20180801))
    assert text.count("GreaterThanOrEqual(order_purchase_date_key,20180801)") >= 2


@pytest.mark.parametrize(
    "name",
    ["stg_orders", "stg_customers", "int_order_items_latest", "fact_orders", "fact_order_items",
     "agg_orders", "agg_sales_daily", "agg_seller_monthly", "dim_date"],
)
def test_no_python_in_model_plans(spark, sf001, name):
    text = plan(models_from_folder(spark, sf001).get(name))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text

"""The marts on a hand-sized fixture, against results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from martforge.operators import star
from martforge.operators.marts import agg_orders
from martforge.plans import incremental, warehouse
from martforge.plans.descriptions import column_texts
from martforge.plans.models import TABLE_MODELS, Models, new_warehouse
from martforge.sources.raw import as_of
from tests.fixture import BATCH_1, raw_tables
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def raw(spark):
    return raw_tables(spark)


@pytest.fixture(scope="module")
def models(spark, raw):
    return Models(spark, raw)


def test_agg_orders_by_hand(models):
    rows = {
        r["order_id"]: (
            r["delivery_days"], r["delivery_delay_days"], r["is_delivered_on_time"], r["order_has_items"],
            r["order_items_qty"], r["order_gmv"],
        )
        for r in agg_orders(models.fact_orders, models.fact_order_items).collect()
    }
    assert rows == {
        "o1": (5, 0, True, True, 3, 275.0),
        "o2": (12, -2, False, True, 1, 22.5),
        "o3": (None, None, None, False, 0, 0.0),
        "o4": (3, None, None, True, 1, 30.0),
        "o5": (None, None, None, True, 1, 44.0),
    }


def _daily(df):
    return {
        r["order_purchase_date_key"]: (
            r["orders_cnt"], r["items_cnt"], r["gmv_sum"], r["avg_order_value"],
            r["delivered_orders_cnt"], r["on_time_orders_cnt"], r["on_time_rate"],
        )
        for r in df.collect()
    }


def test_sales_daily_full_by_hand(models):
    assert _daily(models.agg_sales_daily) == {
        20180131: (2, 4, 297.5, 148.75, 2, 1, 0.5),
        20180202: (1, 1, 44.0, 44.0, 0, 0, None),
        20180203: (1, 1, 30.0, 30.0, 1, 0, 0.0),
    }


def test_sales_daily_incremental_leaves_old_day_stale(spark, raw):
    store = new_warehouse(spark)
    first = Models(spark, {n: as_of(df, BATCH_1) for n, df in raw.items()})
    incremental.refresh_sales_daily(store, first.fact_orders, first.fact_order_items)
    cutoff = incremental.incremental.lookback_cutoff(store.table("agg_sales_daily"))
    assert cutoff == 20180202
    latest = Models(spark, raw)
    out = _daily(incremental.refresh_sales_daily(store, latest.fact_orders, latest.fact_order_items))
    assert out[20180131] == (2, 4, 297.5, 148.75, 1, 1, 1.0)
    assert out[20180202] == (1, 1, 44.0, 44.0, 0, 0, None)


def test_seller_monthly_by_hand(models):
    keys = {r["seller_key"]: r["seller_id"] for r in models.dim_sellers.collect()}
    rows = {
        (r["year_month"], keys[r["seller_key"]]): (
            r["orders_cnt"], r["items_cnt"], r["gmv_sum"], r["delivered_orders_cnt"], r["on_time_orders_cnt"],
            r["on_time_rate"],
        )
        for r in models.agg_seller_monthly.collect()
    }
    assert rows == {
        (201801, "s1"): (2, 3, 242.5, 2, 1, 0.5),
        (201801, "s2"): (1, 1, 55.0, 1, 1, 1.0),
        (201802, "s2"): (2, 2, 74.0, 1, 0, 0.0),
    }


def test_staging_cleans_text(models):
    c = models.stg_customers.where("customer_id = 'c1'").first()
    assert (c["customer_city"], c["customer_state"], c["customer_zip_code_prefix"]) == ("são paulo", "SP", "01037")
    assert models.stg_customers.where("customer_id = 'c5'").first()["customer_city"] == "rio de janeiro"
    assert models.stg_orders.where("order_id = 'o3'").first()["order_delivered_customer_ts"] is None
    assert models.stg_products.where("product_id = 'p1'").first()["product_category_name"] == "moveis"


def test_orphan_line_is_dropped(models):
    assert models.fact_order_items.where("order_id = 'o9'").count() == 0
    assert models.fact_order_items.count() == 6


def test_line_fact_counts_dropped_lines_while_it_is_read(models):
    dropped = Observation()
    lines = star.fact_order_items(models.int_order_items_latest, models.int_orders_latest, dropped)
    assert rows_of_spark(lines) == rows_of_spark(models.fact_order_items)
    assert dropped.get == {"lines": 1}


def test_gate_uses_the_clock_by_default(spark, raw):
    stale = warehouse.refresh_warehouse(new_warehouse(spark), raw)
    assert {r["status"] for r in stale.summary.collect()} == {"skipped"}


def test_build_gates_on_freshness_and_checks(spark, raw):
    store = new_warehouse(spark)
    stale = warehouse.refresh_warehouse(store, raw, now="2018-10-09 06:00:00")
    assert {r["status"] for r in stale.summary.collect()} == {"skipped"}
    fresh = warehouse.refresh_warehouse(store, raw, now="2018-10-02 12:00:00")
    status = {r["model"]: (r["status"], r["row_count"]) for r in fresh.summary.collect()}
    assert status["agg_orders"] == ("built", 5)
    assert status["agg_sales_daily"] == ("built", 3)
    assert status["fact_order_items"] == ("built", 6)
    for name in TABLE_MODELS:
        assert {f.name: f.metadata.get("comment") for f in store.table(name).schema} == column_texts(store.table(name))
    warned = {r["check_name"] for r in fresh.checks.where("status = 'warn'").collect()}
    assert "relationships__int_order_items_latest__order_id__int_orders_latest" in warned


def test_missing_source_stops_the_build(spark, raw):
    some = {n: df for n, df in raw.items() if n != "raw_order_reviews"}
    stopped = warehouse.refresh_warehouse(new_warehouse(spark), some, now="2018-10-02 12:00:00")
    assert {r["status"] for r in stopped.summary.collect()} == {"skipped"}
    assert [r["table_name"] for r in stopped.freshness.where("status = 'error'").collect()] == ["raw_order_reviews"]


def test_error_check_skips_dependents(spark, raw):
    store = new_warehouse(spark)
    broken = dict(raw)
    # a made-up order with an unknown status fails an error-level check on stg_orders
    broken["raw_orders"] = raw["raw_orders"].withColumn(
        "order_status", F.when(F.col("order_id") == "o3", F.lit("lost")).otherwise(F.col("order_status"))
    )
    out = warehouse.refresh_warehouse(store, broken, now="2018-10-02 12:00:00")
    rows = out.summary.collect()
    status, counts = {r["model"]: r["status"] for r in rows}, {r["model"]: r["row_count"] for r in rows}
    assert status["stg_orders"] == "built" and counts["stg_orders"] == 6
    assert status["fact_orders"] == "skipped" and status["agg_sales_daily"] == "skipped"
    assert counts["fact_orders"] is None
    assert status["dim_customers"] == "built" and status["dim_date"] == "built"


def test_wider_calendar_takes_later_orders(spark, raw):
    later = dict(raw)
    # a made-up order of 2021, past the end of the default calendar
    later["raw_orders"] = raw["raw_orders"].withColumn(
        "order_purchase_timestamp",
        F.when(F.col("order_id") == "o3", F.lit("2021-03-01 10:00:00")).otherwise(F.col("order_purchase_timestamp")),
    )
    built = warehouse.refresh_warehouse(new_warehouse(spark), later, "2018-10-02 12:00:00", calendar=("2016-01-01", "2021-12-31"))
    status = {r["model"]: r["status"] for r in built.summary.collect()}
    assert status["fact_orders"] == status["agg_orders"] == "built"


def test_orders_without_a_day_compare_and_rebuild_like_others(spark, raw):
    # made-up damage: no purchase time of order o1 can be read
    undated = {**raw, "raw_orders": raw["raw_orders"].withColumn(
        "order_purchase_timestamp", F.when(F.col("order_id") != "o1", F.col("order_purchase_timestamp"))
    )}
    now, before = Models(spark, undated), Models(spark, {n: df.where("order_id <> 'o1'") if "order_id" in df.columns else df
                                                         for n, df in undated.items()})
    assert incremental.compare_daily(now.agg_sales_daily, now.agg_sales_daily).isEmpty()
    store = new_warehouse(spark)
    incremental.store_seller_months(store, before.agg_seller_monthly)
    months = incremental.touched_months(now, now.stg_orders.where("order_id = 'o1'"), now.stg_order_items.limit(0))
    rebuilt = incremental.rebuild_touched_months(store, now, months)
    assert rows_of_spark(rebuilt) == rows_of_spark(now.agg_seller_monthly)

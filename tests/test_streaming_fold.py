"""Folding micro-batches into a keyed current-state table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge.plans.models import Models, new_warehouse
from martforge.streaming import sales_daily
from martforge.streaming.current import upsert_latest
from tests.fixture import raw_tables
from tests.oracle import files_by, rows_of_spark

SCHEMA = "order_id string, status string, load_date date, ingestion_ts timestamp"


def _rows(spark, rows):
    return spark.createDataFrame(rows, "order_id string, status string, load_date string, ingestion_ts string").selectExpr(
        "order_id", "status", "cast(load_date as date) load_date", "cast(ingestion_ts as timestamp) ingestion_ts"
    )


def test_late_batch_never_replaces_newer_rows(spark):
    # made-up order rows: the 10-06 batch arrives after the 10-09 batch
    store = new_warehouse(spark)
    upsert_latest(store, "t", _rows(spark, [("a", "shipped", "2018-10-05", "2018-10-05 02:00:00")]), ["order_id"])
    upsert_latest(store, "t", _rows(spark, [("a", "delivered", "2018-10-09", "2018-10-09 02:00:00"),
                                             ("b", "created", "2018-10-09", "2018-10-09 02:00:00")]), ["order_id"])
    late = _rows(spark, [("a", "invoiced", "2018-10-06", "2018-10-09 09:00:00"),
                         ("c", "created", "2018-10-06", "2018-10-09 09:00:00")])
    once = rows_of_spark(upsert_latest(store, "t", late, ["order_id"]))
    twice = rows_of_spark(upsert_latest(store, "t", late, ["order_id"]))
    assert once == twice
    assert [(r[0], r[1]) for r in once] == [("a", "delivered"), ("b", "created"), ("c", "created")]


def test_a_fold_leaves_other_parts_alone(spark):
    # made-up order rows, some without an id
    store = new_warehouse(spark)
    first = [(f"o{i}", "created", "2018-10-01", "2018-10-01 02:00:00") for i in range(200)] + [(None, "new", "2018-10-05", "2018-10-05 02:00:00")]
    old = files_by(upsert_latest(store, "t", _rows(spark, first), ["order_id"]), "order_id")
    late = [("o7", "shipped", "2018-10-02", "2018-10-02 02:00:00"), (None, "old", "2018-10-02", "2018-10-02 02:00:00")]
    now = upsert_latest(store, "t", _rows(spark, late), ["order_id"])
    new = files_by(now, "order_id")
    assert old["o7"] != new["o7"] and sum(old[i] == new[i] for i in old) > 100
    assert sorted(r["status"] for r in now.where("order_id is null or order_id = 'o7'").collect()) == ["new", "shipped"]


def test_daily_mart_survives_a_failed_attempt(spark, monkeypatch):
    # made-up change: order o1 moves to another day in the second batch
    raw = raw_tables(spark)
    orders, items = raw["raw_orders"], raw["raw_order_items"]
    moved = orders.where("order_id = 'o1'").withColumns({
        "order_purchase_timestamp": F.lit("2018-02-03 12:00:00"),
        "load_date": F.lit("2018-10-03").cast("date"),
        "ingestion_ts": F.lit("2018-10-03 06:00:00").cast("timestamp"),
    })

    def changes(orders, items):
        tagged = orders.withColumn("kind", F.lit("order"))
        return tagged.unionByName(items.withColumn("kind", F.lit("item")), allowMissingColumns=True)

    store = new_warehouse(spark)
    sales_daily.fold_changes(store, changes(orders, items))
    with monkeypatch.context() as broken:
        broken.setattr(sales_daily.marts, "agg_sales_daily", lambda *_: 1 / 0)  # fails after both tables are updated
        with pytest.raises(ZeroDivisionError):
            sales_daily.fold_changes(store, changes(moved, items.limit(0)))
    sales_daily.fold_changes(store, changes(moved, items.limit(0)))

    full = Models(spark, {**raw, "raw_orders": orders.unionByName(moved)}).agg_sales_daily
    assert rows_of_spark(store.table(sales_daily.MART).select(*full.columns)) == rows_of_spark(full)
    assert store.table(sales_daily.PENDING).isEmpty()

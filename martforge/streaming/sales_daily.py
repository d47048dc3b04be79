"""The daily sales mart kept current from streams of order and line changes.

Both raw streams feed one query (a union with a ``kind`` marker), so every
micro-batch sees a consistent pair of current-state tables. For each
micro-batch:

1. the purchase days of the touched orders are stored as they stood before
   the batch (an order may move to another day), beside those that a failed
   attempt left behind;
2. the current orders and current lines are updated (newest row per key);
3. the days of the arriving order rows are added;
4. exactly those days are recomputed from the current tables, reading only
   the orders of those days and their lines, and they replace the stored
   days (a day that lost all its lines disappears); then the stored days are
   cleared.

An attempt that fails halfway leaves its days stored, so the next one still
knows the day that an already updated order came from.

Unlike the lookback refresh, a late change to an old order corrects its old
day. Days are bounded by the calendar, so the touched days are a plain list.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martforge.functions import date_key
from martforge.operators import marts, staging, star
from martforge.operators.marts import DAY
from martforge.sources.raw import ddl
from martforge.sources.warehouse import Warehouse
from martforge.streaming.current import upsert_latest

ORDERS, ITEMS, MART = "current_orders", "current_order_items", "agg_sales_daily"
PENDING = "days_to_recompute"


def change_stream(spark: SparkSession, orders_source: str, items_source: str) -> DataFrame:
    """Order rows and line rows as one stream, each tagged with its kind."""
    orders = spark.readStream.schema(ddl("raw_orders")).parquet(orders_source).withColumn("kind", F.lit("order"))
    items = spark.readStream.schema(ddl("raw_order_items")).parquet(items_source).withColumn("kind", F.lit("item"))
    return orders.unionByName(items, allowMissingColumns=True)


def _raw_columns(batch: DataFrame, table: str) -> DataFrame:
    cols = [c.split("`")[1] for c in ddl(table).split(", ")]
    return batch.where(F.col("kind") == ("order" if table == "raw_orders" else "item")).select(*cols)


def _days_of(orders: DataFrame) -> DataFrame:
    return orders.select(date_key("order_purchase_dt").alias(DAY)).distinct()


def _kept(df: DataFrame) -> DataFrame:
    """Hold a small per-micro-batch result in memory and compute it now."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def fold_changes(store: Warehouse, batch: DataFrame) -> None:
    """Apply one micro-batch of order and line changes to the current tables and the mart."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    held = [batch]
    try:
        new_orders = staging.stg_orders(_raw_columns(batch, "raw_orders"))
        new_items = staging.stg_order_items(_raw_columns(batch, "raw_order_items"))
        touched = _days_of(new_orders)
        if store.exists(ORDERS):
            ids = _kept(new_orders.select("order_id").unionByName(new_items.select("order_id")).distinct())
            held.append(ids)
            before = _days_of(store.rows_with_keys(ids, ORDERS, ["order_id"]))
            if store.exists(PENDING):
                before = before.unionByName(store.table(PENDING)).distinct()
            touched = touched.unionByName(store.overwrite(before, PENDING))
        orders = upsert_latest(store, ORDERS, new_orders, ["order_id"])
        upsert_latest(store, ITEMS, new_items, ["order_id", "order_item_id"])
        days = [r[0] for r in touched.distinct().collect() if r[0] is not None]
        day_orders = _kept(orders.where(date_key("order_purchase_dt").isin(days)))
        held.append(day_orders)
        day_items = store.rows_with_keys(day_orders, ITEMS, ["order_id"])
        fresh = marts.agg_sales_daily(star.fact_orders(day_orders), star.fact_order_items(day_items, day_orders))
        if not store.exists(MART):
            store.overwrite(fresh, MART)
            return
        kept = store.table(MART).where(~F.col(DAY).isin(days))
        store.overwrite(kept.unionByName(fresh), MART)
        store.overwrite(store.table(PENDING).limit(0), PENDING)
    finally:
        for df in held:
            df.unpersist()
    for name in (ORDERS, ITEMS, MART, PENDING):
        store.prune_versions(name)


def _writer(spark: SparkSession, orders_source: str, items_source: str, store: Warehouse, checkpoint: str) -> DataStreamWriter:
    return (
        change_stream(spark, orders_source, items_source)
        .writeStream.foreachBatch(lambda batch, _id: fold_changes(store, batch))
        .option("checkpointLocation", checkpoint)
        .queryName("sales_daily")
    )


def start_sales_daily(
    spark: SparkSession, orders_source: str, items_source: str, store: Warehouse, checkpoint: str
) -> StreamingQuery:
    """Keep the stored daily mart current from the two raw change streams."""
    return _writer(spark, orders_source, items_source, store, checkpoint).start()


def fold_available(spark: SparkSession, orders_source: str, items_source: str, store: Warehouse, checkpoint: str) -> None:
    """Fold everything that arrived since the last run, orders and lines together, then stop."""
    writer = _writer(spark, orders_source, items_source, store, checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()

"""Keyed current-state tables maintained from a stream of raw rows.

Each micro-batch (bounded by the trigger, so it is kept in memory while it
is folded) is folded into a stored table that keeps, per key, the row
with the greatest ordering values: an arriving row older than the stored one
(a batch delivered late) never replaces it. Only the keys in the micro-batch
are compared, and only their rows are written, until they are enough to rewrite the table's parts. Folding the same
micro-batch twice gives the same table, so a replayed batch after a restart
is harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martforge.operators.current import BATCH_ORDER, latest_per_key
from martforge.operators.staging import stg_orders
from martforge.sources.raw import ddl
from martforge.sources.warehouse import Warehouse


def upsert_latest(
    store: Warehouse, name: str, rows: DataFrame, keys: Sequence[str], newest_first: Sequence[str] = BATCH_ORDER
) -> DataFrame:
    """Fold ``rows`` into table ``name`` keeping the newest row per key."""
    incoming = latest_per_key(rows, keys, newest_first).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not incoming.count() and store.exists(name):
            return store.table(name)
        return _fold(store, name, incoming, keys, newest_first)
    finally:
        incoming.unpersist()


def _fold(store: Warehouse, name: str, incoming: DataFrame, keys: Sequence[str], newest_first: Sequence[str]):
    if not store.exists(name):
        return store.overwrite_keyed(incoming, name, keys)
    contenders = store.rows_with_keys(incoming, name, keys).unionByName(incoming)
    return store.merge(latest_per_key(contenders, keys, newest_first), name, keys)


def raw_orders_stream(spark: SparkSession, source: str) -> DataFrame:
    """Raw order rows arriving as Parquet files under ``source``."""
    return spark.readStream.schema(ddl("raw_orders")).parquet(source)


def start_latest_orders(
    spark: SparkSession, source: str, store: Warehouse, checkpoint: str, table: str = "int_orders_latest"
) -> StreamingQuery:
    """Keep ``table`` equal to the current state of every order seen on the stream."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(store, table, stg_orders(batch), ["order_id"])
        store.prune_versions(table)

    return (
        raw_orders_stream(spark, source)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .queryName("latest_orders")
        .start()
    )

"""Current state: the newest staged row per business key.

The row number is computed over a window partitioned by the key and filtered
to the first row. Catalyst turns ``row_number() == 1`` into a partial
``WindowGroupLimit`` before the shuffle, so a key repeated in many batches (or
a hot key holding a large share of rows) is reduced to one row per input
partition before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BATCH_ORDER = ("load_date", "ingestion_ts")
BATCH_ORDER_WITH_FILE = ("load_date", "ingestion_ts", "source_file")


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[str]) -> DataFrame:
    """One row per key: the whole row that sorts first with every ``newest_first`` column descending.

    NULLs in the ordering columns sort last. Ties on all ordering columns pick
    an arbitrary row among the tied ones.
    """
    order: list[Column] = [F.col(c).desc_nulls_last() for c in newest_first]
    window = Window.partitionBy(*keys).orderBy(*order)
    rank = "__latest_rank"
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)


def int_orders_latest(stg_orders: DataFrame) -> DataFrame:
    return latest_per_key(stg_orders, ["order_id"], BATCH_ORDER)


def int_order_items_latest(stg_order_items: DataFrame) -> DataFrame:
    return latest_per_key(stg_order_items, ["order_id", "order_item_id"], BATCH_ORDER)


def int_products_latest(stg_products: DataFrame) -> DataFrame:
    return latest_per_key(stg_products, ["product_id"], BATCH_ORDER)


def int_customers_latest(stg_customers: DataFrame) -> DataFrame:
    return latest_per_key(stg_customers, ["customer_id"], BATCH_ORDER_WITH_FILE)


def int_sellers_latest(stg_sellers: DataFrame) -> DataFrame:
    return latest_per_key(stg_sellers, ["seller_id"], BATCH_ORDER_WITH_FILE)

"""What the daily mart needs of both facts, with the time during which each row was current.

A row holds from the batch that brought it (``valid_from``) until the next batch that
replaced it (``valid_until``, NULL if none did). One pass over all batches gives these
rows; the facts as of any batch are then a filter on them, without a rebuild.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators import current, star
from martforge.operators.marts import DAY

PERIOD = ("valid_from", "valid_until")


def versions(staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row per key and batch, with its period."""
    newest_first = Window.partitionBy(*keys).orderBy(*(F.col(c).desc_nulls_last() for c in current.BATCH_ORDER))
    rows = staged.where(F.col("load_date").isNotNull()).withColumns(
        {"valid_from": F.col("load_date"), "valid_until": F.lag("load_date").over(newest_first)}
    )
    return rows.where(F.col("valid_until").isNull() | (F.col("valid_until") > F.col("valid_from")))


def order_history(stg_orders: DataFrame) -> DataFrame:
    """Purchase day and delivery flags of every order, by period."""
    facts = star.fact_orders(versions(stg_orders, ["order_id"]), *PERIOD)
    return facts.select("order_id", DAY, "is_delivered", "is_delivered_on_time", *PERIOD)


def line_history(stg_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Measures of every line on its order's purchase day, by the period that the line and its order share.

    ``orders`` comes from :func:`order_history`. Lines of an order that hasn't arrived wait for it.
    """
    lines = versions(stg_items, ["order_id", "order_item_id"]).select(
        "order_id", "price", "freight_value", F.col("valid_from").alias("line_from"), F.col("valid_until").alias("line_until")
    )
    joined = lines.join(orders.select("order_id", DAY, *PERIOD), "order_id").select(
        "order_id",
        DAY,
        F.lit(1).cast("long").alias("item_qty"),
        F.col("price").alias("item_price"),
        F.col("freight_value").alias("item_freight"),
        (F.col("price") + F.col("freight_value")).alias("item_gmv"),
        F.greatest("line_from", "valid_from").alias("valid_from"),
        F.least("line_until", "valid_until").alias("valid_until"),  # skips NULLs: the earlier end, if there is one
    )
    return joined.where(F.col("valid_until").isNull() | (F.col("valid_from") < F.col("valid_until")))


def current_at(history: DataFrame, load_date: str) -> DataFrame:
    """The rows that were current once the batch ``load_date`` was in."""
    day = F.lit(load_date).cast("date")
    return history.where((F.col("valid_from") <= day) & (F.col("valid_until").isNull() | (F.col("valid_until") > day)))

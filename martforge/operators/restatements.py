"""What each batch changed in the daily figures, from one pass over the versions of orders and lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators import current, star
from martforge.operators.marts import DAY

FIGURES = ("orders_cnt", "gmv_sum", "delivered_orders_cnt", "on_time_orders_cnt")
# What an order adds to its day: itself if it has lines, their GMV, how many of them have one, and its delivery.
PARTS = ("orders", "gmv", "priced", "delivered", "on_time")


def order_versions(stg_orders: DataFrame) -> DataFrame:
    """(order_id, load_date, version) for every batch that brought an order: its day and delivery flags from then on."""
    rows = current.latest_per_key(stg_orders, ["order_id", "load_date"], current.BATCH_ORDER)
    facts = star.fact_orders(rows, "load_date")
    flag = lambda name: F.coalesce(F.col(name).cast("long"), F.lit(0))
    version = F.struct(DAY, flag("is_delivered").alias("delivered"), flag("is_delivered_on_time").alias("on_time"))
    return facts.select("order_id", "load_date", version.alias("version"))


def line_changes(stg_items: DataFrame) -> DataFrame:
    """(order_id, load_date, lines, gmv, priced): by how much a batch changed an order's line totals."""
    rows = current.latest_per_key(stg_items, ["order_id", "order_item_id", "load_date"], current.BATCH_ORDER)
    before = Window.partitionBy("order_id", "order_item_id").orderBy("load_date")
    gmv = (F.col("price") + F.col("freight_value")).cast("decimal(28,2)")
    none = F.lit(0).cast("decimal(28,2)")
    steps = rows.withColumns({"gmv": F.coalesce(gmv, none), "priced": gmv.isNotNull().cast("long")}).withColumns(
        {
            "new": F.lag("priced").over(before).isNull().cast("long"),
            "gmv_step": F.col("gmv") - F.coalesce(F.lag("gmv").over(before), none),
            "priced_step": F.col("priced") - F.coalesce(F.lag("priced").over(before), F.lit(0)),
        }
    )
    return steps.groupBy("order_id", "load_date").agg(
        F.sum("new").alias("lines"), F.sum("gmv_step").alias("gmv"), F.sum("priced_step").alias("priced")
    )


def daily_changes(stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """By how much each batch changed the ``PARTS`` of each purchase day.

    An order's whole history is followed at once: in every batch that touched it, what it added to its day
    before is taken back, and what it adds now is put on its day of then. Lines of an order that hasn't
    arrived wait for it.
    """
    history = Window.partitionBy("order_id").orderBy("load_date")
    touched = order_versions(stg_orders).join(line_changes(stg_items), ["order_id", "load_date"], "full_outer")
    running = lambda name: F.sum(name).over(history)
    known = F.last("version", ignorenulls=True).over(history)
    states = touched.select(
        "order_id", "load_date", known.alias("order"),
        *(F.coalesce(running(c), F.lit(0)).alias(c) for c in ("lines", "gmv", "priced")),
    )
    added = F.struct(
        F.col(f"order.{DAY}").alias(DAY), (F.col("lines") > 0).cast("long").alias("orders"), "gmv", "priced",
        F.col("order.delivered"), F.col("order.on_time"),
    )
    now = states.select("order_id", "load_date", F.when(F.col("order").isNotNull(), added).alias("now"))
    both = now.withColumn("before", F.lag("now").over(history))

    def entry(side: str, sign: int) -> Column:
        value = F.col(side)
        parts = (F.when(value.isNotNull(), value[c] * sign).alias(c) for c in PARTS)
        return F.struct(value.isNotNull().alias("counts"), value[DAY].alias(DAY), *parts)

    entries = both.select("load_date", F.explode(F.array(entry("before", -1), entry("now", 1))).alias("entry"))
    return (
        entries.where("entry.counts").select("load_date", "entry.*")
        .groupBy("load_date", DAY)
        .agg(*(F.sum(c).alias(c) for c in PARTS))
    )


def sales_restatements(stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """One row per batch and purchase day whose sales or delivery figures it changed, with both values.

    A day without lines has no figures, as in the daily mart. The first batch restates nothing.
    """
    history = Window.partitionBy(DAY).orderBy("load_date")  # a row for each batch
    totals = daily_changes(stg_orders, stg_items).select("load_date", DAY, *(F.sum(c).over(history).alias(c) for c in PARTS))
    has_day = F.col(DAY).isNotNull()
    figures = F.struct(
        F.col("orders").alias("orders_cnt"),
        F.when(F.col("priced") > 0, F.col("gmv")).alias("gmv_sum"),
        F.when(has_day, F.col("delivered")).alias("delivered_orders_cnt"),
        F.when(has_day, F.col("on_time")).alias("on_time_orders_cnt"),
    )
    after = totals.select("load_date", DAY, F.when(F.col("orders") > 0, figures).alias("after"))
    sides = after.withColumn("before", F.lag("after").over(history))
    differs = reduce(lambda a, b: a | b, (~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in FIGURES))
    first = stg_orders.select("load_date").union(stg_items.select("load_date")).agg(F.min("load_date").alias("first"))
    later = sides.where(differs).join(F.broadcast(first), F.col("load_date") > F.col("first"))
    kind = lambda c: "double" if c == "gmv_sum" else "long"
    columns = [F.col(f"{side}.{c}").cast(kind(c)).alias(f"{c}_{side}") for c in FIGURES for side in ("before", "after")]
    return later.select("load_date", DAY, *columns)

"""Incremental jobs: the daily mart's lookback refresh, keyed upserts, batch-by-batch
replays, and the reconciliations that show what incremental maintenance misses.

Jobs that describe "the warehouse after batch X" take that batch date as a
parameter; raw tables are read as of a batch by filtering ``load_date``,
which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions import date_key, safe_timestamp, shift_date_key, timestamp_to_date, year_month_of_key
from martforge.operators import current, fact_history, incremental, marts, star
from martforge.operators.marts import DAY
from martforge.plans.models import Models, models_from_folder, new_warehouse
from martforge.session import use_utc
from martforge.sources.raw import MODELLED_TABLES, as_of, read_raw_folder
from martforge.sources.warehouse import Warehouse

SALES_DAILY = "agg_sales_daily"
LAST_DATE = "9999-12-31"  # as of this date, every batch is in


def batch_dates(raw_orders: DataFrame) -> list[str]:
    """Distinct load dates of a raw table, oldest first (one value per batch)."""
    return [r[0].isoformat() for r in raw_orders.select("load_date").distinct().orderBy("load_date").collect()]


def refresh_sales_daily(
    store: Warehouse, fact_orders: DataFrame, fact_items: DataFrame, full: bool = False,
    days: int = incremental.LOOKBACK_DAYS,
) -> DataFrame:
    """Refresh the stored daily mart and return it.

    A missing or empty mart (or ``full``) is rebuilt from scratch. Otherwise
    only days from the stored latest day minus ``days`` are recomputed, from
    facts filtered to those days, and merged by date key; older days stay as
    they were.
    """
    if full or not store.exists(SALES_DAILY):
        return store.overwrite(marts.agg_sales_daily(fact_orders, fact_items), SALES_DAILY)
    cutoff = incremental.lookback_cutoff(store.table(SALES_DAILY), DAY, days)
    if cutoff is None:
        return store.overwrite(marts.agg_sales_daily(fact_orders, fact_items), SALES_DAILY)
    updates = incremental.sales_daily_updates(fact_orders, fact_items, cutoff)
    return store.merge(updates, SALES_DAILY, [DAY])


def lookback_rows(spark: SparkSession, root: str, target_through: str) -> DataFrame:
    """Line-fact rows (all batches) inside the lookback window of a daily mart built through a batch."""
    target = models_from_folder(spark, root, through=target_through).agg_sales_daily
    cutoff = incremental.lookback_cutoff(target)
    return incremental.lookback_filter(models_from_folder(spark, root).fact_order_items, cutoff)


def merge_order_updates(spark: SparkSession, root: str, target_through: str) -> DataFrame:
    """Current orders after batch ``target_through``, upserted with the newest order rows of later batches."""
    use_utc(spark)
    store = new_warehouse(spark)
    raw_orders = read_raw_folder(spark, root, ["raw_orders"])["raw_orders"]
    target = Models(spark, {"raw_orders": as_of(raw_orders, target_through)}).int_orders_latest
    store.overwrite_keyed(target, "int_orders_latest", ["order_id"])
    later = raw_orders.where(F.col("load_date") > F.lit(target_through).cast("date"))
    updates = Models(spark, {"raw_orders": later}).int_orders_latest
    return store.merge(updates, "int_orders_latest", ["order_id"])


def store_fact_history(store: Warehouse, raw: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Store the order and line history of raw batches, from which :func:`refresh_as_of` takes the facts of any batch.

    Rows are sorted by purchase day, so a refresh reads only the row groups of its lookback window.
    """
    staged = Models(store.spark, raw)
    orders = store.overwrite(fact_history.order_history(staged.stg_orders), "order_history", cluster_by=[DAY])
    lines = fact_history.line_history(staged.stg_order_items, orders)
    return orders, store.overwrite(lines, "line_history", cluster_by=[DAY])


def refresh_as_of(store: Warehouse, history: tuple[DataFrame, DataFrame], load_date: str) -> DataFrame:
    """:func:`refresh_sales_daily` with the facts as they were once the batch ``load_date`` was in."""
    return refresh_sales_daily(store, *(fact_history.current_at(rows, load_date) for rows in history))


def sales_daily_incremental(spark: SparkSession, root: str, first_through: str) -> DataFrame:
    """The daily mart built through one batch, then refreshed once incrementally over all batches."""
    use_utc(spark)
    store = new_warehouse(spark)
    history = store_fact_history(store, read_raw_folder(spark, root, ["raw_orders", "raw_order_items"]))
    refresh_as_of(store, history, first_through)
    return refresh_as_of(store, history, LAST_DATE)


def replay_sales_daily(spark: SparkSession, root: str, store: Warehouse | None = None) -> DataFrame:
    """Replay the daily cycle over every batch: a full build after the first, then one
    incremental refresh per later batch with facts as of that batch. The mart is
    stored after every step."""
    use_utc(spark)
    store = store or new_warehouse(spark)
    raw = read_raw_folder(spark, root, ["raw_orders", "raw_order_items"])
    history = store_fact_history(store, raw)
    result = None
    for d in batch_dates(raw["raw_orders"]):
        result = refresh_as_of(store, history, d)
        store.prune_versions(SALES_DAILY)
    return result


def replay_incremental_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily mart as maintained by the production cycle over all batches."""
    return replay_sales_daily(spark, root)


def compare_daily(mart: DataFrame, full: DataFrame) -> DataFrame:
    """Purchase days where a maintained daily mart and a full recomputation disagree.

    One full outer join on the date key, orders without a day included. A day present on one side only is
    reported; otherwise money is compared as exact two-decimal numbers and
    counts exactly, NULL equal to NULL.
    """
    compared = ["gmv_sum", "items_cnt", "delivered_orders_cnt", "on_time_orders_cnt", "orders_in_fact_cnt"]
    m = mart.select(DAY, F.lit(True).alias("__in_mart"), *[F.col(c).alias(f"{c}_mart") for c in compared])
    f = full.select(F.col(DAY).alias("__day"), F.lit(True).alias("__in_full"), *[F.col(c).alias(f"{c}_full") for c in compared])

    def differs(c: str) -> F.Column:
        a, b = F.col(f"{c}_mart"), F.col(f"{c}_full")
        if c == "gmv_sum":
            a, b = a.cast("decimal(38,2)"), b.cast("decimal(38,2)")
        return ~a.eqNullSafe(b)

    one_side = F.col("__in_mart").isNull() | F.col("__in_full").isNull()
    cond = reduce(lambda x, y: x | y, [differs(c) for c in compared], one_side)
    return m.join(f, F.col(DAY).eqNullSafe(F.col("__day")), "full_outer").where(cond).select(
        F.coalesce(DAY, "__day").alias(DAY),
        F.col("gmv_sum_mart").cast("double"), F.col("gmv_sum_full").cast("double"),
        "items_cnt_mart", "items_cnt_full",
        "delivered_orders_cnt_mart", "delivered_orders_cnt_full",
        "on_time_orders_cnt_mart", "on_time_orders_cnt_full",
    )


def reconcile_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Days where the incrementally maintained daily mart differs from a full recomputation."""
    mart = replay_sales_daily(spark, root)
    full = models_from_folder(spark, root).agg_sales_daily
    return compare_daily(mart, full)


# ---------------------------------------------------------------------------
# What the lookback misses
# ---------------------------------------------------------------------------


def fact_key_cutoffs(raw_orders: DataFrame, raw_items: DataFrame, dates: list[str]) -> DataFrame:
    """For each batch date D: the lookback cutoff of a refresh run with D's batch, i.e. the day
    before the greatest purchase day in the line fact built from batches before D.

    Computed without rebuilding the fact once per batch: each order version
    (the staged row of one batch, valid until the order's next batch) with
    lines already loaded contributes its purchase day to every batch date
    during which it was current. Contributions are first reduced to the
    greatest day per (valid from, valid until) pair, a set no larger than the
    number of batch pairs, and only that small set is spread over the dates.
    """
    orders = current.latest_per_key(  # one row per order and batch
        raw_orders.select("order_id", "order_purchase_timestamp", "load_date", "ingestion_ts"),
        ["order_id", "load_date"], current.BATCH_ORDER,
    )
    by_order = Window.partitionBy("order_id").orderBy("load_date")
    versions = orders.select(
        "order_id",
        F.col("load_date").alias("valid_from"),
        F.lead("load_date").over(by_order).alias("valid_until"),
        date_key(timestamp_to_date(safe_timestamp("order_purchase_timestamp"))).alias("day"),
    )
    first_line = raw_items.groupBy("order_id").agg(F.min("load_date").alias("lines_from"))
    spans = (
        versions.join(first_line, "order_id", "inner")
        .select(F.greatest("valid_from", "lines_from").alias("start"), "valid_until", "day")
        .where(F.col("day").isNotNull())
        .where(F.col("valid_until").isNull() | (F.col("start") < F.col("valid_until")))
        .groupBy("start", "valid_until")
        .agg(F.max("day").alias("day"))
    )
    # a version counts for run D when it was loaded before D and not yet replaced by a batch before D
    batch_list = F.array(*[F.lit(d).cast("date") for d in dates])
    runs = F.filter(
        batch_list,
        lambda d: (F.col("start") < d) & (F.col("valid_until").isNull() | (F.col("valid_until") >= d)),
    )
    return (
        spans.select(F.explode(runs).alias("load_date"), "day")
        .groupBy("load_date")
        .agg(shift_date_key(F.max("day"), -incremental.LOOKBACK_DAYS).alias("cutoff_date_key"))
    )


def late_order_updates(spark: SparkSession, root: str) -> DataFrame:
    """Order rows of each batch that the incremental daily refresh of that batch ignores,
    because their purchase day precedes the batch's cutoff."""
    use_utc(spark)
    raw = read_raw_folder(spark, root, ["raw_orders", "raw_order_items"])
    dates = batch_dates(raw["raw_orders"])
    cutoffs = fact_key_cutoffs(raw["raw_orders"], raw["raw_order_items"], dates[1:])
    staged = Models(spark, {"raw_orders": raw["raw_orders"]}).stg_orders.select(
        "order_id", "load_date", date_key("order_purchase_dt").alias(DAY)
    )
    # one cutoff row per batch date
    return (
        staged.join(F.broadcast(cutoffs), "load_date")
        .where(F.col(DAY) < F.col("cutoff_date_key"))
        .select("order_id", "load_date", DAY, "cutoff_date_key")
    )


# ---------------------------------------------------------------------------
# Planned incremental models
# ---------------------------------------------------------------------------

CONTROL_TABLE = "_processed_batches"


def _last_processed(store: Warehouse, model: str) -> str | None:
    if not store.exists(CONTROL_TABLE):
        return None
    row = store.table(CONTROL_TABLE).where(F.col("model") == model).agg(F.max("load_date")).first()
    return None if row[0] is None else row[0].isoformat()


def _record_processed(store: Warehouse, model: str, load_date: str) -> None:
    spark = store.spark
    row = spark.createDataFrame([(model, load_date)], "model string, load_date string").select(
        "model", F.col("load_date").cast("date")
    )
    if store.exists(CONTROL_TABLE):
        row = store.table(CONTROL_TABLE).unionByName(row)
    store.overwrite(row, CONTROL_TABLE)


def upsert_new_order_batches(store: Warehouse, raw_orders: DataFrame, through: str) -> DataFrame:
    """Fold every order batch after the last processed one, up to ``through``, into the stored order fact.

    Only the unprocessed batches are read (a ``load_date`` range that prunes
    partitions); their newest row per order becomes a fact row that replaces
    the stored one. The processed batch is recorded, so running again for the
    same batch changes nothing.
    """
    last = _last_processed(store, "fact_orders")
    if last is not None and through <= last:
        return store.table("fact_orders")
    new_rows = raw_orders.where(F.col("load_date") <= F.lit(through).cast("date"))
    if last is not None:
        new_rows = new_rows.where(F.col("load_date") > F.lit(last).cast("date"))
    updates = star.fact_orders(Models(store.spark, {"raw_orders": new_rows}).int_orders_latest)
    out = store.merge(updates, "fact_orders", ["order_id"])
    _record_processed(store, "fact_orders", through)
    return out


def fact_orders_incremental(spark: SparkSession, root: str, start_through: str) -> DataFrame:
    """The order fact built through one batch, then upserted batch by batch to the last
    batch, with a repeated final run that must change nothing."""
    use_utc(spark)
    store = new_warehouse(spark)
    raw_orders = read_raw_folder(spark, root, ["raw_orders"])["raw_orders"]
    start = star.fact_orders(Models(spark, {"raw_orders": as_of(raw_orders, start_through)}).int_orders_latest)
    store.overwrite_keyed(start, "fact_orders", ["order_id"])
    _record_processed(store, "fact_orders", start_through)
    later = [d for d in batch_dates(raw_orders) if d > start_through]
    result = store.table("fact_orders")
    for d in later + later[-1:]:
        result = upsert_new_order_batches(store, raw_orders, d)
    return result


def touched_months(models: Models, new_stg_orders: DataFrame, new_stg_items: DataFrame) -> DataFrame:
    """Purchase months (from the current orders) of every order that appears in new batches.

    The month is NULL for orders without a readable purchase date.
    """
    ids = new_stg_orders.select("order_id").unionByName(new_stg_items.select("order_id")).distinct()
    return (
        ids.join(models.int_orders_latest.select("order_id", "order_purchase_dt"), "order_id")
        .select(year_month_of_key(date_key("order_purchase_dt")).alias("year_month"))
        .distinct()
    )


def _month_part() -> Column:
    """The part of the seller-monthly table that holds a month; those without a number share part 0."""
    return F.coalesce(F.col("year_month"), F.lit(0)).cast("int")


def store_seller_months(store: Warehouse, rows: DataFrame) -> DataFrame:
    """Write the seller-monthly mart in full, divided by purchase month."""
    return store.overwrite_divided(rows, "agg_seller_monthly", _month_part())


def rebuild_touched_months(store: Warehouse, models: Models, months: DataFrame) -> DataFrame:
    """Replace every stored seller-monthly row of the given months with a recomputation.

    Lines are filtered to the touched months before aggregating; the month list
    is bounded by the calendar, so it is broadcast. The table is divided by month
    (:func:`store_seller_months`), and the files of other months stay as they are.
    """
    numbers = [r[0] for r in months.select(_month_part()).distinct().collect()]
    months = F.broadcast(months.select(F.col("year_month").alias("touched")))
    lines = models.fact_order_items.join(months, year_month_of_key(DAY).eqNullSafe(F.col("touched")), "left_semi")
    fresh = marts.agg_seller_monthly(models.fact_orders, lines)
    return store.replace_parts(fresh, "agg_seller_monthly", _month_part(), numbers)


def seller_monthly_incremental(spark: SparkSession, root: str, start_through: str) -> DataFrame:
    """The seller-monthly mart built through one batch, then rebuilt only for the months
    touched by later batches."""
    use_utc(spark)
    store = new_warehouse(spark)
    raw = read_raw_folder(spark, root, MODELLED_TABLES)
    start = Models(spark, {n: as_of(df, start_through) for n, df in raw.items()})
    store_seller_months(store, start.agg_seller_monthly)
    now = Models(spark, raw)
    after = F.col("load_date") > F.lit(start_through).cast("date")
    months = touched_months(now, now.stg_orders.where(after), now.stg_order_items.where(after))
    return rebuild_touched_months(store, now, months)


def compare_seller_months(stored: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Seller-months where a stored mart disagrees with line totals recomputed from the line fact."""
    facts = (
        fact_items.withColumn("year_month", year_month_of_key(DAY))
        .groupBy("seller_key", "year_month")
        .agg(F.sum("item_qty").alias("items_cnt_facts"), F.sum("item_gmv").alias("gmv_facts_exact"))
    )
    mart = stored.select(
        "seller_key", "year_month", F.col("items_cnt").alias("items_cnt_mart"), F.col("gmv_sum").alias("gmv_sum_mart"),
        F.lit(True).alias("__in_mart"),
    )
    joined = mart.join(facts.withColumn("__in_facts", F.lit(True)), ["seller_key", "year_month"], "full_outer")
    gm = F.col("gmv_sum_mart").cast("decimal(38,2)")
    gf = F.col("gmv_facts_exact").cast("decimal(38,2)")
    gmv_differs = (gm.isNull() != gf.isNull()) | (F.abs(gm - gf) > F.lit(0.01))
    differs = (
        F.col("__in_mart").isNull() | F.col("__in_facts").isNull()
        | ~F.col("items_cnt_mart").eqNullSafe(F.col("items_cnt_facts")) | gmv_differs
    )
    return joined.where(differs).select(
        "seller_key", "year_month", "items_cnt_mart", "items_cnt_facts", F.col("gmv_sum_mart").cast("double"),
        F.col("gmv_facts_exact").cast("double").alias("gmv_sum_facts"),
    )


def reconcile_seller_months(spark: SparkSession, root: str, stored_through: str) -> DataFrame:
    """Seller-months where the mart stored after one batch disagrees with the current line fact."""
    store = new_warehouse(spark)
    stored = store.overwrite(models_from_folder(spark, root, through=stored_through).agg_seller_monthly,
                             "agg_seller_monthly")
    return compare_seller_months(stored, models_from_folder(spark, root).fact_order_items)


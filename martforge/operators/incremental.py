"""Incremental maintenance of the daily mart, and its blind spots.

The daily mart is refreshed by recomputing only days from one day before the
latest stored day onwards, then merging them by date key. Older days are
frozen: a late change to an old order never reaches them. The helpers here
compute that cutoff, apply it, and list what it misses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import date_key, shift_date_key_value
from martforge.operators.marts import DAY, agg_sales_daily

LOOKBACK_DAYS = 1


def latest_key(target: DataFrame, key: str = DAY) -> int | None:
    """Greatest date key stored in the target; None for an empty target.

    A single-row aggregate; only one scalar reaches the driver.
    """
    value = target.agg(F.max(key)).first()[0]
    return None if value is None else int(value)


def lookback_cutoff(target: DataFrame | None, key: str = DAY, days: int = LOOKBACK_DAYS) -> int | None:
    """The first date key to recompute: the target's latest day minus ``days`` calendar days.

    None (no filter, full build) when the target is missing or empty.
    """
    if target is None:
        return None
    latest = latest_key(target, key)
    return None if latest is None else shift_date_key_value(latest, -days)


def lookback_filter(df: DataFrame, cutoff: int | None, key: str = DAY) -> DataFrame:
    """Rows whose date key is on or after ``cutoff``; every row when the cutoff is None."""
    if cutoff is None:
        return df
    return df.where(F.col(key) >= F.lit(cutoff))


def sales_daily_updates(
    fact_orders: DataFrame, fact_items: DataFrame, cutoff: int | None
) -> DataFrame:
    """Daily mart rows for the days at or after ``cutoff`` (all days when None).

    The cutoff is applied to both facts before aggregating, so only the
    lookback window is read and shuffled.
    """
    return agg_sales_daily(lookback_filter(fact_orders, cutoff), lookback_filter(fact_items, cutoff))


def late_order_rows(stg_orders_of_batch: DataFrame, cutoff: int | None) -> DataFrame:
    """Staged order rows of one batch whose purchase day falls before that batch's cutoff.

    These are the rows an incremental refresh of the batch ignores. Rows with
    an unparseable purchase time have no day and are not reported.
    """
    rows = stg_orders_of_batch.select("order_id", "load_date", date_key("order_purchase_dt").alias(DAY))
    if cutoff is None:
        return rows.where(F.lit(False)).withColumn("cutoff_date_key", F.lit(None).cast("long"))
    return rows.where(F.col(DAY) < F.lit(cutoff)).withColumn("cutoff_date_key", F.lit(cutoff).cast("long"))

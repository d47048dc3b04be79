"""Profiling of the raw layer: parse failures, repeated rows, and what each batch changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import safe_timestamp
from martforge.operators.staging import LINEAGE_COLUMNS, ORDER_TIMESTAMP_COLUMNS


def timestamp_parse_failures(raw_orders: DataFrame) -> DataFrame:
    """Every non-NULL order timestamp text that the safe parse turns into NULL, per column, with its count.

    The five text columns are unpivoted with ``stack`` in one scan; values that
    parse are dropped before the only shuffle, the grouping by value.
    """
    names = [src for src, _ in ORDER_TIMESTAMP_COLUMNS]
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    long = raw_orders.selectExpr(f"stack({len(names)}, {pairs}) as (column_name, raw_value)")
    failed = long.where(F.col("raw_value").isNotNull() & safe_timestamp("raw_value").isNull())
    return failed.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("occurrences"))


def duplicate_rows(table_name: str, df: DataFrame) -> DataFrame:
    """Row count, distinct-row count and surplus copies per batch of one table.

    Rows are grouped on all columns (NULL equal to NULL), so repeated rows
    collapse map-side before the shuffle; the per-batch rollup then works on
    distinct rows only.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.groupBy("load_date").agg(
        F.lit(table_name).alias("table_name"),
        F.sum("__n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        "table_name", "load_date", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_copies")
    )


def duplicate_raw_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Batches of each table that hold exact repeated rows."""
    parts = [duplicate_rows(name, df) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).where(F.col("extra_copies") > 0)


def key_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key and batch, flagged new, changed or unchanged against the key's previous batch.

    A key's copies within one batch are collapsed first (map-side, by a
    grouping), so the window over each key's history sees at most one row per
    batch. Values compare as stored, column by column, NULL equal to NULL.
    ``copies`` is the number of rows the key has in the batch.
    """
    data_cols = [c for c in df.columns if c not in LINEAGE_COLUMNS and c not in keys]
    one_per_batch = df.groupBy(*keys, "load_date").agg(
        F.count(F.lit(1)).alias("__copies"), *[F.first(c, ignorenulls=False).alias(c) for c in data_cols]
    )
    history = Window.partitionBy(*keys).orderBy("load_date")
    seen_before = F.lag(F.lit(1)).over(history).isNotNull()
    same = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.lag(c).over(history)) for c in data_cols],
        F.lit(True),
    )
    status = F.when(~seen_before, "new").when(same, "unchanged").otherwise("changed")
    return one_per_batch.select(*keys, "load_date", status.alias("status"), F.col("__copies").alias("copies"))


def batch_delta(table_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per batch of one table: rows, and its distinct keys split into new, changed and unchanged."""
    return key_versions(df, keys).groupBy("load_date").agg(
        F.sum("copies").alias("rows"),
        F.count_if(F.col("status") == "new").alias("new_keys"),
        F.count_if(F.col("status") == "changed").alias("changed_keys"),
        F.count_if(F.col("status") == "unchanged").alias("unchanged_keys"),
    ).select(F.lit(table_name).alias("table_name"), "load_date", "rows", "new_keys", "changed_keys", "unchanged_keys")


def batch_delta_summary(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [batch_delta(n, df, keys[n]) for n, df in tables.items()])

"""Ingestion jobs: load dated landing batches into the raw tables, idempotently.

A batch run validates that all expected files are present, then for each
table reads the CSV (columns matched by header name, short rows rejected),
stamps the four lineage columns, creates the raw table if absent and replaces
the batch's ``load_date`` partition. Reloading a batch therefore adds no
duplicates and leaves every other batch untouched, which is also how an
interrupted backfill is resumed: rerun from the interrupted batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.session import use_utc
from martforge.sources import landing
from martforge.sources.raw import LANDING_FILES, RAW_TABLES, ddl
from martforge.sources.warehouse import Warehouse

SUMMARY_SCHEMA = "table_name string, load_date string, rows_loaded long"

# Tables of one batch loaded at the same time.
MAX_PARALLEL_LOADS = 9


def utc_clock() -> str:
    """The current UTC time as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def _summary(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SUMMARY_SCHEMA).select(
        "table_name", F.col("load_date").cast("date").alias("load_date"), "rows_loaded"
    )


def batch_rows(store: Warehouse, table: str, load_date: str) -> int:
    """Rows of one batch in a raw table (the filter prunes to that partition)."""
    return store.table(table).where(F.col("load_date") == F.lit(load_date).cast("date")).count()


def load_table_batch(
    store: Warehouse, landing_root: str, table: str, load_date: str, ingestion_ts: str
) -> int:
    """Load one table's file of a batch into its raw table; returns the rows now in that partition."""
    spark = store.spark
    path = f"{landing.batch_folder(landing_root, load_date)}/{LANDING_FILES[table]}"
    data = landing.read_landing_table(spark, landing_root, load_date, table)
    stamped = landing.stamp_lineage(data, load_date, ingestion_ts, landing.qualified_path(spark, path))
    store.ensure_raw_table(table, ddl(table))
    store.replace_partition(table, stamped, load_date)
    return batch_rows(store, table, load_date)


def ingest_batch(
    store: Warehouse,
    landing_root: str,
    load_date: str,
    ingestion_ts: str | None = None,
    tables: Sequence[str] = RAW_TABLES,
) -> DataFrame:
    """Validate and load one dated batch; one summary row per table.

    Fails, naming the missing files, when the batch folder is empty or lacks
    any expected file. All tables of the batch share one ingestion time.
    """
    use_utc(store.spark)
    landing.require_complete_batch(store.spark, landing_root, load_date, [LANDING_FILES[t] for t in tables])
    ts = ingestion_ts or utc_clock()
    for t in tables:  # create missing tables first, so loads only touch their own partition
        store.ensure_raw_table(t, ddl(t))
    # the tables of a batch are independent: their loads run as concurrent Spark jobs
    with ThreadPoolExecutor(max_workers=max(1, min(len(tables), MAX_PARALLEL_LOADS))) as pool:
        counts = list(pool.map(lambda t: load_table_batch(store, landing_root, t, load_date, ts), tables))
    return _summary(store.spark, [(t, load_date, n) for t, n in zip(tables, counts)])


def raw_row_counts(store: Warehouse, dates: Sequence[str], tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Rows per table and batch date as stored, 0 for a batch that loaded no rows.

    One grouped count per table; the (table, date) frame it is matched to is
    built from the two short lists of names and dates.
    """
    spark = store.spark
    frame = _summary(spark, [(t, d, 0) for t in tables for d in dates]).drop("rows_loaded")
    counts = None
    for t in tables:
        part = store.table(t).groupBy("load_date").agg(F.count(F.lit(1)).alias("rows_loaded"))
        part = part.select(F.lit(t).alias("table_name"), "load_date", "rows_loaded")
        counts = part if counts is None else counts.unionByName(part)
    return frame.join(counts, ["table_name", "load_date"], "left").select(
        "table_name", "load_date", F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded")
    )


def backfill(
    store: Warehouse,
    landing_root: str,
    dates: Sequence[str],
    clock: Callable[[], str] = utc_clock,
    tables: Sequence[str] = RAW_TABLES,
) -> DataFrame:
    """Ingest the given batches oldest first, each as one :func:`ingest_batch` run.

    Every batch's manifest is validated just before it loads; ingestion times
    come from ``clock`` and so never decrease with the load date. Returns the
    stored row count per table and batch.
    """
    for d in sorted(dates):
        ingest_batch(store, landing_root, d, clock(), tables)
    return raw_row_counts(store, sorted(dates), tables)


def resume_backfill(
    store: Warehouse,
    landing_root: str,
    dates: Sequence[str],
    restart_from: str,
    clock: Callable[[], str] = utc_clock,
    tables: Sequence[str] = RAW_TABLES,
) -> DataFrame:
    """Restart a backfill at ``restart_from``: that batch is reloaded in full (every table's
    partition replaced, whatever a torn earlier attempt left), then the later batches
    load as usual. Earlier batches are not touched."""
    for d in sorted(x for x in dates if x >= restart_from):
        ingest_batch(store, landing_root, d, clock(), tables)
    return raw_row_counts(store, sorted(dates), tables)


def load_raw_history(store: Warehouse, tables: dict[str, DataFrame]) -> None:
    """Copy already stamped raw rows (every batch) into raw tables, one dynamic-partition insert per table."""
    for name, df in tables.items():
        store.ensure_raw_table(name, ddl(name))
        cols = [f.name for f in store.table(name).schema.fields]
        df.select(*cols).write.insertInto(f"{store.database}.{name}")

"""Continuous ingestion: watch the landing root and append every new file to its raw table.

One streaming query per table reads ``<landing_root>/dt=*/<file>`` with the
table's fixed columns (the header must name them, in order). Each row is
stamped with ``load_date`` from its ``dt=`` folder, the landing file's name and
path, and the micro-batch time as ``ingestion_ts``, then appended through the
Parquet file sink, partitioned by ``load_date``. The sink's commit log and the
source's record of seen files live in the checkpoint folder, so a restarted
query neither reads a file twice nor skips one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.sources.landing import CSV_OPTIONS
from martforge.sources.raw import DATA_COLUMNS, LANDING_FILES, RAW_TABLES, data_column_names

_LANDING_FILE = r"^(.*/dt=\d{4}-\d{2}-\d{2}/[^/]+)"
_BATCH_DATE = r"/dt=(\d{4}-\d{2}-\d{2})/"


def landing_stream(spark: SparkSession, landing_root: str, table: str) -> DataFrame:
    """A stream of one table's landing rows, typed and stamped with lineage."""
    schema = ", ".join(f"`{c}` string" for c in data_column_names(table))
    src = (
        spark.readStream.schema(schema)
        .options(**CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(f"{landing_root.rstrip('/')}/dt=*/{LANDING_FILES[table]}")
    )
    path = F.col("_metadata.file_path")
    landing_file = F.regexp_extract(path, _LANDING_FILE, 1)
    return src.select(
        *[F.col(f"`{c}`").cast(t).alias(c) for c, t in DATA_COLUMNS[table]],
        F.regexp_extract(path, _BATCH_DATE, 1).cast("date").alias("load_date"),
        F.current_timestamp().alias("ingestion_ts"),
        F.element_at(F.split(landing_file, "/"), -1).alias("source_file"),
        landing_file.alias("source_uri"),
    )


def start_landing_ingest(
    spark: SparkSession, landing_root: str, raw_root: str, checkpoint_root: str,
    tables: Sequence[str] = RAW_TABLES, available_now: bool = False,
) -> list[StreamingQuery]:
    """Start one appending query per table; ``available_now`` processes what has landed and stops."""
    queries = []
    for t in tables:
        writer = (
            landing_stream(spark, landing_root, t)
            .writeStream.format("parquet")
            .option("path", f"{raw_root.rstrip('/')}/{t}")
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{t}")
            .partitionBy("load_date")
            .queryName(f"landing_{t}")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries


def ingest_available(
    spark: SparkSession, landing_root: str, raw_root: str, checkpoint_root: str, tables: Sequence[str] = RAW_TABLES
) -> None:
    """Process every file that has landed since the last run, then stop."""
    for q in start_landing_ingest(spark, landing_root, raw_root, checkpoint_root, tables, available_now=True):
        q.awaitTermination()


def streamed_row_counts(
    spark: SparkSession, raw_root: str, dates: Sequence[str], tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Rows per table and batch date in the streamed raw tables (0 where a batch had none)."""
    frame = spark.createDataFrame([(t, d) for t in tables for d in dates], "table_name string, load_date string")
    frame = frame.withColumn("load_date", F.col("load_date").cast("date"))
    counts = None
    for t in tables:
        part = spark.read.parquet(f"{raw_root.rstrip('/')}/{t}").groupBy("load_date").agg(
            F.count(F.lit(1)).alias("rows_loaded")
        ).select(F.lit(t).alias("table_name"), "load_date", "rows_loaded")
        counts = part if counts is None else counts.unionByName(part)
    return frame.join(counts, ["table_name", "load_date"], "left").select(
        "table_name", "load_date", F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded")
    )

"""Check jobs: run declared data checks over models built from a folder of raw tables.

Table models are written once to a fresh warehouse before checks that read
them, so a suite of many checks reads stored Parquet rather than recomputing
the models for each check.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import quality
from martforge.operators.quality import Check
from martforge.plans.models import Models, materialize, models_from_folder, new_warehouse
from martforge.session import use_utc
from martforge.sources.raw import FRESHNESS_TABLES, read_raw_folder

# Optional profiling instances on raw tables, beside the declared model checks.
PROFILE_UNIQUE = [Check("raw_order_reviews", "unique", ("review_id",))]
PROFILE_UNIQUE_COMBINATION = [
    Check("raw_order_payments", "unique_combination", ("order_id", "payment_sequential", "load_date"))
]


def _suite(kind: str, keep: Callable[[Check], bool] = lambda c: True) -> list[Check]:
    return [c for c in quality.declared_suite() if c.kind == kind and keep(c)]


def _models_for(spark: SparkSession, root: str, checks: list[Check], extra_tables=()) -> Mapping[str, DataFrame]:
    """Models the checks read; table models are materialized first."""
    models = models_from_folder(spark, root)
    names = {c.model for c in checks} | {c.parent for c in checks if c.parent}
    tables = [n for n in names if n.startswith(("dim_", "fact_", "agg_"))]
    store = new_warehouse(spark)
    share_current_state(models, checks, store)
    if tables:
        materialize(models, store, tables)
    out = {n: models.get(n) for n in names if not n.startswith("raw_")}
    if extra_tables:
        out.update(read_raw_folder(spark, root, extra_tables))
    return out


def share_current_state(models: Models, checks: list[Check], store) -> None:
    """Write each current-state view that more than one check reads to the run's warehouse.

    A current-state view is a window over the whole raw history; storing it
    once as Parquet spares recomputing it per check, and later reads are
    columnar and pruned.
    """
    uses: dict[str, int] = {}
    for c in checks:
        for name in c.upstream:
            uses[name] = uses.get(name, 0) + 1
    shared = [name for name, n in uses.items() if name.startswith("int_") and n > 1]
    if not shared:
        return
    with ThreadPoolExecutor(max_workers=len(shared)) as pool:
        for name, table in zip(shared, pool.map(lambda n: store.overwrite(models.get(n), n), shared)):
            models.__dict__[name] = table


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every declared not-null column of the five staging models."""
    checks = _suite("not_null", lambda c: c.model.startswith("stg_"))
    models = _models_for(spark, root, checks)
    return quality.evaluate_checks(checks, models).select("model", "column_name", "failures", "severity")


def check_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    """Rows outside declared inclusive bounds, for each declared range; NULLs pass."""
    checks = _suite("accepted_range")
    models = _models_for(spark, root, checks)
    return quality.evaluate_checks(checks, models).select("model", "column_name", "failures")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Every non-NULL value held by more than one row in a column declared unique."""
    checks = _suite("unique") + PROFILE_UNIQUE
    models = _models_for(spark, root, checks, extra_tables=("raw_order_reviews",))
    parts = [
        quality.check_unique(models[c.model], c.column).select(
            F.lit(c.model).alias("model"),
            F.lit(c.column).alias("column_name"),
            F.col(c.column).cast("string").alias("value"),
            F.col("occurrences").cast("long"),
        )
        for c in checks
    ]
    return _union(parts)


def key_text(columns: list[str]) -> F.Column:
    """Key tuple as text: values joined by ``|``, dates as ``yyyy-MM-dd``, NULL as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Every key tuple held by more than one row in a model declared unique on it."""
    checks = _suite("unique_combination") + PROFILE_UNIQUE_COMBINATION
    models = _models_for(spark, root, checks, extra_tables=("raw_order_payments",))
    parts = [
        quality.check_unique_combination(models[c.model], c.columns).select(
            F.lit(c.model).alias("model"),
            key_text(list(c.columns)).alias("key_value"),
            F.col("occurrences").cast("long"),
        )
        for c in checks
    ]
    return _union(parts)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct non-NULL value outside its declared domain, with its row count."""
    checks = _suite("accepted_values")
    models = _models_for(spark, root, checks)
    parts = [
        quality.check_accepted_values(models[c.model], c.column, c.values).select(
            F.lit(c.model).alias("model"),
            F.lit(c.column).alias("column_name"),
            F.col(c.column).alias("value"),
            F.col("occurrences").cast("long"),
            F.lit(c.severity).alias("severity"),
        )
        for c in checks
    ]
    return _union(parts)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, for every declared relationship."""
    checks = _suite("relationships")
    models = _models_for(spark, root, checks)
    parts = [
        quality.relationship_failures(models[c.model], c.column, models[c.parent], c.parent_column).select(
            F.lit(c.model).alias("child_model"),
            F.lit(c.column).alias("column_name"),
            F.lit(c.parent).alias("parent_model"),
            "failures",
            F.lit(c.severity).alias("severity"),
        )
        for c in checks
    ]
    return _union(parts)


def source_freshness_of(tables: Mapping[str, DataFrame], now: F.Column) -> DataFrame:
    """Grade each source by the age of its newest ``ingestion_ts`` at ``now``.

    ``age_hours`` is fractional; status is ``error`` above 49 hours, ``warn``
    above 25, else ``pass``. An empty source has no newest time and is an error.
    """
    parts = [
        df.agg(F.max("ingestion_ts").alias("max_loaded_at")).select(F.lit(name).alias("table_name"), "max_loaded_at")
        for name, df in tables.items()
    ]
    ages = _union(parts).withColumn(
        "age_hours", (F.unix_micros(now) - F.unix_micros("max_loaded_at")) / F.lit(3_600_000_000.0)
    )
    status = (
        F.when(F.col("max_loaded_at").isNull() | (F.col("age_hours") > 49), "error")
        .when(F.col("age_hours") > 25, "warn")
        .otherwise("pass")
    )
    return ages.select("table_name", "max_loaded_at", "age_hours", status.alias("status"))


def source_freshness(spark: SparkSession, root: str, now: str | None = None) -> DataFrame:
    """Freshness of the seven refreshed sources at ``now`` (``yyyy-MM-dd HH:mm:ss`` UTC; default: the clock)."""
    use_utc(spark)
    tables = read_raw_folder(spark, root, FRESHNESS_TABLES)
    at = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return source_freshness_of(tables, at)


def quality_report_of(models: Models | Mapping[str, DataFrame]) -> DataFrame:
    """The whole declared suite over built models: every check with failures and a status."""
    if isinstance(models, Models):
        names = {c.model for c in quality.declared_suite()} | {
            c.parent for c in quality.declared_suite() if c.parent
        }
        models = {n: models.get(n) for n in names}
    return quality.quality_report(models)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Build every model from all batches and evaluate the whole declared suite (178 checks)."""
    models = models_from_folder(spark, root)
    store = new_warehouse(spark)
    share_current_state(models, quality.declared_suite(), store)
    materialize(models, store)
    return quality_report_of(models)

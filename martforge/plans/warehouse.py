"""The warehouse build: freshness gate, nineteen models in order, checks after each.

Staging and current-state models are published as views (the current-state
views are cached for the run, since their checks and the facts all read
them). Dimensions, facts and the two full marts are overwritten; the daily
mart is merged incrementally unless a full refresh is asked for. After each
model its declared checks run. A model that fails an error-level check stays
built, and everything that reads it is skipped; warnings block nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import CALENDAR_END, CALENDAR_START
from martforge.operators import quality
from martforge.plans import descriptions
from martforge.plans.checks import source_freshness_of
from martforge.plans.incremental import refresh_sales_daily
from martforge.plans.models import Models, write_table
from martforge.session import use_utc
from martforge.sources.raw import FRESHNESS_TABLES
from martforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Build order and the models each one reads.
UPSTREAM: dict[str, tuple[str, ...]] = {
    "stg_customers": (), "stg_sellers": (), "stg_products": (), "stg_orders": (), "stg_order_items": (),
    "int_customers_latest": ("stg_customers",),
    "int_sellers_latest": ("stg_sellers",),
    "int_products_latest": ("stg_products",),
    "int_orders_latest": ("stg_orders",),
    "int_order_items_latest": ("stg_order_items",),
    "dim_customers": ("int_customers_latest",),
    "dim_sellers": ("int_sellers_latest",),
    "dim_products": ("int_products_latest",),
    "dim_date": (),
    "fact_orders": ("int_orders_latest",),
    "fact_order_items": ("int_order_items_latest", "int_orders_latest"),
    "agg_orders": ("fact_orders", "fact_order_items"),
    "agg_sales_daily": ("fact_orders", "fact_order_items"),
    "agg_seller_monthly": ("fact_orders", "fact_order_items"),
}
MODEL_ORDER = tuple(UPSTREAM)
VIEWS = tuple(m for m in MODEL_ORDER if m.startswith(("stg_", "int_")))

SUMMARY_SCHEMA = "model string, status string, row_count long"


class BuildResult:
    """Outcome of one build: per-model status and the check results."""

    def __init__(self, summary: DataFrame, checks: DataFrame | None, freshness: DataFrame):
        self.summary, self.checks, self.freshness = summary, checks, freshness


def refresh_warehouse(
    store: Warehouse,
    raw: Mapping[str, DataFrame],
    now: str | None = None,
    full_refresh: bool = False,
    calendar: tuple[str, str] = (CALENDAR_START, CALENDAR_END),
    gated: bool = True,
) -> BuildResult:
    """Build every model from the raw tables into ``store``.

    ``now`` (``yyyy-MM-dd HH:mm:ss`` UTC) is the clock the freshness gate
    measures against, by default the current time. If any refreshed source is
    error-stale or missing nothing is built, unless ``gated`` is False. ``full_refresh`` rebuilds the daily mart
    from scratch instead of merging the lookback window. ``calendar`` gives the first and
    last day of the date dimension; orders outside it fail the date checks.
    """
    spark = store.spark
    use_utc(spark)
    missing = spark.createDataFrame([], "ingestion_ts timestamp")
    freshness_tables = {t: raw.get(t, missing) for t in FRESHNESS_TABLES}
    at = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    freshness = source_freshness_of(freshness_tables, at)
    stale = [r["table_name"] for r in freshness.where("status = 'error'").collect()] if gated else []
    if stale:
        log.error("sources too stale to build: %s", ", ".join(stale))
        rows = [(m, "skipped", None) for m in MODEL_ORDER]
        return BuildResult(spark.createDataFrame(rows, SUMMARY_SCHEMA), None, freshness)

    models = Models(spark, raw, calendar)
    suite = quality.declared_suite()
    status: dict[str, str] = {}
    failing: set[str] = set()  # built, but not to be read
    counts: dict[str, int | None] = {}
    results: list[DataFrame] = []
    cached: list[DataFrame] = []

    def run(name: str) -> tuple[str, int | None, DataFrame | None, DataFrame | None]:
        if any(status.get(up) != "built" or up in failing for up in UPSTREAM[name]):
            return "skipped", None, None, None
        built = _build(store, models, name, full_refresh)
        held = None
        if name.startswith("int_"):
            built = held = built.persist(StorageLevel.MEMORY_AND_DISK)
        models.__dict__[name] = built
        own = [c for c in suite if c.model == name and all(status.get(p) == "built" for p in c.upstream if p != name)]
        checked = None
        if own:
            evaluated = quality.with_status(quality.evaluate_checks(own, {n: models.get(n) for n in _names(own)}))
            rows = evaluated.collect()
            checked = spark.createDataFrame(rows, evaluated.schema)
            for r in rows:
                if r["status"] == "warn":
                    log.warning("check %s: %d failures", r["check_name"], r["failures"])
            if any(r["status"] == "error" for r in rows):
                log.error("%s fails its own checks; models that read it are skipped", name)
                failing.add(name)
        return "built", built.count(), checked, held

    # models of one level read only earlier levels (checks included), so they build concurrently
    for level in build_levels(suite):
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            outcomes = list(pool.map(run, level))
        for name, (state, n, checked, held) in zip(level, outcomes):
            status[name], counts[name] = state, n
            if checked is not None:
                results.append(checked)
            if held is not None:
                cached.append(held)
    for df in cached:
        df.unpersist()
    summary = spark.createDataFrame([(m, status[m], counts[m]) for m in MODEL_ORDER], SUMMARY_SCHEMA)
    checks = None
    for part in results:
        checks = part if checks is None else checks.unionByName(part)
    return BuildResult(summary, checks, freshness)


def build_levels(suite: list[quality.Check]) -> list[list[str]]:
    """Models grouped by build level: a model comes after every model it reads and every
    parent its checks refer to, so its gating sees final statuses of all of them."""
    needs = {m: set(UPSTREAM[m]) for m in MODEL_ORDER}
    for c in suite:
        if c.parent and c.model in needs:
            needs[c.model].add(c.parent)
    level: dict[str, int] = {}

    def depth(m: str) -> int:
        if m not in level:
            level[m] = 1 + max((depth(p) for p in needs[m]), default=-1)
        return level[m]

    for m in MODEL_ORDER:
        depth(m)
    return [[m for m in MODEL_ORDER if level[m] == d] for d in range(max(level.values()) + 1)]


def _names(checks: list[quality.Check]) -> set[str]:
    return {c.model for c in checks} | {c.parent for c in checks if c.parent}


def publish_model_view(store: Warehouse, rows: DataFrame, name: str) -> DataFrame:
    """Publish a staging or current-state model with the texts that describe it and its columns."""
    return store.publish_view(rows, name, descriptions.MODELS[name], descriptions.column_texts(rows))


def _build(store: Warehouse, models: Models, name: str, full_refresh: bool) -> DataFrame:
    if name in VIEWS:
        publish_model_view(store, models.get(name), name)
        return models.get(name)
    if name == "agg_sales_daily":
        daily = refresh_sales_daily(store, models.fact_orders, models.fact_order_items, full=full_refresh)
        store.describe(name, descriptions.MODELS[name], descriptions.column_texts(daily))
        return daily
    return write_table(store, models.get(name), name)


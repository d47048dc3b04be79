"""Data checks: each check is a query for violations; an empty answer passes.

The generic checks (not-null, unique, unique combination, accepted values,
accepted range, relationships) and the three order reconciliations are plain
DataFrame queries. Evaluating a suite fuses all row-level checks of one model
(not-null, range, accepted values) into a single aggregate, so a model is
scanned once for them however many columns are declared.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions import ORDER_STATUSES, STATE_CODES

ERROR, WARN = "error", "warn"


# --------------------------------------------------------------------------
# Generic checks, returning violating rows
# --------------------------------------------------------------------------


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key tuples held by more than one row; NULLs group together like values."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def outside_values(column: str, values: Sequence[str]) -> Column:
    return F.col(column).isNotNull() & ~F.col(column).isin(*values)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its row count."""
    return df.where(outside_values(column, values)).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))


def outside_range(column: str, low: float | None, high: float | None) -> Column:
    c = F.col(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    return c.isNotNull() & cond


def check_accepted_range(df: DataFrame, column: str, low: float | None = None, high: float | None = None) -> DataFrame:
    """Rows whose non-NULL value lies outside the inclusive bounds."""
    return df.where(outside_range(column, low, high))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row.

    A left anti join: Catalyst broadcasts the parent keys when they are small
    (a calendar) and sort-merges otherwise; no side is forced into memory.
    """
    keys = parent.select(F.col(field_name).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("__parent_key"), "left_anti")


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """One row: the number of child rows whose non-NULL reference has no parent.

    Child references are first counted per distinct value (a map-side partial
    aggregate), so a hot reference is one row before the anti join's shuffle.
    """
    refs = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__rows"))
    missing = check_relationships(refs, column, parent, field_name)
    return missing.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("failures"))


def reconcile_order_totals(
    fact_items: DataFrame, agg_orders: DataFrame, line_column: str, mart_column: str, tolerance: float | None
) -> DataFrame:
    """Orders whose summed line measure differs from the order mart's value.

    ``tolerance`` None means exact comparison (``!=``); otherwise a difference
    counts when its absolute value exceeds the tolerance. Money is compared as
    two-decimal exact numbers, so a difference of exactly 0.01 is within a 0.01
    tolerance. Only orders on both sides with a non-NULL difference are reported.
    """
    lines = fact_items.groupBy("order_id").agg(F.sum(line_column).alias("line_value"))
    mart = agg_orders.select("order_id", F.col(mart_column).alias("mart_value"))
    joined = lines.join(mart, "order_id", "inner")
    if tolerance is None:
        diff = F.col("line_value") - F.col("mart_value")
        return joined.select("order_id", "line_value", "mart_value", diff.alias("diff")).where(F.col("diff") != 0)
    exact_line = F.col("line_value").cast("decimal(38,2)")
    exact_mart = F.col("mart_value").cast("decimal(38,2)")
    exact_diff = exact_line - exact_mart
    return joined.where(F.abs(exact_diff) > F.lit(tolerance)).select(
        "order_id",
        F.col("line_value").cast("double").alias("line_value"),
        F.col("mart_value").cast("double").alias("mart_value"),
        exact_diff.cast("double").alias("diff"),
    )


def reconcile_gmv(fact_items: DataFrame, agg_orders: DataFrame) -> DataFrame:
    return reconcile_order_totals(fact_items, agg_orders, "item_gmv", "order_gmv", 0.01)


def reconcile_freight(fact_items: DataFrame, agg_orders: DataFrame) -> DataFrame:
    return reconcile_order_totals(fact_items, agg_orders, "item_freight", "order_freight", 0.01)


def reconcile_items_qty(fact_items: DataFrame, agg_orders: DataFrame) -> DataFrame:
    return reconcile_order_totals(fact_items, agg_orders, "item_qty", "order_items_qty", None)


# --------------------------------------------------------------------------
# Declared suite
# --------------------------------------------------------------------------


@dataclass(frozen=True)
class Check:
    """One declared check on one model."""

    model: str
    kind: str
    columns: tuple[str, ...]
    severity: str = ERROR
    values: tuple[str, ...] = ()
    low: float | None = None
    high: float | None = None
    parent: str | None = None
    parent_column: str | None = None

    @property
    def column(self) -> str:
        return self.columns[0]

    @property
    def name(self) -> str:
        base = f"{self.kind}__{self.model}__{'__'.join(self.columns)}"
        return f"{base}__{self.parent}" if self.parent else base

    @property
    def upstream(self) -> tuple[str, ...]:
        return (self.model,) + ((self.parent,) if self.parent else ())


def not_null(model: str, *cols: str, severity: str = ERROR) -> list[Check]:
    return [Check(model, "not_null", (c,), severity) for c in cols]


def unique(model: str, *cols: str) -> list[Check]:
    return [Check(model, "unique", (c,)) for c in cols]


def unique_combination(model: str, *cols: str) -> list[Check]:
    return [Check(model, "unique_combination", tuple(cols))]


def accepted_values(model: str, col: str, values: Sequence[str], severity: str = ERROR) -> list[Check]:
    return [Check(model, "accepted_values", (col,), severity, values=tuple(values))]


def accepted_range(model: str, *cols: str, low: float | None = None, high: float | None = None) -> list[Check]:
    return [Check(model, "accepted_range", (c,), low=low, high=high) for c in cols]


def relationship(model: str, col: str, parent: str, parent_col: str, severity: str = ERROR) -> list[Check]:
    return [Check(model, "relationships", (col,), severity, parent=parent, parent_column=parent_col)]


def reconciliation(name: str) -> list[Check]:
    return [Check("agg_orders", "reconcile", (name,), parent="fact_order_items")]


LOADED = ("load_date", "ingestion_ts")
SIZES = ("product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
ORDER_DATE_KEYS = (
    "order_purchase_date_key", "order_approved_date_key",
    "order_delivered_customer_date_key", "order_estimated_delivery_date_key",
)
DAILY_MEASURES = (
    "orders_cnt", "items_cnt", "items_price_sum", "freight_sum", "gmv_sum", "avg_order_value",
    "avg_item_value", "orders_in_fact_cnt", "delivered_orders_cnt", "on_time_orders_cnt",
)
MONTHLY_MEASURES = (
    "orders_cnt", "items_cnt", "items_price_sum", "freight_sum", "gmv_sum", "avg_order_value",
    "avg_item_value", "delivered_orders_cnt", "on_time_orders_cnt",
)


def declared_suite() -> list[Check]:
    """Every check the warehouse declares, model by model (175 generic plus 3 reconciliations)."""
    s: list[Check] = []
    # staging
    s += unique_combination("stg_customers", "customer_id", "load_date")
    s += not_null("stg_customers", "customer_id", "customer_unique_id", *LOADED)
    s += unique_combination("stg_sellers", "seller_id", "load_date")
    s += not_null("stg_sellers", "seller_id", *LOADED)
    s += accepted_values("stg_sellers", "seller_state", STATE_CODES, WARN)
    s += unique_combination("stg_products", "product_id", "load_date")
    s += not_null("stg_products", "product_id", *LOADED)
    s += accepted_range("stg_products", *SIZES, low=0)
    s += unique_combination("stg_orders", "order_id", "load_date")
    s += not_null("stg_orders", "order_id", "customer_id", "order_purchase_ts", "order_purchase_dt", *LOADED)
    s += accepted_values("stg_orders", "order_status", ORDER_STATUSES)
    s += unique_combination("stg_order_items", "order_id", "order_item_id", "load_date")
    s += not_null("stg_order_items", "order_id", "order_item_id", "product_id", "seller_id", *LOADED)
    # current state
    s += unique_combination("int_customers_latest", "customer_id")
    s += not_null("int_customers_latest", "customer_id", "customer_unique_id", *LOADED)
    s += unique_combination("int_sellers_latest", "seller_id")
    s += not_null("int_sellers_latest", "seller_id", *LOADED)
    s += unique_combination("int_products_latest", "product_id")
    s += not_null("int_products_latest", "product_id", *LOADED)
    s += accepted_range("int_products_latest", *SIZES, low=0)
    s += unique_combination("int_orders_latest", "order_id")
    s += not_null("int_orders_latest", "order_id", *LOADED)
    s += relationship("int_orders_latest", "customer_id", "int_customers_latest", "customer_id", WARN)
    s += unique_combination("int_order_items_latest", "order_id", "order_item_id")
    s += not_null("int_order_items_latest", "order_id", "order_item_id", "product_id", "seller_id", *LOADED)
    s += relationship("int_order_items_latest", "order_id", "int_orders_latest", "order_id", WARN)
    s += relationship("int_order_items_latest", "product_id", "int_products_latest", "product_id", WARN)
    s += relationship("int_order_items_latest", "seller_id", "int_sellers_latest", "seller_id", WARN)
    # dimensions
    s += unique("dim_customers", "customer_key", "customer_id")
    s += not_null("dim_customers", "customer_key", "customer_id", "customer_unique_id")
    s += accepted_values("dim_customers", "customer_state", STATE_CODES, WARN)
    s += unique("dim_sellers", "seller_key", "seller_id")
    s += not_null("dim_sellers", "seller_key", "seller_id")
    s += accepted_values("dim_sellers", "seller_state", STATE_CODES, WARN)
    s += unique("dim_products", "product_key", "product_id")
    s += not_null("dim_products", "product_key", "product_id")
    s += accepted_range("dim_products", *SIZES, low=0)
    s += unique_combination("dim_date", "date_key")
    s += not_null("dim_date", "date_key", "date_day", "is_weekend")
    s += accepted_range("dim_date", "quarter", low=1, high=4)
    s += accepted_range("dim_date", "month", low=1, high=12)
    s += accepted_range("dim_date", "day_of_week", low=1, high=7)
    # facts
    s += unique_combination("fact_orders", "order_id")
    s += not_null("fact_orders", "order_id", "customer_key", "order_purchase_date_key", "is_delivered")
    s += accepted_values("fact_orders", "order_status", ORDER_STATUSES)
    s += accepted_range("fact_orders", "delivery_days", low=0)
    s += relationship("fact_orders", "customer_key", "dim_customers", "customer_key")
    for k in ORDER_DATE_KEYS:
        s += relationship("fact_orders", k, "dim_date", "date_key")
    s += unique_combination("fact_order_items", "order_id", "order_item_id")
    s += not_null(
        "fact_order_items", "order_id", "order_item_id", "product_key", "seller_key", "customer_key",
        "order_purchase_date_key", "item_qty",
    )
    s += accepted_range("fact_order_items", "item_qty", low=1, high=1)
    s += accepted_range("fact_order_items", "item_price", "item_freight", low=0)
    s += relationship("fact_order_items", "product_key", "dim_products", "product_key")
    s += relationship("fact_order_items", "seller_key", "dim_sellers", "seller_key")
    s += relationship("fact_order_items", "customer_key", "dim_customers", "customer_key")
    s += relationship("fact_order_items", "order_purchase_date_key", "dim_date", "date_key")
    s += relationship("fact_order_items", "shipping_limit_date_key", "dim_date", "date_key")
    # marts
    s += unique("agg_orders", "order_id")
    s += not_null("agg_orders", "order_id", "customer_key", "order_purchase_date_key", "is_delivered")
    s += accepted_values("agg_orders", "order_status", ORDER_STATUSES)
    s += accepted_range("agg_orders", "delivery_days", "order_items_qty", "order_freight", "order_gmv", low=0)
    s += relationship("agg_orders", "customer_key", "dim_customers", "customer_key")
    s += relationship("agg_orders", "order_purchase_date_key", "dim_date", "date_key")
    s += reconciliation("reconcile_gmv") + reconciliation("reconcile_freight") + reconciliation("reconcile_items_qty")
    s += unique("agg_sales_daily", "order_purchase_date_key")
    s += not_null(
        "agg_sales_daily", "order_purchase_date_key", "orders_cnt", "items_cnt",
        "items_price_sum", "freight_sum", "gmv_sum",
    )
    s += accepted_range("agg_sales_daily", *DAILY_MEASURES, low=0)
    s += accepted_range("agg_sales_daily", "on_time_rate", low=0, high=1)
    s += relationship("agg_sales_daily", "order_purchase_date_key", "dim_date", "date_key")
    s += unique_combination("agg_seller_monthly", "seller_key", "year_month")
    s += not_null(
        "agg_seller_monthly", "year_month", "year", "month", "seller_key", "orders_cnt", "items_cnt",
        "items_price_sum", "freight_sum", "gmv_sum",
    )
    s += accepted_range("agg_seller_monthly", "month", low=1, high=12)
    s += accepted_range("agg_seller_monthly", *MONTHLY_MEASURES, low=0)
    s += accepted_range("agg_seller_monthly", "on_time_rate", low=0, high=1)
    s += relationship("agg_seller_monthly", "seller_key", "dim_sellers", "seller_key")
    return s


# --------------------------------------------------------------------------
# Evaluation
# --------------------------------------------------------------------------

ROW_LEVEL = ("not_null", "accepted_range", "accepted_values")

RECONCILERS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "reconcile_gmv": reconcile_gmv,
    "reconcile_freight": reconcile_freight,
    "reconcile_items_qty": reconcile_items_qty,
}


def _row_level_failure_count(check: Check) -> Column:
    if check.kind == "not_null":
        return F.count_if(F.col(check.column).isNull())
    if check.kind == "accepted_range":
        return F.count_if(outside_range(check.column, check.low, check.high))
    # accepted values: one failure per distinct offending value
    return F.count_distinct(F.when(outside_values(check.column, check.values), F.col(check.column)))


def _literal_row(check: Check, failures: Column) -> list[Column]:
    return [
        F.lit(check.name).alias("check_name"),
        F.lit(check.model).alias("model"),
        F.lit(check.kind).alias("kind"),
        F.lit(",".join(check.columns)).alias("column_name"),
        F.lit(check.severity).alias("severity"),
        failures.cast("long").alias("failures"),
    ]


def row_level_counts(model_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Failure counts of a model's row-level checks from one aggregate over the model.

    Returns one row per check. The wide single-row aggregate is turned into
    rows with ``stack``, so only the needed columns are read and the model is
    scanned once.
    """
    aggs = [_row_level_failure_count(c).alias(f"f{i}") for i, c in enumerate(checks)]
    wide = model_df.agg(*aggs)

    def lit(text: str) -> str:
        return "'" + text.replace("'", "\\'") + "'"

    rows = ", ".join(
        f"{lit(c.name)}, {lit(c.model)}, {lit(c.kind)}, {lit(','.join(c.columns))}, {lit(c.severity)}, f{i}"
        for i, c in enumerate(checks)
    )
    return wide.selectExpr(
        f"stack({len(checks)}, {rows}) as (check_name, model, kind, column_name, severity, failures)"
    ).withColumn("failures", F.col("failures").cast("long"))


def check_failures(check: Check, models: Mapping[str, DataFrame]) -> DataFrame:
    """A one-row DataFrame with the failure count of a check that needs a grouping or a join."""
    df = models[check.model]
    if check.kind == "relationships":
        counted = relationship_failures(df, check.column, models[check.parent], check.parent_column)
        return counted.select(*_literal_row(check, F.col("failures")))
    if check.kind == "unique":
        violations = check_unique(df, check.column)
    elif check.kind == "unique_combination":
        violations = check_unique_combination(df, check.columns)
    elif check.kind == "reconcile":
        violations = RECONCILERS[check.column](models[check.parent], df)
    else:
        raise ValueError(f"not a grouped check: {check.kind}")
    return violations.agg(*_literal_row(check, F.count(F.lit(1))))


def evaluate_checks(checks: Sequence[Check], models: Mapping[str, DataFrame]) -> DataFrame:
    """Failure counts of ``checks`` over ``models`` (model name to DataFrame), one row per check."""
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in ROW_LEVEL:
            by_model.setdefault(c.model, []).append(c)
        else:
            parts.append(check_failures(c, models))
    for model, group in by_model.items():
        parts.append(row_level_counts(models[model], group))
    if not parts:
        raise ValueError("no checks to evaluate")
    return reduce(DataFrame.unionByName, parts)


def with_status(results: DataFrame) -> DataFrame:
    """Add ``status``: pass when nothing failed, otherwise the check's severity (warn or error)."""
    return results.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))


def quality_report(models: Mapping[str, DataFrame], checks: Sequence[Check] | None = None) -> DataFrame:
    """The whole declared suite (or ``checks``): every check with its failure count and status."""
    suite = declared_suite() if checks is None else checks
    return with_status(evaluate_checks(suite, models))

"""Reference SQL (DuckDB dialect) for the check jobs in :mod:`martforge.plans.checks`.

The instance lists are written out here a second time, independently of the
suite declared in :mod:`martforge.operators.quality`, so the tests also catch
a check missing from or added to the suite.
"""

from __future__ import annotations

from martforge.plans.models_sql import with_models

STATES = (
    "AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO"
).split()
STATUSES = "created approved invoiced processing shipped delivered canceled unavailable".split()


_ALL = (
    "stg_customers", "stg_sellers", "stg_products", "stg_orders", "stg_order_items",
    "int_customers_latest", "int_sellers_latest", "int_products_latest", "int_orders_latest",
    "int_order_items_latest", "dim_customers", "dim_sellers", "dim_products", "dim_date",
    "fact_orders", "fact_order_items", "agg_orders", "agg_sales_daily", "agg_seller_monthly",
)

_NOT_NULL = [
    ("stg_customers", c) for c in ("customer_id", "customer_unique_id", "load_date", "ingestion_ts")
] + [("stg_sellers", c) for c in ("seller_id", "load_date", "ingestion_ts")] + [
    ("stg_products", c) for c in ("product_id", "load_date", "ingestion_ts")
] + [
    ("stg_orders", c)
    for c in ("order_id", "customer_id", "order_purchase_ts", "order_purchase_dt", "load_date", "ingestion_ts")
] + [
    ("stg_order_items", c)
    for c in ("order_id", "order_item_id", "product_id", "seller_id", "load_date", "ingestion_ts")
]

CHECK_NOT_NULL_SQL = with_models(
    "\nunion all\n".join(
        f"select '{m}' as model, '{c}' as column_name, count(*) filter (where {c} is null) as failures, "
        f"'error' as severity from {m}"
        for m, c in _NOT_NULL
    ),
    *_ALL,
)

_SIZES = ("product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
_MEASURES = (
    "orders_cnt", "items_cnt", "items_price_sum", "freight_sum", "gmv_sum",
    "avg_order_value", "avg_item_value", "delivered_orders_cnt", "on_time_orders_cnt",
)
_RANGES = (
    [(m, c, 0, None) for m in ("stg_products", "int_products_latest", "dim_products") for c in _SIZES]
    + [("fact_orders", "delivery_days", 0, None)]
    + [("fact_order_items", "item_qty", 1, 1), ("fact_order_items", "item_price", 0, None),
       ("fact_order_items", "item_freight", 0, None)]
    + [("agg_orders", c, 0, None) for c in ("delivery_days", "order_items_qty", "order_freight", "order_gmv")]
    + [("agg_sales_daily", "on_time_rate", 0, 1), ("agg_seller_monthly", "month", 1, 12),
       ("agg_seller_monthly", "on_time_rate", 0, 1)]
    + [(m, c, 0, None) for m in ("agg_sales_daily", "agg_seller_monthly") for c in _MEASURES]
    + [("agg_sales_daily", "orders_in_fact_cnt", 0, None)]
    + [("dim_date", "quarter", 1, 4), ("dim_date", "month", 1, 12), ("dim_date", "day_of_week", 1, 7)]
)


def _outside(c: str, lo, hi) -> str:
    conds = [f"{c} < {lo}"] + ([f"{c} > {hi}"] if hi is not None else [])
    return f"{c} is not null and ({' or '.join(conds)})"


CHECK_ACCEPTED_RANGE_SQL = with_models(
    "\nunion all\n".join(
        f"select '{m}' as model, '{c}' as column_name, count(*) filter (where {_outside(c, lo, hi)}) as failures "
        f"from {m}"
        for m, c, lo, hi in _RANGES
    ),
    *_ALL,
)

_UNIQUE = [
    ("dim_customers", "customer_key"), ("dim_customers", "customer_id"),
    ("dim_sellers", "seller_key"), ("dim_sellers", "seller_id"),
    ("dim_products", "product_key"), ("dim_products", "product_id"),
    ("agg_orders", "order_id"), ("agg_sales_daily", "order_purchase_date_key"),
    ("raw_order_reviews", "review_id"),
]

CHECK_UNIQUE_SQL = with_models(
    "\nunion all\n".join(
        f"select '{m}' as model, '{c}' as column_name, cast({c} as varchar) as value, count(*) as occurrences "
        f"from {m} where {c} is not null group by {c} having count(*) > 1"
        for m, c in _UNIQUE
    ),
    *_ALL,
)

_COMBINATIONS = [
    ("stg_orders", ("order_id", "load_date")),
    ("stg_order_items", ("order_id", "order_item_id", "load_date")),
    ("stg_customers", ("customer_id", "load_date")),
    ("stg_sellers", ("seller_id", "load_date")),
    ("stg_products", ("product_id", "load_date")),
    ("int_orders_latest", ("order_id",)),
    ("int_order_items_latest", ("order_id", "order_item_id")),
    ("int_customers_latest", ("customer_id",)),
    ("int_sellers_latest", ("seller_id",)),
    ("int_products_latest", ("product_id",)),
    ("dim_date", ("date_key",)),
    ("fact_orders", ("order_id",)),
    ("fact_order_items", ("order_id", "order_item_id")),
    ("agg_seller_monthly", ("seller_key", "year_month")),
    ("raw_order_payments", ("order_id", "payment_sequential", "load_date")),
]


def _joined(cols) -> str:
    return " || '|' || ".join(f"coalesce(cast({c} as varchar), '')" for c in cols)


CHECK_UNIQUE_COMBINATION_SQL = with_models(
    "\nunion all\n".join(
        f"select '{m}' as model, {_joined(cols)} as key_value, count(*) as occurrences "
        f"from {m} group by {', '.join(cols)} having count(*) > 1"
        for m, cols in _COMBINATIONS
    ),
    *_ALL,
)

_VALUES = [
    ("stg_orders", "order_status", STATUSES, "error"),
    ("fact_orders", "order_status", STATUSES, "error"),
    ("agg_orders", "order_status", STATUSES, "error"),
    ("stg_sellers", "seller_state", STATES, "warn"),
    ("dim_sellers", "seller_state", STATES, "warn"),
    ("dim_customers", "customer_state", STATES, "warn"),
]


def _in_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


CHECK_ACCEPTED_VALUES_SQL = with_models(
    "\nunion all\n".join(
        f"select '{m}' as model, '{c}' as column_name, {c} as value, count(*) as occurrences, '{sev}' as severity "
        f"from {m} where {c} is not null and {c} not in ({_in_list(vals)}) group by {c}"
        for m, c, vals, sev in _VALUES
    ),
    *_ALL,
)

_RELATIONSHIPS = [
    ("int_orders_latest", "customer_id", "int_customers_latest", "customer_id", "warn"),
    ("int_order_items_latest", "order_id", "int_orders_latest", "order_id", "warn"),
    ("int_order_items_latest", "product_id", "int_products_latest", "product_id", "warn"),
    ("int_order_items_latest", "seller_id", "int_sellers_latest", "seller_id", "warn"),
    ("fact_orders", "customer_key", "dim_customers", "customer_key", "error"),
    ("fact_orders", "order_purchase_date_key", "dim_date", "date_key", "error"),
    ("fact_orders", "order_approved_date_key", "dim_date", "date_key", "error"),
    ("fact_orders", "order_delivered_customer_date_key", "dim_date", "date_key", "error"),
    ("fact_orders", "order_estimated_delivery_date_key", "dim_date", "date_key", "error"),
    ("fact_order_items", "product_key", "dim_products", "product_key", "error"),
    ("fact_order_items", "seller_key", "dim_sellers", "seller_key", "error"),
    ("fact_order_items", "customer_key", "dim_customers", "customer_key", "error"),
    ("fact_order_items", "order_purchase_date_key", "dim_date", "date_key", "error"),
    ("fact_order_items", "shipping_limit_date_key", "dim_date", "date_key", "error"),
    ("agg_orders", "customer_key", "dim_customers", "customer_key", "error"),
    ("agg_orders", "order_purchase_date_key", "dim_date", "date_key", "error"),
    ("agg_sales_daily", "order_purchase_date_key", "dim_date", "date_key", "error"),
    ("agg_seller_monthly", "seller_key", "dim_sellers", "seller_key", "error"),
]

CHECK_RELATIONSHIPS_SQL = with_models(
    "\nunion all\n".join(
        f"select '{cm}' as child_model, '{cc}' as column_name, '{pm}' as parent_model, count(*) as failures, "
        f"'{sev}' as severity from {cm} c where c.{cc} is not null "
        f"and not exists (select 1 from {pm} p where p.{pc} = c.{cc})"
        for cm, cc, pm, pc, sev in _RELATIONSHIPS
    ),
    *_ALL,
)

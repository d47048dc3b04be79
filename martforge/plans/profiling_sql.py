"""Reference SQL (DuckDB dialect) for the profiling and history jobs in :mod:`martforge.plans.profiling`."""

from __future__ import annotations

from martforge.plans.models_sql import with_models
from martforge.sources.raw import BUSINESS_KEYS, DATA_COLUMNS, RAW_TABLES

_TS_COLUMNS = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)

TIMESTAMP_PARSE_FAILURES_SQL = "\nunion all\n".join(
    f"select '{c}' as column_name, {c} as raw_value, count(*) as occurrences from raw_orders "
    f"where {c} is not null and try_strptime({c}, '%Y-%m-%d %H:%M:%S') is null "
    f"and try_strptime({c}, '%Y-%m-%d') is null group by {c}"
    for c in _TS_COLUMNS
)

_LINEAGE = ("load_date", "ingestion_ts", "source_file", "source_uri")


def _all_columns(table: str) -> str:
    return ", ".join([c for c, _ in DATA_COLUMNS[table]] + list(_LINEAGE))


DUPLICATE_RAW_ROWS_SQL = "select * from (" + "\nunion all\n".join(
    f"select '{t}' as table_name, load_date, sum(n) as rows, count(*) as distinct_rows, "
    f"sum(n) - count(*) as extra_copies "
    f"from (select load_date, count(*) as n from {t} group by {_all_columns(t)}) group by load_date"
    for t in RAW_TABLES
) + ") where extra_copies > 0"


def _delta(table: str) -> str:
    keys = BUSINESS_KEYS[table]
    data = [c for c, _ in DATA_COLUMNS[table] if c not in keys]
    k = ", ".join(keys)
    same = " and ".join(f"{c} is not distinct from lag({c}) over w" for c in data) or "true"
    return f"""
        select '{table}' as table_name, r.load_date, r.rows,
               count(*) filter (where v.prev is null) as new_keys,
               count(*) filter (where v.prev is not null and not v.same) as changed_keys,
               count(*) filter (where v.prev is not null and v.same) as unchanged_keys
        from (select load_date, count(*) as rows from {table} group by load_date) r
        join (select {k}, load_date, lag(load_date) over w as prev, {same} as same
              from (select distinct on ({k}, load_date) * from {table})
              window w as (partition by {k} order by load_date)) v on r.load_date = v.load_date
        group by r.load_date, r.rows"""


BATCH_DELTA_SUMMARY_SQL = "\nunion all\n".join(_delta(t) for t in BUSINESS_KEYS)


def _history(model: str, key: str, tracked: tuple[str, ...], key_name: str) -> str:
    changed = " or ".join(f"{c} is distinct from lag({c}) over w" for c in tracked)
    cols = ", ".join(tracked)
    return with_models(
        f"""
        select md5(coalesce({key}, '_surrogate_key_null_')) as {key_name}, {key}, {cols},
               load_date as valid_from,
               lead(load_date) over (partition by {key} order by load_date, ingestion_ts, source_file) as valid_to,
               lead(load_date) over (partition by {key} order by load_date, ingestion_ts, source_file) is null
                   as is_current
        from (select *, lag(load_date) over w is null or {changed} as opens from {model}
              window w as (partition by {key} order by load_date, ingestion_ts, source_file))
        where opens""",
        model,
    )


DIM_CUSTOMERS_HISTORY_SQL = _history(
    "stg_customers", "customer_id",
    ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"), "customer_key",
)
DIM_SELLERS_HISTORY_SQL = _history(
    "stg_sellers", "seller_id", ("seller_zip_code_prefix", "seller_city", "seller_state"), "seller_key"
)

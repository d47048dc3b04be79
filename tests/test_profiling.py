"""Profiling, history and approximate jobs against reference SQL or exact answers."""

from __future__ import annotations

import math

import pytest

from martforge.plans import models_sql, profiling, profiling_sql
from tests.oracle import assert_matches_sql, duck

PROFILING_QUERIES = {
    "timestamp_parse_failures": profiling_sql.TIMESTAMP_PARSE_FAILURES_SQL,
    "duplicate_raw_rows": profiling_sql.DUPLICATE_RAW_ROWS_SQL,
    "batch_delta_summary": profiling_sql.BATCH_DELTA_SUMMARY_SQL,
    "dim_customers_history": profiling_sql.DIM_CUSTOMERS_HISTORY_SQL,
    "dim_sellers_history": profiling_sql.DIM_SELLERS_HISTORY_SQL,
}


@pytest.mark.parametrize("name", sorted(PROFILING_QUERIES))
@pytest.mark.parametrize("root_name", ["sf01", "odd"])
def test_profiling_matches_sql(spark, request, root_name, name):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(getattr(profiling, name)(spark, root), root, PROFILING_QUERIES[name], name)


def test_batch_delta_law(spark, sf01):
    for r in profiling.batch_delta_summary(spark, sf01).collect():
        assert r["new_keys"] + r["changed_keys"] + r["unchanged_keys"] <= r["rows"]


def test_current_versions_carry_current_attributes(spark, sf01):
    hist = profiling.dim_customers_history(spark, sf01).where("is_current").drop("is_current", "valid_to")
    cur = duck(sf01).sql(
        "select customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state from ("
        + models_sql.INT_CUSTOMERS_LATEST_SQL + ")"
    ).fetchall()
    got = {r["customer_id"]: tuple(r)[2:6] for r in hist.collect()}
    assert {r[0]: tuple(r[1:]) for r in cur} == got


def _within(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= 2 if exact < 40 else abs(approx - exact) <= 0.05 * exact


def test_approx_distinct_within_tolerance(spark, sf01):
    exact = {
        r[0]: (r[1], r[2])
        for r in duck(sf01).sql(
            "with f as (" + models_sql.FACT_ORDER_ITEMS_SQL + "), d as (" + models_sql.DIM_CUSTOMERS_SQL + ") "
            "select order_purchase_date_key, count(distinct order_id), count(distinct d.customer_unique_id) "
            "from f left join d using (customer_key) group by 1"
        ).fetchall()
    }
    got = {r[0]: (r[1], r[2]) for r in profiling.approx_daily_orders_buyers(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    for k, (o, b) in exact.items():
        assert _within(got[k][0], o) and _within(got[k][1], b), (k, got[k], (o, b))


def test_quantiles_within_rank_tolerance(spark, sf01):
    values: dict[int, list[int]] = {}
    for key, days in duck(sf01).sql(
        "select order_purchase_date_key // 100, delivery_days from (" + models_sql.FACT_ORDERS_SQL + ") "
        "where delivery_days is not null"
    ).fetchall():
        values.setdefault(key, []).append(days)
    rows = profiling.delivery_days_quantiles(spark, sf01).collect()
    assert {r["year_month"] for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r["year_month"]])
        n = len(vals)
        assert r["delivered_orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks), (r, q)

"""Incremental jobs against brute-force recomputation and their stated laws."""

from __future__ import annotations

import datetime as dt

import pytest

from martforge.functions import shift_date_key_value
from martforge.operators import fact_history
from martforge.operators.incremental import sales_daily_updates
from martforge.plans import incremental, models, models_sql
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql

MIDWAY = "2018-10-07"


def _dates(root):
    return [r[0].isoformat() for r in duck(root).sql("select distinct load_date from raw_orders order by 1").fetchall()]


def _daily(con):
    cols, rows = rows_of_sql(con, models_sql.AGG_SALES_DAILY_SQL)
    return {r[0]: r for r in rows}


def brute_force_replay(root):
    """The daily mart replayed batch by batch with one full recomputation per batch."""
    mart = None
    for d in _dates(root):
        full = _daily(duck(root, f"<= '{d}'"))
        if not mart:
            mart = full
            continue
        cutoff = shift_date_key_value(max(k for k in mart if k is not None), -1)
        mart.update({k: v for k, v in full.items() if k is not None and k >= cutoff})
    return sorted(mart.values(), key=lambda r: (r[0] is None, r[0] or 0))


def test_replay_matches_brute_force(spark, sf001):
    got = rows_of_spark(incremental.replay_incremental_daily(spark, sf001))
    assert_same_rows(got, brute_force_replay(sf001), "replay")


def test_incremental_refresh_matches_two_step_recomputation(spark, sf001):
    first = _daily(duck(sf001, f"<= '{MIDWAY}'"))
    cutoff = shift_date_key_value(max(first), -1)
    expected = {k: v for k, v in first.items() if k < cutoff}
    expected.update({k: v for k, v in _daily(duck(sf001)).items() if k >= cutoff})
    got = rows_of_spark(incremental.sales_daily_incremental(spark, sf001, MIDWAY))
    assert_same_rows(got, sorted(expected.values()), "agg_sales_daily_incremental")


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_history_holds_the_facts_of_every_batch(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    raw = models.models_from_folder(spark, root).raw
    history = incremental.store_fact_history(models.new_warehouse(spark), raw)
    for d in _dates(root)[::4]:
        now = models.models_from_folder(spark, root, through=d)
        for rows, fact in zip(history, (now.fact_orders, now.fact_order_items), strict=True):
            columns = [c for c in rows.columns if c in fact.columns]
            assert rows_of_spark(fact_history.current_at(rows, d).select(columns)) == rows_of_spark(fact.select(columns))


def test_refresh_reads_only_the_lookback_days(spark, sf001, capsys):
    raw = models.models_from_folder(spark, sf001).raw
    facts = [fact_history.current_at(rows, MIDWAY) for rows in incremental.store_fact_history(models.new_warehouse(spark), raw)]
    sales_daily_updates(*facts, 20180901).explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters")]
    assert len(scans) == 2 and all("GreaterThanOrEqual(order_purchase_date_key,20180901)" in line for line in scans)


def test_lookback_rows_follow_cutoff(spark, sf001):
    first = _daily(duck(sf001, f"<= '{MIDWAY}'"))
    cutoff = shift_date_key_value(max(first), -1)
    _, facts = rows_of_sql(duck(sf001), models_sql.FACT_ORDER_ITEMS_SQL)
    expected = [r for r in facts if r[5] is not None and r[5] >= cutoff]
    assert_same_rows(rows_of_spark(incremental.lookback_rows(spark, sf001, MIDWAY)), expected, "lookback")


def test_late_order_updates_match_per_batch_cutoffs(spark, sf001):
    expected = []
    dates = _dates(sf001)
    _, staged = rows_of_sql(duck(sf001), "select order_id, load_date, order_purchase_dt from (" +
                            models_sql.STG_ORDERS_SQL + ")")
    for d in dates[1:]:
        con = duck(sf001, f"< '{d}'")
        top = con.sql(f"select max(order_purchase_date_key) from ({models_sql.FACT_ORDER_ITEMS_SQL})").fetchall()[0][0]
        cutoff = shift_date_key_value(top, -1)
        day = dt.date.fromisoformat(d)
        for order_id, load_date, purchased in staged:
            if load_date == day and purchased is not None:
                key = purchased.year * 10000 + purchased.month * 100 + purchased.day
                if key < cutoff:
                    expected.append((order_id, load_date, key, cutoff))
    got = rows_of_spark(incremental.late_order_updates(spark, sf001))
    assert_same_rows(got, sorted(expected), "late_order_updates")


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_upserts_and_month_rebuild_equal_full_builds(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    merged = incremental.merge_order_updates(spark, root, MIDWAY)
    assert_same_rows(rows_of_spark(merged), rows_of_spark(models.int_orders_latest(spark, root)), "merge")
    facts = incremental.fact_orders_incremental(spark, root, MIDWAY)
    assert_same_rows(rows_of_spark(facts), rows_of_spark(models.models_from_folder(spark, root).fact_orders), "facts")
    monthly = incremental.seller_monthly_incremental(spark, root, MIDWAY)
    full = models.models_from_folder(spark, root).agg_seller_monthly
    assert_same_rows(rows_of_spark(monthly), rows_of_spark(full), "monthly")


def test_merge_twice_equals_merge_once(spark, sf001):
    store = models.new_warehouse(spark)
    m = models.models_from_folder(spark, sf001)
    store.overwrite(m.int_orders_latest, "orders")
    updates = m.int_orders_latest
    once = rows_of_spark(store.merge(updates, "orders", ["order_id"]))
    twice = rows_of_spark(store.merge(updates, "orders", ["order_id"]))
    assert once == twice


def test_seller_month_reconciliation_is_empty_for_the_same_batches(spark, sf001):
    m = models.models_from_folder(spark, sf001)
    assert incremental.compare_seller_months(m.agg_seller_monthly, m.fact_order_items).count() == 0
    assert incremental.reconcile_seller_months(spark, sf001, MIDWAY).count() > 0


def test_daily_reconciliation_is_empty_for_a_full_mart(spark, sf001):
    m = models.models_from_folder(spark, sf001)
    assert incremental.compare_daily(m.agg_sales_daily, m.agg_sales_daily).count() == 0


def test_daily_reconciliation_matches_brute_force(spark, sf001):
    replayed = {r[0]: r for r in brute_force_replay(sf001)}
    full = _daily(duck(sf001))
    expected = []
    for key in set(replayed) | set(full):
        m, f = replayed.get(key), full.get(key)
        # compared: gmv (2 decimals), items, delivered, on time, orders in fact
        pick = (lambda r: None if r is None else (round(r[5], 2) if r[5] is not None else None, r[2], r[8], r[9], r[11]))
        if pick(m) != pick(f):
            expected.append((
                key,
                m and m[5], f and f[5], m and m[2], f and f[2], m and m[8], f and f[8], m and m[9], f and f[9],
            ))
    got = rows_of_spark(incremental.reconcile_daily_totals(spark, sf001))
    assert_same_rows(got, sorted(expected), "reconcile_daily_totals")
    assert got, "the replay leaves some day stale"

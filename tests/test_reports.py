"""Report jobs against their reference SQL, and the laws their figures must keep."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martforge.operators import lanes
from martforge.plans import models, reports, reports_sql
from martforge.plans.warehouse import MODEL_ORDER
from martforge.sources.raw import read_raw_folder
from tests.oracle import assert_matches_sql, duck, rows_of_spark

REPORTS = {
    "delivery_lanes": reports_sql.DELIVERY_LANES_SQL,
    "customer_cohort_retention": reports_sql.CUSTOMER_COHORT_RETENTION_SQL,
    "reconcile_payments": reports_sql.RECONCILE_PAYMENTS_SQL,
    "sales_dashboard": reports_sql.SALES_DASHBOARD_SQL,
    "sales_restatements": reports_sql.SALES_RESTATEMENTS_SQL,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, sf001, name):
    assert_matches_sql(getattr(reports, name)(spark, sf001), sf001, REPORTS[name], name)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql_odd_rows(spark, odd, name):
    assert_matches_sql(getattr(reports, name)(spark, odd), odd, REPORTS[name], name)


def test_restatements_follow_one_another(spark, sf01):
    """A day's figures after one batch are those before its next restatement, and the last ones are the mart's."""
    sides = defaultdict(list)
    for r in reports.sales_restatements(spark, sf01).orderBy("load_date").collect():
        sides[r["order_purchase_date_key"]].append((r[2::2], r[3::2]))
    assert all(a[1] == b[0] for rows in sides.values() for a, b in zip(rows, rows[1:]))
    mart = {r["order_purchase_date_key"]: r for r in models.agg_sales_daily(spark, sf01).collect()}
    for day, rows in sides.items():
        last = rows[-1][1]
        assert last == tuple(mart[day][c] for c in ("orders_cnt", "gmv_sum", "delivered_orders_cnt", "on_time_orders_cnt"))


def test_repeated_points_do_not_move_a_place(spark, sf001):
    points = read_raw_folder(spark, sf001, ["raw_geolocation"])["raw_geolocation"]
    assert rows_of_spark(lanes.prefix_places(points.union(points.limit(5000)))) == rows_of_spark(lanes.prefix_places(points))


def test_distances(spark):
    places = spark.createDataFrame([(0.0, 0.0, 0.0, 90.0), (90.0, 10.0, -90.0, 0.0), (-23.5, -46.6, -23.5, -46.6), (None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    found = [r[0] for r in places.select(lanes.great_circle_km(*map(F.col, "abcd"))).collect()]
    assert found[:3] == pytest.approx([10007.543, 20015.087, 0.0]) and found[3] is None


def test_cohorts_hold_every_buyer_once(spark, sf001):
    cohorts = reports.customer_cohort_retention(spark, sf001).where("months_since = 0").collect()
    assert {r["retention_rate"] for r in cohorts} == {1.0}
    m = models.models_from_folder(spark, sf001)
    buyers = m.agg_orders.join(m.dim_customers, "customer_key").agg(F.countDistinct("customer_unique_id")).first()[0]
    assert sum(r["active_customers"] for r in cohorts) == buyers


def test_low_scores_are_foreseen(spark, sf01):
    scored = reports.review_low_score_model(spark, sf01)
    rows = duck(sf01).sql("select order_id, max(cast(review_score <= 2 as int)) from raw_order_reviews group by 1").fetchall()
    label = dict(rows)
    ranked = sorted((r["score"], label[r["order_id"]]) for r in scored.collect())
    assert all(0 <= score <= 1 for score, _ in ranked)
    low = [i for i, (_, bad) in enumerate(ranked) if bad]
    pairs = len(low) * (len(ranked) - len(low))
    assert (sum(low) - len(low) * (len(low) - 1) / 2) / pairs >= 0.6  # area under the curve
    day = models.models_from_folder(spark, sf01).fact_orders.where(F.col("order_purchase_date_key") >= 20180701)
    assert scored.count() == day.where(F.col("order_id").isin(list(label))).count()


def test_catalogue_reads_back_every_model(spark, sf001):
    found = reports.warehouse_catalog(spark, sf001).collect()
    m = models.models_from_folder(spark, sf001)
    assert {(r["model"], r["column_name"]) for r in found} == {(n, c) for n in MODEL_ORDER for c in m.get(n).columns}
    assert all(r["model_description"] and r["column_description"] for r in found)
    assert len({(r["model"], r["model_description"]) for r in found}) == 19
    by_column = {(r["model"], r["column_name"]): (r["row_count"], r["null_count"]) for r in found}
    orders = m.int_orders_latest
    assert by_column["int_orders_latest", "order_approved_ts"] == (orders.count(), orders.where("order_approved_ts is null").count())

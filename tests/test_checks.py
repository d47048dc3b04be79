"""Check jobs against reference SQL, and checks shown to fail on planted violations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge.operators import quality, star
from martforge.plans import checks, checks_sql, models_sql
from tests.oracle import assert_matches_sql, rows_of_spark

CHECK_QUERIES = {
    "check_not_null": checks_sql.CHECK_NOT_NULL_SQL,
    "check_accepted_range": checks_sql.CHECK_ACCEPTED_RANGE_SQL,
    "check_unique": checks_sql.CHECK_UNIQUE_SQL,
    "check_unique_combination": checks_sql.CHECK_UNIQUE_COMBINATION_SQL,
    "check_accepted_values": checks_sql.CHECK_ACCEPTED_VALUES_SQL,
    "check_relationships": checks_sql.CHECK_RELATIONSHIPS_SQL,
}


@pytest.mark.parametrize("name", sorted(CHECK_QUERIES))
def test_check_job_matches_sql(spark, odd, name):
    assert_matches_sql(getattr(checks, name)(spark, odd), odd, CHECK_QUERIES[name], name)


def test_calendar_matches_sql(spark, sf001):
    cal = star.dim_date(spark)
    assert cal.count() == 1827
    assert_matches_sql(cal, sf001, models_sql.DIM_DATE_SQL, "dim_date")


def test_declared_suite_size():
    suite = quality.declared_suite()
    kinds = {k: sum(1 for c in suite if c.kind == k) for k in {c.kind for c in suite}}
    assert len(suite) == 178
    assert kinds == {
        "not_null": 81, "accepted_range": 48, "relationships": 18, "unique_combination": 14,
        "unique": 8, "accepted_values": 6, "reconcile": 3,
    }


def test_checks_fail_on_planted_violations(spark):
    # made-up rows for the test: a NULL id, a duplicate key, a bad status, a negative size, an orphan
    df = spark.createDataFrame(
        [("a", "delivered", 1), ("a", "shipped", 2), (None, "lost", -1), ("b", None, None)],
        "id string, status string, size long",
    )
    parent = spark.createDataFrame([("a",)], "id string")
    assert quality.check_not_null(df, "id").count() == 1
    assert rows_of_spark(quality.check_unique(df, "id")) == [("a", 2)]
    assert quality.check_unique_combination(df, ["id"]).count() == 1
    assert rows_of_spark(quality.check_accepted_values(df, "status", ["delivered", "shipped"])) == [("lost", 1)]
    assert quality.check_accepted_range(df, "size", low=0).count() == 1
    assert rows_of_spark(quality.check_relationships(df, "id", parent, "id").select("id")) == [("b",)]
    results = {
        r["check_name"]: (r["failures"], r["status"])
        for r in quality.quality_report(
            {"m": df},
            quality.not_null("m", "id") + quality.accepted_range("m", "size", low=0)
            + quality.accepted_values("m", "status", ["delivered", "shipped"], quality.WARN)
            + quality.unique("m", "id"),
        ).collect()
    }
    assert results == {
        "not_null__m__id": (1, "error"),
        "accepted_range__m__size": (1, "error"),
        "accepted_values__m__status": (1, "warn"),
        "unique__m__id": (1, "error"),
    }


def test_reconciliation_tolerance(spark):
    # made-up order totals: differences of exactly 0.01 pass, 0.02 fail
    items = spark.createDataFrame(
        [("o1", 1, 10.00), ("o1", 1, 5.00), ("o2", 1, 7.00), ("o3", 1, 1.00)],
        "order_id string, item_qty long, item_gmv double",
    ).withColumn("item_gmv", F.col("item_gmv").cast("decimal(19,2)"))
    mart = spark.createDataFrame(
        [("o1", 2, 15.01), ("o2", 1, 6.98), ("o3", 2, 1.00)],
        "order_id string, order_items_qty long, order_gmv double",
    )
    gmv = rows_of_spark(quality.reconcile_gmv(items, mart))
    assert [r[0] for r in gmv] == ["o2"]
    assert gmv[0][3] == pytest.approx(0.02)
    assert rows_of_spark(quality.reconcile_items_qty(items, mart)) == [("o3", 1, 2, -1)]


def test_source_freshness_grades(spark):
    # made-up ingestion times 24 h, 26 h and 50 h before now, and an empty source
    tables = {
        name: spark.createDataFrame([(ts,)], "ingestion_ts string").select(F.col("ingestion_ts").cast("timestamp"))
        for name, ts in [("fresh", "2018-10-14 06:00:00"), ("late", "2018-10-14 04:00:00"),
                         ("stale", "2018-10-13 04:00:00")]
    }
    tables["empty"] = spark.createDataFrame([], "ingestion_ts timestamp")
    out = {
        r["table_name"]: r["status"]
        for r in checks.source_freshness_of(tables, F.lit("2018-10-15 06:00:00").cast("timestamp")).collect()
    }
    assert out == {"fresh": "pass", "late": "warn", "stale": "error", "empty": "error"}

"""Updates of divided tables leave the files of untouched parts alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from martforge.plans import incremental
from martforge.plans.models import Models, models_from_folder, new_warehouse
from martforge.sources import warehouse
from martforge.sources.raw import as_of
from tests.oracle import files_by, rows_of_spark


def test_merge_rewrites_only_the_parts_of_updated_keys(spark):
    store = new_warehouse(spark)
    before = store.overwrite_keyed(spark.range(500).select("id", F.lit("old").alias("state")), "states", ["id"])
    assert before.columns == ["id", "state"]
    old = files_by(before, "id")
    updates = spark.createDataFrame([(7, "new"), (9_000, "new"), (None, "new")], "id long, state string")
    for _ in range(2):  # merging twice is merging once
        after = store.merge(updates, "states", ["id"])
        assert after.count() == 502
        assert sorted((r["id"] or -1) for r in after.where("state = 'new'").collect()) == [-1, 7, 9_000]
    new = files_by(after, "id")
    untouched = {i for i in range(500) if old[i] == new[i]}
    assert 7 not in untouched and len(untouched) > 300


def test_other_months_keep_their_files(spark, sf001):
    store = new_warehouse(spark)
    m = models_from_folder(spark, sf001)
    start = Models(spark, {n: as_of(df, "2018-10-07") for n, df in m.raw.items()})
    old = files_by(incremental.store_seller_months(store, start.agg_seller_monthly), "year_month")
    months = spark.createDataFrame([(201809,), (201810,), (203001,)], "year_month long")
    rebuilt = incremental.rebuild_touched_months(store, m, months)
    new = files_by(rebuilt, "year_month")
    assert {month for month in new if new[month] != old.get(month)} == {201809, 201810}
    assert rows_of_spark(rebuilt.where("year_month >= 201809")) == rows_of_spark(m.agg_seller_monthly.where("year_month >= 201809"))
    assert rows_of_spark(rebuilt.where("year_month < 201809")) == rows_of_spark(start.agg_seller_monthly.where("year_month < 201809"))


def test_a_part_can_become_empty(spark):
    store = new_warehouse(spark)
    rows = spark.range(10).select("id", (F.col("id") % 3).alias("of"))
    store.overwrite_divided(rows, "thirds", F.col("of").cast("int"))
    left = store.replace_parts(rows.limit(0), "thirds", F.col("of").cast("int"), [1])
    assert sorted(r["id"] for r in left.collect()) == [0, 2, 3, 5, 6, 8, 9]


def test_small_updates_of_a_large_table_rewrite_no_part(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "SMALL_TABLE", 100)
    store = new_warehouse(spark)
    store.overwrite_keyed(spark.range(400).select("id", F.lit("old").alias("state")), "states", ["id"], buckets=4)
    files = set(spark.table(store.qualified("states")).inputFiles())
    for _ in range(2):  # merging twice is merging once
        few = store.merge(spark.range(40).select("id", F.lit("new").alias("state")), "states", ["id"])
        assert {r["state"]: r["count"] for r in few.groupBy("state").count().collect()} == {"new": 40, "old": 360}
    assert set(spark.table(store.qualified("states")).inputFiles()) == files
    found = store.rows_with_keys(spark.createDataFrame([(3,), (50,), (999,)], "id long"), "states", ["id"])
    assert rows_of_spark(found) == [(3, "new"), (50, "old")]
    many = store.merge(spark.range(30, 200).select("id", F.lit("newer").alias("state")), "states", ["id"])
    assert {r["state"]: r["count"] for r in many.groupBy("state").count().collect()} == {"new": 30, "newer": 170, "old": 200}
    assert not files & set(spark.table(store.qualified("states")).inputFiles())

"""Landing files and raw-table loading on small files written by the tests."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from martforge.plans import ingest
from martforge.plans.models import new_warehouse
from martforge.sources import landing
from martforge.sources.raw import LANDING_FILES, raw_history_scan

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="martforge-landing-")


def test_csv_round_trip_by_header_name(spark, folder):
    # made-up review rows: quoted commas, doubled quotes, line breaks, CRLF, emoji, accents
    text = (
        "review_comment_message,review_id,order_id,review_score,review_comment_title,"
        "review_answer_timestamp,review_creation_date\n"
        '"Ótimo, chegou ""rápido""\nsegunda linha\r\nterceira 😀",r1,o1,5,,2018-01-02 10:00:00,2018-01-01 00:00:00\n'
        "plain,r2,o2,1,Título,,2018-01-03 00:00:00\n"
        "plain,r2,o2,1,Título,,2018-01-03 00:00:00\n"
    )
    path = _write(f"{folder}/reviews.csv", text)
    cols = (
        ("review_id", "string"), ("order_id", "string"), ("review_score", "bigint"),
        ("review_comment_title", "string"), ("review_comment_message", "string"),
        ("review_creation_date", "string"), ("review_answer_timestamp", "string"),
    )
    rows = sorted(landing.csv_batch_scan(spark, path, cols).collect(), key=lambda r: r["review_id"])
    assert [r["review_id"] for r in rows] == ["r1", "r2", "r2"]
    assert rows[0]["review_comment_message"] == 'Ótimo, chegou "rápido"\nsegunda linha\r\nterceira 😀'
    assert rows[0]["review_score"] == 5 and rows[0]["review_comment_title"] is None
    assert rows[1]["review_comment_title"] == "Título"


def _large_file_rows(spark, monkeypatch, path, cols, block):
    """Rows read in one task, rows read in blocks of a large file, and the number of tasks of the second."""
    whole = landing.csv_batch_scan(spark, path, cols).collect()
    monkeypatch.setattr(landing, "LARGE_FILE", 0)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = landing.csv_batch_scan(spark, path, cols)
        return whole, rows.collect(), rows.rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
        monkeypatch.undo()


def test_large_file_is_read_by_several_tasks(spark, folder, monkeypatch):
    # made-up fields: quotes inside plain fields, text after closing quotes, line breaks, empty lines between rows
    rng = random.Random(5)
    parts = ["a", "b c", '""', ",", "\n", "\r\n", "é", " ", "\n\n", '"",""', "\u2028"]
    plain = ["", "x", 'x"y', 'x"', " ", ' "z', "é"]

    def field() -> str:
        quoted = f'"{"".join(rng.choices(parts, k=rng.randint(0, 9)))}"'
        return rng.choice([rng.choice(plain), quoted + rng.choice(["", "", "", " ", "w", 'w"v'])])

    stops = ["\n", "\n", "\n", "\n\n", "\r\n"]
    lines = [f"r{i},{field()},{field()},{field()}{rng.choice(stops)}" for i in range(1500)]
    path = _write(f"{folder}/sellers.csv", f"{SELLER_HEADER}\n" + "".join(lines))
    cols = [(c, "string") for c in SELLER_HEADER.split(",")]
    for block in (300, 4000):
        whole, rows, tasks = _large_file_rows(spark, monkeypatch, path, cols, block)
        assert len(whole) == 1500 and tasks > 5
        assert sorted(map(repr, rows)) == sorted(map(repr, whole))


def test_large_file_with_crlf_keeps_its_rows(spark, folder, monkeypatch):
    # made-up seller rows
    path = _write(f"{folder}/sellers.csv", f"{SELLER_HEADER}\r\n" + 's1,01037,"cam\npinas",SP\r\n' * 50)
    whole, rows, _ = _large_file_rows(spark, monkeypatch, path, [(c, "string") for c in SELLER_HEADER.split(",")], 300)
    assert len(rows) == 50 and rows == whole


def test_short_row_fails_a_large_file(spark, folder, monkeypatch):
    # made-up seller rows, the last one too short
    path = _write(f"{folder}/sellers.csv", f"{SELLER_HEADER}\n" + 's1,01037,"cam\npinas",SP\n' * 50 + "s2,30000\n")
    monkeypatch.setattr(landing, "LARGE_FILE", 0)
    with pytest.raises(Exception, match="(?i)malformed"):
        landing.csv_batch_scan(spark, path, [(c, "string") for c in SELLER_HEADER.split(",")]).collect()


def test_short_row_fails_the_whole_file(spark, folder):
    path = _write(f"{folder}/sellers.csv", f"{SELLER_HEADER}\ns1,01037,campinas,SP\ns2,30000\n")
    cols = tuple((c, "string") for c in SELLER_HEADER.split(","))
    with pytest.raises(Exception, match="(?i)malformed"):
        landing.csv_batch_scan(spark, path, cols).collect()


def test_missing_or_extra_column_is_rejected(spark, folder):
    cols = tuple((c, "string") for c in SELLER_HEADER.split(","))
    missing = _write(f"{folder}/a.csv", "seller_id,seller_city,seller_state\ns1,x,SP\n")
    extra = _write(f"{folder}/b.csv", f"{SELLER_HEADER},note\ns1,01037,x,SP,n\n")
    for path in (missing, extra):
        with pytest.raises(landing.LandingSchemaMismatch):
            landing.csv_batch_scan(spark, path, cols)


def test_zip_prefix_keeps_leading_zero(spark, folder):
    path = _write(f"{folder}/sellers.csv", f"{SELLER_HEADER}\ns1,01037,campinas,SP\n")
    cols = tuple((c, "string") for c in SELLER_HEADER.split(","))
    assert landing.csv_batch_scan(spark, path, cols).first()["seller_zip_code_prefix"] == "01037"


def test_manifest_cases(spark, folder):
    expected = ["a.csv", "b.csv", "c.csv"]
    assert landing.missing_files([], expected) == (expected, "empty")
    assert landing.missing_files(["a.csv"], expected) == (["b.csv", "c.csv"], "partial")
    assert landing.missing_files(expected + ["x.csv"], expected) == ([], None)
    _write(f"{folder}/dt=2018-10-01/a.csv", "h\n")
    _write(f"{folder}/dt=2018-10-01/b.csv", "")  # a zero-byte file counts as present
    _write(f"{folder}/dt=2018-10-01/c.csv", "h\n")
    _write(f"{folder}/dt=2018-10-02/A.csv", "h\n")  # names compare case-sensitively
    rows = landing.batch_manifest_check(spark, folder, ["2018-10-01", "2018-10-02", "2018-10-03"], expected)
    got = sorted((r["load_date"].isoformat(), r["missing_file"], r["status"]) for r in rows.collect())
    assert got == [
        ("2018-10-02", "a.csv", "partial"), ("2018-10-02", "b.csv", "partial"), ("2018-10-02", "c.csv", "partial"),
        ("2018-10-03", "a.csv", "empty"), ("2018-10-03", "b.csv", "empty"), ("2018-10-03", "c.csv", "empty"),
    ]
    with pytest.raises(landing.MissingLandingFiles, match="empty"):
        landing.require_complete_batch(spark, folder, "2018-10-03", expected)


def _seller_batch(folder: str, day: str, body: str) -> None:
    _write(f"{folder}/dt={day}/{LANDING_FILES['raw_sellers']}", f"{SELLER_HEADER}\n{body}")


def test_batch_load_is_idempotent_and_partition_scoped(spark, folder):
    # made-up seller extracts for three daily batches
    _seller_batch(folder, "2018-10-01", "s1,01037,campinas,SP\ns2,30000,bh,MG\n")
    _seller_batch(folder, "2018-10-02", "s1,01037,campinas,SP\ns1,01037,campinas,SP\n")
    _seller_batch(folder, "2018-10-03", "s3,40000,salvador,BA\n")
    store = new_warehouse(spark)
    tables = ["raw_sellers"]
    for d in ("2018-10-01", "2018-10-02", "2018-10-03"):
        ingest.ingest_batch(store, folder, d, f"{d} 06:00:00", tables)
    before = sorted(map(tuple, store.table("raw_sellers").collect()))
    again = ingest.ingest_batch(store, folder, "2018-10-02", "2018-10-02 06:00:00", tables).collect()
    assert again[0]["rows_loaded"] == 2  # exact repeats are kept, not doubled
    assert sorted(map(tuple, store.table("raw_sellers").collect())) == before
    _seller_batch(folder, "2018-10-03", "")  # a header-only reload empties the partition
    ingest.ingest_batch(store, folder, "2018-10-03", "2018-10-03 06:00:00", tables)
    counts = {r[0].isoformat(): r[1] for r in store.table("raw_sellers").groupBy("load_date").count().collect()}
    assert counts == {"2018-10-01": 2, "2018-10-02": 2}
    row = store.table("raw_sellers").where("seller_id = 's2'").first()
    assert row["source_file"] == "sellers.csv" and row["source_uri"].endswith("dt=2018-10-01/sellers.csv")
    history = raw_history_scan(spark, store.raw_location("raw_sellers"))
    assert history.columns[-4:] == ["load_date", "ingestion_ts", "source_file", "source_uri"]
    assert history.where(F.col("load_date") == "2018-10-01").count() == 2


def test_incomplete_batch_is_refused(spark, folder):
    store = new_warehouse(spark)
    _seller_batch(folder, "2018-10-01", "s1,01037,campinas,SP\n")
    with pytest.raises(landing.MissingLandingFiles, match="orders.csv"):
        ingest.ingest_batch(store, folder, "2018-10-01", "2018-10-01 06:00:00")


def test_overwrite_keeps_descriptions(spark):
    store = new_warehouse(spark)
    first = spark.createDataFrame([(1, "a")], "k long, v string")
    store.overwrite(first, "t", "a table", {"v": "a value"})
    out = store.overwrite(spark.createDataFrame([(2, "b"), (3, "c")], "k long, v string"), "t")
    assert sorted(r["k"] for r in out.collect()) == [2, 3]
    assert spark.catalog.getTable(f"{store.database}.t").description == "a table"
    assert {c.name: c.description for c in spark.catalog.listColumns(f"{store.database}.t")}["v"] == "a value"


def test_ensure_raw_table_leaves_existing_table(spark):
    store = new_warehouse(spark)
    from martforge.sources.raw import ddl

    assert store.ensure_raw_table("raw_sellers", ddl("raw_sellers")) is True
    assert store.ensure_raw_table("raw_sellers", ddl("raw_sellers")) is False
    cols = spark.catalog.listColumns(f"{store.database}.raw_sellers")
    assert len(cols) == 8 and [c.name for c in cols if c.isPartition] == ["load_date"]


def test_prune_keeps_the_newest_versions_it_wrote(spark):
    store = new_warehouse(spark)
    for i in range(4):
        out = store.overwrite(spark.createDataFrame([(i,)], "k long"), "t")
    assert store.prune_versions("t") == 2
    assert [r["k"] for r in out.collect()] == [3]
    assert [r["k"] for r in store.table("t").collect()] == [3]
    assert store.prune_versions("t") == 0


def test_padding_is_kept(spark, folder):
    # made-up seller rows whose city and state carry padding, quoted and unquoted
    path = _write(f"{folder}/sellers.csv", f'{SELLER_HEADER}\ns1,01037,"  campinas\t", sp \n')
    cols = tuple((c, "string") for c in SELLER_HEADER.split(","))
    row = landing.csv_batch_scan(spark, path, cols).first()
    assert (row["seller_city"], row["seller_state"]) == ("  campinas\t", " sp ")


def test_failed_reload_keeps_the_partition(spark, folder):
    # made-up seller rows; the reload has a row that is too short
    _seller_batch(folder, "2018-10-01", "s1,01037,campinas,SP\ns2,30000,bh,MG\n")
    store = new_warehouse(spark)
    ingest.ingest_batch(store, folder, "2018-10-01", "2018-10-01 06:00:00", ["raw_sellers"])
    _seller_batch(folder, "2018-10-01", "s1,01037,campinas,SP\ns3,40000\n")
    with pytest.raises(Exception, match="MALFORMED"):
        ingest.ingest_batch(store, folder, "2018-10-01", "2018-10-01 07:00:00", ["raw_sellers"])
    assert sorted(r["seller_id"] for r in store.table("raw_sellers").collect()) == ["s1", "s2"]


def test_part_files_with_different_headers_are_rejected(spark, folder):
    # made-up rows whose second part file names its columns in another order
    _write(f"{folder}/sellers.csv/part-0.csv", f"{SELLER_HEADER}\ns1,01037,campinas,SP\n")
    _write(f"{folder}/sellers.csv/part-1.csv", "seller_id,seller_zip_code_prefix,seller_state,seller_city\ns2,30000,MG,bh\n")
    columns = [(name, "string") for name in SELLER_HEADER.split(",")]
    with pytest.raises(Exception, match="header"):
        landing.csv_batch_scan(spark, f"{folder}/sellers.csv", columns).collect()


def test_new_columns_are_stored_and_lost_ones_refused(spark):
    store = new_warehouse(spark)
    store.overwrite(spark.createDataFrame([(1, "a")], "k long, v string"), "t", "a table", {"v": "a value"})
    store.merge(spark.createDataFrame([(2, "b", 5)], "k long, v string, extra int"), "t", ["k"])
    assert sorted(map(tuple, store.table("t").collect())) == [(1, "a", None), (2, "b", 5)]
    assert {c.name: c.description for c in spark.catalog.listColumns(f"{store.database}.t")}["v"] == "a value"
    with pytest.raises(ValueError, match="extra"):
        store.overwrite(spark.createDataFrame([(1, "a")], "k long, v string"), "t")

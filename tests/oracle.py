"""Run reference SQL in DuckDB over the same Parquet tables, and compare results with Spark."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F


def duck(root: str, batches: str = "") -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<root>/*.parquet`` table registered as a view.

    ``batches`` is an optional condition on ``load_date`` (for example
    ``"<= '2018-10-07'"``) applied to every raw table, giving the tables as of a batch.
    """
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        where = f" WHERE load_date {batches}" if batches and name.startswith("raw_") else ""
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}'){where}")
    return con


def canonical(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else (v if not isinstance(v, bool) else int(v))) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(canonical(v) for v in r) for r in df.collect()), key=_sort_key)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(canonical(v) for v in r) for r in rel.fetchall()), key=_sort_key)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], label: str = "") -> None:
    assert len(spark_rows) == len(sql_rows), f"{label}: {len(spark_rows)} rows from Spark, {len(sql_rows)} from SQL"
    for i, (a, b) in enumerate(zip(spark_rows, sql_rows)):
        assert len(a) == len(b), f"{label}: row widths differ"
        for j, (x, y) in enumerate(zip(a, b)):
            assert same_value(x, y), f"{label}: row {i} column {j}: spark={x!r} sql={y!r}\n{a}\n{b}"


def assert_matches_sql(df, root: str, sql: str, label: str = "") -> None:
    """The Spark result equals the SQL result as a multiset of rows, with the same column names."""
    con = duck(root)
    cols, expected = rows_of_sql(con, sql)
    assert list(df.columns) == list(cols), f"{label}: columns {df.columns} != {cols}"
    assert_same_rows(rows_of_spark(df), expected, label)


def files_by(table, column):
    """The files that hold each value of a column."""
    rows = table.select(column, F.input_file_name().alias("file")).distinct().collect()
    found = {}
    for value, file in rows:
        found.setdefault(value, set()).add(file)
    return found

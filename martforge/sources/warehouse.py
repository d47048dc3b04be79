"""Warehouse store: raw tables, published views and mart tables in the session catalog.

Every table is an external Parquet table whose files live under the
warehouse location, so the data stays on shared storage and the catalog only
points at it.

* Raw tables are partitioned by ``load_date``. A batch is loaded with a static
  ``INSERT OVERWRITE ... PARTITION (load_date = D)``, which replaces exactly
  that partition (an empty batch empties it) and leaves the others alone, so
  reloading a batch is idempotent.
* Marts are written to a fresh version folder and the table is then pointed at
  it. A rewrite never overwrites the files it reads, a failed write leaves the
  previous version in place, and an upsert can read its own target.
* A large table that small updates reach can be divided into numbered parts, by
  a hash of its key or by a column. An update then rewrites the parts it touches
  and leaves the files of all others as they are.
* Keyed updates of a large one first gather in a table of changes beside it, so
  that a small update costs little however large the table is. :meth:`Warehouse.table`
  reads both as one. Once the changes are no longer few, they go into the parts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


VIEW_TEXT = "view_comment"
PART = "_part"  # the number of a row's part; readers don't see it
BUCKETS = 16  # parts of a keyed table, unless it asks for another number
BUCKETS_PROPERTY = "key_buckets"
KEYS_PROPERTY = "key_columns"
CHANGES_SHARE = 0.25  # changes kept beside a keyed table, as a share of its rows
SMALL_TABLE = 100_000  # rows of a keyed table up to which updates rewrite its parts at once


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A catalog database whose tables live under ``location``."""

    def __init__(self, spark: SparkSession, location: str, database: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database
        self._versions: dict[str, list[str]] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote(self.location + '/_db')}")

    # ------------------------------------------------------------------ names
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def view_name(self, name: str) -> str:
        return f"{self.database}__{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        held = self.spark.table(self.qualified(name))
        changes = self._changes(name) if PART in held.columns else None
        return held.drop(PART) if changes is None else merge_upsert(held.drop(PART), changes, self._keys(name))

    # ------------------------------------------------------------- raw layer
    def ensure_raw_table(self, name: str, ddl: str, partition_column: str = "load_date") -> bool:
        """Create an empty raw table with this schema, partitioned by ``partition_column``, if absent.

        Returns True when the table was created; an existing table is left
        unchanged, schema included.
        """
        if self.exists(name):
            return False
        path = f"{self.location}/raw/{name}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({ddl}) USING parquet "
            f"PARTITIONED BY (`{partition_column}`) LOCATION {_quote(path)}"
        )
        return True

    def replace_partition(self, name: str, rows: DataFrame, load_date: str) -> None:
        """Replace partition ``load_date = D`` of a raw table with ``rows``.

        ``rows`` carries the table's other columns (by name); its own
        ``load_date`` column, if any, is ignored. Rows of other batches are not
        touched, and an empty ``rows`` leaves the partition empty. The rows are
        staged first, so a source that cannot be read leaves the partition as it was.
        """
        target = [f.name for f in self.table(name).schema.fields if f.name != "load_date"]
        load = uuid.uuid4().hex[:12]
        view, staging = f"{self.database}__load_{load}", f"{self.location}/staging/{name}-{load}"
        rows.select(*target).write.mode("errorifexists").parquet(staging)
        self.spark.read.parquet(staging).createOrReplaceTempView(view)
        try:
            cols = ", ".join(f"`{c}`" for c in target)
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.qualified(name)} "
                f"PARTITION (load_date = DATE {_quote(load_date)}) SELECT {cols} FROM `{view}`"
            )
        finally:
            self.spark.catalog.dropTempView(view)
            self._delete(staging)

    def _delete(self, path: str) -> None:
        """Delete a folder that this store wrote in this run."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def raw_location(self, name: str) -> str:
        return f"{self.location}/raw/{name}"

    # ------------------------------------------------------------ views
    def publish_view(
        self, df: DataFrame, name: str, description: str | None = None, column_descriptions: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Publish a model as a temporary view: its rows aren't stored, its descriptions are.

        Spark keeps no text for a temporary view itself, only for columns. So the view's own
        text is kept with each column, beside the column's comment.
        """
        texts = column_descriptions or {}
        described = [
            F.col(f"`{c}`").alias(c, metadata={k: t for k, t in (("comment", texts.get(c)), (VIEW_TEXT, description)) if t})
            for c in df.columns
        ]
        df.select(*described).createOrReplaceTempView(self.view_name(name))
        return self.spark.table(self.view_name(name))

    def read(self, name: str) -> DataFrame:
        """A stored table or published view."""
        return self.table(name) if self.exists(name) else self.spark.table(self.view_name(name))

    def texts(self, name: str) -> tuple[str | None, dict[str, str]]:
        """The stored description of a table or view, and those of its columns."""
        fields = self.read(name).schema.fields
        columns = {f.name: f.metadata["comment"] for f in fields if "comment" in f.metadata}
        if self.exists(name):
            return self.spark.catalog.getTable(f"{self.database}.{name}").description, columns
        return next((f.metadata[VIEW_TEXT] for f in fields if VIEW_TEXT in f.metadata), None), columns

    # ------------------------------------------------------------ mart tables
    def overwrite(
        self,
        df: DataFrame,
        name: str,
        description: str | None = None,
        column_descriptions: Mapping[str, str] | None = None,
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace a table in full with ``df`` and return the table as stored.

        The rows go to a new version folder; the catalog entry is then created
        or re-pointed, so table and column descriptions survive the rewrite.
        ``cluster_by`` sorts rows within each write task (no shuffle), so the
        Parquet row-group statistics of those columns let range filters skip
        whole row groups. New columns are added to the catalog entry; a missing
        column or another type raises ValueError before anything is written.
        """
        added = self._added_columns(df, name) if self.exists(name) else []
        path = f"{self.location}/tables/{name}/v-{uuid.uuid4().hex}"
        if cluster_by:
            df = df.sortWithinPartitions(*cluster_by)
        df.write.mode("errorifexists").parquet(path)
        self._versions.setdefault(name, []).append(path)
        if self.exists(name):
            if added:
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({', '.join(added)})")
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION {_quote(path)}")
            self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        else:
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION {_quote(path)}")
        self.describe(name, description, column_descriptions)
        return self.table(name)

    def _added_columns(self, df: DataFrame, name: str) -> list[str]:
        """Definitions of the columns that ``df`` has and the stored table lacks."""
        held, new = dict(self.table(name).dtypes), dict(df.dtypes)
        changed = [c for c, kind in held.items() if new.get(c) != kind]
        if changed:
            raise ValueError(f"{name}: columns missing or of another type than stored: {', '.join(changed)}")
        return [f"`{c}` {kind}" for c, kind in new.items() if c not in held]

    def describe(
        self, name: str, description: str | None = None, column_descriptions: Mapping[str, str] | None = None
    ) -> None:
        """Store a table description and per-column descriptions in the catalog."""
        if description is not None:
            self.spark.sql(f"COMMENT ON TABLE {self.qualified(name)} IS {_quote(description)}")
        held = {f.name: f.metadata.get("comment") for f in self.table(name).schema} if column_descriptions else {}
        for col, text in (column_descriptions or {}).items():
            if held.get(col) == text:
                continue
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ALTER COLUMN `{col}` COMMENT {_quote(text)}")

    def prune_versions(self, name: str, keep: int = 2) -> int:
        """Delete superseded version folders of ``name`` that this store wrote in this run.

        The newest ``keep`` versions stay, so a reader still on the previous
        version is not cut off. Versions written by other runs are never touched.
        Returns the number of folders removed.
        """
        written = self._versions.get(name, [])
        stale, self._versions[name] = written[:-keep] if keep else written, written[-keep:] if keep else []
        for path in stale:
            self._delete(path)
        return len(stale)

    # ------------------------------------------------------- divided tables
    def _bucket(self, name: str, keys: Sequence[str]) -> Column:
        """The part of a keyed table that holds a row's key."""
        return _key_bucket(keys, int(self._property(name, BUCKETS_PROPERTY)))

    def _property(self, name: str, key: str) -> str:
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)} ({key})").first()["value"]

    def _keys(self, name: str) -> list[str]:
        return json.loads(self._property(name, KEYS_PROPERTY))

    def _changes(self, name: str) -> DataFrame | None:
        """Rows that replace or join those in the parts of a keyed table, one for each key."""
        return self.table(f"_changes_{name}") if self.exists(f"_changes_{name}") else None

    def _is_divided(self, name: str) -> bool:
        return PART in self.spark.table(self.qualified(name)).columns

    def _write_divided(self, rows: DataFrame, name: str, part: Column) -> str:
        """Write ``rows`` to a new version folder with a sub-folder for each part.

        Spark gathers a part's rows in one task, or in several if there are many.
        """
        path = f"{self.location}/tables/{name}/v-{uuid.uuid4().hex}"
        divided = rows.withColumn(PART, part)
        divided.hint("rebalance", F.col(PART)).write.mode("errorifexists").partitionBy(PART).parquet(path)
        return path

    def overwrite_divided(self, rows: DataFrame, name: str, part: Column) -> DataFrame:
        """Create a table in parts that :meth:`replace_parts` can exchange; an existing table of that name is replaced.

        ``part`` gives every row the whole number of its part.
        """
        path = self._write_divided(rows, name, part)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(f'_changes_{name}')}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({columns}, {PART} int) USING parquet PARTITIONED BY ({PART}) LOCATION {_quote(path)}")
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")
        return self.table(name)

    def overwrite_keyed(self, rows: DataFrame, name: str, keys: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
        """Create a table divided by a hash of its key, for updates by :meth:`merge`.

        Changes that are no longer few rewrite each of the ``buckets`` that they have a key for. Read the table by
        :meth:`table`: its own files lack the latest changes.
        """
        self.overwrite_divided(rows, name, _key_bucket(keys, buckets))
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ({BUCKETS_PROPERTY} = {buckets}, {KEYS_PROPERTY} = {_quote(json.dumps(list(keys)))})")
        return self.table(name)

    def _touched(self, rows: DataFrame, name: str, keys: Sequence[str]) -> list[int]:
        """Parts of a keyed table that can hold a key of ``rows``: no more than it has buckets."""
        return [r[0] for r in rows.select(self._bucket(name, keys)).distinct().collect()]

    def rows_with_keys(self, rows: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
        """Rows of a keyed table whose ``keys`` are among those of ``rows``; NULL equals NULL.

        ``keys`` are the table's key or some columns of it. By the whole key, parts that can't hold one aren't read.
        """
        table_keys, changes = self._keys(name), self._changes(name)
        wanted = rows.select(*(F.col(k).alias(f"__{k}") for k in keys))
        among = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
        held = self.spark.table(self.qualified(name))
        if list(keys) == table_keys:
            held = held.where(F.col(PART).isin(self._touched(rows, name, keys)))
        found = held.drop(PART).join(wanted, among, "left_semi")
        return found if changes is None else merge_upsert(found, changes.join(wanted, among, "left_semi"), table_keys)

    def replace_parts(self, rows: DataFrame, name: str, part: Column, parts: Sequence[int]) -> DataFrame:
        """Exchange the given parts of a divided table for ``rows``; a part without new rows becomes empty.

        All rows are written before the first part is exchanged, and the files of other parts aren't touched.
        """
        path, table = self._write_divided(rows, name, part), self.qualified(name)
        written = self.spark.read.schema(self.spark.table(table).schema).parquet(path)
        filled = {r[0] for r in written.select(PART).distinct().collect()}
        if not filled <= set(parts):
            raise ValueError(f"{name}: rows outside the parts to replace: {sorted(filled - set(parts))}")
        for number in parts:
            if number in filled:
                self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({PART} = {number})")
                self.spark.sql(f"ALTER TABLE {table} PARTITION ({PART} = {number}) SET LOCATION {_quote(f'{path}/{PART}={number}')}")
            else:
                self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({PART} = {number})")
        self.spark.sql(f"REFRESH TABLE {table}")
        return self.table(name)

    def merge(self, updates: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
        """Keyed upsert: update rows replace target rows with the same key, new keys are inserted.

        Nothing is deleted. A missing target is created from the updates. The
        updates are staged once as a Parquet table, so they are not computed
        twice (once for the key anti-join, once for the union) and are read
        back columnar. Of a table that :meth:`overwrite_keyed` wrote, only the parts that hold
        an updated key are rewritten, and if it is large, not before many changes have gathered.
        """
        if not self.exists(name):
            return self.overwrite(updates, name)
        if self._is_divided(name):
            return self._merge_divided(updates, name, keys)
        staged = self.overwrite(updates, f"_updates_{name}")
        out = self.overwrite(merge_upsert(self.table(name), staged, keys), name)
        self.prune_versions(f"_updates_{name}", keep=0)
        return out

    def _merge_divided(self, updates: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
        if list(keys) != self._keys(name):
            raise ValueError(f"{name}: is divided by {self._keys(name)}, not by {list(keys)}")
        held, earlier, waiting = self.spark.table(self.qualified(name)), self._changes(name), f"_changes_{name}"
        staged, rows = self.overwrite(updates.select(*held.drop(PART).columns), f"_updates_{name}"), held.count()
        changes = staged if earlier is None else merge_upsert(earlier, staged, keys)
        if rows > SMALL_TABLE:
            changes = self.overwrite(changes, waiting)
        if rows <= SMALL_TABLE or changes.count() > CHANGES_SHARE * rows:
            touched = self._touched(changes, name, keys)
            target = held.where(F.col(PART).isin(touched)).drop(PART)
            self.replace_parts(merge_upsert(target, changes, keys), name, self._bucket(name, keys), touched)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(waiting)}")
        self.prune_versions(f"_updates_{name}", keep=0)
        self.prune_versions(waiting)
        return self.table(name)


def _key_bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def merge_upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of a keyed upsert: target rows whose key is not updated, plus all updates.

    Keys compare with NULL-safe equality, so a NULL key is replaced like any
    other value. Both sides are shuffled on the key once; merging the same
    updates twice gives the same rows as merging them once. Columns that only
    the updates have are NULL in the rows kept.
    """
    key_rows = updates.select(*keys)
    cond = [target[k].eqNullSafe(key_rows[k]) for k in keys]
    kept = target.join(key_rows, cond, "left_anti")
    new = [c for c in updates.columns if c not in target.columns]
    return kept.unionByName(updates.select(*target.columns, *new), allowMissingColumns=True)


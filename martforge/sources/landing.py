"""Landing batches: dated folders of CSV extracts, one file per raw table.

A batch for load date ``D`` lives in ``<landing_root>/dt=D/``. A landing file
may be a single CSV file or a folder of CSV part files (what a distributed
writer produces); both read the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources.large_csv import ends_lines_with_lf, read_large_csv
from martforge.sources.raw import DATA_COLUMNS, LANDING_FILES

# CSV dialect of the landing files: header row, comma separated, double quotes
# escaped by doubling, quoted fields may hold line breaks; padding is data and is kept.
CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

LARGE_FILE = 256 << 20  # bytes; beyond it, a file is read by several tasks
COMPRESSED = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")


class MissingLandingFiles(RuntimeError):
    """A batch folder is empty or lacks some expected files."""

    def __init__(self, folder: str, missing: Sequence[str], empty: bool):
        self.folder, self.missing, self.empty = folder, list(missing), empty
        kind = "is empty" if empty else "is partial"
        super().__init__(f"landing batch {folder} {kind}; missing: {', '.join(self.missing)}")


class LandingSchemaMismatch(RuntimeError):
    """A landing file's header does not name exactly the expected columns."""


def batch_folder(landing_root: str, load_date: str) -> str:
    return f"{landing_root.rstrip('/')}/dt={load_date}"


def list_folder(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Names and sizes of the objects directly inside ``folder``; missing folder gives none.

    Uses the Hadoop FileSystem API, so zero-byte files are listed too (file
    sources skip them). Only metadata is read.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [(st.getPath().getName(), int(st.getLen())) for st in fs.listStatus(path)]


def _data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Paths and sizes of the files that Spark reads at ``path``, a file or a folder of files."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [(s.getPath(), int(s.getLen())) for s in fs.listStatus(at) if s.isFile()] if fs.exists(at) else []
    return [(p.toString(), size) for p, size in found if not p.getName().startswith(("_", "."))]


def missing_files(present: Iterable[str], expected: Iterable[str]) -> tuple[list[str], str | None]:
    """Expected names absent from ``present`` (sorted) and the folder status.

    Status is ``'empty'`` when nothing at all is present, ``'partial'`` when
    some expected names are missing, and None when the batch is complete. Extra
    names are ignored; names compare exactly.
    """
    present = set(present)
    missing = sorted(set(expected) - present)
    if not present:
        return missing, "empty"
    return missing, ("partial" if missing else None)


def batch_manifest_check(
    spark: SparkSession, landing_root: str, load_dates: Sequence[str], expected: Sequence[str]
) -> DataFrame:
    """One row per batch folder and missing expected file: ``load_date, missing_file, status``.

    Listing is a metadata call per folder; the result is a small DataFrame with
    at most ``len(load_dates) * len(expected)`` rows.
    """
    rows = []
    for d in load_dates:
        names = [n for n, _ in list_folder(spark, batch_folder(landing_root, d))]
        missing, status = missing_files(names, expected)
        rows.extend((d, name, status) for name in missing)
    return spark.createDataFrame(rows, "load_date string, missing_file string, status string").select(
        F.col("load_date").cast("date").alias("load_date"), "missing_file", "status"
    )


def require_complete_batch(spark: SparkSession, landing_root: str, load_date: str, expected: Sequence[str]) -> None:
    """Raise :class:`MissingLandingFiles` unless every expected file is in the batch folder."""
    folder = batch_folder(landing_root, load_date)
    names = [n for n, _ in list_folder(spark, folder)]
    missing, status = missing_files(names, expected)
    if status is not None:
        raise MissingLandingFiles(folder, missing, empty=status == "empty")


def csv_batch_scan(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Read a landing CSV into typed columns, matched by header name.

    Every field is read as text first, so column order in the file does not
    matter and leading zeros survive; then each expected column is cast to its
    type. The header must name exactly the expected columns, or
    :class:`LandingSchemaMismatch` is raised. A row with fewer or more fields
    than the header fails the read as a whole (``FAILFAST``), as does a part file
    of a folder whose header differs from the first one's, or a value
    that does not cast under ANSI rules. Quoted line breaks, commas and doubled
    quotes round-trip; empty text reads as NULL. Files of over ``LARGE_FILE`` bytes are
    read by several tasks each, unless they are compressed or their lines end with CRLF.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").option("enforceSchema", "false")
    text = reader.csv(path)
    header = text.columns
    expected = [n for n, _ in columns]
    missing = [c for c in expected if c not in header]
    extra = [c for c in header if c not in expected]
    if missing or extra:
        raise LandingSchemaMismatch(f"{path}: missing columns {missing}, unexpected columns {extra}")
    files = _data_files(spark, path)
    large = [f for f, size in files if size > LARGE_FILE and not f.endswith(COMPRESSED) and ends_lines_with_lf(spark, f)]
    if large:
        for f in large:
            if reader.csv(f).columns != header:
                raise LandingSchemaMismatch(f"{f}: its header differs from that of the other files of {path}")
        small = [f for f, _ in files if f not in large]
        rows = read_large_csv(spark, large, header, CSV_OPTIONS)
        text = rows.union(reader.schema(text.schema).csv(small)) if small else rows
    return text.select(*[F.col(f"`{n}`").cast(t).alias(n) for n, t in columns])


def read_landing_table(spark: SparkSession, landing_root: str, load_date: str, table: str) -> DataFrame:
    """One raw table's file of a batch, typed as the raw table's data columns."""
    path = f"{batch_folder(landing_root, load_date)}/{LANDING_FILES[table]}"
    return csv_batch_scan(spark, path, DATA_COLUMNS[table])


def stamp_lineage(df: DataFrame, load_date: str, ingestion_ts: str, source_uri: str) -> DataFrame:
    """Append ``load_date``, ``ingestion_ts``, ``source_file`` and ``source_uri`` to every row.

    ``source_file`` is the last path segment of ``source_uri``. All four are
    constants of the batch, so this is a projection with no extra scan.
    """
    name = source_uri.rstrip("/").rsplit("/", 1)[-1]
    return df.withColumns(
        {
            "load_date": F.lit(load_date).cast("date"),
            "ingestion_ts": F.lit(ingestion_ts).cast("timestamp"),
            "source_file": F.lit(name),
            "source_uri": F.lit(source_uri),
        }
    )


def qualified_path(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path (scheme included), as lineage records it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString())

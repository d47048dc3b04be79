"""Results that later steps read more than once, kept as Parquet in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martforge.session import run_folder


LARGE_ROWS = 4  # rows of several MB each that a task holds at once


def stored(frame: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Writes ``frame`` under a fresh folder of the shared storage and reads it back.

    A task holds a whole row group as it writes or reads it, and Parquet looks at a group's size only after 100 rows.
    With ``large_rows``, for rows of several MB each, a group ends after ``LARGE_ROWS`` rows.
    """
    path = f"{run_folder(frame.sparkSession)}/{name}"
    options = {"parquet.block.row.count.limit": LARGE_ROWS} if large_rows else {}
    frame.write.options(compression="zstd", **options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

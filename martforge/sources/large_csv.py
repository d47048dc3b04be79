"""Large CSV files with quoted line breaks, read by many tasks.

Spark reads a CSV file whose quoted fields may hold line breaks in one task, as
a block of the file doesn't show whether it begins inside quotes. Here the file
is read as lines. Each block first tells in which state it ends for either state
that it may begin in; chained from the file's start, these give the state at the
head of every block. The lines of each block are then put together into whole
records, which Spark's CSV parser reads. A record belongs to the block that it
begins in; the few lines that it has in the next blocks are fetched beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A line from the start of a record whose last field opens quotes and does not close them: fields that end with a
# comma, then the open one. Text after a closing quote belongs to its field up to the next comma.
_INSIDE = '"[^"]*+(?:""[^"]*+)*+'
OPENS_QUOTES = rf'\A(?:[^",][^,]*+,|,|{_INSIDE}"(?:[^",][^,]*+)?+,)*+{_INSIDE}\z'


def ends_lines_with_lf(spark: SparkSession, file: str) -> bool:
    """Whether the line break that comes first in a file is a line feed; Spark's CSV parser takes it for the file's own."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file)
    stream = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(at)
    try:
        byte = stream.read()
        while byte not in (-1, 10, 13):
            byte = stream.read()
        return byte == 10
    finally:
        stream.close()


def _lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Every line with its block, and whether it ends inside quotes if it begins outside or inside them."""
    return spark.read.option("lineSep", "\n").text(list(files)).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").rlike(OPENS_QUOTES).alias("opens"),
        F.concat(F.lit('"'), "value").rlike(OPENS_QUOTES).alias("stays"),
        "value",
    )


def _block_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per block: whether it ends inside quotes if it begins outside (``opens``) or inside them (``stays``)."""
    ends: dict[tuple, tuple[bool, bool]] = {}
    for batch in batches:
        for file, block, opens, stays in zip(batch["file"], batch["block"], batch["opens"], batch["stays"], strict=True):
            outside, inside = ends.get((file, block), (False, True))
            ends[file, block] = (stays if outside else opens, stays if inside else opens)
    yield pd.DataFrame([(*at, *end) for at, end in ends.items()], columns=["file", "block", "opens", "stays"])


def read_records(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """One row per record of the files, ``record`` as text, without each file's header record and without empty lines."""
    lines = _lines(spark, files)
    ends = lines.drop("value").mapInPandas(_block_ends, "file string, block long, opens boolean, stays boolean").collect()
    begins_inside: dict[tuple, bool] = {}
    following: dict[tuple, tuple] = {}
    before, inside = None, False
    for file, block, opens, stays in sorted(ends):
        if before and before[0] == file:
            following[before] = (file, block)
        else:
            inside = False
        before = (file, block)
        begins_inside[before] = inside
        inside = stays if inside else opens

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        closed = set()
        for batch in batches:
            found = []
            for file, block, stays, value in zip(batch["file"], batch["block"], batch["stays"], batch["value"], strict=True):
                if begins_inside[file, block] and (file, block) not in closed:
                    found.append((file, block, value, not stays))
                    if not stays:
                        closed.add((file, block))
            yield pd.DataFrame(found, columns=["file", "block", "value", "last"])

    rest: dict[tuple, list[str]] = {}
    complete = set()
    if any(begins_inside.values()):
        split = lines.where(F.col("block").isin(sorted({block for (_, block), inside in begins_inside.items() if inside})))
        for file, block, value, last in split.mapInPandas(heads, "file string, block long, value string, last boolean").collect():
            rest.setdefault((file, block), []).append(value)
            if last:
                complete.add((file, block))

    def remainder(at: tuple) -> list[str]:
        """Lines after a block that belong to the record left open at its end."""
        found: list[str] = []
        while at in following and begins_inside[following[at]]:
            at = following[at]
            found += rest[at]
            if at in complete:
                break
        return found

    remainders = {at: remainder(at) for at in begins_inside}

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, inside, foreign, header = None, False, False, False
        held: list[str] = []
        for batch in batches:
            found = []
            columns = (batch[c] for c in ("file", "block", "opens", "stays", "value"))
            for file, block, opens, stays, value in zip(*columns, strict=True):
                if (file, block) != at:
                    if held and not header:
                        found.append("\n".join(held + remainders[at]))
                    at, held = (file, block), []
                    inside = foreign = begins_inside[at]
                    header = block == 0
                if not foreign:
                    held.append(value)
                inside = stays if inside else opens
                if not inside:
                    if held and held != [""]:
                        if not header:
                            found.append("\n".join(held))
                        header = False
                    held, foreign = [], False
            yield pd.DataFrame({"record": found}, dtype=object)
        if held and not header:
            yield pd.DataFrame({"record": ["\n".join(held + remainders[at])]})

    return lines.mapInPandas(records, "record string")


def read_large_csv(spark: SparkSession, files: Sequence[str], header: Sequence[str], options: dict[str, str]) -> DataFrame:
    """Rows of files whose lines end with LF, as text columns named by ``header``; a row with fewer or more fields
    fails the read."""
    schema = ", ".join("`{}` string".format(name.replace("`", "``")) for name in header)
    row = F.from_csv("record", schema, {**options, "lineSep": "\n", "mode": "FAILFAST"})
    return read_records(spark, files).select(row.alias("row")).select("row.*")

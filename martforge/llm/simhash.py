"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two are linked if at most two bits differ. Such a pair
shares at least six of its eight bytes, position by position. The search runs on an
inverted index of byte positions:

* The eight bytes form four groups of two. At most two groups can differ, so a
  linked pair shares at least one of the six choices of two groups. Each choice of
  four positional bytes is a posting key.
* Within a posting list the positional bytes that a pair shares are tallied; pairs
  below the guaranteed six are dropped, and the rest is verified by bit distance.
* Families of near copies crowd into a few lists. For a list of more than
  ``LIST_SIZE`` fingerprints no pairs are formed. Each member is listed under itself
  and under every value one bit away instead: two members lie within two bits
  exactly if they meet under some value, and at most 33 can meet there.

Only distinct fingerprints are searched, so exact copies cost nothing.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.components import connected_components

SEED = 42
LIST_SIZE = 64
SHARED_BYTES = 6
MAX_BITS = 2  # the guarantees above hold for this distance
_SLICE = 1 << 17  # shingles handled at once


def text_fingerprint(text: bytes | None, words_per_shingle: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer; 0 for a text without words.

    A bit is set if more than half of the shingle hashes have it.
    """
    words = (text or b"").lower().split()  # of byte strings, both know ASCII only
    n = words_per_shingle
    shingles = [b" ".join(words)] if len(words) < n else [*map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))]
    if not words:
        return 0
    counts = np.zeros(64, np.int64)
    for at in range(0, len(shingles), _SLICE):
        part = shingles[at : at + _SLICE]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(SEED)), ">u8", len(part))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(shingles)).view(">i8")[0])


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """SimHash (long) of a text column."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return hashed(F.encode(text, "UTF-8"))


def _group(value: Column, i: int) -> Column:
    return F.shiftrightunsigned(value, 16 * i).bitwiseAND(F.lit(0xFFFF))


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that join any two of the distinct fingerprints (column ``print``) within two bits, directly or
    through others; no link joins fingerprints further apart."""
    choices = list(combinations(range(4), 2))
    key = lambda i, j: F.lit(choices.index((i, j)) * 2**32) + _group(F.col("print"), i) * 65536 + _group(F.col("print"), j)
    postings = distinct.select("print", F.explode(F.array(*(key(i, j) for i, j in choices))).alias("key")).checkpoint()
    sizes = postings.groupBy("key").count().where("count > 1").checkpoint()

    short = postings.join(sizes.where(F.col("count") <= LIST_SIZE), "key").select("key", "print").checkpoint()
    pairs = short.select("key", F.col("print").alias("a")).join(short.select("key", F.col("print").alias("b")), "key")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared = reduce(
        lambda x, y: x + y,
        (F.when(F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(0xFF)) == 0, 1).otherwise(0) for i in range(8)),
    )
    near = pairs.where("a < b").where(shared >= SHARED_BYTES).where(F.bit_count(differing) <= MAX_BITS).select("a", "b")

    # one bit away within the four bytes that the key leaves open
    open_bits = F.element_at(
        F.array(*(F.array(*(F.lit(16 * g + b) for g in range(4) if g not in c for b in range(16))) for c in choices)),
        (F.shiftrightunsigned("key", 32) + 1).cast("int"),
    )
    flipped = F.transform(open_bits, lambda bit: F.col("print").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))
    crowded = postings.join(sizes.where(F.col("count") > LIST_SIZE), "key")
    meeting = (
        crowded.select("key", "print", F.explode(F.concat(F.array("print"), flipped)).alias("value"))
        .groupBy("key", "value")
        .agg(F.collect_list("print").alias("prints"))  # 33 at most: the values one bit away from it, and itself
        .where(F.size("prints") > 1)
        .select(F.array_min("prints").alias("a"), F.explode("prints").alias("b"))
        .where("a <> b")
    )
    return near.union(meeting).distinct()


def fingerprint_roots(prints: DataFrame) -> DataFrame:
    """(print, root) for the fingerprints (column ``print``) that have a link to a different one."""
    return connected_components(fingerprint_links(prints.select("print").distinct()))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """(key, print, component) for every row: the component is the smallest key reachable over links.

    Rows with equal fingerprints belong together, those without any word included (their
    fingerprint is 0). A group whose keys are all null has a null component.
    """
    prints = docs.select(F.col(key).alias("key"), fingerprint(F.col(text), words_per_shingle).alias("print")).checkpoint()
    roots = fingerprint_roots(prints)
    rooted = (
        prints.groupBy("print").agg(F.min("key").alias("first"))
        .join(roots.withColumnRenamed("node", "print"), "print", "left")
        .select("print", "first", F.coalesce("root", "print").alias("root"))
        .checkpoint()
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("component")).checkpoint()
    components = rooted.join(groups, "root").select("print", "component").checkpoint()
    return prints.join(components, "print").select("key", "print", "component")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """One row of each near-duplicate group, with all columns: the one with the smallest key (nulls last).

    Of rows that share that key, the one with the smallest text stays.
    """
    marked = docs.select(F.struct("*").alias("row"), fingerprint(F.col(text), words_per_shingle).alias("print"))
    row = F.col("row")
    prints = marked.groupBy("print").agg(F.min(row[key]).alias("key")).checkpoint()
    grouped = prints.join(fingerprint_roots(prints).withColumnRenamed("node", "print"), "print", "left")
    best = F.min(F.struct(F.col("key").isNull(), "key", "print"))
    chosen = grouped.groupBy(F.coalesce("root", "print")).agg(best.alias("best")).select("best.print").checkpoint()
    # each task keeps one row of a fingerprint before the shuffle, so a text with many copies is no burden
    order = Window.partitionBy("print").orderBy(row[key].asc_nulls_last(), row[text])
    firsts = marked.withColumn("place", F.row_number().over(order)).where("place = 1")
    return firsts.join(chosen, "print", "left_semi").select("row.*")

"""Quality selection by importance resampling.

Two generative models describe texts as draws of hashed byte n-grams: one is counted
over texts known to be good (the target), one over the whole corpus (the raw text).
The log ratio of a text's probability under both is its importance weight. Adding
Gumbel noise to the log weights and keeping the k largest sums draws k documents
without replacement, each in proportion to its weight.

Neither length nor language decides: a long text weighs as much as a stretch of it does
on average, and the target's languages are brought to their shares of the corpus.

The noise is a hash of the row, so a repeated task gives the same answer. The k-th
largest sum is found by counting, in ever finer bins, without sorting or moving rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
BINS = 1 << 12
TARGET_TEXTS = 20_000  # bound of the sample of good documents that shapes the target model
SMOOTHING = 1.0
MARGIN = 20.0  # a few rare words cost a good text this much
STRETCH = 256  # n-grams that a longer text is scaled down to
OWN_TEXT = float(BUCKETS)  # n-grams of a language's raw text that are mixed into its target text
_SLICE = 1 << 20


def hashed_ngrams(text: bytes) -> np.ndarray:
    """Bucket of every run of four bytes (line start and end count as zeros)."""
    codes = np.frombuffer(b"\0\0" + text + b"\0", np.uint8).astype(np.uint32)
    four = codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | codes[3:] << 24
    return (four * np.uint32(2654435761)) >> np.uint32(32 - 14)


def ngram_counts(text: bytes | None) -> np.ndarray:
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text or b""), _SLICE):
        counts += np.bincount(hashed_ngrams(text[at : at + _SLICE]), minlength=BUCKETS)
    return counts


def fit_weights(
    docs: DataFrame, good: DataFrame, key: str = "doc_id", text: str = "text", language: str | None = None
) -> np.ndarray:
    """Log ratio of target to raw probability for each bucket.

    The raw model counts every document. The target model counts those whose key is in
    ``good`` (column of the same name), or a sample of ``TARGET_TEXTS`` of them, and gives
    each value of the column ``language`` the share that it has of the raw text.
    """
    chosen = good.select(F.col(key).alias("key")).where("key is not null").distinct()
    chosen = chosen.orderBy(F.xxhash64("key"), "key").limit(TARGET_TEXTS).withColumn("good", F.lit(True))
    spoken = F.coalesce(F.col(language).cast("string"), F.lit("")) if language else F.lit("")
    rows = docs.select(F.col(key).alias("key"), F.encode(F.col(text), "UTF-8").alias("text"), spoken.alias("language"))
    marked = rows.where("text is not null").join(F.broadcast(chosen), "key", "left")
    marked = marked.select("text", F.coalesce("good", F.lit(False)).alias("good"), "language")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for words, is_good, name in zip(batch.column(0), *(batch.column(i).to_pylist() for i in (1, 2)), strict=True):
                counts = ngram_counts(words.as_py())
                own = totals.setdefault(name, np.zeros((2, BUCKETS), np.int64))
                own[0] += counts
                if is_good:
                    own[1] += counts
        for name, (raw, target) in totals.items():
            used = np.flatnonzero(raw)
            columns = {"language": [name] * len(used), "bucket": used, "raw": raw[used], "target": target[used]}
            yield pa.RecordBatch.from_pydict(columns, pa.schema([("language", pa.string()), *((c, pa.int64()) for c in list(columns)[1:])]))

    found = marked.mapInArrow(counted, "language string, bucket long, raw long, target long").groupBy("language", "bucket")
    table = found.agg(F.sum("raw"), F.sum("target")).toArrow()  # one row per language and bucket
    names, row = np.unique(np.array(table.column(0).to_pylist(), str), return_inverse=True)
    totals = np.zeros((2, len(names), BUCKETS))
    totals[:, row, table.column(1).to_numpy()] = table.column(2).to_numpy(), table.column(3).to_numpy()
    return log_ratio(totals[0].sum(axis=0), balanced(*totals))


def balanced(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Target counts of all languages (rows), each brought to its share of the raw text.

    Some of a language's raw text counts as target text, so that a language with few or no
    target texts is judged mildly or not at all.
    """
    raw_size, target_size = raw.sum(axis=1, keepdims=True), target.sum(axis=1, keepdims=True)
    mixed = (target + OWN_TEXT * raw / raw_size) / (target_size + OWN_TEXT)
    return (mixed * raw_size).sum(axis=0) * (target.sum() / max(raw.sum(), 1))


def log_ratio(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of target counts over those expected from the raw text; zeros if there is no target text."""
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + SMOOTHING) / (expected + SMOOTHING))


def log_weight(text: Column, weights: np.ndarray) -> Column:
    """Log importance weight of a text, or of ``STRETCH`` average n-grams of a longer one; 0 for null and empty texts."""

    @F.pandas_udf("double")
    def weighed(texts: pd.Series) -> pd.Series:
        def one(words: bytes | None) -> float:
            slices = range(0, len(words or b""), _SLICE)
            total = float(sum(weights[hashed_ngrams(words[at : at + _SLICE])].sum() for at in slices))
            return total * min(1.0, STRETCH / max(len(words or b""), 1))

        return pd.Series([one(t) for t in texts], dtype="float64")

    return weighed(F.encode(text, "UTF-8"))


def gumbel_noise(*row: Column, seed: int = 0) -> Column:
    """Standard Gumbel noise, drawn by a hash of the row."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *row), 11) + 0.5) / (1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int) -> float | None:
    """The k-th largest of a stored column ``value``; None if k is 0 or the table is empty."""
    low, high, n = values.agg(F.min("value"), F.max("value"), F.count("value")).first()
    if not n or k < 1:
        return None
    k = min(k, n)
    while low < high:
        width = (high - low) / BINS
        number = F.least(F.floor((F.col("value") - low) / width), F.lit(BINS - 1)) if width > 0 else F.col("value")
        bins = values.where(F.col("value").between(low, high)).groupBy(number.alias("bin"))
        for row in sorted(bins.agg(F.count("*"), F.min("value"), F.max("value")).collect(), reverse=True):
            if row[1] >= k:
                low, high = row[2], row[3]
                break
            k -= row[1]
    return low


def _scored(docs: DataFrame, weights: np.ndarray, key: str, text: str) -> DataFrame:
    noise = gumbel_noise(F.col(key), F.xxhash64(text))
    rows = docs.select(F.col(key).alias("key"), log_weight(F.col(text), weights).alias("log_weight"), noise.alias("noise"))
    return rows.select("key", "log_weight", (F.col("log_weight") + F.col("noise")).alias("noisy_weight")).checkpoint()


def _threshold(scored: DataFrame, share: float | None) -> float:
    rows, fitting = scored.agg(F.count("*"), F.count_if(F.col("log_weight") >= -MARGIN)).first()
    k = fitting if share is None else round(share * rows)
    found = kth_largest(scored.select(F.col("noisy_weight").alias("value")), k)
    return float("inf") if found is None else found


def resample(
    docs: DataFrame, weights: np.ndarray, share: float | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, log_weight, noisy_weight, selected) for every row.

    k is ``share`` of the rows. Without a share it is the number of documents that the
    target model explains no worse than the raw one, give or take ``MARGIN``. Rows that tie
    with the k-th are selected too, so repeated rows share their fate.
    """
    scored = _scored(docs, weights, key, text)
    return scored.withColumn("selected", F.col("noisy_weight") >= F.lit(_threshold(scored, share)))


def keep_resampled(
    docs: DataFrame, weights: np.ndarray, share: float | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The selected rows with all their columns; see :func:`resample`."""
    threshold = _threshold(_scored(docs, weights, key, text), share)
    return docs.where(log_weight(F.col(text), weights) + gumbel_noise(F.col(key), F.xxhash64(text)) >= F.lit(threshold))

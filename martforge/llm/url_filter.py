"""URL filtering: host and path rules, and a model for the URLs that no rule covers.

The model is a logistic regression on hashed character n-grams of host and path,
fitted to a small table of labelled URLs. Everything runs as DataFrame operations
inside Spark's own engine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
SIZES = (3, 4, 5)  # characters per n-gram
BUCKETS = 1 << 12
LABELLED_URLS = 10_000  # bound of the training sample, half of it for each verdict
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule], value: str) -> Column:
    """``value`` (text or verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def url_ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each marked by the part it comes from."""

    def grams(part: Column, mark: str, size: int) -> Column:
        marked = F.concat(F.lit("^"), part, F.lit("$"))
        places = F.sequence(F.lit(1), F.greatest(F.length(marked) - size + 1, F.lit(1)))
        return F.transform(places, lambda at: F.concat(F.lit(mark), F.substring(marked, at, F.lit(size))))

    return F.concat(*(grams(part, mark, size) for part, mark in ((host, "h"), (path, "p")) for size in SIZES))


def _features(urls: DataFrame) -> DataFrame:
    grams = urls.withColumn("ngrams", url_ngrams(F.col("host"), F.col("path")))
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="ngrams", outputCol="features").transform(grams)


def train(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fits the model to URLs (host, path) with a ``verdict``; None unless both verdicts occur.

    Distinct URLs count once; of each verdict up to half of ``LABELLED_URLS`` are taken, by hash.
    """
    distinct = labelled.select("host", "path", "verdict").where("verdict is not null").distinct()
    order = F.xxhash64("host", "path")
    parts = [distinct.where(F.col("verdict") == v).orderBy(order, "host", "path").limit(LABELLED_URLS // 2) for v in (ALLOW, BLOCK)]
    sample = parts[0].union(parts[1]).checkpoint()
    if sample.select("verdict").distinct().count() < 2:
        return None
    rows = _features(sample).withColumn("label", (F.col("verdict") == BLOCK).cast("double"))
    return LogisticRegression(regParam=0.01, maxIter=30).fit(rows)


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict, block_score) for every row.

    The URLs that a rule covers are the labelled table from which the model learns. Without
    examples of both verdicts there is no model, and URLs without a rule are allowed. A null
    URL, or one without ``://``, has an empty host and path, and is judged by the model.
    """
    host, path = F.col("host"), F.col("path")
    parts = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    ruled = parts.withColumns(
        {"rule": matching_rule(host, path, rules, "text"), "ruling": matching_rule(host, path, rules, "verdict")}
    )
    model = train(ruled.withColumnRenamed("ruling", "verdict"))
    if model is None:
        scored = ruled.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(_features(ruled)).withColumn("block_score", vector_to_array("probability")[1])
    verdict = F.coalesce("ruling", F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW))
    return scored.select("key", "host", "path", "rule", verdict.alias("verdict"), "block_score")

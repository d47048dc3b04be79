"""The corpus operators applied to the tables ``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings``.

Each job takes a session and the folder that holds the tables, reads its whole tables, and
returns one row per document, page or query unless it says otherwise. Tokenizer files are
read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import collocations, contamination, language, neighbours, page_text, pieces, ranked_search, resampling
from martforge.llm import sharding, simhash, token_counts, token_files, url_filter
from martforge.llm.storage import stored
from martforge.session import run_folder

BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
BATCH_BYTES = "4m"
TOKEN_LIMIT = 512
LEAST_LANGUAGE_SCORE = 0.3
URL_RULES = [
    url_filter.Rule(url_filter.ALLOW, "org"),
    url_filter.Rule(url_filter.BLOCK, "example.org", "/es/"),
    url_filter.Rule(url_filter.BLOCK, "example.org", "/en/1"),
    url_filter.Rule(url_filter.ALLOW, "com", "/fr/"),
    url_filter.Rule(url_filter.BLOCK, "com", "/de/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. The session then hands whole texts to Python in batches of ``BATCH_BYTES``, as a worker
    holds a batch several times over: as read, as text, and as results."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """Content of a tokenizer file; it travels to the tasks, which need no such folder."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def held_out(key: Column) -> Column:
    """A fifth of the documents, by checksum of their id, from which no model learns."""
    return F.coalesce(F.crc32(F.encode(key.cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def language_network(spark: SparkSession, folder: str) -> language.ByteNetwork:
    docs = table(spark, folder, "documents")
    return language.train_on(docs.where("doc_id is not null").where(~held_out(F.col("doc_id"))), "doc_id", "text", "lang")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document."""
    found = language.predict_language(F.col("text"), language_network(spark, folder)).alias("found")
    rows = table(spark, folder, "documents").select("doc_id", found)
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.language").alias("lang_pred"), "found.score")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token-id shards and returns what reading them back gives."""
    target = f"{run_folder(spark)}/token-ids"
    docs = table(spark, folder, "documents")
    manifest = stored(token_files.write_shards(docs, target, tokenizer_file(BYTE_TOKENIZER), end_id=2), "manifest")
    return token_files.read_checksums(manifest).withColumnRenamed("key", "doc_id")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on each page's URL."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES).withColumnRenamed("key", "page_id")


def quality_weights(docs: DataFrame, labels: DataFrame):
    """Importance weights that favour documents like those labelled good and not toxic."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
    return resampling.fit_weights(docs, good, language="lang")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of each document, and whether the resampled corpus holds it."""
    docs = table(spark, folder, "documents")
    weights = quality_weights(docs, table(spark, folder, "labels"))
    return resampling.resample(docs, weights).withColumnRenamed("key", "doc_id")


def piece_round_trip(docs: DataFrame) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    model = tokenizer_file(PIECE_MODEL)
    found = docs.select("doc_id", pieces.round_trip_pieces(F.col("text"), model).alias("found"))
    return found.select("doc_id", "found.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`piece_round_trip` of every document."""
    return piece_round_trip(table(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    index = stored(contamination.build_index(table(spark, folder, "documents")), "positions", large_rows=True)
    found = contamination.search(index, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        contamination.is_contaminated(found).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return groups.select(F.col("key").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens."""
    tokens = token_counts.count_tokens(F.col("text"), tokenizer_file(BYTE_TOKENIZER))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = table(spark, folder, "documents").select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("key") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    found = page_text.extract_text(table(spark, folder, "pages"))
    return found.select(F.col("key").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of documents, equal in rows, that divide few groups of equal texts."""
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("print"),
    )
    placed = sharding.assign_shards(docs, shared=["print"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = stored(ranked_search.build_index(table(spark, folder, "documents")), "postings", large_rows=True)
    found = ranked_search.search(index, table(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", "doc_id", "score")


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together most."""
    return collocations.collocations(table(spark, folder, "documents"))

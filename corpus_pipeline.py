"""A training corpus from raw documents: quality, language, near duplicates, benchmark passages, tokens.

Each stage takes the session, the documents that the stage before it kept, and the
folder with the labels and benchmark tables. ``run`` applies them in order and
stores what each one returns in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import contamination, jobs, language, resampling, simhash
from martforge.llm.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling towards the texts labelled good selects."""
    return resampling.keep_resampled(docs, jobs.quality_weights(docs, jobs.table(spark, sf_dir, "labels")))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language: texts without letters are meant to go.

    Mixtures of languages stay, unless the network is almost evenly undecided between all it knows.
    If no document tells its language, there is nothing to judge by and all stay.
    """
    network = jobs.language_network(spark, sf_dir)
    if not network.languages:
        return docs
    return docs.where(language.predict_language(F.col("text"), network)["score"] >= jobs.LEAST_LANGUAGE_SCORE)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    return contamination.drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the documents encoded to pieces and decoded again."""
    return jobs.piece_round_trip(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", uncontaminated),
    ("piece encoding and decoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs

"""Learned filters on held-out or made-up rows."""

import math
import random

from pyspark.sql import functions as F

from martforge.llm import jobs, resampling, url_filter
from martforge.llm.language import predict_language, train_on


def test_language_of_held_out_documents(spark, sf01):
    found = jobs.document_languages(spark, sf01).where("held_out").select("doc_id", "lang_pred")
    labelled = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    right, rows = found.join(labelled, "doc_id").agg(F.count_if(F.expr("lang_pred = lang")), F.count("*")).first()
    assert right >= 0.97 * rows


def test_language_of_odd_rows(spark):
    # made-up texts in two made-up languages
    rows = [(i, "aba bab " * 20, "x") for i in range(40)] + [(50 + i, "éçé çéç " * 20, "y") for i in range(40)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "id long, text string, lang string")
    network = train_on(docs, "id", "text", "lang")
    odd = spark.createDataFrame([(None,), ("",), ("12 ?!",), ("bab aba " * 9000,), ("é",)], "text string")
    found = [tuple(r[0]) for r in odd.select(predict_language(F.col("text"), network)).collect()]
    assert [f[0] for f in found[:4]] == ["und", "und", "und", "x"] and found[4][0] in ("x", "y")
    assert all(0 <= f[1] <= 1 for f in found)
    nothing_learned = train_on(docs.where("lang is null"), "id", "text", "lang")
    assert {tuple(r[0]) for r in odd.select(predict_language(F.col("text"), nothing_learned)).collect()} == {("und", 0.0)}


def test_kth_largest_equals_sorting(spark):
    rng = random.Random(4)
    values = [rng.gauss(0, 100) for _ in range(500)] + [3.5] * 200 + [-1e9, 1e9]
    rows = spark.createDataFrame([(v,) for v in values], "value double").cache()
    for k in (1, 2, 100, 350, len(values)):
        assert resampling.kth_largest(rows, k) == sorted(values, reverse=True)[k - 1]
    assert resampling.kth_largest(rows, 0) is None and resampling.kth_largest(rows.limit(0), 3) is None


def test_resampling_prefers_texts_like_the_target(spark):
    # made-up prose and made-up junk
    good = [(i, f"the quiet river ran past house {i} and the old mill " * 5, "n") for i in range(60)]
    junk = [(100 + i, f"%%% $$$ buy{i} ### &&& " * 12, "n") for i in range(40)]
    docs = spark.createDataFrame([*good, *junk, (None, None, "n")], "doc_id long, text string, noise string")
    weights = resampling.fit_weights(docs, docs.where("doc_id < 30").select("doc_id"))
    chosen = {r["key"] for r in resampling.resample(docs, weights).where("selected").collect()}
    assert chosen >= set(range(60)) and not chosen & set(range(100, 140))
    kept = resampling.keep_resampled(docs, weights)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == chosen
    assert resampling.resample(docs, weights, share=0.2).where("selected").count() == 20
    assert resampling.keep_resampled(docs.limit(0), weights).count() == 0
    noise = spark.range(20_000).select(F.avg(resampling.gumbel_noise(F.col("id")))).first()[0]
    assert math.isclose(noise, 0.5772, abs_tol=0.05)


def test_clean_long_texts_of_every_language_stay(spark):
    # made-up languages of random words, and made-up junk; the good texts are nearly all in one language
    rng = random.Random(8)
    words = {lang: ["".join(rng.choices(letters, k=5)) for _ in range(200)] for lang, letters in (("x", "abcdef"), ("y", "mnopqr"), ("z", "uvwäöü"))}
    rows = [(i, " ".join(rng.choices(words["xyz"[i % 3]], k=rng.choice([200, 4000]))), "xyz"[i % 3]) for i in range(120)]
    junk = [(200 + i, " ".join(rng.choices(["$$$", "%buy%", "###", "&&"], k=400)), "xyz"[i % 3]) for i in range(12)]
    docs = spark.createDataFrame([*rows, *junk], "doc_id long, text string, lang string")
    labels = docs.where("doc_id < 120 and (lang = 'x' or lang = 'y' and doc_id < 20)").selectExpr("doc_id", "1 quality", "0 toxic")
    kept = resampling.keep_resampled(docs, jobs.quality_weights(docs, labels))
    found = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert found >= set(range(120)) and not found & {r[0] for r in junk if r[2] != "z"}


def test_url_rules_and_model(spark):
    urls = [
        "http://Sub.Example.ORG/es/1?x#y", "http://example.org/en/12", "http://example.org/en/2", "https://a.com/fr/9", "https://a.com/de/9",
        "https://a.com", "http://notexample.com?q=/de/", None, "no scheme", "x://", "http://b.net/de/5",
    ]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r["key"]: r for r in url_filter.judge_urls(pages, jobs.URL_RULES).collect()}
    assert [found[i]["rule"] for i in range(11)] == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", *[None] * 6]
    assert [found[i]["verdict"] for i in range(5)] == ["block", "block", "allow", "allow", "block"]
    assert (found[0]["host"], found[0]["path"], found[6]["host"], found[7]["host"]) == ("sub.example.org", "/es/1", "notexample.com", "")
    assert {found[i]["verdict"] for i in range(5, 11)} <= {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0), jobs.URL_RULES).count() == 0

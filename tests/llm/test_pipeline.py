"""The corpus pipeline on made-up tables: none, one and a few documents, some without labels."""

import importlib.util
import random

import pytest

pytestmark = pytest.mark.skipif(importlib.util.find_spec("corpus_pipeline") is None, reason="the pipeline module may be left out")

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, folder, rows, labels):
    import corpus_pipeline

    tables = {
        "documents": spark.createDataFrame(rows, DOCUMENTS),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, "the very words of a question that no training text may ever hold in full")], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return {r["doc_id"]: r["n_tokens"] for r in corpus_pipeline.run(spark, str(folder)).collect()}


def test_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == {}


def test_unlabelled_documents_and_copies(spark, tmp_path):
    rng = random.Random(1)
    prose = [" ".join(rng.choice(["one", "two", "three", "house", "tree"]) + str(rng.randrange(9)) for _ in range(60)) for _ in range(6)]
    rows = [(i, text, None, None, len(text)) for i, text in enumerate([*prose, prose[2]])]
    kept = run(spark, tmp_path, rows, [])
    assert sorted(kept) == [0, 1, 2, 3, 4, 5] and all(n > 60 for n in kept.values())

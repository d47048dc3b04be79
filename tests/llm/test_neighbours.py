"""Nearest neighbours against brute force."""

import numpy as np
from pyspark.sql import functions as F

from martforge.llm.neighbours import build_index, nearest_neighbours, search, usable_vectors
from martforge.llm.storage import stored


def test_recall_against_brute_force(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet")
    rows = stored(usable_vectors(table), "vectors")
    found = search(stored(build_index(rows, shard_rows=200), "graphs"), rows.where("key % 50 = 0")).collect()
    ids, vectors = zip(*((r["key"], r["vector"]) for r in rows.collect()), strict=True)
    ids, vectors = np.array(ids), np.array(vectors)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = total = 0
    for query in (i for i in ids if i % 50 == 0):
        scores = unit @ unit[ids == query][0]
        best = [i for i in ids[np.lexsort((ids, -scores))] if i != query][:5]
        own = [r for r in found if r["query_id"] == query]
        assert [r["rank"] for r in sorted(own, key=lambda r: r["rank"])] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - scores[ids == r["vec_id"]][0]) < 1e-12 for r in own)
        hits, total = hits + len({r["vec_id"] for r in own} & set(best)), total + 5
    assert hits >= 0.9 * total


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [None, 1.0]), (6, [1.0, 0.0]), (6, [1.0, 0.0]), (None, [1.0, 1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("key") == 0).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 1, 1.0), (2, 6, 1.0)]


def test_ties_of_scaled_vectors_go_to_the_smallest_ids(spark):
    rows = [(i, [2.0**i, 2.0**i]) for i in range(20)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("key") == 0).collect()
    assert sorted((r["rank"], r["vec_id"]) for r in found) == [(i, i) for i in range(1, 6)]

"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq

from martforge.llm import ranked_search
from martforge.llm.storage import LARGE_ROWS, stored

DOCS = "doc_id long, text string, query string, terms string"  # the last columns clash with names used inside
ITEMS = "item_id long, text string, score string"


def plain_terms(text):
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, items, top=10):
    terms = [(r[0], Counter(plain_terms(r[1]))) for r in docs if plain_terms(r[1])]
    count, words = len(terms), sum(t.total() for _, t in terms)
    held_by = Counter(t for _, found in terms for t in found)
    out = []
    for item, text, _ in set(items):
        found = []
        for doc_id, times in terms:
            m = 10 + 90 * times.total() * count // words
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * held_by[t] + 1))) * (10**9 * times[t] // (1000 * times[t] + 8 * m))
                for t in set(plain_terms(text)) if t in times
            )
            if score:
                found.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_rows():
    """Texts whose words are common and rare by turns, many copies of one text, and odd rows."""
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)] + ["É", "é", "STRASSE", "x_y", "don't"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 80))), "q", None) for i in range(3, 1200)]
    docs += [(i, docs[7][1], None, "t") for i in range(5000, 5400)] + [(1, None, None, None), (2, "", "q", ""), (0, "... !", None, None)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 50))), None) for i in range(40)]
    items += [(90, docs[7][1], "s"), (90, docs[7][1], "s"), (91, None, None), (92, "", None), (93, "nowhere", "s"), (94, "W1 w1 w1", None)]
    return docs, items


def test_matches_plain_scoring(spark):
    docs, items = made_up_rows()
    for size in (400, 20_000, 1 << 20):
        index = stored(ranked_search.build_index(spark.createDataFrame(docs, DOCS).repartition(2), segment_words=size), "lists")
        found = ranked_search.search(index, spark.createDataFrame(items, ITEMS))
        assert sorted(map(tuple, found.collect())) == plain_search(docs, items)


def test_pairs_bound_tighter_than_terms(spark):
    docs, _ = made_up_rows()
    index = stored(ranked_search.build_index(spark.createDataFrame(docs, DOCS).coalesce(1)), "lists")
    terms = {f"w{i}".encode() for i in range(1, 60)}
    scoring = ranked_search.corpus_scoring(index, terms)
    pairs = ranked_search.pair_terms(terms, scoring)
    row = ranked_search.query_index(index, scoring, pairs).first()
    segment = ranked_search.Segment(row.asDict(), scoring)
    single = {p: [int(segment.postings(t)[1].max()) for t in p] for p in pairs}
    assert all(joint <= sum(single[p]) for p, joint in zip(pairs, row["joint"], strict=True))
    assert sum(max(joint, *single[p], 0) for p, joint in zip(pairs, row["joint"], strict=True)) < 0.9 * sum(map(sum, single.values()))


def test_lists_kept_for_queries_lie_in_small_row_groups(spark, monkeypatch):
    kept = {}

    def recorded(frame, name, **options):
        kept[name] = stored(frame, name, **options)
        return kept[name]

    monkeypatch.setattr(ranked_search, "stored", recorded)
    docs = spark.createDataFrame([(i, f"word {i}", None, None) for i in range(50)], DOCS).coalesce(1)
    index = stored(ranked_search.build_index(docs, segment_words=1), "lists", large_rows=True)
    assert ranked_search.search(index, spark.createDataFrame([(1, "word 7", None)], ITEMS)).count() == 10
    for frame in (index, kept["query-index"]):
        files = [pq.read_metadata(name.removeprefix("file:").replace("///", "/")) for name in frame.inputFiles()]
        sizes = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
        assert sum(sizes) == 50
        assert max(sizes) <= LARGE_ROWS


def test_no_rows(spark):
    docs, items = made_up_rows()
    for some_docs, some_items in (([], items), (docs[:5], []), ([], []), ([(1, None, None, None)], items)):
        index = stored(ranked_search.build_index(spark.createDataFrame(some_docs, DOCS)), "lists")
        assert ranked_search.search(index, spark.createDataFrame(some_items, ITEMS)).count() == 0


def test_equal_scores_go_by_id_and_null_keys_stay(spark):
    docs = [(i, "same text", None, None) for i in [None, *range(30, 5, -1)]] + [(99, "another word", None, None)]
    index = stored(ranked_search.build_index(spark.createDataFrame(docs, DOCS), segment_words=4), "lists")
    found = ranked_search.search(index, spark.createDataFrame([(None, "same", None)], ITEMS), top=4).orderBy("rank").collect()
    assert [(r["item"], r["rank"], r["doc_id"]) for r in found] == [(None, 1, None), (None, 2, 6), (None, 3, 7), (None, 4, 8)]

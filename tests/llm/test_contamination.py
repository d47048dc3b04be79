"""Exact and proximity matches against a plain scan of every window."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from martforge.llm import contamination
from martforge.llm.contamination import build_index, drop_contaminated, is_contaminated, search
from martforge.llm.storage import LARGE_ROWS, stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def brute(texts, items, size=13):
    windows = [(k, w[i : i + size]) for k, t in items if (w := plain_words(t)) for i in range(max(1, len(w) - size + 1))]
    out = []
    for doc_id, text in texts:
        words, hits, keys = plain_words(text), set(), set()
        for key, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hits |= set(range(i, i + len(window)))
                    keys.add(key)
        out.append((doc_id, len(words), sorted(hits), sorted(k for k in keys if k is not None)))
    return sorted(out, key=str)


def made_up(rng):
    """Texts over few words, so that windows often match in part, and items cut from them."""
    vocabulary = ["a", "B", "é", "7", "the", "of"]
    texts = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([0, 3, 40, 300])))) for i in range(40)]
    items = [("short", "a the 7"), ("none", "?!"), (None, texts[2][1][:50]), ("double", "the of"), ("double", "a b é a")]
    for i in range(12):
        words = texts[3 + 2 * i][1].split()
        items.append((str(i), "-".join(words[5:25])))
    return texts + [(None, None), (7, texts[7][1]), (7, "other text"), (100, "")], items


def test_matches_equal_a_plain_scan(spark, monkeypatch):
    texts, items = made_up(random.Random(5))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    index = stored(build_index(docs, segment_words=700), "positions")
    expected = brute(texts, items)
    for block in (20_000, 4):  # all items at once, and in blocks
        monkeypatch.setattr(contamination, "BLOCK_ITEMS", block)
        rows = search(index, benchmark).collect()
        assert sorted(((r[0], r[1], sorted(r[2]), sorted(r[3])) for r in rows), key=str) == expected


def test_stored_segments_lie_in_small_row_groups(spark):
    docs = spark.createDataFrame([(i, f"word {i}") for i in range(50)], "doc_id long, text string").coalesce(1)
    index = stored(build_index(docs, segment_words=1), "positions", large_rows=True)
    files = [pq.read_metadata(name.removeprefix("file:").replace("///", "/")) for name in index.inputFiles()]
    sizes = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert sum(sizes) == index.count() == 50
    assert max(sizes) <= LARGE_ROWS


def test_proximity_without_the_exact_wording(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi"
    shuffled = " ".join(reversed(item.split()))
    far = " filler ".join(w + " x" * 40 for w in item.split())
    docs = spark.createDataFrame([(1, shuffled), (2, far), (3, item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("i", item)], "item_id string, text string")
    found = {r["doc_id"]: (r["items"], r["near_items"]) for r in search(stored(build_index(docs), "positions"), benchmark).collect()}
    assert found == {1: ([], ["i"]), 2: ([], []), 3: (["i"], [])}


def test_proximity_does_not_depend_on_the_segments(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi"
    reworded = " ".join(reversed(item.split()[:-1]))
    rows = [(1, "xi"), (2, reworded), (3, "xi " * 20)]  # "xi" is as rare as the others beside document 2, but common in all
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([("i", item)], "item_id string, text string")
    for words in (1, 14, 1000):
        found = search(stored(build_index(docs, segment_words=words), "positions"), benchmark).collect()
        assert {r["doc_id"]: r["near_items"] for r in found} == {1: [], 2: ["i"], 3: []}


def test_drops_contaminated_rows_only(spark):
    item = " ".join(f"w{i}" for i in range(20))
    clean = " ".join(f"c{i}" for i in range(500))
    rows = [(1, item, 1), (2, clean, 2), (3, f"{clean} {item}", 3), (None, item, 4), (4, None, 5), (5, f"{clean} {clean} {clean}" + item, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int")
    benchmark = spark.createDataFrame([(9, item)], "item_id long, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r["print"] for r in kept.collect()) == [2, 3, 5, 6]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_rule_counts_a_twentieth(spark):
    rows = spark.createDataFrame([(20, [1]), (21, [1]), (0, [])], "n_words long, hits array<long>")
    assert [r[0] for r in rows.select(is_contaminated(rows)).collect()] == [True, False, False]
    assert rows.where(F.size("hits") > 0).count() == 2

"""Near-duplicate groups against a brute-force search over all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from martforge.llm.components import connected_components
from martforge.llm.simhash import drop_near_duplicates, fingerprint_roots, near_duplicate_groups, text_fingerprint

DOCS = "doc_id long, text string, print string"  # the last column clashes with a name used inside


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").replace("\t", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_roots(values, bits=2):
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= bits:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {v: top(v) for v in values}


def test_fingerprint_matches_the_definition():
    for text in ["a b c d e", "One\tTWO  three é É", "x", "", None, "a b", "w " * 500, " x "]:
        assert text_fingerprint(text.encode() if text is not None else None) & (2**64 - 1) == plain_fingerprint(text)


def test_roots_of_crowded_and_sparse_fingerprints(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(63) for _ in range(300)}
    for center in list(values)[:3]:  # families that share most bytes, larger than a posting list may be
        for _ in range(150):
            values.add(center ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    chain = rng.getrandbits(60)
    values |= {chain := chain ^ (3 << 2 * i) for i in range(25)}
    rows = spark.createDataFrame([(v,) for v in values], "print long")
    found = {r["node"]: r["root"] for r in fingerprint_roots(rows).collect()}
    expected = brute_roots(sorted(values))
    assert {v: found.get(v, v) for v in values} == expected


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select((F.col("id") * 7 % 61).alias("a"), ((F.col("id") + 1) * 7 % 61).alias("b"))
    assert {r["root"] for r in connected_components(links).collect()} == {0}


def test_groups_and_kept_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    near = base.replace("w200 ", "changed ")
    rows = [
        (5, base, "p"), (3, base, "q"), (9, near, None), (1, None, "n"), (2, "", "n"), (None, base, "r"),
        (7, "something else entirely here", "s"), (7, "something else entirely here", "s"), (None, "only null keys", "t"),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    groups = near_duplicate_groups(docs).collect()
    assert len(groups) == len(rows)
    linked = (text_fingerprint(base.encode()) ^ text_fingerprint(near.encode())).bit_count() <= 2
    by_key = {r["key"]: r["component"] for r in groups if r["key"] is not None}
    assert by_key == {5: 3, 3: 3, 9: 3 if linked else 9, 1: 1, 2: 1, 7: 7}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == sorted(
        [(3, base), (1, ""), (7, rows[6][1]), (0, "only null keys")] + ([] if linked else [(9, near)])
    )


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert near_duplicate_groups(empty).count() == 0
    assert drop_near_duplicates(empty).count() == 0

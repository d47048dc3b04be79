"""Shards must be equal in size, gapless, and keep linked documents together as far as they fit."""

from collections import Counter, defaultdict

from martforge.llm.sharding import assign_shards

DOCS = "doc_id long, text string, site string, shard string, row string"  # the last columns clash with names used inside


def placed(spark, rows, shared, parts=3, shards=16):
    found = assign_shards(spark.createDataFrame(rows, DOCS).repartition(parts), shared, shards=shards)
    assert found.columns == ["doc_id", "text", "site", "row", "shard", "slot"]
    out = found.collect()
    assert len(out) == len(rows)
    sizes = Counter(r["shard"] for r in out)
    counts = [sizes[s] for s in range(shards)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(rows)
    assert {(r["shard"], r["slot"]) for r in out} == {(s, i) for s in range(shards) for i in range(counts[s])}
    return out


def shards_of(out, column):
    found = defaultdict(set)
    for r in out:
        found[r[column]].add(r["shard"])
    return found


def test_copies_share_shards(spark):
    rows = [(i, f"alone {i}", None, "s", "r") for i in range(3000)]
    rows += [(10_000 + i, "a third of all", None, None, None) for i in range(2000)]
    rows += [(20_000 + i, f"family {i % 150}", None, None, None) for i in range(900)]
    out = placed(spark, rows, ["text"])
    found = shards_of(out, "text")
    largest = Counter(r["shard"] for r in out if r["text"] == "a third of all").most_common(6)  # it fills 5.4 shards
    assert sum(n for _, n in largest) >= 0.85 * 2000
    assert sum(len(found[f"family {i}"]) > 1 for i in range(150)) <= 15  # no more than there are cuts
    assert sorted(map(tuple, placed(spark, rows, ["text"], parts=7))) == sorted(map(tuple, out))


def test_linked_by_either_column(spark):
    """Fifty sites of forty pages each, and copies across sites: nearly everything is linked."""
    rows = [(i, f"t{i % 997}" if i % 9 == 0 else f"u{i}", f"site {i % 50}", None, None) for i in range(2000)]
    found = shards_of(placed(spark, rows, ["text", "site"], shards=4), "site")
    assert sum(len(shards) for shards in found.values()) <= 2 * len(found)  # at random it would be 4


def test_odd_rows(spark):
    same = [(7, "same", None, None, None)] * 40
    rows = [*same, *((None, None, None, None, None) for _ in range(30)), (1, "", None, None, None), (2, "", "x" * 100_000, None, None)]
    placed(spark, rows, ["text", "site"])
    placed(spark, rows[:3], ["text"])
    placed(spark, [], ["text"])

"""Approximate nearest neighbours by cosine: a navigable small-world graph per shard.

Vectors are dealt to shards by a hash of their id. Each shard is built into a
hierarchical graph (HNSW) whose links lie in flat arrays, and stored as one row. A
search takes the queries in blocks of bounded size, walks every shard's graph for
each query, and merges what the shards return.

Rows that share an id count as one (with the smallest vector). Equal vectors share a
node of the graph, so a very common vector neither crowds the graph nor hides others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.storage import stored

SHARD_ROWS = 8192
LINKS = 12  # links of a node on upper levels; twice as many on the lowest
BREADTH = 64  # candidates kept in a walk while building
SEARCH_BREADTH = 160  # and while searching
QUERY_BLOCK = 10_000
INDEX = "ids binary, id_ends binary, vectors binary, levels binary, links binary, width int"


class Graph:
    """``links`` holds the levels one after the other; a node's row on a level is found through ``rows``."""

    def __init__(self, vectors: np.ndarray, levels: np.ndarray | None = None, links: np.ndarray | None = None):
        n = len(vectors)
        norms = np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
        self.unit = (vectors / norms).astype(np.float32)
        if levels is None:
            draws = np.random.default_rng(n).random(n)
            levels = np.minimum(-np.log1p(-draws) / np.log(LINKS), 12).astype(np.int8)
        self.levels = levels
        self.top = int(levels.max(initial=0))
        self.entry = int(levels.argmax()) if n else 0
        sizes = [2 * LINKS] + [LINKS] * self.top
        counts = [int((levels >= level).sum()) for level in range(self.top + 1)]
        build = links is None
        if build:
            links = np.full(sum(s * c for s, c in zip(sizes, counts, strict=True)), -1, np.int32)
        self.links, self.level_links, self.rows, at = links, [], [], 0
        for level, (size, count) in enumerate(zip(sizes, counts, strict=True)):
            self.level_links.append(links[at : at + size * count].reshape(count, size))
            self.rows.append(np.cumsum(levels >= level) - 1)
            at += size * count
        self.seen = np.zeros(n, np.int32)
        self.walks = 0
        if build:
            self._build()

    def walk(self, query: np.ndarray, start: int, level: int, breadth: int) -> list[tuple[float, int]]:
        """The ``breadth`` nodes most similar to ``query`` that a best-first walk meets, best first."""
        self.walks += 1
        stamp, seen, unit = self.walks, self.seen, self.unit
        links, rows = self.level_links[level], self.rows[level]
        seen[start] = stamp
        similarity = float(unit[start] @ query)
        ahead, best = [(-similarity, start)], [(similarity, start)]
        while ahead:
            similarity, node = heapq.heappop(ahead)
            if -similarity < best[0][0] and len(best) >= breadth:
                break
            near = links[rows[node]]
            near = near[near >= 0]
            near = near[seen[near] != stamp]
            if not len(near):
                continue
            seen[near] = stamp
            for found, other in zip((unit[near] @ query).tolist(), near.tolist(), strict=True):
                if len(best) < breadth:
                    heapq.heappush(best, (found, other))
                elif found > best[0][0]:
                    heapq.heapreplace(best, (found, other))
                else:
                    continue
                heapq.heappush(ahead, (-found, other))
        return sorted(best, reverse=True)

    def _spread(self, nodes: np.ndarray, similarity: np.ndarray, count: int) -> np.ndarray:
        """Up to ``count`` of ``nodes`` (best first), leaving out those closer to one already taken, then filling up."""
        mutual = self.unit[nodes] @ self.unit[nodes].T
        taken: list[int] = []
        closest = np.full(len(nodes), -2.0, np.float32)
        for i in range(len(nodes)):
            if closest[i] < similarity[i]:
                taken.append(i)
                if len(taken) == count:
                    break
                np.maximum(closest, mutual[i], out=closest)
        if len(taken) < count:
            chosen = set(taken)
            taken += [i for i in range(len(nodes)) if i not in chosen][: count - len(taken)]
        return nodes[taken]

    def _build(self) -> None:
        order = np.argsort(-self.levels, kind="stable").tolist()  # upper levels first: every level has an entry
        for node in order[1:]:
            query, start, own = self.unit[node], order[0], int(self.levels[node])
            for level in range(self.top, own, -1):
                start = self.walk(query, start, level, 1)[0][1]
            for level in range(own, -1, -1):
                found = self.walk(query, start, level, BREADTH)
                start = found[0][1]
                near = np.array([i for _, i in found if i != node], np.int64)
                similarity = np.array([s for s, i in found if i != node], np.float32)
                chosen = self._spread(near, similarity, LINKS)
                links, rows = self.level_links[level], self.rows[level]
                links[rows[node], : len(chosen)] = chosen
                for other in chosen.tolist():
                    self._link(links, rows[other], other, node)

    def _link(self, links: np.ndarray, row: int, node: int, other: int) -> None:
        held = links[row]
        free = int((held >= 0).sum())
        if free == len(held):  # full: keep the best-spread three quarters
            near = np.append(held, other).astype(np.int64)
            similarity = self.unit[near] @ self.unit[node]
            order = np.argsort(-similarity, kind="stable")
            kept = self._spread(near[order], similarity[order], 3 * len(held) // 4)
            held[:] = -1
            held[: len(kept)] = kept
        else:
            held[free] = other

    def search(self, query: np.ndarray, breadth: int = SEARCH_BREADTH) -> list[int]:
        start = self.entry
        for level in range(self.top, 0, -1):
            start = self.walk(query, start, level, 1)[0][1]
        return [node for _, node in self.walk(query, start, 0, breadth)]


def usable(vector: Column) -> Column:
    """Whether a vector takes part: it has components, all finite, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, vector) with one row per id."""
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where("key is not null").where(usable(F.col("vector"))).groupBy("key").agg(F.min("vector").alias("vector"))


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard, from :func:`usable_vectors` (lazily: store it before searching)."""
    shards = max(1, -(-vectors.count() // shard_rows))

    def built(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames) or [pd.DataFrame({"shard": [], "key": [], "vector": []})])
        for _, part in rows.groupby(["shard", rows["vector"].map(len)]):  # vectors of other lengths have own graphs
            values, node = np.unique(np.stack(part["vector"].to_numpy()), axis=0, return_inverse=True)
            order = np.lexsort((part["key"].to_numpy(), node.reshape(-1)))
            graph = Graph(values)
            yield pd.DataFrame(
                {
                    "ids": [part["key"].to_numpy(np.int64)[order].tobytes()],
                    "id_ends": [np.cumsum(np.bincount(node.reshape(-1))).astype(np.int64).tobytes()],
                    "vectors": [values.tobytes()],
                    "levels": [graph.levels.tobytes()],
                    "links": [graph.links.tobytes()],
                    "width": [values.shape[1]],
                }
            )

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
    return dealt.repartitionByRange(shards, "shard").mapInPandas(built, INDEX)


def search(index: DataFrame, queries: DataFrame, k: int = 5, breadth: int = SEARCH_BREADTH) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each query (key, vector), itself left out."""
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    number = F.pmod(F.xxhash64("key"), F.lit(blocks))
    found = [_search_block(index, queries.where(number == b).toPandas(), k, breadth) for b in range(blocks)]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_block(index: DataFrame, block: pd.DataFrame, k: int, breadth: int) -> DataFrame:
    by_width = {w: (p["key"].to_numpy(np.int64), np.stack(p["vector"].to_numpy())) for w, p in block.groupby(block["vector"].map(len))}

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (row for frame in frames for row in frame.itertuples()):
            if shard.width not in by_width:
                continue
            vectors = np.frombuffer(shard.vectors).reshape(-1, shard.width)
            graph = Graph(vectors, np.frombuffer(shard.levels, np.int8), np.frombuffer(shard.links, np.int32))
            ids, ends = np.frombuffer(shard.ids, np.int64), np.frombuffer(shard.id_ends, np.int64)
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            out: list[tuple[int, int, float]] = []
            for query_id, query in zip(*by_width[shard.width], strict=True):
                length = np.sqrt((query * query).sum())
                nodes = np.array(graph.search((query / length).astype(np.float32), breadth))
                scores = (vectors[nodes] * query).sum(axis=1) / (norms[nodes] * length)
                best: list[tuple[float, int]] = []
                for at in np.argsort(-scores, kind="stable"):
                    if len(best) >= k and -scores[at] > best[k - 1][0]:  # all that tie with the k-th are compared by id
                        break
                    node = nodes[at]
                    first = ends[node - 1] if node else 0
                    own = ids[first : min(ends[node], first + k + 1)]  # ascending: ties go to the smaller ids
                    best += [(-float(scores[at]), int(i)) for i in own if i != query_id]
                out += [(int(query_id), i, -s) for s, i in sorted(best)[:k]]
            yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return index.mapInPandas(searched, "query_id long, vec_id long, score double")


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Indexes all vectors and searches them for the rows that ``is_query`` (over the column ``key``) picks."""
    rows = stored(usable_vectors(vectors, key, vector), "vectors")
    return search(stored(build_index(rows), "graphs", large_rows=True), rows.where(is_query), k)

"""Ranked search of all documents for each of a set of queries, by MaxScore with bounds on pairs of terms.

``build_index`` reads the corpus once and stores, for each segment of documents, which of them
hold each term, and how often. ``query_index`` prepares it for a set of queries: it keeps the lists of
their terms, intersects those of a query's neighbours in order of frequency, and stores the most that
such a pair adds to a score. ``search`` goes through a query's pairs from the highest bound down. Once
the bounds of the pairs left add up to less than the tenth best score so far, no new document can get
in, and those that can't catch up are dropped. Rare terms seldom meet, so a pair's bound is mostly that
of one term, where bounds on single terms would count both.

A segment is searched where it lies; only queries and results travel. A task keeps each query's best
scores from one segment to the next. Queries are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.storage import stored

SEGMENT_WORDS = 1 << 19
BLOCK_QUERIES = 5_000

# Terms are runs of ASCII letters and digits and all characters beyond ASCII; only ASCII letters lose their case.
_TERM_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)

INDEX = "doc_ids array<long>, lengths array<long>, terms array<binary>, ends array<long>, docs binary, times binary"
FOUND = "query binary, doc_id long, score long"


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERM_BYTES).split()


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """One row per segment (lazily: store it before searching, as large rows). A segment ends once it has ``segment_words``.

    Posting lists lie one after the other: ``docs`` holds numbers of documents within the segment, ``times`` how often
    each holds the term, both as 32-bit integers; a term's list ends at its entry of ``ends``.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        lengths: list[int] = []
        numbers: dict[bytes, int] = {}
        stream: list[np.ndarray] = []
        size = 0

        def close() -> pa.RecordBatch:
            terms = np.concatenate(stream).astype(np.int64)
            postings, times = np.unique(terms * len(ids) + np.repeat(np.arange(len(ids)), lengths), return_counts=True)
            row = {
                "doc_ids": pa.array([ids], pa.list_(pa.int64())), "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "terms": pa.array([list(numbers)], pa.list_(pa.binary())),
                "ends": pa.array([np.cumsum(np.bincount(postings // len(ids), minlength=len(numbers)))], pa.list_(pa.int64())),
                "docs": pa.array([(postings % len(ids)).astype(np.int32).tobytes()], pa.binary()),
                "times": pa.array([times.astype(np.int32).tobytes()], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for doc_id, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = terms_of(content.as_py())
                stream.append(np.array([numbers.setdefault(t, len(numbers)) for t in found], np.int32))
                ids.append(doc_id)
                lengths.append(len(found))
                size += len(found) + 1
                if size >= segment_words:
                    yield close()
                    ids, lengths, numbers, stream, size = [], [], {}, [], 0
        if ids:
            yield close()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.encode(F.col(text), "UTF-8").alias("text"))
    return rows.mapInArrow(segments, INDEX)


@dataclass(frozen=True)
class Scoring:
    """What the score of a document depends on besides the document: corpus size and the rarity of the queries' terms."""

    documents: int  # with at least one term
    words: int
    held_by: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.held_by[term] + 1)))

    def length_norms(self, lengths: list[int]) -> np.ndarray:
        """Ten, and up to 90 for a document of average length."""
        return np.array([10 + 90 * n * self.documents // self.words if n else 10 for n in lengths], np.int64)


def corpus_scoring(index: DataFrame, terms: set[bytes]) -> Scoring:
    """Counts over all segments for the given terms; the driver gets one row per term."""
    sizes = index.select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("n"), F.sum("n")).first()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, ends in zip(batch.column(0), batch.column(1), strict=True):
                counts = np.diff(ends.values.to_numpy(), prepend=0)
                held = [(t, int(n)) for t, n in zip(names.as_py(), counts, strict=True) if t in terms]
                yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in held], pa.binary()), pa.array([n for _, n in held], pa.int64())], ["term", "n"])

    found = index.select("terms", "ends").mapInArrow(counted, "term binary, n long").groupBy("term").agg(F.sum("n"))
    return Scoring(sizes[0], sizes[1] or 0, {bytes(term): n for term, n in found.collect()})


class Segment:
    """A segment's posting lists with what each term adds to the score of each document."""

    def __init__(self, row: dict, scoring: Scoring):
        self.numbers = {term: i for i, term in enumerate(row["terms"])}
        self.ends = [0, *row["ends"]]
        self.docs, self.times = np.frombuffer(row["docs"], np.int32), np.frombuffer(row["times"], np.int32)
        self.doc_ids, self.scoring = row["doc_ids"], scoring
        self.order = np.array([-(2**63) if i is None else i for i in self.doc_ids], np.int64)
        self.norms = scoring.length_norms(row["lengths"])
        self._opened: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}

    def postings(self, term: bytes) -> tuple[np.ndarray, np.ndarray]:
        """(documents, what the term adds to their scores)"""
        if term not in self._opened:
            at = self.numbers.get(term)
            part = slice(0, 0) if at is None else slice(self.ends[at], self.ends[at + 1])
            docs, times = self.docs[part], self.times[part].astype(np.int64)
            weight = self.scoring.weight(term) if at is not None else 0
            self._opened[term] = docs, weight * (1_000_000_000 * times // (1000 * times + 8 * self.norms[docs]))
        return self._opened[term]

    def joint_most(self, a: bytes, b: bytes) -> int:
        """The most that two terms add together to the score of a document that holds both."""
        (docs, adds), (others, more) = self.postings(a), self.postings(b)
        first = np.full(len(self.doc_ids), -1, np.int64)
        first[docs] = adds
        both = first[others] >= 0
        return int((first[others] + more)[both].max(initial=0))


def pair_terms(terms: set[bytes], scoring: Scoring) -> list[tuple[bytes, ...]]:
    """A query's terms that the corpus holds, in pairs of like frequency from the rarest on; an odd one is left alone."""
    known = sorted((t for t in terms if t in scoring.held_by), key=lambda t: (scoring.held_by[t], t))
    return [tuple(known[i : i + 2]) for i in range(0, len(known), 2)]


def query_index(index: DataFrame, scoring: Scoring, pairs: list[tuple[bytes, ...]]) -> DataFrame:
    """The index with the lists of the given terms only, and with ``joint``: the most that each pair adds to the score of
    a document that holds both, 0 if none does (lazily: store it before searching)."""
    terms = {t for pair in pairs for t in pair}

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                segment = Segment(row, scoring)
                joint = [segment.joint_most(*pair) if len(pair) == 2 else 0 for pair in pairs]
                held = [t for t in row["terms"] if t in terms]
                parts = [slice(segment.ends[n], segment.ends[n + 1]) for n in (segment.numbers[t] for t in held)]
                none = np.zeros(0, np.int32)
                new = {
                    "doc_ids": row["doc_ids"], "lengths": row["lengths"], "terms": held,
                    "ends": np.cumsum([p.stop - p.start for p in parts], dtype=np.int64),
                    "docs": np.concatenate([none, *(segment.docs[p] for p in parts)]).tobytes(),
                    "times": np.concatenate([none, *(segment.times[p] for p in parts)]).tobytes(), "joint": joint,
                }
                yield pa.RecordBatch.from_arrays([pa.array([new[f.name]], f.type) for f in kind], schema=kind)

    longs, binaries = pa.list_(pa.int64()), pa.list_(pa.binary())
    kinds = {"doc_ids": longs, "lengths": longs, "terms": binaries, "ends": longs, "docs": pa.binary(), "times": pa.binary(), "joint": longs}
    kind = pa.schema(kinds)
    return index.mapInArrow(prepared, f"{INDEX}, joint array<long>")


def best_documents(segment: Segment, pairs: list[tuple[bytes, ...]], joint: list[int], top: int, floor: int) -> list[tuple[int, int]]:
    """(score, document) for the ``top`` best documents of a segment, less those that score below ``floor``, a score
    that as many documents elsewhere reach. ``joint`` holds what each pair adds at most where its terms meet."""
    bounds = [max([most, *(int(adds.max(initial=0)) for _, adds in map(segment.postings, pair))]) for pair, most in zip(pairs, joint, strict=True)]
    left = sum(bounds)
    floor = max(floor, 1)
    scores = np.zeros(len(segment.doc_ids), np.int64)
    held = None  # set once no other document can get in
    for i in sorted(range(len(pairs)), key=lambda i: -bounds[i]):
        if held is None and left < floor:
            held = np.flatnonzero(scores)
        if held is not None:
            held = held[scores[held] + left >= floor]
        for docs, adds in map(segment.postings, pairs[i]):
            if held is None or len(held) * 8 > len(docs):
                scores[docs] += adds  # those of dropped documents no longer matter
            else:
                at = np.minimum(np.searchsorted(docs, held), len(docs) - 1)
                scores[held] += np.where(docs[at] == held, adds[at], 0)
        left -= bounds[i]
        reached = scores if held is None else scores[held]
        if len(reached) >= top:
            floor = max(floor, int(np.partition(reached, len(reached) - top)[len(reached) - top]))
    held = np.flatnonzero(scores) if held is None else held
    held = held[scores[held] >= floor]
    ids = segment.order[held]
    return [(int(scores[d]), int(d)) for d in held[np.lexsort((ids, -scores[held]))[:top]]]


def search(index: DataFrame, queries: DataFrame, key: str = "item_id", text: str = "text", top: int = 10) -> DataFrame:
    """(item, rank, doc_id, score): the ``top`` best documents with a score above 0, for each distinct query.

    Equal scores go by ascending doc_id, null first. A term counts once however often the query holds it. Queries
    without terms, or with none that the corpus holds, find nothing. Rows with one key and different texts are different
    queries, each with ranks of its own.
    """
    rows = queries.select(F.col(key).alias("item"), F.encode(F.col(text), "UTF-8").alias("text")).where("text is not null").distinct()
    name = F.concat(F.coalesce(F.col("item").cast("string"), F.lit("\n")), F.lit("\n"))
    rows = stored(rows.withColumn("query", F.unhex(F.sha2(F.concat(F.encode(name, "UTF-8"), "text"), 256))), "queries")
    blocks = max(1, -(-rows.count() // BLOCK_QUERIES))
    number = F.pmod(F.xxhash64("query"), F.lit(blocks))
    found = reduce(DataFrame.union, [_search_block(index, rows.where(number == b).collect(), top) for b in range(blocks)])
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(rows.select("query", "item"), "query").select("item", "rank", "doc_id", "score")


def _search_block(index: DataFrame, rows: list, top: int) -> DataFrame:
    split = {bytes(r["query"]): set(terms_of(r["text"])) for r in rows}
    scoring = corpus_scoring(index, set().union(*split.values()))
    queries = {query: pair_terms(terms, scoring) for query, terms in split.items()}
    numbers: dict[tuple[bytes, ...], int] = {}
    for pairs in queries.values():
        for pair in pairs:
            numbers.setdefault(pair, len(numbers))
    prepared = stored(query_index(index, scoring, list(numbers)), "query-index", large_rows=True)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, list[int]] = {}  # scores of each query in the segments before
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                segment = Segment(row, scoring)
                out = []
                for query, pairs in queries.items():
                    before = best.get(query, [])
                    floor = before[-1] if len(before) == top else 0
                    found = best_documents(segment, pairs, [row["joint"][numbers[p]] for p in pairs], top, floor)
                    best[query] = sorted(before + [score for score, _ in found], reverse=True)[:top]
                    out += [(query, segment.doc_ids[d], score) for score, d in found]
                columns = zip(*out, strict=True) if out else [[]] * 3
                kinds = (pa.binary(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["query", "doc_id", "score"])

    return prepared.mapInArrow(searched, FOUND)

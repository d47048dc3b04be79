"""Benchmark passages in training text, found with a distributed positional inverted index.

``build_index`` reads the corpus once and stores, for each segment of documents, the
places of every term in ascending order. ``search`` intersects those lists: for each
phrase it starts from the segment's rarest term, shifts the places by the term's
offset in the phrase, and keeps those that the next rarer terms confirm, until all
terms are used. What remains are exact matches. It also reports proximity matches:
items whose rarest terms stand close together without the exact wording. How rare a
term is counts over the whole corpus, so that matches don't depend on the segments.

A segment is searched where it lies, so nothing but the benchmark travels. The
benchmark is taken in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.storage import stored

PHRASE = 13  # words per phrase; a shorter item is one phrase
NEAR_TERMS, NEAR_SPAN = 5, 26  # a proximity match: so many of an item's rarest terms within so many words
SEGMENT_WORDS = 1 << 19
BLOCK_ITEMS = 20_000
_LANES = 1 << 21  # candidate places handled at once

# Words are runs of letters, digits and all characters beyond ASCII; upper-case ASCII letters count as lower-case.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)

INDEX = "doc_ids array<long>, doc_ends array<long>, terms array<binary>, term_ends array<long>, places binary"
MATCHES = (
    "segment long, row long, doc_id long, n_words long, hits array<long>, items array<string>, near_items array<string>"
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """One row per segment (lazily: store it before searching, as large rows).

    ``places`` holds, term by term, the distances between a term's places as 32-bit integers.
    A row with a null text is indexed without words. A segment ends once it has ``segment_words``.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        ends: list[int] = []
        numbers: dict[bytes, int] = {}
        stream: list[np.ndarray] = []
        size = 0

        def close() -> pa.RecordBatch:
            terms = np.concatenate(stream) if stream else np.zeros(0, np.int32)
            places = np.argsort(terms, kind="stable").astype(np.int32)
            term_ends = np.cumsum(np.bincount(terms, minlength=len(numbers)))
            gaps = np.diff(places, prepend=np.int32(0))
            starts = np.concatenate([[0], term_ends[:-1]]).astype(np.int64)[: len(numbers)]
            gaps[starts] = places[starts]
            row = {
                "doc_ids": pa.array([ids], pa.list_(pa.int64())), "doc_ends": pa.array([ends], pa.list_(pa.int64())),
                "terms": pa.array([list(numbers)], pa.list_(pa.binary())),
                "term_ends": pa.array([term_ends[: len(numbers)]], pa.list_(pa.int64())),
                "places": pa.array([gaps.tobytes()], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for doc_id, words in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = words_of(words.as_py())
                stream.append(np.array([numbers.setdefault(w, len(numbers)) for w in found], np.int32))
                size += len(found)
                ids.append(doc_id)
                ends.append(size)
                if size >= segment_words:
                    yield close()
                    ids, ends, numbers, stream, size = [], [], {}, [], 0
        if ids:
            yield close()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.encode(F.col(text), "UTF-8").alias("text"))
    return rows.mapInArrow(segments, INDEX).withColumn("segment", F.monotonically_increasing_id())


class Segment:
    """A segment's posting lists, opened for the terms that a search asks for."""

    def __init__(self, row: dict):
        self.numbers = {term: i for i, term in enumerate(row["terms"])}
        self.ends = np.array(row["term_ends"], np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64) if len(self.ends) else self.ends
        self.gaps = np.frombuffer(row["places"], np.int32)
        self.doc_ends = np.array(row["doc_ends"], np.int64)
        self.size = int(self.doc_ends[-1])
        self._term_at: np.ndarray | None = None

    def places(self, term: int) -> np.ndarray:
        return np.cumsum(self.gaps[self.starts[term] : self.ends[term]], dtype=np.int64)

    def holds(self, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether each place is in the posting list of its term. All lists are laid out by place for it once."""
        if self._term_at is None:
            self._term_at = np.full(self.size + 1, -1, np.int32)
            sums = np.cumsum(self.gaps, dtype=np.int64)
            counts = self.ends - self.starts
            before = np.where(self.starts > 0, sums[self.starts - 1], 0)
            self._term_at[sums - np.repeat(before, counts)] = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        inside = (places >= 0) & (places < self.size)
        return inside & (self._term_at[np.where(inside, places, self.size)] == terms)


def phrases_of(words: list[bytes], size: int) -> list[tuple[int, int]]:
    """(start, end) of each phrase of an item."""
    return [(i, i + size) for i in range(len(words) - size + 1)] if len(words) >= size else [(0, len(words))][: len(words)]


def match_phrases(segment: Segment, phrases: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, place) of every occurrence. A phrase is an array of the segment's term numbers."""
    sizes = segment.ends - segment.starts
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    held: list[tuple[int, np.ndarray, np.ndarray]] = []  # phrase, its offsets from the rarest term on, shifted places
    lanes = 0
    for number, phrase in enumerate(phrases):
        order = np.argsort(sizes[phrase], kind="stable")
        held.append((number, order, segment.places(phrase[order[0]]) - order[0]))
        lanes += len(held[-1][2])
        if lanes > _LANES:
            found.append(_intersect(segment, phrases, held))
            held, lanes = [], 0
    if held:
        found.append(_intersect(segment, phrases, held))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _intersect(segment: Segment, phrases: list[np.ndarray], held: list[tuple[int, np.ndarray, np.ndarray]]):
    """Keeps the shifted places that the lists of all further terms hold too, rarer terms first."""
    longest = max(len(order) for _, order, _ in held)
    terms, offsets = np.full((len(held), longest), -1, np.int64), np.zeros((len(held), longest), np.int64)
    for row, (number, order, _) in enumerate(held):
        terms[row, : len(order)], offsets[row, : len(order)] = phrases[number][order], order
    rows = np.repeat(np.arange(len(held)), [len(places) for _, _, places in held])
    starts = np.concatenate([places for _, _, places in held])
    for step in range(1, longest):
        term = terms[rows, step]
        stays = (term < 0) | segment.holds(term, starts + offsets[rows, step])
        rows, starts = rows[stays], starts[stays]
    return np.array([number for number, _, _ in held], np.int64)[rows], starts


def near_places(segment: Segment, terms: np.ndarray, span: int = NEAR_SPAN) -> np.ndarray:
    """Places of the first term that have all other terms within ``span`` words."""
    places = segment.places(terms[0])
    for term in terms[1:]:
        others = np.concatenate([[-span - 1], segment.places(term), [segment.size + span]])
        after = np.searchsorted(others, places)
        places = places[np.minimum(others[after] - places, places - others[after - 1]) <= span]
    return places


def count_terms(index: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How often each of ``words`` that the corpus has occurs in all segments."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, ends in zip(batch.column(0), batch.column(1), strict=True):
                counts = np.diff(ends.values.to_numpy(), prepend=0)
                held = [(t, int(n)) for t, n in zip(terms.as_py(), counts, strict=True) if t in words]
                columns = [pa.array([t for t, _ in held], pa.binary()), pa.array([n for _, n in held], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["term", "n"])

    found = index.select("terms", "term_ends").mapInArrow(counted, "term binary, n long").groupBy("term").agg(F.sum("n"))
    return {bytes(term): n for term, n in found.collect()}  # one row per benchmark word


def rarest_terms(words: list[bytes], counts: dict[bytes, int]) -> list[bytes]:
    """The item's ``NEAR_TERMS`` rarest words that the corpus has, rarest first; none if it has fewer."""
    known = sorted({w for w in words if w in counts}, key=lambda w: (counts[w], w))
    return known[:NEAR_TERMS] if len(known) >= NEAR_TERMS else []


def search_segment(segment: Segment, items: list[tuple[str | None, list[bytes], list[bytes]]], size: int = PHRASE):
    """Hit places, and the documents of exact and of proximity matches as sets of (document row, item).

    An item is its key, its words, and the terms that a proximity match needs.
    """
    phrases, owners, near = [], [], set()
    numbers = segment.numbers
    for owner, (item, words, rarest) in enumerate(items):
        terms = np.array([numbers.get(w, -1) for w in words], np.int64)
        for start, end in phrases_of(words, size):
            if (terms[start:end] >= 0).all():
                phrases.append(terms[start:end])
                owners.append(owner)
        if item is not None and rarest and all(w in numbers for w in rarest):
            places = near_places(segment, np.array([numbers[w] for w in rarest], np.int64))
            docs = np.searchsorted(segment.doc_ends, places, side="right")
            near |= {(int(d), item) for d in np.unique(docs)}
    which, starts = match_phrases(segment, phrases)
    lengths = np.array([len(p) for p in phrases], np.int64)[which] if len(which) else which
    docs = np.searchsorted(segment.doc_ends, starts, side="right")
    inside = docs == np.searchsorted(segment.doc_ends, starts + lengths - 1, side="right")  # not over a document's end
    which, starts, lengths, docs = which[inside], starts[inside], lengths[inside], docs[inside]
    hit = np.zeros(segment.size + 1, np.int64)
    np.add.at(hit, starts, 1)
    np.add.at(hit, starts + lengths, -1)
    exact = {(int(d), items[owners[w]][0]) for d, w in zip(docs, which, strict=True)}
    return np.flatnonzero(np.cumsum(hit)[:-1] > 0), exact, near - exact


def search(index: DataFrame, benchmark: DataFrame, key: str = "item_id", text: str = "text", size: int = PHRASE) -> DataFrame:
    """One row per indexed document: doc_id, n_words, hits, items, near_items.

    ``hits`` are the places of the words inside exact matches; ``items`` the keys (as text) of
    the items that match exactly, ``near_items`` of those that match by proximity only. Items
    without words match nothing; the words that an item with a null key matches are hits.
    """
    items = benchmark.select(F.col(key).cast("string").alias("key"), F.encode(F.col(text), "UTF-8").alias("text")).distinct()
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    number = F.pmod(F.xxhash64("key", "text"), F.lit(blocks))
    found = [_search_block(index, items.where(number == b).collect(), size) for b in range(blocks)]
    if blocks == 1:
        return found[0].drop("segment", "row")
    merged = reduce(DataFrame.union, found).groupBy("segment", "row", "doc_id", "n_words")
    lists = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items", "near_items")]
    return merged.agg(*lists).withColumn("near_items", F.array_except("near_items", "items")).drop("segment", "row")


def _search_block(index: DataFrame, rows: list, size: int) -> DataFrame:
    split = [(r["key"], words) for r in rows if (words := words_of(r["text"]))]
    counts = count_terms(index, {w for _, words in split for w in words})
    items = [(key, words, rarest_terms(words, counts)) for key, words in split]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                segment = Segment(row)
                hits, exact, near = search_segment(segment, items, size)
                begins = np.concatenate([[0], segment.doc_ends[:-1]]).astype(np.int64)
                bounds = np.searchsorted(hits, np.append(begins, segment.size))
                matched: list[dict[int, list[str]]] = [{}, {}]
                for lists, pairs in zip(matched, (exact, near), strict=True):
                    for doc, item in pairs:
                        if item is not None:
                            lists.setdefault(doc, []).append(item)
                n = len(begins)
                out = {
                    "segment": pa.array([row["segment"]] * n, pa.int64()), "row": pa.array(range(n), pa.int64()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_words": pa.array(segment.doc_ends - begins),
                    "hits": pa.array([hits[bounds[d] : bounds[d + 1]] - begins[d] for d in range(n)], pa.list_(pa.int64())),
                    "items": pa.array([sorted(set(matched[0].get(d, []))) for d in range(n)], pa.list_(pa.string())),
                    "near_items": pa.array([sorted(set(matched[1].get(d, []))) for d in range(n)], pa.list_(pa.string())),
                }
                yield pa.RecordBatch.from_pydict(out)

    return index.mapInArrow(searched, MATCHES)


def is_contaminated(matches: DataFrame):
    """Whether at least a twentieth of a document's words lie in exact matches."""
    return (F.size("hits") > 0) & (20 * F.size("hits") >= matches["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`is_contaminated` leaves, with all their columns."""
    prints = docs.select(F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    matches = search(stored(build_index(prints, "print"), "positions", large_rows=True), benchmark)
    found = matches.where(is_contaminated(matches)).select("doc_id").distinct().checkpoint()
    return docs.join(found, F.xxhash64(docs[text]) == found["doc_id"], "left_anti")

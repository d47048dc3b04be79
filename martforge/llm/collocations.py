"""Collocations: phrases whose words meet far more often than chance would have it.

Phrases are counted on a prefix-free parse of the texts. Wherever the hash of four words
in a row has its low bits clear, one chunk ends behind those words and the next begins with
them, so equal passages give equal chunks wherever they stand. ``parse_texts`` keeps each
distinct chunk once, with its number of occurrences. Every phrase of up to five words lies
whole in the chunk in which it starts before the closing overlap, and counts there only,
times the occurrences of the chunk.

A phrase is frequent only if all phrases in it are. Words are counted by their hashes first,
then pairs of frequent words, and at last, letter by letter, the phrases without an infrequent
part. Tasks look frequent parts up in a bitmap of ``FILTER_BITS`` bits whatever the size of the
corpus. Hashes that meet, or a full bitmap, let more through to be counted, and change no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.storage import stored

LONGEST = 5  # words in a phrase
OVERLAP = LONGEST - 1
CHUNK_WORDS = 96  # between two triggers on average
LONGEST_CHUNK = 4096  # words after which a chunk ends without a trigger
FILTER_BITS = 1 << 26
SEED = 42
BREAK = b"\n"
_FLUSH_BYTES = 1 << 24

# Pieces end at punctuation and line ends; a tab is a space. Only ASCII letters lose their case.
_BYTES = bytes(
    0x0A if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 0x09 else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)
)
COUNTS = "lang string, phrase string, size int, f long"


def tokens_of(text: bytes | None) -> list[bytes]:
    """The words of a text, with a ``BREAK`` wherever a piece ends."""
    return list(filter(None, (text or b"").translate(_BYTES).replace(BREAK, b" \n ").split(b" ")))


def chunks_of(tokens: list[bytes], hashes: dict[bytes, int]) -> Iterator[bytes]:
    """Overlapping chunks of a text, ended by breaks as if nothing followed. ``hashes`` remembers those of words."""
    if not tokens:
        return
    tokens = tokens + [BREAK] * OVERLAP
    values = np.fromiter((hashes[t] if t in hashes else hashes.setdefault(t, xxhash.xxh32_intdigest(t)) for t in tokens), np.uint64)
    last = len(tokens) - OVERLAP
    mixed = reduce(lambda sums, i: sums * np.uint64(0x9E3779B97F4A7C15) + values[i : i + last], range(OVERLAP), np.zeros(last, np.uint64))
    start = 0
    for cut in [*(np.flatnonzero((mixed >> np.uint64(32)) % np.uint64(CHUNK_WORDS) == 0)).tolist(), last]:
        while start < cut:
            end = min(cut, start + LONGEST_CHUNK)
            yield b" ".join(tokens[start : end + OVERLAP])
            start = end


def parse_texts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, chunk, times): the dictionary of distinct chunks. A null language is ``und``."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[bytes, int] = {}
        held: dict[tuple[str, bytes], int] = {}
        size = 0

        def flush() -> pa.RecordBatch:
            langs, chunks = zip(*held, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(chunks, pa.binary()), pa.array(held.values(), pa.int64())],
                ["lang", "chunk", "times"],
            )

        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for chunk in chunks_of(tokens_of(content.as_py()), hashes):
                    times = held.get((name, chunk), 0)
                    held[name, chunk] = times + 1
                    size += 0 if times else len(chunk)
                    if size > _FLUSH_BYTES:
                        yield flush()
                        held, size = {}, 0
                if len(hashes) > 200_000:
                    hashes.clear()
        if held:
            yield flush()

    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.encode(F.col(text), "UTF-8").alias("text"))
    found = rows.mapInArrow(parsed, "lang string, chunk binary, times long")
    return found.groupBy("lang", "chunk").agg(F.sum("times").alias("times"))


def frequent_bits(counts: DataFrame, value: Column) -> np.ndarray:
    """Bitmap of the hashes ``value``; its size is fixed."""
    spot = F.pmod(value, F.lit(FILTER_BITS))
    words = (
        counts.groupBy(F.floor(spot / 64).cast("int").alias("at"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (spot % 64).cast("int"))).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy()
    return bits


def _is_frequent(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    spots = hashes % FILTER_BITS
    return bits[spots >> 6] >> (spots & 63) & 1 == 1


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct code comes first, the number of each code, and the sums of the distinct codes' counts."""
    _, first, number = np.unique(codes, return_index=True, return_inverse=True)
    sums = np.zeros(len(first), np.int64)
    np.add.at(sums, number, counts)
    return first, number, sums


class Stretch:
    """Chunks of one language in a row. Phrases count where they start, if that is in a chunk's own part."""

    def __init__(self, chunks: list[bytes], times: np.ndarray, lang: str):
        split = [c.split(b" ") for c in chunks]
        lengths = np.array([len(s) for s in split])
        numbers: dict[bytes, int] = {BREAK: 0}
        self.tokens = np.fromiter((numbers.setdefault(t, len(numbers)) for s in split for t in s), np.int64, lengths.sum())
        self.words, self.lang = list(numbers), lang
        seed = xxhash.xxh64_intdigest(lang.encode(), SEED)
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.words), np.uint64, len(self.words))
        self.weights = np.repeat(times, lengths)
        self.weights[(np.cumsum(lengths)[:, None] - np.arange(1, OVERLAP + 1)).ravel()] = 0

    def count_words(self) -> np.ndarray:
        """How often each of ``words`` occurs; the first of them is no word."""
        sums = np.zeros(len(self.words), np.int64)
        np.add.at(sums, self.tokens, self.weights)
        sums[0] = 0
        return sums

    def known(self, word_bits: np.ndarray) -> np.ndarray:
        """Which of ``words`` are frequent."""
        return _is_frequent(word_bits, self.hashes.view(np.int64)) & (np.arange(len(self.words)) > 0)

    def pairs(self, word_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pairs of frequent words start, and the hashes of the pairs, of 32 bits: they only fill the bitmap."""
        stays = self.known(word_bits)[self.tokens]
        at = np.flatnonzero(stays[:-1] & stays[1:])
        mixed = self.hashes[self.tokens[at]] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[self.tokens[at + 1]]
        return at, (mixed >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def count_phrases(self, word_bits: np.ndarray, pair_bits: np.ndarray) -> Iterator[tuple[list[bytes], int, np.ndarray]]:
        """(phrases, their length, counts) for the phrases in which all words and pairs are frequent."""
        yield self.words, 1, np.where(self.known(word_bits), self.count_words(), 0)
        at, hashes = self.pairs(word_bits)
        frequent = _is_frequent(pair_bits, hashes)
        at = at[frequent]
        first, codes, sums = _summed(self.tokens[at] * len(self.words) + self.tokens[at + 1], self.weights[at])
        pair = np.full(len(self.tokens) + LONGEST, -1, np.int64)  # number of the pair that starts here
        pair[at] = codes
        kinds = len(first)
        for size in range(2, LONGEST + 1):
            yield [b" ".join([self.words[t] for t in self.tokens[i : i + size]]) for i in at[first]], size, sums
            follows = pair[at + size - 1]
            at, codes, follows = at[follows >= 0], codes[follows >= 0], follows[follows >= 0]
            first, codes, sums = _summed(codes * kinds + follows, self.weights[at])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[Stretch]:
    """The chunks of a task, by language, some megabytes at a time."""
    held: list[pa.RecordBatch] = []

    def opened() -> Iterator[Stretch]:
        langs, chunks = (np.array([v for b in held for v in b.column(i).to_pylist()], object) for i in (0, 1))
        times = np.concatenate([b.column(2).to_numpy() for b in held])
        for lang in sorted(set(langs)):
            yield Stretch(chunks[langs == lang].tolist(), times[langs == lang], lang)

    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= _FLUSH_BYTES:
            yield from opened()
            held = []
    if sum(b.num_rows for b in held):
        yield from opened()


def _counted(phrases: list[bytes], size: int, sums: np.ndarray, lang: str) -> pa.RecordBatch:
    kept = np.flatnonzero(sums)  # without those that start in an overlap only
    return pa.RecordBatch.from_pydict({
        "lang": pa.array([lang] * len(kept), pa.string()),
        "phrase": pa.array([phrases[i] for i in kept], pa.binary()).cast(pa.string()),
        "size": pa.array([size] * len(kept), pa.int32()), "f": pa.array(sums[kept]),
    })


def frequent_phrases(parse: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to five words that occur ``least`` times, and (lang, n) with the number of words."""
    often, share = F.col("f") >= least, parse.sparkSession.sparkContext.broadcast

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in _stretches(batches):
            sums = stretch.count_words()
            kept = np.flatnonzero(sums)
            columns = [pa.array([stretch.lang] * len(kept), pa.string()), pa.array(stretch.hashes.view(np.int64)[kept]), pa.array(sums[kept])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "f"])

    found = parse.mapInArrow(words, "lang string, word long, f long").groupBy("lang", "word").agg(F.sum("f").alias("f"))
    single = stored(found, "words")
    word_bits = share(frequent_bits(single.where(often), F.col("word")))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in _stretches(batches):
            at, hashes = stretch.pairs(word_bits.value)
            first, _, sums = _summed(hashes, stretch.weights[at])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[first]), pa.array(sums)], ["pair", "f"])

    hashed = parse.mapInArrow(pairs, "pair int, f long").groupBy("pair").agg(F.sum("f").alias("f"))
    pair_bits = share(frequent_bits(hashed.where(often), F.col("pair")))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in _stretches(batches):
            for found, size, sums in stretch.count_phrases(word_bits.value, pair_bits.value):
                yield _counted(found, size, sums, stretch.lang)

    counted = parse.mapInArrow(phrases, COUNTS).groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"))
    return stored(counted.where(often), "phrases"), single.groupBy("lang").agg(F.sum("f").alias("n"))


def _part(words: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, phrase, size, a, l, r, n, score) of the phrases of two and more words, cut where they hold together least."""
    whole = phrases.where("size > 1")
    words = F.split("phrase", " ")
    cuts = whole.select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    parts = cuts.withColumns({"left": _part(words, F.lit(1), F.col("k")), "right": _part(words, F.col("k") + 1, F.col("size"))})
    for side, count in (("left", "l"), ("right", "r")):
        parts = parts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    # 38 digits hold either product
    above = (1000 * F.col("a")).cast("decimal(18,0)") * F.col("n").cast("decimal(19,0)")
    below = F.col("l").cast("decimal(18,0)") * F.col("r").cast("decimal(19,0)")
    scored = parts.join(totals, "lang").select("*", above.alias("above"), below.alias("below"))
    least = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r", "n")).alias("cut")
    return scored.groupBy("lang", "phrase", "size", "a").agg(least).select("lang", "phrase", "size", "a", "cut.*").drop("k")


def drop_parts(scored: DataFrame) -> DataFrame:
    """Without the phrases that occur only inside one longer phrase of the table."""
    words = F.split("phrase", " ")
    shorter = F.sequence(F.lit(2), F.col("size") - 1)
    inside = F.flatten(
        F.transform(shorter, lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: _part(words, i, n)))
    )
    parts = scored.where("size > 2").select("lang", F.explode(inside).alias("phrase"), "a")
    covered = parts.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return scored.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of every language.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words of the language. The score,
    floor(1000 * a * n / (l * r)), is a thousand times how much more often the parts meet than if they
    were independent. Texts that are null or without words give nothing; repeated rows count repeatedly.
    """
    phrases, totals = frequent_phrases(stored(parse_texts(docs, text, lang), "parse"), least)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = drop_parts(score_phrases(phrases, totals)).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

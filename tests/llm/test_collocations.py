"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

from martforge.llm import collocations

DOCS = "doc_id long, text string, lang string, phrase string"  # the last column clashes with a name used inside


def plain_collocations(rows, least, top):
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        parts = {}
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    parts[p[i : i + size]] = max(a, parts.get(p[i : i + size], 0))
        kept = []
        for p, a in frequent.items():
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if parts.get(p, 0) < a:
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def made_up_rows():
    """Random prose with a common passage, copies, odd white space, a long repetition and nulls."""
    rng = random.Random(5)
    words = ["Straße", "la", "LA", "É", "é", "x\x00y", "one", "two", "three", "four", " ", "n't"]
    common = "a passage that many texts share, and repeat; word for word"
    rows = [(None, None, None, None), (1, "", "en", ""), (2, " \t\n", "en", None), (3, "der " * 9000, "de", None)]
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\r\n", ",", "!"]) for _ in range(rng.randrange(120)))
        rows.append((i % 50, text + (common if i % 3 == 0 else ""), rng.choice(["en", "de", None]), "p"))
    return rows + rows[-40:]


def test_matches_a_plain_count(spark):
    rows = made_up_rows()
    for least, top in ((100, 2000), (8, 25)):
        found = collocations.collocations(spark.createDataFrame(rows, DOCS).repartition(3), least=least, top=top)
        expected = plain_collocations(rows, least, top)
        assert len(expected) > 5
        assert sorted(map(tuple, found.collect())) == expected


def test_every_word_starts_in_one_chunk():
    tokens = collocations.tokens_of(b" ".join(b"w%d" % (i % 700) for i in range(30_000)) + b", " + b"same " * 10_000)
    chunks = list(collocations.chunks_of(tokens, {}))
    own = [t for c in chunks for t in c.split(b" ")[: -collocations.OVERLAP]]
    assert own == tokens
    assert len(set(chunks)) < len(chunks)  # repeated passages give equal chunks
    assert max(len(c.split(b" ")) for c in chunks) <= collocations.LONGEST_CHUNK + collocations.OVERLAP


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, "too few words", "en", None)], DOCS)).count() == 0

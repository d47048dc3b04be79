"""Token ids and counts against the tokenizer libraries, and token files against what was written."""

import os
import random
import zlib
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martforge.llm import jobs, pieces, token_files
from martforge.llm.byte_tokens import load_tokenizer
from martforge.llm.pieces import load_model, round_trip_pieces
from martforge.llm.storage import stored
from martforge.llm.token_counts import count_tokens, load_counter
from martforge.llm.token_files import Shard, read_checksums, read_documents, shard_bytes, write_shards

PARTS = [
    "a", "th", "ing", "The", " ", "  ", "\n", "\r", "\t", "é", "ß", "日本", "😀", "\u0301", "0", "12", "²", "_", "!", ".", "'", "'s",
    "'re", "'r", "'ll", "\x00", "\x1c", "\x85", "\xa0", "\u2003", "\ufffd", "▁", "<s>", "<0x41>", "<|endoftext|>",
]


def odd_texts():
    rng = random.Random(7)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 15))) for _ in range(3000)]
    return mixed + [c * n for c in "a -=\n" for n in (1, 2, 3, 17, 64, 200)] + ["word " * 30_000]


@lru_cache(maxsize=1)
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_TOKENIZER))


def test_pieces_equal_the_library():
    name = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    theirs, ours = sentencepiece.SentencePieceProcessor(model_file=name), load_model(jobs.tokenizer_file(jobs.PIECE_MODEL))
    for text in odd_texts():
        ids = theirs.encode(text, add_eos=True)
        assert ours.encode(text, end=True).tolist() == ids
        assert ours.decode(ids) == theirs.decode(ids)
    rng = random.Random(1)
    for _ in range(500):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(32_000)]) for _ in range(8)]
        assert ours.decode(ids) == theirs.decode(ids)


def test_words_met_again_are_encoded_once(monkeypatch):
    monkeypatch.setattr(pieces, "WORDS_KEPT", 20)
    model, seen = pieces.PieceModel(jobs.tokenizer_file(jobs.PIECE_MODEL)), []
    split = model.split
    monkeypatch.setattr(model, "split", lambda word: seen.append(word) or split(word))
    model.encode(" ".join(f"again {chr(97 + i // 26)}{chr(97 + i % 26)}q" for i in range(300)))
    assert seen.count("▁again") == 1 and len(seen) == 301
    assert len(model._words) + len(model._older) <= 40


def test_counts_equal_the_library():
    texts = odd_texts()
    expected = [len(library().encode(t, add_special_tokens=False).ids) for t in texts]
    assert load_counter(jobs.tokenizer_file(jobs.BYTE_TOKENIZER)).count(texts).tolist() == expected


def test_long_runs_are_not_remembered():
    # made-up sentences in a script without spaces
    rng = random.Random(3)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(2000)) for _ in range(5)]
    definition = jobs.tokenizer_file(jobs.BYTE_TOKENIZER)
    counter, encoder, model = load_counter(definition), load_tokenizer(definition), load_model(jobs.tokenizer_file(jobs.PIECE_MODEL))
    for text in texts:
        ids = library().encode(text, add_special_tokens=False).ids
        assert counter.count([text]).tolist() == [len(ids)]
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == ids
        assert model.decode(model.encode(text)) == text
    for memory in (counter._runs, encoder.runs, model._words):
        assert max(map(len, memory), default=0) <= 128


def test_null_and_empty_texts(spark):
    rows = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    counts = rows.select(count_tokens(F.col("text"), jobs.tokenizer_file(jobs.BYTE_TOKENIZER))).collect()
    both = rows.select(round_trip_pieces(F.col("text"), jobs.tokenizer_file(jobs.PIECE_MODEL)).alias("r")).select("r.*").collect()
    assert [r[0] for r in counts] == [0, 0]
    assert [tuple(r) for r in both] == [([2], ""), ([2], "")]


def test_shard_gives_ids_by_key():
    keys = [None, *sorted(random.Random(2).sample(range(-(10**9), 10**9), 3000)), 2 * 10**9, 2 * 10**9]
    payloads = [np.full(i % 5, i % 60_000, "<u2").tobytes() for i in range(len(keys))]
    shard = Shard(shard_bytes(keys, payloads, 2))
    for i, key in enumerate(keys[1:-2], 1):
        assert [ids.tobytes() for ids in shard.get(key)] == [payloads[i]]
    assert len(shard.get(2 * 10**9)) == 2 and shard.get(5 * 10**9) == []


def test_many_files_are_read_side_by_side_and_found_by_key(spark, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 2000)
    rows = [(i // 3 * 5, f"text number {i} " * (i % 9)) for i in range(900)] + [(700, "a hot key")] * 400 + [(None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = stored(docs, "rows").inputFiles()[0].rsplit("/", 1)[0] + "-ids"
    with_small_files = write_shards(docs, folder, jobs.tokenizer_file(jobs.BYTE_TOKENIZER), end_id=2)
    manifest = stored(with_small_files, "manifest")
    assert manifest.count() > 8
    tasks = read_documents(spark, manifest).select(F.spark_partition_id()).distinct().count()
    assert tasks > manifest.count() / 3
    wanted = spark.createDataFrame([(700,), (700,), (5,), (6,), (None,), (-1,), (10**9,)], "key long")
    found = sorted((r["key"], r["ids"]) for r in token_files.find_documents(manifest, wanted).collect())
    expected = sorted((k, [*library().encode(t, add_special_tokens=False).ids, 2]) for k, t in rows if k in (700, 5))
    assert found == expected and len(found) == 406


def test_token_files_round_trip(spark):
    texts = odd_texts()[:300]
    rows = [(i * 7 % 300, t, i) for i, t in enumerate(texts)] + [(None, "no key", 1), (5, "again", 2), (9000, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int").repartition(5)  # a clashing name
    folder = stored(docs, "rows").inputFiles()[0].rsplit("/", 1)[0] + "-ids"
    manifest = stored(write_shards(docs, folder, jobs.tokenizer_file(jobs.BYTE_TOKENIZER), end_id=2), "manifest")
    found = sorted(read_documents(spark, manifest).collect(), key=lambda r: r["start"])
    assert [r["key"] for r in found] == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    expected = sorted((r[0] if r[0] is not None else -1, [*library().encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in rows)
    assert sorted((r["key"] if r["key"] is not None else -1, r["ids"]) for r in found) == expected
    assert [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found])[:-1].tolist()]
    sums = {r["start"]: r["ids_crc32"] for r in read_checksums(manifest).collect()}
    assert sums == {r["start"]: zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in found}

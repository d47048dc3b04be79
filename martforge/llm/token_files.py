"""Token-id shards: binary files of raw ids with constant-time access by document key.

``write_shards`` sorts documents by key over the cluster, encodes them, and writes
one or more files per task. A file holds the ids of its documents one after the
other, a table of where each document starts, and a minimal perfect hash from keys
to that table (:mod:`martforge.llm.key_index`). The manifest, a small DataFrame
with one row per file, names the files of the task attempts that Spark accepted;
files left by lost or repeated attempts are never read. As files follow the order of
keys, the manifest also tells which of them can hold a key (``find_documents``).

Rows that share a key are kept, next to each other. Rows without a key come first
and are reached by reading a file through, not by key. A null text counts as empty.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm import key_index
from martforge.llm.byte_tokens import load_tokenizer
from martforge.llm.files import open_location

SHARD_BYTES = 32 << 20  # ids gathered before a file is closed; a longer document has a file of its own
_HEAD = struct.Struct("<8sQQQQQ")  # name, bytes per id, rows, rows without a key, distinct keys, groups
_NAME = b"idshard1"
MANIFEST = "task int, part int, file string, first_key long, last_key long, n_rows long, n_ids long"


def shard_bytes(keys: list[int | None], payloads: list[bytes], id_bytes: int) -> bytes:
    """One file. ``keys`` ascend, nulls first."""
    missing = sum(k is None for k in keys)
    known = np.array(keys[missing:], np.int64)
    distinct, first = np.unique(known, return_index=True)
    seeds, slots = key_index.build(distinct)
    rows = np.zeros((len(distinct), 2), np.int64)  # by slot: first row, number of rows
    rows[slots, 0] = first + missing
    rows[slots, 1] = np.diff(np.r_[first, len(known)])
    prints = np.zeros(len(distinct), np.uint32)
    prints[slots] = key_index.fingerprints(distinct)
    starts = np.cumsum([0, *(len(p) // id_bytes for p in payloads)], dtype=np.int64)
    head = _HEAD.pack(_NAME, id_bytes, len(keys), missing, len(distinct), len(seeds))
    return b"".join([head, starts.tobytes(), known.tobytes(), seeds.tobytes(), rows.tobytes(), prints.tobytes(), *payloads])


class Shard:
    """A file read back. ``get`` finds a document's ids by key without a search.

    With a ``stream``, ``data`` need only hold what comes before the ids; these are then read where they are asked for.
    """

    def __init__(self, data: bytes, stream: pa.NativeFile | None = None):
        name, size, rows, self.missing, self.n_keys, groups = _HEAD.unpack_from(data)
        if name != _NAME:
            raise ValueError("not a token-id shard")
        at = _HEAD.size

        def take(dtype, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, dtype, count, at)
            at += found.nbytes
            return found

        self.starts = take(np.int64, rows + 1)
        self.keys = take(np.int64, rows - self.missing)
        self.seeds = take(np.int64, groups)
        self.rows = take(np.int64, 2 * self.n_keys).reshape(-1, 2)
        self.prints = take(np.uint32, self.n_keys)
        self.stream, self.kind, self.ids_at = stream, np.dtype("<u2" if size == 2 else "<u4"), at
        self.ids = None if stream else take(self.kind, int(self.starts[-1]))

    @classmethod
    def open(cls, stream: pa.NativeFile) -> Shard:
        """Reads the index of a file and leaves the ids in it."""
        _, _, rows, missing, keys, groups = _HEAD.unpack(stream.read_at(_HEAD.size, 0))
        return cls(stream.read_at(_HEAD.size + 8 * (2 * rows + 1 - missing + groups) + 20 * keys, 0), stream)

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        """First row and number of rows of each key; (0, 0) for keys that the file doesn't hold."""
        keys = np.asarray(keys, np.int64)
        if not self.n_keys:
            return np.zeros((len(keys), 2), np.int64)
        slots = key_index.find(keys, self.seeds, self.n_keys)
        return np.where((self.prints[slots] == key_index.fingerprints(keys))[:, None], self.rows[slots], 0)

    def row(self, number: int) -> np.ndarray:
        start, end = map(int, self.starts[number : number + 2])
        if self.ids is not None:
            return self.ids[start:end]
        size = self.kind.itemsize
        return np.frombuffer(self.stream.read_at((end - start) * size, self.ids_at + start * size), self.kind)

    def get(self, key: int) -> list[np.ndarray]:
        """Ids of every document with this key."""
        first, count = self.rows_of(np.array([key]))[0]
        return [self.row(r) for r in range(first, first + count)]


def write_shards(
    docs: DataFrame, folder: str, definition: bytes, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode and write all documents in ascending key order; returns the manifest (lazily: write or store it once).

    ``folder`` is an address in shared storage; ``definition`` is the content of a
    tokenizer file; ``end_id`` is put after each document.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        end = np.array([end_id], tokenizer.dtype).tobytes()
        system, root = open_location(folder)
        system.create_dir(root, recursive=True)
        task, part, held = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        payloads: list[bytes] = []

        def close() -> pa.RecordBatch:
            nonlocal part, held
            name = f"ids-{task:06d}-{part:04d}-{uuid.uuid4().hex}.bin"
            with system.open_output_stream(f"{root}/{name}") as out:
                out.write(shard_bytes(keys, payloads, tokenizer.dtype.itemsize))
            row = {
                "task": pa.array([task], pa.int32()), "part": pa.array([part], pa.int32()), "file": [f"{folder}/{name}"],
                "first_key": pa.array([next((k for k in keys if k is not None), None)], pa.int64()),
                "last_key": pa.array([keys[-1]], pa.int64()), "n_rows": [len(keys)],
                "n_ids": [sum(map(len, payloads)) // tokenizer.dtype.itemsize],
            }
            part, held = part + 1, 0
            keys.clear()
            payloads.clear()
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for number, words in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                payload = tokenizer.encode(words.as_py() or "") + end
                if keys and held + len(payload) > SHARD_BYTES:
                    yield close()
                keys.append(number)
                payloads.append(payload)
                held += len(payload)
        if keys:
            yield close()

    # the row number parts copies of one key, so that no task has to take them all
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange("key", "copy")
    return ordered.sortWithinPartitions("key", "copy").select("key", "text").mapInArrow(written, MANIFEST)


def read_documents(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """One row per stored document: key, start (ids of all documents before it), n_tokens, ids (array<int>)."""
    return _read(manifest, "key long, start long, n_tokens long, ids array<int>", lambda ids: ids.astype(np.int32))


def read_checksums(manifest: DataFrame) -> DataFrame:
    """As :func:`read_documents`, with the CRC-32 of the ids as little-endian 32-bit integers instead of the ids."""
    return _read(manifest, "key long, start long, n_tokens long, ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4")))


def find_documents(manifest: DataFrame, keys: DataFrame, key: str = "key") -> DataFrame:
    """(key, ids) of every stored document that has one of the given keys, copies included.

    Only files that can hold a key are opened, and of these only the index and the ids asked for are read. Keys that no
    document has, and null, find nothing.
    """
    # two numbers for each file; both ascend, as files follow the order of keys
    ranges = manifest.where("last_key is not null").select("task", "part", "first_key", "last_key").orderBy("task", "part").toPandas()

    @F.pandas_udf("array<struct<task int, part int>>")
    def holders(wanted: pd.Series) -> pd.Series:
        first = np.searchsorted(ranges["last_key"], wanted, side="left")
        end = np.searchsorted(ranges["first_key"], wanted, side="right")
        files = list(zip(ranges["task"].tolist(), ranges["part"].tolist(), strict=True))
        return pd.Series([[{"task": t, "part": p} for t, p in files[a:b]] for a, b in zip(first, end, strict=True)])

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, part in frame.groupby("file"):
                system, path = open_location(file)
                with system.open_input_file(path) as stream:
                    shard = Shard.open(stream)
                    for wanted in part["key"]:
                        for ids in shard.get(wanted):
                            yield pd.DataFrame({"key": [wanted], "ids": [ids.astype(np.int32)]})

    distinct = keys.select(F.col(key).cast("long").alias("key")).where("key is not null").distinct()
    asked = distinct.select("key", F.explode(holders("key")).alias("at")).select("key", "at.*")
    placed = asked.join(manifest.select("task", "part", "file"), ["task", "part"]).select("file", "key")
    return placed.repartition("file").sortWithinPartitions("file").mapInPandas(documents, "key long, ids array<int>")


def _read(manifest: DataFrame, schema: str, value) -> DataFrame:
    column = schema.split(",")[-1].split()[0]

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, base in zip(frame["file"], frame["base"], strict=True):
                system, path = open_location(file)
                with system.open_input_file(path) as stream:
                    shard = Shard(stream.read())
                found = shard.rows_of(np.unique(shard.keys))
                rows = [*range(shard.missing), *(r for first, n in found for r in range(first, first + n))]
                keys = [None] * shard.missing + shard.keys.tolist()
                for at in range(0, len(rows), 1000):
                    part = rows[at : at + 1000]
                    yield pd.DataFrame(
                        {
                            "key": pd.array([keys[r] for r in part], "Int64"),
                            "start": base + shard.starts[part],
                            "n_tokens": np.diff(shard.starts)[part],
                            column: [value(shard.row(r)) for r in part],
                        }
                    )

    # one row per file, so a single ordered window is small
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    # a stated number, as Spark would put the few bytes of the list into one task
    return files.repartition(max(1, manifest.count()), "file").mapInPandas(documents, schema)

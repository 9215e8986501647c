"""Token-id files with keyed access through a minimal perfect hash.

A file row is a shard: the raw ids of consecutive documents, and an index from
document key to place.  The index is a minimal perfect hash in levels of bit
arrays (Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive
Key Sets", 2017).  A slot holds the key's fingerprint and its first document, so
a lookup reads one slot however large the shard is, and a foreign key is told
by its fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockline.llm.tokens import TextEncoder, tokenizer_spec
from dockline.sources.tables import read_table
from dockline.workspace import run_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SHARD_BYTES = 8 << 20
SHARD_SCHEMA = ("task int, part int, first_key long, last_key long, n_ids long, id_bytes int, payload binary, "
                "keys array<long>, lengths array<int>, level_sizes array<int>, level_bits binary, fingerprints binary, places binary")


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finalizer over keys and seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """Minimal perfect hash from distinct integer keys to their places."""

    def __init__(self, sizes: list[int], bits: bytes, fingerprints: bytes, places: bytes):
        self.sizes, self.bits = [int(s) for s in sizes], np.unpackbits(np.frombuffer(bits, np.uint8))[:sum(sizes)]
        self.fingerprints, self.places = np.frombuffer(fingerprints, "<u4"), np.frombuffer(places, "<u4")
        self.ranks = np.cumsum(self.bits, dtype=np.int64) - 1

    @classmethod
    def build(cls, keys: np.ndarray, places: np.ndarray) -> tuple[list[int], bytes, bytes, bytes]:
        """Sizes and bits of the levels, and the slots' fingerprints and places."""
        sizes, levels, left = [], [], np.arange(len(keys))
        while len(left):
            size = len(left) + len(left) // 4 + 1
            at = (_mixed(keys[left], len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[at]]
        bits = np.packbits(np.concatenate(levels)).tobytes() if levels else b""
        index = cls(sizes, bits, b"", b"")
        slots = index._slots(keys)
        prints, where = np.empty(len(keys), "<u4"), np.empty(len(keys), "<u4")
        prints[slots], where[slots] = _mixed(keys, -2 % 2**32) >> np.uint64(32), places
        return sizes, bits, prints.tobytes(), where.tobytes()

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[at] == 1
            slots[left[hit]] = self.ranks[at[hit]]
            left, base = left[~hit], base + size
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, -1 for a key that the index does not hold."""
        slots = self._slots(keys)
        found = slots >= 0
        found[found] = self.fingerprints[slots[found]] == (_mixed(keys[found], -2 % 2**32) >> np.uint64(32))
        places = np.full(len(keys), -1)
        places[found] = self.places[slots[found]]
        return places


def write_token_files(documents: DataFrame, spec: str, path: str, end_id: int = END_ID) -> None:
    """Write the ids of all documents in ascending ``doc_id`` order, nulls first.

    Each document ends with ``end_id``; null and empty texts hold nothing else.
    Repeated ids lie side by side and the index gives the first.  Ids take two
    bytes where the vocabulary allows.  The range partitioning also looks at the
    text's hash, so a key with many rows spreads over tasks.
    """
    shared = documents.sparkSession.sparkContext.broadcast(spec)

    def shard(part: int, keys: list[int | None], ids: list[bytes], width: int) -> dict:
        known = np.array([i for i, key in enumerate(keys) if key is not None and (i == 0 or keys[i - 1] != key)], np.int64)
        sizes, bits, prints, places = KeyIndex.build(np.array([keys[i] for i in known], np.int64), known)
        return {"task": TaskContext.get().partitionId(), "part": part, "first_key": keys[0], "last_key": keys[-1],
                "n_ids": sum(map(len, ids)) // width, "id_bytes": width, "payload": b"".join(ids), "keys": keys,
                "lengths": [len(x) // width for x in ids], "level_sizes": sizes, "level_bits": bits, "fingerprints": prints, "places": places}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of(shared.value)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        part, keys, ids, size = 0, [], [], 0
        for batch in batches:
            for key, encoded in zip(batch.column(0).to_pylist(), encoder.encode(text.as_py() for text in batch.column(1))):
                own = np.frombuffer(encoded + end_id.to_bytes(4, "little"), "<u4").astype(f"<u{width}").tobytes()
                keys.append(key)
                ids.append(own)
                size += len(own)
                if size >= SHARD_BYTES:
                    yield pa.RecordBatch.from_pylist([shard(part, keys, ids, width)], schema=arrow)
                    part, keys, ids, size = part + 1, [], [], 0
        if keys:
            yield pa.RecordBatch.from_pylist([shard(part, keys, ids, width)], schema=arrow)

    integers = {"task": pa.int32(), "part": pa.int32(), "id_bytes": pa.int32(), "keys": pa.list_(pa.int64()),
                "lengths": pa.list_(pa.int32()), "level_sizes": pa.list_(pa.int32())}
    arrow = pa.schema([(name, pa.binary() if kind == "binary" else integers.get(name, pa.int64()))
                       for name, kind in (field.split(" ") for field in SHARD_SCHEMA.split(", "))])
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text").asc()]
    (documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, SHARD_SCHEMA).write.parquet(path))


class Shard:
    """One row of a token file, opened for keyed access."""

    def __init__(self, row: dict):
        self.keys, self.lengths = row["keys"], row["lengths"]
        self.ends = np.cumsum(self.lengths, dtype=np.int64)
        self.ids = np.frombuffer(row["payload"], f"<u{row['id_bytes']}")
        self.index = KeyIndex(row["level_sizes"], row["level_bits"], row["fingerprints"], row["places"])

    def documents(self, keys: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
        """Key, first id's offset and ids of every document with one of the given distinct keys."""
        for key, place in zip(keys, self.index.find(np.array(keys, np.int64)).tolist()):
            # A foreign key may share a fingerprint; repeated keys lie side by side.
            while 0 <= place < len(self.keys) and self.keys[place] == key:
                yield key, *self.at(place)
                place += 1

    def at(self, place: int) -> tuple[int, np.ndarray]:
        """Offset and ids of the document at a place."""
        start = int(self.ends[place]) - self.lengths[place]
        return start, self.ids[start:self.ends[place]]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before.  Every key is looked up in
    its shard's index, which gives the place of its documents; those without a
    key come first.  A key that the index does not lead to is an error.
    """
    files = spark.read.schema(SHARD_SCHEMA).parquet(path)
    arrow = pa.schema([("task", pa.int32()), ("part", pa.int32()), *[(name, pa.int64()) for name in ("doc_id", "inside", "n_tokens", "ids_crc32")]])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard(row)
            found = [(None, *shard.at(place)) for place in range(shard.keys.count(None))]
            found += shard.documents(list(dict.fromkeys(key for key in shard.keys if key is not None)))
            if len(found) != len(shard.keys):
                raise ValueError(f"the index of shard {row['task']}/{row['part']} does not lead to all of its documents")
            yield pa.RecordBatch.from_pylist([
                {"task": row["task"], "part": row["part"], "doc_id": key, "inside": start, "n_tokens": len(ids), "ids_crc32": crc32(ids.astype("<u4"))}
                for key, start, ids in found], schema=arrow)

    found = (files.select("task", "part", "keys", "lengths", "id_bytes", "payload", "level_sizes", "level_bits", "fingerprints", "places")
             .mapInArrow(read, "task int, part int, doc_id long, inside long, n_tokens long, ids_crc32 long"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("task", "part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return found.join(offsets, ["task", "part"]).select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def find_documents(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """The ids of all documents with the given keys: ``doc_id``, ``ids``.

    Only shards whose key range holds a key are read; each key then costs one
    lookup.  Unknown keys give no row.
    """
    files = spark.read.schema(SHARD_SCHEMA).parquet(path)
    hit = F.lit(False)
    for key in keys:
        hit = hit | (F.coalesce("first_key", F.lit(-2**63)) <= key) & (F.col("last_key") >= key)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            found = [{"doc_id": key, "ids": ids.tolist()} for key, _, ids in Shard(row).documents(sorted(set(keys)))]
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int64()))]))

    return files.where(hit).mapInArrow(look_up, "doc_id long, ids array<long>")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents of a folder of tables to token files and read them back."""
    path = f"{run_folder(spark, 'tokens')}/files"
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_spec(TOKENIZER), path)
    return read_token_files(spark, path)

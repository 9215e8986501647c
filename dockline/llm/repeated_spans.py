"""Find byte strings that occur again anywhere in the corpus, by ranks at growing lengths.

A suffix array of the whole corpus would tell which 400-byte strings repeat:
sort all positions by a short prefix, double the prefix by pairing ranks, and
drop every position as soon as its rank is unique.  This job keeps that scheme
but not one row per byte.  In the first round only sampled positions get a
rank.  Each 400-byte string is stood for by its 200-byte substring with the
smallest hash, which is the same one in all copies of the string; neighbouring
strings share it and form a run.  Rounds then go on as in prefix doubling:

* 200 bytes: runs whose substring is unique in the corpus drop out.
* 385 bytes: what is left is ranked in blocks of 16 neighbouring strings.
* 400 bytes: blocks that are only partly equal are ranked string by string.

Wherever all members of a rank also agree in the bytes around it, they repeat
as a whole and need no further round.  Ranks are counted before they are joined
back, so a passage that a third of all documents share is summed up in each
task first.  Ranks are 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.sources.tables import read_table
from dockline.workspace import run_folder

LENGTH = 400
SAMPLED = 200
BLOCK = 16
# Strings of a text that are hashed at once.
STRIDE = 1 << 19


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of bytes, and the powers of an odd factor and of its inverse modulo 2^64."""
    factor = 0x9E3779B97F4A7C15
    powers = [np.full(STRIDE + LENGTH + 1, start, np.uint64) for start in (factor, pow(factor, -1, 1 << 64))]
    for one in powers:
        one[0] = 1
        np.multiply.accumulate(one, out=one)
    return np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64), *powers


class RollingHash:
    """Hashes of any substring of some bytes from one running sum."""

    def __init__(self, data: bytes):
        values, powers, self.inverse = _powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[np.frombuffer(data, np.uint8)] * powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.inverse[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:len(x) - width + 1], ahead[width - 1:len(x)])


def runs(data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings that share their sampled substring.

    Yields arrays: the substring's hash, the hash of all bytes of the run, the
    substring's position, and the first and last start of the run's strings.
    """
    for offset in range(0, len(data) - LENGTH + 1, STRIDE):
        part = data[offset:offset + STRIDE + LENGTH - 1]
        rolling, starts = RollingHash(part), np.arange(len(part) - SAMPLED + 1)
        hashes = rolling.of(starts, starts + SAMPLED)
        # The leftmost smallest one: 40 bits of hash, then the position.
        least = _sliding_minimum(hashes >> np.uint64(24) << np.uint64(24) | starts.astype(np.uint64), LENGTH - SAMPLED + 1)
        place = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        cuts = np.flatnonzero(place[1:] != place[:-1]) + 1
        first, last = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(place)]]) - 1
        yield hashes[place[first]], rolling.of(first, last + LENGTH), place[first] + offset, first + offset, last + offset


def blocks(data: bytes, place: int, first: int, last: int) -> Iterator[tuple[int, int, int, bytes, bytes]]:
    """A run's strings in blocks that lie alike around its sampled substring.

    Yields the start of the block, the borders of the bytes that its strings
    share, and what lies left and right of them as far as the run's strings go.
    """
    for number in range((place - last) // BLOCK, (place - first) // BLOCK + 1):
        start = place - number * BLOCK - BLOCK + 1
        inner, end = start + BLOCK - 1, start + LENGTH
        yield start, inner, end, data[max(start, first):inner], data[end:min(start + BLOCK - 1, last) + LENGTH]


def _repeated(rows: DataFrame, rank: str, detail: str | Column, folder: str | None = None) -> DataFrame:
    """Rows whose ``rank`` is not unique, with ``alike``: whether all of its rows agree in ``detail``.

    With a ``folder`` the ranks are stored there first.  Adaptive execution can
    then split the join where one rank has very many rows.  Ranks take many
    times the memory of their files, so they are merged and never broadcast.
    """
    sums = rows.groupBy(F.col(rank).alias("known")).agg(F.count("*").alias("n"), F.min(detail).alias("low"), F.max(detail).alias("high"))
    again = sums.where("n > 1").select("known", (F.col("low") == F.col("high")).alias("alike"))
    if folder:
        again.write.parquet(folder)
        again = rows.sparkSession.read.schema("known long, alike boolean").parquet(folder)
    return rows.join(again.hint("merge"), F.col(rank) == F.col("known")).drop("known")


def repeated_strings(keyed: DataFrame, folder: str) -> DataFrame:
    """All strings of ``LENGTH`` bytes that start more than once: ``key``, ``start``, ``end`` of covered bytes.

    ``keyed`` has ``key``, which tells texts apart, and ``text``.  Spans may
    overlap.  ``folder`` takes the tables between the rounds.
    """
    spark = keyed.sparkSession

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for rank, whole, place, first, last in runs(text.as_py().encode("utf-8", "surrogatepass")):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rank), key)), pa.array(rank.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(place), pa.array(first.astype(np.int64)),
                                                      pa.array(last.astype(np.int64))], ["key", "rank", "whole", "place", "first", "last"])

    long_enough = keyed.where(F.octet_length("text") >= LENGTH).select("key", "text")
    sampled = long_enough.mapInArrow(sample, "key long, rank long, whole long, place long, first long, last long")
    _repeated(sampled, "rank", "whole").select("key", "place", "first", "last", "alike").write.parquet(f"{folder}/runs")
    found = spark.read.parquet(f"{folder}/runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, own in zip(*(column.to_pylist() for column in batch.columns)):
                data, rows = text.encode("utf-8", "surrogatepass"), []
                own = sorted((run["place"], run["first"], run["last"]) for run in own)
                for offset in range(0, len(data), STRIDE // 2):
                    # Runs are hashed with the part of the text that holds their start.
                    near = [run for run in own if offset <= run[1] < offset + STRIDE // 2]
                    base = max(0, offset - BLOCK)
                    part = [block for run in near for block in blocks(data, *run)]
                    if part:
                        start, inner, end, left, right = zip(*part)
                        ranks = RollingHash(data[base:base + STRIDE + LENGTH]).of(np.array(inner) - base, np.array(end) - base)
                        rows.append(pa.RecordBatch.from_arrays([pa.array(np.full(len(part), key)), pa.array(ranks.view(np.int64)), pa.array(start, pa.int64()),
                                                                pa.array(left, pa.binary()), pa.array(right, pa.binary())], ["key", "rank", "at", "left", "right"]))
                yield from rows

    partly = found.where("not alike").groupBy(F.col("key").alias("run_key")).agg(F.collect_set(F.struct("place", "first", "last")).alias("runs"))
    (long_enough.join(partly.hint("merge"), F.col("key") == F.col("run_key")).select("key", "text", "runs")
     .mapInArrow(cut, "key long, rank long, at long, left binary, right binary").write.parquet(f"{folder}/blocks"))
    around = _repeated(spark.read.parquet(f"{folder}/blocks"), "rank", F.xxhash64("left", "right"))
    around.write.parquet(f"{folder}/partly")
    around = (spark.read.parquet(f"{folder}/partly")
              .withColumn("from", F.lit(BLOCK - 1) - F.octet_length("left")).withColumn("to", F.octet_length("right")))

    nth = F.explode(F.sequence("from", "to")).alias("nth")
    single = (around.where("not alike").select("key", "at", "rank", "left", "right", "from", nth)
              .select("key", (F.col("at") + F.col("nth")).alias("start"),
                      F.xxhash64("rank", "nth", F.expr("substring(left, nth - from + 1)"), F.expr("substring(right, 1, nth)")).alias("string")))
    spans = [found.where("alike").select("key", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end")),
             around.where("alike").select("key", (F.col("at") + F.col("from")).alias("start"), (F.col("at") + F.col("to") + LENGTH).alias("end")),
             _repeated(single, "string", F.lit(0), f"{folder}/strings").select("key", "start", (F.col("start") + LENGTH).alias("end"))]
    return spans[0].union(spans[1]).union(spans[2])


def merged_spans(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """The same bytes as maximal spans, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts, ends)):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def documents_with_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every document, with ``spans``: bytes that repeat, null if none do.

    Spans are structs of ``start`` and ``end`` in UTF-8 bytes and may overlap.
    A document that is there twice repeats from end to end if it is long enough.
    """
    # Equal rows share a key, and their strings are counted once for each row.
    keyed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    spans = (repeated_strings(keyed, run_folder(documents.sparkSession, "repeats"))
             .groupBy(F.col("key").alias("span_key")).agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    return keyed.join(spans, F.col("key") == F.col("span_key"), "left").select("doc_id", "text", "spans")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of every document without the byte strings that occur again.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256``.  Null texts count as
    empty.  Every copy of a string is removed, also inside one document.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data, at, kept = text.encode("utf-8", "surrogatepass"), 0, hashlib.sha256()
                merged = [] if spans is None else merged_spans([s["start"] for s in spans], [s["end"] for s in spans])
                for start, end in merged:
                    kept.update(data[at:start])
                    at = end
                kept.update(data[at:])
                rows.append((doc_id, len(data), sum(end - start for start, end in merged), len(merged), kept.hexdigest()))
            frame = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
            yield frame.astype({"doc_id": "Int64"})

    return documents_with_spans(documents).mapInPandas(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed bytes of all documents of a folder of tables."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))

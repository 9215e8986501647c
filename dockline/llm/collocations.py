"""Word sequences that occur together more often than their parts suggest.

The occurrences of all words are stored once, in the order of their documents
and positions.  Phrases grow word by word: an occurrence is joined with the next
position of the same piece, phrases are counted as groups, and only occurrences
of frequent phrases are extended further (Houtsma and Swami, "Set-Oriented
Mining for Association Rules in Relational Databases", 1995).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockline.sources.tables import read_table
from dockline.workspace import run_folder

MAX_WORDS = 3
MIN_COUNT = 10
# A phrase goes if a longer one holds it in at least this percentage of its places.
CONTAINED_PERCENT = 50
TOP_PHRASES = 2000
SCORE_SCALE = 1_000_000
UNKNOWN_LANG = "und"
# Marks that end a piece become line feeds, capitals A to Z small letters.
MARKS = bytes(10 if c in b".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
# Stored after each piece, so that nothing is adjacent across it.
PIECE_END = b""
# Words that a task works on at once.
CHUNK_WORDS = 1 << 19
# Bits of the filter that tells tasks which phrases are frequent.
FILTER_BITS = 1 << 25


def word_occurrences(documents: DataFrame) -> DataFrame:
    """The words of each document in order, an empty one after each piece, and their number."""
    schema = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("n", pa.int64())])

    def build(langs: list[str], texts: list[list[bytes]], counts: list[int]) -> pa.RecordBatch:
        places = np.cumsum([0, *map(len, texts)], dtype=np.int32)
        words = pa.array(chain.from_iterable(texts), pa.binary(), size=int(places[-1])).cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.ListArray.from_arrays(places, words), pa.array(counts, pa.int64())], schema=schema)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = ([], [], []), 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, pieces = [], 0
                for piece in (text.as_py() or "").encode().translate(MARKS).split(b"\n"):
                    if found := piece.split():
                        words += found
                        words.append(PIECE_END)
                        pieces += 1
                for values, value in zip(held, (lang, words, len(words) - pieces)):
                    values.append(value)
                size += len(words)
                if size > CHUNK_WORDS:
                    yield build(*held)
                    held, size = ([], [], []), 0
        yield build(*held)

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG))
    return documents.select(lang.alias("lang"), "text").mapInArrow(split, "lang string, words array<string>, n long")


def _filter_places(codes: np.ndarray, words: pa.Array, lang: str, length: int, bits: int) -> np.ndarray:
    """The filter bit of the phrase of ``length`` words that starts at each word."""
    hashes = np.fromiter((xxh64_intdigest(word) for word in words.cast(pa.binary()).to_pylist()), np.uint64, len(words))[codes]
    starts = len(codes) - length + 1
    phrase = np.full(max(0, starts), xxh64_intdigest(lang), np.uint64)
    for i in range(length):
        phrase = (phrase ^ hashes[i:i + starts]) * np.uint64(0x9E3779B97F4A7C15)
        phrase ^= phrase >> np.uint64(32)
    return phrase & np.uint64(bits - 1)


def frequent_filter(phrases: DataFrame, length: int, bits: int = FILTER_BITS) -> np.ndarray:
    """One bit for each hash that a phrase of the table has, packed into bytes.

    The filter has the same size however many phrases there are.  It lets every
    frequent phrase pass; a rare one that passes as well is counted in full and
    dropped then.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(bits, bool)
        for batch in batches:
            for lang in batch.column(0).unique():
                own = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                words = pc.list_flatten(pc.split_pattern(own, " ")).dictionary_encode()
                found[_filter_places(words.indices.to_numpy(), words.dictionary, lang.as_py(), length, bits)[::length]] = True
        packed = np.packbits(found).view(np.int64)
        held = np.flatnonzero(packed)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(packed[held])], ["place", "bits"])

    merged = phrases.select("lang", "phrase").mapInArrow(mark, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toPandas()
    packed = np.zeros(bits // 64, np.int64)
    packed[merged["place"].to_numpy(np.int64)] = merged["bits"].to_numpy(np.int64)
    return packed.view(np.uint8)


def phrase_counts(occurrences: DataFrame, length: int, shorter: np.ndarray | None = None, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """How often each phrase of ``length`` words occurs in each language.

    ``shorter`` is the filter of the frequent phrases with one word less: only
    where two of them start at adjacent positions can a frequent phrase start.
    """
    shared = occurrences.sparkSession.sparkContext.broadcast(shorter)

    def count_chunk(lang: str, chunk: pa.Array) -> pa.RecordBatch:
        encoded = chunk.dictionary_encode()
        codes, words = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
        inside = pc.not_equal(words, "").to_numpy(zero_copy_only=False)[codes]
        starts = len(codes) - length + 1
        able = np.logical_and.reduce([inside[i:i + starts] for i in range(length)])
        if shared.value is not None:
            places = _filter_places(codes, words, lang, length - 1, 8 * len(shared.value))
            frequent = shared.value[places >> np.uint64(3)] >> (np.uint64(7) - (places & np.uint64(7))).astype(np.uint8) & 1 == 1
            able &= frequent[:-1] & frequent[1:]
        at = np.flatnonzero(able)
        phrases, first, n = codes[at], np.arange(len(at)), np.ones(len(at), np.int64)
        for i in range(length):
            if i:
                phrases = phrases * len(words) + codes[at + i]
            _, first, phrases, n = np.unique(phrases, return_index=True, return_inverse=True, return_counts=True)
        parts = [words.take(pa.array(codes[at[first] + i])) for i in range(length)]
        text = pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), text, pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, row = np.cumsum(pc.list_value_length(batch.column(1)).to_numpy()), 0
            while row < len(ends):
                # As many documents as fit a chunk; a longer one is cut below.
                after = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + chunk_words, "right")))
                part, row = batch.slice(row, after - row), after
                for lang in part.column(0).unique():
                    words = part.filter(pc.equal(part.column(0), lang)).column(1).flatten()
                    for start in range(0, len(words) - length + 1, chunk_words):
                        yield count_chunk(lang.as_py(), words.slice(start, chunk_words + length - 1))

    counted = occurrences.select("lang", "words").mapInArrow(count, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _words(phrase: str, start: str, count: str) -> str:
    return f"array_join(slice(split({phrase}, ' '), {start}, {count}), ' ')"


def score_phrases(frequent: DataFrame) -> DataFrame:
    """Score each phrase of two or more words by the cut that explains it best.

    ``frequent`` has ``lang``, ``phrase``, ``length`` and ``n``, and holds the
    parts of its phrases too.  Adds ``l`` and ``r``, the counts of the two parts,
    and ``score``; in a tie the earliest cut counts.
    """
    cuts = frequent.where("length > 1").select("*", F.explode(F.expr("sequence(1, length - 1)")).alias("cut"))
    cuts = cuts.select("*", F.expr(_words("phrase", "1", "cut")).alias("first"), F.expr(_words("phrase", "cut + 1", "length - cut")).alias("rest"))
    counts = frequent.select("lang", "phrase", "n")
    both = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Decimals hold products that pass 64 bits.
    score = F.expr(f"(cast(n as decimal(20, 0)) * n * {SCORE_SCALE}) div (cast(l as decimal(20, 0)) * r)")
    best = both.groupBy("lang", "phrase", "length", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "length", "n", "best.l", "best.r", "best.score")


def drop_contained(scored: DataFrame, percent: int = CONTAINED_PERCENT) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase of the table."""
    parts = (scored.where("length > 2").select("lang", "length", "phrase", F.col("n").alias("longer_n"), F.explode(F.expr("sequence(2, length - 1)")).alias("size"))
             .select("*", F.explode(F.expr("sequence(1, length - size + 1)")).alias("start"))
             .groupBy("lang", F.expr(_words("phrase", "start", "size")).alias("phrase")).agg(F.max("longer_n").alias("longer_n")))
    joined = scored.join(parts, ["lang", "phrase"], "left")
    return joined.where(f"longer_n is null or 100 * longer_n < {percent} * n").drop("longer_n")


def collocations(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Texts are cut at sentence marks and line ends, and phrases of 2 to
    ``max_words`` words that occur ``min_count`` times are scored: occurrences
    squared, in millionths, over the product of what the two parts of the phrase
    have, at the cut where that is lowest.

    Returns the ``top`` phrases of each language by score: ``lang``, ``rank``,
    ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its parts),
    ``n`` (all words of the language) and ``score``.

    Null languages count as ``und``; null and empty texts have no words.
    Repeated rows count as often as they occur.  Equal scores go by occurrences
    and then by the phrase.  An empty table gives no rows.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "collocations")
    word_occurrences(documents).write.parquet(f"{folder}/occurrences")
    occurrences = spark.read.schema("lang string, words array<string>, n long").parquet(f"{folder}/occurrences")
    shorter = None
    for length in range(1, max_words + 1):
        counted = phrase_counts(occurrences, length, shorter).where(F.col("n") >= min_count)
        counted.write.parquet(f"{folder}/frequent/length={length}")
        if length < max_words:
            shorter = frequent_filter(spark.read.schema("lang string, phrase string").parquet(f"{folder}/frequent/length={length}"), length)
    frequent = spark.read.schema("lang string, phrase string, n long, length int").parquet(f"{folder}/frequent")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (drop_contained(score_phrases(frequent)).withColumnRenamed("n", "a")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    totals = occurrences.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of all documents of a folder of tables."""
    return collocations(read_table(spark, tables_dir, "documents"))

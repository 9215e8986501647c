"""How far the sources of a language differ in the words they use.

Each source of a language is a column of counts over the vocabulary.  Words with
equal counts everywhere are put side by side, so a column becomes a few runs of
equal counts.  Two sources are compared run by run: the boundaries of both are
intersected, and the divergence of a run counts once for each word in it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockline.sources.tables import read_table
from dockline.workspace import run_folder

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Shares are whole numbers out of this many.
SHARE = 1_000_000_000
# Everything in ASCII but letters parts words; capitals become small letters.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
# Distinct words that a task counts before it hands them on.
HELD_TERMS = 1 << 19
# Counts that are compared in one task.
BLOCK_COUNTS = 1 << 21


def _group(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
                            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.col("text"))


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences of each term per language and source, and the documents with it.

    Tasks add up what they read before anything is shuffled.
    """
    def rows(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            size = len(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(list(n), pa.binary()).cast(pa.string()),
                 pa.array(n.values(), pa.int64()), pa.array(map(docs.__getitem__, n), pa.int64())], ["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for lang, source, text in zip(*map(pa.Array.to_pylist, batch.columns[:2]), batch.column(2)):
                n, docs = held.setdefault((lang, source), (Counter(), Counter()))
                terms = (text.as_py() or "").encode().translate(LETTERS).split()
                size -= len(n)
                n.update(terms)
                docs.update(set(terms))
                size += len(n)
                if size > HELD_TERMS:
                    yield from rows(held)
                    held, size = {}, 0
        yield from rows(held)

    counted = _group(documents).mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def compare_runs(counts: np.ndarray, terms: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Divergence of every two sources over a block of the vocabulary.

    ``counts`` has a row per source and a column per set of words with equal
    counts, ``terms`` says how many words such a set has, and ``sizes`` is what
    each source's counts, raised by two each, add up to.
    """
    order = np.lexsort(counts[::-1])
    places = np.concatenate(([0], np.cumsum(terms[order])))
    columns = []
    for row, size in zip(counts[:, order], sizes):
        first = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
        values, which = np.unique(row[first], return_inverse=True)
        # Products may pass 64 bits, so each distinct count is worked out in Python.
        shares = np.array([1 + SHARE * (int(value) + 2) // size for value in values], np.int64)
        columns.append((places[first], shares[which]))
    found = np.zeros((len(counts), len(counts)), np.int64)
    for a, (starts, shares) in enumerate(columns):
        for b, (other_starts, other_shares) in enumerate(columns[:a]):
            cuts = np.union1d(starts, other_starts)
            p = shares[np.searchsorted(starts, cuts, "right") - 1]
            q = other_shares[np.searchsorted(other_starts, cuts, "right") - 1]
            found[a, b] = found[b, a] = ((p - q) ** 2 // (p + q)) @ np.diff(cuts, append=places[-1])
    return found


def _compare_block(block: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """All pairs of a language's sources over the words of one block."""
    sources = groups["source"].tolist()
    found = np.zeros((len(sources), len(sources)), np.int64)
    if len(block):
        sets, first = np.unique(block["word_set"].to_numpy(), return_index=True)
        counts = np.zeros((len(sources), len(sets)), np.int64)
        rows = block["source"].map({source: i for i, source in enumerate(sources)}).to_numpy()
        counts[rows, np.searchsorted(sets, block["word_set"].to_numpy())] = block["n"]
        found = compare_runs(counts, block["terms"].to_numpy()[first], groups["size"].tolist())
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    names = np.array(sources, object)
    return pd.DataFrame({"lang": groups["lang"].iloc[0], "source": names[a], "item": names[b], "value": found[a, b]})


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                      block_counts: int = BLOCK_COUNTS) -> DataFrame:
    """Compare the sources of each language with each other and with the language.

    A language keeps the terms that ``min_documents`` of its documents have.  A
    term's share in a source is its count plus two, out of all of them, in
    billionths; two shares diverge by their squared difference over their sum.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has each other source of the language as ``item`` and the
    divergence summed over all terms as ``value``; part ``term`` has the
    ``top_terms`` terms that the source uses most above the language's share.

    Null languages, sources and texts count as empty ones.  A source without
    terms is compared all the same, a language of one source has no pairs, and
    repeated rows count as often as they occur.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "divergence")
    per_term = term_counts(documents).groupBy("lang", "term").agg(
        F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"), F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
    per_term.where(F.col("docs") >= min_documents).drop("docs").write.parquet(f"{folder}/terms")
    terms = spark.read.schema("lang string, term string, counts array<struct<source:string,n:bigint>>, lang_n long").parquet(f"{folder}/terms")

    langs = terms.groupBy("lang").agg((F.count("*") * 2).alias("smoothing"), F.sum("lang_n").alias("lang_n"))
    used = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    groups = (_group(documents).select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", (F.coalesce("n", F.lit(0)) + F.coalesce("smoothing", F.lit(0))).alias("size"),
                      (F.col("lang_n") + F.col("smoothing")).alias("lang_size")))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.schema("lang string, source string, size long, lang_size long").parquet(f"{folder}/groups")

    # Words with equal counts everywhere form a set, which lies in one block.
    sets = terms.groupBy("lang", "counts").agg(F.count("*").alias("terms"))
    most_sources = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    blocks = 1 + terms.count() * most_sources // block_counts
    laid_out = (sets.select("*", F.monotonically_increasing_id().alias("word_set"), F.pmod(F.xxhash64("counts"), F.lit(blocks).cast("long")).alias("block"))
                .select("lang", "block", "word_set", "terms", F.explode("counts").alias("c")).select("lang", "block", "word_set", "terms", "c.*"))
    per_block = groups.select("lang", "source", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    pairs = (laid_out.groupBy("lang", "block").cogroup(per_block.groupBy("lang", "block"))
             .applyInPandas(_compare_block, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    share = "1 + (cast({} + 2 as decimal(20, 0)) * {}) div {}"
    shares = (terms.select("lang", "term", "lang_n", F.explode("counts").alias("c")).select("lang", "term", "lang_n", "c.*").join(groups, ["lang", "source"])
              .select("lang", "source", F.col("term").alias("item"), F.expr(share.format("n", SHARE, "size")).alias("p"),
                      F.expr(share.format("lang_n", SHARE, "lang_size")).alias("q")))
    above = shares.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.select("*", F.lit("pair").alias("part"), F.row_number().over(order).alias("rank")).select(columns)
            .unionByName(above.select("*", F.lit("term").alias("part"), F.row_number().over(order).alias("rank"))
                         .where(F.col("rank") <= top_terms).select(columns)))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergence of all sources among the documents of a folder of tables."""
    return source_divergence(read_table(spark, tables_dir, "documents"))

"""Quality rules: a log-likelihood ratio of hashed n-grams after simple counts.

Two multinomials over hashed byte trigrams are counted: one over the trusted
documents, one over all.  A document's score is the mean over its trigrams of
``log p(trusted) - log p(all)``, so length does not matter.  Text that is common
in the corpus but rare among trusted documents scores far below zero.  The
threshold is fixed, so a document's fate depends on the counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.grams import hashed_trigrams
from dockline.sources.tables import read_table

BUCKETS = 1 << 14
# Nats per trigram below which a document is rejected.  Junk lies at -1 and
# below; a language that is rarer among the trusted documents than in the
# corpus loses a few tenths.
MIN_SCORE = -0.5
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, score double, kept boolean")


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of words found twice or more in the text."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    windows = np.zeros(count, np.uint64)
    for i in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + (ids[i:i + count] ^ (ids[i:i + count] >> np.uint64(29)))
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(count, bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:count] += twice
    edges[window:] -= twice
    return int((np.cumsum(edges) > 0).sum())


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and repeated words of a text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = len(raw) - len(raw.translate(None, SPACES))
    return (len(words), len(text or "") - spaces, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def trigram_weights(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each bucket: trusted documents against all, smoothed by one.

    ``trusted`` has a column ``doc_id``; null ids match nothing.  Both counts
    cover every text in full.  Only one sum per bucket reaches the driver.
    Without any trusted text all weights are zero.
    """
    marks = trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct()
    # Ids grow with the corpus, so they are never broadcast, however few they are now.
    marked = documents.select("doc_id", "text").join(marks.hint("shuffle_merge"), F.col("doc_id") == F.col("trusted_id"), "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text, mark in zip(batch.column(0), batch.column(1)):
                own = hashed_trigrams(text.as_py(), BUCKETS)
                every += own
                if mark.as_py():
                    good += own
        held = np.nonzero(every)[0]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(every[held]), pa.array(good[held])], ["bucket", "n_all", "n_trusted"])

    sums = (marked.select("text", F.isnotnull("trusted_id").alias("trusted"))
            .mapInArrow(count, "bucket long, n_all long, n_trusted long")
            .groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_trusted").alias("n_trusted")).toPandas())
    counts = np.zeros((2, BUCKETS))
    counts[:, sums["bucket"].to_numpy(np.int64)] = sums[["n_trusted", "n_all"]].to_numpy(float).T
    if not counts[0].any():
        return np.zeros(BUCKETS)
    trusted_p, all_p = (counts + 1) / (counts.sum(axis=1, keepdims=True) + BUCKETS)
    return np.log(trusted_p) - np.log(all_p)


def verdict_column(text: Column, weights: np.ndarray, min_score: float = MIN_SCORE) -> Column:
    """A struct with the counts, the score and the verdict of each text."""

    @F.pandas_udf(VERDICT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                counts = base_counts(text)
                failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]
                grams = hashed_trigrams(text, BUCKETS)
                score = float(grams @ weights / max(1, grams.sum()))
                rows.append((*counts, failed, score, not failed and score >= min_score))
            yield pd.DataFrame(rows, columns=[field.split(" ")[0] for field in VERDICT.split(", ")])

    return judge(text)


def judge_documents(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Counts and verdict of every document, against the texts of trusted ones.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``kept`` and ``score``.  Null and empty texts have no words and fail.
    Repeated rows are judged alike.
    """
    judged = documents.select("doc_id", verdict_column(F.col("text"), trigram_weights(documents, trusted)).alias("verdict"))
    return judged.select("doc_id", *[f"verdict.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                                    "base_failed", "kept", "score")])


def keep_good_documents(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"))
    verdict = verdict_column(F.col("row.text"), trigram_weights(documents, trusted))
    return rows.select("row", verdict["kept"].alias("kept")).where("kept").select("row.*")


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all documents of a folder of tables."""
    return judge_documents(read_table(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir))

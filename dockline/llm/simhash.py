"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Fingerprints of 64 bits link when they differ in at most three.  Half of that
radius is one bit (rounded down), so every fingerprint emits its variants
within one bit, and fingerprints meet in a common variant.  The odd third bit
is met by leaving out one of three blocks of bits in turn: at least one of the
differing bits lies in some block, and the two others are met by the variants.

No group is compared pair by pair.  Variants that meet fix how far their
members can be apart, so a link from each member to one representative is
enough, and every group of equal variants has a proven bound (at most 254).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockline.llm.components import connected_components
from dockline.sources.tables import read_table
from dockline.workspace import checkpoint_root

SHINGLE_WORDS = 3
HASH_SEED = 42
# First bit and width of the blocks that are left out in turn.
BLOCKS = ((0, 22), (22, 21), (43, 21))
# Shingle hashes whose bits are counted at once.
HASH_CHUNK = 1 << 16
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    total = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, total)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, HASH_CHUNK):
        octets = hashes[start:start + HASH_CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column, in Arrow batches."""

    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text)


def _mask(start: int, width: int) -> int:
    value = ((1 << width) - 1) << start
    return value - (1 << 64) if value >> 63 else value


def _variants(prints: DataFrame) -> DataFrame:
    """Each fingerprint ``f`` under every variant ``w`` of its bits outside block ``g``."""
    keys = []
    for g, (start, width) in enumerate(BLOCKS):
        flips = [0] + [_mask(i, 1) for i in range(64) if not start <= i < start + width]
        outside = F.col("f").bitwiseAND(F.lit(~_mask(start, width)))
        keys.append(prints.select("f", F.lit(g).alias("g"), outside.alias("kept"),
                                  F.explode(F.array(*map(F.lit, flips))).alias("flip"))
                    .select("g", F.col("kept").bitwiseXOR(F.col("flip")).alias("w"), "f"))
    return keys[0].union(keys[1]).union(keys[2])


def _inside(values: list[list[int]]) -> Column:
    """The list of bit patterns that belongs to the block of the row."""
    lists = [F.array(*map(F.lit, v)) for v in values]
    return F.when(F.col("g") == 0, lists[0]).when(F.col("g") == 1, lists[1]).otherwise(lists[2])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``f`` up to three bits apart.

    Every pair within the distance is connected, directly or through others
    that are themselves within the distance of their neighbour.
    """
    met = Window.partitionBy("g", "w").orderBy("f")
    near = (_variants(prints)
            .select("g", "w", "f", F.lag("f").over(met).alias("before"), F.lead("f").over(met).alias("after"))
            .where("before is not null or after is not null"))
    masks = [_mask(*block) for block in BLOCKS]
    near = near.select("g", "w", "f", F.col("f").bitwiseAND(_inside([[m] for m in masks])[0]).alias("rest"))
    near = near.checkpoint()

    # Equal in the block left out: at most two bits apart.
    same = near.groupBy("g", "w", "rest").agg(F.collect_list("f").alias("all"), F.min("f").alias("f"))
    close = same.select(F.explode("all").alias("a"), F.col("f").alias("b"))

    # One bit apart in the block, at most two outside it.
    bits = [[_mask(i, 1) for i in range(start, start + width)] for start, width in BLOCKS]
    one = (same.select("g", "w", "rest", "f", F.explode(_inside(bits)).alias("bit"))
           .groupBy("g", "w", "bit", F.col("rest").bitwiseAND(F.bitwise_not("bit")).alias("rest"))
           .agg(F.min("f").alias("a"), F.max("f").alias("b")).select("a", "b"))

    # Equal outside the block: one side goes one bit, the other two, and they meet inside it.
    pairs = [[x | y for i, x in enumerate(own) for y in own[:i]] for own in bits]
    alike = Window.partitionBy("g", "w").orderBy("f")
    inner = (near.where(F.col("f").bitwiseXOR(F.col("rest")) == F.col("w"))
             .select("g", "w", "f", "rest", F.lag("f").over(alike).alias("before"), F.lead("f").over(alike).alias("after"))
             .where("before is not null or after is not null"))
    steps = [inner.select("g", "w", "f", F.lit(far).alias("far"), "rest", F.explode(_inside(flips)).alias("flip"))
             for far, flips in ((False, [[0] + own for own in bits]), (True, pairs))]
    within = (steps[0].union(steps[1])
              .groupBy("g", "w", F.col("rest").bitwiseXOR(F.col("flip")).alias("rest"))
              .agg(F.collect_list("f").alias("all"), F.min(F.when(~F.col("far"), F.col("f"))).alias("b"))
              .where("b is not null").select(F.explode("all").alias("a"), "b"))
    return close.union(one).union(within).where("a <> b").distinct()


def near_duplicate_groups(fingerprints: DataFrame) -> DataFrame:
    """The group of near-duplicates of each distinct fingerprint.

    ``fingerprints`` has a BIGINT column ``fingerprint``; the result has one
    row per distinct value with ``group_print``, the smallest fingerprint that
    it reaches through links, itself included.
    """
    prints = fingerprints.select(F.col("fingerprint").alias("f")).distinct()
    roots = connected_components(fingerprint_links(prints))
    return (prints.join(roots, prints["f"] == roots["node"], "left")
            .select(F.col("f").alias("fingerprint"), F.coalesce("root", "f").alias("group_print")))


def simhash_components(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` of the component.
    Null and wordless texts have fingerprint zero and link like any other.
    Repeated rows stay repeated.  Null ids are kept; a component of null ids
    only has a null ``component_id``.  Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    own = documents.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    groups = near_duplicate_groups(own)
    smallest = own.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    first = groups.join(smallest, "fingerprint").groupBy("group_print").agg(F.min("least").alias("component_id"))
    named = groups.join(first, "group_print").select("fingerprint", "component_id")
    return own.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each near-duplicate component: the one with the smallest id.

    All columns stay as they are.  Among equal ids the row with the smaller
    text hash stays, so reruns agree.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"),
                            fingerprint_column(documents["text"], shingle_words).alias("fingerprint"))
    narrow = rows.select("fingerprint", F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("content"))
    best = narrow.groupBy("fingerprint").agg(F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "content")).alias("best"))
    best = best.checkpoint()
    chosen = (near_duplicate_groups(best).join(best, "fingerprint")
              .groupBy("group_print").agg(F.min(F.struct("best", "fingerprint")).alias("first"))
              .select("first.best.doc_id", "first.best.content"))
    source = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"))
    hits = source.join(chosen, F.col("row.doc_id").eqNullSafe(chosen["doc_id"])
                       & (F.xxhash64("row.text") == chosen["content"]), "left_semi")
    nth = Window.partitionBy("row.doc_id", F.xxhash64("row.text")).orderBy(F.xxhash64("row"))
    return hits.withColumn("nth", F.row_number().over(nth)).where("nth = 1").select("row.*")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash components of all documents of a folder of tables."""
    return simhash_components(read_table(spark, tables_dir, "documents"))

"""Pack token sequences by power-of-two decomposition.

A document is cut into pieces whose lengths are powers of two: as many of the
full sequence length as fit, then one for each binary digit of the rest.  A
piece is a sequence of its own, and sequences of equal length form a bucket.
So no sequence crosses documents and none needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockline.llm.running import add_running_totals, hash_piece
from dockline.llm.tokens import TextEncoder, tokenizer_spec
from dockline.sources.tables import read_table
from dockline.workspace import checkpoint_root

SEQUENCE_TOKENS = 1024
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"
# Bytes of ids handed to Spark at once.
BATCH_BYTES = 8 << 20


def binary_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Powers of two that sum up to ``tokens``, longest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def in_file_order(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with their place in the files they are read from: ``file`` and ``row``.

    Spark numbers the files that it writes in sorted order.  Rows that come from
    no file all have the same place.
    """
    if not documents.inputFiles():
        return documents.select("doc_id", "text", F.lit(0).cast("long").alias("file"), F.lit(0).cast("long").alias("row"))
    number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    return documents.select("doc_id", "text", F.coalesce(number, F.lit(0)).alias("file"), F.col("_metadata.row_index").alias("row"))


def pack_documents(documents: DataFrame, spec: str, longest: int = SEQUENCE_TOKENS, end_id: int = END_ID, placed: bool = False) -> DataFrame:
    """Cut every document into power-of-two pieces of token ids.

    Returns ``doc_id``, ``start`` (ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit) and ``doc_tokens`` (all ids, with the end
    id).  Null and empty texts give the end id alone.  Repeated rows give
    repeated pieces.  ``longest`` must be a power of two.  With ``placed`` the
    pieces keep the columns ``file`` and ``row`` of ``in_file_order``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(spec)
    end = end_id.to_bytes(4, "little")
    place = ["file", "row"] * placed
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                        *((name, pa.int64()) for name in place)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rows, size = TextEncoder.of(shared.value), [], 0
        for batch in batches:
            keys = zip(*(column.to_pylist() for column in (batch.column(0), *batch.columns[2:])))
            for (doc_id, *where), ids in zip(keys, encoder.encode(text.as_py() for text in batch.column(1))):
                ids, start = ids + end, 0
                for length in binary_lengths(len(ids) // 4, longest):
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, *where))
                    start += length
                size += len(ids)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    columns = "doc_id long, start long, length long, ids binary, doc_tokens long" + "".join(f", {name} long" for name in place)
    return documents.select("doc_id", "text", *place).mapInArrow(cut, columns)


def number_sequences(pieces: DataFrame) -> DataFrame:
    """Number the sequences bucket by bucket, longest first.

    Inside a bucket they keep the order of the documents' files if the pieces
    have ``file`` and ``row``, which go; else their order is hashed.

    Adds ``sequence_id`` (from 0, gapless) and ``offset``, which is 0 as a piece
    fills its sequence.  ``pieces`` is read more than once, so pass stored rows.
    """
    if "file" in pieces.columns:
        part, order, columns = "file", ["row", "doc_id", "start"], [c for c in pieces.columns if c not in ("file", "row")]
        keyed = pieces.select("*", F.lit(1).alias("one"))
    else:
        part, order, columns = "hash_piece", ["order_hash"], pieces.columns
        keyed = pieces.select("*", F.xxhash64(*columns).alias("order_hash"), F.lit(1).alias("one")).withColumn("hash_piece", hash_piece("order_hash"))
    ranked = add_running_totals(keyed, ["length"], part, order, {"nth": "one"})
    longer = Window.partitionBy(F.lit(0)).orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = pieces.groupBy("length").count().select(F.col("length").alias("bucket"), F.coalesce(F.sum("count").over(longer), F.lit(0)).alias("before"))
    return (ranked.join(F.broadcast(buckets), F.col("length") == F.col("bucket"))
            .select(*columns, (F.col("before") + F.col("nth")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents of a folder of tables as packed pieces, with a checksum in place of the ids."""
    checkpoint_root(spark)
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_spec(TOKENIZER))
    return number_sequences(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens").checkpoint())

"""The chained corpus stages on small folders of tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from dockline.llm.packing import TOKENIZER
from dockline.llm.tokens import TextEncoder, tokenizer_spec

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _run(spark, folder, documents):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 40, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder)


def test_decisions_of_every_stage_take_effect(spark, scratch_dir):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(150)) for _ in range(40)]
    # A made-up credential in one text.
    texts[4] += ' password = "hunter22"'
    rows = [(i, text, "en", "web" if i % 3 else None, len(text)) for i, text in enumerate(texts)]
    copies = [(100 + i, texts[i], "en", "copies", 1) for i in range(10)]
    odd = [(200, None, None, None, None), (201, "", "en", "web", 0), (202, "too short", "en", "web", 9), (None, None, None, None, None), rows[7]]
    pieces = _run(spark, scratch_dir, rows + copies + odd).collect()
    numbered = sorted(pieces, key=lambda piece: piece.sequence_id)
    assert [piece.sequence_id for piece in numbered] == list(range(len(pieces))) and not any(piece.offset for piece in pieces)
    assert [piece.length for piece in numbered] == sorted((piece.length for piece in pieces), reverse=True)
    found = {}
    for piece in pieces:
        assert len(piece.ids) == 4 * piece.length and piece.length & (piece.length - 1) == 0
        found.setdefault((piece.doc_id, piece.doc_tokens), {})[piece.start] = bytes(piece.ids)
    assert found and {doc_id for doc_id, _ in found} <= set(range(40))
    encoder = TextEncoder.of(tokenizer_spec(TOKENIZER))
    masked = [text.replace('password = "hunter22', "[assign]") for text in texts]
    for (doc_id, tokens), parts in found.items():
        ids = b"".join(parts[start] for start in sorted(parts))
        assert len(ids) == 4 * tokens and ids == next(encoder.encode([masked[doc_id]])) + bytes(4)


def test_stages_keep_the_columns_and_take_empty_tables(spark, scratch_dir):
    assert _run(spark, scratch_dir, []).count() == 0
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet").withColumn("row", F.lit(1))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch_dir).columns == docs.columns, name


def test_packed_sequences_keep_the_order_of_the_mix(spark, scratch_dir):
    rng = random.Random(9)
    # Texts of one length in tokens, so that all first pieces share a bucket; the small source is read three times.
    rows = [(i, " ".join(rng.choice(["the", "of", "and", "to"]) for _ in range(100)), "en", "abc"[i % 10 // 8 + i % 10 // 9], 1) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    corpus_pipeline.mix_sources(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/mixed")
    mixed = spark.read.parquet(f"{scratch_dir}/mixed")
    files = {r.name: r.ids for r in mixed.groupBy(F.col("_metadata.file_name").alias("name")).agg(
        F.array_sort(F.collect_list(F.struct("_metadata.row_index", "doc_id"))).alias("ids")).collect()}
    order = [row.doc_id for name in sorted(files) for row in files[name]]
    pieces = corpus_pipeline.pack_sequences(spark, mixed, scratch_dir)
    assert "file" not in pieces.columns and "row" not in pieces.columns
    longest = pieces.where("start = 0").orderBy("sequence_id").collect()
    assert len({piece.length for piece in longest}) == 1 and [piece.doc_id for piece in longest] == order
    copies = [i for i in range(len(order) - 1) if order[i] == order[i + 1]]
    assert len(order) > len(set(order)) and not copies
    source = {row[0]: row[3] for row in rows}
    whole = {name: sum(source[i] == name for i in order) / len(order) for name in "abc"}
    for start in range(0, len(order) - 100, 100):
        stretch = [source[i] for i in order[start:start + 100]]
        assert all(abs(stretch.count(name) / 100 - whole[name]) < 0.1 for name in "abc")

"""From raw documents to packed training sequences, in five stages.

Quality rules drop junk, near-duplicates leave one document each, secrets are
masked, sources are mixed to their target weights, and what is left is cut into
token sequences.  Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm import mixing, packing, quality_rules, secrets, simhash, tokens
from dockline.sources.tables import read_table
from dockline.workspace import run_folder


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, against those labelled as good."""
    return quality_rules.keep_good_documents(docs, quality_rules.trusted_documents(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` brought up to date."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences whose lengths are powers of two, numbered bucket by bucket in the order of the mix."""
    path = f"{run_folder(spark, 'packing')}/pieces"
    packing.pack_documents(packing.in_file_order(docs), tokens.tokenizer_spec(packing.TOKENIZER), placed=True).write.parquet(path)
    return packing.number_sequences(spark.read.parquet(path))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

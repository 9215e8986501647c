"""Consistent hashing with virtual nodes and bounded loads.

Shards own virtual nodes on a ring of 64-bit hashes, and a row belongs to the
first node at or after its own hash.  Every shard has a row limit.  Rows that
find it full go on clockwise to the next shard with room.  The limits add up to
the row count, so shard counts differ by one row at most, while most rows stay
where plain consistent hashing puts them.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.running import add_running_totals
from dockline.sources.tables import read_table

SHARDS = 24
NODES_PER_SHARD = 128


def ring_nodes(shards: int, nodes_per_shard: int = NODES_PER_SHARD) -> list[tuple[int, int]]:
    """The virtual nodes as (position, shard), clockwise; a new shard only adds nodes."""
    at = lambda shard, node: xxhash.xxh64_intdigest(f"{shard}/{node}") - (1 << 63)
    return sorted((at(shard, node), shard) for shard in range(shards) for node in range(nodes_per_shard))


def fill_shards(nodes: list[tuple[int, int]], rows: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Spread the rows of each node's arc over shards with room.

    Returns (arc, first rank, end rank, shard, first slot) with one or more
    entries for each arc that has rows.  First every shard takes what its own
    arcs bring, up to its limit; then what is left over goes clockwise.
    """
    total = sum(rows)
    limit = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, left, plan = [0] * shards, [], []

    def take(arc: int, rank: int, shard: int) -> int:
        count = min(rows[arc] - rank, limit[shard] - used[shard])
        if count:
            plan.append((arc, rank, rank + count, shard, used[shard]))
            used[shard] += count
        return rank + count

    for arc, (_, shard) in enumerate(nodes):
        left.append(take(arc, 0, shard))
    for arc, rank in enumerate(left):
        step = arc
        while rank < rows[arc]:
            step = (step + 1) % len(nodes)
            rank = take(arc, rank, nodes[step][1])
    return plan


def shard_rows(keyed: DataFrame, shards: int = SHARDS, nodes_per_shard: int = NODES_PER_SHARD) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in the shard) to rows with a BIGINT ``position``.

    Only the row counts of the ring's arcs reach the driver: one number for
    each virtual node, however many rows there are.
    """
    spark = keyed.sparkSession
    nodes = ring_nodes(shards, nodes_per_shard)
    ends = [position for position, _ in nodes]
    # The ring is cut into equal sectors; a row searches only the nodes of its sector.
    sectors = 1 << 10
    reach = [[] for _ in range(sectors)]
    for arc, end in enumerate(ends):
        start = ends[arc - 1] + 1 if arc else -(1 << 63)
        for sector in range((start >> 54) + 512, (end >> 54) + 513):
            reach[sector].append((arc, start, end))
    for sector in range((ends[-1] >> 54) + 512, sectors):
        reach[sector].append((0, ends[-1] + 1, (1 << 63) - 1))
    arcs = spark.createDataFrame([(sector, *arc) for sector, own in enumerate(reach) for arc in own],
                                 "sector int, arc int, arc_from long, arc_to long")
    sector = F.shiftright("position", 54).cast("int") + 512
    placed = (keyed.join(F.broadcast(arcs), (sector == F.col("sector")) & F.col("position").between(F.col("arc_from"), F.col("arc_to")))
              .drop("sector", "arc_from", "arc_to"))
    counts = dict(map(tuple, placed.groupBy("arc").count().collect()))
    plan = spark.createDataFrame(fill_shards(nodes, [counts.get(arc, 0) for arc in range(len(nodes))], shards),
                                 "of_arc int, rank_from long, rank_to long, shard int, slot_from long")
    ranked = add_running_totals(placed.withColumn("one", F.lit(1)).withColumn("piece", F.lit(0)), ["arc"], "piece",
                                ["position", *[c for c in keyed.columns if c != "position"]], {"rank": "one"})
    return (ranked.join(F.broadcast(plan), (F.col("arc") == F.col("of_arc")) & (F.col("rank") >= F.col("rank_from")) & (F.col("rank") < F.col("rank_to")))
            .select(*keyed.columns, "shard", (F.col("slot_from") + F.col("rank") - F.col("rank_from")).alias("slot")))


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard and slot of every document.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the
    text plus 8), ``text_crc32``, ``law`` (``rows``: shard counts differ by one
    at most), ``shard``, ``slot`` and ``grown_shard`` (null, as bounded loads
    may move other rows when a shard is added).  A null text counts as empty.
    The hash covers id and text, so a repeated id does not fill one arc.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("position"), "doc_id",
                             (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(keyed, shards).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                            F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of all documents of a folder of tables."""
    return shard_documents(read_table(spark, tables_dir, "documents"))

"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.workspace import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two BIGINT columns ``a`` and ``b``; the result has ``node``
    and ``root``.  Nodes without a link to another node are absent.  Each
    round hangs the larger neighbours of every node under its smallest one
    (large star), then the smaller ones (small star), until all trees are
    stars (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014).  Rounds are cut with ``checkpoint()`` in the shared folder, so a
    lost executor costs no more than one round.
    """
    checkpoint_root(links.sparkSession)
    tree = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    tree = tree.distinct().checkpoint()
    state = None
    while (now := tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        tree = _small_star(_large_star(tree)).checkpoint()
    return tree.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _large_star(tree: DataFrame) -> DataFrame:
    both = tree.union(tree.select("b", "a")).toDF("u", "v")
    lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.join(lowest, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(tree: DataFrame) -> DataFrame:
    lowest = tree.groupBy("a").agg(F.min("b").alias("m"))
    moved = tree.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(lowest.select("a", F.col("m").alias("b"))).distinct()

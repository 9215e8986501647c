"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is then filed under a
leaf.  A query walks the tree best bin first: a priority queue holds the nodes
seen so far, and the most similar one is opened next.  How many leaves a query
visits is calibrated: a sample of queries is compared with all vectors, and the
visits widen until the leaves hold the wanted share of the true neighbours.

Equal vectors are filed once, with their smallest ids: only those can be among
the nearest, as ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockline.sources.tables import read_table
from dockline.workspace import checkpoint_root

NEIGHBOURS = 5
# Bounds of the samples that the tree and the number of visits are fitted on.
TREE_SAMPLE = 20_000
CALIBRATION_QUERIES = 200
WANTED_RECALL = 0.97
BRANCHES = 8
LEAF_SAMPLE = 80
# Vectors and queries that one task compares at once.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048
QUERY_STRIDE = 50


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


@dataclass
class VectorTree:
    """Nodes by number, the root first: centres of the children and their numbers, or a leaf's number."""

    centres: list[np.ndarray | None] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray) -> VectorTree:
        tree = cls()
        tree._grow(_unit(sample), np.random.default_rng(7))
        return tree

    def _grow(self, x: np.ndarray, random: np.random.Generator) -> int:
        node = len(self.leaf)
        self.centres.append(None)
        self.children.append([])
        self.leaf.append(-1)
        if len(x) > LEAF_SAMPLE:
            centres = x[random.choice(len(x), BRANCHES, replace=False)]
            for _ in range(12):
                nearest = (x @ centres.T).argmax(axis=1)
                sums = np.stack([x[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i] for i in range(BRANCHES)])
                centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-300)
            nearest = (x @ centres.T).argmax(axis=1)
            held = [i for i in range(BRANCHES) if (nearest == i).any()]
            if len(held) > 1:
                self.centres[node] = centres[held]
                self.children[node] = [self._grow(x[nearest == i], random) for i in held]
                return node
        self.leaf[node] = self.leaves
        self.leaves += 1
        return node

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: always the most similar child."""
        x, result, open_nodes = _unit(vectors), np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if self.leaf[node] >= 0:
                result[rows] = self.leaf[node]
            elif len(rows):
                nearest = (x[rows] @ self.centres[node].T).argmax(axis=1)
                open_nodes += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return result

    def visit(self, query: np.ndarray, visits: int, filled: np.ndarray, least: int) -> list[int]:
        """Leaves in the order of the walk: ``visits`` of them, and more until they hold ``least`` vectors."""
        q, queue, order, seen = _unit(query[None])[0], [(0.0, 0)], [], 0
        while queue and (len(order) < visits or seen < least):
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                order.append(self.leaf[node])
                seen += filled[self.leaf[node]]
            else:
                for likeness, child in zip(self.centres[node] @ q, self.children[node]):
                    heapq.heappush(queue, (-float(likeness), child))
        return order


def _nearest(queries: np.ndarray, vectors: np.ndarray, ids: list, count: int) -> list[list[tuple[float, int]]]:
    """For each query the ``count`` most similar (cosine, id), ties to smaller ids.

    A matrix product finds who can be among them; their cosines are then
    computed pair by pair, so that equal vectors score equally everywhere.
    """
    q, v, found = _unit(queries), _unit(vectors), []
    for start in range(0, len(q), 256):
        rough = q[start:start + 256] @ v.T
        place = max(0, rough.shape[1] - count)
        floor = np.partition(rough, place, axis=1)[:, place] - 1e-9
        for one, likeness, low in zip(q[start:start + 256], rough, floor):
            near = np.nonzero(likeness >= low)[0]
            scores = (v[near] * one).sum(axis=1)
            found.append(sorted(((float(s), int(i)) for s, n in zip(scores, near) for i in ids[n]), key=lambda x: (-x[0], x[1]))[:count])
    return found


def distinct_vectors(embeddings: DataFrame, keep: int) -> DataFrame:
    """Usable vectors once each: ``embedding`` and ``ids``, the ``keep`` smallest ids that have it."""
    usable = embeddings.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    nth = F.dense_rank().over(Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id"))
    return (usable.withColumn("nth", nth).where(F.col("nth") <= keep)
            .groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")))


def nearest_neighbours(embeddings: DataFrame, is_query: str, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest other vectors of every query, by cosine.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``is_query`` is an SQL
    condition on ``vec_id``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``.  Ties go to smaller ids.  With fewer candidates
    than asked for, all are returned.  Repeated rows count once, and no row of the
    query's own id is its neighbour.  Vectors that are null, zero, or hold null
    or non-finite numbers take no part, nor do those whose length is not the
    most frequent one.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    kind = embeddings.schema["embedding"].dataType.simpleString()
    keep = neighbours + 1
    vectors = distinct_vectors(embeddings, keep).checkpoint()
    width = vectors.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("embedding") == width["width"])
    spread = vectors.orderBy(F.xxhash64("embedding"), "ids")
    tree = VectorTree.fit(np.array([row[0] for row in spread.select("embedding").limit(TREE_SAMPLE).toLocalIterator()]))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.file(np.stack(batch["embedding"])))

    filed = vectors.mapInPandas(file, f"embedding {kind}, ids array<long>, leaf long").checkpoint()
    filled = np.zeros(tree.leaves, np.int64)
    for leaf, count in filed.groupBy("leaf").agg(F.sum(F.size("ids"))).collect():
        filled[leaf] = count
    asked = (embeddings.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
             .join(filed.select("embedding", F.col("ids")[0].alias("query")), "embedding").dropDuplicates(["query_id", "query"]))
    queries = asked.select("query", "embedding").dropDuplicates(["query"]).checkpoint()
    visits = calibrated_visits(filed, queries, tree, filled, keep)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=[tree.visit(np.array(q), visits, filled, keep) for q in batch["embedding"]])

    walks = (queries.mapInPandas(walk, f"query long, embedding {kind}, leaf array<long>")
             .select("query", "embedding", F.explode("leaf").alias("leaf")).checkpoint())
    # Large leaves are cut into blocks of vectors and of queries, and each pair of blocks is one group.
    blocks = (filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("vector_blocks"))
              .join(walks.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks")), "leaf"))
    held = (filed.join(F.broadcast(blocks), "leaf")
            .select("leaf", "embedding", "ids", F.pmod(F.xxhash64("embedding"), "vector_blocks").alias("vector_block"),
                    F.explode(F.expr("sequence(0L, query_blocks - 1)")).alias("query_block")))
    sought = (walks.join(F.broadcast(blocks), "leaf")
              .select("leaf", "query", "embedding", F.pmod(F.xxhash64("query"), "query_blocks").alias("query_block"),
                      F.explode(F.expr("sequence(0L, vector_blocks - 1)")).alias("vector_block")))

    def compare(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(own) and len(others):
            best = _nearest(np.stack(own["embedding"]), np.stack(others["embedding"]), list(others["ids"]), keep)
            rows = [(query, score, vec_id) for query, found in zip(own["query"], best) for score, vec_id in found]
        return pd.DataFrame(rows, columns=["query", "score", "vec_id"])

    keys = ["leaf", "query_block", "vector_block"]
    found = sought.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(compare, "query long, score double, vec_id long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    best = (found.withColumn("place", place).where(F.col("place") <= keep).groupBy("query")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))), lambda x: F.struct(x["vec_id"], x["score"])).alias("best")))
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, neighbours)
    return (asked.select("query", "query_id").join(best, "query").select("query_id", F.posexplode(others).alias("place", "near"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score"))


def calibrated_visits(filed: DataFrame, queries: DataFrame, tree: VectorTree, filled: np.ndarray, keep: int) -> int:
    """The fewest leaf visits that find the wanted share of a query sample's true neighbours."""
    sample = queries.orderBy(F.xxhash64("query"), "query").limit(CALIBRATION_QUERIES).toPandas()
    if not len(sample):
        return 1
    asked = np.stack(sample["embedding"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                best = _nearest(asked, np.stack(batch["embedding"]), [[row] for row in range(len(batch))], keep)
                yield pd.DataFrame([(query, score, int(batch["leaf"].iloc[row])) for query, found in enumerate(best) for score, row in found],
                                   columns=["query", "score", "leaf"])

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "leaf"))
    true = (filed.select("embedding", "leaf").mapInPandas(compare, "query int, score double, leaf long")
            .withColumn("place", place).where(F.col("place") <= keep).toPandas())
    walks = [tree.visit(query, tree.leaves, filled, 0) for query in asked]
    steps = np.array([walks[query].index(leaf) + 1 for query, leaf in zip(true["query"], true["leaf"])])
    visits = 1
    while (steps <= visits).mean() < WANTED_RECALL:
        visits += 1
    return visits


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest neighbours of every fiftieth id among all embeddings of a folder of tables."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), f"vec_id % {QUERY_STRIDE} = 0")

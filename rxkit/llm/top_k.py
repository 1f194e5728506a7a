"""Exact search for the vectors with the largest inner products.

Vectors are dealt to shards, and each shard becomes a ball tree: every node knows the
centre and radius of its vectors, which bound the inner product that a query can
reach there.  A query takes the nodes of a tree by falling bound and stops once the
bound lies below its current k-th best score.  Blocks of queries first search one
shard each; the k-th scores found there go along to all other shards, where most
nodes are then ruled out at once.  Each tree goes to one task, which the blocks then
pass one after another.

Components are turned into integers first, so scores and ties are exact.

Defined results for odd input: vectors that are null or hold null or non-finite
components take no part, nor do rows without ``vec_id``; of rows that share a
``vec_id`` the largest vector counts; vectors meet only those of the same length; an
empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxkit.sinks.workspace import stored
from rxkit.sources.tables import load_table

VECTORS_PER_SHARD = 20_000
QUERIES_PER_BLOCK = 256


class BallTree:
    """Nodes in depth-first order, so that each one's vectors lie together."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 128):
        order = np.arange(len(ids))
        nodes: list[list[int]] = []  # first row, end row, left child, right child (-1: leaf)

        def split(a: int, b: int) -> int:
            node = len(nodes)
            nodes.append([a, b, -1, -1])
            rows = vectors[order[a:b]]
            if b - a > leaf:
                # Cut halfway along the line from a far vector to the one farthest from it.
                far = rows[((rows - rows.mean(axis=0)) ** 2).sum(axis=1).argmax()]
                other = rows[((rows - far) ** 2).sum(axis=1).argmax()]
                along = rows @ (other - far)
                order[a:b] = order[a:b][np.argsort(along, kind="stable")]
                middle = (a + b) // 2
                nodes[node][2:] = split(a, middle), split(middle, b)
            return node

        vectors = vectors.astype(np.float64)
        split(0, len(ids))
        self.ids, self.nodes = ids[order], nodes
        self.vectors = vectors[order].astype(np.int64)
        self.centre = np.array([vectors[order[a:b]].mean(axis=0) for a, b, *_ in nodes])
        self.radius = np.array(
            [np.sqrt(((vectors[order[a:b]] - c) ** 2).sum(axis=1).max()) for (a, b, *_), c in zip(nodes, self.centre, strict=True)]
        )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """``query, vector, score`` of each query's best ``k`` here that reach ``least``."""
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        bounds = queries @ self.centre.T + lengths[:, None] * self.radius
        bounds += 1 + 1e-9 * np.abs(bounds)  # rounding never rules out a node
        for query_id, query, bound, floor in zip(query_ids.tolist(), queries, bounds, least.tolist(), strict=True):
            best: list[tuple[int, int]] = []  # the worst of the best k first: (score, -id)
            nodes = [(-bound[0], 0)]
            while nodes and -nodes[0][0] >= floor:
                a, b, left, right = self.nodes[heapq.heappop(nodes)[1]]
                if left >= 0:
                    for child in (left, right):
                        heapq.heappush(nodes, (-bound[child], child))
                    continue
                scores = self.vectors[a:b] @ query
                for row in np.flatnonzero((scores >= floor) & (self.ids[a:b] != query_id)):
                    entry = (int(scores[row]), -int(self.ids[a + row]))
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
                if len(best) == k:
                    floor = max(floor, best[0][0])
            for score, negative_id in best:
                yield query_id, -negative_id, score


def whole_vectors(rows: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, vector``: the usable vectors with components ``floor(scale * x)``."""
    usable = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    return (
        rows.where(F.col("vec_id").isNotNull() & usable)
        .select(
            F.col("vec_id").cast("long"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
        )
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def exact_top_k(rows: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best among all other rows, ties to the smaller id."""
    spark = rows.sparkSession
    vectors = stored(spark, whole_vectors(rows), "vectors")
    width = F.size("vector").alias("width")
    shards = vectors.count() // VECTORS_PER_SHARD + 1
    queries = vectors.where(is_query)
    blocks = queries.count() // QUERIES_PER_BLOCK + 1

    def matrix(column: pd.Series) -> np.ndarray:
        return np.array(column.tolist(), np.int64).reshape(len(column), -1)

    def plant(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        tree = BallTree(group["vec_id"].to_numpy(), matrix(group["vector"]))
        return pd.DataFrame({"width": [key[0]], "shard": [key[1]], "tree": [pickle.dumps(tree)]})

    def bundle(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        block = (group["vec_id"].to_numpy(), matrix(group["vector"]))
        return pd.DataFrame({"width": [key[0]], "block": [key[1]], "queries": [pickle.dumps(block)]})

    number = F.xxhash64("vec_id")
    trees = vectors.groupBy(width, F.pmod(number, F.lit(shards)).alias("shard")).applyInPandas(
        plant, "width int, shard long, tree binary"
    )
    trees = stored(spark, trees, "ball-trees")
    bundles = queries.groupBy(width, F.pmod(number, F.lit(blocks)).alias("block")).applyInPandas(
        bundle, "width int, block long, queries binary"
    )
    bundles = stored(spark, bundles, "query-blocks")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, tree = None, None
        for batch in batches:
            for row in batch.itertuples():
                if row.tree is not None:
                    place, tree = (row.width, row.shard), pickle.loads(row.tree)
                    continue
                if place != (row.width, row.shard):
                    continue  # the shard has no vectors of this length
                ids, block = pickle.loads(row.queries)
                least = np.full(len(ids), np.iinfo(np.int64).min)
                if row.known is not None:
                    known = {x["query_id"]: x["least"] for x in row.known}
                    least = np.array([known.get(i, m) for i, m in zip(ids.tolist(), least.tolist(), strict=True)])
                found = tree.search(ids, block, least, k)
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).assign(block=row.block, width=row.width)

    result = "query_id long, vec_id long, score long, block long, width int"
    none = F.lit(None).cast("array<struct<query_id:long,least:long>>")
    no_block = trees.withColumns({"block": F.lit(-1).cast("long"), "queries": F.lit(None).cast("binary"), "known": none})

    def visit(asking: DataFrame) -> DataFrame:
        both = no_block.unionByName(asking.withColumn("tree", F.lit(None).cast("binary")))
        in_turn = both.repartition("width", "shard").sortWithinPartitions("width", "shard", F.col("tree").isNull())
        return in_turn.mapInPandas(search, result)

    home = bundles.withColumns({"shard": F.pmod("block", F.lit(shards)), "known": none})
    first = stored(spark, visit(home), "first-scores")
    # A query with k scores already has a k-th one that the final k-th can't fall below.
    reached = first.groupBy("width", "block", "query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    known = reached.where(F.col("n") >= k).groupBy("width", "block").agg(F.collect_list(F.struct("query_id", "least")).alias("known"))
    others = bundles.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(
        F.col("shard") != F.pmod("block", F.lit(shards))
    )
    rest = visit(others.join(known, ["width", "block"], "left"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        first.union(rest)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def exact_top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth vector (by ``vec_id``) among all vectors."""
    return exact_top_k(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)

"""Exact search for the largest inner products, with KD-trees per shard.

Every shard of the vectors has a tree of median splits with tight bounding
boxes. A query walks the boxes from the one with the greatest possible product
on, and stops when no box can beat its k-th best so far. What a query finds in
its home shard is the mark it takes to all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutyrisk.llm.vector_dedup import finite, matrix
from dutyrisk.sources.sinks import Staging, checkpoint_root


class BoxTree:
    """Median splits of a set of points along the widest side of each box."""

    def __init__(self, points: np.ndarray, leaf_rows: int):
        self.points, self.rows, self.children = points, [], []
        low, high, waiting = [], [], [np.arange(len(points))]
        while len(self.rows) < len(waiting):  # nodes are numbered as they are cut off
            rows = waiting[len(self.rows)]
            inside = points[rows]
            low.append(inside.min(axis=0))
            high.append(inside.max(axis=0))
            self.rows.append(rows)
            if len(rows) <= leaf_rows:
                self.children.append(())
                continue
            by_side = np.argsort(inside[:, np.argmax(high[-1] - low[-1])], kind="stable")
            self.children.append((len(waiting), len(waiting) + 1))
            waiting += np.split(rows[by_side], [len(rows) // 2])
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The greatest product each query can have with a point of each box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, own: int, k: int, mark: float):
        """Ids and products of the k best points from ``mark`` on, ties to smaller ids."""
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= mark:
            node = heapq.heappop(heap)[1]
            for child in self.children[node]:
                heapq.heappush(heap, (-bounds[child], child))
            if self.children[node]:
                continue
            rows = self.rows[node]
            products = self.points[rows] @ query
            good = (products >= mark) & (ids[rows] != own)
            if good.any():
                best, best_ids = np.concatenate([best, products[good]]), np.concatenate([best_ids, ids[rows[good]]])
                first = np.lexsort((best_ids, -best))[:k]
                best, best_ids = best[first], best_ids[first]
                if len(best) == k:
                    mark = max(mark, best[-1])
        return best_ids, best


def search_shard(rows: pa.Table, k: int, leaf_rows: int) -> pa.Table:
    """The best points of one shard for one block of queries."""
    asks = rows["mark"].is_valid().to_numpy()
    ids, numbers = rows["id"].to_numpy(), matrix(rows["vector"])
    found = []
    if asks.any() and not asks.all():
        tree, points = BoxTree(numbers[~asks], leaf_rows), ids[~asks]
        marks = rows["mark"].filter(pa.array(asks)).to_numpy()
        queries = numbers[asks]
        for own, query, bounds, mark in zip(ids[asks].tolist(), queries, tree.bounds(queries), marks):
            near, products = tree.search(query, bounds, points, own, k, mark)
            found.append((np.full(len(near), own), near, products.astype(np.int64)))
    parts = zip(*found) if found else ([np.empty(0, np.int64)],) * 3
    return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, parts))))


def top_products(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    scale: float = 64.0,
    shard_rows: int = 8192,
    query_rows: int = 4096,
    leaf_rows: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each query, the ``k`` vectors with the largest integer inner product.

    Each component x of both sides becomes floor(``scale`` * x). Returns
    ``query_id``, ``rank`` (from 1), the id column and ``score``; ties go to
    the smaller id, and fewer than ``k`` rows come back if there are no more.
    Vectors that bear the query's own id are left out.

    Vectors that are null or empty or hold null or non-finite numbers take no
    part, nor do rows without an id; only vectors as long as the query are
    compared. A vector that is repeated under one id is one candidate for each
    distinct content; repeated queries are answered once. Other columns are
    ignored and an empty side gives no rows.

    A task holds one shard and one block of queries. Products are summed in
    double precision, which is exact for whole numbers below 2**53.
    """
    spark = vectors.sparkSession
    staging = Staging(spark, checkpoint_root(spark))

    def whole(df: DataFrame) -> DataFrame:
        numbers = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
        return (
            df.where(F.col(id_col).isNotNull() & finite(vector_col))
            .select(F.col(id_col).cast("long").alias("id"), numbers.alias("vector"))
            .distinct().withColumn("width", F.size("vector"))
        )

    points = staging.stage(whole(vectors), "points")
    asked = staging.stage(whole(queries), "queries")
    shards = max(1, -(-points.count() // shard_rows))
    blocks = max(1, -(-asked.count() // query_rows))
    points = points.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    asked = asked.withColumn("home", F.pmod(F.xxhash64("id"), F.lit(shards))).withColumn(
        "block", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(blocks)))
    to_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))).alias("block")

    def search(asked: DataFrame, name: str) -> DataFrame:
        columns = ["width", "shard", "block", "id", "vector", "mark"]
        both = points.select("*", to_blocks).withColumn("mark", F.lit(None).cast("double")).select(columns)
        return staging.stage(
            both.union(asked.select(columns)).groupBy("width", "shard", "block").applyInArrow(
                lambda rows: search_shard(rows, k, leaf_rows), "query_id long, id long, score long"), name)

    found = search(asked.withColumn("shard", F.col("home")).withColumn("mark", F.lit(float("-inf"))), "home")
    if shards > 1:
        marks = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
        elsewhere = (
            asked.join(marks.withColumnRenamed("query_id", "id"), "id", "left")
            .withColumn("mark", F.coalesce(F.col("kth").cast("double"), F.lit(float("-inf"))))
            .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1))))
            .where("shard != home")
        )
        found = found.union(search(elsewhere, "elsewhere"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")

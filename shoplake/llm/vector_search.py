"""Exact top-k inner-product search with ball trees, one tree per shard of the vectors.

Each shard builds a small ball tree. A ball's inner products with a query q are at most
``q . centre + |q| * radius``. A query enters the ball with the higher bound first, and skips
every ball, with all balls inside it, whose bound is below its k-th best score. A first pass
over one shard per query gives a k-th score that all other shards start from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplake.operators.joins import materialize_counted

SHARD_ROWS = 16_384   # vectors of one tree
BLOCK_ROWS = 16_384   # queries that one task holds, about
QUERY_ROWS = 2_048    # queries searched together
LEAF_ROWS = 256

_FOUND = StructType([StructField("query_id", LongType()), StructField("vec_id", LongType()),
                     StructField("score", LongType())])


class BallTree:
    """Nested balls around neighbouring vectors, split at the median of the widest axis."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.nodes = ids, vectors, []
        self._add(np.arange(len(ids)))
        self.centres = np.stack([centre for centre, *_ in self.nodes])
        self.radii = np.array([radius for _, radius, *_ in self.nodes])

    def _add(self, rows: np.ndarray) -> int:
        """Add the ball of some rows and those within it; its number."""
        held = self.vectors[rows].astype(float)
        centre, number = held.mean(axis=0), len(self.nodes)
        self.nodes.append((centre, np.sqrt(((held - centre) ** 2).sum(axis=1).max()), rows, ()))
        if len(rows) > LEAF_ROWS:
            order = rows[np.argsort(held[:, np.ptp(held, axis=0).argmax()], kind="stable")]
            del held
            inner = self._add(order[:len(order) // 2]), self._add(order[len(order) // 2:])
            self.nodes[number] = (*self.nodes[number][:2], None, inner)
        return number

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        """The k best per query scoring at least ``floor``: ids of queries, vectors, scores."""
        norms = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        bounds = queries.astype(float) @ self.centres.T + np.outer(norms, self.radii)
        bounds += 1e-9 * np.abs(bounds) + 1e-6  # rounding must never hide a ball
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        kth = floor.copy()

        def visit(node: int, asking: np.ndarray) -> None:
            asking = asking[bounds[asking, node] >= kth[asking]]
            if not len(asking):
                return
            *_, rows, inner = self.nodes[node]
            if inner:
                # Each query first enters the ball that may hold more.
                left = bounds[asking, inner[0]] >= bounds[asking, inner[1]]
                for some, turns in ((asking[left], inner), (asking[~left], inner[::-1])):
                    for ball in turns:
                        visit(ball, some)
                return
            ids = self.ids[rows]
            for q, row in zip(asking, queries[asking] @ self.vectors[rows].T):
                hit = np.flatnonzero((row >= kth[q]) & (ids != query_ids[q]))
                if not len(hit):
                    continue
                found = np.concatenate([best[q][0], ids[hit]]), np.concatenate([best[q][1], row[hit].astype(np.int64)])
                keep = np.lexsort((found[0], -found[1]))[:k]
                best[q] = found[0][keep], found[1][keep]
                if len(keep) == k:
                    kth[q] = max(kth[q], best[q][1][-1])

        visit(0, np.arange(len(queries)))
        sizes = [len(b[0]) for b in best]
        return (np.repeat(query_ids, sizes), np.concatenate([b[0] for b in best]), np.concatenate([b[1] for b in best]))


def _exact(matrix: np.ndarray, largest: float) -> np.ndarray:
    """Floats multiply fastest and are exact while every score stays below 2 ** 53."""
    return matrix.astype(float) if largest < 2.0 ** 53 else matrix


def _search_shard(k: int):
    def run(key, shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or asked.empty:
            return pd.DataFrame({f.name: pd.Series(dtype="int64") for f in _FOUND})
        vectors, queries = np.stack(shard["vector"]), np.stack(asked["vector"])
        largest = float(np.abs(vectors).max()) * float(np.abs(queries).max()) * vectors.shape[1]
        tree = BallTree(shard["vec_id"].to_numpy(), _exact(vectors, largest))
        floor = asked["floor"].to_numpy(float)
        parts = [tree.search(asked["query_id"].to_numpy()[i:i + QUERY_ROWS], _exact(queries[i:i + QUERY_ROWS], largest),
                             floor[i:i + QUERY_ROWS], k) for i in range(0, len(asked), QUERY_ROWS)]
        return pd.DataFrame({f.name: np.concatenate([p[i] for p in parts]) for i, f in enumerate(_FOUND)})
    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` highest-scoring vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ``vec_id`` and ``vector`` (array of whole numbers); a query never
    finds its own id. Ties go to the smaller ``vec_id``. Only vectors of a query's own
    length are compared. NULL ids and NULL or empty vectors take no part, a repeated row
    is found as often as it occurs, and empty tables give an empty result. A task compares
    one shard of about ``shard_rows`` vectors with one block of about ``block_rows`` queries.
    """
    usable = lambda df: df.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0)).select("vec_id", "vector")
    # A row's number spreads copies of one id or vector over the shards. It is written with the row,
    # as reading it again may number rows differently.
    rows, counts = materialize_counted(usable(vectors).withColumn("turn", F.xxhash64(F.monotonically_increasing_id(), F.lit("shard"))), "vectors")
    shards = max(1, -(-counts["rows"] // shard_rows))
    place = lambda turn: F.pmod(turn, F.lit(shards)).cast("int")
    rows = rows.withColumn("shard", place(F.col("turn"))).withColumn("length", F.size("vector")).drop("turn")
    asked, counts = materialize_counted(usable(queries).withColumnRenamed("vec_id", "query_id")
                                   .withColumn("length", F.size("vector")).withColumn("home", place(F.xxhash64("query_id", F.lit("shard"))))
                                        .withColumn("turn", F.xxhash64(F.monotonically_increasing_id(), F.lit("block"))), "queries")

    def search(asked: DataFrame, per_shard: int) -> DataFrame:
        blocks, keys = max(1, -(-per_shard // block_rows)), ("shard", "length", "block")
        held = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) if blocks > 1 else rows.withColumn("block", F.lit(0))
        asked = asked.withColumn("block", F.pmod("turn", F.lit(blocks)).cast("int")).drop("turn")
        return held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_search_shard(k), _FOUND)

    first, _ = materialize_counted(search(asked.withColumnRenamed("home", "shard").withColumn("floor", F.lit(float("-inf"))), counts["rows"] // shards), "first-shard")
    # The k-th score of the first shard is a floor for the final k-th score, if it holds k rows.
    floors = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score").cast("double")).alias("floor"))
    others = (asked.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home").drop("home"))
    found = first.unionByName(search(others, counts["rows"])) if shards > 1 else first
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

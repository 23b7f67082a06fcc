"""Nearest neighbours by counting collisions on single projections.

Each block of vectors keeps one sorted array per random projection. A query
opens a window around its own place in every array and widens all windows
step by step, which acts like hashing anew with wider buckets. A vector that
falls into enough windows is verified by its exact distance. The search ends
once the wanted number of neighbours lies within the windows' radius, so
farther vectors need no look.

Blocks of vectors meet blocks of queries in cells of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.sources.tables import read_table

PROJECTIONS = 48
# Half a window's width, in radii, and the share of windows that a near vector must fall into.
HALF_WIDTH, COLLISIONS = 1.35, 0.6
WIDEN = 1.15


class ProjectionIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 11):
        self.ids, self.vectors = ids, vectors
        self.axes = np.random.default_rng(seed).normal(size=(vectors.shape[1], PROJECTIONS))
        placed = vectors @ self.axes
        self.order = np.argsort(placed, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(placed.T, self.order, 1)

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found with another id, ties to smaller ids."""
        n = len(self.ids)
        at = query @ self.axes
        low = np.array([np.searchsorted(s, x) for s, x in zip(self.sorted, at)])
        high = low.copy()
        hits = np.zeros(n, dtype=np.int16)
        distance = np.full(n, np.inf)
        seen = self.ids == own_id
        wanted = min(k, n - int(seen.sum()))
        # The first radius opens windows on a few vectors each.
        reach = np.abs(self.sorted[:, ::max(1, n // 64)] - at[:, None])
        radius = max(float(np.median(reach.min(axis=1))), 1e-9) / HALF_WIDTH
        while wanted:
            for j in range(PROJECTIONS):
                left = np.searchsorted(self.sorted[j], at[j] - HALF_WIDTH * radius, side="left")
                right = np.searchsorted(self.sorted[j], at[j] + HALF_WIDTH * radius, side="right")
                hits[self.order[j, left:low[j]]] += 1
                hits[self.order[j, high[j]:right]] += 1
                low[j], high[j] = min(left, low[j]), max(right, high[j])
            new = np.flatnonzero((hits >= COLLISIONS * PROJECTIONS) & ~seen)
            if len(new):
                seen[new] = True
                distance[new] = np.sqrt(np.square(self.vectors[new] - query).sum(1))
            if np.partition(distance, wanted - 1)[wanted - 1] <= radius:
                break
            if (high - low).min() == n:
                break
            radius *= WIDEN
        found = np.flatnonzero(np.isfinite(distance))
        best = found[np.lexsort((self.ids[found], distance[found]))[:k]]
        return self.ids[best], distance[best]


def nearest_vectors(vectors: DataFrame, is_query: Column, *, k: int = 10, block: int = 20_000, query_block: int = 2_000) -> DataFrame:
    """The ``k`` nearest other rows of every query row by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition
    on ``vec_id``. Vectors that are NULL, empty, zero, or hold a NULL or
    non-finite component take no part; vectors of other lengths are no
    candidates. Rows that share a query's id count as its own. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance.
    """
    fine = F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) \
        & F.exists("embedding", lambda x: x != 0)
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(fine) \
        .withColumn("dims", F.size("embedding"))
    asked = usable.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("dims", F.size("embedding"))
    sizes = usable.agg(F.count("*").alias("n"), F.count_if(is_query).alias("q")).first()
    blocks, query_blocks = -(-sizes["n"] // block) or 1, -(-sizes["q"] // query_block) or 1
    spread = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks))
    # Repeated vectors have different ids, so they spread over the blocks.
    here = usable.withColumn("block", spread).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    there = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            index = ProjectionIndex(rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy()))
            for query_id, vector in zip(queries["vec_id"], queries["embedding"]):
                ids, distances = index.search(query_id, vector, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": distances}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["block", "part", "dims"]
    cells = here.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return cells.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest ``embeddings`` of every hundredth one."""
    return nearest_vectors(read_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)

"""Approximate nearest neighbours with an inverted multi-index.

The two halves of every vector are quantised on their own, so that few centroids
give many cells: one per pair of centroids.  A query visits cells in the order of
its summed distances to the two centroids, taken from a heap, until they hold
enough vectors, and ranks what it finds by true distance.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.llm.components import stored
from chatterlens.llm.vectors import ROW_BLOCK, SCORED_AT_ONCE, stacked, usable_vectors

#: Vectors that the centroids are fitted on, chosen by a hash of their id.
SAMPLE = 20_000


def _halves(vectors: DataFrame, n: int) -> DataFrame:
    return vectors.withColumns({"left": array_to_vector(F.slice("vector", 1, n)),
                                "right": array_to_vector(F.expr(f"slice(vector, {n + 1}, size(vector) - {n})"))})


def cells_to_visit(distances: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, enough: int) -> list[int]:
    """Cells by summed distance of their centroids, until they hold ``enough`` vectors; empty ones are passed over."""
    (left, right), width = (np.argsort(d, kind="stable") for d in distances), sizes.shape[1]
    heap, reached, visited, held = [(0.0, 0, 0)], {(0, 0)}, [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        if size := sizes[left[i], right[j]]:
            visited.append(int(left[i]) * width + int(right[j]))
            held += size
        for step in ((i + 1, j), (i, j + 1)):
            if step not in reached and step[0] < len(left) and step[1] < width:
                reached.add(step)
                heapq.heappush(heap, (distances[0][left[step[0]]] + distances[1][right[step[1]]], *step))
    return visited


def nearest_neighbours(table: DataFrame, every: int, k: int, centroids: int = 16, visit: float = 0.7,
                       vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest that each query finds, by Euclidean distance.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; candidates are all
    rows but the query's own; ties go to smaller ids.  A query visits cells until it
    has seen the share ``visit`` of all vectors, and at least 50 for each result, so
    that with few vectors the search is complete.

    Zero vectors take no part, nor do those that `usable_vectors` leaves out.  Of equal
    vectors, an index entry lists the ``k + 1`` smallest ids: no result can hold others.
    """
    vectors = usable_vectors(table, vector).where("exists(vector, x -> x != 0)")
    copies = Window.partitionBy("vector").orderBy("vec_id")
    vectors = stored(vectors.withColumn("copy", F.row_number().over(copies)).where(
        (F.col("copy") <= k + 1) | (F.col("vec_id") % every == 0)), "vectors")
    first = vectors.first()
    if first is None:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    halves = _halves(vectors, (len(first.vector) + 1) // 2)
    sample = halves.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).cache()
    means = []
    for side in ("left", "right") if len(first.vector) > 1 else ("left",):
        model = KMeans(k=centroids, maxIter=10, seed=7, featuresCol=side, predictionCol=f"{side}_cell").fit(sample)
        halves = model.transform(halves)
        means.append(np.array(model.clusterCenters()))
    sample.unpersist()
    if len(means) == 1:
        halves, means = halves.withColumn("right_cell", F.lit(0)), [*means, np.zeros((1, 0))]
    width = len(means[1])
    indexed = stored(halves.select("vec_id", "vector", "copy", (F.col("left_cell") * width + F.col("right_cell")).alias("cell")),
                     "indexed")
    entries = indexed.where(F.col("copy") <= k + 1)
    sizes = np.zeros(len(means[0]) * width, np.int64)
    for row in entries.groupBy("cell").count().collect():
        sizes[row.cell] = row["count"]
    enough = max(int(visit * sizes.sum()), 50 * k)

    def visits(batches):
        for batch in batches:
            flat = stacked(batch.vector) if len(batch) else np.zeros((0, 1))
            at = np.cumsum([0, means[0].shape[1]])[1]
            distances = [((side[:, None] - mean) ** 2).sum(axis=2) for side, mean in zip((flat[:, :at], flat[:, at:]), means)]
            yield batch.assign(cell=[cells_to_visit(pair, sizes.reshape(-1, width), enough) for pair in zip(*distances)])

    # A cell with many vectors is searched in several tasks.
    parts = F.array(*(F.lit(int(-(-n // ROW_BLOCK)) or 1) for n in sizes))
    queries = indexed.where(F.col("vec_id") % every == 0).select("vec_id", "vector").mapInPandas(
        visits, "vec_id long, vector array<double>, cell array<int>").withColumn("cell", F.explode("cell")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), parts[F.col("cell")] - 1)))
    entries = entries.select("vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), parts[F.col("cell")]).cast("int").alias("part"))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if len(queries) and len(rows):
            rows = rows.sort_values("vec_id")
            ids, right = rows.vec_id.to_numpy(), stacked(rows.vector)
            for at in range(0, len(queries), SCORED_AT_ONCE):
                part = queries.iloc[at:at + SCORED_AT_ONCE]
                left = stacked(part.vector)
                # The product form is quick but inexact: it only picks candidates for the exact distance.
                near = (right**2).sum(axis=1) - 2 * left @ right.T
                near[part.vec_id.to_numpy()[:, None] == ids] = np.inf
                some = min(2 * k + 10, len(ids))
                at_most = np.partition(near, some - 1, axis=1)[:, some - 1]
                for query_id, query, row, limit in zip(part.vec_id, left, near, at_most):
                    chosen = np.flatnonzero((row <= limit) & (row < np.inf))
                    exact = np.sqrt(((right[chosen] - query) ** 2).sum(axis=1))
                    best = np.lexsort((ids[chosen], exact))[:k]
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[chosen[best]], "score": exact[best]}))
        return pd.concat(found)

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return queries.groupBy("cell", "part").cogroup(entries.groupBy("cell", "part")).applyInPandas(
        search, "query_id long, vec_id long, score double").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

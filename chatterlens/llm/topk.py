"""Exact top-k search by inner product, with histograms of all scores to find each query's k-th.

A first histogram splits the range that a query's scores can have into equal bins.
Its counts, added up over all blocks of vectors, tell the bin of the k-th highest
score; the next histogram splits that bin, until a bin holds a single value.  Then
all higher scores are kept, and of the ties as many as there is room for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.llm.components import stored
from chatterlens.llm.vectors import SCORED_AT_ONCE, compare_blocks, stacked, usable_vectors

BINS = 256
#: Up to here, doubles hold every whole number, so that sums of products are exact.
EXACT = 2**53


def _scores(queries: pd.DataFrame, rows: pd.DataFrame):
    """Slices of ``queries`` with their scores; a vector's score with itself is marked in the second array."""
    ids, right = rows.vec_id.to_numpy(), stacked(rows.vector)
    for at in range(0, len(queries), SCORED_AT_ONCE):
        part = queries.iloc[at:at + SCORED_AT_ONCE]
        left = stacked(part.vector)
        if np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max() < EXACT:
            scores = (left @ right.T).astype(np.int64)
        else:
            scores = left.astype(np.int64) @ right.astype(np.int64).T
        yield part, scores, part.vec_id.to_numpy()[:, None] == ids


def _histogram(k: int, width: int, reach: int):
    def count(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"vec_id": [], "bin": [], "n": []}, dtype=np.int64)]
        for part, scores, own in _scores(queries, rows) if len(queries) and len(rows) else ():
            above_low = scores - part.low.to_numpy()[:, None]
            slot = above_low // width
            query, row = np.nonzero((above_low >= 0) & (above_low < reach) & ~own)
            counts = np.bincount(query * BINS + slot[query, row], minlength=len(part) * BINS).reshape(-1, BINS)
            higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            # Below k scores of this block alone, the k-th of all can't lie.
            query, slot = np.nonzero((counts > 0) & (higher < k))
            found.append(pd.DataFrame({"vec_id": part.vec_id.to_numpy()[query], "bin": slot, "n": counts[query, slot]}))
        return pd.concat(found)

    return count


def _select(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
    rows = rows.sort_values("vec_id")
    for part, scores, own in _scores(queries, rows) if len(queries) and len(rows) else ():
        kth = part.low.to_numpy()[:, None]
        ties = (scores == kth) & ~own
        ties &= np.cumsum(ties, axis=1) <= part.room.to_numpy()[:, None]
        query, row = np.nonzero((scores > kth) & ~own | ties)
        found.append(pd.DataFrame({"query_id": part.vec_id.to_numpy()[query], "vec_id": rows.vec_id.to_numpy()[row],
                                   "score": scores[query, row]}))
    return pd.concat(found)


def top_inner_products(table: DataFrame, every: int, k: int, scale: int = 64, vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products, ties to smaller ids.

    Components count as ``floor(scale * x)``, so scores are whole numbers (exact
    while they fit in a long).  Queries are the rows whose ``vec_id`` is divisible by
    ``every``; candidates are all rows but the query's own, and if there are fewer
    than ``k``, all are returned.  `usable_vectors` tells which rows take no part.
    """
    vectors = stored(usable_vectors(table, vector).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(scale * x).cast("double"))), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    is_query = F.col("vec_id") % every == 0
    n, n_queries, longest = vectors.agg(F.count("*"), F.count_if(is_query), F.max(norm)).first()
    lowest = -int((longest or 0) ** 2 * 1.001) - 1
    reach = 1 - 2 * lowest
    queries = vectors.where(is_query).withColumns({"low": F.lit(lowest).cast("long"), "room": F.lit(k).cast("long")})
    while reach > 1:
        width = -(-reach // BINS)
        counts = compare_blocks(queries, vectors, n_queries, n, _histogram(k, width, reach), "vec_id long, bin long, n long")
        down = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
        kth = counts.groupBy("vec_id", "bin").agg(F.sum("n").alias("n")).withColumn(
            "higher", F.sum("n").over(down) - F.col("n")).join(queries.select("vec_id", "room"), "vec_id").where(
            "higher < room").groupBy("vec_id").agg(F.min_by(F.struct("bin", "higher"), "bin").alias("kth"))
        queries = stored(queries.join(kth, "vec_id").select(
            "vec_id", "vector", (F.col("low") + F.col("kth.bin") * width).alias("low"),
            (F.col("room") - F.col("kth.higher")).alias("room")), "queries")
        reach = width
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return compare_blocks(queries, vectors, n_queries, n, _select, "query_id long, vec_id long, score long").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

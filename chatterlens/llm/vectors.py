"""Comparing many query vectors with many others in blocks that fit in a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Queries and candidates that a task compares at once, on average.
QUERY_BLOCK, ROW_BLOCK = 4096, 8192
#: Queries whose scores with a whole block are held at once.
SCORED_AT_ONCE = 256


def usable_vectors(table: DataFrame, vector: str = "embedding", *others: str) -> DataFrame:
    """``vec_id, vector`` (array of double) and the columns ``others``, one row per id.

    Left out: null ids; null and empty vectors; those with a null or non-finite
    component; those of another length than most.  If rows share an id, the
    smallest vector stands for them, with the smallest of its other values.
    """
    table = table.select(F.col("vec_id").cast("long"), F.col(vector).cast("array<double>").alias("vector"), *others).where(
        "vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))")
    usual = table.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return table.where(F.size("vector") == (usual.n if usual else 0)).groupBy("vec_id").agg(
        F.min("vector").alias("vector"), *(F.min_by(name, F.struct("vector", name)).alias(name) for name in others))


def compare_blocks(queries: DataFrame, vectors: DataFrame, n_queries: int, n_vectors: int,
                   compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``compare`` every block of ``queries`` with every block of ``vectors``, each pair of blocks in one task.

    Both tables have ``vec_id`` and ``vector``, by whose ids they are dealt out evenly.
    """
    keys = ["query_block", "row_block"]
    query_blocks, row_blocks = -(-n_queries // QUERY_BLOCK) or 1, -(-n_vectors // ROW_BLOCK) or 1

    def dealt(table: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    return dealt(queries, keys[0], query_blocks, keys[1], row_blocks).groupBy(*keys).cogroup(
        dealt(vectors, keys[1], row_blocks, keys[0], query_blocks).groupBy(*keys)).applyInPandas(compare, schema)


def stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)

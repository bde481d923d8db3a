"""Connected components of links too many for one machine."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the session's shared folder and read again, which cuts its lineage."""
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id in ``links (a, b)``.

    Alternates two steps until nothing changes: every id passes its smallest
    neighbour to its larger neighbours, then to its smaller ones and itself.
    Each component ends as a star around its smallest id, after a number of
    rounds that grows with the logarithm of its size.  Links of an id to itself
    keep it in the result; repeated links and links with a null don't matter.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    nodes = links.select(F.explode(F.array("a", "b")).alias("id"))
    edges = stored(_directed(links), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _directed(_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least_id").alias("b")))
        edges = stored(_directed(_to_smallest(edges).select(F.explode(F.array("a", "b")).alias("a"),
                                                           F.col("least_id").alias("b"))), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.unionAll(edges.select("a")).distinct().join(
        edges.withColumnsRenamed({"a": "id", "b": "component"}), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller id."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` with the smallest id among ``a`` and all its ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least_id")).withColumn("least_id", F.least("a", "least_id"))
    return links.join(least, "a")

"""Building blocks shared by the metric operators: scoping and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.functions.expressions import utc_instant

ACCOUNT = ("account_id",)


def in_year(messages: DataFrame, year: str | int | None = "all") -> DataFrame:
    """Messages of one UTC calendar year, or all of them for 'all'/None.

    The filter is a half-open range on ``ts``, so Parquet statistics and
    year partitions prune the scan.
    """
    if year is None or str(year) == "all":
        return messages
    y = int(year)
    return messages.where((F.col("ts") >= utc_instant(y))
                          & (F.col("ts") < utc_instant(y + 1)))


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each key group, numbered from 1.

    A ``row_number() <= k`` filter lets Spark insert a partial
    WindowGroupLimit before the shuffle, so a large group never travels
    whole to one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order`` (a top-1)."""
    return top_k(df, keys, order, 1, "_first").drop("_first")

"""Approximate per-account word rankings with a guaranteed error bound.

Exact rankings shuffle every distinct (account, word) pair.  Here each task keeps
one sketch of frequent items per account, whose size doesn't depend on the
account's messages or vocabulary, and only sketches are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.operators.common import ACCOUNT, in_year
from chatterlens.operators.rankings import word_tokens


def approx_top_words(messages: DataFrame, year="all", n: int = 20,
                     error: float = 0.001) -> DataFrame:
    """About the ``n`` most used kept words per account, each count within ``error`` * N."""
    # A sketch that tracks m items is off by at most 3.5 / m of all it has seen.
    tracked = max(n, math.ceil(3.5 / error))
    tokens = word_tokens(in_year(messages, year), ACCOUNT).where(~F.col("is_emoji_tag"))
    tops = tokens.groupBy("account_id").agg(F.expr(f"approx_top_k(word, {tracked}, {tracked})").alias("top"))
    # All that is tracked is sorted, as the sketch itself would choose among equal counts by chance.
    ranked = tops.select("account_id", F.posexplode(F.slice(F.array_sort(F.transform(
        "top", lambda t: F.struct((-t["count"]).alias("order"), t["item"].alias("word")))), 1, n)).alias("at", "t"))
    return ranked.select("account_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("t.word").alias("word"),
                         (-F.col("t.order")).cast("bigint").alias("word_count"))

"""Approximate word rankings against exact counts, within the stated error."""

import pytest
from pyspark.sql import functions as F

from chatterlens.operators import rankings as rk
from chatterlens.operators.approx import approx_top_words
from chatterlens.sources import tables


@pytest.mark.parametrize("error", [0.001, 0.02])
def test_estimates_within_bound(spark, sf001, error):
    m = tables.chat_messages(spark, sf001).repartition(7)
    tokens = rk.word_tokens(m).where(~F.col("is_emoji_tag"))
    exact = {(r.account_id, r.word): r.n for r in tokens.groupBy("account_id", "word")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = {r.account_id: r.n for r in tokens.groupBy("account_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    approx = approx_top_words(m, error=error).collect()
    by_acct = {}
    for r in approx:
        by_acct.setdefault(r.account_id, []).append(r)
    for acct, rows in by_acct.items():
        e = error * totals[acct]
        for r in rows:
            assert abs(r.word_count - exact[(acct, r.word)]) <= e
        counts = sorted((n for (a, _), n in exact.items() if a == acct), reverse=True)
        distinct = len(counts)
        if distinct < 20:
            assert len(rows) == distinct
            continue
        twentieth = counts[19]
        listed = {r.word for r in rows}
        for (a, w), n in exact.items():
            if a == acct and n > twentieth + 2 * e:
                assert w in listed
            if a == acct and w in listed:
                assert n >= twentieth - 2 * e
    assert set(by_acct) == set(totals)


def test_equal_counts_are_ranked_by_word(spark):
    rows = [("a", f"word{n:03d}") for n in range(60)]
    messages = spark.createDataFrame(rows, "account_id string, contents string").withColumn("ts", F.current_timestamp())
    assert [r.word for r in approx_top_words(messages).orderBy("rank").collect()] == [f"word{n:03d}" for n in range(20)]

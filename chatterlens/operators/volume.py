"""Message and text volume per account: counts, words, dates, gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.expressions import utc_date, word_count
from chatterlens.operators.common import ACCOUNT, in_year


def has_text(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def text_volume_aggs(contents: str = "contents") -> list[Column]:
    """Aggregates for words and characters over non-empty messages."""
    c = F.col(contents)
    q = has_text(c)
    words = F.coalesce(F.sum(F.when(q, word_count(c))), F.lit(0)).cast("bigint")
    chars = F.coalesce(F.sum(F.when(q, F.length(c))), F.lit(0)).cast("bigint")
    n = F.count_if(q)
    return [words.alias("total_words"), chars.alias("total_characters"),
            n.alias("_text_messages")]


def finish_text_volume(df: DataFrame) -> DataFrame:
    """Turn the sums of :func:`text_volume_aggs` into averages (0 if none)."""
    n = F.col("_text_messages").cast("double")
    return (df.withColumn("avg_message_length",
                          F.coalesce(F.try_divide(F.col("total_characters").cast("double"), n), F.lit(0.0)))
              .withColumn("avg_words_per_message",
                          F.coalesce(F.try_divide(F.col("total_words").cast("double"), n), F.lit(0.0)))
              .drop("_text_messages"))


def day_span(first: Column, last: Column, legacy: bool = False) -> Column:
    """Midnights between the first and last active date.

    The current rules report a one-day history as a span of 1; the legacy
    rules keep 0.
    """
    span = F.datediff(last, first).cast("bigint")
    return span if legacy else F.when(span == 0, F.lit(1).cast("bigint")).otherwise(span)


def total_messages(messages: DataFrame, year="all",
                   keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Messages per account, empty and repeated ones included."""
    return (in_year(messages, year).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total_messages")))


def text_stats(messages: DataFrame, year="all",
               keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Words (spaces + 1) and characters over non-empty messages, with averages."""
    agg = in_year(messages, year).groupBy(*keys).agg(*text_volume_aggs())
    return finish_text_volume(agg).select(
        *keys, "total_words", "total_characters", "avg_message_length",
        "avg_words_per_message")


def date_stats(messages: DataFrame, year="all",
               keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Active days, first and last date and the span between them."""
    m = in_year(messages, year)
    agg = m.groupBy(*keys).agg(
        F.count_distinct(utc_date("ts")).cast("bigint").alias("days_active"),
        utc_date(F.min("ts")).alias("first_message_date"),
        utc_date(F.max("ts")).alias("last_message_date"))
    first, last = F.col("first_message_date"), F.col("last_message_date")
    return agg.select(*keys, "days_active", "first_message_date",
                      "last_message_date",
                      day_span(first, last).alias("total_days_span"),
                      day_span(first, last, legacy=True).alias("total_days_span_legacy"))


def ghosting_from(stats: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Silent days inside the active span, from :func:`date_stats` rows."""
    active = F.col("days_active")
    return stats.select(
        *keys,
        F.greatest(F.lit(0).cast("bigint"), F.col("total_days_span") - active).alias("ghosting_days"),
        (F.col("total_days_span_legacy") - active).alias("ghosting_days_legacy"))


def ghosting_days(messages: DataFrame, year="all",
                  keys: Sequence[str] = ACCOUNT) -> DataFrame:
    return ghosting_from(date_stats(messages, year, keys), keys)


# Expected-result SQL (DuckDB) over the chat_messages table, all time.
TOTAL_MESSAGES_SQL = """
SELECT account_id, CAST(count(*) AS BIGINT) AS total_messages
FROM chat_messages GROUP BY account_id
"""

TEXT_STATS_SQL = """
WITH q AS (
  SELECT account_id, contents,
         length(contents) - length(replace(contents, ' ', '')) + 1 AS words
  FROM chat_messages),
s AS (
  SELECT account_id,
         sum(CASE WHEN contents <> '' THEN words END) AS w,
         sum(CASE WHEN contents <> '' THEN length(contents) END) AS c,
         count(CASE WHEN contents <> '' THEN 1 END) AS n
  FROM q GROUP BY account_id)
SELECT account_id,
       CAST(coalesce(w, 0) AS BIGINT) AS total_words,
       CAST(coalesce(c, 0) AS BIGINT) AS total_characters,
       CASE WHEN n = 0 THEN 0.0 ELSE c / n END AS avg_message_length,
       CASE WHEN n = 0 THEN 0.0 ELSE w / n END AS avg_words_per_message
FROM s
"""

DATE_STATS_SQL = """
WITH d AS (
  SELECT account_id,
         CAST(count(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS BIGINT) AS days_active,
         CAST(min(timezone('UTC', ts)) AS DATE) AS first_message_date,
         CAST(max(timezone('UTC', ts)) AS DATE) AS last_message_date
  FROM chat_messages GROUP BY account_id)
SELECT account_id, days_active, first_message_date, last_message_date,
       CAST(CASE WHEN last_message_date - first_message_date = 0 THEN 1
                 ELSE last_message_date - first_message_date END AS BIGINT) AS total_days_span,
       CAST(last_message_date - first_message_date AS BIGINT) AS total_days_span_legacy
FROM d
"""

GHOSTING_DAYS_SQL = """
WITH d AS (
  SELECT account_id,
         count(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS active,
         CAST(max(timezone('UTC', ts)) AS DATE) - CAST(min(timezone('UTC', ts)) AS DATE) AS span
  FROM chat_messages GROUP BY account_id)
SELECT account_id,
       CAST(greatest(0, CASE WHEN span = 0 THEN 1 ELSE span END - active) AS BIGINT) AS ghosting_days,
       CAST(span - active AS BIGINT) AS ghosting_days_legacy
FROM d
"""

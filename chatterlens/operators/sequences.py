"""Sequence metrics: rapid-fire bursts, channel-day openers and streaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.functions.expressions import utc_date, utc_micros
from chatterlens.operators.calendar import active_dates
from chatterlens.operators.common import ACCOUNT, in_year

BURST_GAP_MICROS = 30_000_000


def burst_sequences(messages: DataFrame, year="all", keys: Sequence[str] = ACCOUNT,
                    gap_micros: int = BURST_GAP_MICROS) -> DataFrame:
    """Messages sent at most ``gap`` after the account's previous message.

    A window over a whole account would sort its entire history in one
    task, which fails for an account holding a large share of all rows.
    Instead the lag runs within (account, UTC date), each day is reduced
    to its burst count and its first and last instant, and a second, tiny
    window over the daily rows adds the pairs that straddle midnight.
    """
    rows = in_year(messages, year).select(
        *keys, utc_date("ts").alias("date"), utc_micros("ts").alias("us"))
    by_day = Window.partitionBy(*keys, "date").orderBy("us")
    gap = F.col("us") - F.lag("us").over(by_day)
    daily = (rows.withColumn("_gap", gap)
             .groupBy(*keys, "date")
             .agg(F.count_if(F.col("_gap") <= gap_micros).alias("in_day"),
                  F.min("us").alias("first_us"), F.max("us").alias("last_us")))
    by_key = Window.partitionBy(*keys).orderBy("date")
    across = F.col("first_us") - F.lag("last_us").over(by_key)
    return (daily.withColumn("_cross", across)
            .groupBy(*keys)
            .agg((F.sum("in_day") + F.count_if(F.col("_cross") <= gap_micros))
                 .cast("bigint").alias("burst_sequences")))


def channel_days(messages: DataFrame, year="all", keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Messages per key, UTC date and exact channel label (null kept)."""
    return (in_year(messages, year)
            .groupBy(*keys, utc_date("ts").alias("date"), "channel_name")
            .agg(F.count(F.lit(1)).alias("message_count")))


def starters_from(days: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    return days.groupBy(*keys).agg(F.count(F.lit(1)).alias("conversation_starters"))


def conversation_starters(messages: DataFrame, year="all",
                          keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Distinct (UTC date, channel label) pairs per account."""
    return starters_from(channel_days(messages, year, keys), keys)


def streak_from(dates: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Longest run of consecutive dates, from distinct (keys, date) rows.

    Gaps and islands: within a run, date minus its row number is constant.
    The window holds one row per active day, so its size is bounded by the
    calendar, not by message volume.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    island = F.date_sub(F.col("date"), F.row_number().over(w).cast("int"))
    runs = (dates.select(*keys, "date").withColumn("_island", island)
            .groupBy(*keys, "_island").agg(F.count(F.lit(1)).alias("_len")))
    return runs.groupBy(*keys).agg(F.max("_len").cast("bigint").alias("longest_streak"))


def longest_streak(messages: DataFrame, year="all", keys: Sequence[str] = ACCOUNT) -> DataFrame:
    return streak_from(active_dates(messages, year, keys), keys)


def channel_recap(messages: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Messages, active days, first and last date and longest streak of every channel of a key.

    Messages without a channel name form a channel of their own.
    """
    rows = messages.select(*keys, F.struct("channel_name").alias("channel"), utc_date("ts").alias("date"))
    days = rows.groupBy(*keys, "channel", "date").agg(F.count("*").alias("messages"))
    totals = days.groupBy(*keys, "channel").agg(
        F.sum("messages").alias("messages"), F.count("*").alias("days_active"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return totals.join(streak_from(days, [*keys, "channel"]), [*keys, "channel"]).select(
        *keys, F.coalesce("channel.channel_name", F.lit("Unknown Channel")).alias("channel_name"),
        "messages", "days_active", "first_date", "last_date", "longest_streak")


# Expected-result SQL (DuckDB) over the chat_messages table, all time.
BURST_SEQUENCES_SQL = """
WITH o AS (
  SELECT account_id, ts,
         lag(ts) OVER (PARTITION BY account_id ORDER BY ts) AS prev
  FROM chat_messages)
SELECT account_id,
       CAST(count_if(epoch_us(ts) - epoch_us(prev) <= 30000000) AS BIGINT) AS burst_sequences
FROM o GROUP BY account_id
"""

CONVERSATION_STARTERS_SQL = """
SELECT account_id,
       CAST(count(DISTINCT (CAST(timezone('UTC', ts) AS DATE), channel_name)) AS BIGINT)
         AS conversation_starters
FROM chat_messages GROUP BY account_id
"""

LONGEST_STREAK_SQL = """
WITH d AS (SELECT DISTINCT account_id, CAST(timezone('UTC', ts) AS DATE) AS day FROM chat_messages),
g AS (SELECT account_id, day - CAST(row_number() OVER (PARTITION BY account_id ORDER BY day) AS INTEGER) AS grp
      FROM d),
r AS (SELECT account_id, grp, count(*) AS len FROM g GROUP BY 1, 2)
SELECT account_id, CAST(max(len) AS BIGINT) AS longest_streak FROM r GROUP BY 1
"""

CHANNEL_RECAP_SQL = """
WITH d AS (
  SELECT account_id, channel_name AS name, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n
  FROM chat_messages GROUP BY 1, 2, 3),
g AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY account_id, name ORDER BY day) AS INTEGER) AS grp FROM d),
r AS (SELECT account_id, name, grp, sum(n) AS n, count(*) AS days, min(day) AS first, max(day) AS last FROM g GROUP BY 1, 2, 3)
SELECT account_id, coalesce(name, 'Unknown Channel') AS channel_name, CAST(sum(n) AS BIGINT) AS messages,
       CAST(sum(days) AS BIGINT) AS days_active, min(first) AS first_date, max(last) AS last_date,
       max(days) AS longest_streak
FROM r GROUP BY account_id, name
"""

"""Choosing which messages a recap covers: years, defaults and ranges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.expressions import utc_date, word_count
from chatterlens.operators.common import in_year
from chatterlens.operators.volume import has_text

PREFERRED_YEAR = 2025


def messages_in_year(messages: DataFrame, year="all") -> DataFrame:
    """Messages of one UTC year (half-open range on ts), or all for 'all'."""
    return in_year(messages, year)


def with_year(messages: DataFrame, name: str = "year") -> DataFrame:
    return messages.withColumn(name, F.year(utc_date("ts")).cast("bigint"))


def available_years(messages: DataFrame) -> DataFrame:
    """Messages per account and UTC year over the whole history."""
    return (with_year(messages).groupBy("account_id", "year")
            .agg(F.count(F.lit(1)).alias("message_count")))


def year_sets(messages: DataFrame) -> DataFrame:
    """Per account, the sorted array of its UTC years (bounded by the calendar)."""
    years = with_year(messages).select("account_id", "year").distinct()
    return years.groupBy("account_id").agg(F.array_sort(F.collect_set("year")).alias("years"))


def default_year_expr(years: Column, as_of: Column, preferred: int = PREFERRED_YEAR) -> Column:
    """The preferred year if present, else the newest; one year back early in a year.

    Stepping back happens when the choice is ``as_of``'s own year, ``as_of``
    falls in January or February and the year before has data.
    """
    chosen = F.when(F.array_contains(years, F.lit(preferred).cast("bigint")),
                    F.lit(preferred).cast("bigint")).otherwise(F.array_max(years))
    step_back = ((chosen == F.year(as_of)) & (F.month(as_of) <= 2)
                 & F.array_contains(years, chosen - 1))
    return F.when(step_back, chosen - 1).otherwise(chosen)


def default_year(requests: DataFrame, messages: DataFrame,
                 preferred: int = PREFERRED_YEAR) -> DataFrame:
    """The automatically chosen year for every request whose account has messages."""
    ys = year_sets(messages)
    return (requests.select("request_id", "account_id", "as_of")
            .join(ys, "account_id", "inner")
            .select("request_id", "account_id",
                    default_year_expr(F.col("years"), F.col("as_of"), preferred).alias("default_year")))


def scope_to_default_year(messages: DataFrame, as_of: date,
                          preferred: int = PREFERRED_YEAR) -> DataFrame:
    """Only each account's messages in its automatically chosen year.

    The chosen years form a table with one row per account; the semi join
    keeps every message column unchanged.
    """
    chosen = year_sets(messages).select(
        "account_id",
        default_year_expr(F.col("years"), F.lit(as_of), preferred).alias("year"))
    return (with_year(messages).join(chosen, ["account_id", "year"], "left_semi")
            .drop("year"))


def read_range(messages: DataFrame, start, end) -> DataFrame:
    """Messages with start <= ts < end (instants)."""
    return messages.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))


def fleet_year_totals(messages: DataFrame) -> DataFrame:
    """Per UTC year: active accounts, messages and words across all accounts."""
    c = F.col("contents")
    return (with_year(messages).groupBy("year").agg(
        F.count_distinct("account_id").cast("bigint").alias("accounts"),
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.when(has_text(c), word_count(c))), F.lit(0)).cast("bigint").alias("words")))


# Expected-result SQL (DuckDB).
AVAILABLE_YEARS_SQL = """
SELECT account_id, CAST(year(timezone('UTC', ts)) AS BIGINT) AS year,
       CAST(count(*) AS BIGINT) AS message_count
FROM chat_messages GROUP BY 1, 2
"""

MESSAGES_IN_YEAR_SQL = """
SELECT account_id, message_id, ts, contents, attachments, channel_name
FROM chat_messages
WHERE ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

READ_MESSAGES_RANGE_SQL = """
SELECT account_id, message_id, ts, contents, attachments, channel_name
FROM chat_messages
WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

DEFAULT_YEAR_SQL = """
WITH y AS (SELECT DISTINCT account_id, year(timezone('UTC', ts)) AS yr FROM chat_messages),
s AS (SELECT account_id, bool_or(yr = 2025) AS has_pref, max(yr) AS newest FROM y GROUP BY 1),
c AS (SELECT r.request_id, r.account_id, r.as_of,
             CASE WHEN s.has_pref THEN 2025 ELSE s.newest END AS chosen
      FROM recap_requests r JOIN s USING (account_id))
SELECT request_id, account_id,
       CAST(CASE WHEN chosen = year(as_of) AND month(as_of) <= 2
                  AND EXISTS (SELECT 1 FROM y WHERE y.account_id = c.account_id AND y.yr = c.chosen - 1)
                 THEN chosen - 1 ELSE chosen END AS BIGINT) AS default_year
FROM c
"""

SCOPE_TO_DEFAULT_YEAR_SQL = """
WITH y AS (SELECT DISTINCT account_id, year(timezone('UTC', ts)) AS yr FROM chat_messages),
s AS (SELECT account_id, bool_or(yr = 2025) AS has_pref, max(yr) AS newest FROM y GROUP BY 1),
c AS (SELECT account_id, CASE WHEN has_pref THEN 2025 ELSE newest END AS chosen FROM s),
d AS (SELECT c.account_id,
             CASE WHEN c.chosen = 2026 AND EXISTS (SELECT 1 FROM y WHERE y.account_id = c.account_id
                                                   AND y.yr = c.chosen - 1)
                  THEN c.chosen - 1 ELSE c.chosen END AS yr
      FROM c)
SELECT m.account_id, m.message_id, m.ts, m.contents, m.attachments, m.channel_name
FROM chat_messages m JOIN d ON m.account_id = d.account_id AND year(timezone('UTC', m.ts)) = d.yr
"""

FLEET_YEAR_TOTALS_SQL = """
SELECT CAST(year(timezone('UTC', ts)) AS BIGINT) AS year,
       CAST(count(DISTINCT account_id) AS BIGINT) AS accounts,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(coalesce(sum(CASE WHEN contents <> ''
                THEN length(contents) - length(replace(contents, ' ', '')) + 1 END), 0) AS BIGINT) AS words
FROM chat_messages GROUP BY 1
"""

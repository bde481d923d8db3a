"""Per-account counts of messages showing content and time-of-day signals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions import terms
from chatterlens.functions.expressions import (contains_any, is_all_caps,
                                               lower_text, utc_date, utc_hour)
from chatterlens.operators.common import ACCOUNT, in_year

SIGNAL_COLUMNS = ("screaming_count", "question_count", "sentiment_positive",
                  "sentiment_negative", "links_shared", "mentions_given",
                  "hype_person_count", "voice_of_reason_count",
                  "emoji_only_count", "edits_count", "night_owl_count",
                  "early_bird_count", "weekend_count")
LEGACY_SIGNAL_COLUMNS = ("sentiment_positive", "sentiment_negative",
                         "voice_of_reason_count")


def signal_predicates(contents: str = "contents", attachments: str = "attachments",
                      ts: str = "ts", lowered: Column | None = None) -> dict[str, Column]:
    """One boolean per signal; each message is tested once per signal."""
    c = F.col(contents)
    low = lowered if lowered is not None else lower_text(c)
    hour = utc_hour(ts)
    weekday = F.dayofweek(utc_date(ts))
    return {
        "screaming_count": is_all_caps(c),
        "question_count": c.contains("?"),
        "sentiment_positive": contains_any(low, terms.POSITIVE_TERMS),
        "sentiment_negative": contains_any(low, terms.NEGATIVE_TERMS),
        "links_shared": c.contains("http"),
        "mentions_given": c.contains("@"),
        "hype_person_count": c.contains("!"),
        "voice_of_reason_count": contains_any(low, terms.CORRECTING_TERMS),
        "emoji_only_count": (~c.rlike("[a-zA-Z0-9]")) & F.length(c).between(1, 49),
        "edits_count": F.col(attachments).isNotNull() | c.contains("edited"),
        "night_owl_count": hour < 5,
        "early_bird_count": (hour >= 5) & (hour < 9),
        "weekend_count": weekday.isin(1, 7),
    }


def legacy_signal_predicates(contents: str = "contents",
                             lowered: Column | None = None) -> dict[str, Column]:
    """Tone and correcting signals with the older, longer term lists."""
    low = lowered if lowered is not None else lower_text(F.col(contents))
    return {
        "sentiment_positive": contains_any(low, terms.POSITIVE_TERMS_LEGACY),
        "sentiment_negative": contains_any(low, terms.NEGATIVE_TERMS_LEGACY),
        "voice_of_reason_count": contains_any(low, terms.CORRECTING_TERMS_LEGACY),
    }


def signal_aggs(prefix: str = "", lowered: Column | None = None) -> list[Column]:
    preds = signal_predicates(lowered=lowered)
    return [F.count_if(p).alias(prefix + name) for name, p in preds.items()]


def legacy_signal_aggs(prefix: str = "", lowered: Column | None = None) -> list[Column]:
    preds = legacy_signal_predicates(lowered=lowered)
    return [F.count_if(p).alias(prefix + name) for name, p in preds.items()]


def with_lowered(messages: DataFrame, name: str = "_lowered") -> DataFrame:
    """Add the lower-cased text once, for the many tone tests that read it."""
    return messages.withColumn(name, lower_text(F.col("contents")))


def signal_counts(messages: DataFrame, year="all",
                  keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """All thirteen signal counts in one pass over the messages."""
    m = with_lowered(in_year(messages, year))
    return m.groupBy(*keys).agg(*signal_aggs(lowered=F.col("_lowered")))


def signal_counts_legacy(messages: DataFrame, year="all",
                         keys: Sequence[str] = ACCOUNT) -> DataFrame:
    return in_year(messages, year).groupBy(*keys).agg(*legacy_signal_aggs())


def _like_any(terms_: Sequence[str]) -> str:
    return "(" + " OR ".join(f"lower(contents) LIKE '%{t}%'" for t in terms_) + ")"


# Expected-result SQL (DuckDB) over the chat_messages table, all time.
SIGNAL_COUNTS_SQL = f"""
SELECT account_id,
  CAST(count_if(contents = upper(contents) AND contents <> lower(contents) AND length(contents) > 3) AS BIGINT) AS screaming_count,
  CAST(count_if(contents LIKE '%?%') AS BIGINT) AS question_count,
  CAST(count_if({_like_any(terms.POSITIVE_TERMS)}) AS BIGINT) AS sentiment_positive,
  CAST(count_if({_like_any(terms.NEGATIVE_TERMS)}) AS BIGINT) AS sentiment_negative,
  CAST(count_if(contents LIKE '%http%') AS BIGINT) AS links_shared,
  CAST(count_if(contents LIKE '%@%') AS BIGINT) AS mentions_given,
  CAST(count_if(contents LIKE '%!%') AS BIGINT) AS hype_person_count,
  CAST(count_if({_like_any(terms.CORRECTING_TERMS)}) AS BIGINT) AS voice_of_reason_count,
  CAST(count_if(NOT regexp_matches(contents, '[a-zA-Z0-9]') AND length(contents) BETWEEN 1 AND 49) AS BIGINT) AS emoji_only_count,
  CAST(count_if(attachments IS NOT NULL OR contents LIKE '%edited%') AS BIGINT) AS edits_count,
  CAST(count_if(hour(timezone('UTC', ts)) < 5) AS BIGINT) AS night_owl_count,
  CAST(count_if(hour(timezone('UTC', ts)) >= 5 AND hour(timezone('UTC', ts)) < 9) AS BIGINT) AS early_bird_count,
  CAST(count_if(dayofweek(timezone('UTC', ts)) IN (0, 6)) AS BIGINT) AS weekend_count
FROM chat_messages GROUP BY account_id
"""

SIGNAL_COUNTS_LEGACY_SQL = f"""
SELECT account_id,
  CAST(count_if({_like_any(terms.POSITIVE_TERMS_LEGACY)}) AS BIGINT) AS sentiment_positive,
  CAST(count_if({_like_any(terms.NEGATIVE_TERMS_LEGACY)}) AS BIGINT) AS sentiment_negative,
  CAST(count_if({_like_any(terms.CORRECTING_TERMS_LEGACY)}) AS BIGINT) AS voice_of_reason_count
FROM chat_messages GROUP BY account_id
"""

"""Rankings per account: channels, words, custom emoji, longest message."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.functions import terms
from chatterlens.functions.expressions import lower_text, utc_date
from chatterlens.operators.common import ACCOUNT, in_year, top_k

UNKNOWN_CHANNEL = "Unknown Channel"


def top_channels_from(channel_counts: DataFrame, keys: Sequence[str] = ACCOUNT,
                      n: int = 10) -> DataFrame:
    """Rank (keys, channel_name, message_count) rows; null label renamed after grouping."""
    named = channel_counts.select(
        *keys, F.coalesce("channel_name", F.lit(UNKNOWN_CHANNEL)).alias("channel_name"),
        F.col("channel_name").isNull().alias("_null"), "message_count")
    ranked = top_k(named, keys, [F.desc("message_count"), F.asc("channel_name"), F.asc("_null")], n)
    return ranked.select(*keys, F.col("rank").cast("int"), "channel_name", "message_count")


def channel_counts(messages: DataFrame, year="all", keys: Sequence[str] = ACCOUNT) -> DataFrame:
    return (in_year(messages, year).groupBy(*keys, "channel_name")
            .agg(F.count(F.lit(1)).alias("message_count")))


def top_channels(messages: DataFrame, year="all", keys: Sequence[str] = ACCOUNT,
                 n: int = 10) -> DataFrame:
    """The account's ``n`` busiest channel labels, ties by name."""
    return top_channels_from(channel_counts(messages, year, keys), keys, n)


def top_channels_by_year(messages: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Each key's ten busiest channels of every UTC year."""
    return top_channels(messages.withColumn("year", F.year(utc_date("ts")).cast("bigint")), keys=[*keys, "year"])


def word_tokens(messages: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Kept tokens of lower-cased text split on single spaces.

    Tokens keep punctuation, tabs and newlines.  Kept: over four code
    points, not a link, not a stop word.  ``is_emoji_tag`` marks whole
    custom emoji tags, which only the current rules drop.
    """
    tok = F.explode(F.split(lower_text("contents"), " ", -1)).alias("word")
    tokens = messages.where(F.col("contents").isNotNull()).select(*keys, tok)
    kept = tokens.where((F.length("word") > 4) & ~F.col("word").startswith("http")
                        & ~F.col("word").isin(*terms.STOP_WORDS))
    return kept.withColumn("is_emoji_tag", F.col("word").rlike(terms.EMOJI_TOKEN_PATTERN))


def word_counts_from(tokens: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    return (tokens.groupBy(*keys, "word", "is_emoji_tag")
            .agg(F.count(F.lit(1)).alias("word_count")))


def top_words_from(word_counts: DataFrame, keys: Sequence[str] = ACCOUNT, n: int = 20,
                   keep_emoji_tokens: bool = False) -> DataFrame:
    counts = word_counts if keep_emoji_tokens else word_counts.where(~F.col("is_emoji_tag"))
    ranked = top_k(counts, keys, [F.desc("word_count"), F.asc("word")], n)
    return ranked.select(*keys, F.col("rank").cast("int"), "word", "word_count")


def top_words(messages: DataFrame, year="all", keys: Sequence[str] = ACCOUNT, n: int = 20,
              keep_emoji_tokens: bool = False) -> DataFrame:
    """The ``n`` most used kept words; the legacy rules keep emoji tags."""
    tokens = word_tokens(in_year(messages, year), keys)
    if not keep_emoji_tokens:
        tokens = tokens.where(~F.col("is_emoji_tag"))
    return top_words_from(word_counts_from(tokens, keys), keys, n, keep_emoji_tokens)


def emoji_tag_counts(messages: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Every custom emoji tag occurrence, counted per key and whole tag."""
    tags = (messages.where(F.col("contents").contains(":"))
            .select(*keys, F.explode(F.regexp_extract_all(
                "contents", F.lit(terms.EMOJI_TAG_PATTERN), 0)).alias("tag")))
    return tags.groupBy(*keys, "tag").agg(F.count(F.lit(1)).alias("emoji_count"))


def top_emojis_from(tag_counts: DataFrame, keys: Sequence[str] = ACCOUNT, n: int = 10) -> DataFrame:
    ranked = top_k(tag_counts, keys, [F.desc("emoji_count"), F.asc("tag")], n)
    return ranked.select(
        *keys, F.col("rank").cast("int"),
        F.regexp_extract("tag", r"^<a?:([^:]+):", 1).alias("emoji_name"),
        F.regexp_extract("tag", r":([0-9]+)>$", 1).alias("emoji_id"),
        F.col("tag").startswith("<a:").alias("is_animated"),
        "emoji_count")


def top_emojis(messages: DataFrame, year="all", keys: Sequence[str] = ACCOUNT,
               n: int = 10) -> DataFrame:
    """The ``n`` most used custom emoji tags, counting every occurrence."""
    return top_emojis_from(emoji_tag_counts(in_year(messages, year), keys), keys, n)


def emoji_name_counts(messages: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Older form: the name in each message's first tag, counted per message."""
    name = F.regexp_extract("contents", terms.EMOJI_NAME_PATTERN, 1)
    return (messages.where(F.col("contents").contains(":"))
            .select(*keys, name.alias("emoji_name"))
            .where(F.col("emoji_name") != "")
            .groupBy(*keys, "emoji_name").agg(F.count(F.lit(1)).alias("emoji_count")))


def top_emoji_names_from(name_counts: DataFrame, keys: Sequence[str] = ACCOUNT,
                         n: int = 10) -> DataFrame:
    ranked = top_k(name_counts, keys, [F.desc("emoji_count"), F.asc("emoji_name")], n)
    return ranked.select(*keys, F.col("rank").cast("int"), "emoji_name", "emoji_count")


def top_emoji_names(messages: DataFrame, year="all", keys: Sequence[str] = ACCOUNT,
                    n: int = 10) -> DataFrame:
    return top_emoji_names_from(emoji_name_counts(in_year(messages, year), keys), keys, n)


def total_emojis(messages: DataFrame, year="all", keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Sum of the top ten emoji counts, current and legacy forms; 0 if none."""
    m = in_year(messages, year)
    accounts = m.select(*keys).distinct()
    cur = (top_emojis(m, "all", keys).groupBy(*keys)
           .agg(F.sum("emoji_count").cast("bigint").alias("total_emojis")))
    leg = (top_emoji_names(m, "all", keys).groupBy(*keys)
           .agg(F.sum("emoji_count").cast("bigint").alias("total_emojis_legacy")))
    return (accounts.join(cur, list(keys), "left").join(leg, list(keys), "left")
            .fillna(0, ["total_emojis", "total_emojis_legacy"]))


def longest_message_aggs() -> list:
    """Greatest length over non-null text and the smallest text of that length."""
    c = F.col("contents")
    longest = F.min(F.when(c.isNotNull(), F.struct((-F.length(c)).alias("n"), c.alias("t"))))
    return [F.coalesce(F.max(F.length(c)), F.lit(0)).cast("bigint").alias("longest_message_length"),
            longest.alias("_longest")]


def longest_message(messages: DataFrame, year="all", keys: Sequence[str] = ACCOUNT) -> DataFrame:
    agg = in_year(messages, year).groupBy(*keys).agg(*longest_message_aggs())
    return agg.select(*keys, "longest_message_length",
                      F.col("_longest.t").alias("longest_message"))


# Expected-result SQL (DuckDB) over the chat_messages table.
TOP_CHANNELS_SQL = """
WITH c AS (SELECT account_id, channel_name, count(*) AS n FROM chat_messages GROUP BY 1, 2),
r AS (SELECT account_id, coalesce(channel_name, 'Unknown Channel') AS channel_name, n,
             row_number() OVER (PARTITION BY account_id
                                ORDER BY n DESC, coalesce(channel_name, 'Unknown Channel'),
                                         channel_name IS NULL) AS rk FROM c)
SELECT account_id, CAST(rk AS INTEGER) AS rank, channel_name, CAST(n AS BIGINT) AS message_count
FROM r WHERE rk <= 10
"""

TOP_CHANNELS_2024_SQL = """
WITH c AS (SELECT account_id, channel_name, count(*) AS n FROM chat_messages
           WHERE year(timezone('UTC', ts)) = 2024 GROUP BY 1, 2),
r AS (SELECT account_id, coalesce(channel_name, 'Unknown Channel') AS channel_name, n,
             row_number() OVER (PARTITION BY account_id
                                ORDER BY n DESC, coalesce(channel_name, 'Unknown Channel'),
                                         channel_name IS NULL) AS rk FROM c)
SELECT account_id, CAST(rk AS INTEGER) AS rank, channel_name, CAST(n AS BIGINT) AS message_count
FROM r WHERE rk <= 10
"""

_STOP_SQL = ", ".join(f"'{w}'" for w in terms.STOP_WORDS)

TOP_WORDS_SQL = f"""
WITH t AS (SELECT account_id, unnest(string_split(lower(contents), ' ')) AS word
           FROM chat_messages WHERE contents IS NOT NULL),
k AS (SELECT * FROM t WHERE length(word) > 4 AND NOT starts_with(word, 'http')
        AND word NOT IN ({_STOP_SQL})
        AND NOT regexp_full_match(word, '<a?:.+:[0-9]+>')),
c AS (SELECT account_id, word, count(*) AS n FROM k GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, word) AS rk FROM c)
SELECT account_id, CAST(rk AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS word_count
FROM r WHERE rk <= 20
"""

TOP_EMOJIS_SQL = """
WITH t AS (SELECT account_id, unnest(regexp_extract_all(contents, '<a?:[^:]+:[0-9]+>')) AS tag
           FROM chat_messages),
c AS (SELECT account_id, tag, count(*) AS n FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, tag) AS rk FROM c)
SELECT account_id, CAST(rk AS INTEGER) AS rank,
       regexp_extract(tag, '^<a?:([^:]+):', 1) AS emoji_name,
       regexp_extract(tag, ':([0-9]+)>$', 1) AS emoji_id,
       starts_with(tag, '<a:') AS is_animated,
       CAST(n AS BIGINT) AS emoji_count
FROM r WHERE rk <= 10
"""

TOP_EMOJI_NAMES_SQL = """
WITH t AS (SELECT account_id, regexp_extract(contents, '<a?:([^:]+):[0-9]+>', 1) AS name
           FROM chat_messages WHERE contents IS NOT NULL),
c AS (SELECT account_id, name, count(*) AS n FROM t WHERE name <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, name) AS rk FROM c)
SELECT account_id, CAST(rk AS INTEGER) AS rank, name AS emoji_name, CAST(n AS BIGINT) AS emoji_count
FROM r WHERE rk <= 10
"""

TOTAL_EMOJIS_SQL = f"""
WITH a AS (SELECT DISTINCT account_id FROM chat_messages),
cur AS (SELECT account_id, sum(emoji_count) AS s FROM ({TOP_EMOJIS_SQL}) GROUP BY 1),
leg AS (SELECT account_id, sum(emoji_count) AS s FROM ({TOP_EMOJI_NAMES_SQL}) GROUP BY 1)
SELECT a.account_id, CAST(coalesce(cur.s, 0) AS BIGINT) AS total_emojis,
       CAST(coalesce(leg.s, 0) AS BIGINT) AS total_emojis_legacy
FROM a LEFT JOIN cur USING (account_id) LEFT JOIN leg USING (account_id)
"""

LONGEST_MESSAGE_SQL = """
WITH l AS (SELECT account_id, contents, length(contents) AS n FROM chat_messages),
b AS (SELECT account_id, max(n) AS mx FROM l GROUP BY 1)
SELECT b.account_id, CAST(coalesce(b.mx, 0) AS BIGINT) AS longest_message_length,
       (SELECT min(contents) FROM l WHERE l.account_id = b.account_id AND l.n = b.mx) AS longest_message
FROM b
"""

TOP_CHANNELS_BY_YEAR_SQL = """
WITH c AS (
  SELECT account_id, CAST(year(timezone('UTC', ts)) AS BIGINT) AS year, channel_name AS name, count(*) AS n
  FROM chat_messages GROUP BY 1, 2, 3),
r AS (
  SELECT account_id, year, coalesce(name, 'Unknown Channel') AS channel_name, n AS message_count,
         row_number() OVER (PARTITION BY account_id, year
                            ORDER BY n DESC, coalesce(name, 'Unknown Channel'), name NULLS FIRST) AS rank
  FROM c)
SELECT account_id, year, CAST(rank AS INTEGER) AS rank, channel_name, message_count FROM r WHERE rank <= 10
"""

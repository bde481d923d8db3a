"""The activity recap: one record of 47 fields per account and scope.

A scope is any set of key columns over a message DataFrame: the account
alone (all time), account and year (every year), or account and a
request's scope.  The plan reads the scoped messages in four branches,
each ending in one row per key, and joins them:

1. the fused aggregate: counts, text volume, thirteen signals (current and
   legacy term lists), first and last instant, longest message;
2. the calendar: messages are counted per (keys, date, hour, channel)
   cell, one grouping-sets aggregate re-counts the cells by hour, weekday,
   month, year, date, channel-day and channel, and one more aggregate
   folds those bounded lists (at most 24 hours, 7 days, one entry per
   calendar month, year or active day) into the distributions, peaks,
   day count, streak and conversation starters; channels are ranked with
   a windowed top-k instead of being collected;
3. bursts, lagged within (keys, date) so no task sorts a whole account;
4. text: one explode yields every kept word, custom emoji tag and
   first-tag name; one aggregate counts them and one windowed top-k ranks
   all lists at once.

Current and legacy rules differ only in the final projection, chosen by a
column, so a plan answering both kinds of request joins the branches once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.functions import terms
from chatterlens.functions.expressions import (lower_text, month_label, utc_date, utc_hour,
                                               weekday_name)
from chatterlens.operators import rankings as rk
from chatterlens.operators import sequences as seq
from chatterlens.operators.common import in_year
from chatterlens.operators.signals import (SIGNAL_COLUMNS, legacy_signal_aggs, signal_aggs,
                                           with_lowered)
from chatterlens.operators.volume import day_span, finish_text_volume, text_volume_aggs

PROFILES = ("current", "legacy")

RECAP_FIELDS = (
    "year", "available_years", "total_messages", "total_words", "total_characters",
    "avg_message_length", "avg_words_per_message", "days_active", "total_days_span",
    "first_message_date", "last_message_date", "hourly_distribution",
    "day_of_week_distribution", "monthly_distribution", "yearly_distribution",
    "ghosting_days", "total_emojis", *SIGNAL_COLUMNS, "burst_sequences",
    "conversation_starters", "longest_streak", "top_channels", "peak_hour",
    "peak_hour_count", "peak_day", "peak_day_count", "busiest_day", "busiest_day_count",
    "most_active_month", "most_active_month_count", "top_words", "top_emojis",
    "longest_message_length", "reply_count", "avg_response_time_seconds")

CHANNEL_TYPE = "array<struct<name:string,count:bigint>>"
WORD_TYPE = "array<struct<word:string,count:bigint>>"
EMOJI_TYPE = "array<struct<name:string,id:string,is_animated:boolean,count:bigint>>"

TOP_WORDS, TOP_EMOJIS, TOP_CHANNELS, TOP_MONTHS = 20, 10, 10, 12


def _entries_to_map(entries: Column, key: str, value: str) -> Column:
    return F.map_from_entries(F.transform(
        entries, lambda e: F.struct(e[key].alias("key"), e[value].alias("value"))))


def _fused(m: DataFrame, keys: Sequence[str], within: Sequence[str]) -> DataFrame:
    low = F.col("_lowered")
    base = with_lowered(m).groupBy(*keys, *within).agg(
        F.count(F.lit(1)).alias("total_messages"),
        *text_volume_aggs(), *signal_aggs(lowered=low),
        *legacy_signal_aggs(prefix="legacy_", lowered=low),
        *rk.longest_message_aggs(),
        utc_date(F.min("ts")).alias("first_message_date"),
        utc_date(F.max("ts")).alias("last_message_date")).drop("_longest")
    if within:
        merged = {"longest_message_length": F.max, "first_message_date": F.min, "last_message_date": F.max}
        base = base.groupBy(*keys).agg(*(merged.get(name, F.sum)(name).alias(name)
                                         for name in base.columns if name not in (*keys, *within)))
    return finish_text_volume(base)


def _calendar(m: DataFrame, keys: Sequence[str], within: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Per-key calendar record and ranked channel counts."""
    cells = (m.groupBy(*keys, *within, utc_date("ts").alias("date"), utc_hour("ts").alias("hour"),
                       "channel_name")
             .agg(F.count(F.lit(1)).alias("n")))
    cells = cells.select(*keys, "date", "hour", "channel_name", "n",
                         weekday_name("date").alias("day"), month_label("date").alias("month"),
                         F.year("date").cast("bigint").alias("_year"))
    cols = [*keys, "hour", "day", "month", "_year", "date", "channel_name"]
    sets = {"hour": ["hour"], "day": ["day"], "month": ["month"], "year": ["_year"],
            "date": ["date"], "channel_day": ["date", "channel_name"], "channel": ["channel_name"]}
    gid = {name: sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols)
                     if c not in keys and c not in extra)
           for name, extra in sets.items()}
    counted = (cells.groupingSets([[*keys, *extra] for extra in sets.values()], *cols)
               .agg(F.grouping_id().alias("_set"), F.sum("n").cast("bigint").alias("n")))

    def entries(name: str, *fields: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("_set") == gid[name], F.struct(*fields))))

    neg = (-F.col("n")).alias("neg")
    rec = counted.where(F.col("_set") != gid["channel"]).groupBy(*keys).agg(
        entries("hour", F.col("hour").alias("hour"), F.col("n").alias("n")).alias("_hours"),
        entries("day", neg, F.col("day").alias("day"), F.col("n").alias("n")).alias("_days"),
        entries("month", neg, F.col("month").alias("month"), F.col("n").alias("n")).alias("_months"),
        entries("year", F.col("_year").alias("year"), F.col("n").alias("n")).alias("_years"),
        entries("date", F.col("date").alias("date"), F.col("n").alias("n")).alias("_dates"),
        F.count_if(F.col("_set") == gid["channel_day"]).alias("conversation_starters"))

    def run(acc: Column, d: Column) -> Column:
        follows = acc["prev"].isNotNull() & (F.datediff(d["date"], acc["prev"]) == 1)
        length = F.when(follows, acc["run"] + 1).otherwise(F.lit(1))
        return F.struct(d["date"].alias("prev"), length.alias("run"),
                        F.greatest(acc["best"], length).alias("best"))

    start = F.struct(F.lit(None).cast("date").alias("prev"), F.lit(0).alias("run"),
                     F.lit(0).alias("best"))
    peak_hour = F.array_min(F.transform("_hours", lambda e: F.struct((-e["n"]).alias("neg"), e["hour"].alias("v"))))
    busiest = F.array_min(F.transform("_dates", lambda e: F.struct((-e["n"]).alias("neg"), e["date"].alias("v"))))
    months = F.slice(F.col("_months"), 1, TOP_MONTHS)
    calendar = rec.select(
        *keys,
        F.size("_dates").cast("bigint").alias("days_active"),
        _entries_to_map(F.col("_hours"), "hour", "n").alias("_hourly"),
        _entries_to_map(F.col("_days"), "day", "n").alias("day_of_week_distribution"),
        _entries_to_map(months, "month", "n").alias("monthly_distribution"),
        F.transform("_years", lambda e: F.struct(e["year"].cast("string").alias("k"), e["n"].alias("n")))
        .alias("_yearly"),
        F.reverse(F.transform("_years", lambda e: e["year"])).alias("scoped_years"),
        peak_hour["v"].alias("peak_hour"), (-peak_hour["neg"]).alias("peak_hour_count"),
        F.col("_days")[0]["day"].alias("peak_day"), F.col("_days")[0]["n"].alias("peak_day_count"),
        busiest["v"].alias("busiest_day"), (-busiest["neg"]).alias("busiest_day_count"),
        F.col("_months")[0]["month"].alias("most_active_month"),
        F.col("_months")[0]["n"].alias("most_active_month_count"),
        F.aggregate("_dates", start, run)["best"].cast("bigint").alias("longest_streak"),
        "conversation_starters")
    calendar = (calendar
                .withColumn("hourly_distribution", F.map_from_entries(F.transform(
                    F.map_entries("_hourly"), lambda e: F.struct(e["key"].cast("string").alias("key"),
                                                                 e["value"].alias("value")))))
                .withColumn("yearly_distribution", _entries_to_map(F.col("_yearly"), "k", "n"))
                .drop("_hourly", "_yearly"))

    channel_counts = (counted.where(F.col("_set") == gid["channel"])
                      .select(*keys, "channel_name", F.col("n").alias("message_count")))
    channels = rk.top_channels_from(channel_counts, keys, TOP_CHANNELS)
    channels = channels.groupBy(*keys).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("rank", "channel_name", "message_count"))),
        lambda e: F.struct(e["channel_name"].alias("name"), e["message_count"].alias("count")))
        .alias("top_channels"))
    return calendar, channels


def _text(m: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ranked words (both profiles), emoji tags and first-tag names per key."""
    c = F.col("contents")
    name = F.regexp_extract(c, terms.EMOJI_NAME_PATTERN, 1)
    lists = F.array(F.split(lower_text(c), " ", -1), F.regexp_extract_all(c, F.lit(terms.EMOJI_TAG_PATTERN), 0),
                    F.when(name != "", F.array(name)))
    # The kind of an item is the place of its list.
    is_word, item = F.col("kind") == 0, F.col("item")
    kept = (F.length(item) > 4) & ~item.startswith("http") & ~item.isin(*terms.STOP_WORDS)
    counted = (m.where(c.isNotNull()).select(*keys, F.posexplode(lists).alias("kind", "items"))
               .select(*keys, "kind", F.explode("items").alias("item")).where(~is_word | kept)
               .groupBy(*keys, "kind", "item").agg(F.count(F.lit(1)).alias("n")))
    # Each counted item joins the rankings it belongs to: plain words rank
    # under both profiles, emoji-tag words only under the legacy one.
    groups = (F.when(is_word & F.col("item").rlike(terms.EMOJI_TOKEN_PATTERN), F.array(F.lit("words_legacy")))
              .when(is_word, F.array(F.lit("words"), F.lit("words_legacy")))
              .when(F.col("kind") == 1, F.array(F.lit("emojis")))
              .otherwise(F.array(F.lit("emoji_names"))))
    grouped = counted.select(*keys, F.explode(groups).alias("grp"), "item", "n")
    w = Window.partitionBy(*keys, "grp").orderBy(F.desc("n"), F.asc("item"))
    ranked = (grouped.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_WORDS)
              .where((F.col("rank") <= TOP_EMOJIS) | F.col("grp").startswith("words")))

    def ranked_list(grp: str) -> Column:
        return F.transform(F.sort_array(F.collect_list(F.when(
            F.col("grp") == grp, F.struct("rank", "item", "n")))),
            lambda e: F.struct(e["item"].alias("item"), e["n"].alias("n")))

    lists = ranked.groupBy(*keys).agg(*[ranked_list(g).alias(g) for g in
                                        ("words", "words_legacy", "emojis", "emoji_names")])

    def word_list(col: str) -> Column:
        return F.transform(col, lambda e: F.struct(e["item"].alias("word"), e["n"].alias("count")))

    def total(col: str) -> Column:
        return F.aggregate(F.transform(col, lambda e: e["n"]), F.lit(0).cast("bigint"),
                           lambda a, x: a + x)

    tag_list = F.transform("emojis", lambda e: F.struct(
        F.regexp_extract(e["item"], r"^<a?:([^:]+):", 1).alias("name"),
        F.regexp_extract(e["item"], r":([0-9]+)>$", 1).alias("id"),
        e["item"].startswith("<a:").alias("is_animated"), e["n"].alias("count")))
    name_list = F.transform("emoji_names", lambda e: F.struct(
        e["item"].alias("name"), F.lit(None).cast("string").alias("id"),
        F.lit(False).alias("is_animated"), e["n"].alias("count")))
    return lists.select(*keys, word_list("words").alias("top_words_current"),
                        word_list("words_legacy").alias("top_words_legacy"),
                        tag_list.alias("top_emojis_current"), name_list.alias("top_emojis_legacy"),
                        total("emojis").alias("total_emojis_current"),
                        total("emoji_names").alias("total_emojis_legacy"))


@dataclass
class RecapTable:
    """The joined per-key branches, before a profile is applied."""

    keys: tuple[str, ...]
    joined: DataFrame


def recap_table(scoped: DataFrame, keys: Sequence[str], within: Sequence[str] = ()) -> RecapTable:
    """The branches of the recap, one row per value of ``keys``.

    ``within`` names further columns that follow from a message's date.  The fused aggregate
    and the calendar then count by these too, and merge the counts.  A plan that also holds
    the table by ``[*keys, *within]`` makes these counts once for both.
    """
    keys = tuple(keys)
    m = scoped.select(*keys, *within, "ts", "contents", "attachments", "channel_name")
    calendar, channels = _calendar(m, keys, within)
    joined = (_fused(m, keys, within)
              .join(calendar, list(keys), "left")
              .join(channels, list(keys), "left")
              .join(seq.burst_sequences(m, "all", keys), list(keys), "left")
              .join(_text(m, keys), list(keys), "left"))
    return RecapTable(keys, joined)


def recap_fields(legacy: Column, year: Column, available_years: Column) -> dict[str, Column]:
    """The record's fields over a :func:`recap_table` row.

    ``legacy`` is a boolean column (or literal) choosing the older rules:
    span without the one-day exception, unclamped ghosting, longer term
    lists, words keeping emoji tags and first-tag emoji names.
    """
    first, last = F.col("first_message_date"), F.col("last_message_date")
    active = F.col("days_active")
    zero = F.lit(0).cast("bigint")
    span = F.when(legacy, day_span(first, last, legacy=True)).otherwise(day_span(first, last))
    ghost = F.when(legacy, day_span(first, last, legacy=True) - active).otherwise(
        F.greatest(zero, day_span(first, last) - active))
    sig = {name: F.col(name).cast("bigint") for name in SIGNAL_COLUMNS}
    for name in ("sentiment_positive", "sentiment_negative", "voice_of_reason_count"):
        sig[name] = F.when(legacy, F.col("legacy_" + name)).otherwise(F.col(name)).cast("bigint")

    def pick(base: str) -> Column:
        return F.when(legacy, F.col(base + "_legacy")).otherwise(F.col(base + "_current"))

    return {
        "year": year,
        "available_years": F.coalesce(available_years, F.array().cast("array<bigint>")),
        "total_messages": F.col("total_messages").cast("bigint"),
        "total_words": F.col("total_words"),
        "total_characters": F.col("total_characters"),
        "avg_message_length": F.col("avg_message_length"),
        "avg_words_per_message": F.col("avg_words_per_message"),
        "days_active": F.coalesce(active, zero),
        "total_days_span": F.coalesce(span, zero),
        "first_message_date": first,
        "last_message_date": last,
        "hourly_distribution": F.col("hourly_distribution"),
        "day_of_week_distribution": F.col("day_of_week_distribution"),
        "monthly_distribution": F.col("monthly_distribution"),
        "yearly_distribution": F.col("yearly_distribution"),
        "ghosting_days": F.coalesce(ghost, zero),
        "total_emojis": F.coalesce(pick("total_emojis"), zero),
        **sig,
        "burst_sequences": F.coalesce(F.col("burst_sequences"), zero),
        "conversation_starters": F.coalesce(F.col("conversation_starters"), zero),
        "longest_streak": F.coalesce(F.col("longest_streak"), zero),
        "top_channels": F.coalesce(F.col("top_channels"), F.array().cast(CHANNEL_TYPE)),
        "peak_hour": F.coalesce(F.col("peak_hour"), zero),
        "peak_hour_count": F.coalesce(F.col("peak_hour_count"), zero),
        "peak_day": F.coalesce(F.col("peak_day"), F.lit("Unknown")),
        "peak_day_count": F.coalesce(F.col("peak_day_count"), zero),
        "busiest_day": F.col("busiest_day"),
        "busiest_day_count": F.coalesce(F.col("busiest_day_count"), zero),
        "most_active_month": F.col("most_active_month"),
        "most_active_month_count": F.coalesce(F.col("most_active_month_count"), zero),
        "top_words": F.coalesce(pick("top_words"), F.array().cast(WORD_TYPE)),
        "top_emojis": F.coalesce(pick("top_emojis"), F.array().cast(EMOJI_TYPE)),
        "longest_message_length": F.col("longest_message_length"),
        "reply_count": zero,
        "avg_response_time_seconds": F.lit(0.0),
    }


def assemble(table: RecapTable, profile: str, year: Column,
             available_years: Column | None = None, extra_keys: Sequence[str] = ()) -> DataFrame:
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}")
    legacy = F.lit(profile == "legacy")
    avail = available_years if available_years is not None else F.col("scoped_years")
    fields = recap_fields(legacy, year, avail)
    return table.joined.select("account_id", *extra_keys,
                               *[c.alias(n) for n, c in fields.items()])


def recap_all_time(messages: DataFrame, profile: str = "current", within: Sequence[str] = ()) -> DataFrame:
    """All-time recap, one row per account; year is 'all'.  ``within`` is that of `recap_table`."""
    return assemble(recap_table(messages, ["account_id"], within), profile, F.lit("all"))


def recap_every_year(messages: DataFrame, profile: str = "current") -> DataFrame:
    """Recap per account and UTC year with messages; streaks cut at year bounds.

    ``available_years`` still lists every year of the account: it is the
    collected year keys of the account's rows, joined back by account.
    """
    from chatterlens.operators.scope import with_year
    table = recap_table(with_year(messages), ["account_id", "year"])
    years = (table.joined.select("account_id", "year").groupBy("account_id")
             .agg(F.sort_array(F.collect_list("year"), asc=False).alias("_all_years")))
    joined = table.joined.join(years, "account_id", "left")
    avail = F.col("_all_years") if profile == "current" else F.array(F.col("year"))
    return assemble(RecapTable(table.keys, joined), profile, F.col("year").cast("string"), avail)


def recap_legacy_year(messages: DataFrame, year: int = 2025) -> DataFrame:
    """The stored-data path's recap: only ``year`` is read, legacy rules apply."""
    table = recap_table(in_year(messages, year), ["account_id"])
    return assemble(table, "legacy", F.lit(str(year)))


def _camel(name: str) -> str:
    first, *others = name.split("_")
    return first + "".join(map(str.capitalize, others))


def recap_documents(recaps: DataFrame) -> DataFrame:
    """``account_id, year, document``: each recap as one JSON object with members in camel case.

    Maps become objects; nulls are written out; the year is a number unless it is 'all'.
    """
    emojis = F.transform("top_emojis", lambda e: F.struct(e["name"].alias("name"), e["id"].alias("id"),
                                                          e["is_animated"].alias("isAnimated"), e["count"].alias("count")))
    fields = [(emojis if name == "top_emojis" else F.col(name)).alias(_camel(name)) for name in RECAP_FIELDS if name != "year"]
    year = F.when(F.col("year") == "all", F.lit('"all"')).otherwise(F.col("year"))
    others = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return recaps.select("account_id", "year", F.concat(F.lit('{"year":'), year, F.lit(","), F.substring(others, 2, 1 << 30)).alias("document"))

"""Tables derived from recap records: rates, chronotypes, highlights, summary.

These turn the recap's counts into the percentages and classes the
year-in-review deck shows, as feature and segment tables over all
accounts.  Rounding follows Math.round (halves up) and percentages divide
before multiplying, so 29 of 200 is 14.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.expressions import percent, rounded_ratio

WORDS_PER_NOVEL = 50_000


RATE_COLUMNS = ("messages_per_active_day", "novels", "active_percent", "night_owl_percent",
                "early_bird_percent", "weekend_percent", "hype_percent", "screaming_percent",
                "positive_percent")


def rate_columns() -> dict[str, Column]:
    """The rounded rates as expressions over recap columns."""
    c = F.col
    total = c("total_messages")
    pos, neg = c("sentiment_positive"), c("sentiment_negative")
    return {
        "messages_per_active_day": rounded_ratio(total, c("days_active")),
        "novels": rounded_ratio(c("total_words"), F.lit(WORDS_PER_NOVEL)),
        "active_percent": percent(c("days_active"), c("total_days_span")),
        "night_owl_percent": percent(c("night_owl_count"), total),
        "early_bird_percent": percent(c("early_bird_count"), total),
        "weekend_percent": percent(c("weekend_count"), total),
        "hype_percent": percent(c("hype_person_count"), total),
        "screaming_percent": percent(c("screaming_count"), total),
        "positive_percent": F.when(pos + neg > 0, percent(pos, pos + neg)),
    }


def with_rates(recap: DataFrame) -> DataFrame:
    """The recap with its rate columns added (no join back to the recap)."""
    return recap.withColumns(rate_columns())


def engagement_rates(recap: DataFrame) -> DataFrame:
    """Rounded activity rates and percentages of each recap row."""
    return with_rates(recap).select("account_id", *RATE_COLUMNS)


def chronotype_expr(night: Column, early: Column) -> Column:
    """Night owl beats early bird on rounded percentages, each above 3 %."""
    return (F.when((night > early) & (night > 3), F.lit("night_owl"))
            .when(early > 3, F.lit("early_bird")))


def daypart_expr(hour: Column) -> Column:
    return (F.when((hour >= 5) & (hour < 12), F.lit("morning"))
            .when((hour >= 12) & (hour < 17), F.lit("afternoon"))
            .when((hour >= 17) & (hour < 21), F.lit("evening"))
            .otherwise(F.lit("night")))


def chronotypes(recap: DataFrame) -> DataFrame:
    return with_rates(recap).select(
        "account_id",
        chronotype_expr(F.col("night_owl_percent"), F.col("early_bird_percent")).alias("chronotype"),
        daypart_expr(F.col("peak_hour")).alias("peak_daypart"))


def chronotype_segments(recap: DataFrame) -> DataFrame:
    """Accounts and messages per (chronotype, peak part of day) segment."""
    r = with_rates(recap)
    joined = r.select(
        chronotype_expr(F.col("night_owl_percent"), F.col("early_bird_percent")).alias("chronotype"),
        daypart_expr(F.col("peak_hour")).alias("peak_daypart"), "total_messages")
    return (joined.groupBy("chronotype", "peak_daypart")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sum("total_messages").cast("bigint").alias("messages"))
            .withColumn("avg_messages", F.col("messages") / F.col("accounts")))


def recap_summary(recap: DataFrame) -> DataFrame:
    """The closing card: headline numbers, favourites and mood (50 if none)."""
    r = with_rates(recap)
    first_emoji = F.try_element_at("top_emojis", F.lit(1))
    return r.select(
        "account_id", "total_messages", "total_words", "days_active",
        F.coalesce(F.try_element_at("top_channels", F.lit(1))["name"], F.lit("Unknown")).alias("top_channel"),
        first_emoji["name"].alias("top_emoji_name"),
        first_emoji["id"].alias("top_emoji_id"),
        first_emoji["is_animated"].alias("top_emoji_is_animated"),
        F.try_element_at("top_words", F.lit(1))["word"].alias("top_word"),
        "peak_hour", "longest_streak",
        F.coalesce(F.col("positive_percent"), F.lit(50).cast("bigint")).alias("positive_percent"),
        "busiest_day", "busiest_day_count")


def _text(x: Column) -> Column:
    return x.cast("string")


def _first_names(items: str, field: str, n: int = 5) -> Column:
    return F.array_join(F.transform(F.slice(F.col(items), 1, n), lambda e: e[field]), ", ")


def deck_highlights(recap: DataFrame) -> DataFrame:
    """The highlights each recap earns, in deck order.

    One row per earned highlight: its position in the deck (1-based, over
    the highlights the account earns), id, the value it shows as text and
    whether its second, "notable" threshold is passed.
    """
    r = with_rates(recap)
    c = F.col
    night, early = c("night_owl_percent"), c("early_bird_percent")
    chrono = chronotype_expr(night, early)
    sentiment_total = c("sentiment_positive") + c("sentiment_negative")
    no = F.lit(False)
    rules = [
        ("total-messages", F.lit(True), _text(c("total_messages")), c("total_messages") > 100_000),
        ("total-words", c("total_words") > 0, _text(c("total_words")), c("total_words") > 500_000),
        ("days-active", F.lit(True), _text(c("days_active")), no),
        ("longest-streak", c("longest_streak") > 1, _text(c("longest_streak")), c("longest_streak") > 30),
        ("peak-hour", F.lit(True), _text(c("peak_hour")), c("peak_hour") < 5),
        ("night-owl", chrono == "night_owl", _text(night), no),
        ("early-bird", chrono == "early_bird", _text(early), no),
        ("weekend-warrior", c("weekend_percent") > 25, _text(c("weekend_percent")), no),
        ("top-channels", F.size("top_channels") > 0, _first_names("top_channels", "name"), no),
        ("busiest-day", c("busiest_day").isNotNull(), _text(c("busiest_day_count")), c("busiest_day_count") > 500),
        ("most-active-month", c("most_active_month").isNotNull(), c("most_active_month"), no),
        ("burst-mode", c("burst_sequences") > 100, _text(c("burst_sequences")), no),
        ("conversation-starter", c("conversation_starters") > 50, _text(c("conversation_starters")), no),
        ("hype-person", c("hype_percent") > 15, _text(c("hype_percent")), no),
        ("screaming", c("screaming_percent") > 3, _text(c("screaming_percent")), no),
        ("curious-mind", c("question_count") > 100, _text(c("question_count")), no),
        ("voice-of-reason", c("voice_of_reason_count") > 50, _text(c("voice_of_reason_count")), no),
        ("link-sharer", c("links_shared") > 100, _text(c("links_shared")), no),
        ("mentions", c("mentions_given") > 100, _text(c("mentions_given")), no),
        ("top-emojis", F.size("top_emojis") > 0, _first_names("top_emojis", "name"), no),
        ("emoji-only", c("emoji_only_count") > 50, _text(c("emoji_only_count")), no),
        ("top-words", F.size("top_words") > 0, _first_names("top_words", "word"), no),
        ("sentiment", sentiment_total > 0, _text(c("positive_percent")), c("positive_percent") > 70),
        ("longest-message", c("longest_message_length") > 500, _text(c("longest_message_length")),
         c("longest_message_length") > 2_000),
        ("ghosting", c("ghosting_days") > 10, _text(c("ghosting_days")), no),
    ]
    cards = F.array(*[
        F.struct(F.lit(i + 1).alias("deck_order"), F.lit(hid).alias("highlight_id"),
                 F.coalesce(earned, no).alias("earned"), value.alias("value"),
                 F.coalesce(notable, no).alias("is_notable"))
        for i, (hid, earned, value, notable) in enumerate(rules)])
    earned = F.filter(cards, lambda e: e["earned"])
    return (r.select("account_id", F.posexplode(earned).alias("pos", "card"))
            .select("account_id", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("card.highlight_id").alias("highlight_id"),
                    F.col("card.value").alias("value"),
                    F.col("card.is_notable").alias("is_notable")))

"""Hand-made boundary messages with values worked out by hand from the rules.

All rows are made up for the test.  They sit on the edges the rules care
about: the year boundary, gaps of exactly 30 s and 30.001 s, equal
timestamps, the last night-owl instant, repeated emoji tags, legacy-only
terms and too-short all-caps text.
"""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import types as T

from chatterlens.operators import calendar as cal
from chatterlens.operators import rankings as rk
from chatterlens.operators import scope as sc
from chatterlens.operators import sequences as seq
from chatterlens.operators import signals as sig
from chatterlens.operators import volume as vol
from chatterlens.plans import recap

SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("account_id", T.StringType()), ("message_id", T.StringType()),
    ("ts", T.TimestampType()), ("contents", T.StringType()),
    ("attachments", T.StringType()), ("channel_name", T.StringType())]])


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


ROWS = [
    ("1", utc(2024, 12, 31, 23, 59, 50), "general", "happy new year!", None),
    ("2", utc(2025, 1, 1, 0, 0, 20), "general", "HELLO WORLD", None),
    ("3", utc(2025, 1, 1, 0, 0, 50, 1000), "general", "hello  world?", None),
    ("4", utc(2025, 1, 1, 0, 0, 50, 1000), "sam", "", ""),
    ("5", utc(2025, 1, 2, 4, 59, 59, 999000), "general", "<:wave:11> <:wave:11> <a:spin:22>", None),
    ("6", utc(2025, 1, 2, 5, 0, 0), "sam", "whatever, lovely", None),
    ("7", utc(2025, 1, 4, 8, 59, 59), "general", "Actually see https://x.test/?q=1 @sam", "f.png"),
    ("8", utc(2025, 1, 4, 9, 0, 0), "general", "😀😀", None),
    ("9", utc(2025, 1, 5, 12, 0, 0), "dev", "cool, in fact I edited it though", None),
    ("10", utc(2025, 2, 3, 12, 30, 0), "dev", "???", None),
    ("11", utc(2025, 2, 3, 23, 0, 0), "dev", "LOL", None),
    ("12", utc(2025, 2, 3, 23, 10, 0), "general", "hello there <:wave:99>", None),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [("acct", i, ts, c, a, ch) for i, ts, ch, c, a in ROWS]
    return spark.createDataFrame(rows, SCHEMA)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


@pytest.mark.parametrize("year,expected", [
    ("all", (12, 30, 187, 6, 34, 28, 1, 3, 1, 1, 1, 2, 3, 4, 2, 3, 4, 9, 3, 37)),
    (2025, (11, 27, 172, 5, 33, 28, 1, 3, 1, 1, 0, 2, 3, 4, 2, 3, 3, 8, 2, 37)),
    (2024, (1, 3, 15, 1, 1, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 1, 1, 15)),
])
def test_counts(golden, year, expected):
    got = (
        one(vol.total_messages(golden, year))["total_messages"],
        one(vol.text_stats(golden, year))["total_words"],
        one(vol.text_stats(golden, year))["total_characters"],
        one(vol.date_stats(golden, year))["days_active"],
        one(vol.date_stats(golden, year))["total_days_span"],
        one(vol.ghosting_days(golden, year))["ghosting_days"],
    )
    s = one(sig.signal_counts(golden, year))
    got += (s["screaming_count"], s["question_count"], s["links_shared"], s["mentions_given"],
            s["hype_person_count"], s["emoji_only_count"], s["edits_count"], s["night_owl_count"],
            s["early_bird_count"], s["weekend_count"])
    got += (one(seq.burst_sequences(golden, year))["burst_sequences"],
            one(seq.conversation_starters(golden, year))["conversation_starters"],
            one(seq.longest_streak(golden, year))["longest_streak"],
            one(rk.longest_message(golden, year))["longest_message_length"])
    assert got == expected


def test_tone_profiles(golden):
    cur = one(sig.signal_counts(golden))
    leg = one(sig.signal_counts_legacy(golden))
    assert (cur["sentiment_positive"], cur["sentiment_negative"], cur["voice_of_reason_count"]) == (3, 1, 1)
    assert (leg["sentiment_positive"], leg["sentiment_negative"], leg["voice_of_reason_count"]) == (4, 2, 2)


def test_legacy_span_for_single_day(golden):
    d = one(vol.date_stats(golden, 2024))
    assert (d["total_days_span"], d["total_days_span_legacy"]) == (1, 0)
    g = one(vol.ghosting_days(golden, 2024))
    assert (g["ghosting_days"], g["ghosting_days_legacy"]) == (0, -1)


def test_peaks_break_ties_by_key(golden):
    assert one(cal.peak_hour(golden))["peak_hour"] == 0
    p = one(cal.peak_day(golden))
    assert (p["peak_day"], p["peak_day_count"]) == ("Monday", 3)
    b = one(cal.busiest_day(golden))
    assert (b["busiest_day"], b["busiest_day_count"]) == (date(2025, 1, 1), 3)
    m = one(cal.most_active_month(golden))
    assert (m["most_active_month"], m["most_active_month_count"]) == ("2025-01", 8)
    assert one(cal.peak_hour(golden, 2024))["peak_hour"] == 23
    assert one(cal.peak_day(golden, 2024))["peak_day"] == "Tuesday"


def test_channels(golden):
    rows = [(r.channel_name, r.message_count) for r in rk.top_channels(golden).orderBy("rank").collect()]
    assert rows == [("general", 7), ("dev", 3), ("sam", 2)]


def test_words_and_emojis(golden):
    words = [(r.word, r.word_count) for r in rk.top_words(golden).orderBy("rank").collect()]
    assert words[0] == ("hello", 3)
    assert sorted(w for w, _ in words[1:]) == sorted(
        ["actually", "cool,", "edited", "happy", "lovely", "though", "whatever,", "world", "world?", "year!"])
    legacy = dict((r.word, r.word_count) for r in rk.top_words(golden, keep_emoji_tokens=True).collect())
    assert legacy["<:wave:11>"] == 2 and legacy["<:wave:99>"] == 1 and legacy["<a:spin:22>"] == 1
    emojis = [(r.emoji_name, r.emoji_id, r.is_animated, r.emoji_count)
              for r in rk.top_emojis(golden).orderBy("rank").collect()]
    assert emojis == [("wave", "11", False, 2), ("wave", "99", False, 1), ("spin", "22", True, 1)]
    names = [(r.emoji_name, r.emoji_count) for r in rk.top_emoji_names(golden).collect()]
    assert names == [("wave", 2)]
    t = one(rk.total_emojis(golden))
    assert (t["total_emojis"], t["total_emojis_legacy"]) == (4, 2)


def test_recap_record_matches_operators(golden):
    r = one(recap.recap_all_time(golden))
    assert r["year"] == "all" and r["available_years"] == [2025, 2024]
    assert r["total_messages"] == 12 and r["burst_sequences"] == 4 and r["longest_streak"] == 3
    assert r["hourly_distribution"]["0"] == 3 and sum(r["hourly_distribution"].values()) == 12
    assert r["yearly_distribution"] == {"2024": 1, "2025": 11}
    assert r["top_channels"][0]["name"] == "general" and r["total_emojis"] == 4
    assert r["peak_day"] == "Monday" and r["reply_count"] == 0


def test_every_year_cuts_sequences(golden):
    rows = {r.year: r.asDict() for r in recap.recap_every_year(golden).collect()}
    assert set(rows) == {"2024", "2025"}
    assert rows["2025"]["burst_sequences"] == 3 and rows["2025"]["longest_streak"] == 2
    assert rows["2024"]["available_years"] == [2025, 2024]


def test_legacy_recap(golden):
    r = one(recap.recap_legacy_year(golden, 2025))
    assert r["available_years"] == [2025]
    assert r["sentiment_positive"] == 3 and r["voice_of_reason_count"] == 2
    assert r["top_emojis"][0]["name"] == "wave" and r["top_emojis"][0]["id"] is None
    assert r["total_emojis"] == 2


@pytest.mark.parametrize("years,as_of,expected", [
    ([2024, 2025, 2026], date(2026, 6, 1), 2025),
    ([2024, 2025], date(2025, 2, 28), 2024),
    ([2024, 2025], date(2025, 3, 1), 2025),
    ([2023, 2025], date(2025, 1, 15), 2025),
    ([2022, 2023], date(2025, 1, 15), 2023),
])
def test_default_year(spark, years, as_of, expected):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(years, as_of)], "years array<bigint>, as_of date")
    got = df.select(sc.default_year_expr(F.col("years"), F.col("as_of")).alias("y")).first().y
    assert got == expected

"""Recap records agree with the standalone operators they fuse."""

import pytest
from pyspark.sql import functions as F

from chatterlens.operators import calendar as cal
from chatterlens.operators import rankings as rk
from chatterlens.operators import sequences as seq
from chatterlens.operators import signals as sig
from chatterlens.operators import volume as vol
from chatterlens.plans import deck, recap
from chatterlens.plans.requests import recap_by_request
from chatterlens.sources import tables
from helpers import norm


def by_account(df):
    return {r.account_id: r.asDict() for r in df.collect()}


def expected_fields(m, year, legacy=False):
    """Field values per account from the standalone operators."""
    out = {}

    def put(df, mapping):
        for r in df.collect():
            d = out.setdefault(r.account_id, {})
            for src, dst in mapping.items():
                d[dst] = r[src]

    put(vol.total_messages(m, year), {"total_messages": "total_messages"})
    put(vol.text_stats(m, year), {c: c for c in ("total_words", "total_characters",
                                                 "avg_message_length", "avg_words_per_message")})
    span = "total_days_span_legacy" if legacy else "total_days_span"
    put(vol.date_stats(m, year), {"days_active": "days_active", span: "total_days_span",
                                   "first_message_date": "first_message_date",
                                   "last_message_date": "last_message_date"})
    put(vol.ghosting_days(m, year), {("ghosting_days_legacy" if legacy else "ghosting_days"): "ghosting_days"})
    put(sig.signal_counts(m, year), {c: c for c in sig.SIGNAL_COLUMNS})
    if legacy:
        put(sig.signal_counts_legacy(m, year), {c: c for c in sig.LEGACY_SIGNAL_COLUMNS})
    put(seq.burst_sequences(m, year), {"burst_sequences": "burst_sequences"})
    put(seq.conversation_starters(m, year), {"conversation_starters": "conversation_starters"})
    put(seq.longest_streak(m, year), {"longest_streak": "longest_streak"})
    put(cal.peak_hour(m, year), {"peak_hour": "peak_hour", "peak_hour_count": "peak_hour_count"})
    put(cal.peak_day(m, year), {"peak_day": "peak_day", "peak_day_count": "peak_day_count"})
    put(cal.busiest_day(m, year), {"busiest_day": "busiest_day", "busiest_day_count": "busiest_day_count"})
    put(cal.most_active_month(m, year), {"most_active_month": "most_active_month",
                                          "most_active_month_count": "most_active_month_count"})
    put(rk.longest_message(m, year), {"longest_message_length": "longest_message_length"})
    put(rk.total_emojis(m, year), {("total_emojis_legacy" if legacy else "total_emojis"): "total_emojis"})
    lists = {}
    for r in rk.top_channels(m, year).collect():
        lists.setdefault(r.account_id, {}).setdefault("top_channels", []).append((r.rank, r.channel_name, r.message_count))
    for r in rk.top_words(m, year, keep_emoji_tokens=legacy).collect():
        lists.setdefault(r.account_id, {}).setdefault("top_words", []).append((r.rank, r.word, r.word_count))
    for r in cal.hourly_distribution(m, year).collect():
        lists.setdefault(r.account_id, {}).setdefault("hourly", {})[str(r.hour)] = r.message_count
    for r in cal.monthly_distribution(m, year).collect():
        lists.setdefault(r.account_id, {}).setdefault("monthly", {})[r.month] = r.message_count
    for acct, d in lists.items():
        o = out[acct]
        o["top_channels"] = [(n, c) for _, n, c in sorted(d.get("top_channels", []))]
        o["top_words"] = [(w, c) for _, w, c in sorted(d.get("top_words", []))]
        o["hourly_distribution"] = d["hourly"]
        o["monthly_distribution"] = d["monthly"]
    return out


def compare(rec: dict, exp: dict):
    for acct, fields in exp.items():
        got = rec[acct]
        for name, value in fields.items():
            g = got[name]
            if name == "top_channels":
                g = [(e["name"], e["count"]) for e in g]
            if name == "top_words":
                g = [(e["word"], e["count"]) for e in g]
            assert norm(g) == norm(value), (acct, name, g, value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_time_matches_operators(spark, data_root, folder):
    m = tables.chat_messages(spark, f"{data_root}/{folder}")
    rec = by_account(recap.recap_all_time(m))
    exp = expected_fields(m, "all")
    assert set(rec) == set(exp)
    compare(rec, exp)
    for r in rec.values():
        assert r["year"] == "all" and r["reply_count"] == 0
        assert sum(r["hourly_distribution"].values()) == r["total_messages"]
        assert sum(r["yearly_distribution"].values()) == r["total_messages"]
        assert r["longest_streak"] <= r["days_active"] <= r["conversation_starters"] <= r["total_messages"]
        assert r["available_years"] == sorted(r["available_years"], reverse=True)


def test_every_year_matches_operators(spark, data_root):
    m = tables.chat_messages(spark, f"{data_root}/sf0.01")
    rows = recap.recap_every_year(m).collect()
    for year in (2023, 2025):
        rec = {r.account_id: r.asDict() for r in rows if r.year == str(year)}
        exp = expected_fields(m, year)
        assert set(rec) == set(exp)
        compare(rec, exp)


def test_legacy_matches_operators(spark, data_root):
    m = tables.chat_messages(spark, f"{data_root}/sf0.01")
    rec = by_account(recap.recap_legacy_year(m, 2025))
    exp = expected_fields(m, 2025, legacy=True)
    compare(rec, exp)
    assert all(r["available_years"] == [2025] for r in rec.values())


def test_requests_reuse_scoped_recaps(spark, data_root):
    root = f"{data_root}/sf0.01"
    m = tables.chat_messages(spark, root)
    req = tables.recap_requests(spark, root)
    out = recap_by_request(req, m).collect()
    assert len(out) == req.count()
    assert len({r.request_id for r in out}) == len(out)
    all_time = by_account(recap.recap_all_time(m))
    legacy_2025 = by_account(recap.recap_legacy_year(m, 2025))
    checked = 0
    for r in out:
        d = r.asDict()
        if r.status == "no_messages":
            assert d["total_messages"] is None
            continue
        if d["year"] == "all" and r.profile == "current":
            ref = all_time[r.account_id]
        elif d["year"] == "2025" and r.profile == "legacy":
            ref = legacy_2025[r.account_id]
        else:
            continue
        checked += 1
        for k, v in ref.items():
            assert norm(d[k]) == norm(v), (r.request_id, k)
    assert checked > 0


def test_deck_tables(spark, data_root):
    m = tables.chat_messages(spark, f"{data_root}/sf0.01")
    rec = recap.recap_all_time(m)
    rates = by_account(deck.engagement_rates(rec))
    recs = by_account(rec)
    for acct, r in rates.items():
        x = recs[acct]
        assert r["night_owl_percent"] == int(x["night_owl_count"] / x["total_messages"] * 100 + 0.5)
    types = by_account(deck.chronotypes(rec))
    assert {t["chronotype"] for t in types.values()} <= {"night_owl", "early_bird", None}
    seg = deck.chronotype_segments(rec).collect()
    assert sum(s.accounts for s in seg) == len(recs)
    summary = by_account(deck.recap_summary(rec))
    assert all(s["top_channel"] for s in summary.values())
    hl = deck.deck_highlights(rec)
    first = hl.where(F.col("position") == 1).collect()
    assert len(first) == len(recs) and all(h.highlight_id == "total-messages" for h in first)


def test_percent_divides_first(spark):
    from chatterlens.functions.expressions import percent
    row = spark.createDataFrame([(29, 200)], "a long, b long").select(percent(F.col("a"), F.col("b")).alias("p")).first()
    assert row.p == 14

"""Every metric matches an independently written DuckDB query over the same tables."""

import pytest

from chatterlens import jobs
from chatterlens.operators import calendar, rankings, scope, sequences, signals, volume
from helpers import assert_same, duck, rows_of, sql_rows

CASES = {
    "top_channels_2024": rankings.TOP_CHANNELS_2024_SQL,
    "top_channels": rankings.TOP_CHANNELS_SQL,
    "total_messages": volume.TOTAL_MESSAGES_SQL,
    "text_stats": volume.TEXT_STATS_SQL,
    "date_stats": volume.DATE_STATS_SQL,
    "ghosting_days": volume.GHOSTING_DAYS_SQL,
    "hourly_distribution": calendar.HOURLY_DISTRIBUTION_SQL,
    "weekday_distribution": calendar.WEEKDAY_DISTRIBUTION_SQL,
    "monthly_distribution": calendar.MONTHLY_DISTRIBUTION_SQL,
    "active_dates": calendar.ACTIVE_DATES_SQL,
    "calendar_counts": calendar.CALENDAR_COUNTS_SQL,
    "peak_hour": calendar.PEAK_HOUR_SQL,
    "peak_day": calendar.PEAK_DAY_SQL,
    "busiest_day": calendar.BUSIEST_DAY_SQL,
    "most_active_month": calendar.MOST_ACTIVE_MONTH_SQL,
    "longest_streak": sequences.LONGEST_STREAK_SQL,
    "burst_sequences": sequences.BURST_SEQUENCES_SQL,
    "conversation_starters": sequences.CONVERSATION_STARTERS_SQL,
    "signal_counts": signals.SIGNAL_COUNTS_SQL,
    "signal_counts_legacy": signals.SIGNAL_COUNTS_LEGACY_SQL,
    "top_words": rankings.TOP_WORDS_SQL,
    "top_emojis": rankings.TOP_EMOJIS_SQL,
    "top_emoji_names": rankings.TOP_EMOJI_NAMES_SQL,
    "total_emojis": rankings.TOTAL_EMOJIS_SQL,
    "longest_message": rankings.LONGEST_MESSAGE_SQL,
    "messages_in_year": scope.MESSAGES_IN_YEAR_SQL,
    "available_years": scope.AVAILABLE_YEARS_SQL,
    "default_year": scope.DEFAULT_YEAR_SQL,
    "scope_to_default_year": scope.SCOPE_TO_DEFAULT_YEAR_SQL,
    "read_messages_range": scope.READ_MESSAGES_RANGE_SQL,
    "yearly_distribution": calendar.YEARLY_DISTRIBUTION_SQL,
    "weekly_activity": calendar.WEEKLY_ACTIVITY_SQL,
    "channel_recap": sequences.CHANNEL_RECAP_SQL,
    "top_channels_by_year": rankings.TOP_CHANNELS_BY_YEAR_SQL,
    "fleet_year_totals": scope.FLEET_YEAR_TOTALS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, root)
    assert_same(rows_of(df), sql_rows(duck(root), CASES[name], df.columns))

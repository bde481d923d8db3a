"""Calendar patterns: distributions over hours, weekdays, months and years.

Every function here accepts either raw messages (via
:func:`calendar_rows`) or the pre-aggregated (keys, date, hour) table of
:func:`calendar_counts`, because both carry a ``message_count`` column
that is summed.  The recap builds the small count table once and derives
all calendar metrics from it instead of rescanning the messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.expressions import (month_label, utc_date, utc_hour,
                                               weekday_name)
from chatterlens.operators.common import ACCOUNT, in_year, top_k


def calendar_rows(messages: DataFrame, year="all",
                  keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """One (keys, date, hour, message_count=1) row per message."""
    return in_year(messages, year).select(
        *keys, utc_date("ts").alias("date"), utc_hour("ts").alias("hour"),
        F.lit(1).cast("bigint").alias("message_count"))


def _sum_by(counts: DataFrame, keys: Sequence[str], *cols) -> DataFrame:
    return counts.groupBy(*keys, *cols).agg(
        F.sum("message_count").cast("bigint").alias("message_count"))


def calendar_table(rows: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    return _sum_by(rows, keys, "date", "hour")


def calendar_counts(messages: DataFrame, year="all",
                    keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Messages per key, UTC date and UTC hour: the calendar fact table."""
    return calendar_table(calendar_rows(messages, year, keys), keys)


def hourly_from(counts: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    return _sum_by(counts, keys, "hour")


def weekday_from(counts: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    return _sum_by(counts.withColumn("day", weekday_name("date")), keys, "day")


def monthly_from(counts: DataFrame, keys: Sequence[str] = ACCOUNT, n: int = 12) -> DataFrame:
    months = _sum_by(counts.withColumn("month", month_label("date")), keys, "month")
    ranked = top_k(months, keys, [F.desc("message_count"), F.asc("month")], n)
    return ranked.select(*keys, "rank", "month", "message_count")


def active_dates_from(counts: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    return _sum_by(counts, keys, "date")


def yearly_from(counts: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    year = F.year("date").cast("bigint")
    if "year" in keys:
        return _sum_by(counts, keys)
    return _sum_by(counts.withColumn("year", year), keys, "year")


def _peak(counts: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Value with the largest count, ties to the smallest value.

    ``min(struct(-count, value))`` is an ordinary partial aggregate, so no
    sort or window is needed for a top-1.
    """
    best = F.min(F.struct((-F.col("message_count")).alias("n"), F.col(value).alias("v")))
    return (counts.groupBy(*keys).agg(best.alias("_b"))
            .select(*keys, F.col("_b.v").alias(out), (-F.col("_b.n")).alias(out + "_count")))


def peak_hour_from(counts: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    return _peak(hourly_from(counts, keys), keys, "hour", "peak_hour")


def peak_day_from(counts: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    return _peak(weekday_from(counts, keys), keys, "day", "peak_day")


def busiest_day_from(counts: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    return _peak(active_dates_from(counts, keys), keys, "date", "busiest_day")


def most_active_month_from(counts: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    months = _sum_by(counts.withColumn("month", month_label("date")), keys, "month")
    return _peak(months, keys, "month", "most_active_month")


# Operators over messages, each with an optional UTC year scope.

def yearly_distribution(messages: DataFrame, year="all", keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Messages per key and UTC year with at least one."""
    return yearly_from(calendar_counts(messages, year, keys), keys)


def weekly_activity(messages: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Messages per key and ISO week; a week belongs to the year that holds its Thursday."""
    start = F.date_trunc("week", "date").cast("date")
    weeks = _sum_by(calendar_counts(messages, keys=keys).withColumn("week_start", start), keys, "week_start")
    return weeks.select(*keys, F.extract(F.lit("YEAROFWEEK"), "week_start").cast("bigint").alias("iso_year"),
                        F.weekofyear("week_start").cast("bigint").alias("iso_week"), "week_start", "message_count")


def hourly_distribution(messages: DataFrame, year="all", keys=ACCOUNT) -> DataFrame:
    return hourly_from(calendar_rows(messages, year, keys), keys)


def weekday_distribution(messages: DataFrame, year="all", keys=ACCOUNT) -> DataFrame:
    return weekday_from(calendar_rows(messages, year, keys), keys)


def monthly_distribution(messages: DataFrame, year="all", keys=ACCOUNT, n: int = 12) -> DataFrame:
    return monthly_from(calendar_rows(messages, year, keys), keys, n)


def active_dates(messages: DataFrame, year="all", keys=ACCOUNT) -> DataFrame:
    return active_dates_from(calendar_rows(messages, year, keys), keys)


def peak_hour(messages: DataFrame, year="all", keys=ACCOUNT) -> DataFrame:
    return peak_hour_from(calendar_rows(messages, year, keys), keys)


def peak_day(messages: DataFrame, year="all", keys=ACCOUNT) -> DataFrame:
    return peak_day_from(calendar_rows(messages, year, keys), keys)


def busiest_day(messages: DataFrame, year="all", keys=ACCOUNT) -> DataFrame:
    return busiest_day_from(calendar_rows(messages, year, keys), keys)


def most_active_month(messages: DataFrame, year="all", keys=ACCOUNT) -> DataFrame:
    return most_active_month_from(calendar_rows(messages, year, keys), keys)


# Expected-result SQL (DuckDB) over the chat_messages table, all time.
_UTC = "WITH m AS (SELECT *, timezone('UTC', ts) AS uts FROM chat_messages)"

HOURLY_DISTRIBUTION_SQL = f"""{_UTC}
SELECT account_id, CAST(hour(uts) AS BIGINT) AS hour, CAST(count(*) AS BIGINT) AS message_count
FROM m GROUP BY 1, 2
"""

WEEKDAY_DISTRIBUTION_SQL = f"""{_UTC}
SELECT account_id, dayname(uts) AS day, CAST(count(*) AS BIGINT) AS message_count
FROM m GROUP BY 1, 2
"""

MONTHLY_DISTRIBUTION_SQL = f"""{_UTC},
c AS (SELECT account_id, strftime(uts, '%Y-%m') AS month, count(*) AS n FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, month) AS rk FROM c)
SELECT account_id, CAST(rk AS INTEGER) AS rank, month, CAST(n AS BIGINT) AS message_count
FROM r WHERE rk <= 12
"""

ACTIVE_DATES_SQL = f"""{_UTC}
SELECT account_id, CAST(uts AS DATE) AS date, CAST(count(*) AS BIGINT) AS message_count
FROM m GROUP BY 1, 2
"""

CALENDAR_COUNTS_SQL = f"""{_UTC}
SELECT account_id, CAST(uts AS DATE) AS date, CAST(hour(uts) AS BIGINT) AS hour,
       CAST(count(*) AS BIGINT) AS message_count
FROM m GROUP BY 1, 2, 3
"""

PEAK_HOUR_SQL = f"""{_UTC},
c AS (SELECT account_id, hour(uts) AS h, count(*) AS n FROM m GROUP BY 1, 2)
SELECT account_id, CAST(arg_min(h, (-n, h)) AS BIGINT) AS peak_hour,
       CAST(max(n) AS BIGINT) AS peak_hour_count
FROM c GROUP BY 1
"""

PEAK_DAY_SQL = f"""{_UTC},
c AS (SELECT account_id, dayname(uts) AS d, count(*) AS n FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, d) AS rk FROM c)
SELECT account_id, d AS peak_day, CAST(n AS BIGINT) AS peak_day_count FROM r WHERE rk = 1
"""

BUSIEST_DAY_SQL = f"""{_UTC},
c AS (SELECT account_id, CAST(uts AS DATE) AS d, count(*) AS n FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, d) AS rk FROM c)
SELECT account_id, d AS busiest_day, CAST(n AS BIGINT) AS busiest_day_count FROM r WHERE rk = 1
"""

MOST_ACTIVE_MONTH_SQL = f"""{_UTC},
c AS (SELECT account_id, strftime(uts, '%Y-%m') AS mo, count(*) AS n FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, mo) AS rk FROM c)
SELECT account_id, mo AS most_active_month, CAST(n AS BIGINT) AS most_active_month_count
FROM r WHERE rk = 1
"""

YEARLY_DISTRIBUTION_SQL = """
SELECT account_id, CAST(year(timezone('UTC', ts)) AS BIGINT) AS year, count(*) AS message_count
FROM chat_messages GROUP BY 1, 2
"""

WEEKLY_ACTIVITY_SQL = """
SELECT account_id, CAST(isoyear(timezone('UTC', ts)) AS BIGINT) AS iso_year,
       CAST(week(timezone('UTC', ts)) AS BIGINT) AS iso_week,
       CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS week_start, count(*) AS message_count
FROM chat_messages GROUP BY 1, 2, 3, 4
"""

"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside
whole-stage code generation.  UTC calendar fields are derived from epoch
microseconds, which makes them independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Unicode white space as JavaScript's trim() knows it: Java's \s, the Z
# categories (no-break and other spaces, line and paragraph separators)
# and the byte order mark.
_WS = r"[\s\p{Z}\x{FEFF}]"
_TRIM_PATTERN = rf"^{_WS}+|{_WS}+\z"

# Characters whose upper case is several characters under Java's full case
# mapping but themselves under the one-to-one mapping of SQL engines such
# as DuckDB: ŉ ǰ ΐ ΰ և ẖ ẗ ẘ ẙ ẚ and the Latin and Armenian ligatures.
_MULTI_UPPER_CHARS = "ŉǰΐΰևẖẗẘẙẚﬀﬁﬂﬃﬄﬅﬆﬓﬔﬕﬖﬗ"
# Capital dotted I and capital sigma lower-case to i and σ one-to-one.
_LOWER_FROM, _LOWER_TO = "İΣ", "iσ"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(utc_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day (0-23) of a timestamp, as bigint."""
    within_day = F.pmod(utc_micros(ts), F.lit(MICROS_PER_DAY))
    return F.floor(within_day / F.lit(MICROS_PER_HOUR)).cast("bigint")


def weekday_name(date: str | Column) -> Column:
    """Full English weekday name of a date ('Monday' ... 'Sunday')."""
    return F.date_format(col(date), "EEEE")


def month_label(date: str | Column) -> Column:
    return F.date_format(col(date), "yyyy-MM")


def utc_instant(year: int, month: int = 1, day: int = 1) -> Column:
    """Timestamp literal for midnight UTC; usable in pushed-down filters."""
    return F.lit(datetime(year, month, day, tzinfo=timezone.utc))


def word_count(c: str | Column) -> Column:
    """Number of U+0020 spaces plus one."""
    c = col(c)
    return (F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit(""))) + 1).cast("bigint")


def lower_text(c: str | Column) -> Column:
    """Lower case with one-to-one mapping for dotted I and final sigma."""
    return F.lower(F.translate(col(c), _LOWER_FROM, _LOWER_TO))


def is_all_caps(c: str | Column) -> Column:
    """Upper-case text with a cased letter, over three code points."""
    c = col(c)
    neutral = F.translate(c, _MULTI_UPPER_CHARS, "_" * len(_MULTI_UPPER_CHARS))
    return ((neutral == F.upper(neutral)) & (c != lower_text(c))
            & (F.length(c) > 3))


def contains_any(text: Column, terms) -> Column:
    cond = F.lit(False)
    for term in terms:
        cond = cond | text.contains(term)
    return cond


def unicode_trim(c: str | Column) -> Column:
    """Trim Unicode white space at both ends (Spark's trim keeps tabs)."""
    return F.regexp_replace(col(c), _TRIM_PATTERN, "")


def clean_name(raw: str | Column) -> Column:
    """Readable label from a raw channel or guild name.

    The text after the first 'Direct Message with ' (any case) that is
    followed by something on its line, else the same for 'Group Message
    with ', trimmed; otherwise the trimmed name minus one trailing '#0'.
    Null gives ''.  Applying it twice can change the result again.
    """
    raw = col(raw)
    dm = r"(?i)Direct Message with ([^\n\r\x{2028}\x{2029}]+)"
    gm = r"(?i)Group Message with ([^\n\r\x{2028}\x{2029}]+)"
    trimmed = unicode_trim(raw)
    return (F.when(raw.isNull() | (raw == ""), F.lit(""))
            .when(raw.rlike(dm), unicode_trim(F.regexp_extract(raw, dm, 1)))
            .when(raw.rlike(gm), unicode_trim(F.regexp_extract(raw, gm, 1)))
            .otherwise(F.regexp_replace(trimmed, r"(?i)#0\z", "")))


def js_round(x: Column) -> Column:
    """Math.round: halves go up."""
    return F.floor(x + F.lit(0.5)).cast("bigint")


def percent(part: Column, whole: Column) -> Column:
    """Rounded percentage, dividing first in double precision; null on 0."""
    ratio = F.try_divide(part.cast("double"), whole.cast("double"))
    return js_round(ratio * F.lit(100.0))


def rounded_ratio(part: Column, whole: Column) -> Column:
    return js_round(F.try_divide(part.cast("double"), whole.cast("double")))

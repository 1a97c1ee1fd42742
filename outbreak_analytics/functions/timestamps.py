"""Parsing of the report update time.

Files spell the update time in several ways.  A value is read with the first
pattern that fits, as UTC wall time; text that fits none, or names an
impossible date, gives NULL and the row is kept.  A year below 100 (written
with two digits, or slipped to ``0020``) means 2000 plus that year.

The zone is written into the pattern, so results do not depend on the
session time zone, and date and time of day are derived from the instant in
UTC by arithmetic for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from outbreak_analytics.functions.text import ColumnOrName, _col

# Accepted spellings of the update time, in the order they are tried
# (Spark datetime patterns; M, d and H take one or two digits).
REPORT_TS_PATTERNS = (
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "M/d/yyyy H:mm[:ss]",
    "M/d/yy H:mm[:ss]",
)

_UTC_SUFFIX = " +00:00"
_UTC_PATTERN_SUFFIX = " XXX"
_SECONDS_PER_DAY = 86400
_MONTHS_IN_2000_YEARS = 24000


def _try_pattern(text: Column, pattern: str) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit(_UTC_SUFFIX)), F.lit(pattern + _UTC_PATTERN_SUFFIX))


def parse_report_ts(c: ColumnOrName) -> Column:
    """First fitting pattern of :data:`REPORT_TS_PATTERNS`, read as UTC, else NULL.

    The patterns' shapes exclude each other (only the first has a ``T``,
    only the last two have slashes, and those differ in year length), so
    each value is sent straight to the one pattern it could fit; trying the
    patterns in turn would give the same result with more failed parses.
    """
    text = _col(c)
    year_token = F.substring_index(F.substring_index(text, " ", 1), "/", -1)
    iso_t, iso_space, slash_long, slash_short = REPORT_TS_PATTERNS
    ts = (
        F.when(text.contains("T"), _try_pattern(text, iso_t))
        .when(
            text.contains("/"),
            F.when(F.length(year_token) == 2, _try_pattern(text, slash_short)).otherwise(
                _try_pattern(text, slash_long)
            ),
        )
        .otherwise(_try_pattern(text, iso_space))
    )
    return repair_century(ts)


def repair_century(ts: ColumnOrName) -> Column:
    """A timestamp whose UTC year is below 100 moves 2000 years ahead.

    The shift is done on the UTC date and the seconds of the day, so it does
    not depend on the session time zone.
    """
    ts = _col(ts)
    day = utc_date(ts)
    seconds = F.pmod(F.unix_seconds(ts), F.lit(_SECONDS_PER_DAY))
    moved_day = F.add_months(day, _MONTHS_IN_2000_YEARS)
    moved = F.timestamp_seconds(F.unix_date(moved_day).cast("long") * _SECONDS_PER_DAY + seconds)
    return F.when(F.year(day) < 100, moved).otherwise(ts)


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY).cast("int"))


def utc_time(ts: ColumnOrName) -> Column:
    """``HH:mm:ss`` of the instant in UTC."""
    ts = _col(ts)
    secs = F.pmod(F.unix_seconds(ts), F.lit(_SECONDS_PER_DAY))
    text = F.format_string(
        "%02d:%02d:%02d",
        (secs / 3600).cast("int"),
        F.pmod((secs / 60).cast("int"), F.lit(60)),
        F.pmod(secs, F.lit(60)).cast("int"),
    )
    return F.when(ts.isNotNull(), text)


def month_name(date: ColumnOrName) -> Column:
    """Full English month name of a date, without the year ('January' .. 'December')."""
    return F.date_format(_col(date), "MMMM")

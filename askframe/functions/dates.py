"""Date and time helpers, independent of the system clock and the session time zone."""

from __future__ import annotations

import re
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    dayofmonth,
    dayofyear,
    floor,
    lit,
    regexp_extract,
    timestamp_add,
    timestamp_diff,
    trunc,
    try_make_timestamp_ntz,
    unix_micros,
    unix_seconds,
    weekday,
    weekofyear,
    when,
)

MICROS_PER_DAY = 86_400_000_000

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_DATETIME_PATTERN = _ISO_DATE_PATTERN + r"T\d\d:\d\d:\d\d"

# Maps strftime directives to the equivalent Spark datetime patterns.
_STRFTIME_TO_SPARK = {
    "%Y": "yyyy",
    "%y": "yy",
    "%m": "MM",
    "%B": "MMMM",
    "%b": "MMM",
    "%d": "dd",
    "%j": "DDD",
    "%A": "EEEE",
    "%a": "EEE",
    "%H": "HH",
    "%I": "hh",
    "%p": "a",
    "%M": "mm",
    "%S": "ss",
}


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month of ``day``, shifted by ``month_offset`` months (which may be negative)."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def period_bounds(today: date) -> dict[str, tuple[date, date | None]]:
    """Return the inclusive start and exclusive end of each named period relative to ``today``.

    Open-ended periods have an end of None, so they also include future-dated rows.
    """
    return {
        "last_month": (month_start(today, -1), month_start(today)),
        "this_month": (month_start(today), None),
        "past_7_days": (today - timedelta(days=7), None),
        "this_year": (date(today.year, 1, 1), date(today.year + 1, 1, 1)),
    }


def in_range(value: Column, start: date, end: date | None = None) -> Column:
    """Check whether a value is in ``[start, end)``, using plain comparisons to allow predicate pushdown."""
    return (
        value >= lit(start)
        if end is None
        else (value >= lit(start)) & (value < lit(end))
    )


def in_period(day: Column, period: str, today: date) -> Column:
    """Check whether a date or TIMESTAMP_NTZ falls in the given period from ``period_bounds``."""
    return in_range(day, *period_bounds(today)[period])


def in_year(day: Column, year: int) -> Column:
    return in_range(day, date(year, 1, 1), date(year + 1, 1, 1))


def to_utc_timestamp_ntz(instant: Column | str) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a TIMESTAMP_NTZ."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def year_month(day: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return date_format(day, "yyyy-MM")


def parse_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null for invalid input."""
    return regexp_extract(text, rf"\A{_ISO_DATE_PATTERN}\z", 0).try_cast("date")


def parse_clock_time(text: Column) -> Column:
    """Parse YYYY-MM-DDTHH:MM:SS as a TIMESTAMP_NTZ, or null if invalid. A trailing Z is accepted and ignored."""
    return regexp_extract(text, rf"\A({_ISO_DATETIME_PATTERN})Z?\z", 1).try_cast(
        "timestamp_ntz"
    )


def parse_instant(text: Column) -> Column:
    """Parse a timestamp in strict YYYY-MM-DDTHH:MM:SSZ format, returning null for invalid input."""
    return regexp_extract(text, rf"\A{_ISO_DATETIME_PATTERN}Z\z", 0).try_cast(
        "timestamp"
    )


def date_key(day: Column) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def date_from_key(key: Column) -> Column:
    """Convert a yyyymmdd integer key to a date, or null if the key is invalid."""
    year = (key / 10_000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    midnight = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    return when(key.between(1000_01_01, 9999_12_31), midnight.cast("date"))


def date_floor(day: Column, unit: str) -> Column:
    """Truncate a date to the start of its day, week (Monday), month, quarter or year."""
    if unit not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"Unknown calendar unit {unit!r}")
    return day.cast("date") if unit == "day" else trunc(day, unit)


def date_shift(day: Column, unit: str, offset: Column | int) -> Column:
    """Shift a date by days, weeks, months, quarters or years, clamping to the last day of a shorter month."""
    return timestamp_add(unit, lit(offset), day.cast("timestamp_ntz")).cast("date")


def units_elapsed(unit: str, start: Column, end: Column) -> Column:
    """Count the complete units between two dates, as when calculating an age."""
    return timestamp_diff(
        unit, start.cast("timestamp_ntz"), end.cast("timestamp_ntz")
    ).cast("int")


def boundaries_crossed(unit: str, start: Column, end: Column) -> Column:
    """Count the calendar boundaries between two dates, e.g. December 31 to January 1 counts as one year."""
    return units_elapsed(unit, date_floor(start, unit), date_floor(end, unit))


def calendar_week(day: Column) -> Column:
    """Return the week number, starting at 1 on January 1 and incrementing on Mondays. Unlike ISO, it never wraps."""
    days_since_first_monday = dayofyear(day) - 1 + weekday(trunc(day, "year"))
    return (floor(days_since_first_monday / 7) + 1).cast("int")


def strftime(timestamp: Column, pattern: str) -> Column:
    """Format a date or timestamp with a C-style pattern such as ``%Y-%m``, as several SQL dialects do."""
    parts = []
    for token in re.findall(r"%.?|[^%]+", pattern, re.DOTALL):
        if token in _STRFTIME_TO_SPARK:
            parts.append(date_format(timestamp, _STRFTIME_TO_SPARK[token]))
        elif token == "%%" or not token.startswith("%"):
            parts.append(lit(token.removeprefix("%")))
        else:
            raise ValueError(f"Unsupported directive {token!r} in {pattern!r}")
    return concat(*parts)


def date_context(day: Column) -> Column:
    """Format a date as prompt context, so a model can resolve relative dates such as 'last quarter'."""
    return concat(
        date_format(
            day, "yyyy-MM-dd (EEEE, MMMM dd, yyyy), 'year' yyyy, 'Q'Q, 'week '"
        ),
        weekofyear(day).cast("string"),
    )

"""Time parsing, durations and calendar features.

All times are wall-clock times without zone (TIMESTAMP_NTZ). The helpers below
avoid every conversion through the session time zone, so a session set to a
zone with daylight saving time gives the same answers as one set to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a time text in the green export: 'yyyy-MM-dd HH:mm:ss'.
TEXT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

SUNDAY, MONDAY, SATURDAY = 1, 2, 7  # dayofweek numbering: 1 = Sunday .. 7 = Saturday


def parse_time_text(text: Column) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss' to TIMESTAMP_NTZ; null when empty or malformed.

    The shape is checked first (other layouts that a cast would accept are
    rejected), then the cast rejects impossible dates such as 30 February.
    """
    return F.when(text.rlike(TEXT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from `start` to `end`; negative when `end` is earlier."""
    return F.unix_timestamp(end) - F.unix_timestamp(start)


def duration_hours(seconds: Column) -> Column:
    return seconds / F.lit(3600.0)


def minutes_past_hour(seconds: Column) -> Column:
    """Minutes of a duration past its whole hours, always in [0, 60).

    This is the green `trip_duration_minutes`: 5,400 s gives 30.0 and
    -90 s gives 58.5.
    """
    return F.pmod(seconds, F.lit(3600)) / F.lit(60.0)


def total_minutes(seconds: Column) -> Column:
    """The yellow `trip_duration_minutes`: the whole duration in minutes."""
    return seconds / F.lit(60.0)


def sunday_week(ts: Column) -> Column:
    """Week of the year with weeks starting on Sunday; days before the year's
    first Sunday are week 0 (strftime's %U)."""
    return F.floor((F.dayofyear(ts) + F.lit(7) - F.dayofweek(ts)) / F.lit(7)).cast("int")


def iso_week(ts: Column) -> Column:
    """ISO-8601 week of the year: weeks start on Monday."""
    return F.weekofyear(ts)


def date_range_text(ts: Column, days: int = 6) -> Column:
    """'<date> to <date + days>' from the pickup date, as 'yyyy-MM-dd'."""
    day = F.to_date(ts)
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" to "),
                    F.date_format(F.date_add(day, days), "yyyy-MM-dd"))


def is_weekend_day(day: Column) -> Column:
    return F.dayofweek(day).isin(SATURDAY, SUNDAY)


def range_day_type(ts: Column, days: int = 6) -> Column:
    """'Weekend' when the pickup date or the date `days` later is a Saturday
    or Sunday, else 'Normal day'; null for a null time.

    With the default six days this marks Saturday, Sunday and Monday pickups.
    """
    day = F.to_date(ts)
    weekend = is_weekend_day(day) | is_weekend_day(F.date_add(day, days))
    return F.when(day.isNull(), F.lit(None).cast("string")) \
        .when(weekend, F.lit("Weekend")).otherwise(F.lit("Normal day"))


def weekend_flag(ts: Column) -> Column:
    """1 for a Saturday or Sunday, else 0 (also for a null time)."""
    return F.when(is_weekend_day(ts), F.lit(1)).otherwise(F.lit(0))

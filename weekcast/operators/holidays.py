"""Days-off holidays counted per forecasting week and joined to the series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.dates import week_end

# Holiday types that mark a day off; matched as case-sensitive substrings,
# so "National holiday, Flag day" counts and "bank holiday" does not.
DAY_OFF_TYPES = ["National holiday", "Bank Holiday"]
DEFAULT_PAGE_COUNTRY = "arvland"
DEFAULT_CALENDAR_COUNTRY = "elsmere"


def filter_holiday_types(holidays: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Holidays whose type contains one of the day-off types."""
    cond = F.lit(False)
    for t in types or DAY_OFF_TYPES:
        cond = cond | F.col("type").contains(t)
    return holidays.where(F.coalesce(cond, F.lit(False)))


def holidays_per_week(holidays: DataFrame, country: str = DEFAULT_PAGE_COUNTRY) -> DataFrame:
    """Number of day-off holiday rows per week of one country.

    Two holidays on one day count twice. The result has one row per week
    with a holiday, so its size is bounded by the calendar span.
    """
    days_off = filter_holiday_types(holidays.where(F.col("country") == country))
    return (days_off.groupBy(week_end("holiday_date").alias("week_end"))
            .agg(F.count(F.lit(1)).alias("n_holidays")))


def calendar_holidays_per_week(calendar: DataFrame, country: str = DEFAULT_CALENDAR_COUNTRY) -> DataFrame:
    """Day-off holidays per week from a hand-kept holiday list.

    Entries equal in every column are one entry; names differing only by a
    trailing blank stay separate entries.
    """
    entries = calendar.where(F.col("country") == country).distinct()
    return holidays_per_week(entries, country)


def attach_holidays(series: DataFrame, per_week: DataFrame) -> DataFrame:
    """Add ``n_holidays`` per week to the series (0 when none).

    The weekly counts are aggregated before the join, so the join never
    repeats a series row. They hold one row per calendar week, a bound
    independent of the order data, which makes the broadcast safe.
    """
    joined = series.join(F.broadcast(per_week.select("week_end", "n_holidays")), "week_end", "left")
    return joined.withColumn("n_holidays", F.coalesce(F.col("n_holidays"), F.lit(0).cast("bigint")))

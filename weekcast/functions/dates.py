"""Calendar arithmetic for weekly series.

A forecasting week runs Monday to Sunday and is labelled by its Sunday
(``week_end``). All arithmetic is on ``DateType`` and independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_end(d: Column | str) -> Column:
    """The Sunday ending the Monday-to-Sunday week that holds ``d``.

    ``weekday`` counts Monday as 0, so the Sunday is ``6 - weekday`` days on.
    """
    d = _col(d)
    return F.date_add(d, F.lit(6) - F.weekday(d))


def week_end_compat(d: Column | str) -> Column:
    """The label obtained by pairing the calendar year with the ISO week.

    The week number is counted from the first Monday on or after 1 January
    of the calendar year, and the week's Sunday is taken. Around New Year and
    in years starting on Tuesday to Thursday this differs from ``week_end``;
    it exists to compare with results produced that way.
    """
    d = _col(d)
    first_monday = F.next_day(F.make_date(F.year(d) - 1, F.lit(12), F.lit(31)), "Mon")
    return F.date_add(first_monday, F.lit(7) * F.weekofyear(d) - 1)


def iso_week(d: Column | str) -> Column:
    """ISO 8601 week number (1 to 53)."""
    return F.weekofyear(_col(d))


def date_parts(d: Column | str) -> list[Column]:
    """Calendar year, month, weekday (Monday 0) and ISO week of ``d``."""
    d = _col(d)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.weekday(d).alias("weekday"),
        F.weekofyear(d).alias("weekofyear"),
    ]


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def epoch_millis_to_utc_date(ms: Column | str) -> Column:
    """The UTC calendar day of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(86_400_000)).cast("int"))

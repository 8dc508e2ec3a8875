"""From typed order lines to clean daily lines.

current lines  one row per ``line_id``: the latest load wins
kept lines     current lines with every key and a usable quantity
daily lines    kept lines summed per (product, warehouse, category, day)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.dates import date_parts

DAILY_KEYS = ["product_code", "warehouse", "product_category", "order_date"]
LINE_VALUES = ["product_code", "warehouse", "product_category", "order_date", "order_demand"]


def current_lines(typed: DataFrame) -> DataFrame:
    """Keep the current version of every order line.

    The load with the latest ``loaded_at`` wins, then the highest
    ``batch_id``; copies of one load are identical, so they collapse. The
    chosen load's values are kept even when its date or quantity is null.
    Line ids are nearly unique, so map-side combining would not shrink the
    data. The first version is the one without a predecessor: a filter on a
    rank would also sort every input split before the shuffle, which spills.
    """
    newest = Window.partitionBy("line_id").orderBy(F.col("loaded_at").desc(), F.col("batch_id").desc())
    return (typed.withColumn("_newer", F.lag(F.lit(True)).over(newest))
            .where(F.col("_newer").isNull())
            .select("line_id", "batch_id", *LINE_VALUES, "loaded_at"))


def drop_null_keys(lines: DataFrame) -> DataFrame:
    """Lines with all four keys present and a non-negative quantity.

    Empty or blank text is not null and is kept.
    """
    cond = F.col("order_demand").isNotNull() & (F.col("order_demand") >= 0)
    for key in DAILY_KEYS:
        cond = cond & F.col(key).isNotNull()
    return lines.where(cond).select("line_id", *LINE_VALUES)


def merge_duplicates(kept: DataFrame) -> DataFrame:
    """Sum the quantities of lines sharing product, warehouse, category and day.

    Equal lines add up; they are not dropped. Text keys compare exactly.
    Partial aggregation runs before the shuffle, so a hot product is
    combined map-side and each of its days is a separate group.
    """
    return kept.groupBy(*DAILY_KEYS).agg(F.sum("order_demand").alias("order_demand"))


def _as_date(value: str | dt.date | None):
    if value is None:
        return None
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def filter_period(daily: DataFrame, lo: str | dt.date | None = "2012-01-01",
                  hi: str | dt.date | None = None, date_col: str = "order_date") -> DataFrame:
    """Rows with ``lo <= date < hi`` (either bound may be omitted)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(date_col) >= _as_date(lo))
    if hi is not None:
        cond = cond & (F.col(date_col) < _as_date(hi))
    return daily.where(cond)


def with_date_parts(daily: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add calendar year, month, weekday (Monday 0) and ISO week."""
    return daily.select("*", *date_parts(date_col))

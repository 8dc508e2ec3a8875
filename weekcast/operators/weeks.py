"""Weekly series: aggregation, gap filling, alignment and history checks.

A series is a ``(product_code, product_category)`` pair; a product that
appears under two categories forms two series. Each row is labelled by the
Sunday ending its week (``week_end``).

Partitioning: gap filling hash-partitions the weekly rows on
``product_code`` once, which satisfies every later window (per series and
per product), so alignment and the history check need no further shuffle.
The number of weekly rows of a product is bounded by the calendar, so a hot
product does not make a hot partition here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.dates import week_end

SERIES = ["product_code", "product_category"]
SERIES_WEEK = SERIES + ["week_end"]

# Default parameters of the weekly panel.
SERIES_START = "2012-01-01"
MIN_HISTORY_WEEKS = 156
FORECAST_DAYS = 30


def one_week() -> Column:
    return F.expr("INTERVAL 7 DAYS")


def series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("week_end")


def weekly_demand(daily: DataFrame, start: str | dt.date | None = SERIES_START) -> DataFrame:
    """Sum daily demand per series and week, across warehouses and days."""
    if start is not None:
        lo = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
        daily = daily.where(F.col("order_date") >= F.lit(lo))
    return (daily.groupBy(*SERIES, week_end("order_date").alias("week_end"))
            .agg(F.sum("order_demand").alias("order_demand")))


def _pad(weekly: DataFrame, last_stop: Column) -> DataFrame:
    """Add the missing weeks after each row up to the next row of its series.

    The last row of a series is padded up to ``last_stop``. Padded weeks get
    demand 0 and ``filled`` true. Rows are generated per series, never by
    crossing all series with all weeks.
    """
    nxt = F.lead("week_end").over(series_window())
    stop = F.coalesce(F.date_sub(nxt, 7), last_stop)
    bounded = weekly.repartition("product_code").select(*SERIES, "week_end", "order_demand", stop.alias("_stop"))
    exploded = bounded.select(*SERIES, "week_end", "order_demand",
                              F.explode(F.sequence("week_end", "_stop", one_week())).alias("_wk"))
    is_own = F.col("_wk") == F.col("week_end")
    return exploded.select(
        *SERIES,
        F.col("_wk").alias("week_end"),
        F.when(is_own, F.col("order_demand")).otherwise(F.lit(0).cast("bigint")).alias("order_demand"),
        (~is_own).alias("filled"),
    )


def fill_gaps(weekly: DataFrame) -> DataFrame:
    """Zero weeks between each series' first and last ordered week."""
    return _pad(weekly, F.col("week_end"))


def latest_week(weekly: DataFrame) -> Column:
    """The largest ``week_end`` over all rows, as a scalar subquery."""
    return weekly.agg(F.max("week_end")).scalar()


def align_series_end(weekly: DataFrame, last: Column | None = None) -> DataFrame:
    """Fill gaps and extend every series with zero weeks to ``last``, by default the latest week of any series.

    Starts are never moved earlier, so all series end on the same Sunday.
    """
    return _pad(weekly, latest_week(weekly) if last is None else last)


def min_history(series: DataFrame, n: int = MIN_HISTORY_WEEKS) -> DataFrame:
    """Keep products with more than ``n`` weekly rows over all their categories."""
    rows = F.count(F.lit(1)).over(Window.partitionBy("product_code"))
    return series.withColumn("_rows", rows).where(F.col("_rows") > n).drop("_rows")


def future_weeks(series: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """The weeks to forecast: every series' Sundays from the last week L to L + days.

    Horizon 0 is the last known week with its real demand; later horizons
    have null demand.
    """
    last = latest_week(series)
    rows = series.where(F.col("week_end") == last).select(*SERIES, "week_end", "order_demand")
    steps = F.sequence(F.lit(0), F.floor(F.lit(days) / 7).cast("int"))
    return rows.select(
        *SERIES,
        F.col("order_demand").alias("_last_demand"),
        F.col("week_end").alias("_last"),
        F.explode(steps).alias("horizon"),
    ).select(
        *SERIES,
        F.date_add("_last", F.col("horizon") * 7).alias("week_end"),
        F.col("horizon").cast("int").alias("horizon"),
        F.when(F.col("horizon") == 0, F.col("_last_demand")).cast("bigint").alias("order_demand"),
    )

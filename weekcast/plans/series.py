"""Raw order lines to the gap-free weekly panel.

order_lines -> typed -> current lines -> kept -> daily lines -> weekly
demand -> gaps filled and ends aligned -> products with enough history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.dates import week_end
from weekcast.operators import cleaning, weeks
from weekcast.operators.features import clipped_stats
from weekcast.session import materialize
from weekcast.sources.order_lines import typed_order_lines


@dataclass(frozen=True)
class SeriesParams:
    """Parameters of the weekly panel; defaults are the project's choices."""

    start: str = weeks.SERIES_START
    min_weeks: int = weeks.MIN_HISTORY_WEEKS


def current_lines(raw: DataFrame) -> DataFrame:
    return cleaning.current_lines(typed_order_lines(raw))


def kept_lines(raw: DataFrame) -> DataFrame:
    return cleaning.drop_null_keys(current_lines(raw))


def daily_lines(raw: DataFrame) -> DataFrame:
    """Clean daily lines: one row per product, warehouse, category and day."""
    return cleaning.merge_duplicates(kept_lines(raw))


def held_daily_lines(raw: DataFrame) -> DataFrame:
    """The daily lines, persisted for several steps; the caller unpersists them.

    All steps group by product and something else, so the lines are dealt by
    product once and no step shuffles them again. A product has at most one
    line per day, warehouse and category.
    """
    return daily_lines(raw).repartition("product_code").persist(StorageLevel.MEMORY_AND_DISK)


def weekly_panel(daily: DataFrame, params: SeriesParams = SeriesParams()) -> DataFrame:
    """Gap-free weekly series of products with enough history.

    The weekly aggregate is materialized once: its largest week is a scalar
    that every series needs, and reading it from the stored aggregate avoids
    running the cleaning plan twice. The finished panel is materialized too,
    because the feature steps read it several times.

    Columns: series keys, ``week_end``, ``order_demand`` and ``filled`` (the
    week had no order line).
    """
    weekly = materialize(weeks.weekly_demand(daily, params.start))
    aligned = weeks.align_series_end(weekly)
    return materialize(weeks.min_history(aligned, params.min_weeks))


def weekly_series(raw: DataFrame, params: SeriesParams = SeriesParams()) -> DataFrame:
    return weekly_panel(daily_lines(raw), params)


def panel_columns(series: DataFrame) -> DataFrame:
    return series.select("product_code", "product_category", "week_end",
                         F.col("order_demand").cast("bigint").alias("order_demand"))


def prepared_panel(raw: DataFrame, params: SeriesParams = SeriesParams(),
                   keep_daily: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The weekly panel, the product-week statistics and the daily lines.

    The daily lines feed both the panel and the statistics, so they are
    persisted while both are materialized. With ``keep_daily`` they stay
    persisted for a caller that needs them again (warehouse shares) and
    unpersists them; otherwise they are released here.
    """
    daily = held_daily_lines(raw)
    series = weekly_panel(daily, params)
    stats = materialize(clipped_stats(daily.withColumn("week_end", week_end("order_date")),
                                      ["product_code", "week_end"]))
    if not keep_daily:
        daily.unpersist()
    return series, stats, daily

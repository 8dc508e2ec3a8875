"""The model-ready weekly feature table and the future feature rows.

Every feature of a week is computed from earlier weeks only: demand lags,
last year's statistics, the category's trailing seven-week trend, plus the
calendar (cycles and holidays). Nulls become 0 before the models see them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.operators import features as feat
from weekcast.operators.holidays import attach_holidays
from weekcast.operators.weeks import SERIES

FEATURE_COLUMNS = [
    "y_lag_pre_year", "y_lag_pre_oneweek", "y_lag_pre_twoweek",
    "lag_median_pre_weekofyear", "lag_min_pre_weekofyear", "lag_max_pre_weekofyear",
    "sin_year", "cos_year", "sin_weekofyear", "cos_weekofyear",
    "y_avg_sma", "n_holidays",
]
FEATURE_TABLE_COLUMNS = ["product_code", "product_category", "week_end", "order_demand", *FEATURE_COLUMNS]
FLOAT_FEATURES = FEATURE_COLUMNS[:-1]


def windowed_series(series: DataFrame) -> DataFrame:
    """One window pass per series: demand lags, the trailing seven-week mean
    (``_trailing``) and the row's index in its series (``_t``)."""
    w = feat.series_window()
    trailing = w.rowsBetween(-feat.SMA_ROWS, -1)
    return series.select(
        *SERIES, "week_end", "order_demand",
        *[F.lag("order_demand", k).over(w).cast("double").alias(name) for name, k in feat.DEMAND_LAGS.items()],
        F.when(F.count("order_demand").over(trailing) == feat.SMA_ROWS,
               F.avg("order_demand").over(trailing)).alias("_trailing"),
        (F.row_number().over(w) - 1).alias("_t"),
    )


def lag_features(series: DataFrame, stats: DataFrame) -> DataFrame:
    """Demand lags and last year's statistics of each series row (nulls kept)."""
    windowed = windowed_series(series)
    return feat.stats_a_year_earlier(windowed, stats).drop("_trailing", "_t")


def build_features(series: DataFrame, stats: DataFrame, holidays_per_week: DataFrame,
                   cycle_periods: tuple[Column, Column] | None = None) -> DataFrame:
    """One feature row per weekly series row.

    ``series`` is the weekly panel, ``stats`` the clipped statistics per
    product and week, ``holidays_per_week`` the day-off counts per week.
    ``cycle_periods`` overrides the cyclic periods (by default the panel's
    own largest year digit and ISO week). The panel is shuffled and sorted once: lags, the trailing mean and the
    row index come from one window pass, the category trend is aggregated
    from that same frame, and last year's statistics are joined by date.
    """
    windowed = windowed_series(series)
    trend = windowed.groupBy("product_category", "week_end").agg(F.avg("_trailing").alias("y_avg_sma"))
    with_stats = feat.stats_a_year_earlier(windowed, stats).drop("_trailing", "_t")
    cyclic = feat.cyclic_features(with_stats, *(cycle_periods or periods(series)))
    with_trend = feat.attach_category_trend(cyclic, trend)
    with_holidays = attach_holidays(with_trend, holidays_per_week)
    filled = feat.fill_missing(with_holidays, FLOAT_FEATURES)
    return filled.select(*SERIES, "week_end", F.col("order_demand").cast("bigint").alias("order_demand"),
                         *FEATURE_COLUMNS)


def periods(series: DataFrame) -> tuple[Column, Column]:
    """The cyclic periods of a weekly panel from one scalar subquery."""
    both = feat.cyclic_periods(series).select(F.struct("p_year", "p_week")).scalar()
    return both["p_year"], both["p_week"]


def future_features_isolated(future: DataFrame, history: DataFrame,
                             holidays_per_week: DataFrame) -> DataFrame:
    """Feature rows of the future weeks computed on those five rows alone.

    Lags see only the future frame (so lag 1 is real at horizon 1, lag 2 at
    horizon 2), year lags, statistics and trends are 0, cycles use the
    history's periods. Demand stays null beyond horizon 0.
    """
    lagged = feat.demand_lags(future.select(*SERIES, "week_end", "horizon", "order_demand"))
    with_stats = lagged.select(
        "*", *[F.lit(None).cast("double").alias(c) for c in feat.STAT_LAGS])
    cyclic = feat.cyclic_features(with_stats, *periods(history))
    with_sma = cyclic.withColumn("y_avg_sma", F.lit(None).cast("double"))
    with_holidays = attach_holidays(with_sma, holidays_per_week)
    filled = feat.fill_missing(with_holidays, FLOAT_FEATURES)
    return filled.select("product_code", "product_category", "week_end", "order_demand", "horizon",
                         *FEATURE_COLUMNS)

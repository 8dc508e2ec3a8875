"""Data jobs: each function reads the input tables of ``data_dir`` and
returns one result DataFrame.

The jobs cover cleaning and profiling of order lines, the weekly panel, the
features of the panel and the holiday calendar. Model and forecast jobs are
in ``weekcast.plans.forecast``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions.dates import week_end, week_end_compat
from weekcast.functions.parsing import product_id as product_id_expr
from weekcast.functions.stats import msle_terms
from weekcast.operators import allocation, cleaning, features, history, holidays, profiling, weeks
from weekcast.plans import series as panel
from weekcast.plans.features import FEATURE_TABLE_COLUMNS, lag_features
from weekcast.plans.features import build_features as build_feature_table
from weekcast.plans.tables import run_location, store, table_location
from weekcast.session import materialize, output_path
from weekcast.sources.ingest import CurrentLineStore, FileIngest, delivered_files
from weekcast.sources import holiday_pages, tables
from weekcast.sources.feature_store import read_features, write_features
from weekcast.sources.order_lines import TYPED_COLUMNS, distinct_loads, quantity_map, typed_order_lines
from weekcast.streaming.weekly_demand import run_weekly_demand, weekly_totals

SERIES_COLUMNS = ["product_code", "product_category", "week_end", "order_demand"]
DEFAULT_PRODUCTS = ["Product_9999", "Product_0001", "Product_0002"]


# ---- inputs shared by several jobs -------------------------------------

def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_order_lines_raw(spark, data_dir)


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.daily_lines(raw_lines(spark, data_dir))


def series_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly panel (four columns) from raw order lines."""
    return panel.panel_columns(panel.weekly_series(raw_lines(spark, data_dir)))


def product_week_stats(daily_lines: DataFrame, exact_median: bool = True) -> DataFrame:
    labelled = daily_lines.withColumn("week_end", week_end("order_date"))
    return features.clipped_stats(labelled, ["product_code", "week_end"], exact_median=exact_median)


def page_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return holiday_pages.extract_holidays(tables.read_holiday_pages(spark, data_dir))


def page_holidays_per_week(spark: SparkSession, data_dir: str,
                           country: str = holidays.DEFAULT_PAGE_COUNTRY) -> DataFrame:
    return holidays.holidays_per_week(page_holidays(spark, data_dir), country)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, computed from the raw inputs (not stored)."""
    series, stats, _ = panel.prepared_panel(raw_lines(spark, data_dir))
    return build_feature_table(panel.panel_columns(series), stats, page_holidays_per_week(spark, data_dir))


# ---- reading and cleaning order lines ----------------------------------

def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its date and quantity typed."""
    return typed_order_lines(raw_lines(spark, data_dir)).select(*TYPED_COLUMNS)


def parse_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw quantity text with its integer value."""
    return quantity_map(raw_lines(spark, data_dir))


def _store_root(spark: SparkSession, kind: str, data_dir: str) -> str:
    """A store folder per input folder, so reruns on the same input resume."""
    return output_path(spark, kind, re.sub(r"[^A-Za-z0-9]+", "_", data_dir.strip("/")))


def upsert_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every order line, kept in a store that is
    merged file by file in arrival order (pending files only on a rerun)."""
    raw, batches = raw_lines(spark, data_dir), tables.read_order_batches(spark, data_dir)
    files = materialize(delivered_files(typed_order_lines(raw).select(*TYPED_COLUMNS), batches))
    store_ = CurrentLineStore.for_files(spark, _store_root(spark, "current_lines", data_dir), files)
    store_.apply_files(raw, batches, files=files)
    return store_.current().select(*TYPED_COLUMNS)


def ingest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files loaded in arrival order into a clean table, invalid
    loads set aside in a quarantine table with their reason."""
    raw, batches = raw_lines(spark, data_dir), tables.read_order_batches(spark, data_dir)
    files = materialize(delivered_files(raw, batches))
    ingest = FileIngest.for_files(spark, _store_root(spark, "ingest", data_dir), files)
    ingest.run(raw, batches, files=files)
    return ingest.clean()


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.kept_lines(raw_lines(spark, data_dir))


def merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily(spark, data_dir)


def product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = raw_lines(spark, data_dir).select("product_code").where(F.col("product_code").isNotNull()).distinct()
    return codes.select("product_code", product_id_expr("product_code").alias("product"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_date_parts(daily(spark, data_dir))


def _valid_days(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_order_lines(raw_lines(spark, data_dir))
    return typed.select("order_date").where(F.col("order_date").isNotNull()).distinct()


def week_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid_days(spark, data_dir).select("order_date", week_end("order_date").alias("week_end"))


def week_label_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    days = _valid_days(spark, data_dir).select(
        "order_date", week_end_compat("order_date").alias("week_end_compat"),
        week_end("order_date").alias("week_end"))
    return days.withColumn("agree", F.col("week_end_compat") == F.col("week_end"))


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_period(daily(spark, data_dir), "2012-01-01", None)


# ---- profiling ------------------------------------------------------------

def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_counts(daily(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(daily(spark, data_dir))


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.weekday_counts(cleaning.with_date_parts(daily(spark, data_dir)))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.calendar_coverage(cleaning.with_date_parts(daily(spark, data_dir)))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return profiling.preview_rows(daily(spark, data_dir), n)


def product_series(spark: SparkSession, data_dir: str, products: list[str] | None = None) -> DataFrame:
    return profiling.product_series(daily(spark, data_dir), products or DEFAULT_PRODUCTS)


def null_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_date_rows(raw_lines(spark, data_dir))


def parenthesised_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.parenthesised_rows(raw_lines(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_lines(spark, data_dir)
    return profiling.duplicate_rows(panel.current_lines(raw), loads=typed_order_lines(raw))


def order_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_lines(spark, data_dir)
    return profiling.order_quality_report(raw, panel.current_lines(raw))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    loads = distinct_loads(typed_order_lines(raw_lines(spark, data_dir)))
    return profiling.late_arrivals(loads)


def reconcile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.reconcile_batches(tables.read_order_batches(spark, data_dir), raw_lines(spark, data_dir))


# ---- the weekly panel -------------------------------------------------------

def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return weeks.weekly_demand(daily(spark, data_dir)).select(*SERIES_COLUMNS)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return weeks.fill_gaps(weeks.weekly_demand(daily(spark, data_dir))).select(*SERIES_COLUMNS)


def align_series_end(spark: SparkSession, data_dir: str) -> DataFrame:
    weekly = materialize(weeks.weekly_demand(daily(spark, data_dir)))
    return weeks.align_series_end(weekly).select(*SERIES_COLUMNS)


def min_history(spark: SparkSession, data_dir: str) -> DataFrame:
    aligned = weeks.align_series_end(materialize(weeks.weekly_demand(daily(spark, data_dir))))
    return weeks.min_history(aligned).select(*SERIES_COLUMNS)


def weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly panel with its ``filled`` flag, written as a table."""
    result = panel.weekly_series(raw_lines(spark, data_dir)).select(*SERIES_COLUMNS, "filled")
    return store(spark, result, "weekly_series")


def future_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return weeks.future_weeks(series_frame(spark, data_dir))


def baseline_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """How wrong 'next week equals this week' is, per category."""
    lagged = features.demand_lags(series_frame(spark, data_dir), {"_prev": 1})
    prediction = F.coalesce(F.col("_prev"), F.lit(0.0))
    return lagged.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("weekly_rows"),
        F.sum("order_demand").cast("bigint").alias("total_demand"),
        F.avg(msle_terms("order_demand", prediction)).alias("naive_msle"))


def series_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sparse each series is, short ones included."""
    return history.series_quality(materialize(weeks.weekly_demand(daily(spark, data_dir))))


def category_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weeks in which a product's categories change, with the demand under each."""
    return history.category_changes(weeks.weekly_demand(daily(spark, data_dir)))


def demand_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past state of the weekly demand with the time it was known, written as a table."""
    return store(spark, history.demand_states(typed_order_lines(raw_lines(spark, data_dir))), "demand_states")


# ---- features -----------------------------------------------------------------

def demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.demand_lags(series_frame(spark, data_dir)).select(
        *SERIES_COLUMNS, "y_lag_pre_oneweek", "y_lag_pre_twoweek", "y_lag_pre_year")


def clipped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_week_stats(daily(spark, data_dir))


def approx_clipped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_week_stats(daily(spark, data_dir), exact_median=False)


def period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    with_parts = cleaning.with_date_parts(daily(spark, data_dir))
    return features.clipped_stats(with_parts, ["product_code", "year", "weekofyear"])


def _series_and_stats(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    series, stats, _ = panel.prepared_panel(raw_lines(spark, data_dir))
    return panel.panel_columns(series), stats


def attach_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    series, stats = _series_and_stats(spark, data_dir)
    return features.attach_period_stats(series, stats).select(*SERIES_COLUMNS, *features.STAT_COLUMNS)


def seasonal_stat_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    series, stats = _series_and_stats(spark, data_dir)
    lagged = features.seasonal_stat_lags(features.attach_period_stats(series, stats))
    return lagged.select(*SERIES_COLUMNS, *features.STAT_LAGS)


def previous_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series row with its product's statistics over the previous week, month and year."""
    daily_lines = store(spark, daily(spark, data_dir), "daily_lines")
    series = panel.panel_columns(panel.weekly_panel(daily_lines))
    return history.previous_period_stats(series.select(*SERIES_COLUMNS), daily_lines)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    series, stats = _series_and_stats(spark, data_dir)
    lagged = lag_features(series, stats)
    return features.fill_missing(lagged, features.LAG_FEATURES).select(*SERIES_COLUMNS, *features.LAG_FEATURES)


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.moving_average(series_frame(spark, data_dir), "centred").select(*SERIES_COLUMNS, "y_avg_sma")


def trailing_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.moving_average(series_frame(spark, data_dir), "trailing").select(
        *SERIES_COLUMNS, "y_avg_trailing")


def category_trend(spark: SparkSession, data_dir: str, align: str = "centred") -> DataFrame:
    return features.category_trend(series_frame(spark, data_dir), align)


def moving_average_category_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.category_scope_trend(series_frame(spark, data_dir))


def attach_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    series = series_frame(spark, data_dir)
    trend = features.category_trend(series, "trailing")
    return features.attach_category_trend(series, trend).select(*SERIES_COLUMNS, "y_avg_sma")


def ewm_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.ewm_average(series_frame(spark, data_dir)).select(*SERIES_COLUMNS, "y_ewm")


def cyclic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.cyclic_features(series_frame(spark, data_dir)).select(
        *SERIES_COLUMNS, *features.CYCLIC_FEATURES)


# ---- holidays -----------------------------------------------------------------

def extract_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_holidays(spark, data_dir)


def filter_holiday_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return holidays.filter_holiday_types(page_holidays(spark, data_dir))


def holidays_per_week(spark: SparkSession, data_dir: str,
                      country: str = holidays.DEFAULT_PAGE_COUNTRY) -> DataFrame:
    return page_holidays_per_week(spark, data_dir, country)


def calendar_holidays_per_week(spark: SparkSession, data_dir: str,
                               country: str = holidays.DEFAULT_CALENDAR_COUNTRY) -> DataFrame:
    return holidays.calendar_holidays_per_week(tables.read_holiday_calendar(spark, data_dir), country)


def attach_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    series = series_frame(spark, data_dir)
    return holidays.attach_holidays(series, page_holidays_per_week(spark, data_dir)).select(
        *SERIES_COLUMNS, "n_holidays")


# ---- feature table --------------------------------------------------------------

def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready feature table, written to the shared folder."""
    return store(spark, feature_rows(spark, data_dir), "features")


def feature_table_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table to a folder and read it back with an explicit schema."""
    path = table_location(spark, "feature_table")
    write_features(feature_rows(spark, data_dir), path)
    return read_features(spark, path).select(*FEATURE_TABLE_COLUMNS)


# ---- warehouse split ------------------------------------------------------------

def warehouse_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation.warehouse_weights(daily(spark, data_dir))


def stand_in_forecast(series: DataFrame) -> DataFrame:
    """A forecast that repeats each series' last week for horizons 1 to 4."""
    future = weeks.future_weeks(series)
    last = F.first(F.when(F.col("horizon") == 0, F.col("order_demand")), ignorenulls=True)
    w = Window.partitionBy("product_code", "product_category")
    return (future.withColumn("y_pred", last.over(w).cast("double"))
            .where(F.col("horizon") >= 1)
            .select("product_code", "product_category", "week_end", "horizon", "y_pred"))


def disaggregate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_lines = panel.held_daily_lines(raw_lines(spark, data_dir))
    series = panel.panel_columns(panel.weekly_panel(daily_lines))
    weights = materialize(allocation.warehouse_weights(daily_lines))
    daily_lines.unpersist()
    return allocation.disaggregate_forecast(stand_in_forecast(series), weights)


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    series = series_frame(spark, data_dir)
    history = series.select("product_code", "product_category", "week_end", F.lit("history").alias("kind"),
                            F.lit(None).cast("int").alias("horizon"),
                            F.col("order_demand").cast("double").alias("value"))
    forecast = stand_in_forecast(series).select(
        "product_code", "product_category", "week_end", F.lit("forecast").alias("kind"),
        F.col("horizon").cast("int").alias("horizon"), F.col("y_pred").alias("value"))
    return history.unionByName(forecast)


def stream_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly demand from the order lines read as a stream; loads that come too late are left out."""
    run = run_location(spark, "weekly_demand_stream")
    run_weekly_demand(spark, tables.table_path(data_dir, "order_lines"), f"{run}/checkpoint", f"{run}/versions")
    return store(spark, weekly_totals(spark, f"{run}/versions"), "weekly_demand")

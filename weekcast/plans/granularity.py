"""Test-year checks of the level to forecast at: products, whole categories, or warehouses."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.dates import week_end
from weekcast.functions.stats import msle_terms
from weekcast.ml import encoding, factors
from weekcast.operators import allocation, cleaning, splits, weeks
from weekcast.operators.features import clipped_stats
from weekcast.plans import forecast, jobs
from weekcast.plans import series as panel
from weekcast.plans.features import build_features
from weekcast.plans.tables import store
from weekcast.session import materialize

# Warehouse shares come from this many days before the test year: each ISO week once.
SHARE_DAYS = 364


def category_panel(daily: DataFrame, series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weekly demand of whole categories, and its statistics per week.

    Only lines of products in ``series`` count, and all categories end on its
    last week. The category's code takes the place of the product's.
    """
    known = series.select(*weeks.SERIES).distinct()
    lines = cleaning.merge_duplicates(
        daily.join(known, weeks.SERIES, "left_semi").withColumn("product_code", F.col("product_category")))
    weekly = materialize(weeks.weekly_demand(lines))
    stats = clipped_stats(lines.withColumn("week_end", week_end("order_date")), ["product_code", "week_end"])
    return materialize(weeks.align_series_end(weekly, weeks.latest_week(series))), materialize(stats)


def category_predictions(features: DataFrame) -> DataFrame:
    """Test-year predictions of a model of whole categories: (product_category, week_end, y_true, direct)."""
    split = splits.holdout_split(features)
    levels = encoding.category_levels(split)
    inputs = encoding.input_names(levels)
    rows = encoding.with_inputs(split, levels)
    factor = factors.factor_of(rows.where("split = 'train'"), [*inputs, "label"])
    # A category has no product number.
    model = factors.fit(factor, np.array(inputs) != "product")
    return rows.where("split = 'test'").select(
        "product_category", "week_end", F.col("order_demand").alias("y_true"), factors.prediction(model, inputs).alias("direct"))


def category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the error of its products' forecasts added up and of a forecast of the category itself."""
    series, stats, daily = panel.prepared_panel(jobs.raw_lines(spark, data_dir), keep_daily=True)
    holidays = jobs.page_holidays_per_week(spark, data_dir)
    totals, total_stats = category_panel(daily, series)
    daily.unpersist()
    features = store(spark, build_features(panel.panel_columns(series), stats, holidays), "features")
    category_features = store(spark, build_features(panel.panel_columns(totals), total_stats, holidays), "category_features")
    _, _, _, scored = forecast.score_test_year(splits.holdout_split(features))
    summed = scored.groupBy("product_category", "week_end").agg(F.sum("y_pred").alias("summed"))
    return category_predictions(category_features).join(summed, ["product_category", "week_end"]).groupBy("product_category").agg(
        F.count("*").alias("weeks"), F.sum("y_true").alias("actual_demand"),
        F.avg(msle_terms("y_true", "summed")).alias("summed_msle"), F.avg(msle_terms("y_true", "direct")).alias("direct_msle"))


def score_warehouses(scored: DataFrame, daily: DataFrame, weights: DataFrame) -> DataFrame:
    """Errors per warehouse of predictions (series, week_end, y_pred) split by ``weights``.

    A pair of prediction and warehouse counts if it has a predicted part or a
    daily line; the missing side is 0. A prediction without weights stays under
    a null warehouse.
    """
    pair = [*weeks.SERIES_WEEK, "warehouse"]
    parts = allocation.disaggregate_forecast(scored.withColumn("horizon", F.lit(None)), weights).select(
        *pair, F.lit(0).cast("long").alias("actual"), F.col("y_pred_warehouse").alias("predicted"))
    lines = daily.withColumn("week_end", week_end("order_date")).join(
        scored.select(*weeks.SERIES_WEEK), weeks.SERIES_WEEK, "left_semi").select(
        *pair, F.col("order_demand").cast("long").alias("actual"), F.lit(0.0).alias("predicted"))
    pairs = parts.unionByName(lines).groupBy(*pair).agg(F.sum("actual").alias("actual"), F.sum("predicted").alias("predicted"))
    return pairs.groupBy("warehouse").agg(
        F.count("*").alias("n"), F.sum("actual").alias("actual_demand"), F.sum("predicted").alias("predicted_demand"),
        F.avg(msle_terms("actual", "predicted")).alias("msle"))


def warehouse_split_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well test-year forecasts, split by the shares of the year before, match each warehouse's demand."""
    series, stats, daily = panel.prepared_panel(jobs.raw_lines(spark, data_dir), keep_daily=True)
    features = store(spark, build_features(panel.panel_columns(series), stats, jobs.page_holidays_per_week(spark, data_dir)), "features")
    split, _, _, scored = forecast.score_test_year(splits.holdout_split(features))
    ends = split.where("split = 'train'").agg(
        F.date_sub(F.max("week_end"), SHARE_DAYS - 1).alias("first"),
        F.date_add(F.max("week_end"), 1).alias("after")).first()
    result = store(spark, score_warehouses(scored, daily, allocation.warehouse_weights(daily, ends["first"], ends["after"])), "warehouse_accuracy")
    daily.unpersist()
    return result

"""Forecasts of categories and warehouses against NumPy and pandas versions on the smallest tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.ml import encoding
from weekcast.operators import splits
from weekcast.plans import forecast, granularity, jobs
from weekcast.plans import series as panel
from weekcast.plans.features import build_features


@pytest.fixture(scope="module")
def scored(spark, sf0001):
    return forecast.holdout_results(spark, sf0001).toPandas()


def _msle(actual, predicted):
    return float(((np.log1p(actual) - np.log1p(predicted)) ** 2).mean())


def test_categories_forecast_directly_and_by_product(spark, sf0001, scored):
    found = granularity.category_model(spark, sf0001).toPandas().set_index("product_category")
    assert found.actual_demand.sum() == scored.y_true.sum()
    sums = scored.groupby(["product_category", "week_end"])[["y_true", "y_pred"]].sum().reset_index()

    # The same from order lines that carry the category as their product.
    raw = jobs.raw_lines(spark, sf0001)
    known = panel.weekly_series(raw).select("product_code", "product_category").distinct()
    renamed = raw.join(known, ["product_code", "product_category"], "left_semi").withColumn("product_code", F.col("product_category"))
    series, stats, _ = panel.prepared_panel(renamed, panel.SeriesParams(min_weeks=0))
    split = splits.holdout_split(build_features(panel.panel_columns(series), stats, jobs.page_holidays_per_week(spark, sf0001)))
    levels = encoding.category_levels(split)
    rows = encoding.with_inputs(split, levels).toPandas()
    names = [n for n in encoding.input_names(levels) if n != "product"]
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    x = train[names].to_numpy(dtype=float)
    scale = np.where(x.std(axis=0) > 1e-9, x.std(axis=0), np.inf)
    weights = np.linalg.lstsq((x - x.mean(axis=0)) / scale, train.label - train.label.mean(), rcond=None)[0]
    direct = np.maximum((test[names].to_numpy(dtype=float) - x.mean(axis=0)) / scale @ weights + train.label.mean(), 0)
    assert set(found.index) == set(sums.product_category)
    for category, r in found.iterrows():
        mine, own = sums[sums.product_category == category], test.product_category == category
        assert r.weeks == len(mine) == own.sum()
        assert r.summed_msle == pytest.approx(_msle(mine.y_true, mine.y_pred), abs=1e-6)
        assert r.direct_msle == pytest.approx(_msle(test.label[own], direct[own]), abs=1e-6)


def test_split_over_warehouses_adds_up(spark, sf0001, scored):
    found = granularity.warehouse_split_accuracy(spark, sf0001).toPandas()
    assert found.actual_demand.sum() == scored.y_true.sum()
    assert found.predicted_demand.sum() == pytest.approx(scored.y_pred.sum())
    assert found.warehouse.is_unique


def test_each_pair_of_forecast_and_warehouse_counts_once(spark):
    """Two forecasts: one split over A and B with demand in A and C, one without any weights."""
    week = dt.date(2016, 5, 8)
    forecasts = spark.createDataFrame([("p", "c", week, 10.0), ("q", "c", week, 4.0)],
                                      "product_code string, product_category string, week_end date, y_pred double")
    weights = spark.createDataFrame([("p", 18, "A", 0.3), ("p", 18, "B", 0.7), ("p", 19, "D", 1.0), ("q", 18, "A", None)],
                                    "product_code string, weekofyear int, warehouse string, weight double")
    days = [("p", "A", "c", 2, 1), ("p", "A", "c", 8, 2), ("p", "C", "c", 5, 5), ("p", "A", "c", 9, 100), ("p", "A", "other", 5, 100)]
    daily = spark.createDataFrame([(p, w, c, dt.date(2016, 5, d), n) for p, w, c, d, n in days],
                                  "product_code string, warehouse string, product_category string, order_date date, order_demand long")
    rows = {r.warehouse: r for r in granularity.score_warehouses(forecasts, daily, weights).collect()}
    assert {w: (r.n, r.actual_demand, round(r.predicted_demand, 9)) for w, r in rows.items()} == {
        "A": (1, 3, 3.0), "B": (1, 0, 7.0), "C": (1, 5, 0.0), None: (1, 0, 4.0)}
    assert rows["A"].msle == pytest.approx(0) and rows["B"].msle == pytest.approx(np.log(8) ** 2)

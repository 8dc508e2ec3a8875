"""Model studies on the smallest tables against NumPy fits of the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.ml import encoding
from weekcast.operators import splits
from weekcast.plans import forecast, product_models, studies
from weekcast.plans.features import FEATURE_COLUMNS


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    """All feature rows with their inputs and split, and the names of the inputs."""
    split = splits.holdout_split(forecast.stored_features(spark, sf0001))
    levels = encoding.category_levels(split)
    return encoding.with_inputs(split, levels).toPandas(), encoding.input_names(levels)


def _predict(train, test, names):
    x, y = train[names].to_numpy(dtype=float), train["label"].to_numpy()
    scale = np.where(x.std(axis=0) > 1e-9, x.std(axis=0), 1)
    varies = x.std(axis=0) > 1e-9
    weights = np.linalg.lstsq((x - x.mean(axis=0)) / scale * varies, y - y.mean(), rcond=None)[0]
    return np.maximum((test[names].to_numpy(dtype=float) - x.mean(axis=0)) / scale * varies @ weights + y.mean(), 0)


def _msle(actual, predicted):
    return float(((np.log1p(actual) - np.log1p(predicted)) ** 2).mean())


def _halves(frame):
    return frame[frame.split == "train"], frame[frame.split == "test"]


def test_own_model_of_each_product(spark, sf0001, rows):
    frame, names = rows
    train, test = _halves(frame)
    shared = _predict(train, test, names)
    for r in product_models.model_per_product(spark, sf0001).collect():
        own, mine = train[train.product_code == r.product_code], test.product_code == r.product_code
        assert (r.train_rows, r.test_rows) == (len(own), mine.sum())
        assert r.own_msle == pytest.approx(_msle(test[mine].label, _predict(own, test[mine], names)), abs=1e-6)
        assert r.shared_msle == pytest.approx(_msle(test[mine].label, shared[mine]), abs=1e-5)
        assert r.own_better == (r.own_msle < r.shared_msle)


def test_models_of_clusters_follow_from_the_clusters(spark, sf0001, rows):
    frame, names = rows
    train, test = _halves(frame)
    found = product_models.cluster_models(spark, sf0001).toPandas()
    clusters = dict(zip(found.product_code, found.cluster, strict=True))
    assert 2 <= found.cluster.nunique() < len(found)
    for r in found.itertuples():
        alike = train[train.product_code.map(clusters) == r.cluster]
        mine = test[test.product_code == r.product_code]
        assert r.cluster_msle == pytest.approx(_msle(mine.label, _predict(alike, mine, names)), abs=1e-5)


def test_clusters_of_few_products(spark):
    def clusters(*weights):
        frame = spark.createDataFrame([(str(i), w) for i, w in enumerate(weights)], "group string, weights array<double>")
        return [r.cluster for r in product_models.cluster_products(frame).orderBy("group").collect()]

    assert clusters([1.0, 2.0]) == [0]
    assert len(set(clusters([1.0, 2.0], [5.0, 0.0]))) == 2
    assert len(set(clusters([1.0, 2.0], [1.0, 2.0], [5.0, 0.0]))) == 2


def test_effects_and_correlations(spark, sf0001, rows):
    frame, names = rows
    train, test = _halves(frame)
    for r in studies.feature_effects(spark, sf0001).collect():
        left = [n for n in names if n not in studies.FEATURE_GROUPS[r.feature_group]]
        assert r.msle_without == pytest.approx(_msle(test.label, _predict(train, test, left)), abs=1e-5)
        assert r.msle_all == pytest.approx(_msle(test.label, _predict(train, test, names)), abs=1e-5)
    variables = ["order_demand", *FEATURE_COLUMNS]
    expected = np.corrcoef(frame[variables].to_numpy(dtype=float).T)
    found = studies.feature_correlations(spark, sf0001).collect()
    assert len(found) == 78
    assert all(r.correlation == pytest.approx(expected[variables.index(r.variable_a), variables.index(r.variable_b)], abs=1e-8) for r in found)


def test_components_and_refits(spark, sf0001, rows):
    frame, names = rows
    train, test = _halves(frame)
    whole = _msle(test.label, _predict(train, test, names))
    found = sorted(studies.reduced_inputs(spark, sf0001).collect())
    shares = [r.explained_share for r in found]
    assert len(found) == len(names) and shares == sorted(shares) and shares[-1] == pytest.approx(1)
    assert found[-1].msle == pytest.approx(whole, abs=1e-5)
    x = train[names].to_numpy(dtype=float)
    scale = np.where(x.std(axis=0) > 1e-9, x.std(axis=0), 1)
    axes = np.linalg.svd((x - x.mean(axis=0)) / scale, full_matrices=False)[2][:3]
    first = [part.assign(**{f"c{i}": ((part[names].to_numpy(dtype=float) - x.mean(axis=0)) / scale) @ axis for i, axis in enumerate(axes)})
             for part in (train, test)]
    assert found[2].msle == pytest.approx(_msle(test.label, _predict(*first, ["c0", "c1", "c2"])), abs=1e-5)

    months = sorted(studies.refit_gain(spark, sf0001).collect())
    assert months[0].kept_msle == pytest.approx(months[0].refitted_msle, abs=1e-5)
    assert sum(r.kept_msle * r.test_rows for r in months) / len(test) == pytest.approx(whole, abs=1e-5)
    last = [w >= months[-1].month for w in test.week_end]
    known = frame[[w < min(test[last].week_end) for w in frame.week_end]]
    assert months[-1].refitted_msle == pytest.approx(_msle(test[last].label, _predict(known, test[last], names)), abs=1e-5)


def test_levels_of_accuracy(spark):
    """Two series of one product and one of another, over weeks of two months."""
    rows = [("p", "A", "2016-01-24", 4.0, 1.0), ("p", "B", "2016-01-24", 0.0, 2.5), ("p", "A", "2016-01-31", 3.0, 3.0),
            ("q", "A", "2016-02-07", 8.0, 2.0), ("q", "A", "2016-01-31", 1.0, 0.0)]
    frame = spark.createDataFrame(rows, "product_code string, product_category string, week_end string, y_true double, y_pred double")
    found = {(r.level, r.period): r for r in studies.score_levels(frame.withColumn("week_end", F.col("week_end").cast("date"))).collect()}
    assert {k: r.n for k, r in found.items()} == {("series", "week"): 5, ("product", "week"): 4, ("category", "week"): 4, ("total", "week"): 3,
                                                  ("series", "month"): 4, ("product", "month"): 3, ("category", "month"): 3, ("total", "month"): 2}
    assert all(r.n * r.bias == pytest.approx(-7.5) for r in found.values())
    total = found["total", "month"]
    assert total.mae == pytest.approx((1.5 + 6) / 2) and total.rmse == pytest.approx(np.sqrt((1.5 ** 2 + 36) / 2))
    assert total.msle == pytest.approx(_msle(np.array([8.0, 8.0]), np.array([6.5, 2.0])))

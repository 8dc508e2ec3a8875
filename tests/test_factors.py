"""Grouped least squares against NumPy on the rows themselves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.ml import factors

COLUMNS = ["x0", "x1", "x2", "x3", "y"]


@pytest.fixture(scope="module")
def groups():
    """Rows per group: one with large means, one with equal columns, one with fewer rows than inputs, one with a single row."""
    rng = np.random.default_rng(4)
    found = {}
    for name, n, shift in (("large", 400, 1e6), ("equal", 60, 0.0), ("few", 3, 5.0), ("single", 1, 2.0)):
        x = rng.normal(size=(n, 4)) * [1, 10, 1e-3, 1] + shift
        x[:, 3] = 7.0 if name == "large" else x[:, 0]
        found[name] = np.column_stack([x, x @ [2, -1, 50, 1] + rng.normal(size=n)])
    return found


def _expected(rows):
    x, y = rows[:, :-1], rows[:, -1]
    scale = x.std(axis=0)
    scale[scale < 1e-9] = 1
    weights = np.linalg.lstsq((x - x.mean(axis=0)) / scale, y - y.mean(), rcond=1e-12)[0]
    return x.mean(axis=0), weights / scale, y.mean()


def test_models_of_groups(spark, groups):
    rows = [(name, *map(float, row)) for name, part in groups.items() for row in part]
    frame = spark.createDataFrame(rows, "name string, " + ", ".join(f"{c} double" for c in COLUMNS)).repartition(7)
    models = factors.fitted_models(factors.grouped_factors(frame, COLUMNS, F.col("name")), 6)
    found = {r["group"]: r for r in models.collect()}
    assert {name: r["rows"] for name, r in found.items()} == {name: len(part) for name, part in groups.items()}
    for name, part in groups.items():
        means, slopes, intercept = _expected(part)
        inputs = part[:, :-1]
        got = found[name]["intercept"] + (inputs - found[name]["means"]) @ found[name]["slopes"]
        assert np.allclose(got, intercept + (inputs - means) @ slopes, rtol=1e-7, atol=1e-6)
        assert np.allclose(found[name]["slopes"], slopes, rtol=1e-4, atol=1e-6)
    scored = frame.join(models.withColumnRenamed("group", "name"), "name").select(
        "y", factors.predicted(factors.inputs_array(COLUMNS[:-1])).alias("p"), "name")
    large = scored.where("name = 'large'").toPandas()
    assert abs((large.y - large.p).mean()) < 1e-3


def test_tasks_receive_few_factors_at_once(spark, monkeypatch):
    """2,000 factors of 30 x 30 values are 14 MB; a task reads them in smaller parts."""
    combine = factors._combine

    def checked(width):
        inner = combine(width)

        def run(batches):
            def small():
                for batch in batches:
                    assert batch.nbytes < 5_000_000, batch.nbytes
                    yield batch
            return inner(small())
        return run

    monkeypatch.setattr(factors, "_combine", checked)
    columns = [f"x{i}" for i in range(29)]
    rows = spark.range(2000 * 40).select((F.col("id") % 2000).alias("name"), *(F.rand(i).alias(c) for i, c in enumerate(columns)))
    models = factors.fitted_models(factors.grouped_factors(rows, columns, F.col("name")), 30)
    assert [tuple(r) for r in models.groupBy("rows").count().collect()] == [(40, 2000)]


def test_factors_without_rows(spark):
    empty = spark.createDataFrame([], "x double, y double")
    assert len(factors.factor_of(empty, ["x", "y"])) == 0


def test_moments_of_constant_columns():
    found = factors.moments(np.column_stack([np.ones(1000), np.full(1000, 0.1), np.arange(1000.0)]))
    assert found.rows == 1000 and found.deviations[0] == 0 and found.deviations[1] == pytest.approx(np.arange(1000).std())

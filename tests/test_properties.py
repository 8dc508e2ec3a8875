"""Properties of the cleaning and weekly panel on generated order lines."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weekcast.operators import allocation
from weekcast.plans import series as panel
from weekcast.sources.tables import ORDER_LINES_SCHEMA

LOADED = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)

line = st.tuples(
    st.sampled_from(["Product_0001", "Product_0002", "Product_0003"]),
    st.sampled_from(["Whse_A", "Whse_B", "Whse_B "]),
    st.sampled_from(["Category_001", "Category_002"]),
    st.dates(dt.date(2011, 12, 1), dt.date(2016, 12, 31)),
    st.integers(0, 500),
    st.booleans(),
)


def _raw(spark, lines):
    rows = []
    for i, (code, whse, cat, day, qty, paren) in enumerate(lines):
        text = f"({qty})" if paren else str(qty)
        rows.append((i + 1, 1, code, whse, cat, f"{day.year}/{day.month}/{day.day}", text, LOADED))
    return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=60))
def test_panel_keeps_totals_and_shape(spark, lines):
    raw = _raw(spark, lines)
    daily = panel.daily_lines(raw)
    assert daily.agg(F.sum("order_demand")).first()[0] == sum(q for *_, q, _ in lines)
    params = panel.SeriesParams(start="2012-01-01", min_weeks=0)
    series = panel.weekly_panel(daily, params).collect()
    expected = {}
    for code, _, cat, day, qty, _ in lines:
        if day >= dt.date(2012, 1, 1):
            expected[(code, cat)] = expected.get((code, cat), 0) + qty
    got, weeks_of = {}, {}
    for r in series:
        got[(r.product_code, r.product_category)] = got.get((r.product_code, r.product_category), 0) + r.order_demand
        weeks_of.setdefault((r.product_code, r.product_category), []).append(r.week_end)
    assert got == expected
    if weeks_of:
        ends = {max(w) for w in weeks_of.values()}
        assert len(ends) == 1
        for w in weeks_of.values():
            w.sort()
            assert all((b - a).days == 7 for a, b in zip(w, w[1:]))
            assert all(d.weekday() == 6 for d in w)
    again = panel.weekly_panel(panel.daily_lines(raw.repartition(5)), params).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, series))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=60))
def test_weights_sum_to_one(spark, lines):
    daily = panel.daily_lines(_raw(spark, lines))
    sums = allocation.warehouse_weights(daily).where(F.col("weight").isNotNull()).groupBy(
        "product_code", "weekofyear").agg(F.sum("weight").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in sums)

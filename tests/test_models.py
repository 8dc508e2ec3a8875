"""Models and forecasts against brute-force versions on the small tables."""

from __future__ import annotations

import datetime as dt
import re
from html.parser import HTMLParser

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.ml import encoding, linear
from weekcast.operators import splits
from weekcast.plans import forecast, jobs
from weekcast.sources import holiday_pages, tables


@pytest.fixture(scope="module")
def feature_table(spark, sf0001):
    return forecast.stored_features(spark, sf0001).persist()


def _design(pdf, levels):
    names = encoding.input_names(levels)
    x = np.column_stack([pdf[n].to_numpy(dtype=float) for n in names])
    return np.column_stack([np.ones(len(pdf)), x])


def test_linear_fit_matches_least_squares(spark, feature_table):
    split = splits.holdout_split(feature_table)
    train = split.where("split = 'train'")
    levels = encoding.category_levels(split)
    model = linear.fit_linear(train, levels)
    scored = linear.predict(model, train, levels, floor=False)
    pdf = scored.select(
        *[F.col(f"`{n}`") for n in encoding.input_names(levels)], "label", "_prediction").toPandas()
    x = _design(pdf, levels)
    coef, *_ = np.linalg.lstsq(x, pdf["label"].to_numpy(), rcond=None)
    expected = x @ coef
    assert np.allclose(pdf["_prediction"].to_numpy(), expected, rtol=1e-4, atol=1e-3 * max(1, np.abs(expected).max()))
    assert abs((pdf["label"] - pdf["_prediction"]).mean()) < 1e-3 * max(1.0, pdf["label"].abs().mean())


def test_saved_model_predicts_the_same(spark, sf0001):
    direct = {(r.product_code, r.week_end): r.y_pred for r in forecast.predict_demand(spark, sf0001).collect()}
    loaded = {(r.product_code, r.week_end): r.y_pred for r in forecast.model_save_load(spark, sf0001).collect()}
    assert direct.keys() == loaded.keys()
    assert all(loaded[k] == pytest.approx(v) for k, v in direct.items())
    assert all(v >= 0 for v in direct.values())


def test_features_do_not_look_ahead(spark, sf0001, feature_table):
    """Changing week t's demand leaves every feature up to week t unchanged."""
    series = jobs.series_frame(spark, sf0001).persist()
    stats = jobs.product_week_stats(jobs.daily(spark, sf0001))
    per_week = jobs.page_holidays_per_week(spark, sf0001)
    from weekcast.plans.features import FEATURE_COLUMNS, build_features
    t = series.agg(F.max("week_end")).first()[0] - dt.timedelta(weeks=30)
    changed = series.withColumn("order_demand", F.when(F.col("week_end") == F.lit(t), F.col("order_demand") + 1000)
                                .otherwise(F.col("order_demand")))
    base = build_features(series, stats, per_week).where(F.col("week_end") <= F.lit(t))
    other = build_features(changed, stats, per_week).where(F.col("week_end") <= F.lit(t))
    keys = ["product_code", "product_category", "week_end"]
    a = base.select(*keys, *FEATURE_COLUMNS).exceptAll(other.select(*keys, *FEATURE_COLUMNS))
    assert a.count() == 0


def test_recursive_forecast_shape(spark, sf0001):
    result = forecast.recursive_forecast(spark, sf0001)
    series = jobs.series_frame(spark, sf0001)
    last = series.agg(F.max("week_end")).first()[0]
    rows = result.collect()
    n_series = series.select("product_code", "product_category").distinct().count()
    assert len(rows) == 4 * n_series
    assert {r.week_end for r in rows} == {last + dt.timedelta(weeks=h) for h in range(1, 5)}
    assert all(r.y_pred >= 0 and r.week_end == last + dt.timedelta(weeks=r.horizon) for r in rows)


class _Rows(HTMLParser):
    """A plain HTML walk used as a second reading of the holiday tables."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth, self.found, self.done, self.rows, self.cur, self.cell = 0, False, False, [], None, None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table" and not self.found and "table" in (a.get("class") or "").split():
            self.found = True
            return
        if not self.found or self.done:
            return
        if tag == "tr":
            self.cur = {"date": a.get("data-date"), "td": []}
        elif tag == "td" and self.cur is not None:
            self.cell = []

    def handle_endtag(self, tag):
        if not self.found or self.done:
            return
        if tag == "table":
            self.done = True
        elif tag == "td" and self.cell is not None:
            self.cur["td"].append("".join(self.cell))
            self.cell = None
        elif tag == "tr" and self.cur is not None:
            self.rows.append(self.cur)
            self.cur = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def test_extract_holidays_matches_html_parser(spark, sf0001):
    pages = tables.read_holiday_pages(spark, sf0001).toPandas()
    pages = pages[pages.status == 200].sort_values("fetched_at").groupby("url").tail(1)
    expected = []
    for url, html in zip(pages.url, pages.html):
        parser = _Rows()
        parser.feed(html)
        country, year = re.search(r"/([^/]+)/(\d{4})$", url).groups()
        for row in parser.rows:
            if row["date"] is None or len(row["td"]) != 4:
                continue
            day = dt.datetime.fromtimestamp(int(row["date"]) / 1000, dt.timezone.utc).date()
            name, kind, details = (re.sub(r"[\r\n]", "", c) for c in row["td"][1:])
            expected.append((country, int(year), name, kind, details, day))
    got = [tuple(r) for r in holiday_pages.extract_holidays(tables.read_holiday_pages(spark, sf0001)).collect()]
    assert sorted(got) == sorted(expected)

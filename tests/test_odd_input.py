"""Texts, categories and pages that real deliveries hold now and then."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weekcast.functions.parsing import parse_order_date
from weekcast.ml import encoding, linear
from weekcast.sources.holiday_pages import HOLIDAY_TABLE_PATTERN, cell_text


def test_odd_date_texts_are_null(spark):
    texts = ["", "n/a", "20160105", "2016-01-05", "2016/1/4\n", "2016/2/30", None, "2016/1/4"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_order_date("t")).collect()
    assert [r[0] for r in rows] == [None] * 7 + [dt.date(2016, 1, 4)]


@pytest.mark.parametrize("cell, text", [
    ("caf&eacute; &amp; bar", "café & bar"), ("it&#8217;s", "it’s"), ("it&#x27;s", "it's"),
    ("&amp;lt; &unknown; & &", "&lt; &unknown; & &"), ("plain", "plain"), ("", "")])
def test_character_references(spark, cell, text):
    assert spark.createDataFrame([(cell,)], "c string").select(cell_text(F.col("c"))).first()[0] == text


def test_only_the_class_attribute_marks_the_table(spark):
    page = '<table data-class="table">no</table><table class="wide table">yes</table>'
    found = spark.createDataFrame([(page,)], "p string").select(F.regexp_extract("p", HOLIDAY_TABLE_PATTERN, 1))
    assert found.first()[0] == "yes"


def test_linear_model_takes_any_category_and_code(spark):
    levels = ["A", "B.1", "x`y"]
    rows = [(f"Product_{i}" if i % 5 else "Product", levels[i % 3], i, *[float((i * k) % 7) for k in range(len(encoding.FEATURE_COLUMNS))])
            for i in range(60)]
    columns = ", ".join(f"`{c}` double" for c in encoding.FEATURE_COLUMNS)
    frame = spark.createDataFrame(rows, f"product_code string, product_category string, order_demand long, {columns}")
    model = linear.fit_linear(frame, levels)
    assert model.transform(encoding.with_inputs(frame, levels)).where("_prediction is null or isnan(_prediction)").count() == 0

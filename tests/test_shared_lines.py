"""Steps that use the daily lines several times clean and shuffle the order lines once."""

from __future__ import annotations

import datetime as dt

import pytest

from weekcast.functions.dates import week_end
from weekcast.operators import weeks
from weekcast.operators.features import clipped_stats
from weekcast.plans import jobs, series
from weekcast.sources.tables import ORDER_LINES_SCHEMA


@pytest.fixture
def tables(spark, tmp_path):
    """Order lines made up for the test."""
    loaded = dt.datetime(2016, 3, 1)
    rows = [(i, 1, f"Product_{i % 3}", f"Whse_{i % 2}", "Category_1", f"2016/1/{i % 28 + 1}", str(i), loaded) for i in range(60)]
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).write.parquet(f"{tmp_path}/order_lines.parquet")
    return str(tmp_path)


def test_steps_on_held_daily_lines_do_not_shuffle_them_again(spark, tables):
    held = series.held_daily_lines(jobs.raw_lines(spark, tables))
    held.count()
    dated = held.withColumn("week_end", week_end("order_date"))
    for step in (weeks.weekly_demand(held), clipped_stats(dated, ["product_code", "week_end"])):
        assert step.count() > 0
        plan = step._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan.split("InMemoryRelation")[0]
    held.unpersist()


def test_split_over_warehouses_reads_the_order_lines_once(spark, tables):
    result = jobs.disaggregate_forecast(spark, tables)
    assert not [f for f in result.inputFiles() if "order_lines" in f]

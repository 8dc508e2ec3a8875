"""Gaps, changes of category and past states of the weekly history, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from weekcast.operators import cleaning, history, weeks

SUNDAY = dt.date(2015, 3, 1)
WEEKLY = "product_code string, product_category string, week_end date, order_demand long"
LOADS = ("line_id long, batch_id long, product_code string, warehouse string, product_category string, order_date date, "
         "order_demand long, loaded_at timestamp")


def _week(n):
    return SUNDAY + dt.timedelta(weeks=n)


def test_longest_gap(spark):
    rows = [("p", "c", _week(n), 0) for n in (0, 1, 5)] + [("q", "c", _week(9), 4)]
    found = {r.product_code: r for r in history.series_quality(spark.createDataFrame(rows, WEEKLY), 9).collect()}
    assert found["p"][2:] == (10, 0.7, _week(0), _week(5), 4, True)
    assert found["q"][2:] == (1, 0.0, _week(9), _week(9), 0, False)


def test_changes_of_category(spark):
    rows = [("p", "A", _week(0), 5), ("p", "A", _week(3), 3), ("p", "B", _week(3), 2), ("p", "A", _week(4), 4), ("p", "A", _week(6), 9)]
    found = {tuple(r)[1:] for r in history.category_changes(spark.createDataFrame(rows, WEEKLY)).collect()}
    assert found == {(_week(3), "A", _week(0), 3, 5), (_week(3), "B", _week(0), 2, None),
                     (_week(4), "A", _week(3), 4, 3), (_week(4), "B", _week(3), None, 2)}


def test_states_of_demand(spark):
    """At any time, the states known then are the weekly demand over the loads up to then."""
    def load(line, batch, demand, day, week=0, product="p"):
        return line, batch, product, "w", "c", _week(week), demand, dt.datetime(2015, 6, day)

    rows = [load(1, 1, 5, 1), load(2, 2, 3, 4), load(1, 3, 5, 6), load(2, 4, None, 8), load(1, 5, 7, 9, week=1), load(3, 5, 0, 9),
            load(3, 5, 0, 9), load(2, 6, 1, 12, product="q"), load(2, 7, 2, 12, product="q"), load(3, 8, -1, 14)]
    loads = spark.createDataFrame(rows, LOADS)
    states = history.demand_states(loads).cache()
    assert {(r.known_from.day, r.known_to and r.known_to.day, r.order_demand) for r in states.where(F.col("week_end") == SUNDAY).where("product_code = 'p'").collect()} == {
        (1, 4, 5), (4, 8, 8), (8, 9, 5), (9, 14, 0)}
    for day in range(1, 16):
        at = F.lit(dt.datetime(2015, 6, day))
        known = states.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))
        lines = cleaning.drop_null_keys(cleaning.current_lines(loads.where(F.col("loaded_at") <= at)))
        weekly = weeks.weekly_demand(cleaning.merge_duplicates(lines))
        columns = weekly.columns
        assert sorted(map(tuple, known.select(*columns).collect())) == sorted(map(tuple, weekly.collect()))


def test_states_of_demand_come_from_one_ranking_of_loads(spark):
    loads = spark.createDataFrame([(1, 1, "p", "w", "c", _week(0), 5, dt.datetime(2015, 6, 1))], LOADS)
    plan = history.demand_states(loads)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(line_id") == 1
    assert "SortAggregate" not in plan

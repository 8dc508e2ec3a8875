"""Operators on small hand-built rows with known answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from weekcast.functions.dates import week_end, week_end_compat
from weekcast.operators import allocation, cleaning, features, holidays, splits, weeks
from weekcast.plans import series as panel
from weekcast.sources.tables import ORDER_LINES_SCHEMA

D = dt.date
LOADED = dt.datetime(2016, 6, 1, tzinfo=dt.timezone.utc)

# Dirty order lines made up for the test: a parenthesised quantity, an
# undated line, a zero, a second product with an early line.
DIRTY = [
    ("Product_0001", "Whse_A", "Category_001", "2016/1/4", "100"),
    ("Product_0001", "Whse_A", "Category_001", "2016/1/4", "(50)"),
    ("Product_0001", "Whse_B", "Category_001", "2016/1/6", "50"),
    ("Product_0001", "Whse_A", "Category_001", "2016/1/20", "30"),
    ("Product_0001", "Whse_A", "Category_001", None, "999"),
    ("Product_0002", "Whse_A", "Category_001", "2011/12/14", "7"),
    ("Product_0002", "Whse_A", "Category_001", "2016/1/12", "0"),
    ("Product_0003", "Whse_B", "Category_002", "2016/1/27", "8"),
]


def raw_frame(spark, rows):
    data = [(i + 1, 1, *r, LOADED) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, ORDER_LINES_SCHEMA)


def test_merge_keeps_six_daily_lines(spark):
    daily = panel.daily_lines(raw_frame(spark, DIRTY))
    got = {(r.product_code, r.warehouse, r.order_date): r.order_demand for r in daily.collect()}
    assert len(got) == 6
    assert got[("Product_0001", "Whse_A", D(2016, 1, 4))] == 150


def test_weekly_panel_from_2012(spark):
    daily = panel.daily_lines(raw_frame(spark, DIRTY))
    series = panel.weekly_panel(daily, panel.SeriesParams(start="2012-01-01", min_weeks=0))
    got = {}
    for r in series.orderBy("product_code", "week_end").collect():
        got.setdefault(r.product_code, []).append((r.week_end, r.order_demand))
    assert got["Product_0001"] == [(D(2016, 1, 10), 200), (D(2016, 1, 17), 0), (D(2016, 1, 24), 30),
                                   (D(2016, 1, 31), 0)]
    assert [v for _, v in got["Product_0002"]] == [0, 0, 0]
    assert got["Product_0003"] == [(D(2016, 1, 31), 8)]
    assert series.count() == 8


def test_min_history_is_strict(spark):
    rows = [("P_1", "C", D(2012, 1, 1) + dt.timedelta(weeks=i), 1) for i in range(156)]
    rows += [("P_2", "C", D(2012, 1, 1) + dt.timedelta(weeks=i), 1) for i in range(157)]
    df = spark.createDataFrame(rows, "product_code string, product_category string, week_end date, order_demand bigint")
    kept = {r.product_code for r in weeks.min_history(df, 156).select("product_code").distinct().collect()}
    assert kept == {"P_2"}


@pytest.mark.parametrize("day,default,compat", [
    (D(2012, 6, 13), D(2012, 6, 17), D(2012, 6, 17)),
    (D(2014, 6, 11), D(2014, 6, 15), D(2014, 6, 22)),
    (D(2012, 12, 31), D(2013, 1, 6), D(2012, 1, 8)),
    (D(2017, 1, 1), D(2017, 1, 1), D(2017, 12, 31)),
    (D(2015, 12, 30), D(2016, 1, 3), D(2016, 1, 10)),
    (D(2016, 1, 5), D(2016, 1, 10), D(2016, 1, 10)),
])
def test_week_labels(spark, day, default, compat):
    row = spark.createDataFrame([(day,)], "d date").select(
        week_end("d").alias("a"), week_end_compat("d").alias("b")).first()
    assert (row.a, row.b) == (default, compat)


@pytest.mark.parametrize("values,median,lo,hi", [
    ([5], 5, 5, 5),
    ([1, 2], 1.5, 1, 2),
    ([1] * 9 + [100], 1, 1, 73.513098),
    ([1] + [100] * 9, 100, 27.486902, 100),
])
def test_clipped_stats(spark, values, median, lo, hi):
    df = spark.createDataFrame([("P", D(2016, 1, 3), v) for v in values],
                               "product_code string, week_end date, order_demand bigint")
    for exact in (True, False):
        r = features.clipped_stats(df, ["product_code", "week_end"], exact_median=exact).first()
        assert r.median_weekofyear == pytest.approx(median)
        assert r.min_weekofyear == pytest.approx(lo, abs=1e-6)
        assert r.max_weekofyear == pytest.approx(hi, abs=1e-6)


def test_approx_median_rank_bound_on_big_group(spark):
    n = 5001
    df = spark.range(n).select(F.lit("P").alias("product_code"), F.lit(D(2016, 1, 3)).alias("week_end"),
                               ((F.col("id") * 7919) % n).alias("order_demand"))
    r = features.clipped_stats(df, ["product_code", "week_end"], exact_median=False).first()
    rank = r.median_weekofyear + 1
    assert abs(rank - (n + 1) / 2) <= 0.01 * n + 1
    assert float(r.median_weekofyear).is_integer()


def _two_products(spark):
    start = D(2016, 1, 3)
    rows = [("A", "C", start + dt.timedelta(weeks=i), i + 1) for i in range(8)]
    rows += [("B", "C", start + dt.timedelta(weeks=i), i + 11) for i in range(8)]
    return spark.createDataFrame(rows, "product_code string, product_category string, week_end date, order_demand bigint")


def test_centred_average_and_category_scope(spark):
    df = _two_products(spark)
    centred = [r.y_avg_sma for r in features.moving_average(df).where("product_code = 'A'").orderBy("week_end").collect()]
    assert centred == [None, None, None, 4.0, 5.0, None, None, None]
    scope = [r.y_avg_sma for r in features.category_scope_trend(df).orderBy("week_end").collect()]
    expected = [71 / 7, 80 / 7, 89 / 7, 9, 10, 44 / 7, 53 / 7, 62 / 7]
    assert scope == pytest.approx(expected)


def test_category_scope_with_short_series(spark):
    """Windows may span a short series and reach the next one."""
    start = D(2016, 1, 3)
    rows = [("A", "C", start + dt.timedelta(weeks=i), i) for i in range(10)]
    rows += [("B", "C", start + dt.timedelta(weeks=i), 100 + i) for i in range(2)]
    rows += [("C", "C", start + dt.timedelta(weeks=i), 1000 + i) for i in range(9)]
    df = spark.createDataFrame(rows, "product_code string, product_category string, week_end date, order_demand bigint")
    seq = [r[3] for r in sorted(rows, key=lambda r: (r[0], r[2]))]
    weeks_of = [r[2] for r in sorted(rows, key=lambda r: (r[0], r[2]))]
    by_week = {}
    for i, wk in enumerate(weeks_of):
        if 3 <= i < len(seq) - 3:
            by_week.setdefault(wk, []).append(sum(seq[i - 3:i + 4]) / 7)
    expected = {wk: sum(v) / len(v) for wk, v in by_week.items()}
    got = {r.week_end: r.y_avg_sma for r in features.category_scope_trend(df).collect()}
    assert {k: v for k, v in got.items() if v is not None} == pytest.approx(expected)


def test_ewm_matches_pandas(spark):
    import pandas as pd
    values = [3, 0, 8, 1, 1, 20, 0, 0, 5, 7, 2]
    start = D(2016, 1, 3)
    df = spark.createDataFrame([("A", "C", start + dt.timedelta(weeks=i), v) for i, v in enumerate(values)],
                               "product_code string, product_category string, week_end date, order_demand bigint")
    got = [r.y_ewm for r in features.ewm_average(df).orderBy("week_end").collect()]
    assert got == pytest.approx(list(pd.Series(values, dtype=float).ewm(span=7).mean()))


def test_holidays_per_week_counts_days_off(spark):
    rows = [(D(2016, 3, d), "National holiday") for d in (24, 25, 27, 28)]
    rows += [(D(2016, 3, 26), "Observance"), (D(2016, 12, 24), "Bank Holiday"), (D(2016, 12, 31), "bank holiday")]
    df = spark.createDataFrame([("arvland", 2016, "x", t, "", d) for d, t in rows],
                               "country string, year int, name string, type string, details string, holiday_date date")
    got = {r.week_end: r.n_holidays for r in holidays.holidays_per_week(df, "arvland").collect()}
    assert got == {D(2016, 3, 27): 3, D(2016, 4, 3): 1, D(2016, 12, 25): 1}


def test_attach_holidays_keeps_row_count(spark):
    series = _two_products(spark)
    per_week = spark.createDataFrame([(D(2016, 1, 10), 2), (D(2016, 1, 10) + dt.timedelta(weeks=50), 1)],
                                     "week_end date, n_holidays bigint")
    joined = holidays.attach_holidays(series, per_week)
    assert joined.count() == series.count()
    assert joined.where("n_holidays = 2").count() == 2


def test_warehouse_weights_and_disaggregation_add_up(spark):
    daily = spark.createDataFrame([
        ("P", "W1", "C", D(2016, 1, 4), 3), ("P", "W2", "C", D(2016, 1, 5), 1),
        ("P", "W1", "C", D(2016, 1, 20), 0), ("Q", "W1", "C", D(2016, 1, 4), 5),
    ], "product_code string, warehouse string, product_category string, order_date date, order_demand bigint")
    weights = allocation.warehouse_weights(daily)
    got = {(r.product_code, r.weekofyear, r.warehouse): r.weight for r in weights.collect()}
    assert got[("P", 1, "W1")] == 0.75 and got[("P", 1, "W2")] == 0.25 and got[("P", 3, "W1")] is None
    forecast = spark.createDataFrame([
        ("P", "C", D(2017, 1, 8), 1, 8.0), ("P", "C", D(2017, 1, 22), 3, 4.0), ("Z", "C", D(2017, 1, 8), 1, 2.0),
    ], "product_code string, product_category string, week_end date, horizon int, y_pred double")
    split = allocation.disaggregate_forecast(forecast, weights)
    totals = {(r.product_code, r.week_end): r.s for r in
              split.groupBy("product_code", "week_end").agg(F.sum("y_pred_warehouse").alias("s")).collect()}
    assert totals == {("P", D(2017, 1, 8)): 8.0, ("P", D(2017, 1, 22)): 4.0, ("Z", D(2017, 1, 8)): 2.0}
    assert split.where("warehouse IS NULL").count() == 2


def test_folds(spark):
    train = spark.createDataFrame([(D(2016, 12, 25) - dt.timedelta(weeks=i),) for i in range(20)], "week_end date")
    rows = splits.fold_sizes(train).orderBy("fold").collect()
    assert (rows[0].train_end, rows[0].val_start, rows[0].val_end) == (D(2016, 11, 20), D(2016, 11, 28), D(2016, 12, 25))
    assert (rows[1].train_end, rows[1].val_start, rows[1].val_end) == (D(2016, 10, 23), D(2016, 10, 31), D(2016, 11, 27))
    assert rows[0].val_rows == 4 and rows[0].train_rows == 15


def test_current_lines_latest_load_wins(spark):
    t0 = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 10, "P", "W", "C", D(2016, 1, 4), 5, t0), (1, 10, "P", "W", "C", D(2016, 1, 4), 5, t0),
            (1, 20, "P", "W", "C", D(2016, 1, 4), 0, t0 + dt.timedelta(days=30)),
            (2, 10, "P", "W", "C", None, 7, t0), (3, 30, "P", "W", "C", D(2016, 1, 4), 1, t0),
            (3, 31, "P", "W", "C", D(2016, 1, 4), 2, t0)]
    df = spark.createDataFrame(rows, "line_id bigint, batch_id bigint, product_code string, warehouse string, "
                                     "product_category string, order_date date, order_demand bigint, loaded_at timestamp")
    got = {r.line_id: (r.batch_id, r.order_demand) for r in cleaning.current_lines(df).collect()}
    assert got == {1: (20, 0), 2: (10, 7), 3: (31, 2)}


def test_order_lines_are_not_sorted_before_they_are_dealt(spark, sf0001):
    from weekcast.plans import jobs, series
    lines = series.current_lines(jobs.raw_lines(spark, sf0001))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" not in plan[plan.index("Exchange"):]


def test_cyclic_zero_period(spark):
    df = spark.createDataFrame([(D(2010, 1, 10),)], "week_end date")
    r = features.cyclic_features(df).first()
    assert (r.sin_year, r.cos_year) == (0.0, 0.0)
    assert r.sin_weekofyear == pytest.approx(math.sin(2 * math.pi))


def test_duplicate_ranks_do_not_depend_on_range_width(spark):
    from weekcast.operators.profiling import duplicate_rows
    rows = [(i, "HOT", "W", "C", D(2016, 1, 4), 1) for i in range(1, 40)]
    rows += [(100 + i, None, "W", "C", None, 2) for i in range(5)]
    rows += [(200, "ONE", "W", "C", D(2016, 1, 4), 3)]
    df = spark.createDataFrame(rows, "line_id bigint, product_code string, warehouse string, "
                                     "product_category string, order_date date, order_demand bigint")
    narrow = sorted(tuple(r) for r in duplicate_rows(df, bucket_ids=3).collect())
    wide = sorted(tuple(r) for r in duplicate_rows(df, bucket_ids=1 << 20).collect())
    assert narrow == wide
    assert len(narrow) == 38 + 4
    assert {r[6] for r in narrow if r[1] == "HOT"} == set(range(2, 40))


def test_repeated_lines_are_dealt_by_line_and_by_group_only(spark, sf0001):
    from weekcast.plans import jobs
    plan = jobs.duplicate_rows(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_quality_report_counts_loads_after_one_shuffle(spark, sf0001):
    from weekcast.plans import jobs
    plan = jobs.order_quality_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3
    assert "Subquery" not in plan


def test_large_and_small_groups_are_ranked_alike(spark):
    from weekcast.operators.profiling import crowded_cells, duplicate_rows
    rows = [(i, "LARGE" if i % 3 else f"P{i % 9}", "W", None, D(2016, 1, 4), i) for i in range(90)]
    df = spark.createDataFrame(rows, "line_id bigint, product_code string, warehouse string, "
                                     "product_category string, order_date date, order_demand bigint")
    assert len(crowded_cells(df, 40)) == 1
    in_parts = sorted(tuple(r) for r in duplicate_rows(df, bucket_ids=40).collect())
    assert in_parts == sorted(tuple(r) for r in duplicate_rows(df).collect())
    assert len(in_parts) == 90 - 4


def test_sample_rows_is_repeatable_across_partitionings(spark):
    from weekcast.operators.profiling import sample_rows
    rows = [(f"P{i % 7}", "W", "C", D(2016, 1, 1) + dt.timedelta(days=i), i) for i in range(200)]
    df = spark.createDataFrame(rows, "product_code string, warehouse string, product_category string, "
                                     "order_date date, order_demand bigint")
    a = [tuple(r) for r in sample_rows(df.repartition(3), 4, seed=9).collect()]
    b = [tuple(r) for r in sample_rows(df.repartition(11), 4, seed=9).collect()]
    assert a == b and len(a) == 4
    assert a != [tuple(r) for r in sample_rows(df, 4, seed=10).collect()]


def test_category_scope_blocks_do_not_change_the_result(spark):
    start = D(2016, 1, 3)
    rows = []
    for p, n in (("A", 9), ("B", 2), ("C", 1), ("D", 8), ("E", 3)):
        rows += [(p, "C", start + dt.timedelta(weeks=i), (ord(p) * 7 + i * 3) % 23) for i in range(n)]
    df = spark.createDataFrame(rows, "product_code string, product_category string, week_end date, order_demand bigint")
    wide = {r.week_end: r.y_avg_sma for r in features.category_scope_trend(df).collect()}
    for block in (4, 5, 7):
        narrow = {r.week_end: r.y_avg_sma for r in features.category_scope_trend(df, block=block).collect()}
        assert narrow.keys() == wide.keys()
        assert all((narrow[k] is None and wide[k] is None) or narrow[k] == pytest.approx(wide[k]) for k in wide)


def test_running_offsets_match_a_plain_cumulative_sum(spark):
    from weekcast.operators.features import running_offsets
    rows = [(g, f"p{i:03d}", (i * 7) % 5 + 1) for g in ("a", "b") for i in range(40)]
    df = spark.createDataFrame(rows, "g string, p string, n long")
    got = {(r.g, r.p): r.o for r in running_offsets(df, "g", "p", "n", "o", parts=7).collect()}
    expected, total = {}, {}
    for g, p, n in sorted(rows):
        expected[(g, p)] = total.get(g, 0)
        total[g] = total.get(g, 0) + n
    assert got == expected


def test_approx_distinct_counts_estimate_and_exact_small(spark):
    from weekcast.operators.profiling import approx_distinct_counts
    n = 20000
    df = spark.range(n).select(
        F.format_string("Product_%06d", F.col("id")).alias("product_code"),
        F.format_string("Whse_%d", F.col("id") % 4).alias("warehouse"),
        F.format_string("Category_%03d", F.col("id") % 97).alias("product_category"),
        F.lit(D(2016, 1, 4)).alias("order_date"), F.lit(1).cast("bigint").alias("order_demand"))
    r = approx_distinct_counts(df).first()
    assert abs(r.n_products - n) <= 0.05 * n
    assert (r.n_warehouses, r.n_categories, r.n_lines) == (4, 97, n)
    few = df.limit(3)
    few = few.withColumn("product_code", F.lit("")).unionByName(few.withColumn("product_code", F.lit("p")))
    assert approx_distinct_counts(few).first().n_products == 2

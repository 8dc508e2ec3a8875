"""What the weekly history says about its series: gaps, changes of category, and demand as it was known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.dates import week_end
from weekcast.operators.features import clipped_stats
from weekcast.operators.weeks import MIN_HISTORY_WEEKS, SERIES, SERIES_START, latest_week, series_window

PERIODS = ("week", "month", "year")


def series_quality(weekly: DataFrame, min_weeks: int = MIN_HISTORY_WEEKS) -> DataFrame:
    """How much of each series is filled with empty weeks, up to the latest week of any series.

    Gaps come from neighbouring ordered weeks; no empty week is laid out.
    ``weekly`` has a row for each ordered week.
    """
    last = latest_week(weekly)
    until = F.coalesce(F.lead("week_end").over(series_window()), F.date_add(last, 7))
    gaps = weekly.select(*SERIES, "week_end", (F.datediff(until, "week_end") / 7 - 1).cast("long").alias("gap"))
    series = gaps.groupBy(*SERIES).agg(F.min("week_end").alias("first_week"), F.max("week_end").alias("last_week"),
                                       F.sum("gap").alias("filled"), F.max("gap").alias("longest_gap"), F.count("*").alias("ordered"))
    weeks = F.col("filled") + F.col("ordered")
    of_product = F.sum(weeks).over(Window.partitionBy("product_code"))
    return series.select(*SERIES, weeks.alias("weeks"), (F.col("filled") / weeks).alias("filled_share"), "first_week", "last_week",
                         "longest_gap", (of_product > min_weeks).alias("long_enough"))


def category_changes(weekly: DataFrame) -> DataFrame:
    """The weeks in which a product's set of categories differs from its previous week with orders.

    One row per change and category of either week, with the demand under it then and before.
    """
    demand = F.map_from_entries(F.collect_list(F.struct("product_category", "order_demand")))
    by_week = weekly.groupBy("product_code", "week_end").agg(demand.alias("now"))
    before = Window.partitionBy("product_code").orderBy("week_end")
    both = by_week.select("product_code", "week_end", "now", F.lag("week_end").over(before).alias("previous_week_end"),
                          F.lag("now").over(before).alias("then"))
    new, old = F.map_keys("now"), F.map_keys("then")
    changed = both.where((F.size(F.array_except(new, old)) > 0) | (F.size(F.array_except(old, new)) > 0))
    each = changed.select("*", F.explode(F.array_union(new, old)).alias("product_category"))
    return each.select("product_code", "week_end", "product_category", "previous_week_end",
                       F.try_element_at("now", F.col("product_category")).alias("order_demand"),
                       F.try_element_at("then", F.col("product_category")).alias("previous_demand"))


def previous_period_stats(series: DataFrame, daily: DataFrame) -> DataFrame:
    """Add each product's clipped statistics over the week, month and year before that of the row's Monday.

    A product's period holds at most one line per day, warehouse and category.
    """
    rows = series.withColumn("_monday", F.date_sub("week_end", 6))
    for period in PERIODS:
        names = {f"{kind}_weekofyear": f"{kind}_pre_{period}" for kind in ("median", "min", "max")}
        stats = clipped_stats(daily.withColumn("_start", F.trunc("order_date", period)), ["product_code", "_start"])
        following = F.add_months("_start", {"month": 1, "year": 12}[period]) if period != "week" else F.date_add("_start", 7)
        stats = stats.withColumnsRenamed(names).withColumn("_start", following)
        rows = rows.withColumn("_start", F.trunc("_monday", period)).join(stats, ["product_code", "_start"], "left")
    return rows.drop("_monday", "_start").select(*series.columns, *(f"{kind}_pre_{p}" for p in PERIODS for kind in ("median", "min", "max")))


def demand_states(loads: DataFrame, start: str = SERIES_START) -> DataFrame:
    """Every state that the weekly demand of a series had, and when it was known.

    ``loads`` are the typed order lines of all files. A load counts from its
    ``loaded_at`` until the next load of its line, which may move the line, change it
    or remove it. The states known at a time are the weekly demand over the loads up
    to then; a week without counted lines has no state. Copies of a load are replaced at
    the time they came, so only the last of them counts.
    """
    known = loads.select("line_id", "batch_id", "loaded_at", *SERIES, week_end("order_date").alias("week_end"),
                         F.when(_counts(start), F.col("order_demand")).alias("order_demand"))
    ranked = Window.partitionBy("line_id").orderBy("loaded_at", "batch_id")
    periods = known.withColumn("_until", F.lead("loaded_at").over(ranked)).where("_until is null or _until > loaded_at")
    counted = periods.where("order_demand is not null")
    events = counted.select(*SERIES, "week_end", F.inline(F.array(
        F.struct(F.col("loaded_at").alias("known_from"), F.col("order_demand").alias("_demand"), F.lit(1).alias("_lines")),
        F.struct(F.col("_until").alias("known_from"), (-F.col("order_demand")).alias("_demand"), F.lit(-1).alias("_lines")))))
    keys = [*SERIES, "week_end"]
    changes = events.where("known_from is not null").groupBy(*keys, "known_from").agg(F.sum("_demand").alias("_demand"), F.sum("_lines").alias("_lines"))
    in_time = Window.partitionBy(*keys).orderBy("known_from")
    totals = changes.select(*keys, "known_from", F.sum("_demand").over(in_time).alias("_demand"), F.sum("_lines").over(in_time).alias("_lines"))
    state = totals.select(*keys, "known_from", F.when(F.col("_lines") > 0, F.col("_demand")).alias("order_demand"))
    first = state.withColumn("_before", F.lag("order_demand").over(in_time)).where("not order_demand <=> _before")
    return first.withColumn("known_to", F.lead("known_from").over(in_time)).where("order_demand is not null").select(
        *keys, "known_from", "known_to", "order_demand")


def _counts(start: str):
    """Whether weekly demand counts a load."""
    valid = F.expr("product_code is not null and warehouse is not null and product_category is not null and order_demand >= 0")
    return valid & (F.col("order_date") >= F.lit(start).cast("date"))

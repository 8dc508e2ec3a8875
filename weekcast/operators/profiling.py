"""Data profiling and quality checks of order lines.

These answer the questions asked while exploring the data: how many
products, which days are missing, which rows are dirty, how late do files
arrive. Each is one aggregate or filter over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.dates import utc_date, week_end
from weekcast.functions.parsing import parse_order_date, parse_quantity
from weekcast.operators.cleaning import DAILY_KEYS

LATE_DAYS = 7
VERY_LATE_DAYS = 35


def distinct_counts(daily: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct products, warehouses and categories, and the number of lines.

    ``approximate`` uses HyperLogLog++ sketches (relative standard deviation
    ``rsd``), which merge map-side and never hold the distinct values.
    """
    def count(c: str):
        return F.approx_count_distinct(c, rsd) if approximate else F.count_distinct(c)

    return daily.agg(
        count("product_code").cast("bigint").alias("n_products"),
        count("warehouse").cast("bigint").alias("n_warehouses"),
        count("product_category").cast("bigint").alias("n_categories"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def weekday_counts(with_parts: DataFrame) -> DataFrame:
    """Daily lines with a quantity per weekday (Monday 0)."""
    return with_parts.groupBy("weekday").agg(F.count("order_demand").alias("observations"))


def calendar_coverage(with_parts: DataFrame) -> DataFrame:
    """Daily lines with a quantity per (calendar year, month, ISO week)."""
    return with_parts.groupBy("year", "month", "weekofyear").agg(
        F.count("order_demand").alias("observations"))


def preview_rows(daily: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` daily lines in key order, ranked 1 to n (a top-n report)."""
    ordered = daily.orderBy(*DAILY_KEYS).limit(n)
    return ordered.select(
        F.row_number().over(Window.orderBy(*DAILY_KEYS)).cast("int").alias("rank"), *ordered.columns)


def sample_rows(daily: DataFrame, n: int = 1, seed: int = 0) -> DataFrame:
    """``n`` rows picked by a seeded hash of their keys: a repeatable sample.

    The same seed gives the same rows whatever the partitioning; only the
    ``n`` smallest hashes travel to the final task.
    """
    order = F.xxhash64(F.lit(seed), *DAILY_KEYS)
    return daily.withColumn("_h", order).orderBy("_h", *DAILY_KEYS).limit(n).drop("_h")


def product_series(daily: DataFrame, products: list[str]) -> DataFrame:
    """All daily lines of the chosen products (codes match exactly)."""
    return daily.where(F.col("product_code").isin(products))


def null_date_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose order day is missing or not a real day."""
    return raw.where(parse_order_date("order_date").isNull()).select(
        "line_id", "batch_id", "product_code", "warehouse", "product_category",
        F.col("order_date").alias("order_date_raw"), F.col("order_demand").alias("order_demand_raw"))


def parenthesised_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose quantity text holds a parenthesis, with the parsed value."""
    return raw.where(F.col("order_demand").contains("(")).select(
        "line_id", "batch_id", "product_code", "warehouse", "product_category",
        F.col("order_date").alias("order_date_raw"), F.col("order_demand").alias("order_demand_raw"),
        parse_quantity("order_demand").alias("order_demand"))


# A (product, warehouse, category, day) group of more lines than this is ranked
# by several tasks, in line-id ranges of as many ids.
RANK_BUCKET_IDS = 1 << 20
# Lines are counted by a hash of their keys, so that the counts stay a small table.
KEY_CELLS = 1 << 16


def _key_cell():
    return F.pmod(F.xxhash64(*DAILY_KEYS), F.lit(KEY_CELLS))


def crowded_cells(lines: DataFrame, most: int) -> list[int]:
    """The hash cells of keys that hold more than ``most`` lines; no other cell has a group as large."""
    cells = lines.groupBy(_key_cell().alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    return [row["cell"] for row in cells.where(F.col("n") > most).select("cell").collect()]


def duplicate_rows(current: DataFrame, bucket_ids: int = RANK_BUCKET_IDS, loads: DataFrame | None = None) -> DataFrame:
    """Current lines ranked second or later within their (product, warehouse,
    category, day) group, ordered by ``line_id``; nulls compare equal.

    Groups are ranked whole after one shuffle. Only groups that may have more
    than ``bucket_ids`` lines are ranked in parts. ``loads`` are the typed
    loads that the current lines were chosen from: every current line is one
    of them, so counting them finds all large groups without ranking versions.
    """
    lines = current.select("line_id", *DAILY_KEYS, "order_demand")
    crowded = crowded_cells(lines if loads is None else loads, bucket_ids)
    if not crowded:
        return _repeats(_ranked_whole(lines))
    in_parts = _key_cell().isin(crowded)
    return _repeats(_ranked_whole(lines.where(~in_parts)).unionByName(_ranked_in_parts(lines.where(in_parts), bucket_ids)))


def _repeats(ranked: DataFrame) -> DataFrame:
    return ranked.where(F.col("occurrence") > 1).select(
        "line_id", *DAILY_KEYS, "order_demand", F.col("occurrence").cast("bigint").alias("occurrence"), "group_lines")


def _ranked_whole(lines: DataFrame) -> DataFrame:
    group = Window.partitionBy(*DAILY_KEYS)
    return lines.select("*", F.row_number().over(group.orderBy("line_id")).cast("bigint").alias("occurrence"),
                        F.count(F.lit(1)).over(group).alias("group_lines"))


def _ranked_in_parts(lines: DataFrame, bucket_ids: int) -> DataFrame:
    """Rank lines within line-id ranges of ``bucket_ids`` ids, so at most that many lines,
    and add the number of the group's lines in earlier ranges.

    Those offsets come from one count per (group, range).
    """
    lines = lines.withColumn("_bucket", F.floor(F.col("line_id") / F.lit(bucket_ids)))
    in_bucket = Window.partitionBy(*DAILY_KEYS, "_bucket").orderBy("line_id")
    ranked = lines.withColumn("_r", F.row_number().over(in_bucket))
    counts = lines.groupBy(*DAILY_KEYS, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*DAILY_KEYS)
    offsets = counts.select(
        *[F.col(k).alias(f"_k_{k}") for k in DAILY_KEYS], F.col("_bucket").alias("_k_bucket"),
        F.coalesce(F.sum("_n").over(group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.sum("_n").over(group).alias("group_lines"))
    same = [ranked[k].eqNullSafe(offsets[f"_k_{k}"]) for k in DAILY_KEYS]
    joined = ranked.join(offsets, same + [ranked["_bucket"] == offsets["_k_bucket"]])
    return joined.select("line_id", *DAILY_KEYS, "order_demand", (F.col("_before") + F.col("_r")).cast("bigint").alias("occurrence"),
                         F.col("group_lines").cast("bigint").alias("group_lines"))


def late_arrivals(loads: DataFrame, late_days: int = LATE_DAYS,
                  very_late_days: int = VERY_LATE_DAYS) -> DataFrame:
    """How late loads arrive relative to the week of their order day.

    ``delay_days`` is the number of days from the week's Sunday to the UTC
    day of ``loaded_at``. Expects one row per load with a valid order day.
    """
    delay = F.datediff(utc_date("loaded_at"), week_end("order_date"))
    per_load = loads.where(F.col("order_date").isNotNull()).select(
        week_end("order_date").alias("week_end"), delay.alias("_delay"))
    return per_load.groupBy("week_end").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_delay") > late_days).alias("late_lines"),
        F.count_if(F.col("_delay") > very_late_days).alias("very_late_lines"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    ).withColumn("late_share", F.col("late_lines") / F.col("lines"))


def reconcile_batches(batches: DataFrame, raw: DataFrame) -> DataFrame:
    """Each delivered file against the line count its sender declared.

    Counts come from one aggregate per (batch, line) and one per batch, then
    a left join onto the batch list.
    """
    per_line = raw.groupBy("batch_id", "line_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_batch = per_line.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("received_lines"),
        F.sum(F.col("_rows") - 1).alias("copy_rows"))
    joined = batches.join(per_batch, "batch_id", "left")
    received = F.coalesce(F.col("received_lines"), F.lit(0).cast("bigint"))
    return joined.select(
        "batch_id", "file_name", "declared_lines",
        received.alias("received_lines"),
        F.coalesce(F.col("copy_rows"), F.lit(0).cast("bigint")).cast("bigint").alias("copy_rows"),
        (received - F.col("declared_lines")).alias("difference"),
        F.when(F.col("declared_lines").isNull(), "unknown")
         .when(F.col("declared_lines") == received, "ok")
         .otherwise("mismatch").alias("status"),
    )


def order_quality_report(raw: DataFrame, current: DataFrame) -> DataFrame:
    """One row counting the defects of the raw order lines.

    Rows are dealt by line once; copies and corrections are both counted there.
    """
    blank_end = (F.col("product_code").rlike(r"\s$") | F.col("warehouse").rlike(r"\s$")
                 | F.col("product_category").rlike(r"\s$"))
    quantity = parse_quantity("order_demand")
    raw_counts = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(parse_order_date("order_date").isNull()).alias("null_dates"),
        F.count_if(F.coalesce(F.col("order_demand").contains("("), F.lit(False))).alias("parenthesised"),
        F.count_if(quantity.isNull()).alias("bad_quantities"),
        F.count_if(quantity < 0).alias("negative_quantities"),
        F.count_if(F.coalesce(blank_end, F.lit(False))).alias("trailing_blank_codes"),
    )
    by_line = raw.select("line_id", "batch_id").repartition("line_id")
    loads = by_line.groupBy("line_id", "batch_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_line = loads.groupBy("line_id").agg(F.count(F.lit(1)).alias("_batches"),
                                            F.sum(F.col("_rows") - 1).alias("_copies"))
    load_counts = per_line.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("copy_rows"),
        F.count_if(F.col("_batches") > 1).alias("corrected_lines"))
    dated = raw.withColumn("order_date", parse_order_date("order_date"))
    repeated = duplicate_rows(current, loads=dated).agg(F.count(F.lit(1)).alias("repeated_keys"))
    return raw_counts.crossJoin(load_counts).crossJoin(repeated).select(
        "rows", "copy_rows", "corrected_lines", "null_dates", "parenthesised", "bad_quantities", "negative_quantities",
        "repeated_keys", "trailing_blank_codes")


# A theta sketch of 2**15 entries is exact up to that many values and about
# 0.6 % off beyond it.
SKETCH_BITS = 15


def approx_distinct_counts(daily: DataFrame) -> DataFrame:
    """Distinct products, warehouses and categories from one pass of theta sketches.

    The sketch ignores empty text, so each code is counted with a mark before it.
    """
    columns = {"n_products": "product_code", "n_warehouses": "warehouse", "n_categories": "product_category"}
    return daily.agg(*[F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), c), SKETCH_BITS)).alias(name)
                       for name, c in columns.items()], F.count(F.lit(1)).alias("n_lines"))

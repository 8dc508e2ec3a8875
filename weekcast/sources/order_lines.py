"""Typed order lines from the raw text of delivered order files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.parsing import parse_order_date, parse_quantity

TYPED_COLUMNS = ["line_id", "batch_id", "product_code", "warehouse", "product_category",
                 "order_date", "order_demand", "loaded_at"]


def typed_order_lines(raw: DataFrame) -> DataFrame:
    """Turn date and quantity text into typed values; every row is kept.

    Codes keep their case and blanks. ``order_date`` is null when the text is
    missing or not a real ``yyyy/M/d`` day; ``order_demand`` is null when the
    text, without parentheses and outer blanks, is not a 64-bit integer.
    """
    return raw.select(
        "line_id", "batch_id", "product_code", "warehouse", "product_category",
        parse_order_date("order_date").alias("order_date"),
        parse_quantity("order_demand").alias("order_demand"),
        "loaded_at",
    )


def distinct_loads(df: DataFrame) -> DataFrame:
    """One row per load: rows equal in ``line_id`` and ``batch_id`` are copies
    of one load (a retried file), so they count once."""
    return df.dropDuplicates(["line_id", "batch_id"])


def quantity_map(raw: DataFrame) -> DataFrame:
    """Every distinct non-null quantity text with its parsed value."""
    texts = raw.select(F.col("order_demand").alias("order_demand_raw")).where(
        F.col("order_demand_raw").isNotNull()).distinct()
    parsed = parse_quantity("order_demand_raw")
    return texts.select("order_demand_raw", parsed.alias("order_demand"),
                        parsed.isNotNull().alias("valid"))

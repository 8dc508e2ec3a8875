"""Model inputs: category indicators, the numeric product id, scaling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.functions.parsing import product_id
from weekcast.plans.features import FEATURE_COLUMNS

KEYS = ["product_code", "product_category", "week_end"]
INDICATOR_PREFIX = "product_category="


def category_levels(features: DataFrame) -> list[str]:
    """Distinct categories sorted by code point.

    The levels are metadata of the model (one per category), collected
    once like a string indexer's labels.
    """
    rows = features.select("product_category").where(F.col("product_category").isNotNull()).distinct().collect()
    return sorted((r[0] for r in rows), key=lambda s: s.encode("utf-8"))


def kept_levels(levels: list[str]) -> list[str]:
    """The alphabetically first level is dropped; it encodes as all zeros."""
    return list(levels[1:])


def indicator_names(levels: list[str]) -> list[str]:
    return [INDICATOR_PREFIX + level for level in kept_levels(levels)]


def indicator_columns(levels: list[str], category: str = "product_category") -> list[Column]:
    """One 0/1 column per kept level; an unseen category gives all zeros."""
    return [F.when(F.col(category) == F.lit(level), 1).otherwise(0).alias(INDICATOR_PREFIX + level)
            for level in kept_levels(levels)]


def one_hot(features: DataFrame, levels: list[str]) -> DataFrame:
    """The category indicators of each row as an integer array, in level order."""
    cols = indicator_columns(levels)
    arr = F.array(*cols) if cols else F.array().cast("array<int>")
    return features.select(*KEYS, arr.cast("array<int>").alias("category_indicators"))


def input_labels(levels: list[str]) -> list[str]:
    """Readable names of the model inputs in order: features, product, indicators."""
    return [*FEATURE_COLUMNS, "product", *indicator_names(levels)]


def input_names(levels: list[str]) -> list[str]:
    """Columns of the model inputs in the same order; a category may hold any characters, so indicators are numbered."""
    return [*FEATURE_COLUMNS, "product", *(f"indicator_{i}" for i in range(len(kept_levels(levels))))]


def with_inputs(features: DataFrame, levels: list[str]) -> DataFrame:
    """Add ``product`` (0 for a code without a number), the indicator columns and the double ``label``."""
    return features.select(
        "*",
        F.coalesce(product_id("product_code"), F.lit(0)).alias("product"),
        *(c.alias(f"indicator_{i}") for i, c in enumerate(indicator_columns(levels))),
        F.col("order_demand").cast("double").alias("label"),
    )


def model_inputs(features: DataFrame, levels: list[str]) -> DataFrame:
    """Keys, the input vector as ``array<double>`` and the label."""
    framed = with_inputs(features, levels)
    vector = F.array(*[F.col(f"`{c}`").cast("double") for c in input_names(levels)])
    return framed.select(*KEYS, vector.alias("features"), "label")


def scaling(train: DataFrame, levels: list[str]) -> DataFrame:
    """Mean and population standard deviation of every input over ``train``.

    One aggregate pass; a constant input gets scale 1. One row per input.
    """
    names = input_names(levels)
    framed = with_inputs(train, levels)
    aggs = []
    for i, name in enumerate(names):
        x = F.col(f"`{name}`").cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    wide = framed.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(label).alias("input"), F.col(f"m{i}").alias("mean"),
                               F.col(f"s{i}").alias("std")) for i, label in enumerate(input_labels(levels))])
    long = wide.select(F.inline(pairs))
    scale = F.when((F.col("std") == 0) | F.col("std").isNull(), F.lit(1.0)).otherwise(F.col("std"))
    return long.select("input", "mean", scale.alias("scale"))

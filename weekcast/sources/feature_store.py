"""Storing the feature table in a folder and reading it back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEATURE_TABLE_SCHEMA = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("week_end", T.DateType()),
    T.StructField("order_demand", T.LongType()),
    *[T.StructField(name, T.DoubleType()) for name in [
        "y_lag_pre_year", "y_lag_pre_oneweek", "y_lag_pre_twoweek",
        "lag_median_pre_weekofyear", "lag_min_pre_weekofyear", "lag_max_pre_weekofyear",
        "sin_year", "cos_year", "sin_weekofyear", "cos_weekofyear", "y_avg_sma"]],
    T.StructField("n_holidays", T.LongType()),
])


def write_features(features: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the feature table as Parquet or headed CSV; a rerun replaces the
    folder's content."""
    writer = features.select(*FEATURE_TABLE_SCHEMA.names).write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
    else:
        writer.parquet(path)


def read_features(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored feature table with its explicit schema."""
    if fmt == "csv":
        return (spark.read.schema(FEATURE_TABLE_SCHEMA).option("header", True)
                .option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST").csv(path))
    return spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(path)

"""Splitting product forecasts over warehouses by historical shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.cleaning import filter_period

WEIGHTS_FROM = "2016-01-01"
WEIGHTS_UNTIL = "2017-01-01"


def warehouse_weights(daily: DataFrame, lo: str = WEIGHTS_FROM, hi: str = WEIGHTS_UNTIL) -> DataFrame:
    """Each warehouse's share of a product's demand per ISO week number.

    Measured over daily lines with ``lo <= order_date < hi``; categories are
    merged. A product-week whose total is 0 gets null weights.
    """
    sums = (filter_period(daily, lo, hi)
            .groupBy("product_code", F.weekofyear("order_date").alias("weekofyear"), "warehouse")
            .agg(F.sum("order_demand").alias("_s")))
    total = F.sum("_s").over(Window.partitionBy("product_code", "weekofyear"))
    return sums.select("product_code", "weekofyear", "warehouse",
                       F.try_divide(F.col("_s").cast("double"), total.cast("double")).alias("weight"))


def disaggregate_forecast(forecast: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per forecast row and warehouse with a usable weight.

    ``y_pred_warehouse = y_pred * weight``. A forecast row without any
    non-null weight keeps one row with a null warehouse and the whole
    prediction, so warehouse rows always add up to the product forecast.
    """
    usable = weights.where(F.col("weight").isNotNull()).select(
        "product_code", F.col("weekofyear").alias("_week"), "warehouse", "weight")
    rows = forecast.withColumn("_week", F.weekofyear("week_end"))
    joined = rows.join(usable, ["product_code", "_week"], "left")
    return joined.select(
        "product_code", "product_category", "week_end",
        F.col("horizon").cast("int").alias("horizon"),
        "warehouse",
        F.col("y_pred").cast("double").alias("y_pred"),
        F.coalesce(F.col("y_pred") * F.col("weight"), F.col("y_pred")).cast("double").alias("y_pred_warehouse"),
    )

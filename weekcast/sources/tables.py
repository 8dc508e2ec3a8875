"""Input tables and their fixed schemas.

Each table is one Parquet dataset in a data folder. Reading always passes an
explicit schema, so columns are matched by name and a changed file layout is
caught at read time instead of being inferred into the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("warehouse", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_demand", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ORDER_BATCHES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("declared_lines", T.LongType()),
])

HOLIDAY_PAGES_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

HOLIDAY_CALENDAR_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("holiday_date", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("details", T.StringType()),
])

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "order_batches": ORDER_BATCHES_SCHEMA,
    "holiday_pages": HOLIDAY_PAGES_SCHEMA,
    "holiday_calendar": HOLIDAY_CALENDAR_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_order_lines_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def read_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_batches")


def read_holiday_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_pages")


def read_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_calendar")

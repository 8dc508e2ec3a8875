"""Writing result tables to the shared folder and reading them back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from weekcast.session import output_path


def table_location(spark: SparkSession, name: str) -> str:
    return output_path(spark, "tables", name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to ``path``, replacing what a previous run wrote."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def run_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's copy of a table, so that jobs running at
    the same time never write into each other's files."""
    return output_path(spark, "tables", name, f"run-{uuid.uuid4().hex[:12]}")


def store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a result table and return it read back with its own schema.

    Reading back cuts the lineage: later steps start from the stored files,
    which also survive the loss of executors.
    """
    path = run_location(spark, name)
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)

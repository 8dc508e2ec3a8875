"""From raw documents to training shards.

Each stage takes ``(spark, docs, data_dir)`` and returns documents. ``run``
stores the result of each stage before the next one reads it, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from weekcast.llm.decontamination import remove_passages
from weekcast.llm.language_id import keep_known_languages
from weekcast.llm.mixing import sample_mix
from weekcast.llm.near_copies import drop_near_copies
from weekcast.llm.sharding import with_shards
from weekcast.session import output_path


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or unlike any known language."""
    return keep_known_languages(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every class of near-copies."""
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out; drop documents that are mostly benchmark."""
    return remove_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics."""
    return sample_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return with_shards(docs)


STAGES = [
    ("identify languages", identify_languages),
    ("remove near-copies", remove_near_copies),
    ("decontaminate", decontaminate),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = output_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

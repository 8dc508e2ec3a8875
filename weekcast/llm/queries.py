"""The operators of this package applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm import (
    decontamination,
    language_id,
    licenses,
    linked_vectors,
    main_text,
    mixing,
    near_copies,
    neighbours,
    repeated_passages,
    sharding,
    token_alignment,
    web_archives,
)
from weekcast.session import output_path

PAGE_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a training mix with flattened sources, languages and topics takes."""
    return mixing.mix_report(_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements in every document: places of known phrases, and labels of phrases and notices."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents"))
    phrases = F.transform("phrases", lambda p: p["label"])
    places = F.transform("phrases", lambda p: p["first"])
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
                        F.array_max(places).alias("last_word"), _joined(phrases).alias("base_labels"),
                        _joined(F.concat(phrases, "notices")).alias("labels"), "score")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand in earlier ones."""
    return repeated_passages.delete_repeated_passages(_table(spark, data_dir, "documents"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy class of every document."""
    return near_copies.near_copy_classes(_table(spark, data_dir, "documents")).select("doc_id", "class_id", "class_size")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document also stands in the benchmark."""
    return decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near equal bytes over all documents."""
    shards = sharding.shard_documents(_table(spark, data_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.predict_languages(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written into gzip archives, normalised, and read back by index."""
    folder = output_path(spark, "archives", uuid.uuid4().hex)
    entries = web_archives.write_archives(_table(spark, data_dir, "pages"), folder)
    indexed = web_archives.normalise(entries, folder, web_archives.find_revisits(entries))
    return web_archives.read_archives(indexed, folder, web_archives.page_record, PAGE_RECORD)


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How byte-level and SentencePiece tokens of every document correspond.

    ``tokenizers`` is the folder of both vocabularies; it defaults to TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                        os.path.join(folder, "piece_bpe_32k.model"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between near-duplicate vectors, and the one of each group to keep."""
    return linked_vectors.link_vectors(_table(spark, data_dir, "embeddings"))

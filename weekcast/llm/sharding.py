"""Split documents into shards of near equal bytes with a k-d tree.

The tree splits all documents at a weighted median of their bytes along the
widest dimension of their metadata, then each half again, until every leaf has
its target size. Documents of one source, language or length lie together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.session import materialize

SHARDS = 8
TOLERANCE = 0.01

_AXES = ("by_lang", "by_source", "by_size")


def _spread(value: Column) -> Column:
    """A place from 0 to 1 for any value; null has one too."""
    return F.shiftrightunsigned(F.xxhash64(value), 11) / F.lit(float(1 << 53))


def running_total(rows: DataFrame, group: str, order: list[str], value: Column) -> DataFrame:
    """Add ``upto``, the sum of ``value`` inside ``group`` from its first row in ``order`` to this one.

    Rows are sorted over all tasks; each task adds up its own part and the sums
    of earlier parts are added, so no group has to fit in one task.
    """
    parts = materialize(rows.withColumn("value", value).repartitionByRange(group, *order)
                        .withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(group, "part").agg(F.sum("value").alias("sum")).select(
        group, "part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (parts.withColumn("upto", F.sum("value").over(inside)).join(sums, [group, "part"])
            .withColumn("upto", F.col("upto") + F.col("earlier")).drop("part", "earlier", "value"))


def _metadata(docs: DataFrame) -> DataFrame:
    """One row per document without its text; equal texts share their place on all axes."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("copy"), _spread(F.col("source")).alias("by_source"),
                       _spread(F.col("lang")).alias("by_lang"))
    rows = materialize(rows)
    key = ["copy", "text_crc32", "size"]
    places = rows.groupBy(*key).agg(F.min("by_source").alias("by_source"), F.min("by_lang").alias("by_lang"))
    return rows.drop("by_source", "by_lang").join(places, key).withColumn("by_size", F.log2("size"))


def _split(rows: DataFrame, widths: dict[str, float]) -> DataFrame:
    """Split every node that has to hold several leaves; ``node`` is a node's first leaf."""
    spans = rows.where("leaves > 1").groupBy("node").agg(*(
        ((F.max(a) - F.min(a)) / (widths[a] or 1.0)).alias(a) for a in _AXES), F.sum("size").alias("bytes"))
    widest = F.array_max(F.array(*(F.struct(F.col(a).alias("width"), F.lit(-i).alias("axis")) for i, a in enumerate(_AXES))))["axis"]
    nodes = materialize(spans.select("node", (-widest).alias("axis"), "bytes"))
    open_rows = rows.join(nodes, "node").withColumn(
        "place", F.element_at(F.array(*_AXES), F.col("axis") + 1))
    summed = running_total(open_rows, "node", ["place", "copy", "doc_id"], F.col("size"))
    goal = F.col("bytes") * F.floor(F.col("leaves") / 2) / F.col("leaves")
    summed = summed.withColumn("goal", goal)
    cut = summed.where("upto >= goal").groupBy("node").agg(F.min(F.struct("place", "copy")).alias("cut"))
    copies = (summed.join(cut, "node").where("place = cut.place and copy = cut.copy").groupBy("node")
              .agg(F.min(F.col("upto") - F.col("size")).alias("start"), F.max("upto").alias("end"),
                   F.first("goal").alias("goal"), F.first(F.col("bytes") / F.col("leaves") * TOLERANCE).alias("slack")))
    near = F.when(F.col("goal") - F.col("start") < F.col("end") - F.col("goal"), F.col("start")).otherwise(F.col("end"))
    bounds = copies.select("node", F.when(F.abs(near - F.col("goal")) <= F.col("slack"), near).otherwise(F.col("goal")).alias("bound"))
    left = F.col("upto") <= F.col("bound")
    half = F.floor(F.col("leaves") / 2).cast("int")
    halves = summed.join(bounds, "node").select(
        *(c for c in rows.columns if c not in ("node", "leaves")),
        F.when(left, F.col("node")).otherwise(F.col("node") + half).alias("node"),
        F.when(left, half).otherwise(F.col("leaves") - half).alias("leaves"))
    return materialize(halves.unionByName(rows.where("leaves = 1")))


def _leaves(docs: DataFrame, shards: int) -> DataFrame:
    rows = materialize(_metadata(docs).withColumn("node", F.lit(0)).withColumn("leaves", F.lit(shards)))
    widths = rows.agg(*((F.max(a) - F.min(a)).alias(a) for a in _AXES)).first().asDict()
    left = shards
    while left > 1:
        rows = _split(rows, widths)
        left -= left // 2
    return rows.withColumnRenamed("node", "shard")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of every document: (doc_id, size, text_crc32, shard, slot).

    ``size`` is the UTF-8 length of the text plus 1 (null: 1); shards have near
    equal sums of it. ``slot`` numbers the documents of a shard from 0. Copies of
    a text stay in one shard unless that would move a cut by over 1 % of a
    shard. Null sources and languages are values of their own. All rows are
    kept, repeated ones too; an empty table gives an empty result.
    """
    placed = running_total(_leaves(docs, shards), "shard", ["copy", "doc_id"], F.lit(1))
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("upto") - 1).cast("long").alias("slot"))


def with_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with a ``shard`` column. Rows with the same id and text share a shard."""
    placed = _leaves(docs, shards).groupBy("doc_id", "copy").agg(F.min("shard").alias("shard"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))
    return rows.join(placed, rows.id.eqNullSafe(placed.doc_id) & (rows.key == placed["copy"])).select(
        *(F.col(f"row.`{c}`") for c in docs.columns if c.lower() != "shard"), "shard")

"""Connected components of a link table, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.session import materialize


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Every (u, v) with the smallest v of its u as ``low``."""
    lows = pairs.groupBy("u").agg(F.min("v").alias("low"))
    return pairs.join(lows, "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = _to_smallest(both).where("v > u")
    return linked.select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    linked = _to_smallest(links)
    rest = linked.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return rest.unionByName(linked.select("u", F.col("low").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component: (node, component).

    ``links`` has two columns of node ids of any orderable type. Links are
    turned step by step into stars around the smallest node; their number never
    grows, and they stay in Spark tables. Links with a null end, and links of a
    node to itself, are ignored; an empty table gives an empty one.
    """
    a, b = links.columns[:2]
    links = materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("u != v").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = materialize(_small_star(_large_star(links)))
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))

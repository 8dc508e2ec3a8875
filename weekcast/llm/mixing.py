"""Mix documents to target shares of sources, languages and topics.

Iterative proportional fitting rakes the tokens of every (source, language,
topic) cell until all three marginals meet their targets. Documents are then
sampled with the probability that their cell calls for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.words import hashed_words, packed, unpacked
from weekcast.session import materialize

DIMENSIONS = ("source", "lang", "topic")
TOPIC_BITS = 3
SAMPLED_SHARE = 0.5
FLATTENING = 0.7
# The largest relative distance from a target at which raking ends.
PRECISION = 1e-4
ROUNDS = 50
# So many cells are raked by the driver and sent to every task; more stay in Spark tables.
DRIVER_CELLS = 200_000
KEYS = [f"{name}_key" for name in DIMENSIONS]

_TOPIC_WORD_BYTES = 7


def with_topics(docs: DataFrame) -> DataFrame:
    """Add ``n_tokens``, the number of words, and ``topic`` to rows with a text column.

    The topic is one of eight: the sign pattern of three random projections of
    the longer words, since short ones are mostly grammar. Texts that share much
    of their vocabulary share a topic. Texts without longer words have topic 0.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.arange(TOPIC_BITS, dtype=np.uint64)
        for batch in batches:
            counts, topics = np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows, dtype=np.int32)
            for words in hashed_words(batch.column("text")):
                rows = slice(words.first, words.first + len(words.bounds) - 1)
                counts[rows] = np.diff(words.bounds)
                long = words.ends - words.starts >= _TOPIC_WORD_BYTES
                signs = ((words.hashes[:, None] >> bits) & np.uint64(1)).astype(np.int64) * 2 - 1
                sums = np.concatenate([np.zeros((1, TOPIC_BITS), dtype=np.int64), np.cumsum(signs * long[:, None], axis=0)])
                topics[rows] = ((sums[words.bounds[1:]] - sums[words.bounds[:-1]]) > 0) @ (1 << np.arange(TOPIC_BITS))
            yield pa.record_batch([*batch.columns, pa.array(counts), pa.array(topics)],
                                  names=[*batch.schema.names, "n_tokens", "topic"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(describe, f"{fields}, n_tokens long, topic int")


def _keys() -> list[Column]:
    """The values of a cell as text that is never null, so that null is a value like others."""
    return [F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")).alias(f"{name}_key") for name in DIMENSIONS]


def _key(value) -> str:
    return "" if value is None else f"={value}"


def goals(present: DataFrame, targets: dict | None, share: float) -> DataFrame:
    """(key, goal): the wanted token share of each value from (key, tokens) rows.

    Without targets, present shares are flattened, but no value is to give more
    tokens than it has. Values that ``targets`` doesn't name divide what it leaves.
    """
    total = present.agg(F.sum("tokens")).scalar()
    if targets is None:
        now = F.col("tokens") / total
        flat = F.pow(now, FLATTENING)
        return present.select("key", F.least(flat / present.agg(F.sum(F.pow(F.col("tokens") / total, FLATTENING))).scalar(), now / share).alias("goal"))
    wanted = present.sparkSession.createDataFrame([(_key(v), float(g)) for v, g in targets.items()], "key string, wanted double")
    known = materialize(present.join(F.broadcast(wanted), "key", "left"))
    rest = known.agg(F.sum(F.when(F.col("wanted").isNull(), F.col("tokens")))).scalar()
    left = max(0.0, 1 - sum(targets.values()))
    return known.select("key", F.coalesce("wanted", F.lit(left) * F.col("tokens") / rest).alias("goal"))


def rake(tokens: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray], rounds: int = ROUNDS) -> np.ndarray:
    """Scale cells until the share of every value of every dimension meets its target.

    ``codes[d]`` gives each cell's value in dimension d, ``targets[d]`` the share
    of each value. Values without tokens are left out and the others fill in.
    The result adds up to 1.
    """
    weights = tokens / max(tokens.sum(), 1)
    for _ in range(rounds):
        worst = 0.0
        for code, target in zip(codes, targets, strict=True):
            now = np.bincount(code, weights, len(target)).astype(float)
            goal = np.where(now > 0, target, 0)
            factor = np.divide(goal / max(goal.sum(), 1e-300), now, out=np.ones_like(now), where=now > 0)
            worst = max(worst, float(np.abs(factor[now > 0] - 1).max(initial=0)))
            weights = weights * factor[code]
        if worst < PRECISION:
            break
    return weights


def _raked_here(cells: DataFrame, wanted: list[DataFrame]) -> DataFrame:
    """Rake a table of cells that fits the driver."""
    table, codes, shares = cells.toPandas(), [], []
    for key, goal in zip(KEYS, wanted, strict=True):
        goal = goal.toPandas().set_index("key")["goal"]
        codes.append(goal.index.get_indexer(table[key]))
        shares.append(goal.to_numpy(dtype=float))
    table["weight"] = rake(table["tokens"].to_numpy(dtype=float), codes, shares)
    return cells.sparkSession.createDataFrame(pa.Table.from_pandas(table, preserve_index=False), f"{cells_schema()}, weight double")


def _raked_apart(cells: DataFrame, wanted: list[DataFrame], rounds: int = ROUNDS) -> DataFrame:
    """Rake any number of cells: one grouped sum per dimension and round."""
    weights = cells.withColumn("weight", F.col("tokens") / cells.agg(F.sum("tokens")).scalar())
    for _ in range(rounds):
        worst = F.lit(0.0)
        for key, goal in zip(KEYS, wanted, strict=True):
            sums = weights.groupBy(key).agg(F.sum("weight").alias("now")).where("now > 0").join(goal.withColumnRenamed("key", key), key)
            filled = sums.agg(F.sum("goal")).scalar()
            factors = sums.select(key, (F.col("goal") / filled / F.col("now")).alias(f"{key}_factor"))
            weights = weights.join(factors, key, "left").withColumn("weight", F.col("weight") * F.coalesce(f"{key}_factor", F.lit(1.0)))
            worst = F.greatest(worst, F.abs(F.coalesce(f"{key}_factor", F.lit(1.0)) - 1))
        weights = materialize(weights.select(*cells.columns, "weight", worst.alias("worst")))
        # Cells that have lost all weight no longer count.
        if (weights.where("weight > 0").agg(F.max("worst")).first()[0] or 0) < PRECISION:
            break
        weights = weights.drop("worst")
    return weights.select(*cells.columns, "weight")


def cells_schema() -> str:
    return ", ".join([*(f"{key} string" for key in KEYS), "tokens long"])


def calibrated_cells(cells: DataFrame, targets: dict[str, dict] | None = None, share: float = SAMPLED_SHARE) -> DataFrame:
    """Add ``weight``, the factor on a cell's tokens that meets all targets, and the sampling ``probability``.

    Probabilities are in proportion to the weights, so that the expected sample
    meets the targets too. It holds ``share`` of all tokens, or less where a cell
    would have to give more documents than it has.
    """
    cells = materialize(cells)
    wanted = [materialize(goals(cells.groupBy(F.col(key).alias("key")).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"),
                                (targets or {}).get(name), share)) for name, key in zip(DIMENSIONS, KEYS, strict=True)]
    counted = cells.where("tokens > 0")
    raked = materialize((_raked_here if counted.count() <= DRIVER_CELLS else _raked_apart)(counted, wanted))
    factor = F.col("weight") * raked.agg(F.sum("tokens")).scalar() / F.col("tokens")
    highest = raked.agg(F.max(F.col("weight") / F.col("tokens")) * F.sum("tokens")).first()[0] or 1.0
    return raked.select(*KEYS, factor.alias("weight"), F.least(factor * min(share, 1 / highest), F.lit(1.0)).alias("probability"))


def _cells(described: DataFrame) -> DataFrame:
    return described.select(*_keys(), "n_tokens").groupBy(*KEYS).agg(F.sum("n_tokens").alias("tokens"))


def _with_cells(described: DataFrame, cells: DataFrame) -> DataFrame:
    """Add weight and probability to each document; those of cells without words have 0."""
    small = cells.count() <= DRIVER_CELLS
    joined = described.select("*", *_keys()).join(F.broadcast(cells) if small else cells, KEYS, "left").drop(*KEYS)
    return joined.fillna(0.0, ["weight", "probability"])


def chance(*key: Column) -> Column:
    """A number from 0 to 1 that depends on the key alone, so a rerun draws the same sample."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), *key), 11) / F.lit(float(1 << 53))


def mix_report(docs: DataFrame, targets: dict[str, dict] | None = None, share: float = SAMPLED_SHARE) -> DataFrame:
    """Every document with its cell, weight, probability and whether the sample keeps it.

    ``targets`` gives, per dimension, the wanted token share of values; null is a
    value like others. A dimension without targets has its present shares
    flattened: each share to the power of 0.7. Every value counts by itself,
    however many there are. Rows with the same id and text share one draw.
    Documents without words take part with the probability of their cell, or 0 if
    the cell has no words. An empty table gives an empty result.
    """
    described = with_topics(docs.select("doc_id", "text", "source", "lang"))
    drawn = materialize(described.withColumn("chance", chance(F.col("doc_id"), F.col("text"))).drop("text"))
    return _with_cells(drawn, calibrated_cells(_cells(drawn), targets, share)).select(
        "doc_id", *DIMENSIONS, "n_tokens", "weight", "probability", (F.col("chance") < F.col("probability")).alias("kept"))


def sample_mix(docs: DataFrame, targets: dict[str, dict] | None = None, share: float = SAMPLED_SHARE) -> DataFrame:
    """The documents that the sample of ``mix_report`` keeps, with all their columns."""
    cells = calibrated_cells(_cells(with_topics(docs.select("text", "source", "lang"))), targets, share)
    rows = packed(docs).select("*", "rest.source", "rest.lang", chance(F.col("rest.doc_id"), F.col("text")).alias("chance"))
    return unpacked(_with_cells(with_topics(rows), cells).where("chance < probability"), docs)

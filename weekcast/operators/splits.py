"""Time-ordered splits of the feature rows: holdout year, validation, folds.

Split points derive from the largest week, computed as a scalar subquery;
rows are labelled with predicates, never collected or indexed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_DAYS = 365
VALIDATION_DAYS = 365


@dataclass(frozen=True)
class FoldParams:
    """Rolling-origin folds with an expanding training window (days)."""

    k: int = 2
    size: int = 28
    gap: int = 7
    offset: int = 28


def holdout_stop(features: DataFrame, days: int = HOLDOUT_DAYS):
    return F.date_sub(features.agg(F.max("week_end")).scalar(), days)


def holdout_split(features: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Label rows 'train' before ``L - days`` and 'test' from it on."""
    stop = holdout_stop(features, days)
    return features.withColumn("split", F.when(F.col("week_end") < stop, "train").otherwise("test"))


def validation_split(split: DataFrame, days: int = HOLDOUT_DAYS,
                     validation_days: int = VALIDATION_DAYS) -> DataFrame:
    """Mark the last ``validation_days`` of the training rows as validation."""
    stop = holdout_stop(split, days)
    start = F.date_sub(stop, validation_days)
    role = (F.when(F.col("split") == "test", "test")
            .when(F.col("week_end") >= start, "validation").otherwise("fit"))
    return split.withColumn("role", role)


def union_splits(split: DataFrame) -> DataFrame:
    """Training rows followed by test rows, nothing removed."""
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    return train.unionByName(test)


def fold_bounds(train: DataFrame, params: FoldParams = FoldParams()) -> DataFrame:
    """One row per fold: ``train_end``, ``val_start``, ``val_end`` (inclusive)."""
    last = train.agg(F.max("week_end").alias("last"))
    folds = F.sequence(F.lit(0), F.lit(params.k - 1))
    return last.select(F.explode(folds).alias("fold"), "last").select(
        F.col("fold").cast("int").alias("fold"),
        F.date_sub("last", F.col("fold") * params.offset).alias("val_end"),
    ).select(
        "fold",
        F.date_sub("val_end", params.size - 1 + params.gap + 1).alias("train_end"),
        F.date_sub("val_end", params.size - 1).alias("val_start"),
        "val_end",
    )


def fold_sizes(train: DataFrame, params: FoldParams = FoldParams()) -> DataFrame:
    """Fold bounds with their train and validation row counts.

    All counts come from one pass over the training rows with one
    conditional count per fold and role, then one row per fold.
    """
    bounds = fold_bounds(train, params).collect()
    aggs = []
    for b in bounds:
        aggs.append(F.count_if(F.col("week_end") <= F.lit(b["train_end"])).alias(f"t{b['fold']}"))
        aggs.append(F.count_if(F.col("week_end").between(F.lit(b["val_start"]), F.lit(b["val_end"])))
                    .alias(f"v{b['fold']}"))
    counts = train.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(b["fold"]).cast("int").alias("fold"),
                              F.lit(b["train_end"]).alias("train_end"),
                              F.lit(b["val_start"]).alias("val_start"),
                              F.lit(b["val_end"]).alias("val_end"),
                              F.col(f"t{b['fold']}").alias("train_rows"),
                              F.col(f"v{b['fold']}").alias("val_rows")) for b in bounds])
    return counts.select(F.inline(rows))

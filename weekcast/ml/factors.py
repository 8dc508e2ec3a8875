"""Least squares over any number of rows by triangular factors.

All that a least-squares fit needs to know of its rows is the triangular factor
R of (1, inputs, label). Factors of two sets of rows combine into the factor of
both, so every task reduces its rows to one small matrix per group. A group's
means, deviations, correlations and fits, also with fewer inputs, follow from its
factor with the precision of a fit on the rows themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An input whose deviation is below this share of its mean is constant but for rounding.
CONSTANT = 1e-12

_HELD_GROUPS = 512

MODEL_SCHEMA = "rows long, means array<double>, slopes array<double>, weights array<double>, intercept double"


def _reduced(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows


def _combine(width: int):
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One factor per group; a group's rows or factors follow each other, or it comes out in parts."""
        held: dict[object, np.ndarray] = {}

        def parts(groups: list) -> pa.RecordBatch:
            return pa.record_batch([pa.array(groups, group_type), pa.array([held.pop(g).ravel() for g in groups], pa.list_(pa.float64()))],
                                   names=["group", "factor"])

        group_type = None
        for batch in batches:
            if not batch.num_rows:
                continue
            column, factors = batch.column("group"), batch.column("factor")
            group_type, groups = column.type, column.dictionary_encode()
            rows = factors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            of_row = np.repeat(groups.indices.to_numpy(), factors.value_lengths().to_numpy() // width)
            order = np.argsort(of_row, kind="stable")
            names = groups.dictionary.to_pylist()
            ends = np.searchsorted(of_row[order], np.arange(len(names) + 1))
            for i, name in enumerate(names):
                part = rows[order[ends[i]:ends[i + 1]]]
                held[name] = _reduced(np.vstack([held[name], part]) if name in held else part)
            if len(held) > _HELD_GROUPS:
                yield parts([g for g in held if g != column[-1].as_py()])
        if held:
            yield parts(list(held))
    return combine


def _row_by_row(factors: DataFrame, width: int) -> DataFrame:
    """Each row of the factors by itself, in order: Spark hands Python thousands of rows at once, too many for whole factors."""
    starts = F.sequence(F.lit(1), F.size("factor"), F.lit(width))
    return factors.select("group", F.explode(F.transform(starts, lambda at: F.slice("factor", at, width))).alias("factor"))


def combined_factors(parts: DataFrame, width: int) -> DataFrame:
    """One row per group from (group, factor) rows, each with one or more rows of ``width`` values."""
    return _factors_of_rows(_row_by_row(parts, width), width)


def _factors_of_rows(rows: DataFrame, width: int) -> DataFrame:
    schema = f"group {rows.schema['group'].dataType.simpleString()}, factor array<double>"
    in_tasks = rows.select("group", "factor").mapInArrow(_combine(width), schema)
    dealt = in_tasks.repartition("group").sortWithinPartitions("group")
    return _row_by_row(dealt, width).mapInArrow(_combine(width), schema)


def grouped_factors(rows: DataFrame, columns: Sequence[str], group: Column) -> DataFrame:
    """(group, factor): the factor of (1, columns) over the rows of each group; ``group`` is never null."""
    values = F.array(F.lit(1.0), *(F.col(f"`{c}`").cast("double") for c in columns))
    return _factors_of_rows(rows.select(group.alias("group"), values.alias("factor")), len(columns) + 1)


def factor_of(rows: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """The factor of all rows; without rows it is empty."""
    found = grouped_factors(rows, columns, F.lit(0)).first()
    return as_factor(found["factor"] if found else [], len(columns) + 1)


def as_factor(values: Sequence[float], width: int) -> np.ndarray:
    return np.asarray(values, dtype=np.float64).reshape(-1, width)


class Moments(NamedTuple):
    """Number of rows, means and deviations of the columns, and the factor of the columns minus their means."""

    rows: int
    means: np.ndarray
    deviations: np.ndarray
    centred: np.ndarray


def moments(factor: np.ndarray) -> Moments:
    """Deviations are those of the population; that of a constant column is exactly 0."""
    r = np.linalg.qr(factor, mode="r")
    means, centred = r[0, 1:] / r[0, 0], r[1:, 1:]
    rows = round(r[0, 0] ** 2)
    deviations = np.sqrt((centred ** 2).sum(axis=0) / rows)
    varies = deviations > CONSTANT * np.abs(means)
    return Moments(rows, means, np.where(varies, deviations, 0), np.where(varies, centred, 0))


class Fit(NamedTuple):
    """A linear model: intercept + sum(slopes * (inputs - means)); ``weights`` are the slopes on scaled inputs."""

    rows: int
    means: list[float]
    slopes: list[float]
    weights: list[float]
    intercept: float


def fit(factor: np.ndarray, inputs: np.ndarray | None = None) -> Fit:
    """Least squares of the last column on the others, centred and scaled.

    ``inputs`` marks those in use; the others, and constant ones, have no effect.
    Of equally good fits it is the one with the smallest weights.
    """
    rows, means, deviations, centred = moments(factor)
    used = deviations[:-1] > 0
    if inputs is not None:
        used &= inputs
    scale = np.where(used, deviations[:-1], 1)
    scaled = np.where(used, centred[:, :-1] / scale, 0)
    weights = np.zeros(len(used))
    if used.any() and len(scaled):
        precision = np.finfo(float).eps * max(rows, len(used))
        weights = np.linalg.lstsq(scaled, centred[:, -1], rcond=precision)[0]
    return Fit(rows, means[:-1].tolist(), (weights / scale).tolist(), weights.tolist(), float(means[-1]))


def fitted_models(factors: DataFrame, width: int) -> DataFrame:
    """(group, rows, means, slopes, weights, intercept): a model for each group, fitted where its factor is."""
    whole = _combine(width)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole(batches):
            fits = [fit(as_factor(f.values.to_numpy(), width)) for f in batch.column("factor")]
            columns = zip(*fits, strict=True) if fits else [()] * len(Fit._fields)
            yield pa.record_batch([batch.column("group"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                                  names=["group", *Fit._fields])

    types = [pa.int64(), *[pa.list_(pa.float64())] * 3, pa.float64()]
    return _row_by_row(factors, width).mapInArrow(solve, f"group {factors.schema['group'].dataType.simpleString()}, {MODEL_SCHEMA}")


def inputs_array(columns: Sequence[str]) -> Column:
    return F.array(*(F.col(f"`{c}`").cast("double") for c in columns))


def predicted(inputs: Column, means: Column | str = "means", slopes: Column | str = "slopes",
              intercept: Column | str = "intercept") -> Column:
    """The prediction of the model in the same row, floored at 0."""
    effects = F.zip_with(F.zip_with(inputs, means, lambda x, m: x - m), slopes, lambda x, s: x * s)
    intercept = F.col(intercept) if isinstance(intercept, str) else intercept
    return F.greatest(F.aggregate(effects, F.lit(0.0), lambda total, x: total + x) + intercept, F.lit(0.0))


def prediction(model: Fit, columns: Sequence[str]) -> Column:
    """The prediction of one given model, floored at 0."""
    total = F.lit(model.intercept)
    for column, mean, slope in zip(columns, model.means, model.slopes, strict=True):
        if slope:
            total = total + (F.col(f"`{column}`").cast("double") - F.lit(mean)) * F.lit(slope)
    return F.greatest(total, F.lit(0.0))

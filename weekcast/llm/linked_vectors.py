"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector has a codebook of its own; a pair of codewords is a cell of
a grid. A vector lies in the cell of its nearest codewords and also visits the
cells next in distance, along both sorted lists of codewords at once. How far it
goes is fitted so that two vectors that just reach the similarity meet with the
target recall. Vectors that meet are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.components import connected_components
from weekcast.session import materialize

SIMILARITY = 0.9
RECALL = 0.98
SAMPLE_ROWS = 32_768
CELL_ROWS = 256
MAX_CODEWORDS = 2048

_BLOCK_ROWS = 1024
_FIT_ROUNDS = 12


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _squares(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    return np.maximum(0, (points ** 2).sum(axis=1)[:, None] + (codewords ** 2).sum(axis=1) - 2 * points @ codewords.T)


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Codewords by k-means; one that loses all its points starts anew at a random point."""
    codewords = points[rng.choice(len(points), size, replace=False)]
    for _ in range(_FIT_ROUNDS):
        nearest = np.concatenate([_squares(points[i:i + 4096], codewords).argmin(axis=1) for i in range(0, len(points), 4096)])
        held = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(codewords)
        np.add.at(sums, nearest, points)
        codewords = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], points[rng.integers(0, len(points), size)])
    return codewords


class Grid:
    """Two codebooks, and how much farther than the nearest cell a vector looks."""

    def __init__(self, sample: np.ndarray, codewords: int, similarity: float, recall: float):
        rng = np.random.default_rng(3)
        self.half = sample.shape[1] // 2
        self.books = [_codebook(part, min(codewords, len(part)), rng) for part in self._halves(sample)]
        self.reach = self._reach(sample[:4096], similarity, recall, rng)

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.half], vectors[:, self.half:]

    def _excess(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Per half, how much farther each codeword is than the nearest one."""
        squares = [_squares(part, book) for part, book in zip(self._halves(vectors), self.books, strict=True)]
        return [s - s.min(axis=1, keepdims=True) for s in squares]

    def _reach(self, sample: np.ndarray, similarity: float, recall: float, rng: np.random.Generator) -> float:
        """The excess within which one of two vectors finds the other's cell, if they are just similar enough."""
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
        length = np.linalg.norm(aside, axis=1, keepdims=True)
        partner = similarity * sample + np.sqrt(1 - similarity ** 2) * aside / np.where(length > 0, length, 1)
        here, there = self._excess(sample), self._excess(partner)
        rows = np.arange(len(sample))
        ways = [sum(a[rows, b.argmin(axis=1)] for a, b in zip(one, other, strict=True)) for one, other in ((here, there), (there, here))]
        return float(np.quantile(np.minimum(*ways), recall, method="higher"))

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector, cell) for every cell within reach, each vector's own cell first."""
        excess = self._excess(vectors)
        order = [np.argsort(e, axis=1, kind="stable") for e in excess]
        first, second = (np.take_along_axis(e, o, 1) for e, o in zip(excess, order, strict=True))
        who, cells = [], []
        for i in range(first.shape[1]):
            for j in range(second.shape[1]):
                near = np.flatnonzero(first[:, i] + second[:, j] <= self.reach) if i or j else np.arange(len(vectors))
                if not len(near):
                    break
                who.append(near)
                cells.append(order[0][near, i] * len(self.books[1]) + order[1][near, j])
            if not j and not len(near):
                break
        who, cells = np.concatenate(who), np.concatenate(cells)
        by_vector = np.argsort(who, kind="stable")
        return who[by_vector], cells[by_vector]


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _placed(distinct: DataFrame, grid, vector_type: str) -> DataFrame:
    """Each vector with the cells that it visits, its own cell first."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                who, cells = grid.value.visits(_units(_matrix(part.column("vector"))))
                offsets = np.searchsorted(who, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.record_batch([*part.columns, pa.ListArray.from_arrays(offsets, cells.astype(np.int64))],
                                      names=[*part.schema.names, "cells"])

    return distinct.mapInArrow(place, f"first long, copies long, vector {vector_type}, cells array<long>")


def _blocks(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """The rows of each cell in blocks of bounded size, so that no cell has to fit in one task."""
    sizes = rows.groupBy("cell").agg(F.ceil(F.count("*") / _BLOCK_ROWS).alias("blocks"))
    dealt = rows.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("first", F.lit(name)), "blocks"))
    return dealt.groupBy("cell", "block").agg(F.collect_list(F.struct(*columns)).alias(name)).drop("block")


class Side(NamedTuple):
    first: np.ndarray
    copies: np.ndarray
    units: np.ndarray


def _side(rows: pa.StructArray) -> Side:
    return Side(rows.field("first").to_numpy(), rows.field("copies").to_numpy(), _units(_matrix(rows.field("vector"))))


def _lowest_linked(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes the lowest node that links lead to."""
    low = np.arange(size)
    while True:
        new = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _compared(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each vector of a pair of blocks its number of links there, and the lowest vector they lead to."""
        for batch in batches:
            for row in range(batch.num_rows):
                cell, visitors, members = (batch.column(c)[row] for c in ("cell", "visitors", "members"))
                cell, visitors, members = cell.as_py(), visitors.values, members.values
                asking, stored = _side(visitors), _side(members)
                i, j = np.nonzero(asking.units @ stored.units.T >= similarity)
                # Where each of two vectors visits the other's cell, the pair counts in the lower cell only.
                home = visitors.field("home").to_numpy()[i]
                cells = members.field("cells")
                widest = 1 + max(int(home.max(initial=0)), int(cells.flatten().to_numpy().max()))
                visited = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy()) * widest + cells.flatten().to_numpy()
                mutual = np.isin(j * widest + home, visited)
                once = np.where(home == cell, asking.first[i] < stored.first[j], ~mutual | (cell < home))
                i, j = i[once], j[once]
                if not len(i):
                    continue
                nodes, place = np.unique(np.concatenate([asking.first[i], stored.first[j]]), return_inverse=True)
                a, b = place[:len(i)], place[len(i):]
                links = np.bincount(a, stored.copies[j], len(nodes)) + np.bincount(b, asking.copies[i], len(nodes))
                yield pa.record_batch({"node": nodes, "n": links.astype(np.int64), "low": nodes[_lowest_linked(a, b, len(nodes))]})
    return compare


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Links between near-duplicate vectors: (vec_id, n_links, component_id, kept), a row per row of ``vectors``.

    ``vectors`` has vec_id and embedding, all embeddings of one length. Two vectors
    are linked if their cosine, in double precision, is at least ``similarity``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest vec_id that links lead to, and ``kept`` marks that vector. Every link
    is verified; ``recall`` is the share found of pairs that just reach the
    similarity (of closer pairs more are found; equal vectors are always linked).

    Vectors that are null, zero, or hold null or non-finite components link with
    nothing, nor do rows without an id. A repeated row counts as one more copy.
    Other columns are not read; an empty table gives an empty result. The codebooks
    are fitted on a sample of about 32,768 vectors at most; every vector is indexed.
    """
    spark = vectors.sparkSession
    vector_type = vectors.schema["embedding"].dataType.simpleString()
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"))
    key = F.when(F.col("vec_id").isNotNull() & _usable(F.col("vector")), F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))
    keyed = rows.withColumn("key", key)
    distinct = materialize(keyed.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    total = distinct.count()
    found = distinct.select(F.col("first").alias("node"), F.lit(0).cast("long").alias("n"), F.col("first").alias("low"))
    if total:
        found = materialize(_found(distinct.select("first", "copies", "vector"), total, vector_type, similarity, recall)).unionByName(found)
    components = connected_components(found.select("node", "low"))
    linked = (distinct.select("key", F.col("first").alias("node"), "copies").join(found.groupBy("node").agg(F.sum("n").alias("n")), "node")
              .join(components, "node", "left")
              .select("key", (F.col("n") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    placed = keyed.select("vec_id", "key").join(linked, "key", "left")
    return placed.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _found(distinct: DataFrame, total: int, vector_type: str, similarity: float, recall: float) -> DataFrame:
    """(node, n, low): links of each vector, in parts that add up."""
    chosen = F.pmod(F.xxhash64("first", F.lit("sample")), F.lit(1 << 30)) <= int(min(1, SAMPLE_ROWS / total) * (1 << 30))
    sample = _units(_matrix(distinct.where(chosen).select("vector").toArrow()["vector"]))
    codewords = min(MAX_CODEWORDS, int(np.ceil(np.sqrt(total / CELL_ROWS))))
    grid = distinct.sparkSession.sparkContext.broadcast(Grid(sample, codewords, similarity, recall))
    placed = materialize(_placed(distinct, grid, vector_type))
    members = placed.select(F.col("cells")[0].alias("cell"), "first", "copies", "vector", "cells")
    visitors = placed.select(F.explode("cells").alias("cell"), "first", "copies", "vector", F.col("cells")[0].alias("home"))
    met = _blocks(visitors, "visitors", "first", "copies", "vector", "home").join(
        _blocks(members, "members", "first", "copies", "vector", "cells"), "cell")
    return met.select("cell", "visitors", "members").mapInArrow(_compared(similarity), "node long, n long, low long")

"""Nearest neighbours by inner product with balanced posting lists.

Vectors lie in lists around centroids; one near a boundary is in several lists.
A query finds its nearest centroids by walking a graph of centroids held in
memory, keeps the lists whose distance is close to the best one, and more if
those hold too few vectors, and compares itself with their vectors exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.session import materialize

NEIGHBOURS = 20
SAMPLE_ROWS = 50_000
LIST_ROWS = 256
MAX_LISTS = 8192

_REPLICAS = 4
_BOUNDARY = 1.15
_RATIO = 1.18
_LINKS = 16
_BEAM = 64
_BLOCK_ROWS = 256
_HELD_ROWS = 1 << 20
_FOUND = ["query", "key", "first", "score"]


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors whose distance to a query falls as the inner product rises."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1, keepdims=True)))
    return np.hstack([scaled, rest]).astype(np.float32)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T))


class CentroidGraph:
    """Centroids of balanced lists, and links between them to walk along."""

    def __init__(self, sample: np.ndarray, lists: int):
        rng = np.random.default_rng(5)
        centroids = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
        for _ in range(10):
            nearest = np.concatenate([_distances(sample[i:i + 4096], centroids).argmin(axis=1) for i in range(0, len(sample), 4096)])
            sizes = np.bincount(nearest, minlength=len(centroids))
            sums = np.zeros_like(centroids)
            np.add.at(sums, nearest, sample)
            centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
            # Small lists move into large ones, which splits those.
            large = np.flatnonzero(sizes > 2 * sizes.mean())
            small = np.argsort(sizes)[:len(large)]
            for old, new in zip(large, small, strict=True):
                centroids[new] = sample[rng.choice(np.flatnonzero(nearest == old))]
        self.centroids = np.ascontiguousarray(centroids, dtype=np.float32)
        apart = min(_LINKS, len(centroids))
        near = np.concatenate([np.argpartition(_distances(centroids[i:i + 1024], centroids), apart - 1, axis=1)[:, :apart]
                               for i in range(0, len(centroids), 1024)])
        far = rng.integers(0, len(centroids), (len(centroids), 4))
        back: list[list[int]] = [[] for _ in centroids]
        for i, row in enumerate(near):
            for j in row:
                back[j].append(i)
        self.links = [np.unique([*a, *b[:2 * _LINKS], *c]) for a, b, c in zip(near, back, far, strict=True)]

    def lists_near(self, query: np.ndarray, held: np.ndarray, wanted: int) -> list[int]:
        """The centroids whose distance is within a ratio of the nearest one's, found by a best-first walk.

        ``held`` counts the vectors of each list so that each vector counts once.
        If the lists hold fewer than ``wanted``, the next nearest ones join them.
        """
        seen = np.zeros(len(self.centroids), dtype=bool)
        open_, found = np.array([0]), np.empty(0, dtype=np.int64)
        ahead, behind = np.linalg.norm(self.centroids[:1] - query, axis=1), np.empty(0, dtype=np.float32)
        seen[0] = True
        while len(open_):
            order = np.argsort(ahead, kind="stable")
            open_, ahead = open_[order], ahead[order]
            limit = np.sort(behind)[_BEAM - 1] if len(behind) >= _BEAM else np.inf
            best = min(ahead[0], behind.min(initial=np.inf))
            if ahead[0] > max(limit, _RATIO * best):
                break
            found, behind = np.append(found, open_[:8]), np.append(behind, ahead[:8])
            new = np.unique(np.concatenate([self.links[i] for i in open_[:8]]))
            new = new[~seen[new]]
            seen[new] = True
            open_ = np.append(open_[8:], new)
            ahead = np.append(ahead[8:], np.linalg.norm(self.centroids[new] - query, axis=1))
        lists = found[behind <= _RATIO * behind.min()]
        if held[lists].sum() < wanted:
            order = np.argsort(np.linalg.norm(self.centroids - query, axis=1), kind="stable")
            lists = np.union1d(lists, order[:np.searchsorted(np.cumsum(held[order]), wanted) + 1])
        return lists.tolist()

    def lists_of(self, vectors: np.ndarray) -> list[list[int]]:
        """For each vector the nearest list and others nearly as near, none of them behind a chosen one."""
        out: list[list[int]] = []
        for at in range(0, len(vectors), 1024):
            apart = _distances(vectors[at:at + 1024], self.centroids)
            near = np.argsort(apart, axis=1, kind="stable")[:, :_REPLICAS]
            apart = np.take_along_axis(apart, near, 1)
            chosen = apart <= _BOUNDARY * apart[:, :1]
            for j in range(1, near.shape[1]):
                for i in range(j):
                    between = np.linalg.norm(self.centroids[near[:, i]] - self.centroids[near[:, j]], axis=1)
                    chosen[:, j] &= ~chosen[:, i] | (between > 0.8 * apart[:, j])
            out += [row[c].tolist() for row, c in zip(near, chosen, strict=True)]
        return out


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _distinct_vectors(vectors: DataFrame, keep: int) -> DataFrame:
    """Each different vector once, with its ``keep`` smallest ids: only those can be among the nearest."""
    same = Window.partitionBy("vector").orderBy("vec_id")
    ranked = vectors.distinct().withColumn("place", F.row_number().over(same)).where(F.col("place") <= keep)
    return ranked.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).select(
        F.xxhash64("vector").alias("key"), F.col("ids")[0].alias("first"), "vector", "ids")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.empty((0, 1))


def _routed(rows: DataFrame, graph, longest: float, held: np.ndarray | None = None, wanted: int = 0) -> DataFrame:
    """(place, list, key, first, vector), once for each list that a vector is stored in, the nearest at place 0.

    With ``held``, the rows are queries, and the lists those that they visit.
    """
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector")).astype(np.float64)
            if not len(vectors):
                continue
            if held is not None:
                lifted = np.hstack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros((len(vectors), 1))])
                lists = [graph.value.lists_near(v, held, wanted) for v in lifted.astype(np.float32)]
            else:
                lists = graph.value.lists_of(_lifted(vectors, longest))
            yield pa.record_batch([*batch.columns, pa.array(lists, pa.list_(pa.int32()))], names=[*batch.schema.names, "lists"])

    found = rows.mapInArrow(route, "key long, first long, vector array<float>, lists array<int>")
    return found.select(F.posexplode("lists").alias("place", "list"), "key", "first", "vector")


def _blocks(routed: DataFrame, name: str) -> DataFrame:
    """The rows of each list in blocks of a few hundred, so that no list has to fit in one task."""
    sizes = routed.groupBy("list").agg(F.ceil(F.count("*") / _BLOCK_ROWS).alias("blocks"))
    dealt = routed.join(sizes, "list").withColumn("block", F.pmod(F.xxhash64("key", F.lit("block")), "blocks"))
    return dealt.groupBy("list", "block").agg(F.collect_list(F.struct("key", "first", "vector")).alias(name)).drop("block")


def _best(query: np.ndarray, key: np.ndarray, first: np.ndarray, score: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
    """The ``keep`` best different vectors of each query; a vector met in several lists counts once."""
    order = np.lexsort((first, -score, query))
    query, key, first, score = query[order], key[order], first[order], score[order]
    by_key = np.lexsort((key, query))
    again = np.zeros(len(query), dtype=bool)
    again[by_key[1:]] = (key[by_key[1:]] == key[by_key[:-1]]) & (query[by_key[1:]] == query[by_key[:-1]])
    query, key, first, score = query[~again], key[~again], first[~again], score[~again]
    starts = np.flatnonzero(np.append(True, query[1:] != query[:-1]))
    place = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))))
    return tuple(c[place < keep] for c in (query, key, first, score))


def _compared(batches: Iterator[pa.RecordBatch], keep: int) -> Iterator[pa.RecordBatch]:
    """The best ``keep`` vectors for each query among all blocks of a task.

    A task passes on its results whenever more than ``_HELD_ROWS`` have
    gathered, so its memory does not depend on the number of queries.
    """
    def parts(column: pa.Array, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = column[i].values
        return rows.field("key").to_numpy(), rows.field("first").to_numpy(), _matrix(rows.field("vector")).astype(np.float64)

    held: list[tuple[np.ndarray, ...]] = []
    size = 0
    for batch in batches:
        for i in range(batch.num_rows):
            query_keys, _, queries = parts(batch.column("queries"), i)
            keys, firsts, vectors = parts(batch.column("vectors"), i)
            by_id = np.argsort(firsts, kind="stable")
            keys, firsts = keys[by_id], firsts[by_id]
            scores = queries @ vectors[by_id].T
            order = np.argsort(-scores, axis=1, kind="stable")[:, :keep]
            held.append((np.repeat(query_keys, order.shape[1]), keys[order].ravel(), firsts[order].ravel(),
                         np.take_along_axis(scores, order, 1).ravel()))
            size += order.size
            if size > _HELD_ROWS:
                held = [_best(*map(np.concatenate, zip(*held, strict=True)), keep)]
                size = len(held[0][0])
                if size > _HELD_ROWS // 2:
                    yield pa.record_batch(list(held[0]), names=_FOUND)
                    held, size = [], 0
    if held:
        yield pa.record_batch(list(_best(*map(np.concatenate, zip(*held, strict=True)), keep)), names=_FOUND)


def nearest(vectors: DataFrame, is_query: Column, count: int = NEIGHBOURS) -> DataFrame:
    """The nearest vectors of every query: (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and embedding, all embeddings of one length;
    ``is_query`` picks the queries. The score is the inner product in double
    precision; ties go to the smaller vec_id, and a row is no neighbour of its
    own id. Every query gets ``count`` rows, or all others if there are fewer.
    Vectors that are null, zero, or hold null or non-finite components
    take no part, nor do rows without an id; a repeated row counts once. The
    centroids are fitted on a sample of at most about 50,000 vectors; every
    vector is indexed. Lists hold about 256 vectors up to 8,192 lists; beyond
    that they grow, in blocks.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("vector"), is_query.alias("asks"))
    rows = materialize(rows.where(F.col("vec_id").isNotNull() & _usable(F.col("vector"))))
    distinct = materialize(_distinct_vectors(rows.select("vec_id", "vector"), count + 1))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    total, longest = distinct.agg(F.count("*"), F.max(length)).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chosen = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 30)) < int(min(1, SAMPLE_ROWS / total) * (1 << 30))
    sample = _matrix(distinct.where(chosen).select("vector").toArrow()["vector"].combine_chunks())
    graph = spark.sparkContext.broadcast(CentroidGraph(_lifted(sample.astype(np.float64), longest), min(MAX_LISTS, -(-total // LIST_ROWS))))
    asking = rows.where("asks").select("vec_id", F.xxhash64("vector").alias("query")).distinct()
    stored = distinct.select("key", "first", "vector")
    queries = stored.join(asking.select(F.col("query").alias("key")).distinct(), "key", "left_semi")
    lists = materialize(_routed(stored, graph, longest))
    held = np.zeros(len(graph.value.centroids), dtype=np.int64)
    for row in lists.where("place = 0").groupBy("list").agg(F.count("*").alias("n")).collect():
        held[row["list"]] = row["n"]
    blocks = _blocks(materialize(_routed(queries, graph, longest, held, count + 1)), "queries").join(
        _blocks(lists, "vectors"), "list").select("queries", "vectors")
    found = blocks.mapInArrow(lambda b: _compared(b, count + 1), "query long, key long, first long, score double")
    found = found.groupBy("query", "key", "first").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)
    answers = found.join(distinct.select("key", "ids"), "key").groupBy("query").agg(
        F.array_sort(F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("low"), i.alias("vec_id")))))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, count)
    return (asking.withColumnRenamed("vec_id", "query_id").join(answers, "query")
            .select("query_id", F.posexplode(others).alias("at", "near"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", (-F.col("near.low")).alias("score")))

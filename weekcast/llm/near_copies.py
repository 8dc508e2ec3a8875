"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles: how often a shingle
occurs, times how rare it is in the collection. Consistent weighted samples of
two documents agree with a probability equal to their weighted Jaccard
similarity, so bands of samples bring similar documents into shared buckets.
Every link is then verified on the whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.components import connected_components
from weekcast.llm.words import hashed_words, mix, shingles
from weekcast.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4

# Texts whose samples agree less often than this are hardly ever as similar as they need to be.
_WORTH_COMPARING = 0.65
_BLOCK_TEXTS = 1024

_CELL_BITS = 18
_TABLE_BITS = 13
_MAX_ROWS = 2048


def _document_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    for words in hashed_words(texts):
        for at, to in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            yield shingles(words.hashes[at:to], SHINGLE_WORDS)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def rarity_table(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency per shingle cell, counted over all documents.

    Shingles share 2**18 cells, so the table has the same size for any corpus.
    The values run from 1 (in every document) to 2.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(1 << _CELL_BITS, dtype=np.int64), 0
        for batch in batches:
            for found in _document_shingles(batch.column(0)):
                counts[np.unique(_cells(found))] += 1
                rows += 1
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": np.append(cells, -1), "n": np.append(counts[cells], rows)})

    counted = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    cells, n = table["cell"].to_numpy(), table["n"].to_numpy()
    total = max(1, int(n[cells < 0].sum()))
    frequency = np.ones(1 << _CELL_BITS)
    frequency[cells[cells >= 0]] = n[cells >= 0]
    return (1 + np.log(np.maximum(total / frequency, 1)) / np.log(1 << _CELL_BITS)).clip(1, 2).astype(np.float32)


def weighted(found: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles, sorted, with their weights."""
    distinct, times = np.unique(found, return_counts=True)
    return distinct, times * rarity[_cells(distinct)]


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over the sum of the larger ones; 0 if both are empty."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum())
    total = float(a[1].sum() + b[1].sum()) - shared
    return shared / total if total else 0.0


class Sampler:
    """Improved consistent weighted sampling: one (shingle, level) per sample.

    The random variables of a shingle come from a table row chosen by its hash;
    two shingles with one row are told apart by their own hashes.
    """

    def __init__(self, samples: int = BANDS * ROWS):
        rng = np.random.default_rng(11)
        shape = (1 << _TABLE_BITS, samples)
        self.r = rng.gamma(2, 1, shape).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, shape)).astype(np.float32)
        self.beta = rng.random(shape, dtype=np.float32)

    def __call__(self, distinct: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit value per sample."""
        best = np.full(self.r.shape[1], np.inf, dtype=np.float32)
        picked = np.zeros(self.r.shape[1], dtype=np.uint64)
        every = np.arange(len(best))
        for at in range(0, len(distinct), _MAX_ROWS):
            part = distinct[at:at + _MAX_ROWS]
            rows = (part & np.uint64((1 << _TABLE_BITS) - 1)).astype(np.int64)
            r, beta = self.r[rows], self.beta[rows]
            level = np.floor(np.log(weights[at:at + _MAX_ROWS]).astype(np.float32)[:, None] / r + beta)
            value = self.log_c[rows] - r * (level - beta + 1)
            first = value.argmin(axis=0)
            lower = value[first, every] < best
            best = np.where(lower, value[first, every], best)
            chosen = part[first] + level[first, every].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            picked = np.where(lower, chosen, picked)
        return picked


def _band_keys(rarity) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, odd = Sampler(), np.arange(1, 2 * BANDS * ROWS, 2, dtype=np.uint64).reshape(BANDS, ROWS)
        for batch in batches:
            keys, prints = [], []
            for found in _document_shingles(batch.column("text")):
                if len(found):
                    rows = mix(sampler(*weighted(found, rarity.value))).reshape(BANDS, ROWS)
                    keys.append(mix((rows * odd).sum(axis=1, dtype=np.uint64)).view(np.int64))
                    prints.append(rows.astype(np.uint8).tobytes())
                else:
                    keys.append(None)
                    prints.append(None)
            yield pa.record_batch([batch.column("doc_id"), batch.column("node"), pa.array(keys, pa.list_(pa.int64())), pa.array(prints, pa.binary())],
                                  names=["doc_id", "node", "keys", "prints"])
    return sign


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Pair every member of a bucket with the bucket's best connected member.

    The number of pairs stays below the number of memberships, however large a
    bucket is.
    """
    crowded = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(members.join(crowded, "key"))
    degrees = shared.groupBy("node").agg(F.sum("n").alias("degree"))
    hubs = (shared.join(degrees, "node").groupBy("key")
            .agg(F.max(F.struct("degree", "node"))["node"].alias("hub")))
    return (shared.join(hubs, "key").where("node != hub")
            .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")))


def _candidates(signed: DataFrame) -> DataFrame:
    """Pairs of different texts that share a band, or two bands at once.

    Buckets of two bands are finer: in a crowded group they let each text meet
    a closer partner than the centre of the whole group.
    """
    texts = signed.where("keys is not null").groupBy("node").agg(F.first("keys").alias("keys"))
    bands = texts.select("node", F.explode("keys").alias("key"))
    crowded = bands.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    partnered = bands.join(crowded, "key", "left_semi").select("node").distinct()
    two = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.transform(
        F.array(*map(F.lit, (1, 2, 3))), lambda d: F.xxhash64(F.get("keys", i), F.get("keys", (i + d) % BANDS)))))
    keys = F.explode(F.concat("keys", two))
    return _hub_pairs(texts.join(partnered, "node").select("node", keys.alias("key"))).distinct()


def _verified(pairs: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = _document_shingles(batch.column("text_a")), _document_shingles(batch.column("text_b"))
            scores = [weighted_jaccard(weighted(x, rarity.value), weighted(y, rarity.value))
                      for x, y in zip(left, right, strict=True)]
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(scores, pa.float64())],
                                  names=["a", "b", "similarity"])

    sides = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
    return sides.mapInArrow(compare, "a binary, b binary, similarity double").where(F.col("similarity") >= SIMILARITY)


def _open_buckets(signed: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the buckets that still hold several classes, dealt to blocks."""
    texts = signed.where("keys is not null").groupBy("node").agg(F.first("keys").alias("keys"), F.first("prints").alias("prints"))
    members = texts.join(components, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.posexplode("keys").alias("band", "key"))
    several = members.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    # The two members of a bucket of two have been compared.
    open_ = members.join(several.where("n > 2 and low != high").select("key", F.ceil(F.col("n") / _BLOCK_TEXTS).alias("blocks")), "key")
    # Only these members need their samples again.
    return open_.withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).join(texts, "node")


def _block_pairs(placed: DataFrame) -> DataFrame:
    """Every member once for each pair of blocks that its own is part of, so that any two members of a bucket meet."""
    return placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")).select(
        "key", "band", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "node", "component", "keys", "prints")


def _late_links(signed: DataFrame, components: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """Pairs of classes with a link that the hubs of their buckets missed.

    Samples tell which members may be similar; only their texts are read.
    """
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                members = batch.column("members")[i].values
                involved = np.unique(_worth_comparing(batch.column("band")[i].as_py(), members))
                if len(involved):
                    nodes = members.field("node").take(pa.array(involved)).to_pylist()
                    yield pa.record_batch([*(batch.column(c).slice(i, 1) for c in row), pa.array([nodes], pa.list_(pa.binary()))],
                                          names=[*row, "nodes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for i in range(batch.num_rows) for link in _links_between(batch.column("band")[i].as_py(), batch.column("members")[i].values, rarity.value)]
            yield pa.record_batch([pa.array([link[k] for link in links], pa.binary()) for k in (0, 1)], names=["a", "b"])

    row = ["key", "band", "one", "two"]
    about = ["node", "component", "keys", "prints", "block"]
    placed = _block_pairs(materialize(_open_buckets(signed, components)))
    rows = placed.groupBy(*row).agg(F.collect_list(F.struct(*about)).alias("members"))
    involved = materialize(rows.mapInArrow(candidates, "key long, band int, one long, two long, nodes array<binary>").select(*row, F.explode("nodes").alias("node")))
    members = placed.join(involved, [*row, "node"]).join(texts, "node").groupBy(*row).agg(F.collect_list(F.struct(*about, "text")).alias("members"))
    return members.select("band", "members").mapInArrow(compare, "a binary, b binary")


def _classes(members: pa.StructArray) -> np.ndarray:
    return members.field("component").dictionary_encode().indices.to_numpy().copy()


def _worth_comparing(band: int, members: pa.StructArray) -> np.ndarray:
    """Pairs of different classes that may be similar, one a row, the likeliest first; each pair in its first shared band only.

    A crowd has millions of them, so they stay in arrays.
    """
    keys = members.field("keys").flatten().to_numpy().reshape(len(members), BANDS)
    prints = np.frombuffer(b"".join(members.field("prints").to_pylist()), dtype=np.uint8).reshape(len(members), -1)
    blocks, classes = members.field("block").to_numpy(), _classes(members)
    likeness, pairs = [np.empty(0, dtype=np.float32)], [np.empty((0, 2), dtype=np.int32)]
    for i in range(len(members) - 1):
        rest = slice(i + 1, None)
        alike = (prints[rest] == prints[i]).mean(axis=1, dtype=np.float32)
        apart = (blocks[rest] != blocks[i]) | (blocks.min() == blocks.max())
        first = (keys[rest] == keys[i]).argmax(axis=1) == band
        found = np.flatnonzero((classes[rest] != classes[i]) & apart & first & (alike >= _WORTH_COMPARING))
        likeness.append(alike[found])
        pairs.append(np.stack([np.full(len(found), i), i + 1 + found], axis=1).astype(np.int32))
    return np.concatenate(pairs)[np.argsort(-np.concatenate(likeness), kind="stable")]


def _links_between(band: int, members: pa.StructArray, rarity: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
    """Pairs of classes that a link between a row's members joins."""
    classes, names, found = _classes(members), members.field("component"), {}
    for i, j in _worth_comparing(band, members):
        if classes[i] != classes[j]:
            for k in (i, j):
                if k not in found:
                    found[k] = weighted(next(_document_shingles(members.field("text").slice(int(k), 1))), rarity)
            if weighted_jaccard(found[i], found[j]) >= SIMILARITY:
                classes[classes == classes[j]] = classes[i]
                yield names[i].as_py(), names[j].as_py()


def _node():
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """The class of near-copies of every document: (doc_id, node, class_id, class_size).

    Documents belong to one class if a chain of links joins them; a link is an
    equal text, or a weighted Jaccard similarity of at least 0.8 over five-word
    shingles. ``class_id`` is the smallest doc_id of the class, ``node`` the MD5
    of the text. Null counts as an empty text; texts without words are only
    linked to equal ones. Rows with null or repeated ids keep a row each. Other
    columns are not read. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text", _node().alias("node"))
    rarity = docs.sparkSession.sparkContext.broadcast(rarity_table(docs))
    signed = materialize(docs.mapInArrow(_band_keys(rarity), "doc_id long, node binary, keys array<long>, prints binary"))
    pairs = materialize(_candidates(signed))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = materialize(docs.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")))
    components = materialize(connected_components(_verified(pairs, texts, rarity)))
    joined = connected_components(_late_links(signed, components, texts, rarity)).toDF("class", "joined")
    placed = signed.select("doc_id", "node").join(components, "node", "left").select(
        "doc_id", "node", F.coalesce("component", "node").alias("class")).join(joined, "class", "left").select(
        "doc_id", "node", F.coalesce("joined", "class").alias("class"))
    classes = placed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(classes, "class").select("doc_id", "node", "class_id", "class_size")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep one document of each class of near-copies: that with the smallest doc_id.

    All columns stay as they are. Of rows that repeat the same id and text, one
    stays; where every id of a class is null, one of its texts stays.
    """
    placed = near_copy_classes(docs)
    first = (placed.where("doc_id <=> class_id").groupBy("class_id", F.when(F.col("class_id").isNull(), F.col("node")))
             .agg(F.min("node").alias("node")).select(F.struct(F.col("class_id").alias("doc_id"), "node").alias("kept")))
    return _keep(docs, first)


def _keep(docs: DataFrame, first: DataFrame) -> DataFrame:
    """The rows whose id and text are in ``first``, each once.

    Both lie in one struct, whose null fields are equal, so that the join and the removal of repeats share one shuffle of the texts.
    """
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", _node().alias("node")).alias("kept"))
    return rows.join(first.hint("shuffle_merge"), "kept", "left_semi").dropDuplicates(["kept"]).select("row.*")

"""Near-copy classes of a crowd of texts around the similarity, against a comparison of all pairs; made up for the test."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from weekcast.llm import near_copies


def test_crowd_gets_the_classes_of_all_pairs(spark):
    """Variants of one template, each with other words replaced: some pairs are similar enough, others are not."""
    rng = random.Random(6)
    template = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(160)]
    texts = []
    for _ in range(400):
        words = list(template)
        for at in rng.sample(range(len(words)), rng.choice([1, 2, 3, 4, 6])):
            words[at] = "".join(rng.choices("ijklmn", k=6))
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rarity = near_copies.rarity_table(docs)
    sets = [near_copies.weighted(found, rarity) for found in near_copies._document_shingles(pa.array(texts))]
    low = np.arange(len(texts))
    for i in range(len(texts)):
        for j in range(i):
            if low[i] != low[j] and near_copies.weighted_jaccard(sets[i], sets[j]) >= near_copies.SIMILARITY:
                low[low == max(low[i], low[j])] = min(low[i], low[j])
    assert 20 < len(set(low)) < 380
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    missed = sum(found[i] != low[i] for i in range(len(texts)))
    assert missed <= 2, (missed, len(set(low)), len(set(found.values())))


def test_pairs_of_a_crowd_take_little_memory():
    """All 499,500 pairs of 1,000 members may be similar."""
    n = 1000
    nodes = [i.to_bytes(2, "big") for i in range(n)]
    keys = [[7] * near_copies.BANDS] * n
    prints = [bytes(near_copies.BANDS * near_copies.ROWS)] * (n - 1) + [bytes(60) + b"\x01" * 4]
    members = pa.StructArray.from_arrays(
        [pa.array(nodes, pa.binary()), pa.array(nodes, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(prints, pa.binary()),
         pa.array([0] * n, pa.int64())], names=["node", "component", "keys", "prints", "block"])
    tracemalloc.start()
    pairs = near_copies._worth_comparing(0, members)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(pairs) == n * (n - 1) // 2 and tuple(pairs[0]) == (0, 1) and tuple(pairs[-1]) == (n - 2, n - 1)
    assert peak < 30e6, peak


def test_kept_texts_are_shuffled_once(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "c")], "doc_id long, text string")
    first = docs.where("text != 'c'").select(F.struct("doc_id", near_copies._node().alias("node")).alias("kept"))
    kept = near_copies._keep(docs, first)
    assert sorted(r.text for r in kept.collect()) == ["a", "b"]
    plan = kept._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2, plan

"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from weekcast.llm import linked_vectors

SCHEMA = "vec_id long, embedding array<double>, cell string"


def _partners(rng, base, cosines):
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(axis=1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    return cosines[:, None] * base + np.sqrt(1 - cosines[:, None] ** 2) * aside


def _expected(vectors):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    low = np.arange(len(vectors))
    while True:
        new = np.where(linked, low, len(low)).min(axis=1)
        if (new == low).all():
            return linked.sum(axis=1) - 1, low
        low = new


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)


def test_links_at_the_threshold(spark):
    """Pairs spread over a grid of cells, close to the similarity on both sides, and a crowd around one vector."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(1500, 24))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    crowd = _partners(rng, np.repeat(base[:1], 1300, axis=0), rng.uniform(0.93, 0.999, 1300))
    vectors = np.concatenate([base, _partners(rng, base, rng.uniform(0.88, 0.94, 1500)), crowd])
    links, low = _expected(vectors)
    found = linked_vectors.link_vectors(_frame(spark, vectors)).toPandas().sort_values("vec_id")
    pairs, outside = found.n_links.to_numpy(), np.arange(1, 1500)
    assert (pairs <= links).all() and pairs.sum() >= 0.99 * links.sum()
    assert pairs[outside].sum() >= 0.95 * links[outside].sum()
    assert (found.component_id.to_numpy() >= low).all()
    assert (found.kept == (found.vec_id == found.component_id)).all()


def test_odd_vectors(spark):
    nan, v = float("nan"), [1.0, 2.0, 0.0, 1.0]
    rows = [(5, v), (3, v), (9, [3 * x for x in v]), (1, None), (2, [0.0] * 4), (4, [nan] * 4), (6, [None, 1.0, 1.0, 1.0]), (None, v), (7, [0.0, 0.0, 9.0, 0.0])]
    found = linked_vectors.link_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    assert {tuple(r) for r in found.collect()} == {(3, 2, 3, True), (5, 2, 3, False), (9, 2, 3, False), (None, 0, None, True),
                                                   *((i, 0, i, True) for i in (1, 2, 4, 6, 7))}
    assert linked_vectors.link_vectors(found.sparkSession.createDataFrame([], SCHEMA)).collect() == []

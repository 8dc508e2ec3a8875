"""The sample drawn by the mixer meets its targets; the documents are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.llm import mixing

SCHEMA = "doc_id long, text string, source string, lang string"


def _docs(spark, sources):
    """Documents of ten words: (source, language, count) each."""
    rng = random.Random(5)
    rows = [(" ".join("".join(rng.choices("abcdefgh", k=rng.choice([4, 9]))) for _ in range(10)), s, lang) for s, lang, n in sources for _ in range(n)]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SCHEMA).cache()


def _shares(rows, name):
    total = Counter()
    for r in rows:
        total[r[name]] += r.n_tokens
    return {v: n / total.total() for v, n in total.items()}


def test_rare_source_meets_its_target(spark):
    docs = _docs(spark, [("web", "en", 15000), ("web", "de", 5000), ("books", "en", 500), ("books", None, 300), ("code", "en", 200)])
    rows = mixing.mix_report(docs, {"source": {"books": 0.3, "code": 0.0}}).collect()
    kept = [r for r in rows if r.kept]
    shares = _shares(kept, "source")
    assert shares["books"] == pytest.approx(0.3, abs=0.03) and "code" not in shares
    assert max(r.probability for r in rows) <= 1 and len({r.doc_id for r in kept}) == len(kept) > 500
    expected = {name: sum(r.n_tokens * r.probability for r in rows if r.source == name) for name in ("web", "books")}
    assert expected["books"] / sum(expected.values()) == pytest.approx(0.3, abs=1e-3)
    sampled = mixing.sample_mix(docs, {"source": {"books": 0.3, "code": 0.0}})
    assert {r.doc_id for r in sampled.collect()} == {r.doc_id for r in kept} and sampled.schema == docs.schema


def test_every_one_of_many_sources_counts(spark):
    docs = _docs(spark, [(f"site{i}", "en", 4 if i else 13) for i in range(400)])
    rows = mixing.mix_report(docs, {"source": {"site0": 0.0, "site1": 0.01}}).collect()
    assert not any(r.kept for r in rows if r.source == "site0")
    expected = Counter()
    for r in rows:
        expected[r.source] += r.probability * r.n_tokens
    assert expected["site1"] / expected.total() == pytest.approx(0.01, abs=1e-5)
    assert expected["site7"] / expected.total() == pytest.approx(0.99 / 398, rel=1e-3)


def test_raking_in_spark_and_on_the_driver_agree(spark, monkeypatch):
    docs = _docs(spark, [("a", "en", 3000), ("a", None, 1000), (None, "en", 500), (None, None, 1500)])

    def probabilities():
        return {r.doc_id: r.probability for r in mixing.mix_report(docs).collect()}
    here = probabilities()
    monkeypatch.setattr(mixing, "DRIVER_CELLS", 0)
    apart = probabilities()
    assert here.keys() == apart.keys() and all(apart[i] == pytest.approx(p, abs=1e-3) for i, p in here.items())
    assert 0.2 < np.mean(list(here.values())) <= 0.5


def test_documents_without_words(spark):
    docs = spark.createDataFrame([(1, None, "a", "en"), (2, "", None, None), (3, "some words", "a", "en"), (3, "some words", "a", "en")], SCHEMA)
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == 4 and len({r.kept for r in rows if r.doc_id == 3}) == 1
    assert mixing.mix_report(docs.where(F.lit(False))).collect() == [] == mixing.sample_mix(docs.where(F.lit(False))).collect()

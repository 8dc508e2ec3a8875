"""Document operators on small rows made up for the tests, against plain versions of the same rule."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.llm import decontamination, language_id, licenses, main_text, mixing, near_copies, neighbours
from weekcast.llm import repeated_passages, sharding, web_archives

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string"


def _sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def passage() -> str:
    return " ".join(_sentence(random.Random(1), 12) for _ in range(5))


@pytest.fixture(scope="module")
def docs(spark, passage):
    """Own texts, a copy, a near-copy, a shared passage, and odd rows: null, empty, no letters, repeated."""
    rng = random.Random(2)
    texts = [" ".join(_sentence(rng, 12) for _ in range(15)) for _ in range(12)]
    texts += [texts[0], texts[1] + " one more word", texts[2] + "\n" + passage, passage + "\n" + texts[3],
              None, "", "123 !!", "word", "Released under the MIT\nLicense."]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "lost id", None, None, None, None)], SCHEMA)


def test_near_copies(docs):
    classes = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    assert classes[12] == 0 and classes[13] == 1 and classes[17] == 16 and classes[5] == 5
    kept = near_copies.drop_near_copies(docs)
    assert kept.schema == docs.schema
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and not {12, 13, 17} & set(ids) and {0, 1, 4, 16, None} <= set(ids)


def test_passages_of_items(spark, docs, passage):
    items = spark.createDataFrame([(7, passage), (8, "lost ID"), (9, None)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert found[14].n_hit == found[15].n_hit == 60 and found[14].n_items == 1 and found[None].n_hit == 2
    assert not found[0].contaminated and found[16].n_words == 0
    clean = {r.doc_id: r.text for r in decontamination.remove_passages(docs, items).collect()}
    assert passage[:40] not in clean[14] and clean[0] == docs.where("doc_id = 0").first().text and None not in clean


def test_automaton_agrees_with_a_plain_search():
    rng = random.Random(3)
    items = [(str(i), [rng.randrange(3) for _ in range(rng.choice([2, 6, 12]))]) for i in range(8)]
    text = [rng.randrange(3) for _ in range(300)]
    windows = {(i, tuple(w[k:k + 4])) for i, w in items for k in range(max(1, len(w) - 3))}
    expected = {(k + j, i) for i, w in windows for k in range(len(text)) if tuple(text[k:k + len(w)]) == w for j in range(len(w))}
    found = list(decontamination.SuffixAutomaton(items, 4).matches(text))
    assert {p for a, b, _ in found for p in range(a, b + 1)} == {p for p, _ in expected}
    assert {i for *_, held in found for i in held} == {i for _, i in expected}


def test_licenses(docs):
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert [tuple(p) for p in found[20].phrases] == [(3, "mit")] and found[20].notices == ["mit-notice"]
    assert found[16].n_words == 0 and found[0].phrases == [] and found[0].score == 0


def test_repeated_passages(docs, passage):
    left = {r.doc_id: r for r in repeated_passages.delete_repeated_passages(docs).collect()}
    assert left[12].text == "" and passage in left[14].text and passage not in left[15].text
    assert left[5].n_removed_words == 0 and left[16].text == ""


def test_passages_pieced_together_stay(spark):
    rng = random.Random(20)
    a, b, c, d, long, short = (_sentence(rng, n) for n in (12, 12, 12, 12, 40, 5))
    texts = [f"{a} {b}", f"{b} {c}", f"{c} {d}", f"{a} {b} {c} {d}", f"{long} {short} {a}", f"{b} {long} {short} {d}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in repeated_passages.delete_repeated_passages(rows).collect()}
    assert left == dict(enumerate([*texts[:5], f"{b} {d}"]))


def test_passages_repeated_inside_a_document(spark):
    rng = random.Random(21)
    passage, refrain = " ".join(_sentence(rng, 12) for _ in range(5)), _sentence(rng, 10)
    own = [_sentence(rng, 12) for _ in range(2)]
    texts = [(1, f"{passage} {own[0]} {passage} {own[1]}"), (2, " ".join([refrain] * 9)), (None, f"{own[0]} {passage}"), (None, passage)]
    left = repeated_passages.delete_repeated_passages(spark.createDataFrame(texts[:2], "doc_id long, text string")).collect()
    assert {r.doc_id: r.text.strip() for r in left} == {1: f"{passage} {own[0]} {own[1]}", 2: " ".join([refrain] * 3)}
    left = repeated_passages.delete_repeated_passages(spark.createDataFrame(texts[2:], "doc_id long, text string")).collect()
    assert sum(passage in r.text for r in left) == 1


def test_shards(docs):
    rows = sharding.shard_documents(docs, 3).collect()
    assert len(rows) == docs.count()
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(3)]
    assert max(sizes) - min(sizes) < 3500 and sharding.with_shards(docs, 3).count() == docs.count()


def test_mix():
    tokens, codes = np.array([10.0, 30, 20, 40]), [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    weights = mixing.rake(tokens, codes, [np.array([.5, .5]), np.array([.7, .3])])
    assert np.allclose(np.bincount(codes[0], weights), [.5, .5]) and np.allclose(np.bincount(codes[1], weights), [.7, .3])


def test_mix_keeps_columns(docs):
    assert mixing.sample_mix(docs).schema == docs.schema
    assert mixing.mix_report(docs).count() == docs.count()


def test_languages(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("".join(rng.choices("abcd" if i % 2 else "wxyz", k=4)) for _ in range(30)), "ab" if i % 2 else "wx") for i in range(60)]
    docs = spark.createDataFrame([*rows, (90, None, "ab"), (91, "12", "ab"), (92, "\u0301 \u0302", "ab")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.predict_languages(docs).collect()}
    assert all(found[i] == lang for i, _, lang in rows) and found[90] == found[91] == found[92] == "und"


def test_main_text(spark):
    page = ("<header>Site</header><nav><a>Menu</a></nav><article><h1>Title</h1><p>A long &amp; full\n paragraph of text.</p>"
            "<div class='comments'><p>I disagree with all of this.</p></div><p>The end of the text.</article><footer>c</footer>")
    pages = spark.createDataFrame([(1, None, page), (2, "u", None), (3, "u", "<![odd]><script>x")], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert texts == {1: "Title A long & full paragraph of text. The end of the text.", 2: "", 3: ""}


def test_main_text_of_pages_with_misleading_names():
    """Class names say what a page has or lacks, builders call every part a widget, and tags are left open."""
    said = "A long sentence of the article, which says something that matters to its readers."
    text = " ".join([said] * 4)
    body = "".join(f"<p>{said}</p>" for _ in range(4))
    for page in (f"<div class='elementor-widget-container'>{body}</div>", f"<div class='ad-free'>{body}</div>",
                 f"<div class='site no-sidebar'><article>{body}</article><div class='sidebar'>Links</div></div>",
                 f"<article><p class='notice'>Note this.{body.replace('</p>', '')}</article>", f"<title>T</title><article>{body}</article>",
                 f"<div class='post'>{body}</div><div id='comments'>{body}{body}</div>", f"<div class='promo'><main>{body}</main></div>",
                 f"<article>{body}</article><div class='comments'><article>{body}{body}</article></div>"):
        assert main_text.main_text(f"<html><body>{page}</body></html>") == text


def test_main_text_without_article_element():
    rng = random.Random(7)
    start, rest = _sentence(rng, 25), [_sentence(rng, 25) for _ in range(3)]
    body = f"<div><p>{start}</p></div><section>{''.join(f'<p>{s}</p>' for s in rest)}</section>"
    menu, search = "<div class='menu'><a>Home</a></div>", "<form><p>Find a page</p></form>"
    expected = " ".join([start, *rest])
    assert main_text.main_text(f"<body>{menu}{search}<div>{body}</div></body>") == expected
    assert main_text.main_text(f"<body><form id='page'>{menu}<div>{body}</div></form></body>") == expected


def test_neighbours(spark):
    vectors = np.random.default_rng(5).normal(size=(60, 6)).astype(np.float32)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(70, None), (71, [0.0] * 6), (72, [float("nan")] * 6)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") < 5, 4).collect()
    for q in range(5):
        scores = vectors.astype(float) @ vectors[q].astype(float)
        best = [int(i) for i in np.lexsort((np.arange(60), -scores)) if i != q][:4]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_neighbours_of_a_small_cluster(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(scale=0.01, size=(300, 6)) + np.eye(6)[0] * np.where(np.arange(300) < 5, -1, 1)[:, None]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(rows, F.col("vec_id") < 10, 20).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(10), 20)
    few = neighbours.nearest(rows.where("vec_id < 8"), F.col("vec_id") < 8, 20).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in few} == dict.fromkeys(range(8), 7)


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (3, None, None), (4, "u", "é\r\n\r\n")], "page_id long, url string, html string")
    entries = web_archives.write_archives(pages, str(tmp_path))
    stored = web_archives.normalise(entries, str(tmp_path), web_archives.find_revisits(entries))
    rows = web_archives.read_archives(stored, str(tmp_path), lambda h, p: (int(h["X-Page-ID"]), len(p), p.decode()), "id long, size long, html string")
    assert sorted(map(tuple, rows.collect())) == [(1, 4, "same"), (2, 0, ""), (3, 0, ""), (4, 6, "é\r\n\r\n")]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (near_copies.drop_near_copies(none), language_id.predict_languages(none), mixing.mix_report(none),
                   sharding.shard_documents(none), licenses.find_licenses(none), repeated_passages.delete_repeated_passages(none)):
        assert result.count() == 0

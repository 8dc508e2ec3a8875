"""Token alignment against a comparison of all token spans with plain encoders."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from weekcast.llm import token_alignment

TEXTS = ["The licence of the licence, it's 1,234 words.", "the the the the", "Über  zwei   Räume\n\n\tund \n x", "<|endoftext|> <s> </s> <unk>",
         "　wide ﬁ ½ é é 😀👍🏽", "\x00\x7f", " ", "x" * 60, "'s 'll don't", "▁ marks are changed", "", None,
         "Words that many texts hold, with the licence.", "Words that many texts hold, with the licence."]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _spans(tokens):
    ends = [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]
    return list(zip([0, *ends], ends, strict=False))


def _expected(texts, files):
    a_model = tokenizers.Tokenizer.from_file(files[0])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    letters = token_alignment._byte_of_letter()
    found, held = [], Counter()
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False)
        b = b_model.encode(text or "")
        tokens_a = [bytes(letters[c] for c in t) for t in a.tokens]
        tokens_b = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(b_model.id_to_piece, b), strict=True)]
        if not text or not b"".join(tokens_a) == b"".join(tokens_b) == f" {text}".encode():
            found.append(None)
            continue
        at_a, at_b = _spans(tokens_a), _spans(tokens_b)
        links = [(i, j) for i, (p, q) in zip(a.ids, at_a, strict=True) for j, (r, s) in zip(b, at_b, strict=True) if p < s and r < q]
        shared = sorted({q for _, q in at_a} & {q for _, q in at_b})
        groups = ["|".join(",".join(str(i) for i, (_, end) in zip(ids, at, strict=True) if low < end <= high) for ids, at in ((a.ids, at_a), (b, at_b)))
                  for low, high in zip([0, *shared], shared, strict=False)]
        found.append((len(a.ids), len(b), groups, links))
        held.update(set(links))
    top = {i: max(n for (k, _), n in held.items() if k == i) for i, _ in held}
    return held, [(f[0], f[1], len(f[2]), len(f[3]), sum(held[k] == top[k[0]] for k in f[3]), sum(held[k] for k in f[3]),
                   hashlib.sha256(";".join(f[2]).encode()).hexdigest()) if f else (0, 0, 0, 0, 0, 0, "") for f in found]


def test_alignment_and_counts(spark, files):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, block string").repartition(3)
    held, expected = _expected(TEXTS, files)
    assert sorted(tuple(r) for r in token_alignment.align_tokens(docs, *files).collect()) == [(i, *e) for i, e in enumerate(expected)]
    counts = token_alignment.pair_counts(token_alignment.index_pairs(docs, *files)).collect()
    assert {(r.id_a, r.id_b): r.documents for r in counts} == held
    assert sum(r.links for r in counts) == sum(e[3] for e in expected)
    assert token_alignment.align_tokens(docs.limit(0), *files).collect() == []


def test_frequent_pairs_become_bits(spark, files):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'a rare word', 'word word word') as text").coalesce(1)
    rows = {r.doc_id % 3: r for r in token_alignment.align_tokens(docs, *files).collect()}
    assert rows[1].n_links == 3 and rows[1].count_sum == 9000 and rows[0].count_sum == 5000 and rows[0].n_best == 3


def test_long_texts_in_pieces(files, monkeypatch):
    pair = token_alignment.TokenPair(*(open(path, "rb").read() for path in files))
    text = " ".join(t for t in TEXTS if t and "▁" not in t) * 40
    whole = pair.encode(text)
    monkeypatch.setattr(token_alignment, "_PIECE_CHARS", 50)
    assert all((a == b).all() for a, b in zip(pair.encode(text), whole, strict=True))

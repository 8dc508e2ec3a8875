"""License texts in documents against a plain search of every block."""

from __future__ import annotations

import random
import re

import pytest

from weekcast.llm import licenses
from weekcast.llm.licenses import TEMPLATES, THRESHOLD


def _plain_search(text):
    """Phrases by place, and the notices of which some block holds enough words."""
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    phrases, notices, score = [], set(), 0.0
    for t in TEMPLATES:
        wanted, step = t.words(), t.step()
        if t.phrase:
            phrases += [(i, t.label) for i in range(len(words)) if words[i:i + len(wanted)] == wanted]
            continue
        for at in range(0, len(words), step):
            share = len(set(wanted) & set(words[at:at + 2 * step])) / len(set(wanted))
            if share >= THRESHOLD:
                notices.add(t.label)
                score = max(score, share)
    return len(words), sorted(phrases), sorted(notices), 1.0 if phrases else score


@pytest.fixture(scope="module")
def texts():
    """Invented words around each license text, whole and with a tenth of its words changed, and loose license words."""
    rng = random.Random(5)

    def filler(n):
        return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))

    out = []
    for t in TEMPLATES:
        changed = t.text.split()
        for i in rng.sample(range(len(changed)), len(changed) // 10):
            changed[i] = "zzz"
        out += [t.text, f"{filler(rng.randrange(300))} {t.text} {filler(40)}", f"{filler(rng.randrange(300))} {' '.join(changed)}"]
    known = sorted({w for t in TEMPLATES for w in t.words()})
    out += [" ".join(rng.choices(known, k=n)) for n in (5, 40, 200, 900)]
    return [*out, None, "", "!?", filler(30000) + " MIT-License " + TEMPLATES[-1].text, out[0], out[0]]


def test_equals_a_plain_search(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, [tuple(p) for p in r.phrases], r.notices, pytest.approx(r.score))
             for r in licenses.find_licenses(rows).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert _plain_search(text) == found[i], (i, text and text[:80])


def test_each_text_is_found_with_a_tenth_of_its_words_changed(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.notices for r in licenses.find_licenses(rows).collect()}
    for i, t in enumerate(TEMPLATES):
        if not t.phrase:
            assert all(t.label in found[3 * i + k] for k in range(3)), t.label

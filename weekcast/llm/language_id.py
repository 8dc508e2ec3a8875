"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is bound by
multiplying the vectors of its letters, each rotated by its place; a text is the
sum of its trigram vectors, a language the sum of its texts. The language whose
profile has the largest cosine with the text wins.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.words import packed, unpacked

DIMENSIONS = 1024
TRAINING_ROWS = 5_000
UNKNOWN = "und"
# About the cosine of two unrelated vectors: below it, a text is as far from every language as noise.
MIN_SCORE = 0.04

_LETTER_VECTORS = 4096
_GROUP_CHARS = 200_000
_GROUP_ROWS = 256
_BLOCK = 8192


@cache
def _letter_table() -> np.ndarray:
    """2 for every code point that is a letter, 1 for a combining mark, 0 for others."""
    return np.fromiter(("ML".find(unicodedata.category(chr(c))[0]) + 1 for c in range(0x110000)), dtype=np.uint8, count=0x110000)


class Encoder:
    """Turns texts into hyperdimensional vectors."""

    def __init__(self):
        signs = np.random.default_rng(3).integers(0, 2, (_LETTER_VECTORS, DIMENSIONS), dtype=np.int8) * 2 - 1
        self.places = [np.roll(signs, shift, axis=1) for shift in (2, 1, 0)]
        self.letters = _letter_table()

    def trigrams(self, text: str) -> np.ndarray:
        """Codes of all letter trigrams, with one blank (0) between and around words; none without letters."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        kinds = self.letters[points]
        if not (kinds == 2).any():
            return np.empty(0, dtype=np.int64)
        codes = np.where(kinds > 0, points % (_LETTER_VECTORS - 1) + 1, 0).astype(np.int64)
        codes = np.concatenate([[0], codes, [0]])
        codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
        return (codes[:-2] * _LETTER_VECTORS + codes[1:-1]) * _LETTER_VECTORS + codes[2:]

    def _bind(self, trigrams: np.ndarray) -> np.ndarray:
        first, second, third = self.places
        bound = first[trigrams // _LETTER_VECTORS**2] * second[trigrams // _LETTER_VECTORS % _LETTER_VECTORS]
        return (bound * third[trigrams % _LETTER_VECTORS]).astype(np.float32)

    def _bundle(self, found: list[np.ndarray]) -> np.ndarray:
        distinct, place = np.unique(np.concatenate(found), return_inverse=True)
        row = np.repeat(np.arange(len(found)), [len(f) for f in found])
        out = np.zeros((len(found), DIMENSIONS), dtype=np.float32)
        for at in range(0, len(distinct), _BLOCK):
            width = min(_BLOCK, len(distinct) - at)
            here = (place >= at) & (place < at + width)
            counts = np.bincount(row[here] * width + place[here] - at, minlength=len(found) * width)
            out += counts.reshape(len(found), width).astype(np.float32) @ self._bind(distinct[at:at + width])
        return out

    def vectors(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Unit vectors of the texts, in blocks of rows; zero where a text has no letters."""
        group: list[np.ndarray] = []
        size = 0
        for i, text in enumerate(texts):
            group.append(self.trigrams(text or ""))
            size += len(group[-1])
            if size >= _GROUP_CHARS or len(group) == _GROUP_ROWS or i == len(texts) - 1:
                bundle = self._bundle(group)
                norms = np.linalg.norm(bundle, axis=1, keepdims=True)
                yield bundle / np.maximum(norms, 1e-9)
                group, size = [], 0


def learn_profiles(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Language profiles from rows of text and lang: the names and one unit vector for each.

    At most about ``max_rows`` rows of each language are used, chosen by a hash
    of the text. Rows with a null in either column teach nothing.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.lit(max_rows) / F.col("n") * (1 << 20)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = Encoder(), {}
        for batch in batches:
            langs, at = batch.column("lang").to_pylist(), 0
            for block in encoder.vectors(batch.column("text").to_pylist()):
                for lang, vector in zip(langs[at:at + len(block)], block, strict=True):
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
                at += len(block)
        yield pa.record_batch({"lang": pa.array(list(sums), pa.string()),
                               "profile": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})

    parts = labelled.join(F.broadcast(sizes), "lang").where(share).select("text", "lang").mapInArrow(
        add_up, "lang string, profile array<double>")
    sums = (parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
            .groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda p: p["x"]).alias("profile"))
            .orderBy("lang").collect())
    profiles = np.array([r.profile for r in sums]).reshape(len(sums), DIMENSIONS)
    profiles = profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
    return [r.lang for r in sums], profiles.astype(np.float32)


def identify(texts: DataFrame, languages: list[str], profiles: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to rows with a text column.

    ``score`` is the cosine with the best profile, at least 0; the language that
    sorts first wins a tie. Texts that are null or have no letters get ``und``
    and 0, and so does every text if there are no profiles.
    """
    model = texts.sparkSession.sparkContext.broadcast((languages, profiles))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known = model.value
        encoder = Encoder()
        for batch in batches:
            found, scores = [], []
            for block in encoder.vectors(batch.column("text").to_pylist()):
                if not names:
                    found += [UNKNOWN] * len(block)
                    scores += [0.0] * len(block)
                    continue
                cosines = block @ known.T
                best = cosines.argmax(axis=1)
                found += [names[b] if v.any() else UNKNOWN for b, v in zip(best, block, strict=True)]
                scores += cosines.max(axis=1).clip(0, 1).astype(float).tolist()
            yield pa.record_batch([*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                  names=[*batch.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema)
    return texts.mapInArrow(predict, f"{fields}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that never teaches; null ids teach."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language from its whole text: (doc_id, held_out, lang_pred, score).

    The profiles come from the labelled documents that are not held out.
    """
    teachers = docs.where(~held_out(F.col("doc_id")))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify(rows, *learn_profiles(teachers)).select("doc_id", "held_out", "lang_pred", "score")


def keep_known_languages(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Drop documents without letters and those unlike every known language; columns stay as they are."""
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    known = identify(packed(docs), *profiles).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score))
    return unpacked(known, docs)

"""Find and remove benchmark passages in documents with a suffix automaton.

The words of all test items form one generalised suffix automaton. Each
document streams through it, which gives at every word the longest passage of
any item that ends there. Passages of at least ``WINDOW`` words are hits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.words import Words, hashed_words, packed, unpacked, words_of
from weekcast.session import materialize

WINDOW = 10
MAX_COVERAGE = 0.5
BLOCK_WORDS = 1_000_000

_FOUND = "struct<spans: array<struct<first: bigint, last: bigint>>, items: array<string>, n_words: bigint>"


class SuffixAutomaton:
    """All passages of several word sequences, with the items that hold them.

    An item shorter than ``window`` counts only as a whole.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int = WINDOW):
        self.window = window
        self.length, self.link, self.next = [0], [-1], [{}]
        self.ends: list[set[str]] = [set()]
        whole: list[tuple[int, int, str]] = []
        for item, words in items:
            state = 0
            for at, word in enumerate(words, 1):
                state = self._extend(state, word)
                if at >= window:
                    self.ends[state].add(item)
            if 0 < len(words) < window:
                whole.append((state, len(words), item))
        self.short: list[list[tuple[int, str]]] = [[] for _ in self.length]
        for state, size, item in whole:
            self.short[state].append((size, item))
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        for state in reversed(order):
            if self.length[self.link[state]] >= window:
                self.ends[self.link[state]] |= self.ends[state]
        self.top = list(range(len(self.length)))
        for state in order:
            up = self.link[state]
            if self.length[up] >= window:
                self.top[state] = self.top[up]
            self.short[state] = self.short[state] + self.short[up]
        self.least = min([window, *(size for _, size, _ in whole)])

    def _add(self, length: int, link: int, after: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(after)
        self.ends.append(set())
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``word`` after ``state`` alone, apart from longer passages."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: int) -> int:
        if word in self.next[state]:
            return self._split(state, word)
        new = self._add(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str] | list[str]]]:
        """Each passage found, as (first word, last word, items)."""
        state = size = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            if size >= self.window:
                yield at - size + 1, at, self.ends[self.top[state]]
            for short, item in self.short[state]:
                if short <= size:
                    yield at - short + 1, at, [item]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as separate spans in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def _known_runs(words: Words, vocabulary: np.ndarray, least: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Runs of at least ``least`` words that all occur in some item: (row, first word, ids)."""
    if not len(words.hashes) or not len(vocabulary):
        return
    ids = np.searchsorted(vocabulary, words.hashes).clip(0, len(vocabulary) - 1)
    known = vocabulary[ids] == words.hashes
    edge = np.zeros(len(ids) + 1, dtype=bool)
    edge[words.bounds] = edge[0] = edge[-1] = True
    edge[1:-1] |= known[1:] != known[:-1]
    cuts = np.flatnonzero(edge)
    long = (np.diff(cuts) >= least) & known[cuts[:-1]]
    for at, to in zip(cuts[:-1][long], cuts[1:][long], strict=True):
        row = int(np.searchsorted(words.bounds, at, "right")) - 1
        yield row, int(at - words.bounds[row]), ids[at:to]


def _scan(model, finish: Callable) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, automaton = model.value
        for batch in batches:
            texts, before = batch.column("text"), batch.column("found")
            spans: list[list] = [[] for _ in range(len(texts))]
            items: list[set] = [set() for _ in range(len(texts))]
            for i, old in enumerate(before.to_pylist() if before.null_count < len(before) else []):
                if old:
                    spans[i] = [(s["first"], s["last"]) for s in old["spans"]]
                    items[i] = set(old["items"])
            counts = np.zeros(len(texts), dtype=np.int64)
            for words in hashed_words(texts):
                counts[words.first:words.first + len(words.bounds) - 1] = np.diff(words.bounds)
                for row, at, ids in _known_runs(words, vocabulary, automaton.least):
                    for first, last, holders in automaton.matches(ids.tolist()):
                        row_spans = spans[words.first + row]
                        if row_spans and row_spans[-1][0] <= at + first <= row_spans[-1][1] + 1:
                            row_spans[-1] = row_spans[-1][0], max(at + last, row_spans[-1][1])
                        else:
                            row_spans.append((at + first, at + last))
                        items[words.first + row].update(holders)
            found = [{"spans": [{"first": a, "last": b} for a, b in merged(s)], "items": sorted(i), "n_words": int(n)}
                     for s, i, n in zip(spans, items, counts, strict=True)]
            kept = [c for c in batch.schema.names if c != "found"]
            kind = pa.struct([("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                              ("items", pa.list_(pa.string())), ("n_words", pa.int64())])
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(found, kind)], names=[*kept, "found"])
    return lambda batches: finish(scan(batches))


def _item_blocks(items: DataFrame) -> Iterator[tuple[bool, list]]:
    """The items, in blocks of about BLOCK_WORDS words at most, so that one always fits in memory.

    Each block comes with whether it is the last one.
    """
    sized = items.select("item_id", "text", F.size(words_of(F.col("text"))).alias("n")).where("n > 0")
    total = sized.agg(F.sum("n")).first()[0] or 0
    blocks = 1 + 2 * total // BLOCK_WORDS
    for block in range(blocks):
        mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        yield block == blocks - 1, [(str(r.item_id), r.text) for r in sized.where(mine).select("item_id", "text").collect()]


def find_passages(texts: DataFrame, items: DataFrame, window: int = WINDOW, finish: Callable = iter) -> DataFrame:
    """Add ``found`` to each row: hit word spans, ids of the items met and the number of words.

    ``texts`` has a text column, ``items`` item_id and text. A hit is any run of
    ``window`` item words, or a whole item of fewer. Null and empty texts have no
    words and no hits; items without words match nothing; items that share an id
    count as one. Every row stays, repeated ones too. A very large set of items
    goes through in blocks, each stored before the next one starts. ``finish``
    maps the finished record batches in the same Python task.
    """
    spark = texts.sparkSession
    out = texts.withColumn("found", F.lit(None).cast(_FOUND))
    for number, (last, block) in enumerate(_item_blocks(items)):
        if number:
            out = materialize(out)
        hashed = [w.hashes[a:b] for w in hashed_words(pa.array([t for _, t in block], pa.string()))
                  for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True)]
        vocabulary = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *hashed]))
        automaton = SuffixAutomaton([(item, np.searchsorted(vocabulary, h).tolist())
                                     for (item, _), h in zip(block, hashed, strict=True)], window)
        model = spark.sparkContext.broadcast((vocabulary, automaton))
        out = out.mapInArrow(_scan(model, finish if last else iter), out.schema)
    return out


def _hit_words() -> Column:
    return F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document its words, hit words and the items met; ``found`` semantics as in find_passages.

    ``items_sha256`` is the SHA-256 of the item ids, sorted as strings and joined by commas.
    """
    found = find_passages(docs.select("doc_id", "text"), items, window)
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), _hit_words().alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.size("found.spans") > 0).alias("contaminated"),
                        F.col("found.spans").alias("spans"))


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes from the first to the last word of each span."""
    for batch in batches:
        texts, found = batch.column("text").to_pylist(), batch.column("found").to_pylist()
        for i, hit in enumerate(found):
            if not hit["spans"]:
                continue
            raw, kept, at = texts[i].encode(), [], 0
            words = next(hashed_words(pa.array([texts[i]])))
            for span in hit["spans"]:
                kept.append(raw[at:words.starts[span["first"]]])
                at = words.ends[span["last"]]
            texts[i] = b"".join([*kept, raw[at:]]).decode()
        names = batch.schema.names
        yield pa.record_batch([pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names], names=names)


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                    max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Cut benchmark passages out of documents; drop documents that are mostly benchmark.

    A document goes if more than ``max_coverage`` of its words are hits. Else
    the hit spans go, all other characters stay, and ``n_chars``, if there is
    such a column, gives the new length. Documents without hits stay as they are.
    """
    found = find_passages(packed(docs), items, window, _cleaned)
    clean = found.where(_hit_words() <= F.col("found.n_words") * max_coverage)
    if "n_chars" in docs.columns:
        length = F.when(F.size("found.spans") > 0, F.length("text")).otherwise(F.col("rest.n_chars"))
        clean = clean.withColumn("rest", F.col("rest").withField("n_chars", length))
    return unpacked(clean, docs)

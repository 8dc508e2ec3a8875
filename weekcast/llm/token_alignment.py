"""How the tokens of two tokenizers correspond over a corpus.

Both tokenizers cut the same bytes. Tokens that share bytes are linked; places
where both cut divide a text into groups. For every pair of token ids an inverted
list says in which documents it is linked: bitmaps of documents, one for its
presence and one for each binary digit of its further links in a document. Counts
come from the bitmaps alone, and through them each pair returns its count to its
documents.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from weekcast.plans.tables import store

# Where a byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BLOCK_DOCS = 1 << 13
_BLOCK_BYTES = 1 << 22
_BITMAP_BYTES = _BLOCK_DOCS // 8
_PIECE_CHARS = 1 << 18
_ID_BITS = 24

INDEX = ("doc_id {}, block long, place int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "pair long, digit int, size int, docs binary")
_ABOUT_DOCS = ["doc_id", "block", "place", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPair:
    """The two tokenizers, with the bytes of each of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        letters, spec = _byte_of_letter(), json.loads(byte_level)
        special = {t["content"] for t in spec["added_tokens"] if t["special"]}
        ids = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.long_a, self.long_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        # Each id as text, followed by what stands after it: first inside a side, then at its end.
        self.words = [f"{i}{end}" for side, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for i in range(len(side)) for end in ends]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of both for a space and the text; None if either changes the bytes."""
        found: tuple[list, list] = [], []
        for piece in _pieces(" " + text):
            same = piece.encode()
            sides = (self.a.encode_ordinary(piece), self.bytes_a), (self.b.encode(piece[1:]), self.bytes_b)
            for side, (ids, tokens) in zip(found, sides, strict=True):
                if b"".join(map(tokens.__getitem__, ids)) != same:
                    return None
                side.append(np.array(ids, dtype=np.int32))
        return np.concatenate(found[0]), np.concatenate(found[1])


@lru_cache(maxsize=1)
def _loaded(byte_level: bytes, pieces: bytes) -> TokenPair:
    return TokenPair(byte_level, pieces)


def _pieces(text: str) -> Iterator[str]:
    """A long text cut before spaces that follow a word: both tokenizers always cut there."""
    at = 0
    while len(text) - at > _PIECE_CHARS:
        to = text.find(" ", at + _PIECE_CHARS)
        while to > 0 and text[to - 1].isspace():
            to = text.find(" ", to + 1)
        if to < 0:
            break
        yield text[at:to]
        at = to
    yield text[at:]


def _aligned(pair: TokenPair, encoded: list[tuple[np.ndarray, np.ndarray]]):
    """Per text its numbers of tokens, groups and links and its digest; then text and pair of every link."""
    a, b = (np.concatenate(side).astype(np.int64) for side in zip(*encoded, strict=True))
    n_a, n_b = (np.array([len(ids) for ids in side]) for side in zip(*encoded, strict=True))
    ends_a, ends_b = np.cumsum(pair.long_a[a]), np.cumsum(pair.long_b[b])
    to_a, to_b = np.cumsum(n_a), np.cumsum(n_b)
    text_ends = ends_a[to_a - 1]
    cuts = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    again = np.append(False, cuts[1:] == cuts[:-1])
    shared, cuts = cuts[again], cuts[~again]

    # Between two neighbouring cuts lies exactly one token of each side: those two are linked.
    pairs = a[np.searchsorted(ends_a, cuts)] << _ID_BITS | b[np.searchsorted(ends_b, cuts)]
    texts = np.searchsorted(text_ends, cuts)
    n_links = np.bincount(texts, minlength=len(encoded))
    n_groups = np.diff(np.searchsorted(shared, text_ends, "right"), prepend=0)

    group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in (group_a, group_b))
    words = np.concatenate([2 * a + last_a, 2 * (len(pair.bytes_a) + b) + last_b])[order]
    digests = []
    for at, to in zip(np.append(0, to_a + to_b), to_a + to_b, strict=False):
        groups = "".join(map(pair.words.__getitem__, words[at:to].tolist()))
        digests.append(hashlib.sha256(groups[:-1].encode()).hexdigest())
    return n_a, n_b, n_groups, n_links, digests, texts, pairs


def _bitmaps(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The documents of each key: (first row of each key, number of documents, bitmaps).

    Rows are sorted. Few documents are stored as 16-bit numbers, many as bits.
    """
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(first, len(keys)))
    dense = 2 * sizes >= _BITMAP_BYTES
    ends = np.cumsum(np.where(dense, _BITMAP_BYTES, 2 * sizes))
    starts = np.append(0, ends[:-1])
    data = np.zeros(ends[-1], dtype=np.uint8)
    of_row, in_key = np.repeat(np.arange(len(first)), sizes), np.arange(len(keys)) - np.repeat(first, sizes)
    few = ~dense[of_row]
    at = starts[of_row[few]] + 2 * in_key[few]
    data[at], data[at + 1] = docs[few] & 255, docs[few] >> 8
    np.bitwise_or.at(data, starts[of_row[~few]] + (docs[~few] >> 3), (1 << (docs[~few] & 7)).astype(np.uint8))
    offsets = np.append(0, ends).astype(np.int32)
    return first, sizes, pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _members(docs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every document of the bitmaps: (row of its bitmap, place of the document)."""
    offsets = np.frombuffer(docs.buffers()[1], dtype=np.int32)[docs.offset:docs.offset + len(docs) + 1].astype(np.int64)
    data, sizes = np.frombuffer(docs.buffers()[2], dtype=np.uint8), np.diff(offsets)
    dense = np.flatnonzero(sizes == _BITMAP_BYTES)
    few = np.flatnonzero(sizes < _BITMAP_BYTES)
    rows = np.repeat(few, sizes[few] // 2)
    before = np.cumsum(sizes[few] // 2) - sizes[few] // 2
    at = np.repeat(offsets[few] - 2 * before, sizes[few] // 2) + 2 * np.arange(len(rows))
    places = data[at].astype(np.int64) | data[at + 1].astype(np.int64) << 8
    bits = np.unpackbits(data[offsets[dense][:, None] + np.arange(_BITMAP_BYTES)], axis=1, bitorder="little")
    many, bit = np.nonzero(bits)
    return np.concatenate([rows, dense[many]]), np.concatenate([places, bit])


def _index_block(pair: TokenPair, ids: pa.Array, texts: list[str | None], block: int) -> Iterator[dict]:
    """Columns of the documents of a block, then of its bitmaps."""
    encoded = [pair.encode(t) if t else None for t in texts]
    valid = np.array([i for i, e in enumerate(encoded) if e], dtype=np.int64)
    counts, digests = np.zeros((4, len(texts)), dtype=np.int64), np.full(len(texts), "", dtype=object)
    bitmaps = None
    if len(valid):
        *found, hashed, of_text, pairs = _aligned(pair, [encoded[i] for i in valid])
        counts[:, valid], digests[valid] = found, hashed
        keys, times = np.unique(pairs * _BLOCK_DOCS + valid[of_text], return_counts=True)
        planes = [(0, keys)]
        for digit in range(int(times.max() - 1).bit_length()):
            planes.append((digit + 1, keys[(times - 1) >> digit & 1 == 1]))
        bitmaps = []
        for digit, rows in filter(lambda plane: len(plane[1]), planes):
            first, sizes, docs = _bitmaps(rows // _BLOCK_DOCS, rows % _BLOCK_DOCS)
            bitmaps.append({"pair": rows[first] // _BLOCK_DOCS, "digit": np.full(len(first), digit), "size": sizes, "docs": docs,
                            "block": np.full(len(first), block)})
    yield {"doc_id": ids, "block": np.full(len(texts), block), "place": np.arange(len(texts)),
           **dict(zip(_ABOUT_DOCS[3:7], counts, strict=True)), "groups_sha256": pa.array(digests, pa.string())}
    yield from bitmaps or []


def index_pairs(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Documents with their numbers of tokens, and the bitmaps of all pairs, as one stored table.

    The bitmaps of a block of documents have a row for each pair linked there
    (``digit`` 0), and one for each binary digit of its further links.
    """
    files = docs.sparkSession.sparkContext.broadcast(tuple(open(path, "rb").read() for path in (byte_level, pieces)))
    schema = docs.sparkSession.createDataFrame([], INDEX.format(docs.schema["doc_id"].dataType.simpleString())).schema
    fields = to_arrow_schema(schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:
                limit = (ends[at - 1] if at else 0) + _BLOCK_BYTES
                to = min(at + _BLOCK_DOCS, max(at + 1, int(np.searchsorted(ends, limit, "right"))))
                part = batch.slice(at, to - at)
                for columns in _index_block(_loaded(*files.value), part.column("doc_id"), part.column("text").to_pylist(), block):
                    rows = len(columns["block"])
                    yield pa.record_batch([pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(rows, f.type)
                                           for f in fields], schema=fields)
                at, block = to, block + 1

    return store(docs.sparkSession, docs.select("doc_id", "text").mapInArrow(index, schema), "token_pairs")


def _links() -> Column:
    """How many links of a pair each document of a bitmap stands for."""
    return F.when(F.col("digit") == 0, 1).otherwise(F.expr("shiftleft(1L, digit - 1)"))


def pair_counts(index: DataFrame) -> DataFrame:
    """Every pair of linked ids: (pair, id_a, id_b, documents, links, best).

    ``documents`` hold it, ``links`` counts all places, and ``best`` says that no
    other pair of ``id_a`` is in more documents.
    """
    counts = index.where("pair is not null").groupBy("pair").agg(
        F.sum(F.when(F.col("digit") == 0, F.col("size"))).alias("documents"), F.sum(F.col("size") * _links()).alias("links"))
    ids = counts.select("pair", F.shiftright("pair", _ID_BITS).alias("id_a"), F.col("pair").bitwiseAND((1 << _ID_BITS) - 1).alias("id_b"),
                        "documents", "links")
    return ids.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("id_a")))


def _returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up for each document what its pairs return; the rows of a block follow each other."""
    def totals() -> pa.RecordBatch:
        held = np.flatnonzero(count_sum)
        return pa.record_batch({"block": np.full(len(held), current), "place": held.astype(np.int32),
                                "n_best": n_best[held], "count_sum": count_sum[held]})

    current, n_best, count_sum = None, np.zeros(_BLOCK_DOCS, dtype=np.int64), np.zeros(_BLOCK_DOCS, dtype=np.int64)
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])) if len(blocks) else []
        for at, to in zip(starts, np.append(starts[1:], len(blocks)), strict=True):
            if current is not None and current != blocks[at]:
                yield totals()
                n_best[:], count_sum[:] = 0, 0
            current, part = blocks[at], batch.slice(at, to - at)
            rows, places = _members(part.column("docs"))
            for total, name in ((n_best, "best"), (count_sum, "documents")):
                np.add.at(total, places, part.column(name).to_numpy()[rows])
    if current is not None:
        yield totals()


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of every document correspond: one row per row of ``docs``.

    ``byte_level`` is the path of a byte-level BPE in JSON, ``pieces`` that of a
    SentencePiece model. Both encode a space and the text. ``n_groups`` counts the
    smallest groups of tokens with the same bytes, ``groups_sha256`` is the digest of
    their ids. ``n_links`` counts pairs of tokens that share bytes. ``count_sum`` adds
    up, over the links, how many documents hold the same pair of ids; ``n_best``
    counts the links whose pair is in the most documents among those of its first id.

    A text that is null, empty, or changed by a tokenizer has no tokens: its numbers
    are 0 and its digest is empty. Long texts are encoded in pieces, with the same
    result. Repeated rows count as documents of their own; rows without doc_id stay.
    Other columns are not read; an empty table gives an empty result.
    """
    index = index_pairs(docs, byte_level, pieces)
    postings = index.where("pair is not null").join(pair_counts(index).select("pair", "documents", "best"), "pair").select(
        "block", "docs", (F.col("documents") * _links()).alias("documents"), F.when(F.col("best"), _links()).otherwise(0).cast("long").alias("best"))
    scores = (postings.repartition("block").sortWithinPartitions("block")
              .mapInArrow(_returned, "block long, place int, n_best long, count_sum long"))
    return index.where("pair is null").join(scores, ["block", "place"], "left").fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

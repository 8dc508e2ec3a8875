"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. The cheapest edits that restore this form are found while
the turns of each conversation pass by in order: the state kept between two
turns is one path for each role that the repaired conversation may end with.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, REROLE, INSERT, CUT_OFF = 4, 3, 3, 3

BLANKS = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
# The role initials that may follow the last one; nothing stands before the first turn.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_PLACES = {last: i for i, last in enumerate(_FOLLOWS)}
_COMPLETE = ("", "a")
# One insertion and one deletion at most lead from any path to the future of any other.
_HOPELESS = INSERT + DELETE

_MEMORY_BYTES = 1 << 22
_READ_TURNS = 1 << 16

REPAIR_SCHEMA = ("conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                 "cost long, audit string, repaired_sha256 string")


class Step(NamedTuple):
    """How a path was prolonged; of two steps to one role, the smaller is better.

    ``rank`` is the place of the path before it among all paths in the order of
    their edits as text, ``before`` that path's last role.
    """

    cost: int
    rank: int
    edits: str
    before: str


# The last role of each path and its cost, in the order of their edits as text.
Paths = tuple[tuple[str, int], ...]
START: Paths = (("", 0),)


def _offer(steps: dict[str, Step], last: str, step: Step) -> None:
    steps[last] = min(step, steps.get(last, step))


def _with_insertions(paths: Paths) -> dict[str, Step]:
    """Every path as it is, or with up to two empty turns added if that is better."""
    steps = {last: Step(cost, rank, "", last) for rank, (last, cost) in enumerate(paths)}
    for _ in range(2):
        for last, step in list(steps.items()):
            for role in _FOLLOWS[last]:
                if role in ROLES:
                    _offer(steps, role, step._replace(cost=step.cost + INSERT, edits=step.edits + "I"))
    return steps


@lru_cache(maxsize=1 << 16)
def next_paths(paths: Paths, initial: str, usable: bool, cut_off: bool) -> tuple[int, Paths, tuple[Step, ...]]:
    """The best paths after one more turn: (cost common to all, paths, their last steps).

    Costs are relative to the cheapest path, so that few different inputs occur
    and nearly every turn is answered from the cache.
    """
    found: dict[str, Step] = {}
    rest = CUT_OFF if cut_off else 0
    for last, step in _with_insertions(paths).items():
        options = [(last, DELETE, "D")]
        if usable:
            options += [(role, rest, "K") for role in _FOLLOWS[last] if role == initial]
            options += [(role, rest + REROLE, "R") for role in _FOLLOWS[last] if role in ROLES]
        for role, cost, edit in options:
            _offer(found, role, step._replace(cost=step.cost + cost, edits=step.edits + edit))
    least = min(step.cost for step in found.values())
    kept = sorted((step.rank, step.edits, last) for last, step in found.items() if step.cost <= least + _HOPELESS)
    return least, tuple((last, found[last].cost - least) for *_, last in kept), tuple(found[last] for *_, last in kept)


def last_step(paths: Paths) -> Step:
    """What completes the conversation in the best way."""
    ends = _with_insertions(paths)
    return min(ends[last] for last in _COMPLETE if last in ends)


class Backpointers:
    """The steps of all paths, a byte for each; those of a giant conversation spill to a file private to the task."""

    _EDITS = [i * "I" + e for i in range(3) for e in "DKR"]
    _CODES = {e: i for i, e in enumerate(_EDITS)}

    def __init__(self) -> None:
        self._file = tempfile.SpooledTemporaryFile(_MEMORY_BYTES)
        self._turns = 0

    def add(self, paths: Paths, steps: tuple[Step, ...]) -> None:
        entry = bytearray(len(_FOLLOWS))
        for (last, _), step in zip(paths, steps, strict=True):
            entry[_PLACES[last]] = _PLACES[step.before] * len(self._EDITS) + self._CODES[step.edits]
        self._file.write(entry)
        self._turns += 1

    def audit(self, last: str) -> str:
        """All edits of the path that ends with ``last``, read from the end."""
        width, at, place, parts = len(_FOLLOWS), self._turns, _PLACES[last], []
        while at:
            first = max(0, at - _READ_TURNS)
            self._file.seek(first * width)
            entries = self._file.read((at - first) * width)
            edits = []
            for i in range(at - first - 1, -1, -1):
                place, code = divmod(entries[i * width + place], len(self._EDITS))
                edits.append(self._EDITS[code])
            parts.append("".join(reversed(edits)))
            at = first
        self._file.close()
        return "".join(reversed(parts))


class Conversation:
    """What is known of one conversation after the turns seen so far."""

    def __init__(self, conv_id):
        self.conv_id, self.counts = conv_id, {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.cost, self.paths, self.hashes, self.pointers = 0, START, {"": hashlib.sha256()}, Backpointers()
        self.first_turn = self.turn = self.initial = None
        self.distinct_turns = 0

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        if turn is not None and turn != self.turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.turn, self.distinct_turns = turn, self.distinct_turns + 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = initial
        end = text.rstrip(BLANKS)[-1:]
        fault = "blank" if not end else "duplicate" if again else "truncated" if end not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        cost, self.paths, steps = next_paths(self.paths, initial, fault in (None, "truncated"), fault == "truncated")
        self.cost += cost
        self.pointers.add(self.paths, steps)
        said = f":{text}".encode()
        self.hashes = {last: self._hashed(last, step, role, said) for (last, _), step in zip(self.paths, steps, strict=True)}

    def _hashed(self, last: str, step: Step, role: str = "", said: bytes = b""):
        """The digest of a prolonged path: a line for every turn that it keeps or inserts."""
        digest, before = self.hashes[step.before].copy(), step.before
        for edit in step.edits:
            if edit != "D":
                line_end = b"\n" if before else b""
                before = last if edit in "KR" else _FOLLOWS[before][-1]
                digest.update(line_end + (role if edit == "K" else ROLES[before]).encode() + (b":" if edit == "I" else said))
        return digest

    def report(self) -> tuple:
        step = last_step(self.paths)
        gaps = self.turn - self.first_turn + 1 - self.distinct_turns if self.distinct_turns else 0
        return (self.conv_id, gaps, *self.counts.values(), self.cost + step.cost, self.pointers.audit(step.before) + step.edits,
                self._hashed("", step).hexdigest())


def _ordered() -> list[Column]:
    return [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair, one row per conv_id.

    ``gaps`` counts missing turn numbers. A turn is ``blank``, a ``duplicate``
    of an earlier role and text, or ``truncated`` (no ``.``, ``!`` or ``?`` at its
    end); its first fault counts. ``illegal`` counts neighbours whose roles don't
    follow each other. ``audit`` names the edits in order: Keep (free), Rerole to
    user or assistant (3), Delete (4; the only way for blank and duplicate turns)
    and Insert an empty turn (3); a truncated turn that stays adds 3. Of equally
    cheap repairs the first in the alphabet is taken. ``repaired_sha256`` is the
    digest of the repaired ``role:text`` lines.

    Turns are taken by number, those without one first, ties by role and text.
    Null roles and texts count as empty; a role without an initial can't be kept;
    repeated rows are duplicates. Rows without conv_id form a conversation of
    their own. Other columns are not read; no rows give an empty result. A
    conversation passes through one task turn by turn, so that its length is not
    bound by memory; only its audit is held whole.
    """
    same = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy(F.asc_nulls_first("turn"))
    turns = (_turns(conversations).repartition("conv_id").withColumn("again", F.row_number().over(same) > 1)
             .sortWithinPartitions("conv_id", *_ordered(), "again"))
    schema = REPAIR_SCHEMA.format(conversations.schema["conv_id"].dataType.simpleString())
    names = [part.split()[0] for part in schema.split(", ")]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: Conversation | None = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.report())
                    current = Conversation(conv_id)
                current.add(*turn)
            if done:
                yield _batch(done)
        if current:
            yield _batch([current.report()])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column) if i else pa.array(column, id_type) for i, column in enumerate(zip(*rows, strict=True))],
                               names=names)

    id_type = pa.string() if "string" in schema.split(",")[0] else pa.int64()
    return turns.mapInArrow(repair, schema)


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: (conv_id, turn, role, text), turns numbered from 0.

    ``repairs`` comes from ``plan_repairs`` over the same rows. Inserted turns have
    an empty text, to be written anew.
    """
    by_place = Window.partitionBy("conv_id").orderBy(*_ordered())
    placed = _turns(conversations).withColumn("place", F.row_number().over(by_place) - 1)
    steps = repairs.select(F.col("conv_id").alias("repaired"),
                           F.posexplode(F.regexp_extract_all("audit", F.lit("I*[DKR]|I+$"), F.lit(0))).alias("at", "edits"))
    edited = steps.join(placed, steps.repaired.eqNullSafe(placed.conv_id) & (steps["at"] == placed.place), "left")
    each = edited.select("repaired", "at", "role", "text", F.posexplode(F.regexp_extract_all("edits", F.lit("."), F.lit(0))).alias("nth", "edit"))
    order = Window.partitionBy("repaired").orderBy("at", "nth")
    turns = each.where("edit != 'D'").withColumn("turn", F.row_number().over(order) - 1)
    opening = F.first(F.when((F.col("edit") == "K") & F.col("role").startswith("s"), 1).otherwise(0)).over(order)
    partner = F.when((F.col("turn") - opening) % 2 == 0, ROLES["u"]).otherwise(ROLES["a"])
    return turns.select(F.col("repaired").alias("conv_id"), "turn", F.when(F.col("edit") == "K", F.col("role")).otherwise(partner).alias("role"),
                        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))

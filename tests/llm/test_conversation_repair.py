"""Conversation repair against a search over all edits; the turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from pyspark.sql import functions as F

from weekcast.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, edits string"
ROLES = {"u": "user", "a": "assistant"}


def _faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def _cheapest(turns):
    """(cost, audit, digest): partial repairs in the order of cost and audit, until one is complete."""
    faults, heap, done = _faults(turns), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        options = [(3, "I", 0, r, f"{name}:") for r, name in ROLES.items()]
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, lines))
            if faults[at] in ("", "truncated"):
                extra = 3 if faults[at] else 0
                options += [(extra + 3, "R", 1, r, f"{name}:{text}") for r, name in ROLES.items()]
                options += [(extra, "K", 1, role[:1], f"{role}:{text}")] if role else []
        for price, edit, used, initial, line in options:
            if re.fullmatch("s?(ua)*u?", roles + initial):
                heapq.heappush(heap, (cost + price, audit + edit, at + used, roles + initial, (*lines, line)))


def _random_turns(count):
    rng = random.Random(1)
    return [(c, rng.choice([t, t, t + 3, None]), rng.choice(["user", "assistant", "system", "tool", None]),
             rng.choice(["hi.", "ho", " \t", "a? ", "b!", None]), "x") for c in range(count) for t in range(rng.randrange(1, 10))]


def test_random_conversations(spark):
    rows = _random_turns(200)
    turns = spark.createDataFrame(rows, SCHEMA)
    repairs = repair.plan_repairs(turns)
    found = {r.conv_id: r for r in repairs.collect()}
    assert len(found) == 200
    for c, got in found.items():
        mine = sorted((-1 if t is None else t, role or "", text or "") for k, t, role, text, _ in rows if k == c)
        assert (got.cost, got.audit, got.repaired_sha256) == _cheapest(mine)
        assert [got.blank, got.duplicate, got.truncated] == [_faults(mine).count(f) for f in ("blank", "duplicate", "truncated")]
        assert got.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(mine, mine[1:], strict=False))
        numbers = {t for t, _, _ in mine if t >= 0}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
    lines = F.concat_ws(":", "role", "text")
    texts = repair.repaired_turns(turns, repairs).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", lines.alias("line")))).alias("t"))
    digests = {r.conv_id: r.d for r in texts.select("conv_id", F.sha2(F.array_join("t.line", "\n"), 256).alias("d")).collect()}
    empty = hashlib.sha256().hexdigest()
    assert {c: digests.get(c, empty) for c in found} == {c: r.repaired_sha256 for c, r in found.items()}


def test_giant_conversation_spills(spark, monkeypatch):
    monkeypatch.setattr(repair, "_MEMORY_BYTES", 64)
    monkeypatch.setattr(repair, "_READ_TURNS", 7)
    pointers, cost, paths = repair.Backpointers(), 0, repair.START
    for _ in range(500):
        more, paths, steps = repair.next_paths(paths, "t", True, False)
        cost += more
        pointers.add(paths, steps)
    end = repair.last_step(paths)
    assert cost + end.cost == 1500 and pointers.audit(end.before) + end.edits == "R" * 500


def test_odd_rows(spark):
    rows = [(None, 1, "user", "Who?", "a"), (1, 0, "user", "x" * 3_000_000, "b"), (1, 1, "assistant", "Ä.\n", "c")]
    found = {r.conv_id: r for r in repair.plan_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[None].audit == "KI" and found[1].audit == "KK" and found[1].cost == 3
    assert repair.plan_repairs(spark.createDataFrame([], SCHEMA)).collect() == []

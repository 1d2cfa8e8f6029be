"""Repair of conversations against a plain search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from fleetwatch.llm.turn_repair import plan_repairs, repair, repair_digests, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, plan string"


def searched(turns: str) -> tuple[int, str]:
    """Cheapest cost and least audit by a search over turns left and last role written."""
    follows, heap, seen = {"": "u", "s": "u", "u": "a", "a": "u"}, [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        role = follows[last] if last in follows else None
        if last == "end":
            return cost, audit
        if at == len(turns):
            if last in ("", "a"):
                heapq.heappush(heap, (cost, audit, at, "end"))
        else:
            turn = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last))
            if turn != "-":
                extra = 3 if turn.isupper() else 0
                same = turn.lower() == role
                heapq.heappush(heap, (cost + extra + (0 if same else 3), audit + ("K" if same else "R"), at + 1, role))
                if turn.lower() == "s" and not last:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, "s"))
        heapq.heappush(heap, (cost + 3, audit + "I", at, role))


def test_repairs_are_cheapest_and_least():
    draw = random.Random(3)
    for i in range(1500):
        size = draw.choice([0, 1, 2, 3, 4, 5, 6, 8, 15, 16, 17, 33, 50])
        noise = draw.choice([0.1, 0.3, 1])
        turns = "".join(draw.choice("suaxSUAX-") if draw.random() < noise else "ua"[j % 2] for j in range(size))
        assert repair(turns) == searched(turns), turns


def test_faults_edits_and_texts(spark):
    rows = [(1, 4, "user", "And then?", ""), (1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hi!", ""), (1, 1, "user", "Hi!", ""),
            (1, 2, "assistant", "Hello, what", ""), (None, None, None, None, None), (2, 7, "tool", "42.", ""), (2, None, "user", "\t \n", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = plan_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {1: (1, 0, 1, 1, 1, 10, "KKDKKI"), None: (0, 1, 0, 0, 0, 4, "D"), 2: (0, 1, 0, 0, 1, 8, "DD")}
    texts = sorted((r.conv_id, r.place, r.role, r.text) for r in repaired_turns(turns, plans).collect())
    assert texts == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello, what"), (1, 3, "user", "And then?"), (1, 4, "assistant", "")]
    digests = {r.conv_id: r.repaired_sha256 for r in repair_digests(turns, plans).collect()}
    assert digests[1] == hashlib.sha256("\n".join(f"{role}:{text}" for _, _, role, text in texts).encode()).hexdigest()
    assert digests[2] == digests[None] == hashlib.sha256(b"").hexdigest()


def test_one_long_conversation_and_no_conversation(spark):
    rows = [(1, i, "ua"[i % 2], f"{i}." if i % 50 else "", "") for i in range(5000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    (plan,) = plan_repairs(turns).collect()
    assert (plan.cost, plan.audit) == searched("".join(role if text else "-" for _, _, role, text, _ in rows))
    assert repair_digests(turns.limit(0), plan_repairs(turns.limit(0))).collect() == []

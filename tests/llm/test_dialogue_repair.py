"""Repairs of conversations against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from growthwatch.llm import dialogue_repair

ROLES = ["system", "user", "assistant", "tool", "user", "assistant"]
TEXTS = ["Yes.", "No!", "half", "", " \t", "Why? ", "Well.", "And", "So.", "Then."]


def expected(turns: list[tuple]) -> tuple:
    """Counts, cost, edits and digest by a search over all edits in order of cost, then of their letters."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))
    seen, faults = set(), []
    for _, role, text in turns:
        text = text or ""
        last = re.search(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z", text)
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last[1] in ".!?" else "truncated")
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, audit, at, roles, kept = heapq.heappop(waiting)
        if (at, roles[-1:]) in done and roles:
            continue
        done.add((at, roles[-1:]))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            break
        new = {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]]
        for role, name in (("u", "user"), ("a", "assistant")):
            if role in new:
                heapq.heappush(waiting, (cost + 2, audit + "I", at, roles + role, (*kept, f"{name}:")))
                if at < len(turns) and faults[at] not in ("blank", "duplicate"):
                    heapq.heappush(waiting, (cost + 2 + (faults[at] == "truncated"), audit + "R", at + 1, roles + role, (*kept, f"{name}:{turns[at][2]}")))
        if at < len(turns):
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, roles, kept))
            role = (turns[at][1] or "")[:1]
            if faults[at] not in ("blank", "duplicate") and role and role in new:
                heapq.heappush(waiting, (cost + (faults[at] == "truncated"), audit + "K", at + 1, roles + role, (*kept, f"{turns[at][1]}:{turns[at][2]}")))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [(role or "")[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def found(spark, turns: list[tuple]) -> dict:
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, step string")
    return {row[0]: tuple(row[1:]) for row in dialogue_repair.reports(dialogue_repair.repair(rows)).collect()}


def test_repairs_equal_exhaustive_search(spark):
    pick = random.Random(5)
    talks = {None: [(0, "user", "Alone.")], -1: [(None, None, None), (None, "user", "a"), (2, "user", "a")]}
    talks |= {n: [(pick.choice([turn, turn, turn + 1, None]), pick.choice(ROLES), pick.choice(TEXTS)) for turn in range(pick.randrange(1, 9))] for n in range(300)}
    turns = [(talk, *turn, "extra") for talk, rows in talks.items() for turn in rows]
    assert found(spark, turns) == {talk: expected(rows) for talk, rows in talks.items()}


def test_long_conversation_over_many_tasks(spark):
    pick = random.Random(6)
    long = [(turn, pick.choice(ROLES[1:3]) if turn % 7 == 0 else ROLES[1 + turn % 2], f"Number {turn}.") for turn in range(5000)]
    turns = [(1, *turn, None) for turn in long] + [(n, 0, "user", "Short.", None) for n in (0, 2)]
    result = found(spark, turns)
    assert result[1] == expected(long) and result[0] == result[2] == expected([(0, "user", "Short.")])


def test_no_turns_give_no_repairs(spark):
    assert found(spark, []) == {}

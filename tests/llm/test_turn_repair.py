"""Repairs of small conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from cabflow.llm.turn_repair import repair_conversations, repair_digests

SCHEMA = "conv_id long, turn long, role string, text string, report string"


def _expected(rows: list[tuple]) -> tuple:
    """The report, audit and text of one conversation by trying every edit."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    faults, seen = [], set()
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    # all ways to repair the first k rows: (edits, roles) with their cost and text
    found = {("", ""): (0, ())}
    for at in range(len(rows) + 1):
        for _ in range(2):
            for (edits, roles), (cost, said) in list(found.items()):
                for role in ("user", "assistant"):
                    found.setdefault((edits + "I", roles + role[0]), (cost + 2, (*said, f"{role}:")))
        found = {k: v for k, v in found.items() if re.fullmatch(r"(s?(ua)*u?)?", k[1])}
        if at == len(rows):
            break
        _, role, text = rows[at]
        after = {}
        for (edits, roles), (cost, said) in found.items():
            after[edits + "D", roles] = (cost + 3, said)
            if faults[at] in ("blank", "duplicate"):
                continue
            extra = faults[at] == "truncated"
            after[edits + "K", roles + (role[:1] or "-")] = (cost + extra, (*said, f"{role}:{text}"))
            for new in ("user", "assistant"):
                after.setdefault((edits + "R", roles + new[0]), (cost + 2 + extra, (*said, f"{new}:{text}")))
        least = min(cost for cost, _ in after.values())
        found = {k: v for k, v in after.items() if v[0] <= least + 8}
    sound = [(cost, edits, said) for (edits, roles), (cost, said) in found.items() if re.fullmatch(r"(s?(ua)+)?", roles)]
    cost, edits, said = min(sound)
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(said).encode()).hexdigest()


def _conversations(seed: int, number: int) -> list[tuple]:
    """Made-up conversations with every fault, null turns and ties."""
    pick = random.Random(seed)
    rows = []
    for conv in range(number):
        for turn in range(pick.randint(1, 6)):
            role = pick.choice(["user", "assistant"] * 3 + ["system", "tool", ""])
            text = pick.choice(["Yes.", "No!", "and then", " \n", "", "Why? ", f"Part {turn}."])
            rows.append((conv, pick.choice([turn, turn, turn, None, turn + 2]), role, text, "kept out"))
    return rows


def test_repairs_equal_trying_every_edit(spark):
    rows = _conversations(3, 150)
    by_id = defaultdict(list)
    for conv, *row, _ in rows:
        by_id[conv].append(tuple(row))
    found = {r[0]: tuple(r)[1:] for r in repair_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {conv: _expected(turns) for conv, turns in by_id.items()}


def test_spilled_conversations_are_repaired_alike(spark):
    turns = spark.createDataFrame(_conversations(4, 30), SCHEMA)
    whole, spilled = repair_conversations(turns), repair_conversations(turns, spill_bytes=150)
    assert sorted(map(str, whole.collect())) == sorted(map(str, spilled.collect()))


def test_nulls_and_empty_tables(spark):
    rows = [(None, None, None, None, None), (None, 1, "user", "Hello.", None), (1, 1, "assistant", "Hi" * 100_000, None)]
    found = {r.conv_id: (r.audit, r.cost, r.blank, r.truncated) for r in repair_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {None: ("DKI", 5, 1, 0), 1: ("D", 3, 0, 1)}
    assert repair_digests(spark.createDataFrame([], SCHEMA)).count() == 0

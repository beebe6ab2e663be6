"""Repair the turn structure of damaged conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user's and
an assistant's turn. Each turn can be kept (K), given the other role (R) or
deleted (D), and an empty turn can be inserted (I) anywhere. The conversations'
turns stream through a task in order. What is carried from turn to turn is, for
each state that a repaired conversation can be in, the least cost so far and how
the edits that lead there compare with those of the other states. Each turn
leaves one number that tells where each state came from; following these back
from the end gives the edits.

Turns and back pointers wait in memory for the end of their conversation. Those of
a giant conversation are written to the shared folder meanwhile, piece by piece.
"""

from __future__ import annotations

import hashlib
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.session import run_dir
from cabflow.sources.objects import Store

SPACES = " \t\n\x0b\f\r"
RETYPE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
BLANK, REPEATED, CUT = 1, 2, 3  # faults of a turn; 0: none

# What a repaired conversation ends in: nothing yet, a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_EDITS = ("K", "R", "D", "IK", "IR", "ID")  # up to one insertion before a turn helps


@lru_cache(maxsize=1 << 16)
def step(costs: tuple, order: tuple, initial: str, fault: int) -> tuple[int, tuple, tuple, int]:
    """Take one turn: from each state's cost (None: out of reach) and the order of
    the states' edits to the new ones.

    Costs are relative to the least, whose increase comes first. Last comes the
    back pointer: a byte for each state, its former state and the edits.
    """
    best: dict[int, tuple] = {}
    for before, cost in enumerate(costs):
        if cost is None:
            continue
        for code, edits in enumerate(_EDITS):
            state, price = (_NEXT[before], cost + INSERT) if edits[0] == "I" else (before, cost)
            if edits[-1] == "D":
                price += DELETE
            elif fault in (BLANK, REPEATED):
                continue
            else:
                price += TRUNCATED * (fault == CUT)
                if edits[-1] == "R":
                    state, price = _NEXT[state], price + RETYPE
                elif (state, initial) in _KEPT:
                    state = _KEPT[state, initial]
                else:
                    continue
            found = (price, order[before], edits, before << 3 | code)
            best[state] = min(best.get(state, found), found)
    least = min(b[0] for b in best.values())
    ranked = sorted(best, key=lambda s: best[s][1:3])
    return (
        least,
        tuple(best[s][0] - least if s in best else None for s in range(4)),
        tuple(ranked.index(s) if s in best else 4 for s in range(4)),
        sum(best[s][3] << 8 * s for s in best),
    )


class _Conversation:
    """Turns of one conversation and what the repair carries from turn to turn."""

    def __init__(self, conv_id: int | None, spill: Store, limit: int):
        self.conv_id, self.spill, self.limit = conv_id, spill, limit
        self.costs, self.order, self.cost = (0, None, None, None), (0, 4, 4, 4), 0
        self.faults, self.illegal, self.last = [0, 0, 0, 0], 0, None
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.rows: list[tuple[str, str]] = []
        self.back = array("I")
        self.size, self.spilled = 0, []

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        initial = role[:1]
        more, self.costs, self.order, back = step(self.costs, self.order, initial, fault)
        self.cost += more
        self.faults[fault] += 1
        self.illegal += self.last is not None and self.last + initial not in ("su", "ua", "au")
        self.last = initial
        if turn is not None and turn != self.last_turn:
            self.turns, self.last_turn = self.turns + 1, turn
            self.first_turn = turn if self.first_turn is None else self.first_turn
        self.rows.append((role, text))
        self.back.append(back)
        self.size += len(role) + len(text) + 100
        if self.size > self.limit:
            self._spill()

    def _spill(self) -> None:
        piece = pa.record_batch([pa.array(c, pa.string()) for c in zip(*self.rows)] + [pa.array(self.back, pa.uint32())], names=["role", "text", "back"])
        name = uuid.uuid4().hex
        with pa.BufferOutputStream() as out:
            with pa.ipc.new_stream(out, piece.schema) as writer:
                writer.write_batch(piece)
            self.spill.put(name, [out.getvalue()])
        self.spilled.append(name)
        self.rows, self.back, self.size = [], array("I"), 0

    def _piece(self, name: str, columns: list[str]) -> list[list]:
        with self.spill.files.open_input_file(f"{self.spill.base}/{name}") as file:
            batch = pa.ipc.open_stream(file).read_next_batch()
        return [batch.column(c).to_pylist() for c in columns]

    def _edits(self) -> tuple[list[bytes], str]:
        """Codes of the cheapest edits for each piece of turns, and what is inserted at the end."""
        ends = {START: (0, ""), ASSISTANT: (0, ""), USER: (INSERT, "I"), SYSTEM: (2 * INSERT, "II")}
        cost, _, end, state = min((self.costs[s] + more, self.order[s], end, s) for s, (more, end) in ends.items() if self.costs[s] is not None)
        self.cost += cost
        codes = []
        for back in [self.back, *(self._piece(name, ["back"])[0] for name in reversed(self.spilled))]:
            taken = bytearray(len(back))
            for k in range(len(back) - 1, -1, -1):
                pointer = back[k] >> 8 * state & 255
                taken[k], state = pointer & 7, pointer >> 3
            codes.append(bytes(taken))
        return codes[::-1], end

    def repaired(self) -> Iterator[tuple]:
        """One row for each edit, in order, and a last one with the report."""
        codes, end = self._edits()
        state = START
        for piece, taken in enumerate(codes):
            rows = zip(*self._piece(self.spilled[piece], ["role", "text"])) if piece < len(self.spilled) else self.rows
            for (role, text), code in zip(rows, taken):
                for edit in _EDITS[code]:
                    if edit == "D":
                        yield self.conv_id, edit, None, None, None
                        continue
                    state = _KEPT[state, role[:1]] if edit == "K" else _NEXT[state]
                    yield self.conv_id, edit, role if edit == "K" else _ROLE[state], "" if edit == "I" else text, None
        for edit in end:
            state = _NEXT[state]
            yield self.conv_id, edit, _ROLE[state], "", None
        for name in self.spilled:
            self.spill.files.delete_file(f"{self.spill.base}/{name}")
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        report = dict(zip(_REPORT, (gaps, *self.faults[1:], self.illegal, self.cost)))
        yield self.conv_id, None, None, None, report


_REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPAIRED = f"conv_id long, edit string, role string, text string, report struct<{', '.join(f'{c}: long' for c in _REPORT)}>"
_TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.struct([(c, pa.int64()) for c in _REPORT])]


def _repair(batches: Iterator[pa.RecordBatch], spill: str, limit: int) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=["conv_id", "edit", "role", "text", "report"])

    def conversations() -> Iterator[_Conversation]:
        current, store = None, Store(spill)
        for b in batches:
            for conv_id, *turn in zip(*(c.to_pylist() for c in b.columns)):
                if current is None or conv_id != current.conv_id:
                    if current:
                        yield current
                    current = _Conversation(conv_id, store, limit)
                current.add(*turn)
        if current:
            yield current

    out, size = [], 0
    for conversation in conversations():
        for row in conversation.repaired():
            out.append(row)
            size += 100 + len(row[3] or "")
            if size > 1 << 22:
                yield batch(out)
                out, size = [], 0
    if out:
        yield batch(out)


def repair_conversations(turns: DataFrame, spill_bytes: int = 64 << 20) -> DataFrame:
    """Repair all conversations at the least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns a row for
    each edit of a conversation, in order and in one partition: ``edit`` with the
    ``role`` and ``text`` that it leaves (null: deleted); and after them a row whose
    ``report`` holds the missing turn numbers (``gaps``), the turns that are
    ``blank``, ``duplicate`` (role and text were there before) or ``truncated`` (no
    end of a sentence), each counted by its first fault, the ``illegal`` neighbours
    and the ``cost``. Of equally cheap edits the first by letters are taken.

    Keeping costs nothing, a new role 2, deletion 3, insertion 2, and a truncated
    turn that stays 1. Blank and duplicate turns must go. Turns come by ``turn``
    (null first), equal ones by role and text. A null role or text is empty. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored; an
    empty table gives no rows. A conversation that takes more than ``spill_bytes``
    is spilled to the shared folder.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(end == "", BLANK).when(seen, REPEATED).when(~end.isin(*".!?"), CUT).otherwise(0)
    ordered = rows.select("conv_id", "turn", "role", "text", fault.alias("fault")).repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text", "fault")
    spill = run_dir(turns.sparkSession, "long-conversations")
    return ordered.mapInArrow(lambda batches: _repair(batches, spill, spill_bytes), REPAIRED)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, said = [], hashlib.sha256()
    empty = True
    for batch in batches:
        out = []
        for conv_id, edit, role, text, report in zip(*(c.to_pylist() for c in batch.columns)):
            if edit is not None:
                audit.append(edit)
            if role is not None:
                said.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
            if report is not None:
                out.append((conv_id, *report.values(), "".join(audit), said.hexdigest()))
                audit, said, empty = [], hashlib.sha256(), True
        if out:
            types = [pa.int64()] * 7 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["conv_id", *_REPORT, "audit", "repaired_sha256"])


def repair_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation: its report, the edits' letters as ``audit``, and the
    hash of what the repaired conversation says."""
    columns = ", ".join(f"{c} long" for c in ("conv_id", *_REPORT))
    return repair_conversations(turns).mapInArrow(_digest, f"{columns}, audit string, repaired_sha256 string")

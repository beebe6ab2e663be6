r"""Format conversations as training text that reads back without loss.

A turn is written as

    ### role: text
    </turn>

with the text as it is. Every turn is then parsed again, and where the recovered
turn differs from its source, control strings inside it are escaped: a backslash
is put before each ``###`` and ``</turn>``, on top of any backslashes that
already stand there. At the end the whole conversation must read back equal.
The parser takes an escaped control string as text and removes one backslash.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

OPEN, CLOSE = "### ", "\n</turn>\n"
_CONTROL = re.compile(r"(\\*)(###|</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:###|</turn>))")
_HEAD = re.compile(r"### ((?:[^:%\n]|%[0-9A-F]{2})*): ")
_END = re.compile(r"\n</turn>\n(?=### |\Z)")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _write_role(role: str) -> str:
    return re.sub(r"[:%\n]", lambda m: f"%{ord(m[0]):02X}", role)


def _read_role(role: str) -> str:
    return re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), role)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of a formatted conversation: role, text, and the range that holds
    the written text. Reading stops where the text follows no rule."""
    turns, at = [], 0
    while head := _HEAD.match(formatted, at):
        end = _END.search(formatted, head.end())
        if not end:
            break
        turns.append((_read_role(head[1]), unescape(formatted[head.end() : end.start()]), head.end(), end.start()))
        at = end.end()
    return turns


def render(turns: list[tuple[str, str]]) -> str:
    """Write turns (role, text), escaping only what would read back wrong.

    Where a turn ends depends on its own text alone, so each is read back by
    itself first, and all of them together once.
    """
    written = []
    for role, text in turns:
        head = f"{OPEN}{_write_role(role)}: "
        plain = f"{head}{text}{CLOSE}"
        same = [turn[:2] for turn in parse(plain)] == [(role, text)]
        written.append(plain if same else f"{head}{escape(text)}{CLOSE}")
    formatted = "".join(written)
    if [turn[:2] for turn in parse(formatted)] != turns:
        raise ValueError("the conversation can't be written so that it reads back")
    return formatted


FORMATTED = "conv_id long, text string, loss_spans array<struct<start:long,stop:long>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _format(batches: Iterator[pa.RecordBatch], trained_role: str) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        ids, texts, spans = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(spans, _SPANS)], names=["conv_id", "text", "loss_spans"])

    out, size = [], 0
    for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
        text = render([(role or "", said or "") for _, _, role, said in rows])
        out.append((conv_id, text, [{"start": a, "stop": b} for role, _, a, b in parse(text) if role == trained_role]))
        size += len(text)
        if size > 1 << 22:
            yield batch(out)
            out, size = [], 0
    if out:
        yield batch(out)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training text for each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    ``conv_id``, ``text`` and ``loss_spans``, the code point ranges of ``text``
    that hold what ``trained_role`` said, as written (escapes included). Turns
    come by ``turn`` (null first); equal ones by role and text, repeated rows as
    often as they are there. A null role or text is empty. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored; an empty table
    gives no rows. A task holds one conversation at a time.
    """
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(lambda b: _format(b, trained_role), FORMATTED)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            turns = parse(text)
            said = hashlib.sha256("".join(f"{role}\n{body}\n" for role, body, _, _ in turns).encode()).hexdigest()
            trained = "".join(unescape(text[s["start"] : s["stop"]]) for s in spans)
            rows.append((conv_id, len(turns), said, len(trained), hashlib.sha256(trained.encode()).hexdigest(), len(text)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def format_digests(turns: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say when they are read back."""
    return format_conversations(turns).mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

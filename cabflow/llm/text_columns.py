"""Column expressions over whole texts, shared by the operators that need no
Python workers. White space is blank, tab, line feed, vertical tab, form feed
and carriage return; a word is a run of anything else."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"


def words_of(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def characters_in(text: Column, group: str) -> Column:
    """Number of code points of a text that the character class ``group`` holds."""
    return (F.length(text) - F.length(F.regexp_replace(text, f"[{group}]+", ""))).cast("long")

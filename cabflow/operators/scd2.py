"""Type-2 slowly changing dimensions.

A history holds one row per version of a key, with ``valid_from`` and
``valid_to`` (NULL while the version is open), ``updated_at`` and a unique
``scd_id``. A source run opens a version for a new key, and closes and
reopens one when any checked column changes (NULL equal only to NULL).
Unchecked columns never open a version, and keys missing from a run stay
open: deletions are not tracked.

Three ways to build the same history:

* :func:`apply_run` applies one run to a stored history (the daily job);
* :func:`apply_runs` applies all runs that wait, each on its own, in one pass;
* :func:`history_from_runs` replays a whole set of runs in one pass with
  window functions over each key's runs (a backfill): a run opens a version
  exactly when its checked values differ from the key's previous run, since
  the open version always carries the checked values of the latest run that
  held the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.time import wall_clock
from cabflow.functions.keys import timestamp_text

HISTORY_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def _scd_id(key: str, valid_from: Column) -> Column:
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), timestamp_text(valid_from)))


def history_from_runs(
    runs: DataFrame,
    key: str = "locationid",
    check_cols: Sequence[str] = ("borough", "zone"),
    run_col: str = "revised_at",
) -> DataFrame:
    """Replay every run of ``runs`` (rows stamped with ``run_col``) into a history.

    Rows equal in every column count once. Output columns are the source
    columns without ``run_col``, then ``scd_id, updated_at, valid_from,
    valid_to``.
    """
    values = [c for c in runs.columns if c != run_col]
    distinct = runs.dropDuplicates()
    by_key = Window.partitionBy(key).orderBy(run_col)
    prev = [F.lag(c).over(by_key).alias(f"__prev_{c}") for c in check_cols]
    marked = distinct.select("*", F.row_number().over(by_key).alias("__n"), *prev)
    changed = F.lit(False)
    for c in check_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"__prev_{c}"))
    opened = marked.where((F.col("__n") == 1) | changed)
    versions = Window.partitionBy(key).orderBy(run_col)
    return opened.select(
        *values,
        _scd_id(key, F.col(run_col)).alias("scd_id"),
        F.col(run_col).alias("updated_at"),
        F.col(run_col).alias("valid_from"),
        F.lead(run_col).over(versions).alias("valid_to"),
    )


def apply_run(
    history: DataFrame | None,
    source: DataFrame,
    as_of,
    key: str = "locationid",
    check_cols: Sequence[str] = ("borough", "zone"),
) -> DataFrame:
    """Apply one snapshot run of ``source`` taken at ``as_of`` to ``history``.

    ``history=None`` starts an empty history. The caller skips runs that are
    not newer than the history's latest change (see :func:`last_change`), so
    reapplying a run changes nothing.
    """
    as_of_col = wall_clock(as_of)
    values = source.columns
    src = source.dropDuplicates()
    opened_cols = [
        *[F.col(c) for c in values],
        _scd_id(key, as_of_col).alias("scd_id"),
        as_of_col.alias("updated_at"),
        as_of_col.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    ]
    if history is None:
        return src.select(*opened_cols)
    closed = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull())
    h, s = open_rows.alias("h"), src.alias("s")
    pairs = h.join(s, F.col(f"h.{key}") == F.col(f"s.{key}"), "full_outer")
    has_h = F.col(f"h.{key}").isNotNull()
    has_s = F.col(f"s.{key}").isNotNull()
    same = _same(check_cols, "h", "s")
    hist_cols = [c for c in history.columns]
    # open versions that stay open: no source row, or same checked values
    kept = pairs.where(has_h & (~has_s | same)).select(*[F.col(f"h.{c}").alias(c) for c in hist_cols])
    # open versions the run closes
    closing = pairs.where(has_h & has_s & ~same).select(
        *[(as_of_col if c == "valid_to" else F.col(f"h.{c}")).alias(c) for c in hist_cols]
    )
    # new versions: new keys and changed keys
    opening = (
        pairs.where(has_s & (~has_h | ~same))
        .select(*[F.col(f"s.{c}").alias(c) for c in values])
        .select(*opened_cols)
        .select(*hist_cols)
    )
    return closed.unionByName(kept).unionByName(closing).unionByName(opening)


def apply_runs(
    history: DataFrame,
    runs: DataFrame,
    key: str = "locationid",
    check_cols: Sequence[str] = ("borough", "zone"),
    run_col: str = "revised_at",
) -> DataFrame:
    """Apply every run of ``runs`` to ``history``, in the order of ``run_col``.

    Each open version stands for the run that opened it, and the new runs are
    replayed after it, so a value that lasted for one run keeps its version.
    Runs that aren't newer than the history's latest change are passed over.
    """
    last = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("__last"))
    new = runs.join(last, F.col("__last").isNull() | (F.col(run_col) > F.col("__last"))).drop("__last")
    is_open = F.col("valid_to").isNull()
    opened = history.where(is_open).select(*[F.col("valid_from").alias(run_col) if c == run_col else F.col(c) for c in runs.columns])
    replayed = history_from_runs(opened.unionByName(new), key, check_cols, run_col)
    return history.where(~is_open).unionByName(replayed)


def last_change(history: DataFrame):
    """The latest ``valid_from`` or ``valid_to`` in ``history``, or None."""
    row = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("m")).first()
    return row["m"] if row else None


def current_versions(history: DataFrame) -> DataFrame:
    """The open versions: ``valid_to`` is NULL."""
    return history.where(F.col("valid_to").isNull())


def versions_as_of(history: DataFrame, t) -> DataFrame:
    """The version of each key valid at ``t``: ``valid_from <= t < valid_to``."""
    tc = wall_clock(t)
    return history.where((F.col("valid_from") <= tc) & (F.col("valid_to").isNull() | (F.col("valid_to") > tc)))


def change_log(history: DataFrame, key: str = "locationid", check_cols: Sequence[str] = ("borough", "zone")) -> DataFrame:
    """One row per version: ``added`` for a key's first, else ``changed``.

    Old values come from the version of the same key closed when this one
    opened.
    """
    w = Window.partitionBy(key).orderBy("valid_from")
    olds = [F.lag(c).over(w).alias(f"old_{c}") for c in check_cols]
    first = F.row_number().over(w) == 1
    return history.select(
        F.col("valid_from").alias("revised_at"),
        F.col(key),
        F.when(first, F.lit("added")).otherwise(F.lit("changed")).alias("change_type"),
        *olds,
        *[F.col(c).alias(f"new_{c}") for c in check_cols],
    )


__all__ = [
    "HISTORY_COLUMNS",
    "apply_run",
    "apply_runs",
    "change_log",
    "current_versions",
    "history_from_runs",
    "last_change",
    "versions_as_of",
]

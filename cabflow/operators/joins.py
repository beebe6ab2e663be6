"""Joins of trips to dimensions and to statistics derived from trips.

Such a small table is often the result of a longer plan whose size the optimizer
can only guess. It is written to the shared folder first: it is then computed
once, and its size in bytes is known, so the optimizer broadcasts it or shuffles
both sides by the session's own threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.session import run_dir


def stored(table: DataFrame) -> DataFrame:
    """``table`` written to the shared folder and read back."""
    path = run_dir(table.sparkSession, "join-side")
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def lookup_left(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    values: dict[str, str],
    default: str | None = None,
) -> DataFrame:
    """Left-join ``dim`` on ``fact_key = dim_key`` and add the ``values`` columns.

    ``values`` maps an output name to a dimension column. Misses, NULL keys
    and NULL values give ``default``. ``dim`` must be unique on ``dim_key``.
    """
    alias = "__dim"
    picked = dim.select(
        F.col(dim_key).alias(f"{alias}_key"),
        *[F.col(src).alias(f"{alias}_{out}") for out, src in values.items()],
    )
    joined = facts.join(stored(picked), facts[fact_key] == F.col(f"{alias}_key"), "left")
    out_cols = [
        F.coalesce(F.col(f"{alias}_{out}"), F.lit(default)).alias(out) if default is not None else F.col(f"{alias}_{out}").alias(out)
        for out in values
    ]
    return joined.select(*[facts[c] for c in facts.columns], *out_cols)


def join_stored(facts: DataFrame, small: DataFrame, on: list[str], how: str = "inner", null_safe: bool = False) -> DataFrame:
    """Join ``facts`` to a table derived from them, computed once.

    ``null_safe`` matches NULL keys to NULL keys (for NULL groups of an
    aggregate). Output columns are ``facts``'s, then ``small``'s non-key columns.
    """
    right = stored(small)
    if not null_safe:
        return facts.join(right, on, how)
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in on})
    same = reduce(lambda a, b: a & b, [facts[k].eqNullSafe(renamed[f"__r_{k}"]) for k in on])
    return facts.join(renamed, same, how).drop(*[f"__r_{k}" for k in on])

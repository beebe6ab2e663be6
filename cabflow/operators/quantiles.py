"""Exact percentiles with linear interpolation, computed in two distributed steps.

Spark's exact ``percentile`` keeps a map of value counts per group in every
task and merges all of them in one task per group; for a group holding a
large share of the rows that final merge sees one map per input task.
Instead:

1. count rows per (group, value) - a hash aggregate with a map-side
   combine, shuffled on the value too, so a hot group is spread over many
   reducers;
2. per group, a running sum over the distinct values (sorted) gives each
   value's range of 0-based positions; the values at positions
   ``floor(p*(n-1))`` and the next one are picked and interpolated.

Step 2 holds one row per distinct value of a group, not one per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str, ps: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Per group, the ``ps`` percentiles of ``value`` (as double), named ``names``.

    Position ``p*(n-1)`` of the sorted non-NULL values, linearly
    interpolated between neighbours. Groups without values are absent.
    """
    v = F.col(value).cast("double")
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, v.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    by_group = Window.partitionBy(*groups)
    running = by_group.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = counts.select(
        *groups,
        "__v",
        (F.sum("__c").over(running) - F.col("__c")).alias("__lo"),
        F.sum("__c").over(running).alias("__hi"),
        F.sum("__c").over(by_group).alias("__n"),
    )
    aggs = []
    for p, name in zip(ps, names):
        pos = F.lit(p) * (F.col("__n") - 1)
        k = F.floor(pos)
        below = F.min(F.when((F.col("__lo") <= k) & (k < F.col("__hi")), F.col("__v")))
        above = F.min(F.when((F.col("__lo") <= k + 1) & (k + 1 < F.col("__hi")), F.col("__v")))
        frac = F.first(pos - k)
        aggs.append(F.struct(below.alias("lo"), above.alias("hi"), frac.alias("f")).alias(name))
    picked = ranged.groupBy(*groups).agg(*aggs)
    return picked.select(
        *groups,
        *[
            F.when(F.col(f"{n}.hi").isNull(), F.col(f"{n}.lo"))
            .otherwise(F.col(f"{n}.lo") + F.col(f"{n}.f") * (F.col(f"{n}.hi") - F.col(f"{n}.lo")))
            .alias(n)
            for n in names
        ],
    )

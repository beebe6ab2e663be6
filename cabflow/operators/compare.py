"""Which columns and how many rows differ between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT = "column_name string, equal_rows bigint, changed_rows bigint, prod_only_rows bigint, dev_only_rows bigint"


def compare_tables(prod: DataFrame, dev: DataFrame, keys: Sequence[str], differences_path: str) -> DataFrame:
    """Match two tables by ``keys`` and count equal and changed values per column.

    Rows that differ, or that only one table has, are stored at
    ``differences_path`` with both tables' values (``prod`` and ``dev``); the
    counts come from there. Columns match by name without case. NULL equals only
    NULL and text is compared exactly. The counts of a column that one table lacks
    or holds with another type are NULL. A repeated key raises an error; the stored
    rows then show it by their number of ``copies``.
    """
    sides = {name: table.toDF(*[c.lower() for c in table.columns]) for name, table in (("prod", prod), ("dev", dev))}
    types = [dict(side.dtypes) for side in sides.values()]
    columns = [c for c in dict.fromkeys([*types[0], *types[1]]) if c not in keys]
    common = [c for c in columns if types[0].get(c) == types[1].get(c)]
    packed = [side.select(*keys, F.struct(*[c for c in side.columns if c not in keys]).alias(name)) for name, side in sides.items()]
    # one shuffle brings the rows of a key together, those of one table that repeat it included
    rows = packed[0].unionByName(packed[1], allowMissingColumns=True).repartition(*keys)
    found = [F.first(name, ignorenulls=True).alias(name) for name in sides]
    pairs = rows.groupBy(*keys).agg(*found, F.greatest(*[F.count(name) for name in sides]).alias("copies"))
    one_sided = F.col("prod").isNull() | F.col("dev").isNull()
    changed = {c: ~F.col(f"prod.{c}").eqNullSafe(F.col(f"dev.{c}")) for c in common}
    different = reduce(lambda a, b: a | b, changed.values(), one_sided)
    pairs.where(different | (F.col("copies") > 1)).write.mode("overwrite").parquet(differences_path)
    stored = prod.sparkSession.read.parquet(differences_path)
    totals = stored.agg(
        F.count_if(F.col("copies") > 1).alias("repeated"),
        F.count_if(F.col("dev").isNull()).alias("prod_only"),
        F.count_if(F.col("prod").isNull()).alias("dev_only"),
        *[F.count_if(~one_sided & changed[c]).alias(f"changed_{c}") for c in common],
    ).first()
    if totals["repeated"]:
        raise ValueError(f"{totals['repeated']} keys of {', '.join(keys)} repeat within a table")
    both = prod.count() - totals["prod_only"]
    rows = []
    for c in columns:
        counts = (both - totals[f"changed_{c}"], totals[f"changed_{c}"]) if c in common else (None, None)
        rows.append((c, *counts, totals["prod_only"], totals["dev_only"]))
    return prod.sparkSession.createDataFrame(rows, REPORT)

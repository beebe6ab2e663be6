"""Keep one row per key: the greatest by a list of columns.

Implemented as ``groupBy(key).agg(max(struct(order..., rest...)))`` rather
than ``row_number()`` over a window: the aggregate is computed partially on
the map side, so each task ships at most one row per key into the shuffle.
A key that holds a large share of all rows (a NULL key, say) is therefore
reduced before the exchange instead of landing whole on one reducer.

Struct comparison is field by field with NULL below any value, so the maximum
is "descending, NULLs last" on every ordering column; a double NaN ranks above
every number. Remaining columns break any tie, so the result is
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PACK = "__latest"


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Every ordering column is compared descending with NULLs last. The output
    has the input's columns in the input's order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias(_PACK)
    best = df.groupBy(*keys).agg(F.max(packed).alias(_PACK))
    return best.select(*[F.col(c) if c in keys else F.col(f"{_PACK}.{c}").alias(c) for c in df.columns])

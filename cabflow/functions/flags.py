"""Boolean fare flags that treat a missing value as "not flagged"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_threshold(x: Column, limit) -> Column:
    """``x > limit`` as a boolean; false (not NULL) when ``x`` is NULL."""
    return F.coalesce(x > F.lit(limit), F.lit(False))


def flag_band(x: Column, low, high) -> Column:
    """``low < x < high`` with both ends open; false when ``x`` is NULL."""
    return F.coalesce((x > F.lit(low)) & (x < F.lit(high)), F.lit(False))

"""Which published monthly figures a new landing changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.joins import stored
from cabflow.plans.build import Build

_GROUP = ["report_month", "pickup_borough"]
_FIGURES = {"total_trips": "trips", "total_revenue": "revenue"}


def _figures(mart: DataFrame, prefix: str) -> DataFrame:
    return mart.select(*[F.col(c).alias(f"{prefix}_{c}") for c in _GROUP], *[F.col(c).alias(f"{prefix}_{to}") for c, to in _FIGURES.items()])


def restated_months(build: Build, raw: DataFrame) -> DataFrame:
    """Bring the rows that landed since the last run into a stored build and
    list the monthly borough figures that differ afterwards, old and new.

    A figure is NULL where its state lacks the month and borough. Trips without
    a pickup form a month of their own. Landings that the build already holds
    change nothing, so they give no rows.
    """
    old = stored(_figures(build.layers.read("gold", "business_performance"), "old"))
    build.refresh(raw)
    new = _figures(build.layers.read("gold", "business_performance"), "new")
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in _GROUP]
    pairs = old.join(new, same[0] & same[1], "full_outer")
    changed = ~F.col("old_trips").eqNullSafe(F.col("new_trips")) | ~F.col("old_revenue").eqNullSafe(F.col("new_revenue"))
    # a group is never without a borough, which tells the absent side of the pair
    is_new = F.col("new_pickup_borough").isNotNull()
    group = [F.when(is_new, F.col(f"new_{c}")).otherwise(F.col(f"old_{c}")).alias(c) for c in _GROUP]
    return stored(pairs.where(changed).select(*group, "old_trips", "new_trips", "old_revenue", "new_revenue"))

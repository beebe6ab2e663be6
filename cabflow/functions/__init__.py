"""Column functions shared by every model.

Each helper takes and returns ``pyspark.sql.Column`` objects built only from
built-in expressions, so they stay inside whole-stage code generation.
"""

from cabflow.functions.flags import flag_band, flag_threshold
from cabflow.functions.keys import surrogate_key, timestamp_text
from cabflow.functions.money import (
    cents_to_dollars,
    clean_fare,
    format_currency,
    net_profit,
    ratio_to_cents,
    to_cents,
)
from cabflow.functions.time import (
    day_name,
    duration_minutes,
    month_start,
    pickup_hour,
    seconds_between,
)

__all__ = [
    "cents_to_dollars",
    "clean_fare",
    "day_name",
    "duration_minutes",
    "flag_band",
    "flag_threshold",
    "format_currency",
    "month_start",
    "net_profit",
    "pickup_hour",
    "ratio_to_cents",
    "seconds_between",
    "surrogate_key",
    "timestamp_text",
    "to_cents",
]

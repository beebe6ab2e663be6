"""Money helpers: decimal fares, cents, ratios rounded to cents."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def format_currency(x: Column, precision: int = 16, scale: int = 2) -> Column:
    """Round a double to ``decimal(precision, scale)`` half away from zero.

    Rounding works on the value's shortest decimal form, so 1.005 gives 1.01.
    NULL and NaN give NULL. A value outside the decimal's range fails the job
    whatever the session's ANSI setting, instead of silently becoming NULL.
    """
    target = DecimalType(precision, scale)
    dec = x.try_cast(target)
    bad = x.isNotNull() & ~F.isnan(x) & dec.isNull()
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast(target))
        .when(bad, F.raise_error(F.concat(F.lit("value out of range for decimal: "), x.cast("string"))).cast(target))
        .otherwise(dec)
    )


def to_cents(x: Column) -> Column:
    """Double dollars to integer cents, half away from zero; NULL for NULL or NaN."""
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("bigint")).otherwise(
        (x.try_cast("decimal(38,2)") * 100).cast("bigint")
    )


def cents_to_dollars(cents: Column, precision: int = 2) -> Column:
    """Integer cents to ``decimal(16, precision)`` dollars, half away from zero."""
    exact = cents.cast("decimal(38,0)") / F.lit(Decimal(100)).cast("decimal(3,0)")
    return F.round(exact, precision).cast(DecimalType(16, precision))


def clean_fare(x: Column) -> Column:
    """NULL fare to 0, then rounded half away from zero to cents, as a double.

    The rounding goes through the shortest decimal form (1.005 gives 1.01).
    NaN and infinity stay as they are, and so do numbers too large for a
    decimal, which have no cents.
    """
    filled = F.coalesce(x, F.lit(0.0))
    return F.when(F.isnan(filled), filled).otherwise(F.coalesce(filled.try_cast("decimal(38,2)").cast("double"), filled))


def net_profit(fare: Column, rate: float = 0.85) -> Column:
    """Fare times the kept share, as a double; NULL for NULL."""
    return fare.cast("double") * F.lit(rate)


def ratio_to_cents(total: Column, n: Column, precision: int = 27) -> Column:
    """``total / n`` rounded half away from zero to cents, computed exactly.

    ``total`` is a decimal with two places and ``n`` a positive count. The
    quotient is formed on integer cents with integral division (SQL ``div``),
    so no intermediate result is rounded: ``sign(c) * ((2|c| + n) div 2n)``
    cents. The quotient is an average fare in cents, so it fits a bigint.
    """
    c = (total * 100).cast("decimal(38,0)")
    numer = F.abs(c) * 2 + n.cast("decimal(20,0)")
    denom = n.cast("decimal(20,0)") * 2
    quotient = F.call_function("div", numer, denom)
    signed = F.when(c < 0, -quotient).otherwise(quotient)
    return (signed.cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast(DecimalType(precision, 2))

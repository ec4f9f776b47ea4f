"""Numeric expressions: rounding half away from zero and division that never fails."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles are first fixed at nine or twelve decimals, so a value such as 0.145 (stored as
# 0.14499999...) rounds as written, the same way on every engine.
_EXACT_VIA = "decimal(28,12)"
_EXACT_LIMIT = 1e15


def round_half_up(value: Column, scale: int, to: str | None = None) -> Column:
    """Round half away from zero to ``scale`` decimals; cast to ``to`` when given (else double).

    Values too large for the exact decimal path are rounded as doubles instead of failing; NaN
    becomes NULL when the target is not a double.
    """
    exact = F.round(value.cast(_EXACT_VIA), scale)
    target = to or "double"
    fallback = F.round(value.cast("double"), scale)
    rounded = F.when(F.abs(value) < _EXACT_LIMIT, exact.cast(target)).otherwise(fallback.cast(target))
    if target == "double":
        return rounded
    # NaN has no decimal or integer form.
    return F.when(~F.isnan(value.cast("double")), rounded)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Quotient, or NULL when the divisor is zero or NULL."""
    return F.try_divide(numerator, denominator)


def percent_change(open_price: Column, close_price: Column) -> Column:
    """``100 * (close - open) / open`` rounded half away from zero to two decimals.

    NULL when either price is NULL or the opening price is zero.
    """
    return round_half_up(safe_divide((close_price - open_price) * 100.0, open_price), 2)

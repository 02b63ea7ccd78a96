"""Exact money arithmetic.

Amounts are bound to ``decimal(12,2)`` on entry and totals stay in
``decimal(22,2)``.  Averages and shares are rounded half-up on the exact
quotient with integer arithmetic, so the result never depends on an
intermediate rounding step and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)
_WIDE_INT = DecimalType(38, 0)


def bind_amount(amount: Column) -> Column:
    """Bind a received double amount to exact two-place money.

    The double's shortest decimal text is rounded half-up to 2 places
    (1.005 -> 1.01, 0.004 -> 0.00, -0.005 -> -0.01).  Null, NaN, infinite
    values and values whose rounded size is 10^10 or more become null.
    """
    return amount.try_cast(MONEY)


def cents(amount: Column) -> Column:
    """A two-place decimal as an exact integer number of cents."""
    return (amount * F.lit(100)).cast(_WIDE_INT)


def ratio_half_up(num: Column, den: Column, scale: int, precision: int = 38) -> Column:
    """``round(num / den, scale)`` half-up (away from zero) on the exact quotient.

    ``num`` and ``den`` must be exact integers in the same unit (cents,
    row counts).  A zero or null denominator gives null.
    """
    n = num.cast(_WIDE_INT)
    d = den.cast(_WIDE_INT)
    factor = F.lit(10**scale).cast(_WIDE_INT)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    a = (F.lit(2) * F.abs(n) * factor + F.abs(d)).cast(_WIDE_INT)
    b = (F.lit(2) * F.abs(d)).cast(_WIDE_INT)
    # (a - a mod b) / b is an exact integer, so no division rounding creeps in.
    units = ((a - a % b) / b).cast(_WIDE_INT)
    q = F.when(d == 0, F.lit(None)).otherwise(units * sign)
    return (q.cast(_WIDE_INT) / factor).cast(DecimalType(precision, scale))


def mean_money(total: Column, count: Column) -> Column:
    """Average ticket: ``total / count`` half-up to 2 places, as ``decimal(12,2)``."""
    return ratio_half_up(cents(total), count * F.lit(100), 2).cast(MONEY)

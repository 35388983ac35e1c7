"""Numeric helpers: exact money sums, NaN handling, ratios and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money is summed as a decimal with this many places (inputs are whole cents).
MONEY_SCALE = 2
MONEY_TYPE = T.DecimalType(28, MONEY_SCALE)


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(col) -> Column:
    """Treat NaN as missing, as the reporting rules do for every float input."""
    c = _col(col)
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def money(col, scale: int = MONEY_SCALE) -> Column:
    """Float amount as an exact count of its smallest unit (cents), NaN as null.

    Inputs hold whole cents, so the scaled value is an integer up to float noise; rounding it
    gives the exact cent count. Sums of these longs are exact and do not depend on the order
    of addition, and they stay in fast fixed-width arithmetic.
    """
    return F.round(nan_to_null(col) * F.lit(float(10 ** scale))).cast(T.LongType())


def from_money(col, scale: int = MONEY_SCALE) -> Column:
    """Cent count back to a float amount (the nearest double to the exact decimal value)."""
    return _col(col).cast(T.DoubleType()) / F.lit(float(10 ** scale))


def exact_sum(col, scale: int = MONEY_SCALE) -> Column:
    """Order-independent sum of a float amount, returned as double (null if none)."""
    return from_money(F.sum(money(col, scale)), scale)


def safe_ratio(num, den) -> Column:
    """``num / den`` as double; a zero divisor or missing side gives 0 instead of an error."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))


def round_half_even(col, places: int) -> Column:
    """Round by scaling to an integer with ties to even: 78.625 -> 78.62, 68.375 -> 68.38."""
    scale = float(10 ** places)
    return F.rint(_col(col) * F.lit(scale)) / F.lit(scale)


def presence_flag(col) -> Column:
    """1 when the value is present, else 0."""
    return _col(col).isNotNull().cast("long")

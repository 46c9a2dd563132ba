"""Rounded ratios of integers.

Division uses decimal arithmetic, so rounding ties are not distorted by floating-point error.
Division by zero returns null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from focuslake.functions.columns import ColumnOrName, as_column

Amount = ColumnOrName | int


def to_decimal(value: Amount) -> Column:
    """Cast an integer to ``decimal(26,0)``, which leaves 12 decimal places for a quotient."""
    return (F.lit(value) if isinstance(value, int) else as_column(value)).cast(
        "decimal(26,0)"
    )


def _safe_divide(numerator: Amount, denominator: Amount) -> Column:
    return F.try_divide(to_decimal(numerator), to_decimal(denominator))


def ratio(numerator: Amount, denominator: Amount, scale: int) -> Column:
    """Return the ratio rounded to ``scale`` decimal places, with ties away from zero."""
    return F.round(_safe_divide(numerator, denominator), scale).cast("double")


def ratio_half_even(numerator: Amount, denominator: Amount, scale: int) -> Column:
    """Return the ratio rounded to ``scale`` decimal places, with ties to even."""
    return F.bround(_safe_divide(numerator, denominator), scale).cast("double")


def integer_ratio(numerator: Amount, denominator: Amount) -> Column:
    """Round the ratio to an integer, with ties toward positive infinity to match the app."""
    return F.floor(_safe_divide(numerator, denominator) + F.lit(Decimal("0.5"))).cast(
        "bigint"
    )

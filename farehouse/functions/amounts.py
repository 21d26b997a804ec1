"""Convert floating-point values in raw files to exact amounts with two decimal places.

Amounts are rounded half away from zero based on their decimal string representation: 1.005 becomes
1.01, although the nearest double is just below 1.005. Spark's cast does this by converting every
value to a string, which would dominate the cost of building silver. These expressions get the same
results arithmetically. Dividing two integer-valued doubles gives exactly the double whose string
representation is their quotient, so a comparison shows which side of a rounding tie a value is on.

Reports sum integer hundredths as ``bigint`` and convert only the totals to decimals.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The smallest magnitude that overflows decimal(10,2) after rounding.
_OVERFLOW_THRESHOLD_SQL = "99999999.995D"


def two_places_sql(value: str) -> str:
    """Round a double like ``try_cast(value AS DECIMAL(10, 2))``, giving null on NaN or overflow."""
    half_cent = f"IF(abs({value}) < {_OVERFLOW_THRESHOLD_SQL}, rint({value} * 200D) / 200D, NULL)"
    three_places = f"({half_cent} + signum({value} - {half_cent}) * 0.001D)"
    # Interval is the only fixed-point type a double converts to without going through a string.
    return f"CAST({three_places} * INTERVAL 1 SECOND AS DECIMAL(10, 2))"


def hundredths_sql(value: str) -> str:
    """Return SQL for exactly 100 times :func:`two_places_sql`, as a ``bigint``."""
    floored = f"IF(abs({value}) < {_OVERFLOW_THRESHOLD_SQL}, double(floor(abs({value}) * 100D)), NULL)"
    rounded = f"{floored} + double(abs({value}) >= ({floored} + 0.5D) / 100D)"
    return f"floor(signum({value}) * ({rounded}))"


def cents_to_decimal(cents: str | Column) -> Column:
    """Convert integer cents (a column or SQL expression) to a ``decimal(20,2)`` amount."""
    cents_expr = expr(cents) if isinstance(cents, str) else cents
    return (cents_expr * expr("0.01BD")).cast("decimal(20,2)")


def money_sum(cents_col: str) -> Column:
    """Sum a cents column to an exact decimal amount, or null if there are no values."""
    return cents_to_decimal(f"sum({cents_col})")


def money_sum_or_zero(cents_col: str) -> Column:
    """Sum a cents column to an exact decimal amount, or 0 if there are no values."""
    return cents_to_decimal(f"coalesce(sum({cents_col}), 0)")


def mean_amount(hundredths_col: str) -> Column:
    """Return the unrounded mean of a hundredths column, scaled back to its original units."""
    return expr(f"avg({hundredths_col}) / 100D")

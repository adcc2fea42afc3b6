"""Sum and ratio expressions with consistent null handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_FRACTION_SCALE = 10**18


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def total(value: ColumnOrName) -> Column:
    """Aggregate: sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate: compute :func:`total` over the rows that match ``condition``."""
    return total(F.when(condition, as_column(value)))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the divisor is zero or an operand is null."""
    return F.try_divide(dividend, divisor)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of an array of non-null numbers as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def is_smaller_ratio(left: tuple[str, str], right: tuple[str, str]) -> Column:
    """Check whether the ``left`` ratio is less than ``right``, using exact arithmetic.

    Each ratio is a (dividend, divisor) pair of integer columns. The divisors must be positive.
    """
    (a, b), (c, d) = left, right
    return F.expr(
        f"CAST({a} AS decimal(19, 0)) * {d} < CAST({c} AS decimal(19, 0)) * {b}"
    )


def ratio_sort_key(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return a sort key that orders by the exact quotient of two integers.

    Distinct means of two very large groups can round to the same double. The key holds the integer
    part and 36 decimal places, enough to distinguish any two fractions whose positive divisors are
    below 10**18. It is null unless the divisor is positive.
    """
    divisor = as_column(divisor)
    current_dividend = as_column(dividend)
    key_parts = []
    for _ in range(3):
        remainder = F.pmod(current_dividend, divisor)
        key_parts.append(F.call_function("div", current_dividend - remainder, divisor))
        current_dividend = remainder.cast("decimal(19,0)") * _FRACTION_SCALE
    return F.when(divisor > 0, F.array(*key_parts))

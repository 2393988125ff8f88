"""Column expressions for amounts, rates and totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, nullif, rint, when

_BIGINT_BOUND = float(2**63)


def round_to_bigint(amount: Column) -> Column:
    """Round an amount half to even, returning 0 if it is null, NaN or outside the BIGINT range."""
    in_range = (amount >= -_BIGINT_BOUND) & (amount < _BIGINT_BOUND)
    return when(in_range, rint(amount).cast("long")).otherwise(0)


def finite_or_null(amount: Column | str) -> Column:
    """Replace NaN and infinite amounts with null."""
    amount = col(amount) if isinstance(amount, str) else amount
    return when(F.abs(amount) < float("inf"), amount)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded half to even to two decimals, or null if `denominator` is 0.

    Rounding uses integer arithmetic because doubles cannot distinguish exact ties from near ties.
    """
    denominator = nullif(denominator, lit(0))
    scaled = numerator * 10_000
    basis_points = call_function("div", scaled, denominator)
    round_up = 2 * (scaled % denominator) + basis_points % 2 > denominator
    return (basis_points + round_up.cast("long")) / 100

"""Numeric column expressions, mostly for prices, which may be null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, call_function, coalesce, isnan, lit, when


def is_finite(number: Column | str) -> Column:
    """Check that a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return coalesce(F.abs(number) < float("inf"), lit(False))


def nan_to_null(number: Column) -> Column:
    return when(~isnan(number), number)


def null_to_zero(number: Column | str) -> Column:
    return coalesce(number, lit(0))


def sum_if(condition: Column, number: Column) -> Column:
    """Sum over the rows that match the condition, returning 0 if none match."""
    return null_to_zero(F.sum(when(condition, number)))


def round_to_cents(amount: Column | str) -> Column:
    return F.round(amount, 2)


def equal_to_the_cent(left: Column | str, right: Column | str) -> Column:
    """Check whether two amounts are finite and equal after half-even rounding to cents."""
    return is_finite(left) & is_finite(right) & (bround(left, 2) == bround(right, 2))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with a single bit set, indexed by the lowest six bits of `position`."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )

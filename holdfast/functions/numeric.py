"""Numeric expressions that handle nulls, division by zero and bin boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnLike, as_column

SEED = 42


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def nan_to_null(value: ColumnLike) -> Column:
    """Replace NaN with null. Use this before comparisons, because Spark sorts NaN above every number."""
    return F.nanvl(as_column(value), F.lit(None).cast("double"))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two columns, returning null when the denominator is zero."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator))


def divide_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    return F.coalesce(safe_divide(numerator, denominator), F.lit(0.0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or decimals exactly, discarding the remainder."""
    return F.call_function("div", dividend, F.lit(divisor))


def clip(
    value: ColumnLike, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    value = as_column(value)
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def equal_width_bin(
    value: Column, low: Column, high: Column, num_bins: int, exact: bool = True
) -> Column:
    """Return the zero-based index among left-closed, equal-width bins. The last bin includes ``high``.

    Integers and decimals use exact division, so a value on a boundary is never rounded into the previous bin.
    Pass ``exact=False`` for floating-point values.
    """
    long_one = F.lit(1).cast("long")
    offset = (value * long_one - low) * num_bins
    span = high * long_one - low
    index = integer_divide(offset, span) if exact else F.floor(offset / span)
    return (
        F.when(value.isNull(), None)
        .when(span == 0, 0)
        .otherwise(F.least(index, F.lit(num_bins - 1)))
        .cast("int")
    )


def count_edges_below(value: ColumnLike, edges: Sequence[float]) -> Column:
    """Count the ``edges`` strictly below a value using binary search. The edges must be in ascending order."""
    value = as_column(value)

    def search(low: int, high: int) -> Column | int:
        if low == high:
            return low
        mid = (low + high) // 2
        return F.when(value > edges[mid], search(mid + 1, high)).otherwise(
            search(low, mid)
        )

    return F.when(value.isNotNull(), search(0, len(edges)))


def seeded_hash(key: ColumnLike, salt: str, seed: int = SEED) -> Column:
    """Hash a row's key to a deterministic pseudo-random long, independent of row order and partitioning.

    Different salts give independent values, and task retries reproduce them exactly.
    """
    return F.xxhash64(F.lit(seed), F.lit(salt), as_column(key))


def uniform(key: ColumnLike, salt: str, seed: int = SEED) -> Column:
    """Scale `seeded_hash` to a uniform double in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(key, salt, seed), 11) / float(1 << 53)

"""Exact quantiles and summary statistics that never collect a group's values in a single task.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. These operators count
each value, compute cumulative counts with `with_running_aggregates`, and select each quantile with an
ordinary aggregate.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from holdfast.functions.numeric import safe_divide, integer_divide
from holdfast.operators.joins import join_lookup
from holdfast.operators.ordering import with_running_aggregates
from holdfast.operators.rows import known, melt
from holdfast.sources.storage import checkpoint

MEDIAN = Fraction(1, 2)
QUARTILES = {"q1": Fraction(1, 4), "median": MEDIAN, "q3": Fraction(3, 4)}


def count_by_value(
    rows: DataFrame,
    groups: Sequence[str],
    value: str = "value",
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and distinct ``value``, with its row count as ``copies`` and the totals of ``sums``."""
    is_integral = isinstance(rows.schema[value].dataType, IntegralType)
    # Widen integers to long so that the difference between adjacent values cannot overflow.
    values = F.col(value).cast("long") if is_integral else known(rows, value)
    return rows.groupBy(*groups, values.alias("value")).agg(
        F.count("*").alias("copies"), *[F.sum(name).alias(name) for name in sums]
    )


def with_cumulative_counts(value_counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add cumulative counts to `count_by_value` output for `quantile` and `lower_quantile`. Nulls are not counted."""
    counts_and_sums = value_counts.withColumns(
        {
            "counted": F.when(F.col("value").isNotNull(), F.col("copies")).otherwise(0),
            "amount": F.coalesce(
                F.col("value").cast("double") * F.col("copies"), F.lit(0.0)
            ),
        }
    )
    return with_running_aggregates(
        counts_and_sums, groups, ["value"], sums=["counted", "amount"]
    )


def _value_at_quantile(share: Fraction, ahead: int = 0) -> Column:
    position = (
        integer_divide(
            (F.col("counted_overall") - 1) * share.numerator, share.denominator
        )
        + ahead
    )
    return F.min(F.when(F.col("counted_so_far") > position, F.col("value")))


def lower_quantile(share: Fraction) -> Column:
    """Return the value at the zero-based sorted position ``floor(share * (n - 1))``."""
    return _value_at_quantile(share)


def quantile(share: Fraction) -> Column:
    """Interpolate linearly at the zero-based sorted position ``share * (n - 1)``, found with integer arithmetic."""
    lower = _value_at_quantile(share)
    remainder = (F.max("counted_overall") - 1) * share.numerator % share.denominator
    return (
        lower
        + (F.coalesce(_value_at_quantile(share, ahead=1), lower) - lower)
        * remainder.cast("int")
        / share.denominator
    )


def summarize(
    value_counts: DataFrame, groups: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max, exact quartiles and ``extra_aggs`` from `count_by_value` output."""
    n = F.sum("counted")
    low = F.min("value")
    high = F.max("value")
    deviation = F.col("value").cast("double") - safe_divide(
        "amount_overall", "counted_overall"
    )
    sum_of_squares = F.when(low == high, 0.0).otherwise(
        F.sum(deviation * deviation * F.col("counted"))
    )
    return (
        with_cumulative_counts(value_counts, groups)
        .groupBy(*groups)
        .agg(
            *extra_aggs,
            F.coalesce(n, F.lit(0)).alias("n"),
            safe_divide(F.sum("amount"), n).alias("mean"),
            F.when(n > 1, F.sqrt(safe_divide(sum_of_squares, n - 1))).alias("std"),
            low.cast("double").alias("minimum"),
            *[
                quantile(share).cast("double").alias(name)
                for name, share in QUARTILES.items()
            ],
            high.cast("double").alias("maximum"),
        )
    )


def describe(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Apply `summarize` to several numeric columns in one scan, returning one row per group and measure."""
    groups = [*by, "measure"]
    return summarize(count_by_value(melt(rows, measures, keep=by), groups), groups)


def column_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    shares: Sequence[Fraction],
    interpolate: bool = True,
) -> dict[str, list[float]]:
    """Collect a few exact quantiles per column to the driver. A column with no values maps to an empty list."""
    quantile_fn = quantile if interpolate else lower_quantile
    quantiles = (
        with_cumulative_counts(
            count_by_value(melt(rows, columns).dropna(), ["measure"]), ["measure"]
        )
        .groupBy("measure")
        .agg(F.array(*[quantile_fn(share).cast("double") for share in shares]))
    )
    return {name: [] for name in columns} | dict(quantiles.collect())


def box_figures(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute box plot statistics: quartiles, whiskers within 1.5 times the IQR, and the outlier count."""
    groups = ["measure", *by]
    value_counts = checkpoint(
        count_by_value(melt(rows, measures, keep=by).dropna(subset="value"), groups)
    )
    quartiles = (
        with_cumulative_counts(value_counts, groups)
        .groupBy(*groups)
        .agg(*[quantile(s).alias(name) for name, s in QUARTILES.items()])
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_inlier = F.greatest(q1 - value, value - q3) * 2 <= (q3 - q1) * 3
    return (
        join_lookup(
            value_counts, quartiles, groups, spread_by=["value"], null_safe=True
        )
        .groupBy(*groups)
        .agg(
            F.sum("copies").alias("n"),
            *[F.max(name).cast("double").alias(name) for name in QUARTILES],
            F.min(F.when(is_inlier, value)).cast("double").alias("whisker_low"),
            F.max(F.when(is_inlier, value)).cast("double").alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("copies"))).alias("outliers"),
        )
    )


def approximate_quantiles(
    rows: DataFrame,
    measures: Sequence[str],
    percents: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 4_000,
) -> DataFrame:
    """Estimate quantiles in one pass using mergeable sketches, with a rank error of about ``n / accuracy``.

    The 0th and 100th percentiles are exact.
    """
    sketches = (
        melt(rows, measures, keep=by, as_type="double")
        .dropna(subset="value")
        .groupBy("measure", *by)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(
                "value", [percent / 100 for percent in percents], accuracy
            ).alias("estimates"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    exact_bounds = {0: F.col("lowest"), 100: F.col("highest")}
    percentile_structs = [
        F.struct(
            F.lit(percent).alias("pct"),
            "n",
            exact_bounds.get(percent, F.col("estimates")[i]).alias("estimate"),
        )
        for i, percent in enumerate(percents)
    ]
    return sketches.select("measure", *by, F.inline(F.array(*percentile_structs)))

"""Aggregations for histograms, pair plots and density curves."""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import constant
from holdfast.functions.numeric import equal_width_bin, safe_divide, integer_divide
from holdfast.kernels.column_pairs import count_value_pairs_by_group
from holdfast.operators.rates import aggregate_churn, with_group_total
from holdfast.operators.rows import is_floating, known, melt

# Values within this fraction of a bandwidth are merged, which changes the density by less than 0.01%.
_MERGE_WIDTH = 1 / 256
# Beyond this many bandwidths the normal density is below 1e-31 of its peak.
_KERNEL_REACH = 12
_GRID_MARGIN = 3


def bin_indices(
    rows: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, Column]:
    """Return an equal-width bin index expression per column. Scans ``rows`` once to find the ranges."""
    if not columns:
        return {}
    values = {name: known(rows, name) for name in columns}
    ranges = rows.agg(
        *[F.array(F.min(value), F.max(value)) for value in values.values()]
    ).first()
    return {
        name: equal_width_bin(
            value,
            F.lit(low or 0),
            F.lit(high or 0),
            bins,
            exact=not is_floating(rows, name),
        )
        for (name, value), (low, high) in zip(values.items(), ranges)
    }


def histograms(
    rows: DataFrame, measures: Sequence[str], bins: int = 30, target: str = "target"
) -> DataFrame:
    """Compute the customer count, min, max and churn for every non-empty bin of each measure."""
    bin_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            bin_index.alias("bin"),
            F.col(name).cast("double").alias("value"),
        )
        for name, bin_index in bin_indices(rows, measures, bins).items()
    ]
    binned = rows.select(target, F.inline(F.array(*bin_structs))).dropna(subset="bin")
    min_max_aggs = [F.min("value").alias("lowest"), F.max("value").alias("highest")]
    share = safe_divide(
        "customers", F.sum("customers").over(Window.partitionBy("measure"))
    )
    return aggregate_churn(
        binned, ["measure", "bin"], *min_max_aggs, target=target
    ).withColumn("pct", 100 * share)


def compute_histograms(
    rows: DataFrame, measures: Sequence[str], bins: int = 20
) -> DataFrame:
    """Return ``lower_edge`` and ``count`` for every bin, including empty bins. All-null measures are skipped.

    Values are binned as decimals so that floating-point error cannot move them across a bin edge.
    """
    values = melt(rows, measures, as_type="decimal(30, 16)").dropna()
    min_max = values.groupBy("measure").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    ranges = F.broadcast(rows.sparkSession.createDataFrame(min_max.toArrow()))
    low = F.col("low")
    span = F.col("high") - F.col("low")
    raw_index = F.when(span == 0, 0).otherwise(
        integer_divide((F.col("value") - low) * bins, span)
    )
    bin_index = F.least(raw_index, F.lit(bins - 1))
    counts = (
        values.join(ranges, "measure")
        .groupBy("measure", bin_index.alias("bin"))
        .count()
    )
    lower_edge = low.cast("double") + span.cast("double") * F.col("bin") / bins
    return (
        ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .join(F.broadcast(counts), ["measure", "bin"], "left")
        .select(
            "measure",
            "bin",
            lower_edge.alias("lower_edge"),
            F.zeroifnull("count").alias("count"),
        )
    )


def bin_composition(
    rows: DataFrame, measure: str, category: str, bins: int = 30, target: str = "target"
) -> DataFrame:
    """Compute each category's share of each bin of a measure, ignoring rows where either is missing."""
    non_null_rows = rows.dropna(subset=[measure, category])
    bin_index = bin_indices(non_null_rows, [measure], bins)[measure]
    counts = aggregate_churn(
        non_null_rows, [bin_index.alias("bin"), category], target=target
    )
    return with_group_total(counts, ["bin"], "customers", "in_bin").select(
        "bin",
        category,
        "customers",
        safe_divide("customers", "in_bin").alias("share"),
        "churn_rate",
    )


def pair_counts(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram for every pair of measures, dropping nulls pairwise.

    Counts are pre-aggregated per Arrow batch to avoid exploding each row into its pairs.
    """
    names = sorted(measures)
    pairs = np.array(list(combinations(range(len(names)), 2)))
    bin_cols = [f"bin_{i}" for i in range(len(names))]
    group_cols = [f"group_{i}" for i in range(len(by))]

    def count_bin_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            counts
            for batch in filter(len, batches)
            for counts in count_value_pairs_by_group(batch, pairs, group_cols)
        )

    binned = rows.select(*map(bin_indices(rows, measures, bins).get, names), *by).toDF(
        *bin_cols, *group_cols
    )
    group_fields = [
        f"{name} {dtype}" for name, dtype in binned.select(group_cols).dtypes
    ]
    partial_counts = binned.mapInArrow(
        count_bin_pairs,
        ", ".join(["pair long, a long, b long, observed long", *group_fields]),
    )
    pair_names = [
        constant([names[i] for i in indices])[F.col("pair")] for indices in pairs.T
    ]
    return (
        partial_counts.groupBy("pair", "a", "b", *group_cols)
        .agg(F.sum("observed").alias("customers"))
        .select(
            *pair_names,
            F.col("a").cast("int"),
            F.col("b").cast("int"),
            *group_cols,
            "customers",
        )
        .toDF("var_1", "var_2", "bin_1", "bin_2", *by, "customers")
    )


def density_curves(
    rows: DataFrame, measures: Sequence[str], points: int = 200
) -> DataFrame:
    """Compute Gaussian kernel density estimates on a uniform grid, using Scott's rule for the bandwidth.

    Constant measures are skipped. Nearly equal values are merged first, so the kernel is evaluated
    per cluster rather than per row.
    """
    values = melt(rows, measures, as_type="double").dropna()
    bandwidth = F.col("bandwidth")
    start = F.col("start")
    step = F.col("step")
    grids = (
        values.groupBy("measure")
        .agg(
            F.count("*").alias("n"),
            (F.stddev_samp("value") * F.count("*") ** -0.2).alias("bandwidth"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .filter(F.col("low") < F.col("high"))
        .withColumn("start", F.col("low") - _GRID_MARGIN * bandwidth)
        .withColumn(
            "step", (F.col("high") + _GRID_MARGIN * bandwidth - start) / (points - 1)
        )
    )
    grids = F.broadcast(rows.sparkSession.createDataFrame(grids.toArrow()))
    clusters = (
        values.join(grids, "measure")
        .groupBy(
            "measure", F.floor((F.col("value") - start) / (bandwidth * _MERGE_WIDTH))
        )
        .agg(F.avg("value").alias("centre"), F.count("*").alias("copies"))
    )
    z = (F.col("x") - F.col("centre")) / bandwidth
    kernel = F.when(F.abs(z) < _KERNEL_REACH, F.exp(-z * z / 2)).otherwise(0.0)
    return (
        clusters.join(grids, "measure")
        .withColumn("grid_point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn("x", start + step * F.col("grid_point"))
        .groupBy("measure", "grid_point", "x", "bandwidth")
        .agg(
            F.sum(
                kernel
                * F.col("copies")
                / (F.col("n") * bandwidth * math.sqrt(2 * math.pi))
            ).alias("density")
        )
    )

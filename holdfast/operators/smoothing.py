"""Scalable robust local regression (LOWESS).

Fitting a line at every point over two thirds of the data takes quadratic time. Instead, Spark aggregates
the points into grid cells that widen geometrically away from the median, so a series has at most a few
thousand cells, each under 1% as wide as any window that contains it. Lines are fitted to the cell
aggregates, and each point is interpolated within its cell. The fit is exact if no two points share a cell.
Only one row per series or per cell is broadcast.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import divide_or_zero
from holdfast.kernels.local_regression import fit_bin_endpoints
from holdfast.sources.storage import checkpoint

_RESOLUTION = 512
_SKETCH_ACCURACY = 100_000
_PERFECT_FIT_TOLERANCE = 1e-9


def _assign_grid_cells(df: DataFrame) -> DataFrame:
    quantiles = F.percentile_approx(
        "x", [0.0, 1 / 3, 1 / 2, 2 / 3, 1.0], _SKETCH_ACCURACY
    )
    scale = F.coalesce(
        F.nullifzero(quantiles[3] - quantiles[1]),
        F.nullifzero(quantiles[4] - quantiles[0]),
        F.lit(1.0),
    )
    stats_df = df.groupBy("measure").agg(
        quantiles[2].alias("middle"), scale.alias("unit")
    )
    cell = F.rint(
        F.asinh((F.col("x") - F.col("middle")) / F.col("unit")) * _RESOLUTION
    ).cast("long")
    cell_center = F.col("middle") + F.sinh(cell / _RESOLUTION) * F.col("unit")
    joined_df = df.join(F.broadcast(stats_df), "measure")
    return joined_df.select(
        *df.columns, cell.alias("cell"), cell_center.alias("anchor")
    )


def _fit_local_regression(weighted_df: DataFrame, y: str) -> DataFrame:
    w = F.col("weight")
    d = F.col("x") - F.col("anchor")
    sum_terms = {
        "w": w,
        "wd": w * d,
        "wdd": w * d * d,
        "wy": w * F.col(y),
        "wdy": w * d * F.col(y),
    }
    cells_df = weighted_df.groupBy("measure", "cell", "anchor").agg(
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        F.count("*").alias("points"),
        F.count_if(w > 0).alias("weighted"),
        *[F.sum(term).alias(name) for name, term in sum_terms.items()],
    )

    def fit_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("cell")
        y_low, y_high = fit_bin_endpoints(pdf, 2 * pdf["points"].sum() // 3).T
        return pdf[["measure", "cell", "low", "high"]].assign(
            at_low=y_low, at_high=y_high
        )

    schema = "measure string, cell bigint, low double, high double, at_low double, at_high double"
    segments_df = cells_df.groupBy("measure").applyInPandas(fit_series, schema)
    relative_x = divide_or_zero(F.col("x") - F.col("low"), F.col("high") - F.col("low"))
    smoothed = F.coalesce(
        F.col("at_low") + relative_x * (F.col("at_high") - F.col("at_low")), F.col(y)
    )
    joined_df = weighted_df.join(F.broadcast(segments_df), ["measure", "cell"])
    return joined_df.withColumn("smoothed", smoothed).drop(
        "low", "high", "at_low", "at_high"
    )


def _update_robustness_weights(fitted_df: DataFrame, y: str) -> DataFrame:
    """Recompute the bisquare weights. A series with a near-zero median residual keeps its previous weights."""
    residual = F.abs(F.col(y) - F.col("smoothed"))
    median_bounds = F.percentile_approx(residual, [0.5, 0.5 + 1e-9], _SKETCH_ACCURACY)
    medians_df = fitted_df.groupBy("measure").agg(
        ((median_bounds[0] + median_bounds[1]) / 2).alias("typical")
    )
    bisquare = F.greatest(1 - (residual / (6 * F.col("typical"))) ** 2, F.lit(0.0)) ** 2
    weight = F.when(
        F.col("typical") < _PERFECT_FIT_TOLERANCE, F.col("weight")
    ).otherwise(bisquare)
    return (
        fitted_df.join(F.broadcast(medians_df), "measure")
        .withColumn("weight", weight)
        .drop("typical")
    )


def lowess(df: DataFrame, y: str, robust_iterations: int = 3) -> DataFrame:
    """Add the LOWESS fit as ``smoothed``. Expects a few series, keyed by ``measure``, each with distinct ``x``."""
    fitted_df = _fit_local_regression(
        checkpoint(_assign_grid_cells(checkpoint(df)).withColumn("weight", F.lit(1.0))),
        y,
    )
    for _ in range(robust_iterations):
        fitted_df = _fit_local_regression(
            _update_robustness_weights(checkpoint(fitted_df), y), y
        )
    return fitted_df.select(*df.columns, "smoothed")

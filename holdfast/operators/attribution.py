"""Model-agnostic Shapley values and partial dependence, computed by scoring perturbed copies of the input rows.

A `Scorer` takes a DataFrame with an ``inputs`` array column, in the model's feature order, and adds an
``output`` column. The copies are generated, scored and summed within one task, so only partial aggregates
are shuffled. For an `AdditiveTreeModel`, the same results are computed from its leaves without any copies.
"""

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import constant, quoted
from holdfast.functions.numeric import SEED
from holdfast.kernels.arrays import matrix_to_list_array, list_array_to_matrix
from holdfast.kernels.leaves import (
    AdditiveTreeModel,
    compute_ice_curves,
    compute_shapley_contributions,
)
from holdfast.kernels.walks import build_permutation_steps
from holdfast.operators.ordering import report_rank
from holdfast.operators.quantiles import column_quantiles
from holdfast.operators.sampling import sample_rows
from holdfast.sources.storage import checkpoint

Scorer = Callable[[DataFrame], DataFrame]

# Outputs are summed as integer multiples of this unit, so sums are order-independent and equal terms cancel exactly.
_FIXED_POINT_UNIT = 2.0**-40
_ROW_BATCH_SIZE = 512
# Below this row count, scoring permutations with ``predict`` is faster than iterating over all leaves in every task.
_MIN_ROWS_FOR_TREE_PATH = 500
COPIES_PER_TASK = 10_000_000


def _repartition_for_scoring(
    rows: DataFrame, copies_per_row: int, *by: str
) -> DataFrame:
    """Repartition so that all cores are used and each task scores at most about `COPIES_PER_TASK` perturbed rows."""
    checkpointed_df = checkpoint(rows)
    min_partitions = math.ceil(
        checkpointed_df.count() * copies_per_row / COPIES_PER_TASK
    )
    return checkpointed_df.repartition(
        max(min_partitions, rows.sparkSession.sparkContext.defaultParallelism), *by
    )


def _tree_contributions(
    trees: AdditiveTreeModel, background: np.ndarray, permutations: np.ndarray
) -> Column:
    """Return an array column with the Shapley contribution of each feature in ``inputs``."""
    quantized_trees = trees._replace(
        leaves=[
            (round(value / _FIXED_POINT_UNIT) * _FIXED_POINT_UNIT, bounds)
            for value, bounds in trees.leaves
        ]
    )

    @F.arrow_udf("array<double>")
    def contributions_udf(inputs: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            compute_shapley_contributions(
                quantized_trees, list_array_to_matrix(inputs), background, permutations
            )
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a filter inferred from an explode.
    return contributions_udf.asNondeterministic()("inputs")


def shapley_values(
    rows: DataFrame,
    key: str,
    features: Sequence[str],
    score: Scorer,
    population: DataFrame,
    background_size: int = 100,
    seed: int = SEED,
    unused: Sequence[str] = (),
    predict: Callable[[np.ndarray], np.ndarray] | None = None,
    trees: AdditiveTreeModel | None = None,
) -> DataFrame:
    """Estimate Shapley values by permutation sampling (Strumbelj and Kononenko 2014).

    Returns ``(key, feature, feature_value, contribution, output, baseline)`` for every row and feature.

    Starting from each background row sampled from ``population``, feature values are replaced with those of
    the explained row, one at a time in random order. A feature's contribution is the mean change in output
    at its step. The changes within a permutation sum to the total difference, so a row's contributions sum
    to its output minus ``baseline``, the mean output over the background rows.

    Features in ``unused``, which the model ignores, are skipped. For a model that runs in Python, pass
    ``predict``, the NumPy equivalent of ``score``, so that perturbed rows are scored inside the function that
    generates them. For a tree model, pass ``trees`` to evaluate the same permutations once per group of rows
    that a leaf cannot distinguish.
    """
    inputs = F.array(*features).cast("array<double>").alias("inputs")
    background_df = checkpoint(
        sample_rows(population, key, background_size, "background", seed).select(
            key, inputs
        )
    )
    baseline = score(background_df).agg(F.avg("output")).first()[0]
    background = np.array(
        [background_row for _, background_row in sorted(background_df.collect())]
    ).reshape(-1, len(features))
    permutations = np.random.default_rng(seed).random(background.shape).argsort(axis=1)
    feature = constant(features)[F.col("position")].alias("feature")
    output_cols = "output", F.lit(baseline).cast("double").alias("baseline")

    if trees and (predict is None or rows.count() >= _MIN_ROWS_FOR_TREE_PATH):
        scored_df = score(
            _repartition_for_scoring(rows.select(key, inputs), background_size, key)
        )
        exploded_features = F.posexplode(F.arrays_zip("inputs", "contribution")).alias(
            "position", "cell"
        )
        return (
            scored_df.withColumn(
                "contribution", _tree_contributions(trees, background, permutations)
            )
            .select(key, "output", exploded_features)
            .select(
                key,
                feature,
                F.col("cell.inputs").alias("feature_value"),
                "cell.contribution",
                *output_cols,
            )
        )

    inputs_df = _repartition_for_scoring(
        rows.select(key, inputs), background_size * (len(features) - len(unused) + 1)
    )
    used_mask = np.array([name not in unused for name in features])

    def generate_permutation_steps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROW_BATCH_SIZE):
                chunk = batch.slice(offset, _ROW_BATCH_SIZE)
                for background_row, permutation in zip(background, permutations):
                    row_indices, steps = build_permutation_steps(
                        list_array_to_matrix(chunk["inputs"]),
                        background_row,
                        permutation,
                        used_mask,
                    )
                    if predict:
                        steps["output"] = pa.array(
                            predict(list_array_to_matrix(steps.pop("inputs")))
                        )
                    yield pa.record_batch({key: chunk[key].take(row_indices), **steps})

    key_type = inputs_df.schema[key].dataType.simpleString()
    value_field_ddl = "output double" if predict else "inputs array<double>"
    steps_df = inputs_df.mapInArrow(
        generate_permutation_steps,
        f"{quoted(key)} {key_type}, last long, next long, {value_field_ddl}",
    )
    fixed_point_output = F.rint(F.col("output") / _FIXED_POINT_UNIT).cast("long")
    contributions_df = (
        (steps_df if predict else score(steps_df))
        .select(key, fixed_point_output.alias("units"), "last", "next")
        .select(
            key,
            "units",
            F.posexplode(F.array("last", "next")).alias("is_next", "position"),
        )
        .groupBy(key, "position")
        .agg(
            (
                F.sum(F.col("units") * (1 - 2 * F.col("is_next")))
                * _FIXED_POINT_UNIT
                / max(len(background), 1)
            ).alias("contribution")
        )
    )
    feature_values_df = score(inputs_df).select(
        key, "output", F.posexplode("inputs").alias("position", "feature_value")
    )
    return feature_values_df.join(contributions_df, [key, "position"], "left").select(
        key,
        feature,
        "feature_value",
        F.coalesce("contribution", F.lit(0.0)).alias("contribution"),
        *output_cols,
    )


def rank_features(contributions_df: DataFrame) -> DataFrame:
    """Aggregate a `shapley_values` result to one row per feature, ranked by mean absolute contribution."""
    abs_contribution = F.abs("contribution").cast("decimal(20,15)")
    return (
        contributions_df.groupBy("feature")
        .agg(F.avg(abs_contribution).cast("double").alias("mean_abs_contribution"))
        .withColumn("global_rank", report_rank("mean_abs_contribution", "feature"))
    )


def feature_grids(
    rows: DataFrame, features: Sequence[str], resolution: int = 100
) -> dict[str, list[float]]:
    """Build a partial dependence grid for each feature.

    The grid is the feature's distinct values if there are fewer than ``resolution``, and otherwise
    ``resolution`` evenly spaced points from the 5th to the 95th percentile.
    """
    grids = {
        name: sorted(row[0] for row in rows.select(name).distinct().take(resolution))
        for name in features
    }
    if high_cardinality_features := [
        name for name, values in grids.items() if len(values) == resolution
    ]:
        for name, (lower, upper) in column_quantiles(
            rows, high_cardinality_features, [Fraction(1, 20), Fraction(19, 20)]
        ).items():
            grids[name] = [
                lower + (upper - lower) * step / (resolution - 1)
                for step in range(resolution)
            ]
    return grids


def _tree_partial_dependence(
    rows: DataFrame,
    features: Sequence[str],
    trees: AdditiveTreeModel,
    grids: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Implement `compute_partial_dependence` for tree models, using one partial sum per batch and grid point."""

    def sum_ice_curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in (
            list_array_to_matrix(batch["inputs"]) for batch in batches if len(batch)
        ):
            for name, grid in grids.items():
                grid_arrays = (
                    pa.repeat(name, len(grid)),
                    np.arange(len(grid), dtype=np.int32),
                    np.array(grid, float),
                )
                total = compute_ice_curves(
                    trees, matrix, features.index(name), grid
                ).sum(axis=0)
                yield pa.record_batch(
                    [*grid_arrays, total, np.full(len(grid), len(matrix))],
                    [*group_cols, "total", "n"],
                )

    group_cols = ["feature", "grid_point", "grid_value"]
    inputs_df = _repartition_for_scoring(
        rows.select(F.array(*features).cast("array<double>").alias("inputs")),
        len(grids),
    )
    partial_sums_df = inputs_df.mapInArrow(
        sum_ice_curves,
        "feature string, grid_point int, grid_value double, total double, n long",
    )
    return partial_sums_df.groupBy(*group_cols).agg(
        (F.sum("total") / F.sum("n")).alias("mean_output")
    )


def compute_partial_dependence(
    rows: DataFrame,
    features: Sequence[str],
    score: Scorer,
    grids: Mapping[str, Sequence[float]],
    trees: AdditiveTreeModel | None = None,
) -> DataFrame:
    """Compute partial dependence: the mean output over all rows with one feature fixed at each of its grid values."""
    if trees:
        return _tree_partial_dependence(rows, features, trees, grids)
    grid_points = [
        {"feature": name, "grid_point": i, "grid_value": value}
        for name in grids
        for i, value in enumerate(grids[name])
    ]
    grid_schema = "array<struct<feature: string, grid_point: int, grid_value: double>>"
    perturbed_features = [
        (
            F.when(F.col("feature") == name, F.col("grid_value")).otherwise(F.col(name))
            if name in grids
            else name
        )
        for name in features
    ]
    perturbed_df = (
        _repartition_for_scoring(rows.select(*features), len(grid_points))
        .select("*", F.inline(F.from_json(F.lit(json.dumps(grid_points)), grid_schema)))
        .select(
            "feature",
            "grid_point",
            "grid_value",
            F.array(*perturbed_features).cast("array<double>").alias("inputs"),
        )
    )
    return (
        score(perturbed_df)
        .groupBy("feature", "grid_point", "grid_value")
        .agg(F.avg("output").alias("mean_output"))
    )

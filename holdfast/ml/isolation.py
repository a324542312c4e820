"""Outlier detection with an isolation forest.

Spark samples the rows for each tree and builds the trees in parallel. The model size depends only on its
hyperparameters (about 3 MB by default), so the whole forest is serialized to the scoring tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import SEED, indicator, seeded_hash, uniform
from holdfast.kernels.arrays import list_array_to_matrix
from holdfast.kernels.isolation_trees import (
    expected_path_length,
    build_isolation_tree,
    mean_path_lengths,
    iter_leaves,
)
from holdfast.kernels.leaves import AdditiveTreeModel
from holdfast.ml.stage import BaseEstimator, BaseTransformer
from holdfast.operators.ordering import with_rank
from holdfast.operators.quantiles import column_quantiles

# Anomaly score of a row whose mean path length equals the expected path length.
NEUTRAL_SCORE = 0.5


@dataclass
class IsolationForestModel(BaseTransformer):
    """Add an anomaly ``score`` between 0 and 1. Rows that are easier to isolate score higher."""

    features: Sequence[str]
    forest: np.ndarray
    sample_size: int

    def path_lengths(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes `path_length` for a feature matrix, for use on executors."""
        return partial(mean_path_lengths, self.forest)

    def path_length(self, inputs: Column) -> Column:
        """Return the mean number of splits needed to isolate a row, given its feature array."""
        compute_path_lengths = self.path_lengths()

        @F.arrow_udf("double")
        def path_length_udf(batch: pa.Array) -> pa.Array:
            return pa.array(compute_path_lengths(list_array_to_matrix(batch)))

        return path_length_udf(inputs)

    def tree_sum(self) -> AdditiveTreeModel:
        """Return the path length as an `AdditiveTreeModel`, for the fast path in `holdfast.operators.attribution`."""
        num_trees = len(self.forest)
        return AdditiveTreeModel(
            [
                (length / num_trees, bounds)
                for tree in self.forest
                for length, bounds in iter_leaves(tree)
            ]
        )

    def score_inputs(self, df: DataFrame) -> DataFrame:
        """Add the path length of ``inputs`` as ``output``. This is a `Scorer` for `holdfast.operators.attribution`."""
        return df.withColumn("output", self.path_length(F.col("inputs")))

    def _transform(self, df: DataFrame) -> DataFrame:
        expected_length = expected_path_length(self.sample_size)
        length = self.path_length(F.array(*self.features).cast("array<double>"))
        return df.withColumn(
            "score",
            (
                F.pow(2.0, -length / expected_length)
                if expected_length
                else F.lit(NEUTRAL_SCORE)
            ),
        )


@dataclass
class IsolationForest(BaseEstimator):
    """Fit each isolation tree on its own random sample of rows. Features must be numeric with no missing values."""

    features: Sequence[str]
    key: str
    trees: int = 500
    sample_size: int = 256
    seed: int = SEED

    def _samples(self, df: DataFrame, row_count: int, sample_size: int) -> DataFrame:
        """Return ``(tree, inputs)`` rows: a sample of distinct rows per tree, drawn from a random pool sized for all trees."""
        fraction = min(2 * self.trees * sample_size / row_count, 1.0)
        candidates_df = df.filter(
            uniform(self.key, "isolation pool", self.seed) < fraction
        )
        inputs = F.array(*self.features).cast("array<double>").alias("inputs")
        order_by = [seeded_hash(self.key, "isolation order", self.seed), self.key]
        pool_df = with_rank(
            candidates_df.select(self.key, inputs), [], order_by, "place"
        )
        pool_size = row_count if fraction == 1.0 else pool_df.count()

        rng = np.random.default_rng(self.seed)
        sampled_ranks = [
            rng.choice(pool_size, sample_size, replace=pool_size < sample_size) + 1
            for _ in range(self.trees)
        ]
        ranks_df = df.sparkSession.createDataFrame(
            pa.table({"tree": range(self.trees), "places": sampled_ranks})
        )
        return pool_df.join(
            F.broadcast(ranks_df.select("tree", F.explode("places").alias("place"))),
            "place",
        )

    def _fit(self, df: DataFrame) -> IsolationForestModel:
        row_count, seed = df.count(), self.seed
        sample_size = min(self.sample_size, row_count)
        if sample_size < 2:
            return IsolationForestModel(self.features, np.zeros((1, 3, 1)), sample_size)

        def fit_tree(sample: pa.Table) -> pa.Table:
            tree_id = sample["tree"][0].as_py()
            tree = build_isolation_tree(
                list_array_to_matrix(sample["inputs"]),
                np.random.default_rng([seed, tree_id]),
            )
            return pa.table({"tree": [tree_id], "nodes": [tree.ravel()]})

        num_partitions = min(
            self.trees, df.sparkSession.sparkContext.defaultParallelism
        )
        samples_df = (
            self._samples(df, row_count, sample_size)
            .select("tree", "inputs")
            .repartition(num_partitions, "tree")
        )
        fitted_trees = (
            samples_df.groupBy("tree")
            .applyInArrow(fit_tree, "tree bigint, nodes array<double>")
            .toArrow()
            .sort_by("tree")
        )
        forest = list_array_to_matrix(fitted_trees["nodes"]).reshape(self.trees, 3, -1)
        return IsolationForestModel(self.features, forest, sample_size)


@dataclass
class OutlierThresholdModel(BaseTransformer):
    """Add ``decision``, which is negative when ``score`` exceeds the threshold ``cut``, and a 0/1 ``outlier_label``.

    The default threshold flags every row that is easier to isolate than average.
    """

    cut: float = NEUTRAL_SCORE

    def _transform(self, df: DataFrame) -> DataFrame:
        decision = self.cut - F.col("score")
        return df.withColumns(
            {"decision": decision, "outlier_label": indicator(decision < 0)}
        )


@dataclass
class OutlierThresholdEstimator(BaseEstimator):
    """Fit the ``score`` threshold so that a ``contamination`` fraction of the training rows exceeds it."""

    contamination: float = 0.02

    def _fit(self, df: DataFrame) -> OutlierThresholdModel:
        return OutlierThresholdModel(
            *column_quantiles(df, ["score"], [1 - Fraction(str(self.contamination))])[
                "score"
            ]
        )

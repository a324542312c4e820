"""K-prototypes clustering for mixed numeric and categorical features (Huang 1998).

Rows and prototypes share the same feature fields: ``numbers``, ``categories`` and ``codes`` (the category hashes).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.functions.columns import quoted
from holdfast.functions.numeric import SEED, uniform
from holdfast.kernels.arrays import list_array_to_matrix
from holdfast.kernels.prototypes import (
    BLOCK_SCHEMA,
    CLUSTER_STATS_SCHEMA,
    Centroid,
    compute_cluster_stats,
    packed_block,
)
from holdfast.ml.stage import BaseEstimator, BaseTransformer
from holdfast.operators.rows import ensure_parallelism
from holdfast.sources.storage import checkpoint
from holdfast.sources.tables import create_local_table

_FEATURE_FIELDS = ("numbers", "categories", "codes")
# Costs below this threshold are just floating-point error from computing a mean.
_DUPLICATE_TOLERANCE = 1e-20


def _build_feature_columns(
    numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> dict[str, Column]:
    string_exprs = [f"string({quoted(name)})" for name in categorical_cols]
    return {
        "numbers": F.array(*numeric_cols).cast("array<double>"),
        "categories": F.expr(f"array({', '.join(string_exprs)})").cast("array<string>"),
        "codes": F.expr(
            f"array({', '.join(f'xxhash64({expr})' for expr in string_exprs)})"
        ).cast("array<bigint>"),
    }


def _to_centroids(prototypes: Sequence[dict]) -> list[Centroid]:
    return [
        (np.array(prototype["numbers"]), np.array(prototype["codes"], np.int64))
        for prototype in prototypes
    ]


@dataclass
class KPrototypesModel(BaseTransformer):
    """Assign each row to its nearest prototype, adding ``cluster`` and ``cost`` columns."""

    numeric: Sequence[str]
    categorical: Sequence[str]
    mismatch_cost: float
    prototypes: Sequence[dict]
    converged: bool = False

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Like `transform`, but for rows that already have the feature columns.

        Uses a UDF because a SQL expression for the costs would be replanned and recompiled in every iteration.
        """
        centroids = _to_centroids(self.prototypes)
        mismatch_cost = self.mismatch_cost

        @F.arrow_udf("cluster int, cost double")
        def find_nearest_cluster(numbers: pa.Array, codes: pa.Array) -> pa.Array:
            numbers, codes = list_array_to_matrix(numbers), list_array_to_matrix(codes)
            distances = np.array(
                [np.square(numbers - means).sum(axis=1) for means, _ in centroids]
            )
            mismatches = np.array(
                [(codes != modes).sum(axis=1) for _, modes in centroids]
            )
            costs = distances + mismatch_cost * mismatches
            return pa.StructArray.from_arrays(
                [costs.argmin(0).astype(np.int32), costs.min(0)], ["cluster", "cost"]
            )

        assigned_df = features_df.withColumn(
            "_cheapest", find_nearest_cluster("numbers", "codes")
        )
        return assigned_df.select("*", "_cheapest.*").drop("_cheapest")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster with its prototype's feature values."""
        column_types = {
            "cluster": "int",
            **dict.fromkeys(self.numeric, "double"),
            **dict.fromkeys(self.categorical, "string"),
        }
        records = [
            (i, *prototype["numbers"], *prototype["categories"])
            for i, prototype in enumerate(self.prototypes)
        ]
        return create_local_table(
            spark,
            records,
            ", ".join(
                f"{quoted(name)} {dtype}" for name, dtype in column_types.items()
            ),
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.assign(
            df.withColumns(_build_feature_columns(self.numeric, self.categorical))
        ).drop(*_FEATURE_FIELDS)


@dataclass
class KPrototypes(BaseEstimator):
    """Cluster by squared Euclidean distance plus ``mismatch_cost`` per mismatched category.

    Numeric features must have no missing values and be on comparable scales. Null is treated as its own category.
    Each iteration runs one aggregation over packed blocks of rows and collects only the cluster means and modes.
    """

    numeric: Sequence[str]
    categorical: Sequence[str]
    key: str
    clusters: int = 5
    mismatch_cost: float = 0.5
    max_iterations: int = 100
    seed: int = SEED

    def _model(
        self, prototypes: Sequence[dict], converged: bool = False
    ) -> KPrototypesModel:
        return KPrototypesModel(
            self.numeric, self.categorical, self.mismatch_cost, prototypes, converged
        )

    def _complete(self, features_df: DataFrame, prototypes: list[dict]) -> list[dict]:
        """Sample rows to fill in missing prototypes, favoring rows far from the existing ones (k-means++)."""
        while len(prototypes) < self.clusters:
            costs_df = (
                self._model(prototypes).assign(features_df)
                if prototypes
                else features_df.withColumn("cost", F.lit(1.0))
            )
            exponential_draw = -F.log1p(
                -uniform(self.key, f"prototype {len(prototypes)}", self.seed)
            )
            candidate = costs_df.orderBy(
                F.try_divide(exponential_draw, "cost").asc_nulls_last(), self.key
            ).first()
            if candidate is None or candidate.cost < _DUPLICATE_TOLERANCE:
                break
            prototypes = [
                *prototypes,
                {name: candidate[name] for name in _FEATURE_FIELDS},
            ]
        return prototypes

    def _recentre(
        self, blocks_df: DataFrame, prototypes: list[dict]
    ) -> tuple[list[dict], list[int]]:
        """Return the updated prototype (means and modes) and a membership digest for each non-empty cluster."""
        centroids = _to_centroids(prototypes)
        mismatch_cost = self.mismatch_cost

        def compute_partition_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                compute_cluster_stats(block, centroids, mismatch_cost)
                for batch in batches
                for block in batch.to_pylist()
            )

        stats_df = (
            blocks_df.mapInArrow(
                compute_partition_stats, from_arrow_schema(CLUSTER_STATS_SCHEMA)
            )
            .groupBy("cluster", "position", "category")
            .agg(
                F.sum("n").alias("n"),
                F.sum("total").alias("total"),
                F.bit_xor("digest").alias("digest"),
            )
            .groupBy("cluster", "position")
            .agg(
                F.min_by("category", F.struct(-F.col("n"), "category")).alias("mode"),
                (F.sum("total") / F.sum("n")).alias("mean"),
                F.bit_xor("digest").alias("digest"),
            )
            .withColumn("code", F.xxhash64("mode"))
        )
        stats = {(row.cluster, row.position): row for row in stats_df.collect()}
        non_empty_clusters = sorted({cluster for cluster, _ in stats})
        updated_prototypes = [
            {
                "numbers": [
                    stats[cluster, len(self.categorical) + i].mean
                    for i in range(len(self.numeric))
                ],
                "categories": [
                    stats[cluster, i].mode for i in range(len(self.categorical))
                ],
                "codes": [stats[cluster, i].code for i in range(len(self.categorical))],
            }
            for cluster in non_empty_clusters
        ]
        return updated_prototypes, [
            stats[cluster, -1].digest for cluster in non_empty_clusters
        ]

    def _fit(self, df: DataFrame) -> KPrototypesModel:
        assembled_df = df.withColumns(
            {
                **_build_feature_columns(self.numeric, self.categorical),
                "digest": F.xxhash64(self.key),
            }
        )
        features_df = ensure_parallelism(
            checkpoint(assembled_df.select(self.key, "digest", *_FEATURE_FIELDS))
        )
        blocks_df = checkpoint(
            features_df.drop(self.key).mapInArrow(
                lambda batches: map(packed_block, filter(len, batches)),
                from_arrow_schema(BLOCK_SCHEMA),
            )
        )
        prototypes = self._complete(features_df, [])
        membership_digests = None
        for _ in range(self.max_iterations):
            previous_digests = membership_digests
            updated_prototypes, membership_digests = self._recentre(
                blocks_df, prototypes
            )
            if membership_digests == previous_digests:
                return self._model(updated_prototypes, converged=True)
            prototypes = self._complete(features_df, updated_prototypes)
        return self._model(prototypes)

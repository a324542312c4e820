"""Imputers for missing numeric values. Observed values are never modified."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import as_double, literal
from holdfast.functions.numeric import SEED
from holdfast.ml.scaling import StandardScaler, compute_column_stats, exact_mean
from holdfast.ml.stage import BaseEstimator, BaseTransformer
from holdfast.operators.joins import join_lookup
from holdfast.operators.quantiles import MEDIAN, column_quantiles
from holdfast.operators.rows import (
    repartition_deterministically,
    default_partition_count,
)
from holdfast.operators.spatial import (
    EuclideanSpace,
    collect_neighbor_candidates,
    find_k_nearest,
    encode_point_id,
    build_grid_index,
)
from holdfast.sources.storage import checkpoint, materialize


@dataclass
class ConstantImputerModel(BaseTransformer):
    fills: Mapping[str, float | None]

    def filled(self) -> dict[str, Column]:
        return {
            name: F.expr(f"coalesce({as_double(name)}, {literal(fill_value)})")
            for name, fill_value in self.fills.items()
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.filled())


def _mean_or_zero(name: str) -> str:
    return f"coalesce({exact_mean(name)}, 0D)"


def _column_means(columns: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(map(_mean_or_zero, columns))})")


@dataclass
class MeanImputer(BaseEstimator):
    """Impute missing values with the training mean, or 0 if the column has no training values."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> ConstantImputerModel:
        stats = compute_column_stats(df, self.columns, _mean_or_zero)
        return ConstantImputerModel({name: mean for name, (mean,) in stats.items()})


@dataclass
class MedianImputer(BaseEstimator):
    """Impute missing values with the exact training median. Columns with no training values are not imputed."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> ConstantImputerModel:
        medians = column_quantiles(df, self.columns, [MEDIAN])
        return ConstantImputerModel(
            {
                name: quantiles[0] if quantiles else None
                for name, quantiles in medians.items()
            }
        )


def _inverse_distance_weighted_mean(neighbors: Column, column: str) -> Column:
    """Return the mean of ``column`` over the neighbors, weighted by inverse distance.

    Neighbors at distance zero would have infinite weight, so if any exist, only they are used, equally weighted.
    """

    def weight(neighbor: Column) -> Column:
        distance = neighbor["distance"]
        return F.when(neighbors[0]["distance"] > 0, 1 / distance).otherwise(
            (distance == 0).cast("double")
        )

    weighted_sum = F.aggregate(
        neighbors,
        F.lit(0.0),
        lambda acc, neighbor: acc + weight(neighbor) * neighbor["member"][column],
    )
    return weighted_sum / F.aggregate(
        neighbors, F.lit(0.0), lambda acc, neighbor: acc + weight(neighbor)
    )


@dataclass
class NeighborImputerModel(BaseTransformer):
    column: str
    donors: DataFrame
    cells: DataFrame
    units: Sequence[float]
    mean: float | None
    neighbors: int
    latitude: str
    longitude: str
    origin: str | None

    def _transform(self, df: DataFrame) -> DataFrame:
        value = F.expr(as_double(self.column))
        points_df = df.withColumn(
            "place",
            F.when(value.isNull(), encode_point_id(self.latitude, self.longitude)),
        )
        neighbors_df = find_k_nearest(
            points_df,
            self.cells,
            self.donors,
            self.neighbors,
            EuclideanSpace(*self.units),
        )
        estimate = _inverse_distance_weighted_mean(F.col("nearest"), self.column)
        estimates_df = materialize(
            neighbors_df.select("place", estimate.alias("_estimate"))
        )
        output_cols = {self.column: F.coalesce(value, "_estimate", F.lit(self.mean))}
        if self.origin:
            has_estimate = F.col("_estimate").isNotNull()
            output_cols[self.origin] = (
                F.when(value.isNotNull(), "observed")
                .when(has_estimate, "neighbors")
                .otherwise("mean")
            )
        return (
            join_lookup(points_df, estimates_df, ["place"])
            .withColumns(output_cols)
            .drop("place", "_estimate")
        )


@dataclass
class NeighborImputer(BaseEstimator):
    """Impute missing values from the k nearest training rows that have a value, weighted by inverse distance.

    Distance is Euclidean on standardized coordinates, with ties broken by the smallest ``key``. Rows without
    coordinates fall back to the training mean. ``origin`` names an optional output column that records the
    source of each value: ``observed``, ``neighbors`` or ``mean``.
    """

    column: str
    key: str
    neighbors: int = 5
    latitude: str = "latitude"
    longitude: str = "longitude"
    origin: str | None = None

    def _fit(self, df: DataFrame) -> NeighborImputerModel:
        scaler = StandardScaler([self.latitude, self.longitude, self.column]).fit(df)
        axis_scales = [
            scaler.deviations[self.latitude],
            scaler.deviations[self.longitude],
        ]
        value = F.expr(as_double(self.column)).alias(self.column)
        candidates_df = df.select(
            self.key,
            value,
            encode_point_id(self.latitude, self.longitude).alias("place"),
        )
        donors_df = collect_neighbor_candidates(
            candidates_df.dropna(), self.key, self.neighbors, [self.column]
        )
        return NeighborImputerModel(
            self.column,
            donors_df,
            build_grid_index(donors_df.drop("members"), EuclideanSpace(*axis_scales)),
            axis_scales,
            scaler.means[self.column],
            self.neighbors,
            self.latitude,
            self.longitude,
            self.origin,
        )


def _predictor_vector(means: Mapping[str, float]) -> Column:
    return array_to_vector(F.array(*ConstantImputerModel(means).filled().values()))


@dataclass
class ForestImputerModel(BaseTransformer):
    column: str
    predictor_means: Mapping[str, float]
    forest: RandomForestRegressionModel | None
    bounds: Sequence[float | None]
    tasks: int | None = None

    @property
    def importances(self) -> dict[str, float]:
        """Feature importance of each predictor, as its share of the forest's total variance reduction."""
        if self.forest is None:
            return dict.fromkeys(self.predictor_means, 0.0)
        return dict(
            zip(self.predictor_means, self.forest.featureImportances.toArray().tolist())
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        value = F.expr(as_double(self.column))
        if self.forest is None:
            return df.withColumn(self.column, value)
        predictions_df = self.forest.transform(
            df.withColumn("_predictors", _predictor_vector(self.predictor_means))
        )
        lower, upper = map(F.lit, self.bounds)
        imputed = F.coalesce(value, F.least(F.greatest("_estimate", lower), upper))
        return predictions_df.withColumn(self.column, imputed).drop(
            "_predictors", "_estimate"
        )


@dataclass
class ForestImputer(BaseEstimator):
    """Impute missing values by random forest regression on numeric predictors.

    Missing predictor values are replaced with their training means. Predictions are clipped to ``bounds``,
    which defaults to the range of the training values. To impute several columns from one another, add one
    imputer per column to a ``Pipeline``. ``tasks`` is the number of partitions used for fitting; it defaults
    to `default_partition_count` and is saved with the model.
    """

    column: str
    predictors: Sequence[str]
    key: str
    trees: int = 50
    max_depth: int = 10
    min_leaf_rows: int = 20
    bounds: Sequence[float] | None = None
    tasks: int | None = None
    seed: int = SEED

    def _fit(self, df: DataFrame) -> ForestImputerModel:
        value = F.expr(as_double(self.column)).alias("_value")
        train_df = checkpoint(
            df.select(self.key, value, *self.predictors).dropna(subset="_value")
        )
        min_max = F.array(F.min("_value"), F.max("_value"))
        row_count, value_range, mean_values = train_df.agg(
            F.count("*"), min_max, _column_means(self.predictors)
        ).first()
        means = dict(zip(self.predictors, mean_values))
        num_partitions = self.tasks or default_partition_count(row_count)
        regressor = RandomForestRegressor(
            featuresCol="_predictors",
            labelCol="_value",
            predictionCol="_estimate",
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="all",
            cacheNodeIds=True,
            seed=self.seed,
        )
        vectors_df = repartition_deterministically(
            train_df, self.key, num_partitions
        ).withColumn("_predictors", _predictor_vector(means))
        forest = regressor.fit(vectors_df) if row_count else None
        return ForestImputerModel(
            self.column, means, forest, self.bounds or value_range, num_partitions
        )

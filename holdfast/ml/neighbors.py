"""Spatial feature that counts the training customers within a given radius."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.ml.stage import BaseEstimator, BaseTransformer
from holdfast.operators.joins import join_lookup
from holdfast.operators.spatial import (
    SphericalSpace,
    encode_point_id,
    build_grid_index,
    sum_weights_within_radius,
)


@dataclass
class NeighborCounterModel(BaseTransformer):
    cells: DataFrame
    output: str
    radius_km: float
    latitude: str
    longitude: str
    training_marker: str | None

    def _transform(self, df: DataFrame) -> DataFrame:
        points_df = df.withColumn(
            "place", encode_point_id(self.latitude, self.longitude)
        )
        counts_df = sum_weights_within_radius(
            points_df, self.cells, self.radius_km
        ).withColumnRenamed("weight", self.output)
        self_count = (
            F.col(self.training_marker).isNotNull().cast("int")
            if self.training_marker in df.columns
            else 0
        )
        neighbor_count = F.when(
            F.col("place").isNotNull(), F.zeroifnull(self.output) - self_count
        ).alias(self.output)
        return join_lookup(points_df, counts_df, ["place"]).select(
            *df.columns, neighbor_count
        )


@dataclass
class NeighborCounter(BaseEstimator):
    """Count the training rows within a great-circle radius. Rows without coordinates get null.

    ``training_marker`` names a column that is non-null only for training rows, which are then excluded
    from their own count.
    """

    output: str
    radius_km: float = 10.0
    latitude: str = "latitude"
    longitude: str = "longitude"
    training_marker: str | None = None

    def _fit(self, df: DataFrame) -> NeighborCounterModel:
        point_counts_df = df.groupBy(
            encode_point_id(self.latitude, self.longitude).alias("place")
        ).agg(F.count("*").alias("weight"))
        grid_index_df = build_grid_index(point_counts_df.dropna(), SphericalSpace())
        return NeighborCounterModel(
            grid_index_df,
            self.output,
            self.radius_km,
            self.latitude,
            self.longitude,
            self.training_marker,
        )

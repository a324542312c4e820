"""Geospatial analysis of customer locations and neighbour density."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.geo import grid_cell
from holdfast.ml.neighbors import NeighborCounter
from holdfast.operators.distributions import histograms
from holdfast.operators.quantiles import MEDIAN, column_quantiles
from holdfast.operators.rates import aggregate_churn
from holdfast.operators.spatial import with_nearest_neighbor
from holdfast.sources.storage import checkpoint
from holdfast.telecom.customers import (
    INCOME,
    LOCATION,
    STATUS,
    load_all_customers,
    load_labelled_customers,
    filter_labelled,
    with_coordinates,
)
from holdfast.telecom.features import NEIGHBOR_COUNT_COLUMN
from holdfast.telecom.schema import KEY, TARGET
from holdfast.telecom.workspace import Workspace

_LOCATION_COLUMNS = [KEY, TARGET, "latitude", "longitude"]


def grid_rates(customers: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Aggregate churn by grid cell for labelled customers with parsed coordinates. See `geo_density`."""
    cell_cols = [
        grid_cell("latitude", cells_per_degree).alias("lat_cell"),
        grid_cell("longitude", cells_per_degree).alias("lon_cell"),
    ]
    missing_income_count = F.count_if(F.col("median_income").isNull()).alias(
        "missing_income"
    )
    return aggregate_churn(
        customers.dropna(subset="latitude"), cell_cols, missing_income_count
    )


def density_rates(customers: DataFrame) -> DataFrame:
    """Aggregate churn by neighbour count for labelled customers with parsed coordinates. See `neighbor_density_churn`."""
    locations = checkpoint(customers.select(*_LOCATION_COLUMNS)).dropna()
    neighbor_counts = checkpoint(
        NeighborCounter(NEIGHBOR_COUNT_COLUMN, training_marker=TARGET)
        .fit(locations)
        .transform(locations)
    )
    median = next(
        iter(
            column_quantiles(neighbor_counts, [NEIGHBOR_COUNT_COLUMN], [MEDIAN])[
                NEIGHBOR_COUNT_COLUMN
            ]
        ),
        None,
    )
    return histograms(neighbor_counts, [NEIGHBOR_COUNT_COLUMN]).select(
        "bin",
        F.col("lowest").cast("long"),
        F.col("highest").cast("long"),
        "customers",
        "churned",
        "churn_rate",
        F.lit(median).cast("double").alias("median_neighbors"),
    )


def geo_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count, churn rate and missing income count per 0.1-degree grid cell."""
    return grid_rates(
        with_coordinates(
            load_labelled_customers(Workspace(spark, data_dir), LOCATION, INCOME)
        )
    )


def neighbor_density_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates by the number of other labelled customers within 10 km, in 30 bins."""
    return density_rates(
        with_coordinates(load_labelled_customers(Workspace(spark, data_dir), LOCATION))
    )


def training_neighbor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other labelled customers within 10 km of each customer. Publishes the fitted model."""
    workspace = Workspace(spark, data_dir)
    customers = checkpoint(
        with_coordinates(load_all_customers(workspace, LOCATION, STATUS)).select(
            *_LOCATION_COLUMNS
        )
    )
    model = NeighborCounter(NEIGHBOR_COUNT_COLUMN, training_marker=TARGET).fit(
        filter_labelled(customers)
    )
    workspace.publish("training_neighbor_count", model=model)
    return model.transform(customers).select(KEY, NEIGHBOR_COUNT_COLUMN)


def neighbors_without_income(customers: DataFrame) -> DataFrame:
    """Compute `missing_income_neighbors` for the given labelled customers with parsed coordinates."""
    locations = checkpoint(
        customers.filter(F.col("median_income").isNull()).select(*_LOCATION_COLUMNS)
    ).dropna()
    count_col = "neighbors_within_20km"
    neighbor_counts = (
        NeighborCounter(count_col, radius_km=20, training_marker=TARGET)
        .fit(locations)
        .transform(locations)
    )
    return with_nearest_neighbor(neighbor_counts, KEY).select(
        KEY,
        f"nearest_{KEY}",
        "distance_km",
        count_col,
        (F.col(count_col) == 0).alias("is_isolated"),
    )


def missing_income_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether customers with missing area income are spatially clustered.

    Returns each customer's nearest neighbour and neighbour count within 20 km, both within that subset.
    """
    return neighbors_without_income(
        with_coordinates(
            load_labelled_customers(Workspace(spark, data_dir), LOCATION, INCOME)
        )
    )

"""Exact radius counts and nearest neighbor search, without a pairwise join of the customers in an area.

Rows are first deduplicated to distinct points, identified by ``place``. The points are then indexed on
seven nested grids, each 16 times finer than the last: a cell lists up to 256 non-empty child cells
(``parts``) with their weights and bounding boxes. A search joins each point to the root cell and descends
one level per join. Children entirely within the search radius are counted in bulk, those outside it are
pruned, and only the rest are expanded. Regardless of density, a search therefore examines individual
points only near the boundary of its radius.

The grids are only used to group points. Distance bounds come from bounding boxes in the Cartesian
coordinates of a `SphericalSpace` or `EuclideanSpace`, so the poles and the antimeridian need no special
handling.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions import geo
from holdfast.operators.joins import (
    broadcast_limit,
    fits_broadcast,
    join_lookup,
    salted_join,
)
from holdfast.sources.storage import checkpoint, materialize

_LEVELS = 7
_BITS_PER_LEVEL = 4
_BITS_PER_COORDINATE = _LEVELS * _BITS_PER_LEVEL
_MIN_LATITUDE_TICKS = -geo.MAX_LATITUDE * geo.FIXED_POINT_SCALE
_MIN_LONGITUDE_TICKS = -geo.MAX_LONGITUDE * geo.FIXED_POINT_SCALE
# Prevents floating-point error in bounding box distances from pruning points that tie in exact arithmetic.
_DISTANCE_TOLERANCE = 1e-9
_BYTES_PER_PART = 64


def encode_point_id(latitude: str, longitude: str) -> Column:
    """Pack both coordinates, to five decimal places, into one long. Return null unless both are valid."""
    is_valid = (F.abs(latitude) <= geo.MAX_LATITUDE) & (
        F.abs(longitude) <= geo.MAX_LONGITUDE
    )
    lat = geo.to_fixed_point(latitude) - _MIN_LATITUDE_TICKS
    lon = geo.to_fixed_point(longitude) - _MIN_LONGITUDE_TICKS
    return F.when(is_valid, F.shiftleft(lat, _BITS_PER_COORDINATE) + lon)


def _decode_point_id(point: str) -> tuple[Column, Column]:
    lat = F.shiftright(point, _BITS_PER_COORDINATE)
    lon = F.col(point).bitwiseAND((1 << _BITS_PER_COORDINATE) - 1)
    return lat + _MIN_LATITUDE_TICKS, lon + _MIN_LONGITUDE_TICKS


@dataclass(frozen=True)
class SphericalSpace:
    """Great-circle distance in kilometres."""

    def axes(self, point: str) -> dict[str, Column]:
        lat, lon = (
            angle * geo.RADIANS_PER_FIXED_POINT_UNIT
            for angle in _decode_point_id(point)
        )
        xy_radius = F.cos(lat) * geo.EARTH_RADIUS_KM
        return {
            "x": xy_radius * F.cos(lon),
            "y": xy_radius * F.sin(lon),
            "z": F.sin(lat) * geo.EARTH_RADIUS_KM,
        }

    def distance(self, left: str, right: str) -> Column:
        return geo.haversine_km(*_decode_point_id(left), *_decode_point_id(right))


@dataclass(frozen=True)
class EuclideanSpace:
    """Euclidean distance after dividing latitude and longitude, in degrees, by their respective units."""

    latitude_unit: float
    longitude_unit: float

    def _scaled(self, lat: Column, lon: Column) -> tuple[Column, Column]:
        return lat / (self.latitude_unit * geo.FIXED_POINT_SCALE), lon / (
            self.longitude_unit * geo.FIXED_POINT_SCALE
        )

    def axes(self, point: str) -> dict[str, Column]:
        return dict(zip("xy", self._scaled(*_decode_point_id(point))))

    def distance(self, left: str, right: str) -> Column:
        return F.hypot(
            *self._scaled(
                *(
                    a - b
                    for a, b in zip(_decode_point_id(left), _decode_point_id(right))
                )
            )
        )


def _cell(point: str, level: int) -> Column:
    """Return a point's cell ID at a grid level. Level 0 is the point itself, and the top level has a single cell."""
    mask = (1 << _BITS_PER_COORDINATE) - (1 << level * _BITS_PER_LEVEL)
    return F.col(point).bitwiseAND(mask << _BITS_PER_COORDINATE | mask) + (
        level << 2 * _BITS_PER_COORDINATE
    )


def build_grid_index(
    points_df: DataFrame, space: SphericalSpace | EuclideanSpace
) -> DataFrame:
    """Build and materialize the ``(cell, parts)`` index from distinct ``(place, weight)`` rows."""
    axes = space.axes("place")
    edges = [
        F.struct(_cell("place", i + 1).alias("cell"), _cell("place", i).alias("part"))
        for i in range(_LEVELS)
    ]
    bbox = [
        agg(axis).alias(f"{side}_{axis}")
        for axis in axes
        for side, agg in (("low", F.min), ("high", F.max))
    ]
    # A child cell with a single point takes that point's ID, so searches need not descend into it.
    child_id = F.when(F.count("*") == 1, F.min("place")).otherwise(F.col("part"))
    summary = F.struct(child_id.alias("id"), F.sum("weight").alias("weight"), *bbox)
    return materialize(
        points_df.withColumns(axes)
        .select("*", F.inline(F.array(*edges)))
        .groupBy("cell", "part")
        .agg(summary.alias("summary"), F.count("*").alias("n"))
        .groupBy("cell")
        .agg(F.collect_list("summary").alias("parts"), F.sum("n").alias("n"))
        .filter((F.col("n") > 1) | (F.col("cell") == _cell("cell", _LEVELS)))
        .drop("n")
    )


def _start(points_df: DataFrame, space: SphericalSpace | EuclideanSpace) -> DataFrame:
    """Build the initial frontier, one row per distinct point. With a broadcast index, the traversal shuffles only here."""
    spark = points_df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    distinct_df = (
        points_df.select("place", _cell("place", _LEVELS).alias("cell"))
        .dropna()
        .distinct()
    )
    return distinct_df.repartition(num_partitions, "place").withColumns(
        space.axes("place")
    )


def _cell_level() -> Column:
    return F.shiftright("cell", 2 * _BITS_PER_COORDINATE)


def _non_broadcastable_levels(index_df: DataFrame) -> set[int]:
    """Return the grid levels too large to broadcast. Coarse levels have few cells regardless of the point count."""
    if fits_broadcast(index_df):
        return set()
    level_sizes = (
        index_df.groupBy(_cell_level())
        .agg(F.sum(F.size("parts")) * _BYTES_PER_PART)
        .collect()
    )
    return {
        level
        for level, size in level_sizes
        if size > broadcast_limit(index_df.sparkSession)
    }


def _open(
    frontier_df: DataFrame, index_df: DataFrame, level: int, large_levels: set[int]
) -> DataFrame:
    """Expand each cell into its children. Rows with no matching cell pass through with a null ``part``."""
    if level in large_levels:
        joined_df = salted_join(
            checkpoint(frontier_df),
            index_df.filter(_cell_level() == level),
            ["cell"],
            ["place"],
        )
    else:
        # All small levels reuse the same broadcast.
        joined_df = frontier_df.join(
            F.broadcast(index_df.filter(~_cell_level().isin(large_levels))),
            "cell",
            "left",
        )
    return joined_df.select(
        *frontier_df.columns, F.explode_outer("parts").alias("part")
    )


def _bounding_box_distances(axes: Sequence[str]) -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distance from a point to a child cell's bounding box."""
    min_deltas, max_deltas = [], []
    for axis in axes:
        low_delta = F.col(f"part.low_{axis}") - F.col(axis)
        high_delta = F.col(axis) - F.col(f"part.high_{axis}")
        min_deltas.append(F.greatest(low_delta, high_delta, F.lit(0.0)))
        max_deltas.append(F.least(low_delta, high_delta))
    return tuple(
        F.sqrt(reduce(operator.add, (d * d for d in deltas)))
        for deltas in (min_deltas, max_deltas)
    )


def sum_weights_within_radius(
    points_df: DataFrame, index_df: DataFrame, radius_km: float
) -> DataFrame:
    """Materialize ``(place, weight)``: the total indexed weight within a great-circle radius of each point.

    The index must be built with `SphericalSpace`. Points with nothing in range may be omitted.
    """
    axes = list(SphericalSpace().axes("place"))
    chord = (
        2
        * geo.EARTH_RADIUS_KM
        * math.sin(min(radius_km / geo.EARTH_RADIUS_KM, math.pi) / 2)
        + _DISTANCE_TOLERANCE
    )
    min_dist, max_dist = _bounding_box_distances(axes)
    next_cell = F.when(max_dist > chord, F.col("part.id")).alias("cell")
    is_done = F.col("part").isNull()
    weight = (
        F.when(is_done, F.col("weight"))
        .when(max_dist <= chord, F.col("part.weight"))
        .otherwise(0)
        .alias("weight")
    )
    total_weight = F.sum("weight").alias("weight")

    large_levels = _non_broadcastable_levels(index_df)
    frontier_df = _start(points_df, SphericalSpace()).withColumn("weight", F.lit(0))
    for level in range(_LEVELS, 0, -1):
        in_range_df = _open(frontier_df, index_df, level, large_levels).filter(
            is_done | (min_dist <= chord)
        )
        frontier_df = in_range_df.select("place", *axes, next_cell, weight)
        if level - 1 in large_levels:
            frontier_df = frontier_df.groupBy("place", *axes, "cell").agg(total_weight)
    return materialize(frontier_df.groupBy("place").agg(total_weight))


def collect_neighbor_candidates(
    df: DataFrame, key: str, k: int, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``(place, weight, members)`` with the ``k`` smallest keys at each point.

    Distance ties are broken by key, so no other rows can be among the ``k`` nearest neighbors.
    """
    # Spark applies the row_number limit within each task before the shuffle, so dense points do not cause skew.
    row_number = F.row_number().over(Window.partitionBy("place").orderBy(key))
    return materialize(
        df.dropna(subset="place")
        .withColumn("number", row_number)
        .filter(F.col("number") <= k)
        .groupBy("place")
        .agg(
            F.count("*").alias("weight"),
            F.collect_list(F.struct(key, *value_cols)).alias("members"),
        )
    )


def find_k_nearest(
    points_df: DataFrame,
    index_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    space: SphericalSpace | EuclideanSpace,
) -> DataFrame:
    """Return ``(place, nearest)`` with each point's ``k`` nearest members from `collect_neighbor_candidates`.

    ``nearest`` is an array of ``(distance, member)``, sorted by distance and then key.
    """
    axes = list(space.axes("place"))
    min_dist, max_dist = _bounding_box_distances(axes)
    child_cols = {
        "cell": F.col("part.id"),
        "weight": F.col("part.weight"),
        "near": min_dist,
        "far": max_dist,
    }
    frontier_cols = [
        F.coalesce(value, name).alias(name) for name, value in child_cols.items()
    ]
    # The k-th neighbor is no farther than the k-th smallest max distance, or that of any cell with at least k members.
    point_window = Window.partitionBy("place").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    upper_bounds = [
        F.nth_value("far", k),
        F.min(F.when(F.col("weight") >= k, F.col("far"))),
    ]
    search_radius = F.least(
        "reach", *[bound.over(point_window.orderBy("far")) for bound in upper_bounds]
    )
    in_range = F.col("near") <= F.col("reach") + _DISTANCE_TOLERANCE

    initial_state = {
        "weight": F.lit(0),
        "near": F.lit(0.0),
        "far": F.lit(math.inf),
        "reach": F.lit(math.inf),
    }
    large_levels = _non_broadcastable_levels(index_df)
    frontier_df = _start(points_df, space).withColumns(initial_state)
    for level in range(_LEVELS, 0, -1):
        expanded_df = _open(frontier_df, index_df, level, large_levels).select(
            "place", *axes, "reach", *frontier_cols
        )
        frontier_df = (
            expanded_df.filter(in_range)
            .withColumn("reach", search_radius)
            .filter(in_range)
        )

    pairs_df = frontier_df.select("place", "cell")
    if not fits_broadcast(candidates_df):
        pairs_df = checkpoint(pairs_df)
    neighbor = F.struct(space.distance("place", "cell").alias("distance"), "member")
    return (
        join_lookup(
            pairs_df,
            candidates_df.select(F.col("place").alias("cell"), "members"),
            ["cell"],
            spread_by=["place"],
        )
        .select("place", "cell", F.explode("members").alias("member"))
        .groupBy("place")
        .agg(F.slice(F.sort_array(F.collect_list(neighbor)), 1, k).alias("nearest"))
    )


def with_nearest_neighbor(
    df: DataFrame, key: str, latitude: str = "latitude", longitude: str = "longitude"
) -> DataFrame:
    """Add ``nearest_<key>`` and ``distance_km`` for each row's nearest other row, with no distance limit."""
    points_df = df.withColumn("place", encode_point_id(latitude, longitude))
    candidates_df = collect_neighbor_candidates(points_df, key, 2)
    knn_df = find_k_nearest(
        candidates_df,
        build_grid_index(candidates_df.drop("members"), SphericalSpace()),
        candidates_df,
        2,
        SphericalSpace(),
    )
    nearest = F.get(
        F.filter("nearest", lambda neighbor: neighbor["member"][key] != F.col(key)), 0
    )
    return join_lookup(
        points_df, materialize(knn_df), ["place"], spread_by=[key]
    ).select(
        *df.columns,
        nearest["member"][key].alias(f"nearest_{key}"),
        nearest["distance"].alias("distance_km"),
    )

"""Tests comparing the hierarchical grid search with brute-force pairwise distances."""

import numpy as np
import pandas as pd
import pytest

from holdfast.ml.imputation import NeighborImputerModel, NeighborImputer
from holdfast.ml.neighbors import NeighborCounter, NeighborCounterModel
from holdfast.operators.spatial import with_nearest_neighbor

SCHEMA = "k string, latitude double, longitude double, income double"


@pytest.fixture(scope="module")
def points() -> pd.DataFrame:
    """Generate duplicate, densely and loosely clustered, antimeridian, polar and isolated points."""
    rng = np.random.default_rng(3)
    point_groups = [
        np.tile([34.5, -117.5], (400, 1)),
        rng.normal([34.5, -117.39], 0.0003, (300, 2)),
        rng.normal([34.5, -117.5], 0.08, (300, 2)),
        np.column_stack(
            [
                rng.normal(0, 0.05, 80),
                rng.choice([-1, 1], 80) * rng.uniform(179.9, 180, 80),
            ]
        ),
        rng.uniform([89.9, -180], [89.999, 180], (80, 2)),
        rng.uniform([-80, -180], [80, 180], (40, 2)),
    ]
    pdf = pd.DataFrame(
        np.vstack(point_groups).round(5), columns=["latitude", "longitude"]
    )
    income = np.where(rng.random(len(pdf)) < 0.3, np.nan, rng.uniform(1, 100, len(pdf)))
    return pdf.assign(
        k=[f"{i:04}" for i in rng.permutation(len(pdf))], income=income
    ).sort_values("k")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")


def pairwise_distances_km(points: pd.DataFrame) -> np.ndarray:
    lat, lon = (
        np.rint(points[name].to_numpy() * 1e5) for name in ("latitude", "longitude")
    )
    lon_diff = np.abs(lon[:, None] - lon)
    deltas = (
        np.radians([np.abs(lat[:, None] - lat), np.minimum(lon_diff, 360e5 - lon_diff)])
        / 1e5
    )
    cos_lat = np.cos(np.radians(lat / 1e5))
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(
                np.sin(deltas[0] / 2) ** 2
                + np.outer(cos_lat, cos_lat) * np.sin(deltas[1] / 2) ** 2
            )
        )
    )


def test_radius_counts_match_brute_force(spark, points, either_join):
    df = spark.createDataFrame(points)
    actual = (
        NeighborCounter("n", training_marker="k")
        .fit(df)
        .transform(df)
        .toPandas()
        .sort_values("k")
    )
    assert (
        actual["n"].tolist()
        == ((pairwise_distances_km(points) <= 10).sum(axis=1) - 1).tolist()
    )


def test_nearest_neighbor_matches_brute_force(spark, points):
    actual = (
        with_nearest_neighbor(spark.createDataFrame(points), "k")
        .toPandas()
        .sort_values("k")
    )
    distances = pairwise_distances_km(points) + np.diag(np.full(len(points), np.inf))
    assert (
        actual["nearest_k"].tolist()
        == points["k"].to_numpy()[distances.argmin(axis=1)].tolist()
    )
    np.testing.assert_allclose(actual["distance_km"], distances.min(axis=1))


def test_knn_imputation_matches_brute_force(spark, points, either_join):
    df = spark.createDataFrame(points)
    actual = (
        NeighborImputer("income", "k").fit(df).transform(df).toPandas().sort_values("k")
    )

    coords = np.rint(points[["latitude", "longitude"]].to_numpy() * 1e5)
    expected = points["income"].to_numpy().copy()
    donors = np.flatnonzero(~np.isnan(expected))
    for missing_idx in np.flatnonzero(np.isnan(expected)):
        distances = np.hypot(
            *((coords[donors] - coords[missing_idx]) / coords.std(axis=0)).T
        )
        nearest = np.argsort(distances, kind="stable")[:5]
        weights = (
            distances[nearest] == 0 if distances.min() == 0 else 1 / distances[nearest]
        )
        expected[missing_idx] = np.average(expected[donors[nearest]], weights=weights)
    np.testing.assert_allclose(actual["income"], expected)


def test_reloaded_counter_counts_neighbors_of_new_rows(table, tmp_path):
    NeighborCounter("n").fit(table(SCHEMA, [("a", 0.0, 0.0)])).save(
        f"{tmp_path}/counter"
    )
    new_df = table(
        SCHEMA,
        [
            ("near", 0.0, 0.08),
            ("far", 0.0, 0.1),
            ("nowhere", None, 0.0),
            ("impossible", 91.0, 0.0),
        ],
    )
    counts_df = NeighborCounterModel.load(f"{tmp_path}/counter").transform(new_df)
    assert dict(counts_df.select("k", "n").collect()) == {
        "near": 1,
        "far": 0,
        "nowhere": None,
        "impossible": None,
    }


def test_reloaded_imputer_falls_back_to_fewer_neighbors_or_mean(table, tmp_path):
    train_df = table(
        SCHEMA, [("a", 0.0, 1.0, 10.0), ("b", 0.0, 3.0, 30.0), ("c", None, None, 50.0)]
    )
    NeighborImputer("income", "k", origin="origin").fit(train_df).save(
        f"{tmp_path}/imputer"
    )
    new_df = table(
        SCHEMA,
        [
            ("beside", 0.0, 0.0),
            ("on top", 0.0, 1.0),
            ("nowhere",),
            ("known", 0.0, 0.0, 7.0),
        ],
    )
    imputed = (
        NeighborImputerModel.load(f"{tmp_path}/imputer").transform(new_df).collect()
    )
    assert {row.k: (round(row.income, 9), row.origin) for row in imputed} == {
        "beside": (15, "neighbors"),
        "on top": (10, "neighbors"),
        "nowhere": (30, "mean"),
        "known": (7, "observed"),
    }

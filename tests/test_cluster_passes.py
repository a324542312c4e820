"""Tests for the k-prototypes iterations over packed row blocks."""

import numpy as np
import pyarrow as pa
import pytest

from holdfast.kernels.prototypes import compute_cluster_stats, packed_block
from holdfast.ml.clustering import KPrototypes


def test_cluster_stats_are_pre_aggregated_per_block():
    distinct_rows = [
        {"digest": 5, "numbers": [1.0], "categories": ["a"], "codes": [7]},
        {"digest": 6, "numbers": [9.0], "categories": [None], "codes": [8]},
    ]
    (block,) = packed_block(pa.RecordBatch.from_pylist(distinct_rows * 501)).to_pylist()
    centroids = [(np.array([mean]), np.array([7])) for mean in (0.0, 100.0, 10.0)]
    assert [
        tuple(row.values())
        for row in compute_cluster_stats(block, centroids, 0.5).to_pylist()
    ] == [
        (0, 0, "a", 501, 0, 0),
        (0, 1, None, 501, 501, 0),
        (0, -1, None, 501, 0, 5),
        (2, 0, None, 501, 0, 0),
        (2, 1, None, 501, 9 * 501, 0),
        (2, -1, None, 501, 0, 6),
    ]


@pytest.mark.parametrize(
    ("numeric", "categorical"), [(["x"], ["few", "many"]), (["x"], []), ([], ["few"])]
)
def test_prototypes_equal_cluster_means_and_modes(spark, numeric, categorical):
    df = spark.range(3_000).selectExpr(
        "id", "id % 3 * 9 + id / 3e3 AS x", "string(id % 3) few", "string(id) many"
    )
    model = KPrototypes(numeric, categorical, "id", clusters=3).fit(df)
    assert model.converged and len(model.prototypes) == 3
    for cluster, members in model.transform(df).toPandas().groupby("cluster"):
        assert model.prototypes[cluster]["numbers"] == pytest.approx(
            [members[name].mean() for name in numeric]
        )
        assert model.prototypes[cluster]["categories"] == [
            members[name].mode().min() for name in categorical
        ]

"""Tests for feature transformers and estimators on small inputs with known results."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F
from holdfast.kernels import isolation_trees
from holdfast.ml.clustering import KPrototypes
from holdfast.ml.encoding import (
    CategoryIndexer,
    OneHotEncoder,
    OrdinalEncoder,
    RareCategoryCollapser,
    TargetEncoder,
)
from holdfast.ml.imputation import ForestImputer, MeanImputer, MedianImputer
from holdfast.ml.isolation import IsolationForest, OutlierThresholdEstimator
from holdfast.ml.scaling import FrequentValueCapper, QuantileBinner, StandardScaler
from holdfast.operators import attribution
from holdfast.operators.attribution import (
    feature_grids,
    compute_partial_dependence,
    rank_features,
    shapley_values,
)


@pytest.fixture
def refit(tmp_path):
    """Return a function that fits a pipeline, saves it and returns the reloaded model."""

    def fit_and_reload(rows, *stages) -> PipelineModel:
        model = Pipeline(stages=list(stages)).fit(rows)
        model.save(f"{tmp_path}/{model.uid}")
        return PipelineModel.load(f"{tmp_path}/{model.uid}")

    return fit_and_reload


@pytest.fixture(scope="module")
def checkerboard(spark):
    """Generate an imbalanced dataset that is not linearly separable and has one uninformative feature."""
    rng = np.random.default_rng(1)
    pdf = (
        pd.DataFrame(rng.normal(size=(3_000, 2)), columns=["a", "b"])
        .assign(idle=0.0)
        .reset_index(names="k")
    )
    return spark.createDataFrame(
        pdf.assign(target=(pdf["a"] * pdf["b"] > 0.5).astype("int32"))
    )


def column(rows, name: str = "x") -> list:
    return [row[name] for row in rows.collect()]


def test_rare_unseen_and_null_categories_collapse_to_other(table, refit):
    model = refit(
        table("x string", zip([*"aaabb", None, None, None])),
        RareCategoryCollapser(["x"], more_than=2),
    )
    assert column(model.transform(table("x string", zip([*"abc", None])))) == [
        "a",
        "OTHER",
        "OTHER",
        "OTHER",
    ]


def test_values_are_capped_at_largest_frequent_value(table, refit):
    df = table("x int", zip([1, 1, 2, 2, 9, -5, None]))
    assert column(refit(df, FrequentValueCapper(["x"], more_than=1)).transform(df)) == [
        1,
        1,
        2,
        2,
        2,
        -5,
        None,
    ]
    assert column(
        refit(df, FrequentValueCapper(["x"], more_than=2)).transform(df)
    ) == column(df)


def test_indexer_maps_unseen_and_null_categories_to_minus_one(table, refit):
    indexer = refit(
        table("k int, x string", [(3, "a"), (1, "b"), (2, None), (4, "b")]),
        CategoryIndexer(["x"], "k"),
    ).stages[0]
    new_df = table("x string", zip([*"abc", None]))
    assert column(indexer.transform(new_df)) == [0, 1, -1, -1]
    assert column(replace(indexer, code="first_seen_code").transform(new_df)) == [
        1,
        0,
        -1,
        -1,
    ]


def test_target_encoding_is_smoothed_towards_global_mean(table, refit):
    df = table(
        "x string, target int", zip([*"AAAA", *[None] * 4], [1, 1, 1, 0, 0, 0, 0, 0])
    )
    new_df = table("x string", zip(["A", None, "unseen"]))
    assert column(refit(df, TargetEncoder(["x"])).transform(new_df)) == pytest.approx(
        [0.6875, 0, 0.375]
    )


def test_strict_ordinal_encoder_reports_unknown_value(table):
    df = table("x string", zip(["Yes", "yes"]))
    assert column(OrdinalEncoder({"x": ["No", "Yes"]}).transform(df)) == [1, None]
    with pytest.raises(SparkRuntimeException, match="'yes' in column x"):
        OrdinalEncoder({"x": ["No", "Yes"]}, strict=True).transform(df).collect()


def test_one_hot_encodes_unknown_categories_as_all_zeros(table):
    encoded_df = OneHotEncoder("x", ["A b", "C"]).transform(
        table("x string", zip(["A b", "c", None]))
    )
    assert (encoded_df.columns, list(map(tuple, encoded_df.collect()))) == (
        ["x_a_b", "x_c"],
        [(1, 0), (0, 0), (0, 0)],
    )


def test_one_hot_disambiguates_colliding_column_names():
    assert OneHotEncoder("x", ["B", "a", "b"]).outputs == ["x_b__0", "x_a", "x_b__2"]


def test_scaler_uses_population_stddev_and_is_invertible(table, refit):
    df = table(
        "x int, flat double, void double",
        [(x, 0.1, math.nan) for x in (0, 1, 2, 3, None)],
    )
    scaler = refit(df, StandardScaler(df.columns)).stages[0]
    scaled_df = scaler.transform(df)
    assert scaler.deviations["x"] == pytest.approx(1.118034)
    assert (column(scaled_df, "flat"), column(scaled_df, "void")) == (
        [0] * 5,
        [None] * 5,
    )
    assert column(scaler.inverse(scaled_df)) == pytest.approx(column(df))


def test_binner_merges_duplicate_edges_and_clips_out_of_range_values(table, refit):
    model = refit(
        table("x int", zip([1, 1, 1, 1, 1, 2, 3])), QuantileBinner("x", "bin")
    )
    assert column(
        model.transform(table("x int", zip([-9, 1, 2, 99, None]))), "bin"
    ) == [0, 0, 1, 2, None]


def test_mean_and_median_imputers_fill_null_and_nan(table, refit):
    df = table("x double", zip([1.0, 2.0, 9.0, None, math.nan]))
    assert column(refit(df, MeanImputer(["x"])).transform(df)) == [1, 2, 9, 4, 4]
    assert column(refit(df, MedianImputer(["x"])).transform(df)) == [1, 2, 9, 2, 2]


def test_forest_imputer_predicts_missing_values(spark, refit):
    df = spark.range(400).selectExpr(
        "id",
        "if(id = 7, NULL, id % 2) AS odd",
        "if(id < 10, NULL, 20 + 40 * (id % 2)) AS x",
    )
    imputed = column(
        refit(df, ForestImputer("x", ["odd"], "id", trees=3)).transform(df)
    )
    assert imputed[:7] + imputed[8:] == [
        20 + 40 * (i % 2) for i in range(400) if i != 7
    ]
    assert 20 <= imputed[7] <= 60
    assert (
        column(
            refit(df.limit(5), ForestImputer("x", ["odd"], "id")).transform(df.limit(5))
        )
        == [None] * 5
    )


def test_vectorised_path_lengths_match_recursive_traversal():
    rng = np.random.default_rng(0)
    rows = np.column_stack(
        [rng.normal(size=300), rng.integers(0, 2, 300), np.ones(300)]
    )
    forest = np.stack(
        [
            isolation_trees.build_isolation_tree(rows[start : start + 50], rng)
            for start in (0, 50, 100)
        ]
    )

    def path_length(
        tree: np.ndarray, sample: np.ndarray, row: np.ndarray, node: int = 1
    ) -> float:
        if node >= tree.shape[1] or tree[1, node] == np.inf:
            return isolation_trees.expected_path_length(len(sample))
        feature = int(tree[0, node])
        threshold = tree[1, node]
        go_right = row[feature] > threshold
        return 1 + path_length(
            tree,
            sample[(sample[:, feature] > threshold) == go_right],
            row,
            2 * node + go_right,
        )

    expected = [
        np.mean(
            [
                path_length(tree, rows[50 * i : 50 * i + 50], row)
                for i, tree in enumerate(forest)
            ]
        )
        for row in rows
    ]
    np.testing.assert_allclose(
        isolation_trees.mean_path_lengths(forest, rows), expected
    )


def test_isolation_forest_flags_injected_outliers(checkerboard, refit):
    df = checkerboard.withColumns(
        {
            name: F.when(F.col("k") < 10, 8 + F.col("k")).otherwise(F.col(name))
            for name in "ab"
        }
    )
    model = refit(
        df,
        IsolationForest(["a", "b", "idle"], "k", trees=15, sample_size=64),
        OutlierThresholdEstimator(0.02),
    )
    scored = model.transform(df).toPandas()
    threshold = scored["score"].quantile(0.98)
    assert (scored["outlier_label"] == (scored["score"] > threshold)).all()
    assert scored["outlier_label"].sum() <= 60 <= (scored["score"] >= threshold).sum()
    assert scored.loc[scored["k"] < 10, "outlier_label"].all()


@pytest.mark.parametrize("count", [0, 1, 5])
def test_identical_rows_are_not_outliers(spark, refit, count):
    df = spark.range(count).withColumn("x", F.lit(1.0))
    scored_df = refit(
        df, IsolationForest(["x"], "id", trees=2), OutlierThresholdEstimator()
    ).transform(df)
    assert [
        (round(row.score, 9), row.outlier_label) for row in scored_df.collect()
    ] == [(0.5, 0)] * count


def test_kprototypes_clusters_on_numeric_and_categorical_features(spark, refit):
    df = spark.range(90).selectExpr(
        "id", "if(id % 3 = 0, 50, 0) + id / 1e4 AS x", "if(id % 3 = 1, 'a', NULL) AS c"
    )
    model = refit(df, KPrototypes(["x"], ["c"], "id", clusters=3))
    assert model.stages[0].converged
    members = model.transform(df).toPandas().groupby("cluster")["id"].apply(sorted)
    assert sorted(members) == [list(range(start, 90, 3)) for start in range(3)]


@pytest.mark.parametrize("count", [0, 7])
def test_cluster_count_does_not_exceed_distinct_feature_vectors(spark, refit, count):
    df = spark.range(count).selectExpr("id", "0.1D AS x", "'a' AS c")
    assert (
        column(refit(df, KPrototypes(["x"], ["c"], "id")).transform(df), "cluster")
        == [0] * count
    )


def formula(rows):
    return rows.withColumn("output", F.expr("2 * inputs[0] + inputs[1] * inputs[2]"))


def test_shapley_values_match_known_formula(spark, table):
    background_df = spark.range(400).selectExpr(
        "id AS k", "id / 399 AS a", "0 AS b", "0 AS c", "id AS unused"
    )
    instance_df = table(
        "k bigint, a double, b double, c double, unused double",
        [(-1, 3.0, 2.0, 5.0, 7.0)],
    )
    shapley_df = shapley_values(
        instance_df,
        "k",
        ["a", "b", "c", "unused"],
        formula,
        background_df,
        background_size=400,
    )
    contributions = dict(shapley_df.select("feature", "contribution").collect())
    assert contributions["a"] == pytest.approx(5)
    assert contributions["b"] + contributions["c"] == pytest.approx(10)
    assert contributions["b"] == pytest.approx(5, abs=0.8)
    assert contributions["unused"] == 0
    assert tuple(shapley_df.select("output", "baseline").first()) == pytest.approx(
        (16, 1)
    )
    assert (
        rank_features(shapley_df).filter("feature = 'unused'").first().global_rank == 4
    )


def test_shapley_partitions_scale_with_row_copies_and_fast_path_matches_default(
    spark, monkeypatch
):
    monkeypatch.setattr(attribution, "COPIES_PER_TASK", 1_000)
    df = spark.range(40).selectExpr(
        "id AS k", "id / 7 AS a", "id % 3 AS b", "id % 5 AS c", "id AS unused"
    )
    assert attribution._repartition_for_scoring(df, 500).rdd.getNumPartitions() == max(
        20, spark.sparkContext.defaultParallelism
    )
    args = df, "k", df.columns[1:], formula, df, 10
    fast_path_df = shapley_values(
        *args, unused=["unused"], predict=lambda m: 2 * m[:, 0] + m[:, 1] * m[:, 2]
    )
    assert sorted(fast_path_df.collect()) == sorted(shapley_values(*args).collect())


def test_partial_dependence_matches_known_formula(spark):
    df = spark.range(201).selectExpr(
        "double(id) AS a", "double(id % 3) AS b", "4D AS c"
    )
    grids = feature_grids(df, ["a", "b"])
    assert grids == {"a": pytest.approx(np.linspace(10, 190, 100)), "b": [0, 1, 2]}
    for feature, _, value, mean in compute_partial_dependence(
        df, df.columns, formula, grids
    ).collect():
        assert mean == pytest.approx(
            2 * value + 4 if feature == "a" else 200 + 4 * value
        )

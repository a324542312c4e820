"""Tests for jobs that fit a single stage: encoding, imputation, anomaly detection, 2D projection and clustering."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from holdfast.plans import anomalies, imputation, segments
from holdfast.plans.exploration import exploration_report
from holdfast.plans.features import target_encode_crossfit
from holdfast.plans.profile import value_counts
from holdfast.telecom.customers import (
    LOCATION,
    SERVICE,
    load_labelled_customers,
    with_plain_labels,
)
from holdfast.telecom.features import AGE_PREDICTORS, TARGET_ENCODED
from holdfast.telecom.schema import KEY
from holdfast.telecom.workspace import Workspace
from tests.comparing import collect_by_customer, run_jobs


@pytest.fixture(scope="module")
def customers(spark, tiny_dir) -> pd.DataFrame:
    return collect_by_customer(
        load_labelled_customers(Workspace(spark, tiny_dir), SERVICE, LOCATION)
    )


@pytest.fixture(scope="module")
def standardized(customers) -> pd.DataFrame:
    features = customers[segments.NUMERIC_FEATURES].astype(float)
    return ((features - features.mean()) / features.std(ddof=0)).fillna(0)


@pytest.fixture(scope="module")
def scores(spark, tiny_dir) -> pd.DataFrame:
    return collect_by_customer(anomalies.anomaly_scores(spark, tiny_dir))


def test_cross_fitted_target_encoding_uses_out_of_fold_statistics(
    spark, tiny_dir, customers
):
    actual = collect_by_customer(target_encode_crossfit(spark, tiny_dir))
    prepared = customers.assign(
        city=customers["city"].where(
            customers.groupby("city")["city"].transform("size") > 20, "OTHER"
        ),
        internet_type=customers["internet_type"].mask(
            customers["interntet_service"] == "No", "No internet"
        ),
    ).fillna(dict.fromkeys(TARGET_ENCODED, "null"))
    for fold in range(5):
        in_fold = prepared[actual["fold"] == fold]
        out_of_fold = prepared[actual["fold"] != fold]
        for name in TARGET_ENCODED:
            labels = out_of_fold.groupby(name)["target"]
            prior = out_of_fold["target"].mean()
            scaled_variance = labels.size() * out_of_fold["target"].var(ddof=0)
            weight = scaled_variance / (scaled_variance + labels.var(ddof=0))
            expected = (
                in_fold[name]
                .map(weight * labels.mean() + (1 - weight) * prior)
                .fillna(prior)
            )
            np.testing.assert_allclose(
                actual.loc[in_fold.index, f"{name}_code"], expected, atol=1e-12
            )


def test_forest_imputes_only_missing_ages(spark, tiny_dir, customers, published):
    result = collect_by_customer(imputation.forest_impute_age(spark, tiny_dir))
    assert result["age_filled"].notna().all()
    joined = customers.join(result)
    observed = joined[~joined["was_missing"]]
    imputed = joined[joined["was_missing"]]
    assert (observed["age_filled"] == observed["age"]).all()
    assert (
        imputed["age_filled"]
        .between(observed["age"].min(), observed["age"].max())
        .all()
    )
    importances = dict(
        spark.read.parquet(published("forest_impute_age", "importances")).collect()
    )
    assert set(importances) == set(AGE_PREDICTORS)
    assert max(importances, key=importances.get) == "senior"


def test_forest_outperforms_median_on_masked_ages(spark, small_dir):
    errors = (
        imputation.age_imputation_error(spark, small_dir)
        .toPandas()
        .set_index(["method", "band"])
        .sort_index()
    )
    observed_count = (
        load_labelled_customers(Workspace(spark, small_dir))
        .dropna(subset="age")
        .count()
    )
    assert errors["hidden"]["forest"].equals(errors["hidden"]["median"])
    assert (
        errors["hidden"]["forest"]["all"]
        == errors["hidden"]["forest"].drop("all").sum()
        == observed_count // 5
    )
    assert errors["rmse"]["forest"]["all"] < 0.75 * errors["rmse"]["median"]["all"]


def test_imputed_mean_age_matches_observed_mean_per_senior_group(spark, small_dir):
    customers = collect_by_customer(
        load_labelled_customers(Workspace(spark, small_dir))
    )
    joined = customers.join(
        collect_by_customer(imputation.forest_impute_age(spark, small_dir))
    )
    means = joined.groupby(["senior", "was_missing"])["age_filled"].mean()
    assert all(
        abs(means[senior, True] - means[senior, False]) < 3 for senior in ("Yes", "No")
    )


def test_imputed_ages_correlate_with_true_ages(spark, small_dir):
    joint_counts = imputation.age_imputation_joint(spark, small_dir).toPandas()
    masked = joint_counts.loc[joint_counts.index.repeat(joint_counts["customers"])]
    assert (
        len(masked)
        == load_labelled_customers(Workspace(spark, small_dir))
        .dropna(subset="age")
        .count()
        // 5
    )
    assert masked["true_age"].corr(masked["imputed_age"]) > 0.6
    bias = (masked["true_age"] - masked["imputed_age"]).groupby(masked["senior"]).mean()
    assert (bias[["Yes", "No"]].abs() < 3).all()


def test_imputed_ages_are_rounded_half_to_even_before_counting(table):
    rows = [("No", 30, 30.5), ("No", 30, 29.5), ("No", 30, 31.5), ("other", -1, 18.0)]
    counts_df = imputation.true_against_imputed(
        table("senior_group string, true_age int, forest double", rows)
    )
    assert sorted(counts_df.collect()) == [
        ("No", 30, 30, 2),
        ("No", 30, 32, 1),
        ("other", -1, 18, 1),
    ]


def test_relabelling_customers_without_internet_does_not_change_imputed_ages(
    spark, tiny_dir
):
    customers_df = load_labelled_customers(Workspace(spark, tiny_dir), SERVICE)
    consistent_df = customers_df.filter(
        "interntet_service != 'No' OR internet_type = 'None'"
    )
    baseline_df, relabelled_df = (
        imputation.refill_hidden_ages(df)
        for df in (consistent_df, with_plain_labels(consistent_df))
    )
    assert collect_by_customer(relabelled_df).equals(collect_by_customer(baseline_df))


def test_each_value_set_is_charted_over_its_own_range(table):
    imputed_df = table(
        "x double, gap boolean",
        [(0.1, False), (0.3, False), (0.7, False), (2.1, False), (9.0, True)],
    )
    points = imputation.chart_sets(
        imputation.build_imputation_variants(imputed_df, "x", imputed_df["gap"])
    ).toPandas()
    charts = dict(list(points.sort_values("point").groupby(["value_set", "chart"])))
    histograms = points.query("chart == 'histogram' and y > 0").groupby("value_set")
    assert {name: dict(group[["point", "y"]].values) for name, group in histograms} == {
        "observed": {0: 1, 2: 1, 6: 1, 19: 1},
        "imputed": {0: 1},
        "completed": {0: 2, 1: 1, 4: 1, 19: 1},
        "median_filled": {0: 1, 2: 1, 4: 1, 6: 1, 19: 1},
    }
    np.testing.assert_allclose(
        charts["observed", "histogram"]["x"], np.linspace(0.1, 2.0, 20)
    )
    values = np.array([0.1, 0.3, 0.7, 2.1])
    curve = charts["observed", "density"]
    bandwidth = values.std(ddof=1) * 4**-0.2
    kernel_means = np.exp(
        -(((curve["x"].to_numpy()[:, None] - values) / bandwidth) ** 2) / 2
    ).mean(axis=1)
    np.testing.assert_allclose(
        curve["y"], kernel_means / (bandwidth * np.sqrt(2 * np.pi))
    )
    assert set(curve["n"]) == {4} and ("imputed", "density") not in charts


def test_imputation_charts_count_every_customer(spark, tiny_dir, customers):
    points = imputation.imputation_distributions(spark, tiny_dir).toPandas()
    counts = (
        points[points["chart"] == "histogram"]
        .groupby(["value_set", "measure"])["y"]
        .sum()
    )
    assert (
        len(points) == 2 * 4 * 220
        and counts["observed", "age"] == customers["age"].count()
    )
    assert (
        set(counts["observed"] + counts["imputed"])
        == set(counts["completed"])
        == {len(customers)}
    )
    assert (
        points.query(
            "measure == 'age' and value_set == 'completed' and chart == 'histogram'"
        )["x"].min()
        >= 18
    )


def test_outlier_rate_is_two_percent_on_larger_dataset(spark, small_dir):
    assert (
        0.018
        <= anomalies.anomaly_scores(spark, small_dir).toPandas()["outlier_label"].mean()
        <= 0.022
    )


def test_outliers_are_counted_per_bin_pair(spark, tiny_dir, customers, scores):
    counts = (
        anomalies.anomaly_pair_counts(spark, tiny_dir)
        .toPandas()
        .set_index(["var_1", "var_2", "bin_1", "bin_2"])
    )
    values = customers[["age", "cltv"]]
    bins = (10 * (values - values.min()) // (values.max() - values.min())).clip(upper=9)
    expected = (
        scores["outlier_label"]
        .groupby([bins["age"], bins["cltv"]])
        .agg(["size", "sum"])
        .reset_index()
    )
    assert (
        counts.sort_index().loc["age", "cltv"].reset_index().values.tolist()
        == expected.values.tolist()
    )
    assert len(counts.groupby(["var_1", "var_2"])) == 66


def test_age_imputation_shift_covers_every_customer(spark, tiny_dir, customers):
    summary = (
        imputation.age_imputation_shift(spark, tiny_dir)
        .toPandas()
        .set_index("value_set")
    )
    np.testing.assert_allclose(summary.loc["observed"], customers["age"].describe())
    np.testing.assert_allclose(
        summary.loc["median_filled"],
        customers["age"].fillna(customers["age"].median()).describe(),
    )
    assert (
        summary["n"]["observed"] + summary["n"]["imputed"]
        == summary["n"]["completed"]
        == len(customers)
    )


def test_top_two_percent_of_anomaly_scores_are_flagged(
    spark, tiny_dir, customers, scores, published
):
    np.testing.assert_allclose(
        scores["decision"], scores["score"].quantile(0.98) - scores["score"]
    )
    assert (scores["outlier_label"] == (scores["decision"] < 0)).all()
    top_revenue_ids = customers["total_revenue"].astype(float).nlargest(5).index
    assert scores["score"][top_revenue_ids].mean() > scores["score"].quantile(0.75)
    reloaded_model = PipelineModel.load(published("anomaly_scores", "model"))
    rescored = collect_by_customer(
        reloaded_model.transform(
            load_labelled_customers(Workspace(spark, tiny_dir), SERVICE)
        )
    )
    assert rescored["score"].equals(scores["score"])


def test_anomaly_contributions_sum_to_path_length_minus_baseline(
    spark, tiny_dir, scores
):
    reasons = anomalies.explain_anomalies(spark, tiny_dir).toPandas()
    assert set(reasons[KEY]) == set(scores.index[scores["outlier_label"] == 1])
    for _, group in reasons.sort_values(["contribution", "feature"]).groupby(KEY):
        assert group["reason_rank"].tolist() == list(range(1, 30))
        np.testing.assert_allclose(
            group["path_length"] - group["baseline"],
            group["contribution"].sum(),
            atol=1e-9,
        )


def test_anomaly_profile_reports_median_per_outlier_label(
    spark, tiny_dir, customers, scores
):
    stats = (
        anomalies.anomaly_profile(spark, tiny_dir)
        .toPandas()
        .set_index(["measure", "outlier_label"])
        .sort_index()
    )
    assert (
        stats["median"]["cltv"].tolist()
        == customers.groupby(scores["outlier_label"])["cltv"].median().tolist()
    )


def test_customer_map_uses_first_two_principal_components(
    spark, tiny_dir, standardized
):
    components = np.linalg.svd(standardized, full_matrices=False)[2][:2]
    components *= np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    np.testing.assert_allclose(
        collect_by_customer(segments.customer_map_2d(spark, tiny_dir))[["x", "y"]],
        standardized @ components.T,
        atol=1e-8,
    )


def test_customer_map_cells_count_each_customer_once(
    spark, tiny_dir, customers, scores
):
    totals = segments.customer_map_cells(spark, tiny_dir).toPandas().sum()
    assert (totals["customers"], totals["churned"]) == (
        len(customers),
        customers["target"].sum(),
    )
    assert totals["anomalies"] == scores["outlier_label"].sum()
    assert 0 < totals["missed"] < totals["scored"] < totals["customers"]


def test_segments_converge_to_fixed_point(
    spark, tiny_dir, customers, standardized, published
):
    assignments = collect_by_customer(segments.customer_segments(spark, tiny_dir))
    prototypes_df = spark.read.parquet(published("customer_segments", "prototypes"))
    prototypes = prototypes_df.toPandas().sort_values("cluster").fillna("null")
    categories = customers[segments.CATEGORICAL_FEATURES].fillna("null")

    def compute_cost(prototype: pd.Series) -> pd.Series:
        squared_distance = ((standardized - prototype[standardized.columns]) ** 2).sum(
            axis=1
        )
        return (
            squared_distance
            + (categories != prototype[categories.columns]).sum(axis=1) / 2
        )

    costs = np.column_stack(
        [compute_cost(prototype) for _, prototype in prototypes.iterrows()]
    ).astype(float)
    assert assignments["converged"].all()
    assert assignments["cluster"].tolist() == costs.argmin(axis=1).tolist()
    np.testing.assert_allclose(assignments["cost"], costs.min(axis=1), atol=1e-9)
    np.testing.assert_allclose(
        prototypes[standardized.columns],
        standardized.groupby(assignments["cluster"]).mean(),
        atol=1e-9,
    )
    single_cluster_cost = (standardized**2).sum().sum() + (
        categories != categories.mode().iloc[0]
    ).sum().sum() / 2
    assert assignments["cost"].sum() < 0.8 * single_cluster_cost


def test_segment_error_analysis_summarizes_each_segment(spark, tiny_dir, published):
    summary = (
        segments.segment_error_analysis(spark, tiny_dir)
        .toPandas()
        .set_index(["measure", "cluster"])
        .sort_index()
    )
    members = spark.read.parquet(
        published("segment_error_analysis", "members")
    ).toPandas()
    assert members[KEY].is_unique
    assert (
        members["missed"] == ((members["probability"] > 0.5) != members["target"])
    ).all()
    for measure in segments.SEGMENT_MEASURES:
        values = members[measure].astype(float).groupby(members["cluster"])
        expected = values.agg(["size", "count", "mean", "median", "std", "min", "max"])
        np.testing.assert_allclose(
            summary.loc[measure].drop(columns="missed"), expected, atol=1e-12
        )


def test_empty_input_returns_no_rows(spark, empty_dir):
    jobs = [
        target_encode_crossfit,
        imputation.forest_impute_age,
        imputation.age_imputation_error,
        anomalies.anomaly_scores,
        anomalies.explain_anomalies,
        segments.customer_map_2d,
        segments.segment_error_analysis,
    ]
    assert all(result.empty for result in run_jobs(spark, empty_dir, jobs).values())


@pytest.mark.slow
def test_exploration_report_publishes_every_listed_table(spark, awkward_dir, published):
    row_counts = dict(exploration_report(spark, awkward_dir).collect())
    tables = {
        name: pd.read_parquet(
            published("exploration_report", name).removeprefix("file:")
        )
        for name in row_counts
    }
    assert row_counts == {name: len(pdf) for name, pdf in tables.items() if len(pdf)}
    assert {
        "missing_values",
        "feature_decisions",
        "collinear_pairs",
        "anomaly_box_figures",
    } <= set(row_counts)
    train = tables["customers"].query("split == 'train'")
    age_summary = tables["age_imputation_shift"].set_index("value_set")
    assert age_summary["mean"]["observed"] == pytest.approx(train["age"].mean())
    assert (
        tables["age_imputation_joint"]["customers"].sum() == train["age"].count() // 5
    )
    assert set(tables["imputation_charts"].query("value_set == 'completed'")["n"]) == {
        len(train)
    }
    assert sorted(tables["customer_map"][KEY]) == sorted(train[KEY])
    assert set(tables["anomaly_reasons"][KEY]) == set(tables["anomalies"][KEY])
    missing_income = train[train["median_income"].isna() & train["latitude"].notna()]
    assert sorted(tables["missing_income_neighbors"][KEY]) == sorted(
        missing_income[KEY]
    )
    assert len(tables["value_counts"]) == value_counts(spark, awkward_dir).count()

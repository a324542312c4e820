"""Tests that compare approximate jobs with slow, exact reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from holdfast.kernels.bivariate_normal import correlation_from_chi_square
from holdfast.operators import evaluation
from holdfast.operators.association import (
    all_pairs,
    feature_decisions,
    pearson,
    phik,
    find_collinear_pairs,
)
from holdfast.operators.smoothing import lowess
from holdfast.plans import association, churn, profile
from holdfast.plans.evaluation import roc_auc_approx
from holdfast.telecom.customers import (
    INCOME,
    LOCATION,
    SERVICE,
    load_labelled_customers,
)
from holdfast.telecom.schema import MEASURES
from holdfast.telecom.workspace import Workspace
from tests.comparing import exact_auc


@pytest.fixture(scope="module")
def customers(spark, awkward_dir) -> pd.DataFrame:
    return load_labelled_customers(
        Workspace(spark, awkward_dir), SERVICE, LOCATION, INCOME
    ).toPandas()


def exact_lowess(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    robust_weights, fitted = np.ones(len(x)), y.copy()
    for _ in range(4):
        for i, offsets in enumerate(x - point for point in x):
            bandwidth = np.sort(np.abs(offsets))[max(2 * len(x) // 3 - 1, 0)]
            weights = (
                robust_weights
                * np.maximum(1 - (np.abs(offsets) / bandwidth) ** 3, 0) ** 3
                if bandwidth
                else 0 * robust_weights
            )
            fitted[i] = (
                np.polyfit(offsets, y, 1, w=np.sqrt(weights))[1]
                if (weights > 0).sum() > 1
                else y[i]
            )
        median_abs_residual = np.median(np.abs(y - fitted))
        if median_abs_residual < 1e-9:
            break
        robust_weights = (
            np.maximum(1 - ((y - fitted) / (6 * median_abs_residual)) ** 2, 0) ** 2
        )
    return fitted


def test_churn_trend_matches_exact_lowess(spark, small_dir):
    for _, series in (
        churn.smoothed_churn_trend(spark, small_dir).toPandas().groupby("measure")
    ):
        expected = exact_lowess(series["x"].to_numpy(), series["churn_rate"].to_numpy())
        np.testing.assert_allclose(series["smoothed"], expected, atol=0.001)


def test_lowess_handles_short_series_and_extreme_outliers(table):
    rng = np.random.default_rng(5)
    series = {str(size): np.arange(size) ** 2.0 for size in (1, 2, 3, 5, 8, 13)}
    series["outliers"] = np.append(rng.normal(size=300), [-1e3, 50.0, 1e4])
    points = [
        (name, x, math.sin(x) + rng.random()) for name, xs in series.items() for x in xs
    ]
    for _, actual in (
        lowess(table("measure string, x double, y double", points), "y")
        .toPandas()
        .groupby("measure")
    ):
        np.testing.assert_allclose(
            actual["smoothed"],
            exact_lowess(actual["x"].to_numpy(), actual["y"].to_numpy()),
            atol=0.005,
        )


def test_density_curves_match_exact_kde(spark, awkward_dir, customers):
    curves = (
        profile.density_curve(spark, awkward_dir).toPandas().sort_values("grid_point")
    )
    assert len(curves) == 800
    for measure, curve in curves.groupby("measure"):
        values = customers[measure].dropna().to_numpy(float)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        z = (grid[:, None] - values) / bandwidth
        exact = np.exp(-z * z / 2).mean(axis=1) / bandwidth / math.sqrt(math.tau)
        np.testing.assert_allclose(curve["x"], grid)
        np.testing.assert_allclose(curve["density"], exact, atol=exact.max() * 1e-4)


def test_approximate_quantiles_are_within_rank_error_bound(
    spark, awkward_dir, customers
):
    estimates = profile.numeric_quantiles_approx(spark, awkward_dir).collect()
    assert len(estimates) == len(MEASURES) * 2 * len(profile.PERCENTILES)
    for row in estimates:
        values = (
            customers.loc[customers["target"] == row.target, row.measure]
            .dropna()
            .to_numpy(float)
        )
        assert row.n == len(values)
        assert (values < row.estimate).sum() <= (row.pct / 100 + 0.001) * row.n + 1
        assert (values <= row.estimate).sum() >= (row.pct / 100 - 0.001) * row.n - 1
        assert row.estimate == {0: values.min(), 100: values.max()}.get(
            row.pct, row.estimate
        )


def test_approximate_cardinalities_are_within_tolerance(spark, small_dir):
    exact = pd.read_parquet(f"{small_dir}/scoring_rows.parquet").nunique()
    estimates = profile.cardinality_profile_approx(spark, small_dir).collect()
    assert len(estimates) == 53
    for name, estimate, is_constant in estimates:
        assert estimate == pytest.approx(exact[name], rel=0.03)
        assert is_constant == (exact[name] <= 1)


def test_approximate_monthly_auc_is_within_tolerance(spark, awkward_dir):
    scores, status = (
        pd.read_parquet(f"{awkward_dir}/{name}.parquet")
        for name in ("model_scores", "churn_status")
    )
    status["target"] = status["churn_label"].map({"No": 0, "Yes": 1})
    scored = (
        scores[scores["probability"].between(0, 1)]
        .drop_duplicates()
        .merge(status.dropna(subset="target"))
    )
    monthly_groups = scored.groupby(
        ["model_name", scored["scored_at"].dt.strftime("%Y-%m-01")]
    )
    estimates = roc_auc_approx(spark, awkward_dir).collect()
    assert len(estimates) == monthly_groups.ngroups
    for row in estimates:
        group = monthly_groups.get_group((row.model_name, str(row.month_start)))
        assert (row.customers, row.churned) == (len(group), group["target"].sum())
        assert row.auc_estimate == pytest.approx(exact_auc(group), abs=0.002)


def test_approximate_auc_handles_concentrated_and_tied_probabilities(spark):
    rng = np.random.default_rng(2)
    target = rng.integers(0, 2, 60_000)
    signal = rng.normal(target)
    distributions = {
        "bunched": 0.5 + 1e-12 * signal,
        "tied": np.clip(np.round(signal), 0, 1),
    }
    scored = pd.concat(
        pd.DataFrame({"g": name, "target": target, "probability": p})
        for name, p in distributions.items()
    )
    for row in evaluation.approximate_roc_auc(
        spark.createDataFrame(scored), ["g"]
    ).collect():
        assert row.auc_estimate == pytest.approx(
            exact_auc(scored[scored["g"] == row.g]), abs=0.002
        )


def test_auc_counts_ties_as_half_and_supports_frequency_weights(table):
    scored_df = table(
        "target int, probability double, w double",
        [(0, 0.1, 3.0), (0, 0.5, 1.0), (1, 0.5, 1.0), (1, 0.9, 1.0)],
    )
    assert evaluation.roc_auc(scored_df, []).first().auc == 0.875
    assert evaluation.roc_auc(scored_df, [], weight="w").first().auc == 7.5 / 8


def test_correlations_merge_exactly_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = np.random.default_rng(4)
    trend = np.linspace(0, 5, 1_000)
    pdf = pd.DataFrame(
        {
            "a": trend + rng.normal(size=1_000),
            "b": trend**2,
            "step": np.where(trend < 2, 0.1, 7),
        }
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2).assign(
        early=np.where(trend < 2, trend, np.nan)
    )
    shifted_df = spark.createDataFrame(pdf.assign(a=pdf["a"] + 1e9))
    for row in pearson(shifted_df, all_pairs(pdf.columns)).collect():
        assert row.n == len(pdf[[row.var_1, row.var_2]].dropna())
        assert row.r == (
            None
            if row[:2] == ("early", "step")
            else pytest.approx(pdf.corr()[row.var_1][row.var_2])
        )


@pytest.mark.parametrize("shape", [(2, 2), (2, 10), (5, 3), (10, 10)])
def test_recovers_bivariate_normal_correlation_from_chi_square(shape):
    x = np.linspace(-5, 5, 6_001)[:-1] + 5 / 6_000
    normal_cdf = np.vectorize(lambda z: (1 + math.erf(z / math.sqrt(2))) / 2)

    def cell_masses(correlation: float) -> np.ndarray:
        conditional_cdf = normal_cdf(
            (np.linspace(-5, 5, shape[1] + 1) - correlation * x[:, None])
            / math.sqrt(1 - correlation**2)
        )
        return (
            (np.diff(conditional_cdf) * np.exp(-x * x / 2)[:, None])
            .reshape(shape[0], -1, shape[1])
            .sum(axis=1)
        )

    correlations = np.array([0.05, 0.4, 0.9, 0.99, 1 - 1e-15])
    chi2 = np.array(
        [
            ((cell_masses(correlation) - cell_masses(0)) ** 2 / cell_masses(0)).sum()
            for correlation in correlations
        ]
    )
    actual = correlation_from_chi_square(
        np.full(5, shape[0]), np.full(5, shape[1]), chi2 / chi2[-1]
    )
    np.testing.assert_allclose(actual, correlations, atol=0.001)


def test_phik_is_derived_from_exact_chi_square(spark, awkward_dir, customers):
    def discretize(name: str) -> pd.Series:
        values = customers[name].dropna()
        if name not in MEASURES:
            return values
        cents = values.map(lambda value: int(value * 100))
        return np.minimum(10 * (cents - cents.min()) // (cents.max() - cents.min()), 9)

    discretized = pd.DataFrame(
        {name: discretize(name) for name in [*association.PHIK_FEATURES, "target"]}
    )
    matrix = association.phik_matrix(spark, awkward_dir).collect()
    assert len(matrix) == 33 * 32 // 2
    for row in matrix:
        observed = (
            discretized.groupby([row.var_1, row.var_2])
            .size()
            .unstack(fill_value=0)
            .to_numpy()
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        num_rows, num_cols = observed.shape
        dof = (num_rows - 1) * (num_cols - 1)
        assert row.n == observed.sum()
        assert row.chi2 == (
            pytest.approx(((observed - expected) ** 2 / expected).sum())
            if dof
            else None
        )
        if dof:
            normalized_chi2 = max(row.chi2 - dof, 0) / (
                row.n * (min(num_rows, num_cols) - 1) - dof
            )
            assert row.phik == pytest.approx(
                correlation_from_chi_square(
                    *np.array([[num_rows], [num_cols], [normalized_chi2]])
                )[0]
            )


def test_phik_is_one_for_relabelled_column_and_null_for_constant_column(spark):
    df = spark.range(300).selectExpr(
        "string(id % 3) AS a",
        "string(id % 3 * 2 % 3) AS b",
        "'same' AS c",
        "int(NULL) AS d",
    )
    actual = {
        row.var_2: row.phik
        for row in phik(df, [("a", "b"), ("a", "c"), ("a", "d")]).collect()
    }
    assert actual == {"b": pytest.approx(1), "c": None, "d": None}


def test_phik_reports_match_phik_matrix(spark, awkward_dir):
    matrix = {
        frozenset(row[:2]): row.phik
        for row in association.phik_matrix(spark, awkward_dir).collect()
    }
    collinear_pairs = {
        frozenset(row[:2])
        for row in association.phik_collinear_pairs(spark, awkward_dir).collect()
    }
    assert collinear_pairs == {
        pair for pair, value in matrix.items() if (value or 0) > 0.9
    }
    ranked = (
        association.phik_target_association(spark, awkward_dir)
        .toPandas()
        .sort_values("strength_rank")
    )
    assert ranked["phik"].is_monotonic_decreasing
    assert ranked.set_index("feature")["phik"]["contract"] == pytest.approx(
        matrix[frozenset(["contract", "target"])]
    )


def test_feature_selection_drops_noise_and_weaker_collinear_feature(spark):
    df = spark.range(2_000).selectExpr(
        "id",
        "int(id >= 1000) AS y",
        "id AS exact",
        "id + id % 7 * 40 AS blurred",
        "1 AS flat",
    )
    collinear_pairs = find_collinear_pairs(
        pearson(df, [("blurred", "exact"), ("exact", "flat")])
    )
    decisions = feature_decisions(
        df, ["exact", "blurred", "flat"], "id", "y", collinear_pairs
    ).collect()
    assert {row.feature: (row.decision, row.stronger_rival) for row in decisions} == {
        "exact": ("keep", None),
        "blurred": ("collinear", "exact"),
        "flat": ("noise", None),
    }
    assert max(row.mi for row in decisions) == pytest.approx(math.log(2))


def test_selected_features_are_published(spark, awkward_dir, customers, published):
    decisions = (
        association.select_features(spark, awkward_dir).toPandas().set_index("feature")
    )
    mutual_info = (
        association.mutual_info_churn(spark, awkward_dir)
        .toPandas()
        .set_index("feature")
    )
    np.testing.assert_allclose(
        decisions.loc[mutual_info.index, "mi"], mutual_info["mi"], atol=1e-12
    )
    assert 0 < decisions["noise_mi"].max() < 25 / len(customers)
    selected_df = spark.read.parquet(published("select_features", "customers"))
    assert set(selected_df.columns) == {
        "customer_id",
        "target",
        *decisions.index[decisions["decision"] == "keep"],
    }
    assert selected_df.count() == len(customers)


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (churn.smoothed_churn_trend, 0),
        (profile.density_curve, 0),
        (profile.numeric_quantiles_approx, 0),
        (profile.cardinality_profile_approx, 53),
        (roc_auc_approx, 0),
        (association.phik_matrix, 528),
        (association.select_features, 33),
    ],
)
def test_approximate_jobs_handle_empty_tables(spark, empty_dir, job, rows):
    assert len(job(spark, empty_dir).collect()) == rows

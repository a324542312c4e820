"""Generate all exploratory data analysis (EDA) reports in a single job."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import distributions, profiling, quantiles, rates
from holdfast.operators.association import (
    all_pairs,
    correlation_matrix,
    mutual_information,
    phik,
)
from holdfast.operators.sampling import with_split
from holdfast.plans import (
    anomalies,
    association,
    churn,
    geography,
    imputation,
    profile,
    segments,
)
from holdfast.session import run_concurrently
from holdfast.sources.storage import materialize, scratch_scope, write_table
from holdfast.telecom import schema
from holdfast.telecom.customers import build_full_view, filter_labelled, clean_full_view
from holdfast.telecom.schema import KEY, MEASURES, TARGET
from holdfast.telecom.workspace import Workspace

Report = Callable[[DataFrame], DataFrame]

# Reports on the raw, uncleaned view of all customers.
VIEW_REPORTS: dict[str, Report] = {
    "missing_values": profiling.gap_profile,
    "column_roles": partial(profiling.column_roles, key=KEY),
    "value_counts": partial(profiling.frequencies, columns=profile.CATEGORICAL_COLUMNS),
}
# Reports on the train split only, to avoid leakage from the rows later used for model evaluation.
TRAIN_REPORTS: dict[str, Report] = {
    "missing_income_neighbors": geography.neighbors_without_income,
    "collinear_pairs": association.redundant_pairs,
    "feature_decisions": association.decide_features,
    "churn_trends": churn.trends,
    "churn_by_neighbors": geography.density_rates,
    "phik": partial(phik, pairs=all_pairs([*association.PHIK_FEATURES, TARGET])),
    "correlations": partial(correlation_matrix, columns=[*MEASURES, TARGET]),
    "churn_correlations": association.churn_correlations,
    "churn_information": partial(
        mutual_information, features=schema.CANDIDATE_FEATURES, label=TARGET
    ),
    "age_information": association.age_information,
    "numeric_summary": partial(quantiles.describe, measures=MEASURES),
    "histograms": partial(distributions.histograms, measures=MEASURES),
    "densities": partial(
        distributions.density_curves, measures=profile.DENSITY_MEASURES
    ),
    "pair_counts": partial(
        distributions.pair_counts, measures=profile.KEY_MEASURES, by=[TARGET]
    ),
    "box_figures": partial(
        quantiles.box_figures, measures=schema.SERVICE_MEASURES, by=[TARGET]
    ),
    "class_balance": rates.class_balance,
    "churn_by_category": churn.category_rates,
    "churn_by_contract": partial(rates.churn_shares, segment="contract"),
    "churn_by_bundle": churn.bundle_rates,
    "churn_by_city": partial(rates.churn_by_top_values, column="city", k=10),
    "churn_by_area": geography.grid_rates,
    "churn_reasons": churn.reason_shares,
    "charge_composition": partial(
        distributions.bin_composition,
        measure="monthly_charge",
        category="internet_type",
    ),
    "tenure_cohorts": churn.cohort_summaries,
}
# Reports on the train customers whose known ages were masked and then imputed.
REFILL_REPORTS: dict[str, Report] = {
    "age_imputation_errors": imputation.errors_by_age_band,
    "age_imputation_joint": imputation.true_against_imputed,
}
# Reports on the train customers with their anomaly scores.
ANOMALY_REPORTS: dict[str, Report] = {
    "anomalies": lambda df: df.filter("outlier_label = 1").select(
        KEY, TARGET, "score", "original.*"
    ),
    "anomaly_box_figures": anomalies.box_figures_by_flag,
    "anomaly_pair_counts": anomalies.flagged_pair_counts,
    "customer_map": lambda df: segments.with_pca_coordinates(df).select(
        KEY, TARGET, "outlier_label", "x", "y"
    ),
}


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join, clean and split the customers once, then publish all EDA reports together.

    Returns a manifest with the name and row count of each published table.
    """
    workspace = Workspace(spark, data_dir)
    with workspace.publishing("exploration_report") as output_dir, scratch_scope(spark):
        raw_view = materialize(build_full_view(workspace))

        def write_report(
            name: str, report: Report, df: DataFrame
        ) -> tuple[str, DataFrame]:
            return name, write_table(report(df), f"{output_dir}/{name}")

        customers = write_table(
            with_split(filter_labelled(clean_full_view(raw_view)), KEY, TARGET),
            f"{output_dir}/customers",
            "split",
        )
        train = customers.filter(F.col("split") == "train")
        fit_fns = (
            anomalies.find_anomalies,
            imputation.refill_hidden_ages,
            imputation.income_sets,
            imputation.age_sets,
        )
        (detector, scored), age_holdout, incomes, ages = run_concurrently(
            spark, [partial(fit, train) for fit in fit_fns]
        )
        reason_reports = {
            "anomaly_reasons": partial(anomalies.anomaly_reasons, detector)
        }
        report_groups = [
            ({"imputation_charts": partial(imputation.charts_of_sets, incomes)}, ages),
            ({"income_imputation_shift": imputation.describe_sets}, incomes),
            ({"age_imputation_shift": imputation.describe_sets}, ages),
            (TRAIN_REPORTS, train),
            (reason_reports | ANOMALY_REPORTS, scored),
            (REFILL_REPORTS, age_holdout),
            (VIEW_REPORTS, raw_view),
        ]
        tasks = [
            partial(write_report, *report, df)
            for reports, df in report_groups
            for report in reports.items()
        ]
        tables = [("customers", customers), *run_concurrently(spark, tasks)]
    row_counts = [
        df.select(F.lit(name).alias("report"), F.count("*").alias("row_count"))
        for name, df in tables
    ]
    return reduce(DataFrame.union, row_counts)

"""Data profiling jobs: missing values, cardinality and the distribution of each measure."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import distributions, profiling, quantiles
from holdfast.operators.rows import ensure_parallelism, fill_missing_names
from holdfast.sources.storage import checkpoint
from holdfast.telecom import schema
from holdfast.telecom.customers import (
    INCOME,
    LOCATION,
    SERVICE,
    STATUS,
    load_all_customers,
    build_full_view,
    load_labelled_customers,
    with_plain_labels,
)
from holdfast.telecom.schema import KEY, MEASURES, TARGET
from holdfast.telecom.workspace import Workspace

_OUTCOME_COLUMNS = ["customer_status", "churn_label", "churn_category", "churn_reason"]
CATEGORICAL_COLUMNS = [
    *schema.FLAGS,
    "gender",
    "city",
    "zip_code",
    *schema.PLAN_CATEGORIES,
    *_OUTCOME_COLUMNS,
]
PERCENTILES = (0, 3, 10, 20, 50, 75, 90, 100)
KEY_MEASURES = ["age", "cltv", "monthly_charge", "tenure_months", "total_charges"]
DENSITY_MEASURES = ["age", "median_income", "monthly_charge", "total_charges"]


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, missing-value placeholder strings and negative numbers in every column of the full view."""
    return profiling.gap_profile(build_full_view(Workspace(spark, data_dir)))


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the full view's columns as key, ID, constant, numeric or categorical by their distinct values."""
    return profiling.column_roles(build_full_view(Workspace(spark, data_dir)), KEY)


def cardinality_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ID-like and constant columns in the scoring files without shuffling their values."""
    rows = ensure_parallelism(Workspace(spark, data_dir).table("scoring_rows"))
    return profiling.approximate_cardinalities(rows, schema.FULL_VIEW_COLUMNS)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw categorical value to reveal misspellings and the class balance."""
    return profiling.frequencies(
        load_all_customers(Workspace(spark, data_dir), LOCATION, SERVICE, STATUS),
        CATEGORICAL_COLUMNS,
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments and quartiles of each measure for the labelled customers."""
    summary = quantiles.describe(
        load_labelled_customers(Workspace(spark, data_dir), SERVICE), MEASURES
    )
    return fill_missing_names(summary, "measure", MEASURES, {"n": 0})


def numeric_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each measure by churn label in one pass, with at most 0.1% rank error."""
    customers = load_labelled_customers(Workspace(spark, data_dir), SERVICE)
    return quantiles.approximate_quantiles(
        customers, MEASURES, PERCENTILES, by=[TARGET]
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each measure with 30 equal-width bins and the churn rate per bin."""
    customers = checkpoint(
        load_labelled_customers(Workspace(spark, data_dir), SERVICE).select(
            TARGET, *MEASURES
        )
    )
    bins = distributions.histograms(customers, MEASURES)
    return bins.select(
        "measure", "bin", "lowest", "highest", "customers", "pct", "churn_rate"
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the service measures by offer and churn label."""
    customers = with_plain_labels(
        load_labelled_customers(Workspace(spark, data_dir), SERVICE).dropna(
            subset="offer"
        )
    )
    return quantiles.box_figures(
        customers, schema.SERVICE_MEASURES, by=["offer", TARGET]
    )


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves for age, area median income and charges."""
    customers = load_labelled_customers(
        Workspace(spark, data_dir), SERVICE, LOCATION, INCOME
    )
    return distributions.density_curves(
        checkpoint(customers.select(*DENSITY_MEASURES)), DENSITY_MEASURES
    )


def joint_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint distribution of each pair of key measures by churn label."""
    customers = checkpoint(
        load_labelled_customers(Workspace(spark, data_dir), SERVICE).select(
            TARGET, *KEY_MEASURES
        )
    )
    return distributions.pair_counts(customers, KEY_MEASURES, by=[TARGET])

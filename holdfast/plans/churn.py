"""Churn rates of labelled customers by contract, plan, tenure and city."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.numeric import indicator, safe_divide
from holdfast.functions.text import count_equal
from holdfast.operators import rates
from holdfast.operators.distributions import bin_composition
from holdfast.operators.quantiles import summarize, count_by_value
from holdfast.operators.rows import melt
from holdfast.operators.smoothing import lowess
from holdfast.telecom import schema
from holdfast.telecom.customers import (
    LOCATION,
    SERVICE,
    load_labelled_customers,
    tenure_cohort,
    with_plain_labels,
)
from holdfast.telecom.schema import TARGET
from holdfast.telecom.workspace import Workspace

CATEGORICAL_FEATURES = [*schema.FLAGS, "gender", *schema.PLAN_CATEGORIES]
TREND_MEASURES = ["tenure_months", "monthly_charge", "avg_monthly_gb_download"]


def category_rates(customers: DataFrame) -> DataFrame:
    """Compute churn rate and mean tenure per category for labelled customers. See `churn_rate_by_category`."""
    by_category = rates.churn_by_category(
        customers, CATEGORICAL_FEATURES, means=["tenure_months"]
    )
    return by_category.withColumnRenamed("mean_tenure_months", "mean_tenure")


def bundle_rates(customers: DataFrame) -> DataFrame:
    """Compute churn rates by add-on count and bundle status for labelled customers. See `premium_bundle_churn`."""
    add_on_count = count_equal(schema.ADD_ONS, "Yes")
    segments = [
        add_on_count.alias("add_ons"),
        indicator(add_on_count >= schema.BUNDLE_ADD_ONS).alias("premium_services"),
    ]
    bundle_window = Window.partitionBy("premium_services")
    bundle_rate = safe_divide(
        F.sum("churned").over(bundle_window), F.sum("customers").over(bundle_window)
    )
    return rates.aggregate_churn(customers, segments).withColumn(
        "bundle_churn_rate", bundle_rate
    )


def reason_shares(customers: DataFrame) -> DataFrame:
    """Compute each churn category's share per contract cohort for labelled customers. See `churn_reason_mix`."""
    cohort = F.when(F.col("contract") == schema.CONTRACTS[0], "monthly").otherwise(
        "longer"
    )
    return (
        customers.filter(
            (F.col(TARGET) == 1) & F.col("churn_category").isin(schema.CHURN_CATEGORIES)
        )
        .groupBy(cohort.alias("cohort"), "churn_category")
        .agg(F.count("*").alias("churners"))
        .withColumn(
            "pct",
            100
            * safe_divide(
                "churners", F.sum("churners").over(Window.partitionBy("cohort"))
            ),
        )
    )


def trends(customers: DataFrame) -> DataFrame:
    """Compute LOWESS-smoothed churn rates per measure for labelled customers. See `smoothed_churn_trend`."""
    melted = melt(
        customers, TREND_MEASURES, keep=[TARGET], value="x", as_type="double"
    ).dropna(subset="x")
    return lowess(
        rates.aggregate_churn(melted, ["measure", "x"]).drop("churned"), "churn_rate"
    )


def cohort_summaries(customers: DataFrame) -> DataFrame:
    """Summarise labelled customers by tenure cohort. See `tenure_cohorts`."""
    group_cols = ["cohort", "measure"]
    cohorts = customers.withColumn("cohort", tenure_cohort()).dropna(subset="cohort")
    counts = count_by_value(
        melt(cohorts, ["age", "monthly_charge"], keep=["cohort", TARGET]),
        group_cols,
        sums=[TARGET],
    )
    size = F.sum("copies")
    return summarize(
        counts,
        group_cols,
        size.alias("customers"),
        safe_divide(F.sum(TARGET), size).alias("churn_rate"),
    )


def _load_service_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_plain_labels(
        load_labelled_customers(Workspace(spark, data_dir), SERVICE)
    )


def contract_churn_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract type's churn rate and share of total churn."""
    return rates.churn_shares(_load_service_customers(spark, data_dir), "contract")


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and mean tenure for each value of every categorical feature."""
    return category_rates(_load_service_customers(spark, data_dir))


def premium_bundle_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates by number of protection and support add-ons, and by premium bundle status."""
    return bundle_rates(_load_service_customers(spark, data_dir))


def churn_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of churn reasons between monthly and longer contracts."""
    return reason_shares(_load_service_customers(spark, data_dir))


def charge_bin_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each monthly charge bin by internet type."""
    return bin_composition(
        _load_service_customers(spark, data_dir), "monthly_charge", "internet_type"
    )


def smoothed_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit robust LOWESS curves of churn rate against tenure, monthly charge and data usage."""
    return trends(_load_service_customers(spark, data_dir))


def tenure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new and established customers by count, churn rate, age and monthly charge."""
    return cohort_summaries(_load_service_customers(spark, data_dir))


def top_city_churn(spark: SparkSession, data_dir: str, cities: int = 10) -> DataFrame:
    """Compute churn rates for the top cities by customer count, with all other cities in one group."""
    customers = load_labelled_customers(Workspace(spark, data_dir), LOCATION)
    return rates.churn_by_top_values(customers, "city", cities).withColumnRenamed(
        "values", "cities"
    )

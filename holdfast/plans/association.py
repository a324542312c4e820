"""Feature-target and feature-feature association analysis, and feature selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.ml.encoding import OrdinalEncoder
from holdfast.operators import association
from holdfast.sources.storage import checkpoint
from holdfast.telecom.customers import SERVICE, load_labelled_customers
from holdfast.telecom.schema import (
    CANDIDATE_FEATURES,
    FLAGS,
    KEY,
    MEASURES,
    NO_YES,
    TARGET,
)
from holdfast.telecom.workspace import Workspace

NUMERIC_FEATURES = [*MEASURES, *FLAGS]
PHIK_FEATURES = [name for name in CANDIDATE_FEATURES if name != "cltv"]


def _encode_flags(customers: DataFrame) -> DataFrame:
    return OrdinalEncoder(dict.fromkeys(FLAGS, NO_YES)).transform(customers)


def redundant_pairs(
    customers: DataFrame, features: list[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Find collinear feature pairs by Pearson correlation. See `collinear_pairs`."""
    return association.find_collinear_pairs(
        association.pearson(_encode_flags(customers), association.all_pairs(features))
    )


def churn_correlations(customers: DataFrame) -> DataFrame:
    """Rank numeric features by correlation with churn for labelled customers. See `target_association`."""
    pairs = [(name, TARGET) for name in NUMERIC_FEATURES]
    return association.rank_by_strength(
        association.pearson(_encode_flags(customers), pairs)
    )


def age_information(customers: DataFrame, top: int = 15) -> DataFrame:
    """Return the ``top`` features by mutual information with age. See `mutual_info_age`."""
    features = [name for name in CANDIDATE_FEATURES if name != "age"]
    ranked = association.mutual_information(
        customers.dropna(subset="age"), features, "age", bin_label=True
    )
    return ranked.filter(F.col("mi_rank") <= top).drop("categories")


def decide_features(customers: DataFrame) -> DataFrame:
    """Decide whether to keep or drop each candidate feature, given labelled customers. See `select_features`."""
    correlated_pairs = redundant_pairs(
        customers, [name for name in NUMERIC_FEATURES if name in CANDIDATE_FEATURES]
    )
    return association.feature_decisions(
        customers, CANDIDATE_FEATURES, KEY, TARGET, correlated_pairs
    )


def _load_service_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_labelled_customers(Workspace(spark, data_dir), SERVICE)


def _load_candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and checkpoint the candidate features, so jobs that read them twice run the join only once."""
    return checkpoint(
        _load_service_customers(spark, data_dir).select(
            KEY, TARGET, *CANDIDATE_FEATURES
        )
    )


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations for all measures and the target."""
    return association.correlation_matrix(
        _load_service_customers(spark, data_dir), [*MEASURES, TARGET]
    )


def phik_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise phi-k correlations for the numeric and categorical features and the target."""
    return association.phik(
        _load_candidate_features(spark, data_dir),
        association.all_pairs([*PHIK_FEATURES, TARGET]),
    )


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of measures and flags, where one of the two is redundant."""
    return redundant_pairs(_load_service_customers(spark, data_dir))


def phik_collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant feature pairs by phi-k, which also detects categorical and non-linear relationships."""
    matrix = association.phik(
        _load_candidate_features(spark, data_dir), association.all_pairs(PHIK_FEATURES)
    )
    return association.find_collinear_pairs(matrix, "phik")


def target_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank measures and flags by correlation with churn, and mark the weak correlations."""
    return churn_correlations(_load_service_customers(spark, data_dir))


def phik_target_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidate features, including categorical ones, by phi-k correlation with churn."""
    target_phik = association.phik(
        _load_candidate_features(spark, data_dir),
        [(name, TARGET) for name in CANDIDATE_FEATURES],
    )
    return association.rank_by_strength(target_phik, "phik")


def mutual_info_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate features by mutual information with churn."""
    return association.mutual_information(
        _load_candidate_features(spark, data_dir), CANDIDATE_FEATURES, TARGET
    )


def mutual_info_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features by mutual information with age, as candidate predictors for age imputation."""
    return age_information(_load_candidate_features(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop features that do not beat the noise baseline, and the weaker feature of each collinear pair.

    Publishes the labelled customers with the selected features and returns the decision for each feature.
    """
    customers = _load_candidate_features(spark, data_dir)
    decisions = checkpoint(decide_features(customers))
    selected_features = {
        row.feature for row in decisions.filter(F.col("decision") == "keep").collect()
    }
    projected = customers.select(
        KEY, TARGET, *[name for name in CANDIDATE_FEATURES if name in selected_features]
    )
    Workspace(spark, data_dir).publish("select_features", customers=projected)
    return decisions

"""The feature pipeline that transforms a customer's 38 raw features into 38 scaled model inputs."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import prevent_inlining
from holdfast.ml.encoding import (
    ConditionFlagger,
    OneHotEncoder,
    OrdinalEncoder,
    RareCategoryCollapser,
    TargetEncoder,
)
from holdfast.ml.imputation import ForestImputer, MeanImputer, NeighborImputer
from holdfast.ml.isolation import IsolationForest, OutlierThresholdEstimator
from holdfast.ml.neighbors import NeighborCounter
from holdfast.ml.scaling import QuantileBinner, StandardScaler
from holdfast.operators.sampling import fold_number, with_split
from holdfast.session import run_concurrently
from holdfast.sources.storage import materialize
from holdfast.telecom import schema
from holdfast.telecom.customers import (
    EVERYTHING,
    CLEANED_COLUMNS,
    load_labelled_customers,
    clean_full_view,
)
from holdfast.telecom.schema import KEY, TARGET
from holdfast.telecom.workspace import Workspace

_NON_FEATURE_COLUMNS = (
    KEY,
    "gender",
    "zip_code",
    "mean_income",
    "churn_label",
    "churn_category",
    "churn_reason",
)
RAW_FEATURES = [name for name in CLEANED_COLUMNS if name not in _NON_FEATURE_COLUMNS]
RAW_NUMERIC_FEATURES = [
    name
    for name in RAW_FEATURES
    if name not in (*schema.FLAGS, *schema.PLAN_CATEGORIES, "city")
]
# Satisfaction is recorded together with the outcome, so it is excluded from every stage to prevent target leakage.
LEAKING_FEATURE = "satisfaction_score"
USABLE_FEATURES = [name for name in RAW_FEATURES if name != LEAKING_FEATURE]

CATEGORY_ORDERS = {
    **dict.fromkeys(schema.FLAGS, schema.NO_YES),
    "contract": schema.CONTRACTS,
}
TARGET_ENCODED = ["city", "offer", "internet_type"]
AGE_PREDICTORS = [
    "senior",
    "avg_monthly_gb_download",
    "monthly_charge",
    "internet_type",
    "dependents",
]
NEIGHBOR_COUNT_COLUMN = "neighbors_within_10km"

_ADD_ON_COUNT = " + ".join(f"int({name} <=> 'Yes')" for name in schema.ADD_ONS)
ENGINEERED_FLAGS = {
    "missing_age": "age IS NULL",
    "missing_median_income": "median_income IS NULL",
    "refund_present": "total_refunds > 0",
    "premium_services": f"{_ADD_ON_COUNT} >= {schema.BUNDLE_ADD_ONS}",
}

# The classifier inputs, in feature vector order.
MODEL_FEATURES = [
    "internet_type",
    "dependents",
    "reffered_friend",
    "premium_support",
    "multiple_lines",
    "online_security",
    "online_backup",
    "device_prot_plan",
    "streaming_tv",
    "streaming_movies",
    "paperless_billing",
    "contract",
    "payment_method_bank_withdrawal",
    "payment_method_credit_card",
    "payment_method_mailed_check",
    "tenure_months",
    "cltv",
    "missing_age",
    "missing_median_income",
    "refund_present",
    "city",
    "offer",
    "outlier_label",
    "age_bin",
    "premium_services",
    "avg_monthly_gb_download",
    "monthly_charge",
    "latitude",
    "longitude",
    "median_income",
    "n_refferals",
    "total_charges",
    "total_refunds",
    "total_long_dist_charges",
    NEIGHBOR_COUNT_COLUMN,
    "number_of_dependents",
    "total_extra_data_charges",
    "zip_population",
]

# Non-null for training rows only. Stages use it to exclude a row's own label and location from its features.
_TRAINING_FOLD = "training_fold"


def payment_encoder() -> OneHotEncoder:
    return OneHotEncoder("payment_method", schema.PAYMENT_METHODS)


def labelled_features(workspace: Workspace) -> DataFrame:
    """Materialize the key, target and usable raw features of the labelled customers."""
    return materialize(
        clean_full_view(load_labelled_customers(workspace, *EVERYTHING)).select(
            KEY, TARGET, *USABLE_FEATURES
        )
    )


def split_features(workspace: Workspace) -> DataFrame:
    """Return `labelled_features` with a ``split`` column added."""
    return with_split(labelled_features(workspace), KEY, TARGET)


def fit_features(
    rows: DataFrame, is_training: Column, keep: Sequence[str] = ()
) -> tuple[PipelineModel, DataFrame]:
    """Fit the feature pipeline on the training rows, and return it with the model inputs for all rows.

    Train classifiers on the returned DataFrame, where training rows are target-encoded out of fold and
    excluded from their own neighbour counts. The returned pipeline treats every input row as a new customer.
    """
    fold_col = fold_number(
        rows.filter(is_training), KEY, TARGET, purpose="encoding folds"
    )
    flagger = ConditionFlagger(ENGINEERED_FLAGS)
    one_hot_encoder = payment_encoder()
    flagged_df = flagger.transform(
        rows.withColumn(_TRAINING_FOLD, prevent_inlining(F.when(is_training, fold_col)))
    )

    def fit_pipeline(stages: list, df: DataFrame) -> PipelineModel:
        return Pipeline(stages=stages).fit(df.dropna(subset=_TRAINING_FOLD))

    def fit_geo_stages() -> tuple[list, DataFrame]:
        estimators = [
            NeighborCounter(NEIGHBOR_COUNT_COLUMN, training_marker=_TRAINING_FOLD),
            NeighborImputer("median_income", KEY),
        ]
        stages = [
            estimator.fit(flagged_df.dropna(subset=_TRAINING_FOLD))
            for estimator in estimators
        ]
        return stages, PipelineModel(stages).transform(flagged_df)

    def fit_profile_stages() -> PipelineModel:
        stages = [
            RareCategoryCollapser(["city"]),
            OrdinalEncoder(CATEGORY_ORDERS),
            one_hot_encoder,
            TargetEncoder(TARGET_ENCODED, TARGET, fold=_TRAINING_FOLD),
            ForestImputer("age", AGE_PREDICTORS, KEY),
            QuantileBinner("age", "age_bin"),
        ]
        return fit_pipeline(stages, flagged_df)

    # The two groups of stages use disjoint feature columns, so they are fitted concurrently.
    (geo_stages, geo_df), profile_model = run_concurrently(
        rows.sparkSession, [fit_geo_stages, fit_profile_stages]
    )
    derived_features = [
        *one_hot_encoder.outputs,
        *ENGINEERED_FLAGS,
        NEIGHBOR_COUNT_COLUMN,
        "age_bin",
    ]
    encoded_features = [
        name for name in USABLE_FEATURES if name not in ("age", one_hot_encoder.column)
    ] + derived_features
    encoded_df = materialize(
        profile_model.transform(geo_df).select(
            KEY, *keep, TARGET, _TRAINING_FOLD, *encoded_features
        )
    )

    anomaly_model = fit_pipeline(
        [MeanImputer(encoded_features), IsolationForest(encoded_features, KEY)],
        encoded_df,
    )
    scored_df = materialize(anomaly_model.transform(encoded_df))
    scaling_model = fit_pipeline(
        [OutlierThresholdEstimator(), StandardScaler(MODEL_FEATURES)], scored_df
    )

    stages = [
        flagger,
        *geo_stages,
        *profile_model.stages,
        *anomaly_model.stages,
        *scaling_model.stages,
    ]
    return PipelineModel(stages), scaling_model.transform(scored_df).select(
        KEY, *keep, TARGET, *MODEL_FEATURES
    )

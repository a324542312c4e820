"""Feature engineering jobs for individual stages and for the full pipeline.

Estimators are fitted on the labelled customers and applied to all customers. The fitted stage is
published as ``model`` and can be restored with its class's ``load`` method to transform new rows.
"""

from dataclasses import replace

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.ml.encoding import (
    CategoryIndexer,
    ConditionFlagger,
    OrdinalEncoder,
    RareCategoryCollapser,
    TargetEncoder,
)
from holdfast.ml.imputation import MedianImputer
from holdfast.ml.scaling import (
    FrequentValueCapper,
    QuantileBinner,
    StandardScalerModel,
    StandardScaler,
)
from holdfast.operators.sampling import fold_number
from holdfast.sources.storage import checkpoint, scratch_scope, write_table
from holdfast.sources.versions import write_parts
from holdfast.telecom import features, schema
from holdfast.telecom.customers import (
    INCOME,
    LOCATION,
    SERVICE,
    STATUS,
    load_all_customers,
    load_labelled_customers,
    filter_labelled,
    with_internet_label,
)
from holdfast.telecom.schema import KEY, STORED_TABLES, TARGET
from holdfast.telecom.workspace import Workspace

COUNT_FEATURES = ["number_of_dependents", "n_refferals", "avg_monthly_gb_download"]
ENCODED_FEATURES = ["city", "zip_code", *schema.PLAN_CATEGORIES]
_ENCODED_COLUMN_NAMES = {name: f"{name}_code" for name in features.TARGET_ENCODED}


def fit_and_transform(
    workspace: Workspace,
    job_name: str,
    estimator: Estimator,
    customers: DataFrame,
    columns: list[str],
) -> DataFrame:
    """Fit ``estimator`` on the labelled customers' ``columns``, publish the model and transform all customers."""
    inputs = checkpoint(customers.select(KEY, TARGET, *columns))
    model = estimator.fit(filter_labelled(inputs))
    workspace.publish(job_name, model=model)
    return model.transform(inputs.drop(TARGET))


def collapse_rare_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace cities that have 20 or fewer labelled customers with ``OTHER``."""
    workspace = Workspace(spark, data_dir)
    customers = load_all_customers(workspace, LOCATION, STATUS)
    return fit_and_transform(
        workspace,
        "collapse_rare_cities",
        RareCategoryCollapser(["city"]),
        customers,
        ["city"],
    )


def cap_at_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap count-like features at the largest value shared by more than 20 labelled customers."""
    workspace = Workspace(spark, data_dir)
    customers = load_all_customers(workspace, SERVICE, STATUS)
    return fit_and_transform(
        workspace,
        "cap_at_frequent",
        FrequentValueCapper(COUNT_FEATURES),
        customers,
        COUNT_FEATURES,
    )


def engineered_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive binary indicators for missing age, missing income, refund, premium bundle and new customer."""
    conditions = features.ENGINEERED_FLAGS | {
        "is_new_client": f"tenure_months <= {schema.NEW_CUSTOMER_MONTHS}"
    }
    customers = load_all_customers(
        Workspace(spark, data_dir), LOCATION, SERVICE, INCOME
    )
    return ConditionFlagger(conditions).transform(customers).select(KEY, *conditions)


def encode_categories(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Ordinal-encode the flags and contract, and one-hot encode the payment method.

    Unknown flag or contract values become null and are counted. If ``strict``, they instead raise an
    error naming the column and value.
    """
    payment_encoder = features.payment_encoder()
    encoders = PipelineModel(
        [
            OrdinalEncoder(features.CATEGORY_ORDERS, strict, "unknown_count"),
            payment_encoder,
        ]
    )
    encoded = encoders.transform(
        load_all_customers(Workspace(spark, data_dir), SERVICE)
    )
    return encoded.select(
        KEY, *features.CATEGORY_ORDERS, *payment_encoder.outputs, "unknown_count"
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build category-to-code lookup tables, and publish all customers with both sorted and first-seen codes."""
    workspace = Workspace(spark, data_dir)
    customers = checkpoint(
        load_all_customers(workspace, LOCATION, SERVICE, STATUS).select(
            KEY, TARGET, *ENCODED_FEATURES
        )
    )
    indexer = CategoryIndexer(ENCODED_FEATURES, KEY).fit(filter_labelled(customers))
    workspace.publish(
        "category_codes",
        model=indexer,
        sorted_codes=indexer.transform(customers),
        first_seen_codes=replace(indexer, code="first_seen_code").transform(customers),
    )
    return indexer.book


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode city, offer and internet type as their churn rate, smoothed toward the global rate."""
    workspace = Workspace(spark, data_dir)
    customers = with_internet_label(
        load_all_customers(workspace, LOCATION, SERVICE, STATUS)
    )
    pipeline = Pipeline(
        stages=[RareCategoryCollapser(["city"]), TargetEncoder(features.TARGET_ENCODED)]
    )
    encoded = fit_and_transform(
        workspace, "target_encode", pipeline, customers, features.TARGET_ENCODED
    )
    return encoded.withColumnsRenamed(_ENCODED_COLUMN_NAMES)


def target_encode_crossfit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `target_encode` out of fold: encode each training row from the other four folds to avoid target leakage."""
    labelled = with_internet_label(
        load_labelled_customers(Workspace(spark, data_dir), LOCATION, SERVICE)
    )
    customers = checkpoint(labelled.select(KEY, TARGET, *features.TARGET_ENCODED))
    with_folds = customers.withColumn("fold", fold_number(customers, KEY, TARGET))
    pipeline = Pipeline(
        stages=[
            RareCategoryCollapser(["city"]),
            TargetEncoder(features.TARGET_ENCODED, fold="fold"),
        ]
    )
    encoded = pipeline.fit(with_folds).transform(with_folds)
    return encoded.select(
        KEY, TARGET, "fold", *features.TARGET_ENCODED
    ).withColumnsRenamed(_ENCODED_COLUMN_NAMES)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the service measures. The published model's ``inverse`` restores the original units."""
    workspace = Workspace(spark, data_dir)
    customers = load_all_customers(workspace, SERVICE, STATUS)
    measures = schema.SERVICE_MEASURES
    return fit_and_transform(
        workspace, "standard_scale", StandardScaler(measures), customers, measures
    )


def age_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the median and discretise age into six equal-frequency bins."""
    workspace = Workspace(spark, data_dir)
    pipeline = Pipeline(
        stages=[MedianImputer(["age"]), QuantileBinner("age", "age_bin")]
    )
    binned = fit_and_transform(
        workspace,
        "age_quantile_bins",
        pipeline,
        load_all_customers(workspace, STATUS),
        ["age"],
    )
    return binned.withColumnRenamed("age", "age_filled")


def build_model_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish train, dev and test sets with 38 scaled features, and the pipeline fitted on the train split."""
    workspace = Workspace(spark, data_dir)
    with workspace.publishing(
        "build_model_sets", made_from=STORED_TABLES
    ) as output_dir, scratch_scope(spark):
        customers = features.split_features(workspace)
        model, datasets = features.fit_features(
            customers, F.col("split") == "train", keep=["split"]
        )
        write_parts(spark, output_dir, {"model": model, "scaling": model.stages[-1]})
        return write_table(datasets, f"{output_dir}/sets", "split")


def load_model_sets(workspace: Workspace) -> tuple[DataFrame, StandardScalerModel]:
    """Load the datasets and fitted scaler that `build_model_sets` published for the current source tables."""
    output_dir = workspace.reuse(build_model_sets, made_from=STORED_TABLES)
    return workspace.spark.read.parquet(f"{output_dir}/sets"), StandardScalerModel.load(
        f"{output_dir}/scaling"
    )

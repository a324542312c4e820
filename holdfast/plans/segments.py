"""PCA projections and segmentation of the labelled customers."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.ml.clustering import KPrototypes
from holdfast.ml.imputation import ConstantImputerModel
from holdfast.ml.scaling import PrincipalComponents, StandardScaler
from holdfast.operators.evaluation import is_misclassified, is_probability
from holdfast.operators.quantiles import summarize, count_by_value
from holdfast.operators.rates import aggregate_churn
from holdfast.operators.rows import melt
from holdfast.plans.anomalies import load_anomaly_scores
from holdfast.sources.storage import checkpoint
from holdfast.telecom import schema
from holdfast.telecom.customers import SERVICE, STATUS, load_labelled_customers
from holdfast.telecom.schema import KEY, TARGET
from holdfast.telecom.workspace import Workspace

NUMERIC_FEATURES = ["cltv", *schema.SERVICE_MEASURES]
CATEGORICAL_FEATURES = [*schema.FLAGS, *schema.PLAN_CATEGORIES]
SEGMENT_MEASURES = [
    "tenure_months",
    "probability",
    TARGET,
    "cltv",
    "number_of_dependents",
    "total_charges",
]
TUNED_MODEL = "boosted_tuned"
_SEGMENT_INPUTS = ("demographics", SERVICE, STATUS)


def _build_scaling_stages() -> list:
    return [
        StandardScaler(NUMERIC_FEATURES),
        ConstantImputerModel(dict.fromkeys(NUMERIC_FEATURES, 0.0)),
    ]


def with_pca_coordinates(customers: DataFrame) -> DataFrame:
    """Add ``x`` and ``y``, the first two principal components of the standardised numeric features."""
    return (
        Pipeline(
            stages=[*_build_scaling_stages(), PrincipalComponents(NUMERIC_FEATURES)]
        )
        .fit(customers)
        .transform(customers)
    )


def _load_model_probabilities(workspace: Workspace, model_name: str) -> DataFrame:
    scores = workspace.table("model_scores").filter(
        (F.col("model_name") == model_name) & is_probability("probability")
    )
    return scores.select(KEY, "probability").distinct()


def customer_map_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each customer onto the first two principal components of the standardised numeric features."""
    customers = load_labelled_customers(Workspace(spark, data_dir), SERVICE).select(
        KEY, TARGET, *NUMERIC_FEATURES
    )
    return with_pca_coordinates(checkpoint(customers)).select(KEY, TARGET, "x", "y")


def customer_map_cells(
    spark: SparkSession,
    data_dir: str,
    model_name: str = TUNED_MODEL,
    cell_size: float = 0.5,
) -> DataFrame:
    """Count churners, anomalies and misclassifications per `customer_map_2d` grid cell to see if they cluster."""
    workspace = Workspace(spark, data_dir)
    projected = with_pca_coordinates(
        load_anomaly_scores(workspace).select(
            KEY, TARGET, "outlier_label", "original.*"
        )
    )
    return aggregate_churn(
        projected.join(_load_model_probabilities(workspace, model_name), KEY, "left"),
        [F.floor(F.col(axis) / cell_size).alias(f"{axis}_cell") for axis in "xy"],
        F.sum("outlier_label").alias("anomalies"),
        F.count("probability").alias("scored"),
        F.count_if(is_misclassified()).alias("missed"),
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments with k-prototypes, and publish the model, prototypes and segments."""
    workspace = Workspace(spark, data_dir)
    customers = checkpoint(
        load_labelled_customers(workspace, SERVICE).select(
            KEY, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
        )
    )
    stages = [
        *_build_scaling_stages(),
        KPrototypes(NUMERIC_FEATURES, CATEGORICAL_FEATURES, KEY),
    ]
    model = Pipeline(stages=stages).fit(customers)
    clusterer = model.stages[-1]
    segments = model.transform(customers).select(
        KEY, "cluster", "cost", F.lit(clusterer.converged).alias("converged")
    )
    return workspace.publish(
        "customer_segments",
        _SEGMENT_INPUTS,
        model=model,
        prototypes=clusterer.table(spark),
        segments=segments,
    )["segments"]


def segment_error_analysis(
    spark: SparkSession, data_dir: str, model_name: str = TUNED_MODEL
) -> DataFrame:
    """Summarise each of the `customer_segments`: customer profile, misclassifications, and predicted vs. actual churn.

    Publishes each scored customer's cluster, probability and misclassification flag.
    """
    workspace = Workspace(spark, data_dir)
    segments = spark.read.parquet(
        f"{workspace.reuse(customer_segments, _SEGMENT_INPUTS)}/segments"
    )
    members = (
        load_labelled_customers(workspace, SERVICE)
        .join(_load_model_probabilities(workspace, model_name), KEY)
        .join(segments, KEY)
        .select(
            KEY,
            "cluster",
            is_misclassified().cast("int").alias("missed"),
            *SEGMENT_MEASURES,
        )
    )
    members = workspace.publish("segment_error_analysis", members=members)["members"]
    group_columns = ["cluster", "measure"]
    melted = melt(
        members, SEGMENT_MEASURES, keep=["cluster", "missed"], as_type="double"
    )
    value_counts = count_by_value(melted, group_columns, sums=["missed"])
    summary = summarize(
        value_counts,
        group_columns,
        F.sum("copies").alias("customers"),
        F.sum("missed").alias("missed"),
    )
    return summary.select(
        *group_columns,
        "customers",
        "missed",
        "n",
        "mean",
        "median",
        "std",
        "minimum",
        "maximum",
    )

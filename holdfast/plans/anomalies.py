"""Customer anomaly detection, with per-feature explanations."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.ml.encoding import OrdinalEncoder
from holdfast.ml.imputation import MeanImputer
from holdfast.ml.isolation import IsolationForest, OutlierThresholdEstimator
from holdfast.operators.attribution import rank_features, shapley_values
from holdfast.operators.distributions import pair_counts
from holdfast.operators.ordering import report_rank
from holdfast.operators.quantiles import box_figures
from holdfast.sources.storage import checkpoint
from holdfast.telecom.customers import SERVICE, STATUS, load_labelled_customers
from holdfast.telecom.features import CATEGORY_ORDERS, LEAKING_FEATURE
from holdfast.telecom.schema import KEY, MEASURES, TARGET
from holdfast.telecom.workspace import Workspace

ANOMALY_MEASURES = [name for name in MEASURES if name != LEAKING_FEATURE]
ANOMALY_FEATURES = [*ANOMALY_MEASURES, *CATEGORY_ORDERS]
_ANOMALY_INPUTS = ("demographics", SERVICE, STATUS)


def find_anomalies(customers: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Return the fitted detector and the customers with encoded features, scores and their ``original`` measures."""
    encoder = OrdinalEncoder(CATEGORY_ORDERS)
    original = F.struct(*ANOMALY_MEASURES).alias("original")
    encoded_df = checkpoint(
        encoder.transform(customers.select(KEY, TARGET, *ANOMALY_FEATURES, original))
    )
    model = Pipeline(
        stages=[MeanImputer(ANOMALY_FEATURES), IsolationForest(ANOMALY_FEATURES, KEY)]
    ).fit(encoded_df)
    scored = checkpoint(model.transform(encoded_df))
    threshold_model = OutlierThresholdEstimator().fit(scored)
    return PipelineModel(
        [encoder, *model.stages, threshold_model]
    ), threshold_model.transform(scored)


def inlier_box_plot_stats(scored: DataFrame) -> DataFrame:
    """Compute box plot statistics for each measure, excluding outliers."""
    return box_figures(
        scored.filter(F.col("outlier_label") == 0).select("original.*"),
        ANOMALY_MEASURES,
    )


def box_figures_by_flag(scored: DataFrame) -> DataFrame:
    """Compute box plot statistics for each measure, grouped by ``outlier_label``."""
    return box_figures(
        scored.select("outlier_label", "original.*"),
        ANOMALY_MEASURES,
        by=["outlier_label"],
    )


def flagged_pair_counts(scored: DataFrame) -> DataFrame:
    """Count total and flagged customers per 2D histogram bin for every pair of measures."""
    counts_df = pair_counts(
        scored.select("outlier_label", "original.*"),
        ANOMALY_MEASURES,
        by=["outlier_label"],
    )
    return counts_df.groupBy("var_1", "var_2", "bin_1", "bin_2").agg(
        F.sum("customers").alias("customers"),
        F.sum(F.col("customers") * F.col("outlier_label")).alias("flagged"),
    )


def anomaly_reasons(detector: PipelineModel, scored: DataFrame) -> DataFrame:
    """Compute Shapley values for each outlier's path length, using all scored customers as the background data."""
    outliers_df = scored.filter(F.col("outlier_label") == 1)
    *_, forest, _ = detector.stages
    path_lengths = forest.path_lengths()
    shapley_df = shapley_values(
        outliers_df,
        KEY,
        ANOMALY_FEATURES,
        forest.score_inputs,
        scored,
        predict=path_lengths,
        trees=forest.tree_sum(),
    )
    return shapley_df.select(
        KEY,
        "feature",
        "contribution",
        F.col("output").alias("path_length"),
        "baseline",
        report_rank(-F.col("contribution"), "feature", within=[KEY]).alias(
            "reason_rank"
        ),
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each labelled customer and flag the most anomalous 2% as outliers.

    Publishes the fitted detector, the scored customers, and box plot statistics that exclude the outliers.
    """
    workspace = Workspace(spark, data_dir)
    detector, scored = find_anomalies(load_labelled_customers(workspace, SERVICE))
    artifacts = {
        "model": detector,
        "customers": scored,
        "box_figures": inlier_box_plot_stats(scored),
    }
    workspace.publish("anomaly_scores", _ANOMALY_INPUTS, **artifacts)
    return scored.select(KEY, "score", "decision", "outlier_label")


def load_anomaly_scores(workspace: Workspace) -> DataFrame:
    """Load the scored customers that `anomaly_scores` published for the current input tables."""
    return workspace.spark.read.parquet(
        f"{workspace.reuse(anomaly_scores, _ANOMALY_INPUTS)}/customers"
    )


def anomaly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for every measure, to compare outliers with inliers."""
    return box_figures_by_flag(load_anomaly_scores(Workspace(spark, data_dir)))


def anomaly_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and flagged customers in a 10x10 histogram for every pair of measures."""
    return flagged_pair_counts(load_anomaly_scores(Workspace(spark, data_dir)))


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to an outlier's isolation path length. Negative means more anomalous.

    Publishes the features ranked by mean absolute contribution.
    """
    workspace = Workspace(spark, data_dir)
    artifact_dir = workspace.reuse(anomaly_scores, _ANOMALY_INPUTS)
    detector = PipelineModel.load(f"{artifact_dir}/model")
    scored = spark.read.parquet(f"{artifact_dir}/customers")
    contributions_df = checkpoint(anomaly_reasons(detector, scored))
    workspace.publish(
        "explain_anomalies", feature_ranking=rank_features(contributions_df)
    )
    return contributions_df

"""Explainability reports for the tuned boosted model, fitted on the train set and analysed on the dev set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.text import map_values
from holdfast.ml.boosting import BoostedModel
from holdfast.ml.scaling import StandardScalerModel
from holdfast.operators import attribution
from holdfast.operators.ordering import report_rank
from holdfast.plans.features import load_model_sets
from holdfast.plans.training import get_or_train_tuned_model, part
from holdfast.sources.storage import materialize
from holdfast.sources.tables import create_local_table
from holdfast.telecom.features import MODEL_FEATURES
from holdfast.telecom.schema import KEY
from holdfast.telecom.workspace import Workspace

DEPENDENCE_FEATURES = ["contract", "n_refferals", "tenure_months", "monthly_charge"]


def _load_tuned_model_and_sets(
    spark: SparkSession, data_dir: str
) -> tuple[BoostedModel, DataFrame, StandardScalerModel]:
    workspace = Workspace(spark, data_dir)
    return get_or_train_tuned_model(workspace), *load_model_sets(workspace)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tuned model's features by their share of the total split gain."""
    model = get_or_train_tuned_model(Workspace(spark, data_dir))
    return (
        create_local_table(
            spark, model.importances.items(), "feature string, importance double"
        )
        .withColumn("importance_rank", report_rank("importance", "feature"))
        .withColumn("is_top_ten", F.col("importance_rank") <= 10)
    )


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and dev log loss per boosting round, flagging the lowest dev loss to show where overfitting starts."""
    model, datasets, _ = _load_tuned_model_and_sets(spark, data_dir)
    curve = model.loss_curve(
        {split: part(datasets, split) for split in ("train", "dev")}
    )
    return curve.withColumn("is_best", report_rank(-F.col("dev_loss"), "trees") == 1)


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of churn probability on contract, referrals, tenure and monthly charge."""
    model, datasets, scaler = _load_tuned_model_and_sets(spark, data_dir)
    dev = part(datasets, "dev")
    grids = attribution.feature_grids(dev, DEPENDENCE_FEATURES)
    unscaled_value = map_values(
        "feature", {name: scaler.original(name, F.col("grid_value")) for name in grids}
    )
    return attribution.compute_partial_dependence(
        dev, MODEL_FEATURES, model.score_inputs, grids, model.tree_sum()
    ).select(
        "feature",
        "grid_point",
        F.round(unscaled_value, 10).alias("grid_value"),
        F.col("mean_output").alias("mean_probability"),
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley values for each dev customer's churn probability, and rank features per customer and globally."""
    model, datasets, _ = _load_tuned_model_and_sets(spark, data_dir)
    unused_features = [
        name for name, importance in model.importances.items() if importance == 0
    ]
    dev = part(datasets, "dev")
    train = part(datasets, "train")
    shap_values = attribution.shapley_values(
        dev,
        KEY,
        MODEL_FEATURES,
        model.score_inputs,
        train,
        unused=unused_features,
        trees=model.tree_sum(),
    )
    ranked = shap_values.withColumn(
        "reason_rank", report_rank(F.abs("contribution"), "feature", within=[KEY])
    )
    contributions = materialize(ranked.withColumnRenamed("output", "probability"))
    global_ranks = attribution.rank_features(contributions)
    return contributions.join(F.broadcast(global_ranks), "feature").select(
        *contributions.columns, "global_rank"
    )

"""Test set evaluation report for the production model."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import evaluation
from holdfast.plans.evaluation import compute_confusion_metrics, compute_threshold_sweep
from holdfast.plans.training import get_or_train_model_path, part
from holdfast.sources import versions
from holdfast.sources.storage import scratch_scope, write_table
from holdfast.sources.tables import create_local_table
from holdfast.telecom.features import split_features
from holdfast.telecom.schema import KEY, TARGET
from holdfast.telecom.scoring import load_model
from holdfast.telecom.workspace import Workspace


def split_summary(scores: DataFrame) -> DataFrame:
    """Compute each split's confusion counts and metrics at thresholds 0.4, 0.5 and 0.6, plus its AUC and losses."""
    split_metrics = evaluation.model_metrics(scores, ["split"]).drop("accuracy", "f1")
    return (
        compute_confusion_metrics(scores, ["split"])
        .join(F.broadcast(split_metrics), "split")
        .select(
            "split",
            "threshold_pct",
            (F.col("split") == "test").alias("held_out"),
            *[
                "customers",
                "churned",
                "tp",
                "fp",
                "tn",
                "fn",
                "accuracy",
                "precision",
                "recall",
                "f1",
            ],
            evaluation.weighted_f1().alias("weighted_f1"),
            *["auc", "log_loss", "brier"],
        )
    )


def report_on_model(
    spark: SparkSession, data_dir: str, model_path: str, output_path: str
) -> DataFrame:
    """Score the labelled customers with a saved model, without refitting, and return the `split_summary`.

    The next version of ``output_path`` contains the summary, all ``scores``, the ``model`` version, and the class
    report, curves, threshold sweep and error profile for the test set. The test set is only guaranteed to be held
    out if ``data_dir`` contains the same customers as when the model was trained.
    """
    workspace = Workspace(spark, data_dir)
    return _publish_report(
        workspace, partial(split_features, workspace), model_path, output_path
    )


def _publish_report(
    workspace: Workspace,
    load_customers: Callable[[], DataFrame],
    model_path: str,
    output_path: str,
) -> DataFrame:
    spark = workspace.spark
    model = load_model(workspace.spark, model_path)
    with versions.publish(spark, output_path) as version_dir, scratch_scope(spark):
        scored = model.pipeline.transform(load_customers()).select(
            KEY, "split", TARGET, "probability"
        )
        scores = write_table(scored, f"{version_dir}/scores")
        test_scores = part(scores, "test")
        group_columns = ["split"]
        report = {
            "summary": split_summary(scores),
            "model": create_local_table(
                spark, [(model.version,)], "model_version string"
            ),
            "class_report": evaluation.per_class_metrics(test_scores, group_columns),
            "roc_curve": evaluation.roc_points(test_scores, group_columns),
            "pr_curve": evaluation.precision_recall_points(test_scores, group_columns),
            "threshold_sweep": compute_threshold_sweep(
                workspace, test_scores, group_columns
            ),
            "error_profile": evaluation.errors_by_probability(
                test_scores, group_columns
            ),
        }
        return versions.write_parts(spark, version_dir, report)["summary"]


def final_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the production model on the test set and on its training data, and publish the report."""
    workspace = Workspace(spark, data_dir)
    load_customers = cache(partial(split_features, workspace))
    with scratch_scope(spark):
        model_path = get_or_train_model_path(workspace, load_customers)
        return _publish_report(
            workspace,
            load_customers,
            model_path,
            workspace.output("final_model_report"),
        )

"""Batch scoring of customer files, and retention work lists built from the scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.evaluation import with_tier_priority, work_lists
from holdfast.operators.rows import last_per_key, ensure_parallelism
from holdfast.plans.training import get_or_train_model_path
from holdfast.sources import versions
from holdfast.sources.storage import materialize, scratch_scope, write_table
from holdfast.telecom import scoring
from holdfast.telecom.schema import KEY
from holdfast.telecom.workspace import Workspace


def prepare_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the valid rows of the scoring files into raw model features and quarantine the invalid rows."""
    workspace = Workspace(spark, data_dir)
    validated = scoring.validate_rows(
        scoring.read_requests(spark, workspace.path("scoring_rows"), "parquet")
    )
    workspace.publish(
        "prepare_scoring_features", quarantine=scoring.filter_rejected_rows(validated)
    )
    return scoring.typed_features(validated)


def score_files(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    file_format: str = "csv",
) -> DataFrame:
    """Score the files at ``input_path`` with a saved model and return the predictions.

    The predictions and quarantined rows are published as the next version of ``output_path``, which supersedes
    earlier runs. Every row includes its source file and the model version.
    """
    model = scoring.load_model(spark, model_path)
    with versions.publish(spark, output_path) as version_dir, scratch_scope(spark):
        results = scoring.score_rows(
            model, scoring.read_requests(spark, input_path, file_format)
        )
        return versions.write_parts(spark, version_dir, results)["predictions"]


def build_work_lists(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    file_format: str = "csv",
) -> DataFrame:
    """Score each customer's latest valid row at ``input_path`` and return the customers with tier and priority.

    The next version of ``output_path`` contains all ``customers``, the ``offer_list``, the ``review_list`` and the
    rejected rows in ``set_aside``, each with the model version.
    """
    model = scoring.load_model(spark, model_path)
    with versions.publish(spark, output_path) as version_dir, scratch_scope(spark):
        validated = scoring.validate_rows(
            scoring.read_requests(spark, input_path, file_format)
        )
        validated = validated.withColumn("model_version", F.lit(model.version))
        features = scoring.typed_features(validated, scoring.LINEAGE_COLUMNS).dropna(
            subset=KEY
        )
        latest = materialize(
            last_per_key(features, [KEY], ["sent_at", *scoring.ROW_KEY])
        )
        output_columns = [
            KEY,
            *scoring.ROW_KEY,
            *scoring.LINEAGE_COLUMNS,
            "probability",
        ]
        scored = model.pipeline.transform(ensure_parallelism(latest)).select(
            output_columns
        )
        customers = write_table(
            with_tier_priority(materialize(scored), KEY), f"{version_dir}/customers"
        )
        reason = F.when(F.size("bad_cells") > 0, "bad_cells").when(
            F.isnull(KEY), "no_customer_id"
        )
        rejected = validated.withColumn("reason", reason).dropna(subset="reason")
        versions.write_parts(
            spark, version_dir, {**work_lists(customers), "set_aside": rejected}
        )
    return customers


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of the scoring files with the production model, training the model first if needed."""
    workspace = Workspace(spark, data_dir)
    paths = (
        workspace.path("scoring_rows"),
        get_or_train_model_path(workspace),
        workspace.output("batch_score"),
    )
    return score_files(spark, *paths, "parquet").drop(*scoring.LINEAGE_COLUMNS)


def retention_work_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build offer and review lists by scoring each customer's latest valid scoring row with the production model."""
    workspace = Workspace(spark, data_dir)
    paths = (
        workspace.path("scoring_rows"),
        get_or_train_model_path(workspace),
        workspace.output("retention_work_lists"),
    )
    return build_work_lists(spark, *paths, "parquet").drop(
        "source_file", "model_version"
    )

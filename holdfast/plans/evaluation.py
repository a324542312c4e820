"""Evaluation reports on logged model scores, hyperparameter trials and training history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import utc_month
from holdfast.operators import evaluation, trials
from holdfast.operators.ordering import report_rank
from holdfast.telecom.customers import SERVICE, STATUS, outcome, tenure_cohort
from holdfast.telecom.schema import BOOSTED_STUDY, KEY, NO_YES, TARGET
from holdfast.telecom.workspace import Workspace

MODEL_AND_SPLIT = ["model_name", "split"]
EARLY_STOPPING_PATIENCE = 12


def _filter_valid_scores(scores: DataFrame, *columns: str) -> DataFrame:
    valid_scores = scores.filter(evaluation.is_probability("probability"))
    return valid_scores.select("model_name", KEY, "probability", *columns).distinct()


def _load_labelled_scores(
    spark: SparkSession, data_dir: str, column: str = "split"
) -> DataFrame:
    """Load valid, deduplicated model scores and join them to the known churn labels."""
    scores, status = Workspace(spark, data_dir).tables("model_scores", STATUS).values()
    labels = status.filter(F.col("churn_label").isin(NO_YES)).select(
        KEY, outcome().alias(TARGET)
    )
    return _filter_valid_scores(scores, column).join(labels, KEY)


def compute_confusion_metrics(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute confusion matrix metrics per group for labelled predictions. See `confusion_metrics`."""
    metrics = evaluation.threshold_metrics(
        predictions, group_cols, [0.4, 0.5, 0.6]
    ).drop("step")
    with_threshold_pct = metrics.withColumn(
        "threshold", F.rint(F.col("threshold") * 100).cast("int")
    )
    return with_threshold_pct.withColumnRenamed("threshold", "threshold_pct")


def compute_threshold_sweep(
    workspace: Workspace, predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sweep decision thresholds per group for labelled predictions. See `threshold_sweep`."""
    best_trial = trials.best_trial(workspace.table("tuning_trials"), BOOSTED_STUDY)
    pos_weight = best_trial.params.get("scale_pos_weight", 1.0) if best_trial else 1.0
    thresholds = [round(0.4 + 0.3 * step / 99, 10) for step in range(100)]
    sweep = evaluation.sweep_thresholds(predictions, group_cols, thresholds, pos_weight)
    return sweep.withColumn("is_top_five", F.col("rank") <= 5).drop("rank")


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and classification metrics at thresholds 0.4, 0.5 and 0.6."""
    return compute_confusion_metrics(
        _load_labelled_scores(spark, data_dir), MODEL_AND_SPLIT
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each model and split."""
    return evaluation.roc_points(
        _load_labelled_scores(spark, data_dir), MODEL_AND_SPLIT
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve and the area under it for each model and split."""
    return evaluation.precision_recall_points(
        _load_labelled_scores(spark, data_dir), MODEL_AND_SPLIT
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each model and rank the models by exact AUC within each split."""
    metrics = evaluation.model_metrics(
        _load_labelled_scores(spark, data_dir), MODEL_AND_SPLIT
    )
    return metrics.withColumn(
        "auc_rank", report_rank("auc", "model_name", within=["split"], places=9)
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly AUC to within 0.002 in a single pass, to monitor model degradation."""
    predictions = _load_labelled_scores(spark, data_dir, "scored_at").withColumn(
        "month_start", utc_month("scored_at")
    )
    return evaluation.approximate_roc_auc(predictions, ["model_name", "month_start"])


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and average precision, recall, F1 and support for each model and split."""
    return evaluation.per_class_metrics(
        _load_labelled_scores(spark, data_dir), MODEL_AND_SPLIT
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 100 thresholds from 0.4 to 0.7 with the best boosting trial's class weight, and flag the top five."""
    return compute_threshold_sweep(
        Workspace(spark, data_dir),
        _load_labelled_scores(spark, data_dir),
        MODEL_AND_SPLIT,
    )


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's misclassifications by predicted probability."""
    return evaluation.errors_by_probability(
        _load_labelled_scores(spark, data_dir), MODEL_AND_SPLIT
    )


def segment_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual churn for each model, contract type and tenure cohort."""
    segments = (
        Workspace(spark, data_dir)
        .table(SERVICE)
        .select(KEY, "contract", tenure_cohort().alias("cohort"))
        .dropna()
    )
    return evaluation.calibration(
        _load_labelled_scores(spark, data_dir).join(segments, KEY),
        ["model_name", "contract", "cohort"],
    )


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to risk tiers per model, highest risk first, and publish the offer and review lists."""
    workspace = Workspace(spark, data_dir)
    ranked = evaluation.with_tier_priority(
        _filter_valid_scores(workspace.table("model_scores")), KEY, ["model_name"]
    )
    workspace.publish("risk_tiers", **evaluation.work_lists(ranked))
    return ranked


def trial_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hyperparameter search's running best score, score distribution and best trial."""
    return trials.search_progress(Workspace(spark, data_dir).table("tuning_trials"))


def trial_parameter_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each search's score varies over the range of each hyperparameter."""
    return trials.parameter_slices(Workspace(spark, data_dir).table("tuning_trials"))


def early_stopping_report(
    spark: SparkSession, data_dir: str, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Replay early stopping on validation AUC to find the stopping epoch and best epoch of each logged run."""
    history = Workspace(spark, data_dir).table("training_history").distinct()
    metrics = ["loss", "val_loss", "auc", "val_auc"]
    return trials.replay_early_stopping(
        history,
        "trial_id",
        "epoch",
        monitor="val_auc",
        metrics=metrics,
        patience=patience,
    )

"""Training, comparing and saving churn classifiers."""

from collections.abc import Callable
from functools import cache, partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import NotEnoughDataError
from holdfast.ml.boosting import BoostedModel, BoostedTrees
from holdfast.ml.network import NeuralNetwork
from holdfast.ml.search import network_settings
from holdfast.ml.stage import BaseEstimator, BaseTransformer
from holdfast.operators.evaluation import model_metrics, roc_auc
from holdfast.operators.ordering import top_k
from holdfast.operators.sampling import fold_number
from holdfast.operators.trials import Trial, best_trial
from holdfast.plans.features import load_model_sets
from holdfast.session import run_concurrently
from holdfast.sources.storage import checkpoint, scratch_scope
from holdfast.telecom.features import (
    MODEL_FEATURES,
    fit_features,
    labelled_features,
    split_features,
)
from holdfast.telecom.schema import (
    BOOSTED_STUDY,
    KEY,
    NEURAL_STUDY,
    STORED_TABLES,
    TARGET,
)
from holdfast.telecom.scoring import load_model
from holdfast.telecom.workspace import Workspace

NUM_FOLDS = 5
MODEL_INPUT_TABLES = (*STORED_TABLES, "tuning_trials")
_SCORE_COLUMNS = [KEY, "split", TARGET, "probability", "prediction"]
# MLlib caches about 1 KB per row when fitting a forest, and spills to disk once concurrent fits exceed memory.
FITTED_ROWS_PER_CORE = 1_000_000


def part(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.filter(F.col("split").isin(*splits))


def build_early_stopping_network(**params) -> NeuralNetwork:
    """Build a network to fit on the train and dev splits, using the dev rows only for early stopping."""
    return NeuralNetwork(MODEL_FEATURES, KEY, validation="split = 'dev'", **params)


def get_best_trial(
    workspace: Workspace, trials: DataFrame | None = None, study: str = BOOSTED_STUDY
) -> Trial:
    """Return a study's best completed trial from ``trials``, which defaults to the ``tuning_trials`` table."""
    trial = best_trial(trials or workspace.table("tuning_trials"), study)
    if trial is None:
        raise NotEnoughDataError(
            f"The study {study} has no finished trial to take parameters from."
        )
    return trial


def build_tuned_trees(trial: Trial) -> BoostedTrees:
    return BoostedTrees.from_trial(MODEL_FEATURES, KEY, trial.params)


def _fold_parallelism(rows: DataFrame) -> int:
    """Return the number of folds to fit concurrently.

    Small fits run in parallel to keep the cores busy. Large fits already saturate the cores, so they run
    sequentially to save memory.
    """
    row_capacity = (
        rows.sparkSession.sparkContext.defaultParallelism * FITTED_ROWS_PER_CORE
    )
    return min(max(row_capacity // max(rows.count(), 1), 1), NUM_FOLDS)


def build_fold_sets(customers: DataFrame) -> list[DataFrame]:
    """For each fold, build model inputs for all customers using feature stages fitted on the other folds."""
    with_folds = customers.withColumn(
        "fold", fold_number(customers, KEY, TARGET, NUM_FOLDS)
    )
    fit_tasks = [
        partial(fit_features, with_folds, F.col("fold") != fold, keep=["fold"])
        for fold in range(NUM_FOLDS)
    ]
    return [
        inputs
        for _, inputs in run_concurrently(
            customers.sparkSession, fit_tasks, _fold_parallelism(customers)
        )
    ]


def out_of_fold_scores(
    folds: list[DataFrame], learner: BaseEstimator
) -> tuple[list[BaseTransformer], DataFrame]:
    """Fit one model per fold from `build_fold_sets`, and return the models and the out-of-fold probabilities."""

    def fit_and_score(
        fold: int, inputs: DataFrame
    ) -> tuple[BaseTransformer, DataFrame]:
        is_held_out = F.col("fold") == fold
        model = learner.fit(inputs.filter(~is_held_out))
        return model, model.transform(inputs.filter(is_held_out)).select(
            KEY, TARGET, "fold", "probability"
        )

    fit_tasks = [
        partial(fit_and_score, *indexed_fold) for indexed_fold in enumerate(folds)
    ]
    models, scores = zip(
        *run_concurrently(folds[0].sparkSession, fit_tasks, _fold_parallelism(folds[0]))
    )
    return list(models), checkpoint(reduce(DataFrame.union, scores))


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline boosted trees with churners upweighted, and score all splits. Publishes the loss per tree."""
    workspace = Workspace(spark, data_dir)
    inputs, _ = load_model_sets(workspace)
    model = BoostedTrees(MODEL_FEATURES, KEY).fit(part(inputs, "train"))
    losses = model.loss_curve(
        {split: part(inputs, split) for split in ("train", "dev")}
    )
    scores = model.transform(inputs).select(*_SCORE_COLUMNS)
    return workspace.publish("boosted_classifier", losses=losses, scores=scores)[
        "scores"
    ]


def tuned_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees with the best logged hyperparameters on the train split only, and score all splits.

    Publishes the model so that all explanations use the same trees, fitted with the dev split held out.
    """
    workspace = Workspace(spark, data_dir)
    learner = build_tuned_trees(get_best_trial(workspace))
    inputs, _ = load_model_sets(workspace)
    model = learner.fit(part(inputs, "train"))
    workspace.publish("tuned_classifier", MODEL_INPUT_TABLES, model=model)
    return model.transform(inputs).select(*_SCORE_COLUMNS)


def get_or_train_tuned_model(workspace: Workspace) -> BoostedModel:
    """Load the `tuned_classifier` model for the current tables, training it first if none exists."""
    return BoostedModel.load(
        f"{workspace.reuse(tuned_classifier, MODEL_INPUT_TABLES)}/model"
    )


def _train_network(workspace: Workspace, job: str, network: NeuralNetwork) -> DataFrame:
    inputs, _ = load_model_sets(workspace)
    model = network.fit(part(inputs, "train", "dev"))
    scores = model.transform(inputs).select(*_SCORE_COLUMNS)
    return workspace.publish(
        job, model=model, history=model.history(workspace.spark), scores=scores
    )["scores"]


def neural_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced network (64 and 32 hidden units) and score all splits. Publishes the loss per epoch."""
    return _train_network(
        Workspace(spark, data_dir), "neural_classifier", build_early_stopping_network()
    )


def tuned_neural_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `neural_classifier` with the layer sizes and learning rate of the best logged network trial."""
    workspace = Workspace(spark, data_dir)
    params = network_settings(get_best_trial(workspace, study=NEURAL_STUDY).params)
    return _train_network(
        workspace, "tuned_neural_classifier", build_early_stopping_network(**params)
    )


def cross_validate(
    spark: SparkSession, data_dir: str, learner: BaseEstimator | None = None
) -> DataFrame:
    """Evaluate a classifier with five-fold cross-validation, refitting all feature stages for each fold.

    ``learner`` defaults to the baseline used by `boosted_classifier`.
    """
    folds = build_fold_sets(labelled_features(Workspace(spark, data_dir)))
    _, scores = out_of_fold_scores(folds, learner or BoostedTrees(MODEL_FEATURES, KEY))
    aucs = checkpoint(roc_auc(scores, ["fold"]))
    summary = aucs.select(
        "fold",
        F.col("auc").alias("fold_auc"),
        aucs.agg(F.avg("auc")).scalar().alias("mean_auc"),
    )
    return scores.join(F.broadcast(summary), "fold").select(
        *scores.columns, "fold_auc", "mean_auc"
    )


def model_selection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train two networks and two boosted models on the same split, and select the one with the best dev AUC.

    Publishes every model's probability for every customer.
    """
    workspace = Workspace(spark, data_dir)
    tuned_learner = build_tuned_trees(get_best_trial(workspace))
    inputs, _ = load_model_sets(workspace)
    fit_tasks = [
        partial(
            build_early_stopping_network().fit_weightings,
            part(inputs, "train", "dev"),
            balanced=[False, True],
        ),
        partial(BoostedTrees(MODEL_FEATURES, KEY).fit, part(inputs, "train")),
        partial(tuned_learner.fit, part(inputs, "train")),
    ]
    networks, *boosted = run_concurrently(spark, fit_tasks)
    models = zip(
        ["neural_baseline", "neural_weighted", "boosted_baseline", "boosted_tuned"],
        [*networks, *boosted],
    )
    scores = [
        model.transform(inputs).select(F.lit(name).alias("model_name"), *_SCORE_COLUMNS)
        for name, model in models
    ]
    published = workspace.publish(
        "model_selection_run", scores=reduce(DataFrame.union, scores)
    )["scores"]
    metrics = checkpoint(
        model_metrics(published, ["model_name", "split"]).drop("brier", "accuracy")
    )
    best_model_name = (
        top_k(metrics, 1, F.when(F.col("split") == "dev", F.col("auc")), "model_name")
        .first()
        .model_name
    )
    return metrics.withColumn("is_chosen", F.col("model_name") == best_model_name)


def fit_final_model(customers: DataFrame, trial: Trial) -> PipelineModel:
    """Fit a single pipeline of feature stages and boosted trees on the train and dev splits of ``customers``."""
    feature_pipeline, inputs = fit_features(
        part(customers, "train", "dev"), F.lit(True)
    )
    return PipelineModel(
        [*feature_pipeline.stages, build_tuned_trees(trial).fit(inputs)]
    )


def train_model(
    spark: SparkSession,
    data_dir: str,
    save: bool = True,
    trials: DataFrame | None = None,
) -> PipelineModel:
    """Train and return the production model with the hyperparameters from `get_best_trial`.

    If ``save`` is set, the model is published as the current version. Earlier versions remain usable throughout.
    """
    workspace = Workspace(spark, data_dir)
    trial = get_best_trial(workspace, trials)
    if not save:
        return fit_final_model(split_features(workspace), trial)
    with workspace.publishing(
        "train_final_model", MODEL_INPUT_TABLES
    ) as version_dir, scratch_scope(spark):
        fit_final_model(split_features(workspace), trial).save(f"{version_dir}/model")
    return load_model(spark, version_dir).pipeline


def _save_final_model(
    workspace: Workspace, trial: Trial, customers: Callable[[], DataFrame]
) -> str:
    """Fit and publish the production model, and return its directory.

    The input tables are fingerprinted before ``customers`` reads them.
    """
    with workspace.publishing("train_final_model", MODEL_INPUT_TABLES) as version_dir:
        features = customers()
        with scratch_scope(workspace.spark):
            fit_final_model(features, trial).save(f"{version_dir}/model")
    return version_dir


def train_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the production model, then reload it and score every labelled customer."""
    workspace = Workspace(spark, data_dir)
    trial = get_best_trial(workspace)
    load_customers = cache(partial(split_features, workspace))
    scored = load_model(
        spark, _save_final_model(workspace, trial, load_customers)
    ).pipeline.transform(load_customers())
    trial_id = F.lit(trial.trial_id).cast("long").alias("trial_id")
    return scored.select(KEY, "split", TARGET, trial_id, "probability", "prediction")


def get_or_train_model_path(
    workspace: Workspace, customers: Callable[[], DataFrame] | None = None
) -> str:
    """Return the path of the production model for the current tables, training it first if none exists.

    Callers that also need `split_features` can pass a cached loader as ``customers`` to avoid recomputing it.
    """

    def train() -> str:
        return _save_final_model(
            workspace,
            get_best_trial(workspace),
            customers or partial(split_features, workspace),
        )

    return workspace.reuse(train_final_model, MODEL_INPUT_TABLES, train)

"""Tests that training jobs limit concurrency and avoid redundant computation."""

import threading
import time
from types import SimpleNamespace

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from holdfast.ml.imputation import ConstantImputerModel
from holdfast.plans import reporting, training
from holdfast.telecom import features
from holdfast.telecom.scoring import load_model
from holdfast.telecom.workspace import OUTPUT_SETTING, Workspace


@pytest.mark.parametrize(("rows_per_core", "at_once"), [(10, 1), (50, 2), (10_000, 5)])
def test_fold_concurrency_is_limited_by_cluster_capacity(
    spark, monkeypatch, rows_per_core, at_once
):
    active_threads, thread_counts = set(), []

    def track_concurrency(result):
        active_threads.add(threading.get_ident())
        time.sleep(0.5)
        thread_counts.append(len(active_threads))
        active_threads.remove(threading.get_ident())
        return result

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(training, "FITTED_ROWS_PER_CORE", rows_per_core)
    monkeypatch.setattr(
        training,
        "fit_features",
        lambda rows, is_training, keep: track_concurrency((None, rows)),
    )
    model = SimpleNamespace(
        transform=lambda df: df.withColumn("probability", F.lit(0.5))
    )
    folds = training.build_fold_sets(
        spark.range(100).selectExpr(
            "string(id) AS customer_id", "int(id % 2) AS target"
        )
    )
    _, scores_df = training.out_of_fold_scores(
        folds, SimpleNamespace(fit=lambda df: track_concurrency(model))
    )
    assert len(thread_counts) == 10 and min(at_once, 2) <= max(thread_counts) <= at_once
    assert dict(scores_df.groupBy("fold").count().collect()) == dict.fromkeys(
        range(5), 20
    )


@pytest.fixture
def steps(spark, monkeypatch, configure, tmp_path) -> list[str]:
    """Record the read, fit and score calls of production model jobs, using synthetic customers and a stub model."""
    calls = []
    original_transform = PipelineModel.transform
    customers_df = spark.range(200).selectExpr(
        "string(id) AS customer_id",
        "int(id % 2) AS target",
        "id / 200 AS probability",
        "int(id > 100) AS prediction",
    )

    def record_call(step: str, result):
        calls.append(step)
        return result

    configure(OUTPUT_SETTING, str(tmp_path))
    monkeypatch.setattr(
        features, "labelled_features", lambda _: record_call("read", customers_df)
    )
    monkeypatch.setattr(
        training,
        "fit_final_model",
        lambda *_: record_call("fit", PipelineModel([ConstantImputerModel({})])),
    )
    monkeypatch.setattr(
        PipelineModel,
        "transform",
        lambda model, df: record_call("score", original_transform(model, df)),
    )
    return calls


def test_getting_model_path_does_not_score_stored_customers(spark, tiny_dir, steps):
    path = training.get_or_train_model_path(Workspace(spark, tiny_dir))
    assert load_model(spark, path).version == training.get_or_train_model_path(
        Workspace(spark, tiny_dir)
    )
    assert steps == ["read", "fit"]
    assert training.train_final_model(spark, tiny_dir).count() == 200
    assert steps[2:] == ["read", "fit", "score"]


def test_report_reads_customers_once_even_when_training_is_required(
    spark, tiny_dir, steps
):
    summary_df = reporting.final_model_report(spark, tiny_dir)
    assert dict(summary_df.select("split", "customers").collect()) == {
        "train": 160,
        "dev": 30,
        "test": 10,
    }
    assert steps == ["read", "fit", "score"]

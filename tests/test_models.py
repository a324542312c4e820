"""Tests for the pipeline from stored tables to a saved model and its scores."""

import csv
import math
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from holdfast.errors import NotEnoughDataError
from holdfast.plans import features, training
from holdfast.plans.sampling import stratified_split
from holdfast.plans.views import example_file_export
from holdfast.streaming.scoring import stream_score
from holdfast.telecom.features import MODEL_FEATURES, labelled_features
from holdfast.telecom.schema import KEY
from holdfast.telecom.workspace import Workspace
from tests import datasets
from tests.comparing import collect_by_customer

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def sets(spark, small_dir) -> pd.DataFrame:
    return collect_by_customer(features.build_model_sets(spark, small_dir))


def test_holdout_rows_and_outcome_columns_do_not_leak_into_training(
    spark, awkward_dir, tmp_path
):
    before = collect_by_customer(features.build_model_sets(spark, awkward_dir))
    holdout_ids = set(before.index[before["split"] != "train"])
    perturbed = {
        "age": 99,
        "city": "Elsewhere",
        "lat_long": "34.5, -117.5",
        "tenure_months": 500,
    }
    outcomes = {
        "satisfaction_score": 1,
        "churn_score": 1,
        "churn_category": "Price",
        "churn_reason": "any",
    }

    def perturb(_, rows):
        row_overrides = [
            outcomes | perturbed if row.get(KEY) in holdout_ids else outcomes
            for row in rows
        ]
        return [
            row
            | {
                name: value
                for name, value in overrides.items()
                if type(row.get(name)) is type(value)
            }
            for row, overrides in zip(rows, row_overrides)
        ]

    after = collect_by_customer(
        features.build_model_sets(
            spark, datasets.derive_dataset(awkward_dir, tmp_path, perturb)
        )
    )
    assert np.isfinite(after[MODEL_FEATURES]).all(axis=None)
    pd.testing.assert_frame_equal(
        after.drop(holdout_ids), before.drop(holdout_ids), rtol=1e-9
    )
    assert not after["tenure_months"].equals(before["tenure_months"])


def test_model_features_are_finite_and_standardised(spark, small_dir, sets):
    assert sets["split"].equals(
        collect_by_customer(stratified_split(spark, small_dir))["split"]
    )
    train = sets.loc[sets["split"] == "train", MODEL_FEATURES]
    assert np.isfinite(sets[MODEL_FEATURES]).all(axis=None)
    np.testing.assert_allclose(train.mean(), 0, atol=1e-9)
    np.testing.assert_allclose(train.std(ddof=0), 1)


def test_saved_pipeline_transforms_new_rows_like_holdout_rows(
    spark, small_dir, sets, published
):
    raw_df = labelled_features(Workspace(spark, small_dir))
    actual = collect_by_customer(
        PipelineModel.load(published("build_model_sets", "model")).transform(raw_df)
    )
    is_holdout = sets["split"] != "train"
    np.testing.assert_allclose(
        actual.loc[is_holdout, MODEL_FEATURES],
        sets.loc[is_holdout, MODEL_FEATURES],
        atol=1e-12,
    )
    assert (actual["city"] != sets["city"])[~is_holdout].mean() > 0.9
    original = collect_by_customer(raw_df)
    for name in ("median_income", "latitude", "total_charges", "zip_population"):
        assert sets[name].corr(original[name].astype(float)) == pytest.approx(1)


def test_training_requires_a_completed_trial(spark, empty_dir):
    with pytest.raises(NotEnoughDataError, match="boosted_main"):
        training.train_final_model(spark, empty_dir)

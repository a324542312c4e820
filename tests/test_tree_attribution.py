"""Test that Shapley values computed from tree leaves match those from scoring perturbed rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from holdfast.ml.isolation import IsolationForest
from holdfast.operators import attribution

FEATURES = ["a", "b", "c", "idle"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"a": rng.normal(size=400), "b": rng.normal(size=400), "idle": 0.0}
    )
    pdf["c"] = rng.integers(0, 3, 400).astype(float)
    pdf["target"] = (
        pdf["a"] * pdf["b"] + pdf["c"] + rng.normal(size=400) > 1.5
    ).astype("int32")
    return spark.createDataFrame(pdf.reset_index(names="k"))


def make_counting_scorer(spark, score_fn):
    """Return a wrapped scoring function and an accumulator that counts its input rows."""
    row_counter = spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda _: row_counter.add(1) is None, "boolean"
    ).asNondeterministic()
    return lambda df: score_fn(df.filter(count_row_udf("inputs"))), row_counter


def assert_same_values_without_copies(df, model):
    sample_df = df.filter("k < 60")
    counting_scorer, row_counter = make_counting_scorer(
        df.sparkSession, model.score_inputs
    )
    actual, expected = (
        shapley_df.toPandas().sort_values(["k", "feature"], ignore_index=True)
        for shapley_df in (
            attribution.shapley_values(
                sample_df,
                "k",
                FEATURES,
                counting_scorer,
                df,
                20,
                trees=model.tree_sum(),
            ),
            attribution.shapley_values(
                sample_df, "k", FEATURES, model.score_inputs, df, 20
            ),
        )
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=0, atol=1e-10)
    assert (actual.loc[actual["feature"] == "idle", "contribution"] == 0).all()
    assert row_counter.value == 60 + 20


@pytest.mark.parametrize("sample_size", [1, 256])
def test_isolation_forest_attribution_does_not_score_perturbed_rows(rows, sample_size):
    assert_same_values_without_copies(
        rows, IsolationForest(FEATURES, "k", 10, sample_size).fit(rows)
    )

"""Tests for the full-table aggregations that run on every feature build."""

import numpy as np
import pytest

from holdfast.ml.imputation import MeanImputer
from holdfast.ml.scaling import StandardScaler


@pytest.mark.parametrize("learner", [StandardScaler, MeanImputer])
def test_wide_table_moments_use_whole_stage_codegen(spark, monkeypatch, learner):
    df = spark.range(11).selectExpr(*[f"id * {i} AS c{i}" for i in range(40)])
    plan_lines = []
    original_collect = type(df).collect

    def collect_spy(result_df):
        rows = original_collect(result_df)
        plan_lines.extend(
            result_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan")[0]
            .splitlines()
        )
        return rows

    monkeypatch.setattr(type(df), "collect", collect_spy)
    model = learner(df.columns).fit(df)
    means = model.means if learner is StandardScaler else model.fills
    assert list(means.items()) == [(f"c{i}", 5.0 * i) for i in range(40)]
    assert {
        ") HashAggregate" in line for line in plan_lines if "HashAggregate" in line
    } == {True}


def test_moments_handle_constant_columns_missing_values_and_empty_input(table):
    df = table(
        "value double, measure double, x int",
        [(0.1, None, 1), (0.1, float("nan"), 5), (0.1, None, None)],
    )
    scaler_model = StandardScaler(df.columns).fit(df)
    assert scaler_model.means == {"value": 0.1, "measure": None, "x": 3.0}
    assert scaler_model.deviations == {"value": 1.0, "measure": 1.0, "x": 2.0}
    assert MeanImputer(df.columns).fit(df).fills == {
        "value": 0.1,
        "measure": 0.0,
        "x": 3.0,
    }
    empty_model = StandardScaler(["x"]).fit(df.limit(0))
    assert (empty_model.means, empty_model.deviations) == ({"x": None}, {"x": 1.0})
    assert MeanImputer(["x"]).fit(df.limit(0)).fills == {"x": 0.0}


def test_wide_table_moments_are_computed_without_unpivoting(spark, monkeypatch):
    df = spark.range(2).selectExpr(
        *[f"id * {2 * i} AS `it's c.{i}`" for i in range(1, 41)]
    )
    plans, original_collect = [], type(df).collect

    def collect_spy(result_df):
        plans.append(result_df._jdf.queryExecution().optimizedPlan().toString())
        return original_collect(result_df)

    monkeypatch.setattr(type(df), "collect", collect_spy)
    scaler_model = StandardScaler(df.columns).fit(df)
    assert (
        scaler_model.means
        == scaler_model.deviations
        == dict(zip(df.columns, range(1, 41)))
    )
    assert len(plans) == 1 and "Expand" not in plans[0]

"""Tests for the skew-tolerant alternatives to window functions, percentiles and joins."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdfast.errors import ConstraintError, SchemaError
from holdfast.operators import constraints, quantiles
from holdfast.operators.joins import (
    BROADCAST_SETTING,
    DEFAULT_BROADCAST_BYTES,
    join_lookup,
)
from holdfast.operators.ordering import with_rank, with_running_aggregates
from holdfast.operators.rows import drop_columns, last_per_key


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    groups = rng.choice(
        ["hot", "cold", None, *"abcdefgh"], 4_000, p=[0.5, 0.001, 0.339, *[0.02] * 8]
    )
    return pd.DataFrame(
        {"id": rng.permutation(4_000), "g": groups, "v": rng.integers(-50, 50, 4_000)}
    )


def largest_task_share(df) -> float:
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task"), *df.columns)
        .toPandas()["task"]
        .value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def test_ranks_match_window_semantics(spark, skewed, as_if_large):
    actual = with_rank(
        spark.createDataFrame(skewed), ["g"], [F.desc("v"), "id"], size="size"
    ).toPandas()
    actual = actual.sort_values(["v", "id"], ascending=[False, True])
    by_group = actual.groupby("g", dropna=False)
    assert len(actual) == len(skewed)
    assert actual["rank"].tolist() == (by_group.cumcount() + 1).tolist()
    assert actual["size"].tolist() == by_group["id"].transform("size").tolist()


def test_running_aggregates_match_window_semantics(spark, skewed, as_if_large):
    df = spark.createDataFrame(skewed).withColumn("w", F.col("v"))
    actual = (
        with_running_aggregates(df, ["g"], ["id"], sums=["v"], maxima=["w"])
        .toPandas()
        .sort_values("id")
    )
    by_group = actual.groupby("g", dropna=False)["v"]
    assert len(actual) == len(skewed)
    assert actual["v_so_far"].tolist() == by_group.cumsum().tolist()
    assert actual["w_so_far"].tolist() == by_group.cummax().tolist()
    assert actual["v_overall"].tolist() == by_group.transform("sum").tolist()


def test_running_aggregates_spread_hot_key_across_partitions(
    spark, skewed, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", "32")
    assert (
        largest_task_share(
            with_running_aggregates(
                spark.createDataFrame(skewed), ["g"], ["id"], sums=["v"]
            )
        )
        < 0.2
    )


def test_rank_and_running_aggregates_avoid_extra_shuffle(
    spark, skewed, as_if_large, configure
):
    configure(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    df = spark.createDataFrame(skewed).withColumn(
        "w", F.when(F.col("v") % 3 != 0, F.struct("v", "id"))
    )
    running_df = with_running_aggregates(df, ["g"], ["id"], sums=["v"], maxima=["w"])
    for result_df in (running_df, with_rank(df, ["g"], ["id"])):
        probe_side_plan, _ = (
            result_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("BroadcastExchange")
        )
        assert (
            "Scan ExistingRDD" in probe_side_plan and "Exchange" not in probe_side_plan
        )
        assert largest_task_share(result_df) < 0.1
    window = Window.partitionBy("g").orderBy("id")
    expected_df = df.select("id", F.sum("v").over(window), F.max("w").over(window))
    assert sorted(running_df.select("id", "v_so_far", "w_so_far").collect()) == sorted(
        expected_df.collect()
    )


def test_describe_matches_pandas(spark, skewed, as_if_large):
    summary_df = quantiles.describe(
        spark.createDataFrame(skewed), ["v"], by=["g"]
    ).drop("measure")
    actual = summary_df.toPandas().fillna({"g": "?"}).set_index("g")
    expected = skewed.fillna("?").groupby("g")["v"].describe()
    np.testing.assert_allclose(actual.loc[expected.index].astype(float), expected)


def test_quantiles_skip_null_and_nan(table):
    df = table(
        "a double, b double",
        [(1.0, None), (4.0, math.nan), (math.nan, None), (None, None)],
    )
    probabilities = [Fraction(0), Fraction(1, 3), Fraction(1)]
    assert quantiles.column_quantiles(df, ["a", "b"], probabilities) == {
        "a": [1.0, 2.0, 4.0],
        "b": [],
    }


def test_quantiles_do_not_overflow_on_full_integer_range(table):
    df = table("a int", zip([-(2**31), 2**31 - 1]))
    assert quantiles.column_quantiles(df, ["a"], [quantiles.MEDIAN]) == {"a": [-0.5]}


def test_small_lookup_is_broadcast(spark, skewed, table):
    joined_df = join_lookup(
        spark.createDataFrame(skewed), table("g string, label int", [("hot", 1)]), ["g"]
    )
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_large_lookup_join_is_correct_and_avoids_skew(
    spark, skewed, table, as_if_large, configure, null_safe
):
    configure("spark.sql.shuffle.partitions", "32")
    labels = {"hot": 1, "cold": 2, "unused": 3, None: 4}
    joined_df = join_lookup(
        spark.createDataFrame(skewed),
        table("g string, label int", labels.items()),
        ["g"],
        null_safe=null_safe,
    )
    expected = {
        row.id: labels.get(row.g) if row.g or null_safe else None
        for row in skewed.itertuples()
    }
    assert sorted(map(tuple, joined_df.select("id", "label").collect())) == sorted(
        expected.items()
    )
    assert largest_task_share(joined_df) < 0.15


def test_last_per_key_keeps_latest_row_including_nulls(table):
    df = table(
        "k string, t int, v string",
        [("a", 1, "old"), ("a", 2, None), ("b", None, "only")],
    )
    assert sorted(map(tuple, last_per_key(df, ["k"], ["t"]).collect())) == [
        ("a", 2, None),
        ("b", None, "only"),
    ]


def test_detects_key_constraint_violations(table):
    df = table("k string", zip(["a", "a", "b", None]))
    parent_df = table("k string", zip("aa"))
    assert [row.k for row in constraints.unique_violations(df, "k").collect()] == [
        "a",
        "a",
    ]
    assert [row.k for row in constraints.null_violations(df, "k").collect()] == [None]
    assert [
        row.k
        for row in constraints.foreign_key_violations(df, parent_df, "k").collect()
    ] == ["b"]
    constraints.require_no_violations(
        constraints.null_violations(parent_df, "k"), "Null keys"
    )
    with pytest.raises(ConstraintError, match="Null keys"):
        constraints.require_no_violations(
            constraints.null_violations(df, "k"), "Null keys"
        )


def test_dropping_unknown_column_raises_in_strict_mode(table):
    df = table("a int, b int", [])
    assert drop_columns(df, ["b", "c"], strict=False).columns == ["a"]
    with pytest.raises(SchemaError, match="c$"):
        drop_columns(df, ["b", "c"])

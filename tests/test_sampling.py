import math
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.operators import sampling
from holdfast.plans import sampling as jobs
from holdfast.plans.views import example_file_export
from holdfast.sources.csv_files import read_csv
from holdfast.telecom.customers import build_full_view
from holdfast.telecom.workspace import Workspace
from tests.comparing import assert_same_table


def customers(spark, count: int, churners: int):
    return spark.range(count).select(
        F.col("id").cast("string").alias("k"),
        (F.col("id") < churners).cast("int").alias("y"),
    )


def round_half_up(numerator: int, denominator: int) -> int:
    return math.floor(Fraction(numerator, denominator) + Fraction(1, 2))


@given(st.integers(0, 500), st.integers(1, 500), st.fractions(0, 1))
def test_class_allocation_is_proportional_and_rounds_churners_half_up(
    churners, non_churners, fraction
):
    total = int((churners + non_churners) * fraction)
    expected = round_half_up(total * churners, churners + non_churners)
    assert sampling.allocate_by_class(total, {0: non_churners, 1: churners}) == {
        0: total - expected,
        1: expected,
    }


@pytest.mark.parametrize(
    ("count", "churners"), [(1, 1), (10, 5), (7, 0), (6_589, 1_869), (50_000, 49_999)]
)
def test_splits_have_exact_sizes(spark, count, churners):
    actual = sampling.with_split(customers(spark, count, churners), "k", "y").toPandas()
    holdout = actual[actual["split"] != "train"]
    test = actual[actual["split"] == "test"]
    assert len(actual) == count
    assert (len(holdout), len(test)) == (
        math.ceil(count / 5),
        math.ceil(len(holdout) / 4),
    )
    assert holdout["y"].sum() == round_half_up(len(holdout) * churners, count)
    assert test["y"].sum() == round_half_up(
        len(test) * int(holdout["y"].sum()), len(holdout)
    )


def test_splits_depend_on_seed_but_not_on_row_order_or_partitioning(spark):
    df = customers(spark, 2_000, 500)

    def collect_split(input_df, **options):
        return set(sampling.with_split(input_df, "k", "y", **options).collect())

    assert (
        collect_split(df)
        == collect_split(df.orderBy(F.desc("k")).repartition(3))
        != collect_split(df, seed=7)
    )


def test_holdout_mask_selects_exact_fraction(spark):
    df = customers(spark, 1_004, 0)
    assert df.filter(sampling.holdout_mask(df, "k", Fraction(1, 5))).count() == 200


def test_sample_larger_than_table_returns_all_rows(spark):
    assert sampling.sample_by_class(customers(spark, 5, 2), "k", "y", 32).count() == 5


def test_sampling_with_replacement_is_uniform(spark):
    sample = sampling.sample_with_replacement(
        customers(spark, 4, 0), "k", 2_000
    ).toPandas()
    assert sorted(sample["draw"]) == list(range(1, 2_001))
    assert sample["k"].value_counts().between(420, 580).tolist() == [True] * 4


def test_folds_are_balanced_within_each_class(spark, awkward_dir):
    sizes = (
        jobs.stratified_folds(spark, awkward_dir)
        .toPandas()
        .groupby(["target", "fold"])
        .size()
        .unstack()
    )
    assert list(sizes.columns) == list(range(5))
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1


def test_stratified_sample_preserves_class_ratio_with_churners_first(
    spark, awkward_dir
):
    population = jobs.stratified_split(spark, awkward_dir).toPandas()
    sample = jobs.stratified_sample(spark, awkward_dir).toPandas().sort_values("draw")
    churners = round_half_up(32 * int(population["target"].sum()), len(population))
    assert sample["draw"].tolist() == list(range(1, 33))
    assert sample["target"].tolist() == [1] * churners + [0] * (32 - churners)
    assert sample["customer_id"].is_unique


def test_example_file_contains_unmodified_test_split_rows(
    spark, awkward_dir, published
):
    example_df = example_file_export(spark, awkward_dir)
    view_df = build_full_view(Workspace(spark, awkward_dir))
    test_df = view_df.join(
        jobs.stratified_split(spark, awkward_dir).filter("split = 'test'"),
        "customer_id",
        "left_semi",
    )
    assert sorted(row.draw for row in example_df.collect()) == list(range(1, 101))
    assert set(example_df.drop("draw").collect()) <= set(test_df.collect())
    written_df = read_csv(
        spark, published("example_file_export", "example"), view_df.schema
    )
    assert len(written_df.inputFiles()) == 1
    assert_same_table(written_df.toArrow(), example_df.drop("draw").toArrow())


@pytest.mark.parametrize(
    "job",
    [
        jobs.stratified_split,
        jobs.stratified_sample,
        jobs.stratified_folds,
        example_file_export,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []

"""Measures of association between columns: Pearson's r, phi-k and mutual information.

Each task pre-aggregates its record batches per column pair, and Spark merges the partial aggregates. This
takes a single scan for any number of columns and is many times faster than exploding each row into pairs.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations, combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import as_double, quoted
from holdfast.functions.numeric import (
    SEED,
    clip,
    count_edges_below,
    safe_divide,
    uniform,
)
from holdfast.functions.text import pair_id
from holdfast.kernels.bivariate_normal import correlation_from_chi_square
from holdfast.kernels.column_pairs import (
    MOMENTS,
    count_value_pairs,
    compute_pair_moments,
)
from holdfast.operators.distributions import bin_indices
from holdfast.operators.joins import join_lookup
from holdfast.operators.ordering import report_rank
from holdfast.operators.quantiles import column_quantiles
from holdfast.operators.rates import with_group_total
from holdfast.operators.rows import known, melt, numeric_columns, fill_missing_names
from holdfast.sources.storage import checkpoint, materialize
from holdfast.sources.tables import create_local_table

Pairs = Sequence[tuple[str, str]]

COLLINEARITY_THRESHOLD = 0.9
WEAK_ASSOCIATION_THRESHOLD = 0.1
RANK_DECIMALS = 9
_NOISE_COLUMN = "_noise"


def _index_pairs(pairs: Pairs) -> tuple[list[str], np.ndarray]:
    """Return the sorted distinct column names in ``pairs``, and each pair as two indices into that list."""
    columns = sorted({name for pair in pairs for name in pair})
    return columns, np.array([[columns.index(name) for name in pair] for pair in pairs])


def _join_pair_names(
    spark: SparkSession, pairs: Pairs, pair_stats_df: DataFrame
) -> DataFrame:
    """Left-join statistics (at most one row per pair) onto the column names of all pairs. Unmatched pairs get ``n`` = 0."""
    names_df = create_local_table(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "pair long, var_1 string, var_2 string",
    )
    return (
        names_df.join(F.broadcast(pair_stats_df), "pair", "left")
        .drop("pair")
        .fillna({"n": 0})
    )


def pearson(rows: DataFrame, pairs: Pairs) -> DataFrame:
    """Compute the Pearson correlation of each column pair as ``(var_1, var_2, n, r)``.

    Only rows with both values present are used. ``r`` is null if either column is constant over those rows.
    """
    columns, pair_indices = _index_pairs(pairs)

    def compute_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (compute_pair_moments(batch, pair_indices) for batch in batches)

    schema = ", ".join(["pair long", *[f"{name} double" for name in MOMENTS]])
    moments_df = checkpoint(
        rows.selectExpr(*map(as_double, columns)).mapInArrow(
            compute_batch_moments, schema
        )
    )

    # A co-moment decomposes into within-batch and between-batch terms. The batch means are centered on their
    # average to avoid catastrophic cancellation for large values with a small variance.
    offsets_df = moments_df.groupBy("pair").agg(
        *[F.avg(f"mean_{side}").alias(f"origin_{side}") for side in "ab"]
    )
    n = F.col("n")
    delta_a = F.col("mean_a") - F.col("origin_a")
    delta_b = F.col("mean_b") - F.col("origin_b")

    def merge_comoments(within_batch_col: str, x: Column, y: Column) -> Column:
        return (
            F.sum(within_batch_col)
            + F.sum(n * x * y)
            - F.sum(n * x) * F.sum(n * y) / F.sum(n)
        )

    both_non_constant = (F.min("low_a") < F.max("high_a")) & (
        F.min("low_b") < F.max("high_b")
    )
    r = safe_divide(
        merge_comoments("ab", delta_a, delta_b),
        F.sqrt(
            merge_comoments("square_a", delta_a, delta_a)
            * merge_comoments("square_b", delta_b, delta_b)
        ),
    )
    grouped = moments_df.join(F.broadcast(offsets_df), "pair").groupBy("pair")
    pair_stats_df = grouped.agg(
        F.sum(n).cast("long").alias("n"), F.when(both_non_constant, r).alias("r")
    )
    return _join_pair_names(rows.sparkSession, pairs, pair_stats_df).withColumn(
        "r", clip("r", -1.0, 1.0)
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped = F.struct(F.col("var_2").alias("var_1"), F.col("var_1").alias("var_2"))
    orderings = F.array_distinct(F.array(F.struct("var_1", "var_2"), swapped))
    return pairs.select(F.inline(orderings), *pairs.drop("var_1", "var_2").columns)


def correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `pearson` for every ordered pair of columns, including the diagonal."""
    return _symmetrize_pairs(
        pearson(rows, list(combinations_with_replacement(columns, 2)))
    )


def all_pairs(columns: Sequence[str]) -> Pairs:
    """Return every unordered pair of distinct column names, each in sorted order."""
    return list(combinations(sorted(columns), 2))


def find_collinear_pairs(
    associations_df: DataFrame,
    metric_col: str = "r",
    threshold: float = COLLINEARITY_THRESHOLD,
) -> DataFrame:
    """Return the pairs in a `pearson` or `phik` result whose absolute association exceeds ``threshold``."""
    collinear_df = associations_df.filter(
        (F.abs(metric_col) > threshold) & (F.col("var_1") < F.col("var_2"))
    )
    return collinear_df.select(
        "var_1", "var_2", pair_id("var_1", "var_2").alias("pair_id"), "n", metric_col
    )


def rank_by_strength(
    associations_df: DataFrame,
    metric_col: str = "r",
    weak_threshold: float = WEAK_ASSOCIATION_THRESHOLD,
) -> DataFrame:
    """Rank the ``(feature, target)`` pairs in a `pearson` or `phik` result by absolute association and flag weak features."""
    return associations_df.withColumnRenamed("var_1", "feature").select(
        "feature",
        "n",
        metric_col,
        report_rank(F.abs(metric_col), "feature", places=RANK_DECIMALS).alias(
            "strength_rank"
        ),
        F.coalesce(F.abs(metric_col) < weak_threshold, F.lit(True)).alias("is_weak"),
    )


def phik(rows: DataFrame, pairs: Pairs, bins: int = 10) -> DataFrame:
    """Compute the phi-k correlation of each column pair as ``(var_1, var_2, n, chi2, phik)``.

    Phi-k lies in [0, 1] and supports columns of any type. Numeric columns are discretized into equal-width
    bins. Both statistics are null if either column has fewer than two distinct values among the rows with
    both values present.
    """
    columns, pair_indices = _index_pairs(pairs)

    def count_contingency_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (count_value_pairs(batch, pair_indices) for batch in batches)

    # Hash values to 64 bits so that contingency cells are counted on fixed-width keys for every column type.
    cells_df = materialize(
        rows.withColumns(bin_indices(rows, numeric_columns(rows, columns), bins))
        .selectExpr(
            *[
                f"nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL)"
                for name in columns
            ]
        )
        .mapInArrow(count_contingency_cells, "pair long, a long, b long, observed long")
        .groupBy("pair", "a", "b")
        .agg(F.sum("observed").alias("observed"))
    )

    marginals = {
        side: cells_df.groupBy("pair", side).agg(
            F.sum("observed").alias(f"{side}_total")
        )
        for side in "ab"
    }
    contingency_df = cells_df.join(
        F.broadcast(cells_df.groupBy("pair").agg(F.sum("observed").alias("n"))), "pair"
    )
    for side, marginal_df in marginals.items():
        contingency_df = join_lookup(
            contingency_df, marginal_df, ["pair", side], spread_by=["a", "b"]
        )

    observed = F.col("observed")
    n = F.col("n")
    num_rows = F.col("a_values")
    num_cols = F.col("b_values")
    expected = F.col("a_total") / n * F.col("b_total")
    # Both sums need only the non-empty cells. Each value's cell proportions sum to 1, which gives the distinct count.
    pair_stats_df = contingency_df.groupBy("pair", "n").agg(
        F.sum(observed * (observed - expected) / expected).alias("chi2"),
        *[
            F.rint(F.sum(observed / F.col(f"{side}_total"))).alias(f"{side}_values")
            for side in "ab"
        ],
    )

    @F.pandas_udf("double")
    def phik_udf(
        row_counts: pd.Series, col_counts: pd.Series, chi2_fractions: pd.Series
    ) -> pd.Series:
        return pd.Series(
            correlation_from_chi_square(
                row_counts.to_numpy(), col_counts.to_numpy(), chi2_fractions.to_numpy()
            )
        )

    chi2 = F.when(F.least(num_rows, num_cols) > 1, F.greatest("chi2", F.lit(0.0)))
    noise_floor = (num_rows - 1) * (num_cols - 1)
    chi2_fraction = F.when(chi2 <= noise_floor, 0.0).otherwise(
        safe_divide(
            chi2 - noise_floor, n * (F.least(num_rows, num_cols) - 1) - noise_floor
        )
    )
    phik_df = pair_stats_df.select(
        "pair",
        "n",
        chi2.alias("chi2"),
        phik_udf(num_rows, num_cols, chi2_fraction).alias("phik"),
    )
    return _join_pair_names(rows.sparkSession, pairs, phik_df)


def _compute_mutual_information(
    rows: DataFrame, features: Sequence[str], label: str, bin_label: bool, bins: int
) -> DataFrame:
    numeric_cols = numeric_columns(rows, [*features, label] if bin_label else features)
    probabilities = [Fraction(k, bins) for k in range(1, bins)]
    edges = (
        column_quantiles(rows, numeric_cols, probabilities, interpolate=False)
        if numeric_cols
        else {}
    )
    binned_df = rows.withColumns(
        {
            name: count_edges_below(known(rows, name), sorted(set(edges[name])))
            for name in numeric_cols
        }
    )
    melted_df = melt(
        binned_df,
        features,
        keep=[label],
        name="feature",
        value="category",
        as_type="string",
    )
    counts_df = melted_df.groupBy("feature", "category", label).count()
    cells_df = with_group_total(counts_df, ["feature", label], "count", "in_class")

    # Each category has at most one row per class, so the window partitions stay small.
    cells_df = cells_df.withColumn(
        "in_category", F.sum("count").over(Window.partitionBy("feature", "category"))
    )
    count, n = F.col("count"), F.sum("count")
    mi = F.sum(
        count * F.log(count / F.col("in_category") / F.col("in_class"))
    ) / n + F.log(n)
    num_categories = F.rint(F.sum(count / F.col("in_category"))).cast("long")
    return cells_df.groupBy("feature").agg(
        num_categories.alias("categories"),
        F.when(num_categories > 1, F.greatest(mi, F.lit(0.0)))
        .otherwise(0.0)
        .alias("mi"),
    )


def _rank_by_mutual_information(mi_df: DataFrame, features: Sequence[str]) -> DataFrame:
    all_features_df = fill_missing_names(
        mi_df, "feature", features, {"categories": 0, "mi": 0.0}
    )
    return all_features_df.withColumn(
        "mi_rank", report_rank("mi", "feature", places=RANK_DECIMALS)
    )


def mutual_information(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    bin_label: bool = False,
    bins: int = 10,
) -> DataFrame:
    """Compute each feature's mutual information with ``label``, in nats, as ``(feature, categories, mi, mi_rank)``.

    Numeric features are discretized into equal-frequency bins, as is a numeric label if ``bin_label`` is set.
    Null is treated as a separate category.
    """
    return _rank_by_mutual_information(
        _compute_mutual_information(rows, features, label, bin_label, bins), features
    )


def feature_decisions(
    rows: DataFrame,
    features: Sequence[str],
    key: str,
    label: str,
    collinear_pairs_df: DataFrame,
    always_keep: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Classify each feature as ``noise``, ``collinear`` or ``keep`` for feature selection.

    A feature is noise if its mutual information with the label does not exceed that of a random column.
    It is collinear if ``collinear_pairs_df``, the output of `find_collinear_pairs`, pairs it with a feature
    that ranks higher by mutual information.
    """
    with_noise_df = rows.withColumn(
        _NOISE_COLUMN, (uniform(key, "noise", seed) * 1e9).cast("int")
    )
    mi_df = checkpoint(
        _compute_mutual_information(
            with_noise_df, [*features, _NOISE_COLUMN], label, bin_label=False, bins=10
        )
    )
    noise_mi = (
        mi_df.filter(F.col("feature") == _NOISE_COLUMN)
        .agg(F.coalesce(F.max("mi"), F.lit(0.0)))
        .scalar()
    )
    ranked_df = checkpoint(_rank_by_mutual_information(mi_df, features))

    best_collinear_df = (
        _symmetrize_pairs(collinear_pairs_df)
        .withColumnsRenamed({"var_1": "feature", "var_2": "rival"})
        .join(
            ranked_df.select(
                F.col("feature").alias("rival"), F.col("mi_rank").alias("rival_rank")
            ),
            "rival",
        )
        .groupBy("feature")
        .agg(
            F.min_by("rival", "rival_rank").alias("rival"),
            F.min("rival_rank").alias("rival_rank"),
        )
    )
    decision = (
        F.when(F.col("feature").isin(list(always_keep)), "keep")
        .when(F.col("mi") <= F.col("noise_mi"), "noise")
        .when(F.col("stronger_rival").isNotNull(), "collinear")
        .otherwise("keep")
    )
    higher_ranked_feature = F.when(
        F.col("rival_rank") < F.col("mi_rank"), F.col("rival")
    )
    return (
        ranked_df.join(F.broadcast(best_collinear_df), "feature", "left")
        .select(
            "feature",
            "mi",
            higher_ranked_feature.alias("stronger_rival"),
            noise_mi.alias("noise_mi"),
        )
        .withColumn("decision", decision)
    )

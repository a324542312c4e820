"""Churn rates per segment. ``target`` is 1 for a churned customer and 0 for a retained one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnLike
from holdfast.functions.numeric import safe_divide, integer_divide
from holdfast.operators.joins import join_lookup
from holdfast.operators.ordering import top_k
from holdfast.operators.rows import melt
from holdfast.sources.storage import checkpoint


def aggregate_churn(
    rows: DataFrame,
    segments: Sequence[ColumnLike],
    *extra_aggs: Column,
    target: str = "target",
) -> DataFrame:
    """Compute ``customers``, ``churned`` and ``churn_rate`` per segment, followed by any ``extra_aggs``."""
    return rows.groupBy(*segments).agg(
        F.count(target).alias("customers"),
        F.sum(target).alias("churned"),
        F.avg(target).alias("churn_rate"),
        *extra_aggs,
    )


def churn_rollup_aggregates() -> list[Column]:
    """Return the aggregates that roll up `aggregate_churn` output into coarser segments."""
    customers = F.sum("customers")
    churned = F.sum("churned")
    return [
        customers.alias("customers"),
        churned.alias("churned"),
        safe_divide(churned, customers).alias("churn_rate"),
    ]


def with_group_total(
    counts: DataFrame, groups: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the per-group sum of ``column``, using a join to avoid a window over groups of unknown size."""
    counts = checkpoint(counts)
    return join_lookup(
        counts,
        counts.groupBy(*groups).agg(F.sum(column).alias(name)),
        groups,
        null_safe=True,
    )


def churn_shares(rows: DataFrame, segment: str, target: str = "target") -> DataFrame:
    """Compute each non-null segment's churn rate and share of total churn. The total includes the null segment."""
    segments = checkpoint(aggregate_churn(rows, [segment], target=target))
    total_churned = segments.agg(F.sum("churned")).scalar()
    return segments.dropna(subset=segment).withColumns(
        {
            "churn_pct": integer_divide(
                100 * F.col("churned"), F.nullifzero("customers")
            ).cast("int"),
            "churn_share": safe_divide("churned", total_churned),
        }
    )


def churn_by_category(
    rows: DataFrame,
    features: Sequence[str],
    means: Sequence[str] = (),
    target: str = "target",
) -> DataFrame:
    """Compute churn per feature and category, with ``mean_<column>`` for each column in ``means``.

    ``churned_pct`` and ``stayed_pct`` are percentages of all customers with a non-null value for the feature.
    """
    values = melt(
        rows,
        features,
        keep=[target, *means],
        name="feature",
        value="category",
        as_type="string",
    )
    mean_aggs = [F.avg(name).alias(f"mean_{name}") for name in means]
    counts = aggregate_churn(
        values.dropna(subset="category"),
        ["feature", "category"],
        *mean_aggs,
        target=target,
    )
    return with_group_total(counts, ["feature"], "customers", "known").select(
        "feature",
        "category",
        "customers",
        "churned",
        "churn_rate",
        (100 * safe_divide("churned", "known")).alias("churned_pct"),
        (100 * safe_divide(F.col("customers") - F.col("churned"), "known")).alias(
            "stayed_pct"
        ),
        *[f"mean_{name}" for name in means],
    )


def churn_by_top_values(
    rows: DataFrame, column: str, k: int, other: str = "Other", target: str = "target"
) -> DataFrame:
    """Compute churn for a column's ``k`` most frequent values, grouping the rest and nulls under ``other``."""
    counts = checkpoint(aggregate_churn(rows, [column], target=target))
    top_values = [
        row[column]
        for row in top_k(counts.dropna(subset=column), k, "customers", column).collect()
    ]
    group = F.when(F.col(column).isin(top_values), F.col(column)).otherwise(other)
    return counts.groupBy(group.alias(f"{column}_group")).agg(
        F.count(column).alias("values"), *churn_rollup_aggregates()
    )


def class_balance(rows: DataFrame, target: str = "target") -> DataFrame:
    """Compute balanced class weights, along with the prior log-odds and the negative-to-positive ratio."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    has_both_classes = (positives > 0) & (negatives > 0)
    return (
        rows.agg(
            F.count_if(F.col(target) == 0).alias("negatives"),
            F.count_if(F.col(target) == 1).alias("positives"),
        )
        .select(
            "*", F.posexplode(F.array(negatives, positives)).alias(target, "customers")
        )
        .filter(F.col("customers") > 0)
        .select(
            target,
            "customers",
            safe_divide(positives + negatives, 2 * F.col("customers")).alias(
                "class_weight"
            ),
            F.when(has_both_classes, F.log(safe_divide(positives, negatives))).alias(
                "prior_log_odds"
            ),
            F.when(has_both_classes, safe_divide(negatives, positives)).alias(
                "positive_ratio"
            ),
        )
    )

"""Evaluation metrics for predicted churn probabilities.

Every operator takes rows with a ``probability`` in [0, 1] and a 0/1 ``target``, and reports per group,
such as per model and split. A row is predicted to churn if its probability is strictly above the threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnLike, as_column
from holdfast.functions.numeric import (
    clip,
    count_edges_below,
    safe_divide,
    divide_or_zero,
)
from holdfast.operators.joins import join_lookup
from holdfast.operators.ordering import report_rank, with_rank, with_running_aggregates
from holdfast.operators.quantiles import QUARTILES, summarize, count_by_value

THRESHOLD = 0.5
# Probabilities are clipped to [EPSILON, 1 - EPSILON] to avoid log(0).
EPSILON = 1e-7
# Customers above OFFER_THRESHOLD get an automatic offer; others at or above REVIEW_THRESHOLD get a manual review.
OFFER_THRESHOLD = 0.7
REVIEW_THRESHOLD = 0.4


def is_probability(value: ColumnLike) -> Column:
    """Return true for values in [0, 1] and false otherwise, including for null and NaN."""
    return F.coalesce(as_column(value).between(0, 1), F.lit(False))


def prediction(threshold: float = THRESHOLD) -> Column:
    return (F.col("probability") > threshold).cast("int")


def is_misclassified(threshold: float = THRESHOLD) -> Column:
    return prediction(threshold) != F.col("target")


def risk_tier() -> Column:
    """Return the risk tier: ``offer``, ``review``, ``none``, or ``invalid`` for a missing or invalid probability."""
    probability = F.col("probability")
    return (
        F.when(~is_probability(probability), "invalid")
        .when(probability > OFFER_THRESHOLD, "offer")
        .when(probability >= REVIEW_THRESHOLD, "review")
        .otherwise("none")
    )


def with_tier_priority(
    scored: DataFrame, key: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``tier``, ``tier_size`` and ``priority``, the rank within the tier by descending probability, then key."""
    tiered = scored.withColumn("tier", risk_tier())
    return with_rank(
        tiered,
        [*groups, "tier"],
        [F.desc("probability"), key],
        "priority",
        size="tier_size",
    )


def work_lists(ranked: DataFrame) -> dict[str, DataFrame]:
    """Filter the output of `with_tier_priority` into an ``offer_list`` and a ``review_list``."""
    return {
        f"{tier}_list": ranked.filter(F.col("tier") == tier)
        for tier in ("offer", "review")
    }


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("target") == 1).alias("positives"),
        F.count_if(F.col("target") == 0).alias("negatives"),
    ]


def confusion_counts(
    scored: DataFrame, groups: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``tn`` and ``fn`` at each threshold, with its zero-based index in ``step``.

    ``thresholds`` must be ascending. Rows are pre-aggregated by the number of thresholds they exceed,
    so additional thresholds add little cost.
    """
    predicted_positive = F.col("exceeded") > F.col("step")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        scored.withColumn("exceeded", count_edges_below("probability", thresholds))
        .groupBy(*groups, "exceeded")
        .agg(*_class_counts())
        .select("*", F.posexplode(F.lit(list(thresholds))).alias("step", "threshold"))
        .groupBy(*groups, "step", "threshold")
        .agg(
            sum_if("positives", predicted_positive).alias("tp"),
            sum_if("negatives", predicted_positive).alias("fp"),
            sum_if("negatives", ~predicted_positive).alias("tn"),
            sum_if("positives", ~predicted_positive).alias("fn"),
        )
    )


def threshold_metrics(
    scored: DataFrame, groups: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Return `confusion_counts` with accuracy, precision, recall and F1. Division by zero yields 0."""
    tp, fp, tn, fn = map(F.col, ("tp", "fp", "tn", "fn"))
    metrics = {
        "accuracy": divide_or_zero(tp + tn, tp + fp + tn + fn),
        **_precision_recall_f1(tp, fp, fn),
    }
    return confusion_counts(scored, groups, thresholds).withColumns(metrics)


def weighted_f1() -> Column:
    """Return the support-weighted F1 of both classes for a row of `confusion_counts`."""
    tp, fp, tn, fn = map(F.col, ("tp", "fp", "tn", "fn"))
    total = _precision_recall_f1(tp, fp, fn)["f1"] * (tp + fn) + _precision_recall_f1(
        tn, fn, fp
    )["f1"] * (tn + fp)
    return divide_or_zero(total, tp + fp + tn + fn)


def sweep_thresholds(
    scored: DataFrame,
    groups: Sequence[str],
    thresholds: Sequence[float],
    positive_weight: float = 1.0,
) -> DataFrame:
    """Compute class-weighted metrics per threshold and rank each group's thresholds by balanced accuracy."""
    tp, fp, tn, fn = map(F.col, ("tp", "fp", "tn", "fn"))
    recalls = [safe_divide(tp, tp + fn), safe_divide(tn, tn + fp)]
    metrics = {
        "balanced_accuracy": F.coalesce((recalls[0] + recalls[1]) / 2, *recalls),
        **_precision_recall_f1(tp * positive_weight, fp, fn * positive_weight),
    }
    return (
        confusion_counts(scored, groups, thresholds)
        .select(
            *groups,
            "step",
            "threshold",
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .withColumn(
            "rank", report_rank("balanced_accuracy", "step", within=groups, places=12)
        )
    )


def per_class_metrics(
    scored: DataFrame, groups: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus their ``macro`` and ``weighted`` averages."""
    tp, fp, tn, fn = map(F.col, ("tp", "fp", "tn", "fn"))
    churned = _precision_recall_f1(tp, fp, fn)
    stayed = _precision_recall_f1(tn, fn, fp)
    positives, negatives = tp + fn, tn + fp
    total = positives + negatives
    macro = {name: (churned[name] + stayed[name]) / 2 for name in churned}
    weighted = {
        name: (churned[name] * positives + stayed[name] * negatives) / total
        for name in churned
    }

    def build_report_row(
        class_name: str, metrics: dict[str, Column], support: Column
    ) -> Column:
        fields = {"class_name": F.lit(class_name), **metrics, "support": support}
        return F.struct(*[field.alias(name) for name, field in fields.items()])

    report_rows = F.array(
        build_report_row("churned", churned, positives),
        build_report_row("stayed", stayed, negatives),
        build_report_row("macro", macro, total),
        build_report_row("weighted", weighted, total),
    )
    return confusion_counts(scored, groups, [threshold]).select(
        *groups, F.inline(report_rows)
    )


def _cumulative_class_counts(
    scored: DataFrame, groups: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute class totals per distinct probability and their running sums in descending probability order."""
    class_aggs = _class_counts()
    if weight:
        churn_weight = F.col(weight) * F.col("target")
        class_aggs = [
            F.sum(churn_weight).alias("positives"),
            F.sum(F.col(weight) - churn_weight).alias("negatives"),
        ]
    counts = scored.groupBy(*groups, "probability").agg(*class_aggs)
    return with_running_aggregates(
        counts, groups, [F.desc("probability")], sums=["positives", "negatives"]
    )


def _area_under_roc() -> Column:
    u_statistic = F.sum(
        F.col("negatives") * (F.col("positives_so_far") - F.col("positives") / 2)
    )
    return safe_divide(
        u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
    )


def roc_points(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the ROC curve at every distinct probability. Rows at the threshold are predicted positive."""
    return _cumulative_class_counts(scored, groups).select(
        *groups,
        F.col("probability").alias("threshold"),
        F.col("positives_so_far").alias("tp"),
        F.col("negatives_so_far").alias("fp"),
        safe_divide("positives_so_far", "positives_overall").alias("tpr"),
        safe_divide("negatives_so_far", "negatives_overall").alias("fpr"),
    )


def precision_recall_points(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the precision-recall curve at every distinct probability, with its area as ``average_precision``."""
    predicted_positives = F.col("positives_so_far") + F.col("negatives_so_far")
    points = _cumulative_class_counts(scored, groups).select(
        *groups,
        F.col("probability").alias("threshold"),
        predicted_positives.alias("flagged"),
        safe_divide("positives_so_far", predicted_positives).alias("precision"),
        safe_divide("positives_so_far", "positives_overall").alias("recall"),
        safe_divide("positives", "positives_overall").alias("rise"),
    )
    areas = points.groupBy(*groups).agg(
        F.sum(F.col("precision") * F.col("rise")).alias("average_precision")
    )
    if not groups:
        return points.withColumn("average_precision", areas.scalar()).drop("rise")
    return join_lookup(
        points, areas, groups, spread_by=["threshold"], null_safe=True
    ).drop("rise")


def roc_auc(
    scored: DataFrame, groups: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half. The AUC is null if only one class is present."""
    return (
        _cumulative_class_counts(scored, groups, weight)
        .groupBy(*groups)
        .agg(_area_under_roc().alias("auc"))
    )


def approximate_roc_auc(
    scored: DataFrame, groups: Sequence[str], resolution: int = 1_000
) -> DataFrame:
    """Estimate ROC AUC in a single pass without sorting the rows, with an error below ``2 / resolution``.

    Each class is summarized by ``resolution`` evenly spaced quantiles. The bound is on rank error, so it
    holds however tightly the probabilities are clustered, and ties are preserved.
    """
    quantile_levels = F.expr(
        f"array({', '.join(f'{(i + 0.5) / resolution!r}D' for i in range(resolution))})"
    )
    sketches = scored.groupBy(*groups, "target").agg(
        F.count("*").alias("size"),
        F.percentile_approx("probability", quantile_levels, 4 * resolution).alias(
            "quantiles"
        ),
    )
    descending_window = Window.partitionBy(*groups).orderBy(F.desc("probability"))
    counts = (
        sketches.withColumn("probability", F.explode("quantiles"))
        .groupBy(*groups, "probability")
        .agg(
            *_class_counts(),
            F.max(F.col("size") * F.col("target")).alias("churned"),
            F.max(F.col("size") * (1 - F.col("target"))).alias("stayed"),
        )
        .withColumn("positives_so_far", F.sum("positives").over(descending_window))
    )
    return counts.groupBy(*groups).agg(
        (F.max("churned") + F.max("stayed")).alias("customers"),
        F.max("churned").alias("churned"),
        _area_under_roc().alias("auc_estimate"),
    )


def model_metrics(
    scored: DataFrame, groups: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute customer counts, exact AUC, log loss, Brier score, accuracy and F1 per group."""
    probability = F.col("probability")
    positives = F.col("positives")
    negatives = F.col("negatives")
    clipped = clip(probability, EPSILON, 1 - EPSILON)
    customers = F.sum(positives + negatives)
    churned = F.sum(positives)
    tp = F.sum(positives * prediction(threshold))
    fp = F.sum(negatives * prediction(threshold))
    return (
        _cumulative_class_counts(scored, groups)
        .groupBy(*groups)
        .agg(
            customers.alias("customers"),
            churned.alias("churned"),
            _area_under_roc().alias("auc"),
            safe_divide(
                -F.sum(positives * F.log(clipped) + negatives * F.log(1 - clipped)),
                customers,
            ).alias("log_loss"),
            safe_divide(
                F.sum(positives * (1 - probability) ** 2 + negatives * probability**2),
                customers,
            ).alias("brier"),
            safe_divide(tp + F.sum(negatives) - fp, customers).alias("accuracy"),
            _precision_recall_f1(tp, fp, churned - tp)["f1"].alias("f1"),
        )
    )


def errors_by_probability(
    scored: DataFrame, groups: Sequence[str], bins: int = 20
) -> DataFrame:
    """Count correct (``ok``) and misclassified (``missed``) predictions in each probability bin."""
    bin_index = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast(
        "int"
    )
    outcome = F.when(is_misclassified(), "missed").otherwise("ok")
    counts = scored.groupBy(
        *groups, bin_index.alias("bin"), outcome.alias("outcome")
    ).agg(F.count("*").alias("customers"))
    return counts.withColumns(
        {
            f"share_of_{column}": safe_divide(
                "customers",
                F.sum("customers").over(Window.partitionBy(*groups, column)),
            )
            for column in ("bin", "outcome")
        }
    )


def calibration(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compare actual and predicted churn per group, with the misclassification count and probability quartiles."""
    value_counts = count_by_value(
        scored.withColumn("missed", is_misclassified().cast("int")),
        groups,
        "probability",
        ["missed", "target"],
    )
    summary = summarize(
        value_counts,
        groups,
        F.sum("missed").alias("missed"),
        safe_divide(F.sum("target"), F.sum("copies")).alias("churn_rate"),
    )
    renamed = summary.withColumnsRenamed({"n": "customers", "mean": "mean_probability"})
    return renamed.select(
        *groups, "customers", "missed", "churn_rate", "mean_probability", *QUARTILES
    )

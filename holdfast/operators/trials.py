"""Analysis of hyperparameter search logs and training histories.

Trials are ``(trial_id, study_name, state, score, params)``, where ``params`` is an array of ``(name, value)``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import nan_to_null, safe_divide, integer_divide
from holdfast.operators.joins import join_lookup
from holdfast.operators.ordering import top_k, with_running_aggregates
from holdfast.sources.storage import checkpoint

COMPLETE = "COMPLETE"


@dataclass(frozen=True)
class Trial:
    trial_id: int
    score: float
    params: dict[str, float]


def filter_completed_trials(trials_df: DataFrame) -> DataFrame:
    """Return the completed trials whose score is neither null nor NaN."""
    return trials_df.filter(
        (F.col("state") == COMPLETE) & nan_to_null("score").isNotNull()
    )


def parameter_value(name: str | Column) -> Column:
    """Return the value of the first ``params`` entry with the given name."""
    return F.get(F.filter("params", lambda entry: entry["name"] == name), 0)["value"]


def best_trial(trials_df: DataFrame, study: str) -> Trial | None:
    """Return a study's highest-scoring completed trial, the earliest on ties. Null and NaN parameters are omitted."""
    row = top_k(
        filter_completed_trials(trials_df).filter(F.col("study_name") == study),
        1,
        "score",
        "trial_id",
    ).first()
    if row is None:
        return None
    first_entries = {
        entry.name: entry.value for entry in reversed(row.params or []) if entry
    }
    valid_params = {
        name: value
        for name, value in first_entries.items()
        if value is not None and not math.isnan(value)
    }
    return Trial(row.trial_id, row.score, valid_params)


def search_progress(trials_df: DataFrame) -> DataFrame:
    """Return each completed trial's number in its study, running best score, percentile and whether it is the best."""
    scores_df = filter_completed_trials(trials_df).select(
        "trial_id", "study_name", "score"
    )
    rank_key = F.struct("score", F.bitwise_not("trial_id").alias("earliness"))
    candidates_df = scores_df.withColumns({"trials": F.lit(1), "best": rank_key})
    running_df = with_running_aggregates(
        candidates_df, ["study_name"], ["trial_id"], sums=["trials"], maxima=["best"]
    )
    counts_df = with_running_aggregates(
        scores_df.groupBy("study_name", "score").count(),
        ["study_name"],
        ["score"],
        sums=["count"],
    )
    cdf_df = counts_df.select(
        "study_name",
        "score",
        safe_divide("count_so_far", "count_overall").alias("share_at_or_below"),
    )
    return join_lookup(
        running_df, cdf_df, ["study_name", "score"], spread_by=["trial_id"]
    ).select(
        "trial_id",
        "study_name",
        F.col("trials_so_far").alias("trial_no"),
        "score",
        F.col("best_so_far.score").alias("best_so_far"),
        "share_at_or_below",
        (F.col("best") == F.col("best_overall")).alias("is_best"),
    )


def parameter_slices(trials_df: DataFrame, num_bins: int = 5) -> DataFrame:
    """Aggregate scores over roughly equal-frequency bins of each parameter. Equal values share a bin."""
    valid_params = F.filter(
        "params",
        lambda entry: entry["name"].isNotNull()
        & nan_to_null(entry["value"]).isNotNull(),
    )
    unique_params = F.filter(
        "usable",
        lambda entry, i: F.array_position(F.col("usable.name"), entry["name"]) == i + 1,
    )
    group_cols = ["study_name", "param_name"]
    value_stats_df = (
        filter_completed_trials(trials_df)
        .withColumn("usable", valid_params)
        .select(
            "study_name", "score", F.inline(unique_params).alias("param_name", "value")
        )
        .groupBy(*group_cols, "value")
        .agg(
            F.count("*").alias("trials"),
            F.sum("score").alias("score_sum"),
            F.max("score").alias("best_score"),
        )
    )
    bin_idx = integer_divide(
        num_bins * (F.col("trials_so_far") - F.col("trials")), F.col("trials_overall")
    )
    return (
        with_running_aggregates(value_stats_df, group_cols, ["value"], sums=["trials"])
        .groupBy(*group_cols, bin_idx.cast("int").alias("slice_no"))
        .agg(
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.sum("trials").alias("trials"),
            safe_divide(F.sum("score_sum"), F.sum("trials")).alias("mean_score"),
            F.max("best_score").alias("best_score"),
        )
    )


def replay_early_stopping(
    history_df: DataFrame,
    run: str,
    step: str,
    monitor: str,
    metrics: Sequence[str],
    patience: int,
) -> DataFrame:
    """Replay early stopping on a training history with one row per run and step.

    A step is an improvement if ``monitor`` exceeds all earlier values. A run stops after ``patience``
    consecutive logged steps without improvement, and reports the ``metrics`` of its best step up to then.
    """
    snapshot = F.struct(
        F.col(step), *[nan_to_null(name).alias(name) for name in metrics]
    )
    score = nan_to_null(monitor)
    candidate = F.struct(
        score.alias("watched"),
        F.bitwise_not(step).alias("earliness"),
        snapshot.alias("kept"),
    )
    steps_df = history_df.select(
        run,
        step,
        F.lit(1).alias("logged"),
        F.when(score.isNotNull(), candidate).alias("best"),
    )
    running_df = checkpoint(
        with_running_aggregates(
            steps_df, [run], [step], sums=["logged"], maxima=["best"]
        )
    )

    # The "reign" column groups each improving step with the non-improving steps that follow it.
    # It is null before the first improvement, where every step counts against the patience.
    improved_at = F.min("logged_so_far") - F.col("reign").isNull().cast("int")
    stopped_at = F.min(F.when(F.col("deadline") <= F.col("last"), F.col("deadline")))
    stops_df = (
        running_df.withColumn("reign", F.col("best_so_far.earliness"))
        .groupBy(run, "reign")
        .agg(
            (improved_at + patience).alias("deadline"),
            F.max("logged_so_far").alias("last"),
        )
        .groupBy(run)
        .agg(
            F.coalesce(stopped_at, F.max("last")).alias("logged_so_far"),
            stopped_at.isNotNull().alias("stopped_early"),
        )
    )
    return running_df.join(stops_df, [run, "logged_so_far"]).select(
        run,
        F.col("logged_overall").alias(f"{step}s_logged"),
        F.col(step).alias(f"stop_{step}"),
        "stopped_early",
        F.col("best_so_far.kept")[step].alias(f"best_{step}"),
        *[F.col("best_so_far.kept")[name].alias(name) for name in metrics],
    )

"""Semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic regression model uses content features, and the other uses only page metadata and layout. In each round
both score all unlabelled documents, and each model's confident predictions become pseudo-labels for the other.
Finally, the two calibrated views are combined into a single probability.

Texts are read once into a feature table. Scoring and the aggregation of training statistics over pseudo-labelled
rows both run on that table in Spark, so every confident row contributes to the fit. At most ``max_examples``
labelled rows are collected to the driver.
"""

import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import quoted
from holdfast.kernels.arrays import list_array_to_matrix
from holdfast.llm.columns import sanitize_text, with_computed_columns
from holdfast.llm.learning import (
    TOLERANCE,
    fit_logistic_from_stats,
    sample_labels,
    compute_logistic_stats,
    fit_platt_scaling,
    sigmoid,
)
from holdfast.sources.storage import materialize

CHARACTER_BINS = 98
WORD_BINS = 128
REPETITION_FEATURES = 3
SOURCE_BINS = 48
LANGUAGE_BINS = 16
LAYOUT_FEATURES = 6
NUM_CONTENT_FEATURES = CHARACTER_BINS + WORD_BINS + REPETITION_FEATURES
NUM_FEATURES = NUM_CONTENT_FEATURES + SOURCE_BINS + LANGUAGE_BINS + LAYOUT_FEATURES
VIEW_SLICES = {
    "content_score": slice(0, NUM_CONTENT_FEATURES),
    "metadata_score": slice(NUM_CONTENT_FEATURES, NUM_FEATURES),
}
TEACHER_VIEWS = dict(zip(VIEW_SLICES, reversed(VIEW_SLICES)))
NUM_FOLDS = 4
MIN_STDDEV = 0.02
# With more tasks than this, partial sums are reduced again in Spark before being collected to the driver.
COLLECTED_SUMS = 16

# A feature matrix and a label vector.
Examples = tuple[np.ndarray, np.ndarray]
# Maps (view, held-out fold) to the view's coefficients followed by the intercept.
FoldModels = Mapping[tuple[str, int], np.ndarray]


class _CrossValidatedFit(NamedTuple):
    """A linear model and the out-of-fold log-odds of each labelled example."""

    coefficients: np.ndarray
    intercept: float
    held_out: np.ndarray

    @property
    def scorer(self) -> tuple[np.ndarray, float]:
        return self.coefficients, self.intercept


@dataclass(frozen=True)
class QualityModel:
    """``scorers`` maps each score to its coefficients and intercept. ``lessons`` has pseudo-label counts per round."""

    scorers: Mapping[str, tuple[np.ndarray, float]]
    lessons: tuple[Mapping[str, int], ...] = ()

    def score(self, features: DataFrame) -> DataFrame:
        """Score the output of `build_view_features`.

        Returns ``doc_id``, the overall and per-view probabilities of good quality, and ``kept`` (``score`` >= 0.5).
        """
        scored_df = _with_scores(features, self.scorers)
        return scored_df.select(
            "doc_id", "score", *VIEW_SLICES, (F.col("score") >= 0.5).alias("kept")
        )


@dataclass(frozen=True)
class CoTraining:
    """Co-training estimator. A view pseudo-labels documents whose calibrated class probability is >= ``confidence``."""

    max_examples: int = 10_000
    exchanges: int = 3
    confidence: float = 0.9
    lesson_weight: float = 0.3
    penalty: float = 3.0

    def fit(
        self,
        features: DataFrame,
        labels_df: DataFrame,
        label: str = "quality",
        key: str = "doc_id",
    ) -> QualityModel:
        """Fit on the output of `build_view_features` and 0/1 labels. See `sample_labels` for label edge cases.

        The views are calibrated and weighted using cross-validated scores. If either class has fewer than two
        examples, every document scores 0.5 and is kept.
        """
        sample_df = materialize(
            sample_labels(labels_df, key, label, self.max_examples).toDF(
                "doc_id", "label"
            )
        )
        joined_df = features.join(F.broadcast(sample_df), "doc_id", "left")
        train_features, labels = _collect_examples(
            joined_df.filter("label IS NOT NULL")
        )
        if min(np.sum(labels == 0), np.sum(labels == 1)) < 2:
            return QualityModel(
                dict.fromkeys(["score", *VIEW_SLICES], (np.zeros(NUM_FEATURES), 0.0))
            )

        examples, history = (train_features, labels), []
        unlabelled_df = joined_df.filter("label IS NULL").select("features")
        initial_models = {
            (view, fold): np.zeros(
                _build_design_matrix(train_features[:0], view).shape[1]
            )
            for view in VIEW_SLICES
            for fold in range(NUM_FOLDS)
        }
        models = self._fit_folds(
            examples,
            initial_models,
            dict.fromkeys(VIEW_SLICES, 0),
            lambda candidates: [0] * len(candidates),
        )
        view_fits = _average_fold_models(models, examples)
        for _ in range(self.exchanges):
            models, pseudo_label_counts = self._exchange(
                unlabelled_df, examples, models, view_fits
            )
            view_fits = _average_fold_models(models, examples)
            history.append(pseudo_label_counts)
        fits = {
            "score": _calibrate_ensemble(list(view_fits.values()), labels),
            **view_fits,
        }
        return QualityModel(
            {name: fit.scorer for name, fit in fits.items()}, tuple(history)
        )

    def _exchange(
        self,
        unlabelled_df: DataFrame,
        examples: Examples,
        models: FoldModels,
        view_fits: Mapping[str, _CrossValidatedFit],
    ) -> tuple[FoldModels, dict[str, int]]:
        """Refit each view with the other's pseudo-labels. Return the models and the pseudo-label count per teacher.

        Pseudo-labels are recomputed in each round, so an improved view can correct its earlier mistakes. A class's
        total pseudo-label weight is capped at ``lesson_weight`` times its labelled row count, so pseudo-labels
        cannot dominate the true labels. Duplicate rows are counted each time they occur.
        """
        teachers = {view: view_fits[TEACHER_VIEWS[view]].scorer for view in VIEW_SLICES}

        def assign_pseudo_labels(rows: np.ndarray, view: str) -> Examples:
            coefficients, intercept = teachers[view]
            probabilities = sigmoid(rows @ coefficients + intercept)
            is_confident = (
                np.maximum(probabilities, 1 - probabilities) >= self.confidence
            )
            return _build_design_matrix(rows[is_confident], view), (
                probabilities[is_confident] >= 0.5
            ).astype(int)

        def compute_class_moments(rows: np.ndarray) -> Iterator[np.ndarray]:
            for design, targets in map(
                partial(assign_pseudo_labels, rows), VIEW_SLICES
            ):
                yield np.ravel(
                    [_compute_moments(design[targets == target]) for target in (0, 1)]
                )

        moments = {
            view: sums.reshape(2, 2, -1)
            for view, sums in zip(
                VIEW_SLICES, _sum_feature_stats(unlabelled_df, compute_class_moments)
            )
        }
        pseudo_counts = {view: moments[view][:, 0, -1] for view in VIEW_SLICES}
        label_counts = np.bincount(examples[1].astype(int))
        weights = {
            view: self.lesson_weight
            * label_counts
            / np.maximum(label_counts, pseudo_counts[view])
            for view in VIEW_SLICES
        }

        def compute_pseudo_stats(
            candidates: FoldModels, rows: np.ndarray
        ) -> Iterator[np.ndarray]:
            pseudo_examples = {
                view: assign_pseudo_labels(rows, view)
                for view in {view for view, _ in candidates}
            }
            for (view, _), model in candidates.items():
                design, targets = pseudo_examples[view]
                yield compute_logistic_stats(
                    design, targets, weights[view][targets], model
                )

        total_moments = {view: moments[view].sum(axis=0) for view in VIEW_SLICES}
        models = self._fit_folds(
            examples,
            models,
            total_moments,
            lambda candidates: _sum_feature_stats(
                unlabelled_df, partial(compute_pseudo_stats, candidates)
            ),
        )
        return models, {
            view: int(pseudo_counts[TEACHER_VIEWS[view]].sum()) for view in VIEW_SLICES
        }

    def _fit_folds(
        self,
        examples: Examples,
        initial_models: FoldModels,
        pseudo_moments: Mapping,
        pseudo_stats_fn: Callable[[FoldModels], list],
    ) -> FoldModels:
        """Fit one model per view and held-out fold, with an L2 penalty on the standardized coefficients."""
        train_features, labels = examples
        designs = {
            view: _build_design_matrix(train_features, view) for view in VIEW_SLICES
        }
        folds = _assign_folds(labels)
        l2_penalties = {}
        for view, design in designs.items():
            moments = _compute_moments(design) + pseudo_moments[view]
            mean, mean_square = moments[:, :-1] / moments[0, -1]
            l2_penalties[view] = np.append(
                self.penalty * np.maximum(mean_square - mean**2, MIN_STDDEV**2),
                TOLERANCE,
            )

        def compute_stats(candidates: FoldModels) -> FoldModels:
            return {
                (view, fold): compute_logistic_stats(
                    designs[view], labels, (folds != fold).astype(float), model
                )
                + pseudo_stats
                for ((view, fold), model), pseudo_stats in zip(
                    candidates.items(), pseudo_stats_fn(candidates)
                )
            }

        return fit_logistic_from_stats(
            compute_stats,
            initial_models,
            {(view, fold): l2_penalties[view] for view, fold in initial_models},
        )


def build_view_features(
    docs_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Return a materialized table of ``doc_id`` and ``features``: the content view followed by the metadata view.

    Content features are character frequencies, hashed word frequencies and word repetition rates. Metadata features
    are the source, the language and the page's size and layout, none of which depends on the words themselves.

    Null text is treated as empty, long texts are not truncated, and a null source or language is its own category.
    Every row is returned, including duplicates. Other columns are ignored, and empty input gives an empty result.
    """
    clean_text = sanitize_text(text)
    metadata = F.concat(
        _hashed_one_hot(source, SOURCE_BINS),
        _hashed_one_hot(lang, LANGUAGE_BINS),
        _layout_features(clean_text),
    )
    input_df = docs_df.select(
        F.col(quoted(key)).alias("doc_id"),
        clean_text.alias("text"),
        metadata.alias("metadata"),
    )

    def featurize_batch(texts: pa.Array) -> list[tuple]:
        return [(_content_features(text_bytes),) for text_bytes in texts.to_pylist()]

    features_df = with_computed_columns(
        input_df,
        F.col("text").cast("binary"),
        lambda: featurize_batch,
        "content array<float>",
    )
    return materialize(
        features_df.select(
            "doc_id",
            F.concat("content", "metadata").cast("array<float>").alias("features"),
        )
    )


def _hashed_one_hot(name: str, bins: int) -> Column:
    return F.expr(
        f"array_insert(array_repeat(0D, {bins - 1}), int(pmod(xxhash64({quoted(name)}), {bins})) + 1, 1D)"
    )


def _layout_features(text: Column) -> Column:
    num_bytes = F.octet_length(text)
    num_lines, num_words = (
        num_bytes - F.octet_length(F.replace(text, F.lit(separator), F.lit(""))) + 1
        for separator in "\n "
    )
    log_word_length = F.log1p(num_bytes / num_words)
    return F.array(
        F.log1p(num_bytes),
        F.log(num_lines),
        F.log1p(num_bytes / num_lines),
        F.log1p(num_words / num_lines),
        log_word_length,
        log_word_length**2,
    )


def _content_features(text: bytes) -> np.ndarray:
    """Return square roots of relative frequencies, rounded to half precision so they compress well in Parquet."""
    words = text.lower().split()
    # One bin for control characters, one for each printable ASCII character, and one each for UTF-8 lead bytes and
    # continuation bytes.
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    char_freqs = np.add.reduceat(byte_counts, [0, *range(32, 128), 192]) / max(
        len(text), 1
    )
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    bigrams = hashes[:-1] << 31 ^ hashes[1:]
    repeat_counts = [
        len(hashes) - _count_distinct(hashes),
        len(bigrams) - _count_distinct(bigrams),
        sum(map(eq, words, words[1:])),
    ]
    word_freqs = np.append(
        np.bincount(hashes % WORD_BINS, minlength=WORD_BINS), repeat_counts
    ) / max(len(words), 1)
    return (
        np.sqrt(np.append(char_freqs, word_freqs)).astype(np.float16).astype(np.float32)
    )


def _count_distinct(values: np.ndarray) -> int:
    return np.count_nonzero(np.diff(np.sort(values), prepend=-1))


def _with_scores(
    rows: DataFrame, scorers: Mapping[str, tuple[np.ndarray, float]]
) -> DataFrame:
    names = list(scorers)
    coefficients, intercepts = map(np.array, zip(*scorers.values()))

    def score_batch(features: pa.Array) -> pa.StructArray:
        logits = (
            np.einsum("sf,rf->sr", coefficients, list_array_to_matrix(features))
            + intercepts[:, None]
        )
        return pa.StructArray.from_arrays(list(sigmoid(logits)), names)

    return with_computed_columns(
        rows,
        F.col("features"),
        lambda: score_batch,
        ", ".join(f"{name} double" for name in names),
    )


def _collect_examples(labelled_df: DataFrame) -> Examples:
    """Collect one example per key to the driver, in deterministic order. Callers must bound the number of keys."""
    table = (
        labelled_df.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    return list_array_to_matrix(table["features"]).reshape(-1, NUM_FEATURES), table[
        "label"
    ].to_numpy().astype(float)


def _build_design_matrix(rows: np.ndarray, view: str) -> np.ndarray:
    return np.column_stack([rows[:, VIEW_SLICES[view]], np.ones(len(rows))])


def _compute_moments(design: np.ndarray) -> np.ndarray:
    """Return each column's sum and sum of squares. For the last (intercept) column, both equal the row count."""
    return np.array([design.sum(axis=0), np.square(design).sum(axis=0)])


def _assign_folds(labels: np.ndarray) -> np.ndarray:
    folds = np.empty(len(labels), int)
    folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % NUM_FOLDS
    return folds


def _sum_feature_stats(
    rows: DataFrame, measure: Callable[[np.ndarray], Iterator[np.ndarray]]
) -> list[np.ndarray]:
    """Apply ``measure`` to batches of ``features`` and sum each vector it yields over all rows, in a single pass."""
    sizes = [len(vector) for vector in measure(np.zeros((0, NUM_FEATURES)))]

    def sum_per_partition(
        df: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(
                (
                    batch_fn(list_array_to_matrix(batch[0]))
                    for batch in batches
                    if len(batch)
                ),
                np.zeros(sum(sizes)),
            )
            yield pa.record_batch(
                [pa.ListArray.from_arrays([0, len(total)], total)], ["sums"]
            )

        return df.mapInArrow(sum_batches, "sums array<double>")

    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    sums_df = sum_per_partition(
        rows.select("features").coalesce(num_partitions),
        lambda batch: np.concatenate(list(measure(batch))),
    )
    if num_partitions > COLLECTED_SUMS:
        sums_df = sum_per_partition(
            sums_df.repartition(COLLECTED_SUMS), partial(np.sum, axis=0)
        )
    return np.split(
        sum(list_array_to_matrix(sums_df.toArrow()["sums"]), np.zeros(sum(sizes))),
        np.cumsum(sizes)[:-1],
    )


def _average_fold_models(
    models: FoldModels, examples: Examples
) -> dict[str, _CrossValidatedFit]:
    """Average each view's fold models and calibrate the result."""
    train_features, labels = examples

    def average_view(view: str) -> _CrossValidatedFit:
        fold_params = np.array([models[view, fold] for fold in range(NUM_FOLDS)])
        coefficients = np.zeros(NUM_FEATURES)
        coefficients[VIEW_SLICES[view]] = fold_params[:, :-1].mean(axis=0)
        held_out_logits = np.sum(
            _build_design_matrix(train_features, view)
            * fold_params[_assign_folds(labels)],
            axis=1,
        )
        return _calibrate_ensemble(
            [
                _CrossValidatedFit(
                    coefficients, fold_params[:, -1].mean(), held_out_logits
                )
            ],
            labels,
        )

    return {view: average_view(view) for view in VIEW_SLICES}


def _calibrate_ensemble(
    fits: list[_CrossValidatedFit], labels: np.ndarray
) -> _CrossValidatedFit:
    """Combine linear models into a weighted sum, fitted by Platt scaling on their out-of-fold log-odds."""
    coefficients, intercepts, held_out_logits = map(np.array, zip(*fits))
    slopes, bias = fit_platt_scaling(held_out_logits.T, labels, np.ones(len(labels)))
    return _CrossValidatedFit(
        slopes @ coefficients,
        float(slopes @ intercepts) + bias,
        slopes @ held_out_logits + bias,
    )

"""Toxic passage detection using maximal-scoring segment search.

1. Score each token by its log-odds of occurring in a toxic rather than a clean document, under a Dirichlet prior.
2. Find all maximal-scoring segments of a text in one linear scan, so short passages are detected even in long texts.
3. Assign each passage a length-adjusted p-value. The best segment score in clean text follows a Gumbel distribution
   (Karlin and Altschul, 1990), whose two parameters are fitted to the segments of clean examples.
4. Sum the surprisal of a text's significant passages and convert it to a probability with Platt scaling.

Steps 3 and 4 are fitted on out-of-fold log-odds only.
"""

import math
import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import quoted
from holdfast.llm.columns import (
    BatchFunction,
    apply_row_filter,
    sanitize_text,
    with_computed_columns,
)
from holdfast.llm.learning import sample_labels, fit_platt_scaling
from holdfast.llm.segments import find_maximal_segments
from holdfast.operators.joins import join_lookup
from holdfast.session import run_concurrently
from holdfast.sources.storage import materialize

MAX_EXAMPLES = 500_000
NUM_FOLDS = 4
PRIOR_COUNT = 5.0
# Critical value of the G-test (likelihood-ratio test) at p = 0.001.
MIN_G_STATISTIC = 10.83
# Minimum relative frequency in at least one class. This caps a lexicon at 2 / MIN_TOKEN_FREQUENCY tokens.
MIN_TOKEN_FREQUENCY = 2e-6
MIN_PASSAGE_SCORE = 1.0
MIN_DRIFT = 1e-3
SIGNIFICANCE_LEVEL = 0.05
MINHASH_SHINGLE_SIZE = 5
_TOKEN_PATTERN = re.compile(r"\w+")


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of the discriminative tokens, with a slightly negative ``background`` value for all other tokens."""

    log_odds: dict[str, float] = field(default_factory=dict)
    background: float = -MIN_DRIFT


@dataclass(frozen=True)
class ToxicityModel:
    """Passage-based toxicity classifier.

    ``rate`` is the expected number of segments per token of clean text that score at least `MIN_PASSAGE_SCORE`.
    ``decay`` is the exponential rate at which that number falls for higher scores.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = -math.inf
    slope: float = 0.0

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5), ``n_tokens`` and ``passages``.

        ``passages`` lists every segment with a p-value of at most `SIGNIFICANCE_LEVEL`, with its ``start`` and ``end``
        offsets in code points, ``log_odds`` and ``p_value``. Only the text column is used, and it is not truncated.
        Null and empty texts have no passages and get the lowest score. All input rows (including duplicates) and
        columns are preserved, except that existing columns named like an output are overwritten. No shuffle is needed.
        """
        scanned_df = self._with_p_values(_scan_documents(docs, text, self.lexicon))
        score = 1 / (1 + F.exp(-(self.intercept + self.slope * _evidence_score())))
        significant_passages = F.filter(
            "passages", lambda passage: passage["p_value"] <= SIGNIFICANCE_LEVEL
        )
        scored_df = scanned_df.withColumns(
            {"score": score, "passages": significant_passages}
        )
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep_clean(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Filter out rows predicted to be toxic and return the rest unchanged."""
        return apply_row_filter(
            docs, [text], lambda df: self.score(df, text).filter("predicted = 0")
        )

    def _with_p_values(self, scanned_df: DataFrame) -> DataFrame:
        def add_p_value(passage: Column) -> Column:
            expected_count = (
                self.rate
                * F.col("n_tokens")
                * F.exp(-self.decay * (passage["log_odds"] - MIN_PASSAGE_SCORE))
            )
            return passage.withField("p_value", -F.expm1(-expected_count))

        return scanned_df.withColumn("passages", F.transform("passages", add_p_value))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a toxicity model on up to ``max_examples`` documents labeled 0 or 1, sampled by lowest key hash.

    Null keys and other label values are ignored, and a key with both labels is treated as toxic. Each token counts
    once per document. Exact duplicates and most near duplicates share the weight of one document and are assigned to
    the same fold. If no token is discriminative, for example when a class has no examples, the model always scores 0.
    """
    examples_df = _build_training_examples(docs, labels, label, key, text, max_examples)
    *fold_lexicons, lexicon = _fit_fold_lexicons(examples_df)
    if not lexicon.log_odds:
        return ToxicityModel()
    fold_dfs = [
        _scan_documents(examples_df.filter(F.col("fold") == fold), "text", fold_lexicon)
        for fold, fold_lexicon in enumerate(fold_lexicons)
    ]
    scanned_df = materialize(
        reduce(DataFrame.union, fold_dfs).select(
            "toxic", "weight", "n_tokens", "passages"
        )
    )
    model = ToxicityModel(
        lexicon, *_fit_null_distribution(scanned_df.filter("NOT toxic"))
    )
    # Safe to collect: the evidence score is a logarithm no larger than 30, so there are at most a few thousand bins.
    histogram_df = (
        model._with_p_values(scanned_df)
        .groupBy(F.round(_evidence_score(), 2), "toxic")
        .agg(F.sum("weight"))
    )
    evidence, is_toxic, weights = np.array(sorted(histogram_df.collect()), float).T
    (slope,), intercept = fit_platt_scaling(evidence[:, None], is_toxic, weights)
    return (
        replace(model, intercept=intercept, slope=float(slope))
        if slope > 0
        else ToxicityModel()
    )


def _lowercase_preserving_offsets(text: str) -> str:
    """Lowercase text without changing offsets. Only the dotted capital I would expand to two code points."""
    return text.replace("İ", "I").lower()


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, label: str, key: str, text: str, limit: int
) -> DataFrame:
    """Return training examples with ``text``, ``toxic``, ``fold`` and ``weight`` columns.

    Texts with the same MinHash (smallest shingle hash) are treated as near duplicates and share a ``family``.
    """
    sampled_labels_df = sample_labels(labels, key, label, limit).toDF("key", "toxic")
    labeled_df = (
        docs.select(quoted(key), sanitize_text(text))
        .toDF("key", "text")
        .join(F.broadcast(sampled_labels_df), "key")
    )

    def compute_minhash_and_vocab_size(content: str) -> tuple[int, int]:
        tokens = _TOKEN_PATTERN.findall(_lowercase_preserving_offsets(content))
        shingles = zip(
            *[
                tokens[offset:]
                for offset in range(min(MINHASH_SHINGLE_SIZE, len(tokens)))
            ]
        )
        hashes = map(xxhash.xxh64_intdigest, map(str.encode, map(" ".join, shingles)))
        return min(hashes, default=0) >> 1, len(set(tokens))

    def process_batch(contents: pa.Array) -> list[tuple]:
        return list(map(compute_minhash_and_vocab_size, contents.to_pylist()))

    hashed_df = materialize(
        with_computed_columns(
            labeled_df.drop("key"),
            F.col("text"),
            lambda: process_batch,
            "family long, n_types long",
        )
    )
    # Use decimal weights so that sums do not depend on aggregation order.
    weights_df = hashed_df.groupBy("family", "toxic").agg(
        (1 / F.count("*")).cast("decimal(8, 7)").alias("weight")
    )
    weighted_df = join_lookup(
        hashed_df, materialize(weights_df), ["family", "toxic"], ["text"]
    )
    return weighted_df.withColumn("fold", F.col("family") % NUM_FOLDS)


def _fit_fold_lexicons(examples_df: DataFrame) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all examples."""

    def extract_distinct_tokens(texts: pa.Array) -> list[tuple]:
        return [
            (list(set(_TOKEN_PATTERN.findall(_lowercase_preserving_offsets(text)))),)
            for text in texts.to_pylist()
        ]

    def sum_by_class_and_fold(value: Column) -> list[Column]:
        return [
            F.array(
                *[
                    F.sum(
                        F.when(in_class & (F.col("fold") == fold), value).otherwise(0)
                    )
                    for fold in range(NUM_FOLDS)
                ]
            )
            .cast("array<double>")
            .alias(name)
            for name, in_class in (
                ("in_toxic", F.col("toxic")),
                ("in_clean", ~F.col("toxic")),
            )
        ]

    tokenized_df = with_computed_columns(
        examples_df,
        F.col("text"),
        lambda: extract_distinct_tokens,
        "tokens array<string>",
    )
    occurrences_df = tokenized_df.select(
        "toxic", "fold", "weight", F.explode("tokens").alias("token")
    )
    counts_df = materialize(
        occurrences_df.groupBy("token").agg(*sum_by_class_and_fold(F.col("weight")))
    )
    totals = examples_df.agg(
        *sum_by_class_and_fold(F.col("weight") * F.col("n_types"))
    ).first()

    def fit_excluding_fold(held_out_fold: int) -> Lexicon:
        train_folds = [fold for fold in range(NUM_FOLDS) if fold != held_out_fold]
        token_counts = [
            sum(F.col(name)[fold] for fold in train_folds)
            for name in ("in_toxic", "in_clean")
        ]
        class_totals = [
            sum(total[fold] or 0.0 for fold in train_folds) for total in totals
        ]
        return (
            _build_lexicon(counts_df, token_counts, class_totals)
            if all(class_totals)
            else Lexicon()
        )

    return run_concurrently(
        examples_df.sparkSession,
        [partial(fit_excluding_fold, fold) for fold in range(NUM_FOLDS + 1)],
    )


def _build_lexicon(
    counts_df: DataFrame, token_counts: Sequence[Column], class_totals: Sequence[float]
) -> Lexicon:
    """Select discriminative tokens with a G-test and compute their smoothed log-odds.

    ``token_counts`` holds the per-token counts and ``class_totals`` the total token counts, both as (toxic, clean).
    """
    class_proportions = [
        class_total / sum(class_totals) for class_total in class_totals
    ]
    g_statistic = 2 * sum(
        F.when(
            count > 0, count * F.log(count / (sum(token_counts) * proportion))
        ).otherwise(0.0)
        for count, proportion in zip(token_counts, class_proportions)
    )
    is_frequent = (token_counts[0] >= MIN_TOKEN_FREQUENCY * class_totals[0]) | (
        token_counts[1] >= MIN_TOKEN_FREQUENCY * class_totals[1]
    )
    discriminative_df = counts_df.filter(
        is_frequent & (g_statistic >= MIN_G_STATISTIC)
    ).select("token", *token_counts)
    table = discriminative_df.toDF("token", "toxic", "clean").toArrow().sort_by("token")
    # Add PRIOR_COUNT pseudocounts to each selected token and to one bucket for all other tokens. They are split in
    # proportion to class size, so the prior favors neither class.
    log_likelihoods = []
    for name, class_total, proportion in zip(
        ("toxic", "clean"), class_totals, class_proportions
    ):
        observed = table[name].to_numpy()
        posterior = (
            np.append(observed, max(class_total - observed.sum(), 0.0))
            + PRIOR_COUNT * proportion
        )
        log_likelihoods.append(np.log(posterior / posterior.sum()))
    *scores, background = (log_likelihoods[0] - log_likelihoods[1]).tolist()
    return Lexicon(
        dict(zip(table["token"].to_pylist(), scores)), min(background, -MIN_DRIFT)
    )


def _scan_documents(docs: DataFrame, text: str, lexicon: Lexicon) -> DataFrame:
    output_schema = "n_tokens long, passages array<struct<start: long, end: long, log_odds: double>>"
    return with_computed_columns(
        docs, sanitize_text(text), partial(_make_scan_fn, lexicon), output_schema
    )


def _make_scan_fn(lexicon: Lexicon) -> BatchFunction:
    def scan(text: str) -> tuple:
        tokens = _TOKEN_PATTERN.findall(text)
        scores = np.fromiter(
            map(lexicon.log_odds.get, tokens, repeat(lexicon.background)),
            float,
            len(tokens),
        )
        segments = [
            segment
            for segment in find_maximal_segments(scores)
            if segment[2] >= MIN_PASSAGE_SCORE
        ]
        spans = (
            [match.span() for match in _TOKEN_PATTERN.finditer(text)]
            if segments
            else []
        )
        return len(tokens), [
            (spans[start][0], spans[end - 1][1], score)
            for start, end, score in segments
        ]

    return lambda texts: [
        scan(_lowercase_preserving_offsets(text)) for text in texts.to_pylist()
    ]


def _fit_null_distribution(clean_df: DataFrame) -> tuple[float, float]:
    """Estimate the rate and decay of segments in clean text.

    One pseudo-observation smooths the estimate toward the theoretical decay of 1.
    """
    excess = F.aggregate(
        "passages.log_odds",
        F.lit(0.0),
        lambda acc, score: acc + score - MIN_PASSAGE_SCORE,
    )
    metrics = F.col("n_tokens"), F.size("passages"), excess.cast("decimal(18, 6)")
    sums = clean_df.agg(
        *[F.sum(F.col("weight") * metric) for metric in metrics]
    ).first()
    total_tokens, total_segments, total_excess = (float(value) + 1 for value in sums)
    return total_segments / total_tokens, total_segments / total_excess


def _evidence_score() -> Column:
    """Return ln(1 + total surprisal of the significant passages), using the best passage if none is significant."""
    surprisals = F.transform(
        "passages.p_value", lambda p: -F.log(F.greatest(p, F.lit(sys.float_info.min)))
    )
    significant_surprisals = F.filter(
        surprisals, lambda surprisal: surprisal >= -math.log(SIGNIFICANCE_LEVEL)
    )
    return F.log1p(
        F.greatest(
            F.aggregate(significant_surprisals, F.lit(0.0), lambda acc, x: acc + x),
            F.array_max(surprisals),
        )
    )

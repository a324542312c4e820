"""Document quality filters with adaptive thresholds per language and source.

Typical word length and symbol frequency vary by language and source, so no signal uses a fixed cutoff. Instead, a
quantile sketch is built for each signal per language and source, outlier bounds (Tukey fences) are derived from its
quartiles, and the bounds are joined back to the documents. Unlike a percentile cutoff, this rejects nothing from a
group that has no outliers.
"""

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import quoted
from holdfast.llm import sketches
from holdfast.llm.columns import (
    apply_row_filter,
    unique_column_name,
    sanitize_text,
    with_computed_columns,
)
from holdfast.operators.joins import join_lookup
from holdfast.sources.storage import materialize

GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echo_words",
    "n_upper_words",
    "n_digits_and_marks",
)
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two count columns. ``margin`` widens its bounds, since most signals have zero IQR on clean text."""

    name: str
    count: str
    per: str
    margin: float
    may_be_low: bool = True

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", margin=1.5, may_be_low=False),
    QualitySignal("symbols", "n_symbols", "n_words", margin=0.1),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", margin=0.4),
    QualitySignal("echoed_words", "n_echo_words", "n_words", margin=0.2),
    QualitySignal("upper_case_words", "n_upper_words", "n_words", margin=0.3),
    QualitySignal("digits_and_marks", "n_digits_and_marks", "word_chars", margin=0.3),
)


@dataclass(frozen=True)
class QualityRules:
    """Outlier rules whose bounds extend ``reach`` times the IQR, plus the signal's margin, beyond a group's quartiles.

    A group with fewer than ``min_documents`` documents falls back to the merged sketch of all groups that share its
    leading group columns: first its language, then the whole corpus.
    """

    groups: Sequence[str] = GROUP_COLUMNS
    signals: Sequence[QualitySignal] = SIGNALS
    reach: float = 3.0
    min_documents: int = 100

    def thresholds(self, metrics_df: DataFrame) -> DataFrame:
        """Compute and materialize the outlier bounds for each group.

        Returns ``group`` (an array of the group column values) and ``fences`` (a map from signal name to low and
        high bounds). Every row from `measure` with at least one word contributes, including duplicates.
        """
        signal_values = F.create_map(
            *[
                expr
                for signal in self.signals
                for expr in (F.lit(signal.name), signal.value)
            ]
        )
        signals_df = metrics_df.select(
            self._group().alias("group"),
            F.explode(signal_values).alias("signal", "value"),
        )
        group_sketches_df = materialize(
            sketches.build_quantile_sketch(signals_df, ["group", "signal"], "value")
        )
        scopes = F.array(
            *[F.slice("group", 1, depth) for depth in range(len(self.groups) + 1)]
        )
        scoped_df = group_sketches_df.withColumn("scope", F.explode(scopes))
        merged_df = sketches.merge(scoped_df, ["scope", "signal"])
        quartiles_df = sketches.quantiles(
            merged_df, ["scope", "signal"], {"q1": 0.25, "q3": 0.75}
        )
        eligible_df = quartiles_df.filter(
            (F.col("count") >= self.min_documents) | (F.size("scope") == 0)
        )
        entries = F.collect_list(F.struct("signal", self._fence()))
        bounds_df = materialize(
            eligible_df.groupBy("scope").agg(
                F.map_from_entries(entries).alias("fences")
            )
        )
        candidates_df = join_lookup(
            scoped_df.select("group", "scope").distinct(),
            bounds_df,
            ["scope"],
            ["group"],
        )
        most_specific_bounds = F.max_by("fences", F.size("scope")).alias("fences")
        return materialize(
            candidates_df.dropna(subset="fences")
            .groupBy("group")
            .agg(most_specific_bounds)
        )

    def judge(self, metrics_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
        """Evaluate the rules, adding or overwriting ``base_failed``, ``failed_signals`` and ``kept``.

        A text fails the base rules if it has fewer than `MIN_WORDS` words (including null or empty text), or if more
        than `MAX_REPEAT_PERCENT` percent of its words are in repeated n-grams. Bounds are inclusive. A null language
        or source is treated as a distinct value, and groups without thresholds are checked against the base rules only.
        """
        group_col = unique_column_name(metrics_df, "group")
        bounds_col = unique_column_name(metrics_df, "fences")
        keyed_df = metrics_df.withColumn(group_col, self._group())
        joined_df = join_lookup(
            keyed_df,
            thresholds_df.select("group", "fences").toDF(group_col, bounds_col),
            [group_col],
            COUNT_COLUMNS,
        )

        def flag_outlier(signal: QualitySignal) -> Column:
            bounds = F.try_element_at(bounds_col, F.lit(signal.name))
            return F.when(
                (signal.value < bounds["low"]) | (signal.value > bounds["high"]),
                signal.name,
            )

        base_failed = F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        )
        failed_signals = F.array_compact(F.array(*map(flag_outlier, self.signals)))
        result_columns = {
            "base_failed": base_failed,
            "failed_signals": failed_signals,
            "kept": ~base_failed & (F.size(failed_signals) == 0),
        }
        return joined_df.withColumns(result_columns).drop(group_col, bounds_col)

    def report(
        self, docs: DataFrame, key: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the key, group columns, counts and rule results for every row.

        The text column is scanned once. Empty input produces empty output.
        """
        metrics_df = materialize(
            measure(docs, text_col).select(
                *map(quoted, [key, *self.groups]), *COUNT_COLUMNS
            )
        )
        return self.judge(metrics_df, self.thresholds(metrics_df))

    def keep(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows that pass in `report`, unchanged. Metrics are computed twice to avoid shuffling the text."""
        thresholds_df = self.thresholds(measure(docs, text_col))
        return apply_row_filter(
            docs,
            [text_col, *self.groups],
            lambda df: self.judge(measure(df, text_col), thresholds_df).filter("kept"),
        )

    def _group(self) -> Column:
        return F.array(
            *[F.col(quoted(name)).cast("string") for name in self.groups]
        ).cast("array<string>")

    def _fence(self) -> Column:
        def compute_bounds(signal: QualitySignal) -> Column:
            tolerance = self.reach * (F.col("q3") - F.col("q1")) + signal.margin
            low = F.lit(0.0) if signal.may_be_low else F.col("q1") - tolerance
            return F.struct(low.alias("low"), (F.col("q3") + tolerance).alias("high"))

        return F.coalesce(
            *[
                F.when(F.col("signal") == signal.name, compute_bounds(signal))
                for signal in self.signals
            ]
        )


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or overwrite the `COUNT_COLUMNS`, computed over each full text. All counts are 0 for null text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines are ignored, and a
    line is a duplicate if it equals an earlier line. ``n_repeat_words`` counts the words covered by an n-gram of
    `REPEAT_WINDOW` words that occurs more than once, and ``n_echo_words`` counts words equal to the previous word.
    Symbols, uppercase letters, digits and punctuation are ASCII only.
    """

    def compute_batch_counts(texts: pa.Array) -> list[tuple]:
        return [_compute_text_counts(text) for text in texts.to_pylist()]

    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return with_computed_columns(
        docs,
        sanitize_text(text_col).cast("binary"),
        lambda: compute_batch_counts,
        schema,
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        sum(map(eq, words, words[1:])),
        sum(map(bytes.isupper, words)),
        len(text) - len(text.translate(None, _DIGITS_AND_PUNCTUATION)),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*[words[offset:] for offset in range(REPEAT_WINDOW)]))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    repeat_starts = np.flatnonzero(
        np.fromiter(map(ngram_counts.get, ngrams), np.int64, len(ngrams)) > 1
    )
    return int(np.minimum(np.diff(repeat_starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW

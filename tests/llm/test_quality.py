import re
from collections import Counter

import numpy as np

from holdfast.llm import jobs, sketches
from holdfast.llm.quality import COUNT_COLUMNS, QualityRules
from tests.llm.corpus import documents, make_edge_case_rows, prose, sorted_rows

BASE_COLUMNS = ["doc_id", *COUNT_COLUMNS[:5], "base_failed"]


def reference_base_metrics(key: int | None, text: str | None) -> tuple:
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        key,
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        num_repeated_words,
        failed,
    )


def make_tabular_text(seed: int) -> str:
    return " | ".join(prose(seed).split())


def test_sketches_merge_losslessly_and_stay_within_error_bound(table):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3_000), np.zeros(400))
    values_df = table(
        "part int, value double",
        [(i % 7, value) for i, value in enumerate(values)] + [(0, None)],
    )
    merged_df = sketches.merge(
        sketches.build_quantile_sketch(values_df, ["part"], "value"), []
    )
    assert sorted_rows(merged_df.collect()) == sorted_rows(
        sketches.build_quantile_sketch(values_df, [], "value").collect()
    )
    probabilities = {"least": 0.0, "tenth": 0.1, "median": 0.5, "most": 1.0}
    count, *estimates = sketches.quantiles(merged_df, [], probabilities).first()
    assert count == len(values)
    exact = np.quantile(values, list(probabilities.values()), method="lower")
    np.testing.assert_allclose(estimates, exact, rtol=sketches.RELATIVE_ERROR)


def test_base_rules_at_boundary_values(spark):
    def make_unique_words(count: int) -> str:
        return " ".join(f"w{i}" for i in range(count))

    nine_words = "a b c d e f g h i"
    texts = [
        make_unique_words(19),
        make_unique_words(20),
        f"{nine_words} {make_unique_words(42)} {nine_words}",
        f"{nine_words} {make_unique_words(41)} {nine_words}",
    ]
    texts += ["x " * 8, "x " * 9, "a\n\n \n \na\na \na\r\na", "#*$%&|<>@"]
    actual = (
        QualityRules()
        .report(documents(spark, texts))
        .select(BASE_COLUMNS)
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        reference_base_metrics(*row) for row in enumerate(texts)
    ]
    assert [row.base_failed for row in actual[:4]] == [True, False, False, True]


def test_thresholds_fall_back_from_source_to_language_to_corpus(table, as_if_large):
    baseline_rows = [("xx", "news", prose(seed)) for seed in range(600)] + [
        ("xx", None, make_tabular_text(seed)) for seed in range(100)
    ]
    baseline_rows += [
        ("yy", f"small {seed % 10}", make_tabular_text(seed)) for seed in range(100)
    ]
    baseline_rows += [("zz", "news", prose(seed)) for seed in range(200)]
    expected_by_group = {
        ("xx", "news"): False,
        ("xx", None): True,
        ("xx", "?"): False,
        ("yy", "?"): True,
        (None, "?"): False,
    }
    rows = baseline_rows + [
        (*group, make_tabular_text(999)) for group in expected_by_group
    ]
    docs_df = table(
        "doc_id long, lang string, source string, text string",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    kept_flags = [
        row.kept for row in QualityRules().report(docs_df).orderBy("doc_id").collect()
    ]
    assert kept_flags == [True] * len(baseline_rows) + list(expected_by_group.values())


def test_each_corruption_type_fails_matching_signal(spark):
    words = prose(999).split()
    # Synthetic texts, each deliberately corrupted to fail one signal.
    corrupted_texts = {
        "word_length": " ".join(word * 3 for word in words),
        "symbols": " ".join(word + "#" for word in words),
        "duplicate_lines": "\nRead more\n".join(words),
        "echoed_words": " ".join(f"{word} {word}" for word in words),
        "upper_case_words": " ".join(words).upper(),
        "digits_and_marks": " ".join(str(i * 7919) for i in range(20, 140)),
    }
    docs_df = documents(spark, [*corrupted_texts.values(), *map(prose, range(100))])
    rejected = (
        QualityRules().report(docs_df).filter("NOT kept").orderBy("doc_id").collect()
    )
    assert [(row.base_failed, row.failed_signals) for row in rejected] == [
        (False, [signal]) for signal in corrupted_texts
    ]


def test_edge_case_rows_are_evaluated_and_passing_rows_are_unchanged(odd_docs):
    report_df = QualityRules().report(odd_docs)
    assert sorted_rows(report_df.select(BASE_COLUMNS).collect()) == sorted_rows(
        reference_base_metrics(*row[:2]) for row in make_edge_case_rows()
    )
    expected = [
        row for row in odd_docs.collect() if not reference_base_metrics(*row[:2])[-1]
    ]
    assert sorted_rows(QualityRules().keep(odd_docs).collect()) == sorted_rows(expected)
    assert report_df.filter("kept").count() == len(expected)


def test_empty_input_returns_empty_report(no_docs):
    assert QualityRules().report(no_docs).isEmpty()


def test_quality_job_keeps_high_quality_and_rejects_low_quality_documents(
    spark, small_dir
):
    labeled_df = jobs.quality_verdicts(spark, small_dir).join(
        jobs.read_corpus(spark, small_dir, "labels"), "doc_id"
    )
    pass_rates = (
        labeled_df.filter("NOT base_failed")
        .toPandas()
        .groupby("quality")["kept"]
        .mean()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05

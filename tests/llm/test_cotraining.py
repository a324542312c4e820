import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import cotraining, jobs, learning
from holdfast.llm.cotraining import VIEW_SLICES, CoTraining, build_view_features
from tests.comparing import exact_auc
from tests.llm.corpus import make_edge_case_rows, prose, sorted_rows

LABEL_COLUMNS = "doc_id long, quality int"
DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string"


def test_logistic_regression_recovers_true_coefficients():
    features = np.random.default_rng(0).normal(size=(200, 2))
    targets = learning.sigmoid(features @ [2.0, -1.0] + 0.5)
    coefficients, intercept = learning.fit_logistic(
        features, targets, np.ones(200), penalty=1e-9
    )
    np.testing.assert_allclose([*coefficients, intercept], [2.0, -1.0, 0.5], atol=0.01)


def test_fit_from_partition_stats_matches_full_fit():
    rng = np.random.default_rng(0)
    design_matrix = np.column_stack([rng.normal(size=(300, 2)), np.ones(300)])
    weights = rng.random(300)
    targets = (
        rng.random(300) < learning.sigmoid(design_matrix @ [2.0, -1.0, 0.5])
    ).astype(float)
    partitions = [
        (design_matrix[indices], targets[indices], weights[indices])
        for indices in np.split(np.arange(300), 3)
    ]

    def aggregate_stats(candidates: dict) -> dict:
        return {
            name: sum(
                learning.compute_logistic_stats(*partition, model)
                for partition in partitions
            )
            for name, model in candidates.items()
        }

    initial_models = {"near": np.zeros(3), "far": np.array([-9.0, 9.0, 5.0])}
    l2_penalties = np.array([3.0, 3.0, learning.TOLERANCE])
    expected = np.append(
        *learning.fit_logistic(design_matrix[:, :2], targets, weights, penalty=3.0)
    )
    for model in learning.fit_logistic_from_stats(
        aggregate_stats, initial_models, dict.fromkeys(initial_models, l2_penalties)
    ).values():
        np.testing.assert_allclose(model, expected, atol=1e-3)


def test_label_sample_is_bounded_and_skips_invalid_labels(spark, table):
    edge_case_df = table(
        LABEL_COLUMNS, [(1, 0), (1, 0), (2, 0), (2, 1), (3, None), (4, 7), (None, 1)]
    )
    assert sorted_rows(
        learning.sample_labels(edge_case_df, "doc_id", "quality", 10).collect()
    ) == [(1, False), (2, True)]
    large_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("quality")
    )
    sample_df = learning.sample_labels(large_df, "doc_id", "quality", 100).select("key")
    assert sample_df.collect() == large_df.orderBy(F.xxhash64("doc_id")).select(
        "doc_id"
    ).take(100)


def test_content_and_metadata_views_are_independent(table):
    rows = [
        (0, "some words here", "xx", "a"),
        (1, "some words here", "yy", "b"),
        (2, "four other bits", "xx", "a"),
    ]
    baseline, metadata_changed, text_changed = (
        row.features
        for row in sorted(build_view_features(table(DOCUMENT_COLUMNS, rows)).collect())
    )
    content, metadata = VIEW_SLICES.values()
    assert metadata_changed[content] == baseline[content] != text_changed[content]
    assert metadata_changed[metadata] != baseline[metadata] == text_changed[metadata]


def test_content_view_learns_unlabelled_spam_from_metadata_pseudo_labels(table):
    # Two kinds of synthetic spam. Only the first is labelled, but both come from the same source.
    def make_corrupted_text(seed: int, chars: str, replacements: str) -> str:
        return prose(seed).translate(str.maketrans(chars, replacements))

    texts = [(prose(seed), "news") for seed in range(300)]
    texts += [(make_corrupted_text(seed, ".", "#"), "spam") for seed in range(300, 400)]
    texts += [
        (make_corrupted_text(seed, "KLMNRTVSDP", "7777777777"), "spam")
        for seed in range(400, 700)
    ]
    rows = [(doc_id, text, "xx", source) for doc_id, (text, source) in enumerate(texts)]
    features_df = build_view_features(table(DOCUMENT_COLUMNS, rows))
    labels_df = table(
        LABEL_COLUMNS, [(doc_id, int(doc_id < 300)) for doc_id in range(200, 400)]
    )

    def content_view_recall(model) -> float:
        return (
            model.score(features_df).filter("doc_id >= 400").toPandas()["content_score"]
            < 0.5
        ).mean()

    cotrained_model = CoTraining(exchanges=2).fit(features_df, labels_df)
    assert (
        content_view_recall(CoTraining(exchanges=0).fit(features_df, labels_df)) < 0.1
    )
    assert content_view_recall(cotrained_model) > 0.9
    assert len(cotrained_model.lessons) == 2 and all(
        min(counts.values()) > 0 for counts in cotrained_model.lessons
    )
    assert (
        cotrained_model.score(features_df).filter("kept != (doc_id < 300)").count() < 7
    )


def test_all_confident_predictions_become_pseudo_labels(spark, table, monkeypatch):
    # Both views separate even ids from odd ids.
    feature_col = F.array_repeat(
        (F.col("id") % 2).cast("float"), cotraining.NUM_FEATURES
    )
    features_df = spark.range(8_200).select(
        F.col("id").alias("doc_id"), feature_col.alias("features")
    )
    labels_df = table(LABEL_COLUMNS, [(doc_id, doc_id % 2) for doc_id in range(200)])
    model = CoTraining(exchanges=1).fit(features_df, labels_df)
    assert model.lessons == (dict.fromkeys(VIEW_SLICES, 8_000),)

    monkeypatch.setattr(cotraining, "COLLECTED_SUMS", 1)
    two_stage_model = CoTraining(exchanges=1).fit(features_df, labels_df)
    assert two_stage_model.lessons == model.lessons
    np.testing.assert_allclose(
        two_stage_model.scorers["score"][0], model.scorers["score"][0], atol=1e-6
    )


def test_scores_all_edge_case_rows(odd_docs, table):
    features_df = build_view_features(odd_docs)
    labels_df = table(
        LABEL_COLUMNS,
        [(0, 0), (1, 0), (14, 0), (15, 1), (100, 1), (101, 1), (4, None), (None, 1)],
    )
    scores = (
        CoTraining(exchanges=1).fit(features_df, labels_df).score(features_df).collect()
    )
    assert sorted_rows(row[:1] for row in scores) == sorted_rows(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in scores)


def test_keeps_all_documents_when_a_class_is_missing(odd_docs, no_docs, table):
    labels_df = table(LABEL_COLUMNS, [(0, 0), (1, 0)])
    features_df = build_view_features(odd_docs)
    scores = CoTraining().fit(features_df, labels_df).score(features_df).collect()
    assert {(row.score, row.kept) for row in scores} == {(0.5, True)}
    assert (
        CoTraining()
        .fit(build_view_features(no_docs), labels_df)
        .score(build_view_features(no_docs))
        .isEmpty()
    )


def test_quality_scores_are_accurate_on_held_out_labels(spark, small_dir):
    labels_df = jobs.read_corpus(spark, small_dir, "labels")
    held_out_pdf = (
        jobs.quality_scores(spark, small_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        exact_auc(
            held_out_pdf.assign(
                probability=held_out_pdf["score"], target=held_out_pdf["quality"]
            )
        )
        > 0.98
    )
    assert (held_out_pdf["kept"] == held_out_pdf["quality"]).mean() == pytest.approx(
        1, abs=0.03
    )

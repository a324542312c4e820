import math
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.segments import find_maximal_segments
from holdfast.llm.toxicity import Lexicon, ToxicityModel, fit_toxicity
from tests.llm.corpus import documents, make_edge_case_rows, prose, sorted_rows

LABEL_COLUMNS = "doc_id long, toxic int"
# Made-up words used as placeholder insults in these tests.
INSULTS = ["grobnik", "snarfle", "vexmud", "blorch", "dribnob"]


def insulting(seed: int) -> str:
    rng, words = Random(seed), prose(seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def reference_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    spans = [
        (first, last, sum(scores[first:last]))
        for first, last in combinations(range(start, end + 1), 2)
    ]
    best = max(spans, key=lambda span: (span[2], span[0] - span[1]), default=(0, 0, 0))
    return (
        [
            *reference_segments(scores, start, best[0]),
            best,
            *reference_segments(scores, best[1], end),
        ]
        if best[2] > 0
        else []
    )


@pytest.fixture(scope="module")
def model(spark, table) -> ToxicityModel:
    """Fit a model on a corpus in which a third of the examples are duplicates of one toxic text."""
    texts = [
        *map(prose, range(340)),
        *map(insulting, range(340, 400)),
        *[insulting(400) + " Bystander."] * 200,
    ]
    return fit_toxicity(
        documents(spark, texts),
        table(LABEL_COLUMNS, [(doc_id, int(doc_id >= 340)) for doc_id in range(600)]),
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_recursive_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(
        scores, 0, len(scores)
    )


def test_fit_learns_insults_and_deduplicates_examples(model):
    assert {
        token for token, score in model.lexicon.log_odds.items() if score > 3
    } == set(INSULTS)
    assert "bystander" not in model.lexicon.log_odds and model.lexicon.background < 0


def test_classifies_unseen_documents(spark, model):
    docs = documents(
        spark, [*map(prose, range(1_000, 1_200)), *map(insulting, range(1_200, 1_300))]
    )
    predicted = model.score(docs).orderBy("doc_id").toPandas()["predicted"]
    assert predicted[:200].mean() <= 0.01 and predicted[200:].mean() >= 0.98


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["Grobnik, snarfle ka VEXMUD dribnob", "blorch dribnob grobnik snarfle"]
    text = f"İ 😀 {prose(1, 30_000)} {passages[0]}! {prose(2, 30_000)} {passages[1]}"
    row = model.score(documents(spark, [text])).first()
    assert row.predicted == 1
    assert [text[passage.start : passage.end] for passage in row.passages] == passages


def test_insults_separated_by_neutral_words_form_one_passage(spark, model):
    toxic_passage = f" {prose(3, 20)} ".join(INSULTS)
    text = f"{prose(1, 5_000)} {toxic_passage} {prose(2, 5_000)}"
    row = model.score(documents(spark, [text])).first()
    assert -0.1 < model.lexicon.background < 0
    assert row.predicted == 1
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        toxic_passage
    ]


def test_passage_p_values_follow_gumbel_distribution_and_combine_into_score(spark):
    model = ToxicityModel(
        Lexicon({"grobnik": 4.0}, -1.0), rate=0.01, decay=2.0, intercept=-3.0, slope=2.0
    )
    row = model.score(
        documents(spark, ["grobnik a grobnik b c d e f g grobnik"])
    ).first()
    p_values = [
        1 - math.exp(-0.01 * 10 * math.exp(-2 * (score - 1))) for score in (7, 4)
    ]
    np.testing.assert_allclose(
        row.passages, [(0, 17, 7, p_values[0]), (30, 37, 4, p_values[1])]
    )
    assert row.score == pytest.approx(
        1 / (1 + math.exp(3 - 2 * math.log1p(-np.log(p_values).sum())))
    )


def test_edge_case_rows_are_scored_and_kept_unchanged(odd_docs, model):
    scored = model.score(odd_docs).collect()
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.5 for row in scored
    )
    assert {row.score for row in scored if not row.text} == {
        min(row.score for row in scored)
    }
    assert sorted_rows(model.keep_clean(odd_docs).collect()) == sorted_rows(
        odd_docs.collect()
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(100, 1), (101, 1)], [(0, 1), (1, 0), (100, 0), (101, None), (None, 1)]],
)
def test_scores_are_zero_without_discriminative_tokens(odd_docs, table, labels):
    scores = fit_toxicity(odd_docs, table(LABEL_COLUMNS, labels)).score(odd_docs)
    assert {tuple(row) for row in scores.select("score", "predicted").collect()} == {
        (0.0, 0)
    }


def test_empty_input_returns_no_scores(no_docs, model):
    assert model.score(no_docs).isEmpty()


def test_job_predicts_held_out_labels_without_leakage(spark, small_dir, tmp_path):
    labels = jobs.read_corpus(spark, small_dir, "labels")
    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    jobs.read_corpus(spark, small_dir).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = jobs.toxicity_scores(spark, small_dir)
    assert sorted_rows(
        jobs.toxicity_scores(spark, str(tmp_path)).collect()
    ) == sorted_rows(scores.collect())
    flag_rates = (
        scores.filter("held_out")
        .join(labels, "doc_id")
        .toPandas()
        .groupby("toxic")["predicted"]
        .mean()
    )
    assert flag_rates[0] < 0.02 and flag_rates[1] > 0.6

import corpus_pipeline
from holdfast.sources.storage import materialize
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_pieces
from tests.llm.test_toxicity import LABEL_COLUMNS, insulting


def test_each_stage_drops_only_expected_documents(spark, table, tmp_path):
    clean = {doc_id: prose(doc_id) for doc_id in range(1_000, 1_300)} | {
        1_300: prose(1_300, 3_000)
    }
    toxic = {doc_id: insulting(doc_id) for doc_id in range(2_000, 2_080)}
    # Synthetic low-quality and duplicate documents.
    low_quality = {
        3_000: prose(1).upper(),
        3_001: " ".join(word + "$$$" for word in prose(2).split()),
    }
    duplicates = {4_000: clean[1_000], 4_001: clean[1_300] + " Appended."}
    texts = clean | toxic | low_quality | duplicates
    base_df = documents(spark, texts.values(), list(texts)).union(
        table(DOCUMENT_COLUMNS, make_edge_case_rows())
    )
    docs_df = with_conflicting_columns(base_df.coalesce(2))
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id in [*clean, *toxic] if doc_id % 4
    ] + [(None, 1), (100, None)]
    table(LABEL_COLUMNS, labels).write.parquet(f"{tmp_path}/labels.parquet")

    retained_ids = [*clean, 15, 100, 101, 101, None, None, -(2**63)]
    duplicate_ids = [*duplicates, 100, 2**63 - 1]
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(
        filter_stages,
        [
            [*retained_ids, *duplicate_ids, *toxic],
            retained_ids + duplicate_ids,
            retained_ids,
        ],
    ):
        filtered_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert filtered_df.dtypes == docs_df.dtypes
        assert sorted((row.doc_id for row in filtered_df.collect()), key=str) == sorted(
            expected, key=str
        ), name
        docs_df = filtered_df
    assert {
        row[:5] for row in packing_stage(spark, docs_df, str(tmp_path)).collect()
    } == set(reference_pieces(docs_df.collect()))


def test_empty_input_returns_no_sequences(spark, no_docs, table, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    table(LABEL_COLUMNS, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

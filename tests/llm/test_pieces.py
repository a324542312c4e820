"""Tests for token counting, encoding and decoding, with the sentencepiece library as the reference."""

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from holdfast.llm import chunks, jobs, piece_codec, token_counts
from holdfast.llm.piece_model import DEFAULT_MODEL, load_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

PIECE_TYPES = ModelProto.SentencePiece


def public_model() -> ModelProto:
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    )


def rescored_as_unigram() -> ModelProto:
    """Convert the public model to unigram, with synthetic small-integer scores so that sums are exact and often tie."""
    model, rng = public_model(), Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randint(2, 6) if piece.type == PIECE_TYPES.NORMAL else 0
    return model


def make_synthetic_model(
    scores: dict[str, float], model_type: int = TrainerSpec.UNIGRAM
) -> ModelProto:
    """Build a synthetic model that collapses spaces and has no byte fallback."""
    model = ModelProto(trainer_spec=TrainerSpec(model_type=model_type))
    model.pieces.add(piece="<unk>", type=PIECE_TYPES.UNKNOWN)
    model.pieces.add(piece="<s>", type=PIECE_TYPES.CONTROL)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return model


def with_compatibility_normalization(model: ModelProto) -> ModelProto:
    nfkc_model = ModelProto.FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    )
    model.normalizer_spec.precompiled_charsmap = (
        nfkc_model.normalizer_spec.precompiled_charsmap
    )
    return model


SMALL_VOCAB_SCORES = {
    "▁": -1,
    "a": -1,
    "b": -1,
    "c": -2,
    "ab": -2,
    "bc": -3,
    "aa": -2.5,
    "abc": -4,
    "▁a": -1.5,
    "▁ab": -3.5,
}
MODELS = {
    "public": public_model,
    "unigram": rescored_as_unigram,
    "small unigram": lambda: make_synthetic_model(SMALL_VOCAB_SCORES | {"xa": -1}),
    "small merges": lambda: make_synthetic_model(SMALL_VOCAB_SCORES, TrainerSpec.BPE),
    "normalising": lambda: with_compatibility_normalization(
        make_synthetic_model(SMALL_VOCAB_SCORES)
    ),
}


@pytest.fixture
def saved(tmp_path):
    def save_model(model: ModelProto) -> str:
        (tmp_path / "pieces.model").write_bytes(model.SerializeToString())
        return str(tmp_path / "pieces.model")

    return save_model


@pytest.mark.parametrize("name", MODELS)
def test_ids_counts_and_decoded_text_match_sentencepiece(spark, saved, name):
    path, rng = saved(MODELS[name]()), Random(1)
    processor = SentencePieceProcessor(model_file=path)
    fragments = [*"aaabbc x  \n▁ａ😀", "the", "ing", "...", "==", "    "]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(500)
    ]
    encoded_df = piece_codec.encode(documents(spark, texts).coalesce(1), path)
    for row in token_counts.count_tokens(
        piece_codec.decode(encoded_df, path), path
    ).collect():
        expected = processor.encode(row.text or "")
        assert (row.ids, row.n_tokens, row.decoded) == (
            expected,
            len(expected),
            processor.decode(expected),
        ), row.text
        assert "unigram" not in name or row.unigram_tokens == len(expected)


def test_score_ties_are_broken_by_longest_last_piece(saved):
    scores = {"▁": -1, "a": -1, "b": -1, "c": -1, "d": -1, "abc": -3, "cd": -2}
    path = saved(make_synthetic_model(scores))
    assert SentencePieceProcessor(model_file=path).encode("abcd", out_type=str) == [
        "▁",
        "a",
        "b",
        "cd",
    ]
    assert token_counts.PieceCounter(load_model(path))(" abcd") == (4, 4, -5.0)


def test_viterbi_score_is_max_over_all_segmentations():
    model = load_model()

    def score_segmentations(text: str) -> list[float]:
        prefixes = [
            text[:end] for end in range(1, len(text) + 1) if text[:end] in model.scores
        ]
        return (
            [
                model.scores[prefix] + suffix_score
                for prefix in prefixes
                for suffix_score in score_segmentations(text[len(prefix) :])
            ]
            if text
            else [0.0]
        )

    counter = token_counts.PieceCounter(model)
    for word in ("tokenization", "▁unbelievable", "aaaaaaaaa"):
        assert counter(word.replace("▁", " "))[2] == max(score_segmentations(word))


def test_edge_case_rows_preserve_input_columns(odd_docs):
    rows = token_counts.count_tokens(piece_codec.encode_and_verify(odd_docs)).collect()
    assert len(rows) == odd_docs.count()
    assert all(
        row.matches_native
        and row.n_tokens == len(row.ids)
        and row["_computed"] == "extra"
        for row in rows
    )
    assert [row.text for row in rows if not row.round_trips] == [
        text for text in EDGE_CASE_TEXTS if "▁" in (text or "")
    ]


def test_decode_skips_null_control_and_out_of_range_ids(table):
    word_ids = SentencePieceProcessor(model_proto=load_model().serialized).encode(
        "word"
    )
    ids_df = table(
        "ids array<int>", [(None,), ([],), ([1, *word_ids, None, -5, 99_999, 2],)]
    ).coalesce(1)
    assert [row.decoded for row in piece_codec.decode(ids_df).collect()] == [
        "",
        "",
        "word",
    ]


@pytest.mark.parametrize("name", ["public", "small merges"])
def test_batch_decoder_matches_per_row_decoding_with_invalid_utf8(saved, name):
    model = load_model(saved(MODELS[name]()))
    rng = Random(2)
    # Random token IDs, many of which are byte tokens that do not form valid UTF-8.
    id_ranges = [range(min(size, len(model.pieces) + 1)) for size in (130, 400, 99_999)]
    id_lists = [
        rng.choices(id_range, k=rng.randint(0, 6))
        for id_range in id_ranges
        for _ in range(300)
    ]
    expected = [
        text.replace("▁", " ")
        for text in piece_codec.build_decoder(model).decode_batch(id_lists)
    ]
    assert (
        piece_codec._make_batch_decoder(model)(
            pa.array(id_lists, chunks.TOKEN_IDS_TYPE)[5:]
        )
        == expected[5:]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        token_counts.count_tokens(
            piece_codec.decode(piece_codec.encode(no_docs))
        ).collect()
        == []
    )


def test_rejects_unsupported_model_type(saved):
    with pytest.raises(ValueError, match="unigram and BPE"):
        load_model(saved(make_synthetic_model(SMALL_VOCAB_SCORES, TrainerSpec.WORD)))


def test_cache_eviction_does_not_corrupt_results(monkeypatch):
    monkeypatch.setattr(chunks, "CACHE_BYTES", 100)
    cache = chunks.ChunkCache(
        load_model().may_cut(),
        lambda words: [word.upper() for word in words],
        pa.string(),
    )
    texts = pa.array(EDGE_CASE_TEXTS[1:-1])
    for start in range(len(texts)):
        batch = texts[start : start + 3]
        assert ["".join(parts) for parts in cache(batch).to_pylist()] == [
            text.upper() for text in batch.to_pylist()
        ]


def test_each_chunk_is_computed_once_across_batches():
    computed = []

    def record_and_uppercase(words: list[str]) -> list[str]:
        computed.extend(words)
        return [word.upper() for word in words]

    cache = chunks.ChunkCache(load_model().may_cut(), record_and_uppercase, pa.string())
    for texts in (
        [""],
        [" one two one"],
        ["", ""],
        [" three two", " one four"],
        [" four"],
    ):
        assert ["".join(parts) for parts in cache(pa.array(texts)).to_pylist()] == [
            text.upper() for text in texts
        ]
    assert computed == [" one", " two", " three", " four"]


def test_encoding_and_token_count_jobs_are_consistent(spark, tiny_dir):
    pieces = jobs.document_pieces(spark, tiny_dir).toPandas().sort_values("doc_id")
    counts = (
        jobs.document_token_counts(spark, tiny_dir).toPandas().sort_values("doc_id")
    )
    assert pieces["matches_native"].all() and pieces["round_trips"].all()
    assert pieces["n_tokens"].tolist() == counts["n_tokens"].tolist()

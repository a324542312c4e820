"""SentencePiece encoding and decoding implemented with the ``tokenizers`` library.

The model file is parsed once. Each task rebuilds the model's normalizer, space marker, scores and byte fallback as
a ``tokenizers`` pipeline and encodes in multithreaded batches. No shuffle is required.

The DataFrame functions preserve all input rows, including duplicates, and all input columns, except that output
columns overwrite existing columns of the same name. Texts are never truncated, and empty input produces empty output.
"""

import re
import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from holdfast.functions.columns import quoted
from holdfast.llm.chunks import make_chunked_encoder
from holdfast.llm.columns import BatchFunction, sanitize_text, with_computed_columns
from holdfast.llm.piece_model import SPACE_MARKER, PieceModel, load_model

NUM_THREADS = 2

_BYTE_PIECE_PATTERN = re.compile("<0x([0-9A-Fa-f]{2})>")


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    text_col: str = "text",
    threads: int = NUM_THREADS,
) -> DataFrame:
    """Add an ``ids`` column of token IDs, without BOS or EOS tokens. Null or empty text yields an empty array."""
    fn_factory = partial(_make_encode_fn, load_model(model_path), threads)
    return with_computed_columns(
        docs, sanitize_text(text_col), fn_factory, "ids array<int>"
    )


def decode(
    df: DataFrame, model_path: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` text column. Null arrays count as empty; null, control and out-of-range IDs are skipped."""
    token_ids = F.coalesce(
        F.col(quoted(ids_col)).cast("array<int>"), F.array().cast("array<int>")
    )
    return with_computed_columns(
        df,
        token_ids,
        partial(_make_decode_fn, load_model(model_path)),
        "decoded string",
    )


def encode_and_verify(
    docs: DataFrame,
    model_path: str | None = None,
    text_col: str = "text",
    threads: int = NUM_THREADS,
) -> DataFrame:
    """Add ``ids`` as in `encode`, plus two validation flags computed over each full text.

    ``matches_native`` is true if the sentencepiece library produces the same IDs. ``round_trips`` is true if the IDs
    decode to the original text, which fails if normalization changes the text or it contains the space marker U+2581.
    """
    fn_factory = partial(_make_verify_fn, load_model(model_path), threads)
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        fn_factory,
        "ids array<int>, matches_native boolean, round_trips boolean",
    )


def build_encoder(model: PieceModel) -> Tokenizer:
    """Build a unigram or BPE tokenizer that reproduces the model's segmentation of normalized text."""
    tokenizer = Tokenizer(
        _build_unigram_model(model) if model.is_unigram else _build_bpe_model(model)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
        SPACE_MARKER, prepend_scheme="never", split=False
    )
    return tokenizer


def _build_unigram_model(model: PieceModel) -> models.Unigram:
    """Build a unigram model whose special pieces never match literal input text.

    Control and unknown pieces are prefixed with a plain space, which never reaches the model. Byte pieces must keep
    their names for byte fallback, so they are instead scored below any alternative segmentation.
    """
    penalty_score = (min(model.scores.values()) - 1) * max(map(len, model.pieces))
    scored_pieces = [
        (piece, model.scores.get(piece, penalty_score)) for piece in model.pieces
    ]
    for index in (model.unknown_id, *model.control_ids):
        scored_pieces[index] = (f" {model.pieces[index]}", 0.0)
    return models.Unigram(scored_pieces, model.unknown_id, model.byte_fallback)


def _build_bpe_model(model: PieceModel) -> models.BPE:
    """Build a BPE model with a merge for every pair of pieces that forms another piece, ranked by the result's score.

    SentencePiece breaks ties by taking the leftmost merge. Ranking longer left parts first reproduces this, since
    the leftmost candidate is the one that earlier merges have already extended.
    """
    scores = model.scores
    splits = ((piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece)))
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
    vocabulary = {piece: index for index, piece in enumerate(model.pieces)}
    unk_token = model.pieces[model.unknown_id]
    # Disable the model's cache: each chunk reaches the model only once, so it would never be hit.
    return models.BPE(
        vocabulary,
        merges,
        cache_capacity=0,
        unk_token=unk_token,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )


def build_decoder(model: PieceModel) -> Tokenizer:
    """Build a decode-only tokenizer that concatenates pieces and bytes, strips leading markers and skips control IDs."""
    vocabulary = {
        piece: index
        for index, piece in enumerate(model.pieces)
        if index != model.unknown_id
    }
    tokenizer = Tokenizer(
        models.WordLevel(
            vocabulary | {model.unknown_surface: model.unknown_id},
            model.unknown_surface,
        )
    )
    tokenizer.add_special_tokens([model.pieces[index] for index in model.control_ids])
    max_leading_markers = (
        sys.maxsize if model.collapses_spaces else int(model.adds_leading_space)
    )
    tokenizer.decoder = decoders.Sequence(
        [
            decoders.ByteFallback(),
            decoders.Fuse(),
            decoders.Strip(SPACE_MARKER, left=max_leading_markers),
        ]
    )
    return tokenizer


def _make_batch_decoder(model: PieceModel) -> Callable[[pa.ListArray], list[str]]:
    """Return a batched version of `build_decoder` that precomputes the bytes of each piece.

    The ID ``len(model.pieces)`` is a sentinel that decodes to an empty string.
    """
    decoder = build_decoder(model)

    def id_to_bytes(token_id: int) -> bytes:
        piece = (
            "" if token_id in model.control_ids else decoder.id_to_token(token_id) or ""
        )
        byte_match = _BYTE_PIECE_PATTERN.fullmatch(piece)
        return bytes.fromhex(byte_match[1]) if byte_match else piece.encode()

    bytes_by_id = pa.array(
        map(id_to_bytes, range(len(model.pieces) + 1)), pa.large_binary()
    )

    def decode_row(content: bytes, ids: pa.ListScalar) -> str:
        try:
            text = content.decode()
        except UnicodeDecodeError:
            return decoder.decode(ids.as_py())
        if model.collapses_spaces:
            return text.lstrip(SPACE_MARKER)
        return text.removeprefix(SPACE_MARKER) if model.adds_leading_space else text

    def decode_batch(ids: pa.ListArray) -> list[str]:
        pieces = pa.ListArray.from_arrays(ids.offsets, bytes_by_id.take(ids.values))
        joined = pc.binary_join(pieces, pa.scalar(b"", bytes_by_id.type)).to_pylist()
        return [
            text.replace(SPACE_MARKER, " ") for text in map(decode_row, joined, ids)
        ]

    return decode_batch


def _make_encode_fn(model: PieceModel, threads: int) -> BatchFunction:
    normalize = model.normalizer()
    encode_batch = make_chunked_encoder(build_encoder(model), model.may_cut(), threads)
    return lambda texts: pa.StructArray.from_arrays(
        [encode_batch(normalize(texts))], ["ids"]
    )


def _make_decode_fn(model: PieceModel) -> BatchFunction:
    decode_batch = _make_batch_decoder(model)
    sentinel_id = pa.scalar(len(model.pieces), pa.int32())

    def sanitize_and_decode(ids: pa.ListArray) -> list[tuple]:
        is_valid_id = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, sentinel_id)
        )
        sanitized_ids = pc.if_else(is_valid_id, ids.values, sentinel_id).fill_null(
            sentinel_id
        )
        return [
            (text,)
            for text in decode_batch(
                pa.ListArray.from_arrays(ids.offsets, sanitized_ids)
            )
        ]

    return sanitize_and_decode


def _make_verify_fn(model: PieceModel, threads: int) -> BatchFunction:
    encode_batch = _make_encode_fn(model, threads)
    decode_batch = _make_batch_decoder(model)
    native_processor = SentencePieceProcessor(model_proto=model.serialized)

    def verify_batch(texts: pa.Array) -> pa.StructArray:
        ids = encode_batch(texts).field("ids")
        original_texts = texts.to_pylist()
        id_arrays = ids.to_numpy(zero_copy_only=False)
        matches_native = [
            np.array_equal(row_ids, native_processor.encode_as_numpy(text))
            for row_ids, text in zip(id_arrays, original_texts)
        ]
        round_trips = [
            decoded == text for decoded, text in zip(decode_batch(ids), original_texts)
        ]
        return pa.StructArray.from_arrays(
            [ids, matches_native, round_trips], ["ids", "matches_native", "round_trips"]
        )

    return verify_batch

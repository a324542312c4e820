"""Parse a SentencePiece model file into its vocabulary, scores and normalization settings."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers.normalizers import Precompiled

from holdfast.llm.chunks import build_byte_adjacency_table, read_tokenizer_file

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
# A unigram model scores an unknown character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    ``pieces`` is the full vocabulary, indexed by ID. ``scores`` covers only the pieces that can match input text,
    so it excludes control and byte pieces.
    """

    serialized: bytes
    pieces: list[str]
    scores: dict[str, float]
    control_ids: list[int]
    unknown_id: int
    unknown_surface: str
    is_unigram: bool
    byte_fallback: bool
    character_map: bytes
    collapses_spaces: bool
    adds_leading_space: bool

    def normalizer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that normalizes full texts. Both spaces and space markers are output as plain spaces."""
        char_normalizer = (
            Precompiled(self.character_map) if self.character_map else None
        )

        def normalize(texts: pa.Array) -> pa.Array:
            if char_normalizer is not None:
                texts = pa.array(
                    map(char_normalizer.normalize_str, texts.to_pylist()), texts.type
                )
            if self.collapses_spaces:
                texts = pc.utf8_ltrim(
                    pc.replace_substring_regex(texts, "  +", " "), " "
                )
                texts = pc.utf8_rtrim(texts, f" {SPACE_MARKER}")
            if self.adds_leading_space:
                texts = pc.if_else(
                    pc.equal(texts, ""),
                    texts,
                    pc.binary_replace_slice(texts, 0, 0, " "),
                )
            return pc.replace_substring(texts, SPACE_MARKER, " ")

        return normalize

    def may_cut(self) -> np.ndarray:
        """Return a mask of the byte pairs at which normalized text can be split safely.

        These pairs never occur inside a piece, a multi-byte character or a run of unknown characters.
        """
        normalized_pieces = {piece.replace(SPACE_MARKER, " ") for piece in self.scores}
        is_known_ascii = np.array(
            [
                byte < 128 and (self.byte_fallback or chr(byte) in normalized_pieces)
                for byte in range(256)
            ]
        )
        return (is_known_ascii[:, None] | is_known_ascii) & ~build_byte_adjacency_table(
            normalized_pieces
        )


def load_model(path: str | None = None) -> PieceModel:
    """Parse a model file, defaulting to `DEFAULT_MODEL` in ``TOKENIZER_DIR``.

    Raises ``ValueError`` for word and character models, trailing space markers, and user-defined or unused pieces.
    """
    serialized = read_tokenizer_file(path, DEFAULT_MODEL)
    proto = ModelProto.FromString(serialized)
    trainer_spec = proto.trainer_spec
    normalizer_spec = proto.normalizer_spec
    piece_types = ModelProto.SentencePiece
    if trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("Only unigram and BPE models are supported.")
    if (
        trainer_spec.treat_whitespace_as_suffix
        or not normalizer_spec.escape_whitespaces
    ):
        raise ValueError(
            "Only models that mark a space at the start of a piece are supported."
        )
    if any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in proto.pieces
    ):
        raise ValueError("Models with user-defined or unused pieces are not supported.")
    return PieceModel(
        serialized=serialized,
        pieces=[piece.piece for piece in proto.pieces],
        scores={
            piece.piece: piece.score
            for piece in proto.pieces
            if piece.type == piece_types.NORMAL
        },
        control_ids=[
            index
            for index, piece in enumerate(proto.pieces)
            if piece.type == piece_types.CONTROL
        ],
        unknown_id=[piece.type for piece in proto.pieces].index(piece_types.UNKNOWN),
        unknown_surface=trainer_spec.unk_surface,
        is_unigram=trainer_spec.model_type == TrainerSpec.UNIGRAM,
        byte_fallback=trainer_spec.byte_fallback,
        character_map=normalizer_spec.precompiled_charsmap,
        collapses_spaces=normalizer_spec.remove_extra_whitespaces,
        adds_leading_space=normalizer_spec.add_dummy_prefix,
    )

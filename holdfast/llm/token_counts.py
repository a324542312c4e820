"""SentencePiece token counting without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text, ordered by end position and then longest first. A
Viterbi pass over the matches tracks only the best score and piece count of each prefix, so it needs no lattice or
backpointers.
"""

import math
from functools import lru_cache, partial
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.chunks import ChunkCache
from holdfast.llm.columns import BatchFunction, sanitize_text, with_computed_columns
from holdfast.llm.piece_model import (
    SPACE_MARKER,
    UNKNOWN_PENALTY,
    PieceModel,
    load_model,
)

PAIR_CACHE_SIZE = 1 << 18
_COUNTS_TYPE = pa.struct(
    {
        "n_tokens": pa.int32(),
        "unigram_tokens": pa.int32(),
        "unigram_score": pa.float64(),
    }
)

# (index of the last character, (piece, length, score, number of token IDs))
Match = tuple[int, tuple[str, int, float, int]]


def count_tokens(
    docs: DataFrame, model_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, plus the ``unigram_tokens`` and ``unigram_score`` of the best-scoring segmentation.

    At every position, ties go to the segmentation with the longest last piece, as in the unigram tokenizers. Scores
    are summed in double precision, as in the tokenizers library. With byte fallback, an unknown character counts as
    one token per UTF-8 byte. Otherwise, consecutive unknown characters count as a single token.

    ``n_tokens`` is the number of token IDs the model's own tokenizer produces. For a unigram model it equals
    ``unigram_tokens``. BPE scores are merge ranks, and maximizing their sum does not give the BPE segmentation, so
    BPE models use a second pass over the same matches that applies the merge rule.

    Null and empty texts have a count of 0, and long texts are not truncated. All input rows (including duplicates)
    and columns are preserved, except that existing columns named like an output are overwritten. No shuffle is needed.
    """
    count_fn_factory = partial(_make_count_fn, load_model(model_path))
    return with_computed_columns(
        docs,
        sanitize_text(text),
        count_fn_factory,
        "n_tokens long, unigram_tokens long, unigram_score double",
    )


def _make_count_fn(model: PieceModel) -> BatchFunction:
    counter = PieceCounter(model)
    normalize = model.normalizer()
    cache = ChunkCache(
        model.may_cut(), lambda chunks: list(map(counter, chunks)), _COUNTS_TYPE
    )

    def count_batch(texts: pa.Array) -> pa.StructArray:
        chunk_counts = cache(normalize(texts))
        text_indices = chunk_counts.value_parent_indices().to_numpy()
        sums = [
            np.bincount(text_indices, field.to_numpy(), len(texts))
            for field in chunk_counts.values.flatten()
        ]
        return pa.StructArray.from_arrays(sums, _COUNTS_TYPE.names)

    return count_batch


class PieceCounter:
    """Count the tokens in normalized text.

    A match with 0 token IDs is an unknown character. Consecutive matches of this kind count as a single token.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._scores = {
            piece.replace(SPACE_MARKER, " "): score
            for piece, score in model.scores.items()
        }
        self._alphabet = {piece for piece in self._scores if len(piece) == 1}
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._stay_apart = lru_cache(PAIR_CACHE_SIZE)(self._merge_into_themselves)
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(piece, (piece, len(piece), score, 1))
        self._automaton.make_automaton()

    def __call__(self, text: str) -> tuple[int, int, float]:
        matches = self._matches(text)
        count, score = self._best_segmentation(matches, len(text))
        return (
            count if self._model.is_unigram else self._merged_count(matches, len(text)),
            count,
            score,
        )

    def _matches(self, text: str) -> list[Match]:
        matches = list(self._automaton.iter(text))
        if not self._alphabet.issuperset(text):
            matches += [
                (
                    index,
                    (
                        character,
                        1,
                        self._unknown_score,
                        len(character.encode()) if self._model.byte_fallback else 0,
                    ),
                )
                for index, character in enumerate(text)
                if character not in self._alphabet
            ]
            matches.sort(key=itemgetter(0))
        return matches

    @staticmethod
    def _best_segmentation(matches: list[Match], text_length: int) -> tuple[int, float]:
        """Return the token count and score of the Viterbi segmentation.

        Prefixes are indexed by their last character, so the extra entry at index -1 represents the empty prefix.
        """
        best_scores = [-math.inf] * text_length + [0.0]
        counts = [0] * (text_length + 1)
        in_unknown_run = [False] * (text_length + 1)
        for end, (_, length, score, num_ids) in matches:
            prev_end = end - length
            if (candidate_score := best_scores[prev_end] + score) > best_scores[end]:
                best_scores[end] = candidate_score
                counts[end] = counts[prev_end] + (
                    num_ids or not in_unknown_run[prev_end]
                )
                in_unknown_run[end] = not num_ids
        return counts[text_length - 1], best_scores[text_length - 1]

    def _merged_count(self, matches: list[Match], text_length: int) -> int:
        """Return the token count of the BPE segmentation.

        A segmentation is the BPE result if and only if each adjacent pair of pieces is the BPE result of its own
        text, so exactly one match is valid for each prefix.
        """
        last_pieces = [""] * (text_length + 1)
        counts = [0] * (text_length + 1)
        in_unknown_run = [False] * (text_length + 1)
        is_valid_pair = self._stay_apart
        for end, (piece, length, _, num_ids) in matches:
            prev_end = end - length
            if not last_pieces[end] and (
                length == 1 or is_valid_pair(last_pieces[prev_end], piece)
            ):
                last_pieces[end] = piece
                counts[end] = counts[prev_end] + (
                    num_ids or not in_unknown_run[prev_end]
                )
                in_unknown_run[end] = not num_ids
        return counts[text_length - 1]

    def _merge_into_themselves(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding ``left + right`` reproduces the same pieces.

        Merges are applied highest score first, with ties going to the leftmost pair.
        """
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])

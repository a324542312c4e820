"""Pack documents into training sequences using power-of-two decomposition.

For example, a 2,600-token document is split into sequences of 1,024, 1,024, 512, 32 and 8 tokens. Sequences never
cross document boundaries and are never padded. They are bucketed by length, and batches with equal token counts
are drawn from each bucket (Pouransari et al., "Dataset Decomposition", 2024).
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from holdfast.functions.columns import quoted
from holdfast.llm.chunks import (
    build_byte_adjacency_table,
    make_chunked_encoder,
    read_tokenizer_file,
)
from holdfast.llm.columns import BatchFunction, sanitize_text, with_computed_columns
from holdfast.llm.numbering import with_shuffled_index

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_LENGTH = 1024
BATCH_TOKENS = 1 << 19
MAX_WHITESPACE_CODE_POINT = ord("\N{IDEOGRAPHIC SPACE}")


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = MAX_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Build tokenized training sequences by applying `decompose_documents`, then `bucket`."""
    return bucket(decompose_documents(docs, tokenizer_path, max_length, end_id))


def decompose_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = MAX_LENGTH,
    end_id: int = 0,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of power-of-two length, longest first.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (serialized as little-endian uint32).
    ``tokenizer_path`` points to a ``tokenizers`` file and defaults to `DEFAULT_TOKENIZER` in ``TOKENIZER_DIR``.

    A null or empty text yields a single piece containing ``end_id``; long texts are never truncated. Each row is
    treated as a document, even if its key is null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}.")
    definition = read_tokenizer_file(tokenizer_path, DEFAULT_TOKENIZER).decode()
    texts_df = docs.select(
        F.col(quoted(key)).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    schema = (
        "doc_tokens long, pieces array<struct<start: long, length: long, ids: binary>>"
    )
    decomposed_df = with_computed_columns(
        texts_df,
        F.col("text"),
        partial(_make_decompose_fn, definition, max_length, end_id),
        schema,
    )
    return decomposed_df.select(
        "doc_id", "doc_tokens", F.inline_outer("pieces")
    ).select("doc_id", "start", "length", "doc_tokens", "ids")


def bucket(
    pieces_df: DataFrame, batch_tokens: int = BATCH_TOKENS, seed: int = 0
) -> DataFrame:
    """Bucket the output of `decompose_documents` by length and randomly assign each bucket's sequences to batches.

    Each piece becomes one sequence. Adds ``sequence_id`` (zero-based across all buckets, longest first), ``offset``
    (the piece's offset in its sequence, always 0), and ``position`` and ``batch`` (both relative to the bucket).
    Every batch except the last in a bucket holds as many sequences as fit in ``batch_tokens``, with a minimum of
    one. The order is deterministic for a given input and seed.
    """
    indexed_df = with_shuffled_index(
        pieces_df,
        "length",
        [F.col("doc_id"), F.col("start"), F.col("doc_tokens")],
        "position",
        seed,
    )
    # The unpartitioned window is safe: there is one row per power of two, so at most 63.
    bucket_offset = F.sum("count").over(Window.orderBy(F.desc("length"))) - F.col(
        "count"
    )
    offsets_df = (
        indexed_df.groupBy("length")
        .count()
        .select("length", bucket_offset.alias("sequence_id"))
    )
    columns = [quoted(name) for name in indexed_df.drop("sequence_id").columns]
    return (
        indexed_df.select(*columns)
        .join(F.broadcast(offsets_df), "length")
        .select(
            *columns, (F.col("sequence_id") + F.col("position")).alias("sequence_id")
        )
        .withColumn("offset", F.lit(0).cast("long"))
        .withColumn(
            "batch", F.expr(f"position div greatest({batch_tokens} div length, 1)")
        )
    )


def split_into_powers_of_two(
    num_tokens: int, max_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and length of each piece of a document with ``num_tokens`` tokens."""
    start = 0
    while start < num_tokens:
        length = min(max_length, 1 << ((num_tokens - start).bit_length() - 1))
        yield start, length
        start += length


def _make_decompose_fn(definition: str, max_length: int, end_id: int) -> BatchFunction:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = make_chunked_encoder(
        tokenizer, _build_word_boundary_table(tokenizer), threads=1
    )

    def decompose_ids(text_ids: np.ndarray) -> tuple:
        ids = np.append(text_ids, end_id).astype("<u4")
        spans = split_into_powers_of_two(len(ids), max_length)
        return len(ids), [
            (start, length, ids[start : start + length].tobytes())
            for start, length in spans
        ]

    return lambda texts: [
        decompose_ids(ids) for ids in encode(texts).to_numpy(zero_copy_only=False)
    ]


def _build_word_boundary_table(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the byte pairs that a plain byte-level tokenizer always splits, regardless of context.

    Boundaries occur at the start of a whitespace run and at punctuation that follows a letter. For other
    tokenizers the mask is all false, so texts are encoded without chunking.
    """
    is_boundary = np.zeros((256, 256), bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    is_context_sensitive = any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    )
    if (
        is_plain_byte_level
        and tokenizer.normalizer is None
        and not is_context_sensitive
    ):
        whitespace_end_bytes = {
            character.encode()[-1]
            for character in map(chr, range(MAX_WHITESPACE_CODE_POINT + 1))
            if character.isspace()
        }
        is_boundary[
            np.ix_(sorted(set(range(256)) - whitespace_end_bytes), list(b" \n"))
        ] = True
        is_boundary[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
    return is_boundary & ~build_byte_adjacency_table(
        token.content for token in added_tokens
    )

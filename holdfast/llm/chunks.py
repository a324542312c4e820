"""Cached tokenization that avoids re-encoding repeated words within a task.

Texts are split into chunks at byte boundaries that no token can span, so a text's tokens are the concatenation of
its chunks' tokens. Most chunks are common words, whose results are looked up with Arrow rather than recomputed.
"""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHE_BYTES = 16 << 20
CHUNK_BATCH_SIZE = 4096
TOKEN_IDS_TYPE = pa.list_(pa.int32())


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` in the ``TOKENIZER_DIR`` directory if no path is given."""
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


def build_byte_adjacency_table(tokens: Iterable[str]) -> np.ndarray:
    """Return a 256x256 boolean table marking the byte pairs that are adjacent in at least one token."""
    pairs = {
        pair for token in map(str.encode, tokens) for pair in zip(token, token[1:])
    }
    table = np.zeros((256, 256), bool)
    for left, right in pairs:
        table[left, right] = True
    return table


class ChunkCache:
    """Splits texts where ``can_split[left byte, right byte]`` is true and caches ``compute`` results per chunk."""

    def __init__(
        self,
        can_split: np.ndarray,
        compute: Callable[[list[str]], list],
        result_type: pa.DataType,
    ):
        self._may_cut = can_split.ravel()
        self._compute = compute
        self._known = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the ordered list of chunk results for each text."""
        if self._known.nbytes > CACHE_BYTES:
            # Evict the newer half: chunks are stored in first-seen order, so the common ones are in the older half.
            self._known, self._results = (
                self._known[: len(self._known) // 2],
                self._results[: len(self._known) // 2],
            )
        chunks, list_offsets = self._split(texts)
        encoded = chunks.dictionary_encode()
        cache_indices = self._remember(encoded.dictionary)
        return pa.ListArray.from_arrays(
            list_offsets, self._results.take(cache_indices).take(encoded.indices)
        )

    def _remember(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Compute and store the cache misses, then return the cache index of each of ``distinct_chunks``."""
        # Build the hash table on the batch and probe it with the cache, so its size is bounded by the batch.
        batch_indices = pc.index_in(self._known, value_set=distinct_chunks)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        is_miss = cache_indices < 0
        misses = distinct_chunks.filter(is_miss)
        cache_indices[is_miss] = len(self._known) + np.arange(len(misses))
        new_results = [
            pa.array(
                self._compute(misses[start : start + CHUNK_BATCH_SIZE].to_pylist()),
                self._results.type,
            )
            for start in range(0, len(misses), CHUNK_BATCH_SIZE)
        ]
        self._known = pa.concat_arrays([self._known, misses])
        self._results = pa.concat_arrays([self._results, *new_results])
        return cache_indices

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        texts = texts.cast(pa.large_string())
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        text_offsets = offsets - offsets[0]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )
        return chunks, np.searchsorted(chunk_offsets, text_offsets).astype(np.int32)


def make_chunked_encoder(
    tokenizer: Tokenizer, can_split: np.ndarray, threads: int
) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts to token IDs. Uncached chunks are batch-encoded on ``threads`` threads.

    The tokenizers library sizes its thread pool once per process, so only a worker's first setting takes effect.
    """
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))

    def encode_chunks(chunks: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                chunks, add_special_tokens=False
            )
        ]

    cache = ChunkCache(can_split, encode_chunks, TOKEN_IDS_TYPE)

    def encode(texts: pa.Array) -> pa.ListArray:
        per_text = cache(texts)
        per_chunk = per_text.values
        return pa.ListArray.from_arrays(
            per_chunk.offsets.take(per_text.offsets), per_chunk.values
        )

    return encode

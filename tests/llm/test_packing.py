import os
import zlib
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from holdfast.llm import jobs, packing
from tests.llm.corpus import documents, make_edge_case_rows, prose, sorted_rows


def tokenizer_path(name: str = packing.DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, tokenizer_name: str = packing.DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text, *_ in rows:
        ids, start = tokenizer.encode(text or "", add_special_tokens=False).ids + [0], 0
        for length in [1024] * (len(ids) // 1024) + [
            2**bit for bit in range(9, -1, -1) if len(ids) >> bit & 1
        ]:
            yield doc_id, start, length, len(ids), np.array(
                ids[start : start + length], "<u4"
            ).tobytes()
            start += length


def test_piece_lengths_follow_binary_decomposition():
    assert list(packing.split_into_powers_of_two(2_600, 1_024)) == [
        (0, 1024),
        (1024, 1024),
        (2048, 512),
        (2560, 32),
        (2592, 8),
    ]


def test_packs_edge_case_rows_without_losing_tokens(odd_docs):
    sequences = packing.pack(odd_docs).orderBy("sequence_id").collect()
    assert sorted_rows(row[:5] for row in sequences) == sorted_rows(
        reference_pieces(make_edge_case_rows())
    )
    assert [(row.sequence_id, row.offset) for row in sequences] == [
        (i, 0) for i in range(len(sequences))
    ]
    assert [row.length for row in sequences] == sorted(
        (row.length for row in sequences), reverse=True
    )


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_splitting_into_words_preserves_token_ids(spark, name):
    rng = Random(0)
    fragments = [*"ab1 \n\t'.,<|>é  　\x85", "'s", "'ll", "  ", "the", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(2_000)
    ]
    pieces_df = packing.decompose_documents(
        documents(spark, texts).coalesce(1), tokenizer_path(name)
    )
    assert sorted_rows(pieces_df.collect()) == sorted_rows(
        reference_pieces(enumerate(texts), name)
    )


def test_batches_are_full_and_independent_of_partitioning(
    spark, as_if_large, configure
):
    pieces_df = packing.decompose_documents(
        documents(spark, [prose(seed, seed) for seed in range(200)]).coalesce(2),
        max_length=64,
    )
    sequences = (
        packing.bucket(pieces_df, batch_tokens=128)
        .toPandas()
        .sort_values("sequence_id", ignore_index=True)
    )
    for _, bucket in sequences.groupby("length"):
        assert bucket["position"].tolist() == list(range(len(bucket)))
        assert (bucket.groupby("batch")["length"].sum().iloc[:-1] == 128).all()
    configure("spark.sql.shuffle.partitions", "3")
    repartitioned = packing.bucket(
        pieces_df.repartition(5), batch_tokens=128
    ).toPandas()
    assert repartitioned.sort_values("sequence_id", ignore_index=True).equals(sequences)


def test_empty_input_returns_no_sequences_and_invalid_max_length_raises(no_docs):
    assert packing.pack(no_docs).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(no_docs, max_length=1_000)


def test_manifest_contains_checksum_of_every_piece(spark, tiny_dir):
    expected = [
        (doc_id, start, length, zlib.crc32(ids), num_tokens)
        for doc_id, start, length, num_tokens, ids in reference_pieces(
            jobs.read_corpus(spark, tiny_dir).collect()
        )
    ]
    assert sorted(
        row[:5] for row in jobs.packing_manifest(spark, tiny_dir).collect()
    ) == sorted(expected)

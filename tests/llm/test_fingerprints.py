import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from holdfast.llm.fingerprints import (
    signature_to_hex,
    estimate_jaccard,
    compute_weighted_minhash,
)
from tests.llm.corpus import documents, make_edge_case_rows, prose


def hash_int(value: int, num_bytes: int = 8, seed: int = 42) -> int:
    return xxhash.xxh64_intdigest(value.to_bytes(num_bytes, "little"), seed)


def plain_signature(text: str, samples: int = 64) -> list[int]:
    """Compute a reference signature with Ioffe's published algorithm, using the operator's random numbers and no pruning."""

    def draw_sample(word: str, weight: int, sample_index: int) -> tuple[float, int]:
        bits = hash_int(
            xxhash.xxh64_intdigest(word.encode(), 42)
            ^ hash_int(sample_index, 4, hash_int(0, 4))
        )
        u1, u2, u3, u4 = (
            (uint32 + 0.5) / 2**32
            for uint64 in (bits, hash_int(bits))
            for uint32 in divmod(uint64, 2**32)
        )
        r, c = -math.log(u1 * u2), -math.log(u3 * u4)
        beta = -math.log(u1) / r
        level = math.floor(math.log(weight) / r + beta)
        return (
            c / (math.exp(r * (level - beta)) * math.exp(r)),
            hash_int(level, 8, hash_int(bits)) % 2**16,
        )

    weights = Counter(text.lower().split())
    return [
        min(draw_sample(word, weight, i) for word, weight in weights.items())[1]
        for i in range(samples)
    ]


def test_early_pruning_does_not_change_signatures(spark):
    texts = [
        "one",
        "Echo " * 5_000 + "once",
        *[prose(num_words, num_words) for num_words in (10, 300, 20_000)],
    ]
    actual = dict(compute_weighted_minhash(documents(spark, texts)).collect())
    assert actual == dict(enumerate(map(plain_signature, texts)))


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([9, 1], [1, 9]),
        ([40, 3, 1], [10, 3, 0]),
        ([2], [3]),
        ([5, 0], [0, 5]),
    ],
)
def test_collision_rate_matches_weighted_jaccard_similarity(spark, left, right):
    texts = [
        " ".join(
            f"w{pair_id}_{word_id}"
            for word_id, weight in enumerate(weights)
            for _ in range(weight)
        )
        for pair_id in range(200)
        for weights in (left, right)
    ]
    signatures_df = compute_weighted_minhash(documents(spark, texts))
    collision_rate = estimate_jaccard(F.min("signature"), F.max("signature")).alias(
        "rate"
    )
    pairs_df = signatures_df.groupBy(F.expr("doc_id div 2")).agg(collision_rate)
    similarity = sum(map(min, left, right)) / sum(map(max, left, right))
    # With 12,800 samples, the tolerance is more than three standard errors.
    assert pairs_df.agg(F.avg("rate")).first()[0] == pytest.approx(
        similarity, abs=0.015
    )


def test_edge_case_rows_get_one_signature_per_doc_id(odd_docs):
    rows = (
        compute_weighted_minhash(odd_docs)
        .select("doc_id", signature_to_hex("signature"))
        .collect()
    )
    signatures = dict(rows)
    assert len(rows) == len(signatures) and set(signatures) == {
        doc_id for doc_id, *_ in make_edge_case_rows()
    }
    assert (
        signatures[0]
        == signatures[1]
        == signatures[2]
        == signatures[3]
        != signatures[4]
    )
    assert signatures[100] == "".join(
        f"{code:04x}" for code in plain_signature(prose(100))
    )
    union = Counter(prose(101).lower().split()) | Counter(prose(102).lower().split())
    assert signatures[101] == "".join(
        f"{code:04x}" for code in plain_signature(" ".join(union.elements()))
    )


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(odd_docs, no_docs):
    plan = (
        compute_weighted_minhash(odd_docs.repartition("doc_id"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan and plan.count("Exchange") == 1
    assert compute_weighted_minhash(no_docs).isEmpty()

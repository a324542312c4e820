import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from holdfast.llm import anchors, components, jobs, simhash
from tests.llm.corpus import documents, make_edge_case_rows, prose, sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_component_roots(edges) -> dict[int, int]:
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in component_by_node.items()
        if node != min(component)
    }


def find_close_pairs(fingerprints, max_distance: int):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def flip_bits(value: int, bits) -> int:
    return value ^ sum(1 << bit for bit in bits)


def test_assigns_fingerprint_and_component_to_edge_case_rows(odd_docs):
    rows = [
        (doc_id, signed(reference_fingerprint(text)))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in rows
                    if other_fingerprint == fingerprint and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in rows
    ]
    actual_df = simhash.find_near_duplicate_groups(odd_docs).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert sorted_rows(actual_df.collect()) == sorted_rows(expected)


def test_bit_set_in_exactly_half_of_shingles_is_zero():
    first_hash, second_hash = (
        xxhash.xxh64_intdigest(shingle, 42) for shingle in (b"a b c d", b"b c d e")
    )
    assert simhash.simhash(b"A b\tc\n d E") == signed(first_hash & second_hash)


def test_anchors_match_codewords_within_hamming_radius(table):
    replicas = anchors.replicate_to_anchors(
        table("fingerprint long", [(signed(0xDEADBEEF12345678),)]), 4
    ).collect()
    for half, word, radius in ((0, 0x12345678, 3), (1, 0x5EADBEEF, 2)):
        hamming_ball = [
            flip_bits(word, bits)
            for num_bits in range(radius + 1)
            for bits in combinations(range(31), num_bits)
        ]
        codewords = [
            neighbor
            for neighbor in hamming_ball
            if not np.bitwise_xor.reduce(
                [bit + 1 for bit in range(31) if neighbor >> bit & 1]
            )
        ]
        actual = [
            (row.anchor % 2**31, row.resident)
            for row in replicas
            if row.anchor >> 31 == half
        ]
        assert sorted(actual) == sorted(
            [(codewords[0], True), *[(anchor, False) for anchor in codewords]]
        )


@pytest.mark.parametrize("distance", [0, 1, 4, 5])
def test_spanning_edges_yield_same_components_as_all_pairs(table, distance):
    rng = Random(distance)
    fingerprints = {0, 1 << 63, 2**64 - 1}
    for low_flips in range(7):
        for high_flips in range(7 - low_flips):
            for base in [rng.getrandbits(64) for _ in range(8)]:
                bits = rng.sample(range(32), low_flips) + rng.sample(
                    range(32, 64), high_flips
                )
                fingerprints |= {base, flip_bits(base, bits)}
    fingerprints = list(map(signed, fingerprints))
    edges = anchors.find_spanning_edges(
        table("fingerprint long", zip(fingerprints)), distance
    ).collect()
    assert reference_component_roots(edges) == reference_component_roots(
        find_close_pairs(fingerprints, distance)
    )


def test_skewed_anchors_are_tiled_without_losing_edges(table, as_if_large):
    rng = Random(0)
    # All fingerprints share the low half and each pair differs in three high bits, so only the skewed anchor can connect them.
    bases = [rng.getrandbits(31) << 32 for _ in range(150)]
    fingerprints = list(
        {
            value
            for base in bases
            for value in (base, flip_bits(base, rng.sample(range(32, 63), 3)))
        }
    )
    fingerprints_df = table("fingerprint long", zip(fingerprints))
    tiles_df = anchors._assign_tiles(
        anchors.replicate_to_anchors(fingerprints_df, 4),
        anchors._find_skewed_anchors(fingerprints_df, 4, 50),
    )
    assert (
        tiles_df.groupBy("tile", "resident").count().groupBy().max("count").first()[0]
        < 80
    )
    assert reference_component_roots(
        anchors.find_spanning_edges(fingerprints_df, 4, tile_rows=50).collect()
    ) == reference_component_roots(find_close_pairs(fingerprints, 4))


def test_clique_yields_far_fewer_edges_than_pairs(table):
    clique = [flip_bits(0, bits) for bits in combinations(range(40), 2)]
    edges = anchors.find_spanning_edges(
        table("fingerprint long", zip(clique)), 4
    ).collect()
    assert len(edges) < 8 * len(clique)
    assert reference_component_roots(edges) == dict.fromkeys(set(clique) - {3}, 3)


def test_connected_components_handles_long_path_star_and_self_loops(table, as_if_large):
    path = Random(0).sample(range(-200, 200), 400)
    edges = [
        *zip(path, path[1:]),
        *[(5_000, leaf) for leaf in range(1_000, 1_500)],
        (9_000, 9_000),
        (5_000, 1_000),
    ]
    assert dict(
        components.connected_components(table("a long, b long", edges)).collect()
    ) == reference_component_roots(edges)


def test_star_contraction_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 64)
    edges = np.random.default_rng(0).integers(0, 900, (2, 600))
    batches = list(components.contract_to_stars(np.hsplit(edges, 30)))
    assert max(map(len, batches)) <= 84
    star_edges = [edge.values() for batch in batches for edge in batch.to_pylist()]
    assert reference_component_roots(star_edges) == reference_component_roots(
        edges.T.tolist()
    )


def test_deduplication_keeps_lowest_doc_id_per_group(spark, as_if_large):
    original = prose(1, 3_000)
    texts = [
        original + " Appended.",
        original,
        original.replace("a", "A"),
        prose(2),
        *[prose(3)] * 200,
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, texts, [7, 9, 8, 1, *range(300, 100, -1)])
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 7, 101]


def test_deduplication_keeps_one_full_row_per_group_with_null_and_duplicate_keys(
    odd_docs,
):
    first_row_by_fingerprint = {}
    for row in sorted(
        odd_docs.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0)
    ):
        first_row_by_fingerprint.setdefault(
            simhash.simhash((row.text or "").encode()), row
        )
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert sorted_rows(deduplicated_df.collect()) == sorted_rows(
        first_row_by_fingerprint.values()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.drop_near_duplicates(no_docs).isEmpty()


def test_near_duplicate_job_matches_brute_force(spark, tiny_dir):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in jobs.read_corpus(spark, tiny_dir).collect()
    }
    pairs = combinations(fingerprints, 2)
    roots = reference_component_roots(
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    actual = jobs.near_duplicate_components(spark, tiny_dir).collect()
    assert sorted(row[:3] for row in actual) == [
        (doc_id, f"{fingerprint:016x}", roots.get(doc_id, doc_id))
        for doc_id, fingerprint in sorted(fingerprints.items())
    ]

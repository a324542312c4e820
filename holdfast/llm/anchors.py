"""Hamming-distance similarity join over 64-bit fingerprints, using the anchor-points algorithm.

The anchors are the codewords of a covering code. Each fingerprint is assigned to its nearest anchor as a resident
(the build side of the join) and replicated to every anchor within the covering radius plus the threshold as a probe,
so every close pair shares an anchor (Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using
MapReduce", 2014).

A code over all 64 bits would need thousands of probes per fingerprint. Instead, each half is covered separately by
the perfect Hamming code of length 31 and radius 1: two fingerprints within 4 bits are within 2 on the first half or
within 1 on the second. This takes about 172 probes per fingerprint across 2^27 anchors, with no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import constant
from holdfast.llm.components import EDGE_SCHEMA, contract_to_stars
from holdfast.operators.joins import join_lookup
from holdfast.sources.storage import materialize

CHECK_BITS = 5
CODE_LENGTH = 2**CHECK_BITS - 1
COVERING_RADIUS = 1
MAX_DISTANCE = 7
ROWS_PER_TILE = 1 << 17
SAMPLES_PER_TILE = 64
PAIR_BATCH_SIZE = 1 << 20


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int = ROWS_PER_TILE
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``max_distance`` bits.

    ``fingerprints_df`` must have a long column ``fingerprint`` with no duplicates. Each task contracts its pairs
    to stars, so the edge count is linear in the size of a near-duplicate cluster. To mitigate skew, an anchor with
    more than about ``tile_rows`` residents or probes is split into a grid of tiles spread across tasks.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}.")
    tiled_df = _assign_tiles(
        replicate_to_anchors(fingerprints_df, max_distance),
        _find_skewed_anchors(fingerprints_df, max_distance, tile_rows),
    )
    partitioned_df = tiled_df.repartition("tile").sortWithinPartitions("tile")
    return partitioned_df.mapInArrow(
        partial(_find_tile_edges, max_distance), EDGE_SCHEMA
    )


def replicate_to_anchors(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return ``fingerprint``, ``anchor`` and ``resident``, with one row per resident assignment and one per probe."""
    thresholds = [
        threshold
        for threshold in (max_distance // 2, (max_distance - 1) // 2)
        if threshold >= 0
    ]
    replication_specs = [
        (half, is_resident, COVERING_RADIUS + (0 if is_resident else threshold))
        for half, threshold in enumerate(thresholds)
        for is_resident in (True, False)
    ]

    def replicate(half: int, is_resident: bool, radius: int) -> DataFrame:
        word = F.shiftright("fingerprint", 32 * half).bitwiseAND(2**CODE_LENGTH - 1)
        flips = F.explode(
            F.get(constant(_flip_masks_by_syndrome(radius)), _syndrome(word))
        ).alias("flips")
        anchor = word.bitwiseXOR(F.col("flips")) + (half << CODE_LENGTH)
        exploded_df = fingerprints_df.select("fingerprint", flips)
        return exploded_df.select(
            "fingerprint", anchor.alias("anchor"), F.lit(is_resident).alias("resident")
        )

    return reduce(DataFrame.union, [replicate(*spec) for spec in replication_specs])


def _syndrome(word: Column) -> Column:
    """Return the Hamming syndrome: the XOR of the 1-based positions of the set bits. It is 0 for codewords."""
    parity_masks = [
        sum(1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> check & 1)
        for check in range(CHECK_BITS)
    ]
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << check)
        for check, mask in enumerate(parity_masks)
    )


def _flip_masks_by_syndrome(radius: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks of at most ``radius`` bits that map such a word to an anchor."""
    masks = [[] for _ in range(2**CHECK_BITS)]
    for num_bits in range(radius + 1):
        for positions in combinations(range(1, CODE_LENGTH + 1), num_bits):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << (position - 1) for position in positions)
            )
    return masks


def _find_skewed_anchors(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return the grid dimensions of each skewed anchor. Row counts are sampled, which only affects load balancing."""
    stride = max(1, tile_rows // SAMPLES_PER_TILE)
    sample_df = replicate_to_anchors(
        fingerprints_df.filter(F.pmod(F.hash("fingerprint"), stride) == 0), max_distance
    )

    def estimate_splits(condition: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(condition) * stride / tile_rows), F.lit(1))

    grids_df = sample_df.groupBy("anchor").agg(
        estimate_splits(F.col("resident")).alias("grid_rows"),
        estimate_splits(~F.col("resident")).alias("grid_columns"),
    )
    return materialize(grids_df.filter("grid_rows * grid_columns > 1"))


def _assign_tiles(anchored_df: DataFrame, grids_df: DataFrame) -> DataFrame:
    """Replicate residents across one grid row and probes across one column, so each pair shares exactly one tile."""
    height, width = (
        F.coalesce(name, F.lit(1)) for name in ("grid_rows", "grid_columns")
    )
    copy_indices = F.sequence(
        F.lit(0), F.when(F.col("resident"), width).otherwise(height) - 1
    )
    replicated_df = join_lookup(
        anchored_df, grids_df, ["anchor"], ["fingerprint"]
    ).withColumn("copy", F.explode(copy_indices))
    salt = F.xxhash64("fingerprint")
    copy_index = F.col("copy")
    cell = F.when(
        F.col("resident"), F.pmod(salt, height) * width + copy_index
    ).otherwise(copy_index * width + F.pmod(salt, width))
    return replicated_df.select(
        (F.shiftleft(cell, 32) + F.col("anchor")).alias("tile"),
        "resident",
        "fingerprint",
    )


def _find_tile_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return contract_to_stars(
        pairs
        for batch in _rebatch_by_tile(batches)
        for pairs in _find_close_pairs(batch, max_distance)
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by tile so that no tile spans two batches."""
    pending = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        if last_tile_start := np.searchsorted(tiles, tiles[-1]):
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)


def _find_close_pairs(batch: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield the pairs within ``max_distance`` by comparing each probe with its tile's residents on all 64 bits."""
    tiles, is_resident, fingerprints = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    residents = fingerprints[is_resident]
    probes = fingerprints[~is_resident]
    tile_starts, tile_ends = (
        np.searchsorted(tiles[is_resident], tiles[~is_resident], side)
        for side in ("left", "right")
    )
    candidate_counts = tile_ends - tile_starts
    slice_starts = np.flatnonzero(
        np.diff(np.cumsum(candidate_counts) // PAIR_BATCH_SIZE, prepend=-1)
    )
    for start, stop in pairwise([*slice_starts, len(probes)]):
        counts = candidate_counts[start:stop]
        left = np.repeat(probes[start:stop], counts)
        right = residents[
            np.repeat(tile_ends[start:stop] - np.cumsum(counts), counts)
            + np.arange(len(left))
        ]
        distance = np.bitwise_count((left ^ right).view(np.uint64))
        is_close = (distance > 0) & (distance <= max_distance)
        yield np.stack([left[is_close], right[is_close]])

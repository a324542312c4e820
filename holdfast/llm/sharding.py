"""Partition documents with a k-d tree into shards of equal byte size that co-locate similar metadata.

Each node is split along its widest dimension at the byte-weighted median until every leaf is a single shard. All
nodes on a level are split together. Medians are exact and are found by iteratively refining histograms over a narrow
table with a few numbers per document, so the documents are never sorted or shuffled. Only the tree is collected and
broadcast: one row per internal node, which is fewer than the number of shards.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType

from holdfast.functions.columns import quoted
from holdfast.llm.columns import unique_column_name
from holdfast.llm.numbering import with_shuffled_index
from holdfast.sources.storage import materialize
from holdfast.sources.tables import create_local_table

DIMENSIONS = ("lang", "source", "n_chars")
TARGET_SHARD_BYTES = 256 << 20
HISTOGRAM_BINS = 4096
# Bit layout of a document's coordinate on one dimension, from high to low: scaled value, text hash, key hash.
VALUE_BITS, TEXT_BITS, KEY_BITS = 22, 16, 24


@dataclass(frozen=True)
class KdTree:
    """A k-d tree that maps documents to shards.

    A node's ID is the ID of its first shard. ``places`` computes a document's coordinates, and ``levels`` holds the
    splits at each depth as (node, axis, inclusive upper bound of the left child, right child) tuples.
    """

    shards: int
    places: Column
    levels: list[list[tuple[int, int, int, int]]]

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the ``shard`` column without repartitioning the documents."""
        coordinates_col = unique_column_name(docs, "places")
        assigned_df = docs.withColumn(coordinates_col, self.places).withColumn(
            "shard", F.lit(0)
        )
        for splits in self.levels:
            assigned_df = _apply_splits(assigned_df, coordinates_col, splits)
        return assigned_df.drop(coordinates_col)


def stored_size_bytes(text_col: str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one byte for its separator."""
    return (
        F.coalesce(
            F.octet_length(F.col(quoted(text_col)).cast("string")), F.lit(0)
        ).cast("long")
        + 1
    )


def build_kd_tree(
    docs: DataFrame,
    target_bytes: int = TARGET_SHARD_BYTES,
    shards: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
    key: str = "doc_id",
    text_col: str = "text",
) -> KdTree:
    """Build a k-d tree with about ``target_bytes`` per leaf or, if ``shards`` is given, that many equally sized leaves.

    Numeric, date and timestamp columns are ordered by value and other columns by hash; null, NaN and infinite values
    sort first. A dimension's width is the fraction of its global range that a node spans, and the first dimension
    is chosen if several are equally wide. Equal values are ordered by text hash and then key hash, so every split is
    balanced to within half a document regardless of skew in values or texts. Identical texts are separated only
    when a split falls among them.

    Null and empty texts count as 1 byte. Duplicate rows are all counted and go to the same shard. Documents are never
    split, so very large documents or too few documents can leave shards empty. Empty input produces a tree that
    assigns everything to shard 0.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "Sharding needs a dimension, a positive target size and a positive number of shards."
        )
    values = F.array(*[_value(docs, name) for name in dimensions])
    tie_breaker = _tie_breaker(key, text_col)
    features_df = materialize(
        docs.select(
            stored_size_bytes(text_col).alias("size"),
            values.alias("values"),
            tie_breaker.alias("tie"),
        )
    )
    axes = [F.col("values")[axis] for axis in range(len(dimensions))]
    total_bytes, *ranges = features_df.agg(
        F.sum("size"), *[F.array(F.min(axis), F.max(axis)) for axis in axes]
    ).first()
    shards = shards or max(1, math.ceil((total_bytes or 0) / target_bytes))

    points_df = features_df.select(
        "size",
        _compute_coordinates(F.col("values"), F.col("tie"), ranges).alias("places"),
    )
    points_df = points_df.withColumn("shard", F.lit(0))
    levels, leaf_counts = [], {0: shards} if total_bytes and shards > 1 else {}
    while leaf_counts:
        if levels:
            points_df = materialize(_apply_splits(points_df, "places", levels[-1]))
        levels.append(_split_nodes(points_df, leaf_counts, len(dimensions)))
        children = [
            child
            for node, _, _, right in levels[-1]
            for child in (
                (node, right - node),
                (right, node + leaf_counts[node] - right),
            )
        ]
        leaf_counts = {
            node: num_leaves for node, num_leaves in children if num_leaves > 1
        }
    return KdTree(shards, _compute_coordinates(values, tie_breaker, ranges), levels)


def with_shard_positions(
    assigned_df: DataFrame, id_cols: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``slot``, a zero-based position within each shard, in a pseudorandom order set by ``id_cols`` and ``seed``."""
    return with_shuffled_index(
        assigned_df, "shard", [F.col(quoted(name)) for name in id_cols], "slot", seed
    )


def write_shards(
    docs: DataFrame, tree: KdTree, path: str, key: str = "doc_id", seed: int = 0
) -> None:
    """Write one Parquet file per shard to a new directory, with documents in `with_shard_positions` order."""
    partitioned_df = tree.assign(docs).repartitionById(tree.shards, "shard")
    sorted_df = partitioned_df.sortWithinPartitions(
        "shard", F.xxhash64(F.lit(seed), quoted(key)), quoted(key)
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _value(docs: DataFrame, name: str) -> Column:
    column = F.col(quoted(name))
    data_type = docs.schema[name].dataType
    if isinstance(data_type, NumericType | TimestampType | DateType):
        numeric_value = (
            F.unix_date(column) if isinstance(data_type, DateType) else column
        ).cast("double")
        return F.when(F.abs(numeric_value) < math.inf, numeric_value)
    return F.when(column.isNotNull(), F.xxhash64(column).cast("double"))


def _tie_breaker(key: str, text_col: str) -> Column:
    text_hash = F.xxhash64(quoted(text_col))
    key_hash = F.xxhash64(quoted(key), quoted(text_col))
    return F.shiftleft(F.pmod(text_hash, 1 << TEXT_BITS), KEY_BITS) + F.pmod(
        key_hash, 1 << KEY_BITS
    )


def _compute_coordinates(
    values: Column, tie_breaker: Column, ranges: Sequence[Sequence[float | None]]
) -> Column:
    def to_coordinate(value: Column, low: float, high: float) -> Column:
        normalized = F.greatest(
            F.lit(0.0), F.least(F.lit(1.0), (value - low) / (high - low or 1.0))
        )
        quantized = F.when(value.isNull(), 0).otherwise(
            1 + F.floor(normalized * ((1 << VALUE_BITS) - 2))
        )
        return F.shiftleft(quantized, TEXT_BITS + KEY_BITS) + tie_breaker

    return F.array(
        *[
            to_coordinate(values[axis], low or 0.0, high or 0.0)
            for axis, (low, high) in enumerate(ranges)
        ]
    )


def _apply_splits(
    df: DataFrame, coordinates_col: str, splits: Sequence[tuple[int, int, int, int]]
) -> DataFrame:
    """Reassign rows whose coordinate exceeds their node's split threshold to the right child."""
    split_col = unique_column_name(df, "cut")
    splits_df = create_local_table(
        df.sparkSession, splits, "node int, axis int, last long, right int"
    )
    split = F.col(split_col)
    joined_df = df.join(
        F.broadcast(splits_df.select(F.struct("*").alias(split_col))),
        F.col("shard") == split["node"],
        "left",
    )
    exceeds_threshold = F.get(coordinates_col, split["axis"]) > split["last"]
    return joined_df.withColumn(
        "shard", F.when(exceeds_threshold, split["right"]).otherwise(F.col("shard"))
    ).drop(split_col)


def _split_nodes(
    points_df: DataFrame, leaf_counts: dict[int, int], num_axes: int
) -> list[tuple[int, int, int, int]]:
    """Compute a split for each non-empty node in ``leaf_counts``.

    If a node has an odd number of leaves, its bytes are divided in proportion to each child's leaf count.
    """
    quantized_values = [
        F.shiftright(F.col("places")[axis], TEXT_BITS + KEY_BITS)
        for axis in range(num_axes)
    ]
    extents_df = points_df.groupBy("shard").agg(
        F.sum("size"),
        F.array(*[F.max(value) - F.min(value) for value in quantized_values]),
    )
    search_ranges = [
        (
            node,
            widths.index(max(widths)),
            0,
            1 << (VALUE_BITS + TEXT_BITS + KEY_BITS),
            size * (num_leaves // 2) // num_leaves,
        )
        for node, size, widths in extents_df.collect()
        if (num_leaves := leaf_counts.get(node))
    ]
    splits = []
    while search_ranges:
        narrowed_ranges = _narrow_search_ranges(points_df, search_ranges)
        search_ranges = []
        for node, axis, low, high, target_offset, size in narrowed_ranges:
            if low < high:
                search_ranges.append((node, axis, low, high, target_offset))
            else:
                splits.append(
                    (
                        node,
                        axis,
                        low if 2 * target_offset >= size else low - 1,
                        node + leaf_counts[node] // 2,
                    )
                )
    return sorted(splits)


def _narrow_search_ranges(
    points_df: DataFrame, search_ranges: Sequence[tuple[int, int, int, int, int]]
) -> list[tuple]:
    """For each node, find the histogram bin between ``low`` and ``high`` that contains byte offset ``wanted``."""
    ranges_df = create_local_table(
        points_df.sparkSession,
        search_ranges,
        "shard int, axis int, low long, high long, wanted long",
    )
    histogram_df = (
        points_df.join(F.broadcast(ranges_df), "shard")
        .withColumn("place", F.get("places", F.col("axis")))
        .filter(F.col("place").between(F.col("low"), F.col("high")))
        .withColumn(
            "bin", F.expr(f"(place - low) div ((high - low) div {HISTOGRAM_BINS} + 1)")
        )
        .groupBy("shard", "axis", "wanted", "bin")
        .agg(
            F.min("place").alias("low"),
            F.max("place").alias("high"),
            F.sum("size").alias("size"),
        )
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("shard").orderBy("bin")
    ) - F.col("size")
    offsets_df = histogram_df.select(
        "shard",
        "axis",
        "low",
        "high",
        (F.col("wanted") - preceding_bytes).alias("wanted"),
        "size",
    )
    return offsets_df.filter("wanted >= 0 AND wanted < size").collect()

"""Seeded splits, folds and samples of exact size.

Rows are ordered by a hash of their key, so results do not depend on the order or partitioning of the
input. ``randomSplit`` and ``sampleBy`` guarantee neither that nor exact sizes.
"""

import random
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import constant, quoted
from holdfast.functions.numeric import SEED, indicator, seeded_hash
from holdfast.operators.ordering import with_rank
from holdfast.sources.tables import create_local_table

SPLITS = ("train", "dev", "test")
_BUCKET_BITS = 16


class StratifiedShuffle:
    """A seeded random ordering of the rows in each class, which can be divided into splits of exact sizes.

    Two passes over a narrow projection find the split boundaries: one counts rows per hash bucket, the
    other sorts only the buckets that contain a boundary. Each row is then assigned by comparing its hash
    with the boundaries, so the full table is never shuffled. Keys must be unique, and labels must be
    non-null and have low cardinality.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        label: str | None,
        purpose: str,
        seed: int = SEED,
    ):
        key_hash = seeded_hash(key, purpose, seed)
        self._label = F.col(label) if label else F.lit(0)
        self._place = F.struct(key_hash.alias("draw"), F.col(key).alias("key"))
        bucket = F.shiftright(key_hash, 64 - _BUCKET_BITS)
        self._rows = rows.select(
            self._label.alias("label"),
            bucket.alias("bucket"),
            self._place.alias("place"),
        )
        # Collects at most 2^16 rows per class to the driver.
        counts_pdf = (
            self._rows.groupBy("label", "bucket")
            .count()
            .toArrow()
            .sort_by("bucket")
            .to_pandas()
        )
        self._buckets = dict(
            list(counts_pdf.astype({"label": object}).groupby("label"))
        )
        self.class_sizes = {
            name: int(class_pdf["count"].sum())
            for name, class_pdf in self._buckets.items()
        }

    def part(self, split_sizes: Mapping[object, Sequence[int]]) -> Column:
        """Return each row's zero-based split index, given the split sizes for each class."""
        boundaries = {
            name: list(accumulate(split_sizes[name][:-1])) for name in self.class_sizes
        }
        split_idx = F.lit(0)
        for (name, position), (key_hash, key) in self.rows_at(boundaries).items():
            start = F.struct(
                F.lit(key_hash).cast("long").alias("draw"), F.lit(key).alias("key")
            )
            split_idx += indicator(
                (self._label == name) & (self._place >= start)
            ) * boundaries[name].count(position)
        return split_idx

    def rows_at(self, positions: Mapping[object, Sequence[int]]) -> dict[tuple, tuple]:
        """Map ``(class, position)`` to the row's ``(hash, key)``, for a few zero-based positions per class."""
        locations = {}
        for name, class_positions in positions.items():
            buckets = self._buckets[name]["bucket"].to_numpy()
            counts = self._buckets[name]["count"].to_numpy()
            ends = counts.cumsum()
            for position, idx in zip(
                class_positions, ends.searchsorted(class_positions, side="right")
            ):
                if idx < len(ends):
                    locations[name, position] = (
                        name,
                        int(buckets[idx]),
                        int(position - ends[idx] + counts[idx]),
                    )
        if not locations:
            return {}
        bucket_offset = (
            F.row_number().over(Window.partitionBy("label", "bucket").orderBy("place"))
            - 1
        )
        matched_df = (
            self._rows.filter(
                F.col("bucket").isin([bucket for _, bucket, _ in locations.values()])
            )
            .select("label", "bucket", bucket_offset.alias("number"), "place")
            .filter(
                F.array_contains(
                    constant([pair for _, *pair in locations.values()]),
                    F.array("bucket", "number"),
                )
            )
        )
        sort_keys = {row[:3]: tuple(row.place) for row in matched_df.collect()}
        return {
            class_and_position: sort_keys[location]
            for class_and_position, location in locations.items()
        }


def allocate_by_class(total: int, class_sizes: Mapping) -> dict:
    """Allocate ``total`` across classes by the largest remainder method. Ties go to the larger label, such as churn."""
    population = sum(class_sizes.values())
    if not population:
        return dict.fromkeys(class_sizes, 0)
    quotas = {name: total * size // population for name, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes,
        key=lambda name: (total * class_sizes[name] % population, name),
        reverse=True,
    )
    for name in by_remainder[: total - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def with_split(
    rows: DataFrame,
    key: str,
    label: str,
    holdout_fraction: Fraction = Fraction(1, 5),
    test_fraction: Fraction = Fraction(1, 4),
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column (train, dev or test), stratified by ``label``.

    ``holdout_fraction`` of the rows are held out from training, and ``test_fraction`` of those form the test set.
    """
    shuffle = StratifiedShuffle(rows, key, label, "split", seed)
    sizes = shuffle.class_sizes
    holdout = allocate_by_class(ceil(sum(sizes.values()) * holdout_fraction), sizes)
    test = allocate_by_class(ceil(sum(holdout.values()) * test_fraction), holdout)
    idx = shuffle.part(
        {
            name: [sizes[name] - holdout[name], holdout[name] - test[name], test[name]]
            for name in sizes
        }
    )
    return rows.withColumn("split", F.lit(list(SPLITS))[idx])


def fold_number(
    rows: DataFrame,
    key: str,
    label: str,
    num_folds: int = 5,
    purpose: str = "folds",
    seed: int = SEED,
) -> Column:
    """Return each row's zero-based stratified fold index. Within a class, fold sizes differ by at most one."""
    shuffle = StratifiedShuffle(rows, key, label, purpose, seed)
    return shuffle.part(
        {
            name: [(size + fold) // num_folds for fold in range(num_folds)]
            for name, size in shuffle.class_sizes.items()
        }
    )


def holdout_mask(
    rows: DataFrame, key: str, fraction: Fraction, seed: int = SEED
) -> Column:
    """Return a mask that is true for exactly ``floor(fraction * n)`` rows, to hold values out from an imputer."""
    shuffle = StratifiedShuffle(rows, key, None, "hidden", seed)
    sizes = {
        name: [int(size * fraction), size - int(size * fraction)]
        for name, size in shuffle.class_sizes.items()
    }
    return shuffle.part(sizes) == 0


def sample_by_class(
    rows: DataFrame, key: str, label: str, size: int, seed: int = SEED
) -> DataFrame:
    """Return a stratified sample of ``size`` distinct rows (all if fewer), numbered in ``draw`` by descending label."""
    shuffle = StratifiedShuffle(rows, key, label, "sample", seed)
    sizes = shuffle.class_sizes
    quotas = allocate_by_class(min(size, sum(sizes.values())), sizes)
    sample_df = rows.filter(
        shuffle.part(
            {name: [quotas[name], sizes[name] - quotas[name]] for name in sizes}
        )
        == 0
    )
    return with_rank(
        sample_df, [], [F.desc(label), seeded_hash(key, "sample", seed), key], "draw"
    )


def sample_rows(
    rows: DataFrame, key: str, size: int, purpose: str = "rows", seed: int = SEED
) -> DataFrame:
    """Return a small random sample without replacement, or all rows if there are fewer than ``size``."""
    return rows.orderBy(seeded_hash(key, purpose, seed), key).limit(size)


def sample_with_replacement(
    rows: DataFrame, key: str, size: int, seed: int = SEED
) -> DataFrame:
    """Return ``size`` independent uniform draws, numbered from 1 in ``draw``. An empty input returns no rows."""
    rng = random.Random(seed)
    shuffle = StratifiedShuffle(rows, key, None, "draws", seed)
    positions = {
        name: [rng.randrange(count) for _ in range(size)]
        for name, count in shuffle.class_sizes.items()
    }
    sort_keys = shuffle.rows_at(positions)
    keys = [
        sort_keys[name, position][1]
        for name, class_positions in positions.items()
        for position in class_positions
    ]
    schema = f"draw int, {quoted(key)} {rows.schema[key].dataType.simpleString()}"
    sampled_keys_df = create_local_table(rows.sparkSession, enumerate(keys, 1), schema)
    return rows.join(F.broadcast(sampled_keys_df), key).select("draw", *rows.columns)

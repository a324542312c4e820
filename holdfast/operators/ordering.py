"""Ranks and running totals within groups of any size.

A window partitioned by a model name or a class sends the whole group through one task. These operators
range-partition the rows instead. Each partition is processed independently and then offset by the group's
totals from the preceding partitions. There is at most one offset row per group and partition. The offsets
are broadcast if they fit the size limit, so the rows are shuffled only once, by the range partitioning.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnLike, as_column
from holdfast.kernels.running import accumulate
from holdfast.operators.joins import fits_broadcast, join_lookup
from holdfast.sources.storage import checkpoint, materialize

_RANGE_PARTITION_KEYS = ["_slice", "_group"]


def _range_partition(
    rows: DataFrame, groups: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Range-partition and sort the rows. Checkpointing ensures both consumers see the same sampled boundaries."""
    ordered = rows.repartitionByRange(*groups, *order).sortWithinPartitions(
        *groups, *order
    )
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
        "_group": F.struct(*groups) if groups else F.lit(0),
    }
    return checkpoint(ordered.withColumns(position_cols))


def _partition_windows():
    window = Window.partitionBy("_group").orderBy("_slice")
    return (
        window.rowsBetween(Window.unboundedPreceding, -1),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )


def with_rank(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[ColumnLike],
    name: str = "rank",
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. ``size`` names an optional column for the group's row count."""
    partitioned = _range_partition(rows, groups, order)
    preceding_window, group_window = _partition_windows()
    offsets = (
        partitioned.groupBy(*_RANGE_PARTITION_KEYS)
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            *_RANGE_PARTITION_KEYS,
            (
                F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0))
                - F.col("_first")
                + 1
            ).alias("_shift"),
            F.sum("_rows").over(group_window).alias("_size"),
        )
    )
    rank_cols = [
        (F.col("_place") + F.col("_shift")).alias(name),
        *([F.col("_size").alias(size)] if size else []),
    ]
    return join_lookup(partitioned, offsets, _RANGE_PARTITION_KEYS, ["_place"]).select(
        *rows.columns, *rank_cols
    )


def with_running_aggregates(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[ColumnLike],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add the running aggregate ``<column>_so_far`` (current row included) and group aggregate ``<column>_overall``.

    Columns in ``sums`` are summed as longs or doubles and must not contain nulls. Columns in ``maxima``
    get a running maximum and must not contain NaN. ``order`` must be unique within a group, so aggregate
    any ties first.
    """
    partitioned = _range_partition(rows, groups, order)
    preceding_window, group_window = _partition_windows()
    aggregates = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    partition_totals = partitioned.groupBy(*_RANGE_PARTITION_KEYS).agg(
        F.min("_place").alias("_first"),
        *[aggregate(name).alias(name) for name, aggregate in aggregates.items()],
    )
    offsets = materialize(
        partition_totals.select(
            *_RANGE_PARTITION_KEYS,
            "_first",
            *[
                aggregate(name).over(preceding_window).alias(f"_{name}_before")
                for name, aggregate in aggregates.items()
            ],
            *[
                aggregate(name).over(group_window).alias(f"{name}_overall")
                for name, aggregate in aggregates.items()
            ],
        )
    )
    if fits_broadcast(offsets):
        joined = partitioned.join(F.broadcast(offsets), _RANGE_PARTITION_KEYS)
    else:
        # Too many offsets to broadcast implies many small groups, which hash partitioning distributes evenly.
        joined = (
            partitioned.join(offsets, _RANGE_PARTITION_KEYS)
            .repartition(*_RANGE_PARTITION_KEYS)
            .sortWithinPartitions("_place")
        )

    def apply_offset(name: str) -> Column:
        """Return the row's value, combined with the offset on a group's first row in each partition."""
        offset = F.when(F.col("_place") == F.col("_first"), F.col(f"_{name}_before"))
        return (
            F.col(name) + F.coalesce(offset, F.lit(0))
            if name in sums
            else F.greatest(name, offset)
        )

    seed_cols = [apply_offset(name).alias(f"{name}_so_far") for name in aggregates]
    seeded = joined.select(
        *rows.columns, *seed_cols, *[f"{name}_overall" for name in aggregates], "_first"
    )
    sum_cols, max_cols = (
        [f"{name}_so_far" for name in names] for names in (sums, maxima)
    )
    accumulate_partition = partial(
        accumulate, run="_first", sums=sum_cols, maxima=max_cols
    )
    return seeded.mapInArrow(accumulate_partition, seeded.schema).drop("_first")


def top_k(rows: DataFrame, k: int, score: ColumnLike, tie_break: str) -> DataFrame:
    """Return the ``k`` highest-scoring rows. Each task emits only its local top ``k``."""
    return rows.orderBy(as_column(score).desc_nulls_last(), tie_break).limit(k)


def report_rank(
    score: ColumnLike, name: str, within: Sequence[str] = (), places: int | None = None
) -> Column:
    """Rank by descending score, nulls last, then by name. ``places`` rounds scores so near-equal ones tie.

    This is a plain window function, meant for reports with one row per column, model or threshold. Use
    `with_rank` for anything that grows with the data.
    """
    score = as_column(score) if places is None else F.round(score, places)
    return F.row_number().over(
        Window.partitionBy(*within).orderBy(score.desc_nulls_last(), name)
    )

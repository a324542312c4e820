"""Assign row numbers within large groups in a pseudo-random order that is independent of partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import quoted
from holdfast.llm.columns import unique_column_name
from holdfast.operators.joins import join_lookup
from holdfast.sources.storage import materialize

BUCKETS_PER_PARTITION = 16


def with_shuffled_index(
    df: DataFrame,
    group_col: str,
    id_cols: Sequence[Column],
    output_col: str,
    seed: int = 0,
) -> DataFrame:
    """Add a contiguous zero-based index within each group, ordered by a seeded hash of ``id_cols``.

    The leading bits of the hash split each group into evenly sized buckets, which are numbered independently and then
    offset by the total size of the preceding buckets. Unlike range partitioning, this needs no sampling pass, so
    ``df`` is computed only once. ``group_col`` must not contain nulls.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_hash = F.xxhash64(F.lit(seed), *id_cols)
    bucket_col = unique_column_name(df, "slice")
    offset_col = unique_column_name(df, "before")
    bucketed_df = df.withColumn(
        bucket_col,
        F.shiftright(
            row_hash, 64 - (BUCKETS_PER_PARTITION * num_partitions).bit_length()
        ),
    )
    bucket_window = Window.partitionBy(group_col, bucket_col).orderBy(
        row_hash, *id_cols
    )
    numbered_df = materialize(
        bucketed_df.withColumn(output_col, F.row_number().over(bucket_window) - 1)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    )
    offsets_df = (
        numbered_df.groupBy(group_col, bucket_col)
        .count()
        .select(
            group_col, bucket_col, (cumulative_count - F.col("count")).alias(offset_col)
        )
    )
    indexed_df = join_lookup(
        numbered_df, offsets_df, [group_col, bucket_col], [output_col]
    ).withColumn(output_col, F.col(output_col) + F.col(offset_col))
    return indexed_df.select(
        *[quoted(column) for column in numbered_df.columns if column != bucket_col]
    )

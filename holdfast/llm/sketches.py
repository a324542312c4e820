"""Mergeable quantile sketches stored as DataFrames.

A sketch counts values in logarithmically spaced buckets (Masson, Rim and Lee, "DDSketch", 2019). Merging sums the
counts, so it is exact: quantiles do not depend on partitioning or input order, and sketches of earlier batches can be
persisted and merged with new ones.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
_BUCKET_RATIO = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_quantile_sketch(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return a sketch of finite, non-negative values, with columns ``group_cols``, ``bucket`` and ``count``.

    Zeros are counted in the null bucket. Null values are ignored.
    """
    bucket = F.ceil(F.log(value_col) / math.log(_BUCKET_RATIO)).alias("bucket")
    return df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, bucket).count()


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches into one per group by summing their bucket counts."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and one quantile column per entry in ``probabilities``.

    Each quantile is the value at zero-based rank floor(probability * (count - 1)), accurate to within
    `RELATIVE_ERROR`. The window functions run over buckets, of which there are 230 per order of magnitude.
    """
    window = Window.partitionBy(*group_cols)
    cumulative_df = sketches.withColumns(
        {
            "up_to": F.sum("count").over(window.orderBy(F.asc_nulls_first("bucket"))),
            "total": F.sum("count").over(window),
        }
    )
    bucket_value = F.coalesce(
        F.pow(F.lit(_BUCKET_RATIO), "bucket") * (2 / (_BUCKET_RATIO + 1)), F.lit(0.0)
    )
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("count").alias("count"),
        *[
            F.min(
                F.when(
                    F.col("up_to") > probability * (F.col("total") - 1), bucket_value
                )
            ).alias(name)
            for name, probability in probabilities.items()
        ],
    )

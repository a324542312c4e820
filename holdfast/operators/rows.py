"""Column selection, reshaping, deduplication and partitioning helpers."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from holdfast.functions.columns import as_double, constant, quoted
from holdfast.functions.numeric import nan_to_null
from holdfast.sources.tables import require_columns

# The overhead of launching a task and merging its result is roughly the cost of processing this many rows.
TASK_COST_IN_ROWS = 1_000


def numeric_columns(df: DataFrame, subset: Sequence[str] | None = None) -> list[str]:
    names = df.columns if subset is None else subset
    return [name for name in names if isinstance(df.schema[name].dataType, NumericType)]


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (FloatType, DoubleType))


def known(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, so that missing values have a single representation."""
    return nan_to_null(name) if is_floating(df, name) else F.col(name)


def drop_columns(df: DataFrame, names: Sequence[str], strict: bool = True) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, an unknown column raises an error unless ``strict`` is False."""
    if strict:
        require_columns(df, names)
    return df.drop(*names)


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "measure",
    value: str = "value",
    as_type: str | None = None,
) -> DataFrame:
    """Unpivot ``columns`` to long format, so that a single aggregation covers any number of columns."""

    def build_value_column(column: str) -> Column:
        sql_expr = as_double(column) if is_floating(df, column) else quoted(column)
        return F.expr(
            f"{f'CAST({sql_expr} AS {as_type})' if as_type else sql_expr} AS {quoted(column)}"
        )

    return df.unpivot(
        list(keep), [build_value_column(column) for column in columns], name, value
    )


def fill_missing_names(
    df: DataFrame, column: str, names: Sequence[str], defaults: Mapping[str, object]
) -> DataFrame:
    """Reindex a report keyed by ``column`` to one row per entry of ``names``, filling nulls from ``defaults``."""
    names_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(constant(names)).alias(column)
    )
    return names_df.join(F.broadcast(df), column, "left").fillna(dict(defaults))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Partial aggregation prevents hot keys from causing skew."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    payload = F.struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_func(payload, F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint to use every core before expensive per-row work.

    Inputs that already have enough partitions are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def default_partition_count(row_count: int) -> int:
    """Return the partition count for an iterative fit at which total task overhead equals one task's runtime.

    Seeded fits depend on their partitioning, so this must never depend on the cluster configuration.
    """
    return max(1, math.ceil(math.sqrt(row_count / TASK_COST_IN_ROWS)))


def repartition_deterministically(
    df: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Partition and sort by key alone. Seeded MLlib fits are reproducible only with an identical data layout."""
    return df.repartition(num_partitions, key).sortWithinPartitions(key)

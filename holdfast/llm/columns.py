"""Helpers for adding columns computed in Python from whole texts, using Arrow slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from holdfast.functions.columns import quoted

TARGET_SLICE_SIZE = 4 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "2m"

BatchFunction = Callable[[pa.Array], pa.StructArray | Sequence[tuple]]


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(quoted(name)).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    make_batch_fn: Callable[[], BatchFunction],
    schema_ddl: str,
) -> DataFrame:
    """Add the ``schema_ddl`` columns computed from ``input_col``, replacing existing columns with the same names.

    Each task calls ``make_batch_fn`` once and applies the result to slices of about `TARGET_SLICE_SIZE` bytes or
    list items. Values are never split, so an oversized value starts a new slice.

    With long texts, Spark's default batches use hundreds of megabytes of off-heap memory per core, so
    `ARROW_BATCH_BYTES_KEY` is lowered unless the session already sets it.
    """
    conf = df.sparkSession.conf
    conf.set(ARROW_BATCH_BYTES_KEY, conf.get(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES))
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for result in map(batch_fn, _iter_slices(batch)):
                yield (
                    result.cast(arrow_type)
                    if isinstance(result, pa.Array)
                    else pa.array(result, arrow_type)
                )
            pa.default_memory_pool().release_unused()

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF in filters on its fields.
    compute_udf = F.arrow_udf(compute, schema).asNondeterministic()
    struct_col = unique_column_name(df, "computed")
    new_columns = {name: F.col(struct_col)[name] for name in schema.names}
    return (
        df.withColumn(struct_col, compute_udf(input_col))
        .withColumns(new_columns)
        .drop(struct_col)
    )


def apply_row_filter(
    df: DataFrame, input_cols: Sequence[str], keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows that pass the ``keep`` filter, unchanged. It can read ``input_cols`` and add temporary columns."""
    struct_col = unique_column_name(df, "row")
    return keep(
        df.select(*map(quoted, input_cols), F.struct("*").alias(struct_col))
    ).select(f"{struct_col}.*")


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // TARGET_SLICE_SIZE
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (values[start:end] for start, end in pairwise([*starts, len(values)]))

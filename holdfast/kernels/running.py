"""Cumulative sums and maxima over pre-sorted rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def accumulate(
    batches: Iterator[pa.RecordBatch],
    run: str,
    sums: Sequence[str],
    maxima: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Replace columns with their cumulative sums or maxima per ``run``. Rows must be sorted by ``run`` ascending."""
    carry = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carry, batch])
        run_ids = rows[run].to_numpy()
        cumulative = {
            name: pa.array(
                pd.Series(rows[name].to_numpy()).groupby(run_ids).cumsum().to_numpy()
            )
            for name in sums
        }
        cumulative |= {name: _cumulative_max(rows[name], run_ids) for name in maxima}
        result = pa.record_batch(
            [cumulative.get(name, rows[name]) for name in rows.schema.names],
            rows.schema,
        )
        yield result[len(carry) :]
        carry = [result[-1:]]


def _cumulative_max(values: pa.Array, run_ids: np.ndarray) -> pa.Array:
    """Return the cumulative maximum within each run. Structs compare field by field, and nulls sort first."""
    sort_keys = pa.table({"run": run_ids, "value": values})
    while any(map(pa.types.is_struct, sort_keys.schema.types)):
        sort_keys = sort_keys.flatten()
    order = pc.sort_indices(
        sort_keys,
        [(name, "ascending") for name in sort_keys.column_names],
        null_placement="at_start",
    )
    ranks = np.argsort(order.to_numpy())
    return values.take(order.take(np.maximum.accumulate(ranks)))

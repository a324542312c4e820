"""Running jobs and DuckDB over a data folder, and comparing tables regardless of row order."""

import math
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.session import run_concurrently
from holdfast.telecom.schema import KEY, TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET enable_progress_bar = false")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Rows ordered by their exact values first, so that rounding in a float cannot reorder them."""
    floats = [pa.types.is_floating(kind) for kind in table.schema.types]
    columns = [
        [v.timestamp() if isinstance(v, datetime) else v for v in column.to_pylist()]
        for column in table.columns
    ]

    def order(row: tuple) -> list:
        cells = sorted(zip(floats, row), key=lambda cell: cell[0])
        return [
            (value is not None, value if value is not None else 0) for _, value in cells
        ]

    return sorted(zip(*columns), key=order)


def _agree(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def _normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _normalized_schema(actual) == _normalized_schema(
        expected
    ), f"columns {_normalized_schema(actual)} differ from {_normalized_schema(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    differing = [
        pair
        for pair in zip(_sorted_rows(actual), _sorted_rows(expected))
        if not all(map(_agree, *pair))
    ]
    assert (
        not differing
    ), f"{len(differing)} rows differ, the first being {differing[0]}"


def run_jobs(
    spark: SparkSession, data_dir: str, jobs: Iterable[Callable]
) -> dict[str, pd.DataFrame]:
    """The results of independent jobs by name. Small jobs mostly wait, so they are run side by side."""

    def run(job: Callable) -> tuple[str, pd.DataFrame]:
        return job.__name__, job(spark, data_dir).toPandas()

    return dict(run_concurrently(spark, [partial(run, job) for job in jobs]))


def collect_by_customer(rows: DataFrame) -> pd.DataFrame:
    return rows.toPandas().set_index(KEY).sort_index()


def exact_auc(scored: pd.DataFrame) -> float | None:
    """The rank-sum form of the AUC of ``probability`` against ``target``."""
    churned = scored["target"] == 1
    churners = churned.sum()
    stayers = (~churned).sum()
    if not churners or not stayers:
        return None
    return (
        scored["probability"].rank()[churned].sum() - churners * (churners + 1) / 2
    ) / (churners * stayers)

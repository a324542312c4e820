"""Atomic, versioned outputs.

An output is a directory of numbered versions. A version becomes visible only once its empty commit marker
exists, so a job that fails partway leaves the previous version current. Nothing is renamed, overwritten or
deleted, which also makes this safe on object stores.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from holdfast.session import run_concurrently
from holdfast.sources import storage

COMMIT_MARKER = "_PUBLISHED"


def list_published(spark: SparkSession, root: str) -> dict[int, str]:
    """Map each committed version number under ``root`` to its directory, in ascending order."""
    paths = [
        marker.removesuffix(f"/{COMMIT_MARKER}")
        for marker in storage.glob(spark, f"{root}/v*/{COMMIT_MARKER}")
    ]
    return {int(path.rsplit("/v", 1)[1].split("-")[0]): path for path in paths}


def is_published(spark: SparkSession, root: str, number: int) -> bool:
    return storage.exists(spark, f"{root}/v{number:010d}-*/{COMMIT_MARKER}")


def find_latest(
    spark: SparkSession, root: str, holding: str = COMMIT_MARKER
) -> str | None:
    """Return the directory of the latest committed version that contains the file ``holding``, or None."""
    newest_first = reversed(list_published(spark, root).values())
    return next(
        (path for path in newest_first if storage.exists(spark, f"{path}/{holding}")),
        None,
    )


@contextmanager
def publish(spark: SparkSession, root: str, number: int | None = None) -> Iterator[str]:
    """Yield a new version directory and commit it if the block exits without an exception."""
    if number is None:
        number = max(list_published(spark, root), default=0) + 1
    version_dir = f"{root}/v{number:010d}-{uuid.uuid4().hex[:8]}"
    yield version_dir
    storage.write_bytes(spark, f"{version_dir}/{COMMIT_MARKER}")


def write_parts(
    spark: SparkSession, root: str, parts: Mapping[str, DataFrame | MLWritable]
) -> dict[str, DataFrame]:
    """Write tables and fitted ML stages concurrently to ``root/<name>``, and return the tables read back by name."""

    def write_part(name: str, part: DataFrame | MLWritable) -> DataFrame | None:
        path = f"{root}/{name}"
        return (
            storage.write_table(part, path)
            if isinstance(part, DataFrame)
            else part.save(path)
        )

    results = run_concurrently(
        spark, [partial(write_part, name, part) for name, part in parts.items()]
    )
    return {name: df for name, df in zip(parts, results) if df is not None}

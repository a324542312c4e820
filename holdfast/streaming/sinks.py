"""Idempotent sinks that write each micro-batch exactly once.

Each micro-batch is committed as a version derived from its batch ID. A batch replayed after a restart is
skipped if that version already exists, and a partially written batch is never committed.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.rows import last_per_key
from holdfast.sources import storage, versions

BatchParts = Callable[[DataFrame, int], Mapping[str, DataFrame]]


class BatchLog:
    """A set of named append-only tables that each micro-batch writes to in one atomic commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._batches = f"{path}/batches"

    def start(self, **parts: DataFrame) -> None:
        """Initialize the tables with seed rows or just a schema. No-op if already initialized."""
        if not versions.list_published(self.spark, self._batches):
            self._append(0, parts)

    def sink(self, transform_batch: BatchParts) -> Callable[[DataFrame, int], None]:
        """Return a ``foreachBatch`` function that appends the tables from ``transform_batch(batch_df, version)``."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            version = batch_id + 1
            if versions.is_published(self.spark, self._batches, version):
                # Stateful operators only commit their state once the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                with storage.scratch_scope(self.spark):
                    self._append(version, transform_batch(batch_df, version))

        return write_batch

    def read(self, table_name: str, after: int = -1) -> DataFrame:
        """Read one table, optionally limited to batches with a version greater than ``after``."""
        existing_paths = set(
            storage.glob(self.spark, f"{self._batches}/*/{table_name}")
        )
        batches = versions.list_published(self.spark, self._batches).items()
        paths = {
            version: path
            for version, root in batches
            if (path := f"{root}/{table_name}") in existing_paths
        }
        if not paths:
            raise FileNotFoundError(
                f"No batch under {self.path} has written {table_name}"
            )
        schema = self.spark.read.parquet(paths[max(paths)]).schema
        return self.spark.read.schema(schema).parquet(
            *[path for version, path in paths.items() if version > after]
        )

    def _append(self, version: int, parts: Mapping[str, DataFrame]) -> None:
        with versions.publish(self.spark, self._batches, version) as version_dir:
            versions.write_parts(self.spark, version_dir, parts)


class KeyedTable(BatchLog):
    """A merge-on-read table, upserted by appending ``changes``. Reads keep the last row per key by ``order``.

    Write cost therefore scales with the batch size rather than the table size. Every ``snapshot_every`` batches
    the changes are compacted into a snapshot, so readers only merge the batches written after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        snapshot_every: int = 32,
    ):
        super().__init__(spark, path)
        self.keys = keys
        self.order = order
        self.snapshot_every = snapshot_every
        self._snapshots = f"{path}/snapshots"

    def current(self) -> DataFrame:
        snapshots = versions.list_published(self.spark, self._snapshots)
        df = self.read("changes", after=max(snapshots, default=-1))
        if snapshots:
            df = df.unionByName(self.spark.read.parquet(snapshots[max(snapshots)]))
        return last_per_key(df, self.keys, self.order)

    def _append(self, version: int, parts: Mapping[str, DataFrame]) -> None:
        super()._append(version, parts)
        if version and version % self.snapshot_every == 0:
            with versions.publish(self.spark, self._snapshots, version) as snapshot_dir:
                storage.write_table(self.current(), snapshot_dir)

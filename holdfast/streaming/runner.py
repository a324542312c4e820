"""Helpers for reading file streams, deduplicating them and running them against a sink."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources import storage

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_settings_lock = threading.Lock()


def first_arrivals(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row per key.

    No watermark is set, because rows and their duplicates can arrive arbitrarily late. Streaming
    ``dropDuplicates`` shuffles every duplicate, so each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is already configured. State for all seen keys would not fit on the heap."""
    with _settings_lock:
        configured_provider = spark.conf.get(_STATE_STORE_SETTING, None)
        spark.conf.set(_STATE_STORE_SETTING, configured_provider or _ROCKSDB)
        try:
            yield
        finally:
            if configured_provider is None:
                spark.conf.unset(_STATE_STORE_SETTING)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location, output location and trigger settings for a streaming query.

    Reusing the ``folder`` of an earlier run resumes from its checkpoint. Without a ``poll_interval``,
    such as ``"1 minute"``, the query stops once all available files are processed. A backlog is processed
    in micro-batches of at most ``files_per_batch`` files.
    """

    folder: str
    files_per_batch: int = 1_000
    poll_interval: str | None = None

    @classmethod
    def once(cls, spark: SparkSession) -> "StreamRun":
        """Create a one-off run that starts from the beginning in a new scratch directory."""
        return cls(storage.scratch_path(spark, "stream"))

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        **options,
    ) -> DataFrame:
        """Return a streaming DataFrame over the files at ``path``, which may also be a single file."""
        if not storage.exists(spark, path):
            raise FileNotFoundError(f"No input at {path}")
        if storage.is_file(spark, path):
            # The file stream source only accepts a single file as a glob pattern.
            parent, _, name = path.rpartition("/")
            path = f"{parent or '.'}/{{{name}}}"
        return spark.readStream.load(
            path,
            file_format,
            schema,
            maxFilesPerTrigger=self.files_per_batch,
            **options,
        )

    def drain(
        self,
        stream: DataFrame,
        sink: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Write the stream to ``sink`` with ``foreachBatch`` and block until the query terminates."""
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(sink)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(stream.sparkSession):
            query = writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()

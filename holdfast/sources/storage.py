"""Shared file system helpers: small-file I/O, scratch directories and checkpoints that survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.columns import quoted

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()
_scoped_scratch: ContextVar[list[str] | None] = ContextVar(
    "scoped_scratch", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    return bool(glob(spark, path))


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file. Fails without overwriting if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session falls back to a temporary folder when the setting is absent.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_dir_lock:
        current_dir = context.getCheckpointDir()
        if configured_dir and not (
            current_dir and current_dir.startswith(_qualify_path(spark, configured_dir))
        ):
            context.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            context.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
        return context.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `checkpoint` and `materialize` created within the block.

    Any result needed after the block must be published or collected before it exits.
    """
    scratch_dirs = []
    token = _scoped_scratch.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for scratch_dir in scratch_dirs:
            file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
            file_system.delete(hadoop_path, True)


def _register_scratch_dir(scratch_dir: str) -> None:
    if (scratch_dirs := _scoped_scratch.get()) is not None:
        scratch_dirs.append(scratch_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _register_scratch_dir(
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def write_table(
    rows: DataFrame, path: str, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*map(quoted, rows.columns))
    )


def materialize(
    rows: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Like `checkpoint`, but write Parquet, which enables column pruning and gives the planner accurate sizes."""
    scratch_dir = scratch_path(rows.sparkSession, "table")
    _register_scratch_dir(scratch_dir)
    return write_table(rows, scratch_dir, *partition_by, compression=compression)

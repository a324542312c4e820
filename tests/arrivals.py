"""Run streaming jobs with out-of-order input, duplicate rows and injected failures."""

import shutil
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from holdfast.sources import storage, versions
from holdfast.streaming.runner import StreamRun

STREAMED_TABLES = ("import_lines", "scoring_rows", "model_scores")


def run_with_injected_failures(
    source_dir: str, work_dir: Path, job: Callable[[str, StreamRun], DataFrame]
) -> DataFrame:
    """Run ``job`` on shuffled rows split across three overlapping files, failing and restarting the stream twice.

    The first failure occurs just before a batch is committed. The second occurs just after a commit, before
    the streaming checkpoint has recorded the batch.
    """
    shutil.copy(f"{source_dir}/churn_status.parquet", work_dir)
    stream_run = StreamRun(f"{work_dir}/stream", files_per_batch=1)

    def write_input_files(part: int) -> None:
        for name in STREAMED_TABLES:
            table = pq.read_table(f"{source_dir}/{name}.parquet")
            indices = np.random.default_rng(0).permutation(len(table))
            (work_dir / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                table.take(np.append(indices[part::3], indices[:50])),
                work_dir / f"{name}.parquet/{part}.parquet",
            )

    def fail_at_batch(batch_number: int, after_commit: bool) -> None:
        original_write_bytes = storage.write_bytes

        def failing_write(spark, path: str, content: bytes = b"") -> None:
            is_target_marker = (
                path.endswith(versions.COMMIT_MARKER)
                and f"/v{batch_number:010d}-" in path
            )
            if after_commit or not is_target_marker:
                original_write_bytes(spark, path, content)
            if is_target_marker:
                raise OSError("stopped on purpose")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(storage, "write_bytes", failing_write)
            job(str(work_dir), stream_run)

    write_input_files(0)
    fail_at_batch(1, after_commit=False)
    write_input_files(1)
    fail_at_batch(2, after_commit=True)
    write_input_files(2)
    return job(str(work_dir), stream_run)

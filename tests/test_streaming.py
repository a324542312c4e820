"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import pytest

from holdfast.equivalent_sql import load_sql_statements
from holdfast.session import run_concurrently
from holdfast.sources import storage
from holdfast.streaming import tracking
from holdfast.streaming.runner import StreamRun
from holdfast.streaming.sinks import BatchLog, KeyedTable
from tests.arrivals import run_with_injected_failures
from tests.comparing import assert_same_table, connect


@pytest.mark.parametrize(
    "job",
    [
        tracking.stream_status_upsert,
        tracking.stream_request_check,
        tracking.stream_latest_snapshot,
        tracking.stream_risk_tier_counts,
    ],
)
def test_stream_matches_batch_sql_despite_injected_failures(
    spark, awkward_dir, tmp_path, configure, job
):
    configure("spark.sql.shuffle.partitions", "2")
    result_df = run_with_injected_failures(
        awkward_dir, tmp_path, lambda data_dir, run: job(spark, data_dir, run)
    )
    assert_same_table(
        result_df.toArrow(),
        connect(awkward_dir).sql(load_sql_statements()[job.__name__]).to_arrow_table(),
    )


def test_uses_rocksdb_state_store_and_restores_session_conf(spark, tiny_dir, tmp_path):
    original_conf = spark.conf.getAll
    tracking.stream_risk_tier_counts(spark, tiny_dir, StreamRun(str(tmp_path)))
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )
    assert spark.conf.getAll == original_conf


def test_invalid_status_lines_are_quarantined_exactly_once(
    spark, awkward_dir, tmp_path
):
    tracking.stream_status_upsert(spark, awkward_dir, StreamRun(str(tmp_path)))
    invalid_lines_sql = f"""
        SELECT file_id, line_no, verdict AS fault FROM ({load_sql_statements()["typed_ingest"]})
        WHERE target_table = 'churn_status' AND verdict IN ('shape', 'type', 'null_key')
    """
    quarantine_df = tracking.status_quarantine(spark, StreamRun(str(tmp_path))).select(
        "file_id", "line_no", "fault"
    )
    assert_same_table(
        quarantine_df.toArrow(),
        connect(awkward_dir).sql(invalid_lines_sql).to_arrow_table(),
    )


def test_reads_skip_batches_compacted_into_snapshot(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"], ["t"], snapshot_every=2)
    keyed_table.start(changes=table("k string, t int", [("a", 0), ("b", 0)]))
    write_batch = keyed_table.sink(lambda batch_df, _: {"changes": batch_df})
    expected = {"a": 0, "b": 0}
    for batch_id, (key, event_time) in enumerate(
        [("a", 5), ("c", 1), ("a", 3), ("c", 2), ("d", 1)]
    ):
        write_batch(table("k string, t int", [(key, event_time)]), batch_id)
        expected[key] = max(event_time, expected.get(key, 0))
        assert dict(keyed_table.current().collect()) == expected
    assert (
        len(
            [path for path in keyed_table.current().inputFiles() if "/batches/" in path]
        )
        == 1
    )


def test_temp_files_do_not_accumulate_across_batches(spark, tmp_path):
    spark.range(0, 20, 1, 10).write.parquet(f"{tmp_path}/input")
    existing_df = storage.materialize(spark.range(3))
    initial_paths = storage.glob(spark, f"{storage.shared_dir(spark)}/*")

    def materialize_batch(batch_df, _):
        (df,) = run_concurrently(
            spark, [lambda: storage.materialize(storage.checkpoint(batch_df))]
        )
        return {"rows": df}

    run = StreamRun(f"{tmp_path}/stream", files_per_batch=1)
    log = BatchLog(spark, run.folder)
    run.drain(
        run.read(spark, f"{tmp_path}/input", existing_df.schema),
        log.sink(materialize_batch),
    )
    assert len(storage.glob(spark, f"{run.folder}/batches/*")) == 10
    assert storage.glob(spark, f"{storage.shared_dir(spark)}/*") == initial_paths
    assert (log.read("rows").count(), existing_df.count()) == (20, 3)

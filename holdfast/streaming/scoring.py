"""Streaming model scoring for incoming customer files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.plans.training import get_or_train_model_path
from holdfast.sources import csv_files, storage, versions
from holdfast.sources.tables import create_local_table
from holdfast.streaming.runner import StreamRun, first_arrivals
from holdfast.streaming.sinks import BatchLog
from holdfast.telecom import scoring
from holdfast.telecom.schema import TABLES
from holdfast.telecom.workspace import Workspace

_FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"


def get_pinned_model_version(spark: SparkSession, run: StreamRun) -> str | None:
    """Return the model version pinned when the stream first started, or None if there is none yet."""
    pin_dir = versions.find_latest(spark, f"{run.folder}/model")
    return pin_dir and storage.read_bytes(spark, f"{pin_dir}/version").decode()


def score_arriving_files(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    run: StreamRun,
    file_format: str = "csv",
) -> BatchLog:
    """Score each incoming row exactly once and return the log with the ``predictions`` and ``quarantine`` tables.

    The input is ``csv`` files with headers or ``parquet`` files of scoring rows. CSV files are read as in batch
    scoring, except that a file missing a required column is quarantined. A restarted stream keeps its pinned model,
    so an output table never mixes model versions; use a new run folder for a new model.
    """
    if file_format == "csv":
        stream_df = run.read(
            spark, input_path, StructType.fromDDL(_FILE_COLUMNS), "binaryFile"
        ).select("path")
    else:
        stream_df = first_arrivals(
            run.read(spark, input_path, TABLES["scoring_rows"]), scoring.ROW_KEY
        )
    if not get_pinned_model_version(spark, run):
        with versions.publish(spark, f"{run.folder}/model", number=0) as pin_dir:
            storage.write_bytes(
                spark,
                f"{pin_dir}/version",
                scoring.model_version(spark, model_path).encode(),
            )
    model = scoring.load_model(spark, get_pinned_model_version(spark, run))

    def score_batch(batch_df: DataFrame, _: int) -> dict[str, DataFrame]:
        if file_format == "csv":
            # Safe to collect: a micro-batch holds at most run.files_per_batch paths.
            file_patterns = [
                csv_files.as_pattern(row.path) for row in batch_df.collect()
            ]
            return scoring.score_rows(
                model, scoring.read_request_files(spark, file_patterns)
            )
        return scoring.score_rows(
            model, batch_df.withColumn("source_file", F.lit(input_path))
        )

    batch_log = BatchLog(spark, run.folder)
    batch_log.start(
        predictions=create_local_table(spark, [], scoring.PREDICTION_COLUMNS)
    )
    run.drain(stream_df, batch_log.sink(score_batch))
    return batch_log


def stream_score(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Score incoming ``scoring_rows`` with the production model and return all predictions so far."""
    workspace = Workspace(spark, data_dir)
    run = run or StreamRun.once(spark)
    model_path = get_pinned_model_version(spark, run) or get_or_train_model_path(
        workspace
    )
    batch_log = score_arriving_files(
        spark, workspace.path("scoring_rows"), model_path, run, "parquet"
    )
    return batch_log.read("predictions").drop(*scoring.LINEAGE_COLUMNS)

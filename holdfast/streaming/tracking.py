"""Tables maintained from file streams. Results are unaffected by duplicates, arrival order, batch size or restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import utc_date
from holdfast.operators import records
from holdfast.operators.evaluation import is_probability, risk_tier
from holdfast.operators.rows import last_per_key
from holdfast.sources.storage import checkpoint
from holdfast.sources.tables import create_local_table
from holdfast.streaming.runner import StreamRun, first_arrivals
from holdfast.streaming.sinks import BatchLog, KeyedTable
from holdfast.telecom.customers import STATUS
from holdfast.telecom.schema import KEY, TABLES
from holdfast.telecom.scoring import ROW_KEY, bad_cells
from holdfast.telecom.workspace import Workspace

SNAPSHOT_CELLS = ["zip_code", "contract", "tenure_months", "monthly_charge"]


def _read_table_stream(
    spark: SparkSession, data_dir: str, run: StreamRun, table_name: str
) -> DataFrame:
    return run.read(
        spark, Workspace(spark, data_dir).path(table_name), TABLES[table_name]
    )


def _upsert_aggregates(
    run: StreamRun, aggregated_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the groups updated by each micro-batch of a streaming aggregation and return the resulting table."""
    spark = aggregated_df.sparkSession

    def build_changes(df: DataFrame, version: int) -> dict[str, DataFrame]:
        return {"changes": df.withColumn("batch", F.lit(version).cast("long"))}

    table = KeyedTable(spark, run.folder, keys, order=["batch"])
    table.start(
        **build_changes(create_local_table(spark, [], aggregated_df.schema.toDDL()), 0)
    )
    run.drain(aggregated_df, table.sink(build_changes), "update")
    return table.current().drop("batch")


def stream_status_upsert(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Upsert import lines into a copy of the status table, keeping the most recently sent record per customer.

    The upsert is idempotent and independent of arrival order, so the stream is stateless. Invalid lines are
    quarantined; see `status_quarantine`.
    """
    run = run or StreamRun.once(spark)
    schemas = {STATUS: TABLES[STATUS]}

    def validate_batch(batch_df: DataFrame, _: int) -> dict[str, DataFrame]:
        validated_df = checkpoint(records.with_validation_errors(batch_df, schemas))
        valid_df = validated_df.filter(F.col("fault").isNull())
        typed_df = valid_df.select(
            *records.typed_columns(schemas[STATUS]), *records.DELIVERY_ORDER
        )
        return {
            "changes": last_per_key(typed_df, [KEY], records.DELIVERY_ORDER),
            "quarantine": validated_df.dropna(subset="fault").drop("fields"),
        }

    lines_df = _read_table_stream(spark, data_dir, run, "import_lines").filter(
        F.col("target_table") == STATUS
    )
    # Existing rows have no delivery time. Nulls sort first, so any incoming record supersedes them.
    null_order_cols = {
        name: F.lit(None).cast(lines_df.schema[name].dataType)
        for name in records.DELIVERY_ORDER
    }
    table = KeyedTable(spark, run.folder, [KEY], records.DELIVERY_ORDER)
    table.start(
        changes=Workspace(spark, data_dir).table(STATUS).withColumns(null_order_cols)
    )
    run.drain(lines_df, table.sink(validate_batch))
    return table.current().drop("sent_at")


def status_quarantine(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Return the distinct invalid lines quarantined by a run of `stream_status_upsert`."""
    return BatchLog(spark, run.folder).read("quarantine").distinct()


def stream_request_check(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Maintain a validation result per scoring request: ``accepted`` while all of its rows are valid model input."""
    run = run or StreamRun.once(spark)
    invalid_line = F.when(F.size(bad_cells()) > 0, F.col("line_no")).alias(
        "invalid_line"
    )
    validation_df = (
        _read_table_stream(spark, data_dir, run, "scoring_rows")
        .select(*ROW_KEY, "sent_at", invalid_line)
        .transform(first_arrivals, ROW_KEY)
        .groupBy("request_id")
        .agg(
            F.min("sent_at").alias("sent_at"),
            F.count("*").alias("line_count"),
            F.count("invalid_line").alias("invalid_count"),
            F.min("invalid_line").alias("first_invalid_line"),
        )
        .withColumn(
            "verdict",
            F.when(F.col("invalid_count") == 0, "accepted").otherwise("rejected"),
        )
    )
    return _upsert_aggregates(run, validation_df, ["request_id"])


def stream_latest_snapshot(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Maintain the latest scoring row per customer, with the submission count and first submission time."""
    run = run or StreamRun.once(spark)
    latest_cols = [f"last.{name}" for name in (*ROW_KEY, "sent_at", *SNAPSHOT_CELLS)]
    snapshots_df = (
        _read_table_stream(spark, data_dir, run, "scoring_rows")
        .filter(F.col(KEY).isNotNull())
        .select(KEY, "sent_at", *ROW_KEY, *SNAPSHOT_CELLS)
        .transform(first_arrivals, ROW_KEY)
        .groupBy(KEY)
        .agg(
            F.max(F.struct("sent_at", *ROW_KEY, *SNAPSHOT_CELLS)).alias("last"),
            F.count("*").alias("times_sent"),
            F.min("sent_at").alias("first_sent_at"),
        )
        .select(KEY, *latest_cols, "times_sent", "first_sent_at")
    )
    return _upsert_aggregates(run, snapshots_df, [KEY])


def stream_risk_tier_counts(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Maintain daily customer counts per model and risk tier. Late scores count toward their event date."""
    run = run or StreamRun.once(spark)
    counts_df = (
        _read_table_stream(spark, data_dir, run, "model_scores")
        .transform(first_arrivals, [KEY, "model_name"])
        .groupBy(
            utc_date("scored_at").alias("score_date"),
            "model_name",
            risk_tier().alias("tier"),
        )
        .agg(
            F.count("*").alias("customers"),
            F.avg(F.when(is_probability("probability"), F.col("probability"))).alias(
                "mean_probability"
            ),
        )
    )
    return _upsert_aggregates(run, counts_df, ["score_date", "model_name", "tier"])

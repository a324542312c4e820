"""Joined customer views and their exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.sampling import sample_with_replacement
from holdfast.plans.sampling import split_customers
from holdfast.sources.csv_files import write_csv
from holdfast.sources.storage import checkpoint
from holdfast.telecom.customers import (
    LOCATION,
    POPULATION,
    SERVICE,
    STATUS,
    load_all_customers,
    build_full_view,
    build_full_view_for_keys,
    clean_full_view,
)
from holdfast.telecom.schema import FULL_VIEW_COLUMNS, KEY
from holdfast.telecom.workspace import Workspace

# Temporary view names exposed to Spark SQL.
MASTER_VIEW = "customer_master"
GEO_VIEW = "customer_geo"
FULL_VIEW = "customer_full"

_ADDRESS_COLUMNS = ["country", "state", "city", "zip_code"]


def _build_compact_view(
    workspace: Workspace, view_name: str, columns: list[str]
) -> DataFrame:
    customers = load_all_customers(workspace, LOCATION, SERVICE, STATUS, POPULATION)
    view = customers.withColumnRenamed("zip_population", "population").select(
        KEY, "gender", "age", *columns
    )
    view.createOrReplaceTempView(view_name)
    return view


def master_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``customer_master`` view of demographics, address, contract, revenue and outcome."""
    plan_columns = [
        "tenure_months",
        "offer",
        "contract",
        "monthly_charge",
        "total_revenue",
    ]
    outcome_columns = ["satisfaction_score", "cltv", "churn_label", "churn_reason"]
    return _build_compact_view(
        Workspace(spark, data_dir),
        MASTER_VIEW,
        [*_ADDRESS_COLUMNS, "population", *plan_columns, *outcome_columns],
    )


def geo_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``customer_geo`` view of each customer's location, revenue and outcome."""
    geo_columns = [
        "location_id",
        *_ADDRESS_COLUMNS,
        "latitude",
        "longitude",
        "population",
    ]
    return _build_compact_view(
        Workspace(spark, data_dir),
        GEO_VIEW,
        ["married", *geo_columns, "total_revenue", "churn_label"],
    )


def full_view_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all six tables into the ``customer_full`` view, publish it as CSV and return the exported rows."""
    workspace = Workspace(spark, data_dir)
    view = build_full_view(workspace)
    view.createOrReplaceTempView(FULL_VIEW)
    with workspace.publishing("full_view_export") as version_dir:
        return write_csv(view, f"{version_dir}/customers")


def customer_preview(spark: SparkSession, data_dir: str, rows: int = 50) -> DataFrame:
    """Return the first rows of the full view, ordered by customer ID."""
    workspace = Workspace(spark, data_dir)
    key_rows = workspace.table("demographics").select(KEY).orderBy(KEY).take(rows)
    return (
        build_full_view_for_keys(workspace, [row[KEY] for row in key_rows])
        .orderBy(KEY)
        .limit(rows)
    )


def structure_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned customer table for downstream analysis."""
    workspace = Workspace(spark, data_dir)
    return workspace.publish(
        "structure_customers", customers=clean_full_view(build_full_view(workspace))
    )["customers"]


def example_file_export(
    spark: SparkSession, data_dir: str, draws: int = 100
) -> DataFrame:
    """Publish a random sample of held-out test customers as a single example CSV file for the scoring job."""
    workspace = Workspace(spark, data_dir)
    test_keys = split_customers(workspace).filter(F.col("split") == "test").select(KEY)
    sample = sample_with_replacement(test_keys, KEY, draws).toArrow()
    view = build_full_view_for_keys(workspace, sample[KEY].to_pylist())
    example = checkpoint(
        view.join(F.broadcast(spark.createDataFrame(sample)), KEY).select(
            "draw", *FULL_VIEW_COLUMNS
        )
    )
    with workspace.publishing("example_file_export") as version_dir:
        write_csv(
            example.repartition(1).sortWithinPartitions("draw").drop("draw"),
            f"{version_dir}/example",
        )
    return example

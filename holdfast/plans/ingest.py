"""Ingestion and update jobs for the stored tables. Each job publishes its tables atomically."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import constant
from holdfast.functions.text import parse_csv_fields, file_sort_key, map_values
from holdfast.operators import records
from holdfast.operators.constraints import foreign_key_violations, with_parent_flag
from holdfast.operators.joins import join_lookup
from holdfast.operators.rows import last_per_key
from holdfast.plans.quality import check_constraints
from holdfast.sources import storage, versions
from holdfast.sources.census import INCOME_ROWS, transpose_by_zip, read_sheets
from holdfast.sources.csv_files import read_lines, write_csv
from holdfast.sources.storage import checkpoint, materialize
from holdfast.telecom.customers import (
    INCOME,
    LOCATION,
    POPULATION,
    SERVICE,
    STATUS,
    deduplicate_population,
    with_coordinate_text,
)
from holdfast.telecom.schema import KEY, STORED_TABLES
from holdfast.telecom.workspace import Workspace


def census_income_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the wide census sheets into an income table keyed by ZIP code and publish it as sorted CSV."""
    workspace = Workspace(spark, data_dir)
    income = transpose_by_zip(workspace.table("census_sheet"))
    with workspace.publishing("census_income_load") as version_dir:
        return write_csv(income.orderBy("zip_code"), f"{version_dir}/income")


def _validate_and_stage_lines(lines: DataFrame) -> DataFrame:
    """Add a load status to distinct lines and stage them by destination, so each table reads only its partition."""
    validated = checkpoint(records.with_validation_errors(lines, STORED_TABLES))
    destination = F.when(F.col("verdict") == "loaded", F.col("target_table")).otherwise(
        "quarantine"
    )
    routed = (
        records.with_load_status(validated, STORED_TABLES)
        .drop("fault")
        .withColumn("destination", destination)
    )
    return materialize(routed, "destination")


def _build_typed_tables(staged_lines: DataFrame) -> dict[str, DataFrame]:
    return {
        name: staged_lines.filter(F.col("destination") == name).select(
            *records.typed_columns(table_schema)
        )
        for name, table_schema in STORED_TABLES.items()
    }


def _filter_quarantined(staged_lines: DataFrame) -> DataFrame:
    return staged_lines.filter("destination = 'quarantine'").drop(
        "fields", "destination"
    )


def typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV lines into six new typed tables and return the load status of each line.

    Lines that fail their table's field count, type or primary key checks are quarantined.
    """
    workspace = Workspace(spark, data_dir)
    staged_lines = _validate_and_stage_lines(workspace.table("import_lines").distinct())
    workspace.publish(
        "typed_ingest",
        **_build_typed_tables(staged_lines),
        quarantine=_filter_quarantined(staged_lines),
    )
    return staged_lines.select(*records.LINE_KEY, "target_table", "row_key", "verdict")


def load_deliveries(spark: SparkSession, input_dir: str, output_path: str) -> str:
    """Build the six stored tables from a directory of CSV files and return a data directory for the other jobs.

    ``input_dir`` may contain a subdirectory of CSV files for each table, and census exports in ``census``.
    Each CSV line is one record. Valid lines are deduplicated by key, keeping the first by the number in the
    file name and then by line number. The census data is merged into the income table.

    The next version of ``output_path`` contains the tables, their constraint ``violations``, and a ``quarantine``
    with every rejected line, including all lines of any file whose header does not match its table's schema.
    """
    if not storage.exists(spark, input_dir):
        raise FileNotFoundError(f"No input at {input_dir}")
    with versions.publish(spark, output_path) as version_dir, storage.scratch_scope(
        spark
    ):
        lines, rejected = _read_input_lines(
            spark, storage.glob(spark, f"{input_dir}/{{{','.join(STORED_TABLES)}}}")
        )
        staged_lines = _validate_and_stage_lines(lines)
        tables = _build_typed_tables(staged_lines)
        census_income = transpose_by_zip(
            read_sheets(spark, storage.glob(spark, f"{input_dir}/census"))
        )
        tables[INCOME] = merge_income(tables[INCOME], census_income).drop("change_kind")
        written = versions.write_parts(
            spark, version_dir, {f"{name}.parquet": df for name, df in tables.items()}
        )
        columns = ["target_table", "file", "line_no", "line", "verdict"]
        reports = {
            "quarantine": _filter_quarantined(staged_lines)
            .select(columns)
            .union(rejected.select(columns)),
            "violations": check_constraints(dict(zip(tables, written.values()))),
        }
        versions.write_parts(spark, version_dir, reports)
    return version_dir


def _read_input_lines(
    spark: SparkSession, table_dirs: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of files whose header lists their table's columns in order, and those of all other files."""
    lineage = {
        "target_table": F.split_part("file", F.lit("/"), F.lit(-2)),
        "file_id": file_sort_key("file"),
    }
    lines = read_lines(spark, table_dirs).withColumns(lineage)
    expected = map_values(
        "target_table",
        {name: constant(schema.names) for name, schema in STORED_TABLES.items()},
    )
    invalid_headers = lines.filter(
        (F.col("line_no") == 0) & ~parse_csv_fields("line").eqNullSafe(expected)
    )
    rejected_files = materialize(
        invalid_headers.select("file", F.lit("header").alias("verdict"))
    )
    flagged = join_lookup(lines, rejected_files, ["file"], spread_by=["line_no"])
    return flagged.filter("verdict IS NULL").drop("verdict"), flagged.dropna(
        subset="verdict"
    )


def schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a copy of the stored tables that satisfies all key constraints, and return each location's status.

    Population is rekeyed by ZIP code, location coordinates are backfilled, and orphan rows are quarantined with
    a rejection reason.
    """
    workspace = Workspace(spark, data_dir)
    tables = workspace.tables(*STORED_TABLES)
    customers = tables["demographics"].select(KEY)
    population = deduplicate_population(tables[POPULATION])

    def with_orphan_flag(table: str) -> DataFrame:
        """Add ``is_orphan``. Only keys are compared, so full rows are shuffled only if there are very many orphans."""
        keys = foreign_key_violations(
            tables[table].select(KEY), customers, KEY, unique=True
        ).distinct()
        flagged = join_lookup(
            tables[table],
            materialize(keys.withColumn("is_orphan", F.lit(True))),
            [KEY],
            [KEY],
        )
        return flagged.fillna({"is_orphan": False})

    status = (
        F.when(F.col("zip_code").isNull(), "null_zip")
        .when(F.col(KEY).isNull() | F.col("is_orphan"), "no_customer")
        .when(~F.col("has_population"), "no_population")
        .when(~F.col("has_income"), "no_income")
        .otherwise("ok")
    )
    backfilled = with_coordinate_text(with_orphan_flag(LOCATION))
    locations = materialize(
        backfilled.transform(with_parent_flag, population, "zip_code", "has_population")
        .transform(with_parent_flag, tables[INCOME], "zip_code", "has_income")
        .select(*backfilled.columns, status.alias("status"))
        .drop("is_orphan")
    )

    def to_quarantine_rows(table: str, df: DataFrame, reason: Column) -> DataFrame:
        row_json = F.to_json(F.struct(*STORED_TABLES[table].names))
        return df.select(
            F.lit(table).alias("table_name"),
            reason.alias("reason"),
            row_json.alias("row"),
        )

    is_valid = F.col("status") == "ok"
    population_reason = F.when(F.col("zip_code").isNull(), "null_zip").otherwise(
        "duplicate_zip"
    )
    quarantine = to_quarantine_rows(
        LOCATION, locations.filter(~is_valid), F.col("status")
    ).union(
        to_quarantine_rows(
            POPULATION,
            tables[POPULATION].join(population, "id", "left_anti"),
            population_reason,
        )
    )
    migrated = tables | {
        POPULATION: population.drop("id"),
        LOCATION: locations.filter(is_valid).drop("status"),
    }
    for child_table in (SERVICE, STATUS):
        rows = with_orphan_flag(child_table)
        migrated[child_table] = rows.filter(
            F.col(KEY).isNotNull() & ~F.col("is_orphan")
        ).drop("is_orphan")
        quarantine = quarantine.union(
            to_quarantine_rows(
                child_table, rows.filter("is_orphan"), F.lit("no_customer")
            )
        )
    workspace.publish("schema_migration", **migrated, quarantine=quarantine)
    return locations.select(KEY, "zip_code", "latitude", "longitude", "status")


def merge_income(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert income by ZIP code, preferring non-null values from ``updates``. ``change_kind`` records the outcome."""
    old = target.alias("old").withColumn("is_stored", F.lit(True))
    new = updates.alias("new")
    merged_columns = [
        F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in INCOME_ROWS
    ]
    is_unchanged = F.struct(*merged_columns) == F.struct(
        *[f"old.{name}" for name in INCOME_ROWS]
    )
    change_kind = (
        F.when(F.col("is_stored").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return old.join(new, "zip_code", "full").select(
        "zip_code", *merged_columns, change_kind.alias("change_kind")
    )


def income_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the census sheets into a published copy of the income table. No rows are deleted."""
    workspace = Workspace(spark, data_dir)
    merged = checkpoint(
        merge_income(
            workspace.table(INCOME), transpose_by_zip(workspace.table("census_sheet"))
        )
    )
    workspace.publish("income_refresh", income=merged.drop("change_kind"))
    return merged


def upsert_rows(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``target`` by ``key``. ``change_kind`` marks each row as kept, replaced or inserted."""
    existing_keys = target.select(key, F.lit("replaced").alias("change_kind"))
    upserted = updates.join(existing_keys, key, "left").fillna(
        {"change_kind": "inserted"}
    )
    return (
        target.join(updates, key, "left_anti")
        .withColumn("change_kind", F.lit("kept"))
        .unionByName(upserted)
    )


def service_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest valid service line into a published copy of the service table.

    The customer must exist in the stored or incoming demographics. Invalid and orphan lines are quarantined.
    """
    workspace = Workspace(spark, data_dir)
    tables = workspace.tables("import_lines", "demographics", SERVICE)
    is_service = F.col("target_table") == SERVICE
    is_valid = F.col("fault").isNull()
    raw_lines = (
        tables["import_lines"]
        .filter(F.col("target_table").isin("demographics", SERVICE))
        .distinct()
    )
    lines = checkpoint(records.with_validation_errors(raw_lines, STORED_TABLES))

    parent_keys = (
        lines.filter(~is_service & is_valid)
        .select("row_key")
        .union(tables["demographics"].select(KEY))
    )
    validation_error = F.coalesce("fault", F.when(~F.col("has_parent"), "no_customer"))
    flagged = with_parent_flag(
        lines.filter(is_service), parent_keys, "row_key", "has_parent"
    )
    service_lines = checkpoint(flagged.withColumn("fault", validation_error))

    valid_lines = service_lines.filter(is_valid).select(
        "row_key", *records.DELIVERY_ORDER, "fields"
    )
    latest_lines = last_per_key(valid_lines, ["row_key"], records.DELIVERY_ORDER)
    updates = materialize(
        latest_lines.select(*records.typed_columns(STORED_TABLES[SERVICE]))
    )
    merged = upsert_rows(tables[SERVICE], updates, KEY)
    quarantine = service_lines.filter(~is_valid).drop("fields", "has_parent")
    workspace.publish(
        "service_upsert",
        churn_service=merged.drop("change_kind"),
        quarantine=quarantine,
    )
    return merged

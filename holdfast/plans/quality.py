"""Data quality checks to run before a load or migration."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import constraints, records
from holdfast.operators.ordering import report_rank
from holdfast.operators.profiling import infer_column_types
from holdfast.operators.rows import ensure_parallelism
from holdfast.telecom.customers import INCOME, LOCATION, POPULATION, SERVICE, STATUS
from holdfast.telecom.schema import FULL_VIEW_COLUMNS, KEY, STORED_TABLES
from holdfast.telecom.workspace import Workspace

# Foreign keys as (child table, column, parent table).
FOREIGN_KEYS = [
    (LOCATION, KEY, "demographics"),
    (SERVICE, KEY, "demographics"),
    (STATUS, KEY, "demographics"),
    (LOCATION, "zip_code", POPULATION),
    (LOCATION, "zip_code", INCOME),
]


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the not-null, unique and foreign key violations in the given set of six stored tables."""

    def to_report(
        table: str, rule: str, column: str, violations: DataFrame
    ) -> DataFrame:
        return violations.select(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule_name"),
            F.col(STORED_TABLES[table].names[0]).cast("string").alias("row_key"),
            F.col(column).alias("bad_value"),
        )

    reports = [
        to_report(
            POPULATION,
            "unique",
            "zip_code",
            constraints.unique_violations(tables[POPULATION], "zip_code"),
        )
    ]
    for table in (LOCATION, POPULATION):
        reports.append(
            to_report(
                table,
                "not_null",
                "zip_code",
                constraints.null_violations(tables[table], "zip_code"),
            )
        )
    for table, column, parent in FOREIGN_KEYS:
        orphans = constraints.foreign_key_violations(
            tables[table], tables[parent], column, unique=column == KEY
        )
        reports.append(to_report(table, f"fk_{parent}", column, orphans))
    return reduce(DataFrame.union, reports)


def constraint_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List stored rows that violate a not-null, unique or foreign key constraint. If ``strict``, raise on any."""
    violations = check_constraints(Workspace(spark, data_dir).tables(*STORED_TABLES))
    if strict:
        constraints.require_no_violations(violations, "Stored rows break constraints")
    return violations


def import_key_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find empty and duplicate primary keys in the input files. If ``strict``, raise on any violation."""
    violations = records.find_key_violations(
        Workspace(spark, data_dir).table("import_lines").distinct(), STORED_TABLES
    )
    if strict:
        constraints.require_no_violations(
            violations, "Delivered lines break primary keys"
        )
    return violations


def import_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input values that violate each stored column's type, length or precision."""
    return records.count_type_violations(
        Workspace(spark, data_dir).table("import_lines").distinct(), STORED_TABLES
    )


def scoring_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the types that schema inference would assign to each scoring file column, and where files disagree."""
    rows = ensure_parallelism(Workspace(spark, data_dir).table("scoring_rows"))
    return (
        infer_column_types(rows, "request_id", FULL_VIEW_COLUMNS)
        .groupBy("column_name", "inferred_type")
        .agg(
            F.count("*").alias("requests"),
            F.min("request_id").alias("first_request_id"),
        )
        .withColumn(
            "is_usual",
            report_rank("requests", "inferred_type", within=["column_name"]) == 1,
        )
    )

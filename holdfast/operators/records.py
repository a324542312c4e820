"""Parsing, validation and type casting for the lines of incoming CSV files.

Input rows are ``(file_id, line_no, target_table, sent_at, line)``, where line 0 is the file header.
``schemas`` maps each table name to its declared schema, whose first column is the primary key.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType, VarcharType

from holdfast.functions.columns import prevent_inlining, quoted
from holdfast.functions.text import parse_csv_fields, is_decimal, is_integer, map_values
from holdfast.sources.tables import create_local_table, stored_schema, stored_type

LINE_KEY = ["file_id", "line_no"]
DELIVERY_ORDER = ["sent_at", *LINE_KEY]
FIELD_ERRORS = ("too_long", "not_a_number", "out_of_range")


def _column_specs(schemas: Mapping[str, StructType]) -> Column:
    """Return ``(kind, max_length)`` for each column of a line's target table, or null for an unknown table."""

    def build_spec_array(schema: StructType) -> Column:
        entries = [
            f"named_struct('kind', '{stored_type(dtype).simpleString()}', 'max_length', {getattr(dtype, 'length', 0)})"
            for dtype in (column.dataType for column in schema)
        ]
        return F.expr(f"array({', '.join(entries)})")

    return map_values(
        "target_table",
        {name: build_spec_array(schema) for name, schema in schemas.items()},
    )


def _field_error(
    text: Column, spec: Column, schemas: Mapping[str, StructType]
) -> Column:
    """Return one of `FIELD_ERRORS`, or null if the field is empty or valid for its declared type."""
    dtypes = {column.dataType for schema in schemas.values() for column in schema}
    error = F.when(text == "", None).when(
        spec["max_length"] > 0, F.when(F.length(text) > spec["max_length"], "too_long")
    )
    for dtype in sorted(
        (dtype for dtype in dtypes if not isinstance(dtype, VarcharType)), key=str
    ):
        is_numeric = (
            is_decimal(text) if isinstance(dtype, DecimalType) else is_integer(text)
        )
        numeric_error = F.when(~is_numeric, "not_a_number").when(
            text.try_cast(dtype).isNull(), "out_of_range"
        )
        error = error.when(spec["kind"] == dtype.simpleString(), numeric_error)
    return error


def with_parsed_fields(
    lines_df: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Drop headers and add ``fields``, which is null unless the line is one record with the expected field count."""
    expected_count = map_values(
        "target_table", {name: len(schema) for name, schema in schemas.items()}
    )
    parsed_df = lines_df.filter(F.col("line_no") > 0).withColumn(
        "fields", prevent_inlining(parse_csv_fields("line"))
    )
    return parsed_df.withColumn(
        "fields", F.when(F.size("fields") == expected_count, F.col("fields"))
    )


def with_validation_errors(
    lines_df: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Apply `with_parsed_fields`, then add ``row_key`` and ``fault``.

    ``fault`` is the first failed check (shape, type or null_key), or null for a valid line.
    """
    fields = F.col("fields")
    field_errors = F.zip_with(
        fields,
        _column_specs(schemas),
        lambda text, spec: _field_error(text, spec, schemas),
    )
    row_key = F.nullif(F.get(fields, 0), F.lit(""))
    line_error = (
        F.when(fields.isNull(), "shape")
        .when(F.exists(field_errors, lambda error: error.isNotNull()), "type")
        .when(row_key.isNull(), "null_key")
    )
    return with_parsed_fields(lines_df, schemas).withColumns(
        {"row_key": row_key, "fault": line_error}
    )


def with_load_status(
    validated_df: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Add ``verdict`` to distinct lines from `with_validation_errors`. The first valid line per key is loaded."""
    numeric_key_tables = [
        name
        for name, schema in schemas.items()
        if not isinstance(schema[0].dataType, VarcharType)
    ]
    key = F.when(
        F.col("target_table").isin(numeric_key_tables),
        F.col("row_key").try_cast("bigint").cast("string"),
    )
    first_valid_df = (
        validated_df.filter(F.col("fault").isNull())
        .groupBy("target_table", key.otherwise(F.col("row_key")))
        .agg(F.min(F.struct(*LINE_KEY)).alias("first"))
        .select("first.*", F.lit("loaded").alias("verdict"))
    )
    load_status = F.coalesce("fault", "verdict", F.lit("duplicate_key"))
    return validated_df.join(first_valid_df, LINE_KEY, "left").withColumn(
        "verdict", load_status
    )


def typed_columns(schema: StructType) -> list[Column]:
    """Cast the ``fields`` of a valid line to the columns of its table. Empty fields become null."""
    return [
        F.expr(
            f"try_cast(nullif(get(fields, {i}), '') AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
        )
        for i, column in enumerate(stored_schema(schema))
    ]


def find_key_violations(
    lines_df: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return the empty or duplicate primary keys among each table's distinct well-formed lines."""
    is_empty = F.col("row_key") == ""
    return (
        with_parsed_fields(lines_df, schemas)
        .filter(F.col("fields").isNotNull())
        .groupBy("target_table", F.get("fields", 0).alias("row_key"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.count_distinct("line").alias("version_count"),
            F.min("file_id").alias("first_file_id"),
        )
        .filter(is_empty | (F.col("line_count") > 1))
        .withColumn("problem", F.when(is_empty, "null_key").otherwise("duplicate_key"))
        .select(
            "target_table",
            "row_key",
            "problem",
            "line_count",
            "file_count",
            "version_count",
            "first_file_id",
        )
    )


def count_type_violations(
    lines_df: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Count the non-empty fields and type violations per declared column, over distinct well-formed lines."""
    error = _field_error(
        F.col("text"), F.get(_column_specs(schemas), "position"), schemas
    )
    counts_df = (
        with_parsed_fields(lines_df, schemas)
        .select("target_table", F.posexplode("fields").alias("position", "text"))
        .filter(F.col("text") != "")
        .withColumn("problem", error)
        .groupBy("target_table", "position")
        .agg(
            F.count("*").alias("filled"),
            *[F.count_if(F.col("problem") == e).alias(e) for e in FIELD_ERRORS],
        )
    )
    columns_df = create_local_table(
        lines_df.sparkSession,
        [
            (table, i, name)
            for table, schema in schemas.items()
            for i, name in enumerate(schema.names)
        ],
        "target_table string, position int, column_name string",
    )
    return (
        columns_df.join(F.broadcast(counts_df), ["target_table", "position"], "left")
        .drop("position")
        .fillna(0)
    )

"""Parquet tables with declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StringType, StructField, StructType, VarcharType

from holdfast.errors import SchemaError


def stored_type(declared_type: DataType) -> DataType:
    """Return the storage type for a declared type. VARCHAR length limits are validated but not stored."""
    return StringType() if isinstance(declared_type, VarcharType) else declared_type


def stored_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(field.name, stored_type(field.dataType)) for field in schema]
    )


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "The input"
) -> None:
    """Raise `SchemaError` listing all required columns that are missing from ``df``."""
    actual_columns = set(df.columns)
    if missing := [name for name in columns if name not in actual_columns]:
        raise SchemaError(f"{table_name} lacks the columns: {', '.join(missing)}")


def require_schema(
    df: DataFrame, schema: StructType, table_name: str = "The input"
) -> None:
    """Raise `SchemaError` listing the columns of ``schema`` that are missing from ``df`` or have the wrong type."""
    require_columns(df, schema.names, table_name)
    actual = dict(df.dtypes)
    expected = {
        field.name: stored_type(field.dataType).simpleString() for field in schema
    }
    if errors := [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in expected.items()
        if actual[name] != dtype
    ]:
        raise SchemaError(f"{table_name} has mistyped columns: {'; '.join(errors)}")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, validate it against ``schema`` and select the declared columns."""
    df = spark.read.parquet(path)
    require_schema(df, schema, path)
    return df if df.columns == schema.names else df.select(*schema.names)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash of file metadata that changes when a file under ``paths`` is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = F.coalesce(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0)
    )
    return files_df.agg(F.hex(digest)).first()[0]


def create_local_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame backed by a local relation from a few records, such as settings or a loss history."""
    struct_type = StructType.fromDDL(schema)
    record_dicts = [dict(zip(struct_type.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(struct_type)), struct_type
    )

"""Lossless reading and writing of CSV files with a header row."""

import csv
import re
import uuid
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.columns import constant, quoted
from holdfast.operators.joins import join_lookup
from holdfast.sources import storage
from holdfast.sources.tables import create_local_table

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def reader_options() -> dict[str, object]:
    """Return options that read an empty field as null and ``""`` as an empty string, and reject header mismatches."""
    # Spark reads "" as null when nullValue is the empty string, so use a sentinel that never occurs in the data.
    return {
        **_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV files with headers to a new directory and return a DataFrame that reads them back."""
    df.write.options(**_DIALECT, lineSep="\n").csv(path)
    return df.sparkSession.read.options(**reader_options(), lineSep="\n").csv(
        path, schema=df.schema
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer: bool = False,
) -> DataFrame:
    """Read CSV files with headers using an explicit schema, string columns or an inferred schema.

    With an explicit schema, a malformed record fails the read. Schema inference is opt-in because it needs
    an extra pass over the files and drops leading zeros from ZIP codes.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No input at {path}")
    mode = "FAILFAST" if schema else "PERMISSIVE"
    return spark.read.options(**reader_options(), inferSchema=infer, mode=mode).csv(
        path, schema=schema
    )


def as_pattern(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_by_header(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` as strings, resolving them by name in each file's header, and add five metadata columns.

    ``source_file``, ``modified_at`` and the 1-based ``line_no`` identify a record's origin. ``absent`` lists the
    columns missing from its file, which are read as null. ``misshapen`` holds the raw record if its field count
    differs from the header's, and is null otherwise.
    """
    data_ddl = ", ".join(f"{quoted(name)} string" for name in columns)
    metadata_ddl = "source_file string, modified_at timestamp, absent array<string>, misshapen string"
    dfs = [create_local_table(spark, [], f"{data_ddl}, {metadata_ddl}")]
    for header, files in _group_files_by_header(spark, paths).items():
        header_names = next(csv.reader([header[: csv.field_size_limit()]]))
        schema = ", ".join(
            [
                *(f"_{index} string" for index in range(len(header_names))),
                "misshapen string",
            ]
        )
        options = reader_options() | {
            "enforceSchema": True,
            "columnNameOfCorruptRecord": "misshapen",
        }
        raw_df = spark.read.options(**options).csv(
            list(map(as_pattern, files)), schema=schema
        )
        data_cols = [
            (
                F.col(f"_{header_names.index(name)}")
                if name in header_names
                else F.lit(None)
            )
            for name in columns
        ]
        missing_names = constant([name for name in columns if name not in header_names])
        source_cols = ["_metadata.file_path", "_metadata.file_modification_time"]
        dfs.append(raw_df.select(*data_cols, *source_cols, missing_names, "misshapen"))
    return with_line_numbers(reduce(DataFrame.union, dfs), "source_file", "line_no")


def _read_lines_with_position(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    position = F.monotonically_increasing_id().alias("place")
    df = spark.read.text(list(paths)).select(
        "_metadata.file_path", "_metadata.file_block_start", position, "value"
    )
    return df.toDF("file", "block", "place", "line")


def _group_files_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, list[str]]:
    """Group files by their first non-empty line. Like any file scan, this holds one path per file on the driver."""
    lines_df = _read_lines_with_position(spark, paths).filter(
        "block = 0 AND line != ''"
    )
    headers_df = lines_df.groupBy("file").agg(F.min_by("line", "place").alias("header"))
    header_groups = headers_df.groupBy("header").agg(F.collect_list("file")).collect()
    return {header: sorted(map(unquote, files)) for header, files in header_groups}


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files into ``(file, line_no, line)``, numbering lines from 0. Large files are read in parallel."""
    lines_df = storage.materialize(_read_lines_with_position(spark, paths))
    blocks_df = lines_df.groupBy("file", "block").agg(
        F.count("*").alias("lines"), F.min("place").alias("first")
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("lines")
    offsets_df = blocks_df.select(
        "file", "block", (preceding_lines - F.col("first")).alias("shift")
    )
    joined_df = join_lookup(
        lines_df, offsets_df, ["file", "block"], spread_by=["place"]
    )
    return joined_df.select(
        "file", (F.col("place") + F.col("shift")).alias("line_no"), "line"
    )


def with_line_numbers(df: DataFrame, file_col: str, output_col: str) -> DataFrame:
    """Number each file's records from 1. ``df`` must not have been shuffled since `read_csv`.

    Multiline CSV files are not splittable, so each is read by one task and its records get consecutive IDs.
    """
    indexed_df = storage.checkpoint(
        df.withColumn("_position", F.monotonically_increasing_id())
    )
    offsets_df = indexed_df.groupBy(file_col).agg(F.min("_position").alias("_start"))
    joined_df = join_lookup(indexed_df, offsets_df, [file_col], spread_by=["_position"])
    line_no = (F.col("_position") - F.col("_start") + 1).cast("int")
    return joined_df.withColumn(output_col, line_no).drop("_position", "_start")

"""Validate customer scoring requests and score them with the saved model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import SchemaError
from holdfast.functions.columns import constant
from holdfast.functions.geo import parse_degrees
from holdfast.functions.text import is_decimal
from holdfast.operators.rows import ensure_parallelism
from holdfast.sources import csv_files, storage, versions
from holdfast.sources.tables import require_columns
from holdfast.telecom.customers import COORDINATE_LIMITS, with_plain_labels
from holdfast.telecom.features import RAW_FEATURES, RAW_NUMERIC_FEATURES
from holdfast.telecom.schema import CONTRACTS, FLAGS, FULL_VIEW_COLUMNS, KEY, NO_YES

ROW_KEY = ["request_id", "line_no"]
PREDICTION_COLUMNS = (
    "request_id bigint, line_no int, customer_id string, status string, probability double, prediction int, "
    "sent_at timestamp, source_file string, model_version string"
)
# Columns that trace a prediction back to its input and model.
LINEAGE_COLUMNS = ["sent_at", "source_file", "model_version"]


def bad_cells() -> Column:
    """Return an array of the columns that fail validation. Numbers are nullable; flags and contract are not."""

    def name_if_invalid(name: str, is_valid: Callable[[Column], Column]) -> Column:
        return F.when(is_valid(F.col(name)), None).otherwise(name)

    def name_if_invalid_coordinate(name: str) -> Column:
        return name_if_invalid(
            name,
            lambda col: col.isNull()
            | parse_degrees(col, COORDINATE_LIMITS[name]).isNotNull(),
        )

    numeric_columns = [
        name for name in RAW_NUMERIC_FEATURES if name not in COORDINATE_LIMITS
    ]
    # concat_ws drops nulls and supports codegen, whereas Spark evaluates array filters in interpreted mode.
    invalid_names = F.concat_ws(
        ",",
        *[name_if_invalid(name, lambda col: col.isin(NO_YES)) for name in FLAGS],
        name_if_invalid("contract", lambda col: col.isin(CONTRACTS)),
        *[
            name_if_invalid(name, lambda col: col.isNull() | is_decimal(col))
            for name in numeric_columns
        ],
        *map(name_if_invalid_coordinate, COORDINATE_LIMITS),
    )
    return F.regexp_extract_all(invalid_names, F.lit("[^,]+"), 0)


def _missing_input_columns() -> Column:
    return F.array_intersect("absent", constant([KEY, *RAW_FEATURES]))


def validate_rows(df: DataFrame) -> DataFrame:
    """Add ``bad_cells`` to deduplicated rows of raw strings and checkpoint the result. Outcome columns are optional.

    A CSV record with the wrong field count gets the single entry ``shape``, since its values may be misaligned.
    A record from a file that lacks required columns gets the names of those columns.
    """
    require_columns(df, [*ROW_KEY, KEY, *RAW_FEATURES], "The scoring input")
    errors = bad_cells()
    if "misshapen" in df.columns:
        schema_errors = F.when(
            F.size(_missing_input_columns()) > 0, _missing_input_columns()
        )
        errors = schema_errors.when(
            F.col("misshapen").isNotNull(), constant(["shape"])
        ).otherwise(errors)
    return ensure_parallelism(
        storage.checkpoint(df.withColumn("bad_cells", errors).drop("absent"))
    )


def filter_rejected_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.size("bad_cells") > 0)


def typed_features(validated_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the keys and raw features of the valid rows, cast and cleaned to match the training data."""
    numeric_exprs = {
        name: F.col(name).try_cast("double") for name in RAW_NUMERIC_FEATURES
    }
    coordinate_exprs = {
        name: parse_degrees(name, limit) for name, limit in COORDINATE_LIMITS.items()
    }
    valid_df = validated_df.filter(F.size("bad_cells") == 0).select(
        *ROW_KEY, KEY, *RAW_FEATURES, *keep
    )
    return with_plain_labels(valid_df.withColumns(numeric_exprs | coordinate_exprs))


@dataclass(frozen=True)
class SavedModel:
    """A loaded pipeline and the ``version`` directory it was loaded from."""

    version: str
    pipeline: PipelineModel


def model_version(spark: SparkSession, path: str) -> str:
    """Return the latest committed version directory under ``path``, or ``path`` itself if it already is a version."""
    version_dir = (
        path
        if storage.exists(spark, f"{path}/{versions.COMMIT_MARKER}")
        else versions.find_latest(spark, path)
    )
    if version_dir is None:
        raise FileNotFoundError(f"No saved model at {path}")
    return version_dir


def load_model(spark: SparkSession, path: str) -> SavedModel:
    version = model_version(spark, path)
    return SavedModel(version, PipelineModel.load(f"{version}/model"))


def score_rows(model: SavedModel, df: DataFrame) -> dict[str, DataFrame]:
    """Score deduplicated rows. Return ``predictions``, covering every row, and the rejected rows as ``quarantine``."""
    validated_df = validate_rows(df).withColumn("model_version", F.lit(model.version))
    rejected_df = filter_rejected_rows(validated_df)
    scored_df = model.pipeline.transform(
        typed_features(validated_df, LINEAGE_COLUMNS)
    ).select(
        *ROW_KEY,
        KEY,
        F.lit("scored").alias("status"),
        "probability",
        "prediction",
        *LINEAGE_COLUMNS,
    )
    unscored_df = rejected_df.select(
        *ROW_KEY, KEY, F.lit("rejected").alias("status"), *LINEAGE_COLUMNS
    )
    return {
        "predictions": scored_df.unionByName(unscored_df, allowMissingColumns=True),
        "quarantine": rejected_df,
    }


def read_request_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files with header rows. Each file is one request, with its modification time as ``sent_at``."""
    records_df = csv_files.read_by_header(spark, paths, FULL_VIEW_COLUMNS)
    return records_df.withColumn(
        "request_id", F.xxhash64("source_file")
    ).withColumnRenamed("modified_at", "sent_at")


def read_requests(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read the distinct rows to score from ``csv`` files or a ``parquet`` table. A missing feature column is an error."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No input at {path}")
    if file_format == "parquet":
        df = spark.read.parquet(path).distinct().withColumn("source_file", F.lit(path))
        return (
            df
            if "sent_at" in df.columns
            else df.withColumn("sent_at", F.lit(None).cast("timestamp"))
        )
    df = read_request_files(spark, [path])
    if (
        invalid_file := df.select(
            "source_file", _missing_input_columns().alias("names")
        )
        .filter("size(names) > 0")
        .first()
    ):
        raise SchemaError(
            f"{invalid_file.source_file} lacks the columns: {', '.join(invalid_file.names)}"
        )
    return df

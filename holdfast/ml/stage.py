"""Base classes for defining Spark ML estimators and persistable models as dataclasses.

Both work in ``Pipeline`` and ``PipelineModel``. A model's fields hold its fitted state. State that grows
with the data is stored as a DataFrame and saved as Parquet alongside the metadata that holds the small values.
"""

import io
import json
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.session import run_concurrently
from holdfast.sources import storage

_METADATA_FILE = "metadata/part-00000"


@dataclass
class BaseEstimator(Estimator):
    """An estimator whose parameters are dataclass fields. Use ``dataclasses.replace`` to override them."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


@dataclass
class BaseTransformer(Model, MLWritable, MLReadable):
    """A transformer whose fields are JSON-serializable values, NumPy arrays, DataFrames or MLlib models."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


def _save_field(spark: SparkSession, path: str, value: object) -> dict:
    if isinstance(value, DataFrame):
        value.write.parquet(path)
        return {"kind": "table", "schema": value.schema.jsonValue()}
    if isinstance(value, MLWritable):
        value.save(path)
        return {"kind": "model"}
    if isinstance(value, np.ndarray):
        buffer = io.BytesIO()
        np.savez_compressed(buffer, array=value)
        storage.write_bytes(spark, path, buffer.getvalue())
        return {"kind": "array"}
    return {"kind": "value", "value": value}


def _load_field(spark: SparkSession, path: str, field_metadata: dict) -> object:
    if field_metadata["kind"] == "table":
        return spark.read.schema(StructType.fromJson(field_metadata["schema"])).parquet(
            path
        )
    if field_metadata["kind"] == "model":
        return DefaultParamsReader.loadParamsInstance(path, spark)
    if field_metadata["kind"] == "array":
        return np.load(io.BytesIO(storage.read_bytes(spark, path)))["array"]
    return field_metadata["value"]


class _StageWriter(MLWriter):
    def __init__(self, stage: BaseTransformer):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        spark, stage = self.sparkSession, self.stage
        field_names = [field.name for field in fields(stage)]
        field_metadata = run_concurrently(
            spark,
            [
                partial(_save_field, spark, f"{path}/{name}", getattr(stage, name))
                for name in field_names
            ],
        )
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "fields": dict(zip(field_names, field_metadata)),
        }
        storage.write_bytes(
            spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata).encode()
        )


class _StageReader(MLReader):
    def __init__(self, stage_class: type[BaseTransformer]):
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> BaseTransformer:
        spark = self.sparkSession
        field_metadata = json.loads(
            storage.read_bytes(spark, f"{path}/{_METADATA_FILE}")
        )["fields"]
        return self.stage_class(
            **{
                name: _load_field(spark, f"{path}/{name}", entry)
                for name, entry in field_metadata.items()
            }
        )

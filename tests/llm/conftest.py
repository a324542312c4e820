import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark, table, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    with_conflicting_columns(
        table(DOCUMENT_COLUMNS, make_edge_case_rows())
    ).repartition(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(table) -> DataFrame:
    return table(DOCUMENT_COLUMNS, [])

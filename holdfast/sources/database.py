"""Parallel JDBC reads of SQL query results from a relational database."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

SETTING_PREFIX = "spark.holdfast.jdbc."


def connection_options(spark: SparkSession) -> dict[str, str]:
    """Return JDBC options from the ``spark.holdfast.jdbc.*`` settings, such as ``url``, ``user`` and ``password``.

    If no URL is configured, build a PostgreSQL connection from the environment variables DB_HOST,
    DB_PORT, DB_NAME, DB_USER and DB_PASSWORD.
    """
    options = {
        key.removeprefix(SETTING_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTING_PREFIX)
    }
    if "url" in options:
        return options
    try:
        url = "jdbc:postgresql://{DB_HOST}:{DB_PORT}/{DB_NAME}".format_map(os.environ)
        return {
            "url": url,
            "user": os.environ["DB_USER"],
            "password": os.environ["DB_PASSWORD"],
            **options,
        }
    except KeyError as missing_var:
        raise RuntimeError(
            f"No database is configured: set {SETTING_PREFIX}url or {missing_var}."
        ) from None


def read_query(
    spark: SparkSession,
    query: str,
    partition_column: str | None = None,
    bounds: tuple | None = None,
    num_partitions: int = 8,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Push ``query`` down to the configured database and return the result as a typed DataFrame.

    Set ``partition_column`` to a numeric or date column of the result to read range partitions over parallel
    connections. Otherwise a single task fetches all rows, which is only suitable for small results. ``bounds``
    set the partition stride and do not filter rows; passing them avoids an extra MIN/MAX query.
    Pass JDBC ``options`` to connect to a database other than the configured one.
    """
    jdbc_options = {"fetchsize": 10_000, **(options or connection_options(spark))}

    def build_reader(statement: str) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            **jdbc_options | {"dbtable": f"({statement}) fetched"}
        )

    if partition_column is None:
        return build_reader(query).load()
    bounds_query = f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM ({query}) ranged"
    low, high = bounds or build_reader(bounds_query).load().first()
    partitioning = {
        "partitionColumn": partition_column,
        "lowerBound": low,
        "upperBound": high,
        "numPartitions": num_partitions,
    }
    return build_reader(query).options(**({} if low is None else partitioning)).load()

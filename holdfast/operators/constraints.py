"""Database-style constraint checks that return the violating rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import ConstraintError
from holdfast.operators.joins import join_lookup


def with_parent_flag(
    rows: DataFrame, parents: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``parents``. Null keys never match."""
    parent_keys = parents.select(key).distinct().withColumn(name, F.lit(True))
    return (
        join_lookup(rows, parent_keys, [key])
        .withColumn(name, F.col(name).isNotNull())
        .select(*rows.columns, name)
    )


def null_violations(rows: DataFrame, column: str) -> DataFrame:
    return rows.filter(F.col(column).isNull())


def unique_violations(rows: DataFrame, column: str) -> DataFrame:
    """Return all rows with a duplicate non-null value in ``column``."""
    duplicate_keys = rows.groupBy(column).count().filter(F.col("count") > 1)
    return (
        with_parent_flag(rows, duplicate_keys, column, "_repeated")
        .filter("_repeated")
        .drop("_repeated")
    )


def foreign_key_violations(
    rows: DataFrame, parents: DataFrame, column: str, unique: bool = False
) -> DataFrame:
    """Return rows whose non-null foreign key is missing from ``parents``.

    Set ``unique`` if the column has no duplicates, which rules out skew and allows a plain anti join.
    """
    non_null_rows = rows.filter(F.col(column).isNotNull())
    if unique:
        return non_null_rows.join(parents, column, "left_anti").select(*rows.columns)
    return (
        with_parent_flag(non_null_rows, parents, column, "_found")
        .filter(~F.col("_found"))
        .drop("_found")
    )


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `ConstraintError` with up to five example rows if there are any violations."""
    if examples := violations.take(5):
        raise ConstraintError(
            f"{message}, for example: {[example.asDict() for example in examples]}"
        )

"""Helpers for column references and literals in expressions.

Every ``Column`` method call is a round trip to the JVM. Code that builds expressions for dozens of columns
therefore uses these helpers to generate a single SQL expression per column.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def prevent_inlining(value: Column) -> Column:
    """Stop predicate pushdown from copying an expensive expression into every filter on its result."""
    return F.explode(F.array(value))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | list | tuple | None) -> str:
    """Format a value or a list of values as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, list | tuple):
        return f"array({', '.join(map(literal, value))})"
    return str(value)


def constant(value: str | float | list | tuple | None) -> Column:
    return F.expr(literal(value))


def as_double(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), NULL)"

"""Validate, parse and encode string columns. Comparisons are case- and whitespace-sensitive."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnLike, as_column, literal, quoted

BLANK_PATTERN = r"\A\p{IsWhite_Space}*+\z"
# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_CSV_RECORD_PATTERN = rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"


def is_blank(text: ColumnLike) -> Column:
    """Check whether the text is empty or contains only Unicode whitespace."""
    return as_column(text).rlike(BLANK_PATTERN)


def is_integer(text: ColumnLike) -> Column:
    """Check for ASCII digits with an optional minus sign, ignoring leading and trailing spaces."""
    return as_column(text).rlike(r"\A *+-?[0-9]++ *+\z")


def is_decimal(text: ColumnLike) -> Column:
    """Check for an integer with an optional fractional part. ``1e3``, ``NaN`` and ``12,5`` do not match."""
    return as_column(text).rlike(r"\A *+-?[0-9]++(?:\.[0-9]++)? *+\z")


def field(text: ColumnLike, separator: str, position: int) -> Column:
    """Return the untrimmed field at a one-based position, or an empty string if there are too few fields."""
    return F.split_part(as_column(text), F.lit(separator), F.lit(position))


def file_sort_key(path: ColumnLike) -> Column:
    """Build a sort key from the last number in the file name, then the path. Files without a number sort first."""
    number = F.regexp_extract(path, r"([0-9]++)[^0-9/]*+\z", 1).try_cast(
        "decimal(38, 0)"
    )
    return F.struct(number.alias("number"), as_column(path).alias("path"))


def parse_csv_fields(line: ColumnLike) -> Column:
    """Parse an RFC 4180 record into an array of unquoted fields, or null if the quoting is malformed."""
    line = as_column(line)

    def unquote(raw: Column) -> Column:
        inner = raw.substr(F.lit(2), F.length(raw) - 2)
        return F.when(
            raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(raw)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.rlike(r'["\r\n]'), F.split(line, ",")).when(
        line.rlike(_CSV_RECORD_PATTERN), F.transform(raw_fields, unquote)
    )


def parse_amount(text: ColumnLike) -> Column:
    """Parse a monetary amount such as ``52,100``. Return null for placeholders, signed values and overflows."""
    digits = F.trim(F.replace(as_column(text), F.lit(",")))
    return F.when(
        digits.rlike(r"\A[0-9]++(?:\.[0-9]++)?\z"), digits.try_cast("decimal(10,2)")
    )


def fill_blank(text: ColumnLike, label: str) -> Column:
    """Replace null and blank text with ``label``."""
    return F.when(~is_blank(text), as_column(text)).otherwise(label)


def map_values(value: ColumnLike, mapping: Mapping, default: object = None) -> Column:
    """Look up a value in a small dictionary. Return ``default`` for nulls and unmapped values."""
    value = as_column(value)
    cases = F
    for old, new in mapping.items():
        cases = cases.when(value == old, new)
    return cases.otherwise(default) if mapping else F.lit(default)


def replace_values(value: ColumnLike, mapping: Mapping) -> Column:
    """Replace the values in ``mapping`` and leave all others unchanged."""
    return map_values(value, mapping, default=as_column(value))


def ordinal_encode(name: str, categories: Sequence[str]) -> Column:
    """Encode a column's value as its zero-based index in ``categories``, or null if it is not listed."""
    cases = " ".join(
        f"WHEN {literal(category)} THEN {code}"
        for code, category in enumerate(categories)
    )
    return F.expr(f"CASE {quoted(name)} {cases} END")


def count_equal(columns: Sequence[ColumnLike], value: object) -> Column:
    """Count how many of a row's ``columns`` equal ``value``, using null-safe equality."""
    return reduce(
        operator.add,
        (as_column(column).eqNullSafe(value).cast("int") for column in columns),
    )


def pair_id(left: ColumnLike, right: ColumnLike) -> Column:
    """Build an order-independent identifier for a pair of values."""
    return F.concat_ws("-", F.least(left, right), F.greatest(left, right))

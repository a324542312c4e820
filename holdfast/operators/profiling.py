"""Column profiling: missing values, cardinality, frequencies and types. Each profile takes a single scan."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import as_double, constant, literal, quoted
from holdfast.functions.numeric import safe_divide
from holdfast.functions.text import BLANK_PATTERN, is_decimal
from holdfast.operators.ordering import report_rank, with_running_aggregates
from holdfast.operators.rows import melt, numeric_columns, fill_missing_names

# Sentinel strings that source systems use for missing values.
PLACEHOLDERS = ("-", ".", "?", "None", "Unknown", "N/A")
# Ordered from narrowest to widest: each type can represent the values of the types before it.
CELL_TYPES = ("empty", "integer", "decimal", "text")


def _aggregate_per_column(
    rows: DataFrame, columns: Sequence[str], build_aggs: Callable[[str], dict[str, str]]
) -> DataFrame:
    """Return one row of named SQL aggregates per column. Each task emits a single row regardless of input size."""

    def build_struct_sql(name: str) -> str:
        fields = {"column_name": literal(name), **build_aggs(name)}
        return f"struct({', '.join(f'{expr} AS {alias}' for alias, expr in fields.items())})"

    return rows.selectExpr(
        f"array({', '.join(map(build_struct_sql, columns))}) AS figures"
    ).select(F.inline("figures"))


def gap_profile(rows: DataFrame) -> DataFrame:
    """Count nulls, blanks, placeholders and negative numbers per column, and rank the columns by null count."""
    numeric_cols = numeric_columns(rows)
    dtypes = dict(rows.dtypes)

    def build_quality_aggs(name: str) -> dict[str, str]:
        value = as_double(name) if name in numeric_cols else quoted(name)
        is_string = dtypes[name] == "string"
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({value})",
            "blank_count": (
                f"count_if({value} RLIKE {literal(BLANK_PATTERN)})"
                if is_string
                else "0L"
            ),
            "placeholder_count": (
                f"count_if(array_contains({literal(PLACEHOLDERS)}, {value}))"
                if is_string
                else "0L"
            ),
            "negative_count": (
                f"count_if({value} < 0)" if name in numeric_cols else "0L"
            ),
        }

    return _aggregate_per_column(rows, rows.columns, build_quality_aggs).select(
        "column_name",
        "row_count",
        "null_count",
        (100 * safe_divide("null_count", "row_count")).alias("null_pct"),
        "blank_count",
        "placeholder_count",
        "negative_count",
        report_rank("null_count", "column_name").alias("worst_rank"),
    )


def column_roles(rows: DataFrame, key: str) -> DataFrame:
    """Compute each column's exact distinct count and infer its role from its name, cardinality and type."""
    counts = (
        melt(rows, rows.columns, name="column_name", as_type="string")
        .groupBy("column_name")
        .agg(F.count_distinct("value").alias("distinct_count"))
    )
    name = F.col("column_name")
    distinct_count = F.col("distinct_count")
    role = (
        F.when(name == key, "key")
        .when(name.endswith("_id"), "id")
        .when(distinct_count <= 1, "constant")
        .when(
            name.isin(numeric_columns(rows)),
            F.when(distinct_count > 2, "interval").otherwise("binary"),
        )
        .otherwise("categorical")
    )
    return fill_missing_names(
        counts, "column_name", rows.columns, {"distinct_count": 0}
    ).withColumn("column_role", role)


def approximate_cardinalities(
    rows: DataFrame, columns: Sequence[str], sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct counts per column with HyperLogLog sketches (about 1% error). ``is_constant`` is exact."""

    def build_cardinality_aggs(name: str) -> dict[str, str]:
        value = quoted(name)
        # Hash the values first because the sketch ignores empty strings.
        sketch = (
            f"hll_sketch_agg(nvl2({value}, xxhash64({value}), NULL), {sketch_bits})"
        )
        return {
            "distinct_estimate": f"hll_sketch_estimate({sketch})",
            "is_constant": f"min({value}) <=> max({value})",
        }

    return _aggregate_per_column(rows, columns, build_cardinality_aggs)


def frequencies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count, share and frequency rank of every non-null value in each column."""
    counts = (
        melt(rows, columns, name="column_name", value="category", as_type="string")
        .dropna()
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("customers"), F.lit(1).alias("place"))
    )
    ranked = with_running_aggregates(
        counts,
        ["column_name"],
        [F.desc("customers"), "category"],
        sums=["customers", "place"],
    )
    return ranked.select(
        "column_name",
        "category",
        "customers",
        safe_divide("customers", "customers_overall").alias("share"),
        F.col("place_so_far").cast("int").alias("frequency_rank"),
    )


def infer_column_types(
    rows: DataFrame, file_id: str, columns: Sequence[str]
) -> DataFrame:
    """Infer the narrowest type in `CELL_TYPES` that fits all string values, per file and column."""
    value = F.col("value")
    type_index = (
        F.when(value.isNull() | (F.trim(value) == ""), CELL_TYPES.index("empty"))
        .when(~is_decimal(value), CELL_TYPES.index("text"))
        .when(value.contains("."), CELL_TYPES.index("decimal"))
        .otherwise(CELL_TYPES.index("integer"))
    )
    return (
        rows.select(file_id, F.posexplode(F.array(*columns)).alias("position", "value"))
        .groupBy(file_id, "position")
        .agg(constant(CELL_TYPES)[F.max(type_index)].alias("inferred_type"))
        .select(
            file_id,
            constant(columns)[F.col("position")].alias("column_name"),
            "inferred_type",
        )
    )

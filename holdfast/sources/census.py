"""Readers for census sheets, which have one column per area and one row per metric."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.text import parse_csv_fields, field, file_sort_key, parse_amount
from holdfast.operators.rows import last_per_key

HEADER_ROW = -1
# Zero-based data row index of each metric in an income sheet.
INCOME_ROWS = {"median_income": 13, "mean_income": 14}
_RECORD_PATTERN = r'((?:"[^"]*+"|[^"\r\n]++)*+)(?:\r\n|\r|\n)'


def read_sheets(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV exports of sheets into ``(sheet_id, row_no, cells)``, using `file_sort_key` as the sheet ID.

    Blank lines count as rows, and quoted cells may span lines. Sheets are small, so each is read by a single task.
    """
    files = spark.read.text(list(paths), wholetext=True)
    records = F.regexp_extract_all(
        F.concat(F.ltrim("value", F.lit("\ufeff")), F.lit("\n")),
        F.lit(_RECORD_PATTERN),
        1,
    )
    df = files.select(
        file_sort_key("_metadata.file_path").alias("sheet_id"),
        F.posexplode(records).alias("at", "row"),
    )
    return df.select(
        "sheet_id",
        (F.col("at") + HEADER_ROW).alias("row_no"),
        parse_csv_fields("row").alias("cells"),
    )


def transpose_by_zip(
    sheets_df: DataFrame, metric_rows: Mapping[str, int] = INCOME_ROWS
) -> DataFrame:
    """Transpose ``(sheet_id, row_no, cells)`` into one row per ZIP code with one column per metric.

    Area columns are identified by a header such as ``ZONE5 01234``. Cells that do not parse as
    amounts, such as ``-`` or ``250,000+``, become null. Duplicate ZIP codes are resolved by keeping
    the rightmost column of the latest sheet.
    """

    def get_cell(row_no: int):
        return F.max(F.when(F.col("row_no") == row_no, F.col("cell")))

    transposed_df = (
        sheets_df.filter(F.col("row_no").isin(HEADER_ROW, *metric_rows.values()))
        .select("sheet_id", "row_no", F.posexplode("cells").alias("column_no", "cell"))
        .groupBy("sheet_id", "column_no")
        .agg(
            get_cell(HEADER_ROW).alias("header"),
            *[
                parse_amount(get_cell(row_no)).alias(name)
                for name, row_no in metric_rows.items()
            ],
        )
    )
    areas_df = transposed_df.withColumn("zip_code", field("header", " ", 2)).filter(
        ~F.col("header").contains("Unnamed") & F.col("zip_code").rlike(r"\A[0-9]{5}\z")
    )
    return last_per_key(areas_df, ["zip_code"], ["sheet_id", "column_no"]).select(
        "zip_code", *metric_rows
    )

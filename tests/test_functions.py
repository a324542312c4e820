import csv
import io
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from holdfast.functions import geo, numeric, text
from holdfast.functions.columns import constant
from tests.datasets import EDGE_CASE_STRINGS


@pytest.fixture
def apply(table):
    """Return a helper that evaluates an expression on column ``x`` for each input value."""

    def evaluate(expression, data_type: str, values) -> list:
        return [
            row[0]
            for row in table(f"x {data_type}", zip(values)).select(expression).collect()
        ]

    return evaluate


def test_constants_round_trip_through_sql(spark):
    values = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "two\nlines",
        0.1,
        1e-300,
        -math.inf,
        2**40,
        None,
        ["a", "b"],
    ]
    assert list(spark.range(1).select(*map(constant, values)).first()) == values


def test_fill_blank_replaces_blank_and_null_strings(apply):
    assert apply(
        text.fill_blank("x", "-"), "string", ["", " \t", "\u00a0", None, " a"]
    ) == ["-", "-", "-", "-", " a"]


def test_parse_amount_returns_decimal_or_null(apply):
    values = ["52,100", " 1.005 ", "-", "250,000+", "-5", "100,000,000", "1\n", None]
    assert apply(text.parse_amount("x"), "string", values) == [
        Decimal(52100),
        Decimal("1.01"),
        *[None] * 6,
    ]


def test_csv_records_round_trip(apply):
    rng = random.Random(1)
    records = [
        rng.choices([value for value in EDGE_CASE_STRINGS if value is not None], k=3)
        for _ in range(200)
    ]
    records.append(['"' * 100_000, "," * 100_000])

    def to_csv_line(record: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        apply(text.parse_csv_fields("x"), "string", map(to_csv_line, records))
        == records
    )


def test_parse_csv_fields_returns_null_for_malformed_quoting(apply):
    assert (
        apply(text.parse_csv_fields("x"), "string", ['a,"b', 'a"b', '"a"b', "a\nb"])
        == [None] * 4
    )


def test_parse_degrees_rounds_exact_decimal_half_to_even(apply):
    values = [
        "1.000005",
        "1.000015",
        "-1.000025",
        "1.000005" + "0" * 60 + "1",
        " 90 ",
        "90.0000001",
        "1e1",
        "9" * 50,
        "",
    ]
    assert apply(geo.parse_degrees("x", 90), "string", values) == [
        1.0,
        1.00002,
        -1.00002,
        1.00001,
        90.0,
        *[None] * 4,
    ]


def test_grid_cell_is_exact_at_boundaries(apply):
    assert apply(geo.grid_cell("x", 10), "double", [0.3, 34.3, -0.00001, -117.3]) == [
        3,
        343,
        -1,
        -1173,
    ]


def test_great_circle_distance(spark):
    def distance_km(*degrees: float):
        return geo.haversine_km(
            *[geo.to_fixed_point(F.lit(value)) for value in degrees]
        )

    actual = (
        spark.range(1)
        .select(
            distance_km(0, 0, 90, 0),
            distance_km(0, 0, 0, 180),
            distance_km(5, 180, 5, -180),
        )
        .first()
    )
    assert list(actual) == pytest.approx([6371 * math.pi / 2, 6371 * math.pi, 0])


def test_clip_preserves_nulls(apply):
    assert apply(numeric.clip("x", 18, 80), "int", [1, 50, 99, None]) == [
        18,
        50,
        80,
        None,
    ]


def test_count_edges_below_produces_right_closed_bins(apply):
    assert apply(numeric.count_edges_below("x", [1, 2]), "int", [0, 1, 2, 3, None]) == [
        0,
        0,
        1,
        2,
        None,
    ]


def test_equal_width_bins_are_exact_for_decimals(apply):
    bin_index = numeric.equal_width_bin(
        F.col("x"), F.lit(Decimal("0.1")), F.lit(Decimal("1.1")), 10
    )
    assert apply(
        bin_index, "decimal(10,2)", [Decimal(i) / 10 for i in range(1, 12)]
    ) == [*range(10), 9]


def test_uniform_samples_are_unbiased_and_uncorrelated(spark):
    samples_df = spark.range(20_000).select(
        numeric.uniform("id", "a").alias("a"),
        numeric.uniform("id", "b").alias("b"),
        "id",
    )
    mean, corr_a_b, corr_a_id = samples_df.agg(
        F.avg("a"), F.corr("a", "b"), F.corr("a", "id")
    ).first()
    assert mean == pytest.approx(0.5, abs=0.01)
    assert max(abs(corr_a_b), abs(corr_a_id)) < 0.03

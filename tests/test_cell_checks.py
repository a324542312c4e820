"""Tests for the cell validation applied to every scoring input row."""

from holdfast.telecom.features import RAW_NUMERIC_FEATURES
from holdfast.telecom.schema import FLAGS
from holdfast.telecom.scoring import bad_cells


def test_bad_cells_lists_invalid_columns_in_order_without_higher_order_functions(table):
    valid_record = {
        **dict.fromkeys(FLAGS, "No"),
        "contract": "One Year",
        **dict.fromkeys(RAW_NUMERIC_FEATURES, "1.5"),
    }
    # These invalid values are synthetic test data.
    invalid_values = {
        FLAGS[0]: None,
        FLAGS[-1]: "yes",
        "contract": "",
        "cltv": "12,5",
        "latitude": "91",
    }
    records = [
        valid_record,
        valid_record | dict.fromkeys(RAW_NUMERIC_FEATURES),
        valid_record | invalid_values,
    ]
    df = table(
        ", ".join(f"{name} string" for name in valid_record),
        [tuple(record.values()) for record in records],
    )
    result_df = df.select(bad_cells().alias("names"))
    assert [row.names for row in result_df.collect()] == [[], [], list(invalid_values)]
    assert "lambdafunction" not in result_df._jdf.queryExecution().toString()

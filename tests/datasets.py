"""Derived test datasets. All rows added here are synthetic, and many are deliberately malformed."""

import math
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.telecom.schema import TABLES

MIDNIGHT = datetime(2025, 8, 1, tzinfo=UTC)

EDGE_CASE_COORDINATES = [
    "89.99, 0",
    "89.99, 179.5",
    "0, 179.99",
    "0, -179.99",
    "0, 180",
    "-0.05, -0.05",
    "10.000005, 10.000015",
    "10.0000050000000000001, 10.000025",
    "20, 20",
    "20, 20.01",
    "20, 19.99",
    "20, 20",
    "20, 20",
    "90.000001, 0",
    " 007.5 , 8 ,9",
    "1e1, 5",
    "5.,5",
    "12.5",
    "",
    None,
]
EDGE_CASE_STRINGS = [
    'a "b", c',
    " padded ",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\u00a0\u2003",
    "",
    None,
    "None",
    "żółć 🙂",
    '""',
    "#x",
]
INCOME_LINES = [
    "00001,1.005,-1.005",
    "00001,2,2",
    '"00002","  7 ",""',
    "00003,99999999.994,1",
    "00004,99999999.995,1",
    "00005,1e3,.5",
    "00006, ,1",
    "000007,1,1",
    ",1,1",
    ",x,1",
    '"0,""8",1,1',
    '0"9,1,1',
    '"00"10,1,1',
    '"00011,1,1',
    "00012,1",
    "00013,1,1,",
    "🙂🙂🙂🙂🙂,1,1",
    "",
]
POPULATION_LINES = [
    "7,00001,1",
    " 007 ,00002,1",
    "8,00003,2147483648",
    "9223372036854775808,00004,1",
    "9,00005,1.0",
]
STATUS_LINES = [
    'ODD-00,,Q3,1,Churned,Yes,,,Price,"said ""no"",\nthen left"',
    "ODD-00,,,,,No,,,,",
    "NEW ,,,x,,,,,,",
    "NEW ,,,,,,,,,",
]


def derive_dataset(
    source_dir: str,
    target_dir: Path,
    transform: Callable[[str, list[dict]], list[dict]],
) -> str:
    """Copy every table from ``source_dir`` to ``target_dir``, applying ``transform`` to its rows."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(transform(name, table.to_pylist()), table.schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def _make_customer_rows(**columns: list) -> list[dict]:
    iterators = {name: cycle(values) for name, values in columns.items()}
    return [
        {
            "customer_id": f"ODD-{i:02}",
            **{name: next(it) for name, it in iterators.items()},
        }
        for i in range(2 * len(EDGE_CASE_COORDINATES))
    ]


def _make_raw_line_rows(file_id: int, table_name: str, lines: list[str]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "line_no": i,
            "target_table": table_name,
            "sent_at": MIDNIGHT - timedelta(hours=i),
            "line": line,
        }
        for i, line in enumerate(["header", *lines])
    ]


def _make_trial_row(
    trial_id: int, score: float | None, params: list[tuple] | None
) -> dict:
    entries = params and [{"name": name, "value": value} for name, value in params]
    return {
        "trial_id": trial_id,
        "study_name": "odd",
        "state": "COMPLETE",
        "score": score,
        "params": entries,
    }


def _make_history_rows(trial_id: int, val_aucs: list[float | None]) -> list[dict]:
    return [
        {"trial_id": trial_id, "epoch": 2 * i, "loss": math.nan, "val_auc": auc}
        for i, auc in enumerate(val_aucs)
    ]


def with_awkward_rows(name: str, rows: list[dict]) -> list[dict]:
    """Append edge-case rows: polar coordinates, ties, overflows, malformed quoting, duplicates and nulls."""
    cell_overrides = [
        ("latitude", "90.00001"),
        ("longitude", " -180 "),
        ("age", ""),
        ("cltv", "1e2"),
        ("senior", None),
        ("city", None),
    ]
    edge_case_rows = {
        "demographics": _make_customer_rows(
            age=[None, -1, 2_147_483_647, 40], gender=EDGE_CASE_STRINGS
        ),
        "customer_location": _make_customer_rows(
            lat_long=EDGE_CASE_COORDINATES,
            city=["Other", "OTHER", ""],
            zip_code=["ODD 1", "ODD 2", None],
        ),
        "churn_service": _make_customer_rows(
            monthly_charge=[Decimal("99999999.99"), Decimal("-99999999.99"), None],
            offer=["None", "Offer wasn't made", None, ""],
            tenure_months=[6, 7, None],
        ),
        "churn_status": _make_customer_rows(
            churn_label=["Yes", "No", "No", "Yes", "No", "No", "yes"],
            churn_reason=EDGE_CASE_STRINGS,
        ),
        "population": [
            {"id": -2, "zip_code": "ODD 1"},
            {"id": -1, "zip_code": "ODD 1", "population": 5},
        ],
        "income": [
            {"zip_code": "ODD 1", "median_income": Decimal("1234.56")},
            {"zip_code": "00002", "mean_income": Decimal(1)},
        ],
        "census_sheet": [
            {
                "sheet_id": 99,
                "row_no": -1,
                "cells": [
                    "Z 00001",
                    "Z 00002",
                    "Z 00001 x",
                    "Unnamed 00003",
                    "Z 00004\n",
                    "Z 00005",
                ],
            },
            {
                "sheet_id": 99,
                "row_no": 13,
                "cells": ["1", "100,000,000", " 1,2.345 ", "4", "5"],
            },
        ],
        "import_lines": 2
        * (
            _make_raw_line_rows(-1, "income", INCOME_LINES)
            + _make_raw_line_rows(-2, "population", POPULATION_LINES)
            + _make_raw_line_rows(-3, "churn_status", STATUS_LINES)
            + _make_raw_line_rows(-4, "no_such_table", ["a,b,c"])
        ),
        "scoring_rows": 2
        * [
            rows[i] | {"request_id": -1, "line_no": i + 1, column: value}
            for i, (column, value) in enumerate(cell_overrides)
        ],
        "model_scores": 2
        * _make_customer_rows(
            model_name=["odd"],
            split=["dev", "dev", "alone"],
            probability=[
                0.0,
                1.0,
                0.4,
                0.5,
                0.7,
                0.5,
                math.nan,
                math.inf,
                -1.0,
                None,
                0.15,
            ],
            scored_at=[MIDNIGHT, MIDNIGHT - timedelta(microseconds=1)],
        ),
        "tuning_trials": [
            _make_trial_row(
                -4, 0.5, [("a", math.nan), ("a", 1.0), ("a", 2.0), (None, 1.0)]
            ),
            _make_trial_row(-3, 0.9, None),
            _make_trial_row(-2, 0.9, [("a", 1.0), ("b", None)]),
            _make_trial_row(-1, math.nan, []),
        ],
        "training_history": [
            *_make_history_rows(-1, [None] * 13),
            *_make_history_rows(-2, [0.5] * 13 + [0.9]),
            *_make_history_rows(-3, [math.nan] * 11 + [0.1]),
        ],
    }
    return rows + edge_case_rows[name]

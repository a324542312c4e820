"""Tests that the exploration report fits each imputer once and counts measure pairs per batch."""

from collections import Counter
from itertools import combinations

import pytest

from holdfast.operators.distributions import pair_counts
from holdfast.plans import exploration, imputation
from holdfast.sources.storage import checkpoint


@pytest.mark.parametrize("by", [[], ["kind"], ["kind", "row"]])
def test_pairs_are_counted_without_exploding_rows(table, by):
    records = [
        {
            "c": i % 4,
            "a": None if i % 7 == 0 else i // 4 % 4,
            "b": i // 3 % 4,
            "gap": None,
        }
        | {"kind": [None, "x", "y"][i % 3], "row": i % 2}
        for i in range(200)
    ]
    df = table(
        "c int, a int, b int, gap int, kind string, row int",
        [tuple(row.values()) for row in records],
    )
    expected = Counter(
        (col_1, col_2, row[col_1], row[col_2], *[row[name] for name in by])
        for row in records
        for col_1, col_2 in combinations("abc", 2)
        if row[col_1] is not None
    )
    counts_df = pair_counts(checkpoint(df), ["c", "a", "b", "gap"], by, bins=4)
    assert {row[:-1]: row.customers for row in counts_df.collect()} == expected
    assert "Generate" not in counts_df._jdf.queryExecution().optimizedPlan().toString()


def test_shift_tables_and_charts_reuse_imputation_results(
    spark, tiny_dir, table, monkeypatch, configure, tmp_path
):
    calls = []
    stub_df = table("observed double, completed double", [(20.0, 20.0), (None, 30.0)])
    for name in ("income_sets", "age_sets"):
        monkeypatch.setattr(
            imputation, name, lambda _, name=name: calls.append(name) or stub_df
        )
    for name in ("describe_sets", "chart_sets", "refill_hidden_ages"):
        monkeypatch.setattr(imputation, name, lambda _: stub_df)
    monkeypatch.setattr(
        exploration.anomalies, "find_anomalies", lambda _: (None, stub_df)
    )
    monkeypatch.setattr(exploration.anomalies, "anomaly_reasons", lambda *_: stub_df)
    for section in ("TRAIN_REPORTS", "VIEW_REPORTS", "ANOMALY_REPORTS"):
        imputation_reports = {
            name: report
            for name, report in getattr(exploration, section).items()
            if "imputation" in name
        }
        monkeypatch.setattr(exploration, section, imputation_reports)
    monkeypatch.setattr(exploration, "REFILL_REPORTS", {})
    configure("spark.holdfast.output.dir", str(tmp_path))

    row_counts = dict(exploration.exploration_report(spark, tiny_dir).collect())
    assert {
        "income_imputation_shift",
        "age_imputation_shift",
        "imputation_charts",
    } <= set(row_counts)
    assert sorted(calls) == ["age_sets", "income_sets"]

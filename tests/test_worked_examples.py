"""Test reports on a small synthetic dataset against hand-calculated values."""

import math
from collections.abc import Callable

import pytest

from holdfast.plans import churn, evaluation, profile
from tests import datasets

# Each row is (split, probability, label, tenure, referrals). Three probabilities equal a threshold, two are tied
# across classes, and the test split has no churners.
SCORED_ROWS = [
    ("dev", 0.9, "Yes", 6, 1),
    ("dev", 0.6, "Yes", 6, 1),
    ("dev", 0.6, "No", 6, -1),
    ("dev", 0.5, "Yes", 6, 1),
    ("dev", 0.4, "No", 6, 2),
    ("dev", 0.1, "No", 6, 3),
    ("test", 0.7, "No", 7, 4),
    ("test", 0.2, "No", 7, 8),
]
# Each trial is (state, score, positive class weight).
TRIALS = [
    ("COMPLETE", 0.7, 3),
    ("COMPLETE", 0.9, 2),
    ("PRUNED", 0.99, 9),
    ("COMPLETE", 0.9, 3),
    ("COMPLETE", math.nan, 9),
]
VALIDATION_AUCS = {1: [0.8] * 13 + [0.9], 2: [0.8] * 12 + [0.9], 3: [math.nan, None]}


def tables() -> dict[str, list[dict]]:
    customers = (
        [("Z", label) for _, _, label, *_ in SCORED_ROWS]
        + [(city, "No") for city in "ABCDEFGHIJK"]
        + [(None, "Yes")]
    )
    scores = [
        {"customer_id": str(customer_id), "split": row[0], "probability": row[1]}
        for customer_id, row in enumerate(SCORED_ROWS)
    ]
    ignored_scores = [
        scores[0],
        scores[0] | {"customer_id": "8", "probability": math.nan},
        scores[0] | {"customer_id": "?"},
    ]
    service_defaults = {"contract": "One Year", "offer": "None"}
    return {
        "demographics": [
            {"customer_id": str(customer_id)} for customer_id in range(len(customers))
        ],
        "customer_location": [
            {"customer_id": str(customer_id), "city": city}
            for customer_id, (city, _) in enumerate(customers)
        ],
        "churn_status": [
            {"customer_id": str(customer_id), "churn_label": label}
            for customer_id, (_, label) in enumerate(customers)
        ],
        "churn_service": [
            service_defaults
            | {
                "customer_id": str(customer_id),
                "tenure_months": tenure,
                "n_refferals": referrals,
            }
            for customer_id, (*_, tenure, referrals) in enumerate(SCORED_ROWS)
        ],
        "model_scores": [
            row | {"model_name": "m", "scored_at": datasets.MIDNIGHT}
            for row in scores + ignored_scores
        ],
        "tuning_trials": [
            {
                "trial_id": trial_id,
                "study_name": "boosted_main",
                "state": state,
                "score": score,
            }
            | {"params": [{"name": "scale_pos_weight", "value": weight}]}
            for trial_id, (state, score, weight) in enumerate(TRIALS, 1)
        ],
        "training_history": [
            {"trial_id": trial_id, "epoch": 2 * step, "loss": step, "val_auc": auc}
            for trial_id, aucs in VALIDATION_AUCS.items()
            for step, auc in [*enumerate(aucs), (0, aucs[0])]
        ],
    }


@pytest.fixture(scope="module")
def report(spark, tiny_dir, tmp_path_factory) -> Callable[..., list[tuple]]:
    data_dir = datasets.derive_dataset(
        tiny_dir,
        tmp_path_factory.mktemp("worked"),
        lambda table_name, _: tables().get(table_name, []),
    )

    def run_report(job: Callable, condition: str = "true") -> list[tuple]:
        return sorted(
            map(
                tuple,
                job(spark, data_dir)
                .filter(condition)
                .drop("model_name", "study_name")
                .collect(),
            )
        )

    return run_report


def approx_rows(*rows: tuple) -> list:
    return list(map(pytest.approx, rows))


def test_probability_equal_to_threshold_is_predicted_negative(report):
    assert report(evaluation.confusion_metrics) == approx_rows(
        ("dev", 40, 3, 1, 2, 0, 5 / 6, 3 / 4, 1, 6 / 7),
        ("dev", 50, 2, 1, 2, 1, 4 / 6, 2 / 3, 2 / 3, 2 / 3),
        ("dev", 60, 1, 0, 3, 2, 4 / 6, 1, 1 / 3, 1 / 2),
        *[
            ("test", threshold_pct, 0, 1, 1, 0, 1 / 2, 0, 0, 0)
            for threshold_pct in (40, 50, 60)
        ],
    )


def test_class_report_includes_class_with_zero_support(report):
    assert report(evaluation.class_report) == approx_rows(
        ("dev", "churned", 2 / 3, 2 / 3, 2 / 3, 3),
        ("dev", "macro", 2 / 3, 2 / 3, 2 / 3, 6),
        ("dev", "stayed", 2 / 3, 2 / 3, 2 / 3, 3),
        ("dev", "weighted", 2 / 3, 2 / 3, 2 / 3, 6),
        ("test", "churned", 0, 0, 0, 0),
        ("test", "macro", 1 / 2, 1 / 4, 1 / 3, 2),
        ("test", "stayed", 1, 1 / 2, 2 / 3, 2),
        ("test", "weighted", 1, 1 / 2, 2 / 3, 2),
    )


def test_threshold_sweep_uses_class_weight_from_earliest_best_trial(report):
    assert report(
        evaluation.threshold_sweep, "split = 'dev' AND step IN (0, 4, 5, 33, 66)"
    ) == approx_rows(
        ("dev", 0, 0.4, 5 / 6, 6 / 7, 1, 12 / 13, True),
        ("dev", 4, 0.4121212121, 5 / 6, 6 / 7, 1, 12 / 13, True),
        ("dev", 5, 0.4151515152, 5 / 6, 6 / 7, 1, 12 / 13, False),
        ("dev", 33, 0.5, 2 / 3, 4 / 5, 2 / 3, 8 / 11, False),
        ("dev", 66, 0.6, 2 / 3, 1, 1 / 3, 1 / 2, False),
    )


def test_roc_curve_groups_tied_scores_into_one_point(report):
    assert report(evaluation.roc_curve) == approx_rows(
        ("dev", 0.1, 3, 3, 1, 1),
        ("dev", 0.4, 3, 2, 1, 2 / 3),
        ("dev", 0.5, 3, 1, 1, 1 / 3),
        ("dev", 0.6, 2, 1, 2 / 3, 1 / 3),
        ("dev", 0.9, 1, 0, 1 / 3, 0),
        ("test", 0.2, 0, 2, None, 1),
        ("test", 0.7, 0, 1, None, 1 / 2),
    )


def test_average_precision_is_not_interpolated(report):
    assert report(evaluation.pr_curve) == approx_rows(
        ("dev", 0.1, 6, 1 / 2, 1, 29 / 36),
        ("dev", 0.4, 5, 3 / 5, 1, 29 / 36),
        ("dev", 0.5, 4, 3 / 4, 1, 29 / 36),
        ("dev", 0.6, 3, 2 / 3, 2 / 3, 29 / 36),
        ("dev", 0.9, 1, 1, 1 / 3, 29 / 36),
        ("test", 0.2, 2, 0, None, None),
        ("test", 0.7, 1, 0, None, None),
    )


def test_error_profile_counts_misclassifications_by_probability_bin(report):
    assert report(evaluation.error_profile) == approx_rows(
        ("dev", 2, "ok", 1, 1, 1 / 4),
        ("dev", 8, "ok", 1, 1, 1 / 4),
        ("dev", 10, "missed", 1, 1, 1 / 2),
        ("dev", 12, "missed", 1, 1 / 2, 1 / 2),
        ("dev", 12, "ok", 1, 1 / 2, 1 / 4),
        ("dev", 18, "ok", 1, 1, 1 / 4),
        ("test", 4, "ok", 1, 1, 1),
        ("test", 14, "missed", 1, 1, 1),
    )


def test_calibration_of_new_and_established_customers(report):
    assert report(evaluation.segment_calibration) == approx_rows(
        ("One Year", "established", 2, 1, 0, 0.45, 0.325, 0.45, 0.575),
        ("One Year", "new", 6, 2, 1 / 2, 3.1 / 6, 0.425, 0.55, 0.6),
    )


def test_early_stopping_triggers_after_exactly_twelve_epochs_without_improvement(
    report,
):
    assert report(evaluation.early_stopping_report) == [
        (1, 14, 24, True, 0, 0, None, None, 0.8),
        (2, 13, 24, False, 24, 12, None, None, 0.9),
        (3, 2, 2, False, None, None, None, None, None),
    ]


def test_trial_report_keeps_only_completed_trials_and_breaks_ties_by_earliest(report):
    assert report(evaluation.trial_report) == approx_rows(
        (1, 1, 0.7, 0.7, 1 / 3, False),
        (2, 2, 0.9, 0.9, 1, True),
        (4, 3, 0.9, 0.9, 1, False),
    )


def test_equal_parameter_values_share_a_slice(report):
    assert report(evaluation.trial_parameter_slices) == approx_rows(
        ("scale_pos_weight", 0, 2, 2, 1, 0.9, 0.9),
        ("scale_pos_weight", 1, 3, 3, 2, 0.8, 0.9),
    )


def test_box_stats_treats_value_on_iqr_fence_as_whisker_and_beyond_as_outlier(report):
    assert report(profile.box_stats, "measure = 'n_refferals'") == [
        ("n_refferals", "Offer wasn't made", 0, 5, 2, 3, 4, -1, 4, 1),
        ("n_refferals", "Offer wasn't made", 1, 3, 1, 1, 1, 1, 1, 0),
    ]


def test_top_city_churn_breaks_ties_by_city_name(report):
    assert report(churn.top_city_churn) == approx_rows(
        *[(city, 1, 1, 0, 0) for city in "ABCDEFGHI"],
        ("Other", 2, 3, 1, 1 / 3),
        ("Z", 1, 8, 3, 3 / 8),
    )

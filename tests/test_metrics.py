import numpy as np
import pytest

from clinmart.operators import metrics
from clinmart.operators.frames import create_local_df
from tests.awkward import NAN


def test_auc_equals_fraction_of_concordant_pairs(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 400)
    scores = rng.integers(0, 12, 400) + 2.0 * labels
    rows = [("mixed", label, score) for label, score in zip(labels, scores)]
    rows += [
        ("mixed", 1, NAN),
        ("mixed", 0, None),
        (None, 1, 0.3),
        ("unscored", 1, None),
    ]
    df = create_local_df(spark, rows, "model string, label int, score double")
    actual = {
        model: rest
        for model, *rest in metrics.roc_auc(df, "label", "score", ["model"]).collect()
    }
    expected_auc = (
        np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() / 2 + 0.5
    )
    assert actual["mixed"] == [
        labels.sum(),
        400 - labels.sum(),
        pytest.approx(expected_auc),
    ]
    assert (actual[None], actual["unscored"]) == ([1, 0, None], [0, 0, None])


@pytest.fixture
def always_zero(spark):
    return create_local_df(
        spark, [(0, 0), (0, 0), (0, 0), (1, 0)], "label int, prediction int"
    )


def test_accuracy(always_zero):
    assert metrics.accuracy(always_zero, "label", "prediction").first().accuracy == 0.75


def test_confusion_matrix_includes_zero_count_cells(always_zero):
    cells = metrics.confusion_matrix(always_zero, "label", "prediction").collect()
    assert sorted(map(tuple, cells)) == [(0, 0, 3), (0, 1, 0), (1, 0, 1), (1, 1, 0)]


def test_undefined_metrics_default_to_zero(always_zero):
    report = {
        name: rest
        for name, *rest in metrics.classification_report(
            always_zero, "label", "prediction"
        ).collect()
    }
    assert report == {
        "0": pytest.approx([0.75, 1, 6 / 7, 3, 0.75]),
        "1": [0, 0, 0, 1, 0.75],
        "macro avg": pytest.approx([0.375, 0.5, 3 / 7, 4, 0.75]),
        "weighted avg": pytest.approx([0.5625, 0.75, 9 / 14, 4, 0.75]),
    }


def test_empty_input_returns_empty_reports(always_zero):
    assert metrics.classification_report(
        always_zero.limit(0), "label", "prediction"
    ).isEmpty()
    assert metrics.confusion_matrix(
        always_zero.limit(0), "label", "prediction"
    ).isEmpty()

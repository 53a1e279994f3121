import pytest

from coverlens.operators import metrics
from tests.support import make_df, rows


@pytest.fixture
def guesses(spark):
    return make_df(
        spark, "actual int, predicted int", [(1, 1), (1, 0), (0, 0), (0, 0), (0, 0)]
    )


def test_confusion_table_includes_zero_count_cells(guesses):
    assert rows(metrics.confusion_table(guesses)) == [
        (0, 0, 3, 1.0, 0.75, 0.6),
        (0, 1, 0, 0.0, 0.0, 0.0),
        (1, 0, 1, 0.5, 0.25, 0.2),
        (1, 1, 1, 0.5, 1.0, 0.2),
    ]


def test_class_scores(guesses):
    f1 = dict(rows(metrics.class_scores(guesses), "entry", "f1_score"))
    expected = {
        "0": 6 / 7,
        "1": 2 / 3,
        "accuracy": 0.8,
        "macro avg": 16 / 21,
        "weighted avg": 82 / 105,
    }
    assert f1 == pytest.approx(expected)
    assert rows(metrics.class_scores(guesses.limit(0))) == []


def test_class_with_no_true_samples_scores_zero(spark):
    scores = metrics.class_scores(
        make_df(spark, "actual string, predicted string", [("a", "b")])
    )
    assert rows(scores.filter("entry = 'b'")) == [("b", 0.0, 0.0, 0.0, 0)]


def test_binary_scores_use_label_one_as_positive_class(guesses):
    counts = metrics.binary_counts(guesses, actual="actual")
    assert rows(counts) == [(1, 0, 1, 3)]
    scores = counts.selectExpr(
        *(f"{expr} AS {name}" for name, expr in metrics.BINARY_SCORES.items())
    )
    expected = {"f1": 2 / 3, "precision": 1, "recall": 0.5, "accuracy": 0.8}
    assert scores.first().asDict() == pytest.approx(expected)
    assert rows(metrics.accuracy(guesses)) == [(5, 4, 0.8)]


def test_r2_can_be_negative_and_is_null_for_constant_target(spark):
    df = make_df(
        spark,
        "series string, actual int, predicted double",
        [
            ("bad", 0, 3.0),
            ("bad", 2, 5.0),
            ("bad", None, 9.0),
            ("flat", 1, 2.0),
            ("flat", 1, 0.0),
        ],
    )
    assert rows(metrics.regression_scores(df, ["series"])) == [
        ("bad", 2, 3.0, -8.0),
        ("flat", 2, 1.0, None),
    ]

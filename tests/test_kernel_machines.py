import numpy as np
import pytest

from coverlens.operators import kernel_machines
from coverlens.operators.kernel_machines import KernelParams, classify_in_groups
from tests.support import make_df, rows

SCHEMA = "g string, no int, split string, label string, a double, b double"
COLUMN_ROLES = {"group": ["g"], "features": ["a", "b"], "label": "label", "order": "no"}


def make_group_rows(group_name, points, labels, train_size):
    return [
        (group_name, i, "train" if i < train_size else "test", str(label), *point)
        for i, (point, label) in enumerate(zip(points.tolist(), labels, strict=True))
    ]


@pytest.mark.parametrize(
    "setting",
    [
        KernelParams("linear", 1, 0),
        KernelParams("poly", 1, 0.5),
        KernelParams("rbf", 10, 0.5),
    ],
)
def test_predictions_match_coordinate_descent(spark, setting):
    rng = np.random.default_rng(0)
    points = rng.normal([5, 0], [1, 30], (260, 2))
    labels = np.sign(
        points[:, 0] - 5 + (points[:, 1] / 30) ** 2 - 1 + rng.normal(0, 0.5, 260)
    )
    x = (points - points[:60].mean(axis=0)) / points[:60].std(axis=0)
    gram = (
        1
        + {
            "linear": x @ x[:60].T,
            "poly": (setting.gamma * x @ x[:60].T) ** 3,
            "rbf": np.exp(-setting.gamma * ((x[:, None] - x[:60]) ** 2).sum(axis=2)),
        }[setting.kernel]
    )
    alpha = np.zeros(60)
    for row in list(range(60)) * 2000:
        gradient = 1 - labels[row] * gram[row] @ (alpha * labels[:60])
        alpha[row] = min(max(alpha[row] + gradient / gram[row, row], 0), setting.cost)
    margins = gram @ (alpha * labels[:60])

    predictions = classify_in_groups(
        make_df(spark, SCHEMA, make_group_rows("g", points, labels, 60)),
        [setting],
        **COLUMN_ROLES
    )
    confident_rows = [
        (i, float(p))
        for i, p in rows(predictions, "no", "predicted")
        if abs(margins[i]) > 0.05
    ]
    assert len(confident_rows) > 180 and all(
        np.sign(margins[i]) == predicted for i, predicted in confident_rows
    )


def test_kernel_is_selected_per_group_without_label_leakage(spark):
    points = np.random.default_rng(1).uniform(-1, 1, (150, 2))
    stripe_labels = np.digitize(points[:, 0], [-0.3, 0.3])
    separable_points = np.c_[stripe_labels, points[:, 1]]
    records = [
        *make_group_rows("ring", points, np.hypot(*points.T) > 0.7, 120),
        *make_group_rows("stripes", separable_points, stripe_labels, 120),
        *make_group_rows("one class", np.ones((30, 2)), ["only"] * 30, 24),
    ]
    df = make_df(spark, SCHEMA, records)
    grid = [KernelParams("linear", 10, 0), KernelParams("rbf", 10, 0.5)]
    predictions = classify_in_groups(df, grid, **COLUMN_ROLES)
    assert dict(rows(predictions, "g", "kernel")) == {
        "ring": "rbf",
        "stripes": "linear",
        "one class": "linear",
    }
    assert predictions.filter("label <> predicted").count() <= 2

    masked_df = df.selectExpr(
        "* EXCEPT (label)", "if(split = 'test', NULL, label) AS label"
    )
    masked_predictions = classify_in_groups(
        masked_df.repartition(5), grid, **COLUMN_ROLES
    )
    assert rows(masked_predictions, "g", "no", "predicted") == rows(
        predictions, "g", "no", "predicted"
    )


def test_raises_when_solver_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(kernel_machines, "_MOST_CHECKS", 1)
    points = np.random.default_rng(2).normal(size=(40, 2))
    df = make_df(spark, SCHEMA, make_group_rows("g", points, points[:, 0] > 0, 30))
    with pytest.raises(Exception, match="did not converge"):
        classify_in_groups(
            df, [KernelParams("linear", 10, 0)], **COLUMN_ROLES
        ).collect()

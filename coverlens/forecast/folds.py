"""Cross-validation folds over the training months of all series.

Each month is repeated per ``fold`` (1-based) with that fold's ``split`` label. Months after the
train/test split are excluded from all folds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coverlens.forecast.series import SEASON_LENGTH, ForecastSetup
from coverlens.functions.sql import literal, over
from coverlens.operators.splitting import IS_TRAIN


def _min_training_rows(setup: ForecastSetup, num_folds: int) -> int:
    """Return the minimum training rows per series and validate the fold count against it."""
    min_rows = setup.min_train_months - len(setup.lags)
    if not 2 <= num_folds <= min_rows - 2:
        raise ValueError(
            f"Series of {min_rows} training months allow 2 to {min_rows - 2} folds."
        )
    return min_rows


def assign_blocked_folds(
    df: DataFrame, keys: Sequence[str], setup: ForecastSetup, num_folds: int
) -> DataFrame:
    """Split each series into near-equal blocks, larger ones first, and hold out one per fold."""
    _min_training_rows(setup, num_folds)
    return (
        df.filter(IS_TRAIN)
        .selectExpr("*", f"ntile({num_folds}) {over(keys, 'premium_month')} AS _block")
        .selectExpr("*", f"explode(sequence(1, {num_folds})) AS fold")
        .selectExpr(
            "* EXCEPT (split, _block)", "if(_block = fold, 'test', 'train') AS split"
        )
    )


def assign_rolling_origin_folds(
    df: DataFrame, setup: ForecastSetup, num_folds: int
) -> DataFrame:
    """Hold out one window of recent training months per fold and train on all earlier months.

    All series are split at the same dates, so a held-out month cannot leak into a pooled model,
    even through another series or a lag feature.
    """
    test_months = min(
        SEASON_LENGTH, (_min_training_rows(setup, num_folds) - 2) // num_folds
    )
    origin = f"add_months({literal(setup.split_date)}, (fold - {num_folds + 1}) * {test_months})"
    return (
        df.filter(IS_TRAIN)
        .selectExpr("*", f"explode(sequence(1, {num_folds})) AS fold")
        .filter(f"premium_month < add_months({origin}, {test_months})")
        .selectExpr(
            "* EXCEPT (split)",
            f"if(premium_month < {origin}, 'train', 'test') AS split",
        )
    )

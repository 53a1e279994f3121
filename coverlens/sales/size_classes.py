"""Predict the quartile of each month's premium within its series."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from coverlens.functions.sql import all_not_null, over
from coverlens.operators.kernel_machines import KernelParams, classify_in_groups
from coverlens.operators.splitting import IS_TEST, IS_TRAIN
from coverlens.operators.support_vectors import KERNELS
from coverlens.operators.voting import knn_classify_in_groups
from coverlens.sales.monthly import SERIES_KEY, SERIES_MONTH_KEY
from coverlens.session import get_shuffle_partitions
from coverlens.settings import SEED, TEST_SHARE
from coverlens.workspace import materialize

# The label derives from the current premium, so use only the prior mean to avoid target leakage.
FEATURES = ("year_no", "month_no", "mean_age", "mean_policy_months", "prior_mean")
FEATURE_SCHEMA = """
    product_code string, zone_united string, year_no int, month_no int, mean_age double,
    mean_policy_months double, prior_mean double
"""
MIN_MONTHS = 24

NEIGHBOURS = {"chebyshev": 7, "manhattan": 3, "minkowski": 5}

# The linear kernel ignores gamma, so only one value is included for it.
SVM_GRID = tuple(
    KernelParams(kernel, cost, gamma)
    for kernel, cost, gamma in product(KERNELS, (0.1, 1.0, 10.0), (0.001, 0.1, 0.5))
    if kernel != "linear" or gamma == 0.001
)


def build_labelled_months(
    sales: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Build a materialized monthly dataset with features, the ``actual`` label and ``split``.

    Drops rows with null features, then series with fewer than ``MIN_MONTHS`` rows. The train/test
    split is hash-based and stratified by series.
    """
    row_hash = f"md5(concat_ws('|', '{seed}', product_code, zone_united, string(premium_month)))"
    month_count = f"count(*) {over(SERIES_KEY)}"
    is_test = f"row_number() {over(SERIES_KEY, row_hash)} <= ceil({test_share}BD * {month_count})"
    return materialize(
        sales.selectExpr(
            "*", "year(premium_month) AS year_no", "month(premium_month) AS month_no"
        )
        .filter(all_not_null(FEATURES))
        .selectExpr(
            *SERIES_MONTH_KEY,
            *FEATURES,
            "size_class AS actual",
            f"if({is_test}, 'test', 'train') AS split",
            f"{month_count} AS _months",
        )
        .filter(f"_months >= {MIN_MONTHS}")
        .drop("_months")
    )


def classify_with_knn(
    months: DataFrame,
    k_by_metric: Mapping[str, Sequence[int]],
    queries: DataFrame | None = None,
) -> DataFrame:
    """Run k-NN classification against each series' training months, for each metric and k.

    ``queries`` must contain the series key and feature columns. It defaults to the test months.
    """
    if queries is None:
        num_partitions = get_shuffle_partitions(months.sparkSession)
        queries = months.filter(IS_TEST).repartition(num_partitions, *SERIES_MONTH_KEY)
    return knn_classify_in_groups(
        queries,
        months.filter(IS_TRAIN),
        group=SERIES_KEY,
        features=FEATURES,
        label="actual",
        tie_break="premium_month",
        settings=k_by_metric,
    )


def classify_with_svm(
    months: DataFrame, grid: Sequence[KernelParams] = SVM_GRID
) -> DataFrame:
    """Classify each series' test months using its best SVM hyperparameters from ``grid``."""
    classified = classify_in_groups(
        months,
        grid,
        group=SERIES_KEY,
        features=FEATURES,
        label="actual",
        order="premium_month",
    )
    return classified.drop(*FEATURES, "split")

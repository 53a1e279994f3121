"""Jobs that run nearest-neighbour searches over contracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.churn.features import (
    COUNTRY_COLUMNS,
    FEATURES,
    CONTRACT_KEY,
    FeatureEncoding,
)
from coverlens.functions.sql import exprs, over, quoted
from coverlens.functions.text import flag
from coverlens.operators.neighbours import (
    METRICS,
    TIE_DECIMALS,
    nearest_neighbours,
    knn_self_join,
)
from coverlens.operators.numbering import number_rows
from coverlens.operators.scaling import Scaler
from coverlens.operators.splitting import IS_TEST, IS_TRAIN
from coverlens.plans.preparation import (
    BY_START_DATE,
    SCALED_MEASURES,
    cleaned_contracts,
)
from coverlens.settings import AS_OF
from coverlens.workspace import materialize

__all__ = ["churn_knn", "nearest_neighbours_approx", "unusual_contracts"]


def _find_similar_contracts(
    spark: SparkSession, source_dir: str, k: int, slack: float, *, as_of: date
) -> DataFrame:
    contracts = BY_START_DATE.labelled(
        cleaned_contracts(spark, source_dir, as_of=as_of)
    )
    encoding = FeatureEncoding.fit(contracts.filter(IS_TRAIN))
    features_sql = ", ".join(f"coalesce({name}, 0D)" for name in FEATURES)
    vectors = materialize(
        encoding.transform(contracts, drop_unseen=COUNTRY_COLUMNS).selectExpr(
            CONTRACT_KEY, "split", "label", f"array({features_sql}) AS point"
        )
    )
    return nearest_neighbours(
        vectors.filter(IS_TEST).drop("split"),
        vectors.filter(IS_TRAIN).selectExpr(
            f"{CONTRACT_KEY} AS neighbour_ref", "label AS neighbour_label", "point"
        ),
        k,
        query_key=CONTRACT_KEY,
        candidate_key="neighbour_ref",
        slack=slack,
    )


def churn_knn(
    spark: SparkSession, source_dir: str, *, k: int = 5, as_of: date = AS_OF
) -> DataFrame:
    """Predict churn for each test contract by exact k-NN majority vote over the training set."""
    return (
        _find_similar_contracts(spark, source_dir, k, slack=1.0, as_of=as_of)
        .groupBy(CONTRACT_KEY, "label")
        .agg(
            *exprs(
                "int(sum(neighbour_label)) AS churn_votes",
                f"{flag('2 * sum(neighbour_label) > count(*)')} AS predicted",
                "min_by(neighbour_ref, position) AS nearest_ref",
                "min_by(distance, position) AS nearest_distance",
            )
        )
    )


def nearest_neighbours_approx(
    spark: SparkSession,
    source_dir: str,
    *,
    k: int = 5,
    slack: float = 1.25,
    as_of: date = AS_OF,
) -> DataFrame:
    """Find each test contract's approximate nearest neighbours in the training set.

    This is cheaper than an exact search. Each neighbour's distance is at most ``slack`` times
    that of the exact neighbour at the same rank.
    """
    return _find_similar_contracts(spark, source_dir, k, slack, as_of=as_of).selectExpr(
        CONTRACT_KEY,
        f"row_number() {over([CONTRACT_KEY], 'distance, neighbour_ref')} AS position",
        "neighbour_ref",
        "distance",
        "neighbour_label",
    )


def unusual_contracts(
    spark: SparkSession,
    source_dir: str,
    *,
    k: int = 5,
    metrics: Sequence[str] = tuple(METRICS),
    features: Sequence[str] = SCALED_MEASURES,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rank all cleaned contracts by the distance to their k-th nearest neighbour.

    This detects multivariate outliers that per-column thresholds miss. Features are standardised
    using training set statistics, and nulls are imputed with the training mean.
    """
    contracts = BY_START_DATE.labelled(
        cleaned_contracts(spark, source_dir, as_of=as_of)
    )
    scaled = Scaler.standard(contracts.filter(IS_TRAIN), features).transform(contracts)
    features_sql = ", ".join(f"coalesce({quoted(name)}, 0D)" for name in features)
    vectors = scaled.selectExpr(CONTRACT_KEY, f"array({features_sql}) AS point")
    knn_distances = knn_self_join(
        vectors, k, key=CONTRACT_KEY, metrics=metrics
    ).selectExpr(
        CONTRACT_KEY,
        "metric",
        "nullif(array_join(neighbours.neighbour, ','), '') AS neighbour_refs",
        "try_element_at(neighbours, -1).distance AS distance",
    )
    sort_keys = ["metric", F.expr(f"-rint(distance * 1e{TIE_DECIMALS})"), CONTRACT_KEY]
    ranked, row_count = number_rows(
        materialize(knn_distances), sort_keys, "_no", start=0
    )
    rows_per_metric = max(row_count // len(set(metrics)), 1)
    return ranked.selectExpr(
        "* EXCEPT (_no)", f"_no % {rows_per_metric} + 1 AS unusual_rank"
    )

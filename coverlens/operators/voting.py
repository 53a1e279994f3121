"""K-nearest-neighbour classification within many small groups, such as each series' months."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from coverlens.functions.sql import all_not_null, exprs, literal, literal_array, quoted
from coverlens.operators.joins import lookup_join

METRICS = ("chebyshev", "manhattan", "minkowski")

# Distances equal to six decimals count as ties, so floating-point error never decides a neighbour.
_STEPS_PER_UNIT = "1e6"


def _distance_expr(metric: str, diff_exprs: Sequence[str]) -> str:
    match metric:
        case "chebyshev":
            return f"greatest(0D, {', '.join(f'abs({diff})' for diff in diff_exprs)})"
        case "manhattan":
            return "(" + " + ".join(f"abs({diff})" for diff in diff_exprs) + ")"
        case "minkowski":
            return (
                "sqrt("
                + " + ".join(f"({diff}) * ({diff})" for diff in diff_exprs)
                + ")"
            )
    raise ValueError(f"Unknown metric {metric!r}; choose one of {METRICS}.")


def _majority_vote_expr(labels: str) -> str:
    """Build a SQL expression for the mode of an array, breaking ties by the smallest value."""
    votes_expr = f"struct(-size(filter({labels}, other -> other = label)) AS lead, label AS label)"
    return (
        f"array_min(transform(array_distinct({labels}), label -> {votes_expr})).label"
    )


def knn_classify_in_groups(
    query_df: DataFrame,
    train_df: DataFrame,
    *,
    group: Sequence[str],
    features: Sequence[str],
    label: str,
    tie_break: str,
    settings: Mapping[str, Sequence[int]],
) -> DataFrame:
    """Classify each query by k-NN within its group, adding ``metric``, ``k`` and ``predicted``.

    ``settings`` maps each metric to the values of k to try; neighbours are found once per metric.
    A group's training rows are collected into one array, so their number must be bounded. The
    number of queries need not be. A query with a null feature, or with no training rows in its
    group, gets no prediction.
    """
    feature_exprs = (
        f"double({quoted(name)}) AS x{i}" for i, name in enumerate(features)
    )
    example_expr = f"struct({quoted(tie_break)} AS tie, {quoted(label)} AS label, {', '.join(feature_exprs)})"
    examples_df = train_df.groupBy(*group).agg(
        *exprs(f"collect_list({example_expr}) AS _examples")
    )
    diff_exprs = [f"_e.x{i} - {quoted(name)}" for i, name in enumerate(features)]

    def neighbours_expr(metric: str, k_values: Sequence[int]) -> str:
        if min(k_values) < 1:
            raise ValueError("The number of neighbours must be at least 1.")
        quantized_distance = (
            f"floor({_distance_expr(metric, diff_exprs)} * {_STEPS_PER_UNIT} + 0.5D)"
        )
        ranked_expr = f"sort_array(transform(_examples, _e -> struct({quantized_distance}, _e.tie, _e.label)))"
        return (
            f"struct({literal(metric)} AS metric, {literal_array(k_values)} AS _ks, "
            f"slice({ranked_expr}, 1, {max(k_values)}).label AS _labels)"
        )

    neighbours_sql = ", ".join(
        neighbours_expr(metric, k_values) for metric, k_values in settings.items()
    )
    return (
        lookup_join(query_df, examples_df, group, where=all_not_null(features))
        .selectExpr("* EXCEPT (_examples)", f"inline(array({neighbours_sql}))")
        .selectExpr("* EXCEPT (_ks)", "explode(_ks) AS k")
        .selectExpr("* EXCEPT (_labels)", "slice(_labels, 1, k) AS _voters")
        .selectExpr(
            "* EXCEPT (_voters)", f"{_majority_vote_expr('_voters')} AS predicted"
        )
    )

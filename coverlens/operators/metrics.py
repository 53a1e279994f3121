"""Evaluation metrics for predictions in any DataFrame, optionally grouped by the ``by`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coverlens.functions.numbers import ratio, ratio_or_zero
from coverlens.functions.sql import exprs, literal, over, quoted
from coverlens.operators.numbering import running_totals

# Metrics for the positive class (label 1), as SQL over the output of ``binary_counts``.
BINARY_SCORES = {
    "f1": ratio_or_zero("2 * true_pos", "2 * true_pos + false_pos + false_neg"),
    "precision": ratio_or_zero("true_pos", "true_pos + false_pos"),
    "recall": ratio_or_zero("true_pos", "true_pos + false_neg"),
    "accuracy": ratio_or_zero(
        "true_pos + true_neg", "true_pos + true_neg + false_pos + false_neg"
    ),
}

_CLASS_SCORES = {
    "precision_score": ratio_or_zero("correct", "predictions"),
    "recall_score": ratio_or_zero("correct", "support"),
    "f1_score": ratio_or_zero("2 * correct", "predictions + support"),
}


def _count_outcomes(
    df: DataFrame, by: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    outcome_cols = exprs(
        f"{quoted(actual)} AS actual", f"{quoted(predicted)} AS predicted"
    )
    return df.groupBy(*by, *outcome_cols).agg(*exprs("count(*) AS cases"))


def confusion_table(
    df: DataFrame,
    by: Sequence[str] = (),
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Return every confusion matrix cell with its count and its row, column and overall share."""
    cells_expr = "collect_list(struct(actual, predicted, cases)) AS cells"
    matrices_df = (
        _count_outcomes(df, by, actual, predicted)
        .groupBy(*by)
        .agg(*exprs(cells_expr, "sum(cases) AS all_cases"))
        .selectExpr("*", "array_union(cells.actual, cells.predicted) AS classes")
    )
    zero_cell = "struct(a AS actual, p AS predicted, 0L AS cases)"
    zeros = f"flatten(transform(classes, a -> transform(classes, p -> {zero_cell})))"

    def share_expr(axis: str) -> str:
        return f"{ratio_or_zero('cases', f'sum(cases) {over([*by, axis])}')} AS share_of_{axis}"

    return (
        matrices_df.selectExpr(
            *map(quoted, by), "all_cases", f"inline(concat(cells, {zeros}))"
        )
        .groupBy(*by, "all_cases", "actual", "predicted")
        .agg(*exprs("sum(cases) AS cases"))
        .selectExpr(
            "* EXCEPT (all_cases)",
            share_expr("actual"),
            share_expr("predicted"),
            f"{ratio_or_zero('cases', 'all_cases')} AS share_of_all",
        )
    )


def class_scores(
    df: DataFrame,
    by: Sequence[str] = (),
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus accuracy, macro and weighted avg."""
    stack_expr = (
        "stack(2, string(actual), cases, 0L, if(actual <=> predicted, cases, 0L), "
        "string(predicted), 0L, cases, 0L) AS (entry, support, predictions, correct)"
    )
    class_counts_df = (
        _count_outcomes(df, by, actual, predicted)
        .selectExpr(*map(quoted, by), stack_expr)
        .groupBy(*by, "entry")
        .agg(
            *exprs(
                *(
                    f"sum({name}) AS {name}"
                    for name in ("support", "predictions", "correct")
                )
            )
        )
    )

    def row_expr(entry: str, template: str, support: str) -> str:
        scores = (
            f"{template.format(expr)} AS {name}" for name, expr in _CLASS_SCORES.items()
        )
        return f"struct({entry} AS entry, {', '.join(scores)}, {support} AS support)"

    aggs = {
        "accuracy": "sum(correct) / sum(support)",
        "macro avg": "avg({})",
        "weighted avg": "sum({} * support) / sum(support)",
    }
    summary = ", ".join(
        row_expr(literal(name), agg, "sum(support)") for name, agg in aggs.items()
    )
    rows = f"concat(collect_list({row_expr('entry', '{}', 'support')}), array({summary})) AS lines"
    return (
        class_counts_df.groupBy(*by)
        .agg(*exprs(rows))
        .selectExpr(*map(quoted, by), "inline(lines)")
        .filter("support IS NOT NULL")
    )


def binary_counts(
    df: DataFrame,
    by: Sequence[str] = (),
    actual: str = "label",
    predicted: str = "predicted",
) -> DataFrame:
    """Count true and false positives and negatives for 0/1 predictions."""
    outcomes = {
        "true_pos": (1, 1),
        "false_pos": (0, 1),
        "false_neg": (1, 0),
        "true_neg": (0, 0),
    }
    count_exprs = (
        f"count_if({quoted(actual)} = {y_true} AND {quoted(predicted)} = {y_pred}) AS {name}"
        for name, (y_true, y_pred) in outcomes.items()
    )
    return df.groupBy(*by).agg(*exprs(*count_exprs))


def accuracy(
    df: DataFrame,
    by: Sequence[str] = (),
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Return the row count, the number of correct predictions and the accuracy."""
    correct_count = f"count_if({quoted(actual)} = {quoted(predicted)})"
    return df.groupBy(*by).agg(
        *exprs(
            "count(*) AS tested",
            f"{correct_count} AS correct",
            f"{ratio_or_zero(correct_count, 'count(*)')} AS accuracy",
        )
    )


def roc_auc(df: DataFrame, score: str, actual: str = "label") -> float | None:
    """Return the exact ROC AUC, or None if either class is absent.

    This is the probability that a positive row scores above a negative one, counting ties as half.
    """
    counts = exprs(
        *(f"count_if({quoted(actual)} = {label}) AS own{label}" for label in (0, 1))
    )
    by_score_df = running_totals(
        df.groupBy(score).agg(*counts), [score], {"up_to": "own0"}
    )
    u_statistic = "sum(own1 * (up_to - own0 / 2))"
    return by_score_df.selectExpr(
        ratio(u_statistic, "double(sum(own1)) * sum(own0)")
    ).first()[0]


def rmse(actual: str, predicted: str, where: str = "true") -> str:
    """Return a SQL aggregate for the root mean squared error of the rows matching ``where``."""
    return f"sqrt(avg(pow(double({actual}) - {predicted}, 2)) FILTER (WHERE {where}))"


def r2(actual: str, predicted: str, where: str = "true") -> str:
    """Return a SQL aggregate for R2: negative for a bad fit, null if ``actual`` is constant."""
    value = f"if({where}, double({actual}), NULL)"
    unexplained = (
        f"try_divide(pow({rmse(actual, predicted, where)}, 2), var_pop({value}))"
    )
    return f"if(min({value}) < max({value}), 1 - {unexplained}, NULL)"


def regression_scores(
    df: DataFrame,
    by: Sequence[str] = (),
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Return the row count, RMSE and R2, ignoring rows where ``actual`` is null."""
    cols = quoted(actual), quoted(predicted)
    return (
        df.filter(f"{cols[0]} IS NOT NULL")
        .groupBy(*by)
        .agg(*exprs("count(*) AS rows", f"{rmse(*cols)} AS rmse", f"{r2(*cols)} AS r2"))
    )

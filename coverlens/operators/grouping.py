"""Grouped aggregations and shares of totals."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlens.functions.numbers import ratio
from coverlens.functions.sql import (
    Scalar,
    all_not_null,
    assign,
    exprs,
    is_in,
    literal,
    literal_array,
    quoted,
)

type Aggregates = Mapping[str, Sequence[str]]

# SQL templates for aggregates that override or extend Spark's built-in functions.
_AGGREGATES = {
    "sum": "coalesce(sum({0}), 0)",
    "mean": ratio("sum({0})", "count({0})"),
    "nunique": "count(DISTINCT {0})",
}


def _build_agg_columns(aggregates: Aggregates) -> list[Column]:
    def build_agg_expr(function: str, column: str) -> str:
        template = _AGGREGATES.get(function, quoted(function) + "({0})")
        return f"{template.format(quoted(column))} AS {quoted(f'{function}_{column}')}"

    return exprs(
        *(
            build_agg_expr(name, column)
            for column, names in aggregates.items()
            for name in names
        )
    )


def group_apply(df: DataFrame, by: Sequence[str], aggregates: Aggregates) -> DataFrame:
    """Aggregate columns per group, naming the results ``<function>_<column>``.

    Supports ``sum`` (0 if all values are null), ``mean``, ``nunique`` and any other aggregate
    available in the session, including registered UDAFs. Rows with a null in ``by`` are excluded.
    """
    return df.filter(all_not_null(by)).groupBy(*by).agg(*_build_agg_columns(aggregates))


def aggregate_grouping_sets(
    df: DataFrame,
    groupings: Mapping[str, Sequence[str]],
    aggregates: Aggregates,
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Compute :func:`group_apply` for several named grouping sets in one pass over ``df``.

    ``breakdown`` identifies each row's grouping set. Grouping columns outside that set are null.

    A distinct count requires a task to hold every distinct value of each group. If ``partitions``
    is set and exactly one column uses ``nunique``, rows are first repartitioned by group and value
    to bound task memory. Grouping sets with the same leading keys form a family and share one
    shuffled copy of each row.
    """
    columns = list(dict.fromkeys(column for by in groupings.values() for column in by))
    key_aliases = {column: f"_key_{index}" for index, column in enumerate(columns)}
    keys_by_grouping = {
        name: [key_aliases[column] for column in by] for name, by in groupings.items()
    }
    leading_keys, remaining_keys = _split_grouping_columns(
        list(keys_by_grouping.values())
    )
    families = _group_by_leading_columns(keys_by_grouping, leading_keys)

    expanded_df = df.selectExpr(
        *(f"{quoted(c)} AS {key_aliases[c]}" for c in columns), *map(quoted, aggregates)
    )
    expanded_df = expanded_df.selectExpr(
        "*", f"explode({literal_array(range(len(families)))}) AS _family"
    )
    groupings_by_family = {
        index: [keys_by_grouping[name] for name in family]
        for index, family in enumerate(families)
    }
    expanded_df = _project_grouping_rows(
        expanded_df, "_family", groupings_by_family, [*leading_keys, *remaining_keys]
    )

    distinct_columns = [
        quoted(column)
        for column, functions in aggregates.items()
        if "nunique" in functions
    ]
    if partitions and len(distinct_columns) == 1:
        expanded_df = expanded_df.repartition(
            partitions, *leading_keys, *distinct_columns
        )

    # The leading keys pass through unchanged, so Spark can avoid another shuffle.
    names_expr = f"array({', '.join(map(literal_array, families))})[_family]"
    expanded_df = expanded_df.selectExpr("*", f"explode({names_expr}) AS _breakdown")
    expanded_df = _project_grouping_rows(
        expanded_df,
        "_breakdown",
        {name: [by] for name, by in keys_by_grouping.items()},
        remaining_keys,
    )
    group_columns = exprs(
        "_breakdown AS breakdown",
        *(f"{key_aliases[c]} AS {quoted(c)}" for c in columns),
    )
    return expanded_df.groupBy(*group_columns).agg(*_build_agg_columns(aggregates))


def _split_grouping_columns(
    groupings: Sequence[Sequence[str]],
) -> tuple[list[str], list[str]]:
    """Split the columns into leading keys (those of the coarsest grouping sets) and the rest."""
    coarsest = [
        by for by in groupings if not any(set(other) < set(by) for other in groupings)
    ]
    leading_keys = {column for by in coarsest for column in by}
    return sorted(leading_keys), sorted(
        {column for by in groupings for column in by} - leading_keys
    )


def _group_by_leading_columns(
    groupings: Mapping[str, Sequence[str]], leading_keys: Sequence[str]
) -> list[list[str]]:
    """Group the names of the grouping sets by which ``leading_keys`` they use."""
    families = defaultdict(list)
    for name, by in groupings.items():
        families[frozenset(by).intersection(leading_keys)].append(name)
    return list(families.values())


def _project_grouping_rows(
    df: DataFrame,
    tag_column: str,
    groupings_by_tag: Mapping[Scalar, Sequence[Sequence[str]]],
    columns: Sequence[str],
) -> DataFrame:
    """Keep rows with non-null keys for one of their tag's groupings; null out unused ``columns``."""
    tagged_groupings = [
        (tag, by) for tag, groupings in groupings_by_tag.items() for by in groupings
    ]
    predicate = " OR ".join(
        f"{tag_column} = {literal(tag)} AND {all_not_null(by)}"
        for tag, by in tagged_groupings
    )

    def null_if_unused(column: str) -> str:
        return f"if({is_in(tag_column, (tag for tag, by in tagged_groupings if column in by))}, {column}, NULL)"

    return assign(
        df.filter(predicate), {column: null_if_unused(column) for column in columns}
    )


def with_share(df: DataFrame, column: str, output_column: str = "share") -> DataFrame:
    """Add each row's share of the total of ``column``; null when that total is 0."""
    total = df.agg(F.sum(column)).scalar()
    return df.withColumn(output_column, F.try_divide(F.col(column), total))


def value_shares(
    df: DataFrame, columns: Sequence[str], rates: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the row count and share of all rows for each column ``value``, including null.

    ``rates`` maps additional output column names to the 0/1 columns to average.
    """
    rates = rates or {}
    stack_args = ", ".join(
        f"{literal(name)}, string({quoted(name)})" for name in columns
    )
    rate_exprs = (
        f"avg({quoted(column)}) AS {quoted(name)}" for name, column in rates.items()
    )
    return (
        df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
            *map(quoted, rates.values()),
        )
        .groupBy("column_name", "value")
        .agg(*exprs("count(*) AS rows", *rate_exprs))
        .withColumn("share", F.col("rows") / df.selectExpr("count(*)").scalar())
    )

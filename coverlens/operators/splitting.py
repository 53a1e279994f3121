"""Train/test splits and cross-validation folds.

Split sizes are exact, and randomness comes from hashing each row's key. Splits are therefore
independent of row order and file layout, and deterministic across task retries.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlens.functions.sql import exprs, literal, literal_array, over, quoted
from coverlens.operators.numbering import Order, number_rows
from coverlens.settings import SEED, TEST_SHARE
from coverlens.workspace import materialize

SPLITS = ("train", "test")
IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def random_order(key: Sequence[str], seed: int, salt: str) -> list[Column]:
    """Return a pseudorandom sort order for unique keys. Different salts give independent orders."""
    key_cols = list(map(quoted, key))
    return exprs(
        f"xxhash64({literal(salt)}, {seed}L, {', '.join(key_cols)})", *key_cols
    )


def split_in_order(
    df: DataFrame, order: Order, test_share: float = TEST_SHARE
) -> DataFrame:
    """Add ``split``: 'test' for the last ``test_share`` of rows (rounded up), otherwise 'train'.

    ``order`` is ascending with nulls last and must end in a unique key. Only the sort keys are
    sorted, to find the last training row. The result is materialized.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}.")
    order_cols = (
        F.col(column) if isinstance(column, str) else column for column in order
    )
    fields = (field for column in order_cols for field in (column.isNull(), column))
    sort_key = F.struct(*(field.alias(f"field{i}") for i, field in enumerate(fields)))
    keys_df, total_rows = number_rows(
        df.select(sort_key.alias("key")), ["key"], "position"
    )
    train_rows = total_rows - ceil(Fraction(str(test_share)) * total_rows)
    cutoff = keys_df.filter(f"position = {train_rows}").select("key").scalar()
    return materialize(
        df.withColumn("split", F.when(sort_key <= cutoff, "train").otherwise("test"))
    )


def split_at_random(
    df: DataFrame, key: Sequence[str], test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``, holding out an exact fraction of the rows uniformly at random."""
    return split_in_order(df, random_order(key, seed, "split"), test_share)


def stratified_folds(
    df: DataFrame, key: Sequence[str], label: str, folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` so that each label's counts differ by at most one across folds."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    numbered_df = number_rows(
        df, [label, *random_order(key, seed, "folds")], "_position"
    ).rows
    return numbered_df.selectExpr(
        "* EXCEPT (_position)", f"int(_position % {folds}) AS fold"
    )


def profile_splits(df: DataFrame, column: str, rates: Mapping[str, str]) -> DataFrame:
    """Compute row counts and rates per split for every integer in the range of ``column``.

    ``rates`` maps output names to 0/1 columns. Rows with a null ``column`` hold the split totals.
    """
    group_col = quoted(column)
    sum_cols = {
        f"_sum{index}": quoted(name) for index, name in enumerate(rates.values())
    }
    counts_df = df.groupBy("split", group_col).agg(
        *exprs(
            "count(*) AS rows",
            *(f"sum({source}) AS {alias}" for alias, source in sum_cols.items()),
        )
    )
    rollup_df = counts_df.selectExpr(
        "split",
        f"explode(array_distinct(array({group_col}, NULL))) AS {group_col}",
        "rows",
        *sum_cols,
    )
    placeholders_df = (
        counts_df.selectExpr(f"sequence(min({group_col}), max({group_col})) AS span")
        .selectExpr(
            f"explode(array_append(coalesce(span, array()), NULL)) AS {group_col}"
        )
        .selectExpr(f"explode({literal_array(SPLITS)}) AS split", group_col)
    )
    rate_exprs = (
        f"sum({col}) / sum(rows) AS {quoted(name)}"
        for name, col in zip(rates, sum_cols, strict=True)
    )
    return (
        rollup_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("split", group_col)
        .agg(*exprs("coalesce(sum(rows), 0) AS rows", *rate_exprs))
    )


def expanding_window_folds(
    df: DataFrame, keys: Sequence[str], order: str, folds: int = 5
) -> DataFrame:
    """Replicate each series into expanding-window folds, adding a one-based ``fold`` and ``split``.

    Each series ends in ``folds`` equal-sized test blocks, and each fold trains on all rows before
    its test block.
    """
    numbered_df = df.selectExpr(
        "*",
        f"row_number() {over(keys, order)} AS _row",
        f"count(*) {over(keys)} AS _rows",
    )
    test_size = f"(_rows div {folds + 1})"
    test_end = f"_rows - ({folds} - fold) * {test_size}"
    return (
        numbered_df.selectExpr("*", f"explode(sequence(1, {folds})) AS fold")
        .filter(f"{test_size} > 0 AND _row <= {test_end}")
        .selectExpr(
            "* EXCEPT (_row, _rows)",
            f"if(_row <= {test_end} - {test_size}, 'train', 'test') AS split",
        )
    )

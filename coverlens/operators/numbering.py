"""Row numbering and ranking without moving a whole table to a single partition."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlens.functions.sql import exprs, over, quoted
from coverlens.session import get_shuffle_partitions
from coverlens.workspace import materialize

type Order = Sequence[str | Column]
type Store = Callable[[DataFrame], DataFrame]

# ``monotonically_increasing_id`` stores a row's index within its partition in this many low bits.
_PLACE_BITS = 33

COPIES_PER_CHUNK = 50_000


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its row count."""

    rows: DataFrame
    total: int


def range_partition_and_sort(
    df: DataFrame, order: Order, store: Store = materialize
) -> DataFrame:
    """Sort ``df``, adding the partition ID ``_range`` and the row index ``_place`` within it.

    The result is materialized because Spark resamples the range boundaries on every evaluation.
    """
    return store(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {(1 << _PLACE_BITS) - 1} AS _place",
        )
    )


def number_rows(
    df: DataFrame,
    order: Order,
    name: str,
    *,
    start: int = 1,
    store: Store = materialize,
) -> NumberedRows:
    """Number all rows consecutively in ``order``, which should end in a unique key.

    A row's number is its index within its partition, offset by the sizes of preceding partitions.
    ``store`` materializes the sorted rows.
    """
    sorted_df = range_partition_and_sort(df, order, store)
    sizes = dict(sorted_df.groupBy("_range").count().collect())
    ordered_sizes = [sizes.get(pid, 0) for pid in range(max(sizes, default=0))]
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_sizes, initial=start)
    )
    row_num = f"array({offsets})[_range] + _place AS {quoted(name)}"
    return NumberedRows(
        sorted_df.selectExpr("* EXCEPT (_range, _place)", row_num), sum(sizes.values())
    )


def running_totals(df: DataFrame, order: Order, counts: Mapping[str, str]) -> DataFrame:
    """Add cumulative sums in ``order``. ``counts`` maps output columns to integer expressions."""
    sorted_df = range_partition_and_sort(df, order)
    aggs = exprs(
        *(
            f"coalesce(sum({expr}), 0) AS {quoted(name)}"
            for name, expr in counts.items()
        )
    )
    totals = {
        row["_range"]: row for row in sorted_df.groupBy("_range").agg(*aggs).collect()
    }

    def running_total_expr(name: str) -> str:
        partition_ids = range(max(totals, default=0))
        partition_sums = (
            totals[pid][name] if pid in totals else 0 for pid in partition_ids
        )
        offsets = ", ".join(
            f"{offset}L" for offset in accumulate(partition_sums, initial=0)
        )
        local_sum = f"sum({counts[name]}) {over(['_range'], '_place')}"
        return f"array({offsets})[_range] + {local_sum} AS {quoted(name)}"

    return sorted_df.selectExpr(
        "* EXCEPT (_range, _place)", *map(running_total_expr, counts)
    )


def top_ranked(
    df: DataFrame, order: Order, n: int, name: str = "position"
) -> DataFrame:
    """Return the top ``n`` rows in ``order``, with their 1-based rank as the first column.

    Each task keeps only its local top rows, so the final window sees just ``n`` rows.
    """
    rank_col = F.row_number().over(Window.orderBy(*order)).alias(name)
    return df.orderBy(*order).limit(n).select(rank_col, "*")


def mark_best(df: DataFrame, group_cols: Sequence[str], order: str) -> DataFrame:
    """Flag each group's first row in ``order`` as ``best``. Intended for parameter grids."""
    return df.selectExpr("*", f"row_number() {over(group_cols, order)} = 1 AS best")


def repeat_rows(
    df: DataFrame, count_col: str, name: str = "copy_no", chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times (must be positive), numbering the copies from 1.

    Copies are generated in chunks, which spreads a heavily repeated row across many tasks.
    """
    count = quoted(count_col)
    chunks_df = df.selectExpr(
        "*", f"explode(sequence(1L, {count}, {chunk}L)) AS _first"
    )
    shuffled_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *map(quoted, chunks_df.columns)
    )
    return shuffled_df.selectExpr(
        f"* EXCEPT ({count}, _first)",
        f"explode(sequence(_first, least(_first + {chunk - 1}, {count}))) AS {quoted(name)}",
    )

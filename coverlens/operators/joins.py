"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.functions.sql import all_of, exprs, over, quoted
from coverlens.session import get_shuffle_partitions
from coverlens.workspace import materialize

# Tables up to this size are broadcast even if the session has automatic broadcasts disabled.
ALWAYS_BROADCAST_BYTES = 64 * 1024

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT_BUCKET = 50_000

# Salt at most this many of the most frequent keys, to bound the hot key broadcast. Any other key
# accounts for less than 0.01% of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    threshold = max(
        df.sparkSession._jconf.autoBroadcastJoinThreshold(), ALWAYS_BROADCAST_BYTES
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def materialize_for_size_check(df: DataFrame) -> DataFrame:
    """Materialize an aggregate or join result if its size estimate is too large to broadcast.

    Spark overestimates such results, often by orders of magnitude. Materializing gives an accurate
    size, which avoids shuffling the other side of a join whenever the result is small.
    """
    return df if fits_broadcast(df) else materialize(df)


def lookup_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    where: str = "true",
    match_nulls: bool = False,
    key_counts: DataFrame | None = None,
    salt_by: Sequence[str] | None = None,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join a fact table to a dimension table that has one or a few rows per key.

    The dimension is broadcast if it is small enough. Otherwise, a shuffle join is used and hot
    keys, including null, are salted. ``how`` is ``left``, ``inner``, ``left_semi`` or
    ``left_anti``, and ``where`` is an additional join condition on the columns of both sides.

    Pass ``key_counts``, the ``count`` of fact rows per key, to skip the scan for hot keys. The
    salt is a hash of the ``salt_by`` columns, by default all hashable ones. Passing a few
    well-distributed columns lets Spark still prune the columns that the result does not use.
    """
    key_aliases = {name: f"_key_{index}" for index, name in enumerate(on)}
    dimension_df = dimension_df.withColumnsRenamed(key_aliases)
    equality_op = "<=>" if match_nulls else "="
    conditions = [
        f"{quoted(name)} {equality_op} {alias}" for name, alias in key_aliases.items()
    ] + [where]
    if fits_broadcast(dimension_df):
        dimension_df = F.broadcast(dimension_df)
    else:
        counts = count_keys(fact_df, on) if key_counts is None else key_counts
        hot_keys = _find_hot_keys(counts, len(on), rows_per_slice)
        # Hashing the values spreads a key confined to one partition, and hashing the partition ID
        # spreads duplicate rows. Unlike row position, both are stable across task retries.
        salt_columns = salt_by or [
            name for name, dtype in fact_df.dtypes if "map<" not in dtype
        ]
        hash_args = ", ".join(["spark_partition_id()", *map(quoted, salt_columns)])
        salt_expr = f"pmod(xxhash64({hash_args}), _salts) AS _salt"
        fact_df = _add_salt(fact_df, on, hot_keys, salt_expr)
        dimension_df = _add_salt(
            dimension_df,
            list(key_aliases.values()),
            hot_keys,
            "explode(sequence(0, _salts - 1)) AS _copy",
        )
        conditions.append("_salt = _copy")
    joined_df = fact_df.join(dimension_df, F.expr(all_of(conditions)), how)
    return joined_df.drop(*key_aliases.values(), "_salt", "_copy")


def count_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Count rows per key, returning the key columns followed by ``count``."""
    return df.groupBy(*map(quoted, on)).count()


def _find_hot_keys(
    counts: DataFrame, num_key_columns: int, rows_per_slice: int
) -> DataFrame:
    """Return the hot keys as ``_hot_<i>`` columns, each with its number of salt buckets."""
    key_aliases = [f"_hot_{index}" for index in range(num_key_columns)]
    max_buckets = 4 * get_shuffle_partitions(counts.sparkSession)
    num_buckets_expr = (
        f"int(least(ceil(count / {rows_per_slice}), {max_buckets})) AS _hot_slices"
    )
    key_counts = counts.toDF(*key_aliases, "count")
    hot_keys = (
        key_counts.filter(f"count > {rows_per_slice}")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return materialize(hot_keys.selectExpr(*key_aliases, num_buckets_expr))


def _add_salt(
    df: DataFrame, on: Sequence[str], hot_keys: DataFrame, salt_expr: str
) -> DataFrame:
    join_condition = all_of(
        f"{quoted(name)} <=> _hot_{index}" for index, name in enumerate(on)
    )
    columns = [quoted(name) for name in df.columns]
    return (
        df.join(F.broadcast(hot_keys), F.expr(join_condition), "left")
        .selectExpr(*columns, "coalesce(_hot_slices, 1) AS _salts")
        .selectExpr(*columns, salt_expr)
    )


def as_of_lookup(
    fact_df: DataFrame,
    versions_df: DataFrame,
    on: Sequence[str],
    *,
    at: str,
    valid_from: str,
) -> DataFrame:
    """Join each fact row to the version of its key that is effective as of the date column ``at``.

    Versions are converted to non-overlapping intervals, so fact rows are never duplicated, sorted
    or grouped. Ties on ``valid_from`` are resolved by taking the greatest version, ordered by its
    other columns. Versions with a null ``valid_from`` are ignored.
    """
    valid_from_column = quoted(valid_from)
    value_columns = [quoted(name) for name in versions_df.columns if name not in on]
    intervals_df = (
        versions_df.filter(f"{valid_from_column} IS NOT NULL")
        .groupBy(*exprs(*map(quoted, on), f"{valid_from_column} AS _from"))
        .agg(*exprs(f"max(struct({', '.join(value_columns)})) AS _version"))
        .selectExpr(
            *map(quoted, on), "_version.*", f"lead(_from) {over(on, '_from')} AS _until"
        )
    )
    is_effective = f"{valid_from_column} <= {quoted(at)} AND (_until IS NULL OR {quoted(at)} < _until)"
    return lookup_join(fact_df, intervals_df, on, where=is_effective).drop("_until")


def require_unique(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``ValueError`` on duplicate keys, which would cause a lookup join to fan out."""
    duplicate_key = df.groupBy(*key).count().filter("count > 1").drop("count").first()
    if duplicate_key is not None:
        raise ValueError(f"The key {duplicate_key.asDict()} comes more than once.")

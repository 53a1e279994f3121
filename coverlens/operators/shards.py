"""Distributed scoring of additive models that are stored as tables and may be too big to collect.

The model is split into shards and the input rows into blocks. Each task scores one block against
one shard, and Spark sums the partial results. A single-shard model is broadcast instead.
"""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.functions.sql import exprs
from coverlens.operators.joins import lookup_join
from coverlens.operators.tasks import group_by_task
from coverlens.session import register_module_by_value
from coverlens.workspace import materialize

register_module_by_value(__name__)

ROWS_PER_BLOCK = 20_000
_BATCH_ROWS = 500

# Partial results are rounded to multiples of this, so that their sum is exact in any order.
_QUANTIZATION_STEP = 2.0**-44

_VECTOR_ENTRIES_EXPR = """struct(
    coalesce(_vector.indices, sequence(0, size(_vector.values) - 1)) AS indices,
    _vector.values AS values) AS _vector"""


class PreparedShard(NamedTuple):
    """A shard ready for scoring: ``apply`` maps an (inputs, rows) matrix to (outputs, rows).

    ``inputs`` and ``outputs`` are ascending indices into the feature vector and the result,
    respectively. ``rows_at_once`` is the maximum batch size per call.
    """

    inputs: np.ndarray
    outputs: np.ndarray
    apply: Callable[[np.ndarray], np.ndarray]
    rows_at_once: int = _BATCH_ROWS


def with_sums_over_shards(
    df: DataFrame,
    model_df: DataFrame,
    num_shards: int,
    prepare: Callable[[pa.Table], PreparedShard],
    output_col: str,
) -> DataFrame:
    """Score the ``features`` vector and add a map from each output index to its sum over shards.

    ``model_df`` needs a zero-based ``shard`` column. The caller must ensure that each shard fits
    in a task's memory.
    """
    vectors_df = df.withColumn("_vector", F.unwrap_udt("features"))
    vectors_df = vectors_df.selectExpr("* EXCEPT (_vector)", _VECTOR_ENTRIES_EXPR)
    if num_shards == 1:
        scored_df = _score_in_place(vectors_df, model_df, prepare)
    else:
        scored_df = _score_by_block(vectors_df, model_df, num_shards, prepare)
    return scored_df.withColumnRenamed("_sums", output_col).drop("_vector")


def _score_in_place(
    df: DataFrame, model_df: DataFrame, prepare: Callable[[pa.Table], PreparedShard]
) -> DataFrame:
    broadcast_shard = df.sparkSession.sparkContext.broadcast(model_df.toArrow())

    @F.arrow_udf("map<int, double>")
    def score_vectors(vectors: pa.Array) -> pa.Array:
        positions, values = _apply_shard(
            prepared := prepare(broadcast_shard.value), vectors
        )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(prepared.outputs)
        return pa.MapArray.from_arrays(offsets, positions, values)

    return df.withColumn("_sums", score_vectors("_vector"))


def _score_by_block(
    df: DataFrame,
    model_df: DataFrame,
    num_shards: int,
    prepare: Callable[[pa.Table], PreparedShard],
) -> DataFrame:
    """Score every block against every shard, deduplicating vectors so each is scored only once."""
    hashed_df = df.selectExpr("*", "unhex(md5(to_json(_vector))) AS _digest")
    distinct_df = materialize(
        hashed_df.groupBy("_digest").agg(
            *exprs("count(*) AS count", "any_value(_vector) AS _vector")
        )
    )
    num_blocks = max(1, ceil(distinct_df.count() / ROWS_PER_BLOCK))

    def compute_partial_sums(block: pa.Table, shard: pa.Table) -> pa.Table:
        positions, values = _apply_shard(
            prepared := prepare(shard), block["_vector"].combine_chunks()
        )
        digests = block["_digest"].take(
            np.arange(len(block)).repeat(len(prepared.outputs))
        )
        return pa.table({"_digest": digests, "position": positions, "value": values})

    replicated_dfs = (
        distinct_df.selectExpr(
            "_digest",
            "_vector",
            f"int(pmod(xxhash64(_digest), {num_blocks})) AS block",
            f"explode(sequence(0, {num_shards - 1})) AS shard",
        ),
        model_df.selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS block"),
    )
    pair_id_expr = f"block * {num_shards}L + shard"
    left, right = (
        group_by_task(side_df, pair_id_expr, num_blocks * num_shards)
        for side_df in replicated_dfs
    )
    map_expr = (
        "map_from_entries(sort_array(collect_list(struct(position, value)))) AS _sums"
    )
    sums_df = (
        left.cogroup(right)
        .applyInArrow(
            compute_partial_sums, "_digest binary, position int, value double"
        )
        .groupBy("_digest", "position")
        .agg(*exprs("sum(value) AS value"))
        .groupBy("_digest")
        .agg(*exprs(map_expr))
    )
    counts_df = distinct_df.select("_digest", "count")
    joined_df = lookup_join(
        hashed_df,
        materialize(sums_df),
        ["_digest"],
        key_counts=counts_df,
        salt_by=["_digest"],
    )
    return joined_df.drop("_digest")


def _apply_shard(
    shard: PreparedShard, vectors: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    """Score the vectors in batches and return output indices and values in row-major order."""
    values = np.zeros((len(vectors), len(shard.outputs)))
    for start in range(0, len(vectors), shard.rows_at_once):
        batch = vectors.slice(start, shard.rows_at_once)
        values[start : start + len(batch)] = shard.apply(
            _densify_features(batch, shard.inputs)
        ).T
    positions = np.tile(shard.outputs.astype(np.int32), len(vectors))
    return (
        positions,
        np.rint(values.ravel() / _QUANTIZATION_STEP) * _QUANTIZATION_STEP + 0.0,
    )


def _densify_features(vectors: pa.StructArray, selected: np.ndarray) -> np.ndarray:
    """Build a (``selected`` features, rows) matrix without fully densifying wide sparse vectors."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    feature_indices = indices.flatten().to_numpy()
    row_indices = np.arange(len(vectors)).repeat(indices.value_lengths().to_numpy())
    mask = np.isin(feature_indices, selected)
    matrix = np.zeros((len(selected), len(vectors)))
    matrix[selected.searchsorted(feature_indices[mask]), row_indices[mask]] = (
        values.flatten().to_numpy()[mask]
    )
    return matrix

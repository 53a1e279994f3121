"""A k-nearest-neighbour join between two large tables that avoids a cross join.

The space is partitioned into cells with similar numbers of candidates. Each query first searches
its own cell to get an upper bound on the distance to its k-th neighbour, then probes only the
cells within that radius. Both passes are equi-joins on the cell, following Lu et al. (2012),
"Efficient processing of k nearest neighbor joins using MapReduce".

The number of cells is capped because their bounding boxes are broadcast. Executors split oversized
cells into *shards*, whose bounding boxes stay in a DataFrame and prune the search in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverlens.functions.sql import exprs, literal, over, quoted
from coverlens.operators.arrays import as_matrix
from coverlens.operators.cells import (
    compute_bounding_boxes,
    assign_cells,
    build_kd_tree,
    find_cells_within_radius,
)
from coverlens.operators.joins import count_keys, lookup_join
from coverlens.operators.reshape import union_by_name
from coverlens.session import register_module_by_value, get_shuffle_partitions
from coverlens.workspace import materialize

register_module_by_value(__name__)

ROWS_PER_CELL = 1_000

# Caps the sample used to build the cells, and so the broadcast size. Sampling affects partitioning
# only, never which neighbours are found. This also caps the rows that one task splits into shards.
MAX_SAMPLE_ROWS = 500_000
SAMPLES_PER_CELL = 16

# Approximate limit on both the candidates and the queries compared in one block.
ROWS_PER_BLOCK = 8_000
_DISTANCE_BATCH_SIZE = 250_000

# Pruning by the k-th distance only pays off if more than this share of pairs is within the radius.
_MAX_IN_RADIUS_SHARE = 0.02

# Distances equal to this many decimals are ties, broken by the smaller candidate key.
TIE_DECIMALS = 6
_TIE_MARGIN = 2 * 10.0**-TIE_DECIMALS

_SHARD_KEYS = ["_cell", "_shard"]
_BLOCK_KEYS = [*_SHARD_KEYS, "_slice"]


class Metric(NamedTuple):
    """A distance metric: its ``norm`` order and SQL that folds axis distance ``b`` into ``a``."""

    norm: float
    step: str


METRICS: Mapping[str, Metric] = {
    "chebyshev": Metric(np.inf, "greatest(a, b)"),
    "manhattan": Metric(1, "a + b"),
    "minkowski": Metric(2, "hypot(a, b)"),
}
EUCLIDEAN = METRICS["minkowski"]


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    query_key: str,
    candidate_key: str,
    metric: str = "minkowski",
    slack: float = 1.0,
    rows_per_cell: int = ROWS_PER_CELL,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Join each query to its ``k`` nearest candidates, with ``distance`` and 1-based ``position``.

    Both inputs need a unique key and ``point``, an array of finite doubles. Other columns are
    passed through and must have distinct names. ``metric`` is 'chebyshev', 'manhattan' or
    'minkowski' (Euclidean). The result is exact when ``slack`` is 1. Larger values prune more
    cells, and each neighbour is then at most ``slack`` times as far away as the true one.
    """
    _validate_search_args(k, [metric], slack)
    index = _build_index(candidates, candidate_key, k, rows_per_cell, rows_per_block)
    return _query_index(index, queries, query_key, METRICS[metric], slack)


def knn_self_join(
    points: DataFrame, k: int, *, key: str, metrics: Sequence[str]
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours for each metric, excluding the row itself.

    ``neighbours`` holds their keys and distances, nearest first, and is empty for a single-row
    input. All metrics share one cell index.
    """
    _validate_search_args(k, metrics)
    queries = materialize(points.select(quoted(key), "point"))
    candidates = queries.toDF("neighbour", "point")
    index = _build_index(candidates, "neighbour", k + 1, ROWS_PER_CELL, ROWS_PER_BLOCK)
    non_self_match = (
        f"if(neighbour = {quoted(key)}, NULL, struct(position, neighbour, distance))"
    )
    neighbours_expr = (
        f"slice(sort_array(collect_list({non_self_match})), 1, {k}) AS neighbours"
    )
    return union_by_name(
        _query_index(index, queries, key, METRICS[metric], 1.0)
        .groupBy(quoted(key))
        .agg(*exprs(f"{literal(metric)} AS metric", neighbours_expr))
        for metric in dict.fromkeys(metrics)
    )


def _validate_search_args(k: int, metrics: Sequence[str], slack: float = 1.0) -> None:
    if k < 1 or slack < 1:
        raise ValueError("Both k and the slack must be at least 1.")
    if not metrics or set(metrics) - set(METRICS):
        raise ValueError(
            f"Unknown metrics {list(metrics)}; choose among {tuple(METRICS)}."
        )


def _build_index(
    candidates: DataFrame, key: str, k: int, rows_per_cell: int, rows_per_block: int
) -> _CellIndex:
    # Among candidates with identical points, only the first k can ever be neighbours.
    copy_no = f"row_number() {over(['point'], quoted(key))} AS _copy_no"
    pruned_df = (
        candidates.selectExpr("*", copy_no).filter(f"_copy_no <= {k}").drop("_copy_no")
    )
    return _CellIndex(materialize(pruned_df), key, k, rows_per_cell, rows_per_block)


def _query_index(
    index: _CellIndex, queries: DataFrame, key: str, metric: Metric, slack: float
) -> DataFrame:
    probes = _plan_cell_probes(index, queries, key, slack, metric)
    matches_df = _search_cells(
        index, index.to_shards(probes, f"_radius / {slack}", metric), key, metric.norm
    )
    nearest_first = f"rint(distance * 1e{TIE_DECIMALS}), {quoted(index.key)}"
    ranked_df = matches_df.selectExpr(
        "*", f"row_number() {over([key], nearest_first)} AS position"
    )
    return ranked_df.filter(f"position <= {index.k}")


class _CellIndex:
    """A spatial index that partitions candidates into cells of at least k rows each."""

    def __init__(
        self,
        candidates: DataFrame,
        key: str,
        k: int,
        rows_per_cell: int,
        rows_per_block: int,
    ):
        self.key = key
        self.k = k
        self.rows_per_block = rows_per_block
        leaf_size = max(SAMPLES_PER_CELL, 2 * k)
        rate = min(
            leaf_size / rows_per_cell, MAX_SAMPLE_ROWS / max(candidates.count(), 1)
        )
        sample_df = candidates.filter(
            f"pmod(xxhash64({quoted(key)}), 1L << 40) < {rate * 2**40}D"
        )
        sample = as_matrix(
            sample_df.select(key, "point").toArrow().sort_by(key)["point"]
        )
        self._cuts = candidates.sparkSession.sparkContext.broadcast(
            build_kd_tree(sample, leaf_size, k)
        )

        assigned_df = self.place(candidates)
        axes = range(
            sample.shape[1] or sum(len(row.point) for row in assigned_df.take(1))
        )
        corners = (
            f"CAST(array({', '.join(f'{bound}(point[{axis}])' for axis in axes)}) AS array<double>)"
            for bound in ("min", "max")
        )
        bbox_aggs = exprs(
            "count(*) AS size", *map("{} AS {}".format, corners, ("low", "high"))
        )
        cell_stats = assigned_df.groupBy("_cell").agg(*bbox_aggs).collect()
        self.boxes = compute_bounding_boxes(
            (cell, low, high) for cell, _, low, high in cell_stats
        )
        large_cells = {
            cell: size for cell, size, _, _ in cell_stats if size > rows_per_block
        }
        self.candidates = _shard_large_cells(
            assigned_df, key, large_cells, min(rows_per_cell, rows_per_block), k
        )
        self._shards = None
        if large_cells:
            shards = (
                self.candidates.groupBy(*_SHARD_KEYS).agg(*bbox_aggs).groupBy("_cell")
            )
            self._shards = materialize(
                shards.agg(
                    *exprs("collect_list(struct(_shard AS no, low, high)) AS _shards")
                )
            )

    def place(self, rows: DataFrame) -> DataFrame:
        """Add the ``_cell`` containing each row's point and materialize the result."""
        kd_tree = self._cuts

        @F.arrow_udf("int")
        def assign_cell_udf(points: pa.Array) -> pa.Array:
            return pa.array(assign_cells(kd_tree.value, as_matrix(points)))

        return materialize(rows.withColumn("_cell", assign_cell_udf("point")))

    def to_shards(
        self, probes: DataFrame, reach: str, metric: Metric = EUCLIDEAN
    ) -> DataFrame:
        """Route each probe to its cell's nearest shard and any others within radius ``reach``."""
        if self._shards is None:
            return probes.filter(F.lit(bool(self.boxes))).selectExpr(
                "*", "0L AS _shard"
            )
        delta = "greatest(shard.low[axis] - x, x - shard.high[axis], 0D)"
        dist = f"aggregate(transform(point, (x, axis) -> {delta}), 0D, (a, b) -> {metric.step})"
        shard_struct = (
            f"struct(if(size(_shards) = 1, 0D, {dist}) AS gap, shard.no AS no)"
        )
        nearest_first = f"sort_array(transform(_shards, shard -> {shard_struct}))"
        selected = f"filter({nearest_first}, (shard, place) -> place = 0 OR shard.gap <= {reach})"
        return lookup_join(probes, self._shards, ["_cell"], "inner").selectExpr(
            "* EXCEPT (_shards)", f"explode_outer({selected}.no) AS _shard"
        )

    def meet(
        self,
        probes: DataFrame,
        query_key: str,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup probes and candidates by shard and apply ``func`` to each block.

        Probes of a hot shard are salted into slices, so blocks stay small regardless of skew.
        """
        spark = probes.sparkSession
        max_rows = self.rows_per_block
        counts_df = materialize(count_keys(probes, _SHARD_KEYS))
        slices_df = counts_df.selectExpr(
            *_SHARD_KEYS, f"int(ceil(count / {max_rows})) AS _slices"
        )

        def with_slices(
            rows: DataFrame, key_counts: DataFrame | None = None
        ) -> DataFrame:
            if self._shards is None:
                # Safe to broadcast: at most one row per cell, and the number of cells is capped.
                joined_df = rows.join(F.broadcast(slices_df), _SHARD_KEYS)
                return joined_df.select(*map(quoted, rows.columns), "_slices")
            return lookup_join(
                rows, slices_df, _SHARD_KEYS, "inner", key_counts=key_counts
            )

        salted_probes = with_slices(probes, counts_df).selectExpr(
            "* EXCEPT (_slices)",
            f"int(pmod(xxhash64({quoted(query_key)}), _slices)) AS _slice",
        )
        replicated_candidates = with_slices(self.candidates).selectExpr(
            "* EXCEPT (_slices)", "explode(sequence(0, _slices - 1)) AS _slice"
        )
        # Blocks are small but CPU-heavy, so AQE must not coalesce their partitions by size.
        left, right = (
            df.repartition(get_shuffle_partitions(spark), *_BLOCK_KEYS).groupBy(
                *_BLOCK_KEYS
            )
            for df in (salted_probes, replicated_candidates)
        )
        return left.cogroup(right).applyInArrow(func, schema)


def _shard_large_cells(
    df: DataFrame, key: str, large_cells: dict[int, int], rows: int, k: int
) -> DataFrame:
    """Add ``_shard``, splitting ``large_cells`` (cell to size) into shards of about ``rows``."""
    if not large_cells:
        return df.selectExpr("*", "0L AS _shard")

    def assign_shards(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(key)
        points = as_matrix(bucket["point"])
        _, leaf, sizes = np.unique(
            assign_cells(build_kd_tree(points, rows, k), points),
            return_inverse=True,
            return_counts=True,
        )
        # Points that the k-d tree cannot separate are distributed round-robin.
        n_shards = np.maximum(sizes // max(rows, k), 1)
        offset = leaf.argsort(kind="stable").argsort() % n_shards[leaf]
        shards = (
            (bucket["_lot"][0].as_py() << 32)
            + (n_shards.cumsum() - n_shards)[leaf]
            + offset
        )
        return bucket.drop_columns("_lot").append_column("_shard", pa.array(shards))

    buckets = [
        (cell, ceil(size / MAX_SAMPLE_ROWS)) for cell, size in large_cells.items()
    ]
    buckets = F.broadcast(
        df.sparkSession.createDataFrame(buckets, "_cell int, _lots bigint")
    )
    small_df = df.join(buckets, "_cell", "left_anti").selectExpr("*", "0L AS _shard")
    large_df = df.join(buckets, "_cell").selectExpr(
        "* EXCEPT (_lots)", f"pmod(hash({quoted(key)}), _lots) AS _lot"
    )
    return materialize(
        small_df.union(
            large_df.groupBy("_cell", "_lot").applyInArrow(
                assign_shards, small_df.schema
            )
        )
    )


def _plan_cell_probes(
    index: _CellIndex,
    queries: DataFrame,
    key: str,
    slack: float,
    metric: Metric = EUCLIDEAN,
) -> DataFrame:
    """Return one row per query and cell that may hold a neighbour, with the search ``_radius``."""
    boxes = queries.sparkSession.sparkContext.broadcast(index.boxes)
    k = index.k

    def plan_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        points = as_matrix(query_block["point"])
        query_cells = query_block["_cell"].to_numpy()
        radius = np.full(len(points), np.inf)
        if len(candidate_block) >= k:
            dists = _find_k_nearest(
                points, as_matrix(candidate_block["point"]), k, metric.norm
            )[2]
            radius = dists.reshape(-1, k).max(axis=1) + _TIE_MARGIN
        probes = [(np.arange(len(points)), query_cells)] + [
            (rows, np.full(len(rows), cell, np.int32))
            for cell, rows in find_cells_within_radius(
                boxes.value, points, radius / slack, metric.norm
            )
            if cell != query_cells[0]
        ]
        query_idx, cell_ids = map(np.concatenate, zip(*probes, strict=True))
        offsets = np.append(0, np.bincount(query_idx).cumsum()).astype(np.int32)
        cell_lists = pa.ListArray.from_arrays(
            offsets, cell_ids[query_idx.argsort(kind="stable")]
        )
        result = query_block.drop_columns(_BLOCK_KEYS).append_column(
            "_radius", pa.array(radius)
        )
        return result.append_column("_cells", cell_lists)

    schema = StructType(
        [*queries.schema, *StructType.fromDDL("_radius double, _cells array<int>")]
    )
    initial_probes = index.to_shards(index.place(queries), "-1", metric)
    plan_df = materialize(index.meet(initial_probes, key, plan_block, schema))
    return plan_df.selectExpr("* EXCEPT (_cells)", "explode(_cells) AS _cell")


def _search_cells(
    index: _CellIndex, probes: DataFrame, key: str, norm: float
) -> DataFrame:
    """Return up to k nearest candidates within each query's radius from every probed block."""
    candidate_key, k = index.key, index.k
    query_fields, candidate_fields = (
        [
            field
            for field in df.schema
            if field.name not in ("point", *_SHARD_KEYS, "_radius")
        ]
        for df in (probes, index.candidates)
    )
    query_cols = [f.name for f in query_fields]
    candidate_cols = [f.name for f in candidate_fields]

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        candidate_block = candidate_block.sort_by(candidate_key)
        points = (as_matrix(block["point"]) for block in (query_block, candidate_block))
        radius = query_block["_radius"].to_numpy()
        query_idx, point_idx, distance = _find_k_nearest(
            *points, k, norm, radius + _TIE_MARGIN
        )
        in_radius = distance <= radius[query_idx]
        return pa.table(
            {name: query_block[name].take(query_idx[in_radius]) for name in query_cols}
            | {
                name: candidate_block[name].take(point_idx[in_radius])
                for name in candidate_cols
            }
            | {"distance": distance[in_radius]}
        )

    schema = StructType(
        [*query_fields, *candidate_fields, *StructType.fromDDL("distance double")]
    )
    return index.meet(probes, key, search_block, schema)


def _find_k_nearest(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    norm: float,
    reach: ArrayLike = np.inf,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point indices and distances for each query's k nearest points.

    Ties go to the lower point index. Points outside a query's radius ``reach`` may be omitted,
    which avoids computing exact distances for nearly all of them.
    """
    if not len(queries) or not len(points):
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    last = min(k, len(points)) - 1
    batch_size = _DISTANCE_BATCH_SIZE // len(points) + 1
    results = []
    shortlist = (
        _shortlist_by_products if norm == 2 else partial(_shortlist_by_axes, norm=norm)
    )
    reach = np.broadcast_to(reach, len(queries))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        mask = shortlist(batch, points, last, reach[start : start + batch_size])
        query_idx, point_idx = np.divmod(np.flatnonzero(mask), len(points))
        distance = np.linalg.norm(batch[query_idx] - points[point_idx], norm, axis=1)
        order = np.lexsort((point_idx, distance.round(TIE_DECIMALS), query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append((query_idx[top_k] + start, point_idx[top_k], distance[top_k]))
    query_indices, point_indices, distances = map(
        np.concatenate, zip(*results, strict=True)
    )
    return query_indices, point_indices, distances


def _shortlist_by_products(
    queries: np.ndarray, points: np.ndarray, last: int, reach: np.ndarray
) -> np.ndarray:
    """Return a mask of possible L2 neighbours using a matrix product, allowing for rounding."""
    p_sq = (points**2).sum(axis=1)
    q_sq = (queries**2).sum(axis=1)
    approx = np.column_stack([-2 * queries, np.ones(len(queries))]) @ np.vstack(
        [points.T, p_sq]
    )
    tolerance = 1e-12 * (q_sq + p_sq.max())
    mask = approx <= (reach**2 + tolerance - q_sq)[:, None]
    if np.count_nonzero(mask) <= _MAX_IN_RADIUS_SHARE * mask.size:
        return mask
    kth_dist = np.sqrt(
        np.abs(np.partition(approx, last, axis=1)[:, last] + q_sq) + tolerance
    )
    return mask & (
        approx <= ((kth_dist + _TIE_MARGIN) ** 2 + tolerance - q_sq)[:, None]
    )


def _shortlist_by_axes(
    queries: np.ndarray, points: np.ndarray, last: int, reach: np.ndarray, norm: float
) -> np.ndarray:
    """Return a mask of possible L1 or Chebyshev neighbours using float32, allowing for rounding.

    Overflow never causes a point to be pruned.
    """
    combine = np.add if norm == 1 else np.maximum
    with np.errstate(over="ignore", invalid="ignore"):
        q_axes, p_axes = (
            (arr - points[0]).T.astype(np.float32, "C") for arr in (queries, points)
        )
        approx, deltas = np.zeros((2, len(queries), len(points)), np.float32)
        for query_coords, point_coords in zip(q_axes, p_axes, strict=True):
            deltas[:] = point_coords
            deltas -= query_coords[:, None]
            combine(approx, np.abs(deltas, out=deltas), out=approx)
        magnitudes = np.abs(q_axes).sum(axis=0) + np.abs(p_axes).sum(axis=0).max()
        tolerance = (len(q_axes) + 4) * np.finfo(np.float32).eps * magnitudes
        pruned = approx > (reach + tolerance).astype(np.float32)[:, None]
        if pruned.size - np.count_nonzero(pruned) > _MAX_IN_RADIUS_SHARE * pruned.size:
            kth_dist = np.partition(approx, last, axis=1)[:, last]
            pruned |= approx > (kth_dist + 2 * tolerance + _TIE_MARGIN)[:, None]
    return ~pruned

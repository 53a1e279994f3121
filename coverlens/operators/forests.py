"""Train deep random forests on large datasets without collecting full trees to the driver.

MLlib runs one job per level and collects every node, but a deep tree's node count grows with its
row count. Here only the *top levels* of a tree are built that way, from histograms aggregated
across partitions. Once a node's rows fit in one task, they are shuffled to a task that builds and
writes the remaining *subtree*, following Panda et al. (2009), "PLANET".

The model is of the same kind as MLlib's: a full-size Poisson bootstrap per tree, features sampled
per node, and splits over 32 bins that maximize the decrease in Gini impurity. Depth can be
unlimited.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, e, factorial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.operators.arrays import as_arrays, as_matrix
from coverlens.operators.tasks import group_by_task
from coverlens.operators.trees import NodeTable
from coverlens.session import register_module_by_value
from coverlens.workspace import checkpoint_reliably

register_module_by_value(__name__)

BINS = 32

# Approximate sample size for computing quantile bin edges. Training still uses all rows.
BIN_EDGE_SAMPLE_ROWS = 10_000

# Approximate maximum number of binned values per task, at one byte each.
VALUES_PER_TASK = 8_000_000

# Trees that fit in a single task are grouped, up to this many rows summed over the group's trees.
_ROWS_PER_TREE_GROUP = 1_000_000

# ``key`` seeds a node's feature sampling and child keys. The right child is at index ``left + 1``.
_NODE_DTYPE = np.dtype(
    [("key", "u8"), ("gain", "f8")]
    + [(name, "i8") for name in ("depth", "rows", "hits", "feature", "bin", "left")]
)
_NODE_SCHEMA = (
    "tree int, node bigint, rows bigint, value double, feature int, threshold double, "
    "gain double, left bigint, right bigint"
)

# Lookup table from 16 random bits to a row's Poisson(1) bootstrap count.
_POISSON_CDF = np.cumsum([1 / e / factorial(k) for k in range(12)])
_BOOTSTRAP_COUNT_LOOKUP = _POISSON_CDF.searchsorted(
    (np.arange(2**16) + 0.5) / 2**16
).astype(np.int8)


class _ForestParams(NamedTuple):
    """Parameters shared by all trees. ``borders`` holds the upper bin edges of each feature."""

    borders: np.ndarray
    features_per_split: int
    max_depth: float
    seed: int


def fit_forest(
    rows: DataFrame,
    trees: int,
    *,
    max_depth: int | None,
    features_per_split: int,
    seed: int,
) -> NodeTable:
    """Fit a forest to rows with a 64-bit hash ``id``, a ``values`` array and a 0/1 ``label``.

    All randomness comes from hashing the seed with a row ID or node path, so the result is
    independent of the partitioning and of the depth at which subtrees are handed to single tasks.
    """
    spark, num_rows = rows.sparkSession, rows.count()
    sample_df = rows.filter(
        f"pmod(id, 1L << 40) < {BIN_EDGE_SAMPLE_ROWS / num_rows * 2**40}D"
    )
    bin_edges = np.stack(
        [
            _compute_bin_edges(x)
            for x in as_matrix(sample_df.select("values").toArrow()[0]).T
        ]
    )
    rules = _ForestParams(bin_edges, features_per_split, max_depth or np.inf, seed)
    max_task_rows = VALUES_PER_TASK // len(bin_edges)
    parallelism = spark.sparkContext.defaultParallelism

    @F.arrow_udf("array<tinyint>")
    def bin_and_append_label(values: pa.Array, labels: pa.Array) -> pa.Array:
        bins = map(np.searchsorted, bin_edges, as_matrix(values).T)
        return as_arrays(np.column_stack([*bins, labels]).astype(np.int8))

    repartitioned_df = rows.repartition(
        max(ceil(num_rows / max_task_rows), parallelism), "id"
    )
    binned_df = checkpoint_reliably(
        repartitioned_df.select(
            "id", bin_and_append_label("values", "label").alias("bins")
        )
    )
    if num_rows > max_task_rows:
        nodes_df = _by_branches(
            binned_df,
            _grow_top_levels(binned_df, trees, rules, max_task_rows),
            rules,
            max_task_rows,
        )
    else:
        num_groups = min(
            trees, max(ceil(trees * num_rows / _ROWS_PER_TREE_GROUP), parallelism)
        )
        replicated_df = binned_df.selectExpr(
            "*", f"explode(sequence(0, {num_groups - 1})) AS grove"
        )

        def fit_tree_group(group: pa.Table) -> pa.Table:
            return _whole_trees(
                group, range(group["grove"][0].as_py(), trees, num_groups), rules
            )

        nodes_df = group_by_task(replicated_df, "grove", num_groups).applyInArrow(
            fit_tree_group, _NODE_SCHEMA
        )
    id_columns = {name: F.col(name).cast("int") for name in ("node", "left", "right")}
    return NodeTable.stored(nodes_df.withColumns(id_columns), log_odds=False)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges at the midpoints between adjacent distinct values, padded with infinity.

    With more than ``BINS`` distinct values, only the midpoints nearest the quantiles are used.
    """
    distinct, counts = np.unique(values, return_counts=True)
    lower = np.arange(len(distinct) - 1)
    if len(distinct) > BINS:
        quantiles = np.arange(1, BINS) * len(values) / BINS
        upper = (counts.cumsum() - counts / 2).searchsorted(quantiles)
        lower = np.unique(upper.clip(1, len(lower))) - 1
    midpoints = (distinct[lower] + distinct[lower + 1]) / 2
    return np.append(midpoints, np.full(BINS - 1 - len(lower), np.inf))


def _grow_top_levels(
    binned_df: DataFrame, trees: int, rules: _ForestParams, max_task_rows: int
) -> list[np.ndarray]:
    """Grow each tree, one job per level, until no splittable leaf exceeds ``max_task_rows``."""
    top_trees = [_make_root(tree, rules) for tree in range(trees)]
    active_trees = {
        tree: (top_nodes, np.zeros(1, int)) for tree, top_nodes in enumerate(top_trees)
    }
    depth = 0
    while active_trees:
        broadcast_trees = binned_df.sparkSession.sparkContext.broadcast(active_trees)
        for tree, top_nodes in _grow_next_level(
            binned_df, broadcast_trees, rules
        ).collect():
            top_trees[tree] = np.frombuffer(top_nodes, _NODE_DTYPE)
        broadcast_trees.destroy()
        active_trees, depth = {}, depth + 1
        for tree, top_nodes in enumerate(top_trees):
            is_large = (top_nodes["depth"] == depth) & (
                top_nodes["rows"] > max_task_rows
            )
            if len(frontier := np.flatnonzero(is_large & _can_split(top_nodes, rules))):
                active_trees[tree] = top_nodes, frontier
    return top_trees


def _grow_next_level(
    binned_df: DataFrame, broadcast_trees: Broadcast, rules: _ForestParams
) -> DataFrame:
    """Split the frontier nodes of each ``tree`` and return its serialized nodes as ``crown``."""

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tree, sample, leaf_positions in _iter_leaf_samples(
            batches, broadcast_trees.value
        ):
            top_nodes, frontier = broadcast_trees.value[tree]
            counts = _build_histograms(
                sample,
                leaf_positions,
                _sample_features(top_nodes["key"][frontier], rules),
            )
            yield pa.record_batch({"tree": [tree], "counts": [counts.tobytes()]})

    def split_frontier(histograms: pa.Table) -> pa.Table:
        top_nodes, frontier = broadcast_trees.value[
            tree := histograms["tree"][0].as_py()
        ]
        counts = sum(
            np.frombuffer(histogram.as_buffer()) for histogram in histograms["counts"]
        )
        top_nodes = _split_nodes(
            top_nodes,
            frontier,
            _sample_features(top_nodes["key"][frontier], rules),
            counts,
        )
        return pa.table({"tree": [tree], "crown": [top_nodes.tobytes()]})

    histograms_df = binned_df.mapInArrow(
        build_partial_histograms, "tree bigint, counts binary"
    )
    return histograms_df.groupBy("tree").applyInArrow(
        split_frontier, "tree bigint, crown binary"
    )


def _by_branches(
    binned_df: DataFrame,
    top_trees: list[np.ndarray],
    rules: _ForestParams,
    max_task_rows: int,
) -> DataFrame:
    """Grow a subtree from each splittable leaf of ``top_trees`` and return all tree nodes."""
    spark = binned_df.sparkSession
    subtree_roots = [
        np.flatnonzero(_can_split(top, rules) & (top["rows"] <= max_task_rows))
        for top in top_trees
    ]
    broadcast_trees = spark.sparkContext.broadcast(
        dict(enumerate(zip(top_trees, subtree_roots, strict=True)))
    )
    offsets = np.cumsum([0, *map(len, subtree_roots)])

    def route_to_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tree, sample, leaf_positions in _iter_leaf_samples(
            batches, broadcast_trees.value
        ):
            unique_positions, sizes = np.unique(leaf_positions, return_counts=True)
            if len(unique_positions):
                chunks = np.split(
                    sample.take(leaf_positions.argsort(), axis=0), sizes.cumsum()[:-1]
                )
                serialized_chunks = [chunk.tobytes() for chunk in chunks]
                yield pa.record_batch(
                    {
                        "branch": offsets[tree] + unique_positions,
                        "rows": serialized_chunks,
                    }
                )

    def fit_subtree(chunks: pa.Table) -> pa.Table:
        tree = (
            int(
                offsets.searchsorted(subtree_id := chunks["branch"][0].as_py(), "right")
            )
            - 1
        )
        top_nodes, root_ids = broadcast_trees.value[tree]
        root_id = root_ids[subtree_id - offsets[tree]]
        sample = np.frombuffer(b"".join(chunks["rows"].to_pylist()), np.int8)
        nodes = _grow_subtree(
            top_nodes[[root_id]], sample.reshape(-1, len(rules.borders) + 2), rules
        )
        node_ids = np.append(root_id, ((root_id + 1) << 32) + np.arange(1, len(nodes)))
        return _nodes_to_table(tree, nodes, node_ids, rules)

    def get_top_nodes(group: pa.Table) -> pa.Table:
        top_nodes, root_ids = broadcast_trees.value[tree := group["id"][0].as_py()]
        node_ids = np.arange(len(top_nodes))
        return _nodes_to_table(tree, top_nodes, node_ids, rules).take(
            np.setdiff1d(node_ids, root_ids)
        )

    routed_df = binned_df.mapInArrow(route_to_subtrees, "branch bigint, rows binary")
    subtree_nodes_df = group_by_task(
        routed_df, "branch", int(offsets[-1])
    ).applyInArrow(fit_subtree, _NODE_SCHEMA)
    top_nodes_df = (
        spark.range(len(top_trees))
        .groupBy("id")
        .applyInArrow(get_top_nodes, _NODE_SCHEMA)
    )
    return (
        top_nodes_df.union(subtree_nodes_df)
        .groupBy("tree")
        .applyInArrow(_renumber_nodes, _NODE_SCHEMA)
    )


def _renumber_nodes(tree: pa.Table) -> pa.Table:
    """Number the nodes of a tree consecutively."""
    tree = tree.sort_by("node")
    columns = {name: tree[name].to_numpy() for name in tree.column_names}
    find_index = partial(np.searchsorted, np.append(-1, columns["node"]))
    return pa.table(
        columns | {n: find_index(columns[n]) - 1 for n in ("node", "left", "right")}
    )


def _whole_trees(rows: pa.Table, trees: range, rules: _ForestParams) -> pa.Table:
    ids = rows["id"].to_numpy()
    bins = as_matrix(rows["bins"])
    node_tables = []
    for tree in trees:
        nodes = _grow_subtree(
            root := _make_root(tree, rules), _bootstrap_sample(ids, bins, root), rules
        )
        node_tables.append(_nodes_to_table(tree, nodes, np.arange(len(nodes)), rules))
    return pa.concat_tables(node_tables)


def _nodes_to_table(
    tree: int, nodes: np.ndarray, node_ids: np.ndarray, rules: _ForestParams
) -> pa.Table:
    """Convert a node array to an Arrow node table, using the given ``node_ids``."""
    is_split = nodes["left"] >= 0
    return pa.table(
        {
            "tree": np.full(len(nodes), tree, np.int32),
            "node": node_ids,
            "rows": nodes["rows"].copy(),
            "value": nodes["hits"] / nodes["rows"].clip(1),
            "feature": nodes["feature"].astype(np.int32),
            "threshold": np.where(
                is_split, rules.borders[nodes["feature"], nodes["bin"]], 0
            ),
            "gain": nodes["gain"].copy(),
            "left": np.where(is_split, node_ids[nodes["left"]], -1),
            "right": np.where(is_split, node_ids[nodes["left"] + 1], -1),
        }
    )


def _derive_keys(keys: np.ndarray, first: int, count: int) -> np.ndarray:
    """Derive ``count`` new keys from each key's SplitMix64 sequence, starting at ``first``."""
    mixed = (
        keys[:, None]
        + np.arange(first, first + count, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def _make_root(tree: int, rules: _ForestParams) -> np.ndarray:
    root = np.zeros(1, _NODE_DTYPE)
    root["key"] = np.random.SeedSequence([rules.seed % 2**64, tree]).generate_state(
        1, np.uint64
    )
    root["left"] = -1
    return root


def _sample_features(keys: np.ndarray, rules: _ForestParams) -> np.ndarray:
    """Sample the candidate split features for each node."""
    return _derive_keys(keys, 3, len(rules.borders)).argsort(axis=1)[
        :, : rules.features_per_split
    ]


def _bootstrap_sample(
    ids: np.ndarray, bins: np.ndarray, tree: np.ndarray
) -> np.ndarray:
    """Return a tree's bootstrap sample. Each row holds its bins, label and bootstrap weight."""
    weights = _BOOTSTRAP_COUNT_LOOKUP.take(
        ((ids.view(np.uint64) * (tree["key"][0] | 1)) >> 48).view(np.int64)
    )
    sampled_rows = np.flatnonzero(weights)
    return np.column_stack([bins.take(sampled_rows, axis=0), weights[sampled_rows]])


def _iter_leaf_samples(
    batches: Iterator[pa.RecordBatch],
    active_trees: dict[int, tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Route each tree's bootstrap sample to the leaves listed in ``active_trees``.

    Yields the tree ID, the rows that reach those leaves, and each row's index into the leaf list.
    """
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    ids = table["id"].to_numpy()
    bins = as_matrix(table["bins"])
    for tree, (top_nodes, leaves) in active_trees.items():
        sample = _bootstrap_sample(ids, bins, top_nodes)
        node_ids = np.zeros(len(sample), int)
        active_rows = np.arange(len(sample))
        while len(
            active_rows := active_rows[top_nodes["left"][node_ids[active_rows]] >= 0]
        ):
            node_ids[active_rows] = _route_to_children(
                top_nodes, node_ids[active_rows], sample, active_rows
            )
        position_by_node = np.full(len(top_nodes), -1)
        position_by_node[leaves] = np.arange(len(leaves))
        matched_rows = np.flatnonzero(position_by_node[node_ids] >= 0)
        yield tree, sample.take(matched_rows, axis=0), position_by_node[
            node_ids[matched_rows]
        ]


def _route_to_children(
    nodes: np.ndarray, at: np.ndarray, sample: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the child node index for each of ``rows``, given its current node index in ``at``."""
    bins = sample.take(rows * sample.shape[1] + nodes["feature"].take(at))
    return nodes["left"].take(at) + (bins > nodes["bin"].take(at))


def _can_split(nodes: np.ndarray, rules: _ForestParams) -> np.ndarray:
    is_impure = (nodes["hits"] > 0) & (nodes["hits"] < nodes["rows"])
    return is_impure & (nodes["left"] < 0) & (nodes["depth"] < rules.max_depth)


def _grow_subtree(
    nodes: np.ndarray, sample: np.ndarray, rules: _ForestParams
) -> np.ndarray:
    """Grow one node's subtree, level by level, from the ``sample`` that reaches it."""
    frontier = np.zeros(1, int)
    leaf_positions = np.zeros(len(sample), int)
    while len(frontier):
        candidate_features = _sample_features(nodes["key"][frontier], rules)
        child_offset = len(nodes)
        nodes = _split_nodes(
            nodes,
            frontier,
            candidate_features,
            _build_histograms(sample, leaf_positions, candidate_features),
        )
        parents = nodes[frontier]
        active_rows = np.flatnonzero((parents["left"] >= 0).take(leaf_positions))
        child_indices = (
            _route_to_children(
                parents, leaf_positions.take(active_rows), sample, active_rows
            )
            - child_offset
        )
        is_splittable = _can_split(nodes[child_offset:], rules)
        remaining = np.flatnonzero(is_splittable.take(child_indices))
        sample = sample.take(active_rows.take(remaining), axis=0)
        frontier = child_offset + np.flatnonzero(is_splittable)
        leaf_positions = (is_splittable.cumsum() - 1)[child_indices[remaining]]
    return nodes


def _build_histograms(
    sample: np.ndarray, place: np.ndarray, candidate_features: np.ndarray
) -> np.ndarray:
    """Sum bootstrap weights by candidate feature, label, frontier position (``place``) and bin."""
    row_offsets = np.arange(len(sample)) * sample.shape[1]
    weights = sample[:, -1].astype(float)
    bin_offsets = (sample[:, -2].astype(int) * len(candidate_features) + place) * BINS
    counts = np.empty((candidate_features.shape[1], 2 * len(candidate_features) * BINS))
    for histogram, features in zip(counts, candidate_features.T, strict=True):
        histogram[:] = np.bincount(
            bin_offsets + sample.take(row_offsets + features.take(place)),
            weights,
            len(histogram),
        )
    return counts


def _split_nodes(
    nodes: np.ndarray,
    frontier: np.ndarray,
    candidate_features: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Split ``frontier`` nodes with positive gain and return all nodes, with children appended."""
    negatives, positives = (
        counts.reshape(-1, 2, len(frontier), BINS).transpose(1, 2, 0, 3).cumsum(axis=3)
    )
    row_counts = (negatives + positives).reshape(len(frontier), -1)
    positives = positives.reshape(len(frontier), -1)
    total_rows = row_counts[:, -1:]
    total_positives = positives[:, -1:]
    gains = (positives * total_rows - row_counts * total_positives) ** 2 / np.maximum(
        row_counts * (total_rows - row_counts), 1
    )
    to_split = np.flatnonzero(gains.max(axis=1) > 0)
    parents = frontier[to_split]
    best_splits = gains.argmax(axis=1)[to_split]

    children = np.zeros((len(parents), 2), _NODE_DTYPE)
    children["key"] = _derive_keys(nodes["key"][parents], 1, 2)
    children["depth"], children["left"] = nodes["depth"][parents, None] + 1, -1
    for name, cumulative_counts in ("rows", row_counts), ("hits", positives):
        left_counts = cumulative_counts[to_split, best_splits]
        children[name] = np.column_stack(
            [left_counts, cumulative_counts[to_split, -1] - left_counts]
        )
    updated = np.concatenate(
        [nodes.view(np.uint8), children.ravel().view(np.uint8)]
    ).view(_NODE_DTYPE)
    updated["rows"][frontier], updated["hits"][frontier] = (
        row_counts[:, -1],
        positives[:, -1],
    )
    updated["feature"][parents], updated["bin"][parents] = (
        candidate_features[to_split, best_splits // BINS],
        best_splits % BINS,
    )
    updated["gain"][parents] = (
        2 * gains[to_split, best_splits] / row_counts[to_split, -1] ** 2
    )
    updated["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
    return updated

"""Fitted tree classifiers stored as distributed node tables.

A deep tree's size grows with the training data, and MLlib keeps the whole forest on the driver.
Deep forests are therefore fitted in tree groups of bounded size, each on all rows. Each group is
written out as soon as it is fitted, and from then on the forest exists only as a table.
"""

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, Row, SparkSession

from coverlens.functions.sql import exprs, literal, literal_array, over
from coverlens.operators.shards import PreparedShard, with_sums_over_shards
from coverlens.session import run_in_parallel, register_module_by_value
from coverlens.sources.storage import Folder
from coverlens.workspace import Scratch, materialize

register_module_by_value(__name__)

TreeModel = (
    DecisionTreeClassificationModel
    | GBTClassificationModel
    | RandomForestClassificationModel
)

# Target shard size in nodes. A tree is never split across shards.
NODES_PER_SHARD = 50_000

# Every row is replicated to every shard, so beyond _MANY_SHARDS the shards grow by up to a factor
# of _SHARD_GROWTH before more are added.
_MANY_SHARDS = 16
_SHARD_GROWTH = 10

# The driver holds at most this many tree groups, across all forests being fitted.
MAX_CONCURRENT_TREE_GROUPS = 6
_TRAINING_SEMAPHORE = threading.BoundedSemaphore(MAX_CONCURRENT_TREE_GROUPS)


@dataclass(frozen=True)
class NodeTable:
    """A tree model as a table of nodes, with ``trees`` trees and ``size`` nodes in total.

    Each row holds the ``tree`` and ``node`` IDs, the count of training ``rows`` at the node, their
    ``value``, and the split's ``feature``, ``threshold`` and ``gain``. The root is node 0, and a
    leaf's ``left`` and ``right`` are -1. Boosted trees sum to ``log_odds``; other models average
    probabilities.
    """

    nodes: DataFrame
    trees: int
    size: int
    log_odds: bool = False

    @classmethod
    def of(cls, spark: SparkSession, model: TreeModel) -> Self:
        """Build a node table from a fitted MLlib tree model."""
        if not isinstance(model, TreeModel):
            raise TypeError("Only tree models can be looked into.")
        with Scratch(spark) as scratch:
            nodes_df = _read_saved_nodes(spark, model, scratch.path())
            return cls.stored(
                nodes_df, log_odds=isinstance(model, GBTClassificationModel)
            )

    @classmethod
    def grown(cls, estimators: Sequence[Estimator], train_df: DataFrame) -> Self:
        """Fit several MLlib random forests on the same data and merge them into one."""
        spark = train_df.sparkSession
        tree_counts = [estimator.getNumTrees() for estimator in estimators]
        with Scratch(spark) as scratch:

            def fit_group(index: int) -> str:
                with _TRAINING_SEMAPHORE:
                    nodes_df = _read_saved_nodes(
                        spark, estimators[index].fit(train_df), scratch.path()
                    )
                tree_id_expr = f"tree + {sum(tree_counts[:index])} AS tree"
                path = scratch.path()
                nodes_df.selectExpr(tree_id_expr, "* EXCEPT (tree)").write.parquet(path)
                return path

            paths = run_in_parallel(
                spark, [partial(fit_group, i) for i in range(len(estimators))]
            )
            return cls.stored(spark.read.parquet(*paths), log_odds=False)

    @classmethod
    def stored(cls, nodes_df: DataFrame, *, log_odds: bool) -> Self:
        """Materialize the nodes of complete trees and build a node table from the result."""
        materialized_df = materialize(nodes_df)
        return cls(
            materialized_df,
            *materialized_df.selectExpr("max(tree) + 1", "count(*)").first(),
            log_odds,
        )

    @property
    def shards(self) -> int:
        """The number of shards that :meth:`sharded` produces."""
        base_shards = self.size / NODES_PER_SHARD
        return min(
            self.trees,
            ceil(max(min(base_shards, _MANY_SHARDS), base_shards / _SHARD_GROWTH)),
        )

    def sharded(self) -> DataFrame:
        """Return the nodes with a ``shard`` column assigned by tree."""
        return self.nodes.selectExpr(
            "* EXCEPT (gain)", f"tree % {self.shards} AS shard"
        )

    def with_probabilities(
        self, df: DataFrame, cuts: Sequence[tuple[int, int | None]] | None = None
    ) -> DataFrame:
        """Score ``features`` and add ``probabilities``, with one label 1 probability per cut.

        A cut truncates the model to a tree count and a depth; the default is the full model. Trees
        are added one by one and grown level by level, so one fit contains all smaller models.
        Boosted trees cannot be truncated by depth, because each depends on all the previous ones.
        """
        cuts = cuts or [(self.trees, None)]
        prepare = partial(
            _prepare_tree_shard,
            [(num_trees, depth or self.size) for num_trees, depth in cuts],
        )
        prob_template = (
            "1 / (1 + exp(-_totals[{0}]))"
            if self.log_odds
            else "least(_totals[{0}] / {1}, 1)"
        )
        prob_exprs = (
            prob_template.format(i, num_trees) for i, (num_trees, _) in enumerate(cuts)
        )
        return with_sums_over_shards(
            df, self.sharded(), self.shards, prepare, "_totals"
        ).selectExpr(
            "* EXCEPT (_totals)", f"array({', '.join(prob_exprs)}) AS probabilities"
        )

    def importances(self) -> DataFrame:
        """Return each used ``feature_no`` with its mean ``share`` of a tree's impurity decrease."""
        return (
            self.nodes.filter("left >= 0")
            .groupBy("tree", "feature")
            .agg(*exprs("sum(gain * rows) AS gain"))
            .selectExpr(
                "feature", f"try_divide(gain, sum(gain) {over(['tree'])}) AS own"
            )
            .groupBy(*exprs("feature AS feature_no"))
            .agg(*exprs(f"sum(own) / {self.trees} AS share"))
        )

    def save(self, folder: Folder) -> None:
        """Save the node table to a new folder."""
        self.nodes.write.parquet((folder / "nodes").path)
        metadata = {"trees": self.trees, "size": self.size, "log_odds": self.log_odds}
        (folder / "trees.json").write_json(metadata)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a saved node table. The nodes are read lazily from the folder."""
        nodes_df = folder.spark.read.parquet((folder / "nodes").path)
        return cls(nodes_df, **(folder / "trees.json").read_json())


def _read_saved_nodes(spark: SparkSession, model: TreeModel, path: str) -> DataFrame:
    """Save the model and read its nodes back; no other public API exposes splits and row counts."""
    model.save(path)
    saved_df = spark.read.parquet(f"{path}/data")
    if isinstance(model, DecisionTreeClassificationModel):
        saved_df = saved_df.selectExpr("0 AS treeID", "struct(*) AS nodeData")
    value_expr = "impurityStats[1] / nullif(impurityStats[0] + impurityStats[1], 0)"
    if isinstance(model, GBTClassificationModel):
        # MLlib's GBT margin is half the log-odds.
        value_expr = f"2 * {literal_array(model.treeWeights)}[treeID] * prediction"
    return saved_df.select("treeID", "nodeData.*").selectExpr(
        "treeID AS tree",
        "id AS node",
        "rawCount AS rows",
        f"coalesce({value_expr}, 0) AS value",
        "greatest(split.featureIndex, 0) AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "gain",
        "leftChild AS left",
        "rightChild AS right",
    )


def linked(shard: pa.Table) -> dict[str, np.ndarray]:
    """Convert complete trees to column arrays, with ``left`` and ``right`` as array indices."""
    sorted_shard = shard.sort_by([("tree", "ascending"), ("node", "ascending")])
    nodes = {name: sorted_shard[name].to_numpy() for name in sorted_shard.column_names}
    root_offsets = np.arange(len(sorted_shard)) - nodes["node"]
    for side in "left", "right":
        nodes[side] = np.where(nodes[side] < 0, -1, root_offsets + nodes[side])
    return nodes


def _prepare_tree_shard(
    cuts: Sequence[tuple[int, int]], shard: pa.Table
) -> PreparedShard:
    nodes = linked(shard)
    used_features, feature_indices = np.unique(nodes["feature"], return_inverse=True)
    roots = np.flatnonzero(nodes["node"] == 0)
    left = nodes["left"]
    right = nodes["right"]

    def sum_predictions(x: np.ndarray) -> np.ndarray:
        num_rows = x.shape[1]
        sums = np.zeros((len(cuts), x.shape[1]))
        current_nodes, depth = roots.repeat(num_rows), 0
        # Unbounded trees are far deeper than their average leaf, so only advance active traversals.
        active = np.flatnonzero(left[current_nodes] >= 0)
        for index, (num_trees, max_depth) in sorted(
            enumerate(cuts), key=lambda cut: cut[1][1]
        ):
            while depth < max_depth and len(active):
                node = current_nodes[active]
                goes_left = (
                    x.take(feature_indices[node] * num_rows + active % num_rows)
                    <= nodes["threshold"][node]
                )
                current_nodes[active] = node = np.where(
                    goes_left, left[node], right[node]
                )
                active, depth = active[left[node] >= 0], depth + 1
            terminal_nodes = current_nodes.reshape(len(roots), num_rows)[
                nodes["tree"][roots] < num_trees
            ]
            sums[index] = nodes["value"][terminal_nodes].sum(axis=0)
        return sums

    return PreparedShard(used_features, np.arange(len(cuts)), sum_predictions)


def decision_path_expr(
    tree: NodeTable,
    describe_features: Callable[[Sequence[int]], Mapping[int, tuple[str, str]]],
) -> str:
    """Build a SQL expression for a row's decision path, as text conditions joined by ' AND '.

    ``describe_features`` maps each given feature index to its name and SQL expression.
    """
    if tree.trees > 1 or tree.size > NODES_PER_SHARD:
        raise ValueError("Only a single tree of a readable size can be put into words.")
    nodes = sorted(tree.nodes.collect(), key=lambda node: node.node)
    features = describe_features(
        sorted({node.feature for node in nodes if node.left >= 0})
    )

    def subtree_expr(node: Row, conditions: list[str]) -> str:
        if node.left < 0:
            return literal(" AND ".join(conditions))
        name, feature_expr = features[node.feature]
        threshold_text = np.format_float_positional(node.threshold, trim="-")
        left, right = (
            subtree_expr(
                nodes[child], [*conditions, f"{name} {operator} {threshold_text}"]
            )
            for child, operator in ((node.left, "<="), (node.right, ">"))
        )
        return f"if({feature_expr} <= {literal(node.threshold)}, {left}, {right})"

    return subtree_expr(nodes[0], [])

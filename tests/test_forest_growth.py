"""Tests for training deep random forests in stages: top levels first, then subtrees."""

import numpy as np
import pytest
from coverlens.churn.learners import Forest
from coverlens.operators import forests
from coverlens.operators.fitting import repartition_for_training
from tests import by_hand
from tests.support import make_df, rows

RNG = np.random.default_rng(0)
X = np.column_stack(
    [RNG.integers(0, 20, (600, 2)), RNG.integers(0, 2, 600), np.ones(600)]
)
LABELS = ((X[:, 0] + 6 * X[:, 2] > 12) ^ (RNG.random(600) < 0.1)).astype(int)
IDS = RNG.integers(-(2**63), 2**63 - 1, 600)


def grown(spark, **settings):
    records = zip(IDS.tolist(), X.tolist(), LABELS.tolist(), strict=True)
    df = make_df(spark, "id bigint, values array<double>, label int", records)
    return forests.fit_forest(df, 3, seed=42, **settings)


def to_nested_trees(forest):
    """Convert the trees to nested tuples so forests can be compared regardless of node IDs."""

    def build_subtree(nodes, node):
        children = [
            build_subtree(nodes, nodes[i]) for i in (node.left, node.right) if i >= 0
        ]
        return (
            node.tree,
            node.rows,
            node.value,
            node.feature,
            node.threshold,
            node.gain,
            children,
        )

    return sorted(
        build_subtree(nodes, nodes[0])
        for nodes in by_hand.group_nodes_by_tree(forest.nodes.collect())
    )


def test_splits_maximize_gini_gain_on_full_size_bootstrap_sample(spark):
    nodes = (
        grown(spark, max_depth=None, features_per_split=4)
        .nodes.filter("tree = 1")
        .collect()
    )
    nodes.sort(key=lambda node: node.node)
    root = forests._make_root(1, forests._ForestParams(None, 4, np.inf, 42))
    sample_indices = np.repeat(*forests._bootstrap_sample(IDS, np.arange(600), root).T)

    def weighted_gini(indices):
        return 2 * len(indices) * LABELS[indices].var() if len(indices) else 0

    def gini_gain(indices, left):
        return (
            weighted_gini(indices)
            - weighted_gini(indices[left])
            - weighted_gini(indices[~left])
        ) / len(indices)

    stack = [(nodes[0], sample_indices)]
    visited_count = 0
    while stack:
        (node, indices), visited_count = stack.pop(), visited_count + 1
        best_gain = max(
            gini_gain(indices, values <= value)
            for values in X[indices].T
            for value in set(values)
        )
        assert (node.rows, node.value) == (len(indices), LABELS[indices].mean())
        assert node.gain == pytest.approx(best_gain)
        if node.left >= 0:
            left = X[indices, node.feature] <= node.threshold
            assert gini_gain(indices, left) == pytest.approx(best_gain)
            stack += [
                (nodes[node.left], indices[left]),
                (nodes[node.right], indices[~left]),
            ]
    assert visited_count == len(nodes) > 50 and 520 < len(sample_indices) < 680


@pytest.mark.parametrize("max_depth", [None, 2])
def test_forest_is_identical_when_data_exceeds_per_task_limit(
    spark, monkeypatch, max_depth
):
    baseline = grown(spark, max_depth=max_depth, features_per_split=3)
    monkeypatch.setattr(forests, "VALUES_PER_TASK", 4 * 150)
    monkeypatch.delattr(forests, "_whole_trees")
    partitioned = grown(spark, max_depth=max_depth, features_per_split=3)
    assert partitioned.size == baseline.size and to_nested_trees(
        partitioned
    ) == to_nested_trees(baseline)
    assert baseline.trees == 3 and (
        baseline.size <= 3 * 7 if max_depth else baseline.size > 150
    )


def test_features_per_split_accepts_name_count_or_fraction():
    expected = {
        "sqrt": 7,
        "log2": 6,
        "all": 40,
        "3": 3,
        "99": 40,
        "0.25": 10,
        "1.0": 40,
    }
    assert {
        s: Forest(features_per_split=s).features_tried(40) for s in expected
    } == expected
    with pytest.raises(ValueError, match="neither a count nor a share"):
        Forest(features_per_split="0").features_tried(40)


def test_concurrent_fits_use_fewer_partitions_and_keep_all_rows(spark):
    training_dfs = [
        repartition_for_training(spark.range(40_000), ["id"], 40_000, num_fits)
        for num_fits in (1, 9)
    ]
    assert [df.rdd.getNumPartitions() for df in training_dfs] == [10, 4]
    assert training_dfs[1].count() == 40_000

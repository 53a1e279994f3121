import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from coverlens.churn.features import FEATURES
from coverlens.operators import cells, neighbours
from coverlens.operators.neighbours import nearest_neighbours
from coverlens.operators.voting import knn_classify_in_groups
from coverlens.plans import similarity
from tests import by_hand
from tests.support import make_df, rows, run_reference_sql

KEYS = {"query_key": "query", "candidate_key": "candidate"}


def make_points_df(spark, key_column, matrix):
    records = [(f"p{i}", list(point)) for i, point in enumerate(matrix)]
    return make_df(spark, f"{key_column} string, point array<double>", records)


def search(spark, queries, candidates, k, **options):
    neighbours_df = nearest_neighbours(
        make_points_df(spark, "query", queries),
        make_points_df(spark, "candidate", candidates),
        k,
        **KEYS,
        **options,
    )
    return rows(neighbours_df, "query", "position", "candidate", "distance")


def brute_force_neighbours(queries, candidates, k, norm=2):
    keys = [f"p{i}" for i in range(len(candidates))]
    return sorted(
        (f"p{i}", position, key, distance)
        for i, query in enumerate(queries)
        for position, (key, distance) in enumerate(
            by_hand.find_nearest_neighbours(query, keys, candidates, k, norm), 1
        )
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("k", "rows_per_cell", "rows_per_block"), [(5, 40, 500), (3, 200, 60), (1, 20, 50)]
)
def test_knn_join_is_exact_with_ties_duplicates_and_outlier_queries(
    spark, k, rows_per_cell, rows_per_block
):
    rng = np.random.default_rng(k)
    candidates = rng.integers(0, 6, (900, 4)) / 5
    queries = np.vstack(
        [rng.integers(0, 11, (150, 4)) / 10, rng.normal(0, 30, (10, 4))]
    )
    candidates[::3] = queries[::3] = 0.4
    actual = search(
        spark,
        queries,
        candidates,
        k,
        rows_per_cell=rows_per_cell,
        rows_per_block=rows_per_block,
    )
    expected = brute_force_neighbours(queries, candidates, k)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


@pytest.mark.parametrize(("metric", "norm"), [("chebyshev", np.inf), ("manhattan", 1)])
def test_non_euclidean_metrics_are_exact_across_cells_and_shards(spark, metric, norm):
    rng = np.random.default_rng(0)
    candidates = rng.integers(0, 6, (900, 4)) / 5
    queries = np.vstack(
        [rng.integers(0, 11, (150, 4)) / 10, rng.normal(0, 30, (10, 4))]
    )
    candidates[::3] = queries[::3] = 0.4
    sizes = {"rows_per_cell": 100, "rows_per_block": 60}
    actual = search(spark, queries, candidates, 4, metric=metric, **sizes)
    assert actual == [
        pytest.approx(row)
        for row in brute_force_neighbours(queries, candidates, 4, norm)
    ]


@pytest.mark.parametrize("count", [1, 5])
def test_self_join_excludes_self_matches_among_duplicates(spark, count):
    duplicates_df = make_points_df(spark, "key", np.ones((count, 2)))
    neighbours_df = neighbours.knn_self_join(
        duplicates_df, 2, key="key", metrics=["manhattan"]
    )
    keys = [f"p{i}" for i in range(count)]
    expected = {key: [other for other in keys if other != key][:2] for key in keys}
    assert (
        dict(neighbours_df.select("key", "neighbours.neighbour").collect()) == expected
    )


def test_shard_size_and_probe_count_stay_bounded_when_cells_are_capped(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_SAMPLE_ROWS", 600)
    queries, candidates = np.split(np.random.default_rng(0).random((12_050, 2)), [50])
    index = neighbours._CellIndex(
        make_points_df(spark, "candidate", candidates), "candidate", 2, 20, 20
    )
    shard_sizes = rows(index.candidates.groupBy("_cell", "_shard").count(), "count")
    probes_df = neighbours._plan_cell_probes(
        index, make_points_df(spark, "query", queries), "query", 1.0
    )
    assert len(index.boxes) < 200 and shard_sizes[-1][0] <= 20
    assert index.to_shards(probes_df, "_radius").count() < 3 * len(queries)
    actual = search(spark, queries, candidates, 2, rows_per_cell=20, rows_per_block=20)
    assert [row[:3] for row in actual] == [
        row[:3] for row in brute_force_neighbours(queries, candidates, 2)
    ]


@pytest.mark.parametrize(("queries", "candidates"), [(2, 3), (2, 0), (0, 3)])
def test_returns_all_candidates_when_fewer_than_k(spark, queries, candidates):
    actual = search(spark, np.eye(3)[:queries], np.eye(3)[:candidates], k=5)
    assert len(actual) == queries * candidates


def test_slack_bounds_approximation_ratio(spark):
    queries, candidates = np.split(
        np.random.default_rng(0).normal(size=(1200, 6)), [200]
    )
    approximate = search(spark, queries, candidates, 4, slack=3.0, rows_per_cell=30)
    exact = brute_force_neighbours(queries, candidates, 4)
    ratios = [
        row[3] / exact_row[3] for row, exact_row in zip(approximate, exact, strict=True)
    ]
    assert 1.001 < max(ratios) <= 3


@settings(deadline=None, database=None)
@given(arrays(float, (60, 3), elements=st.integers(-5, 5).map(float)), st.floats(0, 6))
def test_cell_pruning_keeps_all_points_within_radius(sample, radius):
    cell_ids = cells.assign_cells(cells.build_kd_tree(sample, most=8, fewest=2), sample)
    members = {int(cell): sample[cell_ids == cell] for cell in set(cell_ids)}
    boxes = cells.compute_bounding_boxes(
        (cell, m.min(axis=0), m.max(axis=0)) for cell, m in members.items()
    )
    probed_cells = dict(
        cells.find_cells_within_radius(boxes, sample[:1], np.array([radius]))
    )
    assert min(map(len, members.values())) >= 2
    assert set(cell_ids[np.linalg.norm(sample - sample[0], axis=1) < radius]) <= set(
        probed_cells
    )


@pytest.mark.parametrize("norm", [1, 2, np.inf])
@pytest.mark.parametrize(
    ("unit", "offset"), [(0.2, 0), (1e-6, 0), (1e-3, 1e6), (1e40, 0)]
)
def test_approximate_distances_miss_no_neighbours_at_any_scale(norm, unit, offset):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 9, (700, 4)) * unit + rng.integers(0, 2, (700, 1)) * offset
    distances = np.linalg.norm(x[:50, None] - x, norm, axis=2)
    nearest = distances.round(6).argsort(axis=1, kind="stable")[:, :3]
    knn_radius = np.take_along_axis(distances, nearest, axis=1).max(axis=1) + 2e-6
    for radius in np.inf, knn_radius:
        assert list(neighbours._find_k_nearest(x[:50], x, 3, norm, radius)[1]) == list(
            nearest.ravel()
        )


@pytest.mark.parametrize("norm", [1, 2, np.inf])
def test_points_outside_radius_are_pruned_before_ranking(norm, monkeypatch):
    x = np.random.default_rng(0).random((300, 3))
    monkeypatch.delattr(np, "partition")
    query_idx, candidate_idx, _ = neighbours._find_k_nearest(
        x[:20], x, 5, norm, np.full(20, 1e-4)
    )
    assert list(query_idx) == list(candidate_idx) == list(range(20))


def test_probing_unsharded_cells_needs_no_join(spark, capsys):
    index = neighbours._CellIndex(
        make_points_df(spark, "candidate", np.eye(3)), "candidate", 2, 20, 20
    )
    index.to_shards(
        index.place(make_points_df(spark, "query", np.eye(3))), "1"
    ).explain()
    assert "Join" not in capsys.readouterr().out


def test_knn_voting_respects_metric_and_breaks_ties(spark):
    train_df = make_df(
        spark,
        "g string, no int, x double, y double, label string",
        [
            ("a", 1, 3, 0, "Z"),
            ("a", 2, 2, 2, "B"),
            ("a", 3, 0, 3, "A"),
            ("other", 4, 0, 0, "C"),
        ],
    )
    queries_df = make_df(
        spark, "g string, x double, y double", [("a", 0, 0), ("unknown", 0, 0)]
    )
    predictions_df = knn_classify_in_groups(
        queries_df,
        train_df,
        group=["g"],
        features=["x", "y"],
        label="label",
        tie_break="no",
        settings={"manhattan": [1, 2], "chebyshev": [1], "minkowski": [1]},
    )
    assert rows(predictions_df.where("g = 'a'"), "metric", "k", "predicted") == [
        ("chebyshev", 1, "B"),
        ("manhattan", 1, "Z"),
        ("manhattan", 2, "A"),
        ("minkowski", 1, "B"),
    ]
    assert rows(predictions_df.where("g = 'unknown'"), "predicted") == [(None,)] * 4


def reference_similar_contracts(source_dir):
    contracts = (
        run_reference_sql("churn_training_set", source_dir)
        .to_pandas()
        .set_index("contract_ref")
    )
    train, test = (contracts[contracts.split == split] for split in ("train", "test"))
    x_train = train[list(FEATURES)].fillna(0).to_numpy()
    queries = zip(test.index, test[list(FEATURES)].fillna(0).to_numpy(), strict=True)
    return contracts.label, {
        ref: by_hand.find_nearest_neighbours(x, train.index, x_train, 5)
        for ref, x in queries
    }


def test_churn_knn_matches_brute_force_reference(spark, awkward):
    labels, nearest = reference_similar_contracts(awkward)
    votes = {
        ref: sum(labels[key] for key, _ in top_k) for ref, top_k in nearest.items()
    }
    assert rows(similarity.churn_knn(spark, awkward)) == [
        (
            ref,
            labels[ref],
            votes[ref],
            int(votes[ref] > 2),
            top_k[0][0],
            pytest.approx(top_k[0][1]),
        )
        for ref, top_k in sorted(nearest.items())
    ]


def test_approximate_search_has_high_recall(spark, medium):
    labels, nearest = reference_similar_contracts(medium)
    actual = similarity.nearest_neighbours_approx(spark, medium).toPandas()
    by_contract = actual.sort_values("position").groupby("contract_ref")
    assert by_contract.neighbour_ref.nunique().to_dict() == dict.fromkeys(nearest, 5)
    assert by_contract.distance.is_monotonic_increasing.all()
    assert actual.neighbour_label.tolist() == labels[actual.neighbour_ref].tolist()
    kth_distance = actual.contract_ref.map(lambda ref: nearest[ref][-1][1])
    assert (actual.distance <= kth_distance + 1e-6).mean() > 0.95

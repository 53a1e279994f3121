from functools import partial
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from coverlens.llm import jobs, sql
from coverlens.llm.collisions import CollisionIndex, nearest_by_cosine, verified
from coverlens.llm.segment_bounds import (
    segment_statistics,
    survivors,
    top_inner_products,
)
from coverlens.llm.vectors import TilingConfig, Vectors, top_k_per_query, finite_vectors
from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import assert_same_table, make_df, rows

SCHEMA = "vec_id bigint, embedding array<double>"
SMALL_TILES = TilingConfig(shard_rows=200, block_rows=10)
EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (0, [1.0, 0.0]),
    (3, [2.0, 0.0]),
    (2, [2.0, 0.0]),
    (4, [-0.001, 1.0]),
    (5, [0.0, 0.0]),
    (6, None),
    (7, [1.0, None]),
    (8, [nan, 1.0]),
    (9, [-inf, 1.0]),
    (10, []),
    (11, [1.0, 0.0, 0.0]),
    (12, [-1e300, 0.0]),
    (None, [1.0, 0.0]),
]


@pytest.fixture(scope="module")
def matrix():
    """Return random vectors with varying norms, where every third row is identical."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 21)) * rng.uniform(0.1, 2, (900, 1))
    vectors[::3] = vectors[0]
    return vectors


def brute_force_neighbours(scores, query_stride):
    for query in range(0, len(scores), query_stride):
        neighbours = sorted(
            set(range(len(scores))) - {query}, key=lambda i: (-scores[query, i], i)
        )
        yield from (
            (query, rank, i, scores[query, i])
            for rank, i in enumerate(neighbours[:5], 1)
        )


def assert_min_recall(actual, matrix, query_stride):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = np.einsum("ik,jk->ij", unit_vectors, unit_vectors)
    expected = list(brute_force_neighbours(cosines, query_stride))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == pytest.approx(cosines[q, i], abs=1e-12) for q, _, i, score in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    hits = {(q, i) for q, _, i, _ in actual} & {(q, i) for q, _, i, _ in expected}
    assert len(hits) >= 0.9 * len(expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_inner_products_match_brute_force_across_tiles(spark, matrix):
    vectors_df = make_df(spark, SCHEMA, enumerate(matrix.tolist()))
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, tiling=SMALL_TILES
    )
    quantized = np.floor(256 * matrix).astype(np.int64)
    assert rows(result_df) == list(brute_force_neighbours(quantized @ quantized.T, 20))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_cosine_search_meets_min_recall_across_tiles(spark, matrix):
    vectors_df = make_df(spark, SCHEMA, enumerate(matrix.tolist()))
    result_df = nearest_by_cosine(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, tiling=SMALL_TILES
    )
    assert_min_recall(rows(result_df), matrix, 20)


def test_finer_segments_give_tighter_lower_bounds(matrix):
    levels = [segment_statistics(matrix, length) for length in (32, 8, 2)] + [matrix]
    distances = [np.linalg.norm(level - level[1], axis=1) for level in levels]
    assert (np.diff(distances, axis=0) > -1e-9).all()


def test_both_searches_prune_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(40, 64)).repeat(50, axis=0) + rng.normal(
        0, 0.1, (2000, 64)
    )
    vectors = Vectors(np.arange(2000), np.floor(256 * clustered).astype(np.int64))
    queries = Vectors(vectors.ids[::100], vectors.matrix[::100])
    for search in partial(survivors, 5, 1), partial(verified, CollisionIndex(), 5):
        assert (
            np.mean([len(scored.places) for scored in search(vectors, [queries])]) < 200
        )


def test_each_candidate_is_shuffled_and_indexed_once_regardless_of_query_count(
    spark, matrix
):
    vectors_df = finite_vectors(make_df(spark, SCHEMA, enumerate(matrix.tolist())))
    indexed_count = spark.sparkContext.accumulator(0)

    def counting_search(candidates, query_blocks):
        indexed_count.add(len(candidates.ids))
        return survivors(5, 256, candidates, query_blocks)

    tiling = TilingConfig(
        len(matrix) // spark.sparkContext.defaultParallelism, block_rows=50
    )
    actual = top_k_per_query(
        vectors_df, vectors_df, counting_search, 5, tiling, "bigint"
    ).collect()
    assert len(actual) == 5 * len(matrix) and indexed_count.value == len(matrix)


def test_large_norm_vectors_rank_exactly_and_overflow_raises_only_in_top_k(spark):
    large_vectors = [
        [1.0, 0.0],
        [1e7, 0.0],
        [2.0**45 + 2**-7, 1.0],
        [-1e300, 0.0],
        [2**-8, 1e300],
    ]
    vectors_df = make_df(spark, SCHEMA, enumerate(large_vectors))
    result_df = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, k=3)
    assert rows(result_df) == [
        (0, 1, 2, 2**61 + 512),
        (0, 2, 1, 655_360_000_000),
        (0, 3, 4, 256),
    ]
    with pytest.raises(Exception, match="query 0 does not fit"):
        top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, k=4).collect()


def test_handles_edge_case_vectors(spark):
    vectors_df = with_conflicting_columns(make_df(spark, SCHEMA, EDGE_CASE_VECTORS))
    queries_df = vectors_df.filter(
        "vec_id = 0 OR vec_id BETWEEN 6 AND 11 OR vec_id IS NULL"
    )
    assert rows(top_inner_products(queries_df, vectors_df, k=4)) == [
        (0, 1, 2, 256 * 512),
        (0, 2, 3, 256 * 512),
        (0, 3, 5, 0),
        (0, 4, 4, -256),
    ]
    assert rows(nearest_by_cosine(queries_df, vectors_df)) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, pytest.approx(-0.001, abs=1e-8)),
        (0, 4, 12, -1.0),
    ]


@pytest.mark.parametrize("search", [top_inner_products, nearest_by_cosine])
def test_empty_queries_or_candidates_return_no_rows(spark, search):
    vectors_df = make_df(spark, SCHEMA, EDGE_CASE_VECTORS[2:5])
    empty_df = make_df(spark, SCHEMA, [])
    assert (
        rows(search(vectors_df, empty_df)) == rows(search(empty_df, vectors_df)) == []
    )


def test_exact_neighbours_job_matches_reference_sql(spark, medium):
    actual = jobs.exact_neighbours(spark, medium).toArrow()
    assert_same_table(actual, run_reference_sql(sql.EXACT_NEIGHBOURS, medium))


def test_approximate_neighbours_job_reaches_90_percent_recall(spark, medium):
    table = pq.read_table(f"{medium}/embeddings.parquet").sort_by("vec_id")
    actual = rows(jobs.approximate_neighbours(spark, medium))
    assert_min_recall(actual, np.array(table["embedding"].to_pylist()), 50)

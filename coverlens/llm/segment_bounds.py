"""Exact top-k search, pruned by segment means and standard deviations (Hwang, Han and Ahn, 2012).

Split two vectors into the same segments. Over a segment of n components, their squared distance is
at least n * ((mean - mean')^2 + (std - std')^2). As the inner product is half of
|q|^2 + |x|^2 - distance^2, that lower bound on the distance gives an upper bound on the score:
the sum of n * (mean * mean' + std * std') over the segments.

Candidates are pruned from coarse to fine segments, and only those that pass every level are scored
in full. The pruning rate depends on the data: bounds are tight for smooth or clustered vectors and
loose for noise. The result is exact either way.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import floor
from operator import mul

import numpy as np
from pyspark.sql import DataFrame

from coverlens.llm.vectors import (
    ScoredCandidates,
    TilingConfig,
    Vectors,
    top_k_per_query,
    finite_vectors,
)
from coverlens.session import register_module_by_value

register_module_by_value(__name__)

# Each level has segments a quarter as long as the one before, down to the finest length.
_REFINEMENT, _FINEST = 4, 2
# Bounds have rounding error but scores are exact, so widen each bound by this fraction of |q| |x|.
_TOLERANCE = 1e-9
# Magnitude limits for doubles: exact integer addition, and squaring without overflow.
_EXACT, _SQUARABLE = 2.0**52, 1e100
_PAIRS_PER_BATCH = 1 << 18


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: int = 256,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x``
    is quantised to the integer ``floor(scale * x)``. The result has ``query_id``, ``rank``,
    ``vec_id`` and the exact ``score``, with ties broken by the smaller id. A query never matches
    its own id or a vector of a different dimension.

    Null or empty vectors, vectors with a null or non-finite component, and rows with a null id are
    dropped. Rows are deduplicated by id. Empty input returns no rows. Vectors of any magnitude are
    scored exactly, and an error is raised only if a returned score overflows 64 bits.
    """
    valid_inputs = map(finite_vectors, (queries, candidates))
    return top_k_per_query(
        *valid_inputs, partial(survivors, k, scale), k, tiling, "bigint"
    )


def segment_statistics(matrix: np.ndarray, segment_length: int) -> np.ndarray:
    """Return each row's segment means and standard deviations, scaled by sqrt(segment length).

    The distance between two output rows is a lower bound on the distance between the original
    vectors, and their inner product is an upper bound on the original inner product.
    """
    starts = np.arange(0, matrix.shape[1], segment_length)
    lengths = np.diff(starts, append=matrix.shape[1])
    means = np.add.reduceat(matrix, starts, axis=1) / lengths
    sum_squares = np.add.reduceat(
        (matrix - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(lengths), np.sqrt(sum_squares)])


class _IntegerVectors:
    """Quantised vectors stored as doubles, with their norms and coarse-to-fine segment statistics.

    Vectors that could overflow are assigned an infinite norm, so they are never pruned.
    """

    def __init__(self, vectors: Vectors, scale: int) -> None:
        self.ids, self._given, self._scale = *vectors, scale
        in_range = np.abs(self._given).max(axis=1) < _SQUARABLE / scale
        self.matrix = np.floor(scale * np.where(in_range[:, None], self._given, 0))
        self.lengths = np.where(
            in_range, np.linalg.norm(self.matrix, axis=1).clip(1), np.inf
        )
        segment_lengths = _segment_lengths(self.matrix.shape[1])
        self.levels = [
            segment_statistics(self.matrix, length) for length in segment_lengths
        ]

    def integers(self, row: int) -> list[int]:
        """Return one quantised vector as arbitrary-precision integers."""
        scale = self._scale
        components = self._given[row].tolist()
        return [
            floor(scale * x) if abs(x) < _SQUARABLE else scale * int(x)
            for x in components
        ]


def survivors(
    k: int, scale: int, candidates: Vectors, blocks: Iterable[Vectors]
) -> Iterator[ScoredCandidates]:
    """Yield the indices and exact scores of the candidates left after pruning, for each query."""
    index = _IntegerVectors(candidates, scale)
    batch_size = _PAIRS_PER_BATCH // len(candidates.ids) + 1
    for ids, matrix in blocks:
        for start in range(0, len(ids), batch_size):
            batch_slice = slice(start, start + batch_size)
            queries = _IntegerVectors(
                Vectors(ids[batch_slice], matrix[batch_slice]), scale
            )
            candidate_indices, active_mask = _prune_candidates(k, queries, index)
            products = queries.matrix @ _select_rows(index.matrix, candidate_indices).T
            for row, row_mask in enumerate(active_mask):
                scores = _exact_scores(
                    products[row, row_mask],
                    queries,
                    row,
                    index,
                    candidate_indices[row_mask],
                )
                yield ScoredCandidates(
                    queries.ids[row], candidate_indices[row_mask], scores
                )


def _prune_candidates(
    k: int, queries: _IntegerVectors, index: _IntegerVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return the remaining candidate indices and a per-query mask of those that need scoring."""
    candidate_indices = np.arange(len(index.ids))
    active_mask = queries.ids[:, None] != index.ids
    thresholds = np.full(len(active_mask), -np.inf)
    rows = np.arange(len(active_mask))[:, None]
    for query_stats, candidate_stats in zip(queries.levels, index.levels, strict=True):
        if len(candidate_indices) <= 4 * k:
            break
        slack = np.outer(_TOLERANCE * queries.lengths, index.lengths[candidate_indices])
        upper_bounds = np.where(
            active_mask,
            query_stats @ _select_rows(candidate_stats, candidate_indices).T + slack,
            -np.inf,
        )
        # Any k actual scores give a top-k threshold; the highest bounds tend to give the tightest.
        shortlist = np.argpartition(upper_bounds, -4 * k, axis=1)[:, -4 * k :]
        scores = np.einsum(
            "qd,qpd->qp", queries.matrix, index.matrix[candidate_indices[shortlist]]
        )
        lower_bounds = np.where(
            active_mask[rows, shortlist], scores - slack[rows, shortlist], -np.inf
        )
        thresholds = np.maximum(thresholds, np.sort(lower_bounds, axis=1)[:, -k])
        active_mask &= upper_bounds >= thresholds[:, None]
        # Dropping pruned candidates copies the rest, which is only worthwhile when few remain.
        if (is_needed := active_mask.any(axis=0)).mean() < 0.5:
            candidate_indices = candidate_indices[is_needed]
            active_mask = active_mask[:, is_needed]
    return candidate_indices, active_mask


def _select_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return matrix if len(indices) == len(matrix) else matrix[indices]


def _exact_scores(
    products: np.ndarray,
    queries: _IntegerVectors,
    row: int,
    index: _IntegerVectors,
    candidate_indices: np.ndarray,
) -> np.ndarray:
    """Return a query's integer scores, recomputing any that may have lost precision as doubles."""
    needs_recompute = queries.lengths[row] * index.lengths[candidate_indices] >= _EXACT
    scores = np.where(needs_recompute, 0, products).astype(np.int64)
    if needs_recompute.any():
        scores = scores.astype(object)
        query = queries.integers(row)
        for i in np.flatnonzero(needs_recompute):
            scores[i] = sum(map(mul, query, index.integers(candidate_indices[i])))
    return scores


def _segment_lengths(dimension: int) -> list[int]:
    lengths = [_FINEST]
    while lengths[0] * _REFINEMENT < dimension:
        lengths.insert(0, lengths[0] * _REFINEMENT)
    return lengths

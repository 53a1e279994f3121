"""Approximate nearest neighbours by collision counting (Gan et al., 2012; Huang et al., 2015).

The index is one sorted array per random projection. A vector *collides* with a query in an array
if it lies in a window centred on the query. Instead of keeping an index for each search radius,
the windows are widened incrementally (virtual rehashing), and only the newly covered ranges are
scanned. A vector is scored against the query once it reaches the collision threshold, and the
search ends when the radius covers the k-th nearest neighbour found so far.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import comb, erf, inf, sqrt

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

# Window half-width in units of the radius. This value best separates vectors at the radius from
# those a third further away.
_HALF_WIDTH = 1.15
_INITIAL_RADIUS = 1 / 16


@dataclass(frozen=True)
class CollisionIndex:
    """Configuration for the collision-counting LSH index.

    A true neighbour is missed with probability at most ``miss_rate``, regardless of the data.
    More ``projections`` leave fewer candidates to score. The radius grows by the factor ``growth``.
    """

    projections: int = 96
    miss_rate: float = 0.05
    growth: float = 2.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.growth <= 1 or not 0 < self.miss_rate < 1 or self.projections < 1:
            raise ValueError(
                "Give a growth above 1, a miss rate within (0, 1) and a projection."
            )

    def threshold(self) -> int:
        """Return the collision count required for a candidate to be scored.

        A vector at the search radius reaches it with probability at least ``1 - miss_rate``.
        """
        m = self.projections
        p = erf(_HALF_WIDTH / sqrt(2))
        cdf = accumulate(
            comb(m, hits) * p**hits * (1 - p) ** (m - hits) for hits in range(m)
        )
        return sum(probability <= self.miss_rate for probability in cdf)


def nearest_by_cosine(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    index: CollisionIndex = CollisionIndex(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the approximate ``k`` nearest candidates for each query, or all if there are fewer.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, ``rank``, ``vec_id`` and the exact cosine similarity as ``score``, with ties broken
    by the smaller id. A query never matches its own id or a vector of a different dimension.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are ignored.
    Rows with a null id are dropped, and rows are deduplicated by id. Empty input yields no rows.
    """
    queries, candidates = (
        finite_vectors(df).filter("exists(vector, x -> x != 0)")
        for df in (queries, candidates)
    )
    return top_k_per_query(
        queries, candidates, partial(verified, index, k), k, tiling, "double"
    )


class _SortedProjections:
    """Sorted projections, concatenated in disjoint value ranges so one search call covers all."""

    def __init__(self, unit_vectors: np.ndarray, settings: CollisionIndex) -> None:
        shape = settings.projections, unit_vectors.shape[1]
        self._directions = np.random.default_rng(settings.seed).standard_normal(shape)
        self._reach = np.linalg.norm(self._directions, axis=1).max() + 1
        self._shifts = 3 * self._reach * np.arange(settings.projections)
        projected = self._directions @ unit_vectors.T
        order = projected.argsort(axis=1)
        self._values = (
            np.take_along_axis(projected, order, 1) + self._shifts[:, None]
        ).ravel()
        self._places = order.astype(np.int32).ravel()
        self._size = len(unit_vectors)

    def centres(self, unit_vector: np.ndarray) -> np.ndarray:
        """Project a unit vector onto each random direction."""
        return self._directions @ unit_vector

    def edges(self, centres: np.ndarray, offset: float) -> np.ndarray:
        """Return the insertion index of ``centre + offset`` for each projection."""
        return self._values.searchsorted(
            np.clip(centres + offset, -self._reach, self._reach) + self._shifts
        )

    def collisions(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of each vector in the given index ranges."""
        ranges = zip(starts.tolist(), ends.tolist(), strict=True)
        vector_indices = np.concatenate(
            [self._places[start:end] for start, end in ranges]
        )
        return np.bincount(vector_indices, minlength=self._size)


def verified(
    settings: CollisionIndex, k: int, candidates: Vectors, blocks: Iterable[Vectors]
) -> Iterator[ScoredCandidates]:
    """Yield, per query, the indices and cosines of candidates that meet the collision threshold."""
    vectors, norms = _rescale_with_norms(candidates.matrix)
    projections = _SortedProjections(vectors / norms[:, None], settings)
    threshold = settings.threshold()
    queries = (
        row
        for ids, matrix in blocks
        for row in zip(ids, *_rescale_with_norms(matrix), strict=True)
    )
    for query_id, query, query_norm in queries:
        centres = projections.centres(query / query_norm)
        left = right = projections.edges(centres, 0.0)
        collisions = np.zeros(len(vectors), np.int64)
        unscored = candidates.ids != query_id
        indices = np.zeros(0, np.int64)
        cosines = np.zeros(0)
        radius = _INITIAL_RADIUS
        while unscored.any():
            bounds = [
                projections.edges(centres, sign * _HALF_WIDTH * radius)
                for sign in (-1, 1)
            ]
            collisions += projections.collisions(
                np.append(bounds[0], right), np.append(left, bounds[1])
            )
            left, right = bounds
            frequent = np.flatnonzero(unscored & (collisions >= threshold))
            unscored[frequent] = False
            new_cosines = np.einsum("ij,j->i", vectors[frequent], query) / (
                norms[frequent] * query_norm
            )
            indices = np.append(indices, frequent)
            cosines = np.append(cosines, new_cosines)
            kth_distance = _kth_neighbour_distance(cosines, k)
            if kth_distance <= radius:
                break
            radius = min(radius * settings.growth, kth_distance)
        order = indices.argsort(kind="stable")
        yield ScoredCandidates(query_id, indices[order], cosines[order])


def _rescale_with_norms(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale rows by powers of two so squaring cannot overflow; return them with their L2 norms."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt(np.einsum("ij,ij->i", scaled, scaled))


def _kth_neighbour_distance(cosines: np.ndarray, k: int) -> float:
    """Return the Euclidean distance to the k-th nearest unit vector, or inf if there are fewer."""
    return (
        sqrt(max(2 - 2 * np.partition(cosines, -k)[-k], 0))
        if len(cosines) >= k
        else inf
    )

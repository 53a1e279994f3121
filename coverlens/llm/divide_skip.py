"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008) over a task-local inverted index.

The goal is to find the members that occur in at least T of a query's posting lists. The lists are
split by length: short lists are merged with a heap, skipping members that cannot reach the
threshold, and long lists are only probed, by binary search, for the candidates from that merge.

One list may represent several shingles that occur in exactly the same documents. Its weight is
the number of occurrences it then contributes.
"""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import log2
from typing import NamedTuple

import numpy as np

from coverlens.session import register_module_by_value

register_module_by_value(__name__)

# The cost of a probe relative to a merge step, as measured in the paper.
PROBE_COST = 0.0085

# The merge advances in blocks of this many member ids, so counting is vectorized in NumPy.
STRETCH = 512

_PROBES_PER_BATCH = 1 << 20


class Matches(NamedTuple):
    """Matching members, their occurrence counts, and the first query list containing each."""

    members: np.ndarray
    occurrences: np.ndarray
    first_lists: np.ndarray


class InvertedIndex:
    """Sorted posting lists of zero-based member ids."""

    def __init__(self, list_ids: np.ndarray, members: np.ndarray, size: int) -> None:
        self._size = size
        self._entries = np.sort(list_ids * size + members)
        self._members = self._entries % size

    def search(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        required: int,
        member_range: range,
        is_leading: np.ndarray | None = None,
    ) -> Iterator[Matches]:
        """Yield members of ``member_range`` occurring at least ``required`` times in the given lists.

        ``list_ids`` must be ordered roughly from shortest to longest list. If the ``is_leading``
        mask is given, only members whose first list is marked in it are probed and returned.
        """
        starts = self._entries.searchsorted(list_ids * self._size + member_range.start)
        ends = self._entries.searchsorted(list_ids * self._size + member_range.stop)
        non_empty = np.flatnonzero(ends > starts)
        suffix_weights = weights[non_empty][::-1].cumsum()[::-1]
        if not len(non_empty) or suffix_weights[0] < required:
            return
        max_long_weight = required / (PROBE_COST * log2((ends - starts).max()) + 1)
        is_long = suffix_weights <= min(max_long_weight, required - 1)
        short = non_empty[~is_long]
        long = non_empty[is_long]
        is_leading = np.ones(len(list_ids), bool) if is_leading is None else is_leading
        if not is_leading[short].any():
            return
        postings = {
            list_idx: self._members[starts[list_idx] : ends[list_idx]]
            for list_idx in short
        }
        for merged in _merge_skip(postings, weights, required - weights[long].sum()):
            candidates = Matches(
                *(column[is_leading[merged.first_lists]] for column in merged)
            )
            occurrences = candidates.occurrences + self._probe(
                list_ids[long], weights[long], candidates.members
            )
            is_match = occurrences >= required
            yield Matches(
                candidates.members[is_match],
                occurrences[is_match],
                candidates.first_lists[is_match],
            )

    def _probe(
        self, list_ids: np.ndarray, weights: np.ndarray, members: np.ndarray
    ) -> np.ndarray:
        """Count each member's weighted occurrences, using one binary search per member and list."""
        occurrences = np.zeros(len(members), np.int64)
        batch_size = _PROBES_PER_BATCH // STRETCH
        for start in range(0, len(list_ids), batch_size):
            probe_keys = (
                list_ids[start : start + batch_size, None] * self._size + members
            )
            is_present = (
                self._entries.take(self._entries.searchsorted(probe_keys), mode="clip")
                == probe_keys
            )
            occurrences += weights[start : start + batch_size] @ is_present
        return occurrences


def _merge_skip(
    postings: dict[int, np.ndarray], weights: np.ndarray, required: int
) -> Iterator[Matches]:
    """Yield members occurring at least ``required`` times in the posting lists, using MergeSkip."""
    heap = [(int(members[0]), list_idx) for list_idx, members in postings.items()]
    heapify(heap)
    while True:
        # Members smaller than the last one popped here cannot reach the threshold, so skip them.
        popped, weight = [], 0
        while heap and weight < required:
            block_start, list_idx = heappop(heap)
            popped.append(list_idx)
            weight += weights[list_idx]
        if weight < required:
            return
        while heap and heap[0][0] < block_start + STRETCH:
            popped.append(heappop(heap)[1])
        occurrences, first_lists = np.zeros((2, STRETCH), np.int64)
        for list_idx in sorted(popped, reverse=True):
            members = postings[list_idx]
            start, end = members.searchsorted((block_start, block_start + STRETCH))
            offsets = members[start:end] - block_start
            occurrences[offsets] += weights[list_idx]
            first_lists[offsets] = list_idx
            if end < len(members):
                heappush(heap, (int(members[end]), list_idx))
        offsets = np.flatnonzero(occurrences >= required)
        if len(offsets):
            yield Matches(
                block_start + offsets, occurrences[offsets], first_lists[offsets]
            )

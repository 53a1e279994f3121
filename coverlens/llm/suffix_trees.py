"""Longest common extension (LCE) queries within a document, using its suffix tree.

The longest common prefix (LCP) of two suffixes is as long as the string depth of their lowest
common ancestor. That ancestor is the shallowest node an Euler tour visits between their leaves, so
finding it is a range minimum query (Bender and Farach-Colton, 2000). These helpers run on executors.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from coverlens.session import register_module_by_value

register_module_by_value(__name__)

_END_SENTINEL = -1


def build_suffix_tree(text: Sequence[int]) -> tuple[list[dict[int, int]], list[int]]:
    """Build a suffix tree online (Ukkonen, 1995). The last symbol of ``text`` must be unique.

    Returns each internal node's children, keyed by first symbol, and its string depth. Internal
    nodes are numbered from 0 (the root). The leaf for the suffix starting at ``i`` is ``~i``.
    """
    children = [{}]
    depths = [0]
    label_starts = [0]
    suffix_links = [0]
    node = suffix = 0
    for end, symbol in enumerate(text):
        unlinked_node = 0
        while suffix <= end:
            match_length = end - suffix
            child = children[node].get(edge_symbol := text[suffix + depths[node]], 0)
            while child > 0 and depths[child] <= match_length:
                node = child
                child = children[node].get(
                    edge_symbol := text[suffix + depths[node]], 0
                )
            label_start = label_starts[child] if child >= 0 else ~child
            needs_split = child and text[label_start + match_length] != symbol
            if unlinked_node:
                suffix_links[unlinked_node], unlinked_node = (
                    len(children) if needs_split else node
                ), 0
            if needs_split:
                children[node][edge_symbol] = unlinked_node = len(children)
                children.append(
                    {text[label_start + match_length]: child, symbol: ~suffix}
                )
                depths.append(match_length)
                label_starts.append(label_start)
                suffix_links.append(0)
            elif child:
                break
            else:
                children[node][symbol] = ~suffix
            node, suffix = suffix_links[node], suffix + 1
    return children, depths


class EulerTour(NamedTuple):
    """An Euler tour of a suffix tree that visits children in symbol order.

    ``ranks[i]`` is the leaf rank of the suffix starting at ``i``, with the empty suffix first.
    ``valleys`` is the LCP array: ``valleys[r]`` is the minimum depth between leaves ``r - 1`` and ``r``.
    """

    ranks: np.ndarray
    valleys: np.ndarray

    @classmethod
    def of(cls, symbols: Sequence[int]) -> Self:
        """Build the tour for a sequence of non-negative symbols."""
        children, depths = build_suffix_tree([*symbols, _END_SENTINEL])
        leaves = []
        lcp = []
        stack = [(0, 0)]
        min_depth = 0
        while stack:
            node, parent_depth = stack.pop()
            min_depth = min(min_depth, parent_depth)
            if node < 0:
                leaves.append(~node)
                lcp.append(min_depth)
                min_depth = parent_depth
            else:
                edges, depth = children[node], depths[node]
                stack += [
                    (edges[symbol], depth) for symbol in sorted(edges, reverse=True)
                ]
        ranks = np.empty(len(leaves), np.int64)
        ranks[leaves] = np.arange(len(leaves))
        return cls(ranks, np.array(lcp))

    def common_extensions(
        self, left_starts: np.ndarray, right_starts: np.ndarray
    ) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions.

        Each result is the minimum of two sparse table entries. Queries are answered level by
        level, so only one level of the table is in memory at a time.
        """
        low, high = np.sort([self.ranks[left_starts], self.ranks[right_starts]], axis=0)
        levels = np.frexp(high - low)[1] - 1
        lengths = np.zeros(len(levels), np.int64)
        minima = self.valleys
        for level in range(levels.max(initial=-1) + 1):
            queries = np.flatnonzero(levels == level)
            width = 1 << level
            lengths[queries] = np.minimum(
                minima[low[queries] + 1], minima[high[queries] + 1 - width]
            )
            minima = np.minimum(minima[:-width], minima[width:])
        return lengths

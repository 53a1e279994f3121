"""Cutting a space of points into cells, which then serve as keys of a spatial join.

Cells are the leaves of a binary tree of cuts. The root is node 1, and node n has the halves 2n
and 2n + 1. These helpers run inside tasks, on one batch of points at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from coverlens.session import register_module_by_value

register_module_by_value(__name__)

type Cuts = dict[int, tuple[int, float]]
type Boxes = dict[int, tuple[np.ndarray, np.ndarray]]

# Node numbers must fit a 32-bit integer.
_LAST_DIVISIBLE_NODE = 2**30 - 1


def build_kd_tree(sample: np.ndarray, most: int, fewest: int) -> Cuts:
    """Halve a sample along its most varied axis until no cell has over ``most`` of its points.

    No cut leaves a half with fewer than ``fewest``.
    """
    cuts: Cuts = {}
    pending = [(1, sample)]
    while pending:
        node, points = pending.pop()
        if len(points) <= most or node > _LAST_DIVISIBLE_NODE:
            continue
        middle = points.mean(axis=0)
        above = (points > middle).sum(axis=0)
        spread = np.where(
            np.minimum(above, len(points) - above) >= fewest, points.var(axis=0), 0
        )
        axis = int(spread.argmax())
        if spread[axis] > 0:
            cuts[node] = axis, middle[axis]
            upper = points[:, axis] > middle[axis]
            pending += [(2 * node, points[~upper]), (2 * node + 1, points[upper])]
    return cuts


def assign_cells(cuts: Cuts, points: np.ndarray) -> np.ndarray:
    """The cell of each point."""
    cells = np.ones(len(points), np.int32)
    pending = [(1, np.arange(len(points)))]
    while pending:
        node, rows = pending.pop()
        if node in cuts and len(rows):
            axis, middle = cuts[node]
            upper = points[rows, axis] > middle
            pending += [(2 * node, rows[~upper]), (2 * node + 1, rows[upper])]
        else:
            cells[rows] = node
    return cells


def compute_bounding_boxes(
    cells: Iterable[tuple[int, Sequence[float], Sequence[float]]],
) -> Boxes:
    """From the low and high corner of each cell, the box around every node of the tree."""
    boxes: Boxes = {}
    for cell, low, high in cells:
        for node in (cell >> level for level in range(cell.bit_length())):
            known_low, known_high = boxes.get(node, (low, high))
            boxes[node] = np.minimum(known_low, low), np.maximum(known_high, high)
    return boxes


def find_cells_within_radius(
    boxes: Boxes, points: np.ndarray, reach: np.ndarray, norm: float = 2
) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell with the rows of those points that its box is within ``reach`` of.

    Under any ``norm``, the nearest spot of a box is the point clipped to it axis by axis.
    """
    pending = [(1, np.arange(len(points)))]
    by_axis = points.T.copy()
    while pending:
        node, rows = pending.pop()
        own, (low, high) = by_axis.take(rows, axis=1), boxes[node]
        gaps = own - np.minimum(np.maximum(own, low[:, None]), high[:, None])
        rows = rows[np.linalg.norm(gaps, norm, axis=0) <= reach[rows]]
        if len(rows) and 2 * node in boxes:
            pending += [(2 * node, rows), (2 * node + 1, rows)]
        elif len(rows):
            yield node, rows

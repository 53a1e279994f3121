"""Prefix sums over distributed linked lists (list ranking).

The lists are contracted level by level. Each task takes a bounded chunk of elements and merges
consecutive ones into a single element. Each merged element is then assigned to the chunk of
whichever endpoint has the smaller hash, so at least a third of the links are expected to be
contracted per level, regardless of list order. The sums are then propagated back down the levels.
Every level is materialized, and their combined size is linear in the input.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from coverlens.session import register_module_by_value
from coverlens.workspace import Scratch

register_module_by_value(__name__)

END_OF_LIST = -1
CHUNK_SIZE = 1 << 17


def exclusive_prefix_sums(
    elements: DataFrame,
    weight_cols: Sequence[str],
    scratch: Scratch,
    lot_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return each ``id`` with the sums of ``weight_cols`` over all preceding elements in its list.

    ``elements`` must have a unique non-negative ``id``, the id of the ``next`` element (or
    ``END_OF_LIST``), integer weights, and an initial chunk id in ``lot``. Chunks must be bounded in
    size. The more adjacent elements share a chunk, the fewer levels are needed. The lists must be
    acyclic.
    """
    sum_fields = [
        f"{prefix}_{name} bigint"
        for prefix in ("before", "total")
        for name in weight_cols
    ]
    schema = ", ".join(["id bigint, head bigint, next bigint", *sum_fields])

    def contract(chunk: pa.Table) -> pa.Table:
        return _contract_sublists(chunk, weight_cols)

    levels, n_links = [], None
    while n_links != 0:
        levels.append(
            scratch.table(elements.groupBy("lot").applyInArrow(contract, schema))
        )
        merged = levels[-1].where("id = head")
        n_links = merged.where(f"next != {END_OF_LIST}").count()
        endpoint_hash = (
            f"least(xxhash64(id, {len(levels)}), xxhash64(next, {len(levels)}))"
        )
        elements = merged.selectExpr(
            "id",
            "next",
            f"pmod({endpoint_hash}, {ceil((n_links + 1) / lot_size)}) AS lot",
            *(f"total_{name} AS {name}" for name in weight_cols),
        )

    sums = levels.pop().selectExpr(
        "id", *(f"before_{name} AS {name}" for name in weight_cols)
    )
    while levels:
        head_sums = sums.withColumnRenamed("id", "head").hint("shuffle_hash")
        sum_exprs = (f"{name} + before_{name} AS {name}" for name in weight_cols)
        sums = levels.pop().join(head_sums, "head").selectExpr("id", *sum_exprs)
        sums = scratch.table(sums) if levels else sums
    return sums


def _contract_sublists(chunk: pa.Table, weight_cols: Sequence[str]) -> pa.Table:
    """Return each element's sublist ``head`` within the chunk and its prefix sums from that head.

    Head rows also hold the sublist's totals and the id of the element that follows the sublist.
    """
    ids, next_ids = (chunk[name].to_numpy().astype(np.int64) for name in ("id", "next"))
    weights = np.column_stack([chunk[name].to_numpy() for name in weight_cols]).astype(
        np.int64
    )
    successors = pd.Index(ids).get_indexer(next_ids)
    non_tails = np.flatnonzero(successors >= 0)
    tails = np.flatnonzero(successors < 0)
    heads, prefix_sums = np.arange(len(ids)), np.zeros_like(weights)
    heads[successors[non_tails]], prefix_sums[successors[non_tails]] = (
        non_tails,
        weights[non_tails],
    )
    # Pointer jumping: each iteration doubles the distance covered towards the head.
    while (heads != heads[heads]).any():
        heads, prefix_sums = heads[heads], prefix_sums + prefix_sums[heads]
    sublist_next = np.full(len(ids), END_OF_LIST)
    totals = np.zeros_like(weights)
    sublist_next[heads[tails]], totals[heads[tails]] = (
        next_ids[tails],
        prefix_sums[tails] + weights[tails],
    )
    return pa.table(
        {"id": ids, "head": ids[heads], "next": sublist_next}
        | {
            f"before_{name}": column
            for name, column in zip(weight_cols, prefix_sums.T, strict=True)
        }
        | {
            f"total_{name}": column
            for name, column in zip(weight_cols, totals.T, strict=True)
        }
    )

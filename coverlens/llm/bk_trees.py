"""Hamming radius search over 64-bit fingerprints using BK-trees (Burkhard and Keller, 1973).

Each parent-child edge is labelled with the distance between the two. By the triangle inequality, a
probe at distance d from a node only has to follow the edges from d - radius to d + radius.

A single tree for a whole corpus would not fit in memory, so the fingerprints are sharded once per
band of bits. Two fingerprints within the radius match on at least one band and so share a shard
(Manku, Jain and Das Sarma, 2007). Each shard's tree is searched locally. An oversized shard is
split into several trees, which are joined to each other's fingerprints: by broadcast if they pass
the size check of :func:`coverlens.operators.joins.lookup_join`, and by shuffle otherwise.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.functions.sql import literal_array
from coverlens.llm.ragged import lengths_to_offsets, concat_ranges
from coverlens.operators.joins import lookup_join
from coverlens.session import register_module_by_value, get_shuffle_partitions
from coverlens.workspace import Scratch

register_module_by_value(__name__)

FINGERPRINT_BITS = 64
# Approximate maximum number of fingerprints per tree. The target shard size is half of this.
TREE_SIZE = 1024

_NUM_DISTANCES = FINGERPRINT_BITS + 1
_SHARD_KEYS = ["band", "shard"]


def find_edges_within_radius(
    fingerprints: DataFrame, radius: int, scratch: Scratch, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return (``node``, ``peer``) edges connecting all ids with fingerprints within ``radius``.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values, each with an
    ``id``. Each search emits a spanning forest of its matches, so a dense cluster never expands
    into all of its pairs.
    """
    trees = scratch.table(_build_shard_trees(fingerprints, radius, tree_size, scratch))
    probes = trees.selectExpr("*", "ids AS probe_ids", "prints AS probes")
    cross_probes = probes.filter("part > 0").selectExpr(
        *_SHARD_KEYS,
        "probe_ids",
        "probes",
        "part AS home",
        "explode(sequence(0, part - 1)) AS part",
    )
    # Trees are small but CPU-heavy, so set the partition count to prevent size-based coalescing.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    searches = probes.repartition(num_partitions, *_SHARD_KEYS, "part")
    if not cross_probes.isEmpty():
        target_trees = scratch.table(trees.filter("part < parts - 1"))
        shuffled = cross_probes.repartition(
            num_partitions, *_SHARD_KEYS, "part", "home"
        ).drop("home")
        searches = searches.unionByName(
            lookup_join(shuffled, target_trees, [*_SHARD_KEYS, "part"], "inner")
        )
    inputs = searches.select("ids", "prints", "edges", "probe_ids", "probes")
    return scratch.table(
        inputs.mapInArrow(partial(_search_trees, radius), "node bigint, peer bigint")
    )


def band_masks(radius: int, num_shards: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``radius`` match on at least one.

    Out of ``radius + n`` blocks of bits, at least ``n`` are identical. A band is any combination of
    ``n`` blocks, using the smallest ``n`` that yields enough distinct values to fill the shards.
    """
    for num_blocks in range(radius + 1, FINGERPRINT_BITS + 1):
        if (
            2 ** ((num_blocks - radius) * (FINGERPRINT_BITS // num_blocks))
            >= num_shards
        ):
            break
    masks = (
        sum(1 << bit for bit in range(FINGERPRINT_BITS) if bit % num_blocks in band)
        for band in combinations(range(num_blocks), num_blocks - radius)
    )
    return [int(np.uint64(mask).astype(np.int64)) for mask in masks]


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, tree_size: int, scratch: Scratch
) -> DataFrame:
    """Build one row per tree, holding its shard, its ``part`` and its nodes as three arrays."""
    num_shards = ceil(2 * fingerprints.count() / tree_size) or 1
    masks = f"CAST({literal_array(band_masks(radius, num_shards))} AS array<bigint>)"
    sharded = fingerprints.selectExpr(
        "*", f"posexplode({masks}) AS (band, mask)"
    ).selectExpr(
        "id",
        "fingerprint",
        "band",
        f"pmod(xxhash64(fingerprint & mask), {num_shards}) AS shard",
    )
    oversized_shards = scratch.table(
        sharded.groupBy(*_SHARD_KEYS).count().filter(f"count > {tree_size}")
    )

    @F.arrow_udf("array<int>")
    def build_edges(groups: pa.Array) -> pa.Array:
        return pa.array(
            [build_bk_tree(group.values.to_numpy()) for group in groups],
            pa.list_(pa.int32()),
        )

    return (
        lookup_join(sharded, oversized_shards, _SHARD_KEYS, key_counts=oversized_shards)
        .selectExpr("*", f"int(ceil(coalesce(count, 1) / {tree_size})) AS parts")
        .groupBy(
            *_SHARD_KEYS,
            "parts",
            F.expr("int(pmod(xxhash64(fingerprint), parts)) AS part"),
        )
        .agg(F.expr("sort_array(collect_list(struct(id, fingerprint))) AS nodes"))
        .selectExpr(
            "* EXCEPT (nodes)", "nodes.id AS ids", "nodes.fingerprint AS prints"
        )
        .withColumn("edges", build_edges("prints"))
    )


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_bk_tree(fingerprints: np.ndarray) -> np.ndarray:
    """Build a BK-tree as if inserting the fingerprints in order, with the first as the root.

    Returns the incoming edge of each non-root node, encoded as ``65 * parent + distance``. All
    fingerprints descend one level per iteration, and the first to reach an unused edge is
    inserted there.
    """
    edges = np.zeros(len(fingerprints), np.int32)
    pending = np.arange(1, len(fingerprints))
    parents = np.zeros_like(pending)
    while len(pending):
        edges[pending] = _NUM_DISTANCES * parents + _hamming_distances(
            fingerprints[pending], fingerprints[parents]
        )
        _, first_indices, inverse = np.unique(
            edges[pending], return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse]
        pending, parents = pending[children != pending], children[children != pending]
    return edges[1:]


def search(
    fingerprints: np.ndarray, edges: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Search a tree breadth-first, yielding probe indices, node indices and distances per level."""
    children = edges.argsort() + 1
    offsets = lengths_to_offsets(
        np.bincount(edges, minlength=_NUM_DISTANCES * len(fingerprints))
    )
    probe = np.arange(len(probes))
    node = np.zeros(len(probes), np.int64)
    while len(probe):
        distance = _hamming_distances(probes[probe], fingerprints[node])
        yield probe, node, distance
        start = offsets[_NUM_DISTANCES * node + np.maximum(distance - radius, 0)]
        count = (
            offsets[
                _NUM_DISTANCES * node
                + np.minimum(distance + radius, FINGERPRINT_BITS)
                + 1
            ]
            - start
        )
        probe = np.repeat(probe, count)
        node = children[concat_ranges(start, count)]


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            ids, fingerprints, edges, probe_ids, probes = (
                cell.values.to_numpy() for cell in row
            )
            unique_ids, inverse = np.unique_inverse(np.append(ids, probe_ids))
            roots = np.arange(len(unique_ids))
            for probe, node, distance in search(fingerprints, edges, probes, radius):
                is_match = distance <= radius
                roots = _union_sets(
                    roots, inverse[node[is_match]], inverse[len(ids) + probe[is_match]]
                )
            is_child = unique_ids != unique_ids[roots]
            yield pa.record_batch(
                {"node": unique_ids[is_child], "peer": unique_ids[roots[is_child]]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each (left, right) pair and return every element's root (union-find)."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

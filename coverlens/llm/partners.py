"""Set similarity self-join over distinct shingle sets, without materializing the matching pairs.

1. Build an inverted index. Shingles that occur in exactly the same documents, such as those of a
   copied passage, are merged into one weighted posting list.
2. Apply prefix filtering: two similar documents must share one of the shortest posting lists of
   each. A document is assigned to the *block* of each such list, keyed by the list's minimum id.
3. Split large blocks into bounded chunks. Each task indexes one chunk and runs a T-occurrence
   search for each document of a second chunk. It returns link counts and a spanning forest.

Pages generated from one template can make up much of a corpus. If two documents each contain nearly
all of a *core* of frequent shingles, and little else, they are guaranteed to match. Such documents
form a *clique*: its internal links are counted without a search, and its members are compared only
with documents outside it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from coverlens.functions.sql import exprs
from coverlens.llm.divide_skip import InvertedIndex
from coverlens.llm.ragged import lengths_to_offsets, parent_indices
from coverlens.operators.joins import lookup_join
from coverlens.session import register_module_by_value, get_shuffle_partitions
from coverlens.workspace import Scratch

register_module_by_value(__name__)

ENTRIES_PER_CHUNK = 50_000
# Minimum document frequency for a shingle to belong to its block's core.
CORE_SIZE = 50


def find_similarity_edges(
    shingle_sets: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Return ``node``, ``peer`` and ``links`` rows for documents with at least one match.

    The (node, peer) edges have the same connected components as the full similarity graph. A node's
    ``links`` sum to the total ``copies`` of its matches. Besides ``copies``, ``shingle_sets`` must
    have ``doc_id``, ``n_shingles`` and ``shingles``.
    """

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(percent, tile)

    profiles = _build_document_profiles(shingle_sets, percent, scratch)
    edges = _group_by_chunk_pairs(profiles, scratch).applyInArrow(
        search, "node bigint, peer bigint, links bigint"
    )
    return scratch.table(
        edges.union(_build_clique_edges(profiles.filter("clique IS NOT NULL"), scratch))
    )


def _build_document_profiles(
    shingle_sets: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Compute each document's posting ``lists`` (shortest first), ``blocks`` and any ``clique``."""
    postings = shingle_sets.selectExpr("doc_id", "explode(shingles) AS shingle")
    # Shingles with the same size, block and signature occur in the same documents.
    list_aggs = exprs(
        "count(*) AS size", "min(doc_id) AS block", "bit_xor(xxhash64(doc_id)) AS sign"
    )
    posting_lists = scratch.table(
        postings.groupBy("shingle").agg(*list_aggs).filter("size > 1")
    )
    doc_lists = (
        lookup_join(
            postings,
            posting_lists,
            ["shingle"],
            "inner",
            key_counts=posting_lists.select("shingle", "size"),
        )
        .groupBy("doc_id", "size", "block", "sign")
        .agg(F.expr("count(*) AS weight"))
        .groupBy("doc_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(size, sign, block, weight))) AS lists"
            ),
            F.expr("sum(weight) AS shared"),
        )
    )
    min_overlap = f"(({percent} * n_shingles + 99) div 100)"
    profiles = scratch.table(
        doc_lists.join(shingle_sets.select("doc_id", "n_shingles", "copies"), "doc_id")
        .filter(f"shared >= {min_overlap}")
        .selectExpr(
            "* EXCEPT (shared)",
            f"array_distinct(slice(lists.block, 1, {_prefix_length(min_overlap)})) AS blocks",
            f"element_at(lists.block, {_prefix_length('shared / 2')}) AS core",
        )
    )
    core_sizes = (
        posting_lists.filter(f"size >= {CORE_SIZE}")
        .groupBy("block")
        .count()
        .toDF("core", "whole")
    )
    core_lists = (
        f"filter(lists, list -> list.block = core AND list.size >= {CORE_SIZE})"
    )
    core_overlap = f"aggregate({core_lists}.weight, 0L, (sum, weight) -> sum + weight)"
    # Two documents share at least core_overlap + core_overlap' - whole shingles, so each must
    # contribute its half of the required overlap.
    in_clique = (
        f"{100 + percent} * (2 * {core_overlap} - whole) >= {2 * percent} * n_shingles"
    )
    return lookup_join(
        profiles, scratch.table(core_sizes), ["core"], salt_by=["doc_id"]
    ).selectExpr("* EXCEPT (core, whole)", f"if({in_clique}, core, NULL) AS clique")


def _prefix_length(min_weight: str) -> str:
    """Build SQL counting the ``lists`` whose suffix sum of weights is at least ``min_weight``."""
    return f"""aggregate(
        lists, named_struct('left', shared, 'length', 0),
        (seen, list) -> named_struct(
            'left', seen.left - list.weight, 'length', seen.length + int(seen.left >= {min_weight}))
    ).length"""


def _build_clique_edges(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each ``node`` to its clique's minimum id and count its intra-clique ``links``."""
    clique_aggs = exprs(
        "count(*) AS count", "min(doc_id) AS peer", "sum(copies) AS documents"
    )
    cliques = scratch.table(members.groupBy("clique").agg(*clique_aggs))
    counts = cliques.select("clique", "count")
    joined = lookup_join(
        members, cliques, ["clique"], key_counts=counts, salt_by=["doc_id"]
    )
    return joined.selectExpr("doc_id AS node", "peer", "documents - copies AS links")


def _group_by_chunk_pairs(profiles: DataFrame, scratch: Scratch) -> GroupedData:
    """Group the members of each block by chunk pair (``low``, ``high``).

    The first ``loose`` chunks hold documents outside the block's largest clique. The remaining
    chunks hold that clique and are paired only with the ``loose`` chunks.
    """
    members = profiles.selectExpr(
        "doc_id", "clique", "size(lists) size", "explode(blocks) block"
    )
    largest_clique = "max(struct(entries, clique)) FILTER (WHERE clique IS NOT NULL)"
    clique_entries = f"coalesce({largest_clique}.entries, 0)"
    block_stats = scratch.table(
        members.groupBy("block", "clique")
        .agg(*exprs("count(*) AS members", "sum(size) AS entries"))
        .groupBy("block")
        .agg(
            F.expr("sum(members) AS count"),
            F.expr(f"{largest_clique}.clique AS largest"),
            F.expr(
                f"ceil((sum(entries) - {clique_entries}) / {ENTRIES_PER_CHUNK}) AS loose"
            ),
            F.expr(f"ceil({clique_entries} / {ENTRIES_PER_CHUNK}) AS bound"),
        )
        .filter("count > 1 AND loose > 0")
    )
    assignments = lookup_join(
        members,
        block_stats,
        ["block"],
        "inner",
        key_counts=block_stats.select("block", "count"),
    )
    chunk_hash = "xxhash64(doc_id, block)"
    tile_keys = ["block", "low", "high"]
    return (
        assignments.join(
            profiles.select("doc_id", "n_shingles", "copies", "lists"), "doc_id"
        )
        .selectExpr(
            "* EXCEPT (size, count, largest, loose, bound)",
            f"if(clique = largest, loose + pmod({chunk_hash}, bound), pmod({chunk_hash}, loose)) AS chunk",
            "explode(sequence(0, loose - 1 + if(clique = largest, 0, bound))) AS other",
        )
        .selectExpr(
            "* EXCEPT (other)", "least(chunk, other) low", "greatest(chunk, other) high"
        )
        .repartition(get_shuffle_partitions(profiles.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
    )


def _search_tile(percent: int, tile: pa.Table) -> pa.Table:
    """Find similar documents across two chunks, or within a single chunk.

    To avoid double counting, a pair is counted only in the block of its first shared posting list,
    and pairs within a clique are skipped.
    """
    block, low, high = (tile[name][0].as_py() for name in ("block", "low", "high"))
    tile = tile.take(
        np.lexsort((tile["n_shingles"].to_numpy(), tile["chunk"].to_numpy()))
    )
    doc_ids, sizes, copies = (
        tile[name].to_numpy() for name in ("doc_id", "n_shingles", "copies")
    )
    has_clique = tile["clique"].is_valid().to_numpy()
    cliques = tile["clique"].fill_null(0).to_numpy()
    lengths = pc.list_value_length(tile["lists"]).to_numpy()
    _, signatures, blocks, weights = (
        c.to_numpy() for c in pc.list_flatten(tile["lists"]).flatten()
    )
    list_ids = np.unique_inverse(signatures).inverse_indices
    offsets = lengths_to_offsets(lengths)

    n_indexed = int(np.count_nonzero(tile["chunk"].to_numpy() == low))
    index = InvertedIndex(
        list_ids[: offsets[n_indexed]], parent_indices(lengths[:n_indexed]), len(tile)
    )
    link_counts = np.zeros(len(tile), np.int64)
    parents = np.arange(len(tile))
    for query in range(1 if low == high else n_indexed, len(tile)):
        size = sizes[query]
        query_slice = slice(offsets[query], offsets[query + 1])
        size_bounds = -(-percent * size // 100), 100 * size // percent + 1
        candidate_range = range(
            *sizes[: min(query, n_indexed)].searchsorted(size_bounds)
        )
        if not candidate_range:
            continue
        min_overlap = _required_overlap(percent, size, sizes[candidate_range.start])
        matches = index.search(
            list_ids[query_slice],
            weights[query_slice],
            min_overlap,
            candidate_range,
            blocks[query_slice] == block,
        )
        for candidates, overlaps, _ in matches:
            is_similar = overlaps >= _required_overlap(percent, size, sizes[candidates])
            same_clique = (
                has_clique[query]
                & has_clique[candidates]
                & (cliques[candidates] == cliques[query])
            )
            neighbours = candidates[is_similar & ~same_clique]
            link_counts[neighbours] += copies[query]
            link_counts[query] += copies[neighbours].sum()
            if len(neighbours):
                roots = _find_roots(parents, np.append(neighbours, query))
                parents[roots] = roots[doc_ids[roots].argmin()]
    peers = doc_ids[_find_roots(parents, np.arange(len(tile)))]
    return pa.table({"node": doc_ids, "peer": peers, "links": link_counts}).filter(
        link_counts > 0
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find roots of ``nodes``, compressing their paths in place."""
    roots = parents[nodes]
    while (parents[roots] != roots).any():
        roots = parents[roots]
    parents[nodes] = roots
    return roots


def _required_overlap(
    percent: int, size: int, other_size: np.ndarray | int
) -> np.ndarray | int:
    """Return the minimum overlap for sets of these sizes to meet the Jaccard threshold."""
    return -(-percent * (size + other_size) // (100 + percent))

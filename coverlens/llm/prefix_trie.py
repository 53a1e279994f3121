"""Build a trie of conversation prefixes and compute the prefix-sharing savings of each subtree.

Subtree totals use the Euler tour technique (Tarjan and Vishkin, 1985). Every node has an entry arc
and an exit arc, whose successors are derived from the node's first child, next sibling or parent.
List ranking gives running totals at all arcs, and a subtree's total is the difference between its
exit and entry values. The number of passes is independent of the depth of the trie.

Turns are compared by SHA-256 digest, and prefixes by 128-bit hashes of those digests. Long
conversations and the children or members of a node are never collected into one row or window.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.functions.sql import exprs, over
from coverlens.llm.list_ranking import END_OF_LIST, CHUNK_SIZE, exclusive_prefix_sums
from coverlens.llm.ragged import apply_in_chunks
from coverlens.llm.words import Words
from coverlens.operators.joins import lookup_join
from coverlens.operators.numbering import (
    NumberedRows,
    number_rows,
    repeat_rows,
    running_totals,
)
from coverlens.operators.reshape import union_by_name
from coverlens.session import register_module_by_value
from coverlens.workspace import Scratch, materialize

register_module_by_value(__name__)

# The two halves of a prefix's hash; both are 0 for the empty prefix.
_NODE_KEYS = ["high", "low"]
_PARENT_KEYS = [f"parent_{key}" for key in _NODE_KEYS]
_WEIGHT_COLUMNS = ["arcs", "leaves", "saved"]
_DIGEST_EXPR = "unhex(sha2(concat(octet_length(role), ':', role, text), 256)) AS digest"
_IDS_PER_PIECE_BITS = 12
_DIGESTS_PER_BATCH = 10_000


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, lot_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return one row per distinct conversation prefix, including the empty prefix at the root.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The ``conv_id`` values in
    ``conversations`` are included even if they have no turns. A node's members are the conversations
    that start with its prefix, and its subtree includes the node itself. The output columns are:

    - ``conv_id`` and ``depth``: the minimum member id and number of turns, which identify the node;
    - ``parent_conv_id``: the parent's minimum member id, null at the root;
    - ``n_convs``, ``n_children`` and ``n_leaves``: counts of members, children and subtree leaves;
    - ``saved_tokens``: the words in the subtree that prefix sharing avoids reprocessing;
    - ``ends_sha256``: a digest of the ids that end at this node, ascending and comma-separated;
    - ``tour_enter`` and ``tour_exit``: its Euler tour positions, which enclose those of its subtree.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A duplicate row
    counts as an additional turn. A null role or text is treated as empty, very long texts are read
    in full, and words are split on ASCII whitespace. Rows with a null ``conv_id`` are dropped, and
    other columns are ignored. The result is empty if there are no conversations. ``lot_size`` sets
    the chunk size and does not affect the result.
    """
    with Scratch(turns.sparkSession) as scratch:
        _, prefixes, nodes = _compute_euler_tour(
            turns, conversations, lot_size, scratch
        )
        nodes_with_digests = nodes.join(
            _compute_terminal_digests(prefixes).hint("shuffle_hash"), _NODE_KEYS, "left"
        )
        return materialize(
            nodes_with_digests.selectExpr(
                "conv_id",
                "depth",
                "parent_conv_id",
                "n_convs",
                "n_children",
                "n_leaves",
                "saved_tokens",
                "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
                "tour_enter",
                "tour_exit",
            )
        )


class ConversationTrie(NamedTuple):
    """Conversations encoded as a trie, which stores each shared prefix only once.

    ``members`` maps each ``conv_id`` to a 1-based ``place``, in Euler tour order of its terminal
    node. A node's members are therefore contiguous: the ``n_convs`` positions after
    ``members_before``. ``nodes`` has those two columns, plus the ``depth``, ``role`` and ``text`` of
    the node's last turn.
    """

    nodes: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, turns: DataFrame, lot_size: int = CHUNK_SIZE) -> Self:
        """Build the trie from ``turns``, interpreted as in :func:`build_prefix_trie`."""
        with Scratch(turns.sparkSession) as scratch:
            numbered_turns, prefixes, nodes = _compute_euler_tour(
                turns, None, lot_size, scratch
            )
            nodes = scratch.table(nodes.filter("depth > 0"))
            full_prefixes = prefixes.filter("depth = length").select(
                "conv_id", *_NODE_KEYS
            )
            terminals = lookup_join(
                full_prefixes,
                nodes.select(*_NODE_KEYS, "tour_enter"),
                _NODE_KEYS,
                "inner",
            )
            members = number_rows(terminals, ["tour_enter", "conv_id"], "place").rows
            nodes_with_counts = nodes.join(
                members.groupBy("tour_enter").count(), "tour_enter", "left"
            )
            ranked = running_totals(
                nodes_with_counts.fillna({"count": 0}),
                ["tour_enter"],
                {"ended": "count"},
            )
            texts = (
                _normalize_turns(turns)
                .selectExpr(_DIGEST_EXPR, "role", "text")
                .dropDuplicates(["digest"])
            )
            nodes_with_digests = scratch.table(
                ranked.join(numbered_turns.select("position", "digest"), "position")
            )
            nodes_with_text = lookup_join(
                nodes_with_digests, scratch.table(texts), ["digest"], "inner"
            ).selectExpr(
                "ended - count AS members_before", "n_convs", "depth", "role", "text"
            )
            return cls(materialize(nodes_with_text), members.select("conv_id", "place"))

    def turns(self) -> DataFrame:
        """Reconstruct all conversations, with ``turn`` numbered from 0."""
        node_counts = self.nodes.select("members_before", "depth", "n_convs")
        exploded = repeat_rows(node_counts, "n_convs").selectExpr(
            "*", "members_before + copy_no AS place"
        )
        member_turns = lookup_join(exploded, self.members, ["place"], "inner")
        join_keys = ["members_before", "depth"]
        turns_with_text = lookup_join(
            member_turns, self.nodes, join_keys, "inner", key_counts=node_counts
        )
        return turns_with_text.selectExpr(
            "conv_id", "depth - 1 AS turn", "role", "text"
        )


def _compute_euler_tour(
    turns: DataFrame, conversations: DataFrame | None, lot_size: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the numbered turns, all prefixes, and the nodes with tour positions and subtree totals."""
    numbered_turns, n_turns = _number_turns(_normalize_turns(turns), scratch)
    conv_ids = (numbered_turns if conversations is None else conversations).select(
        "conv_id"
    )
    prefixes = scratch.table(
        _hash_prefixes(numbered_turns, conv_ids, lot_size, scratch)
    )
    nodes = scratch.table(_build_nodes(prefixes, scratch))
    parallelism = turns.sparkSession.sparkContext.defaultParallelism
    nodes_per_chunk = ceil(min(lot_size / 2, (n_turns + 1) / parallelism))
    ranked = exclusive_prefix_sums(
        _build_tour_arcs(nodes, nodes_per_chunk), _WEIGHT_COLUMNS, scratch, lot_size
    )
    subtrees = ranked.groupBy(F.expr("id div 2 AS no")).agg(
        *exprs(
            "min(arcs) AS tour_enter",
            "max(arcs) AS tour_exit",
            "max(leaves) - min(leaves) AS n_leaves",
            "max(saved) - min(saved) AS saved_tokens",
        )
    )
    return numbered_turns, prefixes, nodes.join(subtrees.hint("shuffle_hash"), "no")


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        *(f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")),
    )


def _number_turns(turns: DataFrame, scratch: Scratch) -> NumberedRows:
    """Compute each turn's ``digest``, ``words`` count and global ``position``.

    Text is shuffled only when it is needed to break ties.
    """
    sort_keys = ["conv_id", "turn"]
    digest = F.expr(_DIGEST_EXPR)
    word_count = apply_in_chunks(
        lambda texts: pa.array(Words.of(texts).counts), "bigint", "text"
    )
    digests = scratch.table(turns.select(*sort_keys, digest, word_count.alias("words")))
    if digests.groupBy(*sort_keys).count().filter("count > 1").count():
        sort_keys += ["role", "text"]
        digests = scratch.table(
            turns.select(*sort_keys, digest, word_count.alias("words"))
        )
    numbered_turns, n_turns = number_rows(
        digests, sort_keys, "position", store=scratch.table
    )
    return NumberedRows(
        numbered_turns.select("conv_id", "position", "digest", "words"), n_turns
    )


def _hash_prefixes(
    numbered_turns: DataFrame, conv_ids: DataFrame, chunk_size: int, scratch: Scratch
) -> DataFrame:
    """Return one row per conversation and ``depth`` from 0, with the prefix and parent hashes.

    A prefix's hash is the XOR of the hashes of its (depth, turn) pairs. It is accumulated within
    chunks of a conversation, each seeded with the cumulative hash of the preceding chunks.
    """
    valid_ids = conv_ids.selectExpr("bigint(conv_id) AS conv_id").filter(
        "conv_id IS NOT NULL"
    )
    extents = scratch.table(
        union_by_name([numbered_turns, valid_ids])
        .groupBy("conv_id")
        .agg(*exprs("count(position) AS length", "min(position) AS first"))
    )
    turn_hashes = lookup_join(
        numbered_turns, extents, ["conv_id"], key_counts=extents.drop("first")
    ).selectExpr(
        "* EXCEPT (first, digest)",
        "position - first + 1 AS depth",
        f"(position - first) div {chunk_size} AS stretch",
        *(
            f"xxhash64('{key}', position - first, digest) AS step_{key}"
            for key in _NODE_KEYS
        ),
    )
    conv_window = over(["conv_id"], "stretch")
    chunk_seeds = (
        turn_hashes.filter(f"length > {chunk_size}")
        .groupBy("conv_id", F.expr("stretch + 1 AS stretch"))
        .agg(*exprs(*(f"bit_xor(step_{key}) AS {key}" for key in _NODE_KEYS)))
        .selectExpr(
            "conv_id",
            "stretch",
            *(f"bit_xor({key}) {conv_window} AS step_{key}" for key in _NODE_KEYS),
        )
    )
    chunk_window = over(["conv_id", "stretch"], "depth NULLS FIRST")
    prefix_hashes = (
        union_by_name([turn_hashes, chunk_seeds])
        .selectExpr(
            "*", *(f"bit_xor(step_{key}) {chunk_window} AS {key}" for key in _NODE_KEYS)
        )
        .filter("depth IS NOT NULL")
        .selectExpr(
            "* EXCEPT (stretch, step_high, step_low)",
            *(f"{key} ^ step_{key} AS parent_{key}" for key in _NODE_KEYS),
        )
    )
    root_exprs = (
        f"0L AS {name}" for name in ("position", "words", "depth", *_NODE_KEYS)
    )
    return union_by_name(
        [prefix_hashes, extents.selectExpr("conv_id", "length", *root_exprs)]
    )


def _build_nodes(prefixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Build trie nodes with parent and first-child references, numbering siblings consecutively."""
    min_aggs = (
        f"min({name}) AS {name}" for name in ("conv_id", "position", "depth", "words")
    )
    distinct_prefixes = prefixes.groupBy(*_NODE_KEYS, *_PARENT_KEYS).agg(
        *exprs("count(*) AS n_convs", *min_aggs)
    )
    nodes = number_rows(
        distinct_prefixes, [*_PARENT_KEYS, "conv_id"], "no", store=scratch.table
    ).rows
    child_stats = nodes.groupBy(
        *exprs(*map("{} AS {}".format, _PARENT_KEYS, _NODE_KEYS))
    ).agg(*exprs("min(no) AS first_child", "count(*) AS n_children"))
    nodes = scratch.table(
        nodes.join(child_stats.hint("shuffle_hash"), _NODE_KEYS, "left").fillna(
            {"n_children": 0}
        )
    )
    parents = nodes.filter("n_children > 0")
    parent_lookup = parents.selectExpr(
        *map("{} AS {}".format, _NODE_KEYS, _PARENT_KEYS),
        "no AS parent_no",
        "conv_id AS parent_conv_id",
        "first_child + n_children - 1 AS last_sibling",
    )
    return lookup_join(
        nodes,
        parent_lookup,
        _PARENT_KEYS,
        key_counts=parents.select(*_NODE_KEYS, "n_children"),
    )


def _build_tour_arcs(nodes: DataFrame, nodes_per_chunk: int) -> DataFrame:
    """Build the Euler tour as a linked list, where arc 2n enters node n and arc 2n + 1 exits it.

    A conversation's nodes are mostly adjacent in the tour, so they start in the same chunk (``lot``).
    """
    entry_successor = "coalesce(2 * first_child, 2 * no + 1)"
    exit_successor = (
        f"coalesce(if(no < last_sibling, 2 * no + 2, 2 * parent_no + 1), {END_OF_LIST})"
    )
    return nodes.selectExpr(
        f"position div {nodes_per_chunk} AS lot",
        "1L AS arcs",
        f"stack(2, 2 * no, {entry_successor}, bigint(n_children = 0), (n_convs - 1) * words, "
        f"2 * no + 1, {exit_successor}, 0L, 0L) AS (id, next, leaves, saved)",
    )


def _compute_terminal_digests(prefixes: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` for the nodes at which conversations end.

    Partial digests cannot be merged, so the ids are sorted and serialized in bounded chunks across
    the cluster, and only those chunks are streamed through the hash function.
    """
    serialized_ids = "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',') AS ids"
    return (
        prefixes.filter("depth = length")
        .groupBy(
            *_NODE_KEYS, F.expr(f"shiftright(conv_id, {_IDS_PER_PIECE_BITS}) AS piece")
        )
        .agg(F.expr(serialized_ids))
        .repartition(*_NODE_KEYS)
        .sortWithinPartitions(*_NODE_KEYS, "piece")
        .mapInArrow(_digest_batches, "high bigint, low bigint, ends_sha256 string")
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(chunks: Iterator[dict]) -> str:
        hasher = sha256(next(chunks)["ids"].encode())
        for chunk in chunks:
            hasher.update(b"," + chunk["ids"].encode())
        return hasher.hexdigest()

    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        {"high": high, "low": low, "ends_sha256": compute_digest(chunks)}
        for (high, low), chunks in groupby(rows, itemgetter(*_NODE_KEYS))
    )
    return (
        pa.RecordBatch.from_pylist(records)
        for records in batched(digests, _DIGESTS_PER_BATCH)
    )

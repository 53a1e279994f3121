"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from coverlens.llm import jobs
from coverlens.llm.corpus import SCHEMAS
from coverlens.llm.list_ranking import END_OF_LIST, exclusive_prefix_sums
from coverlens.llm.prefix_trie import ConversationTrie, build_prefix_trie
from coverlens.workspace import Scratch
from tests.llm.support import WORD_PATTERN, with_conflicting_columns
from tests.support import make_df, rows


def build_reference_trie(turns, extra_ids=()):
    conversations = {conv_id: () for conv_id in extra_ids}
    normalized_turns = [
        (c, t is not None, t or 0, role or "", text or "") for c, t, role, text in turns
    ]
    for conv_id, _, _, role, text in sorted(
        row for row in normalized_turns if row[0] is not None
    ):
        conversations[conv_id] = (*conversations.get(conv_id, ()), (role, text))
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, conversation in sorted(conversations.items()):
        for depth in range(len(conversation) + 1):
            members[conversation[:depth]].append(conv_id)
            children[conversation[:depth]].update(conversation[depth : depth + 1])
    leaf_counts = defaultdict(int)
    words_saved = defaultdict(int)
    for node, conv_ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            words_saved[node[:depth]] += (
                (len(conv_ids) - 1) * len(WORD_PATTERN.findall(node[-1][1]))
                if node
                else 0
            )
    return sorted(
        (
            conv_ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(conv_ids),
            len(children[node]),
            leaf_counts[node],
            words_saved[node],
            sha256(
                ",".join(str(c) for c in conv_ids if conversations[c] == node).encode()
            ).hexdigest(),
        )
        for node, conv_ids in members.items()
    )


def table(spark, turns):
    return make_df(spark, SCHEMAS["conversations"], turns).repartition(3)


def collect_without_tour_columns(trie):
    return rows(trie.drop("tour_enter", "tour_exit"))


def test_builds_expected_trie_for_small_example(spark):
    turns = [(c, 0, "system", "be very brief") for c in (1, 2, 10)]
    turns += [
        (1, 1, "user", "hi there"),
        (2, 1, "user", "hi there"),
        (3, 0, "user", "hi there"),
    ]
    trie = build_prefix_trie(table(spark, turns))
    assert rows(trie.drop("ends_sha256")) == [
        (1, 0, None, 4, 2, 2, 8, 0, 7),
        (1, 1, 1, 3, 1, 1, 8, 1, 4),
        (1, 2, 1, 2, 0, 1, 2, 2, 3),
        (3, 1, 1, 1, 0, 1, 0, 5, 6),
    ]
    assert [row[-1] for row in collect_without_tour_columns(trie)] == [
        sha256(ids).hexdigest() for ids in (b"", b"10", b"1,2", b"3")
    ]


def test_job_matches_reference_trie_on_sample_conversations(spark, medium):
    turns = pq.read_table(f"{medium}/conversations.parquet").to_pylist()
    expected = build_reference_trie([tuple(turn.values()) for turn in turns])
    assert (
        collect_without_tour_columns(jobs.conversation_trie(spark, medium)) == expected
    )


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 300_000
    turns = [
        *[
            (1, None, None, "a b"),
            (1, -5, "user", None),
            (2, 0, "", "a b"),
            (2, 7, "user", ""),
        ],
        *[
            (3, 0, "user", "z"),
            (3, 0, "user", "y"),
            (4, 1, "user", "y"),
            (4, 2, "user", "z"),
        ],
        *[
            (5, 0, "user", "y"),
            (5, 0, "user", "y"),
            (6, 0, "use", "ry"),
            (None, 0, "user", "y"),
        ],
        *[
            (-7, 0, "user", long_text),
            (2**62, 0, "user", long_text),
            (8, 0, "user", long_text + "!"),
        ],
        *[(9, 0, "user", "z"), (9, 1, "user", "y")],
    ]
    turns_df = with_conflicting_columns(table(spark, turns)).selectExpr(
        "*", "1 depth", "2 position"
    )
    extra_ids_df = make_df(spark, "conv_id int", [(-9,), (1,), (40,), (40,), (None,)])
    assert collect_without_tour_columns(
        build_prefix_trie(turns_df, extra_ids_df)
    ) == build_reference_trie(turns, [-9, 40])


def test_empty_turns_produce_at_most_a_root_node(spark):
    assert rows(build_prefix_trie(table(spark, []))) == []
    assert collect_without_tour_columns(
        build_prefix_trie(table(spark, []), make_df(spark, "conv_id int", [(4,)]))
    ) == [(4, 0, None, 1, 0, 1, 0, sha256(b"4").hexdigest())]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_wide_trie_with_deep_and_duplicate_conversations_in_small_batches(spark):
    rng = random.Random(0)
    ids = rng.sample(range(-20_000, 20_000), 500)
    conversations = [
        [rng.choice(["a", "b c", "d e f"]) for _ in range(rng.randint(1, 6))]
        for _ in ids
    ]
    conversations[:170] = [["same", "old story"]] * 170
    conversations[-3:] = [["on"] * 260, ["on"] * 230 + ["off"], ["off"] + ["on"] * 259]
    turns = [
        (c, t, "user", text)
        for c, conversation in zip(ids, conversations)
        for t, text in enumerate(conversation)
    ]
    trie = build_prefix_trie(table(spark, turns), lot_size=100)
    assert collect_without_tour_columns(trie) == build_reference_trie(turns)
    tour_positions = rows(trie, "explode(array(tour_enter, tour_exit)) AS place")
    assert tour_positions == [(position,) for position in range(2 * trie.count())]


def test_ranks_multiple_randomly_ordered_linked_lists(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10**6), 1201)
    elements = []
    expected = []
    for node_ids in (ids[:1000], ids[1000:1200], ids[1200:]):
        weights = [rng.randint(-5, 10**12) for _ in node_ids]
        elements += [
            (a, b, a % 7, w)
            for a, b, w in zip(node_ids, [*node_ids[1:], END_OF_LIST], weights)
        ]
        expected += zip(node_ids, accumulate(weights, initial=0))
    elements_df = make_df(
        spark, "id bigint, next bigint, lot int, weight bigint", elements
    )
    with Scratch(spark) as scratch:
        assert rows(
            exclusive_prefix_sums(elements_df, ["weight"], scratch, lot_size=200)
        ) == sorted(expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_deduplicates_shared_turns_and_reconstructs_all_conversations(spark):
    rng = random.Random(2)
    conversations = [
        rng.choices(["a", "b c", "", None], k=rng.randint(1, 5)) for _ in range(200)
    ]
    conversations += [["same", "old story"]] * 100 + [["word " * 300_000, "a"]] * 2
    turns = [
        (c, t, "user", text)
        for c, conversation in enumerate(conversations)
        for t, text in enumerate(conversation)
    ]
    edge_cases = [
        (-1, 5, "user", "b"),
        *[(-1, 5, "user", "a")] * 2,
        (-1, None, None, "z"),
    ]
    turns_df = with_conflicting_columns(
        table(spark, [*turns, *edge_cases, (None, 0, "user", "a")])
    )
    trie = ConversationTrie.of(turns_df.selectExpr("*", "1 AS digest", "2 AS place"))
    assert trie.nodes.count() == len(build_reference_trie(turns + edge_cases)) - 1
    expected_edge_cases = [
        (-1, 0, "", "z"),
        (-1, 1, "user", "a"),
        (-1, 2, "user", "a"),
        (-1, 3, "user", "b"),
    ]
    assert rows(trie.turns()) == expected_edge_cases + [
        (*row[:3], row[3] or "") for row in turns
    ]


def test_empty_conversation_trie_returns_no_turns(spark):
    assert rows(ConversationTrie.of(table(spark, [])).turns()) == []

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from coverlens.llm import bk_trees, jobs
from coverlens.llm.components import connected_components
from coverlens.llm.simhash import (
    SimHashConfig,
    drop_simhash_duplicates,
    fingerprint,
    cluster_by_simhash,
)
from coverlens.workspace import Scratch
from tests.llm.support import (
    WORD_PATTERN,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, rows


def reference_fingerprint(text, width=3):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1 if words else 0))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + width]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, radius):
    ids = np.array(sorted(fingerprints))
    values = np.array(
        [fingerprints[doc_id] % 2**64 for doc_id in ids.tolist()], np.uint64
    )
    within_radius = np.bitwise_count(values[:, None] ^ values) <= radius
    labels, previous_labels = ids, None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(within_radius, labels, ids.max()).min(axis=1),
            labels,
        )
    return dict(zip(ids.tolist(), labels.tolist(), strict=True))


def compute_expected_clusters(texts, config=SimHashConfig()):
    fingerprints = {
        doc_id: reference_fingerprint(text, config.shingle_words)
        for doc_id, text in texts.items()
    }
    components = brute_force_components(fingerprints, config.radius)
    return [
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in sorted(texts)
    ]


def collect_actual_clusters(docs, *options):
    return [
        (doc_id, value % 2**64, root)
        for doc_id, value, root in rows(cluster_by_simhash(docs, *options))
    ]


def generate_nearby_fingerprints(count, seed, max_flips=4):
    """Generate distinct fingerprints by flipping a few bits of previously generated ones."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flip_mask])
        )
    rng.shuffle(fingerprints)
    return np.array(fingerprints, np.uint64).view(np.int64)


def test_job_matches_brute_force_on_sample_corpus(spark, small):
    table = pq.read_table(f"{small}/documents.parquet").to_pydict()
    expected = compute_expected_clusters(
        dict(zip(table["doc_id"], table["text"], strict=True))
    )
    assert rows(jobs.fingerprint_classes(spark, small)) == [
        (doc_id, f"{value:016x}", root) for doc_id, value, root in expected
    ]
    assert len({root for *_, root in expected}) < len(expected)


@pytest.mark.parametrize(
    "rule", [SimHashConfig(), SimHashConfig(1, 0), SimHashConfig(2, 9)]
)
def test_clusters_edge_case_texts_and_near_duplicates(spark, rule):
    base_words = generate_words(300, 1)
    long_words = generate_words(40_000, 2)
    edited = [
        [*base_words[:i], "changed", *base_words[i + 1 :]] for i in range(0, 300, 5)
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "ONE\x0btwo",
        "one two",
        "É a",
        "é a",
        "a\xa0b",
        "a b c d",
    ]
    texts = dict(
        enumerate(
            [
                *edge_cases,
                *map(
                    " ".join,
                    [base_words, base_words, *edited, long_words, long_words[1:]],
                ),
            ],
            -3,
        )
    )
    clusters = collect_actual_clusters(make_documents_df(spark, texts), rule, 8)
    assert clusters == compute_expected_clusters(texts, rule)
    _, fingerprints, roots = map(set, zip(*clusters, strict=True))
    assert (len(roots) < len(fingerprints)) == (rule.radius > 0)


def test_tied_bits_are_zero_and_hash_matches_spark_xxhash64(spark):
    docs = make_documents_df(spark, {1: "a b c d"})
    comparison = docs.select(fingerprint().alias("own")).selectExpr(
        "own = xxhash64('a b c') & xxhash64('b c d')"
    )
    assert rows(comparison) == [(True,)]


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    records = [
        (2, "x y z"),
        (2, "x y z"),
        (None, "x y z"),
        (5, "X Y Z"),
        (7, "a"),
        (7, "b"),
    ]
    docs = with_conflicting_columns(make_df(spark, "doc_id int, Text string", records))
    docs = docs.selectExpr("*", "1 AS fingerprint", "2 AS component_id", "3 AS root")
    assert collect_actual_clusters(docs) == compute_expected_clusters(
        {2: "x y z", 5: "X Y Z", 7: "b"}
    )
    assert collect_actual_clusters(docs.filter("false")) == []


def test_bk_tree_matches_sequential_insertion():
    fingerprints = generate_nearby_fingerprints(300, 0)
    children = {}
    for node, value in enumerate(fingerprints.tolist()[1:], 1):
        current = 0
        while current != node:
            current = children.setdefault(
                (current, ((value ^ int(fingerprints[current])) % 2**64).bit_count()),
                node,
            )
    assert [
        divmod(edge, 65) for edge in bk_trees.build_bk_tree(fingerprints).tolist()
    ] == list(children)


def test_bk_tree_search_finds_all_matches_without_full_traversal():
    fingerprints = generate_nearby_fingerprints(1500, 1)
    indexed = fingerprints[:1000]
    queries = fingerprints[500:]
    levels = bk_trees.search(indexed, bk_trees.build_bk_tree(indexed), queries, 3)
    query_ids, node_ids, distances = map(np.concatenate, zip(*levels, strict=True))
    within_radius = np.bitwise_count((queries[:, None] ^ indexed).view(np.uint64)) <= 3
    assert sorted(zip(query_ids[distances <= 3], node_ids[distances <= 3])) == list(
        zip(*within_radius.nonzero())
    )
    assert len(query_ids) < within_radius.size / 4


@pytest.mark.parametrize(
    ("shards", "bands"), [(1, 4), (2**16, 4), (2**20, 10), (2**28, 20)]
)
def test_nearby_fingerprints_share_a_band_for_any_shard_count(shards, bands):
    masks = bk_trees.band_masks(3, shards)
    rng = random.Random(0)
    assert len(masks) == bands and all(
        2 ** (mask % 2**64).bit_count() >= shards for mask in masks
    )
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(flip_mask & mask == 0 for mask in masks)


@pytest.mark.parametrize("broadcast", [True, False])
def test_skewed_shards_preserve_connectivity_without_emitting_all_pairs(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("as_on_a_cluster")
    fingerprints = dict(
        enumerate(
            [
                *generate_nearby_fingerprints(900, 2).tolist(),
                *(1 << bit for bit in range(63)),
            ]
        )
    )
    fingerprints_df = make_df(
        spark, "id bigint, fingerprint bigint", fingerprints.items()
    )
    with Scratch(spark) as scratch:
        edges = bk_trees.find_edges_within_radius(
            fingerprints_df, 3, scratch, tree_size=64
        )
        roots = dict(rows(connected_components(edges, scratch)))
        assert edges.filter("node >= 900").count() < 63 * 62 / 2 / 2
    assert {
        node: roots.get(node, node) for node in fingerprints
    } == brute_force_components(fingerprints, 3)


def test_rejects_invalid_config():
    for settings in ({"shingle_words": 0}, {"radius": -1}, {"radius": 64}):
        with pytest.raises(ValueError, match="radius"):
            SimHashConfig(**settings)


def test_dedup_keeps_one_document_per_cluster_and_preserves_columns(spark):
    base_text = " ".join(generate_words(4000, 1))
    texts = {
        4: base_text,
        2: base_text.upper(),
        9: f"{base_text} more",
        3: "other words",
        7: None,
        8: "",
    }
    docs = with_conflicting_columns(make_documents_df(spark, texts)).selectExpr(
        "*", "0 AS component_id"
    )
    assert rows(drop_simhash_duplicates(docs.union(docs))) == rows(
        docs.filter("doc_id IN (2, 3, 7)")
    )

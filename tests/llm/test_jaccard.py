import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverlens.llm import jobs, partners, sql
from coverlens.llm.components import connected_components
from coverlens.llm.divide_skip import InvertedIndex
from coverlens.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from coverlens.llm.shingles import JaccardConfig
from coverlens.workspace import Scratch
from tests.llm.support import (
    brute_force_jaccard_clusters,
    make_documents_df,
    generate_words,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_table, make_df, rows


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 1000), st.integers(1, 60))
def test_divide_skip_matches_brute_force_counts(seed, min_overlap):
    rng = np.random.default_rng(seed)
    membership = rng.random((25, 1500)) < np.sort(rng.random(25) ** 2)[:, None]
    weights = rng.integers(1, 6, 25)
    index = InvertedIndex(*np.nonzero(membership), size=1500)
    matches = index.search(np.arange(25), weights, min_overlap, range(7, 1400))
    counts = weights @ membership
    assert [row for batch in matches for row in zip(*batch, strict=True)] == [
        (member, counts[member], membership[:, member].argmax())
        for member in range(7, 1400)
        if counts[member] >= min_overlap
    ]


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice("xyz")
    return words


@pytest.fixture(scope="module")
def texts():
    """Return clusters of varying similarity, a chain of overlapping texts, and edge cases.

    About a third of the texts are near-duplicates of a single document.
    """
    rng = random.Random(1)
    chain = generate_words(400, 50)
    long_words = generate_words(30_000, 51)
    word_lists = [
        apply_random_edits(generate_words(90, cluster), rng.randrange(5), rng)
        for cluster in [*range(8)] * 12
    ]
    word_lists += [
        apply_random_edits(generate_words(70, 60), rng.randrange(3), rng)
        for _ in range(90)
    ]
    word_lists += [chain[start : start + 100] for start in range(0, 300, 10)]
    word_lists += [
        generate_words(rng.randrange(1, 12), seed, vocabulary=2) for seed in range(40)
    ]
    word_lists += [long_words, long_words[:25_000], long_words[:20_000]]
    edge_cases = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "Ä",
        "ä",
        "x " * 50,
        "x " * 5,
    ]
    edge_cases += ["a b c d e f g h", "a b c d e f g", "a b c d e f"]
    all_texts = [" ".join(words) for words in word_lists] + edge_cases
    return dict(
        zip(rng.sample(range(-500, 500), len(all_texts)), all_texts, strict=True)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_clusters_and_links_match_brute_force_when_blocks_are_split(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(partners, "ENTRIES_PER_CHUNK", 300)
    monkeypatch.setattr(partners, "CORE_SIZE", 6)
    assert rows(
        cluster_near_duplicates(make_documents_df(spark, texts))
    ) == brute_force_jaccard_clusters(texts)


def test_templated_pages_are_linked_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(partners, "_search_tile", None)
    text_expr = f"concat('{' '.join(generate_words(40, 1))} ', id div 2) AS text"
    clusters = cluster_near_duplicates(
        spark.range(30_000).selectExpr("id AS doc_id", text_expr)
    )
    assert rows(clusters.drop("doc_id").distinct()) == [(37, 0, 29_999)]


def test_shingle_length_and_threshold_are_configurable(spark, texts):
    clusters = cluster_near_duplicates(
        make_documents_df(spark, texts), JaccardConfig(shingle_words=2, percent=40)
    )
    assert rows(clusters) == brute_force_jaccard_clusters(texts, 2, 40)


def test_dedup_keeps_first_document_per_cluster_and_preserves_columns(spark):
    records = [
        (5, "a b"),
        (3, "A B"),
        (3, "A B"),
        (None, "a b"),
        (7, None),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", records)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "doc") == [
        (doc_id, "mine") for doc_id in (3, 7, 8, 9)
    ]


def test_empty_input_returns_no_clusters(spark):
    clusters = cluster_near_duplicates(make_documents_df(spark, {}))
    assert clusters.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert rows(clusters) == []


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="percent"):
        JaccardConfig(percent=0)


def test_shuffled_chain_and_star_form_two_components(spark):
    chain = random.Random(2).sample(range(10, 70), 60)
    edges = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(100, 130)), (5, 5)]
    with Scratch(spark) as scratch:
        roots = rows(
            connected_components(
                make_df(spark, "node bigint, peer bigint", edges), scratch
            )
        )
    assert roots == [(n, 10) for n in range(11, 70)] + [
        (n, 100) for n in (*range(101, 130), 200)
    ]


def test_job_matches_reference_sql(spark, small):
    actual = jobs.near_duplicate_classes(spark, small).toArrow()
    assert_same_table(actual, run_reference_sql(sql.NEAR_DUPLICATE_CLASSES, small))

"""Test that long texts are processed in chunks with the same results as unchunked processing."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverlens.llm import quality, simhash, substrings
from coverlens.llm.jaccard import cluster_near_duplicates
from coverlens.llm.ragged import CHUNK_BYTES
from coverlens.llm.words import Words, iter_overlapping_chunks
from tests.llm.support import (
    WORD_PATTERN,
    brute_force_jaccard_clusters,
    make_documents_df,
    generate_words,
    remove_duplicate_spans,
)
from tests.support import rows

TEXTS = st.none() | st.lists(st.sampled_from(["a ", "a\n", "B", "é", "7. ", "\t"])).map(
    "".join
)
SIZES = st.integers(1, 20)


def windows(hashes, width, offset=0):
    return [
        (offset + i, *hashes[i : i + width]) for i in range(len(hashes) - width + 1)
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 6), SIZES)
def test_each_window_appears_in_exactly_one_chunk(text, width, chunk_size):
    texts = pa.array([text], pa.string())
    all_hashes = Words.of(texts).hashes().tolist()
    chunks = list(iter_overlapping_chunks(texts, width, size=chunk_size))
    actual = [
        window
        for hashes, _, offset in chunks
        for window in windows(hashes.tolist(), width, offset)
    ]
    assert actual == windows(all_hashes, width)
    if len(all_hashes) < width:
        assert [chunk.hashes.tolist() for chunk in chunks] == [all_hashes]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 6), SIZES)
def test_fingerprint_is_independent_of_chunk_size(text, width, chunk_size):
    texts = pa.array([(text or "").encode()])
    config = simhash.SimHashConfig(shingle_words=width)
    assert simhash._compute_fingerprints(
        config, texts, chunk_size
    ) == simhash._compute_fingerprints(config, texts)


@settings(deadline=None, max_examples=300)
@given(TEXTS, SIZES)
def test_chunked_and_batched_quality_features_match(text, chunk_size):
    batch_features, doc_indices = quality._extract_indicators(
        16, pa.array([text, "another text"])
    )
    chunked_features, _ = quality._extract_indicators(
        16, pa.array([text], pa.string()), chunk_size
    )
    assert chunked_features.tolist() == batch_features[doc_indices == 0].tolist()


@pytest.mark.parametrize(
    "work",
    [
        lambda texts: sum(
            len(chunk.keys)
            for chunk in substrings._iter_windows(35, np.array([1]), texts)
        ),
        lambda texts: quality._extract_indicators(20, texts),
    ],
    ids=["windows", "quality features"],
)
def test_peak_memory_does_not_grow_with_text_length(work):
    def measure_peak_memory(num_chunks):
        texts = pa.array(["word " * (num_chunks * CHUNK_BYTES // 5)])
        tracemalloc.start()
        try:
            work(texts)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(10) < 1.1 * measure_peak_memory(3)


def test_removes_passage_spanning_chunk_boundary(spark):
    long_text = " ".join(generate_words(200_000, 1))
    texts = {1: long_text, 2: long_text[CHUNK_BYTES - 150 : CHUNK_BYTES + 150]}
    cleaned = substrings.remove_repeated_passages(make_documents_df(spark, texts))
    remaining_words = {
        doc_id: WORD_PATTERN.findall(text)
        for doc_id, text in rows(cleaned, "doc_id", "text")
    }
    assert (
        remaining_words == remove_duplicate_spans(texts, 35)
        and len(remaining_words[1]) <= 200_000 - 35
    )


def test_shingle_in_multiple_chunks_is_counted_once(spark):
    chapter = " ".join(generate_words(100_000, 2))
    texts = {
        1: "\n".join([chapter] * 4),
        2: chapter.upper(),
        3: "a" + " " * 2 * CHUNK_BYTES + "b",
    }
    clusters = cluster_near_duplicates(make_documents_df(spark, texts))
    columns = "doc_id", "n_shingles", "component_id", "n_links"
    assert rows(clusters, *columns) == brute_force_jaccard_clusters(texts)

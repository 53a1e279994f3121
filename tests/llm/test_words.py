from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from coverlens.llm.corpus import deduplicate_by_key
from coverlens.llm.ragged import iter_chunk_slices
from coverlens.llm.words import LOWERCASE_TABLE, Words, rolling_hashes
from tests.llm.support import WORD_PATTERN, with_conflicting_columns
from tests.support import make_df, rows

TEXTS = st.lists(st.none() | st.text("aAb\0é  \t\n\v\f\r", max_size=30), max_size=6)


def decode_words(words):
    spans = zip(words.starts, words.lengths, strict=True)
    return [
        bytes(words.data[start : start + length]).decode() for start, length in spans
    ]


@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [WORD_PATTERN.findall(text or "") for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert decode_words(words) == [word for doc_words in expected for word in doc_words]


@given(st.lists(st.text("a\0", min_size=1, max_size=26), max_size=40))
def test_hashes_are_equal_only_for_equal_words(words):
    hashes = Words.of(pa.array([" ".join(words)])).hashes().tolist()
    assert (
        len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes, strict=True)))
    )


def test_lowercases_only_ascii_letters():
    assert decode_words(Words.of(pa.array(["ÄbC Z"]), LOWERCASE_TABLE)) == ["Äbc", "z"]


@given(st.lists(st.sampled_from("ab"), min_size=4, max_size=60))
def test_rolling_hash_depends_on_window_content_not_position(words):
    starts = np.arange(len(words) - 3)
    hashes = rolling_hashes(
        Words.of(pa.array([" ".join(words)])).hashes(), starts, starts + 4
    )
    windows = [tuple(words[start : start + 4]) for start in starts]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_chunks_cover_all_texts_without_splitting_any():
    chunks = list(
        iter_chunk_slices(pa.array(["ab", None, "cd", "a long text", "", "e"]), size=4)
    )
    assert [(chunk.start, chunk.stop) for chunk in chunks] == list(
        pairwise([0, 3, 4, 6])
    )


def test_deduplicate_by_key_keeps_one_row_per_id_and_drops_null_ids(spark):
    input_rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (2, None),
        (None, "c"),
        (3, "d"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", input_rows)
    )
    assert deduplicate_by_key(docs_df).columns == docs_df.columns
    assert rows(deduplicate_by_key(docs_df), "doc_id", "text") == [
        (1, "b"),
        (2, None),
        (3, "d"),
    ]

"""Substring deduplication: remove passages that occur more than once in a corpus."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverlens.llm.corpus import (
    deduplicate_by_key,
    apply_edits_and_drop_emptied,
    apply_text_edits,
    join_document_results,
)
from coverlens.llm.parcels import Windows
from coverlens.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    apply_in_chunks,
    from_binary_array,
    parent_indices,
    concat_ranges,
)
from coverlens.llm.repeats import (
    to_routing_keys,
    total_span_length,
    find_repeated_spans,
)
from coverlens.llm.words import Words, mix64, iter_overlapping_chunks, rolling_hashes
from coverlens.session import register_module_by_value
from coverlens.workspace import Scratch, materialize

register_module_by_value(__name__)

WINDOW_WORDS = 35


def find_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return each document's zero-based, half-open word ``spans`` covered by repeated windows.

    A window is ``width`` consecutive words. It is repeated if the same sequence occurs elsewhere in
    ``docs``, including in the same document. Documents with no repeated windows are omitted.
    """
    return _find_passage_spans(deduplicate_by_key(docs), width)


def remove_repeated_passages(
    docs: DataFrame,
    width: int = WINDOW_WORDS,
    *,
    keep_first: bool = False,
    report: bool = True,
) -> DataFrame:
    """Remove every passage found by :func:`find_repeated_passages` from ``text``.

    Words are split on ASCII whitespace and compared exactly. Each passage is removed with its
    trailing whitespace, and all other text is unchanged. With ``keep_first``, the first occurrence
    in the document with the smallest id is retained.

    With ``report``, every document is returned with ``n_words``, ``n_removed`` and
    ``removed_spans``, replacing any existing columns of those names. Otherwise no columns are
    added, and documents that have all their words removed are dropped.

    Null and empty texts are unchanged and have zero words. Rows are deduplicated by ``doc_id``, and
    rows with a null id are dropped. Empty input returns no rows. Long texts are searched in
    overlapping chunks without truncation.
    """
    docs = deduplicate_by_key(docs)
    joined_df = join_document_results(
        docs, _find_passage_spans(docs, width, keep_first)
    )
    edit_col = apply_in_chunks(
        _remove_spans,
        "text string, n_words bigint",
        "string(doc.text)",
        "removed_spans",
    )
    edited_df = (
        joined_df.selectExpr("doc", "coalesce(spans, array()) AS removed_spans")
        .withColumn("cut", edit_col)
        .selectExpr(
            "doc",
            "cut.*",
            "removed_spans",
            f"{total_span_length('removed_spans')} AS n_removed",
        )
    )
    report_cols = "n_words", "n_removed", "removed_spans"
    return (
        apply_text_edits(edited_df, *report_cols)
        if report
        else apply_edits_and_drop_emptied(edited_df)
    )


def _find_passage_spans(
    docs: DataFrame, width: int, keep_first: bool = False
) -> DataFrame:
    if width < 1:
        raise ValueError("A window needs at least one word.")
    with Scratch(docs.sparkSession) as scratch:
        spans_df = find_repeated_spans(
            docs, partial(_iter_windows, width), width, scratch, keep_first
        )
        return materialize(spans_df)


def _iter_windows(
    width: int, doc_ids: np.ndarray, texts: pa.Array
) -> Iterator[Windows]:
    for word_hashes, offsets, start_position in iter_overlapping_chunks(texts, width):
        window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
        starts = concat_ranges(offsets[:-1], window_counts)
        yield Windows(
            keys=rolling_hashes(word_hashes, starts, starts + width),
            routes=to_routing_keys(
                rolling_hashes(mix64(word_hashes), starts, starts + width)
            ),
            doc_ids=np.repeat(doc_ids, window_counts),
            places=concat_ranges(start_position, window_counts).astype(np.int32),
        )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    data, offsets = from_binary_array(texts)
    text_indices = parent_indices(spans.value_lengths().to_numpy())
    start_words, end_words = (
        words.bounds[text_indices] + field.to_numpy()
        for field in spans.flatten().flatten()
    )
    # Word offsets refer to a copy of the data with one padding byte before each text.
    word_starts = np.append(words.starts, len(words.data))
    start_bytes = word_starts[start_words] - text_indices - 1
    end_bytes = np.minimum(
        word_starts[end_words] - text_indices - 1, offsets[text_indices + 1]
    )
    removed_bytes = np.bincount(
        text_indices, end_bytes - start_bytes, len(texts)
    ).astype(np.int64)
    run_lengths = np.diff(
        np.column_stack([start_bytes, end_bytes]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    cleaned_texts = to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(removed_bytes)
    )
    nullable_indices = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return pa.StructArray.from_arrays(
        [cleaned_texts.take(nullable_indices).view(pa.string()), words.counts],
        ["text", "n_words"],
    )

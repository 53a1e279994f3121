"""Detect and collapse periodic runs (tandem repeats) in text.

Every run has a period that is the longest Lyndon word at its position, under either the symbol
order or its reverse (Bannai et al., 2017), so a text of n words has only 2n candidates. Suffix trees
of the text and its reversal extend each candidate to the right and left in constant time. Each
passage that cannot overlap a run is replaced by a single symbol, so tree size scales with the amount
of repetition rather than the text length. Documents are processed within their partitions, without
a shuffle.
"""

from collections.abc import Sequence
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from coverlens.llm.corpus import apply_text_edits
from coverlens.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    apply_in_chunks,
    parent_indices,
    concat_ranges,
)
from coverlens.llm.suffix_trees import EulerTour
from coverlens.llm.words import Words, mix64, rolling_hashes
from coverlens.session import register_module_by_value

register_module_by_value(__name__)

MIN_RUN_WORDS = 12

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "n_words bigint, n_removed bigint, collapsed binary"
)


def collapse_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Collapse each run in ``text`` to its first period; add ``runs``, ``n_words``, ``n_removed``.

    A run is a span of at least ``min_words`` words and two periods in which words one ``period``
    apart are equal. Its period is minimal, and it cannot be extended in either direction. ``runs``
    lists ``start`` (0-based), ``length`` and ``period``, sorted by start and then period. Runs may
    overlap or nest; a word is removed if any run contains it after that run's first period.

    Words are split on ASCII whitespace and compared without normalization. A word is removed along
    with its preceding whitespace, and all other text is preserved. Null and empty texts are
    unchanged and have no runs. Very long texts are searched in full, in time and memory roughly
    linear in the word count. Rows are processed independently, including duplicates and rows
    without an id. The added columns overwrite any of the same name, ``n_chars`` is updated, and
    other columns are passed through. Empty input produces empty output.
    """
    if min_words < 2:
        raise ValueError("A run needs at least two words.")
    result_col = apply_in_chunks(
        partial(_collapse_batch_runs, min_words),
        _RESULT_SCHEMA,
        "binary(string(doc.text))",
    )
    edited = (
        docs.selectExpr("struct(*) AS doc")
        .withColumn("found", result_col)
        .selectExpr(
            "doc", "found.*", "coalesce(string(found.collapsed), doc.text) AS text"
        )
    )
    return apply_text_edits(edited, "runs", "n_words", "n_removed")


def find_periodic_runs(symbols: Sequence[int], min_length: int) -> np.ndarray:
    """Return sorted (start, length, period) rows for the runs in non-negative ``symbols``."""
    n_symbols = len(symbols)
    forward = EulerTour.of(symbols)
    backward = EulerTour.of(symbols[::-1])
    starts = np.tile(np.arange(n_symbols + 1), 2)
    ends = np.array(
        _next_smaller_suffix(forward.ranks) + _next_smaller_suffix(-forward.ranks)
    )
    starts = starts[ends <= n_symbols]
    ends = ends[ends <= n_symbols]
    right = forward.common_extensions(starts, ends)
    left = backward.common_extensions(n_symbols - starts, n_symbols - ends)
    periods = ends - starts
    lengths = left + periods + right
    candidates = np.column_stack([starts - left, periods, lengths])
    return np.unique(
        candidates[lengths >= np.maximum(min_length, 2 * periods)], axis=0
    )[:, [0, 2, 1]]


def _next_smaller_suffix(ranks: np.ndarray) -> list[int]:
    """Return each position's next smaller suffix, which marks the end of its longest Lyndon word."""
    values = ranks.tolist()
    ends = [len(ranks)] * len(ranks)
    stack = []
    for position, rank in enumerate(values):
        while stack and values[stack[-1]] > rank:
            ends[stack.pop()] = position
        stack.append(position)
    return ends


def run_candidate_mask(words: Words, min_words: int) -> np.ndarray:
    """Return a mask of words that could belong to a run. Hash collisions only affect performance.

    A run is fully covered by windows of half of ``min_words`` that occur at least twice within it.
    Candidate windows must therefore repeat within their text, and also within one contiguous span
    of such windows.
    """
    window_size = (min_words + 1) // 2
    window_counts = np.maximum(words.counts - window_size + 1, 0)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    group_ids = parent_indices(window_counts)
    hashes = rolling_hashes(words.hashes(), starts, starts + window_size)
    for _ in "in the text", "in the stretch":
        is_duplicate = pd.Index(hashes + mix64(group_ids.view(np.uint64))).duplicated(
            keep=False
        )
        starts = starts[is_duplicate]
        hashes = hashes[is_duplicate]
        group_ids = (np.diff(starts, prepend=0) > window_size).cumsum()
    return _range_coverage_mask(starts, starts + window_size, len(words.starts))


def _range_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of ``length`` positions, true where any of the half-open ranges covers one."""
    start_counts, end_counts = (
        np.bincount(endpoints, minlength=length + 1) for endpoints in (starts, ends)
    )
    return (start_counts - end_counts).cumsum()[:length] > 0


def _find_runs_in_candidates(
    text: bytes, spans: np.ndarray, candidate_mask: np.ndarray, min_words: int
) -> np.ndarray:
    """Find the runs among the candidate words of a text, given the byte ``spans`` of its words."""
    positions = np.flatnonzero(candidate_mask | np.append(True, candidate_mask[:-1]))
    symbol_ids: dict[bytes | int, int] = {}
    # Key each non-candidate passage by its offset so that it gets a unique symbol.
    symbols = [
        symbol_ids.setdefault(
            text[start:end] if is_candidate else start, len(symbol_ids)
        )
        for start, end, is_candidate in zip(
            *spans[positions].T.tolist(), candidate_mask[positions].tolist()
        )
    ]
    runs = find_periodic_runs(symbols, min_words)
    runs[:, 0] = positions[runs[:, 0]]
    return runs


def _remove_words(text: bytes, spans: np.ndarray, drop_mask: np.ndarray) -> bytes:
    """Remove the masked words and their preceding whitespace. The first word is always kept."""
    boundaries = [0, *spans[np.diff(drop_mask, append=False), 1].tolist(), len(text)]
    return b"".join(text[start:end] for start, end in batched(boundaries, 2))


def _collapse_batch_runs(min_words: int, texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    runs = [np.zeros((0, len(_RUN_FIELDS)), np.int64)] * len(texts)
    collapsed = [None] * len(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    candidate_mask = run_candidate_mask(words, min_words)
    for row in np.unique(parent_indices(words.counts)[candidate_mask]):
        text = texts[row].as_py()
        word_slice = slice(*words.bounds[row : row + 2])
        offsets = (
            words.starts[word_slice]
            - words.starts[word_slice.start]
            + len(text)
            - len(text.lstrip())
        )
        spans = np.column_stack([offsets, offsets + words.lengths[word_slice]])
        runs[row] = _find_runs_in_candidates(
            text, spans, candidate_mask[word_slice], min_words
        )
        if len(runs[row]):
            starts, lengths, periods = runs[row].T
            drop_mask = _range_coverage_mask(
                starts + periods, starts + lengths, len(spans)
            )
            collapsed[row], removed_counts[row] = (
                _remove_words(text, spans, drop_mask),
                drop_mask.sum(),
            )
    run_structs = pa.StructArray.from_arrays(list(np.concatenate(runs).T), _RUN_FIELDS)
    columns = {
        "runs": to_list_array(run_structs, lengths_to_offsets(list(map(len, runs)))),
        "n_words": words.counts,
        "n_removed": removed_counts,
        "collapsed": pa.array(collapsed, pa.binary()),
    }
    return pa.record_batch(columns).to_struct_array()

"""Build word shingle sets for comparing documents by Jaccard similarity."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.llm.corpus import join_document_results
from coverlens.llm.parcels import Windows
from coverlens.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    apply_in_chunks,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from coverlens.llm.repeats import (
    to_routing_keys,
    total_span_length,
    find_repeated_spans,
)
from coverlens.llm.words import (
    LOWERCASE_TABLE,
    WordChunk,
    iter_overlapping_chunks,
    rolling_hashes,
)
from coverlens.session import register_module_by_value
from coverlens.workspace import Scratch

register_module_by_value(__name__)

_SHINGLE_SET_SCHEMA = "n_shingles bigint, digest binary, shingles array<bigint>"


@dataclass(frozen=True)
class JaccardConfig:
    """Shingle size in words, and the minimum Jaccard similarity in percent for a match."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must be from 1 to 100."
            )


def build_shingle_sets(
    texts: DataFrame, rule: JaccardConfig, scratch: Scratch
) -> DataFrame:
    """Return ``n_shingles`` per document, plus ``shingles`` and ``digest`` for match candidates.

    A document is a candidate only if enough of its shingles occur in other documents.
    """
    spans_df = find_repeated_spans(
        texts, partial(_iter_shingle_windows, rule.shingle_words), 1, scratch
    )
    shared_counts_df = spans_df.selectExpr(
        "doc_id", f"{total_span_length('spans')} AS shared"
    )
    shingle_set_col = apply_in_chunks(
        partial(_build_shingle_structs, rule),
        _SHINGLE_SET_SCHEMA,
        "string(doc.text)",
        "coalesce(shared, 0)",
    )
    return scratch.table(
        join_document_results(texts, shared_counts_df)
        .select(F.expr("bigint(doc_id) AS doc_id"), shingle_set_col.alias("set"))
        .select("doc_id", "set.*")
    )


def _hash_shingles(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    parts = [
        _hash_chunk_shingles(width, chunk)
        for chunk in iter_overlapping_chunks(texts, width, LOWERCASE_TABLE)
    ]
    if len(parts) == 1:
        return parts[0]
    hashes = np.concatenate([chunk_hashes for chunk_hashes, _ in parts])
    hashes.sort()
    hashes = hashes[run_start_mask(hashes)]
    return hashes, np.array([0, len(hashes)])


def _hash_chunk_shingles(width: int, chunk: WordChunk) -> tuple[np.ndarray, np.ndarray]:
    word_counts = np.diff(chunk.bounds)
    widths = np.minimum(word_counts, width)
    shingle_counts = np.where(widths > 0, word_counts - widths + 1, 0)
    starts = concat_ranges(chunk.bounds[:-1], shingle_counts)
    offsets = lengths_to_offsets(shingle_counts)
    hashes = rolling_hashes(
        chunk.hashes, starts, starts + np.repeat(widths, shingle_counts)
    )
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes) | run_start_mask(
        parent_indices(shingle_counts)
    )
    return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def _iter_shingle_windows(
    width: int, doc_ids: np.ndarray, texts: pa.Array
) -> Iterator[Windows]:
    hashes, offsets = _hash_shingles(width, texts)
    shingle_counts = np.diff(offsets)
    positions = concat_ranges(0, shingle_counts).astype(np.int32)
    yield Windows(
        hashes, to_routing_keys(hashes), np.repeat(doc_ids, shingle_counts), positions
    )


def _build_shingle_structs(
    rule: JaccardConfig, texts: pa.Array, shared: pa.Array
) -> pa.Array:
    hashes, offsets = _hash_shingles(rule.shingle_words, texts)
    shingle_counts = np.diff(offsets)
    candidate_mask = (shingle_counts > 0) & (
        100 * shared.to_numpy() >= rule.percent * shingle_counts
    )
    digests = [
        blake2b(hashes[start:end], digest_size=16).digest() if is_candidate else None
        for is_candidate, (start, end) in zip(
            candidate_mask, pairwise(offsets), strict=True
        )
    ]
    candidate_shingles = to_list_array(
        hashes[np.repeat(candidate_mask, shingle_counts)].view(np.int64),
        lengths_to_offsets(shingle_counts * candidate_mask),
    )
    columns = {
        "n_shingles": shingle_counts,
        "digest": pa.array(digests, pa.binary()),
        "shingles": candidate_shingles,
    }
    return pa.record_batch(columns).to_struct_array()

"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into as many full-length sequences as possible, and the remainder by the
binary representation of its length: 5,000 tokens become 2,048 + 2,048 + 512 + 256 + 128 + 8.
Sequences of equal length form a bucket, from which batches are sampled. No padding is used, and no
sequence crosses a document boundary.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from coverlens.llm.byte_pairs import BytePairEncoder
from coverlens.llm.corpus import deduplicate_by_key
from coverlens.llm.memory import BATCH_BYTES_KEY, with_memory_release
from coverlens.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    iter_chunk_slices,
)
from coverlens.llm.vocabularies import TEXT_BATCH_BYTES
from coverlens.operators.joins import lookup_join
from coverlens.session import configured, register_module_by_value
from coverlens.workspace import materialize

register_module_by_value(__name__)

_PIECE_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, bucket int, place bigint, ids binary"
_PIECES_PER_BATCH = 2048


def pack_documents(
    docs: DataFrame, tokenizer_file: str | Path, max_length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into sequences of up to ``max_length``.

    Returns one row per sequence: ``sequence_id``, ``bucket`` (log2 of its ``length``), ``doc_id``,
    ``start`` (offset in the document), ``doc_tokens``, and ``ids`` as little-endian uint32 values.
    Sequence ids are contiguous from 0, ordered by bucket and then by input order, so a batch is a
    range of ids. The token data is never sorted.

    A null or empty text produces only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Rows
    with a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and extra columns
    are ignored. Empty input produces empty output. Long texts are encoded without truncation.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The length of a full sequence must be a power of two.")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    tokenized = (
        deduplicate_by_key(docs)
        .selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(string(text)) AS text")
        .mapInArrow(
            with_memory_release(
                partial(_tokenize_and_split, tokenizer, max_length, end_id)
            ),
            _PIECE_SCHEMA,
        )
        .selectExpr("*", "spark_partition_id() AS task")
    )
    with configured(docs.sparkSession, {BATCH_BYTES_KEY: str(TEXT_BATCH_BYTES // 2)}):
        sequences = materialize(tokenized)
    tokenizer.destroy()
    counts = materialize(sequences.groupBy("bucket", "task").count())
    return lookup_join(
        sequences, _sequence_id_offsets(counts), ["bucket", "task"], key_counts=counts
    ).selectExpr(
        "first_id + place AS sequence_id",
        "bucket",
        "shiftleft(1L, bucket) AS length",
        "doc_id",
        "start",
        "doc_tokens",
        "ids",
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet partitioned by length, for loaders that sample by bucket."""
    sequences.write.partitionBy("length").parquet(path)


def _sequence_id_offsets(counts: DataFrame) -> DataFrame:
    """Return the first sequence id for each (bucket, task) pair."""
    sizes = dict(counts.groupBy("bucket").sum("count").collect())
    offsets = lengths_to_offsets(
        [sizes.get(bucket, 0) for bucket in range(max(sizes, default=0))]
    )
    task_offset = "sum(count) OVER (PARTITION BY bucket ORDER BY task) - count"
    first_id = f"array({', '.join(f'{offset}L' for offset in offsets)})[bucket] + {task_offset}"
    return materialize(counts.selectExpr("bucket", "task", f"{first_id} AS first_id"))


def _tokenize_and_split(
    tokenizer: Broadcast,
    max_length: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = BytePairEncoder(tokenizer.value)
    bucket_counts = np.zeros(max_length.bit_length(), np.int64)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], TEXT_BATCH_BYTES):
            ids, doc_offsets = encoder.encode(batch["text"][chunk])
            ids = np.insert(ids, doc_offsets[1:], end_id).astype("<i4", copy=False)
            doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
            doc_indices, buckets = _decompose_lengths(doc_lengths, max_length)
            sequence_offsets = lengths_to_offsets(1 << buckets)
            columns = {
                "doc_id": batch["doc_id"][chunk].take(doc_indices),
                "start": sequence_offsets[:-1]
                - lengths_to_offsets(doc_lengths)[doc_indices],
                "doc_tokens": doc_lengths[doc_indices],
                "bucket": buckets.astype(np.int32),
                "place": _assign_bucket_slots(buckets, bucket_counts),
                "ids": to_binary_array(ids, sequence_offsets),
            }
            yield from pa.table(columns).to_batches(_PIECES_PER_BATCH)


def _decompose_lengths(
    lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's document index and bucket, longest first within each document."""
    buckets = np.arange(max_length.bit_length())[::-1]
    counts = lengths[:, None] >> buckets
    counts[:, 1:] &= 1
    return parent_indices(counts.sum(axis=1)), np.repeat(
        np.tile(buckets, len(lengths)), counts.ravel()
    )


def _assign_bucket_slots(buckets: np.ndarray, bucket_counts: np.ndarray) -> np.ndarray:
    """Assign each sequence the next slot in its bucket, updating ``bucket_counts`` in place."""
    slots = np.zeros(len(buckets), np.int64)
    for bucket, count in enumerate(np.bincount(buckets)):
        slots[buckets == bucket] = bucket_counts[bucket] + np.arange(count)
        bucket_counts[bucket] += count
    return slots

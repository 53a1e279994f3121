"""Find word windows that occur more than once in a corpus.

One shuffle co-locates identical windows, and a second regroups the duplicates by document. Each
task deduplicates its batches of windows before the shuffle, so even a passage that makes up a
third of the corpus does not skew any bucket.

If a window's routing key is independent of its hash key, collisions matter only within a bucket.
They affect about one window in 10^13, regardless of corpus size.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from coverlens.llm.memory import SMALL_BATCH_CONF, with_memory_release
from coverlens.llm.parcels import (
    PAYLOAD_SCHEMA,
    BucketPartitioner,
    Windows,
    coalesce_windows,
)
from coverlens.llm.ragged import to_list_array, run_start_mask, iter_chunk_slices
from coverlens.session import (
    configured,
    register_module_by_value,
    get_shuffle_partitions,
)
from coverlens.workspace import Scratch

register_module_by_value(__name__)

TEXT_BYTES_PER_BUCKET = 8 << 20
BUCKETS_PER_TASK = 32

_SPANS_SCHEMA = "doc_id bigint, spans array<struct<start: int, end: int>>"
_SPARK_CONF = {
    **SMALL_BATCH_CONF,
    # Map-side deduplication depends on row order. If a retried task produces different output, the
    # checksum makes Spark rerun the whole downstream stage instead of mixing the two attempts.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

WindowExtractor = Callable[[np.ndarray, pa.Array], Iterator[Windows]]


def find_repeated_spans(
    docs: DataFrame,
    windows_of: WindowExtractor,
    width: int,
    scratch: Scratch,
    keep_first: bool = False,
) -> DataFrame:
    """Return the maximal ``spans`` covered by repeated windows, for each document that has any.

    ``windows_of`` extracts windows from ids and texts. A window covers ``width`` positions from its
    start; spans are half-open and ascending. ``docs`` must have one row per ``doc_id``. With
    ``keep_first``, a window's first occurrence, by id and then position, is not reported.
    """
    spark = docs.sparkSession
    texts = docs.selectExpr("bigint(doc_id) doc_id", "string(text) text")
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    min_buckets = total_bytes // TEXT_BYTES_PER_BUCKET + 1
    num_tasks = max(ceil(min_buckets / BUCKETS_PER_TASK), get_shuffle_partitions(spark))
    buckets = BucketPartitioner(ceil(min_buckets / num_tasks) * num_tasks, num_tasks)
    windows_df = texts.mapInArrow(
        with_memory_release(partial(_map_windows, windows_of, buckets, keep_first)),
        PAYLOAD_SCHEMA,
    )
    duplicates_df = buckets.apply(
        windows_df,
        partial(_find_bucket_duplicates, buckets, keep_first),
        PAYLOAD_SCHEMA,
    )
    with configured(spark, _SPARK_CONF):
        return scratch.table(
            buckets.apply(
                duplicates_df, partial(_merge_windows_into_spans, width), _SPANS_SCHEMA
            )
        )


def total_span_length(spans: str) -> str:
    """Return a SQL expression that sums the span lengths in the array column ``spans``."""
    return f"aggregate({spans}, 0L, (sum, span) -> sum + span.end - span.start)"


def to_routing_keys(hashes: np.ndarray) -> np.ndarray:
    """Derive window routing keys from the high bits of 64-bit hashes."""
    return (hashes >> 33).astype(np.int32)


def _map_windows(
    windows_of: WindowExtractor,
    buckets: BucketPartitioner,
    keep_first: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash a partition's windows and resolve local duplicates before the shuffle."""
    hashed_windows = (
        windows
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
        for windows in windows_of(
            batch["doc_id"][chunk_slice].to_numpy(), batch["text"][chunk_slice]
        )
    )
    for windows in coalesce_windows(hashed_windows):
        for part in _fold(windows, keep_first):
            yield from buckets.parcels(part)


def _find_bucket_duplicates(
    buckets: BucketPartitioner, keep_first: bool, parts: Iterator[Windows]
) -> Iterator[pa.RecordBatch]:
    """Find duplicates in one bucket, keeping little more than its distinct windows in memory."""
    distinct = None
    for windows in coalesce_windows(parts):
        if windows.keys is not None:
            combined = Windows.together([distinct, windows]) if distinct else windows
            windows, distinct = _fold(combined, keep_first)
        yield from buckets.parcels(windows)


def _fold(windows: Windows, keep_first: bool) -> tuple[Windows, Windows]:
    """Return newly found duplicates, routed by document, and one representative window per key.

    A representative that was already reported gets a negative position so it is not reported again.
    With ``keep_first``, the representative is the earliest occurrence, and it is reported only if
    an even earlier one is found.
    """
    duplicate_indices = np.flatnonzero(pd.Series(windows.keys).duplicated(keep=False))
    if keep_first:
        duplicate_indices = duplicate_indices[
            np.lexsort(
                (windows.places[duplicate_indices], windows.doc_ids[duplicate_indices])
            )
        ]
    is_first = np.ones(len(windows.keys), bool)
    is_first[duplicate_indices] = ~pd.Series(
        windows.keys[duplicate_indices]
    ).duplicated()
    is_new = (
        ~is_first[duplicate_indices]
        if keep_first
        else windows.places[duplicate_indices] >= 0
    )
    _, _, doc_ids, positions = windows.take(duplicate_indices[is_new])
    if not keep_first:
        windows.places[duplicate_indices] = -1
    duplicates = Windows(
        None, to_routing_keys(pd.util.hash_array(doc_ids)), doc_ids, positions
    )
    return duplicates, windows.take(is_first)


def _merge_windows_into_spans(
    width: int, parts: Iterator[Windows]
) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent repeated windows into spans for each document in a bucket."""
    windows = Windows.together(list(parts))
    _, _, doc_ids, positions = windows.take(
        np.lexsort((windows.places, windows.doc_ids))
    )
    is_span_start = run_start_mask(doc_ids)
    is_span_start[1:] |= np.diff(positions) > width
    is_span_end = np.roll(is_span_start, -1)
    spans = pa.StructArray.from_arrays(
        [positions[is_span_start], positions[is_span_end] + width], ["start", "end"]
    )
    doc_starts = np.flatnonzero(run_start_mask(doc_ids[is_span_start]))
    yield pa.record_batch(
        {
            "doc_id": doc_ids[is_span_start][doc_starts],
            "spans": to_list_array(spans, np.append(doc_starts, len(spans))),
        }
    )

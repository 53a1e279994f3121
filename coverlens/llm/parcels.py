"""Shuffling windows of words in bulk.

A corpus has about as many windows as words, and a shuffle row for each would be several times the
size of the text. So they travel in *parcels*: one row holds what a task has for one bucket, at
about nine bytes a window. A bucket has a bounded size, so their number follows the corpus. Beyond
``MOST_ADDRESSES`` of them parcels would get too small, and they go in two steps instead: to a
group of buckets first, and from there to the bucket.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import ceil, sqrt
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from coverlens.llm.memory import with_memory_release
from coverlens.llm.ragged import run_start_mask
from coverlens.session import register_module_by_value

register_module_by_value(__name__)

PAYLOAD_SCHEMA = (
    "bucket int, size int, keys binary, routes binary, doc_ids binary, places binary"
)
WINDOWS_AT_ONCE = 1 << 20
MOST_ADDRESSES = 4096

_FIELD_DTYPES = {"routes": np.int32, "doc_ids": np.int64, "places": np.int32}


class Windows(NamedTuple):
    """Windows by their hash, if it is still needed, and their document and place in it.

    ``routes`` are non-negative 32-bit numbers that decide their buckets.
    """

    keys: np.ndarray | None
    routes: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray

    @classmethod
    def together(cls, parts: Sequence[Self]) -> Self:
        """Several lots of windows, all with keys or all without, as one."""
        columns = zip(*parts, strict=True)
        return cls(
            *(
                None if column[0] is None else np.concatenate(column)
                for column in columns
            )
        )

    def take(self, chosen: np.ndarray) -> Self:
        """Some of the windows."""
        return type(self)(
            *(None if column is None else column[chosen] for column in self)
        )


def coalesce_windows(parts: Iterable[Windows]) -> Iterator[Windows]:
    """Put small lots together to large ones, keeping those with keys apart from those without."""
    held = {True: [], False: []}
    sizes = {True: 0, False: 0}
    for windows in parts:
        kind = windows.keys is None
        held[kind].append(windows)
        sizes[kind] += len(windows.places)
        if sizes[kind] >= WINDOWS_AT_ONCE:
            yield Windows.together(held[kind])
            held[kind], sizes[kind] = [], 0
    yield from map(Windows.together, filter(None, held.values()))


@dataclass(frozen=True)
class BucketPartitioner:
    """So many buckets, of which each of the ``tasks`` handles its share one after the other."""

    count: int
    tasks: int

    def parcels(self, windows: Windows) -> Iterator[pa.RecordBatch]:
        """Inside a task: the rows that carry windows towards their buckets."""
        routes = windows.routes % self.count
        group = self._group
        addresses = routes - routes % group + TaskContext.get().partitionId() % group
        return _serialize_windows(windows._replace(routes=routes), addresses)

    def apply(
        self,
        parcels: DataFrame,
        work: Callable[[Iterator[Windows]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Shuffle parcels, and run ``work`` on the windows of each bucket."""
        if self._group > 1:
            parcels = self._at_addresses(parcels, _repack_by_route, PAYLOAD_SCHEMA)
        return self._at_addresses(parcels, work, schema)

    @property
    def _group(self) -> int:
        return 1 if self.count <= MOST_ADDRESSES else ceil(sqrt(self.count))

    def _at_addresses(
        self, parcels: DataFrame, work: Callable, schema: str
    ) -> DataFrame:
        def each_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for _, own in groupby(rows, itemgetter("bucket")):
                yield from work(map(_deserialize_windows, own))

        dealt = parcels.repartitionById(self.tasks, "bucket").sortWithinPartitions(
            "bucket"
        )
        return dealt.mapInArrow(with_memory_release(each_bucket), schema)


def _repack_by_route(parts: Iterator[Windows]) -> Iterator[pa.RecordBatch]:
    for windows in coalesce_windows(parts):
        yield from _serialize_windows(windows, windows.routes)


def _serialize_windows(
    windows: Windows, addresses: np.ndarray
) -> Iterator[pa.RecordBatch]:
    if not len(addresses):
        return
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max())), kind="stable"
    )
    cuts = np.flatnonzero(run_start_mask(addresses[order]))
    parts = [windows.take(chosen) for chosen in np.split(order, cuts[1:])]
    keys = [None if part.keys is None else part.keys.tobytes() for part in parts]
    yield pa.record_batch(
        {
            "bucket": addresses[order[cuts]].astype(np.int32),
            "size": pa.array([len(part.places) for part in parts], pa.int32()),
            "keys": pa.array(keys, pa.binary()),
            **{
                name: [
                    _delta_compress(getattr(p, name), _FIELD_DTYPES[name])
                    for p in parts
                ]
                for name in _FIELD_DTYPES
            },
        }
    )


def _deserialize_windows(parcel: dict) -> Windows:
    numbers = (
        _delta_decompress(parcel[name], parcel["size"], kind)
        for name, kind in _FIELD_DTYPES.items()
    )
    return Windows(
        parcel["keys"] and np.frombuffer(parcel["keys"], np.uint64), *numbers
    )


def _delta_compress(numbers: np.ndarray, kind: type) -> bytes:
    """Nearly ascending numbers as their differences, compressed byte position by byte position."""
    steps = np.ediff1d(numbers, to_begin=numbers[0]).astype(kind, copy=False)
    planes = steps.view(np.uint8).reshape(len(steps), -1).T.tobytes()
    return pa.compress(planes, "zstd", asbytes=True)


def _delta_decompress(squeezed: bytes, size: int, kind: type) -> np.ndarray:
    planes = pa.decompress(squeezed, size * np.dtype(kind).itemsize, "zstd")
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(-1, size)
        .T.copy()
        .view(kind)
        .cumsum(dtype=kind)
    )

"""Vectorised word splitting and hashing on raw UTF-8 bytes."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from coverlens.llm.ragged import (
    CHUNK_BYTES,
    lengths_to_offsets,
    from_binary_array,
    parent_indices,
    concat_ranges,
)
from coverlens.session import register_module_by_value

register_module_by_value(__name__)

SPACE = 0x20

# Byte translation tables. Any byte mapped to a space is a word delimiter.
CASE_SENSITIVE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()

_END_OF_WORD = re.compile(rb"\s|\Z")

# The odd constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_INVERSE_GOLDEN = np.uint64(pow(int(_GOLDEN), -1, 1 << 64))
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def packed(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack up to eight bytes from each start into a uint64; ``data`` must end in seven padding bytes."""
    strided_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return strided_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]


def rolling_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the Rabin-Karp polynomial hash, modulo 2^64, of each window ``symbols[start:end]``.

    Each hash is the difference of two prefix sums, rescaled to the window's start, so the cost is
    independent of the window width.
    """
    inverse_powers = np.full(len(symbols), _INVERSE_GOLDEN).cumprod()
    powers = np.full(len(symbols), _GOLDEN).cumprod()
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * inverse_powers, out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * powers[starts]


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = CASE_SENSITIVE_TABLE
    ) -> Self:
        """Split texts on whitespace; a null text has no words."""
        raw, text_offsets = from_binary_array(texts)
        padded = np.insert(raw, text_offsets[:-1], SPACE).tobytes() + b" " * 8
        data = np.frombuffer(padded.translate(translation_table), np.uint8)
        edges = np.flatnonzero(np.diff(data != SPACE)) + 1
        starts, ends = edges[0::2].copy(), edges[1::2]
        bounds = starts.searchsorted(text_offsets + np.arange(len(text_offsets)))
        return cls(data, starts, ends - starts, bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        sums = mix64(packed(self.data, self.starts, self.lengths))
        long_words = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = long_words[parent_indices(extra_blocks)]
        offsets = 8 * concat_ranges(1, extra_blocks)
        blocks = packed(
            self.data,
            self.starts[word_indices] + offsets,
            self.lengths[word_indices] - offsets,
        )
        block_hashes = mix64(blocks + offsets.view(np.uint64) * _GOLDEN)
        sums[long_words] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_blocks)[:-1]
        )
        return mix64(sums + self.lengths.view(np.uint64))


def split_text_chunks(
    text: bytes | np.ndarray, size: int = CHUNK_BYTES
) -> Iterator[bytes]:
    """Split a text into chunks, ending each at the first whitespace after ``size`` bytes."""
    start = 0
    while start < len(text):
        end = _END_OF_WORD.search(text, start + size).end()
        yield bytes(text[start:end])
        start = end


class WordChunk(NamedTuple):
    """Word hashes with per-text offsets, starting at word index ``first`` of each text."""

    hashes: np.ndarray
    bounds: np.ndarray
    first: int = 0


def iter_overlapping_chunks(
    texts: pa.Array,
    width: int,
    translation_table: bytes = CASE_SENSITIVE_TABLE,
    size: int = CHUNK_BYTES,
) -> Iterator[WordChunk]:
    """Yield chunks of word hashes so that each window of ``width`` words is in exactly one chunk.

    A batch of several texts yields one chunk. A single text is processed about ``size`` bytes at a
    time to bound temporary memory. If it is shorter than one window, it also yields one chunk.
    """
    if len(texts) != 1:
        words = Words.of(texts, translation_table)
        yield WordChunk(words.hashes(), words.bounds)
        return
    hashes, word_offset = np.zeros(0, np.uint64), 0
    for chunk in split_text_chunks(from_binary_array(texts)[0], size):
        hashes = np.append(
            hashes, Words.of(pa.array([chunk]), translation_table).hashes()
        )
        if (num_windows := len(hashes) - width + 1) > 0:
            yield WordChunk(hashes, np.array([0, len(hashes)]), word_offset)
            hashes = hashes[num_windows:]
            word_offset = word_offset + num_windows
    if not word_offset:
        yield WordChunk(hashes, np.array([0, len(hashes)]))

"""Shared tokenizer helpers for locating vocabulary files and encoding each distinct word once."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from coverlens.llm.ragged import to_binary_array
from coverlens.session import register_module_by_value

register_module_by_value(__name__)

# Words are deduplicated within batches of this size. Larger batches find more duplicates but use
# more memory: about six times the text size.
TEXT_BATCH_BYTES = 36 << 20


def resolve_vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise LookupError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return Path(folder, name)


def encode_by_distinct_words(
    data: np.ndarray,
    offsets: np.ndarray,
    word_starts: np.ndarray,
    encode: Callable[[pa.Array], pa.ListArray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and per-text offsets for ``data``, encoding each distinct word once.

    A word starts at the beginning of each text and at each byte flagged in ``word_starts``.
    ``encode`` maps a binary array of distinct words to their token ids.
    """
    if not len(data):
        return np.zeros(0, np.int32), offsets
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(word_starts)] = word_starts
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    del is_boundary, word_starts
    words = to_binary_array(data, word_offsets).dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return (
        ids.values.to_numpy(),
        ids.offsets.to_numpy()[word_offsets.searchsorted(offsets.astype(np.int32))],
    )

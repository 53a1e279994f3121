"""Tokenization with a ``tokenizers`` file, encoding each distinct word in a batch only once."""

import json
from array import array
from codecs import charmap_decode
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from coverlens.llm.ragged import to_list_array, from_binary_array, iter_chunk_slices
from coverlens.llm.vocabularies import encode_by_distinct_words
from coverlens.session import register_module_by_value

register_module_by_value(__name__)

_CONTROL_WHITE_SPACE = b"\t\n\v\f\r"
# Leading bytes of possible whitespace characters, other than space and the control codes above.
_MAYBE_WHITE_SPACE = b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
_PUNCTUATION = b'.,;:!?)"'
# UTF-8 continuation bytes of the accented Latin-1 letters, which all have the leading byte 0xC3.
_ACCENTED_TRAILING_BYTES = bytes(
    chr(code).encode()[1] for code in range(0xC0, 0x100) if chr(code).isalpha()
)
# A word the pre-tokenizer would not split, using characters that are letters in every Unicode version.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ȟΑ-ΡΣ-ωА-я]+$"

# A byte-level model maps bytes that are unprintable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE = [
    value for value in range(256) if value == 0x20 or not chr(value).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(value) if value in _UNPRINTABLE else value)
    for value in range(256)
)


class BytePairEncoder:
    """Produces the same token ids as tokenizing whole texts, without adding special tokens.

    A byte-level BPE pre-tokenizes its input into words before merging, so texts can be split at
    any guaranteed word boundary. Other tokenizer types receive whole texts.
    """

    def __init__(self, description: str) -> None:
        self._tokenizer = Tokenizer.from_str(description)
        config = json.loads(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_at_words(config)
        self._special = [token["content"].encode() for token in config["added_tokens"]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. A null text has no tokens."""
        data, offsets = from_binary_array(texts)
        starts = (
            self._word_starts(data, offsets) if self._by_words else np.zeros(0, bool)
        )
        return encode_by_distinct_words(data, offsets, starts, self._encode_words)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points.

        These are the last whitespace before a word, a word after a tab or line break, and
        punctuation after a word.
        """
        ambiguous = (
            b" "
            + _CONTROL_WHITE_SPACE
            + _MAYBE_WHITE_SPACE
            + bytes(token[0] for token in self._special)
        )
        starts = _byte_mask(data, b" " + _CONTROL_WHITE_SPACE)
        starts[:-1] &= ~_byte_mask(data[1:], ambiguous)
        starts[offsets[offsets > 0] - 1] = False
        starts[1:] |= starts[:-1] & _byte_mask(data[:-1], _CONTROL_WHITE_SPACE)
        punctuation = _PUNCTUATION.translate(None, b"".join(self._special))
        punct_idx = np.flatnonzero(_byte_mask(data[2:], punctuation)) + 2
        accented = (data[punct_idx - 2] == 0xC3) & _byte_mask(
            data[punct_idx - 1], _ACCENTED_TRAILING_BYTES
        )
        starts[
            punct_idx[
                accented | _byte_mask(data[punct_idx - 1], ascii_letters.encode())
            ]
        ] = True
        return starts

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids = array("i")
        offsets = array("i", [0])
        tokenize = self._tokenizer.model.tokenize
        for chunk in iter_chunk_slices(words):
            single_word_mask = pc.match_substring_regex(
                words[chunk].cast(pa.string()), _SINGLE_WORD_PATTERN
            )
            for word, is_single_word in zip(
                words[chunk].to_numpy(False), single_word_mask.to_numpy(False)
            ):
                if is_single_word and self._by_words:
                    tokens = tokenize(charmap_decode(word, None, _BYTE_TO_UNICODE)[0])
                    ids.fromlist([token.id for token in tokens])
                else:
                    ids.extend(
                        self._tokenizer.encode(
                            word.decode(), add_special_tokens=False
                        ).ids
                    )
                offsets.append(len(ids))
        return to_list_array(np.asarray(ids), np.asarray(offsets))


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    incompatible_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        config["model"].get("dropout"),
        *(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        ),
        *(token["content"].split() != [token["content"]] for token in added_tokens),
    )
    return pre_tokenizer.get("type") == "ByteLevel" and not any(incompatible_options)


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    table = bytes(value in byte_values for value in range(256))
    return np.frombuffer(bytearray(data).translate(table), bool)

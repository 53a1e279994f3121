"""Encode texts and decode token ids with a SentencePiece model.

The ``sentencepiece`` package loads the model and normalises texts. :mod:`coverlens.llm.viterbi`
segments the distinct words of each batch, producing the same token ids as the package.
"""

from array import array
from collections.abc import Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from coverlens.functions.sql import quoted
from coverlens.llm.ragged import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
    iter_chunk_slices,
)
from coverlens.llm.viterbi import merge_step, segment_sorted, unigram_step
from coverlens.llm.vocabularies import TEXT_BATCH_BYTES, encode_by_distinct_words
from coverlens.session import register_module_by_value

register_module_by_value(__name__)

# SentencePiece replaces spaces with this marker and prepends one to the text.
WORD_BOUNDARY_MARKER = "▁"
_DECODE_BATCH_ROWS = 256


def encode_texts(
    docs: DataFrame, model_file: str | Path, *, verify: bool = False
) -> DataFrame:
    """Tokenise ``text`` into an ``ids`` column, replacing any existing column of that name.

    Null text produces null ids, and empty text produces an empty array. Out-of-vocabulary
    characters use byte fallback if the model supports it, and the unknown id otherwise. Rows are
    encoded independently, with no deduplication or shuffle. With ``verify``, the same task decodes
    the ids and adds ``round_trip``, indicating whether the result matches the original text. Long
    texts are encoded into a single array without truncation.
    """
    model = _broadcast_model(docs, model_file)
    output_fields = {"ids": "array<int>"} | (
        {"round_trip": "boolean"} if verify else {}
    )

    @F.arrow_udf(", ".join(map(" ".join, output_fields.items())))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = SentencePieceCodec(model.value)
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts, TEXT_BATCH_BYTES // 2):
                columns = {"ids": codec.encode(texts[chunk_slice])}
                if verify:
                    matches_input = pc.equal(
                        codec.decode(columns["ids"]), texts[chunk_slice]
                    )
                    columns["round_trip"] = matches_input.fill_null(True)
                yield pa.record_batch(columns).to_struct_array()

    encoded_df = docs.select(
        F.struct("*").alias("doc"), encode(F.expr("string(text)")).alias("new")
    )
    passthrough_cols = (
        f"doc.{quoted(name)}"
        for name in docs.columns
        if name.lower() not in output_fields
    )
    return encoded_df.select(*passthrough_cols, "new.*")


def decode_ids(
    encoded_df: DataFrame, model_file: str | Path, output_col: str = "text"
) -> DataFrame:
    """Decode ``ids`` into ``output_col``, replacing any existing column of that name.

    A null array produces null text. Control ids are skipped, null or out-of-range ids are treated
    as the unknown id, and invalid UTF-8 bytes become U+FFFD. Round trips are lossless except for
    the model's normalisation and U+2581, which decodes to a space.
    """
    model = _broadcast_model(encoded_df, model_file)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(SentencePieceCodec(model.value).decode, batches)

    return encoded_df.withColumn(output_col, F.arrow_udf(decode, "string")("ids"))


def _broadcast_model(df: DataFrame, model_file: str | Path) -> Broadcast:
    model = Path(model_file).read_bytes()
    if any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
        for piece in SentencePieceCodec(model).scores
    ):
        raise ValueError(
            "The model has pieces that span words, so words cannot be encoded alone."
        )
    return df.sparkSession.sparkContext.broadcast(model)


class SentencePieceCodec:
    """Encode and decode Arrow columns with a unigram or BPE model without user-defined symbols."""

    def __init__(self, model: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self.scores = {}
        self._ids = {}
        self._byte_ids = {}
        surfaces = []
        for token_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(token_id):
                self._byte_ids[int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                self.scores[piece], self._ids[piece] = (
                    processor.get_score(token_id),
                    token_id,
                )
                surfaces.append(piece.encode())
        self._surfaces = pa.array(surfaces, pa.binary())
        self._prefix = processor.normalize("a").removesuffix("a")
        self._step = unigram_step if _is_unigram(processor) else merge_step

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        raw = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        normalized = (self._processor.normalize(text) or b"" for text in raw)
        data, offsets = from_binary_array(pa.array(normalized, pa.large_binary()))
        ids = encode_by_distinct_words(
            data, offsets, _word_starts(data), self._encode_words
        )
        return _propagate_nulls(to_list_array(*ids), texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids into text."""
        starts = range(0, len(ids), _DECODE_BATCH_ROWS)
        parts = [
            self._decode_slab(ids.slice(start, _DECODE_BATCH_ROWS)) for start in starts
        ]
        return _propagate_nulls(pa.concat_arrays(parts), ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words)
        sorted_words = words.take(order).cast(pa.string())
        word_iter = (
            word
            for chunk_slice in iter_chunk_slices(sorted_words)
            for word in sorted_words[chunk_slice].to_pylist()
        )
        ids = array("i")
        offsets = array("i", [0])
        piece_to_ids = cache(self._ids_of)
        for pieces in segment_sorted(word_iter, self.scores, self._step(self.scores)):
            for piece in (
                pieces if self._byte_ids else self._without_unknown_runs(pieces)
            ):
                ids += piece_to_ids(piece)
            offsets.append(len(ids))
        return to_list_array(np.asarray(ids), np.asarray(offsets)).take(
            np.argsort(order)
        )

    def _ids_of(self, piece: str) -> array:
        if piece in self._ids or not self._byte_ids:
            return array("i", [self._ids.get(piece, self._processor.unk_id())])
        return array("i", [self._byte_ids[value] for value in piece.encode()])

    def _without_unknown_runs(self, pieces: list[str]) -> list[str]:
        in_vocab = [True, *(piece in self._ids for piece in pieces)]
        return [
            piece for i, piece in enumerate(pieces) if in_vocab[i] or in_vocab[i + 1]
        ]

    def _decode_slab(self, ids: pa.Array) -> pa.Array:
        token_ids, offsets = from_list_array(ids)
        in_vocab = (token_ids >= 0) & (token_ids < len(self._surfaces))
        token_ids = np.where(in_vocab, token_ids, self._processor.unk_id()).astype(
            np.int32
        )
        data, piece_offsets = from_binary_array(self._surfaces.take(token_ids))
        decode_utf8 = partial(bytes.decode, errors="replace")
        decoded = map(
            decode_utf8, to_binary_array(data, piece_offsets[offsets]).to_pylist()
        )
        return pa.array(
            [
                text.removeprefix(self._prefix).replace(WORD_BOUNDARY_MARKER, " ")
                for text in decoded
            ]
        )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its log-probability scores; BPE scores are negated ranks."""
    return not all(
        score.is_integer() for score in processor.get_score(list(range(len(processor))))
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a run of word boundary markers."""
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    marker_mask = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    marker_mask[3:] &= ~marker_mask[:-3]
    return marker_mask


def _propagate_nulls(values: pa.Array, source: pa.Array) -> pa.Array:
    return pc.if_else(source.is_valid(), values, None) if source.null_count else values

import random
import struct
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from coverlens.llm import jobs
from coverlens.llm.sentence_pieces import SentencePieceCodec, decode_ids, encode_texts
from coverlens.llm.viterbi import segment_sorted, unigram_step
from coverlens.llm.vocabularies import resolve_vocabulary_file
from tests.llm.support import (
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, rows

MODEL = resolve_vocabulary_file(jobs.SENTENCE_PIECE_FILE)
PROCESSOR = SentencePieceProcessor(model_file=str(MODEL))
CODEC = SentencePieceCodec(MODEL.read_bytes())


def build_unigram_model(scores):
    """Serialize a synthetic unigram model as protobuf, with `<unk>` and the given pieces."""

    def encode_field(number, content):
        return bytes([number << 3 | 2, len(content)]) + content

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_pieces = (encode_piece(text, score, 1) for text, score in scores.items())
    return (
        encode_piece("<unk>", 0, 2)
        + b"".join(normal_pieces)
        + encode_field(3, encode_field(1, b"identity"))
    )


@settings(deadline=None, max_examples=25)
@given(st.lists(st.text() | st.text(" ▁\nthei-=ö語🦤"), min_size=1, max_size=30))
def test_bpe_model_matches_sentencepiece(texts):
    ids = CODEC.encode(pa.array(texts))
    assert ids.to_pylist() == PROCESSOR.encode(texts)
    assert CODEC.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_repeated_characters_are_merged_left_to_right():
    texts = [f"{character * count}x" for character in " -=a*" for count in range(70)]
    assert CODEC.encode(pa.array(texts)).to_pylist() == PROCESSOR.encode(texts)


def test_unigram_model_matches_sentencepiece():
    rng = random.Random(3)
    strings = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abc", repeat=size)
    ]
    pieces = [
        "▁",
        *strings[:3],
        *rng.sample(strings[3:], 20),
        *("▁" + s for s in strings[:8]),
    ]
    model = build_unigram_model({piece: -rng.uniform(2, 9) for piece in pieces})
    texts = [
        "".join(rng.choices("aaabbbccc ?", k=rng.randrange(12))) for _ in range(300)
    ]
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert SentencePieceCodec(model).encode(pa.array(texts)).to_pylist() == expected


def test_shared_prefix_is_scored_once():
    scores = {"a": -1.5, "b": -1.5, "ab": -2.5, "bb": -1.0}
    calls = []
    step = unigram_step(scores)

    def spy_step(cells, endings):
        calls.append(endings)
        return step(cells, endings)

    segmentations = list(segment_sorted(["ab", "aba", "abb", "b"], scores, spy_step))
    assert segmentations == [["ab"], ["ab", "a"], ["a", "bb"], ["b"]]
    assert len(calls) == len({"a", "ab", "aba", "abb", "b"})


def test_edge_case_rows_round_trip(spark):
    texts = [
        None,
        "",
        " ",
        " a  b\n\0🦤",
        "same",
        "same",
        "x" * 20_000,
        " ".join(generate_words(50_000, 1)),
    ]
    docs = make_df(
        spark, "doc_id bigint, text string, ids int", [(None, t, 0) for t in texts]
    )
    decoded = decode_ids(
        encode_texts(with_conflicting_columns(docs), MODEL), MODEL, "back"
    )
    actual = decoded.select("text", "back", "ids", "doc").collect()
    assert actual == [
        (t, t, None if t is None else PROCESSOR.encode(t), "mine") for t in texts
    ]


def test_decodes_control_tokens_incomplete_utf8_and_invalid_ids(spark):
    hello_id = PROCESSOR.piece_to_id("▁Hello")
    lead_byte_id = PROCESSOR.piece_to_id("<0xC3>")
    records = [
        (1, [1, hello_id, 2]),
        (2, [hello_id, lead_byte_id]),
        (3, [hello_id, None, 99_999, -1]),
    ]
    decoded = decode_ids(make_df(spark, "doc_id int, ids array<int>", records), MODEL)
    assert rows(decoded, "doc_id", "text") == [
        (1, "Hello"),
        (2, "Hello�"),
        (3, PROCESSOR.decode([hello_id, 0, 0, 0])),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_ids(encode_texts(make_documents_df(spark, {}), MODEL), MODEL).collect()
        == []
    )


def test_rejects_model_with_pieces_spanning_words(spark, tmp_path):
    (tmp_path / "model").write_bytes(build_unigram_model({"a": -1.5, "a▁a": -2.5}))
    with pytest.raises(ValueError, match="span words"):
        encode_texts(make_documents_df(spark, {}), tmp_path / "model")


def test_job_token_ids_match_sentencepiece(spark, small):
    docs = pq.read_table(f"{small}/documents.parquet").sort_by("doc_id")
    actual = jobs.sentence_piece_ids(spark, small).toArrow().sort_by("doc_id")
    assert actual["ids"].to_pylist() == PROCESSOR.encode(docs["text"].to_pylist())
    assert all(actual["round_trip"].to_pylist())

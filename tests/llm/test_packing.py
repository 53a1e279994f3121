import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coverlens.llm import jobs
from coverlens.llm.byte_pairs import BytePairEncoder
from coverlens.llm.packing import pack_documents, write_buckets
from coverlens.llm.ragged import to_list_array
from coverlens.llm.vocabularies import resolve_vocabulary_file
from tests.llm.support import (
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, rows

VOCABULARY = resolve_vocabulary_file(jobs.BYTE_PAIR_FILE)
TOKENIZER = Tokenizer.from_file(str(VOCABULARY))
ENCODER = BytePairEncoder(VOCABULARY.read_text())
FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　<'.,1é×語😀\0", "  ", "the", "'s", "<|endoftext|>"]


def reference_token_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@example(["a\n\n", "b  ", "c"])
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    actual = to_list_array(*ENCODER.encode(pa.array(texts, pa.string())))
    assert actual.to_pylist() == [reference_token_ids(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocabulary_path = resolve_vocabulary_file("word_bpe_49k.json")
    ids, _ = BytePairEncoder(vocabulary_path.read_text()).encode(
        pa.array(["Two  Words", None])
    )
    expected = Tokenizer.from_file(str(vocabulary_path)).encode(
        "Two  Words", add_special_tokens=False
    )
    assert ids.tolist() == expected.ids


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sequence_lengths_follow_binary_decomposition_of_document_length(spark):
    texts = {seed: " ".join(generate_words(seed * seed, seed)) for seed in range(12)}
    texts |= {
        20: None,
        21: " a" * 63,
        22: " a" * 63,
        -5: " ".join(generate_words(40_000, 1)),
    }
    sequences = pack_documents(
        make_documents_df(spark, texts), VOCABULARY, max_length=64
    )
    actual = rows(sequences, "doc_id", "start", "length", "doc_tokens", "ids")
    assert {row[0] for row in actual} == set(texts)
    for doc_id, doc_rows in groupby(actual, key=lambda row: row[0]):
        _, starts, lengths, totals, ids = zip(*doc_rows, strict=True)
        expected = [*reference_token_ids(texts[doc_id]), 1]
        num_full, remainder = divmod(len(expected), 64)
        assert list(lengths) == [64] * num_full + [
            n for n in (32, 16, 8, 4, 2, 1) if remainder & n
        ]
        assert list(starts) == list(accumulate(lengths[:-1], initial=0))
        assert [len(sequence) for sequence in ids] == [4 * length for length in lengths]
        assert np.frombuffer(b"".join(ids), "<u4").tolist() == expected
        assert set(totals) == {len(expected)}
    sequence_ids, lengths = zip(*rows(sequences, "sequence_id", "length"), strict=True)
    assert list(sequence_ids) == list(range(len(actual))) and list(lengths) == sorted(
        lengths
    )


def test_drops_duplicates_and_null_ids_and_partitions_output_by_length(spark, tmp_path):
    docs = make_df(
        spark, "doc_id bigint, text string", [(1, "a b"), (1, "a b"), (None, "c")]
    )
    sequences = pack_documents(with_conflicting_columns(docs), VOCABULARY)
    assert rows(sequences, "sequence_id", "doc_id", "start", "bucket") == [
        (0, 1, 2, 0),
        (1, 1, 0, 1),
    ]
    write_buckets(sequences, str(tmp_path / "out"))
    assert {folder.name for folder in tmp_path.glob("out/length=*")} == {
        "length=1",
        "length=2",
    }


def test_empty_input_returns_no_sequences(spark):
    assert rows(pack_documents(make_documents_df(spark, {}), VOCABULARY)) == []


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(make_documents_df(spark, {}), VOCABULARY, max_length=1000)


def test_job_returns_checksum_for_each_sequence(spark, tiny):
    docs = pq.read_table(f"{tiny}/documents.parquet").to_pylist()
    ids = {
        doc["doc_id"]: np.array([*reference_token_ids(doc["text"]), 1], "<u4")
        for doc in docs
    }
    sequences = jobs.packed_sequences(spark, tiny).collect()
    assert sum(sequence.length for sequence in sequences) == sum(map(len, ids.values()))
    for sequence in sequences:
        assert sequence.length <= 2048 and sequence.offset == 0
        assert sequence.ids_crc32 == zlib.crc32(
            ids[sequence.doc_id][sequence.start :][: sequence.length]
        )

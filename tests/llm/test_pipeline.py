from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from coverlens import workspace
from coverlens.llm.corpus import SCHEMAS
from coverlens.llm.jobs import BYTE_PAIR_FILE
from coverlens.llm.vocabularies import resolve_vocabulary_file
from coverlens.workspace import Scratch, materialize, get_shared_folder
from tests.llm.support import generate_words, with_conflicting_columns, write_corpus
from tests.support import make_df, rows, get_shuffled_columns


def text(seed, num_words=60):
    return " ".join(generate_words(num_words, seed, vocabulary=300))


# "snarflepox" is a synthetic stand-in for a toxic word.
TOXIC_TEXTS = {
    doc_id: f"{text(doc_id, 20)} snarflepox {text(-doc_id - 999, 20)}"
    for doc_id in range(50)
}
CLEAN_TEXTS = {doc_id: text(doc_id) for doc_id in range(50, 150)}
TEXTS_WITH_FOOTER = {
    doc_id: f"{text(doc_id)}\nAll rights reserved." for doc_id in range(200, 212)
}
EXACT_DUPLICATES = dict.fromkeys(range(300, 312), text(300))
NEAR_DUPLICATES = {400: text(400), 401: text(400) + " again", 402: text(400).upper()}
TEXTS_WITH_SHARED_PASSAGE = {
    doc_id: f"{text(500)} own{doc_id} {text(doc_id)}" for doc_id in (501, 502)
}
TEXTS = (
    TOXIC_TEXTS
    | CLEAN_TEXTS
    | TEXTS_WITH_FOOTER
    | EXACT_DUPLICATES
    | NEAR_DUPLICATES
    | TEXTS_WITH_SHARED_PASSAGE
    | {600: None, 601: ""}
)
LONG_TEXTS = {700: text(700, 120_000)}
TEXTS |= LONG_TEXTS


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            {"doc_id": i, "text": doc_text, "source": f"site{i}"}
            for i, doc_text in TEXTS.items()
        ],
        labels=[
            {"doc_id": i, "toxic": int(i in TOXIC_TEXTS)}
            for i in [*range(45), *range(50, 140)]
        ],
    )


def test_applies_every_stage_and_preserves_clean_documents(spark, source):
    ids_by_doc = defaultdict(list)
    shared_dir = Path(get_shared_folder(spark))
    existing_files = set(shared_dir.glob("**/*.parquet"))
    for doc_id, _, sequence in rows(
        corpus_pipeline.run(spark, source), "doc_id", "start", "ids"
    ):
        ids_by_doc[doc_id] += np.frombuffer(sequence, "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_file(BYTE_PAIR_FILE)))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == (
        CLEAN_TEXTS
        | {doc_id: text(doc_id) for doc_id in TEXTS_WITH_FOOTER}
        | {
            200: TEXTS_WITH_FOOTER[200],
            300: text(300),
            400: text(400),
            600: "",
            601: "",
        }
        | {501: TEXTS_WITH_SHARED_PASSAGE[501], 502: f"own502 {text(502)}"}
        | LONG_TEXTS
    )
    new_files = set(shared_dir.glob("**/*.parquet")) - existing_files
    assert new_files and all(
        "bucket" in pq.read_schema(file).names for file in new_files
    )


def test_text_is_shuffled_once(spark, source, monkeypatch):
    shuffles_text = []
    file_counts = []
    original_stored = workspace._stored
    original_bucketed = Scratch.bucketed

    def record_text_shuffle(df):
        shuffles_text.append(bool({"text", "doc"} & get_shuffled_columns(df)))
        return df

    def spy_bucketed(scratch, df, *bucket_args):
        table = original_bucketed(scratch, record_text_shuffle(df), *bucket_args)
        file_counts.append(len(table.inputFiles()))
        return table

    monkeypatch.setattr(
        workspace,
        "_stored",
        lambda df, path: original_stored(record_text_shuffle(df), path),
    )
    monkeypatch.setattr(Scratch, "bucketed", spy_bucketed)
    corpus_pipeline.run(spark, source)
    assert sum(shuffles_text) == 1 and file_counts == [8] * 4


def test_stages_handle_nulls_and_duplicates_and_preserve_extra_columns(spark, source):
    edge_cases = [{"doc_id": 1}, {"text": "w1"}, *[{"doc_id": 2, "text": "w1 w2"}] * 2]
    docs = with_conflicting_columns(make_df(spark, SCHEMAS["documents"], edge_cases))
    docs = docs.selectExpr(
        "*", *(f"'mine' AS {n}" for n in ("score", "n_removed", "n_links"))
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    cleaned = docs
    for _, stage in cleaning_stages:
        cleaned = materialize(stage(spark, cleaned, source))
        assert cleaned.dtypes == docs.dtypes
    assert rows(cleaned) == rows(docs.filter("doc_id IS NOT NULL").distinct())
    assert rows(pack(spark, cleaned, source), "doc_id", "length") == [
        (1, 1),
        (2, 1),
        (2, 4),
    ]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []

import random

import pytest

from coverlens.llm import jobs, parcels, repeats, sql
from coverlens.llm.substrings import remove_repeated_passages, find_repeated_passages
from tests.llm.support import (
    WORD_PATTERN,
    make_documents_df,
    generate_words,
    run_reference_sql,
    with_conflicting_columns,
    remove_duplicate_spans,
)
from tests.support import assert_same_table, make_df, rows


def test_overlapping_and_adjacent_windows_merge_into_maximal_spans(spark):
    texts = {
        1: "a b c d x e f g h i j",
        2: "a b c d",
        3: "e f g",
        4: "h i j",
        5: "A b c",
        6: "a b",
    }
    spans = dict(
        find_repeated_passages(make_documents_df(spark, texts), width=3).collect()
    )
    assert spans == {1: [(0, 4), (5, 11)], 2: [(0, 4)], 3: [(0, 3)], 4: [(0, 3)]}


def test_preserves_whitespace_outside_removed_passages(spark):
    texts = {
        1: " é\ta b\nc  end\n",
        2: "a  b c",
        3: "x\n\ny a b c ",
        4: None,
        5: "",
        6: "r r r r",
    }
    deduped_df = remove_repeated_passages(make_documents_df(spark, texts), width=3)
    assert rows(deduped_df, "doc_id", "text", "n_words", "n_removed") == [
        (1, " é\tend\n", 5, 3),
        (2, "", 3, 3),
        (3, "x\n\ny ", 5, 3),
        (4, None, 0, 0),
        (5, "", 0, 0),
        (6, "", 4, 4),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("width", "addresses"), [(1, 100), (6, 3), (35, 100)])
def test_retained_words_match_reference_implementation(
    spark, monkeypatch, width, addresses
):
    monkeypatch.setattr(parcels, "MOST_ADDRESSES", addresses)
    monkeypatch.setattr(parcels, "WINDOWS_AT_ONCE", 50)
    monkeypatch.setattr(repeats, "TEXT_BYTES_PER_BUCKET", 100_000)
    rng = random.Random(width)
    common = generate_words(40, 0)
    word_lists = [
        generate_words(rng.randrange(80), seed, vocabulary=5) for seed in range(100)
    ]
    word_lists += [
        generate_words(seed % 7, seed) + common + generate_words(9, -seed)
        for seed in range(100, 150)
    ]
    word_lists += [generate_words(200_000, 7) + common[:36]]
    texts = {rng.randrange(-(2**63), 2**63): " ".join(words) for words in word_lists}
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, texts).repartition(9), width
    )
    actual = {
        doc_id: WORD_PATTERN.findall(text)
        for doc_id, text in rows(deduped_df, "doc_id", "text")
    }
    assert actual == remove_duplicate_spans(texts, width)


def test_report_disabled_preserves_schema_and_drops_emptied_documents(spark):
    input_rows = [
        (1, "a b c", 5),
        (2, "a b", 3),
        (3, "d e", 9),
        (3, "d e", 9),
        (None, "d e", 3),
    ]
    input_rows.append((4, None, None))
    docs_df = make_df(spark, "doc_id bigint, text string, n_chars bigint", input_rows)
    docs_df = with_conflicting_columns(docs_df).selectExpr("*", "'mine' AS n_removed")
    deduped_df = remove_repeated_passages(docs_df, width=2, report=False)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows(deduped_df, "doc_id", "text", "n_chars", "n_removed") == [
        (1, "c", 1, "mine"),
        (3, "d e", 9, "mine"),
        (4, None, None, "mine"),
    ]
    assert remove_repeated_passages(docs_df, width=2).columns.count("n_removed") == 1


def test_keep_first_retains_first_occurrence_with_mixed_case_column_name(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "WINDOWS_AT_ONCE", 3)
    texts = {doc_id: f"own{doc_id} a b c d" for doc_id in range(30, 1, -1)}
    docs_df = make_documents_df(spark, texts | {1: "a b c x a b c"}).toDF(
        "doc_id", "Text"
    )
    actual = dict(
        rows(remove_repeated_passages(docs_df, 3, keep_first=True, report=False))
    )
    assert actual == {doc_id: f"own{doc_id} " for doc_id in texts} | {
        1: "a b c x ",
        2: "own2 d",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, {})).count() == 0


def test_substring_dedup_job_matches_reference_sql(spark, small):
    actual = jobs.substring_dedup(spark, small).toArrow()
    assert_same_table(actual, run_reference_sql(sql.SUBSTRING_DEDUP, small))

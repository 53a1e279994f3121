from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverlens.llm import jobs, periodic_runs
from coverlens.llm.periodic_runs import (
    collapse_runs,
    run_candidate_mask,
    find_periodic_runs,
)
from coverlens.llm.suffix_trees import EulerTour, build_suffix_tree
from coverlens.llm.words import Words
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    WORD_PATTERN,
    make_documents_df,
    remove_run_repeats,
    generate_words,
    brute_force_periodic_runs,
    with_conflicting_columns,
)
from tests.support import make_df, rows

SYMBOLS = st.lists(st.integers(0, 2), max_size=7)
PERIODIC_SEQUENCES = st.lists(st.tuples(SYMBOLS, st.integers(1, 5)), max_size=5).map(
    lambda parts: [symbol for unit, repeats in parts for symbol in unit * repeats]
)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def assert_matches_brute_force(row, text):
    words = WORD_PATTERN.findall(text or "")
    runs = brute_force_periodic_runs(words)
    expected_words = remove_run_repeats(words, runs)
    assert (
        list(map(tuple, row.runs)) == runs
        and WORD_PATTERN.findall(row.text or "") == expected_words
    )
    assert (row.n_words, row.n_removed) == (
        len(words),
        len(words) - len(expected_words),
    )


@given(PERIODIC_SEQUENCES)
@settings(deadline=None)
def test_euler_tour_ranks_suffixes_and_computes_longest_common_extensions(symbols):
    tour = EulerTour.of(symbols)
    positions = range(len(symbols) + 1)
    assert tour.ranks.argsort().tolist() == sorted(
        positions, key=lambda start: symbols[start:]
    )
    pairs = np.array(list(combinations(positions, 2)), int).reshape(-1, 2)
    expected = [len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairs]
    assert tour.common_extensions(*pairs.T).tolist() == expected
    assert all(
        len(children) > 1 for children in build_suffix_tree([*symbols, -1])[0][1:]
    )


def test_runs_match_brute_force_for_all_short_binary_sequences():
    for length in range(11):
        for symbols in product((0, 1), repeat=length):
            assert list(
                map(tuple, find_periodic_runs(symbols, 2))
            ) == brute_force_periodic_runs(symbols, 2)


@given(PERIODIC_SEQUENCES, st.integers(2, 13))
@settings(deadline=None, max_examples=400)
def test_runs_match_brute_force_and_candidate_mask_has_no_false_negatives(
    symbols, min_words
):
    expected = brute_force_periodic_runs(symbols, min_words)
    assert list(map(tuple, find_periodic_runs(symbols, min_words))) == expected
    words = Words.of(pa.array([" ".join(map(str, symbols))]))
    is_candidate = run_candidate_mask(words, min_words)
    assert all(
        is_candidate[start : start + length].all() for start, length, _ in expected
    )


@given(st.lists(PERIODIC_SEQUENCES, min_size=1, max_size=3), st.integers(2, 13))
@settings(deadline=None, max_examples=400)
def test_runs_are_unaffected_by_pruning_and_batching(sequences, min_words):
    texts = [
        "".join(f"{' ' * (1 + symbol)}{symbol}" for symbol in sequence) + "\n"
        for sequence in sequences
    ]
    results = periodic_runs._collapse_batch_runs(
        min_words, pa.array(texts, pa.binary())
    ).to_pylist()
    for symbols, text, row in zip(sequences, texts, results, strict=True):
        runs = brute_force_periodic_runs(symbols, min_words)
        expected_text = "".join(
            f"{' ' * (1 + symbol)}{symbol}"
            for symbol in remove_run_repeats(symbols, runs)
        )
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert (row["collapsed"] or text.encode()).decode() == expected_text + "\n"


def test_suffix_tree_size_scales_with_repetition_not_text_length(monkeypatch):
    repeated_phrase = generate_words(8, 3)
    sizes = []
    build_tour = EulerTour.of
    words = [
        *generate_words(50_000, 1),
        *repeated_phrase,
        "|",
        *["la"] * 20,
        "|",
        *generate_words(50_000, 2),
        *repeated_phrase,
    ]
    monkeypatch.setattr(
        EulerTour,
        "of",
        lambda symbols: sizes.append(len(symbols)) or build_tour(symbols),
    )
    (row,) = periodic_runs._collapse_batch_runs(
        12, pa.array([" ".join(words)], pa.binary())
    ).to_pylist()
    assert row["runs"] == [{"start": 50_009, "length": 20, "period": 1}] and sizes == [
        22,
        22,
    ]


def test_nested_fibonacci_runs_and_run_length_thresholds(spark):
    shorter, longer = ["a"], ["a", "b"]
    while len(longer) < 600:
        shorter, longer = longer, longer + shorter
    unit = generate_words(7, 1)
    cases = [longer, ["x"] * 11, ["x"] * 12, unit[:6] * 2, unit + unit[:6], unit * 2]
    cases.append(["a", "A"] * 6)
    texts = dict(enumerate(map(" ".join, cases)))
    results = collect_by_doc_id(collapse_runs(make_documents_df(spark, texts)))
    for doc_id, text in texts.items():
        assert_matches_brute_force(results[doc_id], text)
    assert [len(results[doc_id].runs) for doc_id in range(1, 7)] == [0, 1, 1, 0, 1, 1]
    assert len({run.start for run in results[0].runs}) < len(results[0].runs)


def test_job_matches_brute_force_on_sample_corpus(spark, tiny):
    results = collect_by_doc_id(jobs.collapsed_runs(spark, tiny))
    for doc in pq.read_table(f"{tiny}/documents.parquet").to_pylist():
        assert_matches_brute_force(results[doc["doc_id"]], doc["text"])


def test_preserves_text_outside_runs(spark):
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "\tgo  é\n" + "é\xa0 " * 12 + "end\r\n",
        5: "a  b",
    }
    results = collect_by_doc_id(collapse_runs(make_documents_df(spark, texts)))
    assert {doc_id: row.text for doc_id, row in results.items()} == texts | {
        4: "\tgo  é\né\xa0 end\r\n"
    }
    assert [results[doc_id].n_words for doc_id in texts] == [0, 0, 0, 15, 2]


def test_very_long_texts_are_fully_searched(spark):
    prefix = generate_words(150_000, 1)
    unit = generate_words(30_000, 2)
    texts = {1: " ".join([*prefix, "|", *unit, *unit]), 2: "la " * 200_000}
    results = collect_by_doc_id(collapse_runs(make_documents_df(spark, texts)))
    assert list(map(tuple, results[1].runs)) == [(150_001, 60_000, 30_000)]
    assert (list(map(tuple, results[2].runs)), results[2].text) == (
        [(0, 200_000, 1)],
        "la ",
    )


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    records = [(1, "o " * 12, 24), (1, "o " * 12, 24), (None, "o " * 12, 24)]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id int, Text string, n_chars int", records)
    )
    docs = docs.selectExpr(
        "*", "'old' AS runs", "'mine' AS found", "'mine' AS collapsed"
    )
    collapsed = collapse_runs(docs)
    assert rows(collapsed, "Text", "n_chars", "size(runs)") == [("o ", 2, 1)] * 3
    passthrough_columns = [
        f"`{name}`" for name in (*CONFLICTING_COLUMNS, "found", "collapsed")
    ]
    assert set(collapsed.selectExpr(*passthrough_columns).first()) == {"mine"}
    assert collapse_runs(docs.filter("false")).collect() == []
    with pytest.raises(ValueError, match="two words"):
        collapse_runs(docs, 1)


def test_plan_has_no_shuffle_and_evaluates_udf_once(spark, tiny, capsys):
    jobs.collapsed_runs(spark, tiny).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan

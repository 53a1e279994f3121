import random
from collections import defaultdict

import pytest

from coverlens.llm import jobs, sql
from coverlens.llm.lines import (
    BoilerplateRule,
    find_boilerplate_lines,
    remove_boilerplate_lines,
)
from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import assert_same_table, make_df, rows

SCHEMA = "doc_id bigint, source string, text string"
PAGES = [
    (1, "a", "menu\nfirst\n\nlocal\n"),
    (2, "b", " menu\t\r\nsecond\nmenu"),
    (3, "", "menu\n"),
    (4, "a", "local\nMenu\ntwo sites"),
    (5, None, "menu\ntwo sites"),
    (6, "b", "two sites\n\n"),
    (7, "c", None),
    (8, "c", ""),
]


def test_removes_only_lines_that_reach_min_sites(spark):
    cleaned = remove_boilerplate_lines(
        make_df(spark, SCHEMA, PAGES), BoilerplateRule(min_sites=3)
    )
    assert rows(cleaned, "doc_id", "text", "n_lines", "n_removed") == [
        (1, "first\n\nlocal\n", 5, 1),
        (2, "second", 3, 2),
        (3, "", 2, 1),
        (4, "local\nMenu\ntwo sites", 3, 0),
        (5, "two sites", 2, 1),
        (6, "two sites\n\n", 3, 0),
        (7, None, 0, 0),
        (8, "", 0, 0),
    ]


def test_report_disabled_preserves_schema_and_drops_emptied_documents(spark):
    docs = with_conflicting_columns(
        make_df(spark, SCHEMA, [*PAGES, PAGES[1], (None, "z", "two sites")])
    )
    cleaned = remove_boilerplate_lines(
        docs, BoilerplateRule(min_sites=3, keep_first=True), report=False
    )
    assert cleaned.dtypes == docs.dtypes
    changed = {2: "second", 5: "two sites"}
    expected = [(i, changed.get(i, text), "mine") for i, _, text in PAGES if i != 3]
    assert rows(cleaned, "doc_id", "text", "lines") == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lines_near_threshold_are_counted_exactly(spark):
    """Line k appears on k sites, and sketch precision is far too low to distinguish 199 from 200."""
    text_expr = r"array_join(transform(sequence(id, 600), k -> concat('line ', k)), '\n') AS text"
    docs = spark.range(1, 601, numPartitions=4).selectExpr(
        "id AS doc_id", "id AS host", text_expr
    )
    boilerplate = find_boilerplate_lines(
        docs, BoilerplateRule(min_sites=200, site="host", sketch_bits=8)
    )
    assert rows(boilerplate, "occurrences") == [
        (num_sites,) for num_sites in range(200, 601)
    ]
    assert boilerplate.filter("exact AND sites != occurrences").count() == 0
    assert boilerplate.filter("NOT exact AND sites != occurrences").count() > 100


def test_very_long_document_is_fully_cleaned(spark):
    long_text = "\n".join(f"menu\nown {number}" for number in range(60_000))
    docs = make_df(spark, SCHEMA, [(1, "a", long_text), (2, "b", "menu")])
    cleaned = remove_boilerplate_lines(docs, BoilerplateRule(min_sites=2))
    assert rows(cleaned, "doc_id", "text") == [
        (1, long_text.replace("menu\n", "")),
        (2, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_boilerplate_lines(make_df(spark, SCHEMA, []))) == []


def test_job_matches_reference_sql_and_uses_no_python_udfs(spark, small, capsys):
    cleaned = jobs.line_dedup(spark, small)
    cleaned.explain()
    assert "Python" not in capsys.readouterr().out
    assert_same_table(cleaned.toArrow(), run_reference_sql(sql.LINE_DEDUP, small))


def test_retained_lines_match_set_based_reference(spark):
    rng = random.Random(0)
    sites_by_line = defaultdict(set)
    pages = [[f"line {rng.randrange(90)}" for _ in range(8)] for _ in range(120)]
    pages.append(["x" * 1_000_000, *(f"line {i}" for i in range(20_000))])
    for doc_id, lines in enumerate(pages):
        for line in lines:
            sites_by_line[line].add(doc_id % 40)
    docs = make_df(
        spark,
        SCHEMA,
        [(i, str(i % 40), "\n".join(page)) for i, page in enumerate(pages)],
    )
    expected = [
        "\n".join(line for line in page if len(sites_by_line[line]) < 10)
        for page in pages
    ]
    assert rows(remove_boilerplate_lines(docs), "doc_id", "text") == list(
        enumerate(expected)
    )

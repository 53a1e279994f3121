"""Remove boilerplate lines, detected by the number of distinct sites they appear on.

Implemented entirely with Spark SQL expressions, so no Python runs on the executors.
"""

from dataclasses import dataclass
from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.functions.sql import exprs, quoted
from coverlens.llm.corpus import (
    deduplicate_by_key,
    apply_edits_and_drop_emptied,
    apply_text_edits,
    join_document_results,
)
from coverlens.operators.joins import lookup_join
from coverlens.workspace import Scratch, materialize

_SPLIT_LINES_TEMPLATE = r"split({}, '\n')"
_TRIMMED_LINE_EXPR = r"btrim(line, ' \t\r\u000B\u000C')"

# Use an exact count when a line's estimate is within this many standard errors of the threshold.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class BoilerplateRule:
    """A line is boilerplate if it occurs on at least ``min_sites`` distinct values of ``site``.

    With ``keep_first``, the line is kept in the document with the smallest id, so that a widely
    syndicated article is not removed entirely. Each HyperLogLog sketch has ``2 ** sketch_bits``
    registers; fewer registers make it smaller but require an exact count for more lines.
    """

    min_sites: int = 10
    site: str = "source"
    keep_first: bool = False
    sketch_bits: int = 10

    @property
    def margin(self) -> int:
        """The error margin around ``min_sites`` within which an exact count is required."""
        return ceil(
            _STANDARD_ERRORS * 1.04 / sqrt(2**self.sketch_bits) * self.min_sites
        )


def find_boilerplate_lines(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return each boilerplate ``line_hash`` with its ``sites``, ``occurrences`` and ``first_doc``.

    ``exact`` is false when ``sites`` is an estimate, which only happens well above the threshold.
    """
    with Scratch(docs.sparkSession) as scratch:
        return materialize(
            _find_frequent_lines(
                _hash_lines(deduplicate_by_key(docs), rule, scratch), rule, scratch
            )
        )


def remove_boilerplate_lines(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule(), *, report: bool = True
) -> DataFrame:
    """Remove lines found by :func:`find_boilerplate_lines` from ``text``, preserving the rest.

    Text is split on line feeds, and lines are compared by a 64-bit hash after trimming whitespace.
    Blank lines are always kept. A null site does not contribute to a line's site count, but its
    documents are still cleaned.

    With ``report``, every document is returned with ``n_lines`` and ``n_removed``, replacing any
    existing columns of those names. Otherwise no columns are added, and documents left with only
    blank lines are dropped.

    Null and empty texts are unchanged and have zero lines. Rows with a null ``doc_id`` are dropped,
    and the rest are deduplicated by ``doc_id``. Empty input produces empty output. Long texts and
    lines are hashed without truncation. The ``min_sites`` threshold is inclusive.
    """
    docs = deduplicate_by_key(docs)
    with Scratch(docs.sparkSession) as scratch:
        lines = _hash_lines(docs, rule, scratch)
        boilerplate = scratch.table(_find_frequent_lines(lines, rule, scratch))
        to_remove = _filter_lines_by_hash(
            lines, boilerplate, "doc_id != first_doc" if rule.keep_first else "true"
        )
        removals = materialize(
            to_remove.groupBy("doc_id").agg(F.expr("collect_list(no) AS removed"))
        )
    remaining_lines = (
        "transform(array_except(sequence(0, n_lines - 1), removed), no -> lines[no])"
    )
    edited = (
        join_document_results(docs, removals)
        .selectExpr(
            "doc", "removed", f"{_SPLIT_LINES_TEMPLATE.format('doc.text')} AS lines"
        )
        .selectExpr("*", "if(doc.text != '', size(lines), 0) AS n_lines")
        .selectExpr(
            "doc",
            rf"if(removed IS NULL, doc.text, array_join({remaining_lines}, '\n')) AS text",
            "bigint(n_lines) AS n_lines",
            "bigint(coalesce(array_size(removed), 0)) AS n_removed",
        )
    )
    return (
        apply_text_edits(edited, "n_lines", "n_removed")
        if report
        else apply_edits_and_drop_emptied(edited)
    )


def _hash_lines(docs: DataFrame, rule: BoilerplateRule, scratch: Scratch) -> DataFrame:
    explode_expr = f"posexplode({_SPLIT_LINES_TEMPLATE.format('text')}) AS (no, line)"
    return scratch.table(
        docs.selectExpr("doc_id", f"string({quoted(rule.site)}) AS site", "text")
        .selectExpr("doc_id", "site", explode_expr)
        .filter(f"{_TRIMMED_LINE_EXPR} != ''")
        .selectExpr(
            "doc_id", "site", "no", f"xxhash64({_TRIMMED_LINE_EXPR}) AS line_hash"
        )
    )


def _find_frequent_lines(
    lines: DataFrame, rule: BoilerplateRule, scratch: Scratch
) -> DataFrame:
    # Hash the sites first, because the HLL sketch ignores empty strings.
    sketch = f"hll_sketch_agg(nvl2(site, xxhash64(site), NULL), {rule.sketch_bits})"
    aggregates = exprs("count(*) AS occurrences", "min(doc_id) AS first_doc")
    estimates = scratch.table(
        lines.groupBy("line_hash")
        .agg(F.expr(f"hll_sketch_estimate({sketch}) AS sites"), *aggregates)
        .filter(
            f"sites >= {rule.min_sites - rule.margin} AND occurrences >= {rule.min_sites}"
        )
    )
    above_margin = f"sites > {rule.min_sites + rule.margin}"
    exact_counts = (
        _filter_lines_by_hash(lines, estimates.filter(f"NOT {above_margin}"))
        .groupBy("line_hash")
        .agg(F.expr("count(DISTINCT site) AS sites"), *aggregates)
        .filter(f"sites >= {rule.min_sites}")
    )
    approx_counts = estimates.filter(above_margin).selectExpr("*", "false AS exact")
    return approx_counts.unionByName(exact_counts.selectExpr("*", "true AS exact"))


def _filter_lines_by_hash(
    lines: DataFrame, hashes: DataFrame, where: str = "true"
) -> DataFrame:
    counts = hashes.selectExpr("line_hash", "occurrences AS count")
    lookup = hashes.select("line_hash", "first_doc")
    return lookup_join(
        lines, lookup, ["line_hash"], "left_semi", where=where, key_counts=counts
    )

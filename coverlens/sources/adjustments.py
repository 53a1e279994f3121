"""Read and parse manually maintained, semicolon-delimited price adjustment files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from coverlens.functions.dates import DAY_FIRST, parse_date
from coverlens.functions.sql import exprs
from coverlens.functions.text import full_match
from coverlens.operators.joins import lookup_join, materialize_for_size_check
from coverlens.operators.numbering import number_rows


def _build_numeric_cast(pattern: str, data_type: str) -> str:
    return f"CAST(if({full_match('field', pattern)}, field, NULL) AS {data_type})"


_TEXT_EXPR = "field"
_AGE_EXPR = _build_numeric_cast("[0-9]{1,3}", "int")
_PRICE_EXPR = _build_numeric_cast("[0-9]{1,16}([.][0-9]{1,2})?", "decimal(18,2)")


class _Field(NamedTuple):
    name: str
    value: str
    required: bool


# Fields in file order, each with the SQL expression that parses its raw string, ``field``.
_FIELDS = (
    _Field("product_code", _TEXT_EXPR, required=True),
    _Field("main_product_code", _TEXT_EXPR, required=False),
    _Field("main_product_name", _TEXT_EXPR, required=False),
    _Field("zone_code", _TEXT_EXPR, required=True),
    _Field("deductible", _build_numeric_cast("[0-9]{1,9}", "int"), required=True),
    _Field("min_age", _AGE_EXPR, required=False),
    _Field("max_age", _AGE_EXPR, required=False),
    _Field("adjustment_date", parse_date("field", DAY_FIRST), required=True),
    _Field("premium_old", _PRICE_EXPR, required=True),
    _Field("premium_new", _PRICE_EXPR, required=True),
)


class ParsedAdjustments(NamedTuple):
    """Valid parsed rows, and rejected lines with the first validation error for each."""

    valid: DataFrame
    rejected: DataFrame


def read_adjustment_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of UTF-8 files as rows of the ``adjustment_files`` table.

    Large files are split across tasks, so lines are numbered by split offset, then read order.
    """
    lines = spark.read.text(path).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
        "value AS line_text",
    )
    numbered = number_rows(
        lines, ["file_name", "split_start", "read_order"], "position"
    ).rows
    first_lines = numbered.groupBy("file_name").agg(
        *exprs("min(position) AS first_position")
    )
    return lookup_join(
        numbered, materialize_for_size_check(first_lines), ["file_name"]
    ).selectExpr(
        "file_name", "int(position - first_position + 1) AS line_no", "line_text"
    )


def parse_adjustments(lines: DataFrame) -> ParsedAdjustments:
    """Parse all non-header lines. Malformed lines are rejected without failing the job."""
    tokenized = lines.filter("line_no <> 1").selectExpr(
        "*",
        "transform(split(line_text, ';', -1), field -> nullif(trim(field), '')) AS fields",
    )
    field_exprs = [
        f"transform(array(get(fields, {index})), field -> {field.value})[0] AS {field.name}"
        for index, field in enumerate(_FIELDS)
    ]
    error_cases = " ".join(
        f"WHEN {field.name} IS NULL AND ({field.required} OR get(fields, {index}) IS NOT NULL) "
        f"THEN '{field.name}'"
        for index, field in enumerate(_FIELDS)
    )
    parsed = tokenized.selectExpr("*", *field_exprs).selectExpr(
        "*",
        f"CASE WHEN size(fields) <> {len(_FIELDS)} THEN 'fields' {error_cases} END AS problem",
    )
    field_names = [field.name for field in _FIELDS]
    return ParsedAdjustments(
        parsed.filter("problem IS NULL").select("file_name", "line_no", *field_names),
        parsed.filter("problem IS NOT NULL").select(
            "file_name", "line_no", "line_text", "problem"
        ),
    )

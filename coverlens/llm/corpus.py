"""Corpus table schemas and row-handling helpers shared by the operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.functions.sql import quoted

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a corpus table from a source directory using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{source_dir}/{table}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per ``key``, for operators whose results reference rows by id.

    Rows with a null key are dropped. Rows sharing a key are treated as duplicates, and the one with
    the greatest ``content_col`` is kept. The duplicate check shuffles only the keys, so a table
    whose keys are already unique avoids a full shuffle.
    """
    df = df.filter(f"{quoted(key)} IS NOT NULL")
    duplicate_keys = (
        df.selectExpr(f"{quoted(key)} AS id").groupBy("id").count().filter("count > 1")
    )
    if duplicate_keys.count() == 0:
        return df
    row = f"struct({', '.join(map(quoted, df.columns))})"
    max_row = (
        f"max_by({row}, struct({quoted(content_col)}, xxhash64(to_json({row})))) AS row"
    )
    return df.groupBy(F.col(key).alias("id")).agg(F.expr(max_row)).select("row.*")


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each document, as the struct ``doc``, to its single result row on ``doc_id``.

    The struct prevents name collisions between the caller's columns and the result columns.
    Results grow with the corpus, so they are never broadcast. They are the build side of a
    shuffle hash join, so the texts are shuffled once and not sorted.
    """
    nested_docs = docs.selectExpr("doc_id", "struct(*) AS doc")
    return nested_docs.join(results.hint("shuffle_hash"), "doc_id", how)


def apply_text_edits(edited: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the struct ``doc``, substituting the new ``text`` and appending ``extra_cols``.

    ``n_chars`` is recomputed where the text changed. An extra column replaces any document column
    of the same name.
    """
    overrides = {
        "text": "text",
        "n_chars": "if(text <=> doc.text, doc.n_chars, length(text))",
    }
    names = [
        name
        for name in edited.schema["doc"].dataType.names
        if name.lower() not in extra_cols
    ]
    values = (overrides.get(name.lower(), f"doc.{quoted(name)}") for name in names)
    return edited.selectExpr(
        *map("{} AS {}".format, values, map(quoted, names)), *extra_cols
    )


def apply_edits_and_drop_emptied(edited: DataFrame) -> DataFrame:
    """Run :func:`apply_text_edits`, dropping documents that a removal left blank."""
    # Predicate pushdown would move a plain filter below the edit and evaluate the edit twice.
    keep_predicate = r"row -> row.n_removed = 0 OR row.text RLIKE '\\S'"
    row = "struct(doc, text, n_removed)"
    return apply_text_edits(
        edited.selectExpr(f"inline(filter(array({row}), {keep_predicate}))")
    )

"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the source directory. All
stages except the last preserve their input columns, regardless of name. Null and empty texts pass
through unchanged and produce a sequence containing only the end token ID. From the second stage
on, rows with a null ``doc_id`` are dropped and rows are deduplicated by ``doc_id``. Empty input
produces empty output, and long texts are never truncated. When deduplication keeps one copy of a
line, passage or document, it keeps the one with the smallest ``doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession

from coverlens.llm.corpus import read
from coverlens.llm.jaccard import drop_near_duplicates
from coverlens.llm.jobs import BYTE_PAIR_FILE, TOXICITY_HOLDOUT
from coverlens.llm.lines import BoilerplateRule, remove_boilerplate_lines
from coverlens.llm.memory import SMALL_BATCH_CONF
from coverlens.llm.packing import pack_documents
from coverlens.llm.substrings import remove_repeated_passages
from coverlens.llm.toxicity import fit_toxicity
from coverlens.llm.vocabularies import resolve_vocabulary_file
from coverlens.session import configured
from coverlens.workspace import Scratch, estimate_bucket_count, transient_tables


def _use_small_batches(spark: SparkSession) -> None:
    """Set small batch sizes session-wide, since a stage is evaluated lazily after it returns."""
    for name, value in SMALL_BATCH_CONF.items():
        spark.conf.set(name, value)


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags."""
    _use_small_batches(spark)
    labels = TOXICITY_HOLDOUT.training_labels(read(spark, sf_dir, "labels"), "toxic")
    return fit_toxicity(read(spark, sf_dir, "documents"), labels).drop_toxic(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop documents that contain only such lines.

    Each line is kept in its first document so that one copy of a reprinted article is retained.
    """
    return remove_boilerplate_lines(
        docs, BoilerplateRule(keep_first=True), report=False
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated passages and drop documents that become empty as a result."""
    _use_small_batches(spark)
    return remove_repeated_passages(docs, keep_first=True, report=False)


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences with power-of-two lengths."""
    return pack_documents(docs, resolve_vocabulary_file(BYTE_PAIR_FILE))


PIPELINE_STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_boilerplate),
    ("ngram_jaccard_join", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to Parquet.

    The texts are shuffled once to bucket them by ``doc_id``. Later stages shuffle only their edits
    to the matching buckets and apply them there, which avoids reshuffling the texts.
    """
    (_, toxicity_stage), *dedup_stages, (_, packing_stage) = PIPELINE_STAGES
    docs = read(spark, sf_dir, "documents")
    num_buckets = estimate_bucket_count(docs)
    with Scratch(spark) as scratch, configured(spark, SMALL_BATCH_CONF):
        with transient_tables(spark):
            partitioned_df = toxicity_stage(spark, docs, sf_dir).repartition(
                num_buckets, "doc_id"
            )
            docs = scratch.bucketed(partitioned_df, "doc_id", num_buckets)
        for _, stage in dedup_stages:
            with transient_tables(spark):
                docs = scratch.bucketed(
                    stage(spark, docs, sf_dir), "doc_id", num_buckets
                )
        # Packing materializes its own output, so it remains valid after scratch tables are dropped.
        return packing_stage(spark, docs, sf_dir)

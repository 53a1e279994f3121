"""Jobs that apply each corpus operator to a full table in a source directory."""

from pyspark.sql import DataFrame, SparkSession

from coverlens.llm.collisions import nearest_by_cosine
from coverlens.llm.corpus import read
from coverlens.llm.jaccard import cluster_near_duplicates
from coverlens.llm.lines import BoilerplateRule, remove_boilerplate_lines
from coverlens.llm.packing import pack_documents
from coverlens.llm.periodic_runs import MIN_RUN_WORDS, collapse_runs
from coverlens.llm.prefix_trie import build_prefix_trie
from coverlens.llm.quality import QualityTrainingConfig, fit_quality
from coverlens.llm.segment_bounds import top_inner_products
from coverlens.llm.sentence_pieces import encode_texts
from coverlens.llm.shingles import JaccardConfig
from coverlens.llm.simhash import SimHashConfig, cluster_by_simhash
from coverlens.llm.substrings import WINDOW_WORDS, remove_repeated_passages
from coverlens.llm.supervision import Holdout
from coverlens.llm.tag_paths import extract_main_text
from coverlens.llm.toxicity import ToxicityTrainingConfig, fit_toxicity
from coverlens.llm.vocabularies import resolve_vocabulary_file

__all__ = [
    "near_duplicate_classes",
    "sentence_piece_ids",
    "packed_sequences",
    "quality_scores",
    "toxicity_scores",
    "approximate_neighbours",
    "exact_neighbours",
    "substring_dedup",
    "line_dedup",
    "page_texts",
    "fingerprint_classes",
    "conversation_trie",
    "collapsed_runs",
]

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
QUALITY_HOLDOUT = Holdout(folds=3, remainder=1)
TOXICITY_HOLDOUT = Holdout(folds=5, remainder=0)


def near_duplicate_classes(
    spark: SparkSession, source_dir: str, *, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return each document's near-duplicate cluster and number of direct matches."""
    return cluster_near_duplicates(read(spark, source_dir, "documents"), rule)


def sentence_piece_ids(
    spark: SparkSession, source_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and flag whether it round-trips to the same text."""
    model_file = resolve_vocabulary_file(SENTENCE_PIECE_FILE, tokenizer_dir)
    encoded = encode_texts(
        read(spark, source_dir, "documents"), model_file, verify=True
    )
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(array_size(ids)) AS n_tokens", "round_trip"
    )


def packed_sequences(
    spark: SparkSession,
    source_dir: str,
    *,
    tokenizer_dir: str | None = None,
    max_length: int = 2048,
) -> DataFrame:
    """Split documents into training sequences and return each one's metadata and checksum."""
    tokenizer = resolve_vocabulary_file(BYTE_PAIR_FILE, tokenizer_dir)
    return pack_documents(
        read(spark, source_dir, "documents"), tokenizer, max_length
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS `offset`",
        "bucket",
    )


def quality_scores(
    spark: SparkSession,
    source_dir: str,
    *,
    holdout: Holdout = QUALITY_HOLDOUT,
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> DataFrame:
    """Train a quality model on the labels outside the holdout set and score every document."""
    docs = read(spark, source_dir, "documents")
    labels = holdout.training_labels(read(spark, source_dir, "labels"), "quality")
    return _to_predictions(fit_quality(docs, labels, training).score(docs), holdout)


def toxicity_scores(
    spark: SparkSession,
    source_dir: str,
    *,
    holdout: Holdout = TOXICITY_HOLDOUT,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> DataFrame:
    """Train a toxicity model on the labels outside the holdout set and score every document."""
    docs = read(spark, source_dir, "documents")
    labels = holdout.training_labels(read(spark, source_dir, "labels"), "toxic")
    return _to_predictions(fit_toxicity(docs, labels, training).score(docs), holdout)


def approximate_neighbours(
    spark: SparkSession, source_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Run approximate cosine k-NN for each vector whose id is a multiple of ``query_every``."""
    vectors = read(spark, source_dir, "embeddings")
    return nearest_by_cosine(vectors.filter(f"vec_id % {query_every} = 0"), vectors, k)


def exact_neighbours(
    spark: SparkSession, source_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top-k inner products for each vector whose id is a multiple of ``query_every``."""
    vectors = read(spark, source_dir, "embeddings")
    return top_inner_products(vectors.filter(f"vec_id % {query_every} = 0"), vectors, k)


def substring_dedup(
    spark: SparkSession, source_dir: str, *, width: int = WINDOW_WORDS
) -> DataFrame:
    """Remove repeated passages and return word counts and a hash of each remaining text."""
    deduplicated = remove_repeated_passages(read(spark, source_dir, "documents"), width)
    normalized = r"trim(regexp_replace(coalesce(text, ''), '\\s{2,}|[\\t-\\r]', ' '))"
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized}, 256) AS kept_sha256"
    )


def line_dedup(
    spark: SparkSession, source_dir: str, *, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Remove boilerplate lines shared by many sources from every document."""
    return remove_boilerplate_lines(read(spark, source_dir, "documents"), rule)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read(spark, source_dir, "pages"))
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def fingerprint_classes(
    spark: SparkSession, source_dir: str, *, rule: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(read(spark, source_dir, "documents"), rule)
    hex_fingerprint = "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint"
    return clusters.selectExpr("doc_id", hex_fingerprint, "component_id")


def conversation_trie(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the prefixes shared by conversations and the number of words saved by sharing them."""
    return build_prefix_trie(read(spark, source_dir, "conversations"))


def collapsed_runs(
    spark: SparkSession, source_dir: str, *, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Return every document with its periodic runs listed and collapsed to one period each."""
    return collapse_runs(read(spark, source_dir, "documents"), min_words)


def _to_predictions(scored: DataFrame, holdout: Holdout) -> DataFrame:
    held_out = f"{holdout.condition} AS held_out"
    return scored.selectExpr(
        "doc_id", held_out, "score", "int(score >= 0.5) AS predicted"
    )

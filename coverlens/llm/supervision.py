"""Training data for the classifiers: holdout splits, label validation and bounded sampling."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.functions.sql import literal, quoted
from coverlens.llm.corpus import join_document_results
from coverlens.workspace import materialize

_HASH_SLOT_EXPR = "int(pmod(xxhash64(bigint(doc_id)), 1 << 22)) AS slot"


@dataclass(frozen=True)
class Holdout:
    """Holds out documents where the CRC-32 of the id string, modulo ``folds``, is ``remainder``."""

    folds: int
    remainder: int

    @property
    def condition(self) -> str:
        """SQL predicate that matches held-out rows."""
        return f"crc32(binary(string(doc_id))) % {self.folds} = {self.remainder}"

    def training_labels(self, labels: DataFrame, label_column: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the rows that are not held out."""
        train_labels = labels.where(f"NOT ({self.condition})")
        return train_labels.selectExpr("doc_id", f"{quoted(label_column)} AS label")


def get_valid_labels(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the 0/1 labels for ``docs``, one per ``doc_id``, dropping ids with conflicting labels."""
    return materialize(
        labels.selectExpr("doc_id", "try_cast(label AS int) AS label")
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("if(min(label) = max(label), min(label), NULL) AS label"))
        .where("label IS NOT NULL")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )


def get_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``label`` for all labelled documents.

    Usually only a small part of the corpus is labelled, so ids are hashed into a fixed number of
    buckets and only texts whose bucket contains a label are shuffled for the join.
    """
    buckets = F.broadcast(labels.selectExpr(_HASH_SLOT_EXPR).distinct())
    candidates = docs.selectExpr("doc_id", "text", _HASH_SLOT_EXPR).join(
        buckets, "slot", "left_semi"
    )
    return join_document_results(candidates, labels, "inner").selectExpr(
        "string(doc.text) AS text", "label"
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a stratified sample of ``doc_id``, ``text`` and ``label``.

    ``max_rows`` and ``max_bytes`` are approximate limits. Each class gets half of each limit, or
    all of its documents if they fit. Sampling uses a hash of the id, so it is independent of
    partitioning and row order. ``labels`` must come from :func:`get_valid_labels`.
    """
    counts = dict(labels.groupBy("label").count().collect())
    fractions = [min(max_rows / 2 / counts.get(label, 1), 1) for label in (0, 1)]
    sampled = labels.selectExpr(
        "*", "pmod(xxhash64(doc_id), 1L << 40) / (1L << 40) AS draw"
    ).where(f"draw < if(label = 0, {fractions[0]}, {fractions[1]})")
    # Sampling keeps about ``max_rows`` ids, which bounds the broadcasts and the collect to the driver.
    texts = docs.selectExpr("doc_id", "string(text) AS text").join(
        F.broadcast(sampled), "doc_id"
    )
    sizes = texts.selectExpr(
        "label", "draw", "coalesce(octet_length(text), 0L) AS size"
    ).toPandas()
    sizes = sizes.sort_values("draw")
    in_budget = sizes[
        sizes.groupby("label")["size"].cumsum() - sizes["size"] < max_bytes // 2
    ]
    cutoffs = [
        literal(float(in_budget.draw[in_budget.label == label].max()))
        for label in (0, 1)
    ]
    return texts.where(f"draw <= if(label = 0, {cutoffs[0]}, {cutoffs[1]})").drop(
        "draw"
    )

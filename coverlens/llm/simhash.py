"""Detect near duplicates using SimHash fingerprints (Charikar, 2002).

Each of a fingerprint's 64 bits is a majority vote over the text's shingle hashes, so similar texts
have a small Hamming distance. Texts are read once and never shuffled. Documents are grouped by
fingerprint, and :mod:`coverlens.llm.bk_trees` finds matches among the distinct fingerprints.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from coverlens.functions.sql import exprs
from coverlens.llm.bk_trees import FINGERPRINT_BITS, TREE_SIZE, find_edges_within_radius
from coverlens.llm.components import connected_components
from coverlens.llm.corpus import deduplicate_by_key, join_document_results
from coverlens.llm.ragged import CHUNK_BYTES, apply_in_chunks
from coverlens.llm.words import split_text_chunks
from coverlens.operators.joins import lookup_join
from coverlens.session import register_module_by_value
from coverlens.workspace import Scratch, materialize

register_module_by_value(__name__)

_HASH_BATCH_SIZE = 16_000


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Fingerprints match if their Hamming distance is at most ``radius``.

    Each shingle of ``shingle_words`` consecutive words is hashed with XXH64 using ``seed``.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius < FINGERPRINT_BITS:
            raise ValueError(
                f"A shingle needs a word, and the radius must be below {FINGERPRINT_BITS}."
            )


def fingerprint(rule: SimHashConfig = SimHashConfig()) -> Column:
    """Return the SimHash of ``text`` as a signed integer: the bits set in over half of its hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts, and tied bits are 0. A text shorter than a shingle is treated as one shingle.
    Null texts and texts without words return 0. Long texts are chunked, not truncated.
    """
    return apply_in_chunks(
        partial(_compute_fingerprints, rule),
        "bigint",
        "binary(coalesce(string(text), ''))",
    )


def cluster_by_simhash(
    docs: DataFrame, rule: SimHashConfig = SimHashConfig(), tree_size: int = TREE_SIZE
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, :func:`fingerprint` and ``component_id``.

    ``component_id`` is the smallest id in the connected component. The radius is inclusive, and the
    zero fingerprint of texts without words is matched like any other. ``tree_size`` affects only
    how the work is partitioned. Rows are deduplicated by ``doc_id``, rows with a null id are
    dropped, and other columns are ignored. Empty input returns no rows.
    """
    texts = deduplicate_by_key(docs.select("doc_id", "text"))
    with Scratch(docs.sparkSession) as scratch:
        fingerprinted_df = scratch.table(
            texts.select(
                F.expr("bigint(doc_id) AS doc_id"),
                fingerprint(rule).alias("fingerprint"),
            )
        )
        fingerprint_counts_df = scratch.table(
            fingerprinted_df.groupBy("fingerprint").agg(
                *exprs("count(*) AS copies", "min(doc_id) AS id")
            )
        )
        components_df = connected_components(
            find_edges_within_radius(
                fingerprint_counts_df, rule.radius, scratch, tree_size
            ),
            scratch,
        )
        cluster_lookup_df = scratch.table(
            fingerprint_counts_df.join(
                components_df.hint("shuffle_hash"), F.expr("id = node"), "left"
            )
            .filter("copies > 1 OR root IS NOT NULL")
            .selectExpr("fingerprint", "copies", "coalesce(root, id) AS root")
        )
        clustered_df = lookup_join(
            fingerprinted_df,
            cluster_lookup_df,
            ["fingerprint"],
            key_counts=cluster_lookup_df.drop("root"),
        )
        return materialize(
            clustered_df.selectExpr(
                "doc_id", "fingerprint", "coalesce(root, doc_id) AS component_id"
            )
        )


def drop_simhash_duplicates(
    docs: DataFrame, rule: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each :func:`cluster_by_simhash` cluster.

    Null and empty texts share a fingerprint, so they are also deduplicated to a single row.
    """
    docs = deduplicate_by_key(docs)
    duplicate_ids_df = (
        cluster_by_simhash(docs, rule).filter("doc_id != component_id").select("doc_id")
    )
    return join_document_results(docs, duplicate_ids_df, "left_anti").select("doc.*")


def _iter_shingle_chunks(
    text: bytes, width: int, size: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Split a text into chunks and yield the shingles that end in each chunk."""
    words, word_count = [], 0
    for chunk in split_text_chunks(text, size):
        chunk_words = chunk.lower().split()
        words, word_count = words[
            max(len(words) - width + 1, 0) :
        ] + chunk_words, word_count + len(chunk_words)
        yield zip(*(islice(words, offset, None) for offset in range(width)))
    if 0 < word_count < width:
        yield [words]


def _compute_fingerprints(
    rule: SimHashConfig, texts: pa.Array, size: int = CHUNK_BYTES
) -> pa.Array:
    bit_weights = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for row_weights, text in zip(bit_weights, texts, strict=True):
        shingles = chain.from_iterable(
            _iter_shingle_chunks(text.as_py(), rule.shingle_words, size)
        )
        hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(rule.seed))
        while hash_batch := b"".join(islice(hashes, _HASH_BATCH_SIZE)):
            hash_bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(
                -1, FINGERPRINT_BITS
            )
            row_weights += 2 * hash_bits.sum(axis=0, dtype=np.int16) - len(hash_bits)
    return pa.array(np.packbits(bit_weights > 0).view(">i8").astype(np.int64))

"""Exact self-join of documents on the Jaccard similarity of their word shingles.

A single count over all shingles prunes documents that share too few with any others. Documents
with identical shingle sets are then collapsed into one *representative* with a copy count. A
T-occurrence search finds the edges between representatives (see :mod:`coverlens.llm.partners`),
and the connected components of that graph are the clusters.

Shingles are compared by 64-bit hashes. Only a collision within a pair of documents can affect
their similarity, so the risk does not grow with corpus size.
"""

from pyspark.sql import DataFrame

from coverlens.functions.sql import exprs
from coverlens.llm.components import connected_components
from coverlens.llm.corpus import deduplicate_by_key, join_document_results
from coverlens.llm.partners import find_similarity_edges
from coverlens.llm.shingles import JaccardConfig, build_shingle_sets
from coverlens.operators.joins import lookup_join
from coverlens.operators.reshape import union_by_name
from coverlens.workspace import Scratch, materialize


def cluster_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    ``component_id`` is the smallest id in the document's connected component, and ``n_links`` is
    its number of direct matches. Text is split on ASCII whitespace, and A to Z are lowercased. A
    text shorter than the shingle size is a single shingle. A null text, or one without words, has
    no shingles and matches nothing. The similarity threshold is inclusive.

    Rows with a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and extra
    columns are ignored. Empty input produces empty output. Long texts are compared on all of their
    shingles, without truncation.
    """
    return _compute_clusters(deduplicate_by_key(docs), config)


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the document with the smallest id per cluster (see :func:`cluster_near_duplicates`)."""
    docs = deduplicate_by_key(docs)
    duplicates = (
        _compute_clusters(docs, config)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return join_document_results(docs, duplicates, "left_anti").select("doc.*")


def _compute_clusters(docs: DataFrame, config: JaccardConfig) -> DataFrame:
    with Scratch(docs.sparkSession) as scratch:
        sets = build_shingle_sets(docs.select("doc_id", "text"), config, scratch)
        candidates = sets.filter("digest IS NOT NULL")
        pruned = sets.filter("digest IS NULL")
        groups = candidates.groupBy("digest").agg(
            *exprs("min(doc_id) doc_id", "count(*) AS copies")
        )
        representatives = scratch.table(
            candidates.join(groups.drop("digest").hint("shuffle_hash"), "doc_id")
        )
        edges = find_similarity_edges(representatives, config.percent, scratch)
        nodes = representatives.selectExpr(
            "doc_id node", "digest", "doc_id root", "copies - 1 AS links"
        )
        digest_clusters = scratch.table(
            union_by_name([nodes, edges, connected_components(edges, scratch)])
            .groupBy("node")
            .agg(
                *exprs(
                    "max(digest) digest",
                    "min(root) AS component_id",
                    "sum(links) AS n_links",
                )
            )
            .drop("node")
        )
        copies = representatives.select("digest", "copies")
        clustered = lookup_join(
            candidates.drop("shingles"), digest_clusters, ["digest"], key_counts=copies
        )
        singletons = pruned.selectExpr(
            "doc_id", "n_shingles", "doc_id component_id", "0L AS n_links"
        )
        return materialize(clustered.drop("digest").unionByName(singletons))

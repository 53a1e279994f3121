"""Distributed top-k vector search over shards of bounded size.

Candidates are hash-partitioned by id, so duplicate vectors do not cause skew. Each task receives
and indexes its shard once, then streams the queries against the index in blocks. Only the top k
results per query and shard are shuffled for the final ranking.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from math import ceil
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverlens.llm.corpus import deduplicate_by_key
from coverlens.llm.ragged import run_start_mask
from coverlens.operators.arrays import as_matrix
from coverlens.session import register_module_by_value

register_module_by_value(__name__)

_IS_FINITE = "size(vector) > 0 AND forall(vector, x -> abs(x) < double('infinity'))"

# Integer scores are shuffled as wide decimals and clamped to this magnitude. Any clamped integer
# score would overflow the bigint result anyway.
_MAX_ABS_SCORE = 10**37
_SCORE_TYPES = {
    "double": ("double", pa.float64()),
    "bigint": ("decimal(38,0)", pa.decimal128(38)),
}


@dataclass(frozen=True)
class TilingConfig:
    """Approximate number of candidates and queries that a task holds in memory at a time."""

    shard_rows: int = 16_384
    block_rows: int = 4_096


class Vectors(NamedTuple):
    """A matrix of row vectors and their ids, sorted by id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        """Build from an Arrow table with ``vec_id`` and ``vector`` columns."""
        table = table.sort_by("vec_id")
        return cls(table["vec_id"].to_numpy(), as_matrix(table["vector"]))


class ScoredCandidates(NamedTuple):
    """Candidate row indices, in ascending order, and their exact scores for one query."""

    query_id: int
    places: np.ndarray
    scores: np.ndarray


# Indexes the candidates, then searches the index for any number of query blocks.
SearchFn = Callable[[Vectors, Iterable[Vectors]], Iterable[ScoredCandidates]]


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (as doubles) for deduplicated, non-empty, finite embeddings."""
    deduplicated = deduplicate_by_key(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    vectors = deduplicated.selectExpr(
        "bigint(vec_id) vec_id", "CAST(embedding AS array<double>) vector"
    )
    return vectors.filter(_IS_FINITE)


def top_k_per_query(
    queries: DataFrame,
    candidates: DataFrame,
    search: SearchFn,
    k: int,
    tiling: TilingConfig,
    kind: str,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``kind`` is the score type, 'double' or 'bigint'. A top-k score that overflows it raises an
    error. Ties go to the smaller id. Only vectors of the same dimension are compared.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(ceil(candidates.count() / tiling.shard_rows), parallelism)

    def assign_shards(vectors: DataFrame, shard_expr: str, is_query: bool) -> DataFrame:
        return vectors.selectExpr(
            f"{shard_expr} AS task",
            "size(vector) AS width",
            f"{is_query} AS asks",
            "vec_id",
            "vector",
        )

    sql_type, arrow_type = _SCORE_TYPES[kind]
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    overflow_error = (
        f"raise_error('A score of query ' || query_id || ' does not fit a {kind}.')"
    )
    return (
        assign_shards(
            candidates, f"int(pmod(xxhash64(vec_id), {num_shards}))", is_query=False
        )
        .union(
            assign_shards(
                queries, f"explode(sequence(0, {num_shards - 1}))", is_query=True
            )
        )
        .repartitionById(num_shards, "task")
        .sortWithinPartitions("task", "width", "asks")
        .mapInArrow(
            partial(_search_partition, search, k, tiling.block_rows, arrow_type),
            f"query_id bigint, vec_id bigint, score {sql_type}",
        )
        .selectExpr("query_id", rank_expr, "vec_id", "score")
        .filter(f"rank <= {k}")
        .selectExpr(
            "* EXCEPT (score)",
            f"coalesce(try_cast(score AS {kind}), {overflow_error}) score",
        )
    )


def _search_partition(
    search: SearchFn,
    k: int,
    block_rows: int,
    kind: pa.DataType,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, row_groups in groupby(_iter_row_groups(batches), itemgetter(0)):
        candidates = None
        for is_query, group in groupby(row_groups, itemgetter(1)):
            tables = map(itemgetter(2), group)
            if not is_query:
                candidates = Vectors.of(pa.concat_tables(tables))
            elif candidates:
                blocks = (
                    Vectors.of(b)
                    for table in tables
                    for b in table.to_batches(block_rows)
                )
                top_k = (
                    _select_top_k(scored, candidates.ids, k)
                    for scored in search(candidates, blocks)
                )
                for output_rows in batched(
                    (row for rows in top_k for row in rows), block_rows
                ):
                    *ids, scores = zip(*output_rows, strict=True)
                    columns = [*map(pa.array, ids), pa.array(scores, kind)]
                    yield pa.record_batch(
                        columns, names=["query_id", "vec_id", "score"]
                    )


def _iter_row_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], bool, pa.Table]]:
    """Yield runs of consecutive rows with the same shard, dimension and role (candidate or query)."""
    for batch in batches:
        shard, dim, is_query = (
            batch[name].to_numpy(False) for name in ("task", "width", "asks")
        )
        starts = np.flatnonzero(
            run_start_mask(shard) | run_start_mask(dim) | run_start_mask(is_query)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield (shard[start], dim[start]), is_query[start], pa.table(batch)[
                start:end
            ]


def _select_top_k(scored: ScoredCandidates, ids: np.ndarray, k: int) -> list[tuple]:
    query_id, indices, scores = scored
    if len(scores) > k:
        mask = scores >= np.partition(scores, -k)[-k]
        indices, scores = indices[mask], scores[mask]
    top_k = np.argsort(-scores, kind="stable")[:k]
    matches = zip(ids[indices[top_k]].tolist(), scores[top_k].tolist(), strict=True)
    return [
        (int(query_id), vec_id, min(max(score, -_MAX_ABS_SCORE), _MAX_ABS_SCORE))
        for vec_id, score in matches
    ]

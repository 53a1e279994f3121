"""Synthetic test corpora and reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from coverlens.llm.corpus import SCHEMAS
from tests.support import make_arrow_table, make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "id",
    "count",
    "row",
    "cut",
    "spans",
    "line",
    "lines",
    "site",
    "bucket",
    "a.b",
)


def generate_words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words; different seeds produce texts with no passages in common."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", texts.items()).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def write_corpus(folder: Path, **tables: Iterable) -> str:
    """Write the corpus tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_reference_sql(statement: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def brute_force_jaccard_clusters(
    texts: Mapping[int, str | None], shingle_size: int = 5, threshold_pct: int = 75
):
    shingles = {}
    for doc_id, text in texts.items():
        words = WORD_PATTERN.findall((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, 1 if words else 0))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    clusters, degrees = {doc_id: {doc_id} for doc_id in shingles}, Counter()
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        if shingles_a and 100 * len(shingles_a & shingles_b) >= threshold_pct * len(
            shingles_a | shingles_b
        ):
            degrees.update((a, b))
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return sorted((i, len(shingles[i]), min(clusters[i]), degrees[i]) for i in shingles)


def remove_duplicate_spans(
    texts: Mapping[int, str | None], window_size: int
) -> dict[int, list[str]]:
    words_by_doc = {
        doc_id: WORD_PATTERN.findall(text or "") for doc_id, text in texts.items()
    }
    windows = {
        (doc_id, start): tuple(words[start : start + window_size])
        for doc_id, words in words_by_doc.items()
        for start in range(len(words) - window_size + 1)
    }
    counts = Counter(windows.values())
    duplicate_starts = (
        location for location, window in windows.items() if counts[window] > 1
    )
    covered = {
        (doc_id, start + offset)
        for doc_id, start in duplicate_starts
        for offset in range(window_size)
    }
    return {
        i: [w for pos, w in enumerate(words_by_doc[i]) if (i, pos) not in covered]
        for i in words_by_doc
    }


def brute_force_periodic_runs(
    words: Sequence, min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run by comparing the text with its shifts."""
    token_ids = np.unique_inverse(np.array(words, object)).inverse_indices
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.concatenate(
            [[False], token_ids[period:] == token_ids[:-period], [False]]
        )
        for start, end in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            if end - start + period >= max(min_length, 2 * period):
                min_periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()), key=itemgetter(0, 2)
    )


def remove_run_repeats(
    words: Sequence[str], runs: Iterable[tuple[int, int, int]]
) -> list[str]:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]

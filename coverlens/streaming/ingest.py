"""Exactly-once streaming ingestion of ledger entries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.functions.dates import month_start, utc_day
from coverlens.functions.insurance import IS_CLAIM, IS_PREMIUM
from coverlens.functions.numbers import money_total
from coverlens.functions.sql import exprs, over
from coverlens.session import configured
from coverlens.sources.batches import BATCH_COLUMN, WriteAttempt, BatchTable
from coverlens.sources.schemas import RAW_SCHEMAS
from coverlens.sources.storage import Folder
from coverlens.streaming.sinks import process_available_batches
from coverlens.workspace import materialize, transient_tables

_SCHEMA = f"{RAW_SCHEMAS['ledger']}, outcome string"
_OUTCOME_EXPR = (
    "CASE WHEN contract_id IS NULL THEN 'no_contract' "
    f"WHEN ({IS_PREMIUM} OR {IS_CLAIM}) IS NOT TRUE THEN 'bad_kind' "
    "WHEN period_start IS NULL THEN 'no_period' ELSE 'accepted' END AS outcome"
)
_USABLE_EXPR = "outcome = 'accepted' AS usable"
_POSTED_MONTH_EXPR = f"{month_start(utc_day('posted_at'))} AS posted_month"

# Duplicates of an entry have the same validation result.
_DEDUP_KEY = ["usable", "entry_id"]

# Number of 64-bit words in the Bloom filter of duplicate entry IDs. Bounds the broadcast size.
SIEVE_WORDS = 1 << 20

# Allowing an open writer per output partition lets Spark skip the sort before a partitioned write.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def _split_possible_duplicates(
    entries_df: DataFrame, duplicate_ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split entries into definitely unique rows and possible duplicates without shuffling them.

    Uses a single-hash Bloom filter on ``entry_id``. False positives increase as the filter fills.
    """
    word_index = f"pmod(xxhash64(entry_id), {SIEVE_WORDS})"
    bit_mask = "shiftleft(1L, int(shiftrightunsigned(xxhash64(entry_id), 58)))"
    bloom_df = duplicate_ids_df.groupBy(*exprs(f"{word_index} AS _word")).agg(
        *exprs(f"bit_or({bit_mask}) AS _bits")
    )
    joined_df = entries_df.join(
        F.broadcast(materialize(bloom_df)), F.expr(f"{word_index} = _word"), "left"
    )
    is_unique = F.expr(f"(coalesce(_bits, 0) & {bit_mask}) = 0")
    return joined_df.filter(is_unique).drop(*bloom_df.columns), joined_df.filter(
        ~is_unique
    ).drop(*bloom_df.columns)


@dataclass(frozen=True)
class LedgerStore:
    """Deduplicated ledger, split into an accepted table and a quarantine table.

    Duplicates can arrive arbitrarily late, so streaming deduplication would need unbounded state.
    Instead, each batch is checked against the stored tables, reading only the entry ID ranges
    that occur in the batch.

    Duplicates are detected from entry IDs alone. Only possible duplicates are shuffled and
    compared; all other rows are written directly.
    """

    folder: Folder

    @property
    def accepted(self) -> BatchTable:
        """Valid entries available to roll-ups, with all their columns."""
        return BatchTable(self.folder / "accepted", _SCHEMA)

    @property
    def quarantine(self) -> BatchTable:
        """Invalid entries, with the rejection reason in ``outcome``."""
        return BatchTable(self.folder / "quarantine", _SCHEMA)

    def load(self, stream_df: DataFrame) -> None:
        """Ingest the entries that have arrived since the last load."""
        process_available_batches(stream_df, self.folder, self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch's new entries idempotently. A retry finishes a partial write or is a no-op."""
        attempt = WriteAttempt.at(
            batch_id, self.folder, [self.accepted, self.quarantine]
        )
        with transient_tables(batch_df.sparkSession), configured(
            batch_df.sparkSession, _CONCURRENT_WRITER_SETTINGS
        ):
            self._unseen(batch_df, batch_id).write.partitionBy("usable").parquet(
                attempt.location.path
            )
        attempt.commit(self.accepted, "usable=true")
        attempt.commit(self.quarantine, "usable=false")

    def expose(self, name: str) -> None:
        """Register the entries stored so far as the SQL views ``name`` and ``<name>_quarantine``."""
        self.quarantine.expose(f"{name}_quarantine")
        self.accepted.expose(name)

    def _unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate within the batch and against earlier batches, and add validation results."""
        duplicate_ids_df = (
            batch_df.groupBy("entry_id").count().filter("count > 1").select("entry_id")
        )
        has_prior_batches = (
            min([*self.accepted.batches(), *self.quarantine.batches(), batch_id])
            < batch_id
        )
        if has_prior_batches:
            existing_keys_df = materialize(self._already_stored(batch_df, batch_id))
            duplicate_ids_df = duplicate_ids_df.union(
                existing_keys_df.select("entry_id")
            )
        unique_df, candidates_df = _split_possible_duplicates(
            batch_df.selectExpr("*", _OUTCOME_EXPR, _USABLE_EXPR), duplicate_ids_df
        )
        deduplicated_df = (
            candidates_df.selectExpr(
                "*", f"row_number() {over(_DEDUP_KEY, 'posted_at')} AS copy_no"
            )
            .filter("copy_no = 1")
            .drop("copy_no")
        )
        if has_prior_batches:
            deduplicated_df = deduplicated_df.join(
                existing_keys_df, _DEDUP_KEY, "left_anti"
            )
        return unique_df.unionByName(deduplicated_df)

    def _already_stored(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        incoming_ids_df = materialize(
            batch_df.selectExpr("entry_id", _POSTED_MONTH_EXPR).distinct()
        )
        # Use one ID range per posting month so a late-arriving entry does not widen the other ranges.
        id_ranges = (
            incoming_ids_df.groupBy("posted_month")
            .agg(F.min("entry_id"), F.max("entry_id"))
            .collect()
        )
        range_predicate = " OR ".join(
            f"entry_id BETWEEN {min_id} AND {max_id}" for _, min_id, max_id in id_ranges
        )
        in_range_df = self._lines().filter(
            f"{BATCH_COLUMN} < {batch_id} AND ({range_predicate or 'false'})"
        )
        return in_range_df.join(incoming_ids_df, "entry_id", "left_semi").selectExpr(
            _USABLE_EXPR, "entry_id"
        )

    def _lines(self) -> DataFrame:
        return self.accepted.read_with_batch().union(self.quarantine.read_with_batch())

    def summary(self) -> DataFrame:
        """Return the count and net total of stored entries by outcome and posting month."""
        return (
            self._lines()
            .groupBy(*exprs("outcome", _POSTED_MONTH_EXPR))
            .agg(
                *exprs("count(*) AS lines", f"{money_total('net_amount')} AS net_total")
            )
        )

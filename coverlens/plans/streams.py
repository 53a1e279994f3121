"""Streaming jobs that update tables incrementally. Rerun with the same output folder to resume.

If ``table`` is given, the result is registered under that name for SQL queries. The table switches
to the new rows only after a run has written all available input, so it never exposes a partial run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverlens.churn.cleaning import CLEANED_SCHEMA
from coverlens.churn.features import CONTRACT_KEY
from coverlens.marts.activity import compute_contract_totals
from coverlens.plans.modelling import model_store
from coverlens.sales.lines import select_health_lines
from coverlens.sales.monthly import (
    SERIES_MONTH_KEY,
    build_premium_series_with_late_postings,
)
from coverlens.settings import AS_OF
from coverlens.sources.storage import Folder, resolve_output_folder
from coverlens.sources.tables import RawTables
from coverlens.streaming.ingest import LedgerStore
from coverlens.streaming.sinks import append_transformed, upsert_stream_aggregates

__all__ = [
    "stream_ledger_ingest",
    "stream_contract_totals",
    "stream_monthly_premium",
    "score_new_contracts",
]


def stream_ledger_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    table: str | None = None,
) -> DataFrame:
    """Ingest ledger lines exactly once, quarantine invalid ones, and return a store summary."""
    store = LedgerStore(resolve_output_folder(spark, output_dir) / "ledger_store")
    store.load(RawTables(spark, source_dir).stream("ledger", files_per_batch))
    if table:
        store.expose(table)
    return store.summary()


def stream_contract_totals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    table: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Upsert each contract's premium and claim totals from the ledger stream."""
    ledger = RawTables(spark, source_dir).stream("ledger", files_per_batch)
    folder = resolve_output_folder(spark, output_dir) / "contract_totals"
    return upsert_stream_aggregates(
        compute_contract_totals(ledger, as_of), ["contract_id"], folder, table
    )


def stream_monthly_premium(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    table: str | None = None,
) -> DataFrame:
    """Upsert the monthly premium series, including late-posting totals, from the ledger stream."""
    lines = select_health_lines(
        RawTables(spark, source_dir).stream("ledger", files_per_batch)
    )
    folder = resolve_output_folder(spark, output_dir) / "monthly_premium"
    return upsert_stream_aggregates(
        build_premium_series_with_late_postings(lines), SERIES_MONTH_KEY, folder, table
    )


def score_new_contracts(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str | None = None,
    *,
    stored_model: str = "churn_boosted",
    files_per_batch: int | None = None,
    table: str | None = None,
) -> DataFrame:
    """Score a Parquet stream of cleaned contracts with a model saved in the output folder.

    The model is never retrained on incoming rows, and each file is scored once.
    """
    output = resolve_output_folder(spark, output_dir)
    model = model_store(output).load(stored_model)

    def score_contracts(contracts: DataFrame) -> DataFrame:
        scored = model.score(contracts)
        score_column = "p_churn" if "p_churn" in scored.columns else "margin"
        label_expr = f"{model.experiment.target} AS label"
        return scored.selectExpr(
            CONTRACT_KEY, "active", label_expr, "predicted", score_column
        )

    contract_stream = Folder(spark, arrivals_dir).stream(
        CLEANED_SCHEMA, files_per_batch
    )
    return append_transformed(
        contract_stream,
        score_contracts,
        output / "new_contract_scores" / stored_model,
        table,
    )

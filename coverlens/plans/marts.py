"""Jobs that build, export and maintain the reporting marts."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from coverlens.functions.dates import utc_day
from coverlens.functions.sql import exprs, literal
from coverlens.marts import (
    activity,
    exports,
    ledger,
    policies,
    products,
    pseudonyms,
    reconciliation,
)
from coverlens.operators.numbering import top_ranked
from coverlens.session import run_in_parallel
from coverlens.settings import AS_OF, FOCUS_MAIN_PRODUCT, HEALTH_GROUPS
from coverlens.sources.csv_files import LATIN1_CSV, simulate_latin1_round_trip
from coverlens.sources.releases import NamedTables
from coverlens.sources.storage import Folder, resolve_output_folder
from coverlens.sources.tables import RawTables
from coverlens.workspace import materialize

__all__ = [
    "ledger_normalize",
    "policy_master",
    "preview_rows",
    "contract_activity",
    "contract_history_backtest",
    "contract_pseudonyms",
    "product_pseudonyms",
    "product_name_map",
    "tariff_matrix",
    "tariff_definitions",
    "product_activity",
    "contract_features_export",
    "premium_extract",
    "export_reconciliation",
    "product_export",
    "mart_refresh",
    "refresh_policy_snapshot",
    "contract_pseudonyms_extend",
]

CONTRACT_EXPORT = "contracts"
PREMIUM_EXPORT = "premiums"
PRODUCT_EXPORT = "products"
POLICY_SNAPSHOT = "policy_snapshot"

MART_SOURCES = (
    "ledger",
    "policies",
    "persons",
    "person_groups",
    "holder_addresses",
    "products",
    "product_groups",
    "tariff_versions",
    "tariff_lines",
    "premium_definitions",
)
BACKTEST_DAYS = tuple(date(year, 6, 30) for year in range(2018, 2023))


def ledger_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize premium and claim lines to one schema with mapped amounts, settlement days and ages."""
    return ledger.normalize(RawTables(spark, source_dir)["ledger"])


def policy_master(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """List eligible contracts with insured person, policyholder country, product and status."""
    return policies.build_master_list(RawTables(spark, source_dir), as_of)


def preview_rows(
    spark: SparkSession, source_dir: str, *, count: int = 5, as_of: date = AS_OF
) -> DataFrame:
    """Return a deterministic preview of the first ``count`` contracts in the policy master."""
    contracts_df = policy_master(spark, source_dir, as_of=as_of).select(
        "contract_id",
        "product_code",
        "start_date",
        "eff_end_date",
        "active",
        "terminated",
    )
    return top_ranked(contracts_df, ["contract_id"], count)


def contract_activity(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate premiums and claims per contract: lifetime, recent and last active year."""
    tables = RawTables(spark, source_dir)
    return activity.roll_up(
        tables["ledger"], policies.build_master_list(tables, as_of), as_of
    )


def contract_history_backtest(
    spark: SparkSession, source_dir: str, *, days: Sequence[date] = BACKTEST_DAYS
) -> DataFrame:
    """Build point-in-time snapshots of active contracts with their subsequent outcomes."""
    tables = RawTables(spark, source_dir)
    return activity.history(tables["ledger"], policies.build_master_list(tables), days)


def contract_pseudonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign sequential pseudonyms to all ledger contracts to replace their IDs in exports."""
    return pseudonyms.number_contracts(RawTables(spark, source_dir)["ledger"])


def product_pseudonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign a sequential and a stable pseudonym to each ledger main product code and name."""
    return pseudonyms.number_main_products(RawTables(spark, source_dir)["ledger"])


def product_name_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each product to its pseudonym and to its main product's names in the ledger."""
    tables = RawTables(spark, source_dir)
    return products.build_name_map(tables["products"], tables["ledger"])


def tariff_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each tariff price line with its version, start date and product hierarchy."""
    tables = RawTables(spark, source_dir)
    return products.build_price_matrix(
        tables["tariff_lines"], tables["tariff_versions"], tables["products"]
    )


def tariff_definitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return prices by zone and age band with the start date of their tariff version."""
    tables = RawTables(spark, source_dir)
    return products.join_version_dates(
        tables["premium_definitions"], tables["tariff_versions"]
    )


def product_activity(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count active contracts and price adjustments per product."""
    tables = RawTables(spark, source_dir)
    definitions_df = tariff_definitions(spark, source_dir)
    return products.compute_product_usage(
        tables["products"], tables["policies"], definitions_df, as_of
    )


def contract_features_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Export the pseudonymised contract table, the input to all churn analysis, as Latin-1 CSV."""
    contracts_df = exports.build_contract_table_from_raw(
        RawTables(spark, source_dir), as_of
    )
    return LATIN1_CSV.publish(
        contracts_df, resolve_output_folder(spark, output_dir) / CONTRACT_EXPORT
    )


def premium_extract(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    main_product: str = FOCUS_MAIN_PRODUCT,
    product_groups: Sequence[str] = HEALTH_GROUPS,
) -> DataFrame:
    """Export the pseudonymised premium lines of one main product, as Latin-1 CSV."""
    ledger_df = RawTables(spark, source_dir)["ledger"]
    key_counts = ledger.count_ledger_keys(ledger_df)
    contract_pseudonyms_df, product_pseudonyms_df = run_in_parallel(
        spark, _pseudonym_builders(key_counts).values()
    )
    premiums_df = exports.premium_table(
        ledger_df,
        key_counts,
        contract_pseudonyms_df,
        product_pseudonyms_df,
        main_product,
        product_groups,
    )
    return LATIN1_CSV.publish(
        premiums_df, resolve_output_folder(spark, output_dir) / PREMIUM_EXPORT
    )


def _pseudonym_builders(
    key_counts: ledger.LedgerKeyCounts,
) -> dict[str, Callable[[], DataFrame]]:
    return {
        "contract_pseudonyms": partial(
            pseudonyms.number_contracts, key_counts.contracts
        ),
        "product_pseudonyms": partial(
            pseudonyms.number_main_products, key_counts.main_products
        ),
    }


def export_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile all contracts and ledger lines, and report what the export excludes."""
    return reconciliation.summarise_outcomes(RawTables(spark, source_dir))


def product_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the product catalogue with pseudonymised names, as Latin-1 CSV."""
    tables = RawTables(spark, source_dir)
    catalogue_df = exports.build_product_table(
        tables["products"], tables["product_groups"]
    )
    return LATIN1_CSV.publish(
        catalogue_df, resolve_output_folder(spark, output_dir) / PRODUCT_EXPORT
    )


def mart_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish all twelve marts as named SQL tables and return their row counts.

    The marts are written as one version, and their names in the session's current database switch
    to it atomically. An interrupted run publishes nothing, and no query mixes two versions.
    """
    tables = RawTables(spark, source_dir)
    tables.require_declared_columns(MART_SOURCES)
    mart_tables = NamedTables(
        resolve_output_folder(spark, output_dir) / "marts", "marts"
    )
    row_count_dfs = (
        mart_df.selectExpr(
            f"{literal(name)} mart", "count(*) row_count", f"{literal(as_of)} as_of"
        )
        for name, mart_df in mart_tables.release(
            partial(_write_marts, tables, as_of)
        ).items()
    )
    return reduce(DataFrame.unionByName, row_count_dfs)


def _write_marts(
    tables: RawTables, as_of: date, folder: Folder
) -> dict[str, DataFrame]:
    """Write the base marts, then the two exports derived from the persisted results."""
    source_args = (tables.spark, tables.source_dir)
    key_counts = ledger.count_ledger_keys(tables["ledger"])
    policy_master_df = policy_master(*source_args, as_of=as_of)
    base_marts = _write_all(
        folder,
        {
            "ledger_normalize": lambda: ledger_normalize(*source_args),
            "contract_activity": lambda: activity.roll_up(
                tables["ledger"],
                policy_master_df,
                as_of,
                line_counts=key_counts.contracts,
            ),
            **_pseudonym_builders(key_counts),
            "policy_master": lambda: policy_master_df,
            "product_name_map": lambda: products.build_name_map(
                tables["products"], key_counts.main_products
            ),
            "product_activity": lambda: product_activity(*source_args, as_of=as_of),
            "tariff_matrix": lambda: tariff_matrix(*source_args),
            "tariff_definitions": lambda: tariff_definitions(*source_args),
            "product_export": lambda: simulate_latin1_round_trip(
                exports.build_product_table(
                    tables["products"], tables["product_groups"]
                )
            ),
        },
    )
    contract_pseudonyms_df = base_marts["contract_pseudonyms"]
    product_pseudonyms_df = base_marts["product_pseudonyms"]
    return base_marts | _write_all(
        folder,
        {
            "contract_features_export": lambda: simulate_latin1_round_trip(
                exports.build_contract_table(
                    base_marts["policy_master"],
                    base_marts["contract_activity"],
                    contract_pseudonyms_df,
                )
            ),
            "premium_extract": lambda: simulate_latin1_round_trip(
                exports.premium_table(
                    tables["ledger"],
                    key_counts,
                    contract_pseudonyms_df,
                    product_pseudonyms_df,
                )
            ),
        },
    )


def _write_all(
    folder: Folder, mart_builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    def write_mart(name: str) -> DataFrame:
        mart_df = mart_builders[name]()
        path = (folder / name).path
        mart_df.write.parquet(path)
        return folder.spark.read.schema(mart_df.schema).parquet(path)

    written_dfs = run_in_parallel(
        folder.spark, [partial(write_mart, name) for name in mart_builders]
    )
    return dict(zip(mart_builders, written_dfs, strict=True))


def refresh_policy_snapshot(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Merge the policy master into the stored snapshot and report the changes per contract."""
    snapshot_folder = resolve_output_folder(spark, output_dir) / POLICY_SNAPSHOT
    return policies.merge_snapshot(
        snapshot_folder, policy_master(spark, source_dir, as_of=as_of)
    )


def contract_pseudonyms_extend(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    new_load_on: Sequence[date] = (date(2023, 1, 1),),
) -> DataFrame:
    """Assign pseudonyms to new contracts only, keeping existing ones stable between exports.

    The ledger is split into incremental loads, with a new load starting on each posting date in
    ``new_load_on``. Rerunning on a newer export adds only the contracts missing from the registry.
    """
    load_offset_sql = "".join(
        f" + int({utc_day('posted_at')} >= {literal(start_date)})"
        for start_date in new_load_on
    )
    ledger_df = RawTables(spark, source_dir)["ledger"].selectExpr(
        "*", f"1{load_offset_sql} AS load_no"
    )
    first_seen_df = materialize(
        ledger_df.groupBy("contract_id").agg(*exprs("min(load_no) AS load_no"))
    )
    registry_folder = resolve_output_folder(spark, output_dir) / "contract_register"
    for load_no in range(1, len(new_load_on) + 2):
        new_contracts_df = first_seen_df.filter(f"load_no = {load_no}")
        registry_df = pseudonyms.extend_registry(
            registry_folder, new_contracts_df, load_no
        )
    return registry_df

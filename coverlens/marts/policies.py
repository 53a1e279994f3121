"""Build the contract master list and keep it in sync with successive snapshots."""

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from coverlens.functions.sql import all_of, exprs, literal
from coverlens.functions.text import flag
from coverlens.operators.joins import count_keys, lookup_join
from coverlens.settings import AS_OF, HISTORY_START_DATE
from coverlens.sources.storage import Folder, publish_table, read_table
from coverlens.workspace import materialize

IS_SIGNED_NOT_CANCELLED = "sign_date IS NOT NULL AND cancel_date IS NULL"
IS_CUSTOMER_GROUP = "NOT contains(lower(group_name), 'test')"
TERMINATED = flag("notice_date IS NOT NULL")


class Tables(Protocol):
    """Raw tables by name: a ``RawTables``, or a dictionary of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def has_ended(as_of: date) -> str:
    """Return a SQL predicate for cover that ended before ``as_of``; false for a null end date."""
    return f"coalesce(eff_end_date < {literal(as_of)}, false)"


def build_master_list(
    tables: Tables, as_of: date = AS_OF, *, history_start: date = HISTORY_START_DATE
) -> DataFrame:
    """Return signed, non-test contracts with person and product details and status on ``as_of``."""
    customer_groups = tables["person_groups"].filter(IS_CUSTOMER_GROUP)
    holders = (
        tables["holder_addresses"]
        .groupBy("holder_id")
        .agg(*exprs("min(country_name) AS holder_country"))
    )
    insured = lookup_join(
        tables["persons"],
        customer_groups.select("group_code"),
        ["group_code"],
        "left_semi",
    ).selectExpr("person_id AS insured_id", "birth_date", "gender", "nationality")
    products = tables["products"].selectExpr(
        "product_code", "main_product_code", "product_name", "short_name"
    )

    signed_policies = tables["policies"].filter(
        f"{IS_SIGNED_NOT_CANCELLED} AND start_date >= {literal(history_start)}"
    )
    contracts = lookup_join(signed_policies, insured, ["insured_id"], "inner")
    holder_counts = count_keys(signed_policies, ["holder_id"])
    product_counts = count_keys(signed_policies, ["product_code"])
    contracts = lookup_join(
        contracts, holders, ["holder_id"], "inner", key_counts=holder_counts
    )
    return lookup_join(
        contracts, products, ["product_code"], key_counts=product_counts
    ).selectExpr(
        "contract_id",
        "insured_id",
        "holder_id",
        "product_code",
        "main_product_code",
        "product_name",
        "short_name",
        "start_date",
        "end_date",
        "eff_end_date",
        "date(apply_date) AS apply_date",
        "date(sign_date) AS sign_date",
        "paid_until",
        "date(notice_date) AS notice_date",
        "termination_reason",
        f"{TERMINATED} AS terminated",
        f"{flag(f'NOT {has_ended(as_of)}')} AS active",
        f"least(eff_end_date, {literal(as_of)}) AS ref_date",
        "birth_date",
        "gender",
        "nationality",
        "holder_country",
        "expatriate",
        "additional_insurance",
    )


def merge_snapshot(table: Folder, snapshot: DataFrame) -> DataFrame:
    """Merge ``snapshot`` into the stored master list and return each contract's status change.

    New contracts are inserted, existing ones are updated and those missing from the snapshot are
    deleted. The changes are published atomically as the table's next version. If nothing has
    changed, the write is skipped.
    """
    is_initial_load = not table.is_published()
    existing = snapshot.limit(0) if is_initial_load else read_table(table)
    joined = materialize(
        existing.selectExpr("contract_id", "struct(*) AS was").join(
            snapshot.selectExpr("contract_id", "struct(*) AS now"),
            "contract_id",
            "full",
        )
    )
    if is_initial_load or not joined.filter("was IS DISTINCT FROM now").isEmpty():
        publish_table(joined.filter("now IS NOT NULL").select("now.*"), table)

    status_columns = ("active", "terminated", "ref_date")
    same_status = all_of(f"was.{name} <=> now.{name}" for name in status_columns)
    return joined.selectExpr(
        "contract_id",
        "CASE WHEN was IS NULL THEN 'inserted' WHEN now IS NULL THEN 'deleted' "
        f"WHEN {same_status} THEN 'unchanged' ELSE 'updated' END AS change_kind",
        "was.active AS was_active",
        "was.terminated AS was_terminated",
        *(f"now.{name}" for name in status_columns),
    )

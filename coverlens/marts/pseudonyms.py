"""Pseudonyms that replace contract ids and product names in exports.

They preserve the sort order of the original values, so they mask identifiers from a casual
reader but do not anonymise the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.functions.text import code_pseudonym
from coverlens.operators.numbering import number_rows
from coverlens.sources.batches import BatchTable
from coverlens.sources.storage import Folder

_REGISTRY_SCHEMA = (
    "contract_id bigint, load_no int, ordinal bigint, contract_ref string"
)


def _distinct_contract_ids(ledger: DataFrame) -> DataFrame:
    return ledger.filter("contract_id IS NOT NULL").select("contract_id").distinct()


def _assign_contract_refs(contract_ids: DataFrame, start: int) -> DataFrame:
    numbered = number_rows(contract_ids, ["contract_id"], "ordinal", start=start).rows
    return numbered.selectExpr("*", "concat('p', ordinal) AS contract_ref")


def number_contracts(ledger: DataFrame) -> DataFrame:
    """Assign pseudonyms p1, p2, ... in contract id order, valid for this snapshot only."""
    return _assign_contract_refs(_distinct_contract_ids(ledger), start=1)


def extend_registry(folder: Folder, lines: DataFrame, load_no: int) -> DataFrame:
    """Append pseudonyms for a load's new contracts to the registry and return the full registry.

    Existing pseudonyms never change. New ones are appended atomically, so a load can be safely
    rerun, even if it has since gained rows.
    """
    registry = BatchTable(folder, _REGISTRY_SCHEMA)
    existing = registry.read()
    last_ordinal = existing.agg(F.max("ordinal")).first()[0] or 0
    new_ids = _distinct_contract_ids(lines).join(existing, "contract_id", "left_anti")
    new_entries = _assign_contract_refs(new_ids, start=last_ordinal + 1).withColumn(
        "load_no", F.lit(load_no)
    )
    if not new_entries.isEmpty():
        registry.append(max(registry.batches(), default=0) + 1, new_entries)
    return registry.read()


def number_main_products(ledger: DataFrame) -> DataFrame:
    """Assign a sequential and a stable pseudonym to each main product (code, name) in the ledger."""
    main_products = ledger.select("main_product_code", "main_product_name").distinct()
    numbered = number_rows(
        main_products, ["main_product_name", "main_product_code"], "ordinal"
    ).rows
    return numbered.selectExpr(
        "main_product_code",
        "main_product_name",
        "concat('Product', ordinal) AS pseudonym",
        f"""{code_pseudonym("coalesce(main_product_code, '')")} AS code_pseudonym""",
    )

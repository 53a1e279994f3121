"""Generate a deliberately corrupted copy of the source data, using synthetic edge-case values."""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coverlens.sources.schemas import RAW_SCHEMAS

# Keys and other columns that the source systems always populate.
PROTECTED_COLUMNS = {
    "ledger": {"entry_id", "posted_at"},
    "policies": {"contract_id"},
    "persons": {"person_id"},
    "holder_addresses": {"holder_id"},
    "person_groups": {"group_code", "group_name"},
    "products": {"product_code"},
    "product_groups": {"group_code"},
    "tariff_versions": {"tariff_code"},
    "tariff_lines": {"tariff_code", "line_no"},
    "premium_definitions": {"tariff_code"},
    "adjustment_files": {"file_name", "line_no", "line_text"},
    "country_lists": {"list_no", "body"},
}
TABLES_ALLOWING_DUPLICATES = ("ledger", "holder_addresses", "premium_definitions")

EDGE_CASE_STRINGS = (
    *(
        "",
        " ",
        "NA",
        "NULL",
        "xx",
        "XX",
        " DE",
        "G",
        "10014\n",
        "2020-02-30",
        "2020-02",
    ),
    *(
        'a "b", c',
        "a;b",
        "a\r\nb",
        "it's \\",
        "${env:HOME}",
        "`a.b`",
        "{0}",
        "€😀",
        "ÿ",
    ),
)
EDGE_CASE_DATES = (
    date(1600, 1, 1),
    date(2020, 2, 29),
    date(2023, 9, 23),
    date(2300, 6, 15),
)
EDGE_CASE_AMOUNTS = tuple(map(Decimal, ("0.00", "-0.01", "-250.00", "29999.99")))


def _get_edge_case_values(data_type: pa.DataType) -> tuple:
    if pa.types.is_string(data_type):
        return EDGE_CASE_STRINGS
    if pa.types.is_date(data_type):
        return EDGE_CASE_DATES
    if pa.types.is_timestamp(data_type):
        return (
            datetime(2022, 12, 31, 23, 59, 59),
            datetime(2023, 1, 1),
            datetime(2020, 2, 29, 12),
        )
    if pa.types.is_decimal(data_type):
        return EDGE_CASE_AMOUNTS
    return (0, -1) if pa.types.is_integer(data_type) else (0.0, 1e-300)


def write_dirty_copy(
    source: Path, target: Path, fraction: float = 0.01, seed: int = 7
) -> str:
    """Copy the tables, injecting nulls and edge cases, each into ``fraction`` of unprotected cells.

    Some rows are duplicated, then each table is shuffled and split across three files.
    """
    rng = random.Random(seed)
    for name in RAW_SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        records = list(
            {tuple(record.values()): record for record in table.to_pylist()}.values()
        )
        for field in table.schema:
            for record in records if field.name not in PROTECTED_COLUMNS[name] else ():
                draw = rng.random()
                if draw < 2 * fraction:
                    edge_case = rng.choice(_get_edge_case_values(field.type))
                    record[field.name] = None if draw < fraction else edge_case
        if name in TABLES_ALLOWING_DUPLICATES:
            records += rng.choices(records, k=len(records) // 20)
        rng.shuffle(records)
        (target / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            part_table = pa.Table.from_pylist(records[part::3], table.schema)
            pq.write_table(
                part_table, target / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(target)

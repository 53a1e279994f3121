from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coverlens.marts import activity, exports, policies, products, pseudonyms
from coverlens.marts.regions import with_contract_regions, with_sales_region
from coverlens.plans import marts
from coverlens.sources.csv_files import LATIN1_CSV
from coverlens.sources.storage import Releases
from coverlens.sources.tables import RawTables
from tests.support import parse_date, make_df, make_raw_df, rows, write_source


def make_policy(contract_id, **fields):
    defaults = {"insured_id": "K", "holder_id": "K", "start_date": "2017-01-01"}
    return {"contract_id": contract_id, "sign_date": "2016-12-01", **defaults, **fields}


def make_ledger_line(contract_id, period_start, net_amount, line_kind="P", **fields):
    keys = {
        "contract_id": contract_id,
        "period_start": period_start,
        "line_kind": line_kind,
    }
    return {**keys, "net_amount": net_amount, **fields}


def master(spark, contracts, **options):
    tables = {
        "policies": contracts,
        "persons": [
            {"person_id": person_id, "group_code": i}
            for i, person_id in enumerate("KTN")
        ],
        "person_groups": enumerate(["Students", "ConTEST winners", None]),
        "holder_addresses": [("K", "Peru"), ("K", None), ("K", "Chile")],
        "products": [],
    }
    return policies.build_master_list(
        {name: make_raw_df(spark, name, tables[name]) for name in tables}, **options
    )


def test_master_list_excludes_ineligible_contracts_and_test_customers(spark):
    contracts = [
        make_policy(1, product_code="unknown"),
        make_policy(2, sign_date=None),
        make_policy(3, cancel_date="2018-01-01"),
        make_policy(4, start_date="2016-12-31"),
        make_policy(5, insured_id="T"),
        make_policy(6, insured_id="N"),
        make_policy(7, holder_id="nowhere"),
    ]
    assert rows(master(spark, contracts), "contract_id", "holder_country") == [
        (1, "Chile")
    ]


def test_contract_end_date_is_inclusive(spark):
    end_dates = [None, "2023-09-23", "2023-09-22"]
    master_df = master(
        spark, [make_policy(i, eff_end_date=end) for i, end in enumerate(end_dates)]
    )
    assert rows(master_df, "contract_id", "active", "ref_date") == [
        (0, 1, parse_date("2023-09-23")),
        (1, 1, parse_date("2023-09-23")),
        (2, 0, parse_date("2023-09-22")),
    ]


def test_lookback_windows_exclude_start_date_and_have_no_upper_bound(spark):
    days = [
        "2017-01-01",
        "2019-02-28",
        "2019-03-01",
        "2022-09-23",
        "2022-09-24",
        "2023-12-01",
    ]
    ledger = make_raw_df(
        spark,
        "ledger",
        [make_ledger_line(c, d, 2**i) for c in (1, 2) for i, d in enumerate(days)],
    )
    rollup_df = activity.roll_up(
        ledger, master(spark, [make_policy(1, eff_end_date="2020-02-29")])
    )
    premium_cols = ["premium_total", "premium_last_year", "premium_active_year"]
    assert rows(rollup_df, "contract_id", *premium_cols) == [
        (1, 62, 48, 60),
        (2, 62, 48, None),
    ]
    assert set(
        rows(rollup_df, "claims_total", "claimed_total", "payout_ratio_total")
    ) == {(0, None, 0)}


def test_open_claims_are_counted_but_excluded_from_mean_payout_days(spark):
    claims = [
        make_ledger_line(
            1,
            "2020-01-01",
            payout,
            "S",
            claimed_amount=10,
            claim_date="2020-01-01",
            close_date=d,
        )
        for payout, d in [(5, "2020-01-02"), (10, "2020-01-03"), (None, None)]
    ]
    totals = activity.compute_contract_totals(make_raw_df(spark, "ledger", claims))
    assert rows(totals, "claims_total", "payout_days_total", "payout_ratio_total") == [
        (3, 1, 0.5)
    ]


def test_max_decimal_amounts_sum_without_precision_loss(spark):
    amounts = [
        *[Decimal("9999999999999999.99")] * 20,
        Decimal("-10000000.01"),
        Decimal("0.07"),
    ]
    ledger = make_raw_df(
        spark,
        "ledger",
        [make_ledger_line(1, "2020-01-01", amount) for amount in amounts],
    )
    assert rows(activity.compute_contract_totals(ledger), "premium_total") == [
        (sum(amounts),)
    ]


def test_history_excludes_lines_posted_after_as_of_date(spark):
    timestamps = ["2020-06-30 23:59:59", "2020-07-01 00:00:00"]
    ledger = make_raw_df(
        spark,
        "ledger",
        [make_ledger_line(1, "2020-06-01", 7, posted_at=ts) for ts in timestamps],
    )
    contracts = master(spark, [make_policy(1, notice_date="2021-06-30 18:00:00")])
    history = activity.history(
        ledger, contracts, [date(year, 6, 30) for year in (2019, 2020, 2021)]
    )
    assert rows(history, "as_of", "premium", "terminated_next_year") == [
        (date(2019, 6, 30), 0, 0),
        (date(2020, 6, 30), 7, 1),
    ]


def test_product_usage_avoids_join_fan_out(spark):
    usage_df = products.compute_product_usage(
        make_raw_df(
            spark, "products", [{"product_code": "busy"}, {"product_code": "idle"}]
        ),
        make_raw_df(
            spark, "policies", [make_policy(i, product_code="busy") for i in range(3)]
        ),
        make_df(
            spark,
            "product_code string, tariff_code string",
            [("busy", code) for code in "aab"],
        ),
    )
    assert rows(usage_df, "product_code", "active_policies", "adjustments") == [
        ("busy", 3, 1),
        ("idle", 0, -1),
    ]


def test_region_lookup_handles_domestic_null_and_unmatched_countries(spark):
    countries = make_df(
        spark,
        "country_code string, country_name string, region string, subregion string",
        [
            ("DE", "Germany", "Europe", "West"),
            ("FR", "Twin", "Europe", None),
            ("GA", "Twin", "Africa", "Mid"),
        ],
    )
    people = make_df(
        spark,
        "no int, nationality string, holder_country string",
        [(1, "DE", "Germany"), (2, "FR", "Twin"), (3, None, None), (4, "ZZ", "twin")],
    )
    assert [row[3:] for row in rows(with_contract_regions(people, countries))] == [
        ("Germany",) * 4,
        ("Europe", "FR", "Africa", "Mid"),
        ("XX",) * 4,
        ("ZZ", "ZZ", "twin", "twin"),
    ]
    sales_regions = with_sales_region(people, countries, "nationality", "region")
    assert [row[-1] for row in rows(sales_regions)] == ["DE", "Europe", None, None]


def test_registered_pseudonyms_are_stable_across_loads(spark, folder):
    def run_load(load_no, contract_ids):
        df = make_df(
            spark,
            "contract_id bigint",
            [(contract_id,) for contract_id in contract_ids],
        )
        return rows(pseudonyms.extend_registry(folder, df, load_no))

    initial_rows = [(20, 1, 1, "p1"), (100, 1, 2, "p2")]
    assert run_load(1, [100, 20, 20, None]) == initial_rows
    assert (
        run_load(2, [5, 20])
        == run_load(2, [5, 20])
        == run_load(3, [5])
        == [(5, 2, 3, "p3"), *initial_rows]
    )
    assert run_load(2, [1, 5, 20]) == [(1, 2, 4, "p4"), (5, 2, 3, "p3"), *initial_rows]


def test_newer_export_extends_registry_with_default_arguments(spark, tmp_path, folder):
    postings = [
        (8, "2022-05-01"),
        (6, "2023-02-01"),
        (7, "2022-12-31"),
        (5, "2023-08-01"),
    ]
    ledger = [
        {"contract_id": contract_id, "posted_at": ts} for contract_id, ts in postings
    ]
    for name, lines in ("older", ledger[:2]), ("newer", ledger):
        source = write_source(tmp_path / name, ledger=lines)
        registry = marts.contract_pseudonyms_extend(spark, source, folder.path)
    assert rows(registry, "ordinal", "contract_id") == [(1, 8), (2, 6), (3, 7), (4, 5)]


def test_reconciliation_assigns_first_matching_exclusion_reason(spark, tmp_path):
    overrides_by_reason = {
        "unsigned": {"sign_date": None, "cancel_date": "2018-01-01"},
        "cancelled": {"cancel_date": "2018-01-01", "start_date": None},
        "early": {"start_date": None},
        "no_person": {"insured_id": None},
        "group": {"insured_id": "T"},
        "no_address": {"holder_id": "nowhere"},
        "exported": {},
    }
    ledger = [
        make_ledger_line(contract_id, "2020-01-01", 10)
        for contract_id in (*range(7), 99, None)
    ]
    source = write_source(
        tmp_path,
        policies=[
            make_policy(contract_id, **fields)
            for contract_id, fields in enumerate([*overrides_by_reason.values(), {}])
        ],
        persons=[
            {"person_id": "K", "group_code": 0},
            {"person_id": "T", "group_code": 1},
        ],
        person_groups=enumerate(["Students", "Testers"]),
        holder_addresses=[("K", None), ("K", None)],
        ledger=[
            *ledger,
            make_ledger_line(6, "2016-01-01", 5),
            make_ledger_line(6, "2020-01-01", 3, "S"),
        ],
    )
    assert {
        row[1]: row[2:] for row in rows(marts.export_reconciliation(spark, source))
    } == {
        **dict.fromkeys([*overrides_by_reason, "unknown"], (1, 1, 10, 0, 0)),
        "no_contract": (0, 1, 10, 0, 0),
        "no_lines": (1, 0, 0, 0, 0),
        "exported": (1, 3, 15, 3, 10),
    }


def test_merge_snapshot_inserts_updates_and_deletes(spark, folder):
    old_df = master(spark, [make_policy(1), make_policy(2), make_policy(3)])
    new_df = master(
        spark,
        [make_policy(2), make_policy(3, notice_date="2023-01-01"), make_policy(4)],
    )

    def merge(snapshot):
        return [row[1] for row in rows(policies.merge_snapshot(folder, snapshot))]

    assert merge(old_df) == ["inserted"] * 3
    assert merge(new_df) == ["deleted", "unchanged", "updated", "inserted"]
    assert merge(new_df) == ["unchanged"] * 3
    assert rows(spark.read.parquet(folder.path)) == rows(new_df)
    assert folder.history.numbers("version") == [1]


def test_later_refresh_updates_only_previously_active_contracts(spark, tiny, folder):
    marts.refresh_policy_snapshot(spark, tiny, folder.path, as_of=date(2023, 1, 1))
    changes = marts.refresh_policy_snapshot(spark, tiny, folder.path)
    assert set(rows(changes, "was_active", "change_kind")) == {
        (0, "unchanged"),
        (1, "updated"),
    }


@pytest.mark.parametrize(
    ("job", "export", "narrowing"),
    [
        (marts.premium_extract, marts.PREMIUM_EXPORT, {"product_groups": ["102"]}),
        (
            marts.contract_features_export,
            marts.CONTRACT_EXPORT,
            {"as_of": date(2022, 1, 1)},
        ),
    ],
)
def test_rerun_overwrites_export_and_failed_publish_preserves_it(
    spark, tiny, folder, job, export, narrowing
):
    initial_rows = rows(job(spark, tiny, folder.path))
    rerun_df = job(spark, tiny, folder.path, **narrowing)
    with pytest.raises(Exception, match="stopped"):
        LATIN1_CSV.publish(
            rerun_df.filter("raise_error('stopped') IS NULL"), folder / export
        )
    csv_df = spark.read.csv(
        (folder / export).path, header=True, multiLine=True, escape='"'
    )
    assert rows(rerun_df) == rows(job(spark, tiny, **narrowing)) != initial_rows
    assert csv_df.columns == rerun_df.columns
    assert rows(csv_df, "contract_ref") == rows(rerun_df, "contract_ref")


def test_interrupted_refresh_publishes_nothing_and_rerun_publishes_all_marts(
    spark, tiny, folder, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(exports, "premium_table", interrupt)
        marts.mart_refresh(spark, tiny, folder.path)
    assert not Releases(folder / "marts").versions()

    counts = dict(
        rows(marts.mart_refresh(spark, tiny, folder.path), "mart", "row_count")
    )
    assert len(counts) == 12
    for name, count in counts.items():
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == count

    products_df = RawTables(spark, tiny)["products"]
    sensitive_names = {
        name
        for row in rows(products_df, "product_name", "main_product_name")
        for name in row
    }
    for export in ("contract_features_export", "premium_extract", "product_export"):
        assert (
            not {value for row in rows(spark.table(export)) for value in row if value}
            & sensitive_names
        )


def test_missing_source_column_fails_refresh_before_writing(spark, tmp_path, folder):
    source = write_source(tmp_path / "source")
    persons_path = Path(source, "persons.parquet")
    pq.write_table(pq.read_table(persons_path).drop_columns("gender"), persons_path)
    with pytest.raises(ValueError, match="persons.gender"):
        marts.mart_refresh(spark, source, folder.path)
    assert not folder.exists()

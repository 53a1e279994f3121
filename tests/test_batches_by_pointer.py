"""Test incremental tables on storage without directory renames, and their catalog registration."""

import shutil

import pytest

from coverlens.plans import streams
from coverlens.sources import storage
from coverlens.sources.batches import WriteAttempt, BatchTable, UpsertTable
from coverlens.sources.storage import Folder
from coverlens.streaming.ingest import LedgerStore
from tests.support import (
    assert_same_table,
    make_df,
    make_raw_df,
    rows,
    run_reference_sql,
)

VALID_LINE = {"contract_id": 1, "line_kind": "P", "period_start": "2014-01-01"}


def make_ledger_df(spark, valid_ids=(), invalid_ids=()):
    lines = [{"entry_id": entry_id, **VALID_LINE} for entry_id in valid_ids] + [
        {"entry_id": entry_id} for entry_id in invalid_ids
    ]
    return make_raw_df(
        spark, "ledger", [{"posted_at": "2014-01-01", **line} for line in lines]
    )


@pytest.fixture
def flat_store(monkeypatch):
    monkeypatch.setattr(storage, "_FLAT_STORES", {"file"})
    monkeypatch.delattr(Folder, "adopt")


@pytest.fixture(params=["rename", "pointer"])
def either_way(request):
    if request.param == "pointer":
        request.getfixturevalue("flat_store")


def test_append_is_idempotent_and_catalog_exposes_only_completed_runs(
    spark, folder, either_way
):
    table = BatchTable(folder / "with a space", "id bigint")
    table.expose("appended")
    for batch_id, start_id in [(0, 0), (10, 2), (10, 4)]:
        table.append(batch_id, spark.range(start_id, start_id + 2))
    spark.range(9).write.parquet(
        WriteAttempt.at(11, table.folder, [table]).location.path
    )
    assert rows(table.read_with_batch()) == [(0, 0), (1, 0), (2, 10), (3, 10)]

    table.catalogued("appended")
    assert rows(spark.table("appended")) == []
    table.append(11, spark.range(4, 5))
    table.expose("appended")
    assert rows(spark.newSession().table("appended")) == rows(spark.range(5))


def test_catalog_table_is_isolated_from_later_upserts_and_snapshots(
    spark, folder, either_way
):
    schema, expected = "key string, value int", {}
    table = UpsertTable(folder, schema, ["key"], snapshot_every=2)
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {"a": 2}, {"b": 3, None: 3}, {}]
    ):
        table.expose("upserted")
        table.upsert(batch_id, make_df(spark, schema, changes.items()))
        catalog_rows = rows(spark.table("upserted"))
        assert dict(catalog_rows) == expected and len(catalog_rows) == len(expected)
        expected |= changes
    assert dict(rows(table.read())) == expected


def test_store_recovers_from_failure_between_commits_and_can_be_copied(
    spark, folder, tmp_path, flat_store, monkeypatch
):
    store = LedgerStore(folder)
    original_commit = WriteAttempt.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(WriteAttempt, "commit", commit_then_fail)
        store.store(make_ledger_df(spark, [1, 1], [2]), 0)
    store.store(make_ledger_df(spark, [1, 1], [2]), 0)

    store_copy = LedgerStore(
        Folder(spark, str(shutil.copytree(folder.path, tmp_path / "copy")))
    )
    store_copy.store(make_ledger_df(spark, [1, 3], [2]), 1)
    store_copy.expose("booked")
    assert rows(spark.table("booked"), "entry_id") == [(1,), (3,)]
    assert rows(spark.table("booked_quarantine"), "entry_id", "outcome") == [
        (2, "no_contract")
    ]
    assert all(
        store_copy.folder.path in path
        for path in store_copy.accepted.read().inputFiles()
    )


@pytest.mark.parametrize("schemes", [({"file"}, set()), (set(), {"file"})])
def test_store_keeps_commit_protocol_of_first_batch(
    spark, folder, monkeypatch, schemes
):
    store = LedgerStore(folder)
    for batch_id, batch_df in enumerate(
        [make_ledger_df(spark, [1]), make_ledger_df(spark, [1, 2], [3])]
    ):
        monkeypatch.setattr(storage, "_FLAT_STORES", schemes[batch_id])
        store.store(batch_df, batch_id)
    assert rows(store.summary(), "outcome", "lines") == [
        ("accepted", 2),
        ("no_contract", 1),
    ]
    assert store.quarantine.folder.numbers("batch") == ([] if schemes[0] else [1])


def test_stream_output_is_written_and_registered_without_rename(
    spark, tiny, folder, flat_store
):
    totals_df = streams.stream_contract_totals(
        spark, tiny, folder.path, table="running_totals"
    )
    for result_df in totals_df, spark.table("running_totals"):
        assert_same_table(
            result_df.toArrow(), run_reference_sql("stream_contract_totals", tiny)
        )

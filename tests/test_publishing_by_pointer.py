"""Tests for publishing exports, reports and tables on a file system without directory renames."""

import pytest

from coverlens.plans import preparation
from coverlens.plans.reporting import read_report
from coverlens.sources import storage
from coverlens.sources.storage import (
    PUBLISH_MODE_KEY,
    Folder,
    Releases,
    publish_table,
    read_table,
)
from tests.support import rows


@pytest.fixture
def flat_store(monkeypatch):
    monkeypatch.setattr(storage, "_FLAT_STORES", {"file"})
    monkeypatch.delattr(Folder, "adopt")


def test_readers_see_previous_version_until_commit(spark, folder, flat_store):
    previous_df = publish_table(spark.range(1), folder)

    def write_version(version):
        spark.range(2).write.parquet(version.path)
        assert rows(read_table(folder)) == [(0,)]

    folder.publish(write_version)
    assert rows(read_table(folder)) == [(0,), (1,)] and rows(previous_df) == [(0,)]


def test_interrupted_run_publishes_nothing_and_can_be_retried(folder, flat_store):
    def write_then_fail(version):
        (version / "note").write_json("half")
        raise InterruptedError

    for previous_note, note in (None, "first"), ("first", "second"):
        with pytest.raises(InterruptedError):
            folder.publish(write_then_fail)
        current_note = (
            (folder.current() / "note").read_json() if folder.is_published() else None
        )
        assert current_note == previous_note
        folder.publish(lambda version, note=note: (version / "note").write_json(note))
    committed = Releases(folder).versions()
    assert [(version / "note").read_json() for version in committed] == [
        "first",
        "second",
    ]


def test_publish_mode_applies_only_to_new_folders(spark, folder):
    pointer_session = spark.newSession()
    pointer_session.conf.set(PUBLISH_MODE_KEY, "pointer")
    pointer_folder = Folder(pointer_session, folder.path)
    publish_table(pointer_session.range(1), pointer_folder / "pointed")
    publish_table(spark.range(2), folder / "pointed")
    assert len(Releases(folder / "pointed").versions()) == 2

    publish_table(spark.range(1), folder / "renamed")
    with pytest.raises(FileExistsError):
        publish_table(pointer_session.range(2), pointer_folder / "renamed")
    pointer_session.conf.set(PUBLISH_MODE_KEY, "copy")
    with pytest.raises(ValueError, match="copy"):
        publish_table(pointer_session.range(2), pointer_folder / "new")


def test_export_is_written_read_and_cleaned_without_rename(
    spark, tiny, folder, flat_store
):
    cleaned_df = preparation.clean_contracts(spark, tiny, folder.path)
    version = (folder / "contracts_cleaned").current()
    csv_df = spark.read.csv(version.path, header=True, multiLine=True, escape='"')
    assert csv_df.count() == cleaned_df.count() > 0
    assert read_report(folder, "contracts_cleaned", "audit").count() > 0

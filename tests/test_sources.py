import json
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from coverlens import workspace
from coverlens.plans import loading
from coverlens.session import configured
from coverlens.sources.adjustments import parse_adjustments, read_adjustment_folder
from coverlens.sources.batches import BatchTable, UpsertTable
from coverlens.sources.countries import parse_country_lists
from coverlens.sources.csv_files import (
    LATIN1_CSV,
    SEMICOLON_CSV,
    CsvFormat,
    simulate_latin1_round_trip,
)
from coverlens.sources.storage import Folder, publish_table, read_table
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import parse_date, make_df, make_raw_df, rows


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_after_write(df):
    def write_then_crash(staging_folder):
        df.write.parquet(staging_folder.path)
        raise SimulatedCrash

    return write_then_crash


@pytest.fixture
def texts(spark):
    values = [*EDGE_CASE_STRINGS, None, "a\rb", "#no comment", "x" * 50_000]
    return make_df(
        spark,
        "text string, no int, again string",
        [(v, i, v) for i, v in enumerate(values)],
    )


def test_latin1_round_trip_changes_only_unrepresentable_values(texts, folder):
    published_df = LATIN1_CSV.publish(texts, folder)
    assert rows(published_df) == rows(simulate_latin1_round_trip(texts))
    assert set(rows(texts, "text")) - set(rows(published_df, "text")) == {
        ("",),
        ("€😀",),
    }
    content = b"".join(path.read_bytes() for path in Path(folder.path).rglob("*.csv"))
    assert (
        content.startswith(b"text,no,again\n")
        and b"\xff" in content
        and b"??" in content
    )


def test_utf8_round_trip_is_lossless(texts, folder):
    assert rows(SEMICOLON_CSV.publish(texts, folder)) == rows(texts)


def test_reads_external_csv_with_crlf_and_null_token(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_bytes(
        b"code;day;name\r\nNA;01.02.2020;M\xfcller\r\n007;31.02.2020;NULL\r\n"
    )
    dialect = CsvFormat(";", "ISO-8859-1", "dd.MM.yyyy", null_token="NULL")
    df = dialect.read(Folder(spark, str(path)), "code string, day date, name string")
    assert rows(df) == [("007", None, None), ("NA", parse_date("2020-02-01"), "Müller")]


def test_large_csv_without_multiline_values_is_split_across_partitions(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_bytes(
        b"no,s\n" + b"".join(b'%d,"\xe9, %d"\n' % (i, i) for i in range(2000))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        df = CsvFormat(encoding="ISO-8859-1").read(
            Folder(spark, str(path)), "no int, s string"
        )
        assert rows(df) == [(no, f"é, {no}") for no in range(2000)]
        assert len(set(rows(df, "spark_partition_id() AS task"))) > 4


def test_header_order_mismatch_raises(spark, folder):
    LATIN1_CSV.publish(make_df(spark, "a string, b string", [("x", "y")]), folder)
    with pytest.raises(Py4JJavaError, match="header"):
        LATIN1_CSV.read(folder, "b string, a string").collect()


def test_crash_leaves_published_table_unchanged(spark, folder):
    with pytest.raises(SimulatedCrash):
        folder.publish(crash_after_write(spark.range(9)))
    with pytest.raises(FileNotFoundError):
        read_table(folder)
    publish_table(spark.range(2), folder)
    with pytest.raises(SimulatedCrash):
        folder.publish(crash_after_write(spark.range(9)))
    assert read_table(folder).count() == 2
    publish_table(spark.range(3), folder)
    assert (
        rows(read_table(folder))
        == rows(spark.read.parquet(folder.path))
        == rows(spark.range(3))
    )
    assert rows(spark.read.parquet(folder.history.path)) == [(0, 1), (1, 1)]


def test_crash_between_publish_renames_loses_no_data(spark, folder):
    publish_table(spark.range(2), folder)
    folder.history.adopt("version=1", folder)
    assert folder.is_published() and read_table(folder).count() == 2
    assert (
        publish_table(spark.range(3), folder).count() == read_table(folder).count() == 3
    )


def test_publish_does_not_overwrite_unmanaged_folder(spark, folder):
    spark.range(2).write.parquet(folder.path)
    with pytest.raises(FileExistsError, match="not a published result"):
        publish_table(spark.range(3), folder)
    assert read_table(folder).count() == 2


def test_batch_append_is_idempotent_and_atomic(spark, folder):
    table = BatchTable(folder, "id bigint")
    assert rows(table.read()) == []
    for batch_id, start in [(0, 0), (1, 2), (1, 4)]:
        table.append(batch_id, spark.range(start, start + 2))
    with pytest.raises(SimulatedCrash):
        folder.add("batch=2", crash_after_write(spark.range(9)))
    assert (
        rows(table.read())
        == rows(spark.read.parquet(folder.path), "id")
        == rows(spark.range(4))
    )


def test_upsert_keeps_latest_row_per_key_before_and_after_snapshot(spark, folder):
    schema, expected = "key string, value int", {}
    table = UpsertTable(folder, schema, ["key"], snapshot_every=2)
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {"a": 2}, {"b": 3, None: 3}, {}, {"a": 5}]
    ):
        table.upsert(batch_id, make_df(spark, schema, changes.items()))
        table.upsert(batch_id, make_df(spark, schema, [("a", -1)]))
        expected |= changes
        assert dict(rows(table.read())) == expected and table.read().count() == len(
            expected
        )
    assert (folder / "snapshots").numbers("batch") == [1, 3]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_only_scratch_tables_are_deleted_on_context_exit(spark):
    with workspace.Scratch(spark) as scratch:
        scratch_df = scratch.table(spark.range(9).repartition(2))
        materialized_df = workspace.materialize(scratch_df)
        scratch_files = scratch_df.inputFiles()
    assert materialized_df.count() == 9 and not any(
        Folder(spark, path).exists() for path in scratch_files
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://host", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_temp_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace._get_local_temp_folder(master)


def test_malformed_country_lists_are_rejected_entirely(spark):
    entry = '{"alpha2Code": "ZZ"}'
    # Synthetic malformed responses.
    malformed = [
        f"[{entry}",
        f"[{entry}] x",
        f"[{entry}]]",
        f"[{entry}],[]",
        f"[{entry},]",
        entry,
    ]
    malformed += [
        f"[{entry}, 1]",
        f"[{entry}, null]",
        "[{'alpha2Code': 'ZZ'}]",
        "null",
        "",
        None,
    ]
    old = [
        {"alpha2Code": "NA", "name": "Old", "region": "R"},
        {"alpha2Code": "na", "name": "Öl"},
    ]
    new = [
        {"alpha2Code": "NA", "name": "First"},
        {"name": "No code"},
        {"alpha2Code": "NA", "x": [{}]},
    ]
    bodies = [json.dumps(old, indent=2), json.dumps(new), "[]", *malformed]
    assert rows(
        parse_country_lists(make_raw_df(spark, "country_lists", enumerate(bodies)))
    ) == [
        ("NA", None, None, None),
        ("na", "Öl", None, None),
    ]


def test_loads_country_list_from_json_file(spark, tmp_path):
    path = tmp_path / "countries.json"
    path.write_text(
        json.dumps(
            [{"region": "Europe", "alpha2Code": "FR", "name": "France"}], indent=2
        )
    )
    loaded_df = loading.country_list_load(spark, "unused", json_file=str(path))
    assert rows(loaded_df) == [("FR", "France", "Europe", None)]


def test_invalid_adjustment_lines_are_rejected_with_reason(spark):
    # Synthetic input lines mapped to their rejection reason (None if valid).
    reason_by_line = {
        ' Q1 ;;"a;1;300;;44;29.02.2020;1.5;2 ': None,
        "": "fields",
        "Q1;G;N;1;0;;;01.01.2020;1;2;": "fields",
        ";G;N;1;0;;;01.01.2020;1;2": "product_code",
        "Q1;G;N;1;-1;;;01.01.2020;1;2": "deductible",
        "Q1;G;N;1;0;1000;;01.01.2020;1;2": "min_age",
        "Q1;G;N;1;0;;;29.02.2021;1;2": "adjustment_date",
        "Q1;G;N;1;0;;;01.01.2020;1,50;2": "premium_old",
        "Q1;G;N;1;0;;;01.01.2020;1;2\n": "premium_new",
    }
    records = [
        ("f", line_no, line)
        for line_no, line in enumerate(["header", *reason_by_line], start=1)
    ]
    valid_df, rejected_df = parse_adjustments(
        make_raw_df(spark, "adjustment_files", records)
    )
    assert rows(valid_df) == [
        (
            "f",
            2,
            "Q1",
            None,
            '"a',
            "1",
            300,
            None,
            44,
            parse_date("2020-02-29"),
            Decimal("1.5"),
            Decimal(2),
        )
    ]
    assert dict(rows(rejected_df, "line_text", "problem")) == {
        k: v for k, v in reason_by_line.items() if v
    }


def test_loading_adjustments_from_csv_dir_matches_source_table(
    spark, tiny, tmp_path, folder
):
    source_df = spark.read.parquet(f"{tiny}/adjustment_files.parquet")
    (tmp_path / "files").mkdir()
    for file_name, _, line in rows(source_df):
        with open(tmp_path / "files" / file_name, "a", encoding="utf-8") as file:
            file.write(f"{line}\n")
    loaded_df = loading.adjustments_load(
        spark, tiny, folder.path, csv_dir=str(tmp_path / "files")
    )
    valid_df, rejected_df = parse_adjustments(source_df)
    assert rows(loaded_df) == rows(valid_df)
    assert rows(read_table(folder / "adjustment_quarantine")) == rows(rejected_df) != []


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "a b+c.csv").write_text(
        "".join(f"line {line_no}\n" for line_no in range(1, 501))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        lines_df = read_adjustment_folder(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows(lines_df) == [
        ("a b+c.csv", line_no, f"line {line_no}") for line_no in range(1, 501)
    ]

"""Test bucketed scratch tables, which avoid a shuffle in later joins."""

from pathlib import Path
from urllib.parse import urlparse

from coverlens import workspace
from coverlens.session import configured
from coverlens.workspace import Scratch, estimate_bucket_count, materialize
from tests.support import rows, get_shuffled_columns


def test_bucketed_table_is_not_shuffled_in_join_and_is_cleaned_up(
    spark, as_on_a_cluster
):
    notes_df = spark.range(200).selectExpr("nullif(id, 7) AS id", "string(id) AS note")
    marks_df = spark.range(0, 200, 3).selectExpr("id", "-id AS mark")
    tables_before = rows(spark.sql("SHOW TABLES"))
    with Scratch(spark) as scratch:
        joined_df = scratch.bucketed(notes_df.repartition(7, "id"), "id", 7).join(
            marks_df, "id", "left"
        )
        assert get_shuffled_columns(joined_df) == {"id", "mark"}
        rebucketed_df = scratch.bucketed(joined_df, "id", 7)
        assert rows(rebucketed_df, "note", "mark") == rows(
            notes_df.join(marks_df, "id", "left"), "note", "mark"
        )
        files = [Path(urlparse(file).path) for file in rebucketed_df.inputFiles()]
        assert len(files) == 7
    assert (
        not any(map(Path.exists, files))
        and rows(spark.sql("SHOW TABLES")) == tables_before
    )


def test_bucket_count_scales_with_table_size(spark, monkeypatch):
    materialized_df = materialize(spark.range(10_000))
    assert estimate_bucket_count(materialized_df) == 8
    monkeypatch.setattr(workspace, "STORED_BYTES_PER_BUCKET", 100)
    assert estimate_bucket_count(materialized_df) > 100
    with configured(spark, {"spark.sql.sources.bucketing.maxBuckets": "50"}):
        assert estimate_bucket_count(materialized_df) == 50

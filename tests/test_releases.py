"""Releases are atomic: reading tables by name always returns a single complete version."""

import pytest

from coverlens import cli
from coverlens.sources.storage import Releases
from tests.support import rows

VERSION_COUNTS_QUERY = (
    "SELECT version, count(*) FROM (TABLE heads UNION ALL TABLE tails) GROUP BY version"
)


def make_version_tables(spark, version):
    df = spark.range(5, numPartitions=2).selectExpr("id", f"{version} AS version")
    return {"heads": df, "tails": df}


def stop(*args):
    raise InterruptedError


def test_cli_publishes_export_as_named_table(spark, tiny, folder):
    command = (
        f"product_export {tiny} --save {folder.path} --save-as catalogue --save-csv"
    )
    exported_df = cli.run(spark, cli.build_parser().parse_args(command.split()))
    csv_df = spark.read.csv(
        (Releases(folder).current() / "catalogue").path, header=True
    )
    assert spark.table("catalogue").count() == exported_df.count() == csv_df.count() > 0

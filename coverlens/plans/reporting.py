"""Publish and read job reports, such as metrics, settings and lists of excluded data."""

import logging
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from coverlens.session import run_in_parallel
from coverlens.sources.storage import Folder

log = logging.getLogger("coverlens")


def publish_report(output: Folder, job: str, **parts: DataFrame | Any) -> None:
    """Publish a job's report to ``<output>/reports/<job>``, replacing any previous version.

    DataFrame parts are written as Parquet tables and all other parts as JSON files.
    """

    def write_part(staging_folder: Folder, name: str) -> None:
        if isinstance(parts[name], DataFrame):
            parts[name].write.parquet((staging_folder / name).path)
        else:
            (staging_folder / f"{name}.json").write_json(parts[name])

    version = (output / "reports" / job).publish(
        lambda staging_folder: run_in_parallel(
            output.spark, [partial(write_part, staging_folder, name) for name in parts]
        )
    )
    log.info("%s: reported %s in %s", job, ", ".join(parts), version.path)


def read_report(output: Folder, job: str, part: str) -> DataFrame | Any:
    """Read one part of a job's latest report."""
    version = (output / "reports" / job).current()
    json_file = version / f"{part}.json"
    if json_file.exists():
        return json_file.read_json()
    return output.spark.read.parquet((version / part).path)

"""Readers for the raw Parquet tables in a source directory."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coverlens.session import run_in_parallel
from coverlens.sources.schemas import RAW_SCHEMAS
from coverlens.sources.storage import Folder


@dataclass(frozen=True)
class RawTables:
    """Reader for source tables, each stored as a file or directory named ``<name>.parquet``.

    ``tables["ledger"]`` reads a table with its declared schema.
    """

    spark: SparkSession
    source_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        location = Folder(self.spark, self._path(name))
        if location.is_file():
            # File streams require a directory or a glob, so pass a single file as a glob.
            location = Folder(self.spark, self._path(f"{{{name}}}"))
        return location.stream(RAW_SCHEMAS[name], files_per_batch)

    def require_declared_columns(self, names: Sequence[str]) -> None:
        """Raise if a table lacks a declared column, which would otherwise be read as null."""
        missing_by_table = run_in_parallel(
            self.spark, [partial(self._missing_columns, name) for name in names]
        )
        missing = [column for columns in missing_by_table for column in columns]
        if missing:
            raise ValueError(f"Source columns are missing: {', '.join(missing)}")

    def _missing_columns(self, name: str) -> list[str]:
        actual_columns = {
            column.lower()
            for column in self.spark.read.parquet(self._path(name)).columns
        }
        return [
            f"{name}.{column}"
            for column in self[name].columns
            if column not in actual_columns
        ]

    def _path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

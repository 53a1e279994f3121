"""Parquet tables with idempotent writes keyed by batch ID.

They act as exactly-once sinks for streams and for loads retried after a failure. Each batch is
written to a staging location and then renamed into the table. Without atomic folder renames, the
data stays in place and is committed by an empty pointer file whose name encodes its path.
"""

import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from coverlens.functions.sql import literal, over, quoted
from coverlens.sources.releases import define_view
from coverlens.sources.storage import Folder

BATCH_COLUMN = "batch"

_POINTERS_DIR = "_pointers"


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one partition per batch.

    Any Parquet reader can query a table committed by rename. In either commit mode,
    :meth:`expose` registers the table as a catalog view.
    """

    folder: Folder
    schema: StructType | str

    def locations(self) -> dict[int, Folder]:
        """Return the location of each committed batch, ordered by batch ID."""
        paths = {
            batch: f"{BATCH_COLUMN}={batch}"
            for batch in self.folder.numbers(BATCH_COLUMN)
        }
        for pointer_name in (self.folder / _POINTERS_DIR).names():
            batch, _, path = pointer_name.partition("-")
            paths.setdefault(int(batch), unquote(path))
        return {batch: self.folder / paths[batch] for batch in sorted(paths)}

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return list(self.locations())

    def holds(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        return batch in self.locations()

    def append(self, batch: int, df: DataFrame) -> None:
        """Write and commit a batch, skipping it if it is already committed."""
        if not self.holds(batch):
            attempt = WriteAttempt.at(batch, self.folder, [self])
            df.write.parquet(attempt.location.path)
            attempt.commit(self)

    @property
    def _schema_with_batch(self) -> StructType:
        declared = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return StructType(list(declared)).add(BATCH_COLUMN, LongType())

    def read_with_batch(self, min_batch: int = 0) -> DataFrame:
        """Read all batches from ``min_batch`` onwards, including the batch ID column."""
        schema = self._schema_with_batch
        reader = self.folder.spark.read.schema(schema)
        paths = [
            folder.uri()
            for batch, folder in self.locations().items()
            if batch >= min_batch
        ]
        if paths:
            reader = reader.option(
                "basePath", paths[0].rpartition(f"/{BATCH_COLUMN}=")[0]
            )
        return reader.parquet(*paths).select(*map(quoted, schema.names))

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.read_with_batch().drop(BATCH_COLUMN)

    def catalogued(self, name: str) -> str:
        """Register committed batches as partitions of a catalog table and return its identifier."""
        spark = self.folder.spark
        schema = self._schema_with_batch
        table = quoted(
            f"{name}_{uuid.uuid5(uuid.NAMESPACE_URL, self.folder.uri()).hex[:16]}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema.toNullable().toDDL()}) USING parquet "
            f"PARTITIONED BY ({BATCH_COLUMN}) LOCATION {literal(self.folder.uri())}"
        )
        existing = {
            partition
            for (partition,) in spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        new_partitions = " ".join(
            f"PARTITION ({BATCH_COLUMN} = {batch}) LOCATION {literal(folder.uri())}"
            for batch, folder in self.locations().items()
            if f"{BATCH_COLUMN}={batch}" not in existing
        )
        if new_partitions:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {new_partitions}")
        return table

    def expose(self, name: str) -> None:
        """Atomically create or replace the view ``name`` over the batches committed so far."""
        latest = max(self.batches(), default=-1)
        query = f"SELECT * EXCEPT ({BATCH_COLUMN}) FROM {self.catalogued(name)} WHERE {BATCH_COLUMN} <= {latest}"
        define_view(self.folder.spark, name, query)


@dataclass(frozen=True)
class WriteAttempt:
    """A batch write to a unique ``location``, invisible to readers until it is committed."""

    batch: int
    location: Folder
    by_pointer: bool

    @classmethod
    def at(cls, batch: int, root: Folder, tables: Sequence[BatchTable]) -> Self:
        """Start a batch write for ``tables`` under ``root``, keeping any existing commit mode."""
        by_pointer = any(
            (table.folder / _POINTERS_DIR).exists() for table in tables
        ) or (root.wants_pointers() and not any(table.batches() for table in tables))
        data_dir = (
            root
            / "_attempts"
            / f"{BATCH_COLUMN}={batch}"
            / f"attempt=a{uuid.uuid4().hex[:16]}"
        )
        return cls(batch, data_dir if by_pointer else root.staging(), by_pointer)

    def commit(self, table: BatchTable, subfolder: str | None = None) -> None:
        """Commit the output, or its ``subfolder``, unless ``table`` already contains the batch."""
        source = self.location / subfolder if subfolder else self.location
        if not source.exists() or table.holds(self.batch):
            return
        if self.by_pointer:
            # Use a relative path so the tables can be moved or copied with their root folder.
            path = quote(posixpath.relpath(source.path, table.folder.path), safe="")
            (table.folder / _POINTERS_DIR / f"{self.batch}-{path}").touch()
        else:
            table.folder.adopt(f"{BATCH_COLUMN}={self.batch}", source)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, where each batch upserts whole rows.

    A batch writes only its own rows, so its cost is independent of table size. Reads merge recent
    batches with the latest full snapshot, which is taken every ``snapshot_every`` batches.
    """

    folder: Folder
    schema: StructType | str
    key: Sequence[str]
    snapshot_every: int = 20

    @property
    def _changes(self) -> BatchTable:
        return BatchTable(self.folder / "changes", self.schema)

    @property
    def _snapshots(self) -> BatchTable:
        return BatchTable(self.folder / "snapshots", self.schema)

    @property
    def _age(self) -> str:
        return f"row_number() {over(self.key, f'{BATCH_COLUMN} DESC')} AS _age"

    def _last_snapshot(self) -> int:
        return max(self._snapshots.batches(), default=-1)

    def holds(self, batch: int) -> bool:
        """Return whether the batch has been applied."""
        return self._changes.holds(batch)

    def upsert(self, batch: int, df: DataFrame) -> None:
        """Upsert a batch with at most one row per key. Batch IDs must be increasing."""
        self._changes.append(batch, df)
        if batch - self._last_snapshot() >= self.snapshot_every:
            self._snapshots.append(batch, self.read())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot = self._last_snapshot()
        return (
            self._snapshots.read_with_batch(snapshot)
            .unionByName(self._changes.read_with_batch(snapshot + 1))
            .selectExpr("*", self._age)
            .filter("_age = 1")
            .drop("_age", BATCH_COLUMN)
        )

    def expose(self, name: str) -> None:
        """Atomically create or replace the view ``name`` with the current :meth:`read` result."""
        snapshot = self._last_snapshot()
        latest = max(self._changes.batches(), default=-1)
        versions = (
            f"SELECT * FROM {self._snapshots.catalogued(name)} WHERE {BATCH_COLUMN} = {snapshot} "
            f"UNION ALL SELECT * FROM {self._changes.catalogued(name)} "
            f"WHERE {BATCH_COLUMN} > {snapshot} AND {BATCH_COLUMN} <= {latest}"
        )
        ranked = f"SELECT *, {self._age} FROM ({versions})"
        query = f"SELECT * EXCEPT (_age, {BATCH_COLUMN}) FROM ({ranked}) WHERE _age = 1"
        define_view(self.folder.spark, name, query)

"""Upserts on plain Parquet, for clusters without a table format that supports ``MERGE``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from buyerlens.operators.joins import find_matching_rows
from buyerlens.operators.ranking import top_per_group
from buyerlens.sources.files import is_write_complete, overwrite, list_subfolders
from buyerlens.sources.workspace import checkpoint, create_local_dataframe


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where each write creates a version directory.

    A version is visible only once committed and is immutable afterwards, so an interrupted write
    leaves the table unchanged. Most versions contain only changed rows. A full snapshot is written
    every ``snapshot_every`` writes, and readers need nothing older than the latest snapshot.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 8

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_folders())

    def last_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        version_dirs = self._live_folders()
        return int(version_dirs[-1].partition("-")[0]) if version_dirs else -1

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        version_dirs = self._live_folders()
        df = self._scan(version_dirs[:1])
        if version_dirs[1:]:
            df = self._changed(df, self._scan(version_dirs[1:]))
        return df.drop("version")

    def lookup(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the materialised ``batch`` and the current rows that match its keys."""
        batch, versions = find_matching_rows(
            self._scan(self._live_folders()), batch, self.keys
        )
        return batch, self._newest(versions).drop("version")

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by writing ``df`` as a new snapshot."""
        version = self.last_version() + 1
        self._write(self._stamped(df, version), version, "snapshot")

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, replacing existing rows with matching keys. Keys in ``df`` must be unique.

        Pass the batch ID as ``version`` to make the write idempotent: a batch that is already
        committed is then skipped.
        """
        next_version = self.last_version() + 1
        version = next_version if version is None else version
        if version < next_version:
            return
        version_dirs = self._live_folders()
        df = self._stamped(df, version)
        if not version_dirs:
            self._write(df, version, "snapshot")
        elif len(version_dirs) < self.snapshot_every:
            self._write(df, version, "changes")
        else:
            changes = checkpoint(df).unionByName(self._scan(version_dirs[1:]))
            self._write(
                self._changed(self._scan(version_dirs[:1]), changes),
                version,
                "snapshot",
            )

    def superseded(self) -> list[str]:
        """Return version paths older than the latest snapshot, which a retention policy may delete."""
        live = self._live_folders()
        older = [
            name
            for name in list_subfolders(self.spark, self.path)
            if live and name < live[0]
        ]
        return [f"{self.path}/{name}" for name in older]

    def _live_folders(self) -> list[str]:
        """List the latest committed snapshot and subsequent committed changes, oldest first."""
        live: list[str] = []
        for name in reversed(list_subfolders(self.spark, self.path)):
            if is_write_complete(self.spark, f"{self.path}/{name}"):
                live.insert(0, name)
                if name.endswith("snapshot"):
                    break
        return live

    def _scan(self, version_dirs: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, version bigint"
        if not version_dirs:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{name}" for name in version_dirs]
        )

    def _changed(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = snapshot.join(changes, list(self.keys), "left_anti")
        return self._newest(changes).unionByName(unchanged)

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_per_group(df, self.keys, [desc("version")], 1).drop("rank")

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        target_schema = StructType.fromDDL(self.schema)
        typed_columns = [
            col(field.name).cast(field.dataType) for field in target_schema
        ]
        return df.select(*typed_columns, lit(version).cast("bigint").alias("version"))

    def _write(self, df: DataFrame, version: int, write_type: str) -> None:
        overwrite(df).parquet(f"{self.path}/{version:010d}-{write_type}")
